"""Run a Python function over each group of rows, one pass per partition.

``applyInPandas`` builds a pandas frame for every group, which dominates when
groups are small and many (one booking's requests, one room's chain of stays).
``map_sorted_groups`` hash-partitions on the group key, sorts each partition by
key and order, and streams the partition's Arrow batches through
``mapInArrow``: a group is cut where the key changes, even across batch
boundaries, and its rows are handed to the function as an iterator of dicts in
order, so a group is streamed, never held whole.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

# The partition function runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FLUSH_ROWS = 10_000


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.DecimalType):
        return pa.decimal128(kind.precision, kind.scale)
    return {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.BooleanType: pa.bool_(), T.DoubleType: pa.float64(),
            T.StringType: pa.string(), T.DateType: pa.date32(), T.TimestampType: pa.timestamp("us", "UTC")}[type(kind)]


def map_sorted_groups(df: DataFrame, keys: list[str], order: list[str | Column],
                      fn: Callable[[Iterator[dict]], Iterator[dict]],
                      schema: T.StructType) -> DataFrame:
    """``fn(rows)`` for every group of ``keys``, rows sorted by ``order``; results unioned.

    ``fn`` gets the group's rows as an iterator of dicts and yields result dicts,
    so neither a group nor its results are ever held whole: memory is one Arrow
    batch, ``fn``'s own state and at most a few thousand pending results.
    """
    fields = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[dict] = []
        grouped = itertools.groupby(rows_of(batches), key=lambda r: tuple(r[k] for k in keys))
        for _, group in grouped:
            for result in fn(group):
                pending.append(result)
                if len(pending) >= _FLUSH_ROWS:
                    yield pa.RecordBatch.from_pylist(pending, fields)
                    pending = []
        if pending:
            yield pa.RecordBatch.from_pylist(pending, fields)

    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInArrow(run, schema)
