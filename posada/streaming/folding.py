"""Streams whose state is a table: each micro-batch is folded into what the last one left open.

Structured Streaming follows the source and remembers how far it got.  What the events mean
is decided here, with batch operators over the new events and the stored state, so the result
depends on when an event arrived and not on how the arrivals were dealt into micro-batches.

Every micro-batch writes to folders of its own number.  One that is repeated after a failure
starts from the same state and writes the same folders again, so nothing is lost or counted
twice, and no state is kept on executors.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from posada.session import ensure_checkpoint_dir
from posada.sources.tables import read_sink


class Folded(NamedTuple):
    """What a micro-batch leaves open for the next one, and the rows that are final."""

    state: DataFrame
    final: dict[str, DataFrame]


def fold_stream(events: DataFrame, folder: str, state_schema: T.StructType,
                fold: Callable[[DataFrame, DataFrame], Folded], partition_by: str | None = None) -> None:
    """Fold all events that have arrived since the last run into the tables under ``folder``.

    ``fold(new_events, state)`` gets an empty state at first.  Its final rows are appended to
    ``{folder}/{name}``, in one part per micro-batch and value of ``partition_by``.
    """
    ensure_checkpoint_dir(events.sparkSession)

    def run(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = f"{folder}/state/batch_id={number - 1}"
        state = spark.read.schema(state_schema).parquet(before) if number else spark.createDataFrame([], state_schema)
        folded = fold(batch, state)
        for name, rows in folded.final.items():
            writer = rows.write.mode("overwrite")
            (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{folder}/{name}/batch_id={number}")
        folded.state.write.mode("overwrite").parquet(f"{folder}/state/batch_id={number}")

    (events.writeStream.foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def stored_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Follow a Parquet table as a stream; files added to it later are the next arrivals."""
    # A stream takes a single file only by a pattern; this one matches nothing but ``path``.
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def final_rows(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows that a folded stream has written to one of its tables, without their micro-batch."""
    return read_sink(spark, folder, schema).select(schema.names)
