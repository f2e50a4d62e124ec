"""Running totals over large groups, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.session import ensure_checkpoint_dir


def running_total(rows: DataFrame, value: str, order: list[str], group: list[str] | None = None,
                  name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each one in its group.

    Rows are ordered by ``order``, which must tell all rows of a group apart; null groups
    are groups too.  The rows are dealt out by ranges of (group, order), so a group of any
    size is spread over many tasks; only one sum per task and group meets in one place.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    group = list(group or [])
    ranged = (rows.repartitionByRange(*group, *order)
              .withColumn("_slice", F.spark_partition_id()).checkpoint())
    slices = ranged.groupBy("_slice", *group).agg(F.sum(value).alias("_sum"))
    earlier = lambda keys, by: Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_slice", F.struct(F.lit(0), *group).alias("_group"), F.coalesce(
        F.sum("_sum").over(earlier(group, ["_slice"])), F.lit(0)).alias("_earlier"))
    within = F.coalesce(F.sum(value).over(earlier(["_slice", *group], order)), F.lit(0))
    summed = ranged.withColumn("_within", within).withColumn("_group", F.struct(F.lit(0), *group))
    joined = summed.alias("r").join(slices.alias("s"), (F.col("r._slice") == F.col("s._slice"))
                                    & F.col("r._group").eqNullSafe(F.col("s._group")))
    return joined.select(*[F.col(f"r.{c}") for c in rows.columns],
                         (F.col("_within") + F.col("_earlier")).alias(name))
