"""Dense row numbering that never funnels one group, or the whole table, into one task.

``row_number()`` over a window with no partition moves every row to a single task,
and over a window partitioned by a hot key it sorts that key's rows in one task.
``sequence_number`` gives the same numbers with range partitioning instead:

1. range-partition on (group, order) so a big group is spread over many tasks and
   each task holds one contiguous slice of the total order;
2. sort within partitions and tag each row with ``monotonically_increasing_id``,
   whose upper bits are the partition index and lower bits the row's place in it;
3. checkpoint, so the tags survive recomputation after a lost executor;
4. count rows per (partition, group) slice, turn the counts into offsets with a
   window over the slice table (one row per slice, not per input row), and join
   the offsets back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posada.session import ensure_checkpoint_dir

_ROW_BITS = 33


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sequence_number(df: DataFrame, order: list[Column], group_cols: list[str] | None = None,
                    name: str = "posicion", num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group of ``group_cols`` (or over all rows).

    ``order`` must make the order total (end it with a unique key); NULL group
    values form a group of their own.  Equal to ``row_number()`` over
    ``Window.partitionBy(group_cols).orderBy(order)``.
    """
    groups = list(group_cols or [])
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or _shuffle_partitions(df)
    keys = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    tagged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_seq_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (tagged
              .withColumn("_seq_part", F.shiftright(F.col("_seq_tag"), _ROW_BITS))
              .withColumn("_seq_idx", F.col("_seq_tag").bitwiseAND((1 << _ROW_BITS) - 1)))
    slices = (tagged.groupBy("_seq_part", *groups)
              .agg(F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_idx").alias("_seq_first")))
    before = Window.partitionBy(*groups).orderBy("_seq_part").rowsBetween(
        Window.unboundedPreceding, -1)
    slices = slices.withColumn("_seq_offset", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)))
    cond = F.col("t._seq_part") == F.col("s._seq_part")
    for g in groups:
        cond = cond & F.col(f"t.{g}").eqNullSafe(F.col(f"s.{g}"))
    joined = tagged.alias("t").join(slices.alias("s"), cond, "inner")
    number = (F.col("s._seq_offset") + F.col("t._seq_idx") - F.col("s._seq_first") + 1)
    return joined.select(*[F.col(f"t.{c}") for c in df.columns], number.cast("long").alias(name))


def running_max(df: DataFrame, value: Column, order: list[Column],
                group_cols: list[str] | None = None, name: str = "running_max",
                inclusive: bool = False, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over the rows before each row of its group.

    Rows are ordered by ``order`` (make it total); with ``inclusive`` the row itself
    counts too.  NULL when no earlier row has a value.  Equal to ``max(value)`` over
    ``Window.partitionBy(group_cols).orderBy(order)`` with a frame ending one row
    (or zero rows) before the current one, computed like ``sequence_number``: the
    rows are range-partitioned so a big group is spread over many tasks, each
    task's slice of a group is scanned on its own, and the maxima of earlier
    slices are carried over from a window over one row per slice.
    """
    groups = list(group_cols or [])
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or _shuffle_partitions(df)
    keys = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    tagged = (df.withColumn("_rm_value", value)
              .repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_rm_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_rm_part", F.shiftright(F.col("_rm_tag"), _ROW_BITS)))
    end = 0 if inclusive else -1
    in_slice = Window.partitionBy("_rm_part", *groups).orderBy("_rm_tag").rowsBetween(
        Window.unboundedPreceding, end)
    tagged = tagged.withColumn("_rm_in", F.max("_rm_value").over(in_slice))
    slices = tagged.groupBy("_rm_part", *groups).agg(F.max("_rm_value").alias("_rm_slice"))
    earlier = Window.partitionBy(*groups).orderBy("_rm_part").rowsBetween(
        Window.unboundedPreceding, -1)
    slices = slices.withColumn("_rm_before", F.max("_rm_slice").over(earlier))
    cond = F.col("t._rm_part") == F.col("s._rm_part")
    for g in groups:
        cond = cond & F.col(f"t.{g}").eqNullSafe(F.col(f"s.{g}"))
    joined = tagged.alias("t").join(slices.alias("s"), cond, "inner")
    result = F.greatest(F.col("s._rm_before"), F.col("t._rm_in"))
    return joined.select(*[F.col(f"t.{c}") for c in df.columns], result.alias(name))


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    name: str = "ranking") -> DataFrame:
    """Rows ranked 1..``n`` within each group of ``keys`` by ``order`` (ties broken by ``order``).

    Spark plans ``row_number() <= n`` with a ``WindowGroupLimit`` on both sides of
    the shuffle, so each map task forwards at most ``n`` rows per group and a hot
    group never ships all its rows.
    """
    ranked = df.withColumn(name, F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order)).cast("int"))
    return ranked.filter(F.col(name) <= n)
