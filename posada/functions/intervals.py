"""Equi-join plus date-interval overlap, without comparing every pair under one key.

Two stays of the same room overlap when ``a.start < b.end AND a.end > b.start``.
A plain equi-join on the room compares every pair of stays of that room, which is
quadratic for a busy room.  Here each stay is also keyed by the fixed-width day
buckets it touches; rows meet only inside a shared (room, bucket), and a pair is
kept only in the bucket holding its anchor day ``greatest(a.start, b.start)``, so
every overlapping pair is produced exactly once.

Zero-night and reversed stays still satisfy the formula when strictly inside
another stay, so each stay touches at least the bucket of its own start day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_DAYS = 7


def _bucket(day: Column, width: int) -> Column:
    return F.floor(day / F.lit(width)).cast("long")


def with_buckets(df: DataFrame, start: str, end: str, width: int = BUCKET_DAYS,
                 name: str = "_bucket") -> DataFrame:
    """One row per day bucket touched by ``[start, max(end, start + 1))``.

    Rows with a NULL bound touch no bucket and drop out.
    """
    first = F.unix_date(F.col(start))
    last = F.greatest(F.unix_date(F.col(end)), first + 1) - 1
    return df.withColumn(name, F.explode(F.sequence(_bucket(first, width), _bucket(last, width))))


def overlap_join(left: DataFrame, right: DataFrame, key: str,
                 left_span: tuple[str, str], right_span: tuple[str, str],
                 width: int = BUCKET_DAYS) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key`` where the two spans overlap.

    Column names other than ``key`` must differ between the two sides.  Each
    overlapping pair appears once.
    """
    ls, le = left_span
    rs, re = right_span
    lb = with_buckets(left, ls, le, width)
    rb = with_buckets(right, rs, re, width)
    anchor = _bucket(F.unix_date(F.greatest(F.col(ls), F.col(rs))), width)
    return (lb.join(rb, [key, "_bucket"], "inner")
            .filter((F.col(ls) < F.col(re)) & (F.col(le) > F.col(rs))
                    & (F.col("_bucket") == anchor))
            .drop("_bucket"))
