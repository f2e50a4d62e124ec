"""Writers: published reports, table snapshots and plain text lines.

Every writer replaces its target folder as a whole.  A snapshot is always written
to a new folder, never over the folder it was read from: Spark reads lazily, so
overwriting one's own input would destroy the rows still being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_report(df: DataFrame, path: str, order: list[str | Column] | None = None,
                 single_file: bool = True) -> None:
    """Replace ``path`` with the report as CSV with a header.

    With ``single_file`` the rows go to one part file in ``order`` (a monthly report
    has one row per month, so one file stays small).  Reports that grow with the
    data should pass ``single_file=False``; the parts are then range-sorted.
    """
    if single_file:
        out = df.coalesce(1)
        out = out.sortWithinPartitions(*order) if order else out
    else:
        out = df.orderBy(*order) if order else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with a Parquet snapshot of ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text_lines(df: DataFrame, path: str, column: str = "linea",
                     single_file: bool = True) -> None:
    """Replace ``path`` with plain text files holding one ``column`` value per line."""
    out = df.select(F.col(column).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write one JSON object per line (NULL fields omitted, as the event files carry them)."""
    df.write.mode(mode).json(path)
