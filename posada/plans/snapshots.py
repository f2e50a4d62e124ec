"""Copy the operational tables into the lake as typed, key-range partitioned snapshots.

In production the source is the relational databases of the services, read over
JDBC in parallel key ranges (``snapshot_from_database``).  ``snapshot_tables`` is
the part shared by every source: cast to the declared schema, range-partition by
primary key so each output file covers one key range, and write Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.session import scratch_path
from posada.sources.schemas import KEYS, TABLES
from posada.sources.sinks import write_snapshot
from posada.sources.tables import read_jdbc_table, read_table

OPERATIONAL = ["usuarios", "habitaciones", "servicios", "reservas", "huesped_reserva",
               "consumo_servicio"]


def snapshot_tables(spark: SparkSession, readers: dict[str, Callable[[], DataFrame]],
                    out_dir: str, num_partitions: int | None = None) -> DataFrame:
    """Write each source table as a typed snapshot ``{out_dir}/{tabla}.parquet``.

    Rows are range-partitioned on the primary key into ``num_partitions`` files
    (the session's shuffle partitions by default).  Returns one row per table with
    the rows and files written, read back from the snapshots.
    """
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    summaries = []
    for name, read in readers.items():
        schema = TABLES[name]
        typed = read().select([F.col(f.name).cast(f.dataType).alias(f.name)
                               for f in schema.fields])
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        write_snapshot(typed.repartitionByRange(n, F.col(KEYS[name])), path)
        written = spark.read.parquet(path)
        summaries.append(written.agg(
            F.count(F.lit(1)).alias("filas"),
            F.count_distinct(F.col("_metadata.file_path")).alias("archivos"),
            F.min(KEYS[name]).alias("clave_min"), F.max(KEYS[name]).alias("clave_max"))
            .select(F.lit(name).alias("tabla"), "filas", "archivos", "clave_min", "clave_max"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def snapshot_from_database(spark: SparkSession, urls: dict[str, str], out_dir: str,
                           properties: dict[str, str] | None = None,
                           num_partitions: int = 64) -> DataFrame:
    """Snapshot the six tables from their databases (``urls`` maps table to JDBC URL).

    The key bounds of each table are read first (one row), then the table is read
    in ``num_partitions`` parallel key ranges.
    """
    readers = {}
    for name in OPERATIONAL:
        key = KEYS[name]
        bounds = spark.read.jdbc(
            urls[name], f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b",
            properties=properties or {}).first()
        lo, hi = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
        readers[name] = (lambda n=name, k=key, a=lo, b=hi: read_jdbc_table(
            spark, urls[n], n, k, a, b + 1, num_partitions, properties, TABLES[n]))
    return snapshot_tables(spark, readers, out_dir, num_partitions)


def snapshot_operational_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the six operational tables of a folder into a new lake folder."""
    readers = {name: (lambda n=name: read_table(spark, tables_dir, n, keep_password=True))
               for name in OPERATIONAL}
    return snapshot_tables(spark, readers, scratch_path(spark, "lake"))
