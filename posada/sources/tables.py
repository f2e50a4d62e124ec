"""Readers: table snapshots, CSV reports, raw sales text, JDBC tables and recent Parquet parts."""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.sources import schemas


TABLE_NAMES = list(schemas.TABLES)


def read_table(spark: SparkSession, tables_dir: str, name: str,
               keep_password: bool = False) -> DataFrame:
    """Scan one Parquet snapshot ``{tables_dir}/{name}.parquet`` with its declared schema.

    Columns bind by name.  The users' password hash is dropped unless asked for:
    no report needs it.
    """
    df = spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir}/{name}.parquet")
    if name == "usuarios" and not keep_password:
        df = df.drop("password")
    return df


class Tables:
    """Lazily scanned snapshots of every table under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def read(self, name: str, keep_password: bool = False) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, keep_password)

    @cached_property
    def usuarios(self) -> DataFrame:
        return self.read("usuarios")

    @cached_property
    def habitaciones(self) -> DataFrame:
        return self.read("habitaciones")

    @cached_property
    def servicios(self) -> DataFrame:
        return self.read("servicios")

    @cached_property
    def reservas(self) -> DataFrame:
        return self.read("reservas")

    @cached_property
    def huesped_reserva(self) -> DataFrame:
        return self.read("huesped_reserva")

    @cached_property
    def consumo_servicio(self) -> DataFrame:
        return self.read("consumo_servicio")

    @cached_property
    def eventos_consumo(self) -> DataFrame:
        return self.read("eventos_consumo")

    @cached_property
    def ventas(self) -> DataFrame:
        return self.read("ventas")

    @cached_property
    def solicitudes(self) -> DataFrame:
        return self.read("solicitudes")

    @cached_property
    def bitacora_operaciones(self) -> DataFrame:
        return self.read("bitacora_operaciones")

    @cached_property
    def cambios_catalogo(self) -> DataFrame:
        return self.read("cambios_catalogo")


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed scan of CSV files with a header, binding columns by header name.

    Every field is read as text and converted with ``try_cast``, so an unparsable
    value becomes NULL instead of failing the scan.  A column of ``schema`` missing
    from the header is an error: silently reading NULLs would hide a broken export.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("enforceSchema", False).csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return raw.select([
        F.expr(f"try_cast(`{f.name}` as {f.dataType.simpleString()})").alias(f.name)
        for f in schema.fields
    ])


def read_report(spark: SparkSession, report_dir: str, schema: T.StructType) -> DataFrame:
    """Read every ``part-*.csv`` of a saved report; unreadable parts and lines are skipped.

    An absent folder, or one without parts, yields an empty frame of ``schema``.
    """
    reader = (spark.read.schema(schema).option("header", True)
              .option("mode", "DROPMALFORMED")
              .option("ignoreCorruptFiles", True)
              .option("pathGlobFilter", "part-*.csv"))
    try:
        return reader.csv(report_dir)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def union_parts(*parts: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; missing columns are NULL."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def read_sales_text(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``producto,precio,cantidad`` text lines, one ``linea`` per row."""
    return spark.read.text(path).withColumnRenamed("value", "linea")


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict[str, str] | None = None,
                    schema: T.StructType | None = None) -> DataFrame:
    """Full scan of an operational table, split into ``num_partitions`` key ranges.

    Each task reads one range of ``key`` over its own connection, so the copy runs
    in parallel.  With ``schema`` the columns are cast to the declared types.
    """
    df = spark.read.jdbc(url, table, column=key, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_sink(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows that a stream has committed to a Parquet sink folder.

    Reading the folder itself respects the sink's commit log, so files left by a failed
    batch do not count; in a folder without one, corrupt files are skipped.  A folder
    that does not exist yet (a stream that has written nothing) gives an empty frame.
    """
    try:
        return spark.read.schema(schema).option("ignoreCorruptFiles", True).parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
