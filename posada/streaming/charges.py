"""Structured Streaming job over charge events.

Events arrive as JSON files (one object per line, nine fields) in an input folder.
Event time is parsed from the ``timestamp`` text as UTC; the watermark trails the
largest event time seen by one minute; events are counted in one-minute tumbling
windows, per service name and overall.  Four queries share the logic:

* closed service windows and closed activity windows, appended to Parquet once the
  watermark passes their end;
* live service totals and live activity totals, emitted in update mode after every
  micro-batch (changed windows only), each batch appended to a Parquet folder with
  its batch id, so the last value per window can be read back at any time.

Each query has its own checkpoint, so a stopped run resumes without losing or
recounting events.  The number of state partitions is fixed by
``spark.sql.shuffle.partitions`` at a query's first run and kept in its
checkpoint, so size it for the stream's peak rate before starting.

Lateness: an event is dropped when its window end is at or before the watermark, which is
the largest event time of all earlier micro-batches minus the delay.  With one file per
micro-batch that is the rule for arrivals, also when many files wait.  For rows that carry
their arrival time ``posada.streaming.arrivals`` keeps the rule however many come together.
The window functions take any DataFrame with the nine fields, batch or streaming, so the
same code recounts stored events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from posada.functions.expressions import event_time
from posada.sources.schemas import EVENTO

WINDOW = "1 minute"
DELAY = "1 minute"


def read_event_stream(spark: SparkSession, input_dir: str, fmt: str = "json",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch ``input_dir`` for event files with the declared nine-field schema.

    ``fmt='csv'`` reads CSV event files with a header, whose guest column is named
    ``id_huesped_reserva``; it is renamed to ``id_huesped``.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        return reader.schema(EVENTO).json(input_dir)
    if fmt == "csv":
        csv_schema = T.StructType([
            T.StructField("id_huesped_reserva" if f.name == "id_huesped" else f.name, f.dataType)
            for f in EVENTO.fields])
        return (reader.schema(csv_schema).option("header", True).csv(input_dir)
                .withColumnRenamed("id_huesped_reserva", "id_huesped"))
    raise ValueError(f"unsupported event format {fmt!r}")


def with_event_time(events: DataFrame, delay: str = DELAY) -> DataFrame:
    """Add ``evento_timestamp`` parsed from ``timestamp`` and, on a stream, the watermark.

    Rows whose time is unreadable get NULL and are counted in no window.
    """
    timed = events.withColumn("evento_timestamp", event_time("timestamp"))
    if events.isStreaming:
        timed = timed.withWatermark("evento_timestamp", delay)
    return timed


def service_windows(events: DataFrame, width: str = WINDOW) -> DataFrame:
    """Units and revenue per tumbling window and service name (exact text).

    Trusts the event's ``total``; revenue is rounded half-up to 2 places.
    """
    return (events.filter(F.col("evento_timestamp").isNotNull())
            .groupBy(F.window("evento_timestamp", width).alias("window"), "nombre_servicio")
            .agg(F.sum("cantidad").cast("long").alias("total_consumido"),
                 F.round(F.sum("total"), 2).alias("ingresos_generados")))


def activity_windows(events: DataFrame, width: str = WINDOW) -> DataFrame:
    """Event count and revenue per tumbling window; empty minutes give no row."""
    return (events.filter(F.col("evento_timestamp").isNotNull())
            .groupBy(F.window("evento_timestamp", width).alias("window"))
            .agg(F.count(F.lit(1)).alias("total_eventos"),
                 F.round(F.sum("total"), 2).alias("ingresos_totales")))


def write_closed_windows(agg: DataFrame, path: str, checkpoint: str, name: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append each window to Parquet once the watermark has passed its end."""
    writer = (agg.writeStream.queryName(name).outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_updates(agg: DataFrame, path: str, checkpoint: str, name: str,
                  available_now: bool = True, sink: str = "parquet") -> StreamingQuery:
    """Emit the windows changed by each micro-batch.

    ``sink='parquet'`` appends each batch under ``{path}/batch_id=N``; a retried
    batch rewrites its own partition, so replays after a failure do not duplicate
    rows.  ``'memory'`` keeps the updates in a table named ``name`` and
    ``'console'`` prints them, for watching a stream by hand.
    """
    def to_parquet(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = (agg.writeStream.queryName(name).outputMode("update")
              .option("checkpointLocation", checkpoint))
    if sink == "parquet":
        writer = writer.foreachBatch(to_parquet)
    elif sink in ("memory", "console"):
        writer = writer.format(sink)
    else:
        raise ValueError(f"unsupported sink {sink!r}")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_updates(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The last emitted value per key from a folder written by ``write_updates``."""
    emitted = spark.read.parquet(path)
    values = [c for c in emitted.columns if c not in keys and c != "batch_id"]
    latest = (emitted.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


ONE_STATEFUL_STEP = "spark.sql.streaming.statefulOperator.allowMultiple"
QUERY_NAMES = ("service_windows", "activity_windows", "live_service_totals",
               "live_activity_totals")


def run_charge_stream(spark: SparkSession, input_dir: str, output_dir: str,
                      checkpoint_dir: str, queries: tuple[str, ...] = QUERY_NAMES,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None,
                      fmt: str = "json") -> dict[str, StreamingQuery]:
    """Start the charge-stream queries over one input folder.

    Every query reads the folder itself and has its own checkpoint under
    ``checkpoint_dir`` and its own sink under ``output_dir``.  With
    ``available_now`` the call processes everything present and returns once all
    queries have stopped; otherwise it returns the running queries.
    """
    def timed() -> DataFrame:
        return with_event_time(read_event_stream(spark, input_dir, fmt, max_files_per_trigger))

    builders = {
        "service_windows": lambda: write_closed_windows(
            service_windows(timed()), f"{output_dir}/service_windows",
            f"{checkpoint_dir}/service_windows", "service_windows", available_now),
        "activity_windows": lambda: write_closed_windows(
            activity_windows(timed()), f"{output_dir}/activity_windows",
            f"{checkpoint_dir}/activity_windows", "activity_windows", available_now),
        "live_service_totals": lambda: write_updates(
            service_windows(timed()), f"{output_dir}/live_service_totals",
            f"{checkpoint_dir}/live_service_totals", "live_service_totals", available_now),
        "live_activity_totals": lambda: write_updates(
            activity_windows(timed()), f"{output_dir}/live_activity_totals",
            f"{checkpoint_dir}/live_activity_totals", "live_activity_totals", available_now),
    }
    # Each query has one stateful step.  Judged alone, it drops late events by the watermark
    # of the batch itself, also when many files wait; a query keeps the setting it started with.
    before = spark.conf.get(ONE_STATEFUL_STEP, None)
    spark.conf.set(ONE_STATEFUL_STEP, "false")
    try:
        started = {name: builders[name]() for name in queries}
    finally:
        if before is None:
            spark.conf.unset(ONE_STATEFUL_STEP)
        else:
            spark.conf.set(ONE_STATEFUL_STEP, before)
    if available_now:
        for query in started.values():
            query.awaitTermination()
    return started
