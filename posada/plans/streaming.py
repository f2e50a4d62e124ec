"""Charge-stream queries over stored events, and the jobs around the live stream.

The query functions rebuild what the stream outputs from the stored events with
the stream's own rules (``posada.streaming.reconcile``), recount without dropping
late events, and list what the stream dropped.  ``publish_latest_windows`` reads
the newest closed-window Parquet files of a running stream and replaces the
dashboard snapshots; ``replay_charges`` writes stored charges as event files into
a stream's input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.session import scratch_path
from posada.sources.schemas import EVENTOS_CONSUMO, SOLICITUDES
from posada.sources.sinks import write_json_lines, write_snapshot
from posada.sources.tables import Tables, read_sink
from posada.streaming import arrivals, front_desk, reconcile
from posada.streaming.folding import final_rows, fold_stream, stored_stream
from posada.streaming.replay import charges_to_events


def stream_service_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed per-minute service windows as the stream appends them."""
    return reconcile.stream_service_windows(Tables(spark, tables_dir).eventos_consumo)


def stream_activity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed per-minute activity windows as the stream appends them."""
    return reconcile.stream_activity_windows(Tables(spark, tables_dir).eventos_consumo)


def stream_live_service_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of the live per-minute service totals."""
    return reconcile.stream_live_service_totals(Tables(spark, tables_dir).eventos_consumo)


def stream_live_activity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of the live per-minute activity totals."""
    return reconcile.stream_live_activity_totals(Tables(spark, tables_dir).eventos_consumo)


def service_window_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute service recount with nothing dropped."""
    return reconcile.service_window_backfill(Tables(spark, tables_dir).eventos_consumo)


def activity_window_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute activity recount with nothing dropped."""
    return reconcile.activity_window_backfill(Tables(spark, tables_dir).eventos_consumo)


def dropped_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events the stream counts in no window, with the reason."""
    return reconcile.dropped_event_audit(Tables(spark, tables_dir).eventos_consumo)


def latest_service_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest closed minute's per-service totals."""
    return reconcile.latest_service_window(stream_service_windows(spark, tables_dir))


def latest_activity_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest closed minute's event count and revenue."""
    return reconcile.latest_activity_window(stream_activity_windows(spark, tables_dir))


def replay_charges_as_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored live charge lines as charge events."""
    return charges_to_events(Tables(spark, tables_dir).consumo_servicio)


def replay_charges(spark: SparkSession, tables_dir: str, input_dir: str) -> None:
    """Append the replayed events as JSON files into a stream's input folder."""
    write_json_lines(replay_charges_as_events(spark, tables_dir), input_dir)


_WINDOW = T.StructType([T.StructField("start", T.TimestampType()),
                        T.StructField("end", T.TimestampType())])
SERVICE_WINDOW_FILES = T.StructType([
    T.StructField("window", _WINDOW), T.StructField("nombre_servicio", T.StringType()),
    T.StructField("total_consumido", T.LongType()),
    T.StructField("ingresos_generados", T.DoubleType())])
ACTIVITY_WINDOW_FILES = T.StructType([
    T.StructField("window", _WINDOW), T.StructField("total_eventos", T.LongType()),
    T.StructField("ingresos_totales", T.DoubleType())])


def publish_latest_windows(spark: SparkSession, stream_output_dir: str,
                           snapshot_dir: str) -> dict[str, DataFrame]:
    """Replace the latest-window snapshots from the closed windows the stream has written.

    Every row of the latest minute is published, however many files it lies in; the
    service and activity snapshots take their own latest minute independently.
    """
    out = {}
    for name, schema, build in (
            ("service_windows", SERVICE_WINDOW_FILES, reconcile.latest_service_window),
            ("activity_windows", ACTIVITY_WINDOW_FILES, reconcile.latest_activity_window)):
        rows = read_sink(spark, f"{stream_output_dir}/{name}", schema)
        latest = build(rows)
        write_snapshot(latest, f"{snapshot_dir}/latest_{name}")
        out[name] = spark.read.parquet(f"{snapshot_dir}/latest_{name}")
    return out


#: The dashboard's snapshots: where their rows come from, and what their revenue is called.
SNAPSHOTS = {
    "servicios_top_actual": ("service_windows", SERVICE_WINDOW_FILES, reconcile.latest_service_window, "ingresos_generados"),
    "actividad_actual": ("activity_windows", ACTIVITY_WINDOW_FILES, reconcile.latest_activity_window, "ingresos_totales"),
}


def newest_day(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of a window folder's newest day; files of other days are not opened for them."""
    rows = final_rows(spark, folder, T.StructType([*schema.fields, T.StructField("dia", T.DateType())]))
    return rows.where(F.col("dia") == F.lit(rows.agg(F.max("dia")).first()[0]).cast("date")).select(schema.names)


def publish_stream_windows(spark: SparkSession, events_path: str, stream_dir: str, snapshot_dir: str) -> DataFrame:
    """Count the events that have arrived since the last run, then replace the latest-minute snapshots.

    ``events_path`` is a table of events with their arrival time.  Windows are appended under
    ``stream_dir`` once closed, whatever number of arrivals had queued up.  Returns a row per
    snapshot with the minute, rows and revenue it holds.
    """
    fold_stream(stored_stream(spark, events_path, EVENTOS_CONSUMO), stream_dir, arrivals.OPEN_WINDOWS, arrivals.fold_windows, "dia")
    published = None
    for name, (folder, schema, latest, revenue) in SNAPSHOTS.items():
        write_snapshot(latest(newest_day(spark, f"{stream_dir}/{folder}", schema)), f"{snapshot_dir}/{name}.parquet")
        row = spark.read.parquet(f"{snapshot_dir}/{name}.parquet").agg(
            F.lit(name).alias("instantanea"), F.max("window_end").alias("window_end"), F.count("*").alias("filas"), F.sum(revenue).alias("ingresos"))
        published = published.union(row) if published else row
    return published


PUBLISHED_WINDOWS_SQL = f"""
SELECT 'servicios_top_actual' AS instantanea, max(window_end) AS window_end, count(*) AS filas, sum(ingresos_generados) AS ingresos
FROM ({reconcile.LATEST_SERVICE_WINDOW_SQL})
UNION ALL
SELECT 'actividad_actual', max(window_end), count(*), sum(ingresos_totales) FROM ({reconcile.LATEST_ACTIVITY_WINDOW_SQL})
"""


def publish_arrived_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the charge stream over all stored arrivals and publish the latest closed minute."""
    folder = scratch_path(spark, "charge-windows")
    return publish_stream_windows(spark, f"{tables_dir}/eventos_consumo.parquet", folder, f"{folder}/snapshots")


def stream_guest_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed bursts of charge events per booking, as the stream writes them."""
    folder = scratch_path(spark, "guest-sessions")
    fold_stream(stored_stream(spark, f"{tables_dir}/eventos_consumo.parquet", EVENTOS_CONSUMO), folder, arrivals.OPEN_SESSIONS,
                arrivals.fold_sessions)
    return final_rows(spark, f"{folder}/sessions", T.StructType(arrivals.OPEN_SESSIONS.fields[:-1]))


def answer_booking_requests(tables: Tables, requests_path: str, desk_dir: str) -> DataFrame:
    """Answer the booking requests that have arrived in a table since the last run.

    ``tables`` are the bookings, people and rooms as stored when the desk opened; run it with
    the same ones again.  Answers, new bookings and the rooms' calendar lie under ``desk_dir``.
    Returns all answers given so far.
    """
    fold = front_desk.admit_arrivals(tables.reservas, tables.usuarios, tables.habitaciones)
    fold_stream(stored_stream(tables.spark, requests_path, SOLICITUDES), desk_dir, front_desk.CALENDAR, fold)
    return final_rows(tables.spark, f"{desk_dir}/respuestas", front_desk.ANSWERS)


def stream_booking_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers of the live front desk to all stored booking requests."""
    return answer_booking_requests(Tables(spark, tables_dir), f"{tables_dir}/solicitudes.parquet", scratch_path(spark, "front-desk"))
