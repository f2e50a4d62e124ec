"""Batch reconciliation of the charge stream over stored events.

The stream counts an event unless its window closed before the event arrived.
Stored events carry their arrival time ``llegada``; rows sharing one arrival
were delivered together, one arrival per micro-batch in arrival order.  The
watermark in force for an arrival is the largest readable event time of all
*earlier* arrivals minus the delay, and an event is dropped when its window end is
at or before that watermark.  A window is closed once its end is at or before the
largest event time of the whole stream minus the delay.

``stream_outcome`` applies these rules as a batch plan, so one can audit what the
stream dropped, rebuild its outputs from stored events and compare them with a
full recount that drops nothing.  The running maximum over arrivals is computed
with ``running_max``: arrivals are range-partitioned, each task scans its own
slice, and the maxima of earlier slices come from a window over one row per
slice, so no single task sees every arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.expressions import event_time
from posada.functions.numbering import running_max

DELAY_SECONDS = 60
WIDTH_SECONDS = 60


def minute_window(ts: str, width_seconds: int = WIDTH_SECONDS):
    """Tumbling window struct ``(start, end)`` of a timestamp, aligned to the epoch.

    Built from epoch microseconds rather than ``window()``, whose plan rewrite
    filters out rows with a NULL time; here such rows keep a NULL window.
    """
    width = int(width_seconds) * 1_000_000
    micros = F.unix_micros(F.col(ts))
    start = micros - F.pmod(micros, F.lit(width))
    return F.when(F.col(ts).isNotNull(), F.struct(
        F.timestamp_micros(start).alias("start"),
        F.timestamp_micros(start + F.lit(width)).alias("end")))


def _prior_max_per_arrival(timed: DataFrame) -> DataFrame:
    """``llegada`` and ``prior_max``: max event time over strictly earlier arrivals."""
    arrivals = (timed.filter(F.col("evento_timestamp").isNotNull())
                .groupBy("llegada").agg(F.max("evento_timestamp").alias("_mx")))
    return running_max(arrivals, F.col("_mx"), [F.col("llegada").asc()], name="prior_max") \
        .select("llegada", "prior_max")


def stream_outcome(eventos: DataFrame, delay_seconds: int = DELAY_SECONDS,
                   width_seconds: int = WIDTH_SECONDS) -> DataFrame:
    """Every stored event with its event time, window and what the stream did with it.

    Adds ``evento_timestamp``, ``window``, ``motivo`` ('sin_tiempo' for an unreadable
    time, 'tardio' for an event whose window had closed when it arrived, NULL when
    counted) and ``cerrada`` (the window is closed at the end of the stream).
    """
    timed = (eventos.withColumn("evento_timestamp", event_time("timestamp"))
             .withColumn("window", minute_window("evento_timestamp", width_seconds)))
    delay = F.expr(f"interval {int(delay_seconds)} seconds")
    watermarks = (_prior_max_per_arrival(timed)
                  .select("llegada", (F.col("prior_max") - delay).alias("_watermark")))
    stream_end = timed.agg(F.max("evento_timestamp").alias("_end"))
    # One row: the stream's last event time.
    out = (timed.join(watermarks, "llegada", "left").crossJoin(F.broadcast(stream_end)))
    late = F.coalesce(F.col("window.end") <= F.col("_watermark"), F.lit(False))
    return (out.withColumn("motivo", F.when(F.col("evento_timestamp").isNull(), F.lit("sin_tiempo"))
                           .when(late, F.lit("tardio")))
            .withColumn("cerrada", F.col("window.end") <= F.col("_end") - delay)
            .drop("_watermark", "_end"))


def _counted(eventos: DataFrame) -> DataFrame:
    return stream_outcome(eventos).filter(F.col("motivo").isNull())


def _service_agg(df: DataFrame) -> DataFrame:
    return (df.groupBy("window", "nombre_servicio")
            .agg(F.sum("cantidad").cast("long").alias("total_consumido"),
                 F.round(F.sum("total"), 2).alias("ingresos_generados")))


def _activity_agg(df: DataFrame) -> DataFrame:
    return (df.groupBy("window")
            .agg(F.count(F.lit(1)).alias("total_eventos"),
                 F.round(F.sum("total"), 2).alias("ingresos_totales")))


def stream_service_windows(eventos: DataFrame) -> DataFrame:
    """Closed service windows as the stream appends them."""
    return _service_agg(_counted(eventos).filter(F.col("cerrada")))


def stream_activity_windows(eventos: DataFrame) -> DataFrame:
    """Closed activity windows as the stream appends them."""
    return _activity_agg(_counted(eventos).filter(F.col("cerrada")))


def stream_live_service_totals(eventos: DataFrame) -> DataFrame:
    """Last emitted service totals per window, closed or still open."""
    return _service_agg(_counted(eventos))


def stream_live_activity_totals(eventos: DataFrame) -> DataFrame:
    """Last emitted activity totals per window, closed or still open."""
    return _activity_agg(_counted(eventos))


def _readable(eventos: DataFrame) -> DataFrame:
    return (eventos.withColumn("evento_timestamp", event_time("timestamp"))
            .filter(F.col("evento_timestamp").isNotNull())
            .withColumn("window", minute_window("evento_timestamp")))


def service_window_backfill(eventos: DataFrame) -> DataFrame:
    """Per-minute service totals over all stored events with a readable time, none dropped."""
    return _service_agg(_readable(eventos))


def activity_window_backfill(eventos: DataFrame) -> DataFrame:
    """Per-minute event counts and revenue over all stored events, none dropped."""
    return _activity_agg(_readable(eventos))


def dropped_event_audit(eventos: DataFrame) -> DataFrame:
    """Events the stream counts in no window, with the reason; repeats kept."""
    return (stream_outcome(eventos).filter(F.col("motivo").isNotNull())
            .select("llegada", "id_consumo", "timestamp", "motivo"))


def latest_window(windows: DataFrame) -> DataFrame:
    """Rows of the most recent window (largest ``window.end``), with ``window_end`` added."""
    with_end = windows.withColumn("window_end", F.col("window.end"))
    # One row: the largest window end.
    last = with_end.agg(F.max("window_end").alias("_last"))
    return (with_end.crossJoin(F.broadcast(last))
            .filter(F.col("window_end") == F.col("_last")).drop("_last"))


def latest_service_window(windows: DataFrame) -> DataFrame:
    """The newest closed minute's per-service totals, largest units first."""
    return latest_window(windows).orderBy(F.desc_nulls_last("total_consumido"),
                                          "nombre_servicio")


def latest_activity_window(windows: DataFrame) -> DataFrame:
    """The newest closed minute's event count and revenue."""
    return latest_window(windows)


# Shared SQL steps: readable event time, the watermark per arrival and the stream end.
_EVENT_CTES = r"""
WITH e AS (
  SELECT *, CASE WHEN regexp_matches(timestamp,
                   '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                 THEN TRY_CAST(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS et
  FROM eventos_consumo
), a AS (
  SELECT llegada, max(et) AS mx FROM e WHERE et IS NOT NULL GROUP BY 1
), w AS (
  SELECT llegada, max(mx) OVER (ORDER BY llegada ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 1 MINUTE AS wm FROM a
), x AS (
  SELECT e.*, time_bucket(INTERVAL 1 MINUTE, e.et) AS ws, w.wm,
         (SELECT max(et) FROM e) - INTERVAL 1 MINUTE AS closing
  FROM e LEFT JOIN w ON w.llegada = e.llegada
), counted AS (
  SELECT * FROM x WHERE et IS NOT NULL AND (wm IS NULL OR ws + INTERVAL 1 MINUTE > wm)
)
"""

STREAM_SERVICE_WINDOWS_SQL = _EVENT_CTES + """
SELECT {'start': ws, 'end': ws + INTERVAL 1 MINUTE} AS window, nombre_servicio,
       CAST(SUM(cantidad) AS BIGINT) AS total_consumido, round(SUM(total), 2) AS ingresos_generados
FROM counted WHERE ws + INTERVAL 1 MINUTE <= closing GROUP BY ws, nombre_servicio
"""

STREAM_ACTIVITY_WINDOWS_SQL = _EVENT_CTES + """
SELECT {'start': ws, 'end': ws + INTERVAL 1 MINUTE} AS window, COUNT(*) AS total_eventos,
       round(SUM(total), 2) AS ingresos_totales
FROM counted WHERE ws + INTERVAL 1 MINUTE <= closing GROUP BY ws
"""

STREAM_LIVE_SERVICE_TOTALS_SQL = _EVENT_CTES + """
SELECT {'start': ws, 'end': ws + INTERVAL 1 MINUTE} AS window, nombre_servicio,
       CAST(SUM(cantidad) AS BIGINT) AS total_consumido, round(SUM(total), 2) AS ingresos_generados
FROM counted GROUP BY ws, nombre_servicio
"""

STREAM_LIVE_ACTIVITY_TOTALS_SQL = _EVENT_CTES + """
SELECT {'start': ws, 'end': ws + INTERVAL 1 MINUTE} AS window, COUNT(*) AS total_eventos,
       round(SUM(total), 2) AS ingresos_totales
FROM counted GROUP BY ws
"""

SERVICE_WINDOW_BACKFILL_SQL = _EVENT_CTES + """
SELECT {'start': ws, 'end': ws + INTERVAL 1 MINUTE} AS window, nombre_servicio,
       CAST(SUM(cantidad) AS BIGINT) AS total_consumido, round(SUM(total), 2) AS ingresos_generados
FROM x WHERE et IS NOT NULL GROUP BY ws, nombre_servicio
"""

ACTIVITY_WINDOW_BACKFILL_SQL = _EVENT_CTES + """
SELECT {'start': ws, 'end': ws + INTERVAL 1 MINUTE} AS window, COUNT(*) AS total_eventos,
       round(SUM(total), 2) AS ingresos_totales
FROM x WHERE et IS NOT NULL GROUP BY ws
"""

DROPPED_EVENT_AUDIT_SQL = _EVENT_CTES + """
SELECT llegada, id_consumo, timestamp,
       CASE WHEN et IS NULL THEN 'sin_tiempo' ELSE 'tardio' END AS motivo
FROM x WHERE et IS NULL OR (wm IS NOT NULL AND ws + INTERVAL 1 MINUTE <= wm)
"""

LATEST_SERVICE_WINDOW_SQL = """
SELECT s."window", nombre_servicio, total_consumido, ingresos_generados,
       s."window".end AS window_end
FROM (""" + STREAM_SERVICE_WINDOWS_SQL + """) s
WHERE s."window".end = (SELECT max(t."window".end) FROM (""" + STREAM_SERVICE_WINDOWS_SQL + """) t)
"""

LATEST_ACTIVITY_WINDOW_SQL = """
SELECT s."window", total_eventos, ingresos_totales, s."window".end AS window_end
FROM (""" + STREAM_ACTIVITY_WINDOWS_SQL + """) s
WHERE s."window".end = (SELECT max(t."window".end) FROM (""" + STREAM_ACTIVITY_WINDOWS_SQL + """) t)
"""
