"""Minute windows and activity sessions of charge events, judged by when each event arrived.

Both keep a table of what is still open (``posada.streaming.folding``).  An arrival, which is
all events with one ``llegada``, must reach the stream in one micro-batch, and later ones must
not come before earlier ones; how many come together makes no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.functions.expressions import event_time
from posada.streaming.folding import Folded
from posada.streaming.reconcile import DELAY_SECONDS, stream_outcome

OPEN_WINDOWS = T.StructType([
    T.StructField("window", T.StructType([T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())])),
    T.StructField("nombre_servicio", T.StringType()), T.StructField("eventos", T.LongType()),
    T.StructField("unidades", T.LongType()), T.StructField("ingresos", T.DoubleType()),
    T.StructField("visto", T.TimestampType())])
OPEN_SESSIONS = T.StructType([
    T.StructField("id_reserva", T.LongType()), T.StructField("inicio", T.TimestampType()), T.StructField("fin", T.TimestampType()),
    T.StructField("eventos", T.LongType()), T.StructField("importe", T.DoubleType()), T.StructField("visto", T.TimestampType())])

GAP_MINUTES = 30
#: How long before and after its event time an event may arrive to count for a session.
EARLY_MINUTES, LATE_MINUTES = 1, 60


def _minutes(n: int) -> Column:
    return F.make_dt_interval(mins=F.lit(n))


def _latest(rows: DataFrame, time: str, state: DataFrame) -> Column:
    """The latest time in the new rows or in the state, as a constant."""
    return F.lit(rows.agg(F.max(time).alias("t")).union(state.agg(F.max("visto"))).agg(F.max("t")).first()[0]).cast("timestamp")


def fold_windows(events: DataFrame, state: DataFrame) -> Folded:
    """Add new events to the open minutes, and close those that the watermark has passed.

    Final rows are ``service_windows`` and ``activity_windows``, each with the day ``dia``
    in which its minute ends.
    """
    delay = F.make_dt_interval(secs=F.lit(DELAY_SECONDS))
    judged = stream_outcome(events)
    seen = state.agg(F.max("visto").alias("seen"))
    # An event is also late when its minute had closed before any of these events came.
    in_time = judged.where("motivo IS NULL").crossJoin(F.broadcast(seen)).where(F.coalesce(F.col("window.end") > F.col("seen") - delay, F.lit(True)))
    new = in_time.groupBy("window", "nombre_servicio").agg(
        F.count("*").alias("eventos"), F.sum("cantidad").cast("long").alias("unidades"), F.sum("total").alias("ingresos"))
    latest = _latest(judged, "evento_timestamp", state)
    totals = (new.union(state.drop("visto")).groupBy("window", "nombre_servicio")
              .agg(*[F.sum(c).alias(c) for c in ("eventos", "unidades", "ingresos")]).withColumn("visto", latest).checkpoint())
    closed = F.col("window.end") <= F.col("visto") - delay
    day = F.to_date("window.end").alias("dia")
    done = totals.where(closed)
    services = done.select("window", "nombre_servicio", F.col("unidades").alias("total_consumido"),
                           F.round("ingresos", 2).alias("ingresos_generados"), day)
    activity = (done.groupBy("window").agg(F.sum("eventos").alias("total_eventos"), F.round(F.sum("ingresos"), 2).alias("ingresos_totales"))
                .select("*", day))
    return Folded(totals.where(~closed), {"service_windows": services, "activity_windows": activity})


def sessions(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join parts of sessions (``id_reserva``, ``inicio``, ``fin``, ``eventos``, ``importe``) that are close enough.

    Parts that begin in the same stretch of ``gap_minutes`` belong together in any case and
    are added up first, so a booking is never more rows than stretches of time.
    """
    figures = [F.min("inicio").alias("inicio"), F.max("fin").alias("fin"), F.sum("eventos").alias("eventos"), F.sum("importe").alias("importe")]
    stretch = F.floor(F.unix_micros("inicio") / (gap_minutes * 60_000_000)).alias("stretch")
    order = Window.partitionBy("id_reserva").orderBy("inicio")
    before = F.max("fin").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("inicio") > before + _minutes(gap_minutes), F.lit(True))
    return (parts.groupBy("id_reserva", stretch).agg(*figures).withColumn("starts", starts)
            .withColumn("session", F.count_if("starts").over(order)).groupBy("id_reserva", "session").agg(*figures).drop("session"))


def session_events(events: DataFrame) -> DataFrame:
    """Events that arrived soon enough to count for a session, as sessions of one event."""
    timed = events.withColumn("inicio", event_time("timestamp"))
    in_time = F.col("inicio").between(F.col("llegada") - _minutes(LATE_MINUTES), F.col("llegada") + _minutes(EARLY_MINUTES))
    return timed.where(in_time).select("id_reserva", "inicio", F.col("inicio").alias("fin"), F.lit(1).cast("long").alias("eventos"),
                                       F.col("total").alias("importe"))


def fold_sessions(events: DataFrame, state: DataFrame) -> Folded:
    """Add new events to the open sessions, and close those that no later event can reach."""
    new = session_events(events)
    joined = sessions(new.union(state.drop("visto"))).withColumn("visto", _latest(new, "fin", state)).checkpoint()
    closed = F.col("fin") <= F.col("visto") - _minutes(GAP_MINUTES + LATE_MINUTES + EARLY_MINUTES)
    return Folded(joined.where(~closed), {"sessions": joined.where(closed).drop("visto")})


STREAM_GUEST_SESSIONS_SQL = r"""
WITH timed AS (
  SELECT *, CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                 THEN TRY_CAST(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS t
  FROM eventos_consumo
), counted AS (
  SELECT * FROM timed WHERE t >= CAST(llegada AS TIMESTAMP) - INTERVAL 60 MINUTE AND t <= CAST(llegada AS TIMESTAMP) + INTERVAL 1 MINUTE
), marked AS (
  SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY id_reserva ORDER BY t) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM counted
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id_reserva ORDER BY t) AS session FROM marked
)
SELECT id_reserva, min(t) AS inicio, max(t) AS fin, count(*) AS eventos, sum(total) AS importe
FROM numbered GROUP BY id_reserva, session HAVING max(t) <= (SELECT max(t) FROM counted) - INTERVAL 91 MINUTE
"""
