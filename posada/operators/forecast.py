"""Forecast of daily check-ins from past stays and the bookings already made."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.expressions import is_live_booking

#: First and last month to forecast, each as it looked on its first day.
MONTHS = (dt.date(2025, 7, 1), dt.date(2026, 7, 1))
#: Days before a month from which its booking habits are learned.
LEARNED_DAYS = 180
_DAY_MICROS = 86_400_000_000


def arrivals_forecast(reservas: DataFrame, months: tuple[dt.date, dt.date] = MONTHS) -> DataFrame:
    """Expected live check-ins for each day of the months, as seen when its month begins (UTC).

    ``conocidas`` counts the bookings already made for the day.  ``previstas`` takes the share
    of them that usually isn't cancelled, and adds the live bookings that usually still come in
    for a day that is as far ahead.  Both habits are those of check-ins in the ``LEARNED_DAYS``
    before the month; the status of later stays is never used.  A booking without a creation
    time is never known in advance.  Without past stays the forecast is 0.

    Bookings are first counted per day of check-in and of creation, so everything after that
    depends on the length of the calendar and not on the number of bookings.
    """
    first, last = map(F.lit, months)
    month = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("mes")
    calendar = reservas.sparkSession.range(1).select(month)
    days = (calendar.select("mes", F.explode(F.sequence("mes", F.last_day("mes"))).alias("fecha"))
            .withColumn("ahead", F.datediff("fecha", "mes")))
    created = F.floor(F.unix_micros("fecha_creacion") / _DAY_MICROS).cast("int")
    counts = (reservas.groupBy(F.col("fecha_inicio").alias("fecha"), F.date_from_unix_date(created).alias("creada"))
              .agg(F.count("*").alias("n"), F.count_if(is_live_booking("estado")).alias("live")))

    known = (counts.join(F.broadcast(days), "fecha").where("creada < mes").groupBy("fecha").agg(F.sum("n").alias("conocidas")))
    # How far ahead a past stay was booked; beyond a month makes no difference here.
    lead = F.least(F.greatest(F.coalesce(F.datediff("fecha", "creada"), F.lit(0)), F.lit(0)), F.lit(31))
    learned = F.col("fecha").between(F.date_sub("mes", LEARNED_DAYS), F.date_sub("mes", 1))
    habits = (counts.join(F.broadcast(calendar), learned).groupBy("mes", lead.alias("lead"))
              .agg(F.sum("n").alias("n"), F.sum("live").alias("live")))
    still_to_come = F.sum(F.when(F.col("lead") <= F.col("ahead"), F.col("live")).otherwise(0)) / LEARNED_DAYS
    expected = (days.join(F.broadcast(habits), "mes").groupBy("fecha")
                .agg((F.sum("live") / F.sum("n")).alias("share"), still_to_come.alias("to_come")))
    conocidas = F.coalesce("conocidas", F.lit(0))
    return (days.join(known, "fecha", "left").join(expected, "fecha", "left")
            .select("fecha", conocidas.alias("conocidas"),
                    F.coalesce(conocidas * F.col("share") + F.col("to_come"), F.lit(0.0)).alias("previstas")))


ARRIVALS_FORECAST_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS fecha, CAST(date_trunc('month', d) AS DATE) AS mes
  FROM generate_series(DATE '2025-07-01', DATE '2026-07-31', INTERVAL 1 DAY) s(d)
), bookings AS (
  SELECT fecha_inicio, CAST(fecha_creacion AS TIMESTAMP) AS made, estado IS NOT NULL AND estado <> 'cancelada' AS live FROM reservas
)
SELECT fecha, known AS conocidas,
       coalesce(known * (SELECT avg(CAST(live AS INTEGER)) FROM bookings WHERE fecha_inicio >= mes - 180 AND fecha_inicio < mes)
         + (SELECT count(*) FROM bookings WHERE fecha_inicio >= mes - 180 AND fecha_inicio < mes AND live
            AND (made IS NULL OR made >= fecha_inicio - CAST(fecha - mes AS INTEGER))) / 180, 0) AS previstas
FROM (SELECT *, (SELECT count(*) FROM bookings WHERE fecha_inicio = fecha AND made < mes) AS known FROM days)
"""
