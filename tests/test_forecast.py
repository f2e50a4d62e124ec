"""The check-in forecast: what it may know, and how much better it is than a flat one."""

import datetime as dt
from statistics import mean

from pyspark.sql import functions as F

from posada.functions.expressions import is_live_booking
from posada.operators.forecast import arrivals_forecast
from posada.sources.tables import Tables
from tests.compare import data_dir


def forecast(bookings):
    return {r.fecha: (r.conocidas, r.previstas) for r in arrivals_forecast(bookings).collect()}


def test_forecast_beats_a_flat_one(spark):
    bookings = Tables(spark, data_dir("sf0.01")).reservas
    live = {r.fecha_inicio: r["count"] for r in bookings.where(is_live_booking("estado")).groupBy("fecha_inicio").count().collect()}
    errors, flat_errors = [], []
    for day, (_, expected) in forecast(bookings).items():
        if day < dt.date(2026, 7, 1):
            flat = mean(live.get(day.replace(day=1) - dt.timedelta(k), 0) for k in range(1, 181))
            errors.append(abs(expected - live.get(day, 0)))
            flat_errors.append(abs(flat - live.get(day, 0)))
    assert len(errors) == 365 and mean(errors) <= 0.85 * mean(flat_errors)


def test_later_bookings_and_their_fate_change_nothing(spark):
    bookings = Tables(spark, data_dir("sf0.01")).reservas
    month = F.lit(dt.date(2026, 3, 1))
    ahead = F.col("fecha_inicio") >= month
    unknown = ahead & ~F.coalesce(F.col("fecha_creacion") < month.cast("timestamp"), F.lit(False))
    seen_then = (bookings.where(~unknown).withColumn("estado", F.when(~ahead, F.col("estado")))
                 .withColumn("precio_total", F.when(~ahead, F.col("precio_total"))))
    before, after = forecast(bookings), forecast(seen_then)
    march = [day for day in before if (day.year, day.month) == (2026, 3)]
    assert len(march) == 31 and all(before[day] == after[day] for day in march)


def test_no_bookings(spark):
    rows = forecast(Tables(spark, data_dir("sf0.001")).reservas.limit(0))
    assert len(rows) == 396 and set(rows.values()) == {(0, 0.0)}
