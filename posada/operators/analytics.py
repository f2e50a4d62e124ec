"""Occupancy in room-nights, approximate distinct guests and stay-length percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.functions.expressions import half_up_ratio, is_live_booking, nights, period
from posada.operators.reports import guest_listings, live_bookings

#: The logarithm of a guest sketch's number of registers.
SKETCH_SIZE = 14


def _nights_per_month(stays: DataFrame, keep: list[str]) -> DataFrame:
    """Split stays ``[fecha_inicio, fecha_fin)`` over calendar months.

    One row per (stay, month), not per night, so a stay of years costs a few dozen
    rows: ``keep`` columns, ``anio``, ``mes``, the stay's nights in that month
    ``n`` and the month's length ``dias``.  Stays without nights give no row.
    """
    months = (stays.filter(F.col("fecha_fin") > F.col("fecha_inicio"))
              .withColumn("mes_inicio", F.explode(F.sequence(
                  F.trunc("fecha_inicio", "month"), F.trunc(F.date_sub("fecha_fin", 1), "month"),
                  F.expr("interval 1 month")))))
    month_end = F.add_months(F.col("mes_inicio"), 1)
    return months.select(
        *keep, *period("mes_inicio"),
        F.datediff(F.least(F.col("fecha_fin"), month_end),
                   F.greatest(F.col("fecha_inicio"), F.col("mes_inicio"))).alias("n"),
        F.dayofmonth(F.last_day("mes_inicio")).alias("dias"))


def room_nights_by_month(reservas: DataFrame, habitaciones: DataFrame) -> DataFrame:
    """Monthly occupancy in booked room-nights over available room-nights.

    Each live stay of an existing room is split over the calendar months its nights
    fall in.  Overlapping stays of one room both count.  Available nights are room
    rows times the days of the month.
    """
    rooms = habitaciones.select(F.col("id").alias("id_habitacion"))
    stays = (live_bookings(reservas).join(rooms, "id_habitacion", "left_semi")
             .select("id_habitacion", "fecha_inicio", "fecha_fin"))
    spread = _nights_per_month(stays, ["id_habitacion"])
    per_month = (spread.groupBy("anio", "mes", "dias")
                 .agg(F.sum("n").cast("long").alias("noches_ocupadas"),
                      F.count_distinct("id_habitacion").alias("habitaciones_usadas")))
    total = habitaciones.agg(F.count(F.lit(1)).alias("_rooms"))
    return (per_month.crossJoin(F.broadcast(total))
            .withColumn("noches_disponibles", (F.col("_rooms") * F.col("dias")).cast("long"))
            .select("anio", "mes", "noches_ocupadas", "habitaciones_usadas", "noches_disponibles",
                    half_up_ratio("noches_ocupadas", "noches_disponibles")
                    .alias("ocupacion_noches")))


def room_nights_by_type(reservas: DataFrame, habitaciones: DataFrame) -> DataFrame:
    """Monthly room-night occupancy per room type (exact text).

    Booked nights of live stays in rooms of the type over the type's room rows
    times the days of the month.
    """
    rooms = habitaciones.select(F.col("id").alias("id_habitacion"), "tipo")
    stays = (live_bookings(reservas).join(rooms, "id_habitacion", "inner")
             .select("tipo", "fecha_inicio", "fecha_fin"))
    per_type = (_nights_per_month(stays, ["tipo"]).groupBy("anio", "mes", "tipo", "dias")
                .agg(F.sum("n").cast("long").alias("noches_ocupadas")))
    # One row per room type: a dimension-sized aggregate.
    type_rooms = habitaciones.groupBy("tipo").agg(F.count(F.lit(1)).alias("_rooms"))
    return (per_type.join(type_rooms, "tipo", "inner")
            .withColumn("noches_disponibles", (F.col("_rooms") * F.col("dias")).cast("long"))
            .select("anio", "mes", "tipo", "noches_ocupadas", "noches_disponibles",
                    half_up_ratio("noches_ocupadas", "noches_disponibles")
                    .alias("ocupacion_noches")))


ROOM_NIGHTS_BY_TYPE_SQL = """
WITH s AS (
  SELECT h.tipo, r.fecha_inicio, r.fecha_fin FROM reservas r JOIN habitaciones h
    ON h.id = r.id_habitacion
  WHERE r.estado IS NOT NULL AND r.estado <> 'cancelada' AND r.fecha_fin > r.fecha_inicio
), n AS (
  SELECT s.tipo, CAST(d AS DATE) AS noche
  FROM s, unnest(generate_series(CAST(s.fecha_inicio AS TIMESTAMP),
                                 CAST(s.fecha_fin AS TIMESTAMP) - INTERVAL 1 DAY,
                                 INTERVAL 1 DAY)) AS t(d)
), m AS (
  SELECT CAST(year(noche) AS INTEGER) AS anio, CAST(month(noche) AS INTEGER) AS mes, tipo,
         COUNT(*) AS noches_ocupadas, MAX(day(last_day(noche))) AS dias
  FROM n GROUP BY 1, 2, 3
), k AS (SELECT tipo, COUNT(*) AS rooms FROM habitaciones GROUP BY 1)
SELECT m.anio, m.mes, m.tipo, m.noches_ocupadas, k.rooms * m.dias AS noches_disponibles,
       CAST((20000 * m.noches_ocupadas + k.rooms * m.dias) // (2 * k.rooms * m.dias) AS DOUBLE) / 100
         AS ocupacion_noches
FROM m JOIN k ON k.tipo = m.tipo
"""


ROOM_NIGHTS_BY_MONTH_SQL = """
WITH s AS (
  SELECT r.id_reserva, r.id_habitacion, r.fecha_inicio, r.fecha_fin FROM reservas r
  WHERE r.estado IS NOT NULL AND r.estado <> 'cancelada'
    AND r.id_habitacion IN (SELECT id FROM habitaciones) AND r.fecha_fin > r.fecha_inicio
), n AS (
  SELECT s.id_habitacion, CAST(d AS DATE) AS noche
  FROM s, unnest(generate_series(CAST(s.fecha_inicio AS TIMESTAMP),
                                 CAST(s.fecha_fin AS TIMESTAMP) - INTERVAL 1 DAY,
                                 INTERVAL 1 DAY)) AS t(d)
), m AS (
  SELECT CAST(year(noche) AS INTEGER) AS anio, CAST(month(noche) AS INTEGER) AS mes,
         COUNT(*) AS noches_ocupadas, COUNT(DISTINCT id_habitacion) AS habitaciones_usadas,
         MAX(day(last_day(noche))) AS dias
  FROM n GROUP BY 1, 2
)
SELECT anio, mes, noches_ocupadas, habitaciones_usadas,
       (SELECT COUNT(*) FROM habitaciones) * dias AS noches_disponibles,
       CAST((20000 * noches_ocupadas + (SELECT COUNT(*) FROM habitaciones) * dias)
            // (2 * (SELECT COUNT(*) FROM habitaciones) * dias) AS DOUBLE) / 100 AS ocupacion_noches
FROM m ORDER BY 1, 2
"""


def approx_distinct_guests_by_month(reservas: DataFrame, huesped_reserva: DataFrame,
                                    log_registers: int = 14) -> DataFrame:
    """Estimated distinct people on live bookings per check-in month (HyperLogLog).

    Holders and companions alike, whether or not the user still exists.  With 2**14
    registers the relative standard deviation is below 1%, so a 5% error is more than
    five deviations away; the sketch lists the values of small months themselves.
    """
    return (guest_listings(reservas, huesped_reserva)
            .groupBy("anio", "mes")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id_cliente", log_registers)).alias("huespedes_distintos")))


APPROX_DISTINCT_GUESTS_BY_MONTH_SQL = """
SELECT CAST(year(r.fecha_inicio) AS INTEGER) AS anio, CAST(month(r.fecha_inicio) AS INTEGER) AS mes,
       COUNT(DISTINCT g.id_cliente) AS huespedes_distintos
FROM reservas r JOIN huesped_reserva g ON g.id_reserva = r.id_reserva
WHERE r.estado IS NOT NULL AND r.estado <> 'cancelada'
GROUP BY 1, 2 ORDER BY 1, 2
"""


def monthly_guest_sketches(reservas: DataFrame, huesped_reserva: DataFrame) -> DataFrame:
    """``mes`` (its first day) and ``resumen``, a sketch of the people who stayed in that month.

    A sketch takes at most some ten kilobytes however many people it stands for, and
    sketches of several months can be joined.
    """
    month = F.make_date("anio", "mes", F.lit(1)).alias("mes")
    return (guest_listings(reservas, huesped_reserva).select(month, "id_cliente").where("mes IS NOT NULL")
            .groupBy("mes").agg(F.hll_sketch_agg("id_cliente", SKETCH_SIZE).alias("resumen")))


def distinct_guests_by_period(sketches: DataFrame) -> DataFrame:
    """About how many different people stayed in each range of months, from the months' sketches alone.

    The standard error is 0.8%.  Months are few, so pairs of them are too.
    """
    later = sketches.select(F.col("mes").alias("hasta"), "resumen")
    since = Window.partitionBy("desde").orderBy("hasta")
    return (sketches.select(F.col("mes").alias("desde")).join(later, F.col("desde") <= F.col("hasta"))
            .select("desde", "hasta", F.hll_sketch_estimate(F.hll_union_agg("resumen").over(since)).alias("huespedes_distintos")))


def stay_length_quantiles(reservas: DataFrame, habitaciones: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of nights per room type (exact text).

    ``percentile_approx`` keeps a bounded sketch per group, returns values that
    occur in the group and has rank error ``1 / accuracy`` (0.01% by default).
    """
    rooms = habitaciones.select(F.col("id").alias("id_habitacion"), "tipo")
    stays = (reservas.filter(is_live_booking("estado")).join(rooms, "id_habitacion", "inner")
             .select("tipo", nights().alias("noches")))
    q = F.percentile_approx("noches", [0.5, 0.9, 0.99], accuracy)
    return (stays.groupBy("tipo").agg(F.count(F.lit(1)).alias("reservas"), q.alias("q"))
            .select("tipo", "reservas", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))
