"""The eight monthly reports.

Month always means ``(anio, mes)`` of the booking's check-in date ``fecha_inicio``;
a charge takes its booking's month, not its own date.  Each report starts with
``anio, mes``; rows come unordered and the report writer sorts them.  Joins to
large tables aggregate first (per booking, per month) so the shuffle carries one
row per key instead of one per charge line, and hot keys
(a house booking with a tenth of all charges) collapse in the map-side partial
aggregate.  Joins are left to the planner, whose broadcast threshold is the size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.functions.expressions import (
    half_up_ratio,
    is_live_booking,
    is_live_charge,
    line_amount,
    money,
    nights,
    period,
    utc_period,
)
from posada.functions.numbering import top_n_per_group


def live_bookings(reservas: DataFrame) -> DataFrame:
    """Bookings whose status is not NULL and not exactly 'cancelada'."""
    return reservas.filter(is_live_booking("estado"))


def live_charges(consumo: DataFrame) -> DataFrame:
    """Charge lines with ``anulado = 0``."""
    return consumo.filter(is_live_charge("anulado"))


def monthly_reservations(reservas: DataFrame) -> DataFrame:
    """Bookings per check-in month, every status counted (cancelled and NULL included)."""
    return (reservas.groupBy(*period("fecha_inicio"))
            .agg(F.count(F.lit(1)).alias("total_reservas")))


MONTHLY_RESERVATIONS_SQL = """
SELECT CAST(year(fecha_inicio) AS INTEGER) AS anio, CAST(month(fecha_inicio) AS INTEGER) AS mes,
       COUNT(*) AS total_reservas
FROM reservas GROUP BY 1, 2 ORDER BY 1, 2
"""


def cancellation_rate(reservas: DataFrame) -> DataFrame:
    """Monthly share of bookings whose status is exactly 'cancelada'.

    Other spellings and NULL count in the total only.  The rate is
    ``100 * cancelled / total`` rounded half-up to 2 places on the exact fraction.
    """
    agg = (reservas.groupBy(*period("fecha_inicio"))
           .agg(F.count(F.lit(1)).alias("total_reservas"),
                F.count_if(F.col("estado") == "cancelada").alias("reservas_canceladas")))
    return (agg.withColumn("tasa_cancelacion",
                           half_up_ratio("reservas_canceladas", "total_reservas")))


CANCELLATION_RATE_SQL = """
SELECT anio, mes, total_reservas, reservas_canceladas,
       CAST((20000 * reservas_canceladas + total_reservas) // (2 * total_reservas) AS DOUBLE) / 100
         AS tasa_cancelacion
FROM (
  SELECT CAST(year(fecha_inicio) AS INTEGER) AS anio, CAST(month(fecha_inicio) AS INTEGER) AS mes,
         COUNT(*) AS total_reservas,
         COUNT(*) FILTER (WHERE estado = 'cancelada') AS reservas_canceladas
  FROM reservas GROUP BY 1, 2
) ORDER BY 1, 2
"""


def monthly_occupancy(reservas: DataFrame, habitaciones: DataFrame) -> DataFrame:
    """Distinct rooms with a live check-in per month, as a percentage of all room rows.

    Measures check-ins, not room-nights: rooms in maintenance stay in the
    denominator and unknown room ids count, so it can exceed 100.  NULL when the
    room table is empty.
    """
    occupied = (live_bookings(reservas)
                .select(*period("fecha_inicio"), "id_habitacion")
                .groupBy("anio", "mes")
                .agg(F.count_distinct("id_habitacion").alias("habitaciones_ocupadas")))
    # One row, so broadcasting it is free whatever the data size.
    total = habitaciones.agg(F.count(F.lit(1)).alias("total_habitaciones"))
    return (occupied.crossJoin(F.broadcast(total))
            .withColumn("ocupacion_porcentaje",
                        half_up_ratio("habitaciones_ocupadas", "total_habitaciones")))


MONTHLY_OCCUPANCY_SQL = """
WITH occ AS (
  SELECT CAST(year(fecha_inicio) AS INTEGER) AS anio, CAST(month(fecha_inicio) AS INTEGER) AS mes,
         COUNT(DISTINCT id_habitacion) AS habitaciones_ocupadas
  FROM reservas WHERE estado IS NOT NULL AND estado <> 'cancelada' GROUP BY 1, 2
), tot AS (SELECT COUNT(*) AS total_habitaciones FROM habitaciones)
SELECT anio, mes, habitaciones_ocupadas, total_habitaciones,
       CASE WHEN total_habitaciones = 0 THEN NULL ELSE
       CAST((20000 * habitaciones_ocupadas + total_habitaciones) // (2 * total_habitaciones) AS DOUBLE) / 100
       END AS ocupacion_porcentaje
FROM occ CROSS JOIN tot ORDER BY 1, 2
"""


def service_amount_per_booking(consumo: DataFrame, unpaid_only: bool = False) -> DataFrame:
    """Exact sum of ``precio_aplicado * cantidad`` over live lines, one row per booking.

    NULL quantities add nothing.  With ``unpaid_only`` only lines with ``pagado = 0``
    count.  Aggregating before any join keeps the shuffle to one row per booking.
    """
    lines = live_charges(consumo)
    if unpaid_only:
        lines = lines.filter(F.col("pagado").isNotNull() & (F.col("pagado") == 0))
    return (lines.groupBy("id_reserva")
            .agg(F.sum(line_amount()).alias("importe_servicios")))


def monthly_revenue(reservas: DataFrame, consumo: DataFrame) -> DataFrame:
    """Monthly room revenue and live service revenue of live bookings, and their sum.

    ``ingresos_reservas`` sums the stored ``precio_total`` (NULL as 0) of the
    month's live bookings; ``ingresos_servicios`` sums live charge lines of those
    bookings, ``pagado`` ignored.  Charges of cancelled or missing bookings are
    left out.  Sums are exact decimals.
    """
    bookings = live_bookings(reservas).select(
        "id_reserva", *period("fecha_inicio"),
        F.coalesce(F.col("precio_total"), F.lit(0).cast("decimal(10,2)")).alias("precio_total"))
    services = service_amount_per_booking(consumo)
    joined = bookings.join(services, "id_reserva", "left")
    agg = (joined.groupBy("anio", "mes")
           .agg(F.sum("precio_total").alias("r"),
                F.coalesce(F.sum("importe_servicios"), F.lit(0)).alias("s")))
    return (agg.select("anio", "mes",
                       money("r").alias("ingresos_reservas"),
                       money("s").alias("ingresos_servicios"),
                       money(F.col("r") + F.col("s")).alias("ingresos_totales")))


MONTHLY_REVENUE_SQL = """
WITH b AS (
  SELECT id_reserva, CAST(year(fecha_inicio) AS INTEGER) AS anio,
         CAST(month(fecha_inicio) AS INTEGER) AS mes, COALESCE(precio_total, 0) AS precio_total
  FROM reservas WHERE estado IS NOT NULL AND estado <> 'cancelada'
), r AS (SELECT anio, mes, SUM(precio_total) AS r FROM b GROUP BY 1, 2),
s AS (
  SELECT b.anio, b.mes, SUM(c.precio_aplicado * c.cantidad) AS s
  FROM consumo_servicio c JOIN b ON c.id_reserva = b.id_reserva
  WHERE c.anulado = 0 GROUP BY 1, 2
)
SELECT COALESCE(r.anio, s.anio) AS anio, COALESCE(r.mes, s.mes) AS mes,
       CAST(COALESCE(r.r, 0) AS DOUBLE) AS ingresos_reservas,
       CAST(COALESCE(s.s, 0) AS DOUBLE) AS ingresos_servicios,
       CAST(COALESCE(r.r, 0) + COALESCE(s.s, 0) AS DOUBLE) AS ingresos_totales
FROM r FULL OUTER JOIN s ON r.anio = s.anio AND r.mes = s.mes
ORDER BY 1, 2
"""


def popular_rooms(reservas: DataFrame, habitaciones: DataFrame) -> DataFrame:
    """Live bookings per month and room with the room's current details, most booked first.

    Bookings of rooms missing from the room table are dropped.  Aggregates before
    joining the room dimension.
    """
    counts = (live_bookings(reservas)
              .groupBy(*period("fecha_inicio"), "id_habitacion")
              .agg(F.count(F.lit(1)).alias("total_reservas")))
    rooms = habitaciones.select(F.col("id").alias("id_habitacion"), "numero_habitacion",
                                "tipo", "piso", "capacidad", "precio")
    return (counts.join(rooms, "id_habitacion", "inner")
            .select("anio", "mes", "numero_habitacion", "tipo", "piso", "capacidad",
                    F.col("precio").cast("double").alias("precio"), "total_reservas"))


POPULAR_ROOMS_SQL = """
SELECT CAST(year(r.fecha_inicio) AS INTEGER) AS anio, CAST(month(r.fecha_inicio) AS INTEGER) AS mes,
       h.numero_habitacion, h.tipo, h.piso, h.capacidad, CAST(h.precio AS DOUBLE) AS precio,
       COUNT(*) AS total_reservas
FROM reservas r JOIN habitaciones h ON r.id_habitacion = h.id
WHERE r.estado IS NOT NULL AND r.estado <> 'cancelada'
GROUP BY 1, 2, 3, 4, 5, 6, 7
ORDER BY 1, 2, total_reservas DESC, 3
"""


def guest_listings(reservas: DataFrame, huesped_reserva: DataFrame) -> DataFrame:
    """Guest rows of live bookings with the booking's month and nights.

    The person is the guest row's ``id_cliente``, so companions count; a person
    listed twice on one booking gives two rows.
    """
    bookings = live_bookings(reservas).select(
        "id_reserva", *period("fecha_inicio"), nights().alias("noches"))
    return huesped_reserva.select("id_reserva", "id_cliente").join(bookings, "id_reserva", "inner")


def frequent_guests(reservas: DataFrame, huesped_reserva: DataFrame,
                    usuarios: DataFrame) -> DataFrame:
    """Per month and person, the number of live-booking guest listings, with name and role.

    Rows without a matching user are dropped; no threshold, no ``activo`` filter.
    Counts per (month, person) before joining the users.
    """
    counts = (guest_listings(reservas, huesped_reserva)
              .groupBy("anio", "mes", "id_cliente")
              .agg(F.count(F.lit(1)).alias("total_estadias")))
    users = usuarios.select(F.col("id").alias("id_cliente"), "nombre_completo", "rol")
    return (counts.join(users, "id_cliente", "inner")
            .select("anio", "mes", F.col("id_cliente").alias("id"), "nombre_completo", "rol",
                    "total_estadias"))


FREQUENT_GUESTS_SQL = """
SELECT CAST(year(r.fecha_inicio) AS INTEGER) AS anio, CAST(month(r.fecha_inicio) AS INTEGER) AS mes,
       u.id, u.nombre_completo, u.rol, COUNT(*) AS total_estadias
FROM reservas r JOIN huesped_reserva g ON g.id_reserva = r.id_reserva
JOIN usuarios u ON u.id = g.id_cliente
WHERE r.estado IS NOT NULL AND r.estado <> 'cancelada'
GROUP BY 1, 2, 3, 4, 5 ORDER BY 1, 2, total_estadias DESC, 3
"""


def guest_retention_cohorts(reservas: DataFrame, huesped_reserva: DataFrame, usuarios: DataFrame) -> DataFrame:
    """How many guests stay again, by the month of their first stay and the months since.

    Stays are those of ``frequent_guests``.  Each person is reduced to the set of months with
    a stay, so a person listed very often weighs no more than any other.
    """
    month = (F.col("anio") * 12 + F.col("mes") - 1).alias("month")
    people = (guest_listings(reservas, huesped_reserva).select("id_cliente", month)
              .groupBy("id_cliente").agg(F.collect_set("month").alias("months"))
              .join(usuarios.select(F.col("id").alias("id_cliente")), "id_cliente", "left_semi"))
    active = (people.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("meses_despues"))
              .agg(F.count("*").alias("personas_activas")))
    # One row per cohort and month: everyone is active in the first month.
    size = F.max("personas_activas").over(Window.partitionBy("first"))
    return (active.withColumn("personas_cohorte", size)
            .select(F.floor(F.col("first") / 12).cast("int").alias("anio"), (F.col("first") % 12 + 1).cast("int").alias("mes"),
                    F.col("meses_despues").cast("int").alias("meses_despues"), "personas_cohorte", "personas_activas",
                    half_up_ratio("personas_activas", "personas_cohorte").alias("retencion")))


GUEST_RETENTION_COHORTS_SQL = """
WITH stays AS (
  SELECT DISTINCT g.id_cliente, date_trunc('month', r.fecha_inicio) AS month
  FROM huesped_reserva g JOIN reservas r ON r.id_reserva = g.id_reserva
  WHERE r.estado IS NOT NULL AND r.estado <> 'cancelada' AND g.id_cliente IN (SELECT id FROM usuarios)
), cohorts AS (
  SELECT id_cliente, min(month) AS first FROM stays GROUP BY 1
), sizes AS (
  SELECT first, count(*) AS n FROM cohorts GROUP BY 1
)
SELECT CAST(year(first) AS INTEGER) AS anio, CAST(month(first) AS INTEGER) AS mes,
       CAST(date_diff('month', first, month) AS INTEGER) AS meses_despues, n AS personas_cohorte, count(*) AS personas_activas,
       CAST((20000 * count(*) + n) // (2 * n) AS DOUBLE) / 100 AS retencion
FROM stays JOIN cohorts USING (id_cliente) JOIN sizes USING (first) GROUP BY first, month, n
"""


def visit_frequency(reservas: DataFrame, huesped_reserva: DataFrame,
                    usuarios: DataFrame) -> DataFrame:
    """Per month and person: listings, distinct live bookings and mean nights (2 places).

    Repeated guest rows weight the mean.  Two aggregation levels (per booking, then
    per person) give the distinct count without an expand of the input.
    """
    per_booking = (guest_listings(reservas, huesped_reserva)
                   .groupBy("anio", "mes", "id_cliente", "id_reserva")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("noches").alias("noches")))
    per_person = (per_booking.groupBy("anio", "mes", "id_cliente")
                  .agg(F.sum("n").alias("total_visitas"),
                       F.count(F.lit(1)).alias("reservas_distintas"),
                       F.sum("noches").alias("noches")))
    users = usuarios.select(F.col("id").alias("id_cliente"), "nombre_completo")
    return (per_person.join(users, "id_cliente", "inner")
            .select("anio", "mes", F.col("id_cliente").alias("id"), "nombre_completo",
                    "total_visitas", "reservas_distintas",
                    half_up_ratio("noches", "total_visitas", factor=1)
                    .alias("promedio_dias_estadia")))


VISIT_FREQUENCY_SQL = """
WITH j AS (
  SELECT CAST(year(r.fecha_inicio) AS INTEGER) AS anio, CAST(month(r.fecha_inicio) AS INTEGER) AS mes,
         u.id, u.nombre_completo, r.id_reserva,
         CAST(r.fecha_fin - r.fecha_inicio AS BIGINT) AS noches
  FROM reservas r JOIN huesped_reserva g ON g.id_reserva = r.id_reserva
  JOIN usuarios u ON u.id = g.id_cliente
  WHERE r.estado IS NOT NULL AND r.estado <> 'cancelada'
), a AS (
  SELECT anio, mes, id, nombre_completo, COUNT(*) AS total_visitas,
         COUNT(DISTINCT id_reserva) AS reservas_distintas, SUM(noches) AS s
  FROM j GROUP BY 1, 2, 3, 4
)
SELECT anio, mes, id, nombre_completo, total_visitas, reservas_distintas,
       sign(s) * CAST((200 * abs(s) + total_visitas) // (2 * total_visitas) AS DOUBLE) / 100
         AS promedio_dias_estadia
FROM a ORDER BY 1, 2, total_visitas DESC, 3
"""


def monthly_top_services(consumo: DataFrame, reservas: DataFrame, servicios: DataFrame,
                         n: int = 10) -> DataFrame:
    """The ``n`` services with most units per booking check-in month.

    Live charges of every booking, cancelled ones included, joined to their booking
    for the month and to the catalog for the current name; charges of missing
    bookings or services are dropped.  Ranked by units descending (NULL last), ties
    by service id.  Charges are first summed per (booking, service) so the join to
    bookings carries one row per pair.
    """
    per_pair = (live_charges(consumo)
                .groupBy("id_reserva", "id_servicio")
                .agg(F.sum("cantidad").alias("u"), F.sum(line_amount()).alias("a"),
                     F.count(F.lit(1)).alias("l")))
    months = reservas.select("id_reserva", *period("fecha_inicio"))
    catalog = servicios.select(F.col("id").alias("id_servicio"), "nombre")
    agg = (per_pair.join(months, "id_reserva", "inner")
           .join(catalog, "id_servicio", "inner")
           .groupBy("anio", "mes", "id_servicio", "nombre")
           .agg(F.sum("u").alias("total_consumido"), F.sum("a").alias("a"),
                F.sum("l").alias("veces_solicitado")))
    order = [F.col("total_consumido").desc_nulls_last(), F.col("id_servicio").asc()]
    return (top_n_per_group(agg, ["anio", "mes"], order, n)
            .select("anio", "mes", F.col("id_servicio").alias("id"), "nombre",
                    F.col("total_consumido").cast("long").alias("total_consumido"),
                    money("a").alias("ingresos_generados"),
                    F.col("veces_solicitado").cast("long").alias("veces_solicitado"),
                    "ranking"))


MONTHLY_TOP_SERVICES_SQL = """
WITH a AS (
  SELECT CAST(year(r.fecha_inicio) AS INTEGER) AS anio, CAST(month(r.fecha_inicio) AS INTEGER) AS mes,
         s.id, s.nombre, SUM(c.cantidad) AS total_consumido,
         SUM(c.precio_aplicado * c.cantidad) AS ingresos, COUNT(*) AS veces_solicitado
  FROM consumo_servicio c JOIN reservas r ON c.id_reserva = r.id_reserva
  JOIN servicios s ON c.id_servicio = s.id
  WHERE c.anulado = 0 GROUP BY 1, 2, 3, 4
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY anio, mes
             ORDER BY total_consumido DESC NULLS LAST, id ASC) AS INTEGER) AS ranking FROM a
)
SELECT anio, mes, id, nombre, CAST(total_consumido AS BIGINT) AS total_consumido,
       CAST(ingresos AS DOUBLE) AS ingresos_generados, veces_solicitado, ranking
FROM k WHERE ranking <= 10 ORDER BY 1, 2, ranking
"""


def monthly_revenue_by_room_type(reservas: DataFrame, habitaciones: DataFrame,
                                 consumo: DataFrame) -> DataFrame:
    """Monthly revenue of live bookings split by room type (exact text).

    The breakdown of ``monthly_revenue`` for bookings whose room exists: bookings,
    stored room revenue (NULL as 0) and live service revenue per check-in month
    and ``tipo``.
    """
    rooms = habitaciones.select(F.col("id").alias("id_habitacion"), "tipo")
    bookings = (live_bookings(reservas).join(rooms, "id_habitacion", "inner")
                .select("id_reserva", *period("fecha_inicio"), "tipo",
                        F.coalesce(F.col("precio_total"), F.lit(0).cast("decimal(10,2)"))
                        .alias("precio_total")))
    joined = bookings.join(service_amount_per_booking(consumo), "id_reserva", "left")
    agg = (joined.groupBy("anio", "mes", "tipo")
           .agg(F.count(F.lit(1)).alias("reservas"), F.sum("precio_total").alias("r"),
                F.coalesce(F.sum("importe_servicios"), F.lit(0)).alias("s")))
    return agg.select("anio", "mes", "tipo", "reservas", money("r").alias("ingresos_reservas"),
                      money("s").alias("ingresos_servicios"),
                      money(F.col("r") + F.col("s")).alias("ingresos_totales"))


MONTHLY_REVENUE_BY_ROOM_TYPE_SQL = """
WITH b AS (
  SELECT r.id_reserva, CAST(year(r.fecha_inicio) AS INTEGER) AS anio,
         CAST(month(r.fecha_inicio) AS INTEGER) AS mes, h.tipo,
         COALESCE(r.precio_total, 0) AS precio_total
  FROM reservas r JOIN habitaciones h ON h.id = r.id_habitacion
  WHERE r.estado IS NOT NULL AND r.estado <> 'cancelada'
), s AS (SELECT id_reserva, SUM(precio_aplicado * cantidad) AS s
         FROM consumo_servicio WHERE anulado = 0 GROUP BY 1)
SELECT anio, mes, tipo, COUNT(*) AS reservas, CAST(SUM(precio_total) AS DOUBLE) AS ingresos_reservas,
       CAST(COALESCE(SUM(s.s), 0) AS DOUBLE) AS ingresos_servicios,
       CAST(SUM(precio_total) + COALESCE(SUM(s.s), 0) AS DOUBLE) AS ingresos_totales
FROM b LEFT JOIN s ON s.id_reserva = b.id_reserva
GROUP BY 1, 2, 3
"""


def charges_on_cancelled_bookings(consumo: DataFrame, reservas: DataFrame) -> DataFrame:
    """Live charge lines of bookings whose status is exactly 'cancelada', per check-in month.

    The top-services report counts these lines and the revenue report leaves them
    out, so this is what keeps the two from reconciling: lines, units (NULL
    skipped) and amount per month.
    """
    per_booking = (live_charges(consumo).groupBy("id_reserva")
                   .agg(F.count(F.lit(1)).alias("l"), F.sum("cantidad").alias("u"),
                        F.sum(line_amount()).alias("a")))
    cancelled = (reservas.filter(F.col("estado") == "cancelada")
                 .select("id_reserva", *period("fecha_inicio")))
    return (per_booking.join(cancelled, "id_reserva", "inner")
            .groupBy("anio", "mes")
            .agg(F.sum("l").cast("long").alias("lineas"),
                 F.sum("u").cast("long").alias("unidades"),
                 money(F.coalesce(F.sum("a"), F.lit(0))).alias("importe")))


CHARGES_ON_CANCELLED_BOOKINGS_SQL = """
SELECT CAST(year(r.fecha_inicio) AS INTEGER) AS anio, CAST(month(r.fecha_inicio) AS INTEGER) AS mes,
       COUNT(*) AS lineas, CAST(SUM(c.cantidad) AS BIGINT) AS unidades,
       CAST(COALESCE(SUM(c.precio_aplicado * c.cantidad), 0) AS DOUBLE) AS importe
FROM consumo_servicio c JOIN reservas r ON r.id_reserva = c.id_reserva
WHERE c.anulado = 0 AND r.estado = 'cancelada'
GROUP BY 1, 2
"""


def service_revenue_by_charge_month(consumo: DataFrame) -> DataFrame:
    """Live service revenue by the month the charge was posted (UTC), not by check-in.

    The reports above date a charge by its booking's check-in month; finance also
    needs revenue by posting date.  Live lines with a posting time, of any booking:
    lines, units (NULL skipped) and amount per month.
    """
    lines = (live_charges(consumo).filter(F.col("fecha_consumo").isNotNull())
             .select(*utc_period("fecha_consumo"), "cantidad", line_amount().alias("a")))
    return (lines.groupBy("anio", "mes")
            .agg(F.count(F.lit(1)).alias("lineas"), F.sum("cantidad").cast("long").alias("unidades"),
                 money(F.coalesce(F.sum("a"), F.lit(0))).alias("ingresos_servicios")))


SERVICE_REVENUE_BY_CHARGE_MONTH_SQL = """
SELECT CAST(year(fecha_consumo AT TIME ZONE 'UTC') AS INTEGER) AS anio,
       CAST(month(fecha_consumo AT TIME ZONE 'UTC') AS INTEGER) AS mes,
       COUNT(*) AS lineas, CAST(SUM(cantidad) AS BIGINT) AS unidades,
       CAST(COALESCE(SUM(precio_aplicado * cantidad), 0) AS DOUBLE) AS ingresos_servicios
FROM consumo_servicio WHERE anulado = 0 AND fecha_consumo IS NOT NULL
GROUP BY 1, 2
"""
