"""Bills, balances, statements and per-holder value over whole tables.

A bill is nights at the room's *current* price plus live service charges.  Charges
are summed per booking before any join, so a booking with millions of lines (the
house account) costs one shuffled row.  Bookings whose room no longer exists are
not billed; ``bill_errors`` lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.expressions import format_dmy, is_live_booking, money, nights
from posada.operators.reports import service_amount_per_booking
from posada.sources.schemas import TOTAL

def _zero():
    return F.lit(0).cast("decimal(10,2)")


def _rooms(habitaciones: DataFrame) -> DataFrame:
    return habitaciones.select(F.col("id").alias("id_habitacion"),
                               F.col("precio").alias("precio_habitacion"),
                               "numero_habitacion", "tipo")


def bill_lines(reservas: DataFrame, habitaciones: DataFrame, consumo: DataFrame,
               unpaid_only: bool = False) -> DataFrame:
    """Bookings with an existing room, with exact decimal bill parts.

    Columns: booking columns, ``numero_habitacion``, ``tipo``, ``noches``,
    ``total_habitacion`` and ``total_servicios`` (live lines, or live unpaid lines
    with ``unpaid_only``; 0 when none).
    """
    services = service_amount_per_booking(consumo, unpaid_only=unpaid_only)
    return (reservas.join(_rooms(habitaciones), "id_habitacion", "inner")
            .join(services, "id_reserva", "left")
            .withColumn("noches", nights())
            .withColumn("total_habitacion", F.col("noches") * F.col("precio_habitacion"))
            .withColumn("total_servicios", F.coalesce(F.col("importe_servicios"), _zero())))


def reservation_bills(reservas: DataFrame, habitaciones: DataFrame,
                      consumo: DataFrame) -> DataFrame:
    """Bill of every booking whose room exists, any status; ``pagado`` is ignored."""
    bills = bill_lines(reservas, habitaciones, consumo)
    return bills.select("id_reserva", "noches", money("total_habitacion").alias("total_habitacion"),
                        money("total_servicios").alias("total_servicios"),
                        money(F.col("total_habitacion") + F.col("total_servicios")).alias("total"))


RESERVATION_BILLS_SQL = """
WITH s AS (SELECT id_reserva, SUM(precio_aplicado * cantidad) AS s
           FROM consumo_servicio WHERE anulado = 0 GROUP BY 1)
SELECT r.id_reserva, CAST(r.fecha_fin - r.fecha_inicio AS INTEGER) AS noches,
       CAST((r.fecha_fin - r.fecha_inicio) * h.precio AS DOUBLE) AS total_habitacion,
       CAST(COALESCE(s.s, 0) AS DOUBLE) AS total_servicios,
       CAST((r.fecha_fin - r.fecha_inicio) * h.precio + COALESCE(s.s, 0) AS DOUBLE) AS total
FROM reservas r JOIN habitaciones h ON r.id_habitacion = h.id
LEFT JOIN s ON s.id_reserva = r.id_reserva
"""


def bill_errors(reservas: DataFrame, habitaciones: DataFrame) -> DataFrame:
    """Bookings that cannot be billed because their room is missing."""
    rooms = habitaciones.select(F.col("id").alias("id_habitacion"))
    return (reservas.join(rooms, "id_habitacion", "left_anti")
            .select("id_reserva", "id_habitacion", F.lit("habitacion_inexistente").alias("motivo")))


RESERVATION_BILL_ERRORS_SQL = """
SELECT id_reserva, id_habitacion, 'habitacion_inexistente' AS motivo FROM reservas
WHERE id_habitacion IS NULL OR id_habitacion NOT IN (SELECT id FROM habitaciones)
"""


def outstanding_balances(reservas: DataFrame, habitaciones: DataFrame,
                         consumo: DataFrame, zero_when_paid: bool = False) -> DataFrame:
    """Full room cost plus live unpaid charges of every booking whose room exists.

    The room cost stays in even for a paid booking, as the operations service
    computes it; ``zero_when_paid`` drops it for bookings whose status is exactly
    'pagada'.
    """
    lines = bill_lines(reservas, habitaciones, consumo, unpaid_only=True)
    room = F.col("total_habitacion")
    if zero_when_paid:
        room = F.when(F.coalesce(F.col("estado") == "pagada", F.lit(False)), _zero()).otherwise(room)
    return lines.select("id_reserva",
                        money(room + F.col("total_servicios")).alias("saldo_pendiente"))


OUTSTANDING_BALANCES_SQL = """
WITH s AS (SELECT id_reserva, SUM(precio_aplicado * cantidad) AS s
           FROM consumo_servicio WHERE anulado = 0 AND pagado = 0 GROUP BY 1)
SELECT r.id_reserva,
       CAST((r.fecha_fin - r.fecha_inicio) * h.precio + COALESCE(s.s, 0) AS DOUBLE) AS saldo_pendiente
FROM reservas r JOIN habitaciones h ON r.id_habitacion = h.id
LEFT JOIN s ON s.id_reserva = r.id_reserva
"""


def guest_statements(huesped_reserva: DataFrame, reservas: DataFrame, habitaciones: DataFrame,
                     consumo: DataFrame) -> DataFrame:
    """Each person's bookings (holder or companion) with room, dates, status and bill.

    Repeated guest rows give one statement line.  Dates print as dd/MM/yyyy.
    """
    pairs = huesped_reserva.select("id_cliente", "id_reserva").distinct()
    bills = bill_lines(reservas.drop("id_cliente"), habitaciones, consumo)
    return (pairs.join(bills, "id_reserva", "inner")
            .select("id_cliente", "id_reserva", "numero_habitacion", "tipo",
                    format_dmy("fecha_inicio").alias("fecha_inicio"),
                    format_dmy("fecha_fin").alias("fecha_fin"), "estado", "noches",
                    money("total_habitacion").alias("total_habitacion"),
                    money("total_servicios").alias("total_servicios"),
                    money(F.col("total_habitacion") + F.col("total_servicios")).alias("total")))


GUEST_STATEMENTS_SQL = """
WITH s AS (SELECT id_reserva, SUM(precio_aplicado * cantidad) AS s
           FROM consumo_servicio WHERE anulado = 0 GROUP BY 1),
p AS (SELECT DISTINCT id_cliente, id_reserva FROM huesped_reserva)
SELECT p.id_cliente, r.id_reserva, h.numero_habitacion, h.tipo,
       strftime(r.fecha_inicio, '%d/%m/%Y') AS fecha_inicio,
       strftime(r.fecha_fin, '%d/%m/%Y') AS fecha_fin, r.estado,
       CAST(r.fecha_fin - r.fecha_inicio AS INTEGER) AS noches,
       CAST((r.fecha_fin - r.fecha_inicio) * h.precio AS DOUBLE) AS total_habitacion,
       CAST(COALESCE(s.s, 0) AS DOUBLE) AS total_servicios,
       CAST((r.fecha_fin - r.fecha_inicio) * h.precio + COALESCE(s.s, 0) AS DOUBLE) AS total
FROM p JOIN reservas r ON r.id_reserva = p.id_reserva
JOIN habitaciones h ON r.id_habitacion = h.id
LEFT JOIN s ON s.id_reserva = r.id_reserva
"""


def refreshed_bookings(reservas: DataFrame, habitaciones: DataFrame,
                       consumo: DataFrame, room_only: bool = False) -> DataFrame:
    """The whole bookings table with ``precio_total`` set to the current bill total.

    Bookings whose room is missing keep their stored total.  The stored total then
    includes services, so the monthly revenue report counts them twice on such a
    table, as the operations service does; ``room_only`` stores the room cost
    alone, which keeps that report free of the double count.
    """
    bills = bill_lines(reservas.select("id_reserva", "id_habitacion", "fecha_inicio",
                                       "fecha_fin"), habitaciones, consumo)
    total = F.col("total_habitacion")
    if not room_only:
        total = total + F.col("total_servicios")
    totals = bills.select("id_reserva", total.alias("nuevo_total"))
    cols = [F.coalesce(F.col("nuevo_total"), F.col("precio_total")).cast(TOTAL).alias("precio_total")
            if c == "precio_total" else F.col(c) for c in reservas.columns]
    return reservas.join(totals, "id_reserva", "left").select(*cols)


def refresh_totals(reservas: DataFrame, habitaciones: DataFrame, consumo: DataFrame,
                   room_only: bool = False) -> DataFrame:
    """``id_reserva`` and the refreshed ``precio_total`` of every booking."""
    return refreshed_bookings(reservas, habitaciones, consumo, room_only).select(
        "id_reserva", money("precio_total").alias("precio_total"))


REFRESH_TOTALS_SQL = """
WITH s AS (SELECT id_reserva, SUM(precio_aplicado * cantidad) AS s
           FROM consumo_servicio WHERE anulado = 0 GROUP BY 1)
SELECT r.id_reserva,
       CAST(CASE WHEN h.id IS NULL THEN r.precio_total
            ELSE (r.fecha_fin - r.fecha_inicio) * h.precio + COALESCE(s.s, 0) END AS DOUBLE)
         AS precio_total
FROM reservas r LEFT JOIN habitaciones h ON r.id_habitacion = h.id
LEFT JOIN s ON s.id_reserva = r.id_reserva
"""


def guest_lifetime_value(reservas: DataFrame, usuarios: DataFrame, habitaciones: DataFrame,
                         consumo: DataFrame) -> DataFrame:
    """Per booking holder: bookings, cancellations, first and last check-in, total billed.

    Only the booking's own ``id_cliente`` counts.  ``gasto_total`` sums bill totals
    of the holder's live bookings whose room exists (0 if none).  Aggregated per
    holder with a map-side partial aggregate, so a house account with a large share
    of bookings is not a hot key.
    """
    bills = bill_lines(reservas.select("id_reserva", "id_habitacion", "fecha_inicio",
                                       "fecha_fin"), habitaciones, consumo)
    totals = bills.select("id_reserva",
                          (F.col("total_habitacion") + F.col("total_servicios")).alias("total"))
    per_holder = (reservas.join(totals, "id_reserva", "left")
                  .groupBy("id_cliente")
                  .agg(F.count(F.lit(1)).alias("n_reservas"),
                       F.count_if(F.col("estado") == "cancelada").alias("n_canceladas"),
                       F.min("fecha_inicio").alias("primera_llegada"),
                       F.max("fecha_inicio").alias("ultima_llegada"),
                       F.sum(F.when(is_live_booking("estado"), F.col("total"))).alias("g")))
    users = usuarios.select(F.col("id").alias("id_cliente"))
    return (per_holder.join(users, "id_cliente", "left_semi")
            .select("id_cliente", "n_reservas", "n_canceladas", "primera_llegada",
                    "ultima_llegada", money(F.coalesce(F.col("g"), _zero())).alias("gasto_total")))


GUEST_LIFETIME_VALUE_SQL = """
WITH s AS (SELECT id_reserva, SUM(precio_aplicado * cantidad) AS s
           FROM consumo_servicio WHERE anulado = 0 GROUP BY 1),
b AS (SELECT r.id_reserva, (r.fecha_fin - r.fecha_inicio) * h.precio + COALESCE(s.s, 0) AS total
      FROM reservas r JOIN habitaciones h ON r.id_habitacion = h.id
      LEFT JOIN s ON s.id_reserva = r.id_reserva)
SELECT r.id_cliente, COUNT(*) AS n_reservas,
       COUNT(*) FILTER (WHERE r.estado = 'cancelada') AS n_canceladas,
       MIN(r.fecha_inicio) AS primera_llegada, MAX(r.fecha_inicio) AS ultima_llegada,
       CAST(COALESCE(SUM(b.total) FILTER (WHERE r.estado IS NOT NULL AND r.estado <> 'cancelada'), 0)
            AS DOUBLE) AS gasto_total
FROM reservas r LEFT JOIN b ON b.id_reserva = r.id_reserva
WHERE r.id_cliente IN (SELECT id FROM usuarios)
GROUP BY 1
"""
