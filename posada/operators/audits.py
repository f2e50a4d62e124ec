"""Whole-table lookups and data-quality audits.

Front-desk views (guest lists, charge ledgers), collision checks of booking
requests, a double-booking audit, reference checks and orphan counts.  Deletes in
the source systems never cascade, so orphans are legal input; these audits make
visible what the reports' inner joins silently drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.expressions import (
    charge_status,
    is_live_booking,
    is_live_charge,
    line_amount,
    money,
    utc_period,
)
from posada.functions.intervals import overlap_join
from posada.functions.numbering import sequence_number


def lookup(keys: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` for a batch of ``keys`` (one column named ``key``), with ``encontrado``.

    Every requested key gives at least one row; a missing key gives NULL columns
    and ``encontrado`` false, the batch form of a not-found answer.
    """
    found = table.withColumn("encontrado", F.lit(True))
    return (keys.select(key).join(found, key, "left")
            .withColumn("encontrado", F.coalesce(F.col("encontrado"), F.lit(False))))


def reservation_guests(huesped_reserva: DataFrame, reservas: DataFrame,
                       usuarios: DataFrame) -> DataFrame:
    """Guest rows of existing bookings with the person's name and email.

    Repeated guest rows are kept; name and email are NULL when the user is gone.
    """
    users = usuarios.select(F.col("id").alias("id_cliente"), "nombre_completo", "email")
    return (huesped_reserva.join(reservas.select("id_reserva"), "id_reserva", "left_semi")
            .join(users, "id_cliente", "left")
            .select("id_huesped_reserva", "id_reserva", "id_cliente", "rol",
                    "nombre_completo", "email"))


RESERVATION_GUESTS_SQL = """
SELECT g.id_huesped_reserva, g.id_reserva, g.id_cliente, g.rol, u.nombre_completo, u.email
FROM huesped_reserva g LEFT JOIN usuarios u ON u.id = g.id_cliente
WHERE g.id_reserva IN (SELECT id_reserva FROM reservas)
"""


def reservation_charge_ledger(consumo: DataFrame, reservas: DataFrame) -> DataFrame:
    """Charge lines of the bookings in ``reservas``, voided included, with amount, status and place.

    ``posicion`` numbers a booking's lines by ``fecha_consumo`` (NULL last), then
    ``id_consumo``.  The numbering splits a booking with a large share of all lines
    over many tasks instead of sorting it in one.
    """
    lines = (consumo.join(reservas.select("id_reserva"), "id_reserva", "left_semi")
             .select("id_consumo", "id_reserva", "fecha_consumo", "nombre_servicio",
                     "precio_aplicado", "cantidad", "anulado", "pagado"))
    numbered = sequence_number(
        lines, [F.col("fecha_consumo").asc_nulls_last(), F.col("id_consumo").asc()],
        group_cols=["id_reserva"])
    return numbered.select("id_consumo", "id_reserva", "posicion", "fecha_consumo",
                           "nombre_servicio",
                           F.col("precio_aplicado").cast("double").alias("precio_aplicado"),
                           "cantidad", money(line_amount()).alias("importe"),
                           charge_status().alias("estado_cargo"))


RESERVATION_CHARGE_LEDGER_SQL = """
SELECT c.id_consumo, c.id_reserva,
       row_number() OVER (PARTITION BY c.id_reserva
                          ORDER BY c.fecha_consumo ASC NULLS LAST, c.id_consumo) AS posicion,
       c.fecha_consumo, c.nombre_servicio, CAST(c.precio_aplicado AS DOUBLE) AS precio_aplicado,
       c.cantidad, CAST(c.precio_aplicado * c.cantidad AS DOUBLE) AS importe,
       CASE WHEN c.anulado = 1 THEN 'Cancelado' WHEN c.pagado = 1 THEN 'Pagado'
            ELSE 'Pendiente' END AS estado_cargo
FROM consumo_servicio c WHERE c.id_reserva IN (SELECT id_reserva FROM reservas)
"""


def charge_ledger_for_bookings(consumo: DataFrame, solicitudes: DataFrame) -> DataFrame:
    """The charge ledger of the bookings that guests ask to settle, gone ones included.

    Only those bookings' lines are numbered.
    """
    asked = solicitudes.filter((F.col("operacion") == "pagar_reserva") & F.col("id_reserva").isNotNull())
    return reservation_charge_ledger(consumo, asked.select("id_reserva").distinct())


CHARGE_LEDGER_FOR_BOOKINGS_SQL = RESERVATION_CHARGE_LEDGER_SQL.replace(
    "(SELECT id_reserva FROM reservas)",
    "(SELECT id_reserva FROM solicitudes WHERE operacion = 'pagar_reserva')")


def _live_stays(reservas: DataFrame) -> DataFrame:
    return (reservas.filter(is_live_booking("estado"))
            .select(F.col("id_reserva").alias("b_id"), "id_habitacion",
                    F.col("fecha_inicio").alias("b_inicio"), F.col("fecha_fin").alias("b_fin")))


def booking_conflicts(solicitudes: DataFrame, reservas: DataFrame) -> DataFrame:
    """For each create or edit request, whether stored live bookings block its room and dates.

    An edit never collides with its own booking; back-to-back stays do not collide.
    ``conflicto`` and ``n_conflictos`` are NULL when the request lacks room or dates.
    Requests are checked against stored bookings only, not each other.
    """
    requests = (solicitudes.filter(F.col("operacion").isin("crear_reserva", "editar_reserva"))
                .select("seq", "operacion", F.col("id_reserva").alias("r_id"), "id_habitacion",
                        F.col("fecha_inicio").alias("r_inicio"),
                        F.col("fecha_fin").alias("r_fin")))
    hits = (overlap_join(requests, _live_stays(reservas), "id_habitacion",
                         ("r_inicio", "r_fin"), ("b_inicio", "b_fin"))
            .filter((F.col("operacion") != "editar_reserva") | F.col("r_id").isNull()
                    | (F.col("b_id") != F.col("r_id")))
            .groupBy("seq").agg(F.count(F.lit(1)).alias("n")))
    complete = (F.col("id_habitacion").isNotNull() & F.col("r_inicio").isNotNull()
                & F.col("r_fin").isNotNull())
    n = F.when(complete, F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    return (requests.join(hits, "seq", "left")
            .select("seq", F.when(complete, n > 0).alias("conflicto"), n.alias("n_conflictos")))


BOOKING_CONFLICTS_SQL = """
WITH q AS (SELECT * FROM solicitudes WHERE operacion IN ('crear_reserva', 'editar_reserva')),
b AS (SELECT * FROM reservas WHERE estado IS NOT NULL AND estado <> 'cancelada'),
n AS (
  SELECT q.seq, COUNT(b.id_reserva) AS n
  FROM q LEFT JOIN b ON b.id_habitacion = q.id_habitacion
    AND b.fecha_inicio < q.fecha_fin AND b.fecha_fin > q.fecha_inicio
    AND (q.operacion <> 'editar_reserva' OR q.id_reserva IS NULL OR b.id_reserva <> q.id_reserva)
  GROUP BY q.seq
)
SELECT q.seq,
       CASE WHEN q.id_habitacion IS NULL OR q.fecha_inicio IS NULL OR q.fecha_fin IS NULL
            THEN NULL ELSE n.n > 0 END AS conflicto,
       CASE WHEN q.id_habitacion IS NULL OR q.fecha_inicio IS NULL OR q.fecha_fin IS NULL
            THEN NULL ELSE n.n END AS n_conflictos
FROM q JOIN n ON n.seq = q.seq
"""


def overlapping_bookings(reservas: DataFrame) -> DataFrame:
    """Every pair of live bookings of one room whose stays overlap, once per pair."""
    a = _live_stays(reservas).select(F.col("b_id").alias("a_id"), "id_habitacion",
                                     F.col("b_inicio").alias("a_inicio"),
                                     F.col("b_fin").alias("a_fin"))
    pairs = (overlap_join(a, _live_stays(reservas), "id_habitacion", ("a_inicio", "a_fin"),
                          ("b_inicio", "b_fin"))
             .filter(F.col("a_id") < F.col("b_id")))
    return pairs.select(
        F.col("a_id").alias("id_reserva_a"), F.col("b_id").alias("id_reserva_b"),
        "id_habitacion",
        F.datediff(F.least("a_fin", "b_fin"), F.greatest("a_inicio", "b_inicio"))
        .cast("int").alias("noches_solapadas"))


OVERLAPPING_BOOKINGS_SQL = """
WITH b AS (SELECT * FROM reservas WHERE estado IS NOT NULL AND estado <> 'cancelada')
SELECT a.id_reserva AS id_reserva_a, c.id_reserva AS id_reserva_b, a.id_habitacion,
       CAST(least(a.fecha_fin, c.fecha_fin) - greatest(a.fecha_inicio, c.fecha_inicio) AS INTEGER)
         AS noches_solapadas
FROM b a JOIN b c ON a.id_habitacion = c.id_habitacion AND a.id_reserva < c.id_reserva
 AND a.fecha_inicio < c.fecha_fin AND a.fecha_fin > c.fecha_inicio
"""


def _existence_flag(requests: DataFrame, column: str, parent_keys: DataFrame,
                    flag: str) -> DataFrame:
    """Add ``flag``: NULL when ``column`` is NULL, else whether the value is a parent key.

    The parent keys are first narrowed to the values the requests name (a semi-join
    the planner can run by broadcasting the request side), so a big parent table is
    never joined row for row.
    """
    named = requests.select(F.col(column).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    found = (parent_keys.select(F.col(parent_keys.columns[0]).alias("_k"))
             .join(named, "_k", "left_semi").distinct()
             .withColumn("_found", F.lit(True)))
    return (requests.join(found, requests[column] == found["_k"], "left")
            .withColumn(flag, F.when(F.col(column).isNotNull(),
                                     F.coalesce(F.col("_found"), F.lit(False))))
            .drop("_k", "_found"))


def check_request_references(solicitudes: DataFrame, usuarios: DataFrame,
                             habitaciones: DataFrame, reservas: DataFrame,
                             servicios: DataFrame, consumo: DataFrame) -> DataFrame:
    """For every request, whether each person, room, booking, service and line it names exists."""
    out = solicitudes.select("seq", "operacion", "id_cliente", "id_habitacion", "id_reserva",
                             "id_servicio", "id_consumo")
    out = _existence_flag(out, "id_cliente", usuarios.select("id"), "cliente_existe")
    out = _existence_flag(out, "id_habitacion", habitaciones.select("id"), "habitacion_existe")
    out = _existence_flag(out, "id_reserva", reservas.select("id_reserva"), "reserva_existe")
    out = _existence_flag(out, "id_servicio", servicios.select("id"), "servicio_existe")
    out = _existence_flag(out, "id_consumo", consumo.select("id_consumo"), "consumo_existe")
    return out.select("seq", "operacion", "cliente_existe", "habitacion_existe",
                      "reserva_existe", "servicio_existe", "consumo_existe")


CHECK_REQUEST_REFERENCES_SQL = """
SELECT seq, operacion,
  CASE WHEN id_cliente IS NULL THEN NULL ELSE id_cliente IN (SELECT id FROM usuarios) END AS cliente_existe,
  CASE WHEN id_habitacion IS NULL THEN NULL ELSE id_habitacion IN (SELECT id FROM habitaciones) END
    AS habitacion_existe,
  CASE WHEN id_reserva IS NULL THEN NULL ELSE id_reserva IN (SELECT id_reserva FROM reservas) END
    AS reserva_existe,
  CASE WHEN id_servicio IS NULL THEN NULL ELSE id_servicio IN (SELECT id FROM servicios) END
    AS servicio_existe,
  CASE WHEN id_consumo IS NULL THEN NULL ELSE id_consumo IN (SELECT id_consumo FROM consumo_servicio) END
    AS consumo_existe
FROM solicitudes
"""


def _orphans(child: DataFrame, tabla: str, column: str, parent: DataFrame,
             key: str) -> DataFrame:
    # Count rows per referenced value first: a value shared by many rows (a hot
    # booking) becomes one row before the anti-join shuffle.
    per_value = (child.filter(F.col(column).isNotNull())
                 .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    missing = per_value.join(parent.select(F.col(key).alias("_v")), "_v", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("filas_huerfanas"),
                       F.count(F.lit(1)).alias("valores_distintos")).select(
        F.lit(tabla).alias("tabla"), F.lit(column).alias("columna"),
        "filas_huerfanas", "valores_distintos")


def orphan_references(reservas: DataFrame, huesped_reserva: DataFrame, consumo: DataFrame,
                      usuarios: DataFrame, habitaciones: DataFrame,
                      servicios: DataFrame) -> DataFrame:
    """Rows whose non-NULL reference has no parent, per referencing column (seven rows)."""
    parts = [
        _orphans(reservas, "reservas", "id_cliente", usuarios, "id"),
        _orphans(reservas, "reservas", "id_habitacion", habitaciones, "id"),
        _orphans(huesped_reserva, "huesped_reserva", "id_reserva", reservas, "id_reserva"),
        _orphans(huesped_reserva, "huesped_reserva", "id_cliente", usuarios, "id"),
        _orphans(consumo, "consumo_servicio", "id_reserva", reservas, "id_reserva"),
        _orphans(consumo, "consumo_servicio", "id_servicio", servicios, "id"),
        _orphans(consumo, "consumo_servicio", "id_huesped_reserva", huesped_reserva,
                 "id_huesped_reserva"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_REFERENCES_SQL = """
SELECT 'reservas' AS tabla, 'id_cliente' AS columna, COUNT(*) AS filas_huerfanas,
       COUNT(DISTINCT id_cliente) AS valores_distintos
FROM reservas WHERE id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id FROM usuarios)
UNION ALL
SELECT 'reservas', 'id_habitacion', COUNT(*), COUNT(DISTINCT id_habitacion)
FROM reservas WHERE id_habitacion IS NOT NULL AND id_habitacion NOT IN (SELECT id FROM habitaciones)
UNION ALL
SELECT 'huesped_reserva', 'id_reserva', COUNT(*), COUNT(DISTINCT id_reserva)
FROM huesped_reserva WHERE id_reserva IS NOT NULL
  AND id_reserva NOT IN (SELECT id_reserva FROM reservas)
UNION ALL
SELECT 'huesped_reserva', 'id_cliente', COUNT(*), COUNT(DISTINCT id_cliente)
FROM huesped_reserva WHERE id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id FROM usuarios)
UNION ALL
SELECT 'consumo_servicio', 'id_reserva', COUNT(*), COUNT(DISTINCT id_reserva)
FROM consumo_servicio WHERE id_reserva IS NOT NULL
  AND id_reserva NOT IN (SELECT id_reserva FROM reservas)
UNION ALL
SELECT 'consumo_servicio', 'id_servicio', COUNT(*), COUNT(DISTINCT id_servicio)
FROM consumo_servicio WHERE id_servicio IS NOT NULL AND id_servicio NOT IN (SELECT id FROM servicios)
UNION ALL
SELECT 'consumo_servicio', 'id_huesped_reserva', COUNT(*), COUNT(DISTINCT id_huesped_reserva)
FROM consumo_servicio WHERE id_huesped_reserva IS NOT NULL
  AND id_huesped_reserva NOT IN (SELECT id_huesped_reserva FROM huesped_reserva)
"""


def duplicate_guest_rows(huesped_reserva: DataFrame) -> DataFrame:
    """(booking, person) pairs listed more than once, with row count, first id and roles."""
    return (huesped_reserva.groupBy("id_reserva", "id_cliente")
            .agg(F.count(F.lit(1)).alias("filas"), F.min("id_huesped_reserva").alias("primer_id"),
                 F.count_distinct("rol").alias("roles_distintos"))
            .filter(F.col("filas") > 1))


DUPLICATE_GUEST_ROWS_SQL = """
SELECT id_reserva, id_cliente, COUNT(*) AS filas, MIN(id_huesped_reserva) AS primer_id,
       COUNT(DISTINCT rol) AS roles_distintos
FROM huesped_reserva GROUP BY 1, 2 HAVING COUNT(*) > 1
"""


def charge_price_drift(consumo: DataFrame, servicios: DataFrame) -> DataFrame:
    """Prices and names copied onto live lines against the catalog's current ones.

    Per service and UTC charge month: lines, lines with another price, lines with
    another name (exact text) and the amount the catalog price would add.
    """
    catalog = (servicios.select(F.col("id").alias("id_servicio"),
                                           F.col("nombre").alias("nombre_catalogo"),
                                           F.col("precio").alias("precio_catalogo")))
    lines = (consumo.filter(is_live_charge("anulado") & F.col("fecha_consumo").isNotNull())
             .join(catalog, "id_servicio", "inner")
             .select("id_servicio", *utc_period("fecha_consumo"), "precio_aplicado", "cantidad",
                     "nombre_servicio", "nombre_catalogo", "precio_catalogo"))
    return (lines.groupBy("id_servicio", "anio", "mes")
            .agg(F.count(F.lit(1)).alias("lineas"),
                 F.count_if(F.col("precio_aplicado") != F.col("precio_catalogo"))
                 .alias("lineas_precio_distinto"),
                 F.count_if(F.col("nombre_servicio") != F.col("nombre_catalogo"))
                 .alias("lineas_nombre_distinto"),
                 F.sum((F.col("precio_catalogo") - F.col("precio_aplicado")) * F.col("cantidad"))
                 .alias("d"))
            .select("id_servicio", "anio", "mes", "lineas", "lineas_precio_distinto",
                    "lineas_nombre_distinto",
                    money(F.coalesce(F.col("d"), F.lit(0))).alias("diferencia_importe")))


CHARGE_PRICE_DRIFT_SQL = """
SELECT c.id_servicio, CAST(year(c.fecha_consumo AT TIME ZONE 'UTC') AS INTEGER) AS anio,
       CAST(month(c.fecha_consumo AT TIME ZONE 'UTC') AS INTEGER) AS mes, COUNT(*) AS lineas,
       COUNT(*) FILTER (WHERE c.precio_aplicado <> s.precio) AS lineas_precio_distinto,
       COUNT(*) FILTER (WHERE c.nombre_servicio <> s.nombre) AS lineas_nombre_distinto,
       CAST(COALESCE(SUM((s.precio - c.precio_aplicado) * c.cantidad), 0) AS DOUBLE)
         AS diferencia_importe
FROM consumo_servicio c JOIN servicios s ON s.id = c.id_servicio
WHERE c.anulado = 0 AND c.fecha_consumo IS NOT NULL
GROUP BY 1, 2, 3
"""
