"""Bulk table maintenance from the operations request log.

The operational services edit one row per request.  Here each operation takes
table snapshots plus the log of requests (``solicitudes``, ordered by ``seq``) and
returns a result per request or per changed row together with the new snapshots.
Snapshots are immutable: an edit yields new DataFrames that the caller writes to a
new folder.  A rejected request carries the first rule it broke in ``motivo``.

Fresh ids are ``max(existing id) + seq``: unused, distinct per request,
deterministic, and computed with one aggregate instead of a global numbering.
Small request-side key sets are joined to big tables with the big table on the
streamed side, so the planner can broadcast the keys when their measured size
allows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.functions.expressions import (
    is_unpaid_live_charge,
    line_amount,
    money,
    nights,
)
from posada.sources.schemas import ESTADOS_RESERVA, ROLES_HUESPED


@dataclass
class Outcome:
    """Result rows of an operation and the new table snapshots it produced."""

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejected: DataFrame | None = None


def requests_of(solicitudes: DataFrame, operacion: str) -> DataFrame:
    """Requests of one operation."""
    return solicitudes.filter(F.col("operacion") == operacion)


def first_failure(*rules: tuple[Column, str]) -> Column:
    """``motivo`` of the first rule whose condition holds, else NULL."""
    out = None
    for cond, reason in rules:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(reason)) if out is None else out.when(c, F.lit(reason))
    return out


def with_flag(df: DataFrame, column: str, keys: DataFrame, key: str, flag: str,
              big_keys: bool = False) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` is one of ``keys[key]`` (NULL gives False).

    ``big_keys`` says that the keys are a large table and ``df`` a small one; the keys are
    then narrowed to those ``df`` names, at the price of reading ``df`` twice.
    """
    present = keys.select(F.col(key).alias("_fk")).filter(F.col("_fk").isNotNull())
    if big_keys:
        present = present.join(df.select(F.col(column).alias("_fk")).distinct(), "_fk", "left_semi")
    present = present.distinct().withColumn("_fv", F.lit(True))
    return (df.join(present, df[column] == present["_fk"], "left")
            .withColumn(flag, F.coalesce(F.col("_fv"), F.lit(False))).drop("_fk", "_fv"))


def keys_named(table: DataFrame, key: str, named: DataFrame, column: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` is one of the non-NULL ``named[column]`` values.

    Narrowing a big table to the keys a request log names, with the small side
    where the planner can broadcast it, keeps a lookup from shuffling the table.
    """
    wanted = (named.select(F.col(column).alias(key)).filter(F.col(key).isNotNull())
              .distinct())
    return table.join(wanted, key, "left_semi")


def next_id(table: DataFrame, key: str) -> DataFrame:
    """One row with ``_base``: the largest id of ``table`` (0 when empty)."""
    return table.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("_base"))


# ---------------------------------------------------------------- ingest checks

def validate_rows(df: DataFrame, rules: list[tuple[Column, str]], key: str, table: str,
                  defaults: dict[str, Column] | None = None,
                  shown: list[str] | None = None) -> Outcome:
    """Fill ``defaults``, then check ``rules`` in order; ``motivo`` is the first broken.

    ``tables`` holds the valid rows under ``table`` and the others, with their
    ``motivo``, under ``{table}_cuarentena``; ``result`` has ``key``, ``valido``,
    ``motivo`` and the ``shown`` columns.
    """
    filled = df
    for name, value in (defaults or {}).items():
        filled = filled.withColumn(name, value)
    checked = filled.withColumn("motivo", first_failure(*rules))
    return Outcome(
        result=checked.select(key, F.col("motivo").isNull().alias("valido"), "motivo",
                              *(shown or [])),
        tables={table: checked.filter(F.col("motivo").isNull()).drop("motivo"),
                f"{table}_cuarentena": checked.filter(F.col("motivo").isNotNull())})


def validate_reservations(reservas: DataFrame) -> Outcome:
    """Ingest check of bookings: NULL required fields, status outside the four, end before start.

    Zero-night stays pass.  ``tables`` holds the curated rows (unchanged) and the
    quarantined rows with their ``motivo``.
    """
    rules = [
        (F.col("id_cliente").isNull() | F.col("id_habitacion").isNull()
         | F.col("fecha_inicio").isNull() | F.col("fecha_fin").isNull(), "campo_nulo"),
        (F.col("estado").isNull() | ~F.col("estado").isin(*ESTADOS_RESERVA), "estado_invalido"),
        (F.col("fecha_fin") < F.col("fecha_inicio"), "fechas_invertidas")]
    return validate_rows(reservas, rules, "id_reserva", "reservas")


def validate_charges(consumo: DataFrame) -> Outcome:
    """Ingest check of charge lines after defaults (NULL quantity 1, NULL flags 0)."""
    defaults = {"cantidad": F.coalesce("cantidad", F.lit(1)),
                "anulado": F.coalesce("anulado", F.lit(0)),
                "pagado": F.coalesce("pagado", F.lit(0))}
    rules = [
        (F.col("id_reserva").isNull() | F.col("id_servicio").isNull()
         | F.col("nombre_servicio").isNull() | F.col("precio_aplicado").isNull(), "campo_nulo"),
        (~F.col("anulado").isin(0, 1) | ~F.col("pagado").isin(0, 1), "bandera_invalida"),
        (F.col("cantidad") < 0, "cantidad_negativa")]
    return validate_rows(consumo, rules, "id_consumo", "consumo_servicio", defaults,
                         ["cantidad", "anulado", "pagado"])


def with_repeats(df: DataFrame, key: str, name: str, *values: Column) -> DataFrame:
    """Add ``name``: whether a row with a smaller ``key`` has the same ``values``.

    Rows with a NULL among ``values`` never repeat.  Only values held more than once
    are joined back.
    """
    held = [f"_held{k}" for k in range(len(values))]
    rows = df.select("*", *[v.alias(h) for v, h in zip(values, held)])
    first = (rows.groupBy(*held).agg(F.min(key).alias("_first"), F.count("*").alias("_holders"))
             .filter("_holders > 1").drop("_holders"))
    return (rows.join(first, held, "left")
            .select(*df.columns, F.coalesce(F.col(key) > F.col("_first"), F.lit(False)).alias(name)))


def validate_guests(huespedes: DataFrame) -> Outcome:
    """Ingest check of the people on bookings: NULL ids, a role outside the two, a repeated listing.

    A NULL role passes.  Of rows that list one person on one booking again, the one with
    the smallest id is valid.
    """
    rules = [
        (F.col("id_reserva").isNull() | F.col("id_cliente").isNull(), "campo_nulo"),
        (~F.col("rol").isin(*ROLES_HUESPED), "rol_invalido"),
        (F.col("_again"), "huesped_repetido")]
    rows = with_repeats(huespedes, "id_huesped_reserva", "_again", F.col("id_reserva"), F.col("id_cliente"))
    return without_helpers(validate_rows(rows, rules, "id_huesped_reserva", "huesped_reserva"), "_again")


def without_helpers(outcome: Outcome, *helpers: str) -> Outcome:
    return Outcome(result=outcome.result, tables={n: t.drop(*helpers) for n, t in outcome.tables.items()})


# ------------------------------------------------------------- charge flags

def _named_ids(solicitudes: DataFrame, operacion: str, column: str) -> DataFrame:
    return (requests_of(solicitudes, operacion).select(column)
            .filter(F.col(column).isNotNull()).distinct())


def _set_flag(consumo: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    marked = with_flag(consumo, "id_consumo", ids, "id_consumo", "_named")
    cols = [F.when(F.col("_named"), F.lit(1)).otherwise(F.col(c)).alias(c) if c == column
            else F.col(c) for c in consumo.columns]
    return marked.select(*cols)


def void_charges(solicitudes: DataFrame, consumo: DataFrame) -> Outcome:
    """Set ``anulado = 1`` on named lines, paid or not; ``fecha_anulacion`` is left as is.

    Idempotent; unknown or NULL ids change nothing.
    """
    new = _set_flag(consumo, _named_ids(solicitudes, "anular_consumo", "id_consumo"), "anulado")
    return Outcome(result=new.select("id_consumo", "id_reserva", "anulado", "pagado",
                                     "fecha_anulacion"),
                   tables={"consumo_servicio": new})


def pay_charges(solicitudes: DataFrame, consumo: DataFrame) -> Outcome:
    """Set ``pagado = 1`` on named lines, voided or not.  Idempotent."""
    new = _set_flag(consumo, _named_ids(solicitudes, "pagar_consumo", "id_consumo"), "pagado")
    return Outcome(result=new.select("id_consumo", "id_reserva", "anulado", "pagado"),
                   tables={"consumo_servicio": new})


def delete_charges(bitacora: DataFrame, consumo: DataFrame) -> Outcome:
    """Drop the charge lines named by the journal, whatever their state.  Idempotent."""
    new = consumo.join(_named_ids(bitacora, "eliminar_consumo", "id_consumo"), "id_consumo", "left_anti")
    new = new.select(*consumo.columns)
    return Outcome(result=new.select("id_consumo", "id_reserva", "anulado", "pagado"),
                   tables={"consumo_servicio": new})


DELETE_CHARGES_SQL = """
SELECT id_consumo, id_reserva, anulado, pagado FROM consumo_servicio
WHERE id_consumo NOT IN (SELECT id_consumo FROM bitacora_operaciones
                         WHERE operacion = 'eliminar_consumo' AND id_consumo IS NOT NULL)
"""


# ------------------------------------------------------------- guests

def remove_guests(solicitudes: DataFrame, huesped_reserva: DataFrame) -> Outcome:
    """Drop every guest row whose (booking, person) pair a removal request names.

    Repeated rows and holders of a named pair go too; requests with a NULL id or
    naming no row change nothing.
    """
    pairs = (requests_of(solicitudes, "quitar_huesped").select("id_reserva", "id_cliente")
             .filter(F.col("id_reserva").isNotNull() & F.col("id_cliente").isNotNull())
             .distinct())
    new = huesped_reserva.join(pairs, ["id_reserva", "id_cliente"], "left_anti")
    return Outcome(result=new.select("id_huesped_reserva", "id_reserva", "id_cliente", "rol"),
                   tables={"huesped_reserva": new})


def add_companions(solicitudes: DataFrame, reservas: DataFrame, usuarios: DataFrame,
                   huesped_reserva: DataFrame) -> Outcome:
    """Add companions in ``seq`` order.

    Checks: the booking exists, the role is exactly 'acompanante', the person
    exists, and the pair is neither listed already nor accepted from an earlier
    request.  Accepted rows get ``id_huesped_reserva = max(existing) + seq``.
    """
    req = requests_of(solicitudes, "agregar_huesped").select("seq", "id_reserva", "id_cliente",
                                                             "rol")
    req = with_flag(req, "id_reserva", reservas, "id_reserva", "_booking", big_keys=True)
    req = with_flag(req, "id_cliente", usuarios, "id", "_user", big_keys=True)
    named = (req.select("id_reserva", "id_cliente")
             .filter(F.col("id_reserva").isNotNull() & F.col("id_cliente").isNotNull()).distinct())
    listed = (huesped_reserva.select("id_reserva", "id_cliente")
              .join(named, ["id_reserva", "id_cliente"], "left_semi").distinct()
              .withColumn("_listed", F.lit(True)))
    req = req.join(listed, ["id_reserva", "id_cliente"], "left")
    base_ok = F.col("_booking") & (F.coalesce(F.col("rol") == "acompanante", F.lit(False))) \
        & F.col("_user")
    # The first still-unlisted request of each pair wins; later ones are repeats.
    firsts = (req.filter(base_ok & F.col("_listed").isNull())
              .groupBy("id_reserva", "id_cliente").agg(F.min("seq").alias("_first")))
    req = req.join(firsts, ["id_reserva", "id_cliente"], "left")
    motivo = first_failure(
        (~F.col("_booking"), "reserva_inexistente"),
        (~F.coalesce(F.col("rol") == "acompanante", F.lit(False)), "rol_invalido"),
        (~F.col("_user"), "usuario_inexistente"),
        (F.col("_listed").isNotNull() | (F.col("seq") != F.col("_first")), "ya_registrado"))
    base = next_id(huesped_reserva, "id_huesped_reserva")
    decided = (req.withColumn("motivo", motivo).crossJoin(F.broadcast(base))
               .withColumn("aceptada", F.col("motivo").isNull())
               .withColumn("id_huesped_reserva",
                           F.when(F.col("aceptada"), F.col("_base") + F.col("seq"))))
    added = (decided.filter("aceptada")
             .select("id_huesped_reserva", "id_reserva", "id_cliente",
                     F.lit("acompanante").alias("rol")))
    return Outcome(
        result=decided.select("seq", "aceptada", "motivo", "id_huesped_reserva"),
        tables={"huesped_reserva": huesped_reserva.unionByName(added)},
        rejected=decided.filter(~F.col("aceptada")).select("seq", "id_reserva", "id_cliente",
                                                           "rol", "motivo"))


# ------------------------------------------------------------- charges

def post_charges(solicitudes: DataFrame, reservas: DataFrame, servicios: DataFrame,
                 consumo: DataFrame) -> Outcome:
    """Post charges onto bookings whose stored status is exactly 'activa'.

    The catalog's current name and price are copied; quantity defaults to 1; the
    charge time is the request's ``recibido``.  Availability is not checked and no
    guest row is set.
    """
    req = requests_of(solicitudes, "registrar_consumo").select("seq", "recibido", "id_reserva",
                                                               "id_servicio", "cantidad")
    named = req.select("id_reserva").filter(F.col("id_reserva").isNotNull()).distinct()
    bookings = (reservas.select("id_reserva", "estado").join(named, "id_reserva", "left_semi")
                .select(F.col("id_reserva").alias("_rid"), F.col("estado").alias("_estado")))
    req = req.join(bookings, req["id_reserva"] == bookings["_rid"], "left")
    catalog = (servicios.select(F.col("id").alias("_sid"), F.col("nombre").alias("_nombre"),
                                           F.col("precio").alias("_precio")))
    req = req.join(catalog, req["id_servicio"] == catalog["_sid"], "left")
    motivo = first_failure(
        (F.col("_rid").isNull(), "reserva_inexistente"),
        (~F.coalesce(F.col("_estado") == "activa", F.lit(False)), "reserva_no_activa"),
        (F.col("_sid").isNull(), "servicio_inexistente"))
    base = next_id(consumo, "id_consumo")
    decided = (req.withColumn("motivo", motivo).crossJoin(F.broadcast(base))
               .withColumn("aceptada", F.col("motivo").isNull()))
    acc = F.col("aceptada")
    decided = decided.select(
        "seq", "aceptada", "motivo", "id_reserva", "id_servicio",
        F.when(acc, F.col("_base") + F.col("seq")).alias("id_consumo"),
        F.when(acc, F.col("_nombre")).alias("nombre_servicio"),
        F.when(acc, F.col("_precio")).alias("precio"),
        F.when(acc, F.coalesce(F.col("cantidad"), F.lit(1))).alias("cantidad"),
        F.when(acc, F.col("recibido")).alias("fecha_consumo"))
    added = decided.filter("aceptada").select(
        "id_consumo", "id_reserva", F.lit(None).cast("long").alias("id_huesped_reserva"),
        "id_servicio", "nombre_servicio", F.col("precio").alias("precio_aplicado"), "cantidad",
        F.lit(0).alias("anulado"), F.lit(None).cast("timestamp").alias("fecha_anulacion"),
        "fecha_consumo", F.lit(0).alias("pagado"))
    return Outcome(
        result=decided.select("seq", "aceptada", "motivo", "id_consumo", "nombre_servicio",
                              F.col("precio").cast("double").alias("precio_aplicado"),
                              "cantidad", "fecha_consumo"),
        tables={"consumo_servicio": consumo.unionByName(added)},
        rejected=decided.filter(~F.col("aceptada")).select("seq", "id_reserva", "id_servicio",
                                                           "motivo"))


# ------------------------------------------------------------- bookings

def purge_reservations(solicitudes: DataFrame, reservas: DataFrame, huesped_reserva: DataFrame,
                       consumo: DataFrame) -> Outcome:
    """Delete named existing bookings with their guest rows and charge lines.

    The result has one row per table: rows removed and rows remaining.
    """
    named = _named_ids(solicitudes, "eliminar_reserva", "id_reserva")
    purged = reservas.select("id_reserva").join(named, "id_reserva", "left_semi")
    parts, tables = [], {}
    for name, table in (("reservas", reservas), ("huesped_reserva", huesped_reserva),
                        ("consumo_servicio", consumo)):
        flagged = with_flag(table, "id_reserva", purged, "id_reserva", "_purged")
        parts.append(flagged.agg(
            F.count_if(F.col("_purged")).alias("filas_eliminadas"),
            F.count_if(~F.col("_purged")).alias("filas_restantes"))
            .select(F.lit(name).alias("tabla"), "filas_eliminadas", "filas_restantes"))
        tables[name] = table.join(purged, "id_reserva", "left_anti")
    return Outcome(result=parts[0].unionByName(parts[1]).unionByName(parts[2]), tables=tables)


def cancel_reservations(solicitudes: DataFrame, reservas: DataFrame,
                        habitaciones: DataFrame) -> Outcome:
    """Cancel named existing bookings and mark their existing rooms 'disponible'.

    Only booking status and room status change.
    """
    named = _named_ids(solicitudes, "cancelar_reserva", "id_reserva")
    hit = (reservas.join(named, "id_reserva", "left_semi")
           .select("id_reserva", F.col("estado").alias("estado_anterior"), "id_habitacion"))
    hit = with_flag(hit, "id_habitacion", habitaciones, "id", "habitacion_liberada", big_keys=True)
    cancelled = with_flag(reservas, "id_reserva", hit, "id_reserva", "_hit")
    new_res = cancelled.select(*[
        F.when(F.col("_hit"), F.lit("cancelada")).otherwise(F.col(c)).alias(c) if c == "estado"
        else F.col(c) for c in reservas.columns])
    released = hit.filter("habitacion_liberada").select(F.col("id_habitacion").alias("id"))
    rooms = with_flag(habitaciones, "id", released, "id", "_released")
    new_rooms = rooms.select(*[
        F.when(F.col("_released"), F.lit("disponible")).otherwise(F.col(c)).alias(c)
        if c == "estado" else F.col(c) for c in habitaciones.columns])
    return Outcome(result=hit.select("id_reserva", "estado_anterior", "id_habitacion",
                                     "habitacion_liberada"),
                   tables={"reservas": new_res, "habitaciones": new_rooms})


def amend_reservations(solicitudes: DataFrame, reservas: DataFrame) -> Outcome:
    """Apply booking edits: room, dates and status of existing bookings, latest ``seq`` winning.

    Rejected when the booking is missing, the status is not one of the four
    (exact text), or room or dates are NULL.  Overlaps and room existence are not
    checked here (``booking_conflicts`` does that).
    """
    req = requests_of(solicitudes, "editar_reserva").select(
        "seq", "id_reserva", "id_habitacion", "fecha_inicio", "fecha_fin", "estado")
    req = with_flag(req, "id_reserva", reservas, "id_reserva", "_booking", big_keys=True)
    motivo = first_failure(
        (~F.col("_booking"), "reserva_inexistente"),
        (F.col("estado").isNull() | ~F.col("estado").isin(*ESTADOS_RESERVA), "estado_invalido"),
        (F.col("id_habitacion").isNull() | F.col("fecha_inicio").isNull()
         | F.col("fecha_fin").isNull(), "campo_nulo"))
    decided = req.withColumn("motivo", motivo)
    applied = decided.filter(F.col("motivo").isNull())
    changes = (applied.groupBy("id_reserva")
               .agg(F.max_by(F.struct("id_habitacion", "fecha_inicio", "fecha_fin", "estado"),
                             F.col("seq")).alias("_last"),
                    F.count(F.lit(1)).alias("n_cambios"))
               .select("id_reserva", "_last.*", "n_cambios"))
    renamed = changes.select("id_reserva", *[F.col(c).alias(f"_n_{c}") for c in
                                             ("id_habitacion", "fecha_inicio", "fecha_fin",
                                              "estado")])
    edited = reservas.join(renamed, "id_reserva", "left")
    new = edited.select(*[
        F.when(F.col("_n_estado").isNotNull(), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
        if c in ("id_habitacion", "fecha_inicio", "fecha_fin", "estado") else F.col(c)
        for c in reservas.columns])
    return Outcome(result=changes.select("id_reserva", "id_habitacion", "fecha_inicio",
                                         "fecha_fin", "estado", "n_cambios"),
                   tables={"reservas": new},
                   rejected=decided.filter(F.col("motivo").isNotNull()).drop("_booking"))


def settle_reservations(solicitudes: DataFrame, reservas: DataFrame, habitaciones: DataFrame,
                        consumo: DataFrame) -> Outcome:
    """Settle bookings in ``seq`` order: report the balance paid, then mark it paid.

    The first accepted request of a booking pays the room cost plus live unpaid
    charges; those charges become paid and the booking 'pagada'.  A later request
    for the same booking reports only the room cost, which always stays in the
    balance.
    """
    req = requests_of(solicitudes, "pagar_reserva").select("seq", "id_reserva")
    named = (reservas.select("id_reserva", "id_habitacion", "fecha_inicio", "fecha_fin")
             .join(req.select("id_reserva").distinct(), "id_reserva", "left_semi"))
    rooms = keys_named(habitaciones, "id", named, "id_habitacion").select(
        F.col("id").alias("id_habitacion"), F.col("precio").alias("_precio"))
    bookings = (named.join(rooms, "id_habitacion", "left")
                .withColumn("_room_cost", nights() * F.col("_precio"))
                .withColumn("_booking", F.lit(True)))
    unpaid = (consumo.filter(is_unpaid_live_charge())
              .join(bookings.select("id_reserva"), "id_reserva", "left_semi")
              .groupBy("id_reserva").agg(F.sum(line_amount()).alias("_unpaid")))
    req = (req.join(bookings.select("id_reserva", "_booking", "_precio", "_room_cost"),
                    "id_reserva", "left")
           .join(unpaid, "id_reserva", "left"))
    motivo = first_failure((F.col("_booking").isNull(), "reserva_inexistente"),
                           (F.col("_precio").isNull(), "habitacion_inexistente"))
    req = req.withColumn("motivo", motivo).withColumn("aceptada", F.col("motivo").isNull())
    firsts = (req.filter("aceptada").groupBy("id_reserva").agg(F.min("seq").alias("_first")))
    req = req.join(firsts, "id_reserva", "left")
    paid = F.col("_room_cost") + F.when(F.col("seq") == F.col("_first"),
                                        F.coalesce(F.col("_unpaid"), F.lit(0))).otherwise(0)
    result = req.select("seq", "id_reserva", "aceptada", "motivo",
                        F.when(F.col("aceptada"), money(paid)).alias("total_pagado"))
    settled = firsts.select("id_reserva")
    res = with_flag(reservas, "id_reserva", settled, "id_reserva", "_settled")
    new_res = res.select(*[F.when(F.col("_settled"), F.lit("pagada")).otherwise(F.col(c)).alias(c)
                           if c == "estado" else F.col(c) for c in reservas.columns])
    lines = with_flag(consumo, "id_reserva", settled, "id_reserva", "_settled")
    new_lines = lines.select(*[
        F.when(F.col("_settled") & is_unpaid_live_charge(), F.lit(1)).otherwise(F.col(c)).alias(c)
        if c == "pagado" else F.col(c) for c in consumo.columns])
    return Outcome(result=result, tables={"reservas": new_res, "consumo_servicio": new_lines},
                   rejected=result.filter(~F.col("aceptada")))


VALIDATE_RESERVATIONS_SQL = """
SELECT id_reserva, motivo IS NULL AS valido, motivo FROM (
  SELECT id_reserva, CASE
    WHEN id_cliente IS NULL OR id_habitacion IS NULL OR fecha_inicio IS NULL OR fecha_fin IS NULL
      THEN 'campo_nulo'
    WHEN estado IS NULL OR estado NOT IN ('activa', 'cancelada', 'finalizada', 'pagada')
      THEN 'estado_invalido'
    WHEN fecha_fin < fecha_inicio THEN 'fechas_invertidas' END AS motivo
  FROM reservas)
"""

VALIDATE_CHARGES_SQL = """
SELECT id_consumo, motivo IS NULL AS valido, motivo, cantidad, anulado, pagado FROM (
  SELECT id_consumo, COALESCE(cantidad, 1) AS cantidad, COALESCE(anulado, 0) AS anulado,
         COALESCE(pagado, 0) AS pagado,
         CASE WHEN id_reserva IS NULL OR id_servicio IS NULL OR nombre_servicio IS NULL
                   OR precio_aplicado IS NULL THEN 'campo_nulo'
              WHEN COALESCE(anulado, 0) NOT IN (0, 1) OR COALESCE(pagado, 0) NOT IN (0, 1)
                THEN 'bandera_invalida'
              WHEN COALESCE(cantidad, 1) < 0 THEN 'cantidad_negativa' END AS motivo
  FROM consumo_servicio)
"""

VALIDATE_GUESTS_SQL = """
SELECT id_huesped_reserva, motivo IS NULL AS valido, motivo FROM (
  SELECT id_huesped_reserva,
         CASE WHEN id_reserva IS NULL OR id_cliente IS NULL THEN 'campo_nulo'
              WHEN rol NOT IN ('titular', 'acompanante') THEN 'rol_invalido'
              WHEN id_huesped_reserva > MIN(id_huesped_reserva) OVER (PARTITION BY id_reserva, id_cliente)
                THEN 'huesped_repetido' END AS motivo
  FROM huesped_reserva)
"""

VOID_CHARGES_SQL = """
SELECT id_consumo, id_reserva,
       CASE WHEN id_consumo IN (SELECT id_consumo FROM solicitudes WHERE operacion = 'anular_consumo'
                                AND id_consumo IS NOT NULL) THEN 1 ELSE anulado END AS anulado,
       pagado, fecha_anulacion
FROM consumo_servicio
"""

PAY_CHARGES_SQL = """
SELECT id_consumo, id_reserva, anulado,
       CASE WHEN id_consumo IN (SELECT id_consumo FROM solicitudes WHERE operacion = 'pagar_consumo'
                                AND id_consumo IS NOT NULL) THEN 1 ELSE pagado END AS pagado
FROM consumo_servicio
"""

REMOVE_GUESTS_SQL = """
SELECT g.id_huesped_reserva, g.id_reserva, g.id_cliente, g.rol FROM huesped_reserva g
WHERE NOT EXISTS (SELECT 1 FROM solicitudes s WHERE s.operacion = 'quitar_huesped'
                  AND s.id_reserva = g.id_reserva AND s.id_cliente = g.id_cliente)
"""

ADD_COMPANIONS_SQL = """
WITH r AS (
  SELECT s.seq, s.id_reserva, s.id_cliente, s.rol,
    CASE WHEN s.id_reserva IS NULL OR s.id_reserva NOT IN (SELECT id_reserva FROM reservas)
           THEN 'reserva_inexistente'
         WHEN s.rol IS NULL OR s.rol <> 'acompanante' THEN 'rol_invalido'
         WHEN s.id_cliente IS NULL OR s.id_cliente NOT IN (SELECT id FROM usuarios)
           THEN 'usuario_inexistente'
         WHEN EXISTS (SELECT 1 FROM huesped_reserva g WHERE g.id_reserva = s.id_reserva
                      AND g.id_cliente = s.id_cliente) THEN 'ya_registrado' END AS m
  FROM solicitudes s WHERE s.operacion = 'agregar_huesped'
), f AS (
  SELECT *, CASE WHEN m IS NULL AND seq <> min(seq) FILTER (WHERE m IS NULL)
                   OVER (PARTITION BY id_reserva, id_cliente) THEN 'ya_registrado' ELSE m END AS motivo
  FROM r
)
SELECT seq, motivo IS NULL AS aceptada, motivo,
       CASE WHEN motivo IS NULL THEN (SELECT max(id_huesped_reserva) FROM huesped_reserva) + seq
       END AS id_huesped_reserva
FROM f
"""

POST_CHARGES_SQL = """
WITH r AS (
  SELECT s.seq, s.recibido, s.cantidad, v.nombre, v.precio,
    CASE WHEN b.id_reserva IS NULL THEN 'reserva_inexistente'
         WHEN b.estado IS NULL OR b.estado <> 'activa' THEN 'reserva_no_activa'
         WHEN v.id IS NULL THEN 'servicio_inexistente' END AS motivo
  FROM solicitudes s LEFT JOIN reservas b ON b.id_reserva = s.id_reserva
  LEFT JOIN servicios v ON v.id = s.id_servicio
  WHERE s.operacion = 'registrar_consumo'
)
SELECT seq, motivo IS NULL AS aceptada, motivo,
  CASE WHEN motivo IS NULL THEN (SELECT max(id_consumo) FROM consumo_servicio) + seq END AS id_consumo,
  CASE WHEN motivo IS NULL THEN nombre END AS nombre_servicio,
  CASE WHEN motivo IS NULL THEN CAST(precio AS DOUBLE) END AS precio_aplicado,
  CASE WHEN motivo IS NULL THEN COALESCE(cantidad, 1) END AS cantidad,
  CASE WHEN motivo IS NULL THEN recibido END AS fecha_consumo
FROM r
"""

PURGE_RESERVATIONS_SQL = """
WITH p AS (SELECT DISTINCT id_reserva FROM solicitudes WHERE operacion = 'eliminar_reserva'
           AND id_reserva IN (SELECT id_reserva FROM reservas))
SELECT 'reservas' AS tabla, COUNT(*) FILTER (WHERE id_reserva IN (SELECT id_reserva FROM p))
         AS filas_eliminadas,
       COUNT(*) FILTER (WHERE id_reserva IS NULL OR id_reserva NOT IN (SELECT id_reserva FROM p))
         AS filas_restantes FROM reservas
UNION ALL
SELECT 'huesped_reserva', COUNT(*) FILTER (WHERE id_reserva IN (SELECT id_reserva FROM p)),
       COUNT(*) FILTER (WHERE id_reserva IS NULL OR id_reserva NOT IN (SELECT id_reserva FROM p))
FROM huesped_reserva
UNION ALL
SELECT 'consumo_servicio', COUNT(*) FILTER (WHERE id_reserva IN (SELECT id_reserva FROM p)),
       COUNT(*) FILTER (WHERE id_reserva IS NULL OR id_reserva NOT IN (SELECT id_reserva FROM p))
FROM consumo_servicio
"""

CANCEL_RESERVATIONS_SQL = """
SELECT r.id_reserva, r.estado AS estado_anterior, r.id_habitacion,
       r.id_habitacion IS NOT NULL AND r.id_habitacion IN (SELECT id FROM habitaciones)
         AS habitacion_liberada
FROM reservas r
WHERE r.id_reserva IN (SELECT id_reserva FROM solicitudes WHERE operacion = 'cancelar_reserva')
"""

AMEND_RESERVATIONS_SQL = """
WITH a AS (
  SELECT * FROM solicitudes WHERE operacion = 'editar_reserva'
    AND id_reserva IN (SELECT id_reserva FROM reservas)
    AND estado IN ('activa', 'cancelada', 'finalizada', 'pagada')
    AND id_habitacion IS NOT NULL AND fecha_inicio IS NOT NULL AND fecha_fin IS NOT NULL
)
SELECT id_reserva, arg_max(id_habitacion, seq) AS id_habitacion,
       arg_max(fecha_inicio, seq) AS fecha_inicio, arg_max(fecha_fin, seq) AS fecha_fin,
       arg_max(estado, seq) AS estado, COUNT(*) AS n_cambios
FROM a GROUP BY id_reserva
"""

SETTLE_RESERVATIONS_SQL = """
WITH q AS (
  SELECT s.seq, s.id_reserva, b.id_reserva AS bid, h.precio,
         (b.fecha_fin - b.fecha_inicio) * h.precio AS room_cost
  FROM solicitudes s LEFT JOIN reservas b ON b.id_reserva = s.id_reserva
  LEFT JOIN habitaciones h ON h.id = b.id_habitacion
  WHERE s.operacion = 'pagar_reserva'
), u AS (
  SELECT id_reserva, SUM(precio_aplicado * cantidad) AS unpaid FROM consumo_servicio
  WHERE anulado = 0 AND pagado = 0 GROUP BY 1
), d AS (
  SELECT q.*, CASE WHEN bid IS NULL THEN 'reserva_inexistente'
                   WHEN precio IS NULL THEN 'habitacion_inexistente' END AS motivo,
         u.unpaid FROM q LEFT JOIN u ON u.id_reserva = q.id_reserva
), f AS (
  SELECT *, min(seq) FILTER (WHERE motivo IS NULL) OVER (PARTITION BY id_reserva) AS first_seq FROM d
)
SELECT seq, id_reserva, motivo IS NULL AS aceptada, motivo,
       CASE WHEN motivo IS NULL THEN CAST(room_cost + CASE WHEN seq = first_seq
            THEN COALESCE(unpaid, 0) ELSE 0 END AS DOUBLE) END AS total_pagado
FROM f
"""
