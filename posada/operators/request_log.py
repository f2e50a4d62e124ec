"""Replay of the whole operations request log, each request seeing every earlier effect.

Almost every operation acts on one booking: edits, cancellations, deletions,
settlements, guest changes, charge postings, and voiding or paying a charge line
(routed to the line's booking).  Those requests are replayed per booking in
``seq`` order by a small state machine (``map_sorted_groups``).  A group carries the
booking row, its requests, the initial state of the charge lines the requests
name and the booking's initial unpaid total; never the booking's other lines, so
a booking with millions of charge lines costs one aggregate row.

Create requests depend on other bookings of the same room as they stand at that
moment.  The state machine therefore also emits each booking's versions (room,
dates, whether it is live) with the ``seq`` range in which each holds, and
admission checks new stays against the versions in force at the request's
``seq`` (bucketed interval join) and against earlier admitted requests
(per-island greedy pass, as ``posada.operators.admission``).

Ids of rows created by the log are ``max(existing id) + seq``; a request cannot
name a booking created earlier in the same log, since its id is only known once
admitted.  Money is handled in integer cents inside the state machine.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.functions.grouped import map_sorted_groups
from posada.functions.intervals import overlap_join
from posada.operators.admission import decide_islands
from posada.operators.maintenance import Outcome, first_failure, keys_named, next_id, with_flag
from posada.session import ensure_checkpoint_dir
from posada.sources.schemas import ESTADOS_RESERVA, MONEY

# The per-group functions below run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW = T.StructType([
    T.StructField("_route", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("operacion", T.StringType()),
    T.StructField("id_cliente", T.LongType()), T.StructField("id_habitacion", T.LongType()),
    T.StructField("ini", T.LongType()), T.StructField("fin", T.LongType()),
    T.StructField("estado", T.StringType()), T.StructField("rol", T.StringType()),
    T.StructField("id_servicio", T.LongType()), T.StructField("cantidad", T.IntegerType()),
    T.StructField("id_consumo", T.LongType()), T.StructField("room_ok", T.BooleanType()),
    T.StructField("room_cents", T.LongType()), T.StructField("flag", T.BooleanType()),
    T.StructField("svc_cents", T.LongType()), T.StructField("anulado", T.IntegerType()),
    T.StructField("pagado", T.IntegerType()), T.StructField("cents", T.LongType()),
    T.StructField("unpaid", T.LongType()),
])

# One output schema for every kind of fact the state machine emits.
_FACT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("id_reserva", T.LongType()),
    T.StructField("seq", T.LongType()), T.StructField("aceptada", T.BooleanType()),
    T.StructField("motivo", T.StringType()), T.StructField("total_cents", T.LongType()),
    T.StructField("id_habitacion", T.LongType()), T.StructField("ini", T.LongType()),
    T.StructField("fin", T.LongType()), T.StructField("estado", T.StringType()),
    T.StructField("vivo", T.BooleanType()), T.StructField("to_seq", T.LongType()),
    T.StructField("id_consumo", T.LongType()), T.StructField("anulado", T.IntegerType()),
    T.StructField("pagado", T.IntegerType()), T.StructField("id_cliente", T.LongType()),
    T.StructField("cantidad", T.IntegerType()), T.StructField("id_servicio", T.LongType()),
])

BOOKING_OPS = ("editar_reserva", "cancelar_reserva", "eliminar_reserva", "pagar_reserva",
               "agregar_huesped", "quitar_huesped", "registrar_consumo")
CHARGE_OPS = ("anular_consumo", "pagar_consumo")


def _replay_booking(rows: Iterator[dict]) -> Iterator[dict]:
    """Replay the requests of one booking in ``seq`` order, yielding the facts it emits.

    Rows arrive sorted by ``seq`` with NULLs first: the booking row and the named
    charge lines (no ``seq``) come before the requests, which are then consumed
    one at a time, so only the booking's state is kept, never its whole group.
    """
    rows = iter(rows)
    route = None
    booking = None
    named_lines: list[dict] = []
    first_request = None
    for r in rows:
        route = r["_route"]
        if r["kind"] == "B":
            booking = r
        elif r["kind"] == "C":
            named_lines.append(r)
        else:
            first_request = r
            break
    requests = itertools.chain([first_request], rows) if first_request is not None else iter(())
    facts = []

    def fact(kind, **kw):
        base = {f.name: None for f in _FACT.fields}
        base.update(kind=kind, id_reserva=route, **kw)
        facts.append(base)

    exists = booking is not None
    state = dict(room=None, ini=None, fin=None, estado=None, room_ok=False, room_cents=None)
    unpaid = 0
    if exists:
        state.update(room=booking["id_habitacion"], ini=booking["ini"], fin=booking["fin"],
                     estado=booking["estado"], room_ok=bool(booking["room_ok"]),
                     room_cents=booking["room_cents"])
        unpaid = int(booking["unpaid"] or 0)
    # Charge lines the requests name, and lines the log creates: id -> state.
    lines = {r["id_consumo"]: dict(anulado=r["anulado"], pagado=r["pagado"],
                                   cents=int(r["cents"] or 0), nuevo=False)
             for r in named_lines}
    settled = False
    listed: dict[int, bool] = {}
    version_from = None

    def live():
        return exists and state["estado"] is not None and state["estado"] != "cancelada"

    def close_version(seq):
        nonlocal version_from
        if booking is not None:
            fact("V", seq=version_from, to_seq=seq, id_habitacion=state["room"],
                 ini=state["ini"], fin=state["fin"], vivo=live())
        version_from = seq

    def unpaid_live(line):
        return line["anulado"] == 0 and line["pagado"] == 0

    for r in requests:
        yield from facts
        facts.clear()
        op, seq = r["operacion"], r["seq"]
        if op in CHARGE_OPS:
            line = lines.get(r["id_consumo"])
            if line is None or line.get("borrado"):
                fact("R", seq=seq, aceptada=False, motivo="consumo_inexistente")
                continue
            was = unpaid_live(line)
            if op == "anular_consumo":
                line["anulado"] = 1
            else:
                line["pagado"] = 1
            if was and not unpaid_live(line):
                unpaid -= line["cents"]
            fact("R", seq=seq, aceptada=True)
            continue
        if not exists:
            motive = None if op == "quitar_huesped" else "reserva_inexistente"
            fact("R", seq=seq, aceptada=False, motivo=motive)
            continue
        if op == "editar_reserva":
            if r["estado"] not in ESTADOS_RESERVA:
                fact("R", seq=seq, aceptada=False, motivo="estado_invalido")
            elif r["id_habitacion"] is None or r["ini"] is None or r["fin"] is None:
                fact("R", seq=seq, aceptada=False, motivo="campo_nulo")
            else:
                close_version(seq)
                state.update(room=r["id_habitacion"], ini=r["ini"], fin=r["fin"],
                             estado=r["estado"], room_ok=bool(r["room_ok"]),
                             room_cents=r["room_cents"])
                fact("R", seq=seq, aceptada=True)
        elif op == "cancelar_reserva":
            close_version(seq)
            fact("R", seq=seq, aceptada=True, id_habitacion=state["room"],
                 estado=state["estado"])
            state["estado"] = "cancelada"
        elif op == "eliminar_reserva":
            close_version(seq)
            exists = False
            for line in lines.values():
                line["borrado"] = True
            listed = {k: False for k in listed}
            fact("R", seq=seq, aceptada=True)
        elif op == "pagar_reserva":
            if not state["room_ok"]:
                fact("R", seq=seq, aceptada=False, motivo="habitacion_inexistente")
                continue
            total = (state["fin"] - state["ini"]) * int(state["room_cents"]) + unpaid
            close_version(seq)
            for line in lines.values():
                if unpaid_live(line):
                    line["pagado"] = 1
            unpaid = 0
            settled = True
            state["estado"] = "pagada"
            fact("R", seq=seq, aceptada=True, total_cents=total)
        elif op == "agregar_huesped":
            # For guest requests ``room_ok`` carries whether the person exists.
            cli = r["id_cliente"]
            was_listed = listed.get(cli, bool(r["flag"]) and cli is not None)
            if r["rol"] != "acompanante":
                fact("R", seq=seq, aceptada=False, motivo="rol_invalido")
            elif cli is None or not r["room_ok"]:
                fact("R", seq=seq, aceptada=False, motivo="usuario_inexistente")
            elif was_listed:
                fact("R", seq=seq, aceptada=False, motivo="ya_registrado")
            else:
                listed[cli] = True
                fact("R", seq=seq, aceptada=True, id_cliente=cli)
                fact("G+", seq=seq, id_cliente=cli)
        elif op == "quitar_huesped":
            cli = r["id_cliente"]
            is_listed = listed.get(cli, bool(r["flag"]) and cli is not None)
            if cli is not None and is_listed:
                listed[cli] = False
                fact("G-", seq=seq, id_cliente=cli)
                fact("R", seq=seq, aceptada=True)
            else:
                fact("R", seq=seq, aceptada=False, motivo=None)
        elif op == "registrar_consumo":
            if state["estado"] != "activa":
                fact("R", seq=seq, aceptada=False, motivo="reserva_no_activa")
            elif not r["flag"]:
                fact("R", seq=seq, aceptada=False, motivo="servicio_inexistente")
            else:
                qty = r["cantidad"] if r["cantidad"] is not None else 1
                cents = int(r["svc_cents"]) * int(qty)
                new_id = r["id_consumo"]
                lines[new_id] = dict(anulado=0, pagado=0, cents=cents, nuevo=True, seq=seq,
                                     cantidad=qty, id_servicio=r["id_servicio"])
                unpaid += cents
                fact("R", seq=seq, aceptada=True, id_consumo=new_id)

    close_version(None)
    if booking is not None:
        fact("S", estado=state["estado"] if exists else None, id_habitacion=state["room"],
             ini=state["ini"], fin=state["fin"], vivo=exists, aceptada=settled)
    for cid, line in lines.items():
        if line.get("borrado"):
            fact("L", id_consumo=cid, motivo="borrado")
        elif line["nuevo"]:
            fact("L", id_consumo=cid, seq=line["seq"], anulado=line["anulado"],
                 pagado=line["pagado"], total_cents=line["cents"], cantidad=line["cantidad"],
                 id_servicio=line["id_servicio"], motivo="nuevo")
        else:
            fact("L", id_consumo=cid, anulado=line["anulado"], pagado=line["pagado"])
    yield from facts


def _rows(df: DataFrame, **exprs) -> DataFrame:
    """Rows for the state machine: every field of the shared layout, NULL where not given."""
    return df.select(*[exprs[f.name].cast(f.dataType).alias(f.name) if f.name in exprs
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in _ROW.fields])


def _cents(c) -> F.Column:
    return (c * F.lit(100)).cast("long")


def apply_request_log(solicitudes: DataFrame, reservas: DataFrame, huesped_reserva: DataFrame,
                      consumo: DataFrame, habitaciones: DataFrame, usuarios: DataFrame,
                      servicios: DataFrame) -> Outcome:
    """Replay every request of the log in ``seq`` order; new snapshots of the four tables.

    ``result`` has one row per request: ``seq``, ``operacion``, ``aceptada`` and
    ``motivo`` (NULL when accepted or when a removal names no listed person).
    """
    base_res = next_id(reservas, "id_reserva")
    base_line = next_id(consumo, "id_consumo")
    base_guest = next_id(huesped_reserva, "id_huesped_reserva")
    def rooms_named(named: DataFrame, column: str) -> DataFrame:
        return keys_named(habitaciones, "id", named, column).select(
            F.col("id").alias("_rid"), _cents(F.col("precio")).alias("_rc"))

    catalog = (servicios.select(F.col("id").alias("_sid"), "nombre",
                                           _cents(F.col("precio")).alias("_sc"),
                                           F.col("precio").alias("_sprecio")))
    req = solicitudes.withColumn("_ini", F.unix_date("fecha_inicio").cast("long")) \
        .withColumn("_fin", F.unix_date("fecha_fin").cast("long"))

    # Requests on bookings, with what their checks need joined in.  Those that name no
    # booking, or an unknown charge line, need no replay and are rejected further down.
    booking_req = req.filter(F.col("operacion").isin(*BOOKING_OPS) & F.col("id_reserva").isNotNull())
    rooms = rooms_named(booking_req, "id_habitacion")
    booking_req = booking_req.join(rooms, booking_req["id_habitacion"] == rooms["_rid"], "left")
    booking_req = with_flag(booking_req, "id_cliente", usuarios, "id", "_user", big_keys=True)
    booking_req = booking_req.join(catalog, booking_req["id_servicio"] == catalog["_sid"], "left")
    named_pairs = (booking_req.select("id_reserva", F.col("id_cliente").alias("_pc"))
                   .filter(F.col("id_reserva").isNotNull() & F.col("_pc").isNotNull()).distinct())
    pairs = (huesped_reserva.select("id_reserva", F.col("id_cliente").alias("_pc"))
             .join(named_pairs, ["id_reserva", "_pc"], "left_semi").distinct()
             .withColumn("_listed", F.lit(True)))
    booking_req = booking_req.join(
        pairs, (booking_req["id_reserva"] == pairs["id_reserva"])
        & (booking_req["id_cliente"] == pairs["_pc"]), "left").drop(pairs["id_reserva"])
    booking_req = booking_req.crossJoin(F.broadcast(base_line))
    is_add = F.col("operacion") == "agregar_huesped"
    is_post = F.col("operacion") == "registrar_consumo"
    r_rows = _rows(
        booking_req, _route=F.col("id_reserva"), kind=F.lit("R"), seq=F.col("seq"),
        operacion=F.col("operacion"), id_cliente=F.col("id_cliente"),
        id_habitacion=F.col("id_habitacion"), ini=F.col("_ini"), fin=F.col("_fin"),
        estado=F.col("estado"), rol=F.col("rol"), id_servicio=F.col("id_servicio"),
        cantidad=F.col("cantidad"),
        id_consumo=F.when(is_post, F.col("_base") + F.col("seq")),
        room_ok=F.when(is_add, F.col("_user")).otherwise(F.col("_rid").isNotNull()),
        room_cents=F.col("_rc"),
        flag=F.when(is_post, F.col("_sid").isNotNull())
        .otherwise(F.coalesce(F.col("_listed"), F.lit(False))),
        svc_cents=F.col("_sc"))

    # Requests on charge lines, routed to the line's booking (or to the booking of
    # the posting request that creates the line).
    charge_req = req.filter(F.col("operacion").isin(*CHARGE_OPS))
    stored_lines = consumo.select("id_consumo", F.col("id_reserva").alias("_owner"))
    created = (req.filter((F.col("operacion") == "registrar_consumo") & F.col("id_reserva").isNotNull())
               .crossJoin(F.broadcast(base_line))
               .select((F.col("_base") + F.col("seq")).alias("id_consumo"),
                       F.col("id_reserva").alias("_owner")))
    owners = stored_lines.join(charge_req.select("id_consumo").distinct(), "id_consumo",
                               "left_semi").unionByName(
        created.join(charge_req.select("id_consumo").distinct(), "id_consumo", "left_semi"))
    charge_req = charge_req.join(owners, "id_consumo")
    c_req_rows = _rows(charge_req, _route=F.col("_owner"), kind=F.lit("R"), seq=F.col("seq"),
                       operacion=F.col("operacion"), id_consumo=F.col("id_consumo"))
    named_lines = _rows(
        consumo.join(charge_req.select("id_consumo").distinct(), "id_consumo", "left_semi"),
        _route=F.col("id_reserva"), kind=F.lit("C"), id_consumo=F.col("id_consumo"),
        anulado=F.coalesce("anulado", F.lit(-1)), pagado=F.coalesce("pagado", F.lit(-1)),
        cents=F.coalesce(_cents(F.col("precio_aplicado")) * F.col("cantidad"), F.lit(0)))

    # Bookings named by any request, with room and initial unpaid total.
    routed = r_rows.select("_route").unionByName(c_req_rows.select("_route")).distinct()
    unpaid = (consumo.filter((F.col("anulado") == 0) & (F.col("pagado") == 0))
              .join(routed.withColumnRenamed("_route", "id_reserva"), "id_reserva", "left_semi")
              .groupBy("id_reserva")
              .agg(F.sum(_cents(F.col("precio_aplicado")) * F.col("cantidad")).alias("_u")))
    named_bookings = reservas.join(routed.withColumnRenamed("_route", "id_reserva"),
                                   "id_reserva", "left_semi")
    rooms = rooms_named(named_bookings, "id_habitacion")
    b_rows = _rows(
        named_bookings.join(rooms, named_bookings["id_habitacion"] == rooms["_rid"], "left")
        .join(unpaid, "id_reserva", "left"),
        _route=F.col("id_reserva"), kind=F.lit("B"), id_habitacion=F.col("id_habitacion"),
        ini=F.unix_date("fecha_inicio"), fin=F.unix_date("fecha_fin"), estado=F.col("estado"),
        room_ok=F.col("_rid").isNotNull(), room_cents=F.col("_rc"),
        unpaid=F.coalesce(F.col("_u"), F.lit(0)))

    rows = r_rows.unionByName(c_req_rows).unionByName(named_lines).unionByName(b_rows)
    facts = map_sorted_groups(rows, ["_route"], [F.col("seq").asc_nulls_first()],
                              _replay_booking, _FACT)
    ensure_checkpoint_dir(reservas.sparkSession)
    facts = facts.checkpoint(eager=True)

    # Admission of new bookings against the booking versions in force at each seq.
    crear = req.filter(F.col("operacion") == "crear_reserva").select(
        "seq", "recibido", "id_cliente", "id_habitacion", "fecha_inicio", "fecha_fin")
    crear = with_flag(crear, "id_cliente", usuarios, "id", "_user", big_keys=True)
    rooms = rooms_named(crear, "id_habitacion")
    crear = crear.join(rooms, crear["id_habitacion"] == rooms["_rid"], "left")
    crear = crear.withColumn("_row_motivo", first_failure(
        (F.col("fecha_inicio").isNull() | F.col("fecha_fin").isNull(), "fechas_faltantes"),
        (F.col("fecha_inicio") >= F.col("fecha_fin"), "fechas_invalidas"),
        (~F.col("_user"), "usuario_inexistente"),
        (F.col("_rid").isNull(), "habitacion_inexistente")))
    versions = facts.filter(F.col("kind") == "V").select(
        F.col("id_habitacion"), F.date_from_unix_date("ini").alias("b_inicio"),
        F.date_from_unix_date("fin").alias("b_fin"), F.col("seq").alias("_from"),
        F.col("to_seq").alias("_to"), "vivo")
    untouched = (reservas.join(routed.withColumnRenamed("_route", "id_reserva"), "id_reserva",
                               "left_anti")
                 .select("id_habitacion", F.col("fecha_inicio").alias("b_inicio"),
                         F.col("fecha_fin").alias("b_fin"),
                         F.lit(None).cast("long").alias("_from"),
                         F.lit(None).cast("long").alias("_to"),
                         (F.col("estado").isNotNull() & (F.col("estado") != "cancelada"))
                         .alias("vivo")))
    stays = versions.unionByName(untouched).filter("vivo").drop("vivo")
    candidates = crear.filter(F.col("_row_motivo").isNull()).select(
        "seq", "id_habitacion", F.col("fecha_inicio").alias("r_inicio"),
        F.col("fecha_fin").alias("r_fin"))
    blocked = (overlap_join(candidates, stays, "id_habitacion", ("r_inicio", "r_fin"),
                            ("b_inicio", "b_fin"))
               .filter((F.col("_from").isNull() | (F.col("_from") < F.col("seq")))
                       & (F.col("_to").isNull() | (F.col("seq") <= F.col("_to"))))
               .select("seq").distinct())
    free = (candidates.join(blocked, "seq", "left_anti")
            .select("seq", "id_habitacion", F.unix_date("r_inicio").alias("_ini"),
                    F.unix_date("r_fin").alias("_fin")))
    decided = decide_islands(free)
    crear = (crear.join(decided, "seq", "left").crossJoin(F.broadcast(base_res))
             .withColumn("motivo", F.coalesce(F.col("_row_motivo"), F.when(
                 ~F.coalesce(F.col("_admitted"), F.lit(False)), F.lit("conflicto"))))
             .withColumn("aceptada", F.col("motivo").isNull()))

    # Per-request outcome.
    replayed = facts.filter(F.col("kind") == "R").select("seq", "aceptada", "motivo",
                                                         "total_cents")
    unrouted = (req.filter(F.col("operacion").isin(*BOOKING_OPS, *CHARGE_OPS))
                .join(replayed.select("seq"), "seq", "left_anti")
                .select("seq", F.lit(False).alias("aceptada"),
                        F.when(F.col("operacion").isin(*CHARGE_OPS), "consumo_inexistente")
                        .when(F.col("operacion") != "quitar_huesped", "reserva_inexistente").alias("motivo"),
                        F.lit(None).cast("long").alias("total_cents")))
    outcome = (replayed.unionByName(unrouted)
               .unionByName(crear.select("seq", "aceptada", "motivo",
                                         F.lit(None).cast("long").alias("total_cents"))))
    result = (solicitudes.select("seq", "operacion").join(outcome, "seq", "left")
              .select("seq", "operacion", "aceptada", "motivo",
                      (F.col("total_cents") / F.lit(100.0)).alias("total_pagado")))

    # New bookings table.
    final = facts.filter(F.col("kind") == "S").select(
        "id_reserva", F.col("vivo").alias("_exists"), F.col("estado").alias("_estado"),
        F.col("id_habitacion").alias("_room"), F.col("ini").alias("_ini"),
        F.col("fin").alias("_fin"))
    kept = reservas.join(final, "id_reserva", "left").filter(
        F.col("_exists").isNull() | F.col("_exists"))
    changed = F.col("_exists").isNotNull()
    new_res = kept.select(*[
        F.when(changed, F.col("_estado")).otherwise(F.col(c)).alias(c) if c == "estado"
        else F.when(changed, F.col("_room")).otherwise(F.col(c)).alias(c) if c == "id_habitacion"
        else F.when(changed, F.date_from_unix_date("_ini")).otherwise(F.col(c)).alias(c)
        if c == "fecha_inicio"
        else F.when(changed, F.date_from_unix_date("_fin")).otherwise(F.col(c)).alias(c)
        if c == "fecha_fin" else F.col(c) for c in reservas.columns])
    admitted = crear.filter("aceptada").select(
        (F.col("_base") + F.col("seq")).alias("id_reserva"), "id_cliente", "id_habitacion",
        "fecha_inicio", "fecha_fin", F.lit("activa").alias("estado"),
        F.col("recibido").alias("fecha_creacion"),
        (F.datediff("fecha_fin", "fecha_inicio") * F.col("_rc") / F.lit(100))
        .cast(MONEY).alias("precio_total"))
    new_res = new_res.unionByName(admitted)

    # New guest table.
    deleted = facts.filter((F.col("kind") == "S") & ~F.col("vivo")).select("id_reserva")
    removed = facts.filter(F.col("kind") == "G-").select("id_reserva", "id_cliente", "seq")
    last_removal = removed.groupBy("id_reserva", "id_cliente").agg(F.max("seq").alias("_last"))
    guests = (huesped_reserva.join(deleted, "id_reserva", "left_anti")
              .join(last_removal, ["id_reserva", "id_cliente"], "left_anti"))
    added = (facts.filter(F.col("kind") == "G+")
             .join(deleted, "id_reserva", "left_anti")
             .join(last_removal, ["id_reserva", "id_cliente"], "left")
             .filter(F.col("_last").isNull() | (F.col("seq") > F.col("_last")))
             .crossJoin(F.broadcast(base_guest))
             .select((F.col("_base") + F.col("seq")).alias("id_huesped_reserva"), "id_reserva",
                     "id_cliente", F.lit("acompanante").alias("rol")))
    holders = crear.filter("aceptada").crossJoin(
        F.broadcast(base_guest.withColumnRenamed("_base", "_gb"))).select(
        (F.col("_gb") + F.col("seq")).alias("id_huesped_reserva"),
        (F.col("_base") + F.col("seq")).alias("id_reserva"), "id_cliente",
        F.lit("titular").alias("rol"))
    new_guests = guests.unionByName(added).unionByName(holders)

    # New charges table.
    line_facts = facts.filter(F.col("kind") == "L")
    settled = facts.filter((F.col("kind") == "S") & F.col("aceptada")).select("id_reserva")
    touched = line_facts.filter(F.col("motivo").isNull() | (F.col("motivo") == "borrado")).select(
        "id_consumo", F.col("anulado").alias("_a"), F.col("pagado").alias("_p"),
        (F.col("motivo") == "borrado").alias("_gone"))
    lines = (consumo.join(deleted, "id_reserva", "left_anti")
             .join(touched, "id_consumo", "left")
             .filter(F.col("_gone").isNull() | ~F.col("_gone")))
    lines = with_flag(lines, "id_reserva", settled, "id_reserva", "_settled")
    live_unpaid = (F.col("anulado") == 0) & (F.col("pagado") == 0)
    new_lines = lines.select(*[
        F.when(F.col("_a").isNotNull(), F.when(F.col("_a") < 0, F.lit(None)).otherwise(F.col("_a")))
        .otherwise(F.col(c)).cast("int").alias(c) if c == "anulado"
        else F.when(F.col("_p").isNotNull(), F.when(F.col("_p") < 0, F.lit(None))
                    .otherwise(F.col("_p")))
        .when(F.col("_settled") & F.coalesce(live_unpaid, F.lit(False)), F.lit(1))
        .otherwise(F.col(c)).cast("int").alias(c) if c == "pagado"
        else F.col(c) for c in consumo.columns])
    posted = (line_facts.filter(F.col("motivo") == "nuevo")
              .join(req.select("seq", "recibido"), "seq")
              .join(catalog, F.col("id_servicio") == catalog["_sid"], "left")
              .select("id_consumo", "id_reserva",
                      F.lit(None).cast("long").alias("id_huesped_reserva"), "id_servicio",
                      F.col("nombre").alias("nombre_servicio"),
                      F.col("_sprecio").alias("precio_aplicado"), "cantidad",
                      F.col("anulado").cast("int").alias("anulado"),
                      F.lit(None).cast("timestamp").alias("fecha_anulacion"),
                      F.col("recibido").alias("fecha_consumo"),
                      F.col("pagado").cast("int").alias("pagado")))
    new_lines = new_lines.unionByName(posted)

    released = (facts.filter((F.col("kind") == "R") & F.col("aceptada")
                             & F.col("id_habitacion").isNotNull())
                .select(F.col("id_habitacion").alias("id")).distinct())
    room_flags = with_flag(habitaciones, "id", released, "id", "_released")
    new_rooms = room_flags.select(*[
        F.when(F.col("_released"), F.lit("disponible")).otherwise(F.col(c)).alias(c)
        if c == "estado" else F.col(c) for c in habitaciones.columns])
    return Outcome(result=result,
                   tables={"reservas": new_res, "huesped_reserva": new_guests,
                           "consumo_servicio": new_lines, "habitaciones": new_rooms},
                   rejected=result.filter(~F.col("aceptada")))
