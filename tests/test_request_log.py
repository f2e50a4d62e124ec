"""The log replay against a one-request-at-a-time replay written with plain Python."""

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from posada.operators.request_log import apply_request_log
from posada.sources.tables import Tables
from tests.compare import data_dir

ESTADOS = ("activa", "cancelada", "finalizada", "pagada")


def _load(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _live(b):
    return b["estado"] is not None and b["estado"] != "cancelada"


def sequential_replay(folder):
    res = {b["id_reserva"]: dict(b) for b in _load(folder, "reservas")}
    guests = [dict(g) for g in _load(folder, "huesped_reserva")]
    lines = {c["id_consumo"]: dict(c) for c in _load(folder, "consumo_servicio")}
    rooms = {h["id"]: h["precio"] for h in _load(folder, "habitaciones")}
    users = {u["id"] for u in _load(folder, "usuarios")}
    services = {s["id"]: s for s in _load(folder, "servicios")}
    base_r, base_c = max(res), max(lines)
    base_g = max(g["id_huesped_reserva"] for g in guests)
    released, out = set(), {}
    for q in sorted(_load(folder, "solicitudes"), key=lambda q: q["seq"]):
        op, seq, rid = q["operacion"], q["seq"], q["id_reserva"]
        b = res.get(rid)
        outcome, paid = (True, None), None
        if op == "crear_reserva":
            ini, fin = q["fecha_inicio"], q["fecha_fin"]
            if ini is None or fin is None:
                outcome = (False, "fechas_faltantes")
            elif ini >= fin:
                outcome = (False, "fechas_invalidas")
            elif q["id_cliente"] not in users:
                outcome = (False, "usuario_inexistente")
            elif q["id_habitacion"] not in rooms:
                outcome = (False, "habitacion_inexistente")
            elif any(o["id_habitacion"] == q["id_habitacion"] and _live(o)
                     and o["fecha_inicio"] < fin and o["fecha_fin"] > ini for o in res.values()):
                outcome = (False, "conflicto")
            else:
                nid = base_r + seq
                res[nid] = dict(id_reserva=nid, id_cliente=q["id_cliente"],
                                id_habitacion=q["id_habitacion"], fecha_inicio=ini,
                                fecha_fin=fin, estado="activa")
                guests.append(dict(id_huesped_reserva=base_g + seq, id_reserva=nid,
                                   id_cliente=q["id_cliente"], rol="titular"))
        elif op in ("anular_consumo", "pagar_consumo"):
            line = lines.get(q["id_consumo"])
            if line is None:
                outcome = (False, "consumo_inexistente")
            else:
                line["anulado" if op == "anular_consumo" else "pagado"] = 1
        elif b is None:
            outcome = (False, None if op == "quitar_huesped" else "reserva_inexistente")
        elif op == "editar_reserva":
            if q["estado"] not in ESTADOS:
                outcome = (False, "estado_invalido")
            elif None in (q["id_habitacion"], q["fecha_inicio"], q["fecha_fin"]):
                outcome = (False, "campo_nulo")
            else:
                b.update(id_habitacion=q["id_habitacion"], fecha_inicio=q["fecha_inicio"],
                         fecha_fin=q["fecha_fin"], estado=q["estado"])
        elif op == "cancelar_reserva":
            b["estado"] = "cancelada"
            if b["id_habitacion"] in rooms:
                released.add(b["id_habitacion"])
        elif op == "eliminar_reserva":
            del res[rid]
            guests = [g for g in guests if g["id_reserva"] != rid]
            lines = {k: v for k, v in lines.items() if v["id_reserva"] != rid}
        elif op == "pagar_reserva":
            if b["id_habitacion"] not in rooms:
                outcome = (False, "habitacion_inexistente")
            else:
                mine = [c for c in lines.values() if c["id_reserva"] == rid
                        and c["anulado"] == 0 and c["pagado"] == 0]
                nights = (b["fecha_fin"] - b["fecha_inicio"]).days
                paid = nights * rooms[b["id_habitacion"]] + sum(
                    (c["precio_aplicado"] * c["cantidad"] for c in mine
                     if c["cantidad"] is not None), Decimal(0))
                for c in mine:
                    c["pagado"] = 1
                b["estado"] = "pagada"
        elif op == "agregar_huesped":
            listed = any(g["id_reserva"] == rid and g["id_cliente"] == q["id_cliente"]
                         for g in guests)
            if q["rol"] != "acompanante":
                outcome = (False, "rol_invalido")
            elif q["id_cliente"] not in users:
                outcome = (False, "usuario_inexistente")
            elif listed:
                outcome = (False, "ya_registrado")
            else:
                guests.append(dict(id_huesped_reserva=base_g + seq, id_reserva=rid,
                                   id_cliente=q["id_cliente"], rol="acompanante"))
        elif op == "quitar_huesped":
            keep = [g for g in guests if not (g["id_reserva"] == rid
                                              and g["id_cliente"] == q["id_cliente"])]
            outcome = (len(keep) < len(guests), None)
            guests = keep
        elif op == "registrar_consumo":
            if b["estado"] != "activa":
                outcome = (False, "reserva_no_activa")
            elif q["id_servicio"] not in services:
                outcome = (False, "servicio_inexistente")
            else:
                s = services[q["id_servicio"]]
                cid = base_c + seq
                lines[cid] = dict(id_consumo=cid, id_reserva=rid, precio_aplicado=s["precio"],
                                  cantidad=1 if q["cantidad"] is None else q["cantidad"],
                                  anulado=0, pagado=0)
        out[seq] = (outcome[0], outcome[1], None if paid is None else float(paid))
    return out, res, guests, lines, released


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_replay_equals_sequential_python(spark, scale):
    folder = data_dir(scale)
    want, res, guests, lines, released = sequential_replay(folder)
    t = Tables(spark, folder)
    outcome = apply_request_log(t.solicitudes, t.reservas, t.huesped_reserva, t.consumo_servicio,
                                t.habitaciones, t.usuarios, t.servicios)
    got = {r.seq: (r.aceptada, r.motivo, r.total_pagado) for r in outcome.result.collect()}
    assert got.keys() == want.keys()
    diff = [(k, got[k], want[k]) for k in want
            if got[k][:2] != want[k][:2] or (want[k][2] is not None
                                             and abs(got[k][2] - want[k][2]) > 1e-6)]
    assert not diff, diff[:5]
    new_res = {r.id_reserva: (r.id_habitacion, r.fecha_inicio, r.fecha_fin, r.estado)
               for r in outcome.tables["reservas"].collect()}
    assert new_res == {k: (b["id_habitacion"], b["fecha_inicio"], b["fecha_fin"], b["estado"])
                       for k, b in res.items()}
    new_guests = sorted((r.id_huesped_reserva, r.id_reserva, r.id_cliente)
                        for r in outcome.tables["huesped_reserva"].collect())
    assert new_guests == sorted((g["id_huesped_reserva"], g["id_reserva"], g["id_cliente"])
                                for g in guests)
    new_lines = {r.id_consumo: (r.anulado, r.pagado)
                 for r in outcome.tables["consumo_servicio"].collect()}
    assert new_lines == {k: (c["anulado"], c["pagado"]) for k, c in lines.items()}
    freed = {r.id for r in outcome.tables["habitaciones"].collect() if r.estado == "disponible"}
    assert released <= freed


def test_requests_without_a_target_are_rejected(spark):
    t = Tables(spark, data_dir("sf0.001"))
    requests = (t.solicitudes.where("operacion <> 'crear_reserva'")
                .withColumn("id_reserva", F.lit(None).cast("long")).withColumn("id_consumo", F.lit(None).cast("long")))
    outcome = apply_request_log(requests, t.reservas, t.huesped_reserva, t.consumo_servicio,
                                t.habitaciones, t.usuarios, t.servicios)
    motives = {"quitar_huesped": None, "anular_consumo": "consumo_inexistente", "pagar_consumo": "consumo_inexistente"}
    rows = outcome.result.collect()
    assert len(rows) == requests.count() > 0
    assert all((r.aceptada, r.motivo) == (False, motives.get(r.operacion, "reserva_inexistente")) for r in rows)
