"""Free nights and moves of double bookings; the bookings built here are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from posada.operators import rooms
from posada.operators.packages import service_packages
from posada.plans.maintenance import apply_operation
from posada.sources import schemas
from posada.sources.tables import Tables
from tests.compare import data_dir

DAY = dt.date(2026, 7, 1)


def collide(a, b):
    return a[2] < b[3] and a[3] > b[2]


def check_moves(bookings, types, moves):
    """``bookings``: live ones as (id, room, start, end); ``moves``: {id: (old room, new room)}."""
    kept = [b for b in bookings if b[2] < DAY]
    losing = []
    for b in sorted(b for b in bookings if b[2] >= DAY):
        if any(k[1] == b[1] and collide(k, b) for k in kept):
            losing.append(b)
        else:
            kept.append(b)
    losing = [b for b in losing if b[1] in types]
    assert {b[0]: b[1] for b in losing} == {i: old for i, (old, _) in moves.items()}
    held = {}
    for b in kept + [(b[0], moves[b[0]][1], *b[2:]) for b in losing]:
        held.setdefault(b[1], []).append(b)
    for b in losing:
        new = moves[b[0]][1]
        if new is None:  # it fits into no room of its type, whoever else has moved there
            assert all(any(collide(b, o) for o in held.get(r, [])) for r, t in types.items() if t == types[b[1]])
        else:
            assert types[new] == types[b[1]] and not any(collide(b, o) for o in held[new] if o[0] != b[0])
    return sum(new is not None for _, new in moves.values())


def moved(df):
    return {r.id_reserva: (r.id_habitacion, r.habitacion_nueva) for r in df.collect()}


@pytest.mark.parametrize("seed,n_rooms,n", [(1, 12, 150), (2, 4, 120), (3, 30, 200)])
def test_moves_collide_with_nothing_and_leave_no_stay_that_fits(spark, seed, n_rooms, n):
    draw = random.Random(seed)
    types = {k: draw.choice(["Doble", "Doble", "Doble", "doble", "Suite "]) for k in range(n_rooms)}
    stays = []
    for k in range(n):
        start = DAY + dt.timedelta(draw.randint(-6, 20))
        # Some stays have no nights or end before they start; half of all want one room.
        stays.append((k, draw.choice([0, draw.randint(0, n_rooms)]), start, start + dt.timedelta(draw.choice([-3, 0, 1, 2, 3, 4, 9]))))
    res = spark.createDataFrame([(i, 1, r, s, e, "activa", None, None) for i, r, s, e in stays]
                                + [(900, 1, 0, DAY, DAY + dt.timedelta(5), "cancelada", None, None)], schemas.RESERVAS)
    hab = spark.createDataFrame([(k, k, 1, t, 2, None, None) for k, t in types.items()], schemas.HABITACIONES)
    assert check_moves(stays, types, moved(rooms.relocate_double_bookings(res, hab).result)) > 0
    assert moved(rooms.relocate_double_bookings(res.limit(0), hab).result) == {}
    nowhere = moved(rooms.relocate_double_bookings(res, hab.where("id = 0")).result)
    assert check_moves(stays, {0: types[0]}, nowhere) == 0


def test_moves_over_whole_tables_are_written_as_a_snapshot(spark, scratch):
    tables = data_dir("sf0.01")
    t = Tables(spark, tables)
    outcome = apply_operation(spark, "relocate_double_bookings", tables, scratch + "/next")
    moves = moved(outcome.result)
    live = t.reservas.where("estado IS NOT NULL AND estado <> 'cancelada'")
    stays = [tuple(r) for r in live.select("id_reserva", "id_habitacion", "fecha_inicio", "fecha_fin").collect()]
    types = {r.id: r.tipo for r in t.habitaciones.collect()}
    assert check_moves(stays, types, moves) > 0
    after = spark.read.parquet(scratch + "/next/reservas.parquet")
    assert after.columns == t.reservas.columns and after.count() == t.reservas.count()
    changed = after.join(t.reservas.select("id_reserva", F.col("id_habitacion").alias("old")), "id_reserva").where("id_habitacion <> old")
    assert {r.id_reserva: (r.old, r.id_habitacion) for r in changed.collect()} == {i: m for i, m in moves.items() if m[1] is not None}
    left = spark.read.parquet(scratch + "/next/rechazadas_relocate_double_bookings.parquet")
    assert {r.id_reserva for r in left.collect()} == {i for i, m in moves.items() if m[1] is None}


def test_free_runs_and_taken_nights_fill_the_period(spark):
    t = Tables(spark, data_dir("sf0.01"))
    runs = {}
    for r in rooms.free_room_periods(t.habitaciones, t.reservas).collect():
        assert r.noches == (r.hasta - r.desde).days > 0
        runs.setdefault(r.id_habitacion, []).append((r.desde, r.hasta))
    for spans in runs.values():
        spans.sort()
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    day = dt.date
    res = spark.createDataFrame([(1, 1, 5, day(2024, 4, 1), day(2024, 5, 3), "activa", None, None),
                                 (2, 1, 5, day(2024, 5, 2), day(2024, 5, 2), "activa", None, None),
                                 (3, 1, 5, day(2024, 5, 5), day(2026, 9, 1), "pagada", None, None),
                                 (4, 1, 6, day(2024, 1, 1), day(2027, 9, 1), "pagada", None, None),
                                 (5, 1, 7, day(2024, 6, 1), day(2024, 6, 2), "cancelada", None, None)], schemas.RESERVAS)
    hab = spark.createDataFrame([(k, k, 1, "Doble", 2, None, None) for k in (5, 6, 7)], schemas.HABITACIONES)
    got = sorted(tuple(r) for r in rooms.free_room_periods(hab, res).collect())
    assert got == [(5, day(2024, 5, 3), day(2024, 5, 5), 2), (7, day(2024, 5, 1), day(2026, 8, 1), 822)]


def test_packages_include_their_subsets_and_keep_exact_thresholds(spark):
    t = Tables(spark, data_dir("sf0.01"))
    found = {tuple(r.servicios): r.reservas for r in service_packages(t.consumo_servicio, t.reservas, t.servicios).collect()}
    assert max(map(len, found)) > 2
    for services, n in found.items():
        assert all(found[services[:k] + services[k + 1:]] >= n for k in range(len(services)) if len(services) > 2)
    # 700 bookings, of which exactly seven (one percent) and six hold a pair.
    sold = [(b, s) for b in range(700) for s in ((1, 2, 3) if b < 6 else (1, 2) if b < 7 else (1,))]
    lines = spark.createDataFrame([(k, b, None, s, "x", None, 1, 0, None, None, 0) for k, (b, s) in enumerate(sold * 2)], schemas.CONSUMO_SERVICIO)
    res = spark.createDataFrame([(b, 1, 1, DAY, DAY, "activa", None, None) for b in range(700)], schemas.RESERVAS)
    menu = t.servicios.where("id < 4")
    assert [tuple(r) for r in service_packages(lines, res, menu).collect()] == [([1, 2], 7, 0.01)]
    assert service_packages(lines, res.where("id_reserva < 4"), menu).collect() == []
    assert service_packages(lines.limit(0), res, menu).collect() == []
    assert len(service_packages(lines, res.where("id_reserva < 5"), menu).collect()) == 4
