"""Distributed operators against brute-force versions on generated rows.

The rows are made up for the tests, with skewed keys, zero-length and reversed
stays, and repeated values.
"""

import datetime as dt
import random
import unicodedata
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from posada.functions.intervals import overlap_join
from posada.functions.numbering import sequence_number
from posada.operators import admission, catalog
from posada.sources import schemas

BASE = dt.date(2026, 7, 1)


def test_sequence_number_equals_row_number_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [(i, 1 if rng.random() < 0.4 else rng.randint(2, 30),
             None if rng.random() < 0.1 else rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g long, t int")
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = sequence_number(df, order, ["g"], num_partitions=7)
    want = df.withColumn("posicion", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.select("id", "posicion").collect()) == \
        sorted(want.select("id", F.col("posicion").cast("long")).collect())
    glob = sequence_number(df, [F.col("t").desc_nulls_last(), F.col("id").asc()],
                           num_partitions=5)
    gw = df.withColumn("posicion", F.row_number().over(
        Window.orderBy(F.col("t").desc_nulls_last(), F.col("id").asc())))
    assert sorted(glob.select("id", "posicion").collect()) == \
        sorted(gw.select("id", F.col("posicion").cast("long")).collect())


def _stays(rng, n, rooms, hot_share=0.3):
    out = []
    for i in range(n):
        room = 1 if rng.random() < hot_share else rng.randint(2, rooms)
        start = rng.randint(0, 120)
        kind = rng.random()
        length = 0 if kind < 0.05 else (-rng.randint(1, 3) if kind < 0.08 else rng.randint(1, 25))
        if rng.random() < 0.01:
            length = 400
        out.append((i, room, BASE + dt.timedelta(days=start),
                    BASE + dt.timedelta(days=start + length)))
    return out


def test_overlap_join_finds_every_overlapping_pair_once(spark):
    rng = random.Random(11)
    left = _stays(rng, 300, 12)
    right = _stays(rng, 400, 12)
    lf = spark.createDataFrame(left, "a long, room long, a_ini date, a_fin date")
    rf = spark.createDataFrame(right, "b long, room long, b_ini date, b_fin date")
    got = sorted((r.a, r.b) for r in overlap_join(lf, rf, "room", ("a_ini", "a_fin"),
                                                  ("b_ini", "b_fin")).collect())
    want = sorted((a, b) for a, ra, ai, af in left for b, rb, bi, bf in right
                  if ra == rb and ai < bf and af > bi)
    assert got == want


def _sequential_admission(requests, stored, users, rooms):
    accepted, out = [], {}
    for seq, cli, room, ini, fin in sorted(requests):
        if ini is None or fin is None:
            out[seq] = "fechas_faltantes"
        elif ini >= fin:
            out[seq] = "fechas_invalidas"
        elif cli not in users:
            out[seq] = "usuario_inexistente"
        elif room not in rooms:
            out[seq] = "habitacion_inexistente"
        elif any(r == room and i < fin and f > ini for r, i, f in stored + accepted):
            out[seq] = "conflicto"
        else:
            out[seq] = None
            accepted.append((room, ini, fin))
    return out


def test_admission_equals_one_at_a_time_loop(spark):
    rng = random.Random(5)
    stored_rows = [(i, 1, room, ini, fin, rng.choice(["activa", "cancelada", None, "pagada"]),
                    None, None) for i, room, ini, fin in _stays(rng, 150, 6)]
    stored_live = [(r[2], r[3], r[4]) for r in stored_rows
                   if r[5] is not None and r[5] != "cancelada"]
    reqs = []
    for seq, room, ini, fin in _stays(rng, 250, 7, hot_share=0.5):
        if rng.random() < 0.03:
            ini = None
        reqs.append((seq + 1, rng.choice([1, 2, 3]), room, ini, fin))
    solicitudes = spark.createDataFrame(
        [(s, dt.datetime(2026, 7, 1), "crear_reserva", None, c, h, i, f, None, None, None, None,
          None) for s, c, h, i, f in reqs], schemas.SOLICITUDES)
    users = spark.createDataFrame([(u, f"u{u}", "x", f"u{u}@x", "U", "HUESPED", 1, None)
                                   for u in (1, 2)], schemas.USUARIOS)
    hab = spark.createDataFrame([(r, 100 + r, 1, "Doble", 2, Decimal("80.00"), None)
                                 for r in range(1, 7)], schemas.HABITACIONES)
    res = spark.createDataFrame(stored_rows, schemas.RESERVAS)
    guests = spark.createDataFrame([], schemas.HUESPED_RESERVA)
    out = admission.admit_reservations(solicitudes, res, users, hab, guests)
    got = {r.seq: r.motivo for r in out.result.collect()}
    assert got == _sequential_admission(reqs, stored_live, {1, 2}, set(range(1, 7)))
    new = out.tables["reservas"].filter(F.col("estado") == "activa").collect()
    ids = [r.id_reserva for r in new]
    assert len(ids) == len(set(ids))


def _fold(text):
    # Case- and accent-insensitive comparison key.
    return "".join(c for c in unicodedata.normalize("NFD", text.casefold())
                   if unicodedata.category(c) != "Mn")


def test_user_inserts_take_unique_values_in_order(spark):
    rng = random.Random(3)
    names = ["jose", "José", "maria", "MARÍA", "luis", "ana", "Ána", "pedro"]
    existing = [(1, "pedro", "h", "p@x.test", "Pedro", "HUESPED", 1, None)]
    ts = dt.datetime(2026, 7, 1)
    cambios, reqs = [], []
    for seq in range(1, 60):
        u, e = rng.choice(names), rng.choice(names) + "@x.test"
        rol = rng.choice(["HUESPED", "ADMIN", "JEFE"])
        body = (f'{{"username": "{u}", "password": "h", "email": "{e}", '
                f'"nombre_completo": "N", "rol": "{rol}"}}')
        if rng.random() < 0.05:
            body = body[:20]
        cambios.append((seq, ts, "usuarios", "insertar", None, body))
        reqs.append((seq, u, e, rol, body))
    df = spark.createDataFrame(cambios, schemas.CAMBIOS_CATALOGO)
    users = spark.createDataFrame(existing, schemas.USUARIOS)
    got = {r.seq: r.motivo for r in catalog.insert_rows(df, "usuarios", users).result.collect()}
    taken_u, taken_e, want = {_fold("pedro")}, {_fold("p@x.test")}, {}
    for seq, u, e, rol, body in reqs:
        if not body.endswith("}"):
            want[seq] = "json_invalido"
        elif rol == "JEFE":
            want[seq] = "valor_invalido"
        elif _fold(u) in taken_u or _fold(e) in taken_e:
            want[seq] = "duplicado"
        else:
            want[seq] = None
            taken_u.add(_fold(u))
            taken_e.add(_fold(e))
    assert got == want


def test_room_updates_see_earlier_applied_updates(spark):
    rng = random.Random(9)
    rooms = {i: 100 + i for i in range(1, 7)}
    hab = spark.createDataFrame([(i, n, 1, "Doble", 2, Decimal("50.00"), None)
                                 for i, n in rooms.items()], schemas.HABITACIONES)
    ts = dt.datetime(2026, 7, 1)
    cambios, reqs = [], []
    for seq in range(1, 80):
        rid = rng.choice([1, 2, 3, 4, 5, 6, 99])
        num = rng.choice([101, 102, 103, 104, 105, 106, 107, 108])
        body = (f'{{"numero_habitacion": {num}, "piso": 2, "tipo": "Suite", "capacidad": 3, '
                f'"precio": 90.5}}')
        cambios.append((seq, ts, "habitaciones", "actualizar", rid, body))
        reqs.append((seq, rid, num))
    df = spark.createDataFrame(cambios, schemas.CAMBIOS_CATALOGO)
    out = catalog.update_rows(df, "habitaciones", hab)
    got = {r.seq: r.motivo for r in out.result.collect()}
    state, want = dict(rooms), {}
    for seq, rid, num in reqs:
        if rid not in state:
            want[seq] = "id_inexistente"
        elif any(n == num for i, n in state.items() if i != rid):
            want[seq] = "duplicado"
        else:
            want[seq] = None
            state[rid] = num
    assert got == want
    final = {r.id: r.numero_habitacion for r in out.tables["habitaciones"].collect()}
    assert final == state


def test_running_max_equals_window_max_with_a_hot_group(spark):
    from posada.functions.numbering import running_max
    rng = random.Random(13)
    rows = [(i, 1 if rng.random() < 0.4 else rng.randint(2, 20),
             None if rng.random() < 0.1 else rng.randint(0, 1000)) for i in range(2500)]
    df = spark.createDataFrame(rows, "id long, g long, v int")
    for inclusive in (False, True):
        got = running_max(df, F.col("v"), [F.col("id").asc()], ["g"], "m", inclusive,
                          num_partitions=6)
        end = 0 if inclusive else -1
        w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, end)
        want = df.withColumn("m", F.max("v").over(w))
        assert sorted(got.select("id", "m").collect()) == sorted(want.select("id", "m").collect())
    whole = running_max(df, F.struct("v", "id"), [F.col("id").asc()], name="m", num_partitions=5)
    w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max(F.struct("v", "id")).over(w))
    assert sorted(whole.select("id", "m").collect()) == sorted(want.select("id", "m").collect())


def test_user_updates_compare_names_ignoring_case_and_accents(spark):
    rng = random.Random(21)
    names = ["jose", "José", "maria", "MARÍA", "luis", "ana", "Ána"]
    users = {1: ("jose", "a@x.test"), 2: ("maria", "b@x.test"), 3: ("luis", "c@x.test")}
    table = spark.createDataFrame(
        [(i, u, "h", e, "N", "HUESPED", 1, None) for i, (u, e) in users.items()], schemas.USUARIOS)
    ts = dt.datetime(2026, 7, 1)
    cambios, reqs = [], []
    for seq in range(1, 70):
        rid = rng.choice([1, 2, 3, 42])
        u = rng.choice(names)
        e = rng.choice(["a", "b", "c", "d", "Á"]) + "@x.test"
        body = (f'{{"username": "{u}", "email": "{e}", "nombre_completo": "N", '
                f'"rol": "HUESPED"}}')
        cambios.append((seq, ts, "usuarios", "actualizar", rid, body))
        reqs.append((seq, rid, u, e))
    df = spark.createDataFrame(cambios, schemas.CAMBIOS_CATALOGO)
    out = catalog.update_rows(df, "usuarios", table)
    got = {r.seq: r.motivo for r in out.result.collect()}
    state, want = dict(users), {}
    for seq, rid, u, e in reqs:
        if rid not in state:
            want[seq] = "id_inexistente"
        elif any(i != rid and (_fold(su) == _fold(u) or _fold(se) == _fold(e))
                 for i, (su, se) in state.items()):
            want[seq] = "duplicado"
        else:
            want[seq] = None
            state[rid] = (u, e)
    assert got == want
    final = {r.id: (r.username, r.email) for r in out.tables["usuarios"].collect()}
    assert final == state


def test_long_chains_of_catalog_requests(spark):
    ts, n = dt.datetime(2026, 7, 1), 1000
    body = ('{{"username": "u{}", "password": "h", "email": "e{}@x.test", "nombre_completo": "N", '
            '"rol": "HUESPED"}}')
    # Each insert shares a value with the one before: every other one is accepted.
    inserts = [(k, ts, "usuarios", "insertar", None, body.format((k + 1) // 2, k // 2))
               for k in range(1, n + 1)]
    users = spark.createDataFrame([(k, f"old{k}", "h", f"old{k}@x.test", "N", "HUESPED", 1, None)
                                   for k in range(1, 11)], schemas.USUARIOS)
    out = catalog.insert_rows(spark.createDataFrame(inserts, schemas.CAMBIOS_CATALOGO), "usuarios", users)
    assert {r.seq: r.aceptada for r in out.result.collect()} == {k: k % 2 == 1 for k in range(1, n + 1)}
    # All updates ask for one address, which its holder gives up at every 100th request.
    updates, want, holder = [], {}, None
    for k in range(1, n + 1):
        row, address = (holder, f"free{k}") if k % 100 == 0 else (k % 10 + 1, "wanted")
        updates.append((k, ts, "usuarios", "actualizar", row, body.format(f"n{row}", address)))
        want[k] = address != "wanted" or holder in (None, row)
        if want[k]:
            holder = row if address == "wanted" else None
    out = catalog.update_rows(spark.createDataFrame(updates, schemas.CAMBIOS_CATALOGO), "usuarios", users)
    assert {r.seq: r.aplicada for r in out.result.collect()} == want


def test_overlap_join_does_not_depend_on_bucket_width(spark):
    rng = random.Random(17)
    left = _stays(rng, 200, 5)
    right = _stays(rng, 200, 5)
    lf = spark.createDataFrame(left, "a long, room long, a_ini date, a_fin date")
    rf = spark.createDataFrame(right, "b long, room long, b_ini date, b_fin date")
    results = [sorted((r.a, r.b) for r in overlap_join(lf, rf, "room", ("a_ini", "a_fin"),
                                                       ("b_ini", "b_fin"), width=w).collect())
               for w in (1, 3, 7, 30)]
    assert all(r == results[0] for r in results[1:])


def test_sequence_number_treats_null_groups_as_one_group(spark):
    rows = [(i, None if i % 3 == 0 else i % 2, i * 7 % 11) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, g long, t int")
    order = [F.col("t").asc(), F.col("id").asc()]
    got = sequence_number(df, order, ["g"], num_partitions=4)
    want = df.withColumn("posicion", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.select("id", "posicion").collect()) == \
        sorted(want.select("id", F.col("posicion").cast("long")).collect())
