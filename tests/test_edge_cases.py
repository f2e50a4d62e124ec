"""Hand-built edge cases with worked-out answers.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from posada.operators import admission, audits, billing, catalog, dashboard, maintenance
from posada.operators import reports, sales
from posada.sources import schemas

D = dt.date


def booking(i, room, start, end, estado="activa", cliente=1, total=None):
    return (i, cliente, room, start, end, estado, None, total)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def charge(i, res, qty, price, anulado=0, pagado=0, servicio=1, nombre="Spa", when=None):
    return (i, res, None, servicio, nombre, Decimal(price), qty, anulado, None, when, pagado)


def rooms(spark, n, price="100.00"):
    return frame(spark, [(i, 100 + i, 1, "Doble", 2, Decimal(price), "disponible")
                         for i in range(1, n + 1)], schemas.HABITACIONES)


def test_cancellation_rate_counts_exact_status(spark):
    res = frame(spark, [booking(1, 1, D(2025, 1, 3), D(2025, 1, 5), "activa"),
                        booking(2, 1, D(2025, 1, 4), D(2025, 1, 6), "cancelada"),
                        booking(3, 1, D(2025, 1, 9), D(2025, 1, 10), None)], schemas.RESERVAS)
    row = reports.cancellation_rate(res).first()
    assert (row.total_reservas, row.reservas_canceladas, row.tasa_cancelacion) == (3, 1, 33.33)
    assert reports.live_bookings(res).count() == 1


def test_occupancy_counts_check_ins_over_all_rooms(spark):
    res = frame(spark, [booking(1, 2, D(2025, 1, 30), D(2025, 2, 3))], schemas.RESERVAS)
    rows = reports.monthly_occupancy(res, rooms(spark, 4)).collect()
    assert [(r.mes, r.ocupacion_porcentaje) for r in rows] == [(1, 25.0)]
    empty = reports.monthly_occupancy(res, rooms(spark, 0)).first()
    assert empty.ocupacion_porcentaje is None


def test_revenue_skips_voided_and_cancelled(spark):
    res = frame(spark, [booking(1, 1, D(2025, 3, 1), D(2025, 3, 2), total=Decimal("100.00")),
                        booking(2, 1, D(2025, 4, 1), D(2025, 4, 2), "cancelada")],
                schemas.RESERVAS)
    lines = frame(spark, [charge(1, 1, 2, "10.00"), charge(2, 1, 1, "50.00", anulado=1),
                          charge(3, 2, 1, "7.00")], schemas.CONSUMO_SERVICIO)
    rows = reports.monthly_revenue(res, lines).collect()
    assert [(r.mes, r.ingresos_reservas, r.ingresos_servicios, r.ingresos_totales)
            for r in rows] == [(3, 100.0, 20.0, 120.0)]
    services = frame(spark, [(1, "Spa", None, Decimal("10.00"), "disponible")], schemas.SERVICIOS)
    top = reports.monthly_top_services(lines, res, services).collect()
    assert sorted((r.mes, r.total_consumido) for r in top) == [(3, 2), (4, 1)]


def test_visit_frequency_weights_repeated_rows(spark):
    res = frame(spark, [booking(1, 1, D(2025, 5, 1), D(2025, 5, 3)),
                        booking(2, 2, D(2025, 5, 10), D(2025, 5, 15))], schemas.RESERVAS)
    guests = frame(spark, [(1, 1, 7, "titular"), (2, 1, 7, "titular"), (3, 2, 7, "titular")],
                   schemas.HUESPED_RESERVA)
    users = frame(spark, [(7, "ana", "x", "a@b.c", "Ana", "HUESPED", 1, None)], schemas.USUARIOS)
    row = reports.visit_frequency(res, guests, users).first()
    assert (row.total_visitas, row.reservas_distintas, row.promedio_dias_estadia) == (3, 2, 3.0)


def test_top_services_ties_break_by_id(spark):
    res = frame(spark, [booking(1, 1, D(2025, 6, 1), D(2025, 6, 2))], schemas.RESERVAS)
    lines = frame(spark, [charge(i, 1, 1, "1.00", servicio=i) for i in range(1, 12)],
                  schemas.CONSUMO_SERVICIO)
    services = frame(spark, [(i, f"s{i}", None, Decimal("1.00"), None) for i in range(1, 12)],
                     schemas.SERVICIOS)
    top = reports.monthly_top_services(lines, res, services).collect()
    assert [r.id for r in top] == list(range(1, 11))
    assert [r.ranking for r in top] == list(range(1, 11))


def test_bill_balance_and_settlement(spark):
    res = frame(spark, [booking(1, 1, D(2025, 7, 1), D(2025, 7, 4))], schemas.RESERVAS)
    lines = frame(spark, [charge(1, 1, 1, "20.00", pagado=1), charge(2, 1, 1, "30.00"),
                          charge(3, 1, 1, "50.00", anulado=1)], schemas.CONSUMO_SERVICIO)
    hab = rooms(spark, 1)
    bill = billing.reservation_bills(res, hab, lines).first()
    assert (bill.noches, bill.total_habitacion, bill.total_servicios, bill.total) == \
        (3, 300.0, 50.0, 350.0)
    assert billing.outstanding_balances(res, hab, lines).first().saldo_pendiente == 330.0
    req = frame(spark, [(1, dt.datetime(2026, 7, 1), "pagar_reserva", 1) + (None,) * 9,
                        (2, dt.datetime(2026, 7, 2), "pagar_reserva", 1) + (None,) * 9],
                schemas.SOLICITUDES)
    out = maintenance.settle_reservations(req, res, hab, lines)
    assert [r.total_pagado for r in out.result.orderBy("seq").collect()] == [330.0, 300.0]
    assert out.tables["reservas"].first().estado == "pagada"
    assert sorted(r.pagado for r in out.tables["consumo_servicio"].collect()) == [0, 1, 1]


def test_kpis_average_monthly_rates(spark):
    occ = spark.createDataFrame([(2025, 1, 1, 2, 50.0)], "anio int, mes int, "
                                "habitaciones_ocupadas long, total_habitaciones long, "
                                "ocupacion_porcentaje double")
    rev = spark.createDataFrame([], "anio int, mes int, ingresos_reservas double, "
                                "ingresos_servicios double, ingresos_totales double")
    can = spark.createDataFrame([(2025, 1, 2, 1, 50.0), (2025, 2, 8, 0, 0.0)],
                                "anio int, mes int, total_reservas long, "
                                "reservas_canceladas long, tasa_cancelacion double")
    fre = spark.createDataFrame([], "anio int, mes int, id long, nombre_completo string, "
                                "rol string, total_estadias long")
    row = dashboard.dashboard_kpis(occ, rev, can, fre).first()
    assert (row.ocupacion_promedio, row.ingresos_totales, row.tasa_cancelacion_promedio,
            row.usuarios_frecuentes) == (50.0, None, 25.0, 0)


def _requests(spark, rows):
    """rows: (seq, operacion, id_reserva, id_cliente, id_habitacion, inicio, fin, estado)."""
    full = [(s, dt.datetime(2026, 7, 1), op, r, c, h, i, f, e, None, None, None, None)
            for s, op, r, c, h, i, f, e in rows]
    return frame(spark, full, schemas.SOLICITUDES)


def test_booking_conflicts_back_to_back_is_free(spark):
    res = frame(spark, [booking(1, 1, D(2026, 8, 1), D(2026, 8, 5))], schemas.RESERVAS)
    req = _requests(spark, [(1, "crear_reserva", None, 1, 1, D(2026, 8, 5), D(2026, 8, 7), None),
                            (2, "crear_reserva", None, 1, 1, D(2026, 8, 4), D(2026, 8, 6), None),
                            (3, "crear_reserva", None, 1, 1, D(2026, 8, 2), D(2026, 8, 3), None),
                            (4, "editar_reserva", 1, None, 1, D(2026, 8, 2), D(2026, 8, 3),
                             "activa"),
                            (5, "crear_reserva", None, 1, None, D(2026, 8, 2), D(2026, 8, 3),
                             None)])
    got = {r.seq: (r.conflicto, r.n_conflictos)
           for r in audits.booking_conflicts(req, res).collect()}
    assert got == {1: (False, 0), 2: (True, 1), 3: (True, 1), 4: (False, 0), 5: (None, None)}


def test_admission_is_order_dependent(spark):
    users = frame(spark, [(1, "u", "x", "u@x", "U", "HUESPED", 1, None)], schemas.USUARIOS)
    hab = rooms(spark, 1)
    res = frame(spark, [], schemas.RESERVAS)
    guests = frame(spark, [], schemas.HUESPED_RESERVA)
    req = _requests(spark, [(1, "crear_reserva", None, 1, 1, D(2026, 8, 1), D(2026, 8, 5), None),
                            (2, "crear_reserva", None, 1, 1, D(2026, 8, 4), D(2026, 8, 8), None),
                            (3, "crear_reserva", None, 1, 1, D(2026, 8, 7), D(2026, 8, 10), None),
                            (4, "crear_reserva", None, 1, 1, D(2026, 8, 9), D(2026, 8, 9), None),
                            (5, "crear_reserva", None, 2, 1, D(2026, 9, 1), D(2026, 9, 2), None)])
    out = admission.admit_reservations(req, res, users, hab, guests)
    got = {r.seq: (r.aceptada, r.motivo, r.precio_total) for r in out.result.collect()}
    assert got == {1: (True, None, 400.0), 2: (False, "conflicto", None),
                   3: (True, None, 300.0), 4: (False, "fechas_invalidas", None),
                   5: (False, "usuario_inexistente", None)}
    assert out.tables["reservas"].count() == 2
    assert {r.rol for r in out.tables["huesped_reserva"].collect()} == {"titular"}


def test_best_seller_is_by_revenue(spark):
    ventas = spark.createDataFrame([("a,1,10",), ("b, 20 ,1",)], "linea string")
    assert sales.best_seller(ventas).first().producto == "b"


def test_sales_lines_keep_names_and_fail_on_bad_numbers(spark):
    ventas = spark.createDataFrame([(" Té verde ,2.5,2,extra",), ("TÉ VERDE,1,1",),
                                    (" Té verde , 2.50, 2",)], "linea string")
    got = {r.producto: r.total for r in sales.sales_by_product(ventas).collect()}
    assert got == {" Té verde ": 10.0, "TÉ VERDE": 1.0}
    lines = {(r.archivo, r.linea) for r in sales.store_sales_report(ventas).collect()}
    assert ("total", "Total tienda,11.00") in lines
    assert ("mas_vendido", " Té verde ,10.00") in lines
    bad = spark.createDataFrame([("x,abc,1",)], "linea string")
    with pytest.raises(PySparkException):
        sales.sales_total(bad).collect()


def test_cancel_changes_only_status(spark):
    res = frame(spark, [booking(1, 1, D(2026, 8, 1), D(2026, 8, 5), "pagada"),
                        booking(2, 9, D(2026, 8, 1), D(2026, 8, 5), None)], schemas.RESERVAS)
    hab = frame(spark, [(1, 101, 1, "Doble", 2, Decimal("100.00"), "ocupado")],
                schemas.HABITACIONES)
    req = _requests(spark, [(1, "cancelar_reserva", 1, None, None, None, None, None),
                            (2, "cancelar_reserva", 2, None, None, None, None, None),
                            (3, "cancelar_reserva", 77, None, None, None, None, None)])
    out = maintenance.cancel_reservations(req, res, hab)
    got = {r.id_reserva: (r.estado_anterior, r.habitacion_liberada) for r in out.result.collect()}
    assert got == {1: ("pagada", True), 2: (None, False)}
    assert {r.estado for r in out.tables["reservas"].collect()} == {"cancelada"}
    assert out.tables["habitaciones"].first().estado == "disponible"
    assert out.tables["habitaciones"].first().precio == Decimal("100.00")


def test_remove_guests_by_pair(spark):
    guests = frame(spark, [(1, 1, 7, "titular"), (2, 1, 7, "titular"), (3, 1, 8, "acompanante"),
                           (4, 2, 7, "titular")], schemas.HUESPED_RESERVA)
    req = _requests(spark, [(1, "quitar_huesped", 1, 7, None, None, None, None),
                            (2, "quitar_huesped", None, 8, None, None, None, None)])
    kept = {r.id_huesped_reserva for r in maintenance.remove_guests(req, guests).result.collect()}
    assert kept == {3, 4}


def test_ledger_positions_and_status(spark):
    res = frame(spark, [booking(1, 1, D(2026, 8, 1), D(2026, 8, 5))], schemas.RESERVAS)
    lines = frame(spark, [charge(5, 1, None, "3.00", when=None),
                          charge(3, 1, 2, "3.00", anulado=1, when=dt.datetime(2026, 8, 2)),
                          charge(4, 1, 1, "3.00", pagado=1, when=dt.datetime(2026, 8, 2)),
                          charge(6, 2, 1, "3.00")], schemas.CONSUMO_SERVICIO)
    got = {r.id_consumo: (r.posicion, r.importe, r.estado_cargo)
           for r in audits.reservation_charge_ledger(lines, res).collect()}
    assert got == {3: (1, 6.0, "Cancelado"), 4: (2, 3.0, "Pagado"), 5: (3, None, "Pendiente")}


def test_validate_charges_defaults_then_rules(spark):
    lines = frame(spark, [charge(1, 1, None, "1.00", anulado=None, pagado=None),
                          charge(2, 1, -1, "1.00"), charge(3, 1, 1, "1.00", anulado=2),
                          (4, None, None, 1, "Spa", Decimal("1.00"), 1, 0, None, None, 0)],
                  schemas.CONSUMO_SERVICIO)
    got = {r.id_consumo: (r.valido, r.motivo, r.cantidad, r.anulado, r.pagado)
           for r in maintenance.validate_charges(lines).result.collect()}
    assert got == {1: (True, None, 1, 0, 0), 2: (False, "cantidad_negativa", -1, 0, 0),
                   3: (False, "bandera_invalida", 1, 2, 0), 4: (False, "campo_nulo", 1, 0, 0)}


def test_room_nights_spread_over_months(spark):
    res = frame(spark, [booking(1, 1, D(2025, 1, 30), D(2025, 2, 3)),
                        booking(2, 1, D(2025, 2, 1), D(2025, 2, 1))], schemas.RESERVAS)
    from posada.operators.analytics import room_nights_by_month
    got = sorted((r.mes, r.noches_ocupadas, r.noches_disponibles, r.ocupacion_noches)
                 for r in room_nights_by_month(res, rooms(spark, 2)).collect())
    assert got == [(1, 2, 62, 3.23), (2, 2, 56, 3.57)]


def test_replayed_events_use_utc_micro_text(spark):
    lines = frame(spark, [(1, 1, 10, 2, "Bar", Decimal("2.10"), 3, 0, None,
                           dt.datetime(2026, 7, 1, 8, 5, 1), 0),
                          (2, 1, None, 2, "Bar", Decimal("2.10"), 3, 0, None, None, 0)],
                  schemas.CONSUMO_SERVICIO)
    from posada.streaming.replay import charges_to_events
    rows = charges_to_events(lines).collect()
    assert len(rows) == 1 and rows[0].id_huesped == 10
    assert rows[0].timestamp == "2026-07-01T08:05:01.000000"
    assert rows[0].total == pytest.approx(6.3)


def test_event_time_accepts_only_the_two_layouts(spark):
    from posada.functions.expressions import event_time
    texts = ["2026-07-01T10:00:00", "2026-07-01 10:00:00.5", "2026-07-01T10:00:00.1234567",
             "2026-07-01", "2026-02-30 10:00:00", "nope", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.e for r in df.select(event_time("t").alias("e")).collect()]
    assert got[0] is not None and got[1] is not None
    assert got[2:] == [None] * 5


def test_ratio_rounds_exact_halves_up(spark):
    from posada.functions.expressions import half_up_ratio
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (-5, 2), (1, 0)], "a long, b long")
    got = [r.x for r in df.select(half_up_ratio("a", "b", factor=1).alias("x")).collect()]
    assert got == [0.13, 0.33, 0.67, -2.5, None]
    pct = df.select(half_up_ratio("a", "b").alias("x")).collect()
    assert pct[0].x == 12.5


def test_sales_total_is_null_without_lines(spark):
    empty = spark.createDataFrame([], "linea string")
    assert sales.sales_total(empty).first().total is None
    assert sales.best_seller(empty).count() == 0


def test_delete_rows_counts_requests_without_effect(spark):
    from posada.operators.catalog import delete_catalog_rows
    users = frame(spark, [(i, f"u{i}", "x", f"u{i}@x", "U", "HUESPED", 1, None) for i in (1, 2)],
                  schemas.USUARIOS)
    hab = rooms(spark, 1)
    svc = frame(spark, [(1, "Spa", None, Decimal("1.00"), None)], schemas.SERVICIOS)
    ts = dt.datetime(2026, 7, 1)
    cambios = frame(spark, [(1, ts, "usuarios", "eliminar", 1, None),
                            (2, ts, "usuarios", "eliminar", 1, None),
                            (3, ts, "usuarios", "eliminar", 99, None),
                            (4, ts, "usuarios", "eliminar", None, None)], schemas.CAMBIOS_CATALOGO)
    out = delete_catalog_rows(cambios, users, hab, svc)
    got = {r.tabla: (r.filas_eliminadas, r.solicitudes_sin_efecto) for r in out.result.collect()}
    assert got == {"usuarios": (1, 3), "habitaciones": (0, 0), "servicios": (0, 0)}
    assert [r.id for r in out.tables["usuarios"].collect()] == [2]


def test_billing_options_for_paid_bookings_and_room_only_totals(spark):
    res = frame(spark, [booking(1, 1, D(2025, 7, 1), D(2025, 7, 4), "pagada",
                                total=Decimal("1.00"))], schemas.RESERVAS)
    lines = frame(spark, [charge(1, 1, 1, "30.00")], schemas.CONSUMO_SERVICIO)
    hab = rooms(spark, 1)
    assert billing.outstanding_balances(res, hab, lines).first().saldo_pendiente == 330.0
    assert billing.outstanding_balances(res, hab, lines, zero_when_paid=True) \
        .first().saldo_pendiente == 30.0
    assert billing.refresh_totals(res, hab, lines).first().precio_total == 330.0
    assert billing.refresh_totals(res, hab, lines, room_only=True).first().precio_total == 300.0


def test_live_updates_to_memory_sink(spark, scratch):
    import json
    import os

    from posada.streaming import charges
    inp = os.path.join(scratch, "in")
    os.makedirs(inp)
    with open(os.path.join(inp, "a.json"), "w") as fh:
        # Made-up charge events.
        for t, q in (("10:00:10", 1), ("10:00:40", 2)):
            fh.write(json.dumps({"id_consumo": 1, "id_reserva": 1, "id_huesped": 1,
                                 "id_servicio": 1, "nombre_servicio": "Spa",
                                 "precio_aplicado": 1.0, "cantidad": q, "total": float(q),
                                 "timestamp": f"2026-07-01T{t}"}) + "\n")
    timed = charges.with_event_time(charges.read_event_stream(spark, inp))
    query = charges.write_updates(charges.activity_windows(timed), "", os.path.join(scratch, "ck"),
                                  "live_activity_test", sink="memory")
    query.awaitTermination()
    rows = spark.sql("SELECT total_eventos, ingresos_totales FROM live_activity_test").collect()
    assert [(r.total_eventos, r.ingresos_totales) for r in rows] == [(2, 3.0)]


def test_room_type_revenue_adds_up_to_monthly_revenue(spark):
    from tests.compare import data_dir
    from posada.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.01"))
    by_type = reports.monthly_revenue_by_room_type(t.reservas, t.habitaciones, t.consumo_servicio)
    whole = reports.monthly_revenue(t.reservas.join(
        t.habitaciones.select(t.habitaciones.id.alias("id_habitacion")), "id_habitacion",
        "left_semi"), t.consumo_servicio)
    summed = {(r.anio, r.mes): round(r.t, 2) for r in
              by_type.groupBy("anio", "mes").sum("ingresos_totales")
              .withColumnRenamed("sum(ingresos_totales)", "t").collect()}
    assert summed == {(r.anio, r.mes): round(r.ingresos_totales, 2) for r in whole.collect()}


def test_posting_needs_an_active_booking_but_not_an_available_service(spark):
    res = frame(spark, [booking(1, 1, D(2026, 8, 1), D(2026, 8, 3), "pagada"),
                        booking(2, 1, D(2026, 8, 1), D(2026, 8, 3), "activa")], schemas.RESERVAS)
    services = frame(spark, [(4, "Spa", None, Decimal("25.00"), "no disponible")],
                     schemas.SERVICIOS)
    lines = frame(spark, [charge(10, 2, 1, "1.00")], schemas.CONSUMO_SERVICIO)
    ts = dt.datetime(2026, 8, 2, 9, 30)
    req = frame(spark, [(1, ts, "registrar_consumo", 1, None, None, None, None, None, None, 4,
                         None, None),
                        (2, ts, "registrar_consumo", 2, None, None, None, None, None, None, 4,
                         None, None)], schemas.SOLICITUDES)
    out = maintenance.post_charges(req, res, services, lines)
    got = {r.seq: (r.aceptada, r.motivo, r.cantidad, r.precio_aplicado)
           for r in out.result.collect()}
    assert got == {1: (False, "reserva_no_activa", None, None), 2: (True, None, 1, 25.0)}
    assert out.tables["consumo_servicio"].count() == 2


def test_void_and_pay_are_idempotent(spark):
    lines = frame(spark, [charge(1, 1, 1, "1.00"), charge(2, 1, 1, "1.00", pagado=1)],
                  schemas.CONSUMO_SERVICIO)
    once = _requests(spark, [(1, "anular_consumo", None, None, None, None, None, None)])
    once = once.withColumn("id_consumo", F.lit(2).cast("long"))
    twice = once.unionByName(once.withColumn("seq", once.seq + 1))
    one = sorted(tuple(r) for r in maintenance.void_charges(once, lines).result.collect())
    two = sorted(tuple(r) for r in maintenance.void_charges(twice, lines).result.collect())
    assert one == two and {r[0]: r[2] for r in one} == {1: 0, 2: 1}
    again = maintenance.void_charges(once, maintenance.void_charges(once, lines)
                                     .tables["consumo_servicio"]).result
    assert sorted(tuple(r) for r in again.collect()) == one
    pay_once = once.withColumn("operacion", F.lit("pagar_consumo"))
    pay_twice = pay_once.unionByName(pay_once.withColumn("seq", pay_once.seq + 1))
    paid_one = sorted(tuple(r) for r in maintenance.pay_charges(pay_once, lines).result.collect())
    paid_two = sorted(tuple(r) for r in maintenance.pay_charges(pay_twice, lines).result.collect())
    assert paid_one == paid_two and {r[0]: r[3] for r in paid_one} == {1: 0, 2: 1}


def test_ingest_checks_of_users_rooms_and_guests(spark):
    # Made-up accounts, rooms and guests.
    users = spark.createDataFrame(
        [(1, "ana", "x", "ana@h.es", "Ana", "HUESPED"), (2, "ANA", "x", "b@h.es", "Ana", "HUESPED"),
         (3, "eva", "x", "Ana@H.es", "Eva", "ADMIN"), (4, "leo", "x", "l@h.es", "Leo", "JEFE"),
         (5, None, "x", "n@h.es", "Noa", "ADMIN"), (6, "noa", "x", "m@h.es", "Noa", "ADMIN")],
        "id long, username string, password string, email string, nombre_completo string, rol string")
    found = catalog.validate_catalog(users, "usuarios")
    assert {r.id: r.motivo for r in found.result.collect()} == {
        1: None, 2: "username_repetido", 3: "email_repetido", 4: "valor_invalido", 5: "campo_faltante", 6: None}
    assert found.tables["usuarios"].columns == users.columns
    rooms = spark.createDataFrame(
        [(1, 101, 1, "Doble", 2, 50, None), (2, 101, 1, "Doble", 2, 50, None), (3, 103, 1, "Doble", 2, 50, "roto")],
        "id long, numero_habitacion int, piso int, tipo string, capacidad int, precio int, estado string")
    assert {r.id: r.motivo for r in catalog.validate_catalog(rooms, "habitaciones").result.collect()} == {
        1: None, 2: "numero_habitacion_repetido", 3: "valor_invalido"}
    guests = spark.createDataFrame(
        [(1, 7, 1, None), (2, 7, 1, "titular"), (3, 7, 2, "amigo"), (4, None, 2, "titular"), (5, None, 2, "titular")],
        "id_huesped_reserva long, id_reserva long, id_cliente long, rol string")
    assert {r.id_huesped_reserva: r.motivo for r in maintenance.validate_guests(guests).result.collect()} == {
        1: None, 2: "huesped_repetido", 3: "rol_invalido", 4: "campo_nulo", 5: "campo_nulo"}
