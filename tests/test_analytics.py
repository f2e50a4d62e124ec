"""Approximate and learned queries, checked against exact counts and held-out labels."""

from pyspark.sql import functions as F

from posada.functions.components import connected_components
from posada.operators import analytics
from posada.operators.risk import evaluation_auc, score_bookings
from posada.plans.operations import distinct_guests_by_period
from posada.sources.tables import Tables
from tests.compare import data_dir, duck


def test_approx_distinct_guests_within_five_percent(spark):
    tables = data_dir("sf0.01")
    t = Tables(spark, tables)
    got = {(r.anio, r.mes): r.huespedes_distintos for r in
           analytics.approx_distinct_guests_by_month(t.reservas, t.huesped_reserva).collect()}
    want = dict(((a, m), n) for a, m, n in
                duck(tables).execute(analytics.APPROX_DISTINCT_GUESTS_BY_MONTH_SQL).fetchall())
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_stay_length_quantiles_rank_error(spark):
    tables = data_dir("sf0.01")
    t = Tables(spark, tables)
    rows = analytics.stay_length_quantiles(t.reservas, t.habitaciones).collect()
    con = duck(tables)
    for r in rows:
        values = [v for (v,) in con.execute(
            "SELECT CAST(r.fecha_fin - r.fecha_inicio AS INTEGER) FROM reservas r "
            "JOIN habitaciones h ON r.id_habitacion = h.id WHERE r.estado IS NOT NULL "
            "AND r.estado <> 'cancelada' AND h.tipo = ?", [r.tipo]).fetchall()]
        n = len(values)
        assert r.reservas == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def test_cancellation_risk_beats_chance_on_held_out_bookings(spark):
    t = Tables(spark, data_dir("sf0.01"))
    scores = score_bookings(t.reservas, t.habitaciones, t.huesped_reserva).cache()
    assert scores.filter(F.col("conjunto") == "evaluacion").count() >= 1000
    assert evaluation_auc(scores) >= 0.65
    bounds = scores.agg(F.min("prob_cancelacion"), F.max("prob_cancelacion")).first()
    assert 0.0 <= bounds[0] and bounds[1] <= 1.0
    active = t.reservas.filter(F.col("estado") == "activa").count()
    assert scores.filter(F.col("conjunto") == "activa").count() == active


def test_cancellation_risk_after_connected_components(spark):
    links = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(2, 1), (3, 1)}
    t = Tables(spark, data_dir("sf0.001"))
    scores = score_bookings(t.reservas, t.habitaciones, t.huesped_reserva).collect()
    assert scores and all(0 <= r.prob_cancelacion <= 1 for r in scores)


def test_distinct_guests_of_every_range_of_months(spark):
    tables = data_dir("sf0.01")
    months = [m for (m,) in duck(tables).execute(
        "SELECT DISTINCT CAST(date_trunc('month', fecha_inicio) AS DATE) FROM reservas JOIN huesped_reserva USING (id_reserva) "
        "WHERE estado IS NOT NULL AND estado <> 'cancelada' ORDER BY 1").fetchall()]
    got = {(r.desde, r.hasta): r.huespedes_distintos for r in distinct_guests_by_period(spark, tables).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for a, b in [(months[0], months[-1]), (months[3], months[3]), (months[2], months[9])]:
        n = duck(tables).execute(
            "SELECT count(DISTINCT g.id_cliente) FROM reservas r JOIN huesped_reserva g USING (id_reserva) WHERE estado IS NOT NULL "
            "AND estado <> 'cancelada' AND date_trunc('month', fecha_inicio) BETWEEN ? AND ?", [a, b]).fetchone()[0]
        assert abs(got[a, b] - n) <= 0.05 * n
