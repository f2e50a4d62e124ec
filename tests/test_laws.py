"""Invariants the queries must keep on real tables, odd ones included."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from posada.plans import maintenance as pm
from posada.plans import operations as po
from posada.plans import reports as pr
from posada.plans import streaming as ps
from posada.sources.tables import read_table
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_laws(spark, scale):
    tables = data_dir(scale)
    bookings = read_table(spark, tables, "reservas").count()
    assert pr.monthly_reservations(spark, tables).agg(F.sum("total_reservas")).first()[0] == bookings
    assert pr.chart_reservations_by_month(spark, tables).agg(F.sum("total_reservas")).first()[0] \
        == bookings
    assert po.daily_reservations(spark, tables).agg(F.sum("total")).first()[0] == bookings
    rates = pr.cancellation_rate(spark, tables)
    assert rates.filter((F.col("tasa_cancelacion") < 0) | (F.col("tasa_cancelacion") > 100)) \
        .count() == 0
    listed = po.list_reservations(spark, tables).agg(F.min("posicion"), F.max("posicion"),
                                                     F.count_distinct("posicion")).first()
    assert tuple(listed) == (1, bookings, bookings)
    top = pr.monthly_top_services(spark, tables)
    w = Window.partitionBy("anio", "mes").orderBy("ranking")
    rises = top.withColumn("_prev", F.lag("total_consumido").over(w)).filter(
        F.col("total_consumido") > F.col("_prev"))
    assert rises.count() == 0
    gaps = top.groupBy("anio", "mes").agg(F.max("ranking").alias("m"), F.count("*").alias("n"))
    assert gaps.filter(F.col("m") != F.col("n")).count() == 0
    purge = {r.tabla: r.filas_eliminadas + r.filas_restantes
             for r in pm.purge_reservations(spark, tables).collect()}
    for name, total in purge.items():
        assert total == read_table(spark, tables, name).count()
    guests = read_table(spark, tables, "huesped_reserva")
    assert pm.remove_guests(spark, tables).join(guests, "id_huesped_reserva", "left_anti") \
        .count() == 0
    readable = read_table(spark, tables, "eventos_consumo").filter(
        F.col("timestamp").rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"))
    backfill = ps.activity_window_backfill(spark, tables).agg(F.sum("total_eventos")).first()[0]
    assert backfill <= readable.count()
