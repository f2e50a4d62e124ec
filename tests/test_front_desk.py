"""The live front desk against the batch admission of the same requests."""

import os

from pyspark.sql import functions as F

from posada.operators.admission import admit_reservations
from posada.plans.streaming import answer_booking_requests
from posada.sources.tables import Tables
from posada.streaming import front_desk
from tests.compare import assert_same_rows, data_dir, spark_rows


def test_stops_between_requests_change_no_answer(spark, scratch):
    t = Tables(spark, data_dir("sf0.01"))
    # Three rooms only, so that many requests want what an earlier run has given away.
    room = F.when(F.col("operacion") == "crear_reserva", F.col("id_habitacion") % 3 + 1).alias("id_habitacion")
    asked = t.solicitudes.select(*[room if c == "id_habitacion" else c for c in t.solicitudes.columns]).cache()
    t.reservas = t.reservas.where("id_reserva % 40 = 0").cache()
    arrived, desk = os.path.join(scratch, "arrived"), os.path.join(scratch, "desk")
    cuts = [0, *asked.approxQuantile("seq", [0.3, 0.35], 0.0), 1 << 60]
    for low, high in zip(cuts, cuts[1:]):
        asked.where((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.mode("append").parquet(arrived)
        given = answer_booking_requests(t, arrived, desk)
    whole = admit_reservations(asked, t.reservas, t.usuarios, t.habitaciones, t.huesped_reserva)
    assert given.where("aceptada").count() > 20 and given.where("motivo = 'conflicto'").count() > 20
    assert_same_rows(spark_rows(given), spark_rows(whole.result))
    before = t.reservas.count()
    new = spark.read.parquet(f"{desk}/reservas").drop("batch_id")
    assert_same_rows(spark_rows(t.reservas.union(new.select(t.reservas.columns))), spark_rows(whole.tables["reservas"]))
    assert new.count() == whole.tables["reservas"].count() - before
    assert answer_booking_requests(t, arrived, desk).count() == given.count()


def test_a_calendar_holds_one_stay_for_each_day_of_departure(spark):
    rows = [(1, "2026-01-01", "2026-01-05"), (1, "2026-01-03", "2026-01-05"), (1, "2026-01-05", "2026-01-05"), (2, "2026-01-02", "2026-01-05")]
    stays = spark.createDataFrame(rows, "id_habitacion long, fecha_inicio string, fecha_fin string")
    assert sorted(tuple(r) for r in front_desk.calendar(stays).collect()) == [(1, "2026-01-05", "2026-01-01"), (2, "2026-01-05", "2026-01-02")]
