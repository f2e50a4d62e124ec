"""Shape of the physical plans: no cartesian products, pruned scans, pushed filters."""

import contextlib
import glob
import io
import os

import pytest

from posada.plans import maintenance as pm
from posada.plans import operations as po
from posada.plans import reports as pr
from posada.sources.tables import Tables
from tests.compare import data_dir


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_revenue_scans_only_the_columns_it_needs(spark):
    plan = physical_plan(pr.monthly_revenue(spark, data_dir("sf0.001")))
    charges_scan = [line for line in plan.splitlines() if "consumo_servicio" in line][0]
    for unused in ("fecha_anulacion", "nombre_servicio", "id_huesped_reserva", "fecha_consumo"):
        assert unused not in charges_scan
    assert "PushedFilters: [IsNotNull(anulado), EqualTo(anulado,0)" in plan


def test_live_booking_filter_reaches_the_scan(spark):
    plan = physical_plan(po.reservation_guests(spark, data_dir("sf0.001")))
    assert "password" not in plan
    plan = physical_plan(pr.monthly_occupancy(spark, data_dir("sf0.001")))
    assert "IsNotNull(estado), Not(EqualTo(estado,cancelada))" in plan


@pytest.mark.parametrize("name", sorted(set(pm.OPERATIONS) & set(vars(pm))))
def test_maintenance_queries_write_their_new_tables(spark, name):
    tables = data_dir("sf0.001")
    getattr(pm, name)(spark, tables)
    folder = max(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/{name}-*"), key=os.path.getmtime)
    outcome = pm.OPERATIONS[name](Tables(spark, tables))
    for table, rows in outcome.tables.items():
        written = spark.read.parquet(f"{folder}/{table}.parquet")
        assert written.columns == rows.columns and written.count() == rows.count()
