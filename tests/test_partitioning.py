"""Results do not depend on how many partitions the shuffles use."""

import pytest

from posada.plans import maintenance as pm
from posada.plans import operations as po
from posada.plans import reports as pr
from posada.plans import streaming as ps
from tests.compare import assert_same_rows, data_dir, spark_rows

QUERIES = [pr.monthly_top_services, po.list_reservations, po.reservation_charge_ledger,
           pm.admit_reservations, pm.apply_request_log, ps.dropped_event_audit,
           pm.insert_catalog_rows]


@pytest.mark.parametrize("build", QUERIES, ids=lambda f: f.__name__)
def test_same_result_for_any_partition_count(spark, build):
    tables = data_dir("sf0.001")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(spark_rows(build(spark, tables)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for other in results[1:]:
        assert_same_rows(other, results[0])
