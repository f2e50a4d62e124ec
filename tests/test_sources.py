"""Round trips of the readers and writers, and the publishing jobs."""

import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.plans import reports as pr
from posada.plans import maintenance as pm
from posada.sources.sinks import write_report, write_text_lines
from posada.sources.tables import read_csv_table, read_report, read_sink, read_table
from tests.compare import data_dir

SCHEMA = T.StructType([T.StructField("anio", T.IntegerType()),
                       T.StructField("mes", T.IntegerType()),
                       T.StructField("total", T.DoubleType())])


def test_report_round_trip_and_missing_folder(spark, scratch):
    df = spark.createDataFrame([(2025, 2, 1.5), (2025, 1, 2.0)], SCHEMA)
    path = os.path.join(scratch, "r")
    write_report(df, path, ["anio", "mes"])
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as fh:
        assert fh.readline().strip() == "anio,mes,total"
    back = read_report(spark, path, SCHEMA)
    assert [tuple(r) for r in back.orderBy("mes").collect()] == [(2025, 1, 2.0), (2025, 2, 1.5)]
    assert read_report(spark, os.path.join(scratch, "absent"), SCHEMA).count() == 0


def test_csv_table_binds_by_header_name(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as fh:
        fh.write("total,mes,anio\n3.5,4,2024\nnot-a-number,5,2024\n")
    got = read_csv_table(spark, path, SCHEMA).orderBy("mes").collect()
    assert [tuple(r) for r in got] == [(2024, 4, 3.5), (2024, 5, None)]
    with open(path, "w") as fh:
        fh.write("mes,anio\n4,2024\n")
    with pytest.raises(ValueError):
        read_csv_table(spark, path, SCHEMA)


def test_sink_reads_every_file_and_skips_a_corrupt_one(spark, scratch):
    folder = os.path.join(scratch, "w")
    os.makedirs(folder)
    now = time.time()
    for k, value in enumerate([1.0, 2.0]):
        sub = os.path.join(scratch, f"tmp{k}")
        spark.createDataFrame([(2025, k, value)], SCHEMA).coalesce(1).write.parquet(sub)
        part = [f for f in os.listdir(sub) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"p{k}.parquet")
        os.link(os.path.join(sub, part), target)
        os.utime(target, (now - 100 + k, now - 100 + k))
    tiny = os.path.join(folder, "p9.parquet")
    with open(tiny, "wb") as fh:
        fh.write(b"x")
    os.utime(tiny, (now, now))
    got = read_sink(spark, folder, SCHEMA)
    assert sorted(r.total for r in got.collect()) == [1.0, 2.0]


def test_text_lines(spark, scratch):
    df = spark.createDataFrame([("a,1.00",), ("Total tienda,1.00",)], "linea string")
    path = os.path.join(scratch, "txt")
    write_text_lines(df, path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["Total tienda,1.00", "a,1.00"]


def test_publish_reports_then_dashboard_from_folders(spark, scratch):
    tables = data_dir("sf0.001")
    written = pr.publish_reports(spark, tables, scratch)
    assert set(written) == set(pr.REPORT_FOLDERS)
    top = written["servicios_mas_consumidos"]
    parts = [f for f in os.listdir(top) if f.startswith("part-") and f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(top, parts[0])) as fh:
        rows = [line.strip().split(",") for line in fh][1:]
    keys = [(int(r[0]), int(r[1]), int(r[-1])) for r in rows]
    assert keys == sorted(keys)
    from_files = pr.dashboard_from_reports(spark, scratch).first()
    fresh = pr.dashboard_kpis(spark, tables).first()
    assert tuple(from_files) == pytest.approx(tuple(fresh))
    empty = pr.dashboard_from_reports(spark, os.path.join(scratch, "nothing")).first()
    assert tuple(empty) == (None, None, None, 0)


def test_operation_writes_new_snapshots(spark, scratch):
    tables = data_dir("sf0.001")
    out = os.path.join(scratch, "snap")
    outcome = pm.apply_operation(spark, "admit_reservations", tables, out)
    accepted = outcome.result.filter("aceptada").count()
    before = read_table(spark, tables, "reservas").count()
    assert read_table(spark, out, "reservas").count() == before + accepted
    assert os.path.exists(os.path.join(out, "rechazadas_admit_reservations.parquet"))
    with pytest.raises(ValueError):
        pm.apply_operation(spark, "void_charges", tables, tables)


def test_snapshot_copies_every_row_typed_by_key_range(spark, scratch):
    from posada.plans.snapshots import OPERATIONAL, snapshot_tables
    tables = data_dir("sf0.001")
    readers = {n: (lambda n=n: read_table(spark, tables, n, keep_password=True))
               for n in OPERATIONAL}
    summary = {r.tabla: r for r in snapshot_tables(spark, readers, scratch, 3).collect()}
    for name in OPERATIONAL:
        source = read_table(spark, tables, name, keep_password=True)
        copy = read_table(spark, scratch, name, keep_password=True)
        assert summary[name].filas == source.count() == copy.count()
        assert copy.schema == source.schema
        assert summary[name].archivos <= 3
        key = copy.columns[0]
        ranges = sorted((r.lo, r.hi) for r in copy.groupBy(F.col("_metadata.file_path"))
                        .agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect())
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_sales_job_writes_three_folders(spark, scratch):
    from posada.plans.operations import publish_store_sales
    src = os.path.join(scratch, "ventas.txt")
    with open(src, "w") as fh:
        # Made-up shop sales lines.
        fh.write("Té,2.50,2\nPan, 1 ,3,x\nTé,1,1\n")
    out = os.path.join(scratch, "out")
    publish_store_sales(spark, src, out)
    read = {d: sorted(r.value for r in spark.read.text(os.path.join(out, d)).collect())
            for d in ("totales", "total", "mas_vendido")}
    assert read == {"totales": ["Pan,3.00", "Té,6.00"], "total": ["Total tienda,9.00"],
                    "mas_vendido": ["Té,6.00"]}


def test_sql_over_tables_binds_parameters(spark):
    from posada.plans.operations import sql_over_tables
    df = sql_over_tables(spark, data_dir("sf0.001"),
                         "SELECT COUNT(*) AS n FROM reservas WHERE estado = :estado",
                         {"estado": "cancelada"})
    want = read_table(spark, data_dir("sf0.001"), "reservas").filter("estado = 'cancelada'")
    assert df.first().n == want.count()


def test_lookup_flags_missing_keys(spark):
    from posada.operators.audits import lookup
    table = read_table(spark, data_dir("sf0.001"), "habitaciones")
    some = table.select("id").limit(2).collect()
    keys = spark.createDataFrame([(r.id,) for r in some] + [(-5,)], "id long")
    got = {r.id: r.encontrado for r in lookup(keys, table, "id").collect()}
    assert got == {some[0].id: True, some[1].id: True, -5: False}


def test_bills_job_writes_bills_and_errors(spark, scratch):
    tables = data_dir("sf0.001")
    out = os.path.join(scratch, "bills")
    outcome = pm.apply_operation(spark, "reservation_bills", tables, out)
    bills = spark.read.parquet(os.path.join(out, "facturas.parquet"))
    errors = spark.read.parquet(os.path.join(out, "rechazadas_reservation_bills.parquet"))
    assert bills.count() + errors.count() == read_table(spark, tables, "reservas").count()
    assert outcome.result.count() == bills.count()


def test_union_parts_keeps_duplicates_and_fills_missing_columns(spark):
    from posada.sources.tables import union_parts
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    got = sorted((r.k, r.v) for r in union_parts(a, b).collect())
    assert got == [(1, "x"), (1, "x"), (2, None)]


def test_command_line_runs_a_query(spark, scratch):
    from posada.cli import main, query_registry
    assert {"monthly_revenue", "apply_request_log", "stream_service_windows"} <= set(query_registry())
    out = os.path.join(scratch, "q")
    assert main(["query", "monthly_reservations", "--tables", data_dir("sf0.001"),
                 "--out", out, "--format", "csv"]) == 0
    rows = spark.read.option("header", True).csv(out).count()
    assert rows == pr.monthly_reservations(spark, data_dir("sf0.001")).count()


def test_report_reader_skips_unreadable_parts(spark, scratch):
    df = spark.createDataFrame([(2025, 1, 2.0)], SCHEMA)
    path = os.path.join(scratch, "r")
    write_report(df, path, ["anio", "mes"])
    # A made-up damaged part: garbage bytes and a malformed line.
    with open(os.path.join(path, "part-99999-broken.csv"), "wb") as fh:
        fh.write(b"anio,mes,total\n\x00\xff\xfe,not,a,row\nabc,1,2\n")
    got = [tuple(r) for r in read_report(spark, path, SCHEMA).collect()]
    assert (2025, 1, 2.0) in got
    assert all(r[0] is not None for r in got)


def test_command_line_publishes_reports_and_applies_operations(spark, scratch):
    from posada.cli import main
    tables = data_dir("sf0.001")
    assert main(["reports", "--tables", tables, "--out", os.path.join(scratch, "rep")]) == 0
    assert sorted(os.listdir(os.path.join(scratch, "rep"))) == sorted(pr.REPORT_FOLDERS)
    out = os.path.join(scratch, "next")
    assert main(["apply", "void_charges", "--tables", tables, "--out", out]) == 0
    voided = read_table(spark, out, "consumo_servicio").filter("anulado = 1").count()
    before = read_table(spark, tables, "consumo_servicio").filter("anulado = 1").count()
    assert voided >= before


def test_recent_parquet_of_a_missing_folder_is_empty(spark, scratch):
    assert read_sink(spark, os.path.join(scratch, "none"), SCHEMA).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_checks_split_every_row_once(spark, scratch, scale):
    tables = data_dir(scale)
    for op, table in (("validate_reservations", "reservas"),
                      ("validate_charges", "consumo_servicio")):
        out = os.path.join(scratch, f"{op}-{scale}")
        pm.apply_operation(spark, op, tables, out)
        curated = spark.read.parquet(os.path.join(out, f"{table}.parquet"))
        quarantined = spark.read.parquet(os.path.join(out, f"{table}_cuarentena.parquet"))
        assert curated.count() + quarantined.count() == read_table(spark, tables, table).count()
        assert quarantined.filter("motivo IS NULL").count() == 0


def test_latest_minute_is_published_whole_from_many_files(spark, scratch):
    from posada.plans.streaming import publish_latest_windows
    rows = spark.range(400).selectExpr(
        "named_struct('start', timestamp'2026-07-01 10:00:00' + make_interval(0,0,0,0,0,cast(id % 2 as int)),"
        " 'end', timestamp'2026-07-01 10:01:00' + make_interval(0,0,0,0,0,cast(id % 2 as int))) AS window",
        "concat('servicio ', id) AS nombre_servicio", "1L AS total_consumido", "1.0D AS ingresos_generados")
    rows.repartition(64).write.parquet(os.path.join(scratch, "sink", "service_windows"))
    snaps = publish_latest_windows(spark, os.path.join(scratch, "sink"), os.path.join(scratch, "snap"))
    assert snaps["service_windows"].count() == 200 and snaps["activity_windows"].count() == 0


def test_refreshed_bookings_can_be_read_back(spark, scratch):
    from posada.plans.maintenance import apply_operation
    apply_operation(spark, "refresh_totals", data_dir("sf0.001"), scratch)
    assert read_table(spark, scratch, "reservas").where("precio_total > 0").count() > 0


def test_utc_text_tells_the_hours_of_a_clock_change_apart(spark):
    from posada.functions.expressions import iso_micros, utc_period
    times = spark.range(2).selectExpr("timestamp_seconds(1761436800 + 1800 + 3600 * id) AS t")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        got = [r.s for r in times.select(iso_micros("t").alias("s"), *utc_period("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2025-10-26T00:30:00.000000", "2025-10-26T01:30:00.000000"]


def test_sales_keep_small_prices_and_large_quantities(spark):
    from posada.operators.sales import sales_total
    lines = spark.createDataFrame([("x,0.0000004,1000000",), ("y, 1,3000000000",)], "linea string")
    assert sales_total(lines).first().total == 3000000000.4
    with pytest.raises(Exception, match="unparsable sales line"):
        sales_total(spark.createDataFrame([("x,0.00000000001,1",)], "linea string")).collect()


def test_groups_keep_large_ids_next_to_null(spark):
    from pyspark.sql import types as T
    from posada.functions.grouped import map_sorted_groups
    df = spark.createDataFrame([(1, 2**53 + 1), (1, None)], "k long, v long")
    schema = T.StructType([T.StructField("v", T.LongType())])
    got = map_sorted_groups(df, ["k"], ["v"], lambda rows: ({"v": r["v"]} for r in rows), schema)
    assert sorted((r.v for r in got.collect()), key=str) == [2**53 + 1, None]
