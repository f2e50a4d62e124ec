"""Streams folded into stored state: the same rows however many arrivals queue up."""

import os

import pytest
from pyspark.sql import functions as F

from posada.plans import streaming
from posada.sources.schemas import EVENTOS_CONSUMO
from posada.sources.tables import Tables
from posada.streaming import arrivals, reconcile
from posada.streaming.folding import Folded, final_rows, fold_stream, stored_stream
from tests.compare import assert_same_rows, data_dir, spark_rows


def windows(spark, folder):
    return final_rows(spark, f"{folder}/service_windows", streaming.SERVICE_WINDOW_FILES)


def append_arrivals(events, folder, low, high):
    """Write the arrivals of some hours as one more file of the table."""
    events.where((F.hour("llegada") >= low) & (F.hour("llegada") < high)).coalesce(1).write.mode("append").parquet(folder)


def test_queued_arrivals_and_runs_in_between_change_no_row(spark, scratch):
    day = Tables(spark, data_dir("sf0.01")).eventos_consumo.where("to_date(llegada) = '2026-07-02'").cache()
    events, stream, snaps = (os.path.join(scratch, d) for d in ("events", "stream", "snapshots"))
    for low, high in ((0, 9), (9, 10), (10, 24)):
        append_arrivals(day, events, low, high)
        published = streaming.publish_stream_windows(spark, events, stream, snaps).collect()
    assert_same_rows(spark_rows(windows(spark, stream)), spark_rows(reconcile.stream_service_windows(day)))
    want = reconcile.latest_service_window(reconcile.stream_service_windows(day))
    assert_same_rows(spark_rows(spark.read.parquet(f"{snaps}/servicios_top_actual.parquet")), spark_rows(want))
    # Made up for the test: a broken and an empty file among the stream's own.
    with open(f"{stream}/service_windows/batch_id=1/dia=2026-07-02/part-broken.parquet", "w") as file:
        file.write("not parquet")
    open(f"{stream}/service_windows/batch_id=1/dia=2026-07-02/part-empty.parquet", "w").close()
    assert streaming.publish_stream_windows(spark, events, stream, snaps).collect() == published


def test_only_the_newest_day_is_opened(spark, scratch):
    for day in ("2026-07-01", "2026-07-02"):
        os.makedirs(f"{scratch}/batch_id=0/dia={day}")
    rows = spark.range(3).select(F.lit(None).cast(streaming.ACTIVITY_WINDOW_FILES["window"].dataType).alias("window"),
                                 F.col("id").alias("total_eventos"), F.lit(1.0).alias("ingresos_totales"))
    for day in ("2026-07-01", "2026-07-02"):
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/batch_id=0/dia={day}")
    newest = streaming.newest_day(spark, scratch, streaming.ACTIVITY_WINDOW_FILES)
    assert newest.count() == 3 and "PartitionFilters: [isnotnull(dia" in newest._jdf.queryExecution().toString()


def test_sessions_in_pieces_equal_those_of_the_whole_table(spark, scratch):
    stored = Tables(spark, data_dir("sf0.01")).eventos_consumo.where("to_date(llegada) <= '2026-07-02'")
    one = stored.withColumn("id_reserva", F.col("id_reserva") % 9).cache()  # busy bookings, so that sessions grow
    pieces = os.path.join(scratch, "pieces")
    for day in ("2026-07-01", "2026-07-02"):
        for low, high in ((0, 7), (7, 8), (8, 24)):
            append_arrivals(one.where(F.to_date("llegada") == day), pieces, low, high)
            fold_stream(stored_stream(spark, pieces, EVENTOS_CONSUMO), f"{scratch}/out", arrivals.OPEN_SESSIONS, arrivals.fold_sessions)
    whole = arrivals.fold_sessions(one, spark.createDataFrame([], arrivals.OPEN_SESSIONS)).final["sessions"]
    assert whole.where("eventos > 1").count() > 0
    assert_same_rows(spark_rows(spark.read.parquet(f"{scratch}/out/sessions").drop("batch_id")), spark_rows(whole))


def test_a_failed_micro_batch_is_repeated_from_the_same_state(spark, scratch):
    events, out, fail = os.path.join(scratch, "events"), os.path.join(scratch, "out"), [False]
    schema = spark.range(1).schema

    def fold(batch, state):
        if fail[0]:
            raise RuntimeError("made up for the test")
        rows = batch.union(state).agg(F.sum("id").alias("id"))
        return Folded(rows, {"sums": rows})

    for number, broken in ((5, False), (7, True), (7, False)):
        fail[0] = broken
        if not (number == 7 and not broken):
            spark.range(number).coalesce(1).write.mode("append").parquet(events)
        run = lambda: fold_stream(stored_stream(spark, events, schema), out, schema, fold)
        if broken:
            with pytest.raises(Exception, match="made up"):
                run()
        else:
            run()
    assert sorted(r.id for r in spark.read.parquet(f"{out}/sums").collect()) == [10, 31]
