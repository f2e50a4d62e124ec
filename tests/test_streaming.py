"""The Structured Streaming job against the batch reconciliation of the same events."""

import json
import os
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from posada.sources.schemas import EVENTOS_CONSUMO
from posada.streaming import charges, reconcile
from tests.compare import assert_same_rows, spark_rows

# Made-up charge events: each inner list is one arrival (one file), in arrival order.
ARRIVALS = [
    [("10:00:10", "Spa", 1, 10.0), ("10:00:59.999999", "Bar", 2, 5.5),
     ("10:01:00", "Spa", 1, 10.0), ("10:02:30", "Bar", 1, 2.75)],
    [("10:00:30", "Spa", 3, 30.0), ("10:01:10", "Bar", 1, 2.75), ("junk", "Bar", 1, 1.0)],
    [("10:03:05", "Spa", 2, 20.0), (None, "Spa", 1, 10.0)],
    [("10:10:00", "Bar", 4, 11.0), ("10:02:59", "Spa", 1, 10.0)],
]


def _event(i, text, name, qty, total):
    ts = None if text is None else (text if text == "junk" else f"2026-07-01T{text}")
    return {"id_consumo": i, "id_reserva": 7, "id_huesped": 70, "id_servicio": 3,
            "nombre_servicio": name, "precio_aplicado": total / qty, "cantidad": qty,
            "total": total, "timestamp": ts}


def _write_arrival(folder, k, rows):
    path = os.path.join(folder, f"arrival-{k:03d}.json")
    with open(path, "w") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")
    stamp = time.time() - 1000 + k
    os.utime(path, (stamp, stamp))


def _stored(spark):
    rows = []
    base = datetime(2026, 7, 1, 11, 0, 0)
    n = 0
    for k, arrival in enumerate(ARRIVALS):
        for text, name, qty, total in arrival:
            n += 1
            e = _event(n, text, name, qty, total)
            rows.append(tuple(e.values()) + (base + timedelta(seconds=k),))
    return spark.createDataFrame(rows, EVENTOS_CONSUMO)


def _events_by_arrival():
    n = 0
    out = []
    for arrival in ARRIVALS:
        batch = []
        for text, name, qty, total in arrival:
            n += 1
            batch.append(_event(n, text, name, qty, total))
        out.append(batch)
    return out


def _flat(df):
    return df.select(F.col("window.start").alias("ws"), F.col("window.end").alias("we"),
                     *[c for c in df.columns if c != "window"])


def test_stream_matches_reconciliation_across_restarts(spark, scratch):
    inp, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(inp)
    # Each arrival lands while the stream is stopped; every run resumes from the same
    # checkpoints, so the watermark settles between arrivals as with spaced arrivals.
    for k, batch in enumerate(_events_by_arrival()):
        _write_arrival(inp, k, batch)
        charges.run_charge_stream(spark, inp, out, ckpt, max_files_per_trigger=1)

    stored = _stored(spark)
    closed = spark.read.parquet(os.path.join(out, "service_windows"))
    assert_same_rows(spark_rows(_flat(closed)),
                     spark_rows(_flat(reconcile.stream_service_windows(stored))))
    activity = spark.read.parquet(os.path.join(out, "activity_windows"))
    assert_same_rows(spark_rows(_flat(activity)),
                     spark_rows(_flat(reconcile.stream_activity_windows(stored))))
    live = charges.latest_updates(spark, os.path.join(out, "live_service_totals"),
                                  ["window", "nombre_servicio"])
    assert_same_rows(spark_rows(_flat(live.select("window", "nombre_servicio",
                                                  "total_consumido", "ingresos_generados"))),
                     spark_rows(_flat(reconcile.stream_live_service_totals(stored))))
    from posada.plans.streaming import publish_latest_windows
    snaps = publish_latest_windows(spark, out, os.path.join(scratch, "snap"))
    assert_same_rows(spark_rows(_flat(snaps["service_windows"])),
                     spark_rows(_flat(reconcile.latest_service_window(
                         reconcile.stream_service_windows(stored)))))
    assert_same_rows(spark_rows(_flat(snaps["activity_windows"])),
                     spark_rows(_flat(reconcile.latest_activity_window(
                         reconcile.stream_activity_windows(stored)))))
    live_act = charges.latest_updates(spark, os.path.join(out, "live_activity_totals"),
                                      ["window"])
    assert_same_rows(spark_rows(_flat(live_act.select("window", "total_eventos",
                                                      "ingresos_totales"))),
                     spark_rows(_flat(reconcile.stream_live_activity_totals(stored))))


def test_queued_files_are_judged_one_by_one(spark, scratch):
    inp, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(inp)
    for k, batch in enumerate(_events_by_arrival()):
        _write_arrival(inp, k, batch)
    charges.run_charge_stream(spark, inp, out, ckpt, queries=("service_windows",), max_files_per_trigger=1)
    closed = spark.read.parquet(os.path.join(out, "service_windows"))
    assert_same_rows(spark_rows(_flat(closed)), spark_rows(_flat(reconcile.stream_service_windows(_stored(spark)))))


def test_reconciliation_rules(spark):
    stored = _stored(spark)
    audit = {(r.timestamp, r.motivo) for r in reconcile.dropped_event_audit(stored).collect()}
    # 10:00:30 arrives after the watermark reached 10:01:30: its window is closed.
    assert ("2026-07-01T10:00:30", "tardio") in audit
    assert ("junk", "sin_tiempo") in audit and (None, "sin_tiempo") in audit
    # 10:01:10 is older than the watermark, but its window [10:01, 10:02) is still open.
    assert all(t != "2026-07-01T10:01:10" for t, _ in audit)
    # 10:02:59 arrives after 10:03:05 moved the watermark to 10:02:05: window still open.
    assert all(t != "2026-07-01T10:02:59" for t, _ in audit)
    closed = {r.start.strftime("%H:%M") for r in
              reconcile.stream_activity_windows(stored).select("window.start").collect()}
    assert closed == {"10:00", "10:01", "10:02", "10:03"}
    backfill = reconcile.activity_window_backfill(stored)
    readable = stored.filter(F.col("timestamp").rlike("^2026")).count()
    assert backfill.agg(F.sum("total_eventos")).first()[0] == readable


def test_csv_event_files_are_read_with_the_guest_column_renamed(spark, scratch):
    inp, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(inp)
    header = ("id_consumo,id_reserva,id_huesped_reserva,id_servicio,nombre_servicio,"
              "precio_aplicado,cantidad,total,timestamp\n")
    rows = ["1,7,70,3,Spa,10.0,1,10.0,2026-07-01T10:00:10\n",
            "2,7,70,3,Spa,10.0,2,20.0,2026-07-01T10:05:00\n"]
    with open(os.path.join(inp, "e.csv"), "w") as fh:
        fh.write(header + "".join(rows))
    charges.run_charge_stream(spark, inp, out, ckpt, queries=("activity_windows",), fmt="csv")
    got = spark.read.parquet(os.path.join(out, "activity_windows")).collect()
    assert [(r.window.start.strftime("%H:%M"), r.total_eventos) for r in got] == [("10:00", 1)]


def test_replayed_charges_feed_the_stream(spark, scratch):
    import datetime as dt

    from posada.plans.streaming import replay_charges, replay_charges_as_events
    from tests.compare import data_dir
    inp, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    replay_charges(spark, data_dir("sf0.001"), inp)
    charges.run_charge_stream(spark, inp, out, ckpt, queries=("service_windows",))
    # One delivery: the stored form of the same events shares one arrival time.
    stored = replay_charges_as_events(spark, data_dir("sf0.001")).withColumn(
        "llegada", F.lit(dt.datetime(2026, 7, 1)).cast("timestamp"))
    written = spark.read.parquet(os.path.join(out, "service_windows"))
    assert written.count() > 0
    assert_same_rows(spark_rows(_flat(written)),
                     spark_rows(_flat(reconcile.stream_service_windows(stored))))


def test_continuous_run_processes_new_files_until_stopped(spark, scratch):
    inp, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(inp)
    started = charges.run_charge_stream(spark, inp, out, ckpt, queries=("live_activity_totals",),
                                        available_now=False)
    query = started["live_activity_totals"]
    try:
        _write_arrival(inp, 0, _events_by_arrival()[0])
        query.processAllAvailable()
    finally:
        query.stop()
    live = charges.latest_updates(spark, os.path.join(out, "live_activity_totals"), ["window"])
    assert live.agg(F.sum("total_eventos")).first()[0] == 4


def test_command_line_runs_the_stream_over_present_files(spark, scratch):
    from posada.cli import main
    inp, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    os.makedirs(inp)
    _write_arrival(inp, 0, _events_by_arrival()[0])
    assert main(["stream", "--input", inp, "--output", out, "--checkpoint", ckpt]) == 0
    closed = spark.read.parquet(os.path.join(out, "activity_windows")).collect()
    assert [(r.window.start.strftime("%H:%M"), r.total_eventos) for r in closed] == [("10:00", 2)]
