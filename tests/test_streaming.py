import os
import time
from datetime import datetime, timezone

from pyspark.sql import functions as F
from tessera.plans import streaming as P
from tessera.streaming import metering as sm

from oracle import assert_same


def _message(i, ts, app, nbytes, arrival):
    value = ('{"timestamp": %d, "id": "d%d", "antenna_id": "a", "bytes": %d, "app": "%s"}'
             % (ts, i % 3, nbytes, app)).encode()
    return (i, "devices", 0, i, arrival, None, value)


def _write_batch(spark, folder, rows):
    spark.createDataFrame(rows, sm.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run_once(spark, src, db, storage, ckpt):
    qs = sm.start_metering_streams(sm.message_stream(spark, [src]), db, storage, ckpt,
                                   trigger={"availableNow": True})
    sm.await_all(qs)


def test_late_rows_dropped_and_restart_from_checkpoint(spark, tmp_path):
    src, db, storage, ckpt = (str(tmp_path / n) for n in ("src", "db", "storage", "ckpt"))
    base = 1790812800  # 2026-10-01 00:00 UTC
    now = datetime(2026, 10, 1, 1, tzinfo=timezone.utc)
    # batch 1: events in the 00:00 and 00:20 windows; watermark becomes 00:14
    _write_batch(spark, src, [_message(1, base + 10, "A", 5, now), _message(2, base + 20, "A", 7, now),
                              _message(3, base + 1200, "A", 11, now)])
    _run_once(spark, src, db, storage, ckpt)
    # restart from the checkpoint: batch 2 holds a late event for the closed 00:00 window,
    # an on-time one for 00:20 and one far ahead that closes 00:20
    _write_batch(spark, src, [_message(4, base + 30, "A", 100, now), _message(5, base + 1210, "A", 13, now),
                              _message(6, base + 3600, "A", 1, now)])
    _run_once(spark, src, db, storage, ckpt)
    _run_once(spark, src, db, storage, ckpt)  # a rerun with nothing new adds nothing
    got = {(r.timestamp.minute, r.type): r.value for r in
           sm.read_metric_table(spark, os.path.join(db, "bytes")).where(F.col("type") == "app_total_bytes").collect()}
    assert got == {(0, "app_total_bytes"): 12, (20, "app_total_bytes"): 24}
    archive = spark.read.parquet(os.path.join(storage, "data"))
    assert archive.count() == 6 and set(archive.columns) >= {"year", "month", "day", "hour"}


def test_replay_safe_append_skips_existing_keys(spark, tmp_path):
    path = str(tmp_path / "bytes")
    ts = datetime(2026, 10, 1, 0, 5)
    old = spark.createDataFrame([(ts, "x", 1, "app_total_bytes"), (ts, "x", 1, "app_total_bytes")],
                                "timestamp timestamp, id string, value long, type string")
    sm.load_metric_table(old, path)
    new = spark.createDataFrame([(ts, "x", 9, "app_total_bytes"), (ts, "y", 2, "app_total_bytes")],
                                "timestamp timestamp, id string, value long, type string")
    sm.append_metric_rows(new, path)
    sm.append_metric_rows(new, path)
    rows = sorted((r.id, r.value) for r in sm.read_metric_table(spark, path).collect())
    assert rows == [("x", 1), ("x", 1), ("y", 2)]


def test_append_joins_the_files_of_a_day_and_keeps_nothing_cached(spark, tmp_path):
    path = str(tmp_path / "bytes")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    for first in (0, 1000):
        rows = spark.range(first, first + 1000, numPartitions=8).select(
            F.lit(datetime(2026, 10, 1, 0, 5)).alias("timestamp"), F.col("id").cast("string").alias("id"),
            F.lit(1).cast("long").alias("value"), F.lit("app_total_bytes").alias("type"))
        sm.append_metric_rows(rows, path)
    assert sm.read_metric_table(spark, path).count() == 2000
    assert len(list((tmp_path / "bytes").glob("*/*.parquet"))) == 2
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_reconciliation_matches_sql(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert_same(P.metric_reconciliation(spark, tables), tables, P.METRIC_RECONCILIATION_SQL)


def test_late_losses_are_what_the_stream_missed(spark):
    at = datetime(2026, 10, 1, 0, 1)
    events = spark.createDataFrame([(at, "A", 5), (at, "A", 7), (at, "B", 2)], "event_time timestamp, app string, bytes long")
    streamed = spark.createDataFrame([(at.replace(minute=0), "A", 5)], "timestamp timestamp, id string, value long")
    found = {r["id"]: (r["events"], r["total"], r["all_bytes"], r["dropped"]) for r in P.late_event_losses(events, streamed).collect()}
    assert found == {"A": (2, 5, 12, 7), "B": (1, 0, 2, 2)}


def test_quota_alerts_match_sql(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        alerts = P.stream_quota_alerts(spark, tables)
        assert alerts.count()
        assert_same(alerts, tables, P.QUOTA_ALERTS_SQL)


def test_quota_alerts_do_not_depend_on_cuts_or_restarts(spark, tmp_path):
    # made-up messages of one device: two in the first hour exceed the quotas, one falls back, one is late
    hour = 1790812800  # 2026-10-01 00:00 UTC
    sizes = [(10, 60), (20, 50), (3700, 500), (30, -100), (40, 95), (50, 200)]
    rows = []
    for i, (second, nbytes) in enumerate(sizes):
        value = '{"timestamp": %d, "id": "d", "antenna_id": "a", "bytes": %d, "app": "x"}' % (hour + second, nbytes)
        rows.append((i, "devices", 0, i, datetime(2026, 10, 1, 2, i // 2, tzinfo=timezone.utc), None, value.encode()))
    subscribers = spark.createDataFrame([("d", "n", "low", 100), ("d", "n", "low", 100), ("d", "n", "high", 300), ("d", "n", "none", None),
                                         ("D", "n", "other", 1)], "id string, name string, email string, quota long")
    expected = [("high", 0, 5, 305), ("high", 1, 2, 500), ("low", 0, 1, 110), ("low", 1, 2, 500)]
    for cuts in ([6], [1, 2, 3, 4, 5, 6], [2, 5, 6]):
        source, out, checkpoint = (str(tmp_path / f"{name}{len(cuts)}") for name in ("in", "out", "checkpoint"))
        for first, last in zip([0, *cuts], cuts):
            _write_batch(spark, source, rows[first:last][::-1])
            sm.await_all([sm.start_quota_alerts(sm.message_stream(spark, [source]), subscribers, out, checkpoint, {"availableNow": True})])
        found = spark.read.parquet(out).collect()
        assert sorted((r.email, r.timestamp.hour, r.msg_id, r.usage) for r in found) == expected
