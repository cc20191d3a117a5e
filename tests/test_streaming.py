"""Streaming rules on small made-up topic batches: late data, replays, restarts, latest state."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerwatch.config import RuleConfig
from ledgerwatch.plans.alerts import alerts_from_transactions
from ledgerwatch.operators import ingest, rules
from ledgerwatch.streaming import jobs, open_windows, progress, reports, sinks, sources

from .helpers import txn
from .test_rules import demo_payloads

SCHEMA = pa.schema([
    ("landing_file", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
    ("msg_key", pa.binary()), ("payload", pa.binary()), ("broker_time", pa.timestamp("us", tz="UTC")),
])


def write_batches(folder, batches, start=0):
    """One Parquet file per batch, named and timed in arrival order."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 86_400
    for i, payloads in enumerate(batches, start=start):
        seg = f"seg-20260302{i:02d}"
        table = pa.table({
            "landing_file": [f"{seg}-n000"] * len(payloads),
            "kafka_partition": pa.array([0] * len(payloads), pa.int32()),
            "kafka_offset": pa.array([i * 100 + j for j in range(len(payloads))], pa.int64()),
            "msg_key": [b"k"] * len(payloads),
            "payload": [p.encode() for p in payloads],
            "broker_time": [dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)] * len(payloads),
        }, schema=SCHEMA)
        path = os.path.join(folder, f"{seg}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))


def late_batches():
    # One made-up withdrawal per batch: (account, event time).
    rows = [("a", "10:00:00"), ("b", "10:06:00"), ("b", "10:06:01"), ("a", "10:01:00"),
            ("b", "10:07:00"), ("a", "10:02:00"), ("a", "10:03:00")]
    return [[txn(f"T{i}", acc, 10, f"2026-03-02T{t}")] for i, (acc, t) in enumerate(rows)]


def test_late_rows_follow_previous_batch_watermark(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_batches(land, late_batches())
    raw = sources.read_landing_stream(spark, land)
    table, log, ck = (os.path.join(scratch, n) for n in ("table", "log", "ck"))
    no_threshold = RuleConfig(withdrawal_count_threshold=0)
    q = jobs.start_windowed(raw, "MULTIPLE_WITHDRAWALS", table, log, ck, rules=no_threshold, available_now=True)
    q.awaitTermination()
    hist = reports.history(reports.read_stream_alerts(spark, table), "MULTIPLE_WITHDRAWALS", no_threshold)
    got = sorted((r["batchSegment"][-2:], r["accountId"], r["windowStart"].strftime("%H:%M"), r["withdrawalCount"])
                 for r in hist.collect())
    assert got == [("00", "a", "10:00", 1), ("01", "b", "10:05", 1), ("02", "b", "10:05", 2),
                   ("03", "a", "10:00", 2), ("04", "b", "10:05", 3), ("05", "a", "10:00", 3)]
    # The restated watermark rule agrees with the stream.
    topic = spark.read.parquet(land)
    valid = jobs.valid_stream(topic)
    late = reports.late_rows(reports.topic_segments(topic), valid).where(F.col("reason") == "MULTIPLE_WITHDRAWALS").collect()
    assert [(r["batchSegment"][-2:], r["lateRows"]) for r in late] == [("06", 1)]
    marks = {r["batchSegment"][-2:]: r["watermark"].strftime("%H:%M:%S")
             for r in reports.watermark_progress(reports.topic_segments(topic), valid).collect()
             if r["reason"] == "MULTIPLE_WITHDRAWALS"}
    assert marks["01"] == "09:58:00" and marks["03"] == "10:04:01" and marks["05"] == "10:05:00"


class FailOnce:
    def __init__(self, sink, fail_ids):
        self.sink, self.fail_ids, self.failed = sink, set(fail_ids), set()

    def __call__(self, batch, batch_id):
        self.sink(batch, batch_id)
        if batch_id in self.fail_ids and batch_id not in self.failed:
            self.failed.add(batch_id)
            raise RuntimeError("made-up crash before commit")


def _high_value_batches():
    # Made-up high-value withdrawals, one batch re-sending an earlier record.
    b = [[txn(f"H{i}", f"A{i % 3}", 60000 + i, f"2026-03-02T10:0{i}:00")] for i in range(6)]
    b[4].append(b[1][0])
    return b


def test_replayed_batches_leave_the_table_unchanged(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_batches(land, _high_value_batches())
    raw = sources.read_landing_stream(spark, land)
    clean = os.path.join(scratch, "clean")
    q = jobs.start_high_value(raw, clean, clean + "-log", os.path.join(scratch, "ck1"), available_now=True)
    q.awaitTermination()
    table, log = os.path.join(scratch, "t"), os.path.join(scratch, "log")
    sink = FailOnce(sinks.AlertSink("HIGH_VALUE_WITHDRAWAL", table, log, jobs.AlertShape("HIGH_VALUE_WITHDRAWAL")), {2, 5})
    for _ in range(5):
        q = jobs.start_high_value(raw, table, log, os.path.join(scratch, "ck2"), sink=sink, available_now=True)
        try:
            q.awaitTermination()
            break
        except Exception:
            continue
    assert sink.failed == {2, 5}
    cols = ["rowKey", "batchId", "transactionId", "amount"]
    a = sorted(tuple(r) for r in reports.read_stream_alerts(spark, clean).select(*cols).collect())
    b = sorted(tuple(r) for r in reports.read_stream_alerts(spark, table).select(*cols).collect())
    assert a == b and len(a) == 7
    counts = {r["batchSegment"]: r["alerts"] for r in reports.batch_counts(spark, log).collect()}
    assert counts["seg-2026030204"] == 2


def test_stream_latest_equals_batch_without_late_rows(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_batches(land, [[p] for p in demo_payloads()])
    raw = sources.read_landing_stream(spark, land)
    table, log, ck = (os.path.join(scratch, n) for n in ("table", "log", "ck"))
    qs = [jobs.start_high_value(raw, table, log, ck + "/hv", available_now=True)]
    qs += [jobs.start_windowed(raw, r, table, log, f"{ck}/{r}", available_now=True)
           for r in ("MULTIPLE_WITHDRAWALS", "MULTIPLE_CITIES", "REPEATED_FAILED_PIN")]
    jobs.await_all(qs)
    stored = reports.read_stream_alerts(spark, table)
    keys = sorted(r["rowKey"] for r in stored.collect())
    assert keys == [
        "ACC101_MULTIPLE_CITIES_2026-09-22 17:55:00.0_9",
        "ACC101_MULTIPLE_WITHDRAWALS_2026-09-22 17:55:00.0_3",
        "ACC101_MULTIPLE_WITHDRAWALS_2026-09-22 17:55:00.0_9",
        "ACC102_HIGH_VALUE_WITHDRAWAL_2026-09-22T17:57:15_4_FRAUD005",
        "ACC103_MULTIPLE_WITHDRAWALS_2026-09-22 17:55:00.0_8",
        "ACC103_REPEATED_FAILED_PIN_2026-09-22 17:55:00.0_8",
    ]
    latest = reports.alerts_latest(stored)
    batch = alerts_from_transactions(ingest.valid_transactions(spark.read.parquet(land)), 0)
    as_batch = batch.select("reason", "accountId", "alertTime",
                            F.coalesce("withdrawalCount", "cityCount", "failedPinAttempts").alias("count"))
    got = latest.where(F.col("reason") != "HIGH_VALUE_WITHDRAWAL").select("reason", "accountId", "alertTime", "count")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, as_batch.where(F.col("count").isNotNull()).collect()))


def test_resume_matches_uninterrupted_run(spark, scratch):
    batches = late_batches() + [[txn("X1", "a", 5, "2026-03-02T10:11:00")] for _ in range(4)]
    full, part = os.path.join(scratch, "full"), os.path.join(scratch, "part")
    write_batches(full, batches)
    write_batches(part, batches[:5])
    rules = RuleConfig(withdrawal_count_threshold=0)

    def run(folder, name):
        q = jobs.start_windowed(sources.read_landing_stream(spark, folder), "MULTIPLE_WITHDRAWALS",
                                os.path.join(scratch, name), os.path.join(scratch, name + "-log"),
                                os.path.join(scratch, name + "-ck"), rules=rules, available_now=True)
        q.awaitTermination()
        return q

    run(full, "a")
    first = run(part, "b")
    assert first.lastProgress["batchId"] == 4
    write_batches(part, batches[5:], start=5)
    second = run(part, "b")
    assert second.lastProgress["batchId"] == len(batches) - 1
    cols = ["rowKey", "withdrawalCount", "batchSegment"]
    a = sorted(map(tuple, reports.read_stream_alerts(spark, os.path.join(scratch, "a")).select(*cols).collect()))
    b = sorted(map(tuple, reports.read_stream_alerts(spark, os.path.join(scratch, "b")).select(*cols).collect()))
    assert a == b


def test_feed_passes_batches_without_valid_rows(spark, scratch, capsys):
    land = os.path.join(scratch, "landing")
    good = [txn("F1", "A1", 10, "2026-03-02T10:00:00", location="Nellūru " + "x" * 40), txn("F2", "A2", 20, "2026-03-02T10:01:00", ttype="DEPOSIT")]
    # Made-up broken payloads: the middle batch has no valid record at all.
    write_batches(land, [good[:1], ["not json", "{}"], good[1:]])
    raw = sources.read_landing_stream(spark, land)
    feed = os.path.join(scratch, "feed")
    q = jobs.start_feed(raw, feed, os.path.join(scratch, "ck"), available_now=True)
    q.awaitTermination()
    assert "Nellūru " + "x" * 40 in capsys.readouterr().out  # printed untruncated
    rows = spark.read.parquet(feed).orderBy("transactionId").collect()
    assert [(r["transactionId"], r["batchId"]) for r in rows] == [("F1", 0), ("F2", 2)]


def test_rocksdb_state_store_gives_the_same_history(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_batches(land, late_batches())
    raw = sources.read_landing_stream(spark, land)
    no_threshold = RuleConfig(withdrawal_count_threshold=0)
    outs = []
    for store in ("hdfs", "rocksdb"):
        table = os.path.join(scratch, store)
        q = jobs.start_windowed(raw, "MULTIPLE_WITHDRAWALS", table, table + "-log", table + "-ck",
                                rules=no_threshold, state_store=store, available_now=True)
        q.awaitTermination()
        outs.append(sorted(map(tuple, reports.read_stream_alerts(spark, table).select("rowKey", "withdrawalCount").collect())))
    assert outs[0] == outs[1] and len(outs[0]) == 6


def test_console_feed_runs(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_batches(land, [[txn("C1", "A1", 10, "2026-03-02T10:00:00")]])
    q = jobs.start_console_feed(sources.read_landing_stream(spark, land), os.path.join(scratch, "ck"), available_now=True)
    q.awaitTermination()
    assert q.exception() is None


def test_large_batches_of_alerts_are_written_by_tasks(spark, scratch, monkeypatch):
    land = os.path.join(scratch, "landing")
    write_batches(land, _high_value_batches())
    raw, tables = sources.read_landing_stream(spark, land, files_per_trigger=3), []
    for small in (10_000, 2):
        monkeypatch.setattr(sinks, "SMALL_BATCH", small)
        table = os.path.join(scratch, str(small))
        jobs.await_all([jobs.start_high_value(raw, table, table + "-log", table + "-ck", available_now=True)])
        log = sorted((r["batchSegment"], r["alerts"]) for r in reports.batch_counts(spark, table + "-log").collect())
        tables.append((log, sorted(map(tuple, reports.read_stream_alerts(spark, table).drop("detectedAt").collect()), key=str)))
    assert tables[0] == tables[1] and len(tables[0][1]) == 7


def test_monitor_ends_with_its_first_query_and_reports_its_speed(spark, scratch):
    land = os.path.join(scratch, "landing")
    write_batches(land, late_batches())
    raw = sources.read_landing_stream(spark, land)
    table, log, feed, ck = (os.path.join(scratch, n) for n in ("table", "log", "feed", "ck"))
    ended = jobs.start_feed(raw, feed + "-first", ck + "-first", available_now=True)
    ended.awaitTermination()
    queries = jobs.start_monitor(raw, table, log, feed, ck, interval="1 second")
    jobs.await_all([*queries, ended], stop_on_first=True)
    assert len(queries) == 5 and not any(q.isActive for q in queries)
    row = progress.throughput(spark, {"FEED": ended}).first()
    assert (row["query"], row["batches"], row["records"]) == ("FEED", 7, 7) and row["seconds"] > 0 and row["batchesPerSecond"] > 0


def test_progress_log_reports_rows_dropped_by_watermark(spark, scratch):
    from ledgerwatch.streaming.progress import BatchProgressLog

    land = os.path.join(scratch, "landing")
    write_batches(land, late_batches())
    raw = sources.read_landing_stream(spark, land)
    table = os.path.join(scratch, "t")
    log = BatchProgressLog().attach(spark)
    try:
        q = jobs.start_windowed(raw, "MULTIPLE_WITHDRAWALS", table, table + "-log", table + "-ck",
                                rules=RuleConfig(withdrawal_count_threshold=0), name="late_progress", available_now=True)
        q.awaitTermination()
        deadline = time.time() + 30
        while time.time() < deadline and len([r for r in log.records if r[0] == "late_progress"]) < 7:
            time.sleep(0.5)
    finally:
        log.detach(spark)
    mine = sorted(r for r in log.records if r[0] == "late_progress")
    assert [r[2] for r in mine] == list(range(7))
    assert mine[6][4] == 1 and sum(r[4] for r in mine[:6]) == 0
    assert mine[1][3].startswith("2026-03-02T09:58:00")


def test_open_windows_equal_the_batch_counts(spark, scratch):
    # Made-up withdrawals: closed windows, one that the watermark has just passed, and open ones with 1 to 5 withdrawals.
    rows = [("a", "10:00:00", "Pune"), ("a", "10:01:00", "Agra"), ("b", "10:09:59", "Pune")]
    rows += [("a", f"10:12:0{i}", f"City {i % 4}") for i in range(5)] + [("b", "10:12:30", "Pune"), ("b", "10:12:00", "Pune"), ("c", "10:10:00", "")]
    payloads = [txn(f"T{i}", acc, 10, f"2026-03-02T{t}", location=city, pin="failed" if i % 2 else "SUCCESS") for i, (acc, t, city) in enumerate(rows)]
    land = os.path.join(scratch, "landing")
    write_batches(land, [payloads[:3], payloads[3:6], payloads[6:]])
    valid, raw = ingest.valid_transactions(spark.read.parquet(land)), sources.read_landing_stream(spark, land)
    batch = {"MULTIPLE_WITHDRAWALS": rules.window_withdrawal_stats(valid).withColumn("n", F.col("withdrawalCount")),
             "MULTIPLE_CITIES": rules.window_city_sets(valid).withColumn("n", F.col("cityCount")),
             "REPEATED_FAILED_PIN": rules.window_failed_pin_counts(valid).withColumn("n", F.col("failedPinAttempts"))}
    for reason, counts in batch.items():
        checkpoint = os.path.join(scratch, reason)
        jobs.await_all([jobs.start_windowed(raw, reason, os.path.join(scratch, "table"), os.path.join(scratch, "log"), checkpoint, available_now=True)])
        found = sorted(map(tuple, open_windows.open_windows(spark, checkpoint, reason).collect()))
        still_open = counts.where("windowEnd > timestamp'2026-03-02 10:10:30'").collect()
        assert found == sorted((reason, r["accountId"], r["windowStart"], r["windowEnd"], r["n"], max(0, 4 - r["n"])) for r in still_open)
        assert len(found) >= 2
