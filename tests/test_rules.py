"""The four rules, their edges, and the alert shaping of the demo scenario."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerwatch.operators import ingest, rules
from ledgerwatch.operators.alerts import alert_cells
from ledgerwatch.plans.alerts import alerts_from_transactions
from ledgerwatch.sources.alert_store import typed_alerts, cells_from_encoded

from .helpers import topic_rows, txn

DETECTED = dt.datetime(2026, 9, 22, 18, 0, 0, tzinfo=dt.timezone.utc)


def demo_payloads():
    # The ten scripted withdrawals of the demo run, made up for the test, pinned to one window.
    rows = [
        ("FRAUD001", "ACC101", 5000, "17:57:07", "Hyderabad", "SUCCESS"),
        ("FRAUD002", "ACC101", 10000, "17:57:09", "Hyderabad", "SUCCESS"),
        ("FRAUD003", "ACC101", 15000, "17:57:11", "Mumbai", "SUCCESS"),
        ("FRAUD004", "ACC101", 20000, "17:57:13", "Delhi", "SUCCESS"),
        ("FRAUD005", "ACC102", 75000, "17:57:15", "Hyderabad", "SUCCESS"),
        ("FRAUD006", "ACC103", 0, "17:57:17", "Hyderabad", "FAILED"),
        ("FRAUD007", "ACC103", 0, "17:57:19", "Hyderabad", "FAILED"),
        ("FRAUD008", "ACC103", 0, "17:57:21", "Hyderabad", "FAILED"),
        ("FRAUD009", "ACC103", 0, "17:57:23", "Hyderabad", "FAILED"),
        ("FRAUD010", "ACC101", 12000, "17:57:25", "Chennai", "SUCCESS"),
    ]
    return [txn(t, a, amt, "2026-09-22T" + tm, location=loc, pin=pin, customer="CUST" + a[3:])
            for t, a, amt, tm, loc, pin in rows]


def valid_of(spark, payloads):
    return ingest.valid_transactions(topic_rows(spark, payloads))


def test_demo_batch_alerts(spark):
    out = alerts_from_transactions(valid_of(spark, demo_payloads()), 0, DETECTED).orderBy("rowKey").collect()
    keys = [r["rowKey"] for r in out]
    assert keys == [
        "ACC101_MULTIPLE_CITIES_2026-09-22 17:55:00.0_0",
        "ACC101_MULTIPLE_WITHDRAWALS_2026-09-22 17:55:00.0_0",
        "ACC102_HIGH_VALUE_WITHDRAWAL_2026-09-22T17:57:15_0_FRAUD005",
        "ACC103_MULTIPLE_WITHDRAWALS_2026-09-22 17:55:00.0_0",
        "ACC103_REPEATED_FAILED_PIN_2026-09-22 17:55:00.0_0",
    ]
    by_key = {r["rowKey"]: r for r in out}
    assert by_key[keys[0]]["cities"] == ["Chennai", "Delhi", "Hyderabad", "Mumbai"]
    assert by_key[keys[1]]["withdrawalCount"] == 5 and by_key[keys[1]]["totalAmount"] == 62000.0
    assert by_key[keys[3]]["totalAmount"] == 0.0
    assert by_key[keys[4]]["failedPinAttempts"] == 4
    cells = alert_cells(spark.createDataFrame(out)).collect()
    per_key = {}
    for c in cells:
        per_key[c["rowKey"]] = per_key.get(c["rowKey"], 0) + 1
    assert per_key[keys[2]] == 11 and per_key[keys[0]] == 7 and per_key[keys[4]] == 6
    amount = [c["value"] for c in cells if c["rowKey"] == keys[2] and c["qualifier"] == "amount"]
    assert amount == ["75000.0"]


def test_cells_round_trip(spark):
    typed = alerts_from_transactions(valid_of(spark, demo_payloads()), 3, DETECTED)
    encoded = alert_cells(typed)
    back = typed_alerts(cells_from_encoded(encoded, DETECTED))
    cols = [c for c in typed.columns]
    left = sorted(tuple(r) for r in typed.select(*cols).collect())
    right = sorted(tuple(r) for r in back.select(*cols).collect())
    assert left == right


def _one_account(rows):
    # Made-up transactions of one account, one per given row.
    return [txn(f"T{i}", "A9", amt, ts, location=loc, pin=pin, ttype=tt) for i, (amt, ts, loc, pin, tt) in enumerate(rows)]


def _flags(spark, payloads):
    valid = valid_of(spark, payloads)
    got = set()
    for r in alerts_from_transactions(valid, 0, DETECTED).collect():
        got.add(r["reason"])
    return got


def test_rule_edges(spark):
    w = "WITHDRAWAL"
    assert _flags(spark, _one_account([(50000, "2026-03-02T10:00:00", "Pune", "SUCCESS", w)])) == set()
    assert _flags(spark, _one_account([(50000.01, "2026-03-02T10:00:00", "Pune", "SUCCESS", w)])) == {"HIGH_VALUE_WITHDRAWAL"}
    assert _flags(spark, _one_account([(60000, "2026-03-02T10:00:00", "Pune", "SUCCESS", "withdrawal")])) == {"HIGH_VALUE_WITHDRAWAL"}
    assert _flags(spark, _one_account([(60000, "2026-03-02T10:00:00", "Pune", "SUCCESS", "WITHDRAWAL ")])) == set()
    assert _flags(spark, _one_account([(60000, "2026-03-02T10:00:00", "Pune", "FAILED", w)])) == {"HIGH_VALUE_WITHDRAWAL"}
    four = [(10, f"2026-03-02T10:0{m}:{s}", "Pune", "SUCCESS", w) for m, s in ((0, "00"), (1, "00"), (3, "00"), (4, "59"))]
    assert _flags(spark, _one_account(four)) == {"MULTIPLE_WITHDRAWALS"}
    split = [(10, t, "Pune", "SUCCESS", w) for t in ("2026-03-02T10:04:59", "2026-03-02T10:04:59", "2026-03-02T10:05:00", "2026-03-02T10:05:00")]
    assert _flags(spark, _one_account(split)) == set()
    cities = [(10, "2026-03-02T10:01:00", c, "SUCCESS", w) for c in ("Delhi", "delhi", "DELHI", "Pune")]
    assert _flags(spark, _one_account(cities)) == {"MULTIPLE_WITHDRAWALS", "MULTIPLE_CITIES"}
    deposits = [(10, "2026-03-02T10:01:00", c, "FAILED", "DEPOSIT") for c in ("A", "B", "C", "D")]
    assert _flags(spark, _one_account(deposits)) == set()
    statuses = [(0, "2026-03-02T10:01:00", "Pune", s, w) for s in ("failed", "FAILED", "SUCCESS", "Failed", "FAILED")]
    assert _flags(spark, _one_account(statuses)) == {"MULTIPLE_WITHDRAWALS", "REPEATED_FAILED_PIN"}


def test_same_transaction_sent_four_times(spark):
    # A made-up transaction re-sent four times.
    one = txn("T1", "A1", 10, "2026-03-02T10:00:00")
    stats = rules.multiple_withdrawals(valid_of(spark, [one] * 4)).collect()
    assert len(stats) == 1 and stats[0]["withdrawalCount"] == 4


def test_two_high_value_with_one_timestamp(spark):
    # Two made-up high-value withdrawals with one account and timestamp.
    rows = [txn("T1", "A1", 60000, "2026-03-02T10:00:00"), txn("T2", "A1", 61000, "2026-03-02T10:00:00")]
    out = alerts_from_transactions(valid_of(spark, rows), 0, DETECTED).where(F.col("reason") == "HIGH_VALUE_WITHDRAWAL")
    assert out.count() == 2


def test_sliding_contains_tumbling(spark, data_root):
    from ledgerwatch.plans import transactions
    d = f"{data_root}/sf0.001"
    tumbling = transactions.multiple_withdrawals(spark, d).select("accountId", "windowStart")
    sliding = transactions.sliding_multiple_withdrawals(spark, d).select("accountId", "windowStart")
    assert tumbling.subtract(sliding).count() == 0


def test_cross_channel_only_alerts_match_set_difference(spark, data_root):
    from ledgerwatch.plans import alerts as alert_jobs, tables
    from ledgerwatch.schema import VALID_TXN_COLUMNS
    from ledgerwatch.sources.branch_files import branch_transactions

    for folder in ("sf0.001", "sf0.01"):
        d = f"{data_root}/{folder}"
        combined = {(r["reason"], r["accountId"], r["windowStart"]) for r in alert_jobs.combined_source_alerts(spark, d).collect()}
        alone = set()
        for rows in (tables.valid(spark, d), branch_transactions(tables.branch_lines(spark, d)).select(*VALID_TXN_COLUMNS)):
            for name, fn in (("MULTIPLE_WITHDRAWALS", rules.multiple_withdrawals), ("MULTIPLE_CITIES", rules.multiple_cities),
                             ("REPEATED_FAILED_PIN", rules.repeated_failed_pin)):
                alone |= {(name, r["accountId"], r["windowStart"]) for r in fn(rows).collect()}
        got = alert_jobs.cross_channel_only_alerts(spark, d).collect()
        assert {(r["reason"], r["accountId"], r["windowStart"]) for r in got} == combined - alone
        assert all(r["count"] > 3 and r["topicCount"] <= 3 and r["branchCount"] <= 3 for r in got)


def test_cross_channel_burst(spark):
    from ledgerwatch.plans.alerts import cross_channel_only

    # Made-up withdrawals: two at an ATM, two at a branch, four cities, one window.
    topic = valid_of(spark, [txn("T1", "A1", 10, "2026-03-02T10:00:00", location="Pune"),
                             txn("T2", "A1", 10, "2026-03-02T10:01:00", location="Agra")])
    branch = valid_of(spark, [txn("B1", "A1", 10, "2026-03-02T10:02:00", location="Bhuj"),
                              txn("B2", "A1", 10, "2026-03-02T10:03:00", location="Delhi"),
                              txn("B3", "A2", 10, "2026-03-02T10:03:00", location="Delhi")])
    got = sorted((r["reason"], r["accountId"], r["count"], r["topicCount"], r["branchCount"])
                 for r in cross_channel_only(topic, branch).collect())
    assert got == [("MULTIPLE_CITIES", "A1", 4, 2, 2), ("MULTIPLE_WITHDRAWALS", "A1", 4, 2, 2)]
