"""Jobs that follow up alerts, against plain Python over the same valid transactions."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from ledgerwatch.operators import history, investigation
from ledgerwatch.operators.ingest import valid_transactions
from ledgerwatch.plans import alerts, investigations, store, tables, transactions

from .helpers import topic_rows, txn

FIVE = dt.timedelta(minutes=5)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def withdrawals(spark, folder):
    rows = tables.valid(spark, folder, "kafka_partition", "kafka_offset").collect()
    return [r for r in rows if r["transactionType"].upper() == "WITHDRAWAL"]


def window(time):
    return time - (time - dt.datetime(1970, 1, 1)) % FIVE


def by_window(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["accountId"], window(r["eventTime"])].append(r)
    return groups


def failed(rows):
    return [r for r in rows if r["pinStatus"].upper() == "FAILED"]


def reasons_of(rows, limit=3):
    found = {"MULTIPLE_WITHDRAWALS": len(rows), "MULTIPLE_CITIES": len({r["location"] for r in rows}), "REPEATED_FAILED_PIN": len(failed(rows))}
    return [reason for reason, n in found.items() if n > limit]


def large(amount, limit=50_000):
    return amount > limit or amount != amount


def expected_follow_up(rows):
    successes = defaultdict(list)
    for r in rows:
        if r["pinStatus"].upper() == "SUCCESS":
            successes[r["accountId"]].append((r["eventTime"], r["kafka_partition"], r["kafka_offset"], r["transactionId"], r["amount"], r["location"]))
    out = []
    for (account, start), group in by_window(failed(rows)).items():
        if len(group) > 3:
            last = max(r["eventTime"] for r in group)
            s = min((x for x in successes[account] if x[0] > last), default=None)
            out.append((account, start, len(group), last, *((s[0], (s[0] - last).total_seconds(), *s[3:]) if s else (None,) * 5)))
    return sorted(out, key=str)


def test_follow_up_of_failed_pins(spark, folder, withdrawals):
    found = investigations.failed_pin_follow_up(spark, folder)
    assert sorted(map(tuple, found.collect()), key=str) == expected_follow_up(withdrawals)


def test_follow_up_of_a_busy_account(spark):
    # Made-up transactions: one account with thousands of successes, before, during and long after its failures.
    day = dt.datetime(2026, 3, 2, 10)
    times = [(day + dt.timedelta(seconds=s), "SUCCESS") for s in range(0, 4000, 2)]
    times += [(day + dt.timedelta(hours=h, seconds=s), "failed") for h in (0, 1, 5, 9) for s in (7, 8, 9, 11)]
    times += [(day + dt.timedelta(hours=7, seconds=s), "success") for s in (5, 5, 6)]
    payloads = [txn(f"T{i}", "BUSY", 10.0, t.isoformat(), pin=pin) for i, (t, pin) in enumerate(times)]
    valid = valid_transactions(topic_rows(spark, payloads), keep=investigation.RECORD)
    found = sorted(map(tuple, investigation.failed_pin_follow_up(valid).collect()), key=str)
    assert found == expected_follow_up(valid.collect())
    assert [r[5] for r in found] == [1.0, 1.0, 2 * 3600 - 6.0, None]


def test_evidence_of_alerts(spark, folder, withdrawals):
    expected = Counter(("HIGH_VALUE_WITHDRAWAL", r["eventTime"], r["kafka_partition"], r["kafka_offset"]) for r in withdrawals if large(r["amount"]))
    for (_, start), group in by_window(withdrawals).items():
        for reason in reasons_of(group):
            expected.update((reason, start, r["kafka_partition"], r["kafka_offset"]) for r in (failed(group) if reason == "REPEATED_FAILED_PIN" else group))
    found = investigations.alert_evidence_transactions(spark, folder).select("reason", "alertTime", "kafka_partition", "kafka_offset")
    assert Counter(map(tuple, found.collect())) == expected


def test_threshold_backtest(spark, folder, withdrawals):
    groups = by_window(withdrawals)
    expected = {}
    for t in range(1, 11):
        for reason in ("MULTIPLE_WITHDRAWALS", "MULTIPLE_CITIES", "REPEATED_FAILED_PIN"):
            hits = [account for (account, _), g in groups.items() if reason in reasons_of(g, t)]
            expected[reason, float(t)] = len(hits), len(set(hits))
        hits = [r["accountId"] for r in withdrawals if large(r["amount"], 10_000 * t)]
        expected["HIGH_VALUE_WITHDRAWAL", 10_000.0 * t] = len(hits), len(set(hits))
    rows = investigations.rule_threshold_backtest(spark, folder).collect()
    assert len(rows) == 40 and {(r["reason"], r["threshold"]): (r["alerts"], r["accounts"]) for r in rows} == expected
    none = investigation.threshold_backtest(valid_transactions(topic_rows(spark, [None]))).collect()
    assert len(none) == 40 and {(r["alerts"], r["accounts"]) for r in none} == {(0, 0)}


def test_recurring_accounts(spark, folder):
    earlier, new = store.latest_alert_state(spark, folder).collect(), alerts.alerts(spark, folder).collect()
    expected = []
    for account in {r["accountId"] for r in earlier} & {r["accountId"] for r in new} - {None, "UNKNOWN"}:
        a, b = ([r for r in rows if r["accountId"] == account] for rows in (earlier, new))
        expected.append((account, len(a), len(b), sorted({r["reason"] for r in a} & {r["reason"] for r in b}),
                         max((r["alertTime"] for r in a if r["alertTime"]), default=None), min(r["alertTime"] for r in b)))
    assert sorted(map(tuple, investigations.recurring_alert_accounts(spark, folder).collect())) == sorted(expected)


def test_incidents(spark, folder, withdrawals):
    marked, groups = defaultdict(list), by_window(withdrawals)
    for r in alerts.alerts(spark, folder).collect():
        marked[r["accountId"], window(r["alertTime"])].append(r["reason"])
    expected = []
    for account, start in marked:
        if (account, start - FIVE) not in marked:
            end, reasons, rows = start, [], []
            while (account, end) in marked:
                reasons, rows, end = reasons + marked[account, end], rows + groups[account, end], end + FIVE
            expected.append((account, start, end, len(reasons), sorted(set(reasons)), len(rows), sum(r["amount"] for r in rows)))
    found = sorted(map(tuple, investigations.fraud_incidents(spark, folder).collect()))
    assert [r[:6] for r in found] == [r[:6] for r in sorted(expected)]
    assert [r[6] for r in found] == pytest.approx([r[6] for r in sorted(expected)], nan_ok=True)


def test_daily_cities_from_sketches(spark, folder, withdrawals):
    windows, cities = defaultdict(set), defaultdict(set)
    for r in withdrawals:
        start = window(r["eventTime"])
        windows[r["accountId"], start.date()].add(start)
        cities[r["accountId"], start.date()].add(r["location"])
    rows = investigations.daily_city_sketches(spark, folder).collect()
    assert {(r["accountId"], r["day"]): r["windows"] for r in rows} == {k: len(v) for k, v in windows.items()}
    for r in rows:
        exact = len(cities[r["accountId"], r["day"]])
        assert r["cityCount"] >= 1 and abs(r["cityCount"] - exact) <= max(1, 0.15 * exact)


def in_file_order(spark, folder):
    """The messages of a file-backed topic as (partition, key, value), files in name order."""
    rows = spark.read.parquet(folder).selectExpr("partition", "key", "value", "_metadata.file_name AS f", "_metadata.row_index AS i").collect()
    return [(r["partition"], bytes(r["key"]), bytes(r["value"])) for r in sorted(rows, key=lambda r: (r["partition"], r["f"], r["i"]))]


def test_published_messages_keep_each_accounts_order(spark, folder, scratch):
    target = os.path.join(scratch, "topic")
    assert transactions.publish_messages(spark, folder, folder=target).count() == transactions.encode_messages(spark, folder).count()
    times = defaultdict(list)
    partitions = defaultdict(set)
    for partition, key, value in in_file_order(spark, target):
        times[key].append(value)
        partitions[key].add(partition)
    event_times = {r["timestamp"]: r["eventTime"] for r in transactions.event_time_parse(spark, folder).distinct().collect()}
    for values in times.values():
        found = [event_times[json.loads(v)["timestamp"]] for v in values]
        assert found == sorted(found)
    assert {len(p) for p in partitions.values()} == {1}


def test_rebuilt_topic(spark, scratch):
    # Made-up records: a message sent again, one without a key, two of one transaction that differ, and one that is no message.
    first = txn("T1", "A", 5.0, "2026-03-02T10:00:05")
    payloads = [first, txn("T2", "A", 5.0, "2026-03-02T08:00:00"), first, txn("T1", "A", 6.0, "2026-03-02T10:00:05"), txn("T3", "B", 1.0, "2026-03-01T10:00:00"), "{"]
    source, target = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    topic_rows(spark, payloads, key_from_account=False).write.parquet(os.path.join(source, tables.TOPIC_TABLE))
    rows = transactions.ordered_topic_rebuild(spark, source, folder=target).orderBy("key", "position").collect()
    assert [(bytes(r["key"]), r["position"], r["kafka_offset"]) for r in rows] == [(b"A", 1, 1), (b"A", 2, 0), (b"A", 3, 3), (b"B", 1, 4)]
    written = in_file_order(spark, target)
    assert [v for _, k, v in written if k == b"A"] == [bytes(r["value"]) for r in rows if bytes(r["key"]) == b"A"]
    with pytest.raises(ValueError):
        transactions.ordered_topic_rebuild(spark, source)
    empty = os.path.join(scratch, "none")
    topic_rows(spark, [None]).write.parquet(os.path.join(empty, tables.TOPIC_TABLE))
    with pytest.raises(ValueError):
        transactions.ordered_topic_rebuild(spark, empty, folder=target)


def expected_history(rows):
    def as_large(a, b):
        return a != a or a >= b  # NaN is above every amount and equal to itself

    out = []
    for r in rows:
        if large(r["amount"]):
            before = [h for h in rows if h["accountId"] == r["accountId"] and h["eventTime"] < r["eventTime"] and h["pinStatus"].upper() == "SUCCESS"]
            out.append((r["kafka_partition"], r["kafka_offset"], len(before), sum(as_large(h["amount"], r["amount"]) for h in before),
                        sum(h["location"] == r["location"] for h in before), max((h["eventTime"] for h in before), default=None)))
    return sorted(out, key=str)


HISTORY = ("kafka_partition", "kafka_offset", "earlierWithdrawals", "earlierAsLarge", "earlierSameLocation", "previousTime")


def test_history_of_high_value_withdrawals(spark, folder, withdrawals):
    found = investigations.high_value_account_history(spark, folder).select(*HISTORY).collect()
    assert len(found) > 50 and sorted(map(tuple, found), key=str) == expected_history(withdrawals)


def test_history_of_a_busy_account(spark):
    # Made-up transactions: equal times and amounts, infinite and missing numbers, failures, and a second account.
    start = dt.datetime(2026, 3, 2, 10)
    amounts = [60_000.0, 75_000.5, "NaN", 60_000.0, "Infinity", 100.0, 51_000.0, 90_000.0, 60_000.0, 50_000.0, 50_000.01]
    payloads = [txn(f"T{i}", "BUSY" if i % 9 else "OTHER", amounts[i * 7 % 11], (start + dt.timedelta(seconds=i * 37 % 900 // 2)).isoformat(),
                    location=("Pune", "pune", "Agra")[i % 3], pin=("Success", "FAILED", "SUCCESS", "SUCCESS ")[i % 4]) for i in range(400)]
    valid = valid_transactions(topic_rows(spark, payloads), keep=investigation.RECORD)
    valid = valid.unionByName(valid.where("kafka_offset < 20"))
    found = history.high_value_history(valid).select(*HISTORY).collect()
    assert sorted(map(tuple, found), key=str) == expected_history(valid.collect())
    assert history.high_value_history(valid.where("amount < 1000")).count() == 0
