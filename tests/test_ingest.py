"""Parsing and validation of raw topic records."""

from pyspark.sql import functions as F

from ledgerwatch.operators import ingest, quality
from ledgerwatch.functions.timestamps import parse_event_time, parse_instant
from ledgerwatch.sources.alert_store import typed_alerts
from ledgerwatch.sources.branch_files import AMOUNT_PATTERN

from .helpers import topic_rows, txn


def test_parse_edges(spark):
    # Made-up payloads, each changing one thing in a valid message.
    good = txn("T1", "A1", 700, "2026-03-02T10:00:00")
    cases = [
        good,
        None,
        "",
        '{"transactionId": "T2", "accountId": "A1"',
        "[" + good + "]",
        good.replace('"accountId"', '"AccountId"'),
        good.replace("700", '"4200"'),
        good.replace("700", '"NaN"'),
        good.replace("700", '"Infinity"'),
        good.replace('"T1"', "123"),
        good.replace('"T1"', '""').replace("700", "-5"),
        good[:-1] + ', "channel": "ATM", "deviceInfo": "' + "x" * 3000 + '"}',
        good.replace('"pinStatus": "SUCCESS"', '"pinStatus": null'),
    ]
    parsed = ingest.parse_transactions(topic_rows(spark, cases)).collect()
    assert len(parsed) == len(cases)
    assert parsed[0]["amount"] == 700.0 and parsed[0]["accountId"] == "A1"
    assert all(parsed[i]["transactionId"] is None for i in (1, 2, 3, 4))
    assert parsed[5]["accountId"] is None and parsed[5]["transactionId"] == "T1"
    assert parsed[6]["amount"] is None and parsed[6]["location"] == "Pune"
    assert parsed[7]["amount"] != parsed[7]["amount"]
    assert parsed[8]["amount"] == float("inf")
    assert parsed[9]["transactionId"] == "123"
    assert parsed[10]["transactionId"] == "" and parsed[10]["amount"] == -5.0
    assert parsed[11]["pinStatus"] == "SUCCESS"
    assert parsed[12]["pinStatus"] is None

    valid = ingest.valid_transactions(topic_rows(spark, cases)).select("transactionId").collect()
    assert sorted(r[0] for r in valid) == sorted(["T1", "T1", "T1", "123", "", "T1"])


def test_event_time_forms(spark):
    texts = [
        ("2026-03-02T10:00:00", "2026-03-02 10:00:00.000"),
        ("2026-03-02 10:00:00", "2026-03-02 10:00:00.000"),
        ("2026-03-02T10:00:00.250", "2026-03-02 10:00:00.250"),
        ("2026-03-02T10:00:00+05:30", "2026-03-02 04:30:00.000"),
        ("2026-03-02", "2026-03-02 00:00:00.000"),
        ("2026", "2026-01-01 00:00:00.000"),
        ("2031-03-28T23:06:43", "2031-03-28 23:06:43.000"),
        ("2026-02-30T10:00:00", None),
        ("2026-13-01T00:30:00", None),
        ("31/03/2026 10:00:00", None),
        ("", None),
        ("not-a-date-01", None),
        ("10:00:00", None),
        ("2026-03", None),
        ("2026-03-02T10:00", None),
        ("2026-03-02T10:00:00 ", None),
    ]
    df = spark.createDataFrame(texts, "t string, expected string")
    got = df.select("t", "expected", F.date_format(parse_event_time(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSS").alias("g")).collect()
    for row in got:
        assert row["g"] == row["expected"], row["t"]


def test_rejected_report_adds_up(spark):
    # Made-up payloads with one defect each.
    good = txn("T1", "A1", 700, "2026-03-02T10:00:00")
    cases = [good, None, "", "not json", "[" + good + "]", good.replace('"A1"', "null"),
             good.replace("2026-03-02T10:00:00", "2026-02-30T10:00:00"), "{}"]
    rows = topic_rows(spark, cases)
    report = {r["problem"]: r["records"] for r in ingest.rejected_message_report(rows).collect()}
    assert report == {"null_payload": 2, "not_object": 2, "missing_accountId": 1, "bad_timestamp": 1,
                      "missing_transactionId": 1}
    assert sum(report.values()) + ingest.valid_transactions(rows).count() == rows.count()


def test_unquoted_nan_amount_is_valid_everywhere(spark):
    # A made-up payload whose amount is the bare word NaN, which the parser takes as a number.
    rows = topic_rows(spark, [txn("T1", "A1", float("nan"), "2026-03-02T10:00:00")])
    assert ingest.valid_transactions(rows).count() == 1
    assert ingest.rejected_message_report(rows).count() == 0


def test_duplicate_transactions_by_hand(spark):
    # Made-up records: T1 was sent twice alike and once changed, its first record was exported twice; T2 came once.
    rows = [("T1", 0, 1, "a"), ("T1", 0, 1, "a"), ("T1", 0, 2, "a"), ("T1", 1, 1, "b"), ("T2", 0, 3, "c")]
    valid = spark.createDataFrame(rows, "transactionId string, kafka_partition int, kafka_offset bigint, payloadText string")
    found = quality.duplicate_transactions(valid)
    assert [tuple(r) for r in found.collect()] == [("T1", 4, 3, 2)]


def test_decode_round_trip(spark):
    # Made-up payloads, including decomposed Unicode and Devanagari text.
    cases = [txn("T1", "A1", 1, "2026-03-02T10:00:00", location="Nellūru"), "", None, "कोलवड़ी"]
    rows = topic_rows(spark, cases)
    decoded = ingest.decode_payload(rows).select(F.col("json").cast("binary").alias("b")).collect()
    assert [r["b"] for r in decoded] == [r["payload"] for r in rows.collect()]


def test_a_trailing_newline_is_no_part_of_a_value(spark):
    texts = ["2026-03-02T10:00:00", "2026-03-02T10:00:00Z", "12", "1.5"]
    rows = spark.createDataFrame([(x + end,) for x in texts for end in ("", "\n")], "x string")
    x = F.col("x")
    found = [tuple(v is not None for v in r) for r in rows.select(
        parse_event_time(x), parse_instant(x), F.when(x.rlike(AMOUNT_PATTERN), x)).collect()]
    assert found == [(True, False, False), (False,) * 3, (True, True, False), (False,) * 3, (False, False, True), (False,) * 3, (False, False, True), (False,) * 3]
    cells = typed_alerts(spark.createDataFrame(
        [("k", "transaction", "amount", "1.5\n", None), ("k", "fraud", "batchId", "3\n", None), ("k", "fraud", "reason", "R", None)],
        "row_key string, family string, qualifier string, cell_value string, cell_ts timestamp")).first()
    assert (cells["amount"], cells["batchId"]) == (None, None)
