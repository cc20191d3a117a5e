"""The nightly update of the alert table, against the batch rules over everything that has arrived."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerwatch.operators.ingest import valid_transactions
from ledgerwatch.plans import alerts, nightly, tables

from .helpers import topic_rows, txn


def comparable(rows):
    """Alerts without their detection time; sums of amounts may differ in the last digits."""
    return {r["rowKey"]: tuple(round(v, 4) if isinstance(v, float) and v == v else str(v) for k, v in r.asDict().items() if k != "detectedAt")
            for r in rows.collect()}


def test_nightly_runs_end_at_the_batch_result(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    report = nightly.nightly_alert_update(spark, folder, scratch)
    rows, batch = report.collect(), comparable(alerts.alerts(spark, folder))
    assert comparable(nightly.current_alerts(spark, scratch)) == batch
    assert sorted(r["rowKey"] for r in rows if r["previousCount"] is None) == sorted(batch)
    assert all(r["count"] > r["previousCount"] for r in rows if r["previousCount"] is not None)
    day = max(r["runDate"] for r in rows)
    segment = f"seg-{day:%Y%m%d}"
    again = tables.valid(spark, folder, "landing_file").where(F.col("landing_file").startswith(segment)).drop("landing_file")
    nightly.update_alerts(again, scratch, day)
    assert sorted(map(tuple, nightly.update_report(spark, scratch).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_late_and_repeated_records(spark, scratch):
    # Made-up withdrawals of three days; the last two days bring late ones for the first day's window.
    def at(second, n, amount=10.0, **more):
        return txn(f"T{n}", "A", amount, f"2026-03-02T10:00:{second:02d}", **more)

    large = at(30, 9, 60_000.0)
    days = [[at(1, 1), at(2, 2), large], [at(3, 3), large], [at(4, 4, location="Agra"), at(5, 5, pin="FAILED")], []]
    for repeat in range(2):
        for i, payloads in enumerate(days):
            new = valid_transactions(topic_rows(spark, payloads or [None]))
            nightly.update_alerts(new, scratch, dt.date(2026, 3, 2 + i))
        found = sorted((r["runDate"].day, r["reason"], r["count"], r["previousCount"]) for r in nightly.update_report(spark, scratch).collect())
        assert found == [(2, "HIGH_VALUE_WITHDRAWAL", None, None), (3, "MULTIPLE_WITHDRAWALS", 5, None), (4, "MULTIPLE_WITHDRAWALS", 7, 5)]
    everything = valid_transactions(topic_rows(spark, [p for day in days for p in day]))
    assert comparable(nightly.current_alerts(spark, scratch)) == comparable(alerts.alerts_from_transactions(everything))
