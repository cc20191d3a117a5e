"""The alert cell store: typed read-back, versions, problems, upsert, compaction, key migration."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerwatch.schema import ALERT_CELLS_SCHEMA
from ledgerwatch.sources import alert_store

T0 = dt.datetime(2026, 2, 4, 4, 51, 14)


def cells(spark):
    # Made-up stored alerts: a windowed alert with two versions of one cell and an exported copy,
    # an old-style high-value key, and an alert with broken values.
    k1 = "ACC1_MULTIPLE_CITIES_2026-02-04 04:50:00.0_10"
    k2 = "ACC2_HIGH_VALUE_WITHDRAWAL_2026-02-04T04:51:00_9"
    k3 = "UNKNOWN_MULTIPLE_WITHDRAWALS_2026-02-04 04:50:00.0_x"
    later = T0 + dt.timedelta(seconds=5)
    rows = [
        (k1, "transaction", "accountId", "ACC1", T0), (k1, "transaction", "timestamp", "2026-02-04 04:50:00.0", T0),
        (k1, "fraud", "reason", "MULTIPLE_CITIES", T0), (k1, "fraud", "detectedAt", "2026-02-04T04:51:14.500Z", T0),
        (k1, "fraud", "batchId", "10", T0), (k1, "fraud", "cityCount", "4", T0),
        (k1, "fraud", "cities", "Pune,Delhi,Agra,Bhuj", T0), (k1, "fraud", "cityCount", "5", later),
        (k1, "fraud", "cities", "Pune,Delhi,Agra,Bhuj,Ujjain", later), (k1, "fraud", "cities", "Pune,Delhi,Agra,Bhuj,Ujjain", later),
        (k2, "transaction", "accountId", "ACC2", T0), (k2, "transaction", "timestamp", "2026-02-04T04:51:00", T0),
        (k2, "fraud", "reason", "HIGH_VALUE_WITHDRAWAL", T0), (k2, "fraud", "detectedAt", "2026-02-04T04:51:14.500Z", T0),
        (k2, "fraud", "batchId", "9", T0), (k2, "transaction", "transactionId", "T9", T0),
        (k2, "transaction", "customerId", "C2", T0), (k2, "transaction", "transactionType", "WITHDRAWAL", T0),
        (k2, "transaction", "amount", "75000.0", T0), (k2, "transaction", "location", "Pune", T0),
        (k2, "transaction", "pinStatus", "SUCCESS", T0),
        (k3, "transaction", "accountId", "UNKNOWN", T0), (k3, "fraud", "reason", "MULTIPLE_WITHDRAWALS", T0),
        (k3, "fraud", "batchId", "x", T0), (k3, "fraud", "withdrawalCount", "4", T0),
        (k3, "fraud", "totalAmount", "1,000", T0), (k3, "fraud", "detectedAt", "yesterday", T0),
    ]
    return spark.createDataFrame(rows, ALERT_CELLS_SCHEMA)


def test_typed_rows_take_newest_versions(spark):
    typed = {r["rowKey"]: r for r in alert_store.typed_alerts(cells(spark)).collect()}
    k1 = typed["ACC1_MULTIPLE_CITIES_2026-02-04 04:50:00.0_10"]
    assert k1["cityCount"] == 5 and k1["cities"] == ["Agra", "Bhuj", "Delhi", "Pune", "Ujjain"]
    assert k1["alertTime"] == dt.datetime(2026, 2, 4, 4, 50) and k1["batchId"] == 10
    k2 = typed["ACC2_HIGH_VALUE_WITHDRAWAL_2026-02-04T04:51:00_9"]
    assert k2["amount"] == 75000.0 and k2["alertTime"] == dt.datetime(2026, 2, 4, 4, 51)
    k3 = typed["UNKNOWN_MULTIPLE_WITHDRAWALS_2026-02-04 04:50:00.0_x"]
    assert k3["batchId"] is None and k3["totalAmount"] is None and k3["detectedAt"] is None


def test_problems(spark):
    current = alert_store.current_cells(cells(spark))
    got = {(r["rowKey"][:4], r["problem"]) for r in alert_store.stored_alert_problems(current).collect()}
    assert got == {
        ("UNKN", "missing:transaction:timestamp"), ("UNKN", "unparseable:batchId"), ("UNKN", "unparseable:totalAmount"),
        ("UNKN", "unparseable:detectedAt"), ("UNKN", "unknown_account"),
    }


def test_compaction_keeps_the_current_view(spark, scratch):
    store = alert_store.CellStore(spark, scratch + "/store")
    store.rewrite(cells(spark))
    before = sorted(map(tuple, alert_store.current_view(store.read()).collect()))
    store.rewrite(alert_store.distinct_versions(store.read()), files=1)
    assert store.file_count() == 1
    after = sorted(map(tuple, alert_store.current_view(store.read()).collect()))
    assert before == after
    assert store.read().count() == cells(spark).count() - 1


def test_upsert_twice_is_the_same(spark, scratch):
    store = alert_store.CellStore(spark, scratch + "/store")
    store.rewrite(cells(spark))
    new = spark.createDataFrame([("ACC1_MULTIPLE_CITIES_2026-02-04 04:50:00.0_10", "fraud", "cityCount", "6")],
                                "rowKey string, family string, qualifier string, value string")
    when = T0 + dt.timedelta(days=1)
    store.append(alert_store.cells_from_encoded(new, when))
    once = sorted(map(tuple, alert_store.current_view(store.read()).collect()))
    store.append(alert_store.cells_from_encoded(new, when))
    twice = sorted(map(tuple, alert_store.current_view(store.read()).collect()))
    assert once == twice and ("ACC1_MULTIPLE_CITIES_2026-02-04 04:50:00.0_10", "fraud", "cityCount", "6") in once
    assert store.read().where(F.col("qualifier") == "cityCount").count() == 4


def test_key_migration(spark):
    plan = alert_store.high_value_key_migration(alert_store.current_cells(cells(spark))).collect()
    assert [(r["oldKey"], r["newKey"], r["cells"]) for r in plan] == [
        ("ACC2_HIGH_VALUE_WITHDRAWAL_2026-02-04T04:51:00_9", "ACC2_HIGH_VALUE_WITHDRAWAL_2026-02-04T04:51:00_9_T9", 11)
    ]


def test_interleaved_appends_never_lose_cells(spark, scratch):
    import pytest

    store = alert_store.CellStore(spark, scratch + "/race")
    store.adopt("/a")
    number, folders = store._current()
    store._switch_to([*folders, "/b"], after=number)
    with pytest.raises(OSError):
        store._switch_to([*folders, "/c"], after=number)
    assert store.folders() == ["/a", "/b"]


def test_rewrite_never_drops_cells_appended_meanwhile(spark, scratch):
    import pytest

    def cell(key):
        return spark.sql(f"SELECT '{key}' row_key, 'fraud' family, 'reason' qualifier, 'x' cell_value, TIMESTAMP'2024-01-01' cell_ts")

    store = alert_store.CellStore(spark, scratch + "/compacted")
    store.append(cell("a"))
    cells = store.read()
    alert_store.CellStore(spark, scratch + "/compacted").append(cell("b"))
    with pytest.raises(OSError):
        store.rewrite(cells)
    assert {r["row_key"] for r in store.read().collect()} == {"a", "b"}
    store.rewrite(store.read())
    assert {r["row_key"] for r in store.read().collect()} == {"a", "b"}
