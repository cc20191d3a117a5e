"""Alert shaping: rule results to keyed alert rows, and alert rows to stored text cells.

The four rules meet only here, in one alert layout that is the nullable
superset of their evidence.  Everything is column expressions, so shaping stays
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import HIGH_VALUE, MULTIPLE_CITIES, MULTIPLE_WITHDRAWALS, REPEATED_FAILED_PIN
from ..functions.keys import alert_row_key
from ..functions.timestamps import instant_text, window_key_text
from ..schema import ALERT_COLUMNS, ALERT_SCHEMA, FRAUD_FAMILY, TRANSACTION_FAMILY, TXN_FIELDS

_TYPES = {f.name: f.dataType for f in ALERT_SCHEMA.fields}


def detected_at_literal(detected_at: _dt.datetime | None) -> Column:
    """One detection instant for a whole run or micro-batch, so a replay can reproduce it."""
    when = detected_at or _dt.datetime.now(_dt.timezone.utc)
    if when.tzinfo is None:
        when = when.replace(tzinfo=_dt.timezone.utc)
    return F.lit(when).cast("timestamp")


def _alert_columns(present: dict[str, Column]) -> list[Column]:
    """The columns of the alert layout; fields not ``present`` are null."""
    return [present.get(name, F.lit(None)).cast(_TYPES[name]).alias(name) for name in ALERT_COLUMNS]


def high_value_row_key(batch_id: Column) -> Column:
    """Row key of a high-value alert: account, reason, the event's own time text, batch id, transaction id."""
    return alert_row_key(F.col("accountId"), F.lit(HIGH_VALUE), F.col("timestamp"), batch_id, F.col("transactionId"))


def high_value_columns(batch_id: Column, detected_at: Column) -> list[Column]:
    """The alert of a high-value withdrawal (wire fields and eventTime).

    The key time is the event's own text and the key ends in the transaction id.
    """
    fields = {name: F.col(name) for name in TXN_FIELDS}
    return _alert_columns({**fields, "rowKey": high_value_row_key(batch_id), "reason": F.lit(HIGH_VALUE), "alertTime": F.col("eventTime"),
                           "detectedAt": detected_at, "batchId": batch_id})


# What each windowed rule stores of a window besides its account and start.
WINDOW_MEASURES = {
    MULTIPLE_WITHDRAWALS: ("withdrawalCount", "totalAmount"),
    MULTIPLE_CITIES: ("cityCount", "cities"),
    REPEATED_FAILED_PIN: ("failedPinAttempts",),
}


def windowed_columns(reason: str, batch_id: Column, detected_at: Column) -> list[Column]:
    """The alert of a window (accountId, windowStart and the rule's measures; cities sorted)."""
    time_text = window_key_text(F.col("windowStart"))
    return _alert_columns({
        "rowKey": alert_row_key(F.col("accountId"), F.lit(reason), time_text, batch_id),
        "accountId": F.col("accountId"),
        "reason": F.lit(reason),
        "alertTime": F.col("windowStart"),
        "timestamp": time_text,
        "detectedAt": detected_at,
        "batchId": batch_id,
        **{name: F.col(name) for name in WINDOW_MEASURES[reason]},
    })


def fused_alerts(grouped: DataFrame, batch_id: Column, detected_at: Column, rules_cfg, keep: tuple[str, ...] = ()) -> DataFrame:
    """Alert rows from the combined aggregate of the four rules.

    Input columns: accountId, window, hvKey (null for the windowed group),
    withdrawalCount, totalAmount, cities, failedPinAttempts and hvRows (the
    distinct high-value rows sharing hvKey).  A windowed group gives one row
    per rule it trips; a high-value group gives one row.  ``keep`` names further
    columns to carry along.
    """
    is_window_group = F.col("hvKey").isNull()
    city_count = F.size("cities").cast("bigint")
    windowed = F.array_compact(F.array(
        F.when(F.col("withdrawalCount") > rules_cfg.withdrawal_count_threshold, F.lit(MULTIPLE_WITHDRAWALS)),
        F.when(city_count > rules_cfg.city_count_threshold, F.lit(MULTIPLE_CITIES)),
        F.when(F.col("failedPinAttempts") > rules_cfg.failed_pin_threshold, F.lit(REPEATED_FAILED_PIN)),
    ))
    reasons = F.when(is_window_group, windowed).otherwise(F.array(F.lit(HIGH_VALUE)))
    rows = grouped.select(
        "accountId", "hvKey", "withdrawalCount", "totalAmount", "cities", "failedPinAttempts",
        city_count.alias("cityCount"),
        F.col("window.start").alias("windowStart"),
        F.array_max("hvRows").alias("hv"),
        F.explode(reasons).alias("reason"),
        *keep,
    )
    hv = F.col("reason") == HIGH_VALUE
    time_text = F.when(hv, F.col("hv.timestamp")).otherwise(window_key_text(F.col("windowStart")))

    def only(reason: str, name: str) -> Column:
        return F.when(F.col("reason") == reason, F.col(name))

    def from_hv(name: str) -> Column:
        return F.when(hv, F.col("hv." + name))

    return rows.select(*_alert_columns(
        {
            "rowKey": F.when(hv, F.col("hvKey")).otherwise(
                alert_row_key(F.col("accountId"), F.col("reason"), time_text, batch_id)
            ),
            "accountId": F.col("accountId"),
            "reason": F.col("reason"),
            "alertTime": F.when(hv, F.col("hv.eventTime")).otherwise(F.col("windowStart")),
            "timestamp": time_text,
            "detectedAt": detected_at,
            "batchId": batch_id,
            "transactionId": from_hv("transactionId"),
            "customerId": from_hv("customerId"),
            "transactionType": from_hv("transactionType"),
            "location": from_hv("location"),
            "pinStatus": from_hv("pinStatus"),
            "amount": from_hv("amount"),
            "withdrawalCount": only(MULTIPLE_WITHDRAWALS, "withdrawalCount"),
            "totalAmount": only(MULTIPLE_WITHDRAWALS, "totalAmount"),
            "cityCount": only(MULTIPLE_CITIES, "cityCount"),
            "cities": only(MULTIPLE_CITIES, "cities"),
            "failedPinAttempts": only(REPEATED_FAILED_PIN, "failedPinAttempts"),
        }
    ), *keep)


def one_per_row_key(extra: tuple[str, ...] = ()) -> tuple[list[Column], list[Column]]:
    """Aggregates and columns that leave one alert per rowKey, with the number of rows that shared it as ``copies``.

    Rows sharing a key are copies of one alert; the greatest row (compared field
    by field) is kept so the choice is deterministic.
    """
    others = [c for c in ALERT_COLUMNS if c != "rowKey"] + list(extra)
    return ([F.max(F.struct(*others)).alias("_a"), F.count(F.lit(1)).alias("copies")],
            [F.col("rowKey"), *[F.col("_a." + c).alias(c) for c in others], F.col("copies")])


# Qualifiers stored per family, with the alert column each comes from.
_CELL_FIELDS = (
    (TRANSACTION_FAMILY, "accountId"),
    (TRANSACTION_FAMILY, "timestamp"),
    (TRANSACTION_FAMILY, "transactionId"),
    (TRANSACTION_FAMILY, "customerId"),
    (TRANSACTION_FAMILY, "transactionType"),
    (TRANSACTION_FAMILY, "amount"),
    (TRANSACTION_FAMILY, "location"),
    (TRANSACTION_FAMILY, "pinStatus"),
    (FRAUD_FAMILY, "reason"),
    (FRAUD_FAMILY, "detectedAt"),
    (FRAUD_FAMILY, "batchId"),
    (FRAUD_FAMILY, "withdrawalCount"),
    (FRAUD_FAMILY, "totalAmount"),
    (FRAUD_FAMILY, "cityCount"),
    (FRAUD_FAMILY, "cities"),
    (FRAUD_FAMILY, "failedPinAttempts"),
)


def _cell_text(name: str) -> Column:
    col = F.col(name)
    if name == "detectedAt":
        return instant_text(col)
    if name == "cities":
        return F.array_join(F.array_sort(col), ",")
    return col.cast("string")


def alert_cells(alerts: DataFrame) -> DataFrame:
    """Typed alerts to stored text cells: one row per non-null (family, qualifier).

    Numbers use Spark's standard text (75000.0 for a double, plain digits for a
    long); cities are joined with ',' in sorted order; detectedAt is an ISO-8601
    UTC instant.  alertTime is not stored.
    """
    cells = F.array(
        *[
            F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"), _cell_text(q).alias("value"))
            for fam, q in _CELL_FIELDS
        ]
    )
    return alerts.select("rowKey", F.inline(F.filter(cells, lambda c: c["value"].isNotNull())))
