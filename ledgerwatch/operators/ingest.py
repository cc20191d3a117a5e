"""From raw topic records to validated transactions.

Each stage works on batch and streaming DataFrames alike.  The payload is
parsed once per record (``inline(array(from_json(...)))``) so later filters on
individual fields do not re-run the JSON parser.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payload import decode_utf8, is_json_object, parse_payload
from ..functions.timestamps import parse_event_time
from ..schema import TXN_FIELDS, VALID_TXN_COLUMNS

# Column names of the raw keyed record, as a broker source presents it.
RAW_RECORD_COLUMNS = ("key", "value", "partition", "offset", "brokerTime")


def raw_records(topic_export: DataFrame) -> DataFrame:
    """Topic export rows as raw keyed records: key, value, partition, offset, brokerTime.

    Nothing is parsed or dropped; null keys and payloads pass through.
    """
    return topic_export.select(
        F.col("msg_key").alias("key"),
        F.col("payload").alias("value"),
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        F.col("broker_time").alias("brokerTime"),
    )


def decode_payload(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """The payload as UTF-8 text in column ``json``; key, offset and broker time are dropped."""
    return df.select(decode_utf8(F.col(payload_col)).alias("json"))


def parse_transactions(df: DataFrame, payload_col: str = "payload", keep: Sequence[str] = ()) -> DataFrame:
    """The eight payload fields per record, null where missing or mistyped; nothing dropped.

    ``keep`` names input columns carried alongside the parsed fields.
    """
    parsed = parse_payload(decode_utf8(F.col(payload_col)))
    return df.select(*keep, F.inline(F.array(parsed)))


def with_event_time(df: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Add ``eventTime``: the zone-less text as UTC, null when it is no valid time."""
    return df.withColumn("eventTime", parse_event_time(F.col(text_col)))


def is_valid(prefix: str = "") -> Column:
    """All eight fields and eventTime are non-null."""
    cond = F.lit(True)
    for name in VALID_TXN_COLUMNS:
        cond = cond & F.col(prefix + name).isNotNull()
    return cond


def valid_transactions(topic_export: DataFrame, keep: Sequence[str] = (), payload_col: str = "payload") -> DataFrame:
    """Validated transactions in the wire layout plus eventTime.

    A record is kept exactly when all eight fields and its event time are
    non-null; the rest are dropped silently.  Values are kept as sent (no
    trimming or case folding); repeated records stay repeated.
    """
    parsed = parse_transactions(topic_export, payload_col, keep)
    # eventTime comes out of a generator, so the validity filter reads the
    # computed column instead of Catalyst inlining the parse into the filter
    # and evaluating it a second time.
    fields = [F.col(c) for c in (*keep, *TXN_FIELDS)]
    timed = parsed.select(F.inline(F.array(F.struct(*fields, parse_event_time(F.col("timestamp")).alias("eventTime")))))
    return timed.where(is_valid()).select(*keep, *VALID_TXN_COLUMNS)


def wire_fields(df: DataFrame) -> DataFrame:
    return df.select(*TXN_FIELDS)


def rejection_problem(payload_text: Column) -> Column:
    """The first thing wrong with a record, or null for one that ``is_valid``.

    Order: null_payload (null or empty), not_object, missing_<field> for the
    first null field in wire order, bad_timestamp.
    """
    return F.when(is_valid(), F.lit(None).cast("string")).when(
        payload_text.isNull() | (payload_text == ""), F.lit("null_payload")
    ).when(
        ~is_json_object(payload_text), F.lit("not_object")
    )


def classify_records(topic_export: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Every record with its parsed fields, eventTime and ``problem`` (null when valid)."""
    text = decode_utf8(F.col(payload_col))
    parsed = topic_export.select(
        "*", text.alias("_text"), F.inline(F.array(parse_payload(text)))
    ).withColumn("eventTime", parse_event_time(F.col("timestamp")))
    problem = rejection_problem(F.col("_text"))
    for name in TXN_FIELDS:
        problem = problem.when(F.col(name).isNull(), F.lit("missing_" + name))
    problem = problem.when(F.col("eventTime").isNull(), F.lit("bad_timestamp"))
    return parsed.withColumn("problem", problem).drop("_text")


def rejected_message_report(topic_export: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Records that validation drops, counted by their first problem."""
    return (
        classify_records(topic_export.select(payload_col), payload_col)
        .where(F.col("problem").isNotNull())
        .groupBy("problem")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def event_time_parse(topic_export: DataFrame) -> DataFrame:
    """Timestamp text and derived eventTime for every record that has a timestamp field."""
    parsed = parse_transactions(topic_export)
    return parsed.where(F.col("timestamp").isNotNull()).select(
        "timestamp", parse_event_time(F.col("timestamp")).alias("eventTime")
    )
