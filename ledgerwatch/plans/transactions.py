"""Ingest jobs over the transaction topic: read, decode, parse, validate, encode, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PIN_STATUS, DEFAULT_RULES, RuleConfig
from ..operators import filters, ingest, rules, windows
from ..operators.quality import first_record_per_transaction
from ..schema import TXN_FIELDS, VALID_TXN_COLUMNS
from ..session import materialized
from ..sources import topic as topic_io
from . import tables


def raw_message_read(spark: SparkSession, data_dir: str, servers: str | None = None,
                     topic_name: str = "transactions") -> DataFrame:
    """The whole topic as raw keyed records, from the earliest record of every partition.

    Reads the stored export of the topic; with ``servers`` it reads the live
    topic from the broker instead (earliest offsets, lost offsets tolerated).
    """
    if servers:
        return ingest.raw_records(topic_io.read_kafka_batch(spark, servers, topic_name))
    return ingest.raw_records(tables.topic(spark, data_dir))


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload as UTF-8 text; key, offset and broker time dropped."""
    return ingest.decode_payload(tables.topic(spark, data_dir))


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight payload fields of every record, null where missing or mistyped."""
    return ingest.parse_transactions(tables.topic(spark, data_dir))


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timestamp text of every record that has one, with its UTC event time or null."""
    return ingest.event_time_parse(tables.topic(spark, data_dir))


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with all eight fields and a valid event time, in the wire layout."""
    return tables.valid(spark, data_dir)


def rejected_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that validation drops, counted by their first problem."""
    return ingest.rejected_message_report(tables.topic(spark, data_dir))


def _valid_with_pin_default(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    parsed = ingest.with_event_time(ingest.parse_transactions(tables.topic(spark, data_dir), keep=keep))
    parsed = parsed.withColumn("pinStatus", F.coalesce(F.col("pinStatus"), F.lit(DEFAULT_PIN_STATUS)))
    return parsed.where(ingest.is_valid()).select(*VALID_TXN_COLUMNS, *keep)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions (an absent PIN status taken as SUCCESS) as keyed JSON messages."""
    return topic_io.encode_messages(_valid_with_pin_default(spark, data_dir))


def publish_messages(spark: SparkSession, data_dir: str, servers: str | None = None,
                     topic_name: str = "transactions", partitions: int = 12, folder: str | None = None) -> DataFrame:
    """Publish the encoded messages, each account's in the order of their event times.

    With ``servers`` the records go to the broker, with ``folder`` to a
    file-backed topic there, which is then read back.  Without either nothing
    can be published, and the job fails.
    """
    if not servers and not folder:
        raise ValueError("nothing to publish to: name a broker or a folder")
    order = ("eventTime", "kafka_partition", "kafka_offset")
    messages = topic_io.encode_messages(_valid_with_pin_default(spark, data_dir, *order[1:]), keep=order)
    if servers:
        # One task sends all messages of an account, so none overtakes another.
        messages = messages.repartition("key").sortWithinPartitions("key", *order).select("key", "value")
        topic_io.publish_messages(messages, servers, topic_name)
        return messages
    topic_io.publish_to_folder(messages, folder, partitions, order)
    return spark.read.parquet(folder).select("key", "value")


def ordered_topic_rebuild(spark: SparkSession, data_dir: str, servers: str | None = None,
                          topic_name: str = "transactions", partitions: int = 12, folder: str | None = None) -> DataFrame:
    """A clean topic: repeated and re-sent messages once, keys restored, each account in the order of its event times.

    Of records with the same payload the earliest stays.  Returns each message
    with its ``position`` among those of its key and the record it came from.
    Fails when there is no target or nothing to publish.
    """
    if not servers and not folder:
        raise ValueError("nothing to publish to: name a broker or a folder")
    topic = tables.topic(spark, data_dir).withColumn("digest", F.sha2("payload", 256))
    record = ("broker_time", "kafka_partition", "kafka_offset")
    parsed = ingest.with_event_time(ingest.parse_transactions(topic, keep=(*record, "digest")))
    parsed = parsed.withColumn("pinStatus", F.coalesce(F.col("pinStatus"), F.lit(DEFAULT_PIN_STATUS))).where(ingest.is_valid())
    messages = (topic_io.encode_messages(parsed, keep=("digest", "eventTime", *record)).groupBy("digest")
                .agg(F.min(F.struct(*record)).alias("first"), *[F.any_value(c).alias(c) for c in ("key", "value", "eventTime")])
                .select("key", "value", "eventTime", "first.*"))
    numbered = materialized(topic_io.number_per_key(messages, record), "numbered-messages")
    if numbered.isEmpty():
        raise ValueError("no message to publish")
    if servers:
        topic_io.publish_messages(numbered.repartition("key").sortWithinPartitions("key", "position"), servers, topic_name)
    else:
        topic_io.publish_to_folder(numbered, folder, partitions, ("position",))
    return numbered.select("key", "position", "value", "eventTime", "kafka_partition", "kafka_offset")


def withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions whose type is WITHDRAWAL in any letter case."""
    return filters.withdrawals(tables.valid(spark, data_dir))


def failed_pin_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawals whose PIN check failed, in any letter case."""
    return filters.failed_pin_withdrawals(tables.valid(spark, data_dir))


def high_value_withdrawals(spark: SparkSession, data_dir: str, rules_cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Every single withdrawal above the high-value threshold, PIN status aside."""
    return filters.high_value_withdrawals(tables.valid(spark, data_dir), rules_cfg)


def withdrawal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each withdrawal with its five-minute tumbling window."""
    return windows.withdrawal_windows(filters.withdrawals(tables.valid(spark, data_dir)))


def window_withdrawal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total of withdrawals per account and window, every group."""
    return rules.window_withdrawal_stats(tables.valid(spark, data_dir))


def multiple_withdrawals(spark: SparkSession, data_dir: str, rules_cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Accounts with more than three withdrawals in one window."""
    return rules.multiple_withdrawals(tables.valid(spark, data_dir), rules_cfg)


def window_city_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact sorted set of withdrawal locations per account and window."""
    return rules.window_city_sets(tables.valid(spark, data_dir))


def multiple_cities(spark: SparkSession, data_dir: str, rules_cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Accounts withdrawing in more than three distinct locations in one window."""
    return rules.multiple_cities(tables.valid(spark, data_dir), rules_cfg)


def multiple_cities_approx(spark: SparkSession, data_dir: str, rules_cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The multiple-cities rule thresholding a HyperLogLog++ estimate."""
    return rules.multiple_cities_approx(tables.valid(spark, data_dir), rules_cfg)


def window_failed_pin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-PIN withdrawals per account and window, every group."""
    return rules.window_failed_pin_counts(tables.valid(spark, data_dir))


def repeated_failed_pin(spark: SparkSession, data_dir: str, rules_cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Accounts with more than three failed-PIN withdrawals in one window."""
    return rules.repeated_failed_pin(tables.valid(spark, data_dir), rules_cfg)


def sliding_multiple_withdrawals(spark: SparkSession, data_dir: str, slide: str = "1 minute") -> DataFrame:
    """The multiple-withdrawals rule on five-minute windows sliding every minute."""
    return rules.sliding_multiple_withdrawals(tables.valid(spark, data_dir), DEFAULT_RULES, slide)


def deduplicated_multiple_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiple withdrawals counting each transaction id once (earliest partition and offset wins)."""
    wd = filters.withdrawals(tables.valid(spark, data_dir, "kafka_partition", "kafka_offset"))
    # Only what the rule reads goes through the shuffle.
    counted = wd.select("transactionId", "kafka_partition", "kafka_offset", "accountId", "transactionType", "eventTime", "amount")
    return rules.multiple_withdrawals(first_record_per_transaction(counted))


def multi_rule_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account windows flagged by at least two windowed rules."""
    return rules.multi_rule_windows(tables.valid(spark, data_dir))
