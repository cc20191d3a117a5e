"""Batch alert jobs: evaluate the four rules over a whole table and keep the alerts.

The three windowed rules share one aggregate (one shuffle on account and
window); the high-value rule is a filter.  The alert table is keyed by row key
and written per reason and batch id, so a rerun replaces its own rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, MULTIPLE_CITIES, MULTIPLE_WITHDRAWALS, REPEATED_FAILED_PIN, RuleConfig
from ..functions.keys import key_range_stop
from ..operators import alerts as shape
from ..operators import filters, rules
from ..operators.windows import tumbling
from ..schema import VALID_TXN_COLUMNS
from ..session import new_work_dir
from ..sources import alert_table
from ..sources.branch_files import branch_rejects, branch_transactions
from . import tables

DEFAULT_LOOKUP_START = "ACC90000000001_MULTIPLE_WITHDRAWALS_"
DEFAULT_RANGE_START = "ACC90000000001_MULTIPLE_CITIES_"


def rule_groups(valid: DataFrame, batch_id: int = 0, rules_cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """One aggregate that serves all four rules, so the input is read and parsed once
    and only partial aggregates cross the shuffle.

    Every withdrawal counts towards its (account, window) group, and a
    high-value withdrawal is also emitted into a group of its own keyed by its
    alert row key, where copies sharing the key collapse.
    """
    hv_key = shape.high_value_row_key(F.lit(batch_id).cast("bigint"))
    is_hv = filters.above("amount", rules_cfg.high_value_threshold)
    wd = filters.withdrawals(valid).withColumn("window", tumbling("eventTime", rules_cfg.window_duration))
    keyed = wd.withColumn(
        "hvKey", F.explode(F.when(is_hv, F.array(F.lit(None).cast("string"), hv_key)).otherwise(F.array(F.lit(None).cast("string"))))
    )
    hv_fields = F.struct(*[F.col(c) for c in VALID_TXN_COLUMNS])
    return keyed.groupBy("accountId", "window", "hvKey").agg(
        *rules.count_and_total(),
        rules.sorted_city_set().alias("cities"),
        F.count_if(filters.is_failed_pin()).alias("failedPinAttempts"),
        F.collect_set(F.when(F.col("hvKey").isNotNull(), hv_fields)).alias("hvRows"),
    )


def alerts_from_transactions(valid: DataFrame, batch_id: int = 0, detected_at: _dt.datetime | None = None,
                             rules_cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """All four rules over validated transactions as keyed alert rows, one per rowKey.

    Each group of the combined aggregate turns into its alerts through one
    generator, so the aggregate is computed once.
    """
    return shape.fused_alerts(rule_groups(valid, batch_id, rules_cfg), F.lit(batch_id).cast("bigint"),
                              shape.detected_at_literal(detected_at), rules_cfg)


def alerts(spark: SparkSession, data_dir: str, detected_at: _dt.datetime | None = None) -> DataFrame:
    """The four rules over the whole topic as one batch (batch id 0)."""
    return alerts_from_transactions(tables.valid(spark, data_dir), 0, detected_at)


def alert_cells_encode(spark: SparkSession, data_dir: str, detected_at: _dt.datetime | None = None) -> DataFrame:
    """The alerts as stored text cells: one row per family, qualifier and value."""
    return shape.alert_cells(alerts(spark, data_dir, detected_at))


def write_alerts(spark: SparkSession, rows: DataFrame, table_root: str | None = None) -> str:
    """Write alert rows to the keyed table (a fresh one under the shared root by default)."""
    root = table_root or new_work_dir(spark, "alert-table")
    alert_table.write_alert_batch(rows, root, batch_id=0)
    return root


def alert_backfill_batch(spark: SparkSession, data_dir: str, detected_at: _dt.datetime | None = None,
                         table_root: str | None = None) -> DataFrame:
    """Validate the whole topic, run the four rules as batch 0 and write the alert table."""
    root = write_alerts(spark, alerts(spark, data_dir, detected_at), table_root)
    return alert_table.read_alert_table(spark, root)


def alert_table_scan(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Write the alerts to a keyed table and read it back in row-key order."""
    root = write_alerts(spark, alerts(spark, data_dir), table_root)
    return alert_table.scan_in_key_order(alert_table.read_alert_table(spark, root))


def alert_key_lookup(spark: SparkSession, data_dir: str, start: str = DEFAULT_LOOKUP_START, limit: int = 3,
                     table_root: str | None = None) -> DataFrame:
    """The first rows at or after a start key, up to a limit (no stop key); builds the alert table only if none is given."""
    root = table_root or write_alerts(spark, alerts(spark, data_dir), None)
    return alert_table.key_lookup(alert_table.read_alert_table(spark, root), start, limit)


def alert_key_range_lookup(spark: SparkSession, data_dir: str, start: str = DEFAULT_RANGE_START,
                           stop: str | None = None, table_root: str | None = None) -> DataFrame:
    """Every alert between a start key and an exclusive stop key; builds the alert table only if none is given."""
    root = table_root or write_alerts(spark, alerts(spark, data_dir), None)
    rows = alert_table.key_range(alert_table.read_alert_table(spark, root), start, stop or key_range_stop(start))
    return rows.select("rowKey", "accountId", "reason", "timestamp", "batchId", "cityCount", "cities")


def account_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per account and reason, with the first and last alert time."""
    return (
        alerts(spark, data_dir)
        .groupBy("accountId", "reason")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.min("alertTime").alias("firstAlertTime"),
            F.max("alertTime").alias("lastAlertTime"),
        )
    )


def alert_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and alerted accounts per UTC day and reason."""
    return (
        alerts(spark, data_dir)
        .groupBy(F.to_date("alertTime").alias("alertDate"), "reason")
        .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("accountId").alias("accounts"))
    )


def branch_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions from the branch CSV drops, matched by each file's header."""
    return branch_transactions(tables.branch_lines(spark, data_dir))


def branch_file_rejects(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Rejected branch lines, written to a quarantine table and read back."""
    root = quarantine_root or new_work_dir(spark, "branch-quarantine")
    branch_rejects(tables.branch_lines(spark, data_dir)).write.mode("overwrite").parquet(root)
    return spark.read.parquet(root)


def branch_file_alert_backfill(spark: SparkSession, data_dir: str, detected_at: _dt.datetime | None = None,
                               table_root: str | None = None) -> DataFrame:
    """The four rules over the branch drops as one batch, written to an alert table and read back."""
    valid = branch_transactions(tables.branch_lines(spark, data_dir)).select(*VALID_TXN_COLUMNS)
    root = write_alerts(spark, alerts_from_transactions(valid, 0, detected_at), table_root)
    return alert_table.read_alert_table(spark, root)


def combined_source_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed rules over topic and branch-file transactions together."""
    topic_rows = tables.valid(spark, data_dir)
    branch_rows = branch_transactions(tables.branch_lines(spark, data_dir)).select(*VALID_TXN_COLUMNS)
    return rules.windowed_alert_counts(topic_rows.unionByName(branch_rows))


def cross_channel_only_alerts(spark: SparkSession, data_dir: str, rules_cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Windowed alerts that only the combination of channels raises.

    One row per (reason, account, window) that trips a windowed rule over the
    topic and branch transactions together but over neither channel alone:
    the bursts an analyst would miss when each channel is monitored apart.
    One aggregate over the tagged union computes the combined and per-channel
    measures together.
    """
    branch_rows = branch_transactions(tables.branch_lines(spark, data_dir)).select(*VALID_TXN_COLUMNS)
    return cross_channel_only(tables.valid(spark, data_dir), branch_rows, rules_cfg)


def cross_channel_only(topic_valid: DataFrame, branch_valid: DataFrame, rules_cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Windowed alerts over two channels' validated transactions that neither channel raises alone."""
    topic_rows = topic_valid.select(*VALID_TXN_COLUMNS).withColumn("channel", F.lit("topic"))
    branch_rows = branch_valid.select(*VALID_TXN_COLUMNS).withColumn("channel", F.lit("branch"))
    wd = filters.withdrawals(topic_rows.unionByName(branch_rows))
    is_topic = F.col("channel") == "topic"
    failed = filters.is_failed_pin()
    g = wd.groupBy("accountId", tumbling("eventTime", rules_cfg.window_duration).alias("window")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_topic).alias("n_topic"),
        F.count_if(~is_topic).alias("n_branch"),
        F.array_sort(F.collect_set("location")).alias("cities"),
        F.size(F.collect_set(F.when(is_topic, F.col("location")))).alias("c_topic"),
        F.size(F.collect_set(F.when(~is_topic, F.col("location")))).alias("c_branch"),
        F.count_if(failed).alias("f"),
        F.count_if(failed & is_topic).alias("f_topic"),
        F.count_if(failed & ~is_topic).alias("f_branch"),
        F.sum("amount").alias("totalAmount"),
    )

    def only_combined(total, a, b, limit):
        return (F.col(total) > limit) & (F.col(a) <= limit) & (F.col(b) <= limit)

    reasons = F.array_compact(F.array(
        F.when(only_combined("n", "n_topic", "n_branch", rules_cfg.withdrawal_count_threshold), F.lit(MULTIPLE_WITHDRAWALS)),
        F.when((F.size("cities") > rules_cfg.city_count_threshold) & (F.col("c_topic") <= rules_cfg.city_count_threshold)
               & (F.col("c_branch") <= rules_cfg.city_count_threshold), F.lit(MULTIPLE_CITIES)),
        F.when(only_combined("f", "f_topic", "f_branch", rules_cfg.failed_pin_threshold), F.lit(REPEATED_FAILED_PIN)),
    ))
    exploded = g.select("*", F.explode(reasons).alias("reason"))
    count = (
        F.when(F.col("reason") == MULTIPLE_WITHDRAWALS, F.col("n"))
        .when(F.col("reason") == MULTIPLE_CITIES, F.size("cities"))
        .otherwise(F.col("f"))
    )
    topic_part = (
        F.when(F.col("reason") == MULTIPLE_WITHDRAWALS, F.col("n_topic"))
        .when(F.col("reason") == MULTIPLE_CITIES, F.col("c_topic"))
        .otherwise(F.col("f_topic"))
    )
    branch_part = (
        F.when(F.col("reason") == MULTIPLE_WITHDRAWALS, F.col("n_branch"))
        .when(F.col("reason") == MULTIPLE_CITIES, F.col("c_branch"))
        .otherwise(F.col("f_branch"))
    )
    return exploded.select(
        "reason", "accountId", F.col("window.start").alias("windowStart"),
        count.cast("bigint").alias("count"), topic_part.cast("bigint").alias("topicCount"),
        branch_part.cast("bigint").alias("branchCount"),
    )
