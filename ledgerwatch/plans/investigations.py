"""Jobs for analysts: follow up alerts, tune thresholds, summarise cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import filters, history, investigation
from ..session import materialized, new_work_dir
from . import tables
from .alerts import alerts, alerts_from_transactions
from .store import latest_alert_state


def _withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All withdrawals with their records' places, parsed once for jobs that read them several times."""
    return materialized(filters.withdrawals(tables.valid(spark, data_dir, *investigation.RECORD)), "withdrawals")


def failed_pin_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a success followed each run of failed PINs: guesses that got through."""
    return investigation.failed_pin_follow_up(_withdrawals(spark, data_dir))


def alert_evidence_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions behind every alert."""
    return investigation.alert_evidence(_withdrawals(spark, data_dir))


def recurring_alert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of the alert store that the topic's transactions flag again."""
    return investigation.recurring_accounts(latest_alert_state(spark, data_dir), alerts(spark, data_dir))


def fraud_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that follow one another without a break, joined into one incident."""
    withdrawals = _withdrawals(spark, data_dir)
    return investigation.incidents(alerts_from_transactions(withdrawals), withdrawals)


def rule_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many alerts each rule would raise at other thresholds."""
    return investigation.threshold_backtest(filters.withdrawals(tables.valid(spark, data_dir)))


def daily_city_sketches(spark: SparkSession, data_dir: str, sketch_root: str | None = None) -> DataFrame:
    """Store a sketch of each account's cities per window, and report them per day from the stored sketches."""
    root = sketch_root or new_work_dir(spark, "city-sketches")
    investigation.window_city_sketches(filters.withdrawals(tables.valid(spark, data_dir))).write.mode("overwrite").parquet(root)
    return investigation.daily_cities(spark.read.parquet(root))


def high_value_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each high-value withdrawal against what its account had withdrawn before: regular customers or unusual cases."""
    return history.high_value_history(_withdrawals(spark, data_dir))
