"""The windowed rules and their per-window measures.

All three windowed rules group withdrawals by (accountId, tumbling window).
Counts and sums aggregate partially on the map side, so an account that holds a
large share of the rows still shuffles one small buffer per (task, window); the
city set is bounded by the number of distinct locations, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (
    DEFAULT_RULES,
    MULTIPLE_CITIES,
    MULTIPLE_WITHDRAWALS,
    REPEATED_FAILED_PIN,
    RuleConfig,
)
from .filters import failed_pin_withdrawals, is_failed_pin, withdrawals
from .windows import flatten_window, sliding, tumbling


def _grouped(rows: DataFrame, rules: RuleConfig, window: Column | None = None):
    return rows.groupBy("accountId", (window if window is not None else tumbling("eventTime", rules.window_duration)).alias("window"))


def count_and_total() -> list[Column]:
    return [F.count(F.lit(1)).alias("withdrawalCount"), F.sum("amount").alias("totalAmount")]


def sorted_city_set(location: str = "location") -> Column:
    """Exact distinct locations sorted by code point (Spark compares strings as UTF-8 bytes)."""
    return F.array_sort(F.collect_set(F.col(location)))


def window_withdrawal_stats(valid: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Count and total of withdrawals per account and window, every group, no threshold."""
    agg = _grouped(withdrawals(valid), rules).agg(*count_and_total())
    return flatten_window(agg)


def multiple_withdrawals(valid: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Groups with more than ``withdrawal_count_threshold`` withdrawals."""
    return window_withdrawal_stats(valid, rules).where(
        F.col("withdrawalCount") > rules.withdrawal_count_threshold
    )


def window_city_sets(valid: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The exact sorted set of withdrawal locations per account and window."""
    agg = _grouped(withdrawals(valid), rules).agg(sorted_city_set().alias("cities"))
    return flatten_window(agg.select("accountId", "window", F.size("cities").cast("bigint").alias("cityCount"), "cities"))


def multiple_cities(valid: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Groups whose exact number of distinct locations exceeds the threshold."""
    return window_city_sets(valid, rules).where(F.col("cityCount") > rules.city_count_threshold)


def multiple_cities_approx(valid: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Threshold on a HyperLogLog++ estimate of distinct locations; the listed set stays exact."""
    agg = _grouped(withdrawals(valid), rules).agg(
        F.approx_count_distinct("location", rules.approx_rsd).alias("cityCount"),
        sorted_city_set().alias("cities"),
    )
    return flatten_window(agg.where(F.col("cityCount") > rules.city_count_threshold))


def window_failed_pin_counts(valid: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    agg = _grouped(failed_pin_withdrawals(valid), rules).agg(F.count(F.lit(1)).alias("failedPinAttempts"))
    return flatten_window(agg)


def repeated_failed_pin(valid: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    return window_failed_pin_counts(valid, rules).where(
        F.col("failedPinAttempts") > rules.failed_pin_threshold
    )


def sliding_multiple_withdrawals(valid: DataFrame, rules: RuleConfig = DEFAULT_RULES, slide: str = "1 minute") -> DataFrame:
    """The multiple-withdrawals rule on windows sliding every ``slide``.

    Each row is expanded into duration/slide windows before the shuffle; the
    partial aggregate then combines them per (account, window) map-side.
    """
    agg = _grouped(withdrawals(valid), rules, sliding("eventTime", rules.window_duration, slide)).agg(*count_and_total())
    return flatten_window(agg.where(F.col("withdrawalCount") > rules.withdrawal_count_threshold))


def window_measures(valid: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """All three windowed measures in one aggregate over withdrawals: one scan, one shuffle.

    Columns: accountId, window, withdrawalCount, totalAmount, cities, cityCount,
    failedPinAttempts.  Batch jobs use this to evaluate the three rules together.
    """
    agg = _grouped(withdrawals(valid), rules).agg(
        *count_and_total(),
        sorted_city_set().alias("cities"),
        F.count_if(is_failed_pin()).alias("failedPinAttempts"),
    )
    return agg.withColumn("cityCount", F.size("cities").cast("bigint"))


def windowed_rule_hits(measures: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """One row per (account, window, reason) that a windowed rule flags."""
    hits = F.array_compact(
        F.array(
            F.when(F.col("withdrawalCount") > rules.withdrawal_count_threshold, F.lit(MULTIPLE_WITHDRAWALS)),
            F.when(F.col("cityCount") > rules.city_count_threshold, F.lit(MULTIPLE_CITIES)),
            F.when(F.col("failedPinAttempts") > rules.failed_pin_threshold, F.lit(REPEATED_FAILED_PIN)),
        )
    )
    return measures.withColumn("reasons", hits).where(F.size("reasons") > 0)


def windowed_alert_counts(valid: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """One row per windowed alert: ``reason, accountId, windowStart``, the rule's ``count``, and its total amount or cities."""
    hits = windowed_rule_hits(window_measures(valid, rules), rules).select("*", F.explode("reasons").alias("reason"))
    count = (
        F.when(F.col("reason") == MULTIPLE_WITHDRAWALS, F.col("withdrawalCount"))
        .when(F.col("reason") == MULTIPLE_CITIES, F.col("cityCount"))
        .otherwise(F.col("failedPinAttempts"))
    )
    return hits.select(
        "reason",
        "accountId",
        F.col("window.start").alias("windowStart"),
        count.cast("bigint").alias("count"),
        F.when(F.col("reason") == MULTIPLE_WITHDRAWALS, F.col("totalAmount")).alias("totalAmount"),
        F.when(F.col("reason") == MULTIPLE_CITIES, F.col("cities")).alias("cities"),
    )


def multi_rule_windows(valid: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Account windows flagged by at least two windowed rules."""
    flagged = windowed_rule_hits(window_measures(valid, rules), rules).where(F.size("reasons") >= 2)
    return flagged.select(
        "accountId",
        F.col("window.start").alias("windowStart"),
        F.size("reasons").alias("rules"),
        F.array_sort("reasons").alias("reasons"),
        "withdrawalCount",
    )
