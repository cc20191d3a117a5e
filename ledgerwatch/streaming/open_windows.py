"""The account windows that a stopped windowed rule still holds open, read from its checkpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, MULTIPLE_CITIES, MULTIPLE_WITHDRAWALS, REPEATED_FAILED_PIN, RuleConfig


def _measure(reason: str) -> Column:
    """A window's running count in the rule's stored state.

    Spark stores a set of cities as one binary row; the number of its elements
    is the four bytes from the 17th on, the lowest first.
    """
    if reason != MULTIPLE_CITIES:
        return F.col("value.count")
    low_first = [F.hex(F.substring("value.buf", 17 + i, 1)) for i in (3, 2, 1, 0)]
    return F.conv(F.concat(*low_first), 16, 10).cast("bigint")


def open_windows(spark: SparkSession, checkpoint: str, reason: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Windows that end after the rule's watermark, with their running count and how many more an alert needs.

    Windows that have passed the watermark may stay in the state until the next
    batch; they are left out.  The rule's query must have finished a batch.
    """
    threshold = {MULTIPLE_WITHDRAWALS: rules.withdrawal_count_threshold, MULTIPLE_CITIES: rules.city_count_threshold,
                 REPEATED_FAILED_PIN: rules.failed_pin_threshold}[reason]
    commits = spark.read.schema("nextBatchWatermarkMs bigint").json(f"{checkpoint}/commits")
    watermark = commits.agg(F.max("nextBatchWatermarkMs")).first()[0] or 0
    windows = spark.read.format("statestore").load(checkpoint).select(
        F.lit(reason).alias("reason"), "key.accountId", F.col("key.window.start").alias("windowStart"),
        F.col("key.window.end").alias("windowEnd"), _measure(reason).alias("count"))
    missing = F.greatest(F.lit(threshold + 1) - F.col("count"), F.lit(0)).cast("bigint")
    return windows.where(F.col("windowEnd") > F.timestamp_millis(F.lit(watermark))).withColumn("missing", missing)
