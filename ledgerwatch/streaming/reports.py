"""Results and diagnostics of the streaming rules.

* Histories and the latest state are read back from the alert table the
  stream sinks wrote (one row per emission, with the batch's arrival segment).
* Watermark progress and late rows restate, over the stored topic, the
  engine's rule for a windowed query: the watermark after batch k is the
  greatest qualifying event time seen in batches before k minus the delay (at
  millisecond precision), and a row of batch k is late when its window ends at
  or before the watermark of batch k-1.  The per-batch table has one row per
  arrival hour, so ordering it needs no partitioning; it is joined back to the
  rows as a broadcast only after its size estimate is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import (
    DEFAULT_RULES,
    HIGH_VALUE,
    MULTIPLE_CITIES,
    MULTIPLE_WITHDRAWALS,
    REPEATED_FAILED_PIN,
    WINDOWED_REASONS,
    RuleConfig,
)
from ..operators.filters import is_failed_pin, is_withdrawal
from ..operators.windows import tumbling
from ..schema import ALERT_SCHEMA
from ..session import estimated_size_bytes, new_work_dir
from .sinks import read_detection_log
from .sources import segment_of

STREAM_ALERT_SCHEMA = T.StructType(ALERT_SCHEMA.fields + [T.StructField("batchSegment", T.StringType(), True)])
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_MEASURES = {
    MULTIPLE_WITHDRAWALS: ("withdrawalCount", "totalAmount"),
    MULTIPLE_CITIES: ("cityCount", "cities"),
    REPEATED_FAILED_PIN: ("failedPinAttempts",),
}


def read_stream_alerts(spark: SparkSession, table_root: str) -> DataFrame:
    """Alert rows written by the stream sinks, with their batch segment."""
    return spark.read.schema(STREAM_ALERT_SCHEMA).option("basePath", table_root).parquet(table_root)


def history(alerts: DataFrame, reason: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The update-mode emissions of one windowed rule, one row per batch and touched group."""
    rows = alerts.where(F.col("reason") == reason)
    return rows.select(
        "accountId",
        F.col("alertTime").alias("windowStart"),
        (F.col("alertTime") + F.expr(f"INTERVAL {rules.window_duration}")).alias("windowEnd"),
        "batchSegment",
        *_MEASURES[reason],
    )


def high_value_append(alerts: DataFrame) -> DataFrame:
    return alerts.where(F.col("reason") == HIGH_VALUE).select(
        "rowKey", "batchSegment", "batchId", "accountId", "transactionId", "customerId", "transactionType",
        "amount", "timestamp", "location", "pinStatus", "alertTime", "detectedAt",
    )


def batch_counts(spark: SparkSession, log_root: str) -> DataFrame:
    """Per rule and micro-batch, the alerts its sink emitted (non-empty batches only)."""
    return read_detection_log(spark, log_root).select("reason", "batchSegment", "alerts")


def alerts_latest(alerts: DataFrame) -> DataFrame:
    """Latest state of every streamed alert.

    Windowed alerts: the row of the latest batch per (reason, account, window).
    High-value alerts: the row of the earliest batch per (reason, transaction,
    account, timestamp).  Max-by aggregates, combined map-side.
    """
    count = (
        F.when(F.col("reason") == MULTIPLE_WITHDRAWALS, F.col("withdrawalCount"))
        .when(F.col("reason") == MULTIPLE_CITIES, F.col("cityCount"))
        .when(F.col("reason") == REPEATED_FAILED_PIN, F.col("failedPinAttempts"))
    )
    amount = F.when(F.col("reason") == HIGH_VALUE, F.col("amount")).otherwise(F.col("totalAmount"))
    shaped = alerts.select(
        "reason", "accountId", "alertTime", "transactionId", "timestamp", "batchId", "rowKey", "batchSegment",
        count.alias("count"), amount.alias("amount"),
        F.when(F.col("reason") == MULTIPLE_CITIES, F.col("cities")).alias("cities"),
    )
    payload = F.struct("count", "amount", "cities", "batchSegment")
    windowed = (
        shaped.where(F.col("reason") != HIGH_VALUE)
        .groupBy("reason", "accountId", "alertTime")
        .agg(F.max_by(payload, F.struct("batchId", "rowKey")).alias("_p"))
        .select("reason", "accountId", "alertTime", F.lit(None).cast("string").alias("transactionId"), "_p.*")
    )
    high_value = (
        shaped.where(F.col("reason") == HIGH_VALUE)
        .groupBy("reason", "transactionId", "accountId", "timestamp")
        .agg(F.min_by(F.struct("alertTime", "count", "amount", "cities", "batchSegment"), F.struct("batchId", "rowKey")).alias("_p"))
        .select("reason", "accountId", "_p.alertTime", "transactionId", "_p.count", "_p.amount", "_p.cities", "_p.batchSegment")
    )
    return windowed.unionByName(high_value)


def qualifying_rows(valid: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Each validated row once per windowed rule that counts it, in one pass:
    withdrawals count for the withdrawal and city rules, failed-PIN withdrawals
    also for the failed-PIN rule.  Columns: reason, batchSegment, eventTime, windowEnd."""
    wd = is_withdrawal()
    fp = wd & is_failed_pin()
    reasons = F.array_compact(F.array(
        F.when(wd, F.lit(MULTIPLE_WITHDRAWALS)), F.when(wd, F.lit(MULTIPLE_CITIES)), F.when(fp, F.lit(REPEATED_FAILED_PIN))
    ))
    return valid.select(
        F.explode(reasons).alias("reason"), "batchSegment", "eventTime",
        tumbling("eventTime", rules.window_duration)["end"].alias("windowEnd"),
    )


def batch_watermarks(segments: DataFrame, valid: DataFrame, reasons=WINDOWED_REASONS,
                     rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per rule and batch (arrival segment, ascending): the watermark the rule's
    stream holds at that batch, and the one its late rows are assessed against.

    ``segments`` lists every batch's segment (one row each); ``valid`` holds
    validated rows with ``batchSegment``.
    """
    latest = (
        qualifying_rows(valid, rules).where(F.col("reason").isin(*reasons))
        .groupBy("reason", "batchSegment").agg(F.max("eventTime").alias("latest"))
    )
    grid = segments.select("batchSegment", F.explode(F.array(*[F.lit(r) for r in reasons])).alias("reason"))
    table = grid.join(latest, ["reason", "batchSegment"], "left")
    order = Window.partitionBy("reason").orderBy("batchSegment")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    seen = F.timestamp_millis(F.unix_millis(F.max("latest").over(before)))
    return (
        table.withColumn("watermark", seen - F.expr(f"INTERVAL {rules.watermark_delay}"))
        .withColumn("lateWatermark", F.lag("watermark", 1).over(order))
        .select("reason", "batchSegment", "watermark", "lateWatermark")
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if estimated_size_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def late_rows(segments: DataFrame, valid: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per windowed rule and batch, the qualifying rows ignored as too late.

    The per-batch watermark table has one row per rule and arrival hour.  It
    is written to the shared folder first, so the planner sees its real size
    and broadcasts it when that is under the limit; otherwise the rows would
    be shuffled by arrival hour and one hour's rows would meet in one task.
    """
    marks = batch_watermarks(segments, valid, WINDOWED_REASONS, rules).where(F.col("lateWatermark").isNotNull())
    spark = valid.sparkSession
    folder = new_work_dir(spark, "batch-watermarks")
    marks.write.parquet(folder)
    marks = spark.read.parquet(folder)
    rows = qualifying_rows(valid, rules)
    late = rows.join(_broadcast_if_small(marks), ["reason", "batchSegment"]).where(
        F.col("windowEnd") <= F.col("lateWatermark")
    )
    return late.groupBy("reason", "batchSegment").agg(
        F.count(F.lit(1)).alias("lateRows"), F.min("eventTime").alias("oldestEventTime")
    )


def watermark_progress(segments: DataFrame, valid: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    marks = batch_watermarks(segments, valid, WINDOWED_REASONS, rules)
    return marks.where(F.col("watermark").isNotNull()).select("reason", "batchSegment", "watermark")


def topic_segments(topic_export: DataFrame) -> DataFrame:
    """Every arrival segment of the topic: one micro-batch each."""
    return topic_export.select(segment_of("landing_file").alias("batchSegment")).distinct()
