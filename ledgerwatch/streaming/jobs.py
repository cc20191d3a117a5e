"""The monitor's streaming queries.

Each rule is its own query with its own checkpoint and watermark: a rule's
filter sits below its watermark, so only the rows the rule counts advance its
event-time clock, and one rule's late rows never affect another.  The windowed
rules aggregate in update mode; every micro-batch emits the groups it touched
whose running measure crosses the threshold, and the sink keeps each emission
under its own row key, building the alert history.

Micro-batches without new data are switched off for the windowed queries:
with them, Spark would assess the next data batch's late rows against a watermark
one batch newer, and whether such a batch runs depends on timing.  Without
them, a batch's rows are always assessed against the watermark the previous data
batch established, and state is evicted in the next data batch instead.
"""

from __future__ import annotations

import datetime as _dt
import threading
import time
from collections.abc import Callable, Iterable
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import (
    DEFAULT_RULES,
    HIGH_VALUE,
    MULTIPLE_CITIES,
    MULTIPLE_WITHDRAWALS,
    REPEATED_FAILED_PIN,
    RuleConfig,
)
from ..operators import alerts as shape
from ..operators.filters import is_failed_pin, is_withdrawal
from ..operators.ingest import valid_transactions
from ..operators.rules import sorted_city_set
from ..operators.windows import tumbling
from ..schema import TXN_FIELDS
from .sinks import AlertSink
from .sources import segment_of

NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
# State store implementations selectable by name; RocksDB keeps large state off the JVM heap.
STATE_STORES = {
    "hdfs": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def valid_stream(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Validated transactions of a raw record stream, with the arrival segment."""
    rows = valid_transactions(raw, keep=("landing_file", *keep))
    return rows.withColumn("batchSegment", segment_of("landing_file")).drop("landing_file")


def high_value_rows(raw: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Stateless: every withdrawal above the threshold, in the batch that brings it."""
    valid = valid_stream(raw)
    return valid.where(is_withdrawal() & (F.col("amount") > F.lit(rules.high_value_threshold)))


def _rule_rows(raw: DataFrame, reason: str) -> DataFrame:
    valid = valid_stream(raw)
    cond = is_withdrawal() & is_failed_pin() if reason == REPEATED_FAILED_PIN else is_withdrawal()
    return valid.where(cond)


def windowed_rule_stream(raw: DataFrame, reason: str, rules: RuleConfig = DEFAULT_RULES,
                         approx: bool = False) -> DataFrame:
    """A windowed rule as a streaming aggregate: filter, watermark, group, threshold.

    Output per touched (account, window) above the threshold: accountId,
    windowStart, windowEnd, the rule's measure and batchSegment.  Segments
    arrive in ascending order and a touched group holds a row of the current
    batch, so the greatest segment in the group is the current batch's.
    """
    rows = _rule_rows(raw, reason).withWatermark("eventTime", rules.watermark_delay)
    grouped = rows.groupBy("accountId", tumbling("eventTime", rules.window_duration).alias("window"))
    seg = F.max("batchSegment").alias("batchSegment")
    if reason == MULTIPLE_WITHDRAWALS:
        agg = grouped.agg(F.count(F.lit(1)).alias("withdrawalCount"), F.sum("amount").alias("totalAmount"), seg)
        agg = agg.where(F.col("withdrawalCount") > rules.withdrawal_count_threshold)
        measures = ["withdrawalCount", "totalAmount"]
    elif reason == MULTIPLE_CITIES:
        if approx:
            agg = grouped.agg(
                F.approx_count_distinct("location", rules.approx_rsd).alias("cityCount"),
                sorted_city_set().alias("cities"),
                seg,
            )
        else:
            agg = grouped.agg(sorted_city_set().alias("cities"), seg).withColumn(
                "cityCount", F.size("cities").cast("bigint")
            )
        agg = agg.where(F.col("cityCount") > rules.city_count_threshold)
        measures = ["cityCount", "cities"]
    elif reason == REPEATED_FAILED_PIN:
        agg = grouped.agg(F.count(F.lit(1)).alias("failedPinAttempts"), seg)
        agg = agg.where(F.col("failedPinAttempts") > rules.failed_pin_threshold)
        measures = ["failedPinAttempts"]
    else:
        raise ValueError(f"not a windowed rule: {reason}")
    return agg.select(
        "accountId",
        F.col("window.start").alias("windowStart"),
        F.col("window.end").alias("windowEnd"),
        *measures,
        "batchSegment",
    )


class AlertShape:
    """Turn one batch of a rule's rows into alert rows, with their ``copies`` and ``batchSegment``.

    Building the many column expressions takes longer than running a small
    batch, so they are built once; each batch only fills in its id and time.
    High-value rows that share a row key collapse.
    """

    def __init__(self, reason: str):
        self.reason = reason
        self.columns: list = []

    def __call__(self, batch: DataFrame, batch_id: int, detected_at: _dt.datetime) -> DataFrame:
        if not self.columns:
            batch_column, time_column = F.col("_batchId"), F.col("_detectedAt")
            self.columns = (shape.high_value_columns(batch_column, time_column) if self.reason == HIGH_VALUE
                            else shape.windowed_columns(self.reason, batch_column, time_column))
            self.aggregates, self.collapsed = shape.one_per_row_key(("batchSegment",))
        micros = round(detected_at.timestamp() * 1_000_000)
        alerts = batch.selectExpr("*", f"{batch_id}L AS _batchId", f"timestamp_micros({micros}L) AS _detectedAt")
        if self.reason == HIGH_VALUE:
            return alerts.select(*self.columns, "batchSegment").groupBy("rowKey").agg(*self.aggregates).select(*self.collapsed)
        return alerts.select(*self.columns, "batchSegment", F.lit(1).cast("bigint").alias("copies"))


_START_LOCK = threading.Lock()


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply settings while a query starts; a started query keeps its own copy.

    Starts are serialised so queries started from several threads restore the
    session's own values, not each other's.
    """
    with _START_LOCK:
        previous = {k: spark.conf.get(k, None) for k in settings}
        for k, v in settings.items():
            spark.conf.set(k, v)
        try:
            yield
        finally:
            for k, v in previous.items():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_alert_stream(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                       output_mode: str, name: str | None = None, available_now: bool = False,
                       interval: str | None = None, state_partitions: int | None = None,
                       state_store: str | None = None) -> StreamingQuery:
    """Start a query into a ``foreachBatch`` sink.

    ``state_partitions`` sets the number of state partitions of a stateful
    query and ``state_store`` its state store ("hdfs" or "rocksdb"); both only
    apply on the first start, since the checkpoint fixes them.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = _trigger(writer, available_now, interval)
    settings = {}
    if output_mode == "update":
        settings[NO_DATA_BATCHES_KEY] = "false"
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if state_store:
        settings[STATE_STORE_KEY] = STATE_STORES[state_store]
    with _session_settings(stream.sparkSession, settings):
        return writer.start()


def start_high_value(raw: DataFrame, table_root: str, log_root: str, checkpoint: str,
                     rules: RuleConfig = DEFAULT_RULES, sink: Callable | None = None,
                     clock: Callable[[], _dt.datetime] | None = None, **trigger) -> StreamingQuery:
    """Topic to validated stream to keyed, replay-safe high-value alerts."""
    sink = sink or AlertSink(HIGH_VALUE, table_root, log_root, AlertShape(HIGH_VALUE), clock)
    return start_alert_stream(high_value_rows(raw, rules), sink, checkpoint, "append", **trigger)


def start_windowed(raw: DataFrame, reason: str, table_root: str, log_root: str, checkpoint: str,
                   rules: RuleConfig = DEFAULT_RULES, approx: bool = False, sink: Callable | None = None,
                   clock: Callable[[], _dt.datetime] | None = None, **trigger) -> StreamingQuery:
    """A windowed rule end to end: watermark, update-mode history, keyed alert table."""
    sink = sink or AlertSink(reason, table_root, log_root, AlertShape(reason), clock)
    return start_alert_stream(windowed_rule_stream(raw, reason, rules, approx), sink, checkpoint, "update", **trigger)


def feed_rows(raw: DataFrame) -> DataFrame:
    """The transaction feed: valid transactions of any type, eight wire fields."""
    return valid_transactions(raw).select(*TXN_FIELDS)


class FeedSink:
    """Append each batch's feed rows to a table (batch-id partitions, so a replay
    overwrites itself) and print the first ``console_rows`` of them, in the order of their fields, untruncated.
    A batch without valid rows leaves an empty file and prints the header alone."""

    def __init__(self, table_root: str, console_rows: int = 20, show: bool = True):
        self.table_root = table_root.rstrip("/")
        self.console_rows = console_rows
        self.show = show

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batch.write.mode("overwrite").parquet(f"{self.table_root}/batchId={batch_id}")
            if self.show:
                batch.orderBy(*TXN_FIELDS).limit(self.console_rows).show(self.console_rows, truncate=False)
        finally:
            batch.unpersist()


def start_feed(raw: DataFrame, table_root: str, checkpoint: str, console_rows: int = 20, show: bool = True,
               **trigger) -> StreamingQuery:
    sink = FeedSink(table_root, console_rows, show)
    return start_alert_stream(feed_rows(raw), sink, checkpoint, "append", **trigger)


def start_console_feed(raw: DataFrame, checkpoint: str, rows: int = 20, **trigger) -> StreamingQuery:
    """The feed on Spark's console sink: up to ``rows`` valid transactions per
    micro-batch, untruncated."""
    writer = (feed_rows(raw).writeStream.format("console").outputMode("append")
              .option("numRows", rows).option("truncate", "false").option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger.get("available_now", False), trigger.get("interval")).start()


def await_all(queries: list[StreamingQuery], stop_on_first: bool = False) -> None:
    """Wait for queries that belong together, and stop all of them when one fails.

    With ``stop_on_first``, as for a live monitor, any end of one query ends the
    others; without it, as for runs over what has arrived, each may finish.
    """
    while queries:
        ended = [q for q in queries if not q.isActive]
        failed = next((e for e in (q.exception() for q in ended) if e is not None), None)
        if failed is None and len(ended) < len(queries) and not (ended and stop_on_first):
            time.sleep(0.1)
            continue
        for q in queries:
            if q.isActive:
                q.stop()
        if failed is not None:
            raise failed
        return


def start_rules(raw: DataFrame, table_root: str, log_root: str, checkpoint_root: str, rules: RuleConfig = DEFAULT_RULES,
                state_partitions: int | None = None, **trigger) -> list[StreamingQuery]:
    """Start the four rules as queries into one alert table, each with its own checkpoint."""
    queries = [start_high_value(raw, table_root, log_root, f"{checkpoint_root}/{HIGH_VALUE}", rules, **trigger)]
    for reason in (MULTIPLE_WITHDRAWALS, MULTIPLE_CITIES, REPEATED_FAILED_PIN):
        queries.append(start_windowed(raw, reason, table_root, log_root, f"{checkpoint_root}/{reason}", rules,
                                      state_partitions=state_partitions, **trigger))
    return queries


def start_monitor(raw: DataFrame, table_root: str, log_root: str, feed_root: str, checkpoint_root: str,
                  rules: RuleConfig = DEFAULT_RULES, show: bool = True, state_partitions: int | None = None,
                  **trigger) -> list[StreamingQuery]:
    """Start the feed and the four rules as five queries, each with its own checkpoint.

    Hand the result to ``await_all(queries, stop_on_first=True)`` to run until one of them stops.
    """
    feed = start_feed(raw, feed_root, f"{checkpoint_root}/feed", show=show, **trigger)
    return [feed, *start_rules(raw, table_root, log_root, checkpoint_root, rules, state_partitions, **trigger)]


def start_archive(raw: DataFrame, archive_root: str, quarantine_root: str, checkpoint_root: str,
                  **trigger) -> list[StreamingQuery]:
    """Land valid transactions in a table partitioned by event date and quarantine the rest.

    Two queries with Spark's file sink: its commit log makes each output
    exactly-once across restarts, and every record goes to exactly one side.
    """
    from ..operators.ingest import classify_records

    classified = classify_records(raw)
    valid = classified.where(F.col("problem").isNull()).select(
        "kafka_partition", "kafka_offset", *TXN_FIELDS, "eventTime", F.to_date("eventTime").alias("eventDate")
    )
    rejected = classified.where(F.col("problem").isNotNull()).select(
        "landing_file", "kafka_partition", "kafka_offset", "msg_key", "payload", "broker_time", "problem"
    )
    archive = _trigger(
        valid.writeStream.format("parquet").partitionBy("eventDate")
        .option("checkpointLocation", f"{checkpoint_root}/archive").option("path", archive_root),
        trigger.get("available_now", False), trigger.get("interval"),
    ).start()
    quarantine = _trigger(
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine").option("path", quarantine_root),
        trigger.get("available_now", False), trigger.get("interval"),
    ).start()
    return [archive, quarantine]


def start_branch_drop_ingest(files: DataFrame, output_root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Each new branch file's valid transactions, appended exactly once.

    ``files`` is a stream of whole files (file_name, content); the file source
    records consumed files in the checkpoint, so a restart skips them and a
    file re-sent under a new name is read again.
    """
    from ..sources.branch_files import parsed_file_lines, valid_from_parsed

    rows = valid_from_parsed(parsed_file_lines(files))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output_root)
    return _trigger(writer, trigger.get("available_now", False), trigger.get("interval")).start()
