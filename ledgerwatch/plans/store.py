"""Jobs over the alert cell store: typed read-back, history, validation, upsert, compaction, key migration."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.alerts import alert_cells
from ..session import estimated_size_bytes, new_work_dir
from ..sources import alert_store
from . import tables
from .alerts import alerts

TARGET_FILE_BYTES = 128 * 1024 * 1024


def stored_alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell export read back as one typed alert per row key, newest version winning."""
    return alert_store.typed_alerts(tables.cells(spark, data_dir))


def alert_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts per reason and numeric batch id."""
    return alert_store.alert_batch_counts(stored_alert_rows(spark, data_dir))


def latest_alert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored version of each alert identity."""
    return alert_store.latest_alert_state(stored_alert_rows(spark, data_dir))


def alert_update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each stored windowed alert was re-emitted, first and last batch, last count."""
    return alert_store.alert_update_history(stored_alert_rows(spark, data_dir))


def stored_alert_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts missing required cells or holding values that do not parse."""
    return alert_store.stored_alert_problems(alert_store.current_cells(tables.cells(spark, data_dir)))


def _store_from_export(spark: SparkSession, data_dir: str, store_root: str | None) -> alert_store.CellStore:
    store = alert_store.CellStore(spark, store_root or new_work_dir(spark, "alert-store"))
    if not store.folders():
        store.adopt(tables.table_path(data_dir, tables.CELLS_TABLE))
    return store


def alert_store_upsert(spark: SparkSession, data_dir: str, detected_at: _dt.datetime | None = None,
                       store_root: str | None = None) -> DataFrame:
    """Merge a backfill's alert cells into the store; return the store's current view.

    The backfill's cells are written after every stored version, so they become
    current whatever ``detected_at`` says; untouched keys keep theirs.
    """
    when = detected_at or _dt.datetime.now(_dt.timezone.utc)
    store = _store_from_export(spark, data_dir, store_root)
    encoded = alert_cells(alerts(spark, data_dir, when))
    latest = store.read().agg((F.max("cell_ts") + F.expr("INTERVAL 1 MILLISECOND")).cast("double")).first()[0]
    written = max(when.timestamp(), latest or 0.0)
    store.append(alert_store.cells_from_encoded(encoded, _dt.datetime.fromtimestamp(written, _dt.timezone.utc)))
    return alert_store.current_view(store.read())


def compaction_file_count(cells: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Number of output files for about ``target_bytes`` each, from the planner's size estimate."""
    return max(1, math.ceil(estimated_size_bytes(cells) / target_bytes))


def alert_store_compaction(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rewrite the store into fewer files sorted by row key, exported copies removed, all versions kept."""
    store = _store_from_export(spark, data_dir, store_root)
    cells = store.read()
    files = compaction_file_count(cells)
    store.rewrite(alert_store.distinct_versions(cells), files)
    return store.read()


def stored_high_value_key_migration(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Move old high-value keys to keys ending in the transaction id; report what moved.

    The report is materialised first; then one rewrite writes the moved cells
    under their new keys and drops the old keys in the same manifest switch,
    so the old key disappears only once the new one is written.
    """
    store = _store_from_export(spark, data_dir, store_root)
    before = store.read()
    current = alert_store.current_cells(before)
    existing = current.select(F.col("row_key").alias("newKey")).distinct()
    plan = alert_store.high_value_key_migration(current).join(existing, "newKey", "left_anti")
    report_dir = new_work_dir(spark, "key-migration-report")
    plan.select("oldKey", "newKey", "cells").write.parquet(report_dir)
    report = spark.read.parquet(report_dir)
    moved = current.join(report.select(F.col("oldKey").alias("row_key"), "newKey"), "row_key").select(
        F.col("newKey").alias("row_key"), "family", "qualifier", "cell_value", "cell_ts"
    )
    kept = before.join(report.select(F.col("oldKey").alias("row_key")), "row_key", "left_anti")
    store.rewrite(kept.unionByName(moved))
    return report
