"""Micro-batch sinks for alerts: skip empty batches, log the count, upsert by row key.

A sink is a callable ``(batch_df, batch_id)`` for ``foreachBatch``.  A batch
with few alerts is read by one job; only a large one is persisted, written and
unpersisted.  Alert rows carry
the batch id in their row key and are written to the alert table's
``reason=<REASON>/batchId=<n>`` folder, replacing whatever that folder held, so
re-running a batch after a crash before commit replaces exactly its own rows.
"""

from __future__ import annotations

import datetime as _dt
import io
import json
import logging
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import ALERT_COLUMNS

log = logging.getLogger("ledgerwatch.alerts")

ROWS_PER_FILE = 200_000
# A batch of up to this many alerts is written by the driver as one file.
SMALL_BATCH = 10_000
DETECTION_LOG_SCHEMA = "reason string, batchId bigint, batchSegment string, alerts bigint, detectedAt timestamp"


def write_bytes(spark, file: str, data: bytes) -> None:
    """Write one small file through the Hadoop file system, replacing it as a whole."""
    path = spark._jvm.org.apache.hadoop.fs.Path(file)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def write_small_file(spark, file: str, rows: pa.Table) -> None:
    """Write a few rows as one Parquet file without a Spark job."""
    data = io.BytesIO()
    pq.write_table(rows, data)
    write_bytes(spark, file, data.getvalue())


def write_log_entry(spark, log_root: str, reason: str, batch_id: int, segment: str | None, alerts: int,
                    detected_at: _dt.datetime) -> None:
    """One JSON line per non-empty batch, in a file named by reason and batch id.

    Written straight through the Hadoop file system (no Spark job); a replayed
    batch overwrites its own file, so the log holds each batch once.
    """
    record = json.dumps(
        {
            "reason": reason,
            "batchId": batch_id,
            "batchSegment": segment,
            "alerts": alerts,
            "detectedAt": detected_at.astimezone(_dt.timezone.utc).isoformat(timespec="milliseconds").replace("+00:00", "Z"),
        }
    )
    write_bytes(spark, f"{log_root}/{reason}-{batch_id:012d}.json", (record + "\n").encode("utf-8"))


def read_detection_log(spark, log_root: str) -> DataFrame:
    return spark.read.schema(DETECTION_LOG_SCHEMA).json(log_root)


class AlertSink:
    """Shape, write and log one micro-batch of a rule's output.

    ``shape(batch_df, batch_id, detected_at)`` turns the query's rows into
    alert rows (alert columns, ``batchSegment`` and the number of ``copies``).  The detection log
    counts the rows the query emitted in the batch, before shaping collapses
    rows that share a row key.  ``detected_at`` is read once per batch.
    """

    def __init__(self, reason: str, table_root: str, log_root: str,
                 shape: Callable[[DataFrame, int, _dt.datetime], DataFrame],
                 clock: Callable[[], _dt.datetime] | None = None):
        self.reason = reason
        self.table_root = table_root.rstrip("/")
        self.log_root = log_root.rstrip("/")
        self.shape = shape
        self.clock = clock or (lambda: _dt.datetime.now(_dt.timezone.utc))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        detected_at = self.clock()
        # Most batches raise no alert or a few, which one job can fetch; only what was raised is shaped.
        few = batch.limit(SMALL_BATCH + 1).toArrow()
        if few.num_rows > SMALL_BATCH:
            emitted, segment = self._write_large(batch, batch_id, detected_at)
        elif few.num_rows:
            emitted, segment = few.num_rows, pc.max(few["batchSegment"]).as_py()
            rows = self._rows(batch.sparkSession.createDataFrame(few, batch.schema), batch_id, detected_at)
            write_small_file(batch.sparkSession, f"{self._target(batch_id)}/alerts.parquet", rows.toArrow().sort_by("rowKey"))
        else:
            return
        write_log_entry(batch.sparkSession, self.log_root, self.reason, int(batch_id), segment, int(emitted), detected_at)
        log.info("%s batch %s: %d alerts", self.reason, batch_id, emitted)

    def _target(self, batch_id: int) -> str:
        return f"{self.table_root}/reason={self.reason}/batchId={batch_id}"

    def _rows(self, raised: DataFrame, batch_id: int, detected_at: _dt.datetime) -> DataFrame:
        return self.shape(raised, batch_id, detected_at).drop("reason", "batchId", "copies")

    def _write_large(self, batch: DataFrame, batch_id: int, detected_at: _dt.datetime) -> tuple[int, str]:
        """Write many alerts as a job, from a kept copy, since counting and writing each read the batch."""
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            emitted, segment = batch.agg(F.count(F.lit(1)), F.max("batchSegment")).first()
            rows = self._rows(batch, batch_id, detected_at).repartitionByRange(-(-emitted // ROWS_PER_FILE), "rowKey")
            rows.sortWithinPartitions("rowKey").write.mode("overwrite").parquet(self._target(batch_id))
            return emitted, segment
        finally:
            batch.unpersist()
