"""Per-batch progress of the streaming rules: watermark and rows dropped as late.

Spark drops late rows without a trace in the output; its progress events still
report, per micro-batch, the event-time watermark and how many rows each
stateful operator dropped for lateness.  ``BatchProgressLog`` listens to those
events on the driver and keeps one small record per batch (bounded by the
number of batches, not by the data).
"""

from __future__ import annotations

import datetime as _dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

PROGRESS_SCHEMA = "queryName string, queryId string, batchId bigint, watermark string, rowsDroppedByWatermark bigint, inputRows bigint"


class BatchProgressLog(StreamingQueryListener):
    """Collects (query, batch, watermark, rows dropped by watermark) for every batch."""

    def __init__(self):
        self._lock = threading.Lock()
        self.records: list[tuple] = []

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        dropped = sum(int(op.numRowsDroppedByWatermark) for op in p.stateOperators)
        watermark = p.eventTime.get("watermark") if p.eventTime else None
        with self._lock:
            self.records.append((p.name, str(p.id), int(p.batchId), watermark, dropped, int(p.numInputRows)))

    def attach(self, spark: SparkSession) -> "BatchProgressLog":
        spark.streams.addListener(self)
        return self

    def detach(self, spark: SparkSession) -> None:
        spark.streams.removeListener(self)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        with self._lock:
            rows = list(self.records)
        return spark.createDataFrame(rows, PROGRESS_SCHEMA)


def throughput(spark: SparkSession, queries: dict[str, StreamingQuery]) -> DataFrame:
    """Micro-batches with new records, their records and their speed, for each named query that has ended.

    Reads the queries' progress, so ``spark.sql.streaming.numRecentProgressUpdates`` must cover all batches.
    """
    rows = []
    for name, query in queries.items():
        batches = [p for p in query.recentProgress if p.numInputRows > 0]
        starts = [_dt.datetime.fromisoformat(p.timestamp) for p in batches]
        seconds = (starts[-1] - starts[0]).total_seconds() + batches[-1].batchDuration / 1000 if batches else 0.0
        rows.append((name, len(batches), sum(p.numInputRows for p in batches), seconds, len(batches) / seconds if seconds else None))
    return spark.createDataFrame(rows, "query string, batches bigint, records bigint, seconds double, batchesPerSecond double")
