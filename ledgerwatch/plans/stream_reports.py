"""Watermark and late-row reports of the streaming rules, computed from the stored topic.

Micro-batches are the topic's arrival hours in ascending order, as a replay of
the stored topic runs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..streaming import jobs, reports
from . import tables


def _inputs(spark: SparkSession, data_dir: str):
    topic = tables.topic(spark, data_dir)
    return reports.topic_segments(topic), jobs.valid_stream(topic)


def stream_late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    segments, valid = _inputs(spark, data_dir)
    return reports.late_rows(segments, valid)


def stream_watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    segments, valid = _inputs(spark, data_dir)
    return reports.watermark_progress(segments, valid)
