"""Data-quality reports over the transaction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from . import tables


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, with copies, records and payload variants."""
    return quality.duplicate_transactions(tables.valid_with_payload(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag behind event time, per hour of arrival."""
    return quality.late_arrival_report(tables.valid(spark, data_dir, "broker_time"))


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records whose message key is missing or differs from the payload account."""
    return quality.key_payload_mismatch(tables.valid(spark, data_dir, "kafka_partition", "kafka_offset", "msg_key"))


def account_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose records landed in more than one topic partition."""
    return quality.account_partition_spread(tables.valid(spark, data_dir, "kafka_partition"))


def branch_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch data lines delivered twice (repeated lines, resent files), for the branch team."""
    from ..sources.branch_files import branch_duplicate_lines

    return branch_duplicate_lines(tables.branch_lines(spark, data_dir))
