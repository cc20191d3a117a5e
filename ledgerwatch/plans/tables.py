"""Input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.payload import decode_utf8
from ..operators.ingest import valid_transactions
from ..session import estimated_size_bytes, prepare
from ..sources.alert_store import read_cells
from ..sources.branch_files import read_branch_lines
from ..sources.topic import read_topic_export
from pyspark.sql import functions as F

TOPIC_TABLE = "txn_messages.parquet"
BRANCH_TABLE = "branch_file_lines.parquet"
CELLS_TABLE = "alert_cells.parquet"
SPREAD_BYTES = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}"


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    Parsing JSON payloads is CPU-bound; a table stored as a single row group
    would otherwise be parsed by one task.  Inputs of more than
    ``SPREAD_BYTES`` are never shuffled for this, however many cores there are.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if estimated_size_bytes(df) <= SPREAD_BYTES and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return spread_small_input(read_topic_export(spark, table_path(data_dir, TOPIC_TABLE)))


def branch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_branch_lines(spark, table_path(data_dir, BRANCH_TABLE))


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_cells(spark, table_path(data_dir, CELLS_TABLE))


def valid(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Validated topic transactions, carrying the named export columns."""
    return valid_transactions(topic(spark, data_dir), keep=keep)


def valid_with_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated transactions with partition, offset, key, broker time and payload text."""
    t = topic(spark, data_dir).withColumn("payloadText", decode_utf8(F.col("payload")))
    return valid_transactions(
        t, keep=("kafka_partition", "kafka_offset", "msg_key", "broker_time", "payloadText", "landing_file")
    )
