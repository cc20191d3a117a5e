"""Streaming sources: the transaction topic and landing / drop folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import TOPIC_EXPORT_SCHEMA
from ..sources.topic import read_kafka_stream

__all__ = ["read_kafka_stream", "read_landing_stream", "read_drop_folder_stream", "segment_of"]


def read_landing_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1,
                        max_file_age: str = "3650d") -> DataFrame:
    """Topic export segments landing in a folder, read as a stream in the export layout.

    Files are taken oldest first, ``files_per_trigger`` per micro-batch, and
    the checkpoint records which files were consumed.
    """
    return (
        spark.readStream.schema(TOPIC_EXPORT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", max_file_age)
        .parquet(folder)
    )


def segment_of(landing_file: str = "landing_file"):
    """The arrival-hour segment of a landing file name: ``seg-YYYYMMDDHH``."""
    return F.substring(F.col(landing_file), 1, 14)


def read_drop_folder_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Whole files dropped into a folder, one row per file: file_name and its text."""
    return (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "3650d")
        .load(folder)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))
    )
