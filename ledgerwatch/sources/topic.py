"""The transaction topic: its exported table, the live broker source and publishing.

A broker connector jar must be on the classpath for the live paths; the export
table is plain Parquet with a fixed schema, never inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payload import encode_payload
from ..schema import TOPIC_EXPORT_SCHEMA


def read_topic_export(spark: SparkSession, path: str) -> DataFrame:
    """The exported topic as stored, with an explicit schema."""
    return spark.read.schema(TOPIC_EXPORT_SCHEMA).parquet(path)


def kafka_source_options(servers: str, topic: str, starting_offsets: str = "latest",
                         fail_on_data_loss: bool = False, max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of the live source: one topic, a fresh query starts at ``starting_offsets``
    and lost offsets do not fail the query.  ``max_offsets_per_trigger`` caps a micro-batch."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """The topic as a streaming DataFrame in the export layout.

    Columns are renamed to the export's names (msg_key, payload, kafka_partition,
    kafka_offset, broker_time) so every downstream stage reads both forms alike.
    ``landing_file`` is derived from the broker time's hour.
    """
    raw = spark.readStream.format("kafka").options(**kafka_source_options(servers, topic, **kwargs)).load()
    return kafka_to_export_layout(raw)


def read_kafka_batch(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                     fail_on_data_loss: bool = False) -> DataFrame:
    """A bounded read of the whole topic, for backfills."""
    opts = kafka_source_options(servers, topic, starting_offsets, fail_on_data_loss)
    return kafka_to_export_layout(spark.read.format("kafka").options(**opts).load())


def kafka_to_export_layout(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.concat(F.lit("seg-"), F.date_format("timestamp", "yyyyMMddHH"), F.lit("-n000")).alias("landing_file"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("broker_time"),
    )


def encode_messages(valid: DataFrame, pin_default: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Keyed messages: key is the account id as UTF-8, value the JSON payload; ``keep`` names input columns to carry along."""
    return valid.select(
        F.col("accountId").cast("binary").alias("key"),
        encode_payload(pin_default=pin_default).cast("binary").alias("value"),
        *keep,
    )


def publish_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def publish_messages(messages: DataFrame, servers: str, topic: str) -> None:
    """Write keyed records to the topic.  The producer partitions by key, so all
    records of one account go to one partition.  A write that reaches no broker
    raises, so a failed publish never reports success."""
    messages.select("key", "value").write.format("kafka").options(**publish_options(servers, topic)).save()


def publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    return (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .options(**publish_options(servers, topic))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def key_partition(key_col: str, partitions: int):
    """Partition number of a keyed record: a hash of the key bytes modulo the partition count."""
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(partitions)).cast("int")


def publish_to_folder(messages: DataFrame, path: str, partitions: int = 12, order: Sequence[str] = ()) -> None:
    """File-backed topic: records land under ``partition=<n>`` by key hash, so one
    key always lands in one partition.  Used where no broker is reachable, such
    as tests and offline replays.

    ``order`` names columns that order the messages of a key.  Within a
    partition, files in name order then hold each key's messages in that order;
    a partition or key of any size is written by many tasks.
    """
    keyed = messages.select("key", "value", *order, key_partition("key", partitions).alias("partition"))
    if order:
        place = ["partition", "key", *order]
        keyed = keyed.repartitionByRange(*place).sortWithinPartitions(*place)
    keyed.drop(*order).write.mode("append").partitionBy("partition").parquet(path)


def number_per_key(messages: DataFrame, order: Sequence[str], time: str = "eventTime") -> DataFrame:
    """Add ``position``: each message's place from 1 among those of its key, by ``time``, then ``order``.

    No task sorts a whole key: messages are counted per key and hour, the counts
    are added up along the hours, and only an hour is sorted.
    """
    hour = F.floor(F.unix_micros(time) / 3_600_000_000)
    counted = messages.withColumn("_hour", hour)
    earlier = F.sum("_n").over(Window.partitionBy("key").orderBy("_hour")) - F.col("_n")
    before = counted.groupBy("key", "_hour").agg(F.count(F.lit(1)).alias("_n")).select("key", "_hour", earlier.alias("_before"))
    place = F.row_number().over(Window.partitionBy("key", "_hour").orderBy(time, *order))
    return counted.join(before, ["key", "_hour"]).withColumn("position", F.col("_before") + place).drop("_hour", "_before")
