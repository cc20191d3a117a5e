"""Broker connector options, publishing without a broker, and the file-backed topic."""

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import ingest
from ledgerwatch.sources import topic

from .helpers import topic_rows, txn


def test_source_options():
    opts = topic.kafka_source_options("broker:9092", "transactions")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "transactions",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    capped = topic.kafka_source_options("b:1", "t", "earliest", max_offsets_per_trigger=1000)
    assert capped["startingOffsets"] == "earliest" and capped["maxOffsetsPerTrigger"] == "1000"


def test_publish_without_a_broker_fails(spark):
    # A made-up transaction and an address where no broker listens.
    rows = topic_rows(spark, [txn("T1", "A1", 10, "2026-03-02T10:00:00")])
    messages = topic.encode_messages(ingest.valid_transactions(rows))
    with pytest.raises(Exception):
        topic.publish_messages(messages, "localhost:1", "transactions")


def test_file_topic_keeps_one_key_in_one_partition(spark, scratch):
    # Made-up transactions over five accounts.
    payloads = [txn(f"T{i}", f"A{i % 5}", 10 + i, "2026-03-02T10:00:00") for i in range(40)]
    messages = topic.encode_messages(ingest.valid_transactions(topic_rows(spark, payloads)))
    folder = scratch + "/topic"
    topic.publish_to_folder(messages, folder, partitions=4)
    back = spark.read.parquet(folder)
    assert back.count() == 40
    spread = back.groupBy("key").agg(F.countDistinct("partition").alias("p")).collect()
    assert all(r["p"] == 1 for r in spread) and len(spread) == 5


def test_encoded_messages_parse_back(spark):
    # Made-up payloads, one without a PIN status.
    payloads = [txn("T1", "A1", 75000, "2026-03-02T10:00:00"), txn("T2", "A2", "NaN", "2026-03-02 10:00:00.5")]
    rows = topic_rows(spark, payloads)
    valid = ingest.valid_transactions(rows)
    encoded = topic.encode_messages(valid)
    back = ingest.parse_transactions(encoded.withColumnRenamed("value", "payload"))
    a = sorted(map(lambda r: tuple(str(x) for x in r), valid.drop("eventTime").collect()))
    b = sorted(map(lambda r: tuple(str(x) for x in r), back.collect()))
    assert a == b
    keys = sorted(r["key"] for r in encoded.collect())
    assert keys == [b"A1", b"A2"]
