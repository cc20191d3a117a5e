"""Data-quality reports over validated topic records.

Each report is a grouped aggregate with map-side partial aggregation; none
collects rows of a group into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_transactions(valid: DataFrame) -> DataFrame:
    """Transaction ids seen in more than one valid record.

    Expects columns transactionId, kafka_partition, kafka_offset and
    payloadText.  ``records`` counts distinct (partition, offset) pairs and
    ``variants`` distinct payload texts.  Distinct counts are evaluated as a
    two-level aggregate (first per id and value, then per id) so a single id
    with many copies is reduced before the final shuffle.  Payloads are told
    apart by their SHA-256 digests, so no payload text is shuffled.
    """
    record_id = F.struct("kafka_partition", "kafka_offset")
    digest = F.sha2(F.col("payloadText").cast("binary"), 256)
    return (
        valid.select("transactionId", "kafka_partition", "kafka_offset", digest.alias("payloadDigest"))
        .groupBy("transactionId")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(record_id).alias("records"),
            F.countDistinct("payloadDigest").alias("variants"),
        )
        .where(F.col("copies") > 1)
    )


def late_arrival_report(valid: DataFrame) -> DataFrame:
    """Arrival lag (broker time minus event time) per hour of arrival."""
    lag = (F.unix_micros("broker_time") - F.unix_micros("eventTime")) / F.lit(1_000_000.0)
    return (
        valid.select(F.date_trunc("hour", "broker_time").alias("arrivalHour"), lag.alias("lag"))
        .groupBy("arrivalHour")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("lag") > 120).alias("lateOver2Min"),
            F.max("lag").alias("maxLagSeconds"),
            F.count_if(F.col("lag") < 0).alias("futureRows"),
        )
    )


def key_payload_mismatch(valid: DataFrame) -> DataFrame:
    """Valid records whose message key is missing or differs from the payload account."""
    key_text = F.col("msg_key").cast("string")
    return valid.where(key_text.isNull() | (key_text != F.col("accountId"))).select(
        "kafka_partition", "kafka_offset", key_text.alias("msgKey"), "accountId"
    )


def account_partition_spread(valid: DataFrame) -> DataFrame:
    """Accounts whose records landed in more than one topic partition.

    ``minorityRecords`` counts rows outside the partition holding most of the
    account's rows (ties go to the lowest partition number).  The per-account
    step runs on (account, partition) counts, at most one row per partition.
    """
    per_partition = valid.groupBy("accountId", "kafka_partition").agg(F.count(F.lit(1)).alias("n"))
    majority = F.max(F.struct(F.col("n"), -F.col("kafka_partition")))
    return (
        per_partition.groupBy("accountId")
        .agg(
            F.count(F.lit(1)).alias("partitions"),
            F.sum("n").alias("records"),
            majority["n"].alias("majority"),
        )
        .where(F.col("partitions") >= 2)
        .select(
            "accountId",
            "partitions",
            "records",
            (F.col("records") - F.col("majority")).alias("minorityRecords"),
        )
    )


def first_record_per_transaction(valid: DataFrame) -> DataFrame:
    """Keep, per exact transactionId, the record with the least (partition, offset).

    Implemented as a max-by aggregate rather than a ranking window, so Spark
    combines map-side and no group is sorted in one task.
    """
    cols = [c for c in valid.columns if c != "transactionId"]
    order = F.struct(-F.col("kafka_partition").cast("long"), -F.col("kafka_offset"))
    best = F.max_by(F.struct(*cols), order)
    return valid.groupBy("transactionId").agg(best.alias("_r")).select("transactionId", *[F.col("_r." + c).alias(c) for c in cols])


