"""Schemas of the transaction record, the raw topic record and the alert row."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight wire fields of one transaction message, in wire order.
TXN_FIELDS = (
    "transactionId",
    "accountId",
    "customerId",
    "transactionType",
    "amount",
    "timestamp",
    "location",
    "pinStatus",
)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "amount" else T.StringType(), True)
        for name in TXN_FIELDS
    ]
)

# Validated transaction: the wire fields plus the derived event time.
VALID_TXN_COLUMNS = TXN_FIELDS + ("eventTime",)

# The exported topic as stored: one row per record read from the broker.
TOPIC_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("landing_file", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("payload", T.BinaryType(), True),
        T.StructField("broker_time", T.TimestampType(), True),
    ]
)

BRANCH_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

ALERT_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType(), True),
        T.StructField("family", T.StringType(), True),
        T.StructField("qualifier", T.StringType(), True),
        T.StructField("cell_value", T.StringType(), True),
        T.StructField("cell_ts", T.TimestampType(), True),
    ]
)

# Typed alert row: common fields, then the evidence of each rule.
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("rowKey", T.StringType(), True),
        T.StructField("accountId", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("alertTime", T.TimestampType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("detectedAt", T.TimestampType(), True),
        T.StructField("batchId", T.LongType(), True),
        T.StructField("transactionId", T.StringType(), True),
        T.StructField("customerId", T.StringType(), True),
        T.StructField("transactionType", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("pinStatus", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("withdrawalCount", T.LongType(), True),
        T.StructField("totalAmount", T.DoubleType(), True),
        T.StructField("cityCount", T.LongType(), True),
        T.StructField("cities", T.ArrayType(T.StringType(), True), True),
        T.StructField("failedPinAttempts", T.LongType(), True),
    ]
)
ALERT_COLUMNS = tuple(f.name for f in ALERT_SCHEMA.fields)

# Stored cell layout: which family each alert field lives in.
TRANSACTION_FAMILY = "transaction"
FRAUD_FAMILY = "fraud"
COMMON_CELLS = (
    (TRANSACTION_FAMILY, "accountId"),
    (TRANSACTION_FAMILY, "timestamp"),
    (FRAUD_FAMILY, "reason"),
    (FRAUD_FAMILY, "detectedAt"),
    (FRAUD_FAMILY, "batchId"),
)
HIGH_VALUE_CELLS = tuple(
    (TRANSACTION_FAMILY, q)
    for q in ("transactionId", "customerId", "transactionType", "amount", "location", "pinStatus")
)
EVIDENCE_CELLS = tuple(
    (FRAUD_FAMILY, q)
    for q in ("withdrawalCount", "totalAmount", "cityCount", "cities", "failedPinAttempts")
)
ALL_CELLS = COMMON_CELLS + HIGH_VALUE_CELLS + EVIDENCE_CELLS
