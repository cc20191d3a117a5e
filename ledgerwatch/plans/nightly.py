"""The nightly job: bring the alert table up to date from one day's new topic records.

Two tables lie under one root, both partitioned by the day of the run:

* ``windows``: what that day's records add to each account's windows, by event
  date.  A late record is one more addition to an old window.
* ``alerts``: the alerts that the run added or raised, as newer versions.

A run reads only its day's records and the stored additions for the event dates
that these touch.  It writes only its own day's partitions, from what earlier
days left, so running a day again changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_RULES, RuleConfig
from ..operators import alerts as shape
from ..operators.ingest import valid_transactions
from ..schema import ALERT_COLUMNS, TXN_FIELDS
from ..session import new_work_dir
from . import tables
from .alerts import rule_groups

GROUP = ("accountId", "window", "hvKey")
REPORT = ("runDate", "rowKey", "reason", "accountId", "alertTime", "count", "previousCount")


def _merged(groups: DataFrame) -> DataFrame:
    """Add up additions to the same group; one with copies of a high-value alert keeps the greatest."""
    return groups.groupBy(*GROUP, "known").agg(
        F.sum("withdrawalCount").alias("withdrawalCount"), F.sum("totalAmount").alias("totalAmount"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("cities")))).alias("cities"),
        F.sum("failedPinAttempts").alias("failedPinAttempts"),
        F.array(F.max(F.array_max("hvRows"))).alias("hvRows"))


def update_alerts(new: DataFrame, root: str, run_date: _dt.date, detected_at: _dt.datetime | None = None,
                  rules: RuleConfig = DEFAULT_RULES) -> None:
    """Take one day's new, validated transactions into the tables under ``root``.

    Days are run in ascending order.  After a day that was run again, the later
    days need no new run unless its records have changed.
    """
    spark, day = new.sparkSession, run_date.isoformat()
    added_path = f"{root}/windows/runDate={day}"
    groups = rule_groups(new, rules_cfg=rules).withColumn("eventDate", F.to_date("window.start"))
    (groups.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("eventDate").parquet(added_path))

    # One value for each date that the day's records touch.
    added = spark.read.schema(groups.schema).parquet(added_path)
    dates = [row[0] for row in added.select("eventDate").distinct().collect()]
    stored = (spark.read.schema(T.StructType([*groups.schema, T.StructField("runDate", T.DateType())])).parquet(f"{root}/windows")
              .where((F.col("runDate") <= F.lit(run_date)) & F.col("eventDate").isin(dates)))
    # An earlier addition counts both before and after this run, a new one only after it.
    known = F.when(F.col("runDate") < F.lit(run_date), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    alerts = shape.fused_alerts(_merged(stored.withColumn("known", F.explode(known))), F.lit(0).cast("bigint"),
                                shape.detected_at_literal(detected_at), rules, keep=("known",))
    count = F.coalesce("withdrawalCount", "cityCount", "failedPinAttempts")
    evidence = F.struct(count.alias("count"), "alertTime", *[c for c in TXN_FIELDS if c != "accountId"])
    versions = alerts.groupBy("rowKey").agg(
        F.max(F.when(F.col("known"), evidence)).alias("before"), F.max(F.when(~F.col("known"), evidence)).alias("after"),
        F.max(F.when(~F.col("known"), F.struct(*[c for c in ALERT_COLUMNS if c != "rowKey"]))).alias("alert"))
    (versions.where(~F.col("before").eqNullSafe(F.col("after")))
     .select("rowKey", "alert.*", F.col("after.count").alias("count"), F.col("before.count").alias("previousCount"),
             (F.col("before").isNull() | (F.col("after.count") > F.col("before.count"))).alias("reported"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{root}/alerts/runDate={day}"))


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("basePath", f"{root}/alerts").parquet(f"{root}/alerts")


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert table: the latest version of every alert."""
    latest = _versions(spark, root).groupBy("rowKey").agg(F.max_by(F.struct(*[c for c in ALERT_COLUMNS if c != "rowKey"]), "runDate").alias("alert"))
    return latest.select("rowKey", "alert.*").select(*ALERT_COLUMNS)


def update_report(spark: SparkSession, root: str) -> DataFrame:
    """Which alerts each run added or raised, with their counts before and after; a new one has no count before."""
    return _versions(spark, root).where("reported").select(*REPORT)


def nightly_alert_update(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Run the nightly job for every arrival day of the stored topic, from an empty table.

    The export is split by arrival day first, so that each run reads only its day.
    """
    root, arrivals = table_root or new_work_dir(spark, "nightly-alerts"), new_work_dir(spark, "arrivals")
    arrived = F.to_date(F.substring("landing_file", 5, 8), "yyyyMMdd")
    topic = tables.topic(spark, data_dir)
    topic.withColumn("arrivalDay", arrived).write.partitionBy("arrivalDay").parquet(arrivals)
    days = spark.read.parquet(arrivals).select("arrivalDay").distinct().orderBy("arrivalDay").collect()
    for (day,) in days:
        new = spark.read.schema(topic.schema).parquet(f"{arrivals}/arrivalDay={day.isoformat()}")
        update_alerts(valid_transactions(new), root, day)
    return update_report(spark, root)
