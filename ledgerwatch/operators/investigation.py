"""What analysts need to follow up an alert: its transactions, what came next, incidents and repeat cases.

Accounts differ in size without limit, so no step sorts or gathers an account's
transactions.  What is grouped by account is one row per window or hour, whose
number only time bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    DEFAULT_RULES,
    HIGH_VALUE,
    MULTIPLE_CITIES,
    MULTIPLE_WITHDRAWALS,
    REPEATED_FAILED_PIN,
    UNKNOWN,
    RuleConfig,
)
from ..schema import VALID_TXN_COLUMNS
from ..session import materialized
from .filters import above, is_failed_pin
from .rules import window_measures, window_withdrawal_stats, windowed_rule_hits
from .windows import tumbling

SUCCESS = "SUCCESS"
RECORD = ("kafka_partition", "kafka_offset")


def failed_pin_follow_up(withdrawals: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Each repeated-failed-PIN alert with the account's next successful withdrawal, null if there is none.

    ``withdrawals`` carries the record's partition and offset, which decide
    between equal times.  The first success of every hour is found by an
    aggregate; an alert looks for a later success inside its own hour, and
    failing that takes the first one of the next hour that has any.
    """
    hour = F.floor(F.unix_micros("eventTime") / 3_600_000_000)
    success = F.struct("eventTime", *RECORD, "transactionId", "amount", "location")
    alerts = materialized(
        withdrawals.where(is_failed_pin()).groupBy("accountId", tumbling("eventTime", rules.window_duration).alias("window"))
        .agg(F.count(F.lit(1)).alias("failedPinAttempts"), F.max("eventTime").alias("lastFailedTime"))
        .where(F.col("failedPinAttempts") > rules.failed_pin_threshold)
        .select("accountId", F.col("window.start").alias("windowStart"), "failedPinAttempts", "lastFailedTime",
                F.floor(F.unix_micros("lastFailedTime") / 3_600_000_000).alias("hour")), "failed-pin-alerts")
    successes = withdrawals.where(F.upper("pinStatus") == SUCCESS).select("accountId", hour.alias("hour"), success.alias("next"))
    same_hour = (successes.join(alerts.select("accountId", "hour", "windowStart", "lastFailedTime"), ["accountId", "hour"])
                 .where(F.col("next.eventTime") > F.col("lastFailedTime"))
                 .groupBy("accountId", "windowStart").agg(F.min("next").alias("soon")))
    first_of_hour = successes.groupBy("accountId", "hour").agg(F.min("next").alias("next"))
    later = Window.partitionBy("accountId").orderBy(F.desc("hour")).rangeBetween(Window.unboundedPreceding, -1)
    with_later = (alerts.unionByName(first_of_hour, allowMissingColumns=True)
                  .withColumn("later", F.last("next", ignorenulls=True).over(later)).where("windowStart IS NOT NULL"))
    found = with_later.join(same_hour, ["accountId", "windowStart"], "left").withColumn("found", F.coalesce("soon", "later"))
    seconds = (F.unix_micros("found.eventTime") - F.unix_micros("lastFailedTime")) / F.lit(1_000_000.0)
    return found.select("accountId", "windowStart", "failedPinAttempts", "lastFailedTime", F.col("found.eventTime").alias("successTime"),
                        seconds.alias("secondsToSuccess"), "found.transactionId", "found.amount", "found.location")


def alert_evidence(withdrawals: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The withdrawals behind every alert, once for each reason.

    Few windows raise alerts.  They are stored first, so the join back to the
    withdrawals broadcasts them while they are small; beyond that, Spark drops
    most withdrawals by a Bloom filter of the windows before it shuffles.
    """
    columns = (*RECORD, *VALID_TXN_COLUMNS)
    flagged = materialized(windowed_rule_hits(window_measures(withdrawals, rules), rules)
                           .select("accountId", F.col("window.start").alias("alertTime"), "reasons"), "alerted-windows")
    in_window = (withdrawals.select(*columns, tumbling("eventTime", rules.window_duration)["start"].alias("alertTime"))
                 .join(flagged, ["accountId", "alertTime"]).withColumn("reason", F.explode("reasons"))
                 .where((F.col("reason") != REPEATED_FAILED_PIN) | is_failed_pin()))
    large = withdrawals.where(above("amount", rules.high_value_threshold)).select(*columns, F.col("eventTime").alias("alertTime"), F.lit(HIGH_VALUE).alias("reason"))
    return large.unionByName(in_window.drop("reasons")).select(
        "reason", "accountId", "alertTime", *RECORD, *[c for c in VALID_TXN_COLUMNS if c != "accountId"])


def recurring_accounts(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Accounts with alerts both among ``earlier`` and ``new`` ones, with the reasons found in both."""
    def per_account(alerts: DataFrame, count: str, time) -> DataFrame:
        return (alerts.where(F.col("accountId") != UNKNOWN).groupBy("accountId")
                .agg(F.count(F.lit(1)).alias(count), F.collect_set("reason").alias(count + "Reasons"), time))

    both = per_account(earlier, "earlierAlerts", F.max("alertTime").alias("lastEarlierAlert")).join(
        per_account(new, "newAlerts", F.min("alertTime").alias("firstNewAlert")), "accountId")
    shared = F.array_sort(F.array_intersect("earlierAlertsReasons", "newAlertsReasons"))
    return both.select("accountId", "earlierAlerts", "newAlerts", shared.alias("repeatedReasons"), "lastEarlierAlert", "firstNewAlert")


def incidents(alerts: DataFrame, withdrawals: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Runs of adjoining alerted windows of an account, with their alerts, reasons and all withdrawals in them."""
    window = tumbling("alertTime", rules.window_duration)
    marked = (alerts.select("accountId", "reason", window.alias("w")).groupBy("accountId", "w")
              .agg(F.count(F.lit(1)).alias("alerts"), F.collect_set("reason").alias("reasons"))
              .select("accountId", F.col("w.start").alias("windowStart"), "alerts", "reasons"))
    rows = window_withdrawal_stats(withdrawals, rules).join(marked, ["accountId", "windowStart"])
    by_time = Window.partitionBy("accountId").orderBy("windowStart")
    begins = F.coalesce((F.lag("windowEnd").over(by_time) != F.col("windowStart")).cast("int"), F.lit(1))
    return (rows.withColumn("begins", begins).withColumn("incident", F.sum("begins").over(by_time)).groupBy("accountId", "incident")
            .agg(F.min("windowStart").alias("incidentStart"), F.max("windowEnd").alias("incidentEnd"), F.sum("alerts").alias("alerts"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"),
                 F.sum("withdrawalCount").alias("withdrawalCount"), F.sum("totalAmount").alias("totalAmount"))
            .drop("incident"))


def threshold_backtest(withdrawals: DataFrame, counts: tuple[int, ...] = tuple(range(1, 11)),
                       amounts: tuple[int, ...] = tuple(range(10_000, 100_001, 10_000)), rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Alerts and alerted accounts of every rule at each threshold, from one pass over the withdrawals.

    A window's measures give its alerts at all thresholds at once; they are
    added up per account, then over all accounts.
    """
    windows = withdrawals.groupBy("accountId", tumbling("eventTime", rules.window_duration).alias("window")).agg(
        F.count(F.lit(1)).alias(MULTIPLE_WITHDRAWALS), F.size(F.collect_set("location")).alias(MULTIPLE_CITIES),
        F.count_if(is_failed_pin()).alias(REPEATED_FAILED_PIN), *[F.count_if(above("amount", a)).alias(f"{HIGH_VALUE}_{a}") for a in amounts])
    levels = [(reason, t, F.count_if(F.col(reason) > t)) for reason in (MULTIPLE_WITHDRAWALS, MULTIPLE_CITIES, REPEATED_FAILED_PIN) for t in counts]
    levels += [(HIGH_VALUE, a, F.sum(f"{HIGH_VALUE}_{a}")) for a in amounts]
    accounts = windows.groupBy("accountId").agg(*[n.alias(f"n{i}") for i, (_, _, n) in enumerate(levels)])
    totals = accounts.agg(*[F.struct(F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias("alerts"), F.count_if(F.col(f"n{i}") > 0).alias("accounts")).alias(f"n{i}")
                            for i in range(len(levels))])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(reason).alias("reason"), F.lit(float(t)).alias("threshold"), F.col(f"n{i}.alerts").alias("alerts"), F.col(f"n{i}.accounts").alias("accounts"))
        for i, (reason, t, _) in enumerate(levels)])))


def window_city_sketches(withdrawals: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """One mergeable sketch of the locations per account and window."""
    return (withdrawals.groupBy("accountId", tumbling("eventTime", rules.window_duration).alias("window"))
            .agg(F.hll_sketch_agg("location").alias("cities")).select("accountId", F.col("window.start").alias("windowStart"), "cities"))


def daily_cities(sketches: DataFrame) -> DataFrame:
    """Windows and the estimated number of distinct locations per account and day, from stored sketches."""
    return (sketches.groupBy("accountId", F.to_date("windowStart").alias("day"))
            .agg(F.count(F.lit(1)).alias("windows"), F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("cityCount")))
