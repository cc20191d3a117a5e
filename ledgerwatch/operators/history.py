"""What an account had withdrawn before each of its high-value withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_PIN_STATUS, DEFAULT_RULES, RuleConfig
from ..session import materialized
from .filters import above

SPAN_MICROS = 300_000_000


def counted_before(events: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """For each distinct (keys, eventTime) in ``asked``, how many ``events`` of the same keys came strictly earlier.

    Adds ``earlier`` (0 if there is none) and ``lastTime``, the latest of them.
    A key may hold any share of all events: they are counted per span of five
    minutes, the counts are added up along the spans, and only spans that are
    asked about are sorted.
    """
    span, micros = F.expr(f"unix_micros(eventTime) div {SPAN_MICROS}").alias("span"), F.unix_micros("eventTime")
    events = events.select(*keys, "eventTime", span)
    asked = asked.select(*keys, "eventTime", span).distinct()
    asked_spans = asked.select(*keys, "span").distinct()

    along = Window.partitionBy(*keys).orderBy("span").rangeBetween(Window.unboundedPreceding, -1)
    totals = events.groupBy(*keys, "span").agg(F.count(F.lit(1)).alias("n"), F.max("eventTime").alias("last"))
    before = (totals.unionByName(asked_spans.withColumn("asked", F.lit(True)), allowMissingColumns=True)
              .withColumn("nBefore", F.sum("n").over(along)).withColumn("lastBefore", F.max("last").over(along))
              .where("asked").select(*keys, "span", "nBefore", "lastBefore"))

    within = Window.partitionBy(*keys, "span").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    inside = (events.join(asked_spans, [*keys, "span"], "left_semi").withColumn("event", F.col("eventTime"))
              .unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
              .withColumn("nInside", F.count("event").over(within)).withColumn("lastInside", F.max("event").over(within)).where("asked"))
    return inside.join(before, [*keys, "span"]).select(
        *keys, "eventTime", (F.col("nInside") + F.coalesce("nBefore", F.lit(0))).alias("earlier"), F.coalesce("lastInside", "lastBefore").alias("lastTime"))


def _ranked_amounts(large: DataFrame) -> DataFrame:
    """Each account's distinct large amounts, numbered from 0 with the greatest first, and the levels of blocks they need."""
    account = Window.partitionBy("accountId")
    return (large.select("accountId", "amount").distinct()
            .withColumn("place", F.row_number().over(account.orderBy(F.desc("amount"))).cast("bigint") - 1)
            .withColumn("levels", F.length(F.bin(F.count(F.lit(1)).over(account))) - 1))


def high_value_history(withdrawals: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Every high-value withdrawal with the account's earlier successful withdrawals: all, as large ones, and at the same location.

    ``withdrawals`` carries each record's partition and offset.  All three
    counts are counts of earlier events in some group: the account, the account
    and location, or blocks of amounts.  A block of level k holds 2^k
    neighbouring amounts, so that "this amount or more" is made up of at most
    one block a level, and no two withdrawals are ever compared.
    """
    columns = ("kafka_partition", "kafka_offset", "transactionId", "accountId", "amount", "location", "eventTime")
    large = materialized(withdrawals.where(above("amount", rules.high_value_threshold)).select(*columns, "pinStatus"), "high-value")
    succeeded = F.upper("pinStatus") == DEFAULT_PIN_STATUS
    at_location = F.concat(F.lit("at "), "location")
    blocks = materialized(_ranked_amounts(large), "ranked-amounts")

    history = (withdrawals.where(succeeded).join(large.select("accountId").distinct(), "accountId", "left_semi")
               .select("accountId", "eventTime", F.explode(F.array(F.lit("all"), at_location)).alias("group")))
    large_history = large.where(succeeded).join(blocks, ["accountId", "amount"]).select("accountId", "eventTime", F.expr(
        "explode(transform(filter(sequence(0, levels), k -> shiftright(place, int(k)) % 2 = 0), k -> concat_ws(':', k, shiftright(place, int(k)))))").alias("group"))

    question = ["accountId", "amount", "location", "eventTime"]
    wanted = large.select(*question).distinct().join(blocks, ["accountId", "amount"]).withColumn("up_to", F.col("place") + 1)
    as_large = F.expr("transform(filter(sequence(0, levels), k -> shiftright(up_to, int(k)) % 2 = 1),"
                      " k -> struct('large' AS measure, concat_ws(':', k, shiftright(up_to, int(k)) - 1) AS group))")
    others = F.array(F.struct(F.lit("all").alias("measure"), F.lit("all").alias("group")),
                     F.struct(F.lit("location").alias("measure"), at_location.alias("group")))
    wanted = materialized(wanted.select(*question, F.inline(F.concat(others, as_large))), "history-questions")

    def total(measure: str):
        return F.sum(F.when(F.col("measure") == measure, F.col("earlier")))

    answers = (wanted.join(counted_before(history.unionByName(large_history), wanted, ["accountId", "group"]), ["accountId", "group", "eventTime"])
               .groupBy(*question).agg(total("all").alias("earlierWithdrawals"), total("large").alias("earlierAsLarge"),
                                       total("location").alias("earlierSameLocation"), F.max(F.when(F.col("measure") == "all", F.col("lastTime"))).alias("previousTime")))
    return large.join(answers, question).select(*columns, "earlierWithdrawals", "earlierAsLarge", "earlierSameLocation", "previousTime")
