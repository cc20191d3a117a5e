"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.session import new_work_dir

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]+"
PLACE_BITS = 63


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, never the work that
    made the table.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def seeded_place(seed: int, *columns: Column) -> Column:
    """A row's place in a seeded random order: a number from 0 to 2^63 - 1."""
    return F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def sampled(most_rows: int, rows: int, seed: int) -> Column:
    """A condition that about ``most_rows`` of ``rows`` documents meet by their ``doc_id``, all if there are no more."""
    return seeded_place(seed, F.col("doc_id")) <= min(int(min(1.0, most_rows / max(1, rows)) * 2**63), 2**63 - 1)


def prefix_cuts(rows: DataFrame, keys: Sequence[str], budgets: DataFrame, most_rows: int = 10_000, bits: int = 8) -> DataFrame:
    """For each group, how far its rows can be taken in order before their amounts pass the budget.

    ``rows`` holds the group columns ``keys`` (never null), ``place`` (bigint,
    0 or more) and ``amount`` (bigint, 0 or more); ``budgets`` holds ``keys``
    and ``budget``, one row per group.  The result has ``keys`` and ``cut``:
    the rows with ``place <= cut`` are the longest prefix within the budget.
    Rows of one place go together.

    No group is ever sorted as a whole.  Amounts are summed by the leading bits
    of ``place``; only the bucket in which the budget runs out is looked into
    further, until it holds at most ``most_rows`` rows or a single place.
    """
    keys = list(keys)
    top = (1 << PLACE_BITS) - 1
    shift = PLACE_BITS
    open_groups = budgets.select(*keys, F.col("budget").cast("bigint").alias("budget"), F.lit(0).cast("bigint").alias("bucket"))
    done = None
    while True:
        step = min(bits, shift)
        inside = rows.join(open_groups, keys).where(F.shiftright("place", shift) == F.col("bucket"))
        sums = inside.groupBy(*keys, "budget", F.shiftright("place", shift - step).alias("part")).agg(
            F.sum("amount").alias("total"), F.count("*").alias("n"))
        running = F.sum("total").over(Window.partitionBy(*keys).orderBy("part"))
        crossing = (sums.withColumn("before", running - F.col("total"))
                    .where((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("total") > F.col("budget"))))
        shift -= step
        open_groups = stored(crossing.select(*keys, (F.col("budget") - F.col("before")).alias("budget"), F.col("part").alias("bucket"), "n"), "cuts")
        largest = open_groups.agg(F.max("n")).first()[0]
        open_groups = open_groups.drop("n")
        if done is None:
            done = budgets.join(open_groups, keys, "left_anti").select(*keys, F.lit(top).alias("cut"))
        if largest is None:
            return done
        if largest <= most_rows or shift == 0:
            break
    last = rows.join(open_groups, keys).where(F.shiftright("place", shift) == F.col("bucket"))
    by_place = last.groupBy(*keys, "budget", "bucket", "place").agg(F.sum("amount").alias("amount"))
    reached = F.sum("amount").over(Window.partitionBy(*keys).orderBy("place"))
    cut = by_place.withColumn("reached", reached).groupBy(*keys).agg(
        F.coalesce(F.max(F.when(F.col("reached") <= F.col("budget"), F.col("place"))),
                   F.shiftleft(F.first("bucket"), shift) - 1).alias("cut"))
    return done.unionByName(cut)
