"""Quality rules learned as a decision list over text statistics.

Sequential covering grows one rule at a time, a conjunction of thresholds that
covers many rejected and few accepted documents, prunes it on rows it was not
grown on, and goes on with the documents it leaves.  The list becomes one Spark
conditional expression.  Statistics, counts and verdicts are column expressions
and aggregates throughout.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import SPACE_CLASS, let, sampled, stored

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
MOST_LABELLED_ROWS = 20_000


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs at least twice; ``hashes``: one per word."""
    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
                          lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    def covered(w: Column) -> Column:
        ranked = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(ranked, lambda r: F.sort_array(F.transform(F.filter(
            F.transform(r, lambda x, i: F.struct(x["i"].alias("i"), (x["h"].eqNullSafe(F.get(r, i - 1)["h"]) | x["h"].eqNullSafe(F.get(r, i + 1)["h"])).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["i"])))
        # A window adds its words up to where the next repeated window begins.
        return let(places, lambda p: F.aggregate(F.transform(p, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)))),
                                                 F.lit(0), lambda total, n: total + n))

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def text_statistics(text: Column) -> Column:
    """The statistics of a text as a struct of bigints; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE_CLASS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        by_hash = let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(F.size(F.array_distinct(h)).alias("n"), _repeated_words(h).alias("repeated")))
        return F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), by_hash.alias("hashed"))

    counts = F.struct(let(words, of_words).alias("words"),
                      let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))).alias("lines"))
    return let(counts, lambda c: F.struct(*[value.cast("bigint").alias(name) for name, value in {
        "n_words": c["words"]["n"],
        "word_chars": c["words"]["chars"],
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": c["lines"]["repeated"],
        "n_repeat_words": c["words"]["hashed"]["repeated"],
        "n_lines": c["lines"]["n"],
        "n_distinct_words": c["words"]["hashed"]["n"],
        "n_marks": F.length(text) - F.length(F.replace(text, F.lit("!"))),
    }.items()]))


def base_failed(s: Column) -> Column:
    """Too short, or too much of it in repeated passages."""
    return (s["n_words"] < LEAST_WORDS) | (100 * s["n_repeat_words"] > MOST_REPEATED_PERCENT * s["n_words"])


def _ratio(over: str, under: str):
    return lambda s: s[over] / F.greatest(s[under], F.lit(1))


FEATURES = {
    "symbols per word": _ratio("n_symbols", "n_words"),
    "characters per word": _ratio("word_chars", "n_words"),
    "repeated lines per line": _ratio("n_dup_lines", "n_lines"),
    "repeated words per word": _ratio("n_repeat_words", "n_words"),
    "distinct words per word": _ratio("n_distinct_words", "n_words"),
    "exclamation marks per word": _ratio("n_marks", "n_words"),
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        value = FEATURES[self.feature](statistics)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class DecisionList:
    """Ordered rules; the first that holds rejects the document, and what no rule covers is kept."""

    def __init__(self, rules: list[list[Condition]]):
        self.rules = rules

    def keeps(self, statistics: Column) -> Column:
        verdict = F.when(base_failed(statistics), False)
        for rule in self.rules:
            verdict = verdict.when(_all([c.holds(statistics) for c in rule]), False)
        return verdict.otherwise(True)


def _all(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition
    return out


def _passed(thresholds: list[float], value: Column) -> Column:
    """How many of the thresholds a value is above."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)).cast("array<double>"), lambda t: value > t))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], counts: tuple[int, int]) -> tuple[int, bool, int] | None:
    """The (feature, above, bin) that gains most; ``counts``: bad and good rows covered so far."""
    bins = rows.select(F.posexplode("bins").alias("feature", "bin"), "bad").groupBy("feature", "bin").agg(
        F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
    before, best, most = log2(counts[0] / sum(counts)), None, 0.0
    for feature, points in enumerate(cuts.values()):
        own = [r for r in bins if r["feature"] == feature]
        for cut in range(len(points)):  # a value in bin b is above the first b thresholds
            for above in (True, False):
                bad, good = (sum(r[k] for r in own if (r["bin"] > cut) == above) for k in ("bad", "good"))
                gain = bad * (log2(bad / (bad + good)) - before) if bad else 0.0
                if gain > most:
                    best, most = (feature, above, cut), gain
    return best


def learn(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, least_precision: float = 0.98, least_covered: int = 5) -> DecisionList:
    """Learn rules that reject; ``labelled`` holds ``statistics`` (a struct) and ``quality`` (0: reject, 1: keep).

    A rule counts only if, on rows it was not grown on, at least
    ``least_precision`` of what it covers is to be rejected.  Without rejected
    rows the list is empty.
    """
    s = F.col("statistics")
    named = labelled.where(F.col("quality").isin(0, 1) & ~base_failed(s)).select(
        "quality", F.array(*[f(s).cast("double") for f in FEATURES.values()]).alias("features"))
    named = stored(named, "labelled")
    steps = [i / 128 for i in range(128)]
    points = named.agg(*[F.percentile_approx(F.col("features")[i], steps, 10_000).alias(str(i)) for i in range(len(FEATURES))]).first()
    found = [sorted(set(points[i] or [])) for i in range(len(FEATURES))]
    # A threshold lies halfway between two values that occur.
    cuts = {name: [(a + b) / 2 for a, b in zip(p, p[1:])] for name, p in zip(FEATURES, found, strict=True)}
    bins = [_passed(p, F.col("features")[i]) for i, p in enumerate(cuts.values())]
    # The labelled rows are bounded; in one partition, each count below is one short task.
    rows = stored(named.select(F.array(*bins).alias("bins"), (1 - F.col("quality")).cast("int").alias("bad"),
                               (F.pmod(F.xxhash64("features", F.lit(1)), F.lit(3)) > 0).alias("grow")).coalesce(1), "binned").coalesce(1)
    test = {True: lambda f, b: F.col("bins")[f] > b, False: lambda f, b: F.col("bins")[f] <= b}
    rules: list[list[tuple[int, bool, int]]] = []
    while len(rules) < max_rules:
        grow, rule = rows.where("grow"), []
        while len(rule) < max_conditions:
            bad, good = grow.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum(1 - F.col("bad")), F.lit(0))).first()
            condition = _best_condition(grow, cuts, (bad, good)) if bad and good else None
            if condition is None:
                break
            rule.append(condition)
            grow = grow.where(test[condition[1]](condition[0], condition[2]))
        if not rule:
            break
        prefixes = [_all([test[a](f, b) for f, a, b in rule[:n]]) for n in range(1, len(rule) + 1)]
        held = rows.where("NOT grow").agg(*[F.coalesce(F.sum(F.when(p, x)), F.lit(0)) for p in prefixes for x in (F.col("bad"), 1 - F.col("bad"))]).first()
        worth = [(held[2 * n] - held[2 * n + 1]) / max(held[2 * n] + held[2 * n + 1], 1) for n in range(len(rule))]
        n = worth.index(max(worth))
        if held[2 * n] < least_covered or held[2 * n] < least_precision * (held[2 * n] + held[2 * n + 1]):
            break
        rules.append(rule[:n + 1])
        rows = rows.where(~prefixes[n])
    names = list(FEATURES)
    return DecisionList([[Condition(names[f], a, cuts[names[f]][b]) for f, a, b in rule] for rule in rules])


def _measured(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` and the texts' ``statistics``.

    The generator keeps the statistics from being worked out again for every use.
    """
    return (docs.select(*columns, text_statistics(F.col("text")).alias("statistics"))
            .withColumn("statistics", F.explode(F.array("statistics"))))


def learn_from(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_LABELLED_ROWS) -> DecisionList:
    """Learn from the statistics of at most about ``most_rows`` labelled documents."""
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # At most about most_rows small rows, so every task may hold them.
    chosen = F.broadcast(known.where(sampled(most_rows, known.count(), 2)))
    return learn(_measured(docs.select("doc_id", "text").join(chosen, "doc_id"), "quality"))


def judge(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``), ``statistics`` and ``kept`` of every document.

    Null and empty texts have no words and fail the base rule.  Repeated rows
    get equal verdicts; an empty table gives no rows.
    """
    once = _measured(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return once.select("row", "statistics", rules.keeps(F.col("statistics")).alias("kept"))
