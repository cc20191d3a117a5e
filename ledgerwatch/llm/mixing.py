"""Mixing sources to target weights within a token budget.

The budget flows down a tree, for instance domain, language, source.  Each node
shares its tokens among its children by weight; what a child cannot supply goes
to its siblings first, and only what the whole family cannot supply goes back to
the level above.  Each leaf then takes whole epochs of its documents and the
token-prefix of one more, each epoch in a seeded order of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import SPACE_CLASS, prefix_cuts, seeded_place, stored

UNKNOWN = "(unknown)"


def n_words(text: Column) -> Column:
    """The default token count: words, and one for the document's end."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SPACE_CLASS.replace("[", "[^", 1))) + 1


def share_among_children(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``supply``; adds ``given``.

    With the children in order of supply per weight, the level up to which all
    are filled is the highest of: what is left after the children before, over
    the weights from here on.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("supply") / F.col("weight"), "node")
    before, family = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*parents)
    level = ((F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0)))
             / F.greatest(F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)), F.lit(1e-12)))
    return (nodes.withColumn("level", level).withColumn("level", F.max("level").over(family))
            .withColumn("given", F.least(F.col("supply").cast("double"), F.greatest(F.col("level"), F.lit(0.0)) * F.col("weight"))).drop("level"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: float, max_epochs: int) -> DataFrame:
    """The tokens each leaf is to give: ``levels, tokens, budget``; ``leaves`` holds ``levels`` and ``tokens``."""
    given = leaves.sparkSession.range(1).select(F.lit(float(total)).alias("budget"))
    for depth, level in enumerate(levels):
        parents = list(levels[:depth])
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            if w <= 0:
                raise ValueError("weights must be above zero")
            weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
        nodes = leaves.groupBy(*parents, level).agg((F.sum("tokens") * max_epochs).alias("supply")).withColumn("weight", weight).withColumn("node", F.col(level))
        nodes = nodes.join(given, parents) if parents else nodes.withColumn("budget", F.lit(float(total)))
        given = share_among_children(nodes, parents).select(*parents, level, F.col("given").alias("budget"))
    return leaves.join(given, list(levels))


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]], share: float = 1.0,
        max_epochs: int = 4, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """Draw documents until the token budget is spent as the weights ask: ``row`` (all columns), ``tokens`` and ``epoch``.

    ``levels`` names the tree's levels from the top and gives each as a column;
    a null belongs to the branch ``(unknown)``.  ``weights`` gives a level's
    values their weight among siblings, 1 where it is silent.  The budget is
    ``share`` of all tokens in ``docs``.  A document occurs at most
    ``max_epochs`` times, once per ``epoch`` (from 0).  A leaf stays within its
    budget; repeated rows are taken or left together.  Null and empty texts are
    documents of one token; an empty table gives no rows.
    """
    tokens = n_words(F.col("text")) if tokens is None else tokens
    names = [f"level_{i}" for i in range(len(levels))]
    in_tree = [F.coalesce(c.cast("string"), F.lit(UNKNOWN)).alias(n) for n, c in zip(names, levels.values(), strict=True)]
    by_name = {n: weights.get(level, {}) for n, level in zip(names, levels, strict=True)}
    sized = stored(docs.select("doc_id", *in_tree, tokens.cast("bigint").alias("tokens")), "sized")
    leaves = stored(sized.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * share
    budgets = leaf_budgets(leaves, names, by_name, total, max_epochs)
    # Whole epochs first, then a prefix of the next one.
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int")
    plan = stored(budgets.withColumn("whole", epochs).select(
        *names, "whole", F.floor(F.col("budget") - F.col("whole") * F.col("tokens") + 1e-6).cast("bigint").alias("budget")), "plan")

    def place(epoch: Column) -> Column:
        return seeded_place(seed, epoch, F.col("doc_id"))

    rows = sized.join(plan.select(*names, "whole"), names).select(*names, place(F.col("whole")).alias("place"), F.col("tokens").alias("amount"))
    cuts = stored(plan.join(prefix_cuts(rows, names, plan.select(*names, F.greatest("budget", F.lit(0)).alias("budget"))), names), "epochs")
    nested = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", *in_tree, tokens.cast("bigint").alias("tokens"))
    drawn = nested.join(cuts.select(*names, "whole", "cut"), names)
    times = F.col("whole") + F.when(place(F.col("whole")) <= F.col("cut"), 1).otherwise(0)
    return (drawn.withColumn("times", times).where("times > 0")
            .select("row", "tokens", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")))
