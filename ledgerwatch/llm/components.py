"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a, b``: bigint) is connected to: ``node, root``.

    Every round takes the smallest root among a node's neighbours, then follows
    that root to its own root, so paths shorten by more than half each time.
    Each round is stored; the edges of a node with many neighbours are summed
    up before they move.
    """
    both = stored(edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
                  .unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other"))), "edges")
    roots = stored(both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("root")), "roots")
    while True:
        seen = (both.join(roots.select(F.col("node").alias("other"), "root"), "other")
                .groupBy("node").agg(F.min("root").alias("near")))
        nearer = roots.join(seen, "node").select("node", F.least("root", "near").alias("near"), "root")
        after = nearer.select(F.col("node").alias("near"), F.least("near", "root").alias("far"))
        after = stored(nearer.join(after, "near").select("node", F.least("near", "far").alias("root"), (F.least("near", "far") < F.col("root")).alias("moved")), "roots")
        roots = after.select("node", "root")
        if after.where("moved").isEmpty():
            return roots
