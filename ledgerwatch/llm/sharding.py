"""Dealing documents into shards of near-equal bytes by Karmarkar-Karp differencing.

Equal texts stay together.  Every group of equal texts starts as a partial
partition: its bytes in one subset, nothing in the others.  The two partial
partitions with the largest spread are combined over and over, the fullest
subset of one with the emptiest of the other, until one partition is left.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import stored

BLOCK_PARTS = 2000


def difference(parts: list[list[int]]) -> tuple[list[int], list[list[int]]]:
    """Combine partial partitions; return the subset sums and, for each part, where each of its subsets went."""
    width = len(parts[0])
    # A subset's contents are a tree: a leaf (part, subset), or a pair of trees.
    heap = []
    for n, sums in enumerate(parts):
        subsets = sorted(((s, (n, i)) for i, s in enumerate(sums)), key=lambda x: -x[0])
        heap.append((subsets[-1][0] - subsets[0][0], n, subsets))
    heapq.heapify(heap)
    n = len(parts)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        both = sorted(((x[0] + y[0], (x[1], y[1])) for x, y in zip(a, reversed(b), strict=True)), key=lambda x: -x[0])
        heapq.heappush(heap, (both[-1][0] - both[0][0], n, both))
        n += 1
    places = [[0] * width for _ in parts]
    for subset, (_, tree) in enumerate(heap[0][2]):
        trees = [tree]
        while trees:
            left, right = trees.pop()
            if isinstance(left, int):
                places[left][right] = subset
            else:
                trees += (left, right)
    return [s for s, _ in heap[0][2]], places


def place_parts(parts: DataFrame, shards: int, block_parts: int = BLOCK_PARTS) -> DataFrame:
    """Give every part a shard: ``part, shard``; ``parts`` holds ``part`` (bigint, unique) and ``size`` (bigint).

    Blocks of about ``block_parts`` are differenced apart.  A part that would
    unbalance its block is placed before, among its like; every block then
    starts from its share of what those parts have put into each shard, and so
    levels it out.
    """
    n, total = parts.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    blocks = -(-n // block_parts) or 1
    loads, large = [0] * shards, None
    if blocks > 1:
        limit = total // (blocks * shards)  # at most blocks * shards parts are larger
        large = parts.where(F.col("size") > limit)
        if large.isEmpty():
            large = None
        else:
            large = stored(place_parts(large, shards, block_parts).join(large, "part"), "large-parts")
            for row in large.groupBy("shard").agg(F.sum("size").alias("size")).collect():
                loads[row["shard"]] = row["size"]
            parts = parts.where(F.col("size") <= limit)

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        # Starting at another shard in each block spreads what is left over.
        first = int(rows["block"].iloc[0]) % shards
        order = [(first + i) % shards for i in range(shards)]
        _, places = difference([[loads[s] // blocks for s in order], *([size] + [0] * (shards - 1) for size in rows["size"].tolist())])
        shard_of = dict(zip(places[0], order, strict=True))
        return pd.DataFrame({"part": rows["part"], "shard": [shard_of[p[0]] for p in places[1:]]})

    placed = (parts.withColumn("block", F.pmod(F.xxhash64("part"), F.lit(blocks))).groupBy("block")
              .applyInPandas(combine, "part bigint, shard int"))
    return placed if large is None else placed.unionByName(large.select("part", "shard"))


def shard(docs: DataFrame, shards: int = 8, block_parts: int = BLOCK_PARTS) -> DataFrame:
    """Give every document a shard: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as an empty
    one.  Equal texts share a shard, so a text with more than its share of all
    bytes makes that shard larger.  ``slot`` numbers a shard's documents
    without gaps.  Repeated rows each get a slot; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.xxhash64(text).alias("part"), F.monotonically_increasing_id().alias("row")), "sized")
    parts = stored(rows.groupBy("part").agg(F.sum("size").alias("size")), "parts")
    placed = place_parts(parts, shards, block_parts)
    # The high bits of a row's number are its input partition; slots run through one partition after the other.
    sharded = stored(rows.join(placed, "part").select("doc_id", "size", "text_crc32", "shard", "row", F.shiftright("row", 33).alias("source")), "sharded")
    counts = sharded.groupBy("shard", "source").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.row_number().over(Window.partitionBy("shard", "source").orderBy("row")) - 1
    return (sharded.withColumn("within", within).join(counts.select("shard", "source", before.alias("before")), ["shard", "source"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).alias("slot")))
