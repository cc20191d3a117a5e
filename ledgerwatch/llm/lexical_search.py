"""Ranked lexical search for a set of items, scoring each distinct bag of words once.

Documents are cut down to the items' vocabulary.  Those with the same term
counts and the same length norm form a class, as copies and boilerplate do in
great numbers: every member has the same score for every item.  Classes are
found by hashing and comparing the whole counts.  Each is scored once; only the
classes that reach an item's top are expanded into their documents, by ascending
``doc_id``.

All arithmetic is in 64-bit integers, so results do not depend on the order or
the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import stored

TOP = 10
LENGTH_SHARE = 90
BLOCK_BYTES = 16 << 20
SCORES_AT_ONCE = 1 << 17

# Letters and digits, with A to Z in lower case, and all bytes of other characters; any other byte ends a term.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits and of other characters outside ASCII."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(_TERM_BYTES).split()


class Items:
    """A block of items by their vocabulary: which items hold each term."""

    def __init__(self, rows: list):
        held: dict[bytes, set[int]] = {}
        self.ids = list(dict.fromkeys(row["item_id"] for row in rows))
        number = {item: i for i, item in enumerate(self.ids)}
        for row in rows:
            for term in terms(row["text"]):
                held.setdefault(term, set()).add(number[row["item_id"]])
        self.numbers = {term: i for i, term in enumerate(held)}
        self.sizes = np.array([len(x) for x in held.values()], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.holders = np.fromiter((i for x in held.values() for i in sorted(x)), np.int64)


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Items]:
    """The items in blocks of about ``block_bytes`` of text, the most that the driver and a task hold at once."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        yield Items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect())


def bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number ``n`` of terms and the ``bag`` of every row with a term.

    A bag has the vocabulary's terms with their counts, both as 32-bit integers, in the order of the terms.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("bag", pa.binary())])
    unknown = len(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = terms(text.as_buffer().to_pybytes()) if text.is_valid else ()
                if found:
                    held, times = np.unique(np.fromiter(map(numbers.get, found, repeat(unknown)), np.int64, len(found)), return_counts=True)
                    known = held < unknown
                    rows.append((doc_id, len(found), np.column_stack((held[known], times[known])).astype("<u4").tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(count, "doc_id bigint, n bigint, bag binary"))


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class, term and count of every entry of a column of bags."""
    packed = column.to_pylist()
    entries = np.frombuffer(b"".join(packed), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(packed)), [len(x) // 8 for x in packed]), entries[:, 0], entries[:, 1]


def document_frequencies(classes: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary; ``classes``: ``bag`` and its number of ``members``."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            row, term, _ = _unpacked(batch.column(0))
            np.add.at(total, term, batch.column(1).to_numpy()[row])
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "documents"])

    found = np.zeros(n_terms, np.int64)
    for term, documents in (classes.select("bag", "members").mapInArrow(add_up, "term bigint, documents bigint")
                            .groupBy("term").agg(F.sum("documents")).collect()):  # at most the items' vocabulary
        found[term] = documents
    return found


def best_classes(classes: DataFrame, items: Items, weights: np.ndarray, top: int = TOP) -> DataFrame:
    """``item, score, m, bag`` of the classes that can hold one of an item's ``top`` documents.

    Such a class is among the item's ``top`` classes by score and smallest id,
    as each class before it has a member that comes first.
    """
    schema = pa.schema([("item", pa.int32()), ("score", pa.int64()), ("first_id", pa.int64()), ("m", pa.int64()), ("bag", pa.binary())])
    n_items = len(items.ids)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = pa.Table.from_batches([], schema)
        least = np.ones(n_items, np.int64)  # the score that a class needs
        rows_at_once = max(1, SCORES_AT_ONCE // n_items)
        for whole in batches:
            for start in range(0, len(whole), rows_at_once):
                part = whole.slice(start, rows_at_once)
                row, term, tf = _unpacked(part.column("bag"))
                m = part.column("m").to_numpy()[row]
                amount = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m))
                sizes = items.sizes[term]
                held_by = np.repeat(items.starts[term] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
                scores = np.zeros((len(part), n_items), np.int64)
                np.add.at(scores.ravel(), np.repeat(row * n_items, sizes) + items.holders[held_by], np.repeat(amount, sizes))
                found, item = np.nonzero(scores >= least)
                if not len(found):
                    continue
                new = pa.Table.from_arrays([pa.array(item, pa.int32()), pa.array(scores[found, item]), *(part.column(c).take(pa.array(found)) for c in ("first_id", "m", "bag"))], schema=schema)
                kept = pa.concat_tables([kept, new])
                item, value, first = (kept[c].to_numpy() for c in ("item", "score", "first_id"))
                order = np.lexsort((first, -value, item))
                begins = np.searchsorted(item[order], np.arange(n_items))
                rank = np.arange(len(order)) - begins[item[order]]
                last = order[rank == top - 1]
                least[item[last]] = value[last]
                kept = kept.take(pa.array(order[rank < top])).combine_chunks()
        yield from kept.to_batches()

    scored = classes.select("first_id", "m", "bag").mapInArrow(score, "item int, score bigint, first_id bigint, m bigint, bag binary")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "first_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("item", "score", "m", "bag")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``top`` documents with a score above 0 for every item.

    Equal scores rank by ascending ``doc_id``.  Rows of one ``item_id`` are one
    item.  Items are taken in blocks of bounded size, each with one pass over all
    documents.  A null or blank text has no terms: such an item finds nothing and
    such a document is never found.  Rows that repeat a document's id are ranked each for itself;
    rows without an id count in the statistics and are never found.  Long texts
    stay whole, and empty tables give no rows.
    """
    out = items.where("false").selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    for block in item_blocks(items, block_bytes):
        if block.numbers:
            out = out.unionByName(_search_block(docs, block, top, items.schema["item_id"].dataType))
    return out


def _search_block(docs: DataFrame, items: Items, top: int, id_type) -> DataFrame:
    spark = docs.sparkSession
    counted = stored(bags(docs, items.numbers), "bags")
    n_documents, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ids = spark.createDataFrame(list(enumerate(items.ids)), "item int, item_id " + id_type.simpleString())
    m = 100 - LENGTH_SHARE + F.expr(f"({LENGTH_SHARE}L * n * {n_documents}L) div {max(1, n_terms)}L")
    members = counted.where(F.octet_length("bag") > 0).select("doc_id", m.alias("m"), "bag")
    # Grouping hashes the bags and compares them whole, so a class never joins different ones.
    classes = stored(members.groupBy("m", "bag").agg(F.count("*").alias("members"), F.min("doc_id").alias("first_id")), "bag-classes")
    frequency = document_frequencies(classes, len(items.numbers))
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    best = stored(best_classes(classes.where("first_id IS NOT NULL"), items, weights, top), "best-classes")
    # Of each class, only its first documents can reach the top.
    place = F.row_number().over(Window.partitionBy("m", "bag").orderBy("doc_id"))
    first = (members.where("doc_id IS NOT NULL").join(best.select("m", "bag").distinct(), ["m", "bag"], "left_semi")
             .withColumn("place", place).where(F.col("place") <= top))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    found = best.join(first, ["m", "bag"]).withColumn("rank", rank).where(F.col("rank") <= top)
    return found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
