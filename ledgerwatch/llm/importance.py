"""Quality selection by importance resampling.

Two generative models of hashed n-grams are counted, one over target documents
and one over the whole raw corpus.  A document's log importance weight adds
up the log ratios of its n-grams.  Adding Gumbel noise to the weights and
taking the highest values samples documents without replacement in proportion
to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import prefix_cuts, sampled, seeded_place, stored
from ledgerwatch.llm.hashing import mix, text_slices, token_hashes

BUCKET_BITS = 16
FLOOR = -8.0
#: No weight reaches this value.
HIGHEST = 8191.0
#: The most n-grams that a text's length can count for, as those of one text are no independent evidence.
EVIDENCE = 256
PRIOR = 50
#: The target model is counted on about so many target documents at most; the raw one always on all documents.
MOST_TARGET_ROWS = 50_000
_REPEAT = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0xDA942042E4DD58B5)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text column's single tokens and pairs of neighbours, and their rows.

    A token that follows itself gives one shared feature, whatever the token.
    """
    hashes, rows = token_hashes(column)
    pair = rows[1:] == rows[:-1]
    same = hashes[1:] == hashes[:-1]
    pairs = np.where(same, _REPEAT, mix(hashes[:-1] * _PAIR + hashes[1:]))[pair]
    return (np.concatenate([hashes, pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([rows, rows[1:][pair]])


def ngram_counts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Counts of every bucket: ``bucket, raw, target``.  ``target``: the ``doc_id`` of target documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << BUCKET_BITS
        raw, wanted = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            is_target = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
            for start, part in text_slices(batch.column(0)):
                buckets, rows = features(part)
                raw += np.bincount(buckets, minlength=size)
                wanted += np.bincount(buckets[is_target[start:start + len(part)][rows]], minlength=size)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, raw[seen], wanted[seen])], ["bucket", "raw", "target"])

    known = target.select("doc_id").where("doc_id IS NOT NULL").distinct()
    # A bounded number of small rows, so every task may hold them and no text is shuffled.
    chosen = F.broadcast(known.where(sampled(MOST_TARGET_ROWS, known.count(), 4)).withColumn("is_target", F.lit(True)))
    marked = docs.select("doc_id", "text").join(chosen, "doc_id", "left").select("text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    return marked.mapInArrow(count, "bucket bigint, raw bigint, target bigint").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """log(p_target / p_raw) of every bucket; a table of fixed size, whatever the corpus.

    ``PRIOR`` n-grams are added to the target's count and to the count that the
    raw model expects of it, so buckets with little text say little.
    """
    raw, target = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    for bucket, r, t in counts.collect():
        raw[bucket], target[bucket] = r, t
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log(target + PRIOR) - np.log(expected + PRIOR)


def weigh(docs: DataFrame, ratios: np.ndarray) -> Column:
    """The log importance weight of ``docs``' texts, as a column; a text without tokens weighs 0.

    The plain log ratio of n n-grams, their sum, is damped by EVIDENCE / (EVIDENCE + n) at every length: a short text
    weighs about its plain ratio, a very long one its mean times ``EVIDENCE``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for start, part in text_slices(texts):
            buckets, rows = features(part)
            out[start:start + len(part)] = np.bincount(rows, shared.value[buckets], len(part)) * EVIDENCE / (EVIDENCE + np.bincount(rows, minlength=len(part)))
        return pa.array(out)

    return weight(F.col("text"))


def _noisy(seed: int) -> Column:
    """Weight plus Gumbel noise that depends on the seed and the document's id alone."""
    uniform = (seeded_place(seed, F.col("doc_id")).cast("double") + 1) / float(2**63 + 2**11)
    return F.col("weight") - F.log(-F.log(uniform))


def _place(value: Column, seed: int) -> Column:
    """Order values from high to low, as a number from 0 up: all digits of the value, then the document's hash."""
    bounded = F.greatest(F.least(value, F.lit(HIGHEST)), F.lit(-HIGHEST))
    whole = F.floor((F.lit(HIGHEST) - bounded) * F.lit(2.0**39)).cast("bigint")
    return F.shiftleft(whole, 9).bitwiseOR(seeded_place(seed + 1, F.col("doc_id")).bitwiseAND(F.lit(511)))


class Selection:
    """What a resampling run decided: the model and the lowest noisy weight that it takes."""

    def __init__(self, ratios: np.ndarray, seed: int, cut: int):
        self.ratios, self.seed, self.cut = ratios, seed, cut

    def apply(self, docs: DataFrame) -> DataFrame:
        """The selected rows as ``row`` (a struct of all their columns) and ``weight``."""
        weighed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", weigh(docs, self.ratios).alias("weight"))
        return weighed.where(_place(_noisy(self.seed), self.seed) <= self.cut).select("row", "weight")


def resample(docs: DataFrame, target: DataFrame, keep: int | None = None, floor: float = FLOOR, seed: int = 0) -> Selection:
    """Choose the ``keep`` documents with the highest noisy weights.

    By default as many are kept as weigh more than ``floor``: documents that the
    target model explains about as well as the raw one, or better.  The result
    is that of sorting all documents by noisy weight and taking the first
    ``keep``; rows that repeat an id at the cut are all kept.  Null, empty and blank texts weigh 0.
    Repeated rows share one fate.  Without target documents all weights are 0
    and everything is kept; an empty table gives an empty selection.
    """
    ratios = log_ratios(ngram_counts(docs, target))
    weights = stored(docs.select("doc_id", weigh(docs, ratios).alias("weight")), "weights")
    if keep is None:
        keep = weights.where(F.col("weight") > floor).count()
    rows = weights.select(F.lit(0).alias("all"), _place(_noisy(seed), seed).alias("place"), F.lit(1).cast("bigint").alias("amount"))
    budget = docs.sparkSession.range(1).select(F.lit(0).alias("all"), F.lit(keep).cast("bigint").alias("budget"))
    cut = prefix_cuts(rows, ["all"], budget).first()["cut"]
    # Rows that share the place where the number runs out are in, too.
    before, at = rows.agg(F.count_if(F.col("place") <= cut), F.min(F.when(F.col("place") > cut, F.col("place")))).first()
    return Selection(ratios, seed, at if before < keep and at is not None else cut)
