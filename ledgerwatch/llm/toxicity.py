"""Toxicity scores learned by weak supervision.

Lexicon and pattern voters mark each document; one lexicon is learned from
labelled documents, for languages and slang that no written list covers.  A generative label model
estimates how accurate the voters are and which of them err together, and turns
every combination of votes into the probability that such a document is toxic.
A linear classifier over words is then trained on those probabilities, so it
also knows toxic words that no voter lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import sampled, stored
from ledgerwatch.llm.hashing import hash_words, mix, text_slices, token_hashes

# Insults by kind, in the languages of the corpus.  Words that are common and harmless in another of them are left out.
LEXICONS = {
    "stupidity": "idiot idiots idiotic stupid stupidity moron morons moronic imbecile dumb fool foolish dumm dummkopf trottel imbécile crétin débile abruti idiota estúpido estúpida imbécil tonto",
    "worth": "worthless loser losers pathetic useless failure wertlos nutzlos versager erbärmlich minable lamentable patético inútil perdedor fracasado",
    "disgust": "disgusting scum trash filth filthy vile vermin garbage abschaum ekelhaft widerlich ordure répugnant dégoûtant basura asqueroso escoria",
    "mockery": "clown clowns buffoon freak creep jerk hanswurst bouffon guignol payaso bufón",
    "abuse": "bastard bitch asshole shit fuck fucking arschloch scheiße hurensohn connard salope putain merde cabrón mierda puta",
}
ADDRESS = "you your du dich ihr tu vous eres usted"
VOTERS = [*LEXICONS, "addressed", "several", "learned", "learned several"]

MOST_TRAINING_ROWS = 20_000
MOST_WORDS = 1000
LEAST_DOCUMENTS = 4
# Near copies agree in all smallest hashes of a band: with 90 % of their shingles in common 9 in 10 pairs do in one of the bands, with half of them 1 in 60.
SHINGLE_WORDS = 3
BANDS = 4
BAND_HASHES = 8


def _lowered(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for start, part in text_slices(column):
        yield start, len(part), *token_hashes(pc.utf8_lower(part))


def votes(learned: np.ndarray) -> Column:
    """The voters that call ``text`` toxic, one bit each in the order of ``VOTERS``; ``learned``: sorted hashes of words."""
    words = [(w, kind) for kind, text in enumerate(LEXICONS.values()) for w in text.split()]
    hashes, kinds = hash_words([w for w, _ in words]), np.array([k for _, k in words])
    order = np.argsort(hashes)
    hashes, kinds, address = hashes[order], kinds[order], hash_words(ADDRESS.split())

    @F.arrow_udf("int")
    def vote(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.int32)
        for start, n, tokens, rows in _lowered(texts):
            at = np.searchsorted(hashes, tokens) % len(hashes)
            hits = np.flatnonzero(hashes[at] == tokens)
            own = np.zeros(n, np.int32)
            np.bitwise_or.at(own, rows[hits], (1 << kinds[at[hits]]).astype(np.int32))
            for back in (1, 2, 3):  # "you idiot", "you are an idiot"
                before = hits[hits >= back]
                near = before[np.isin(tokens[before - back], address) & (rows[before - back] == rows[before])]
                own[rows[near]] |= 1 << VOTERS.index("addressed")
            different = np.unique(np.stack([rows[hits], at[hits]]), axis=1)[0]
            own[np.bincount(different, minlength=n) > 1] |= 1 << VOTERS.index("several")
            known = np.isin(tokens, learned)
            n_learned = np.bincount(np.unique(np.stack([rows[known].astype(np.uint64), tokens[known]]), axis=1)[0].astype(np.int64), minlength=n)
            own[n_learned > 0] |= 1 << VOTERS.index("learned")
            own[n_learned > 2] |= 1 << VOTERS.index("learned several")
            out[start:start + n] = own
        return pa.array(out)

    return vote(F.col("text"))


class LabelModel:
    """A two-class model of votes: independent given the class, but for blocks of voters that err together."""

    def __init__(self, n_voters: int, together: float = 0.15, rounds: int = 100):
        self.n_voters, self.together, self.rounds = n_voters, together, rounds
        self.blocks = [[v] for v in range(n_voters)]

    def fit(self, patterns: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> LabelModel:
        """``labels`` are 1 or 0 where known, else -1; ``counts`` says how often each (pattern, label) occurs."""
        p = np.where(patterns != 0, 0.9, 0.05)
        p = np.where(labels >= 0, labels, p).astype(float)
        found = self._maximise(patterns, labels, counts, p).posterior(patterns)
        for a, b in combinations(range(self.n_voters), 2):
            if self._residual(patterns, counts, found, a, b) > self.together:
                first, second = (next(x for x in self.blocks if v in x) for v in (a, b))
                if first is not second and len(first) + len(second) <= 4:
                    self.blocks.remove(second)
                    first += second
        return self._maximise(patterns, labels, counts, p)

    def _codes(self, patterns: np.ndarray, block: list[int]) -> np.ndarray:
        return sum(((patterns >> v & 1) << i for i, v in enumerate(block)), np.zeros_like(patterns))

    def _maximise(self, patterns: np.ndarray, labels: np.ndarray, counts: np.ndarray, p: np.ndarray) -> LabelModel:
        for _ in range(self.rounds):
            weights = np.stack([counts * (1 - p), counts * p])
            self.prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
            self.tables = []
            for block in self.blocks:
                codes, size = self._codes(patterns, block), 1 << len(block)
                table = np.stack([np.bincount(codes, w, size) for w in weights]) + 0.5
                self.tables.append(table / table.sum(axis=1, keepdims=True))
            p = np.where(labels >= 0, labels, self.posterior(patterns))
        return self

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each pattern."""
        logs = np.log(self.prior)[:, None] + sum(np.log(t[:, self._codes(patterns, b)]) for b, t in zip(self.blocks, self.tables, strict=True))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))

    @staticmethod
    def _residual(patterns: np.ndarray, counts: np.ndarray, p: np.ndarray, a: int, b: int) -> float:
        """The largest correlation of two voters within a class."""
        x, y, most = patterns >> a & 1, patterns >> b & 1, 0.0
        for w in (counts * p, counts * (1 - p)):
            w = w / max(w.sum(), 1e-9)
            mx, my = (w * x).sum(), (w * y).sum()
            most = max(most, abs((w * x * y).sum() - mx * my) / np.sqrt(max(mx * (1 - mx) * my * (1 - my), 1e-9)))
        return most


class Classifier:
    """A linear model over the presence of words."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, intercept: float):
        order = np.argsort(words)
        self.words, self.weights, self.intercept = words[order], weights[order], intercept

    def score(self) -> Column:
        """The probability, from 0 to 1, that ``text`` is toxic; a null or empty text gets the score of no words."""
        words, weights, intercept = self.words, self.weights, self.intercept

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            out = np.full(len(texts), intercept)
            for start, n, tokens, rows in _lowered(texts):
                if len(words):
                    at = np.searchsorted(words, tokens) % len(words)
                    hits = words[at] == tokens
                    row, word = np.unique(np.stack([rows[hits], at[hits]]), axis=1)
                    out[start:start + n] += np.bincount(row, weights[word], n)
            return pa.array(1 / (1 + np.exp(-np.clip(out, -500, 500))))

        return scored(F.col("text"))


def _informative_words(sample: DataFrame) -> np.ndarray:
    """Hashes of the words whose presence goes most clearly with toxic documents; ``sample``: ``text, p``."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = batch.column(1).to_numpy()
            for start, _, tokens, rows in _lowered(batch.column(0)):
                order = np.lexsort((tokens, rows))
                tokens, rows = tokens[order], rows[order]
                new = np.append(True, (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1]))[:len(tokens)]
                yield pa.RecordBatch.from_arrays([pa.array(tokens[new].view(np.int64)), pa.array(p[start + rows[new]])], ["word", "p"])

    base = sample.agg(F.avg("p")).first()[0] or 0.0
    surplus = (F.col("toxic") - F.col("n") * base) / F.sqrt(F.col("n") * max(base * (1 - base), 1e-9))
    best = (sample.mapInArrow(words, "word bigint, p double").groupBy("word").agg(F.count("*").alias("n"), F.sum("p").alias("toxic"))
            .where(F.col("n") >= LEAST_DOCUMENTS).select("word", surplus.alias("surplus")).where("surplus > 5").orderBy(F.desc("surplus"), "word").limit(MOST_WORDS))
    return np.array([r["word"] for r in best.collect()], np.int64).view(np.uint64)


def _signature(texts: pa.Array) -> pa.Array:
    """For each text a hash of all its words in order, then one of ``BAND_HASHES`` smallest shingle hashes for each band.

    Two texts agree in a band with the probability of their shingles' overlap to the power ``BAND_HASHES``.
    """
    random = np.random.default_rng(7).integers(1, 1 << 63, (BANDS, BAND_HASHES, 2), np.uint64) | np.uint64(1)
    out = np.zeros((len(texts), 1 + BANDS), np.uint64)
    for start, _, tokens, rows in _lowered(texts):
        if not len(tokens):
            continue
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        place = np.arange(len(tokens)) - np.repeat(first, np.diff(np.append(first, len(tokens))))
        own = start + rows[first]
        out[own, 0] = np.add.reduceat(mix(tokens + mix(place.astype(np.uint64) + np.uint64(1))), first)
        shingles = tokens.copy()
        for ahead in range(1, SHINGLE_WORDS):  # the last shingles of a text are shorter
            same = rows[ahead:] == rows[:-ahead]
            shingles[:-ahead][same] += mix(tokens[ahead:][same] + np.uint64(ahead))
        for band, pairs in enumerate(random, 1):
            for flip, factor in pairs:
                out[own, band] = mix(out[own, band] + np.minimum.reduceat(mix((shingles ^ flip) * factor), first))
    return pa.ListArray.from_arrays(np.arange(0, out.size + 1, 1 + BANDS, dtype=np.int32), pa.array(out.view(np.int64).ravel()))


def _one_of_each(sample: DataFrame) -> DataFrame:
    """Thin out copies and near copies, whose rare words would pass for toxic ones; ``sample``: ``text, p``.

    Texts of the same words become one with their mean ``p``.  Of near copies,
    one stays on each side of ``p`` = 0.5, since what sets a toxic text apart
    from its clean near copy is worth learning.
    """
    signature = F.arrow_udf(_signature, "array<bigint>")
    texts = stored(sample.groupBy(signature("text").alias("signature")).agg(F.min("text").alias("text"), F.avg("p").alias("p")), "texts")
    # The sample is bounded, so every task may hold its hashes.
    bands = texts.select(F.col("signature")[0].alias("whole"), (F.col("p") >= 0.5).alias("toxic"), F.posexplode(F.slice("signature", 2, BANDS)).alias("band", "hash"))
    alike = ["toxic", "band", "hash"]
    first = bands.groupBy(*alike).agg(F.min("whole").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = bands.join(F.broadcast(first), alike).where("whole > first").select("whole").distinct()
    return texts.join(F.broadcast(later), F.col("signature")[0] == F.col("whole"), "left_anti").select("text", "p")


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, most_rows: int = MOST_TRAINING_ROWS) -> Classifier:
    """Fit the label model on the votes of all documents, and the learned lexicon and the classifier on about ``most_rows`` at most.

    ``labels`` holds ``doc_id`` and ``toxic``; it teaches one voter its words
    and anchors the label model.  ``may_learn`` (of ``doc_id``) says which rows
    may lend their label or be trained on.  Labels may be missing or null.
    """
    docs = docs.select("doc_id", "text")
    known = stored(labels.where(may_learn & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels")
    # At most about most_rows small rows, so every task may hold them.
    labelled = docs.join(F.broadcast(known.where(sampled(most_rows, known.count(), 3))), "doc_id").select("text", F.col("toxic").cast("double").alias("p"))
    labelled = stored(_one_of_each(labelled), "labelled")
    learned = np.sort(_informative_words(labelled))

    voted = stored(docs.select("doc_id", votes(learned).alias("votes")), "votes")
    cells = voted.join(known, "doc_id", "left").groupBy("votes", F.coalesce("toxic", F.lit(-1)).alias("label")).count().collect()
    if not cells:
        return Classifier(np.empty(0, np.uint64), np.empty(0), 0.0)
    patterns, label, counts = (np.array(c, np.int64) for c in zip(*cells, strict=True))
    model = LabelModel(len(VOTERS)).fit(patterns, label, counts)
    every = np.unique(patterns)
    posterior = F.create_map(*[F.lit(x) for pair in zip(every.tolist(), model.posterior(every).tolist(), strict=True) for x in pair])

    chosen = docs.where(may_learn & sampled(most_rows, int(counts.sum()), 1)).join(known, "doc_id", "left_anti").select("text", votes(learned).alias("votes"))
    guessed = _one_of_each(chosen.select("text", posterior[F.col("votes")].alias("p")))
    sample = stored(labelled.unionByName(guessed), "sample")
    words = np.union1d(learned, _informative_words(sample))
    if not len(words):
        mean = min(max(sample.agg(F.avg("p")).first()[0] or 0.0, 1e-6), 1 - 1e-6)
        return Classifier(words, np.empty(0), float(np.log(mean / (1 - mean))))

    @F.udf(VectorUDT())
    def present(text: str | None) -> SparseVector:
        tokens, _ = token_hashes(pc.utf8_lower(pa.array([text], pa.large_string())))
        return SparseVector(len(words), [(int(i), 1.0) for i in np.flatnonzero(np.isin(words, tokens))])

    rows = stored(sample.select(present("text").alias("features"), "p"), "training").coalesce(4)
    # A document counts as toxic and as clean at once, each with its probability.
    soft = rows.select("features", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")),
                                                     F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight")))).alias("x")).select("features", "x.*")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-5, elasticNetParam=1.0, standardization=False, maxIter=80).fit(soft)
    return Classifier(words, fitted.coefficients.toArray(), float(fitted.intercept))
