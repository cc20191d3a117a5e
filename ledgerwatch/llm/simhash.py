"""Near-duplicate detection by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in few bits are found within buckets that they must
share: of four 16-bit quarters, two fingerprints at most three bits apart agree
in one, and of four 12-bit parts of the other quarters they agree in one again.
A bucket's fingerprints are sorted by Gray rank, so that neighbours share bits;
each upper node of its index holds the bits that all fingerprints below it
share.  A search adds up differences from the top and drops a whole group as
soon as they pass the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import stored
from ledgerwatch.llm.components import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
FAN_OUT = 16
SEARCH_AT_ONCE = 2048

_EACH_BYTE = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set if over half of the shingle hashes have it set."""
    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    counts = np.zeros((8, 8), np.int64)
    for start in range(0, len(hashes), 255 * 1024):
        part = hashes[start:start + 255 * 1024]
        runs = np.arange(0, len(part), 255)
        for bit in range(8):  # one addition counts this bit of all eight bytes; 255 of them fit a byte
            sums = np.add.reduceat((part >> np.uint64(bit)) & _EACH_BYTE, runs)
            counts[:, bit] += sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """The position of each value in Gray-code order."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _groups(begins: np.ndarray, size: int) -> np.ndarray:
    """Starts of runs of at most ``FAN_OUT`` that do not cross a bucket; ``begins``: where buckets begin."""
    length = np.diff(np.append(begins, size))
    n = -(-length // FAN_OUT)
    first = np.repeat(np.cumsum(n) - n, n)
    return np.repeat(begins, n) + (np.arange(n.sum()) - first) * FAN_OUT, np.cumsum(n) - n


def close_pairs(buckets: np.ndarray, fingerprints: np.ndarray, most_bits: int = MOST_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions of fingerprints of one bucket that differ in at most ``most_bits`` bits, each pair once.

    Rows must be sorted by bucket, then Gray rank.
    """
    size = len(fingerprints)
    if not size:
        return
    begins = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    ends = np.append(begins[1:], size)
    # Levels from the leaves up: shared bits (mask), their pattern, and the first child of each node.
    levels = [(np.full(size, ~np.uint64(0)), fingerprints, None)]
    first = begins
    while len(levels[-1][0]) > len(begins):
        mask, pattern, _ = levels[-1]
        starts, first = _groups(first, len(mask))
        shared = np.bitwise_and.reduceat(mask, starts)
        ones, zeros = np.bitwise_and.reduceat(pattern, starts), np.bitwise_and.reduceat(~pattern, starts)
        shared &= ones | zeros
        levels.append((shared, ones & shared, np.append(starts, len(mask))))
    root = np.repeat(np.arange(len(begins)), ends - begins)
    for start in range(0, size, SEARCH_AT_ONCE):
        query = np.arange(start, min(size, start + SEARCH_AT_ONCE))
        node = root[query]
        mask, pattern, _ = levels[-1]
        differ = np.bitwise_count((fingerprints[query] ^ pattern[node]) & mask[node]).astype(np.int64)
        above = mask[node]
        for level in range(len(levels) - 1, 0, -1):
            near = differ <= most_bits
            query, node, differ, above = query[near], node[near], differ[near], above[near]
            children = levels[level][2]
            mask, pattern, _ = levels[level - 1]
            n = children[node + 1] - children[node]
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            below = np.repeat(children[node], n) + offset
            query, above = np.repeat(query, n), np.repeat(above, n)
            # Only the bits that this level adds are compared; the rest is counted already.
            differ = np.repeat(differ, n) + np.bitwise_count((fingerprints[query] ^ pattern[below]) & mask[below] & ~above)
            node, above = below, mask[below]
        link = (differ <= most_bits) & (query < node)
        yield query[link], node[link]


def spanning_links(pairs: Iterator[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """The smallest connected position of each of ``size`` positions."""
    root = np.arange(size)
    for a, b in pairs:
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
    return root


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row; a null text has no words."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(compute, "doc_id bigint, fingerprint bigint"))


def _bucket_keys(fingerprint: str) -> F.Column:
    """The 16 buckets of a fingerprint: an equal quarter, then an equal part of the other three quarters."""
    keys = []
    for quarter in range(4):
        value = F.shiftrightunsigned(fingerprint, 16 * quarter).bitwiseAND(F.lit(0xFFFF))
        low = (1 << 16 * quarter) - 1
        rest = (F.col(fingerprint).bitwiseAND(F.lit(low)) if quarter else F.lit(0).cast("bigint"))
        if quarter < 3:
            rest = rest.bitwiseOR(F.shiftleft(F.shiftrightunsigned(fingerprint, 16 * quarter + 16), 16 * quarter))
        for part in range(4):
            piece = F.shiftrightunsigned(rest, 12 * part).bitwiseAND(F.lit(0xFFF))
            keys.append(F.lit((4 * quarter + part) << 28).cast("bigint") + F.shiftleft(value, 12) + piece)
    return F.array(*keys)


def links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Enough links ``a, b`` to connect all fingerprints that chains of close ones connect; ``distinct``: ``fingerprint``."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"buckets are certain to be shared up to {MOST_BITS} differing bits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("bucket", pa.int64()), ("fingerprint", pa.int64())]))
        buckets, prints = (rows.column(i).to_numpy().astype(np.int64) for i in (0, 1))
        prints = prints.view(np.uint64)
        order = np.lexsort((gray_rank(prints), buckets))
        buckets, prints = buckets[order], prints[order]
        alone = np.append(True, buckets[1:] != buckets[:-1]) & np.append(buckets[1:] != buckets[:-1], True) if len(buckets) else np.empty(0, bool)
        buckets, prints = buckets[~alone], prints[~alone]
        root = spanning_links(close_pairs(buckets, prints, most_bits), len(prints))
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(prints[i].view(np.int64)) for i in (linked, root[linked])], ["a", "b"])

    return (distinct.select(F.explode(_bucket_keys("fingerprint")).alias("bucket"), "fingerprint").repartition("bucket")
            .mapInArrow(search, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    ``doc_id`` that links of at most ``most_bits`` differing bits reach.  Null
    and blank texts have fingerprint zero and are linked like any other.
    Repeated rows stay, and rows without an id belong to their component but
    never name it.  An empty table gives no rows; other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(links(distinct.select("fingerprint"), most_bits))
    classes = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id"))
    classes = stored(classes, "classes")
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id; all columns stay.

    Of repeated rows with one id a single row stays.  Rows without an id cannot
    be told apart and all stay.
    """
    groups = near_duplicates(docs, shingle_words, most_bits)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.where("doc_id IS NULL"))
