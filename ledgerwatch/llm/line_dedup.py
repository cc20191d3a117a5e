"""Removing lines that many documents share, by probing a sharded minimal perfect hash.

The lines' hashes are counted across documents.  Those found in more than one
document are cut into shards; each shard gets a minimal perfect hash, which
numbers its keys without gaps, and arrays over these numbers: a fingerprint, the
number of documents and the greatest document id.  A shard is one small file.
Documents are then read in place: their lines' hashes look into the arrays,
and a fingerprint that differs tells a line the index does not know.  No text is
shuffled and no line is joined.

A task reads each shard once for every ``CHUNK_BYTES`` of text, so larger chunks
cost memory and save reads; only repeated lines, about 18 bytes each, are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import stored
from ledgerwatch.llm.token_files import opened
from ledgerwatch.session import new_work_dir

MIN_DOCUMENTS = 3
MIN_CHARS = 20
SHARD_KEYS = 250_000
SHARDS_KEPT = 16
CHUNK_BYTES = 64 << 20
OUTPUT_BYTES = 16 << 20
MOST_COUNTED = 255
NO_ID = -(1 << 63)

_ARRAY_TYPES = np.uint64, np.uint8, np.int64  # fingerprints, counts of documents, greatest ids


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each 128-bit hash falls in a level's bit array; every level deals them anew."""
    h = hashes[:, 0] ^ (hashes[:, 1] * np.uint64((0x9E3779B97F4A7C15 * (2 * level + 1)) % (1 << 64)))
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) % np.uint64(size)


class PerfectHash:
    """Number distinct hashes from 0 without gaps, at about four bits a hash.

    At each level the hashes left over mark a bit array of twice their number;
    those alone on their bit are settled there, the others go on.  A hash's
    number is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, before = [], 0
        for words in levels:
            self.ranks.append(before + np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            before = int(self.ranks[-1][-1])

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        levels = []
        while len(hashes):
            size = -(-2 * len(hashes) // 64) * 64
            place = _places(hashes, len(levels), size).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            hashes = hashes[~alone[place]]
        return cls(levels)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's number; one outside the set gets some number or -1."""
        found = np.full(len(hashes), -1, np.int64)
        left = np.arange(len(hashes))
        for level, (words, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            place = _places(hashes[left], level, 64 * len(words))
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            here = (words[word] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (ranks[word] + below)[here]
            left = left[~here]
        return found


def _line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """The 128-bit hash of each line's key, None for a key under ``min_chars`` characters."""
    found = []
    for line in text.lower().split(b"\n"):  # on bytes, lower and strip know ASCII only
        key = line.strip()
        long = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        found.append(xxhash.xxh3_128_digest(key) if long else None)
    return found


def count_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The lines that more than one document holds: ``key, fingerprint`` (two halves of the hash), ``n`` and ``last_id``."""
    schema = pa.schema([("key", pa.int64()), ("fingerprint", pa.int64()), ("doc_id", pa.int64())])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                keys, ids = [], []
                for doc_id, text in zip(batch.column(0).slice(start, 1024).to_pylist(), batch.column(1).slice(start, 1024), strict=True):
                    own = {k for k in _line_keys(text.as_buffer().to_pybytes(), min_chars) if k} if text.is_valid else ()
                    keys.extend(own)
                    ids.extend([doc_id] * len(own))
                halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids, pa.int64())], schema=schema)

    return (docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(hashes, "key bigint, fingerprint bigint, doc_id bigint")
            .groupBy("key", "fingerprint").agg(F.count("*").alias("n"), F.max("doc_id").alias("last_id")).where("n > 1"))


class LineIndex:
    """The shards of an index, numbered by their keys' hash; picklable, so that tasks can open it."""

    def __init__(self, files: list[str | None], min_chars: int):
        self.files, self.min_chars = files, min_chars

    @staticmethod
    def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
        return (keys >> np.uint64(32)) % np.uint64(shards)

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many documents hold each line (at most 255) and the greatest id; 0 for a line held by one document or none.

        ``hashes`` has the two halves of each line's hash.
        """
        counts, last_ids = np.zeros(len(hashes), np.uint8), np.full(len(hashes), NO_ID)
        shard = self.shard_of(hashes[:, 0], len(self.files))
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(len(self.files) + 1, dtype=np.uint64))
        for file, begin, end in zip(self.files, cuts[:-1], cuts[1:], strict=True):
            if file is None or begin == end:
                continue
            rows = order[begin:end]
            numbering, fingerprints, counted, last = _shard(file)
            number = numbering.numbers(hashes[rows])
            known = (number >= 0) & (fingerprints[number] == hashes[rows, 1])
            counts[rows[known]], last_ids[rows[known]] = counted[number[known]], last[number[known]]
        return counts, last_ids


@lru_cache(maxsize=SHARDS_KEPT)
def _shard(file: str) -> tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]:
    files, at = opened(file)
    with files.open_input_file(at) as source:
        arrays = pa.ipc.open_stream(source).read_all().column(0).combine_chunks().to_pylist()
    *levels, fingerprints, counts, last_ids = arrays
    return PerfectHash([np.frombuffer(x, "<u8") for x in levels]), *(np.frombuffer(x, t) for x, t in zip((fingerprints, counts, last_ids), _ARRAY_TYPES, strict=True))


def build_index(docs: DataFrame, min_chars: int = MIN_CHARS, shard_keys: int = SHARD_KEYS) -> LineIndex:
    """Index every line of at least ``min_chars`` characters that more than one document holds."""
    lines = stored(count_lines(docs, min_chars), "repeated-lines")
    n_keys = lines.count()
    shards = max(1, -(-n_keys // shard_keys))
    folder = new_work_dir(docs.sparkSession, "line-index")

    def write(key: tuple, rows: pa.Table) -> pa.Table:
        hashes = np.column_stack([rows[name].to_numpy().view(np.uint64) for name in ("key", "fingerprint")])
        numbering = PerfectHash.build(hashes)
        order = np.empty(len(hashes), np.int64)
        order[numbering.numbers(hashes)] = np.arange(len(hashes))
        arrays = [hashes[:, 1], np.minimum(rows["n"].to_numpy(), MOST_COUNTED).astype(np.uint8), rows["last_id"].to_numpy()]
        data = pa.record_batch([pa.array([x.tobytes() for x in (*numbering.levels, *(a[order] for a in arrays))], pa.large_binary())], names=["arrays"])
        file = f"{folder}/{uuid.uuid4().hex}.arrow"  # an attempt that fails leaves a file that nothing names
        files, at = opened(file)
        files.create_dir(at.rpartition("/")[0], recursive=True)
        with files.open_output_stream(at) as sink, pa.ipc.new_stream(sink, data.schema) as writer:
            writer.write_batch(data)
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "file": [file]})

    shard = F.shiftrightunsigned("key", 32) % shards
    written = stored(lines.withColumn("shard", shard).groupBy("shard").applyInArrow(write, "shard bigint, file string"), "line-shards")
    files: list[str | None] = [None] * shards
    for row in written.collect():  # one short row for each shard
        files[row["shard"]] = row["file"]
    return LineIndex(files, min_chars)


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                        shard_keys: int = SHARD_KEYS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` of every row, without the lines that ``min_documents`` or more hold.

    Lines are compared without outer white space and regardless of the case of
    A to Z; those under ``min_chars`` characters always stay.  The document with
    the greatest ``doc_id`` keeps the lines it shares.  ``n_lines`` counts the
    lines before.  A null text is an empty one, which is one empty line.  Rows
    that repeat an id count as documents of their own and all keep the lines if
    theirs is the greatest id; a missing id is below every other.  Long texts
    stay whole, an empty table gives no rows, and other columns are ignored.
    """
    if not 2 <= min_documents <= MOST_COUNTED:
        raise ValueError(f"documents are counted from 2 to {MOST_COUNTED}")
    index = build_index(docs, min_chars, shard_keys)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    def cleaned(rows: list[tuple[int | None, bytes]]) -> Iterator[pa.RecordBatch]:
        keys = [_line_keys(text, min_chars) for _, text in rows]
        hashes = np.frombuffer(b"".join([k for own in keys for k in own if k]), "<u8").reshape(-1, 2)
        counts, last_ids = index.probe(hashes)
        found, out, size = zip((counts >= min_documents).tolist(), last_ids.tolist(), strict=True), [], 0
        for (doc_id, text), own in zip(rows, keys, strict=True):
            at = NO_ID if doc_id is None else doc_id
            drops = [k is not None and (hit := next(found))[0] and hit[1] != at for k in own]
            n_dropped = sum(drops)
            if n_dropped:
                text = b"\n".join([line for line, drop in zip(text.split(b"\n"), drops, strict=True) if not drop])
            out.append((doc_id, text, len(own), n_dropped))
            size += len(text)
            if size >= OUTPUT_BYTES:
                yield pa.RecordBatch.from_arrays([_column(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([_column(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows.append((doc_id, text.as_buffer().to_pybytes() if text.is_valid else b""))
                size += len(rows[-1][1])
                if size >= chunk_bytes:
                    yield from cleaned(rows)
                    rows, size = [], 0
        if rows:
            yield from cleaned(rows)

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(clean, "doc_id bigint, text string, n_lines bigint, n_dropped bigint"))


def _column(values: tuple, kind: pa.DataType) -> pa.Array:
    return pa.array(values, pa.binary()).cast(kind) if pa.types.is_string(kind) else pa.array(values, kind)
