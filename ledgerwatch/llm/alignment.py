"""Alignment of two tokenizers' vocabularies over a corpus, with an inverted index of id pairs.

A byte-level BPE (A) and a SentencePiece model (B) encode each text.  Where a
token of each ends at the same byte, the two are linked.  For every linked id
pair the index holds compressed bitmaps of the documents that link it: one of
the documents, and one for each binary digit of how often they link it beyond
the first time.  Popcounts of these bitmaps give a pair's document count and
link count for the corpus; going back through the bitmaps, each document gets
the scores of its links.

Documents are numbered within blocks of bounded size.  Blocks share no document,
so merging a pair's bitmaps by OR is laying them side by side, and their
popcounts add up: no pair is ever gathered in one place, however common it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import stored
from ledgerwatch.llm.tokens import Encoder, byte_letters

BLOCK_DOCUMENTS = 1 << 16
BLOCK_LINKS = 2_000_000
ID_BITS = 23
MOST_CACHED = 400_000
LONGEST_CACHED = 64
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

DOCUMENT_FIELDS = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string())]
INDEX_SCHEMA = pa.schema([("block", pa.int64()), ("pair", pa.int64()), ("plane", pa.int32()), ("dense", pa.bool_()), ("bits", pa.binary()),
                          ("position", pa.int32()), *DOCUMENT_FIELDS])
INDEX_DDL = ("block bigint, pair bigint, plane int, dense boolean, bits binary, position int, "
             "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string")


class WordPieces(dict):
    """SentencePiece ids of words as little-endian unsigned 32-bit integers, filled on demand."""

    def __init__(self, path: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # With a piece that goes on after a word's end, words could not be encoded one by one.
        self.by_word = not any("▁" in p.lstrip("▁") for p in self.pieces)

    def __missing__(self, word: str) -> bytes:
        found = np.array(self.model.encode(word), "<u4").tobytes()
        if len(word) <= LONGEST_CACHED:
            if len(self) >= MOST_CACHED:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if self.by_word and "  " not in text and text[0] != " " != text[-1]:
            return b"".join(map(self.__getitem__, text.split(" ")))
        return np.array(self.model.encode(text), "<u4").tobytes()


class Joiner:
    """Byte strings that are joined by their numbers, thousands at a time."""

    def __init__(self, strings: list[bytes]):
        self.bytes = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.array(list(map(len, strings)), np.int32)
        self.starts = np.cumsum(self.lengths, dtype=np.int32) - self.lengths

    def join(self, numbers: np.ndarray) -> bytes:
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths, dtype=np.int32)
        places = np.repeat(self.starts[numbers] - (ends - lengths), lengths)
        places += np.arange(len(places), dtype=np.int32)
        return self.bytes[places].tobytes()


class Aligner:
    """The alignment of a text under two vocabularies."""

    def __init__(self, a_path: str, b_path: str):
        self.a = Encoder(a_path, special_as_text=True)
        self.b = WordPieces(b_path)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        a_tokens = [self.a.tokenizer.id_to_token(i) or "" for i in range(self.a.tokenizer.get_vocab_size())]
        pieces = self.b.pieces
        if max(len(pieces), len(a_tokens)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary has more than 2^{ID_BITS} ids")
        self.a_bytes = Joiner([bytes(map(byte_of.__getitem__, t)) if byte_of.keys() >= set(t) else t.encode() for t in a_tokens])
        self.b_bytes = Joiner([bytes.fromhex(m[1]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces])
        # Each id as text, before a further id of its group and as the last one.
        self.shown = Joiner([b"%d%c" % (i, mark) for ids, last in ((a_tokens, b"|"), (pieces, b";")) for i in range(len(ids)) for mark in (b",", last)])
        self.first_b = 2 * len(a_tokens)

    def align(self, text: str | None) -> tuple[int, int, int, bytes, bytes]:
        """Numbers of A ids, B ids and groups, the groups as text, and the linked pairs as 64-bit integers."""
        nothing = 0, 0, 0, b"", b""
        if not text:
            return nothing
        spaced = " " + text
        a, b = (np.frombuffer(ids, "<u4").astype(np.int64) for ids in (self.a.encode(spaced), self.b.encode(text)))  # B adds the space itself
        if not spaced.encode() == self.a_bytes.join(a) == self.b_bytes.join(b):
            return nothing
        a_ends, b_ends = np.cumsum(self.a_bytes.lengths[a]), np.cumsum(self.b_bytes.lengths[b])
        near = np.searchsorted(b_ends, a_ends)
        a_last = b_ends[near] == a_ends
        b_last = np.zeros(len(b), bool)
        b_last[near[a_last]] = True
        a_stops, b_stops = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        # A group's B ids follow all A ids up to its end; its A ids follow all B ids of earlier groups.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, b_stops)[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        order[np.arange(len(b)) + a_stops[np.cumsum(b_last) - b_last]] = self.first_b + 2 * b + b_last
        groups = self.shown.join(order)[:-1]
        return len(a), len(b), len(a_stops), groups, (a[a_stops - 1] << ID_BITS | b[b_stops - 1]).tobytes()


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def _bitmaps(keys: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, bool, pa.Array]]:
    """A bitmap of ``size`` documents for each pair of ``keys`` (pair and position, sorted): ``pairs, dense, bits``.

    A bitmap is stored as such (``dense``) or as a list of 16-bit positions, whichever is shorter.
    """
    pair, position = keys >> 16, (keys & 0xFFFF).astype("<u2")
    begins = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    lengths = np.diff(np.append(begins, len(pair)))
    dense = 16 * lengths > size
    if not dense.all():
        offsets = np.append(0, np.cumsum(2 * lengths[~dense])).astype(np.int32)
        listed = position[np.repeat(~dense, lengths)].tobytes()
        yield pair[begins[~dense]], False, pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(listed)])
    if dense.any():
        maps = []
        for begin, length in zip(begins[dense], lengths[dense], strict=True):
            marks = np.zeros(size, np.uint8)
            marks[position[begin:begin + length]] = 1
            maps.append(np.packbits(marks, bitorder="little").tobytes())
        yield pair[begins[dense]], True, pa.array(maps, pa.binary())


def pair_bitmaps(links: list[bytes]) -> Iterator[tuple[int, np.ndarray, bool, pa.Array]]:
    """The bitmaps of a block, given each document's linked pairs: ``plane, pairs, dense, bits``.

    Plane 0 marks the documents that link a pair; plane k > 0 those whose number
    of further links has the binary digit 2^(k - 1).
    """
    codes = np.frombuffer(b"".join(links), "<i8")
    documents = np.repeat(np.arange(len(links)), [len(x) // 8 for x in links])
    keys, times = np.unique(codes << 16 | documents, return_counts=True)
    planes, further = [keys] if len(keys) else [], times - 1
    while further.any():
        planes.append(keys[further & 1 == 1])
        further >>= 1
    for plane, held in enumerate(planes):
        if len(held):
            for found in _bitmaps(held, len(links)):
                yield plane, *found


def build_index(docs: DataFrame, a_path: str, b_path: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Encode and align all documents and store the index.

    It has a row for each bitmap (``block, pair, plane, dense, bits``) and one for
    each document (``block, position, doc_id`` and what ``align`` counts).  Texts
    are encoded once; a task holds no more than one block.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_path, b_path).align
        first, blocks, rows, links, n = TaskContext.get().partitionId() << 32, 0, [], [], 0

        def table(size: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)) for f in INDEX_SCHEMA], schema=INDEX_SCHEMA)

        def block() -> Iterator[pa.RecordBatch]:
            number = pa.scalar(first + blocks, pa.int64())
            columns = {name: pa.array(c, kind) for c, (name, kind) in zip(zip(*rows, strict=True), DOCUMENT_FIELDS, strict=True)}
            yield table(len(rows), block=pa.repeat(number, len(rows)), position=pa.array(np.arange(len(rows), dtype=np.int32)), **columns)
            for plane, pairs, dense, bits in pair_bitmaps(links):
                yield table(len(pairs), block=pa.repeat(number, len(pairs)), pair=pa.array(pairs), plane=pa.repeat(pa.scalar(plane, pa.int32()), len(pairs)),
                            dense=pa.repeat(dense, len(pairs)), bits=bits)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                n_a, n_b, n_groups, groups, pairs = align(text.as_py())
                rows.append((doc_id, n_a, n_b, n_groups, hashlib.sha256(groups).hexdigest() if groups else ""))
                links.append(pairs)
                n += n_groups
                if n >= block_links or len(rows) == BLOCK_DOCUMENTS:
                    yield from block()
                    blocks, rows, links, n = blocks + 1, [], [], 0
        if rows:
            yield from block()

    return stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(index, INDEX_DDL), "alignment-index")


def pair_counts(index: DataFrame) -> DataFrame:
    """Every linked id pair: ``pair, a_id, b_id``, the documents that link it and its links in the corpus."""
    marked = F.when(F.col("dense"), F.bitmap_count("bits")).otherwise(F.octet_length("bits") / 2).cast("bigint")
    times = F.when(F.col("plane") == 0, 1).otherwise(F.pow(F.lit(2), F.col("plane") - 1)).cast("bigint")
    return (index.where("pair IS NOT NULL").select("pair", "plane", marked.alias("marked"), times.alias("times"))
            .groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, F.col("marked"))).alias("n_documents"),
                                 F.sum(F.col("marked") * F.col("times")).alias("n_links"))
            .select("pair", F.shiftright("pair", ID_BITS).cast("int").alias("a_id"), F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)).cast("int").alias("b_id"),
                    "n_documents", "n_links"))


def document_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Every document with the sum of its links' corpus counts and the number of links that are their B id's most frequent.

    ``counts`` is what ``pair_counts`` gives.  The scores go back along the
    bitmaps, block by block.
    """
    most = counts.groupBy("b_id").agg(F.max("n_links").alias("most"))
    scores = counts.join(most, "b_id").select("pair", F.col("n_links").alias("count"), (F.col("n_links") == F.col("most")).alias("best"))
    rows = (index.where("pair IS NOT NULL").join(scores, "pair").select("block", "plane", "dense", "bits", "count", "best")
            .unionByName(index.where("pair IS NULL").select("block", "position", *[name for name, _ in DOCUMENT_FIELDS]), allowMissingColumns=True))
    schema = pa.schema([*DOCUMENT_FIELDS, ("n_links", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64())])

    def add_up(rows: pa.Table) -> pa.Table:
        documents = rows.filter(rows["position"].is_valid()).sort_by("position")
        postings = rows.filter(rows["position"].is_null())
        n_links, n_best, count_sum = np.zeros((3, documents.num_rows), np.int64)
        for part in postings.to_batches():
            plane, count, best = (part.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("plane", "count", "best"))
            times = np.where(plane == 0, 1, 1 << np.maximum(plane - 1, 0))
            dense = part.column("dense").to_numpy(zero_copy_only=False).astype(bool)
            listed = part.column("bits").filter(pa.array(~dense))
            lengths = np.array(pa.compute.binary_length(listed)) // 2
            where = np.frombuffer(b"".join(listed.to_pylist()), "<u2")
            for total, amount in ((n_links, times), (n_best, times * best), (count_sum, times * count)):
                np.add.at(total, where, np.repeat(amount[~dense], lengths))
            for i in np.flatnonzero(dense):
                marks = np.unpackbits(np.frombuffer(part.column("bits")[i].as_buffer(), np.uint8), bitorder="little", count=len(n_links)).astype(bool)
                n_links[marks] += times[i]
                n_best[marks] += times[i] * best[i]
                count_sum[marks] += times[i] * count[i]
        columns = [documents[name].combine_chunks() for name, _ in DOCUMENT_FIELDS]
        return pa.Table.from_arrays([*columns, pa.array(n_links), pa.array(n_best), pa.array(count_sum)], schema=schema)

    return rows.groupBy("block").applyInArrow(add_up, (
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, n_links bigint, n_best bigint, count_sum bigint"))


def align_documents(docs: DataFrame, a_path: str, b_path: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Every row of ``docs`` with its numbers of ids, groups and links, and the scores of its links.

    ``groups_sha256`` is the digest of the groups as text, ``a1,a2|b1;a3|b2,b3``.
    A null or empty text, and one whose bytes a vocabulary does not give back,
    has zeros and an empty digest.  Long texts stay whole, repeated rows and
    rows without an id count each for itself, an empty table gives no rows, and
    other columns are ignored.
    """
    index = build_index(docs, a_path, b_path, block_links)
    return document_scores(index, stored(pair_counts(index), "pair-counts"))
