"""Packing documents into training sequences by best-fit decreasing.

Pieces are placed from longest to shortest, each into the open sequence whose
free space fits it most tightly.  A segment tree over free spaces finds that
sequence in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import stored
from ledgerwatch.llm.tokens import END_ID, encoder

SEQUENCE_LENGTH = 2048
GROUP_PIECES = 25_000

PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


class OpenSequences:
    """Open sequences by free space, in a segment tree whose nodes count the sequences below them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_space: dict[int, list[int]] = {}

    def add(self, space: int, sequence: int) -> None:
        self.by_space.setdefault(space, []).append(sequence)
        self._count(space, 1)

    def _count(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (space, sequence) with the least space of at least ``length``."""
        counts, node = self.counts, length + self.leaves
        if not counts[node]:
            while node > 1 and (node & 1 or not counts[node + 1]):  # up, until a right neighbour holds one
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._count(space, -1)
        return space, self.by_space[space].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset of each piece; ``lengths`` must fall from first to last."""
    free, sequences, offsets, opened = OpenSequences(capacity), [], [], 0
    for length in lengths:
        found = free.take_tightest(length)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        space, sequence = found
        sequences.append(sequence)
        offsets.append(capacity - space)
        if space > length:
            free.add(space - length, sequence)
    return sequences, offsets


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode each document, close it with the end id, and cut it into pieces of at most ``capacity`` ids.

    Only a longer document is cut; its first piece takes what the full pieces leave.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path), END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode.encode(text.as_py()) + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    stop = start + ((total - start) % capacity or capacity)
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, piece = stop, piece + 1
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PIECE_SCHEMA, strict=True)], schema=PIECE_SCHEMA)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``;
    offsets in a sequence leave no gap.  A null or empty text is an end id
    alone, repeated rows are packed each for itself, an empty table gives no
    rows, and other columns are ignored.

    Pieces are dealt at random into groups of about ``group_pieces`` that are
    packed apart, so no task grows with the corpus; a group leaves at most
    about one sequence part-filled.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity)
                    .withColumn("pack_group", F.xxhash64(F.monotonically_increasing_id())), "pieces")
    groups = -(-pieces.count() // group_pieces) or 1

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True], kind="stable")
        sequences, offsets = best_fit_decreasing(rows["length"].tolist(), capacity)
        rows["sequence_id"] = rows.pop("pack_group") * (1 << 32) + pd.Series(sequences, rows.index, "int64")
        return rows.assign(offset=offsets)

    return (pieces.withColumn("pack_group", F.pmod("pack_group", F.lit(groups)))
            .groupBy("pack_group").applyInPandas(
                place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"))
