"""Exact top-k inner-product search with a vector-approximation file.

Every block of vectors is stored twice: as small quantised cells and exactly.
A search scans the cells, which bound each score from both sides, then reads
exact vectors in the order of their upper bounds until no unread vector can
reach the k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import stored

SCALE = 256
CELL_BITS = 3
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
READ_AT_ONCE = 64
FILE_SCHEMA = "block bigint, dim int, ids binary, cells binary, cell_bits int, vectors binary, width int"


def quantised(values: np.ndarray) -> np.ndarray:
    """floor(256 x) of each component, as 64-bit integers; beyond +-2^62 it stays at that limit."""
    return np.clip(np.floor(SCALE * values.astype(np.float64)), -2.0**62, 2.0**62).astype(np.int64)


def _blocks(vectors: DataFrame, most: int) -> DataFrame:
    """Deal vectors of one dimension into blocks of about ``most``: ``block, dim, ids, embedding`` (flat)."""
    blocks = -(-vectors.count() // most) or 1
    return (vectors.withColumn("block", F.pmod(F.xxhash64("deal"), F.lit(blocks)))
            .groupBy("block", F.size("embedding").alias("dim")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))
            .select("block", "dim", F.col("rows.vec_id").alias("ids"), F.flatten("rows.embedding").alias("embedding")))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components only."""
    finite: Column = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)


def build_file(vectors: DataFrame) -> DataFrame:
    """Store the approximation file: for each block, ids, cells of 8 bits a component, and exact vectors."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                exact = quantised(row["embedding"].values.to_numpy(zero_copy_only=False))
                largest = int(np.abs(exact).max())
                bits = max(CELL_BITS, largest.bit_length() - 7)
                width = 2 if largest < 1 << 15 else 8
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([row["block"].as_py()], pa.int64()), "dim": pa.array([row["dim"].as_py()], pa.int32()),
                    "ids": [row["ids"].values.to_numpy(zero_copy_only=False).astype("<i8").tobytes()],
                    "cells": [np.clip(exact >> bits, -128, 127).astype(np.int8).tobytes()], "cell_bits": pa.array([bits], pa.int32()),
                    "vectors": [exact.astype(f"<i{width}").tobytes()], "width": pa.array([width], pa.int32())})

    return stored(_blocks(vectors.withColumn("deal", F.monotonically_increasing_id()), BLOCK_VECTORS).mapInArrow(build, FILE_SCHEMA), "vector-file")


def nearest(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, cells: np.ndarray, bits: int, exact: np.ndarray, k: int):
    """The k best (query id, id, score) of each query in one block; ties go to the smaller id, and a query's own id is left out."""
    half = ((1 << bits) - 1) / 2
    middle = cells.astype(np.float64) * (1 << bits) + half
    slack = half * np.abs(queries).sum(axis=1)
    slack += 1e-9 * (np.abs(queries).astype(np.float64).sum(axis=1) * (np.abs(middle).max(initial=0) + 1))  # rounding of the sums below
    for q in range(len(queries)):
        estimate = middle @ queries[q]
        others = ids != query_ids[q]
        rows = np.flatnonzero(others)
        if len(rows) > k:
            certain = np.partition(estimate[rows], len(rows) - k)[len(rows) - k] - slack[q]
            rows = rows[estimate[rows] + slack[q] >= certain]
        rows = rows[np.argsort(-estimate[rows], kind="stable")]
        found, at = np.empty(0, np.int64), 0
        while at < len(rows):
            if len(found) >= k and estimate[rows[at]] + slack[q] < np.partition(found, len(found) - k)[len(found) - k]:
                break
            found = np.concatenate([found, exact[rows[at:at + READ_AT_ONCE]].astype(np.int64) @ queries[q]])
            at += READ_AT_ONCE
        best = np.lexsort((ids[rows[:len(found)]], -found))[:k]
        yield from ((query_ids[q], ids[rows[b]], found[b]) for b in best)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` picks the query
    rows.  Each component counts as floor(256 x).  Rows without an id, or whose
    vector is null, empty or has a null or non-finite component, take no part;
    vectors of another dimension than the query's are no candidates.  A query
    id that is repeated is asked once, with its smallest vector; repeated
    candidates count as often as they occur.  Scores must fit 64 bits.
    """
    rows = usable(vectors)
    file = build_file(rows)
    asked = (rows.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("deal", F.col("vec_id")))
    asked = _blocks(asked, BLOCK_QUERIES).select("dim", F.col("ids").alias("query_ids"), F.col("embedding").alias("queries"))
    # Each block of queries meets each block of the file once; rows are only ever paired inside a task.
    blocks = file.select("block", "dim").groupBy("dim").agg(F.collect_set("block").alias("blocks"))
    pairs = asked.join(blocks, "dim").withColumn("block", F.explode("blocks")).drop("blocks").join(file, ["block", "dim"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                dim = row["dim"].as_py()
                part = {name: np.frombuffer(row[name].as_py(), kind) for name, kind in
                        (("ids", "<i8"), ("cells", np.int8), ("vectors", f"<i{row['width'].as_py()}"))}
                found = list(nearest(quantised(row["queries"].values.to_numpy(zero_copy_only=False)).reshape(-1, dim),
                                     row["query_ids"].values.to_numpy(zero_copy_only=False), part["ids"], part["cells"].reshape(-1, dim),
                                     row["cell_bits"].as_py(), part["vectors"].reshape(-1, dim), k))
                columns = zip(*found, strict=True) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(np.array(c, np.int64)) for c in columns], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
