"""Near duplicates, shards, vector search and connected components."""

import random
import re
import zlib

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerwatch.llm import sharding, simhash, vector_search
from ledgerwatch.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(n, linked):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicates_match_all_pairs(spark, odd, empty):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "A b"]
    for _ in range(12):
        base = rng.choices(words, k=300)
        texts += [" ".join(base)]
        for edits in (0, 1, 2, 3, 40):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(copy).upper() if edits == 0 else " ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    expected = smallest_reachable(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3])
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, expected, strict=True))}
    assert len(set(expected)) < len(texts) - 12
    kept = simhash.without_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected))
    kept = simhash.without_near_duplicates(odd)
    assert kept.columns == odd.columns and sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect()) == [0, 3, 4, 6, 7]
    assert simhash.near_duplicates(empty).count() == simhash.without_near_duplicates(empty).count() == 0


def test_close_pairs_match_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(20):
        n = int(rng.integers(1, 600))
        prints = rng.integers(0, 1 << 63, 6, dtype=np.uint64)[rng.integers(0, 6, n)]
        for _ in range(4):
            prints = prints ^ (np.uint64(1) << rng.integers(0, 30, n).astype(np.uint64))
        buckets, prints = np.unique(np.stack([rng.integers(0, 4, n).astype(np.uint64), prints]), axis=1)
        order = np.lexsort((simhash.gray_rank(prints), buckets))
        buckets, prints = buckets[order], prints[order]
        found = {(int(a), int(b)) for x, y in simhash.close_pairs(buckets, prints) for a, b in zip(x, y, strict=True)}
        near = (np.bitwise_count(prints[:, None] ^ prints) <= 3) & (buckets[:, None] == buckets)
        assert found == {(i, j) for i, j in np.argwhere(near).tolist() if i < j}


def test_connected_components(spark):
    edges = [(i + 1, i) for i in range(10, 60)] + [(100, 200 + i) for i in range(30)] + [(5, 5)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert roots == {**{i: 10 for i in range(10, 61)}, 100: 100, **{200 + i: 100 for i in range(30)}, 5: 5}


def test_shards(spark, odd, empty):
    rng = random.Random(6)
    texts = ["copy " * 40] * 200 + ["x" * rng.randint(0, 900) + str(i) for i in range(1500)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    rows = sharding.shard(docs, block_parts=100).collect()
    sizes, slots, homes = [0] * 8, [[] for _ in range(8)], {}
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text.encode()))
        assert homes.setdefault(text, r["shard"]) == r["shard"]
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and max(sizes) - min(sizes) <= 50
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert sharding.shard(odd).count() == odd.count() and sharding.shard(empty).count() == 0


def test_vector_search_matches_all_pairs(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.2, (400, 16)).astype(np.float32)
    vectors[100:160] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [1.0, None] * 8), (1100, [float("nan")] * 16), (1150, [float("inf")] * 16), (None, [9.0] * 16), (1200, []), (1201, [5.0, 5.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = sorted(tuple(r) for r in vector_search.top_k(table, F.col("vec_id") % 50 == 0).collect())
    exact = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    expected = []
    for q in range(0, 400, 50):
        best = sorted((-int(s), i) for i, s in enumerate(exact @ exact[q]) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert found == expected
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0
