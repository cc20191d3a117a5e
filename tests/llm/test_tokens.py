"""Encoding, token files and packing."""

import random
import zlib
from collections import defaultdict

import numpy as np

from ledgerwatch.llm import packing, token_files
from ledgerwatch.llm.tokens import Encoder


def ids_of(encoder, text):
    return [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_the_library(tokenizer):
    encoder, rng = Encoder(tokenizer), random.Random(1)
    parts = [" ", "  ", "\n", "a", "B", "'s", "1", ".", "é", "\xa0", "\t", "日", "!", "\r\n", "\x1f", "\x85", "\0", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(encoder, text)[:-1], repr(text)


def test_token_files_round_trip(spark, odd, empty, tokenizer, scratch):
    encoder = Encoder(tokenizer)
    manifest = token_files.write_token_files(odd, scratch + "/a", tokenizer, length=64)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, None, 0, 1, 2, 3, 4, 4, 5, 6, 7]
    texts = {r["doc_id"]: r["text"] for r in odd.collect() if r["doc_id"] is not None}
    start = 0
    for r in rows:
        assert r["start"] == start
        start += r["n_tokens"]
        if r["doc_id"] is not None:
            ids = ids_of(encoder, texts[r["doc_id"]])
            assert (r["n_tokens"], r["ids_crc32"]) == (len(ids), crc(ids))
    for row in manifest.collect():
        ids, mask = token_files.Shard(row["file"]).sequence((row["n_tokens"] - 1) // 64)
        assert len(ids) == 64 and mask.sum() == (row["n_tokens"] - 1) % 64 + 1
    assert token_files.read_token_files(token_files.write_token_files(empty, scratch + "/b", tokenizer)).count() == 0


def test_tightest_fit_matches_a_plain_search():
    rng = random.Random(2)
    for capacity in (1, 7, 64, 100):
        lengths = sorted((rng.randint(1, capacity) for _ in range(300)), reverse=True)
        free, expected = [], []
        for length in lengths:
            fits = [s for s in free if s >= length]
            space = min(fits) if fits else capacity
            if fits:
                free.remove(space)
            if space > length:
                free.append(space - length)
            expected.append(capacity - space)
        assert packing.best_fit_decreasing(lengths, capacity)[1] == expected


def test_packing(odd, empty, tokenizer):
    encoder = Encoder(tokenizer)
    rows = packing.pack(odd, tokenizer, capacity=128, group_pieces=100).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    ids = ids_of(encoder, next(r["text"] for r in odd.collect() if r["doc_id"] == 6))
    own = sorted(pieces[6], key=lambda r: r["piece"])
    assert [r["length"] for r in own[1:]] == [128] * (len(own) - 1) and sum(r["length"] for r in own) == len(ids)
    assert all(r["ids_crc32"] == crc(ids[r["start"]:r["start"] + r["length"]]) for r in own)
    assert len(pieces[4]) == 2 and len(pieces[None]) == 2
    assert packing.pack(empty, tokenizer).count() == 0


def test_packing_wastes_no_sequence(spark, tokenizer):
    rng = random.Random(9)
    docs = spark.createDataFrame([(i, "word " * rng.randint(1, 300)) for i in range(3000)], "doc_id bigint, text string").repartition(4)
    packed = packing.pack(docs, tokenizer, capacity=512)
    total, sequences = packed.selectExpr("sum(length)", "count(DISTINCT sequence_id)").first()
    assert sequences == -(-total // 512)
