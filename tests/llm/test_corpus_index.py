"""Tokenizer alignment, ranked search and line deduplication against plain versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerwatch.llm import alignment, lexical_search, line_dedup

SPACE = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(seed, n):
    """Texts made up for the tests: few words in many orders, odd white space, and characters the vocabularies treat apart."""
    rng = random.Random(seed)
    words = ["the", "The", "cat's", "naïve", "日本語", "x▁y", "<|endoftext|>", "a", "42", "\t", "", "\n", "\0", "ﬁn", "é", "don't", "\x1f", "\x85", "…"]
    return [rng.choice(["", " "]) + " ".join(rng.choices(words, [9, 3, 2, 2, 1, .1, .3, 9, 2, .3, 1, 1, .1, .3, .3, 1, .1, .1, 1], k=rng.randint(0, 30))) for _ in range(n)]


def plain_alignment(texts, tokenizer, pieces):
    a, b = Tokenizer.from_file(tokenizer), sentencepiece.SentencePieceProcessor(model_file=pieces)
    a.encode_special_tokens = True
    byte_of = {c: i for i, c in alignment.byte_letters().items()}
    rows, counts = [], Counter()
    for text in texts:
        links, groups, n = [], [], (0, 0)
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            parts = ([bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]],
                     [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(b.id_to_piece, ids[1])])
            if all(b"".join(p) == (" " + text).encode() for p in parts):
                n = tuple(map(len, ids))
                ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
                last = [0, 0]
                for end in sorted(set(ends[0]) & set(ends[1])):
                    at = [e.index(end) + 1 for e in ends]
                    groups.append("|".join(",".join(map(str, i[f:t])) for i, f, t in zip(ids, last, at)))
                    links.append((ids[0][at[0] - 1], ids[1][at[1] - 1]))
                    last = at
        counts.update(links)
        rows.append((*n, links, hashlib.sha256(";".join(groups).encode()).hexdigest() if links else ""))
    most = defaultdict(int)
    for (_, y), c in counts.items():
        most[y] = max(most[y], c)
    return [(i, n_a, n_b, len(links), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), digest)
            for i, (n_a, n_b, links, digest) in enumerate(rows)], counts


def test_alignment_equals_a_plain_one(spark, tokenizer, pieces):
    texts = [*made_up_texts(3, 400), None, "", " ", "the cat " * 3000]
    expected, counts = plain_alignment(texts, tokenizer, pieces)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = alignment.align_documents(docs, tokenizer, pieces, block_links=500)
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(map(tuple, found.select(*columns).collect())) == expected
    pairs = alignment.pair_counts(alignment.build_index(docs, tokenizer, pieces)).collect()
    assert {(r["a_id"], r["b_id"]): r["n_links"] for r in pairs} == counts
    assert all(1 <= r["n_documents"] <= r["n_links"] for r in pairs)


def test_alignment_of_odd_rows(spark, odd, empty, tokenizer, pieces):
    rows = alignment.align_documents(odd, tokenizer, pieces).collect()
    assert len(rows) == odd.count()
    assert {r["n_a"] for r in rows if r["doc_id"] in (0, 1)} == {0}
    assert alignment.align_documents(empty, tokenizer, pieces).count() == 0


def plain_search(docs, items, top):
    bags = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))) for i, t in docs}
    bags = {i: b for i, b in bags.items() if b}
    n, total, df = len(bags), sum(b.total() for b in bags.values()), Counter(t for b in bags.values() for t in b)
    out = []
    for item, text in items:
        wanted = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))
        scores = []
        for i, bag in bags.items():
            m = 10 + 90 * bag.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in wanted if bag[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_search_equals_a_plain_one(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Straße", "ÉTÉ", "A1", "a1", "--", "日本"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 12)))) for i in range(400)]
    docs += [(1000 - i, "w1 w2, w2; a1") for i in range(60)] + [(2000, None), (2001, ""), (2002, " - "), (2003, "w3 " * 50_000)]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(30)] + [(77, None), (78, "w1 w2"), (79, "unheard")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    for top, block_bytes in ((10, 1 << 20), (3, 200)):
        found = lexical_search.search(table, asked, top, block_bytes)
        assert sorted(map(tuple, found.collect())) == plain_search(docs, items, top)


def test_search_of_odd_rows(spark, odd, empty):
    items = spark.createDataFrame([(1, "hello reader"), (None, "word1")], "item_id bigint, text string")
    found = [tuple(r)[:3] for r in lexical_search.search(odd, items).orderBy("item_id", "rank").collect()]
    assert found == [(None, 1, 6), (1, 1, 4), (1, 2, 4), (1, 3, 5)]
    assert lexical_search.search(empty, items).count() == lexical_search.search(odd, items.limit(0)).count() == 0


def plain_line_dedup(docs, min_documents=3):
    def key(line):
        k = re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(SPACE))
        return k if len(k) >= 20 else None

    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) is None or len(holders[key(x)]) < min_documents or i == max(holders[key(x)])]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("shard_keys, chunk_bytes", [(7, 1000), (10_000, 1 << 20)])
def test_line_dedup_equals_a_plain_one(spark, shard_keys, chunk_bytes):
    rng = random.Random(7)
    lines = [f"Line {i} is shared by some of the documents" for i in range(80)] + ["short", "", "ééééé éééééééé ééé é", "äääää ääääää äääää ää", "   Line 3 IS shared by some of the documents\t\r"]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 6)))) for i in range(150)] + [(900, None), (901, "once only, and nowhere else at all"), (902, "Line 5 is shared by some of the documents\n" * 4000)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4), shard_keys=shard_keys, chunk_bytes=chunk_bytes)
    assert sorted(map(tuple, found.collect())) == plain_line_dedup(docs)


def test_line_dedup_of_odd_rows(spark, odd, empty):
    rows = line_dedup.drop_repeated_lines(odd).collect()
    assert len(rows) == odd.count()
    # Three rows hold the greeting; the greatest id keeps it.
    assert sorted((r["doc_id"], r["n_dropped"]) for r in rows if r["doc_id"] in (4, 5)) == [(4, 1), (4, 1), (5, 0)]
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_perfect_hash_numbers_without_gaps():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000, 50_000):
        hashes = rng.integers(0, 1 << 63, (n, 2)).astype(np.uint64)
        hashes[: n // 2, 0] = 5  # equal first halves are told apart by the second
        numbering = line_dedup.PerfectHash.build(hashes)
        assert sorted(numbering.numbers(hashes)) == list(range(n))
        assert 64 * sum(map(len, numbering.levels)) <= 5 * n + 640
