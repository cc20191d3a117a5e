"""Resampling, quality rules, toxicity, mixing, licences and the shared selection step."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerwatch.llm import importance, licences, mixing, quality_rules, toxicity
from ledgerwatch.llm.common import prefix_cuts
from ledgerwatch.llm.hashing import token_hashes

WORDS = "river stone light house garden winter paper music table window bread cloud forest letter morning silver".split()


def made_up_documents(spark, toxic=False):
    """Clean prose, and junk or insults, from a small vocabulary and rare names; quality 0 or toxic 1 marks every fourth document."""
    rng, rows = random.Random(5), []
    for i in range(400):
        words, bad = rng.choices(WORDS, k=rng.randint(25, 80)) + [f"name{rng.randrange(5000)}" for _ in range(20)], i % 4 == 0
        if bad:
            words = [*words, "you", "stupid", "grumbler"] if toxic else [w + "$$$" for w in words]
        rows.append((i, " ".join(words), int(bad)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, bad int")


def test_token_hashes_know_equal_tokens():
    import pyarrow as pa

    texts = ["ab, ab é", None, "", "x" * 3_000_000 + " ab"]
    hashes, rows = token_hashes(pa.array(texts, pa.large_string()))
    assert rows.tolist() == [0, 0, 0, 0, 3, 3]
    assert hashes[0] == hashes[2] == hashes[5] and len(set(hashes.tolist())) == 4


def test_prefix_cuts_take_the_longest_prefix(spark):
    rng = random.Random(3)
    rows = [("ab"[i % 3 > 0], rng.choice([rng.getrandbits(63), 5, 2**62]), rng.randint(0, 9)) for i in range(600)]
    budgets = {"a": 300, "b": 10**6}
    table = spark.createDataFrame(rows, "g string, place bigint, amount bigint")
    for most in (1, 50, 10_000):
        cuts = {r["g"]: r["cut"] for r in prefix_cuts(table, ["g"], spark.createDataFrame([*budgets.items()], "g string, budget bigint"), most).collect()}
        for g, budget in budgets.items():
            places = sorted({p for x, p, _ in rows if x == g})
            within = [p for p in places if sum(a for x, q, a in rows if x == g and q <= p) <= budget]
            assert [p for p in places if p <= cuts[g]] == within


def test_resampling_keeps_documents_like_the_target(spark, odd, empty):
    docs = made_up_documents(spark)
    chosen = importance.resample(docs, docs.where("bad = 0 AND doc_id < 200"))
    assert {r["doc_id"] for r in chosen.apply(docs).select("row.doc_id").collect()} == {i for i in range(400) if i % 4}
    few = importance.resample(docs, docs.where("bad = 0"), keep=40).apply(docs).count()
    assert few == 40
    everything = importance.resample(odd, empty).apply(odd).select("row.*")
    assert everything.columns == odd.columns and everything.count() == odd.count()
    assert importance.resample(empty, empty).apply(empty).count() == 0


def test_resampling_equals_a_plain_sort(spark):
    docs = made_up_documents(spark)
    rows = docs.unionByName(docs.where("doc_id IN (7, 9)")).unionByName(docs.where("doc_id = 7"))
    target = docs.where("bad = 0 AND doc_id < 200")
    weights = rows.select("doc_id", importance.weigh(rows, importance.log_ratios(importance.ngram_counts(rows, target))).alias("weight"))
    ranked = [r["doc_id"] for r in weights.orderBy(F.desc(importance._noisy(0))).collect()]
    for keep in (1, 2, 100, ranked.index(7) + 1, ranked.index(7) + 2, len(ranked)):
        expected = [i for i in ranked if i in ranked[:keep]]
        assert sorted(r[0] for r in importance.resample(rows, target, keep).apply(rows).select("row.doc_id").collect()) == sorted(expected)


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_match_a_plain_count(spark, odd):
    texts = [r["text"] for r in odd.collect()] + ["a b c d e f g h " * 3, "x" + " a" * 40, "é# *\n é# *\n\x0b\n", "a b c d e f g h i a b c d e f g h j b c d e f g h j"]
    table = spark.createDataFrame([*enumerate(texts)], "i int, text string")
    for r in table.select("i", quality_rules.text_statistics(F.col("text")).alias("s")).collect():
        assert tuple(r["s"])[:5] == statistics(texts[r["i"]])


def test_learned_rules(spark, odd, empty):
    docs = made_up_documents(spark)
    rules = quality_rules.learn_from(docs, docs.select("doc_id", (1 - F.col("bad")).alias("quality")))
    assert rules.rules
    assert all(r["kept"] == (r["bad"] == 0) for r in quality_rules.judge(docs, rules).select("kept", "row.bad").collect())
    judged = quality_rules.judge(odd, rules)
    assert judged.select("row.*").columns == odd.columns and judged.count() == odd.count()
    assert not judged.where("row.text IS NULL AND kept").count()
    assert quality_rules.learn_from(empty, docs.select("doc_id", F.lit(1).alias("quality"))).rules == []


def test_toxicity_finds_held_out_documents(spark, odd, empty):
    docs = made_up_documents(spark, toxic=True)
    model = toxicity.train(docs, docs.select("doc_id", F.col("bad").alias("toxic")), F.col("doc_id") % 3 != 1)
    held_out = docs.where("doc_id % 3 = 1").select("bad", model.score().alias("score")).collect()
    assert all((r["score"] >= 0.7) == bool(r["bad"]) for r in held_out)
    assert all(0 <= r["score"] < 0.7 for r in odd.select(model.score().alias("score")).collect())
    assert toxicity.train(empty, docs.select("doc_id", F.lit(None).cast("int").alias("toxic")), F.lit(True)).intercept == 0


def test_toxicity_learns_from_every_text_but_copies(spark):
    # Made-up texts: unrelated ones with common words, and copies of the first two.
    rng = random.Random(11)
    texts = [" ".join(rng.choices(WORDS, k=120)) + "." for _ in range(200)]
    rows = [(t, float(i % 2)) for i, t in enumerate(texts)] + [(None, 0.0), ("", 0.0)]
    rows += [(texts[0].upper().replace(" ", "\n"), 0.0)] * 2 + [(texts[0], 1.0)]  # a mean of 1/4
    rows += [(texts[1] + " end", 1.0), (texts[1] + " stop", 0.0)]
    kept = toxicity._one_of_each(spark.createDataFrame(rows, "text string, p double")).collect()
    labels = defaultdict(list)
    for r in kept:
        labels[" ".join((r["text"] or "").lower().split()).removesuffix(" end").removesuffix(" stop")].append(r["p"])
    assert set(labels) == {*texts, ""}
    assert labels[texts[0]] == [0.25] and sorted(labels[texts[1]]) == [0.0, 1.0]
    assert all(len(p) == 1 for t, p in labels.items() if t != texts[1])


def test_label_model_joins_voters_that_err_together():
    rng = np.random.default_rng(0)
    y = rng.random(20_000) < 0.3
    votes = [np.where(rng.random(len(y)) < 0.85, y, ~y) for _ in range(3)]
    votes.append(np.where(rng.random(len(y)) < 0.97, votes[0], ~votes[0]))
    label = np.where(rng.random(len(y)) < 0.2, y, -1)
    cells, counts = np.unique(np.stack([sum(v.astype(int) << i for i, v in enumerate(votes)), label]), axis=1, return_counts=True)
    model = toxicity.LabelModel(4).fit(*cells, counts)
    assert any(set(b) >= {0, 3} for b in model.blocks)
    assert model.posterior(np.array([15]))[0] > 0.9 > 0.1 > model.posterior(np.array([0]))[0]


def test_mixing_fills_siblings_first(spark, odd, empty):
    rows = [(i, "w " * 9, lang, source) for i, (lang, source) in enumerate([("a", "x")] * 300 + [("a", "y")] * 100 + [("b", "z")] * 600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    levels = {"language": F.col("lang"), "source": F.col("source")}
    drawn = mixing.mix(docs, levels, {}, share=0.6, max_epochs=1)
    counts = defaultdict(int, {r["source"]: r["count"] for r in drawn.groupBy("row.source").count().collect()})
    # 600 documents: 300 to each language; y can give but 100 of its 150, so x gives 200.
    assert counts == {"x": 200, "y": 100, "z": 300}
    again = mixing.mix(docs, levels, {"language": {"a": 3.0}}, max_epochs=4)
    per_document = Counter(r["doc_id"] for r in again.where("row.lang = 'a'").select("row.doc_id").collect())
    # 750 documents to language a, 375 to each of its sources: 1.25 epochs of x and 3.75 of y.
    assert {n for i, n in per_document.items() if i < 300} == {1, 2} and {n for i, n in per_document.items() if i >= 300} == {3, 4}
    assert sum(per_document.values()) == 750
    mixed = mixing.mix(odd, levels, {}, max_epochs=1)
    assert mixed.select("row.*").columns == odd.columns and mixed.count() <= odd.count()
    assert mixing.mix(empty, levels, {}).count() == 0


def test_licences(odd, empty):
    named = {
        "Released under the MIT License.": ["MIT"],
        "Text.\nLicensed under the Apache License, Version 2.0.\nMore text": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Nothing here permits a licence.": [],
    }
    for text, expected in named.items():
        assert [name for name, _, _ in licences.licences(text)] == expected
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that:\n"
           " 1. Redistributions of source code must retain the above copyright notice.\n"
           " 2. Redistributions in binary form must reproduce the above copyright notice.\n")
    assert [name for name, _, _ in licences.licences(bsd)] == ["BSD-2-Clause"]
    assert licences.scan(odd).count() == 0 and licences.scan(empty).count() == 0


HEADERS = {
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS.""",
}


def test_licence_headers_in_prose_and_comments():
    for licence, header in HEADERS.items():
        lines = header.split("\n")
        for text in (header, header.replace("\n", "\r\n"), "/*\n" + "\n".join(f" * {x}".rstrip() for x in lines) + "\n */\nint x;", "\n".join(f" * {x}" for x in lines),
                     "/**\n" + "\n".join(f"\t* {x}" for x in lines) + "\n\t*/", *("\n".join(f"{mark} {x}".rstrip() for x in lines) + "\ncode()" for mark in ("#", "//", ";;", "--"))):
            assert [name for name, _, _ in licences.licences(text)] == [licence], text
    listed = "Parts:\n* GNU General Public License\n* Mozilla Public License, version 1.1\n* Released under the MIT License\n"
    assert [name for name, _, _ in licences.licences(listed)] == ["GPL", "MPL-1.1", "MIT"]
    assert [name for name, _, _ in licences.licences("# SPDX-License-Identifier: MIT\nimport os")] == ["MIT"]


def test_licences_have_one_name_each():
    named = {
        "SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: mit OR apache-2.0": "MIT OR Apache-2.0",
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": "MIT OR Apache-2.0", "/* SPDX-License-Identifier: (GPL-2.0+ OR MIT) AND BSD-3-Clause */": "(GPL-2.0-or-later OR MIT) AND BSD-3-Clause",
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": "GPL-2.0-only WITH Classpath-exception-2.0",
        "Licensed under the MIT license or the Apache License, Version 2.0": "MIT OR Apache-2.0",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0", "Made available under the Eclipse Public License 2.0": "EPL-2.0",
        "Licensed under the EUPL, version 1.2.": "EUPL-1.2", "This code is in the public domain.": "LicenseRef-Public-Domain",
        "Released under Creative Commons Attribution-ShareAlike 4.0.": "CC-BY-SA-4.0", "GNU Lesser General Public License, version 2.1": "LGPL-2.1",
    }
    for text, licence in named.items():
        assert [name for name, _, _ in licences.licences(text)] == [licence], text


def test_licence_notices_wrapped_anywhere():
    notices = {"All rights reserved.": "LicenseRef-All-Rights-Reserved", "Available under Creative Commons BY 4.0.": "CC-BY-4.0", "Released under the CC BY 4.0.": "CC-BY-4.0",
               "This is free and unencumbered software released into the public domain.": "Unlicense"}
    for notice, licence in notices.items():
        for first, gap in (("", "  "), ("", "\n"), ("", "\r\n"), ("/* ", "\n * "), ("# ", "\n# "), ("// ", "\n// "), ("", "\t")):
            for i in range(1, len(notice.split())):
                words = notice.split()
                text = first + "Photos by the author. " + " ".join(words[:i]) + gap + " ".join(words[i:])
                assert [name for name, _, _ in licences.licences(text)] == [licence], text
    assert [name for name, _, _ in licences.licences("int x; /* All rights\n * reserved. */")] == ["LicenseRef-All-Rights-Reserved"]
