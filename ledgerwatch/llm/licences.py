"""Licence detection by sentence rules.

Texts are cut into sentences, and each sentence, reduced to its words in lower
case, is mapped to the identifier of a known licence sentence.  Ordered rules
then match the sequence of identifiers; the first rule that matches at a place
names the licence and takes its sentences.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sentences that follow a GNU licence's header and name it again.
_MORE = r"(?:see|received a copy of) the gnu {} public licen[sc]e(?: for more details|,? (?:version (?P<{}>\d(?:\.\d)?),? )?along with)"
# Known licence sentences as patterns over lower-case words; the first that fits a sentence names it.
SENTENCES = {
    "apache-2": r"licensed under the apache license,? version 2(\.0)?\b",
    "apache-comply": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "apache-asis": r"unless required by applicable law or agreed to in writing",
    "mit-apache": r"\bmit licen[sc]e,? (?P<choice>or|and)( the)? apache licen[sc]e,? (v\.? ?|version )2(\.0)?\b",
    "apache-mit": r"\bapache licen[sc]e,? (v\.? ?|version )2(\.0)?,? (?P<choice_2>or|and)( the)? mit licen[sc]e",
    "mit-name": r"\b(released|licensed|distributed|available) under (the )?(terms of the )?mit licen[sc]e",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included",
    "lgpl-more": _MORE.format("(lesser|library) general", "lgpl_more"),
    "agpl-more": _MORE.format("affero general", "agpl_more"),
    "gpl-more": _MORE.format("general", "gpl_more"),
    "lgpl": r"gnu (lesser|library) general public licen[sc]e(.*version (?P<lgpl>\d(\.\d)?))?",
    "agpl": r"gnu affero general public licen[sc]e(.*version (?P<agpl>\d))?",
    "gpl-later": r"gnu general public licen[sc]e.*version (?P<later>\d).*(or|and) (\(at your option\) )?any later version",
    "gpl": r"gnu general public licen[sc]e(.*version (?P<gpl>\d))?",
    "bsd-grant": r"redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"neither the name of .* may be used to endorse or promote products",
    "isc-grant": r"permission to use, copy, modify, and(/or)? distribute this software for any purpose with or without fee is hereby granted",
    "mpl": r"mozilla public licen[sc]e,? (v\.? ?|version )?(?P<mpl>\d\.\d)",
    "cc": r"\b(licensed|released|available) under (an? |the )?(cc|creative commons)[ -](?P<cc>by|attribution|zero|0)(?P<terms>[a-z -]*)(?P<cc_version>\d\.\d)?",
    "cc0": r"\b(cc0|creative commons zero)\b",
    "boost": r"boost software licen[sc]e",
    "eclipse": r"eclipse public licen[sc]e(?: ?[-,]? ?(v\.? ?|version )?(?P<eclipse>\d\.\d))?",
    "eupl": r"european union public licen[sc]e|\blicensed under the eupl\b",
    "zlib-altered": r"altered source versions must be plainly marked as such",
    "wtfpl": r"do what the fuck you want to public licen[sc]e",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "public-domain": r"\b(released|placed|dedicated|is|are) (in|into|to) the public domain",
    "asis": r"(the|this) software is provided [\"']?as is",
    "reserved": r"\ball rights reserved\b",
    "spdx": r"spdx-license-identifier: *(?P<spdx>[( ]*[a-z0-9.+-]+[) ]*((or|and|with) [( ]*[a-z0-9.+-]+[) ]*)*)",
}
# Ordered rules: a sequence of identifiers (? marks one that may be missing) and the SPDX expression it stands for.
RULES = [
    ("spdx", "{spdx}"),
    ("mit-apache", "MIT {choice} Apache-2.0"),
    ("apache-mit", "Apache-2.0 {choice_2} MIT"),
    ("apache-2 apache-copy? apache-asis?", "Apache-2.0"),
    ("apache-comply apache-copy? apache-asis?", "Apache-2.0"),
    ("mit-grant mit-notice? asis?", "MIT"),
    ("mit-name", "MIT"),
    ("bsd-grant bsd-source bsd-binary bsd-endorse asis?", "BSD-3-Clause"),
    ("bsd-grant bsd-source bsd-binary asis?", "BSD-2-Clause"),
    ("isc-grant asis?", "ISC"),
    ("agpl agpl-more? agpl-more?", "AGPL-{agpl}"),
    ("agpl-more agpl-more?", "AGPL-{agpl_more}"),
    ("lgpl lgpl-more? lgpl-more?", "LGPL-{lgpl}"),
    ("lgpl-more lgpl-more?", "LGPL-{lgpl_more}"),
    ("gpl-later gpl-more? gpl-more?", "GPL-{later}-or-later"),
    ("gpl gpl-more? gpl-more?", "GPL-{gpl}"),
    ("gpl-more gpl-more?", "GPL-{gpl_more}"),
    ("mpl", "MPL-{mpl}"),
    ("cc0", "CC0-1.0"),
    ("cc", "CC-{cc}{terms}{cc_version}"),
    ("boost", "BSL-1.0"),
    ("eclipse", "EPL-{eclipse}"),
    ("eupl", "EUPL-1.2"),
    ("zlib-altered", "Zlib"),
    ("wtfpl", "WTFPL"),
    ("unlicense", "Unlicense"),
    ("public-domain", "LicenseRef-Public-Domain"),
    ("reserved", "LicenseRef-All-Rights-Reserved"),
]
# SPDX identifiers whose letters are not all capitals; and what stands for them in prose or in older headers.
MIXED_CASE = ["Apache-1.1", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "Unlicense", "Zlib", "Python-2.0", "PostgreSQL", "Ruby",
              "Classpath-exception-2.0", "LLVM-exception", "GCC-exception-3.1"]
OTHER_NAMES = {"CC-ATTRIBUTION": "CC-BY", "-NONCOMMERCIAL": "-NC", "-NON-COMMERCIAL": "-NC", "-SHAREALIKE": "-SA", "-SHARE-ALIKE": "-SA",
               "-NODERIVATIVES": "-ND", "-NODERIVS": "-ND", "CC-ZERO": "CC0", "CC-0": "CC0"}
# Every pattern above holds one of these, so a sentence without any needs no closer look.
_ANCHORS = r"licen[sc]e|permission|permitted|redistributions|endorse|creative commons|under (?:an? |the )?cc|as is|rights reserved|unencumbered|agreed to in writing|public domain|cc0|eupl|altered source"
# In raw text, line breaks and comment marks may stand for a space.
ANCHOR = re.compile(_ANCHORS.replace(" ", r"[\s*#/;-]+"), re.I)
_KNOWN = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}
# A stop before a new start, an empty line, or a list item; "v. 2.0", "version / 2." and "SPDX-License-Identifier: MIT" go on.
_END = re.compile(r"""(?<!dentifier)[.!?;:](?!(?:(?<=\b[vV]\.)|(?<=\b[vV]er\.)|(?<=\b[vV]ers\.))\s+\d)["')\]]*\s+(?=[^a-z\s])
                      |\n\s*\n|\n(?=\s*[*\#/;-]+\s)|(?<![vV]ersion)(?<!\b[vV]\.)\n(?=\s*\d+\.\s)""", re.X)
_MARKED_LINE = re.compile(r"^([ \t]*)(/?\*+(?=\s)|//+|#+|;+|--+)[ \t]*(.?).*$", re.M)
_RULES = [([(p.rstrip("?"), p.endswith("?")) for p in sequence.split()], name) for sequence, name in RULES]


def without_marks(text: str) -> str:
    """The text with spaces for the marks of comment lines that go on from the line before; all else keeps its place.

    A star is such a mark after ``/*`` or one space, and else a list item.  After
    code or text, a comment line goes on from it if it begins in lower case.
    """
    parts, done, last, line_end = [], 0, "", -2
    for line in _MARKED_LINE.finditer(text):
        indent, mark, start = line.groups()
        before = last if line.start() == line_end + 1 else ""
        last = mark[-1] if mark[0] != "*" or indent == " " or before == "*" else ""
        if last and (last == before or start.islower() and not mark.startswith("/*")):
            parts += [text[done:line.start(2)], " " * len(mark)]
            done = line.end(2)
        line_end = line.end()
    return "".join([*parts, text[done:]])


def normalised(sentence: str) -> str:
    """Lower case, without comment marks, in single spaces."""
    return " ".join(re.sub(r"^[\s*#/;-]+|(?:\s[*#/]+\s*)?\n[\s*#/;-]*", " ", sentence).lower().split())


def licence_sentences(text: str | None) -> list[tuple[str, dict[str, str], str]]:
    """Identifier, named parts and text of each known licence sentence, in order."""
    if not text or not ANCHOR.search(text):
        return []
    found, start = [], 0
    for end in [*(m.end() for m in _END.finditer(without_marks(text))), len(text)]:
        sentence, start = text[start:end], end
        if ANCHOR.search(sentence):
            plain = normalised(sentence)
            for name, pattern in _KNOWN.items():
                if m := pattern.search(plain):
                    found.append((name, {k: v or "" for k, v in m.groupdict().items()}, sentence.strip()))
                    break
    return found


def _matched(sequence: list[tuple[str, bool]], names: list[str]) -> int:
    """How many of ``names`` the rule takes from the front; 0 if it does not match."""
    n = 0
    for name, optional in sequence:
        if n < len(names) and names[n] == name:
            n += 1
        elif not optional:
            return 0
    return n


def licences(text: str | None) -> list[tuple[str, list[str], str]]:
    """The licences a text names: (licence, sentence identifiers, first sentence), in order."""
    sentences, found, i = licence_sentences(text), [], 0
    names = [name for name, _, _ in sentences]
    while i < len(names):
        for sequence, licence in _RULES:
            if n := _matched(sequence, names[i:]):
                parts = {k: v for _, own, _ in reversed(sentences[i:i + n]) for k, v in own.items() if v}
                name = licence.format_map(defaultdict(str, parts))
                if licence != "{spdx}" and "{choice" not in licence:
                    name = re.sub(r"[ -]+", "-", name).strip("-")
                found.append((spdx_expression(name.rstrip(".")), names[i:i + n], sentences[i][2]))
                i += n
                break
        else:
            i += 1
    return found


_SPELLED = {name.upper(): name for name in MIXED_CASE}


def spdx_expression(name: str) -> str:
    """A licence name or expression in the spelling of the SPDX list; versions of the GNU licences have a minor number.

    Without brackets around the whole; a GNU licence without "or later" is meant as named.
    """
    def spelled(match: re.Match) -> str:
        one = match[0].upper()
        if one in ("OR", "AND", "WITH"):
            return one
        if one.startswith("LICENSEREF-"):
            return match[0]
        if one.startswith("CC-"):
            for other, short in OTHER_NAMES.items():
                one = one.replace(other, short)
        one = re.sub(r"^(A?GPL|LGPL)-(\d)(?=$|[-+])", r"\1-\2.0", one)
        one = re.sub(r"^(A?GPL|LGPL)-(\d\.\d)(?:\+|-OR-LATER)$", r"\1-\2-or-later", one)
        return _SPELLED.get(one, one.replace("-ONLY", "-only"))

    name = " ".join(name.split()).strip()
    while name.startswith("(") and name.endswith(")") and name.count("(") == 1:
        name = name[1:-1].strip()
    if name.count("(") < name.count(")"):  # a bracket of the text around
        name = name.rstrip(") ")
    return re.sub(r"[A-Za-z0-9.+-]+", spelled, re.sub(r"\( +", "(", re.sub(r" +\)", ")", name)))


def scan(docs: DataFrame) -> DataFrame:
    """One row for each licence found: ``doc_id, position, licence, sentence_ids, sentence``.

    ``licence`` is an SPDX expression, such as ``MIT OR Apache-2.0``; ``position``
    counts a document's licences from 0.  Null and empty texts and texts that
    name no licence give no row; repeated rows give theirs again.  Long texts are
    read whole, an empty table gives no rows, and other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("position", pa.int32()), ("licence", pa.string()), ("sentence_ids", pa.list_(pa.string())), ("sentence", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, i, *found) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                    for i, found in enumerate(licences(text.as_py()))]
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        find, "doc_id bigint, position int, licence string, sentence_ids array<string>, sentence string")
