"""Encoding texts into token ids with a tokenizer file, fast enough for whole corpora.

A byte-level BPE encodes every piece between two "space before a non-space"
boundaries on its own, so each process keeps the ids of the pieces it has met
and only new pieces reach the tokenizer's model.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

END_ID = 0
MOST_CACHED = 800_000

# The split pattern of byte-level BPE pre-tokenizers.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_DOUBLE_SPACE = re.compile(r" (?=\s)")
_WORD_START = regex.compile(r"(?= \S)")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _PieceIds(dict):
    """Ids of text pieces as little-endian unsigned 32-bit integers, filled on demand.

    A piece is split as the pre-tokenizer does, and its parts are kept as well:
    most new words are known ones with other punctuation.
    """

    def __init__(self, model):
        super().__init__()
        self.tokenize = model.tokenize
        self.letters = byte_letters()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MOST_CACHED:
            self.clear()
        word = piece[1:]
        if word.isalpha() and word.isascii() and piece[0] == " ":
            found = self.packed(self.tokenize("Ġ" + word))
        elif len(parts := PIECES.findall(piece)) > 1:
            found = b"".join([self[part] for part in parts])
        else:
            found = b"".join([self.packed(self.tokenize(part.encode().decode("latin-1").translate(self.letters))) for part in parts])
        self[piece] = found
        return found

    @staticmethod
    def packed(tokens: list) -> bytes:
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])


class Encoder:
    """Encode texts as ``tokenizers`` does with ``add_special_tokens=False``.

    A text that holds one of the file's special tokens, and every text under a
    tokenizer that is not a plain byte-level BPE, goes to the library whole.
    With ``special_as_text`` the special tokens' strings are ordinary text.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [] if special_as_text else [t["content"] for t in spec.get("added_tokens") or []]
        before, model = spec.get("pre_tokenizer") or {}, spec["model"]
        self.plain = (before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
                      and spec.get("normalizer") is None and spec.get("truncation") is None and spec.get("padding") is None and model.get("type") == "BPE"
                      and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))
        self.ids = _PieceIds(self.tokenizer.model)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; a null or empty text has none."""
        if not text:
            return b""
        if not self.plain or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _DOUBLE_SPACE.search(text):
            pieces = _WORD_START.split(text)
        else:  # the same pieces, found faster
            pieces = text.replace(" ", "\0 ").split("\0") if "\0" not in text else _WORD_START.split(text)
        return b"".join(map(self.ids.__getitem__, pieces))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)
