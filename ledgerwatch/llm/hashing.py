"""Hashing the words of Arrow text columns with whole-array arithmetic.

A token is a run of letters, digits, underscores and non-ASCII characters, or a
run of ASCII punctuation.  Its hash is a polynomial over its bytes modulo 2^64,
read off one running sum, so that no token is ever handled alone in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_CLASS = np.full(256, 2, np.uint8)
_CLASS[[*b" \t\n\x0b\x0c\r"]] = 0
_CLASS[[*b"0123456789_ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = 1
_CLASS[128:] = 1


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, base, np.uint64), dtype=np.uint64)])


class _Tables:
    """Powers of the base and of its inverse, kept between batches and made longer on demand."""

    size = 0
    up = down = np.empty(0, np.uint64)

    @classmethod
    def of(cls, n: int) -> type[_Tables]:
        if n > cls.size:
            cls.size = max(n, BLOCK_BYTES)
            cls.up, cls.down = _powers(_BASE, cls.size), _powers(_INVERSE, cls.size)
        return cls


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_slices(column: pa.Array, most_bytes: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``most_bytes``; a longer text stands alone."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + most_bytes, "right")) - 1)
        yield i, column.slice(i, j - i)
        i = j


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens of a large_string column in order, and the row of each; null texts have none."""
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or ends[-1] == ends[0]:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    offsets = ends - ends[0]
    kind = _CLASS[data]
    begins = np.empty(len(data), bool)
    begins[0] = True
    np.not_equal(kind[1:], kind[:-1], out=begins[1:])
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(data))
    real = kind[start] != 0
    start, end = start[real], end[real]
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + BLOCK_BYTES, "right")))
        part = data[base:end[j - 1]]
        t = _Tables.of(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * t.up[:len(part)], out=sums[1:])
        out[i:j] = (sums[end[i:j] - base] - sums[start[i:j] - base]) * t.down[start[i:j] - base]
        i = j
    return mix(out), np.searchsorted(offsets, start, "right") - 1


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that ``token_hashes`` gives these single tokens."""
    hashes, rows = token_hashes(pa.array(words, pa.large_string()))
    if len(rows) != len(words) or (rows != np.arange(len(words))).any():
        raise ValueError("each word must be one token")
    return hashes
