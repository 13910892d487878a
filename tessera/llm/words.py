"""Hashes of the words and word windows of an Arrow column of texts.

A word is a run of bytes other than space, tab, LF, VT, FF and CR.  All
hashes are 64-bit polynomials evaluated from prefix sums, so a column is
hashed with a few array operations whatever its word count.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
# Bytes hashed at a time: bounds the eight-byte sums held per input byte.
SPAN = 1 << 20

SOLID = np.ones(256, dtype=bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


class Words(NamedTuple):
    """Words of several texts in a row.

    ``hash``, ``begin`` and ``end`` (byte range in ``data``) have an entry
    per word; the words of text ``i`` are ``first[i]`` to ``first[i + 1]``.
    """

    hash: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def range_sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values, out=out[1:], dtype=U64)
    return out


def hash_words(texts: pa.Array | pa.ChunkedArray, fold: bool = False) -> Words:
    """Hash every word of ``texts``; ``fold`` lower-cases A-Z; null texts have no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    solid = SOLID[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begin = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate(([False], solid[:-1]))))
    end = np.flatnonzero(solid & (edge[1:] | ~np.concatenate((solid[1:], [False])))) + 1
    if fold:
        data = FOLD[data]
    hashes = np.zeros(len(begin), dtype=U64)
    power = inverse = np.zeros(0, dtype=U64)
    i = 0
    while i < len(begin):
        low = begin[i]
        j = max(i + 1, int(np.searchsorted(end, low + SPAN, "right")))
        width = int(end[j - 1] - low)
        if width > len(power):
            power, inverse = (powers(b, max(width, min(SPAN, len(data)))) for b in (BYTE_BASE, pow(BYTE_BASE, -1, 1 << 64)))
        sums = range_sums((data[low:low + width].astype(U64) + U64(1)) * power[:width])
        hashes[i:j] = (sums[end[i:j] - low] - sums[begin[i:j] - low]) * inverse[begin[i:j] - low]
        i = j
    return Words(mix(hashes), begin, end, np.searchsorted(begin, offsets), data)


def hash_windows(words: Words, width: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of all windows of ``width`` words inside one text.

    With ``short``, all words of a text that has fewer are one window.
    """
    n = len(words.hash)
    size = np.minimum(np.diff(words.first), width) if short else width
    room = np.repeat(words.first[1:] - size, np.diff(words.first))
    starts = np.flatnonzero(np.arange(n) <= room)
    if not len(starts):
        return np.zeros(0, dtype=U64), starts
    ends = starts + (np.repeat(size, np.diff(words.first))[starts] if short else width)
    sums = range_sums(words.hash * powers(WORD_BASE, n))
    inverse = powers(pow(WORD_BASE, -1, 1 << 64), n)
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts


def slices(table: pa.Table | pa.RecordBatch, column: str, limit: int = 2 << 20):
    """Cut a table into runs of rows of about ``limit`` bytes in ``column``; a longer text is a run of its own."""
    size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(table[column]), 0)))
    row = 0
    while row < len(size):
        done = size[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(size, done + limit, "right")))
        yield table.slice(row, end - row)
        row = end
    pa.default_memory_pool().release_unused()
