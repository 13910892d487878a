"""Stretches of text that repeat one passage over and over.

A run is a stretch of words with period ``q`` (words ``q`` apart are equal)
that repeats its passage at least four times.  Every such run contains a
dyadic block: ``2**k`` words from a multiple of half that length, with
``q <= 2**k``, whose next occurrence lies exactly ``q`` words on.  So the next
occurrence of each block near by gives all candidate periods.

Occurrences of a block are an interval of the suffix array, which prefix
doubling yields on the way.  A wavelet tree over the array finds the next one
behind the block.  Comparing the text with itself, shifted by the period, then
extends a candidate to both sides.
"""

from __future__ import annotations

from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import U64, WORD_BASE, Words, hash_windows, hash_words, mix, powers, range_sums, slices

# A run repeats its passage this often, and has at least so many words.
REPEATS = 4
LEAST_WORDS = 6
# Words of the shortest blocks, which find the periods up to their own length.
BLOCK = 4


class WaveletTree:
    """Answers range-successor queries over an array of numbers from 0 to below its length."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(len(values).bit_length() - 1, -1, -1):
            high = values >> bit & 1 == 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(~high)))))
            values = np.concatenate((values[~high], values[high]))

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values at the places ``low`` to ``high`` are less than ``limit``."""
        total = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            one = limit >> bit & 1 == 1
            a, b = zeros[low], zeros[high]
            total += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return total

    def smallest(self, low: np.ndarray, high: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The value that ``number`` others at the places ``low`` to ``high`` precede."""
        value = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = number >= b - a
            number = np.where(one, number - (b - a), number)
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


class Blocks(NamedTuple):
    """Blocks that occur again: first word, length, and their interval of the suffix array."""

    start: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


def repeated_suffixes(words: Words) -> tuple[np.ndarray, Blocks]:
    """The suffix array of all places whose next words occur again in their text, and the repeated blocks.

    Suffixes that share no ``BLOCK`` words with another of their text are left out.
    """
    first = np.repeat(words.first[:-1], np.diff(words.first))
    end = np.repeat(words.first[1:], np.diff(words.first))
    keys, starts = hash_windows(words, BLOCK)
    # Each text has hashes of its own, so that only its own places are compared.
    keys = mix(keys + first[starts].astype(U64))
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    many = np.diff(np.flatnonzero(np.append(new, True)))
    again = np.repeat(many > 1, many)
    suffixes, many = starts[order[again]], many[many > 1]
    # Places are told apart by the first entry of their group; all others have numbers of their own.
    n = len(first)
    rank = np.arange(n) + n
    low = np.repeat(np.cumsum(many) - many, many)
    rank[suffixes] = low
    found, size, open_ = [], BLOCK, np.arange(len(suffixes))
    while len(open_):
        at, own = suffixes[open_], low[open_]
        high = own + np.repeat(many, many)
        chosen = (at - first[at]) % (size // 2) == 0
        found.append((at[chosen], np.full(chosen.sum(), size), own[chosen], high[chosen]))
        # Order each group by what follows; what would pass the end of the text is unlike all else.
        follows = at + size
        inside = follows + size <= end[at]
        second = np.where(inside, rank[np.minimum(follows, n - 1)], 2 * n + at)
        sort = np.lexsort((second, own))
        suffixes[open_] = at = at[sort]
        second = second[sort]
        cut = np.ones(len(at), dtype=bool)
        cut[1:] = (second[1:] != second[:-1]) | (own[1:] != own[:-1])
        begin = np.flatnonzero(cut)
        many = np.diff(np.append(begin, len(at)))
        low[open_] = np.repeat(open_[begin], many)
        rank[at] = np.where(np.repeat(many > 1, many), low[open_], n + at)
        open_, many, size = open_[np.repeat(many > 1, many)], many[many > 1], size * 2
    columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * 4
    return suffixes, Blocks(*map(np.concatenate, columns))


def shared_length(sums: np.ndarray, power: np.ndarray, a: np.ndarray, shift: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from place ``a`` on (``step`` 1) or before it (-1) equal those ``shift`` words later, up to ``room``."""
    low, high = np.zeros_like(room), room.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        left, right = (a, a + middle) if step > 0 else (a - middle, a)
        equal = (sums[right] - sums[left]) * power[shift] == sums[right + shift] - sums[left + shift]
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def find_runs(words: Words) -> np.ndarray:
    """``(first word, length, period)`` of every run, in the order of the words and then of periods."""
    suffixes, blocks = repeated_suffixes(words)
    places = np.sort(suffixes)
    tree = WaveletTree(np.searchsorted(places, suffixes))
    limit = np.searchsorted(places, blocks.start) + 1
    before = tree.below(blocks.low, blocks.high, limit)
    more = np.flatnonzero(before < blocks.high - blocks.low)
    low, high, before, start, size = (x[more] for x in (blocks.low, blocks.high, before, blocks.start, blocks.size))
    period = places[tree.smallest(low, high, before)] - start
    near = (period <= size) & ((size == BLOCK) | (2 * period > size))
    start, period = start[near], period[near]
    n = len(words.hash)
    power = powers(WORD_BASE, n + 1)
    sums = range_sums(words.hash * power[:n])
    text = np.searchsorted(words.first, start, "right") - 1
    ahead = shared_length(sums, power, start, period, words.first[text + 1] - start - period, 1)
    back = shared_length(sums, power, start, period, start - words.first[text], -1)
    runs = np.stack([start - back, back + ahead + period, period], axis=1)
    long = runs[:, 1] >= np.maximum(LEAST_WORDS, REPEATS * runs[:, 2])
    runs = np.unique(runs[long][:, [0, 2, 1]], axis=0)
    return runs[:, [0, 2, 1]]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text of ``docs (doc_id, text)`` and keep one passage of each.

    Returns one row per input row: ``doc_id``, ``runs`` (an array of first
    word, length and period in words, by start and period) and ``text``, the
    words joined by one space without those that any run holds after its
    first period.  A null text is empty; rows keep a null ``doc_id``.  Texts
    are searched whole, each in one task, and nothing is shuffled.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def search(batches):
        for batch in batches:
            for rows in slices(batch, "text"):
                words = hash_words(rows["text"])
                runs = find_runs(words)
                change = np.zeros(len(words.hash) + 1, dtype=np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(change[:-1]) == 0
                text = np.searchsorted(words.first, runs[:, 0], "right") - 1
                texts = []
                for a, b, own in zip(words.first, words.first[1:], rows["text"].cast(pa.binary()).to_pylist()):
                    own = (own or b"").split()
                    texts.append(b" ".join(own if kept[a:b].all() else compress(own, kept[a:b].tolist())))
                spans = pa.StructArray.from_arrays([pa.array(runs[:, 0] - words.first[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                                   ["start", "length", "period"])
                ends = np.searchsorted(text, np.arange(len(rows) + 1))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {doc_type}, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period; without runs its columns are null.
    """
    found = collapse_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    length = -F.col("longest.shorter")
    return found.select("doc_id", "n_runs", "longest.start", length.alias("length"), "longest.period",
                        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
