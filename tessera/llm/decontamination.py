"""Passages of a benchmark inside documents, allowing for edits.

A random walk reads a passage word by word and at each step moves on or stays,
as a hash of the word at hand decides.  Walks over two versions of a passage
soon read the same words at the same steps again after an edit, so few edits
leave few differing steps.  Each of many walks samples some of its steps; a
window of a document, about as long as an item, is a candidate if any walk
samples the same words from both.  Half of the walks start at the last word and run
backwards, so edits near one end leave the other.  The exact edit distance in
words decides between the item and the best run of words there.

Most of a corpus is never walked: a passage within the allowed edits keeps a
known number of runs of words that some item holds, so only windows with that
many are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.words import Words, hash_windows, hash_words, mix, slices
from tessera.plans.tables import table

U64 = np.uint64
# Words of a run; items of which edits may leave no such run are found by shorter ones.
RUN_WORDS = 3
# Walks in each direction, and the steps that each compares.
WALKS = 16
SAMPLES = 3
# Which steps: parts of the window's length.
SHARES = np.random.default_rng(7).random((WALKS, SAMPLES))
# Words read by the walks held at a time.
WALK_CELLS = 1 << 21
# Benchmark text held by a task at a time; larger benchmarks take several passes.
BLOCK_BYTES = 4 << 20
FILTER_BITS = 22


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between ``item`` and a run of ``text``, and that run."""
    def last_row(a, b, free):
        steps = np.arange(len(b) + 1)
        row = np.zeros_like(steps) if free else steps
        for i, x in enumerate(a, 1):
            nxt = np.minimum(row + 1, np.concatenate(([i], row[:-1] + (b != x))))
            row = np.minimum.accumulate(nxt - steps) + steps
        return row

    row = last_row(item, text, free=True)
    end = int(row.argmin())
    back = last_row(item[::-1], text[:end][::-1], free=False)
    return int(row[end]), end - int(back.argmin()), end


def walk_keys(words: np.ndarray, start: np.ndarray, stop: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hashes of the words that each walk samples from windows of ``length`` words, as ``(walk, window)``.

    A window begins at ``start``; its text ends at ``stop``, where walks read nothing more.
    """
    keys = np.empty((WALKS, len(start)), dtype=U64)
    walk = np.arange(WALKS)[:, None]
    words = np.append(words, U64(0))
    size = np.frexp(length.astype(np.float64))[1]
    for bits in np.unique(size).tolist():
        own = np.flatnonzero(size == bits)
        room = max(1, WALK_CELLS // (WALKS << bits))
        for part in (own[i:i + room] for i in range(0, len(own), room)):
            begin, first, window = np.unique(start[part], return_index=True, return_inverse=True)
            end = stop[part][first]
            steps = int(length[part].max())
            at = np.repeat(begin[None], WALKS, axis=0)
            read = np.empty((steps, *at.shape), dtype=U64)
            for step in range(steps):
                read[step] = np.where(at < end, words[np.minimum(at, end)], U64(0))
                turn = mix((step * WALKS + walk + 1).astype(U64)) | U64(1)
                at += (read[step] * turn >> U64(63)).astype(np.int64)
            key = np.broadcast_to(length[part].astype(U64), (WALKS, len(part))) + (walk.astype(U64) << U64(32))
            for share in SHARES.T:
                key = mix(key * U64(3) + read[(share[:, None] * length[part]).astype(np.int64), walk, window])
            keys[:, part] = key
    return keys


def window_length(size: np.ndarray) -> np.ndarray:
    """Words of the windows compared with an item: its own number, cut to three binary digits.

    Items of similar length share windows, so each is walked for few lengths.
    """
    unit = np.maximum(np.frexp(size.astype(np.float64))[1] - 3, 0)
    return size >> unit << unit


def marked(keys: np.ndarray) -> np.ndarray:
    marks = np.zeros(1 << FILTER_BITS, dtype=bool)
    marks[keys & U64(len(marks) - 1)] = True
    return marks


class Index:
    """Sampled walks over a block of benchmark items."""

    def __init__(self, ids: list, texts: list, max_edits: float, min_words: int):
        words = hash_words(pa.array(texts, pa.string()), fold=True)
        size = np.diff(words.first)
        self.ids = ids
        self.items = [words.hash[a:b] for a, b in zip(words.first, words.first[1:])]
        self.size, self.length = size, window_length(size)
        self.allowed = (max_edits * size).astype(np.int64)
        searched = np.flatnonzero(size >= max(1, min_words))
        # Each edit changes at most as many runs as a run has words; the others stay.
        left = lambda width: size - width + 1 - width * self.allowed
        width = np.ones(len(size), dtype=np.int64)
        for w in range(2, RUN_WORDS + 1):
            width[left(w) > 0] = w
        self.runs = []
        for w in np.unique(width[searched]).tolist():
            keys, starts = hash_windows(words, w)
            own = np.isin(np.searchsorted(words.first, starts, "right") - 1, searched[width[searched] == w])
            # Of each window length: the runs that stay, and the words that a passage may have.
            of = searched[width[searched] == w]
            alike = [of[self.length[of] == n] for n in np.unique(self.length[of])]
            kinds = [(int(self.length[i[0]]), max(1, int(left(w)[i].min())), int((size + self.allowed)[i].max())) for i in alike]
            self.runs.append((w, marked(keys[own]), kinds))
        self.walks = []
        for order, (hashes, first) in zip((searched, len(size) - 1 - searched), self.directions(words)):
            keys = walk_keys(hashes, first[order], first[order + 1], self.length[searched]).ravel()
            by_key = np.argsort(keys, kind="stable")
            self.walks.append((keys[by_key], np.tile(searched, WALKS)[by_key], marked(keys)))

    @staticmethod
    def directions(words: Words):
        """Words and the first word of each text, read forwards and backwards."""
        return (words.hash, words.first), (words.hash[::-1], len(words.hash) - words.first[::-1])

    def windows(self, words: Words) -> list[tuple[np.ndarray, ...]]:
        """``(start, end of the text, length)`` of windows that hold enough runs of items, for both directions."""
        found = [[], []]
        n = len(words.hash)
        for width, marks, kinds in self.runs:
            keys, starts = hash_windows(words, width)
            hits = starts[marks[keys & U64(len(marks) - 1)]]
            least, reach = min(k[1] for k in kinds), max(k[2] for k in kinds)
            if len(hits) < least:
                continue
            for side, (own, (_, first)) in enumerate(zip((hits, n - width - hits), self.directions(words))):
                runs = np.zeros(n + 1, dtype=np.int32)
                runs[own + 1] = 1
                runs = np.cumsum(runs, dtype=np.int32)
                ahead = np.concatenate((runs[min(reach, n):], np.full(min(reach, n), runs[-1])))[:n]
                start = np.flatnonzero(ahead - runs[:n] >= least)
                end = first[np.searchsorted(first, start, "right")]
                for length, needed, longest in kinds:
                    # A run that crosses into the next text is no run, so counting may stop at either end.
                    enough = runs[np.minimum(start + longest, end)] - runs[start] >= needed
                    found[side].append((start[enough], end[enough], np.full(int(enough.sum()), length)))
        return [tuple(map(np.concatenate, zip(*f))) if f else () for f in found]

    def candidates(self, words: Words) -> np.ndarray:
        """``(row, item, first word, end word)`` of the parts of texts of which a walk samples the words of an item."""
        n = len(words.hash)
        spans = [np.zeros((0, 4), dtype=np.int64)]
        for side, (windows, (hashes, _), (known, owner, marks)) in enumerate(zip(self.windows(words), self.directions(words), self.walks)):
            if not windows:
                continue
            start, stop, length = windows
            keys = walk_keys(hashes, start, stop, length)
            walk, window = np.nonzero(marks[keys & U64(len(marks) - 1)])
            keys = keys[walk, window]
            low, high = (np.searchsorted(known, keys, s) for s in ("left", "right"))
            many = high - low
            item = owner[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
            at = np.repeat(start[window], many)
            slack = self.allowed[item]
            row = np.searchsorted(words.first, n - 1 - at if side else at, "right") - 1
            begin, end = at - slack, at + self.size[item] + 2 * slack
            if side:
                begin, end = n - end, n - begin
            spans.append(np.stack([row, item, np.maximum(begin, words.first[row]), np.minimum(end, words.first[row + 1])], axis=1))
        spans = np.concatenate(spans)
        row, item, low, high = spans[np.lexsort((spans[:, 2], spans[:, 1], spans[:, 0]))].T
        # Spans of one item and row that touch are searched once.
        new = np.ones(len(row), dtype=bool)
        new[1:] = (item[1:] != item[:-1]) | (row[1:] != row[:-1]) | (low[1:] > high[:-1])
        first = np.flatnonzero(new)
        return np.stack([row[first], item[first], low[first], np.maximum.reduceat(high, first) if len(first) else high], axis=1)

    def matches(self, texts):
        """``(row, item, edits, first word, end word, words of the item)`` of the best match of each item in each text."""
        words = hash_words(texts, fold=True)
        best = {}
        for row, i, low, high in self.candidates(words).tolist():
            edits, first, end = best_match(self.items[i], words.hash[low:high])
            if edits <= self.allowed[i]:
                skipped = low - int(words.first[row])
                match = (edits, skipped + first, skipped + end)
                best[row, i] = min(best.get((row, i), match), match)
        return [(row, self.ids[i], *match, len(self.items[i])) for (row, i), match in sorted(best.items())]


def item_blocks(benchmark: DataFrame):
    """Broadcast the items with a text in blocks of about ``BLOCK_BYTES``, one after the other."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield items.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 1) -> DataFrame:
    """Benchmark items that occur in documents with at most ``max_edits`` word edits per item word.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; case of A-Z is ignored.  Returns a row per document row and
    item: ``doc_id``, ``item_id``, ``edits``, ``first_word`` and ``end_word`` of
    the best match, and ``item_words``.  An item of a few words may be an
    ordinary phrase; its length lets the caller decide, and items of fewer
    than ``min_words`` words are not searched.  Null and empty texts match
    nothing.  ``max_edits`` is below 1.  Repeated rows give repeated matches.
    Verbatim passages are always found; of passages with as many edits as
    allowed, more than 99 in 100 are, whatever their length.
    """
    types = [df.schema[c].dataType for df, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = "doc_id {}, item_id {}, edits long, first_word long, end_word long, item_words long".format(*(t.simpleString() for t in types))
    item_type = to_arrow_type(types[1])

    def search(held) -> DataFrame:
        def run(batches):
            index = Index(*held.value, max_edits, min_words)
            for batch in batches:
                for part in slices(batch, "text"):
                    found = index.matches(part["text"])
                    row, item, *rest = zip(*found) if found else [()] * 6
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(row, pa.int64())), pa.array(item, item_type), *(pa.array(x, pa.int64()) for x in rest)],
                        names=["doc_id", "item_id", "edits", "first_word", "end_word", "item_words"])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, map(search, item_blocks(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 8) -> DataFrame:
    """``docs`` without the rows in which ``find_benchmark_passages`` finds an item, without a shuffle.

    Items of fewer than ``min_words`` words are ordinary phrases and drop nothing.
    """
    def keep(rows: DataFrame, held) -> DataFrame:
        def run(batches):
            index = Index(*held.value, max_edits, min_words)
            for batch in batches:
                for part in slices(batch, "text"):
                    clean = np.ones(len(part), dtype=bool)
                    clean[[m[0] for m in index.matches(part["text"])]] = False
                    yield part.filter(pa.array(clean))

        return rows.mapInArrow(run, rows.schema)

    return reduce(keep, item_blocks(benchmark), docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and where it stands."""
    return find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
