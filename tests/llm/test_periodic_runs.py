"""Periodic runs against a direct search for every period."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from tessera.llm.periodic_runs import WaveletTree, collapse_runs, find_runs, run_report
from tessera.llm.words import hash_words


def runs_of(words):
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and not any(a <= i and i + (j - i + q) <= a + b and q % p == 0 for (a, p), b in found.items()):
                found[i, q] = j - i + q
            i = j + 1
    return sorted((a, length, q) for (a, q), length in found.items())


def collapsed(words, runs):
    gone = {i for a, length, q in runs for i in range(a + q, a + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(seed, count):
    """Random words with repeated passages, passages inside passages, and near misses."""
    rnd = random.Random(seed)
    for _ in range(count):
        letters, words = rnd.choice(("a", "ab", "abc", "abcdefgh")), []
        while len(words) < rnd.choice((5, 40, 200)):
            passage = rnd.choices(letters, k=rnd.choice((1, 2, 3, 4, 5, 7, 8, 9, 16, 17, 30)))
            words += passage * rnd.choice((1, 2, 3, 4, 5, 9)) + passage[:rnd.randrange(len(passage) + 1)]
        yield words


def test_runs_of_many_texts():
    texts = [*made_up_texts(1, 600), [], ["a"] * 5, ["a"] * 6, ["a"] * 5000, list("ab") * 4, list("abcde") * 400 + ["x"]]
    words = hash_words(pa.array(map(" ".join, texts), pa.string()))
    got = {}
    for start, length, period in find_runs(words).tolist():
        text = int(np.searchsorted(words.first, start, "right")) - 1
        got.setdefault(text, []).append((start - int(words.first[text]), length, period))
    for i, text in enumerate(texts):
        assert got.get(i, []) == runs_of(text)


def test_range_successors():
    rnd = np.random.default_rng(2)
    values = rnd.permutation(300)
    low = rnd.integers(0, 300, 2000)
    high = np.minimum(300, low + rnd.integers(1, 60, 2000))
    limit = rnd.integers(0, 301, 2000)
    tree = WaveletTree(values)
    before = tree.below(low, high, limit)
    more = before < high - low
    found = tree.smallest(low[more], high[more], before[more])
    assert [sorted(v for v in values[a:b] if v >= x)[:1] for a, b, x in zip(low, high, limit)] == [
        [x] if x is not None else [] for x in np.where(more, np.cumsum(more) - 1, -1).tolist() for x in [int(found[x]) if x >= 0 else None]]


def test_report_of_odd_rows(spark):
    rows = [(1, None), (2, " \n"), (None, "b " * 7), (3, "x " + "é 漢 " * 4 + "y"), (3, "x " + "é 漢 " * 4 + "y"), (4, "one  two\tthree"),
            (5, "go on " * 60_000)] + [(10 + i, " ".join(words)) for i, words in enumerate(made_up_texts(3, 60))]
    docs = spark.createDataFrame([(*r, "r") for r in rows], "doc_id long, text string, runs string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text in rows:
        words = (text or "").split()
        runs = [(0, 120_000, 2)] if doc_id == 5 else runs_of(words)
        top = min(((-length, a, q) for a, length, q in runs), default=None)
        want.append((doc_id, len(runs), *((top[1], -top[0], top[2], 1000 * -top[0] // top[2]) if top else [None] * 4),
                     sha("".join(f"{a},{length},{q}\n" for a, length, q in runs)), sha(collapsed(words, runs))))
    assert sorted(map(str, map(tuple, run_report(docs).collect()))) == sorted(map(str, want))
    assert collapse_runs(docs.limit(0)).collect() == []
