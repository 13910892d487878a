"""Repeated passages against a plain search over all windows."""

import hashlib
import os
import random
from collections import Counter

from tessera.llm.substring_dedup import remove_repeated_passages, repeated_passages_removed


def expected(rows, width):
    words = [(t or "").encode().split() for _, t in rows]
    count = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - width + 1):
            if count[tuple(w[i:i + width])] > 1:
                gone.update(range(i, i + width))
        out.append((doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return Counter(out)


def test_small_rows_with_odd_cases(spark):
    rnd = random.Random(5)
    passage = " ".join(rnd.choice("abcdefgh") for _ in range(12))
    rows = [(i, " ".join(rnd.choice("abcd") for _ in range(rnd.randint(0, 30)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \t\n"), (103, "é x  y\x1cz"), (None, passage), (104, f"x {passage}\n{passage} y"),
             (105, "same row " * 9), (105, "same row " * 9), (106, "word " * 50_000)]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, part string")
    got = remove_repeated_passages(docs, 4).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == expected(rows, 4)
    for r in got:
        assert sum(x.end - x.first for x in r.removed) == r.n_removed
        assert all(a.end < b.first for a, b in zip(r.removed, r.removed[1:]))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_documents(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text").collect()]
    want = Counter((d, n, g, hashlib.sha256(t.encode()).hexdigest()) for (d, n, g, t), k in expected(rows, 35).items() for _ in range(k))
    got = Counter(tuple(r)[:4] for r in repeated_passages_removed(spark, data_dir).collect())
    assert got == want and any(r[2] for r in got)
