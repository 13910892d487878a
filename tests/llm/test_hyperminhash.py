"""Near duplicates by compressed minimum hashes against all pairs of sets."""

import os
import random
from collections import Counter

import numpy as np

from tessera.llm import hyperminhash
from tessera.llm.hyperminhash import BUCKETS, chance_agreement, document_duplicates, near_duplicates, registers
from test_ngram_join import expected


def result(df):
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in df.collect())
    return Counter((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


def test_registers_agree_as_often_as_sets_overlap():
    rnd = np.random.default_rng(4)
    for size, shared in ((7, 6), (40, 36), (2000, 1000), (5000, 0)):
        found, chance = [], []
        for _ in range(60):
            items = rnd.integers(0, 1 << 63, 2 * size - shared, dtype=np.uint64)
            a, b = registers([items[:size], items[size - shared:]])
            found.append((a == b).mean())
            chance.append(chance_agreement(np.array([size]), np.array([size]))[0])
        jaccard = shared / (2 * size - shared)
        assert abs((np.mean(found) - np.mean(chance)) / (1 - np.mean(chance)) - jaccard) < 0.02
    assert not registers([np.zeros(0, np.uint64)]).any() and registers([np.array([9], np.uint64)]).shape == (1, BUCKETS)


def test_edited_copies_and_odd_texts(spark):
    rnd = random.Random(6)
    rows = []
    for _ in range(12):
        words = [rnd.choice("abcdefghijklmnop") for _ in range(rnd.choice((8, 40, 120)))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = rnd.choice("xyz")
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n "), (903, "One two"), (904, "one\ttwo"), (905, "one two three"), (906, "long " * 30_000), (907, None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, vertex int, digest string")
    assert result(near_duplicates(docs)) == expected(rows, percent=85)


def test_copies_edited_apart_are_not_all_compared(spark, monkeypatch):
    rnd = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 301):
        copy = list(base)
        for place in rnd.sample(range(5, 145), 5):
            copy[place] = f"edit{rnd.random()}"
        rows.append((i, " ".join(copy)))
    # One word more than an earlier copy, so the two are linked with each other only.
    rows += [(1000 + i, rows[i][1] + " more") for i in range(1, 11)]
    compared = []
    likely = hyperminhash.likely
    monkeypatch.setattr(hyperminhash, "likely", lambda pairs, *rest: compared.append(pairs.count()) or likely(pairs, *rest))
    assert result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows, percent=85)
    assert sum(compared) < 10 * len(rows)


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "q r s t u v"), (1, "q r s t u v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(near_duplicates(docs)) == Counter([(None, 2, None), (1, 2, 1), (1, 2, 1), (2, 2, 1), (1, 2, 1)])
    assert near_duplicates(docs.limit(0)).collect() == []


def test_documents(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text").collect()]
    got = result(document_duplicates(spark, data_dir))
    assert got == expected(rows, percent=85) and any(r[0] != r[2] for r in got)
