"""Benchmark passages in documents against a search with plain edit distances."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm.decontamination import Index, benchmark_leaks, best_match, find_benchmark_passages


def edits_within(item, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        new = [i]
        for j, y in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_best_match_is_the_edit_distance():
    rnd = np.random.default_rng(1)
    for _ in range(100):
        item, text = rnd.integers(0, 4, rnd.integers(1, 9)), rnd.integers(0, 4, rnd.integers(0, 14))
        edits, first, end = best_match(item, text)
        assert edits == edits_within(item, text) == edits_within(item, text[first:end])


def test_edited_passages_and_odd_rows(spark):
    # Passages and documents are made up for the test.
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 6)))
    items = [(i, [word() for _ in range(rnd.randint(10, 60))]) for i in range(30)]
    docs, want = [], set()
    for i in range(300):
        text = [word() for _ in range(rnd.randint(0, 80))]
        if i % 3 == 0:
            item, passage = rnd.choice(items)
            passage = list(passage)
            for _ in range(rnd.randint(0, len(passage) // 6)):
                passage[rnd.randrange(len(passage))] = word()
            text[len(text) // 2:len(text) // 2] = passage
            want.add((i, item))
        docs.append((i, " ".join(text)))
    docs += [(900, None), (901, ""), (None, " ".join(items[0][1]).upper()), (902, "x " * 60_000 + " ".join(items[1][1]))]
    want |= {(None, 0), (902, 1), (902, 52)}
    bench = [(i, " ".join(w)) for i, w in items] + [(50, None), (51, ""), (52, "x x"), (None, None)]
    got = {(r.doc_id, r.item_id) for r in find_benchmark_passages(
        spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, item_id int"),
        spark.createDataFrame([(*b, 7) for b in bench], "item_id long, text string, doc_id int")).collect()}
    assert got <= want and len(got) >= 0.98 * len(want)


def test_every_passage_within_the_edits_is_found(spark):
    # Items of every length and their edited passages are made up for the test.
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(3))
    items = [[word() for _ in range(1 + i % 40)] for i in range(200)]
    docs = []
    for item in items:
        for edits in {0, len(item) // 5, len(item) // 5 + 1}:
            passage = list(item)
            for _ in range(edits):
                at = rnd.randrange(len(passage) + 1)
                passage[at:at + rnd.randint(0, 1)] = [word()] * rnd.randint(0, 1)
            docs.append([word() for _ in range(rnd.randint(0, 9))] + passage + [word() for _ in range(rnd.randint(0, 9))])
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{name} long, text string")
    for least in (1, 8):
        want = {(d, i, edits) for d, text in enumerate(docs) for i, item in enumerate(items)
                if len(item) >= least and set(item) & set(text) and (edits := edits_within(item, text)) <= len(item) // 5}
        found = find_benchmark_passages(frame(docs, "doc_id"), frame(items, "item_id"), min_words=least).collect()
        assert {(r.doc_id, r.item_id, r.edits) for r in found} == want and len(found) == len(want) > 300
        assert all(edits_within(items[r.item_id], docs[r.doc_id][r.first_word:r.end_word]) == r.edits for r in found)


@pytest.mark.parametrize("words", [1, 4, 5, 9, 10, 14, 15, 20, 33, 60])
def test_recall_by_length_and_edits(words):
    # Items and edited passages are made up for the test.
    rnd = random.Random(words)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(3))
    items = [[word() for _ in range(words)] for _ in range(20)]
    index = Index(list(range(20)), list(map(" ".join, items)), 0.2, 1)
    for edits in range(words // 5 + 1):
        texts = []
        for item in items * 3:
            passage = list(item)
            for _ in range(edits):
                at = rnd.randrange(len(passage))
                passage[at:at + rnd.randint(0, 1)] = [word()] * rnd.randint(0, 1)
            texts.append(" ".join([word(), word()] + passage + [word()]))
        found = {(m[0], m[1]) for m in index.matches(pa.array(texts))}
        caught = sum((row, row % 20) in found for row in range(60))
        assert caught == 60 if edits == 0 else caught >= 59


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, bench).collect() == []
    assert find_benchmark_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []


def test_verbatim_passages_of_the_tables(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).collect()
    items = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")).collect()
    want = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in (d.text or "")}
    got = benchmark_leaks(spark, data_dir).collect()
    # Junk glued to the last word of a passage counts as an edit.
    assert want and {(r.doc_id, r.item_id) for r in got if r.edits <= 1} >= want
    assert {(r.doc_id, r.item_id) for r in got} == want
