"""Held-out accuracy and odd rows of the toxicity scores."""

import os
import random
import zlib

from pyspark.sql import functions as F

from tessera.llm.toxicity import document_toxicity, score_toxicity


def test_unseen_misspellings_and_odd_rows(spark):
    # The words and labels are made up for the test.
    rnd = random.Random(2)
    plain = ["stone", "river", "cloud", "paper", "window", "garden", "letter", "music"]
    rows, labels = [], []
    for i in range(400):
        bad = i % 2
        words = [rnd.choice(plain) for _ in range(rnd.randint(3, 40))]
        if bad:
            words[rnd.randrange(len(words))] = "grumblefink" + rnd.choice(["", "s", "er", "ing", "ly"])
        rows.append((i, " ".join(words)))
        labels.append((i, bad))
    rows += [(1000, "stone grumblefinkest river"), (1001, "stone river"), (1002, None), (1003, ""), (None, "paper"), (1001, "stone river"),
             (1004, "cloud " * 40_000 + "grumblefinky " + "cloud " * 40_000)]
    docs = spark.createDataFrame([(*r, 1, "en") for r in rows], "doc_id long, text string, toxic int, lang string")
    marks = spark.createDataFrame(labels + [(None, 1), (5, None), (3000, 0)], "doc_id long, toxic int")
    # Labels of documents that are not at hand change nothing.
    marks = marks.unionByName(spark.range(10_000, 500_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic")))
    got = [(r.doc_id, r.predicted) for r in score_toxicity(docs, marks).collect() if r.doc_id is None or r.doc_id >= 1000]
    assert sorted(got, key=str) == sorted([(1000, 1), (1001, 0), (1001, 0), (1002, 0), (1003, 0), (None, 0), (1004, 1)], key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    marks = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(none, marks).collect() == []
    one = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    assert [r.predicted for r in score_toxicity(one, marks).collect()] == [0]
