"""Groups of similar documents against all pairs of sets."""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.ngram_join import document_groups, similar_groups


def expected(rows, width=5, percent=75):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = {d: d for d, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = {}
    for i, s in enumerate(sets):
        for g in s:
            holders.setdefault(g, []).append(i)
    near = {(a, b) for s in holders.values() for a in s for b in s if a < b} if len(rows) < 2000 else ()
    for a, b in near:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(rows[a][0]), find(rows[b][0])))
            root[y] = x
    return Counter((d, len(s), find(d)) for (d, _), s in zip(rows, sets))


def result(df):
    return Counter(tuple(r) for r in df.collect())


def test_edited_copies_and_odd_texts(spark):
    rnd = random.Random(3)
    rows = []
    for base in range(12):
        words = [rnd.choice("abcdefghijklmnop") for _ in range(rnd.choice((8, 40, 120)))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rnd.randint(0, 4)):
                copy[rnd.randrange(len(copy))] = rnd.choice("xyz")
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n "), (903, "One two"), (904, "one\ttwo"), (905, "one two three"), (906, "long " * 30_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, part int, id string")
    assert result(similar_groups(docs)) == expected(rows)


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "q r s t u v")]
    got = result(similar_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == Counter([(None, 2, None), (1, 2, 1), (1, 2, 1), (2, 2, 2)])


def test_texts_that_share_an_id_keep_their_own_links(spark):
    words = [[f"{c}{i}" for i in range(40)] for c in "pq"]
    near = lambda k: " ".join(words[k][:-1])
    rows = [(5, " ".join(words[0])), (5, " ".join(words[1])), (3, near(0)), (4, near(1)), (6, "r s t u v w")]
    got = result(similar_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == Counter([(5, 36, 3), (5, 36, 4), (3, 35, 3), (4, 35, 4), (6, 2, 6)])


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_documents(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text").collect()]
    got = result(document_groups(spark, data_dir))
    assert got == expected(rows) and any(r[0] != r[2] for r in got)


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 200)] + [(500, i) for i in range(501, 560)] + [(600, 600)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(201)}, **{i: 500 for i in range(500, 560)}}


def test_pages_of_one_template_are_not_paired(spark):
    # Made-up pages: a long common passage and too many words of their own to be alike; all pairs would take minutes.
    own = [F.concat(F.lit(f" w{k}x"), F.col("id")) for k in range(4)]
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat(F.lit(" ".join(f"t{i}" for i in range(20))), *own).alias("text"))
    assert similar_groups(docs).where("doc_id != component_id or n_shingles != 20").isEmpty()
