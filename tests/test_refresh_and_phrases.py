"""Table refreshes and phrase mining against plain-Python versions of their rules."""

import csv
import os
import re
from collections import Counter

from tessera.operators import text
from tessera.operators.enrollment import replace_by_key
from tessera.operators.text import frequent_phrases, refresh_index
from tessera.plans import corpus, enrollment
from tessera.plans.tables import gathered


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def phrases_of(texts, least):
    docs, places = Counter(), Counter()
    for text in texts:
        own = [" ".join(words[i:i + k]) for line in re.split("\r\n|\r|\n", text.lower()) for words in [re.findall("[^ \t\n\r\f]+", line)]
               for k in range(2, 6) for i in range(len(words) - k + 1)]
        places.update(own)
        docs.update(set(own))
    kept = {p: n for p, n in docs.items() if n >= least}
    fragments = {(part, n) for p, n in kept.items() if p.count(" ") > 1 for part in (p.rsplit(" ", 1)[0], p.split(" ", 1)[1])}
    return {(p, p.count(" ") + 1, n, places[p]) for p, n in kept.items() if (p, n) not in fragments}


def test_frequent_phrases(spark, folder):
    texts = [r.text for r in read(spark, folder, "articles").collect()]
    got = [tuple(r) for r in corpus.frequent_phrases_build(spark, folder).collect()]
    assert len(got) == len(set(got)) > 0 and set(got) == phrases_of(texts, 5)


def test_phrases_of_small_texts(spark):
    texts = ["a b c d e f\nA B", "x a b c d e f", "a b\ra b", "", " \n", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in frequent_phrases(docs, 2).collect()} == phrases_of(texts, 2)
    assert frequent_phrases(docs.limit(0), 2).collect() == []


def test_each_place_sends_one_phrase(spark, monkeypatch):
    # Made-up words with control characters, which sort before a space.
    texts = ["a b c d e f a b c d", "a b\x01 c d e\na b", "a b c\x0b d e f\na b c"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = [r.phrase for r in text._phrase_places(docs, 5).collect()]
    assert len(places) == 3 * (9 + 5 + 7) and max(p.count(" ") for p in places) == 4
    monkeypatch.setattr(text, "PHRASE_TASK_BYTES", 4)
    for least in (1, 3, 6):
        assert Counter(map(tuple, frequent_phrases(docs, least).collect())) == Counter(phrases_of(texts, least))


def test_refreshing_an_index_twice_changes_nothing(spark):
    old = spark.createDataFrame([(0, 1, "gone"), (0, 2, "kept"), (0, 2, "kept"), (0, 3, "gone")], "pos int, doc_id long, word string")
    docs = spark.createDataFrame([(1, "new (words)\nhere"), (3, "  ")], "doc_id long, text string")
    once = refresh_index(old, docs)
    assert sorted(map(tuple, once.collect())) == [(0, 1, "here"), (0, 1, "new"), (0, 2, "kept"), (0, 2, "kept"), (1, 1, "(words)")]
    assert sorted(once.collect()) == sorted(refresh_index(once, docs).collect())


def test_index_files_are_gathered_without_a_shuffle(spark, tmp_path):
    spark.range(0, 4000, 1, 40).write.parquet(str(tmp_path / "many"))
    many, few = spark.read.parquet(str(tmp_path / "many")), spark.range(0, 10, 1, 2)
    plan = gathered(many, 5)._jdf.queryExecution().toString()
    assert "Coalesce 5" in plan and "Exchange" not in plan
    for table in (many, few):
        out = gathered(table, 5)
        assert out.rdd.getNumPartitions() == 5 and sorted(out.collect()) == sorted(table.collect())


def test_enrollment_refresh(spark, folder):
    stored = [tuple(r) for r in read(spark, folder, "enrollment_records").collect()]
    names = read(spark, folder, "enrollment_records").columns
    key = lambda row: tuple(row[names.index(k)] for k in ("student_id", "course", "period"))
    latest = {}
    for r in sorted(read(spark, folder, "enrollment_csv").collect(), key=lambda r: (r.file_name, r.line_no)):
        line = r.line.removesuffix("\r")
        if line.strip():
            fields = (next(csv.reader([line])) + [""] * 15)[:15]
            row = dict(zip(names, (f or None for f in fields)))
            if row["student_id"] != "student_id" and None not in (row["student_id"], row["course"], row["period"]):
                latest[row["student_id"], row["course"], row["period"]] = (row["student_name"], row["faculty_name"], row["exam_result"])
    got = [tuple(r) for r in enrollment.enrollment_table_refresh(spark, folder).collect()]
    place = [names.index(c) for c in ("student_name", "faculty_name", "exam_result")]
    assert Counter(r for r in got if key(r) not in latest) == Counter(r for r in stored if key(r) not in latest)
    assert Counter((key(r), tuple(r[i] for i in place)) for r in got if key(r) in latest) == Counter(latest.items())


def test_replacing_rows_twice_changes_nothing(spark):
    stored = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)], "k string, v int")
    new = spark.createDataFrame([("a", 7, 1), ("a", None, 2), ("c", 9, 1)], "k string, v int, at int")
    once = replace_by_key(stored, new, ["k"], ["at"])
    want = Counter([("a", None), ("b", 3), ("b", 3), (None, 4), ("c", 9)])
    assert Counter(map(tuple, once.collect())) == want == Counter(map(tuple, replace_by_key(once, new, ["k"], ["at"]).collect()))
