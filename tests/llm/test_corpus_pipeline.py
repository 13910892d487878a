"""Each stage of the corpus pipeline takes effect on what the one before it kept."""

import os

import pytest

import corpus_pipeline
from tessera.llm.store import new_folder, scratch_folder, stored, stored_at


def test_stages(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = {r.doc_id for r in spark.read.parquet(os.path.join(data_dir, "labels.parquet")).where("toxic = 0").collect()}
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "stage")
        assert docs.columns == columns
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept <= ids and (len(kept) < len(ids) or name == "secrets")
        if name == "toxicity":
            assert len(labels & kept) > 0.95 * len(labels)
        ids = kept
    assert docs.where("text like '%[secret]%' and n_chars = length(text)").count() > 0
    name, stage = corpus_pipeline.STAGES[-1]
    assert {r.doc_id for r in stage(spark, docs, data_dir).collect()} == ids


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(2, text), (1, text), (1, text), (None, text), (1, other), (None, "c d e f g h"), (None, "c d e f g h"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, text), (1, other), (None, "c d e f g h"), (3, None), (4, "")], key=str)


def test_columns_with_names_of_the_stages(spark):
    text = " ".join(f"w{i}" for i in range(40))
    # A made-up credential.
    rows = [(1, text, "x", 5), (2, text, "y", 6), (3, "password = abcdefgh12", "z", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, place int")
    kept = corpus_pipeline.near_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
    assert sorted(map(tuple, corpus_pipeline.secrets(spark, docs, "").collect())) == [rows[0], rows[1], (3, "[secret]", "z", 7)]


def test_tables_stored_on_the_way_are_deleted(spark):
    result = new_folder(spark, "result")
    with scratch_folder(spark, "work"):
        first = stored(spark.range(5), "first")
        inside = os.path.dirname(new_folder(spark, "next"))
        assert os.listdir(inside)
        kept = stored_at(first.where("id > 2"), result)
    assert not os.path.exists(inside) and sorted(r.id for r in kept.collect()) == [3, 4]
    with pytest.raises(ZeroDivisionError), scratch_folder(spark, "work"):
        stored(spark.range(5), "first")
        inside = os.path.dirname(new_folder(spark, "next"))
        1 / 0
    assert not os.path.exists(inside) and os.path.dirname(new_folder(spark, "next")) == os.path.dirname(result)
