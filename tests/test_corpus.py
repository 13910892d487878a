import math
import os

import pyarrow.parquet as pq
import pytest

import brute
from tessera.operators import text as T
from tessera.plans import corpus as C


@pytest.fixture(scope="module")
def docs(folder):
    t = pq.read_table(os.path.join(folder, "articles.parquet")).to_pylist()
    return [(r["doc_id"], r["text"]) for r in t]


@pytest.fixture(scope="module")
def file_docs(folder):
    t = pq.read_table(os.path.join(folder, "articles.parquet")).to_pylist()
    return [(r["file_name"], r["text"]) for r in t]


@pytest.fixture(scope="module")
def stop(folder):
    t = pq.read_table(os.path.join(folder, "stopword_lines.parquet")).to_pylist()
    return brute.stop_list(r["line"] for r in t)


def rows(df):
    return [tuple(r) for r in df.collect()]


# ------------------------------------------------------------ hand-made cases

def test_positions_restart_per_line(spark):
    docs = spark.createDataFrame([(1, "a b\nc")], "doc_id long, text string")
    got = sorted(rows(T.positional_index(docs)))
    assert got == [(1, 0, 0, "a"), (1, 0, 1, "b"), (1, 1, 0, "c")]
    got = sorted(rows(T.positional_index(docs, scope="document")))
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c")]


def test_line_breaks_and_unicode_spaces(spark):
    # A no-break space belongs to the word; CR, CRLF and LF all end a line.
    docs = spark.createDataFrame([(5, "x y z\r\nq\rr\n\ns ")], "doc_id long, text string")
    got = sorted(rows(T.positional_index(docs)))
    assert got == [(5, 0, 0, "x y"), (5, 0, 1, "z"), (5, 1, 0, "q"), (5, 2, 0, "r"), (5, 4, 0, "s")]


def test_latest_word_uses_numeric_order(spark):
    docs = spark.createDataFrame([(9, "a b c"), (10, "x y")], "doc_id long, text string")
    got = sorted(rows(T.latest_word_by_position(T.positional_index(docs))))
    assert got == [(0, 10, "x"), (1, 10, "y"), (2, 9, "c")]


def test_tokens_split_contractions_and_numbers(spark):
    docs = spark.createDataFrame([(1, "Don't stop... 3.14")], "doc_id long, text string")
    got = [r.token for r in T.tokenize(docs).orderBy("tok").collect()]
    assert got == ["Don", "'", "t", "stop", "...", "3", ".", "14"]


def test_stop_words_are_case_sensitive(spark):
    docs = spark.createDataFrame([(1, "The cats the")], "doc_id long, text string")
    stop = spark.createDataFrame([("the",)], "word string")
    got = [r.term for r in T.terms(docs, stop).orderBy("tok").collect()]
    assert got == ["the", "cat"]
    got = [r.term for r in T.terms(docs, stop, fold_case_first=True).orderBy("tok").collect()]
    assert got == ["cat"]


def test_top_terms_ties(spark):
    counts = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "term string, n long")
    assert [r.term for r in T.top_terms(counts, 2).collect()] == ["a", "b"]
    assert [r.term for r in T.top_terms(counts, 2, collapse_ties=True).collect()] == ["a", "c"]


def test_pairs_with_vocabulary(spark):
    lines = T.line_words(spark.createDataFrame([(1, "a x b a")], "doc_id long, text string"))
    got = sorted(rows(T.cooccurrence_pairs(lines, 2, vocabulary=["a", "b"])))
    assert got == [("a", "b", 1), ("b", "a", 1)]
    got = sorted(rows(T.cooccurrence_pairs(lines, 1, vocabulary=["a", "b"])))
    assert got == [("b", "a", 1)]


def test_stripes_include_lone_words(spark):
    lines = T.line_words(spark.createDataFrame([(1, "a a b\nz")], "doc_id long, text string"))
    got = {r.word: dict(r.stripe) for r in T.cooccurrence_stripes(lines, 1).collect()}
    assert got == {"a": {"a": 2, "b": 1}, "b": {"a": 1}, "z": {}}


def test_tf_idf_formula(spark):
    tf = spark.createDataFrame([("d", "t", 3)], "doc_id string, term string, tf long")
    df = spark.createDataFrame([("t", 9)], "term string, df long")
    assert T.tf_idf(tf, df, 10000).first().score == pytest.approx(9.0)


def test_postings_parse_skips_malformed(spark):
    # Made-up index lines, malformed on purpose.
    lines = spark.createDataFrame([(1, "0\t(7, f(x))"), (2, "1\t(7, ()"), (3, "x2\t(7, w)"), (4, ""),
                                   (5, "3\t( 7,w)"), (6, "4\t(8, w, extra)\tmore")],
                                  "line_no long, line string")
    from tessera.sources.corpus import parse_postings
    got = sorted(rows(parse_postings(lines)))
    assert got == [(1, 0, 7, "fx"), (6, 4, 8, "w")]


# --------------------------------------------------------- whole tables (sf0.01 and odd)

def test_positional_index_matches_brute_force(spark, folder, docs):
    got = sorted(rows(C.tsv_roundtrip(spark, folder)))
    assert got == sorted(brute.positional_index(docs))


def test_latest_word_from_corpus(spark, folder, docs):
    want = brute.latest_word([(d, ln, pos, w) for d, ln, pos, w in brute.positional_index(docs)])
    got = {r.pos: (r.doc_id, r.word) for r in C.latest_word_from_corpus(spark, folder).collect()}
    assert got == want


def test_latest_word_document_scope(spark, folder, docs):
    want = brute.latest_word([(d, 0, pos, w) for d, pos, w in brute.document_index(docs)])
    got = {r.pos: (r.doc_id, r.word) for r in C.latest_word_document_scope(spark, folder).collect()}
    assert got == want


def test_terms_match_brute_force(spark, folder, docs, stop):
    assert sorted(rows(C.corpus_terms(spark, folder))) == sorted(brute.terms(docs, stop))
    assert sorted(rows(C.corpus_terms_fold_first(spark, folder))) == sorted(
        brute.terms(docs, stop, fold_case_first=True))


def test_term_counts_and_top_terms(spark, folder, docs, stop):
    want = brute.term_counts(brute.terms(docs, stop))
    assert dict(rows(C.term_counts(spark, folder))) == dict(want)
    top = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    assert rows(C.top_terms_build(spark, folder).orderBy("n", "term", ascending=[False, True])) == top


def test_tfidf_full_corpus(spark, folder, file_docs, stop):
    want = brute.tfidf(brute.terms(file_docs, stop), len(file_docs))
    got = {(r.file_name, r.term): (r.tf, r.df, r.score) for r in C.tfidf_full_corpus(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (tf, df, score) in want.items():
        assert got[k][:2] == (tf, df) and math.isclose(got[k][2], score, rel_tol=1e-9, abs_tol=1e-9)


def test_tfidf_lowest_df(spark, folder, file_docs, stop):
    term_rows = brute.terms(file_docs, stop)
    df = brute.document_frequency(term_rows)
    chosen = {t for t, _ in sorted(df.items(), key=lambda kv: (kv[1], kv[0]))[:100]}
    want = {k: v for k, v in brute.tfidf(term_rows, 10000).items() if k[1] in chosen}
    got = {(r.file_name, r.term): (r.tf, r.df, r.score) for r in C.tfidf_lowest_df_build(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:2] == v[:2] and math.isclose(got[k][2], v[2], rel_tol=1e-9, abs_tol=1e-9)


def test_pairs_all_words(spark, folder, docs):
    got = {(r.word, r.neighbor): r.n for r in C.cooccurrence_pairs_all_words(spark, folder).collect()}
    assert got == dict(brute.forward_pairs(docs, 2))


def test_stripes_all_words(spark, folder, docs):
    got = {r.word: dict(r.stripe) for r in C.stripe_cooccurrence_build(spark, folder).collect()}
    assert got == brute.stripes(docs, 2)


def test_stripes_and_pairs_with_top_vocabulary(spark, folder, docs, stop):
    want = brute.term_counts(brute.terms(docs, stop))
    vocab = {t for t, _ in sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:50]}
    got = {r.word: dict(r.stripe) for r in C.cooccurrence_stripes_vocabulary(spark, folder).collect()}
    assert got == brute.stripes(docs, 2, vocab)
    got = {(r.word, r.neighbor): r.n for r in C.pair_cooccurrence_build(spark, folder).collect()}
    assert got == dict(brute.forward_pairs(docs, 1, vocab))


def test_latest_word_sorts_only_the_newest_documents(spark):
    rows = [(1, 0, 0, "old"), (10, 1, 0, "second"), (10, 0, 0, "first"), (9, 0, 1, "b"), (9, 0, 1, "a")]
    postings = spark.createDataFrame(rows, "doc_id long, line_no int, pos int, word string")
    latest = T.latest_word_by_position(postings)
    assert sorted(map(tuple, latest.collect())) == [(0, 10, "first"), (1, 9, "a")]
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join")
