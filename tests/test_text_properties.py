"""Random texts through the tokenizer and the positional index, against the
plain-Python rules, many texts per Spark run."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from tessera.operators import text as T

# Made-up text pieces: words, numbers, punctuation runs, every kind of
# line break and space the rules name, and a few rarer characters.
PIECES = st.sampled_from([
    "word", "Word", "WORD", "don't", "3.14", "1,200", "...", "?!", "--", "(x)", "é", "Ελλάδα", "кошка",
    "東京", "😀", " ", "  ", "\t", "\n", "\r", "\r\n", "\f", "\x0b", " ", "　", " ", "\x1c",
    "&apos;", "á", "ß", "İ", "",
])
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=40)
STOP = ["word", "don", "the", "é"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_tokens_and_positions_match_rules(spark, texts):
    docs = list(enumerate(texts))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = sorted(tuple(r) for r in T.tokenize(df).collect())
    want = sorted((d, i, t) for d, text in docs for i, t in enumerate(brute.tokens(text)))
    assert got == want
    assert sorted(tuple(r) for r in T.positional_index(df).collect()) == sorted(brute.positional_index(docs))
    assert sorted(tuple(r) for r in T.positional_index(df, scope="document").collect()) == sorted(
        brute.document_index(docs))
    stop = spark.createDataFrame([(w,) for w in STOP], "word string")
    for fold in (False, True):
        got = sorted(tuple(r) for r in T.terms(df, stop, fold_case_first=fold).collect())
        assert got == sorted(brute.terms(docs, set(STOP), fold_case_first=fold))
