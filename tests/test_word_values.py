"""Stems against published examples, and word pairs against plain loops."""

import os
import re
from collections import Counter

import pytest

from tessera.functions.porter import stem
from tessera.plans import corpus

# Words and their stems from the examples of Porter's paper, run through all steps.
STEMS = """
caresses caress, ponies poni, ties ti, caress caress, cats cat, feed feed, agreed agre, plastered plaster, bled bled, motoring motor,
sing sing, conflated conflat, troubled troubl, sized size, hopping hop, tanned tan, falling fall, hissing hiss, fizzed fizz, failing fail,
filing file, happy happi, sky sky, relational relat, conditional condit, rational ration, valenci valenc, hesitanci hesit, digitizer digit,
radicalli radic, differentli differ, vileli vile, analogousli analog, vietnamization vietnam, predication predic, operator oper,
feudalism feudal, decisiveness decis, hopefulness hope, callousness callous, formaliti formal, sensitiviti sensit, sensibiliti sensibl,
triplicate triplic, formative form, formalize formal, electriciti electr, electrical electr, hopeful hope, goodness good, revival reviv,
allowance allow, inference infer, airliner airlin, gyroscopic gyroscop, adjustable adjust, defensible defens, irritant irrit,
replacement replac, adjustment adjust, dependent depend, adoption adopt, communism commun, activate activ, angulariti angular,
homologous homolog, effective effect, bowdlerize bowdler, probate probat, rate rate, cease ceas, controll control, roll roll
"""


def test_published_stems():
    pairs = [p.split() for p in STEMS.replace("\n", " ").split(",")]
    assert len(pairs) > 70 and [stem(word) for word, _ in pairs] == [want for _, want in pairs]


@pytest.fixture(scope="module")
def line_words(spark, folder):
    """The lower-cased words of every line of every article."""
    rows = spark.read.parquet(os.path.join(folder, "articles.parquet")).collect()
    return [(r.doc_id, i, re.findall("[^ \t\n\r\f]+", line)) for r in rows for i, line in enumerate(re.split("\r\n|\r|\n", r.text.lower()))]


def test_window_neighbors(spark, folder, line_words):
    want = Counter((doc, line, i, k, w, words[i + k]) for doc, line, words in line_words for i, w in enumerate(words) for k in (1, 2) if i + k < len(words))
    assert Counter(map(tuple, corpus.window_neighbors(spark, folder).collect())) == want


def test_vocabulary_filter(spark, folder, line_words):
    stop = {r.word for r in corpus.word_list_scan(spark, folder).collect()}
    want = Counter((doc, line, i, w, words[i + 1]) for doc, line, words in line_words for i, w in enumerate(words[:-1]) if {w, words[i + 1]} <= stop)
    got = Counter(map(tuple, corpus.vocabulary_filter(spark, folder).collect()))
    assert got == want and got


def test_stem_vocabulary(spark, folder):
    tokens = {r.token for r in corpus.corpus_tokens(spark, folder).select("token").distinct().collect()}
    got = [tuple(r) for r in corpus.stem_vocabulary(spark, folder).collect()]
    assert sorted(got) == sorted((t, stem(t.lower())) for t in tokens)
