"""Corpus operators: positional index, analysis chain, counts, TF-IDF and
word co-occurrence.

Every operator takes and returns DataFrames.  A corpus is a DataFrame with a
document key and a ``text`` column; the key column name is a parameter, so
jobs can key documents by a numeric id or by file name.

Scale notes
-----------
* Tokenizing, stop-word removal, lower-casing and stemming are narrow: no
  shuffle.  The planner broadcasts the stop list by its size.  Stemming
  runs in an Arrow-batched pandas UDF that memoizes per worker.
* Counts aggregate partially before the shuffle, so a term that holds a large
  share of all tokens costs one row per task in the exchange.
* Co-occurrence pairs are generated from a per-line word array with
  ``transform`` over ``slice``; there is never a self-join of the token table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import (
    analysis_tokens,
    split_lines,
    stem_column,
    whitespace_words,
)
from tessera.session import written

# Bytes of text whose phrases one task counts, so that they fit its memory.
PHRASE_TASK_BYTES = 8 << 20


# ---------------------------------------------------------------- positions

def positional_index(docs: DataFrame, scope: str = "line", doc_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Every whitespace word with its document, line and position.

    ``scope='line'`` numbers lines from 0 (splitting at LF, CR or CRLF) and
    words from 0 on each line: ``(doc, line_no, pos, word)``.
    ``scope='document'`` numbers words from 0 through the whole document:
    ``(doc, pos, word)``.  Words keep case and punctuation.
    """
    if scope == "line":
        lines = docs.select(doc_col, F.posexplode(split_lines(F.col(text_col))).alias("line_no", "line"))
        return lines.select(doc_col, "line_no",
                            F.posexplode(whitespace_words(F.col("line"))).alias("pos", "word"))
    if scope == "document":
        return docs.select(doc_col, F.posexplode(whitespace_words(F.col(text_col))).alias("pos", "word"))
    raise ValueError(f"unknown scope {scope!r}")


def refresh_index(postings: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace the ``postings (pos, doc_id, word)`` of every document in ``docs``, even if it is blank now."""
    kept = postings.join(docs.select("doc_id").distinct(), "doc_id", "left_anti")
    return kept.select("pos", "doc_id", "word").unionByName(positional_index(docs).select("pos", "doc_id", "word"))


def latest_word_by_position(postings: DataFrame, doc_col: str = "doc_id",
                            tie_cols: Sequence[str] = ("line_no",)) -> DataFrame:
    """For every position, the word of the document with the largest id.

    When that document has several words at the position, the smallest
    ``tie_cols`` (then the smallest word) wins.  The newest document of each
    position is found first, from numbers alone, which takes a table of one
    small row per position in each task.  Only that document's words are then
    compared, instead of sorting all of them.
    """
    newest = written(postings.groupBy("pos").agg(F.max(doc_col).alias(doc_col)), "newest_documents")
    best = F.min(F.struct(*tie_cols, "word")).alias("b")
    return (postings.join(newest, ["pos", doc_col]).groupBy("pos", doc_col).agg(best)
            .select("pos", doc_col, F.col("b.word").alias("word")))


# ----------------------------------------------------------- analysis chain

def tokenize(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, number and punctuation tokens: ``(doc, tok, token)``, tok from 0."""
    return docs.select(doc_col, F.posexplode(analysis_tokens(F.col(text_col))).alias("tok", "token"))


def clean_word_list(lines: DataFrame, line_col: str = "line", word_col: str = "word") -> DataFrame:
    """Distinct words of a one-word-per-line list.

    Each line contributes its text before the first tab, trimmed of spaces,
    tabs and carriage returns; lines that become empty are ignored.
    """
    first = F.substring_index(F.col(line_col), "\t", 1)
    word = F.regexp_replace(first, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")
    return lines.select(word.alias(word_col)).where(F.col(word_col) != "").distinct()


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, token_col: str = "token",
                     stop_col: str = "word") -> DataFrame:
    """Drop tokens exactly equal (case-sensitive) to a stop word.

    The stop list is left to the planner, which broadcasts it when its
    estimated size (and, with adaptive execution, its measured size) is under
    the broadcast threshold; no separate counting job is run.
    """
    stop = stopwords.select(F.col(stop_col).alias("_stop")).distinct()
    return tokens.join(stop, tokens[token_col] == stop["_stop"], "left_anti")


def stem_vocabulary(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """``(token, term)`` for every distinct token: lower-cased, then stemmed."""
    return (tokens.select(token_col).distinct()
            .select(token_col, stem_column(F.lower(F.col(token_col))).alias("term")))


def terms(docs: DataFrame, stopwords: DataFrame, fold_case_first: bool = False,
          doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The analysis chain: tokenize, drop stop words, lower-case, stem.

    By default stop words are tested before lower-casing, so ``The``
    survives when only ``the`` is listed; ``fold_case_first=True`` lower-cases
    first.  Returns ``(doc, tok, term)``.
    """
    toks = tokenize(docs, doc_col, text_col)
    if fold_case_first:
        toks = toks.withColumn("token", F.lower("token"))
        kept = remove_stopwords(toks, stopwords)
        return kept.select(doc_col, "tok", _stem(F.col("token")).alias("term"))
    kept = remove_stopwords(toks, stopwords)
    return kept.select(doc_col, "tok", _stem(F.lower(F.col("token"))).alias("term"))


def _stem(word: Column) -> Column:
    """Stem of a non-null word, typed as non-null.

    The stemmer never returns null for a word, but Spark cannot know that;
    without the ``coalesce`` it infers an ``isnotnull(term)`` filter for
    joins on the term and pushes it below the stop-word join, which runs
    the Python stemmer twice per token.
    """
    return F.coalesce(stem_column(word), F.lit(""))


# ------------------------------------------------------------ term statistics

def term_counts(term_rows: DataFrame) -> DataFrame:
    """Occurrences of each term: ``(term, n)``."""
    return term_rows.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def top_terms(counts: DataFrame, k: int = 50, collapse_ties: bool = False) -> DataFrame:
    """The ``k`` most frequent terms, ties broken by term.

    With ``collapse_ties`` only the smallest term of each distinct count is
    eligible, as a map keyed by count would keep.
    """
    if collapse_ties:
        counts = counts.groupBy("n").agg(F.min("term").alias("term"))
    return counts.orderBy(F.desc("n"), F.asc("term")).limit(k).select("term", "n")


def document_frequency(term_rows: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """Number of distinct documents containing each term: ``(term, df)``.

    The first aggregation is keyed by (term, document), so a common term is
    spread over many tasks before the second, partial-aggregated count.
    """
    pairs = term_rows.select("term", doc_col).distinct()
    return pairs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def term_frequency(term_rows: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """Raw count of each term in each document: ``(doc, term, tf)``."""
    return term_rows.groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def terms_by_df(df_table: DataFrame, k: int = 100, ascending: bool = True) -> DataFrame:
    """The ``k`` terms with the lowest (or highest) document frequency, ties by term."""
    order = F.asc("df") if ascending else F.desc("df")
    return df_table.orderBy(order, F.asc("term")).limit(k).select("term", "df")


def tf_idf(tf: DataFrame, df_table: DataFrame, n_docs) -> DataFrame:
    """Score ``tf * log10(n_docs / (df + 1))`` for every (document, term) of ``tf``.

    Terms missing from ``df_table`` give no row; negative scores are kept.
    ``n_docs`` is a number or a column.
    """
    n = n_docs if isinstance(n_docs, Column) else F.lit(float(n_docs))
    joined = tf.join(df_table.select("term", "df"), "term")
    return joined.withColumn("score", F.col("tf") * F.log10(n / (F.col("df") + F.lit(1))))


def top_per_document(scores: DataFrame, k: int = 10, doc_col: str = "doc_id") -> DataFrame:
    """The ``k`` best-scoring terms of each document, ties by term: adds ``rank``.

    The window is partitioned by document, whose size is bounded by its own
    length; the rank filter lets Spark keep only ``k`` rows per group early.
    """
    w = Window.partitionBy(doc_col).orderBy(F.desc("score"), F.asc("term"))
    return (scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(doc_col, F.col("rank").cast("int").alias("rank"), "term", "score"))


# ------------------------------------------------------------ co-occurrence

def line_words(docs: DataFrame, lower: bool = True, doc_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """One row per line with its whitespace words as an array ``words``."""
    text = F.lower(F.col(text_col)) if lower else F.col(text_col)
    lines = docs.select(doc_col, F.posexplode(split_lines(text)).alias("line_no", "line"))
    return lines.select(doc_col, "line_no", whitespace_words(F.col("line")).alias("words"))


def _offset_pairs(words: Column, k: int, positions: bool = False, reverse: bool = False,
                  mark: bool | None = None) -> Column:
    """Array of (word at i, word at i + k) structs over a line's word array.

    Built from ``slice`` and ``arrays_zip`` only (no lambda functions), so it
    stays inside generated code.  ``positions`` adds ``pos`` (= i) and
    ``offset`` (= k); ``reverse`` swaps the two words; ``mark`` adds a
    constant boolean field ``mark``.
    """
    n = F.greatest(F.size(words) - F.lit(k), F.lit(0))
    first, second = F.slice(words, 1, n), F.slice(words, k + 1, n)
    if reverse:
        first, second = second, first
    fields = []
    if positions:
        pos = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        fields += [pos.alias("pos"), F.array_repeat(F.lit(k), n).alias("offset")]
    fields += [first.alias("word"), second.alias("neighbor")]
    if mark is not None:
        fields.append(F.array_repeat(F.lit(mark), n).alias("mark"))
    return F.arrays_zip(*fields)


def _in_vocabulary(c: Column, vocabulary: Sequence[str]) -> Column:
    return c.isin(sorted(set(vocabulary)))


def neighbors(lines: DataFrame, window: int = 2, vocabulary: Sequence[str] | None = None,
              keys: Sequence[str] = ("doc_id", "line_no")) -> DataFrame:
    """Every forward pair of positions ``i < j <= i + window`` on a line.

    Returns ``keys + (pos, offset, word, neighbor)``.  With a vocabulary,
    only pairs whose both words are in it are kept; other words still take
    up distance.  Output size is at most ``window`` rows per word.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    pairs = F.concat(*[_offset_pairs(F.col("words"), k, positions=True) for k in range(1, window + 1)])
    out = lines.select(*keys, F.inline(pairs))
    if vocabulary is not None:
        out = out.where(_in_vocabulary(F.col("word"), vocabulary) & _in_vocabulary(F.col("neighbor"), vocabulary))
    return out


def cooccurrence_pairs(lines: DataFrame, window: int = 1,
                       vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Counts of ordered forward pairs ``(word, neighbor, n)`` within ``window``."""
    if window < 1:
        raise ValueError("window must be at least 1")
    pairs = F.concat(*[_offset_pairs(F.col("words"), k) for k in range(1, window + 1)])
    rows = lines.select(F.inline(pairs))
    if vocabulary is not None:
        rows = rows.where(_in_vocabulary(F.col("word"), vocabulary) & _in_vocabulary(F.col("neighbor"), vocabulary))
    return rows.groupBy("word", "neighbor").agg(F.count(F.lit(1)).alias("n"))


def word_associations(pairs: DataFrame, k: int = 10) -> DataFrame:
    """For each word the ``k`` neighbors that follow it far more often than chance would have it.

    ``pairs (word, neighbor, n)`` are counts of forward pairs.  With ``w`` pairs
    that start with the word, ``m`` that end with the neighbor and ``t`` in
    all, a pair scores ``n * log2(n * t / (w * m))``; pairs no more frequent
    than chance are left out, and ties go to the smaller neighbor.  Returns
    ``(word, rank, neighbor, n, score)``.

    ``pairs`` is read four times, so it should be a stored table; then the
    pairs of a very common word also join in several tasks.  Each task keeps
    only the best ``k`` of a word before they are ranked together.
    """
    firsts = pairs.groupBy("word").agg(F.sum("n").alias("w"))
    seconds = pairs.groupBy("neighbor").agg(F.sum("n").alias("m"))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    counted = pairs.join(firsts, "word").join(seconds, "neighbor").withColumn("t", F.lit(total))
    exact, real = (lambda c, kind=kind: F.col(c).cast(kind) for kind in ("decimal(19,0)", "double"))
    scored = counted.where(exact("n") * exact("t") > exact("w") * exact("m")).withColumn(
        "score", F.col("n") * F.log2(real("n") * real("t") / (real("w") * real("m"))))
    best = Window.partitionBy("word").orderBy(F.desc("score"), "neighbor")
    return (scored.select("word", F.row_number().over(best).alias("rank"), "neighbor", "n", "score")
            .where(F.col("rank") <= k))


def frequent_phrases(docs: DataFrame, min_docs: int = 5, longest: int = 5, doc_col: str = "doc_id") -> DataFrame:
    """Phrases of two to ``longest`` words that recur in ``min_docs`` documents or more, without fragments.

    A phrase is a run of words of one line.  It is a fragment if a phrase of
    one word more begins or ends with it and is in just as many documents.
    Returns ``(phrase, words, articles, n)`` with the number of documents
    and of places.  Each document is a row of ``docs``.

    Word pairs are counted in every task before they are shuffled.  Longer
    phrases hardly repeat within a task, so each place sends its longest one
    only, to the task that counts all phrases with the same first three words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    parts = max(cores, math.ceil(size / PHRASE_TASK_BYTES))
    # Listing places takes a quarter of the memory that counting them does.
    docs = docs.select("text").repartition(math.ceil(parts / 4)) if parts > 4 * cores else docs.select("text")
    counts = _phrase_places(docs, 2).groupBy("phrase").agg(F.count_if(F.col("known") < 2).alias("articles"), F.count("*").alias("n"))
    if longest > 2:
        start = F.substring_index("phrase", " ", 3)
        places = _phrase_places(docs, longest).where(F.size(F.split("phrase", " ")) > 2).repartition(parts, start)
        begun = [F.struct(F.substring_index("phrase", " ", k).alias("phrase"), (F.col("known") < k).alias("first")) for k in range(3, longest + 1)]
        # The start is a key only to count where the places already are.
        longer = (places.select(start.alias("start"), F.inline(F.slice(F.array(*begun), 1, F.size(F.split("phrase", " ")) - 2)))
                  .groupBy("start", "phrase").agg(F.count_if("first").alias("articles"), F.count("*").alias("n")))
        counts = counts.unionByName(longer.drop("start"))
    known = written(counts.where(F.col("articles") >= min_docs).select(
        "phrase", F.size(F.split("phrase", " ")).alias("words"), "articles", "n"), "phrases")
    inner = F.expr("array(substring_index(phrase, ' ', words - 1), substring(phrase, instr(phrase, ' ') + 1))")
    fragments = known.where("words > 2").select(F.explode(inner).alias("phrase"), "articles")
    return known.join(fragments, ["phrase", "articles"], "left_anti").select("phrase", "words", "articles", "n")


def _phrase_places(docs: DataFrame, longest: int) -> DataFrame:
    """The phrase of up to ``longest`` words, two at least, at every place of each document.

    In ``known`` stands how many of its first words also begin a phrase
    listed earlier for the same document, so every phrase and every
    beginning of one is new in a document exactly once.
    """
    def phrases(words: Column) -> Column:
        n = F.greatest(F.size(words) - F.lit(1), F.lit(0))
        parts = F.arrays_zip(*(F.slice(words, i + 1, n) for i in range(longest)))
        return F.transform(parts, lambda p: F.concat(F.concat_ws(" ", *(p[str(i)] for i in range(longest))), F.lit(" ")))

    lines = F.transform(split_lines(F.lower("text")), whitespace_words)
    # With a space after the last word too, phrases with the same first words are neighbours in the sorted list.
    own = docs.select(F.sort_array(F.flatten(F.transform(lines, phrases))).alias("places"))
    before = F.concat(F.array(F.lit("")), F.col("places"))
    places = own.where(F.size("places") > 0).select(F.inline(F.arrays_zip(F.col("places").alias("place"), F.slice(before, 1, F.size("places")).alias("before"))))
    known = F.lit(0)
    for k in range(1, longest + 1):
        known = F.when(F.substring_index("place", " ", k) == F.substring_index("before", " ", k), k).otherwise(known)
    return places.select(F.expr("substring(place, 1, length(place) - 1)").alias("phrase"), known.cast("tinyint").alias("known"))


def cooccurrence_stripes(lines: DataFrame, window: int = 2,
                         vocabulary: Sequence[str] | None = None) -> DataFrame:
    """For each word, a map of symmetric neighbor counts within ``window``.

    A forward pair (a, b) adds one to a's count of b and one to b's count of
    a; both directions come from one pass over the line arrays.  Words that
    occur but never have a neighbor get an empty map: they are marked in the
    same pass by a (word, null) row, from one-word lines when every word
    counts, or from each line's distinct vocabulary words otherwise.
    Counting is done in long form with partial aggregation; maps are built
    last, sorted by neighbor.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    words = F.col("words")
    parts = []
    for k in range(1, window + 1):
        parts.append(_offset_pairs(words, k, mark=False))
        parts.append(_offset_pairs(words, k, reverse=True, mark=False))
    if vocabulary is None:
        present = F.when(F.size(words) == 1, words).otherwise(F.array().cast("array<string>"))
    else:
        vocab = F.array(*[F.lit(v) for v in sorted(set(vocabulary))]).cast("array<string>")
        present = F.array_intersect(words, vocab)
    n = F.size(present)
    parts.append(F.arrays_zip(present.alias("word"),
                              F.array_repeat(F.lit(None).cast("string"), n).alias("neighbor"),
                              F.array_repeat(F.lit(True), n).alias("mark")))
    rows = lines.select(F.inline(F.concat(*parts)))
    if vocabulary is not None:
        rows = rows.where(F.col("mark") | (_in_vocabulary(F.col("word"), vocabulary)
                                           & _in_vocabulary(F.col("neighbor"), vocabulary)))
    counts = rows.groupBy("word", "neighbor").agg(F.count(F.lit(1)).alias("n"))
    kept = F.when(F.col("neighbor").isNotNull(), F.struct("neighbor", "n"))
    return counts.groupBy("word").agg(
        F.map_from_entries(F.array_sort(F.collect_list(kept))).cast("map<string,bigint>").alias("stripe"))


def keep_vocabulary(pairs: DataFrame, vocabulary: DataFrame, cols: Sequence[str] = ("word", "neighbor"),
                    vocab_col: str = "word") -> DataFrame:
    """Keep rows whose every column in ``cols`` is a vocabulary word (semi joins).

    The planner broadcasts the vocabulary when its size is under the
    broadcast threshold.
    """
    vocab = vocabulary.select(F.col(vocab_col).alias("_v")).distinct()
    out = pairs
    for c in cols:
        out = out.join(vocab, out[c] == vocab["_v"], "left_semi")
    return out
