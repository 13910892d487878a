"""Named corpus jobs.

Each job is a function of ``(spark, data_dir)`` that reads the ``articles``
table (one row per text file: ``doc_id``, ``file_name``, ``text``) and, for
the analysed-term jobs, the ``stopword_lines`` table (the stop list file,
one row per line), and returns its result as a DataFrame.  Jobs marked
"build" also write their text output to a new folder under the session's
shared folder, as the batch jobs they replace did.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tessera.operators import text as T
from tessera.plans.tables import gathered, spread, table
from tessera.session import new_output_dir, written
from tessera.sources import corpus as io

POSTING_SCHEMA = StructType([
    StructField("doc_id", LongType()), StructField("line_no", IntegerType()),
    StructField("pos", IntegerType()), StructField("word", StringType()),
])


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table, spread over the cores when it is a single small file."""
    return spread(table(spark, data_dir, "articles"))


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop list: trimmed, non-blank, distinct words ``(word)``."""
    return T.clean_word_list(table(spark, data_dir, "stopword_lines"))


def analysed_terms(spark: SparkSession, data_dir: str, doc_col: str = "doc_id",
                   fold_case_first: bool = False) -> DataFrame:
    """Analysed terms ``(doc, tok, term)`` of the corpus, documents keyed by ``doc_col``."""
    return T.terms(articles(spark, data_dir), stopwords(spark, data_dir),
                   fold_case_first=fold_case_first, doc_col=doc_col)


# ------------------------------------------------------------- positional

def positional_index_from_folder(spark: SparkSession, corpus_dir: str, out_dir: str) -> DataFrame:
    """Index a folder of text files and write ``pos<TAB>(doc_id, word)`` lines.

    The document id is the numeric file name up to its first dot; files with
    other names are skipped.  Returns
    ``(doc_id, line_no, pos, word)``, read back from the table it wrote.
    """
    docs = io.read_corpus(spark, corpus_dir).select(F.col("doc").try_cast("bigint").alias("doc_id"), "text")
    docs = docs.where(F.col("doc_id").isNotNull())
    postings = T.positional_index(docs, scope="line")
    table_dir = os.path.join(out_dir, "postings_table")
    postings.write.parquet(table_dir)
    written = spark.read.parquet(table_dir)
    io.write_lines(io.format_postings(written), os.path.join(out_dir, "postings"))
    return written


def positional_index_document_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word positions numbered through the whole document: ``(doc_id, pos, word)``."""
    return T.positional_index(articles(spark, data_dir).select("doc_id", "text"), scope="document")


def latest_word_from_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each line position, the word of the document with the largest id."""
    postings = T.positional_index(articles(spark, data_dir).select("doc_id", "text"), scope="line")
    return T.latest_word_by_position(postings, tie_cols=("line_no",))


def latest_word_document_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each whole-document position, the word of the document with the largest id."""
    postings = T.positional_index(articles(spark, data_dir).select("doc_id", "text"), scope="document")
    return T.latest_word_by_position(postings, tie_cols=())


def postings_index_refresh(spark: SparkSession, data_dir: str, files: int = 5) -> DataFrame:
    """Bring an earlier index up to date with new and changed articles ``(pos, doc_id, word)``.

    Postings of the given articles are replaced and all others kept, so
    nothing else is indexed again, and refreshing the result with the same
    articles changes nothing.  The new index goes to ``files`` part files of
    ``pos<TAB>(doc_id, word)`` lines in a new folder.
    """
    docs = articles(spark, data_dir).select("doc_id", "text")
    earlier = io.parse_postings(table(spark, data_dir, "posting_lines")).select("pos", "doc_id", "word")
    index = written(T.refresh_index(earlier, docs), "refreshed_index")
    io.write_lines(io.format_postings(gathered(index, files)), new_output_dir(spark, "refreshed_postings"))
    return index


def postings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed postings parsed from earlier index output ``(line_no, pos, doc_id, word)``."""
    return io.parse_postings(table(spark, data_dir, "posting_lines"))


def latest_word_from_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest word per position from earlier index output; writes ``pos<TAB>(doc_id, word)``.

    Ties within the newest document go to the smallest word.  The result is
    read from a table written beside the lines, so it is computed once and
    keeps words that hold a line break.
    """
    postings = io.parse_postings(table(spark, data_dir, "posting_lines"))
    latest = written(T.latest_word_by_position(postings, tie_cols=()), "latest_word_table")
    io.write_lines(io.format_postings(latest), new_output_dir(spark, "latest_word"))
    return latest.select("pos", "doc_id", "word")


def tsv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the positional index as tab-separated part files and read it back typed."""
    postings = T.positional_index(articles(spark, data_dir).select("doc_id", "text"), scope="line")
    out = new_output_dir(spark, "postings_tsv")
    io.write_tsv(postings, out, ["doc_id", "line_no", "pos", "word"])
    return io.read_tsv(spark, out, POSTING_SCHEMA)


def corpus_scan_folder(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """A folder of text files as ``(doc, file_name, text)``."""
    return io.read_corpus(spark, corpus_dir)


def word_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop list file as a set of trimmed words."""
    return stopwords(spark, data_dir)


# --------------------------------------------------------- analysis chain

def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, number and punctuation tokens of every document ``(doc_id, tok, token)``."""
    return T.tokenize(articles(spark, data_dir))


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct token with its lower-cased Porter stem ``(token, term)``."""
    return T.stem_vocabulary(T.tokenize(articles(spark, data_dir)))


def stopword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that are not stop words (exact, case-sensitive) ``(doc_id, tok, token)``."""
    return T.remove_stopwords(T.tokenize(articles(spark, data_dir)), stopwords(spark, data_dir))


def corpus_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis chain: tokens without stop words, lower-cased and stemmed ``(doc_id, tok, term)``."""
    return analysed_terms(spark, data_dir)


def corpus_terms_fold_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis chain lower-casing before stop-word removal ``(doc_id, tok, term)``."""
    return analysed_terms(spark, data_dir, fold_case_first=True)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every analysed term over the corpus ``(term, n)``."""
    return T.term_counts(analysed_terms(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every analysed term in each document ``(doc_id, term, tf)``."""
    return T.term_frequency(analysed_terms(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent analysed terms, ties by term ``(term, n)``."""
    return T.top_terms(T.term_counts(analysed_terms(spark, data_dir)), k)


def top_terms_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent terms, also written as ``term<TAB>count`` lines."""
    top = top_terms(spark, data_dir)
    out = new_output_dir(spark, "top_terms")
    io.write_tsv(top.coalesce(1), out, ["term", "n"])
    return io.read_tsv(spark, out, StructType([StructField("term", StringType()),
                                               StructField("n", LongType())]))


def top_terms_collapse_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 counts keeping only the smallest term of each count ``(term, n)``."""
    return T.top_terms(T.term_counts(analysed_terms(spark, data_dir)), 50, collapse_ties=True)


def file_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency with files as documents ``(term, df)``."""
    return T.document_frequency(analysed_terms(spark, data_dir, doc_col="file_name"), "file_name")


def document_frequency_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency of every term, also written as ``term<TAB>df`` lines."""
    df = file_document_frequency(spark, data_dir)
    out = new_output_dir(spark, "document_frequency")
    io.write_tsv(df, out, ["term", "df"])
    return io.read_tsv(spark, out, StructType([StructField("term", StringType()),
                                               StructField("df", LongType())]))


def terms_by_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 terms in the fewest files, ties by term: the terms TF-IDF scores ``(term, df)``."""
    return T.terms_by_df(file_document_frequency(spark, data_dir), 100, ascending=True)


def terms_by_df_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 terms in the most files, ties by term ``(term, df)``."""
    return T.terms_by_df(file_document_frequency(spark, data_dir), 100, ascending=False)


def tfidf_lowest_df_build(spark: SparkSession, data_dir: str, k: int = 100,
                          n_docs: int = 10000) -> DataFrame:
    """TF-IDF of the ``k`` lowest-DF terms in every file, with a fixed collection size.

    The DF table is written first as its own output; the selected terms
    (at most ``k`` rows, so broadcast) filter the term rows *before* term
    frequencies are counted.  Scores are written as ``file<TAB>term<TAB>score``.
    """
    term_rows = analysed_terms(spark, data_dir, doc_col="file_name")
    out = new_output_dir(spark, "tfidf_lowest_df")
    df_dir = os.path.join(out, "document_frequency")
    io.write_tsv(T.document_frequency(term_rows, "file_name"), df_dir, ["term", "df"])
    df_table = io.read_tsv(spark, df_dir, StructType([StructField("term", StringType()),
                                                      StructField("df", LongType())]))
    selected = F.broadcast(T.terms_by_df(df_table, k, ascending=True))
    tf = T.term_frequency(term_rows.join(selected.select("term"), "term", "left_semi"), "file_name")
    scores = T.tf_idf(tf, selected, n_docs).select("file_name", "term", "tf", "df", "score")
    scores_dir = os.path.join(out, "scores")
    scores.write.parquet(scores_dir)
    written = spark.read.parquet(scores_dir)
    io.write_tsv(written, os.path.join(out, "scores_tsv"), ["file_name", "term", "score"])
    return written


def tfidf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every term in every file, N counted from the corpus.

    Term frequencies are written first, so the corpus is tokenized and
    stemmed once, and document frequencies are derived from them and written
    too.  A term that is in every file then joins in many tasks.
    """
    docs = articles(spark, data_dir)
    n_docs = docs.count()
    tf = written(T.term_frequency(analysed_terms(spark, data_dir, doc_col="file_name"), "file_name"), "term_frequency")
    df = written(tf.groupBy("term").agg(F.count("*").alias("df")), "document_frequency")
    return T.tf_idf(tf, df, n_docs).select("file_name", "term", "tf", "df", "score")


def tfidf_full_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every term in every file ``(file_name, term, tf, df, score)``."""
    return tfidf_scores(spark, data_dir)


def top_tfidf_terms_per_document(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best TF-IDF terms of every file, as keywords ``(file_name, rank, term, score)``."""
    return T.top_per_document(tfidf_scores(spark, data_dir), k, doc_col="file_name")


# ----------------------------------------------------------- co-occurrence

def lower_line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased whitespace words of every line ``(doc_id, line_no, words)``."""
    return T.line_words(articles(spark, data_dir).select("doc_id", "text"), lower=True)


def window_neighbors(spark: SparkSession, data_dir: str, window: int = 2) -> DataFrame:
    """Every forward word pair within ``window`` on a line, with positions."""
    return T.neighbors(lower_line_words(spark, data_dir), window)


def vocabulary_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent lower-cased word pairs whose both words are on the stop list."""
    pairs = T.neighbors(lower_line_words(spark, data_dir), 1)
    kept = T.keep_vocabulary(pairs, stopwords(spark, data_dir))
    return kept.select("doc_id", "line_no", "pos", "word", "neighbor")


def cooccurrence_pairs_all_words(spark: SparkSession, data_dir: str, window: int = 2) -> DataFrame:
    """Counts of ordered forward word pairs within ``window`` ``(word, neighbor, n)``."""
    return T.cooccurrence_pairs(lower_line_words(spark, data_dir), window)


def word_associations_build(spark: SparkSession, data_dir: str, window: int = 2, k: int = 10) -> DataFrame:
    """The ``k`` words that follow each word within ``window`` far more often than by chance; written as a table."""
    pairs = written(cooccurrence_pairs_all_words(spark, data_dir, window), "word_pairs")
    return written(T.word_associations(pairs, k), "word_associations")


def frequent_phrases_build(spark: SparkSession, data_dir: str, min_articles: int = 5) -> DataFrame:
    """Phrases of two to five words that recur in ``min_articles`` articles or more; written as a table."""
    return written(T.frequent_phrases(articles(spark, data_dir).select("doc_id", "text"), min_articles), "frequent_phrases")


def top_vocabulary(spark: SparkSession, data_dir: str, k: int = 50) -> list[str]:
    """The top-``k`` terms as a Python list (at most ``k`` values reach the driver)."""
    return [r["term"] for r in top_terms(spark, data_dir, k).collect()]


def pair_cooccurrence_build(spark: SparkSession, data_dir: str, window: int = 1) -> DataFrame:
    """Forward pairs of top-50 terms within ``window``; writes ``word,neighbor<TAB>count``."""
    vocab = top_vocabulary(spark, data_dir)
    counts = T.cooccurrence_pairs(lower_line_words(spark, data_dir), window, vocabulary=vocab)
    out = new_output_dir(spark, "pair_cooccurrence")
    counts.write.parquet(os.path.join(out, "table"))
    written = spark.read.parquet(os.path.join(out, "table"))
    io.write_lines(written.select(F.format_string("%s,%s\t%d", "word", "neighbor", "n").alias("value")),
                   os.path.join(out, "pairs"))
    return written


def stripe_cooccurrence_build(spark: SparkSession, data_dir: str, window: int = 2) -> DataFrame:
    """Each word's map of symmetric neighbor counts within ``window`` ``(word, stripe)``."""
    return T.cooccurrence_stripes(lower_line_words(spark, data_dir), window)


def cooccurrence_stripes_vocabulary(spark: SparkSession, data_dir: str, window: int = 2) -> DataFrame:
    """Symmetric neighbor stripes among the top-50 terms ``(word, stripe)``."""
    vocab = top_vocabulary(spark, data_dir)
    return T.cooccurrence_stripes(lower_line_words(spark, data_dir), window, vocabulary=vocab)


# ------------------------------------------------------------ approximate

def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated document frequency of every term, files as documents."""
    from tessera.operators.sketches import approx_document_frequency as estimate
    return estimate(analysed_terms(spark, data_dir, doc_col="file_name"), "file_name")


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Approximately the 50 most frequent terms, from bounded per-task summaries."""
    from tessera.operators.sketches import approx_top_terms as estimate
    return estimate(analysed_terms(spark, data_dir), k)


# ------------------------------------------------ result SQL (DuckDB)
# Each statement states a job's result over the tables registered as views
# under their own names; the tests compare the job with it.

_WORDS = "regexp_extract_all({}, '[^ \\t\\n\\r\\f]+')"

DOCUMENT_WORD_POSITIONS_SQL = f"""
SELECT doc_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT doc_id, {_WORDS.format('text')} AS w FROM articles)
"""

LINE_WORD_POSITIONS_SQL = f"""
WITH lines AS (
  SELECT doc_id, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS line_no, unnest(l) AS line
  FROM (SELECT doc_id, regexp_split_to_array(text, '\\r\\n|\\r|\\n') AS l FROM articles))
SELECT doc_id, line_no, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT doc_id, line_no, {_WORDS.format('line')} AS w FROM lines)
"""

LATEST_WORD_PER_DOCUMENT_POSITION_SQL = f"""
SELECT pos, doc_id, word FROM (
  SELECT *, row_number() OVER (PARTITION BY pos ORDER BY doc_id DESC) AS r
  FROM ({DOCUMENT_WORD_POSITIONS_SQL})) WHERE r = 1
"""

LATEST_WORD_PER_LINE_POSITION_SQL = f"""
SELECT pos, doc_id, word FROM (
  SELECT *, row_number() OVER (PARTITION BY pos ORDER BY doc_id DESC, line_no) AS r
  FROM ({LINE_WORD_POSITIONS_SQL})) WHERE r = 1
"""

STOP_LIST_WORDS_SQL = """
SELECT DISTINCT w AS word FROM (
  SELECT trim(split_part(line, chr(9), 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS w
  FROM stopword_lines) WHERE w <> ''
"""

_POSTING_PARTS = """
  SELECT line_no, string_split(line, chr(9)) AS f,
         string_split(replace(replace(string_split(line, chr(9))[2], '(', ''), ')', ''), ', ') AS p
  FROM posting_lines"""

PARSED_POSTINGS_SQL = f"""
SELECT line_no, CAST(f[1] AS INTEGER) AS pos, CAST(p[1] AS BIGINT) AS doc_id, p[2] AS word
FROM ({_POSTING_PARTS})
WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND len(p) >= 2 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND p[2] <> ''
"""

LATEST_WORD_FROM_POSTINGS_SQL = f"""
SELECT pos, doc_id, word FROM (
  SELECT *, row_number() OVER (PARTITION BY pos ORDER BY doc_id DESC, word) AS r
  FROM ({PARSED_POSTINGS_SQL})) WHERE r = 1
"""

FORWARD_WORD_PAIRS_SQL = f"""
WITH lines AS (
  SELECT unnest(regexp_split_to_array(lower(text), '\\r\\n|\\r|\\n')) AS line FROM articles),
     w AS (SELECT {_WORDS.format('line')} AS w FROM lines),
     p AS (SELECT w, generate_subscripts(w, 1) AS i FROM w),
     pairs AS (
  SELECT w[i] AS word, w[i + 1] AS neighbor FROM p WHERE i + 1 <= len(w)
  UNION ALL
  SELECT w[i], w[i + 2] FROM p WHERE i + 2 <= len(w))
SELECT word, neighbor, count(*) AS n FROM pairs GROUP BY word, neighbor
"""

REFRESHED_POSTINGS_SQL = f"""
SELECT pos, doc_id, word FROM ({PARSED_POSTINGS_SQL}) WHERE doc_id NOT IN (SELECT doc_id FROM articles)
UNION ALL
SELECT pos, doc_id, word FROM ({LINE_WORD_POSITIONS_SQL})
"""

WORD_ASSOCIATIONS_SQL = f"""
WITH pairs AS ({FORWARD_WORD_PAIRS_SQL}),
     counted AS (SELECT word, neighbor, n, CAST(sum(n) OVER (PARTITION BY word) AS DOUBLE) AS w,
                        CAST(sum(n) OVER (PARTITION BY neighbor) AS DOUBLE) AS m, CAST(sum(n) OVER () AS DOUBLE) AS t FROM pairs),
     scored AS (SELECT word, neighbor, n, n * log2(n * t / (w * m)) AS score FROM counted WHERE n * t > w * m)
SELECT word, CAST(r AS INTEGER) AS rank, neighbor, n, score
FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY round(score, 9) DESC, neighbor) AS r FROM scored) WHERE r <= 10
"""
