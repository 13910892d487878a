"""Column expressions shared by the corpus jobs.

Everything here is a built-in Spark expression, evaluated in the JVM inside
whole-stage code generation; only :func:`stem_column` and
:func:`distinct_stems` run Python, and they remember the words already stemmed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from tessera.functions.porter import stem

# Line breaks: CRLF, lone CR or lone LF (CRLF is tried first).
LINE_BREAK = "\r\n|\r|\n"

# A whitespace word: a maximal run of characters other than space, tab, LF,
# CR and FF.  No-break and other Unicode spaces belong to words.
WHITESPACE_WORD = "[^ \t\n\r\f]+"

# Analysis tokens: a run of Unicode letters, a run of decimal digits, or a
# run of one repeated character that is none of letter, digit, whitespace,
# separator or the information separators U+001C..U+001F.  Group 0 is the
# whole match; the back-reference makes "..." one token and ".," two.
ANALYSIS_TOKEN = r"\p{L}+|\p{Nd}+|([^\p{L}\p{Nd}\s\p{Z}\x1C-\x1F])\1*"


def split_lines(text: Column) -> Column:
    """Array of the lines of a text; empty lines are kept, as is a trailing one."""
    return F.split(text, LINE_BREAK, -1)


def whitespace_words(line: Column) -> Column:
    """Array of the whitespace-separated words of a line, in order."""
    return F.regexp_extract_all(line, F.lit(WHITESPACE_WORD), 0)


def analysis_tokens(text: Column) -> Column:
    """Array of the analysis tokens of a text, in order."""
    return F.regexp_extract_all(text, F.lit(ANALYSIS_TOKEN), 0)


# Stems already computed in this Python worker.  Word frequencies follow
# Zipf's law, so almost every token of a batch is found here and only new
# forms reach the stemmer.
_STEM_CACHE: dict[str, str] = {}
_STEM_CACHE_LIMIT = 1_000_000


def _stems(words: set[str]) -> dict[str, str]:
    """A dictionary that holds the stem of each of ``words``, stemmed at most once per worker."""
    cache = _STEM_CACHE
    fresh = [w for w in words if w not in cache]
    if len(cache) + len(fresh) > _STEM_CACHE_LIMIT:
        cache.clear()
        fresh = words
    for w in fresh:
        cache[w] = stem(w)
    return cache


@pandas_udf(StringType())
def stem_column(words: pd.Series) -> pd.Series:
    """Porter stem of each lower-cased word in an Arrow batch."""
    return words.map(_stems(set(words.dropna())), na_action="ignore")


@pandas_udf(ArrayType(StringType()))
def distinct_stems(words: pd.Series) -> pd.Series:
    """Distinct Porter stems of each array of lower-cased words."""
    stems = _stems({w for row in words.dropna() for w in row})
    return words.map(lambda row: list({stems[w] for w in row}), na_action="ignore")
