"""Approximate corpus statistics with bounded memory.

* Distinct counts (documents per term, students per group): a DataSketches
  HLL sketch per key (``hll_sketch_agg``), merged partially in every task,
  instead of an exact distinct shuffle.  The sketch keeps exact hash coupons
  while a set is small, so small counts are exact; with ``lg_k=14`` the
  relative standard error of large counts is about 0.8%.
* Frequent terms: mergeable Misra-Gries summaries.  Every task folds its
  Arrow batches into a summary of at most ``m`` counters (memory bounded by
  ``m`` plus one batch); summaries are then summed per term.  Each estimate
  undercounts by at most ``N / (m + 1)`` for ``N`` occurrences in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys, value: str, name: str, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct ``value`` per group of ``keys``, as ``name`` (double)."""
    # Sketches skip empty strings, so they take a hash of the value.
    sketch = F.hll_sketch_agg(F.when(F.col(value).isNotNull(), F.xxhash64(value)), lg_k)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def approx_document_frequency(term_rows: DataFrame, doc_col: str = "doc_id", lg_k: int = 14) -> DataFrame:
    """Estimated distinct documents per term ``(term, df_est)``."""
    return approx_distinct(term_rows, ["term"], doc_col, "df_est", lg_k)


def _reduce(counts: pd.Series, m: int) -> pd.Series:
    """Keep the ``m`` largest counters, each lowered by the (m+1)-th largest count."""
    if len(counts) <= m:
        return counts
    top = counts.nlargest(m + 1)
    floor = top.iloc[-1]
    kept = top.iloc[:m] - floor
    return kept[kept > 0]


def _misra_gries(m: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf["term"].value_counts()
            summary = _reduce(summary.add(batch, fill_value=0).astype("int64"), m)
        yield pd.DataFrame({"term": summary.index.astype(object), "n": summary.to_numpy("int64")})
    return summarise


def approx_top_terms(term_rows: DataFrame, k: int = 50, m: int = 4000) -> DataFrame:
    """Approximately the ``k`` most frequent terms ``(term, n_est)`` in one pass.

    With ``m`` counters per task each ``n_est`` is at most ``N / (m + 1)``
    below the true count, so any term whose count clears the k-th count by
    twice that margin is reported.
    """
    summaries = term_rows.select("term").mapInPandas(_misra_gries(m), "term string, n long")
    est = summaries.groupBy("term").agg(F.sum("n").alias("n_est"))
    return est.orderBy(F.desc("n_est"), F.asc("term")).limit(k)
