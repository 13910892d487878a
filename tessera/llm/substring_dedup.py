"""Removal of passages that occur more than once in a corpus.

Every window of ``width`` consecutive words is hashed with a rolling
polynomial.  Windows whose hash occurs anywhere else, in the same document or
another, are repeated; overlapping and adjacent repeated windows merge into
maximal intervals, and the words in them are removed, in every copy.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared_items import count_groups, deal, pack_items, unpack_replies, ITEM_SCHEMA
from tessera.llm.words import hash_windows, hash_words
from tessera.plans.tables import table


def covered_words(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that begins at one of ``starts``."""
    change = np.zeros(n + 1, dtype=np.int64)
    change[starts] += 1
    change[starts + width] -= 1
    return np.cumsum(change[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Documents without the words of repeated ``width``-word windows.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``removed`` (maximal intervals of removed words, first word and end) and
    ``text`` (the kept words joined by one space).  A null text has no
    words; a row that occurs twice repeats all its windows; rows keep a null
    ``doc_id``.
    """
    rows, bits = deal(docs.select("doc_id", "text"), "doc_id", "text")
    doc_type = rows.schema["doc_id"].dataType.simpleString()

    def windows(group: pa.Table) -> pa.Table:
        hashes, _ = hash_windows(hash_words(group["text"]), width)
        return pack_items(group["part"][0].as_py(), np.unique(hashes), bits)

    def rewrite(group: pa.Table, replies: pa.Table) -> pa.Table:
        words = hash_words(group["text"])
        hashes, starts = hash_windows(words, width)
        _, where, here = np.unique(hashes, return_inverse=True, return_counts=True)
        repeated = (here > 1) | (unpack_replies(replies) > 1) if len(here) else np.zeros(0, bool)
        gone = covered_words(starts[repeated[where.ravel()]], width, len(words.hash))
        total = np.concatenate(([0], np.cumsum(gone)))
        # An interval also ends where its document does.
        opens = np.zeros(len(gone) + 1, dtype=bool)
        opens[words.first] = True
        begin = np.flatnonzero(gone & (opens[:-1] | ~np.concatenate(([False], gone[:-1]))))
        end = np.flatnonzero(gone & (opens[1:] | ~np.concatenate((gone[1:], [False])))) + 1
        inside = np.searchsorted(begin, words.first)
        shift = np.repeat(words.first[:-1], np.diff(inside))
        spans = pa.StructArray.from_arrays([pa.array(begin - shift, pa.int64()), pa.array(end - shift, pa.int64())], ["first", "end"])
        texts = []
        for i, text in enumerate(group["text"].cast(pa.binary()).to_pylist()):
            a, b = words.first[i], words.first[i + 1]
            own = (text or b"").split()
            texts.append(b" ".join(compress(own, (~gone[a:b]).tolist()) if total[b] > total[a] else own))
        return pa.table({
            "doc_id": group["doc_id"], "n_words": pa.array(np.diff(words.first), pa.int64()),
            "n_removed": pa.array(total[words.first[1:]] - total[words.first[:-1]], pa.int64()),
            "removed": pa.ListArray.from_arrays(pa.array(inside, pa.int32()), spans),
            "text": pa.array(texts, pa.binary()).cast(pa.string())})

    replies = count_groups(rows.groupBy("part").applyInArrow(windows, ITEM_SCHEMA), bits)
    return (rows.groupBy("part").cogroup(replies.groupBy("part"))
            .applyInArrow(rewrite, f"doc_id {doc_type}, n_words long, n_removed long, "
                          "removed array<struct<first: long, end: long>>, text string"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of every document after removing repeated 35-word passages."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")
