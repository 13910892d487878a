"""Toxicity scores from averaged subword embeddings.

A word is the bag of its character n-grams, each with an embedding.  The
embeddings of a few neighbouring words are averaged and go through a linear
softmax; a document scores as high as its most toxic neighbourhood, so one
insult is not diluted by a long text.  Embeddings and softmax are trained
together, by gradient descent on that highest neighbourhood.  Misspelt or
inflected words never seen in training share n-grams with those that were.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import FOLD, Words, hash_words, slices
from tessera.plans.tables import table

GRAMS = range(3, 7)
BUCKETS = 1 << 18
NEIGHBOURS = 3


class Model(NamedTuple):
    """The contribution of each n-gram bucket to the softmax's log-odds, and their offset."""

    weights: np.ndarray
    offset: float


def word_grams(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of the ``chosen`` words between ``<`` and ``>``, and whose they are."""
    size = words.end[chosen] - words.begin[chosen] + 2
    first = np.concatenate(([0], np.cumsum(size)))
    letters = np.empty(first[-1], dtype=np.uint64)
    owner = np.repeat(np.arange(len(chosen)), size)
    place = np.arange(first[-1]) - first[owner]
    inner = (place > 0) & (place < size[owner] - 1)
    letters[inner] = words.data[(words.begin[chosen][owner] + place - 1)[inner]]
    letters[first[:-1]], letters[first[1:] - 1] = ord("<"), ord(">")
    buckets, owners = [], []
    for n in GRAMS:
        starts = np.flatnonzero(place <= size[owner] - n)
        gram = np.full(len(starts), n, dtype=np.uint64)
        for i in range(n):
            gram = gram * np.uint64(0x100000001B3) ^ letters[starts + i]
        buckets.append(((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64))
        owners.append(owner[starts])
    return np.concatenate(buckets), np.concatenate(owners)


def neighbourhoods(first: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean over the n-grams of each word and the next ones of its text."""
    begin = np.arange(len(sums))
    end = np.minimum(begin + NEIGHBOURS, np.repeat(first[1:], np.diff(first)))
    total, number = (np.concatenate(([0], np.cumsum(x))) for x in (sums, counts))
    return (total[end] - total[begin]) / (number[end] - number[begin])


def train(texts: list[str], labels: list[int], dims: int = 8, updates: int = 400, batch: int = 64, rate: float = 0.3, seed: int = 1) -> Model:
    """Fit embeddings and softmax to labelled texts with adaptive gradient steps."""
    rnd = np.random.default_rng(seed)
    vectors = rnd.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    # Two classes: the softmax depends only on the difference of their output vectors.
    out, offset = rnd.normal(0, 1, dims).astype(np.float32), 0.0
    steps = np.full(BUCKETS, 1e-6, dtype=np.float32)
    out_steps = offset_steps = 1e-6
    words = hash_words(pa.array(texts, pa.string()), fold=True)
    _, chosen, kind = np.unique(words.hash, return_index=True, return_inverse=True)
    gram, owner = word_grams(words, chosen)
    order = np.argsort(owner, kind="stable")
    gram, counts = gram[order], np.bincount(owner, minlength=len(chosen))
    cuts = np.concatenate(([0], np.cumsum(counts)))
    labels = np.array(labels, dtype=np.float64)
    filled = np.flatnonzero(np.diff(words.first))
    parts = max(1, len(filled) // batch)
    for _ in range(-(-updates // parts) if len(filled) else 0):
        for rows in np.array_split(rnd.permutation(filled), parts):
            own = kind[_ranges(words.first[rows], words.first[rows + 1])]
            first = np.concatenate(([0], np.cumsum(words.first[rows + 1] - words.first[rows])))
            used, where = np.unique(own, return_inverse=True)
            near = neighbourhoods(first, _word_sums(vectors @ out, gram, cuts, used)[where], counts[own])
            tops = [a + int(near[a:b].argmax()) for a, b in zip(first, first[1:])]
            picked = [own[top:min(top + NEIGHBOURS, b)] for top, b in zip(tops, first[1:])]
            log_odds = near[tops] + offset
            error = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30))) - labels[rows]
            grams = [np.concatenate([gram[cuts[k]:cuts[k + 1]] for k in p]) for p in picked]
            share = np.concatenate([np.full(len(g), e / len(g)) for g, e in zip(grams, error)])
            index, inverse = np.unique(np.concatenate(grams), return_inverse=True)
            slope = np.bincount(inverse, weights=share).astype(np.float32)
            out_slope = slope @ vectors[index]
            steps[index] += (slope * slope) * (out @ out)
            vectors[index] -= rate * np.outer(slope / np.sqrt(steps[index]), out)
            out_steps += float(out_slope @ out_slope)
            out -= 0.1 * rate * out_slope / np.sqrt(out_steps)
            offset_steps += float(error.mean()) ** 2
            offset -= 0.1 * rate * float(error.mean()) / np.sqrt(offset_steps)
    return Model((vectors @ out).astype(np.float32), float(offset))


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    size = end - begin
    return np.repeat(begin - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())


def _word_sums(weights, gram, cuts, chosen) -> np.ndarray:
    """Sum of the weights of the n-grams of each chosen word."""
    values = weights[gram[_ranges(cuts[chosen], cuts[chosen + 1])]]
    return np.add.reduceat(values, np.concatenate(([0], np.cumsum(cuts[chosen + 1] - cuts[chosen])[:-1])))


def scores(model: Model, texts) -> np.ndarray:
    """Probability of the toxic class for each text; 0 without words."""
    words = hash_words(texts, fold=True)
    out = np.zeros(len(words.first) - 1)
    if len(words.hash):
        _, chosen, kind = np.unique(words.hash, return_index=True, return_inverse=True)
        gram, owner = word_grams(words, chosen)
        sums = np.bincount(owner, weights=model.weights[gram], minlength=len(chosen))
        counts = np.bincount(owner, minlength=len(chosen))
        near = neighbourhoods(words.first, sums[kind], counts[kind])
        filled = np.flatnonzero(np.diff(words.first))
        top = np.maximum.reduceat(near, words.first[filled])
        out[filled] = 1 / (1 + np.exp(-np.clip(top + model.offset, -30, 30)))
    return out


def held_out(doc_id):
    """Rows whose labels are kept for measuring: a fifth, by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int, max_chars: int) -> tuple[list[str], list[int]]:
    """Texts and labels to learn from: at most ``per_class`` documents of each class, chosen by a
    hash of the id, without held-out ones and those over ``max_chars`` characters.

    Labels are matched with documents before the choice, so labels of other documents change nothing.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    usable = docs.where(F.length("text") <= max_chars).select("doc_id").distinct().join(known, "doc_id")
    ids = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    # At most 2 * per_class rows, so the broadcast is bounded.
    rows = docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(F.broadcast(ids[0].unionAll(ids[1])), "doc_id")
    # Rows that share an id do not widen the sample.
    rows = rows.orderBy(F.xxhash64("doc_id", "text"), "text").limit(2 * per_class).select("text", "toxic").collect()
    return [r.text for r in rows], [r.toxic for r in rows]


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1000, max_chars: int = 20_000) -> Model:
    """Learn from a bounded sample (see ``training_sample``); without both classes every score stays below 0.5."""
    texts, classes = training_sample(docs, labels, per_class, max_chars)
    return train(texts, classes) if len(set(classes)) == 2 else Model(np.zeros(BUCKETS, np.float32), -1.0)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels (doc_id, toxic)`` and score every row of ``docs (doc_id, text)``.

    Only texts are inputs of a score, and whole texts are scored.  Returns
    ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5
    on) per input row.  Texts without words score 0.
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(fit(docs, labels)))
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        fitted = Model(*held.value)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores(fitted, part["text"]))], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_type}, score double")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``score_toxicity`` predicts to be toxic, in one pass and without a shuffle."""
    held = docs.sparkSession.sparkContext.broadcast(tuple(fit(docs, labels)))

    def run(batches):
        fitted = Model(*held.value)
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(scores(fitted, part["text"]) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document, learnt from the labels of the folder."""
    return score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
