"""Packing of tokenized documents into training sequences of one length.

Documents are cut into full windows and a rest.  The histogram of rests is
packed as a whole: all combinations of up to three lengths that fill a window
are listed, non-negative least squares finds how often each is to be used so
that together they use up the histogram, and what rounding leaves is packed
greedily, longest first.  The plan holds lengths and counts only, so its size
does not grow with the corpus; Spark then deals the pieces to its places.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.llm.tokens import Encoder, tokenizer_file
from tessera.llm.words import slices
from tessera.plans.tables import table

# Lengths are counted in units of this many tokens, rounded up.
UNIT = 8
# Rows of one length numbered by one task.
CHUNK_ROWS = 100_000


def combinations(full: int) -> np.ndarray:
    """All ways to fill ``full`` units with one, two or three pieces; zeros stand for no piece."""
    a, b = np.meshgrid(np.arange(full + 1), np.arange(full + 1))
    c = full - a - b
    keep = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def non_negative_least_squares(combos: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """How often to use each combination so that the pieces used come close to ``counts``.

    Accelerated projected gradient; row ``i`` of the design matrix holds how many
    pieces of length ``i`` each combination has, so it is never built.
    """
    def used(x):
        total = sum(np.bincount(combos[:, i], weights=x, minlength=len(counts)) for i in range(3))
        total[0] = 0
        return total

    probe = np.ones(len(combos))
    for _ in range(20):
        probe = used(probe)[combos].sum(axis=1)
        norm = np.linalg.norm(probe)
        probe /= norm
    x = ahead = np.zeros(len(combos))
    speed = 1.0
    for _ in range(steps):
        miss = used(ahead) - counts
        miss[0] = 0
        new = np.maximum(0, ahead - miss[combos].sum(axis=1) / norm)
        faster = (1 + math.sqrt(1 + 4 * speed * speed)) / 2
        ahead = new + (speed - 1) / faster * (new - x)
        x, speed = new, faster
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths (in units) and how many sequences use each.

    ``counts[i]`` pieces have length ``i``; the last index fills a sequence.
    """
    full, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), []
    combos = combinations(full)
    times = non_negative_least_squares(combos, counts.astype(float))
    for i in np.argsort(-times, kind="stable"):
        if times[i] < 0.5:
            break
        lengths, own = np.unique(combos[i][combos[i] > 0], return_counts=True)
        n = min(round(times[i]), int((left[lengths] // own).min()))
        if n > 0:
            left[lengths] -= own * n
            plan.append((combos[i][combos[i] > 0].tolist(), n))
    while left[1:].any():
        room, picked, rest = full, [], left.copy()
        while room and (fits := np.flatnonzero(rest[1:room + 1])).size:
            length = int(fits[-1]) + 1
            picked.append(length)
            rest[length] -= 1
            room -= length
        lengths, own = np.unique(picked, return_counts=True)
        n = int((left[lengths] // own).min())
        left[lengths] -= own * n
        plan.append((picked, n))
    return plan


def pack_pieces(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window`` tokens.

    Every sequence holds at most ``window`` tokens, without gaps from 0.
    """
    pieces = pieces.withColumn("units", F.ceil(F.col("length") / UNIT).cast("int"))
    total = pieces.groupBy("units").count().collect()
    counts = np.zeros(window // UNIT + 1, dtype=np.int64)
    for r in total:
        counts[r.units] = r["count"]
    rows, first = [], 0
    taken = np.zeros_like(counts)
    for lengths, times in plan_sequences(counts):
        for place, units in enumerate(lengths):
            rows.append((units, int(taken[units]), int(taken[units]) + times, first, place))
            taken[units] += times
        first += times
    spark = pieces.sparkSession
    places = spark.createDataFrame(rows, "units int, low long, high long, first_sequence long, place int")

    # The number of a piece among those of its length: chunks are numbered apart and moved by the rows before them.
    identity = [c for c in pieces.columns if c != "units"]
    chunks = int(counts.max()) // CHUNK_ROWS + 1
    dealt = pieces.withColumn("chunk", F.pmod(F.xxhash64(*identity), F.lit(chunks)))
    before = dealt.groupBy("units", "chunk").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("units").orderBy("chunk")) - F.col("count")).drop("count")
    ranked = dealt.withColumn("own", F.row_number().over(Window.partitionBy("units", "chunk").orderBy(*identity)) - 1)
    ranked = ranked.join(before, ["units", "chunk"]).withColumn("rank", F.col("own") + F.col("before"))
    placed = ranked.join(places, "units").where("rank >= low and rank < high").withColumn(
        "sequence_id", F.col("first_sequence") + F.col("rank") - F.col("low"))
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*identity, "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def token_pieces(docs: DataFrame, definition: str, window: int = 4096) -> DataFrame:
    """Tokenize ``docs (doc_id, text)`` and cut each document into full windows and a rest.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` and ``doc_tokens`` (ids of the document with
    its end id).  A null text is empty and has the end id only.
    """
    held = docs.sparkSession.sparkContext.broadcast(definition)
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        encoder = Encoder(held.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encoder.encode(part["text"].to_pylist())
                rows = [(i, s - a, min(window, b - s), zlib.crc32(ids[s:min(s + window, b)].astype("<u4")), b - a)
                        for i, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist())) for s in range(a, b, window)]
                row, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(row)), *(pa.array(x, pa.int64()) for x in rest)],
                                                 names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {doc_type}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, definition: str, window: int = 4096) -> DataFrame:
    """Sequences of at most ``window`` tokens that hold every id of every document once.

    See ``token_pieces`` and ``pack_pieces`` for the columns.  Rows without a
    ``doc_id`` and repeated rows are packed like others.
    """
    return pack_pieces(stored(token_pieces(docs, definition, window), "pieces"), window)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens of the word tokenizer."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
