"""Near-duplicate documents found by compressed minimum hashes.

A document's shingles are dealt to buckets, and of the least hash in a bucket
a register keeps only its number of leading zeros and the next bits.  An empty
bucket takes the register of another, chosen by a fixed order of its own, so
registers of two documents agree as often as their sets overlap, however short
the texts are.  Documents whose registers agree in a whole band are
candidates.  Their estimated similarity, corrected for registers that agree by
chance, drops most false ones before the full sets decide.

Copies are not expanded into pairs: equal sets are one vertex, and the others of
a band are first compared with the one that is most like all others.  Then only
those still outside the band's largest component are compared with the rest,
and only with members that share one of their rarest shingles.  Two sets that
reach the threshold must share one; copies of a text that were each edited too
much in their own way share none, so they are not compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.ngram_join import may_link, prefixes, set_digest, shingle_sets, verified
from tessera.llm.shared_items import deal
from tessera.llm.store import stored
from tessera.llm.words import U64, mix, slices
from tessera.plans.tables import table

# Two sets that are alike by 0.85 agree in none of the bands once in 100 million times.
BANDS = 32
ROWS = 5
BUCKETS = BANDS * ROWS
# Bits of a least hash kept after its leading zeros and first one.
BITS = 10
# How far an estimate may lie below the threshold: seven standard deviations at 0.85.
SLACK = 0.2
# Where each bucket looks for a register if it is empty.
LENDERS = np.stack([np.random.default_rng(i).permutation(BUCKETS) for i in range(BUCKETS)])


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each set of hashes; zeros for an empty set."""
    size = np.array([len(s) for s in sets])
    hashes = np.concatenate([np.zeros(0, U64), *sets])
    bucket = ((hashes >> U64(32)) * U64(BUCKETS) >> U64(32)).astype(np.int64)
    least = np.full(len(sets) * BUCKETS, ~U64(0))
    np.minimum.at(least, np.repeat(np.arange(len(sets)) * BUCKETS, size) + bucket, mix(hashes + U64(1)) >> U64(1))
    filled = least != ~U64(0)
    # 52 bits fit a double exactly, so its exponent tells the leading zeros.
    digits = least >> U64(11)
    zeros = 52 - np.frexp(digits.astype(np.float64))[1]
    after = (digits << (zeros + 13).astype(U64)) >> U64(64 - BITS)
    own = np.where(filled, (zeros.astype(np.int64) << BITS | after.astype(np.int64)) + 1, 0).reshape(-1, BUCKETS)
    out = own.copy()
    row, column = np.nonzero((own == 0) & (size > 0)[:, None])
    for turn in range(BUCKETS):
        if not len(row):
            break
        out[row, column] = own[row, LENDERS[column, turn]]
        still = out[row, column] == 0
        row, column = row[still], column[still]
    return out.astype("<u2")


def chance_agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How often registers of unrelated sets of ``a`` and ``b`` hashes agree.

    The least of ``n`` hashes has density ``n * exp(-n * x)``; sum over the
    cells that a register tells apart, ``2 ** BITS`` of one width for each number of zeros.
    """
    a, b = np.maximum(1, a / BUCKETS), np.maximum(1, b / BUCKETS)
    total = np.zeros(len(a))
    for zeros in range(52):
        high = 2.0 ** -zeros
        total += high / 2 / (1 << BITS) * (np.exp(-(a + b) * high / 2) - np.exp(-(a + b) * high))
    return total * a * b / (a + b)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, digest, registers)`` of every row of ``docs (doc_id, text_hash, text)``."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches):
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = shingle_sets(rows["text"], width)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["text_hash"], pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_digest, sets), pa.binary()),
                     pa.array([r.tobytes() for r in registers(sets)], pa.binary())],
                    names=["doc_id", "text_hash", "n_shingles", "digest", "registers"])

    return docs.mapInArrow(sketch, f"doc_id {doc_type}, text_hash long, n_shingles long, digest binary, registers binary")


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sizes and registers allow the similarity."""
    def keep(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, BUCKETS) for c in ("registers_a", "registers_b"))
            chance = chance_agreement(*(batch[c].to_numpy() for c in ("size_a", "size_b")))
            estimate = ((a == b).mean(axis=1) - chance) / (1 - chance)
            yield batch.select(["a", "b"]).filter(pa.array(estimate >= percent / 100 - SLACK))

    side = lambda c: classes.select(F.col("vertex").alias(c), F.col("n_shingles").alias(f"size_{c}"), F.col("registers").alias(f"registers_{c}"))
    near = F.expr(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    return pairs.join(side("a"), "a").join(side("b"), "b").where(near).mapInArrow(keep, "a long, b long")


def class_texts(vertices: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``(vertex, text)``: one text of each class in ``vertices (vertex)``."""
    needed = vertices.join(classes, "vertex").select("vertex", "doc_id", "text_hash")
    return docs.join(needed, ["doc_id", "text_hash"]).groupBy("vertex").agg(F.first("text").alias("text"))


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of classes whose full sets reach the similarity; only texts of these pairs are read into sets."""
    pairs = stored(pairs, "candidates")
    texts = class_texts(pairs.select(F.explode(F.array("a", "b")).alias("vertex")).distinct(), classes, docs)

    def items(batches):
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = shingle_sets(rows["text"], width)
                yield pa.RecordBatch.from_arrays([rows["vertex"], pa.array([len(s) for s in sets], pa.int64()),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "size", "items"])

    return verified(pairs, stored(texts.mapInArrow(items, "id long, size long, items binary"), "sets"), percent)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more of their word shingles.

    ``docs`` needs ``doc_id`` and ``text``.  A-Z is lower-cased; a text with
    fewer than ``width`` words is one shingle; null, empty and blank texts
    link with nothing.  Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable) and
    ``kept``, whether the row is that one.  Rows without a ``doc_id`` take no
    part: they have no component and are kept.  Rows that share an id are
    told apart by their texts.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    rows = stored(sketches(docs, width), "sketches")
    named = rows.where("n_shingles > 0 and doc_id is not null")
    classes = stored(named.groupBy("digest").agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "registers")).alias("of"))
                     .select(F.monotonically_increasing_id().alias("vertex"), "digest", "of.*"), "classes")
    band = lambda i: F.xxhash64(F.lit(i), F.expr(f"substring(registers, {2 * ROWS * i + 1}, {2 * ROWS})"))
    bands = classes.select("vertex", F.explode(F.array(*map(band, range(BANDS)))).alias("band"))
    sized = stored(bands.join(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"), "bands")
    # A vertex that shares large bands is like many others.
    weighed = stored(sized.join(sized.groupBy("vertex").agg(F.sum("n").alias("weight")), "vertex").select("band", "vertex", "weight"), "weighed")
    pivots = weighed.groupBy("band").agg(F.max(F.struct("weight", "vertex"))["vertex"].alias("first"))
    members = stored(weighed.join(pivots, "band").select("band", "vertex", "first"), "members")

    def links(pairs: DataFrame) -> DataFrame:
        return stored(confirmed(likely(pairs.distinct(), classes, percent), classes, docs, width, percent), "links")

    first = links(members.where("vertex != first").select(F.least("first", "vertex").alias("a"), F.greatest("first", "vertex").alias("b")))
    roots = connected_components(first)
    labelled = stored(members.join(roots.withColumnRenamed("id", "vertex"), "vertex", "left").select("band", "vertex", F.coalesce("root", "vertex").alias("root")), "labelled")
    largest = (labelled.groupBy("band", "root").count().groupBy("band").agg(F.max(F.struct("count", "root")).alias("most"), F.count("*").alias("n"))
               .where("n > 1").select("band", F.col("most.root").alias("main")))
    mixed = stored(labelled.join(largest, "band"), "mixed")
    texts, bits = deal(stored(class_texts(mixed.select("vertex").distinct(), classes, docs), "texts"), "vertex")
    rare = prefixes(texts, texts.join(classes, "vertex").select("part", "digest", "vertex"), bits, width, percent)
    # Members of a band meet on a rare shingle that both hold, early enough in both sets to leave room for the others.
    placed = stored(mixed.join(rare.select(F.col("id").alias("vertex"), "size", F.inline("prefix")), "vertex")
                    .select(F.xxhash64("band", "token").alias("meeting"), "vertex", "root", (F.col("root") == F.col("main")).alias("inside"), "size", "place"), "placed")
    outside = placed.where("not inside").select("meeting", *(F.col(c).alias(f"other_{c}") for c in ("vertex", "root", "size", "place")))
    kinds = placed.select("meeting", "size", "place").distinct().join(outside.select("meeting", "other_size", "other_place").distinct(), "meeting")
    fitting = stored(kinds.where(may_link(percent, *map(F.col, ("size", "place", "other_size", "other_place")))), "fitting")
    rest = placed.join(fitting, ["meeting", "size", "place"]).join(outside, ["meeting", "other_size", "other_place"]).where(
        "root != other_root and (inside or vertex < other_vertex)").withColumnRenamed("other_vertex", "other")
    roots = connected_components(first.unionByName(links(rest.select(F.least("vertex", "other").alias("a"), F.greatest("vertex", "other").alias("b")))))

    grouped = stored(classes.join(roots.withColumnRenamed("id", "vertex"), "vertex", "left").select("digest", "doc_id", F.coalesce("root", "vertex").alias("root")), "grouped")
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = rows.select("doc_id", "n_shingles", "digest").join(grouped.join(smallest, "root").select("digest", "component_id"), "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, and whether it is the one to keep."""
    return near_duplicates(table(spark, data_dir, "documents"))
