"""Groups of documents whose sets of word n-grams are alike.

Two documents link when the Jaccard similarity of their sets reaches a
threshold.  Every set is put in one order, rarest n-gram first; two similar
sets must then share an n-gram of their prefixes.  Documents meet on those
n-grams, pairs that the length or positional filter rules out are dropped,
and each remaining pair is verified once, behind a suffix filter.

Copies are handled without listing all pairs of a group:

* equal sets are one vertex;
* on each prefix n-gram, first only the document with the fewest rarer
  n-grams (the one least edited) is compared with the others;
* then only documents still outside the largest component of an n-gram are
  compared with the rest of it.  Every pair that could join two components
  is among these, so the components are exact;
* the filters see only a set's size and the n-gram's place in it, so they are
  applied to the distinct ones first.  Texts that share a common passage but
  cannot be alike are never paired.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.shared_items import ITEM_SCHEMA, count_groups, deal, pack_items, shorten, unpack_replies
from tessera.llm.store import stored
from tessera.llm.words import hash_windows, hash_words, mix, slices
from tessera.plans.tables import table


# Bytes of an n-gram's hash that take part in counting how common it is; sets keep whole hashes.
COUNTED_BYTES = 4


def shingle_sets(texts, width: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    words = hash_words(texts, fold=True)
    hashes, starts = hash_windows(words, width, short=True)
    cuts = np.searchsorted(starts, words.first)
    return [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]


def set_digest(own: np.ndarray) -> bytes:
    """128 bits that name a set of hashes."""
    return np.array([own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)], dtype="<u8").tobytes()


def set_digests(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, part, n_shingles, digest)``: equal sets have equal 128-bit digests."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def digest(batches):
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = shingle_sets(rows["text"], width)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["part"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(map(set_digest, sets), pa.binary())], names=["doc_id", "part", "n_shingles", "digest"])

    return docs.mapInArrow(digest, f"doc_id {doc_type}, part long, n_shingles long, digest binary")


def prefixes(docs: DataFrame, chosen: DataFrame, bits: int, width: int, percent: int) -> DataFrame:
    """Prefix and set of every set in ``chosen (part, digest, vertex)``, without n-grams that no other document has.

    Returns ``(id, size, prefix array<struct<token, place>>, items)``, where ``id`` is the
    vertex, only for sets with such an n-gram in their prefix; the others link with nothing.
    """
    def items(group: pa.Table) -> pa.Table:
        hashes = np.concatenate(shingle_sets(group["text"], width))
        return pack_items(group["part"][0].as_py(), np.unique(shorten(hashes, bits, COUNTED_BYTES)), bits, COUNTED_BYTES)

    def order(group: pa.Table, answers: pa.Table) -> pa.Table:
        sets = shingle_sets(group["text"], width)
        known, here = np.unique(shorten(np.concatenate([np.zeros(0, np.uint64), *sets]), bits, COUNTED_BYTES), return_counts=True)
        replies = answers.filter(answers["range"].is_valid())
        seen = unpack_replies(replies)
        # Zero marks n-grams of one document only.
        rarity = np.where((seen == 1) & (here == 1), 0, seen)
        wanted = dict(zip(answers["digest"].to_pylist(), answers["vertex"].to_pylist()))
        out = {k: [] for k in ("id", "size", "prefix", "items")}
        for own in sets:
            vertex = wanted.pop(set_digest(own), None)
            if vertex is None:
                continue
            rare = rarity[np.searchsorted(known, shorten(own, bits, COUNTED_BYTES))]
            length = len(own) - math.ceil(percent * len(own) / 100) + 1
            first = np.lexsort((own, rare))[:length]
            skip = int((rare[first] == 0).sum())
            if skip < length:
                tokens = own[first[skip:]].view(np.int64).tolist()
                out["id"].append(vertex)
                out["size"].append(len(own))
                out["prefix"].append([{"token": t, "place": skip + i} for i, t in enumerate(tokens)])
                out["items"].append(own[rare > 0].tobytes())
        return pa.table([pa.array(out["id"], pa.int64()), pa.array(out["size"], pa.int64()),
                         pa.array(out["prefix"], pa.list_(pa.struct([("token", pa.int64()), ("place", pa.int64())]))),
                         pa.array(out["items"], pa.binary())], names=list(out))

    replies = count_groups(docs.groupBy("part").applyInArrow(items, ITEM_SCHEMA), bits, COUNTED_BYTES)
    answers = replies.unionByName(chosen.select("part", "digest", "vertex"), allowMissingColumns=True)
    return docs.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        order, "id long, size long, prefix array<struct<token: long, place: long>>, items binary")


def may_link(percent: int, size_a, place_a, size_b, place_b):
    """Length and positional filter: the first shared n-gram leaves room for enough others."""
    shared = F.least(size_a - place_a, size_b - place_b)
    return ((100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
            & (100 * shared >= percent * (size_a + size_b - shared)))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets really reach the threshold."""
    pivots = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)

    def counts(items):
        return np.diff(np.searchsorted(items, pivots), prepend=0, append=len(items))

    def check(batches):
        for batch in batches:
            keep = []
            for na, nb, a, b in zip(*(batch[c].to_pylist() for c in ("size_a", "size_b", "items_a", "items_b"))):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                need = math.ceil(percent * (na + nb) / (100 + percent))
                # Suffix filter: parts of the hash space with unequal counts cannot match fully.
                differ = na - len(a) + nb - len(b) + np.abs(counts(a) - counts(b)).sum()
                keep.append(differ <= na + nb - 2 * need and len(np.intersect1d(a, b, assume_unique=True)) >= need)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: sets.select(F.col("id").alias(c), F.col("size").alias(f"size_{c}"), F.col("items").alias(f"items_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a long, b long")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents linked by n-gram sets with a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``.  Words are compared with A-Z
    lower-cased; a text with fewer than ``width`` words is one n-gram.
    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links.  Null,
    empty and blank texts link with nothing; rows without a ``doc_id`` take
    no part and have no component; rows that share one are told apart by
    their texts.
    """
    rows, bits = deal(docs.select("doc_id", "text"), "doc_id")
    digests = stored(set_digests(rows, width), "digests")
    classes = stored(digests.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
                     .agg(F.min(F.struct("doc_id", "part")).alias("of")).select("digest", "of.*", F.monotonically_increasing_id().alias("vertex")), "classes")
    sets = stored(prefixes(rows.where("doc_id is not null"), classes, bits, width, percent), "sets")
    tokens = sets.select("id", "size", F.inline("prefix"))

    least = stored(tokens.groupBy("token").agg(F.min(F.struct("place", "id", "size")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("token", "first"), "first")
    stars = tokens.join(least, "token").where(
        (F.col("id") != F.col("first.id")) & may_link(percent, F.col("size"), F.col("place"), F.col("first.size"), F.col("first.place")))
    links = stored(verified(_ordered(stars, "id", "first.id"), sets, percent), "links")
    roots = connected_components(links)

    labelled = stored(tokens.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "tokens")
    largest = stored(labelled.groupBy("token", "root").count().groupBy("token")
                     .agg(F.max(F.struct("count", "root")).alias("most"), F.count("*").alias("n"))
                     .where("n > 1").select("token", F.col("most.root").alias("main")), "main")
    mixed = stored(labelled.join(largest, "token"), "mixed")
    outside = mixed.where("root != main").select("token", *(F.col(c).alias(f"{c}_o") for c in ("id", "size", "place", "root")))
    kinds = mixed.select("token", "size", "place").distinct()
    fitting = stored(kinds.join(outside.select("token", "size_o", "place_o").distinct(), "token")
                     .where(may_link(percent, F.col("size"), F.col("place"), F.col("size_o"), F.col("place_o"))), "fitting")
    rest = mixed.join(fitting, ["token", "size", "place"]).join(outside, ["token", "size_o", "place_o"]).where(
        (F.col("root") != F.col("root_o")) & ((F.col("root") == F.col("main")) | (F.col("id") < F.col("id_o"))))
    more = verified(_ordered(rest, "id", "id_o"), sets, percent)
    roots = connected_components(links.unionByName(more))

    members = stored(classes.join(roots.withColumnRenamed("id", "vertex"), "vertex", "left")
                     .select("digest", "doc_id", F.coalesce("root", "vertex").alias("root")), "members")
    named = stored(members.join(members.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root")
                   .select("digest", "component_id"), "named")
    linked = digests.join(named, "digest", "left")
    return linked.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def _ordered(pairs: DataFrame, x: str, y: str) -> DataFrame:
    return pairs.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its set of 5-word shingles and its group of near copies."""
    return similar_groups(table(spark, data_dir, "documents"))
