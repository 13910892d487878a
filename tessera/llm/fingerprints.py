"""Document fingerprints: every shingle hash below a fixed share of the hash range.

The share is the same for all documents, so a fingerprint grows with its
document, fingerprints of parts merge by union, and similarity and
containment can be estimated between texts of very unequal length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.plans.tables import table

SHINGLE_WORDS = 5
# One hash in this many is kept.  Of two texts that share n shingles, 0.75 ** n keep none of them: 4% at 11.
SCALE = 4
BLANKS = " \t\n\x0b\f\r"


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sorted kept hashes of the 5-word shingles of column ``text`` as array ``name``.

    A text of one to four words is one shingle.  The union of the fingerprints
    of two parts that overlap by four words is that of the whole text.  A very
    short text may keep no hash, like one without words.
    """
    words, hashes = f"{name}_words", f"{name}_hashes"
    trimmed = F.btrim(F.lower(text), F.lit(BLANKS))
    shingle = lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(SHINGLE_WORDS)))
    limit = -(1 << 63) + (1 << 64) // SCALE
    return (rows.withColumn(words, F.when(trimmed != "", F.split(trimmed, "[ \\x09-\\x0D]+")).otherwise(F.array().cast("array<string>")))
            .withColumn(hashes, F.when(F.size(words) > 0, F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))), shingle)).otherwise(F.array().cast("array<bigint>")))
            .withColumn(name, F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < limit))))
            .drop(words, hashes))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity; two empty fingerprints are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first document's shingles that the second has; 1 for an empty one."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, F.hex), ",")


def next_ids(ids: DataFrame) -> DataFrame:
    """Add to every distinct ``doc_id`` the next one in ascending order; after the last comes the first.

    Ids are dealt into ranges, ordered inside each, and linked to the first of the next range.
    """
    ranges = stored(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "id-ranges")
    # One row per range.
    firsts = ranges.groupBy("range").agg(F.min("doc_id").alias("first"))
    by_range = Window.orderBy("range")
    follow = firsts.select("range", F.coalesce(F.lead("first").over(by_range), F.first("first").over(
        by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after"))
    inside = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return ranges.withColumn("inside", inside).join(follow, "range").withColumn("next_id", F.coalesce("inside", "after")).drop("range", "inside", "after")


def fingerprints_of_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited version of it, and compare it with both that and the next document.

    The edited text has the last quarter of the characters (rounded down)
    replaced by as many from the start of the next document by ``doc_id``.
    Returns a row per input row with a ``doc_id``: ``doc_id``, ``n_chars``,
    ``edited``, ``fingerprint``, ``edited_fingerprint`` (arrays of hashes),
    ``near_edited`` and ``near_next``.  A null text is empty.  Rows without a
    ``doc_id`` have no next document and are left out; of rows that share
    one, the smallest text is the next document of others.
    """
    rows = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    quarter = lambda text: F.floor(F.length(text) / 4).cast("int")
    links = stored(next_ids(rows.groupBy("doc_id").agg(F.max(quarter("text")).alias("need"))), "next-ids")
    # Only the characters that the edit needs travel to the document before.
    after = with_fingerprint(rows.join(links.select(F.col("doc_id").alias("before"), "need", F.col("next_id").alias("doc_id")), "doc_id"), "text", "next_print")
    after = after.groupBy(F.col("before").alias("doc_id")).agg(
        F.min(F.struct(F.substring("text", F.lit(1), F.col("need")).alias("head"), "next_print")).alias("next"))
    edited = rows.join(after, "doc_id").withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - quarter("text")), F.substring("next.head", F.lit(1), quarter("text"))))
    both = with_fingerprint(with_fingerprint(edited, "text", "fingerprint"), "edited", "edited_fingerprint")
    return both.select("doc_id", F.length("text").cast("long").alias("n_chars"), "edited", "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next.next_print")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    found = fingerprints_of_edits(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("fingerprint")).alias("fingerprint"),
                        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")
