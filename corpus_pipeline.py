"""Prepares a corpus for training: filter, deduplicate, decontaminate, redact and pack.

``run(spark, data_dir)`` applies the stages to the ``documents`` of a data
folder.  Each stage gets what the one before it kept, written as Parquet and
read again, so a lost executor costs no more than a part of one stage.  The
tables that a stage stores on its way are deleted once its result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import drop_contaminated
from tessera.llm.ngram_join import similar_groups
from tessera.llm.packing import pack_documents
from tessera.llm.secrets import redact_secrets
from tessera.llm.store import new_folder, scratch_folder, stored, stored_at, with_place
from tessera.llm.tokens import tokenizer_file
from tessera.llm.toxicity import drop_toxic
from tessera.plans.tables import table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic by a model learnt from the folder's labels."""
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, or any if none has an id.

    Rows are told apart by their place in the files they are read from, so
    repeated rows count as copies and different texts that share an id do not.
    """
    rows = with_place(docs)
    ranked = rows.select(F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "place").alias("doc_id"), "row.text")
    copies = similar_groups(ranked).where("doc_id != component_id").select("doc_id.place")
    return rows.join(stored(copies, "copies"), "place", "left_anti").select("row.*")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, edited or not."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    clean = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all tokens in training sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        name = name.replace(" ", "-")
        result = new_folder(spark, f"corpus-{name}")
        with scratch_folder(spark, f"{name}-scratch"):
            docs = stored_at(stage(spark, docs, sf_dir), result)
    return docs
