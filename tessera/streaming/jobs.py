"""Incremental jobs on Structured Streaming.

Each job reads a table folder as a file stream, keeps its running state in
a checkpoint folder and writes what changed in every micro-batch to
``<out>/updates/batch=<id>``.  Writes are idempotent per batch id (a
replayed batch overwrites its own folder), so a job stopped at any point and
started again with the same folders neither loses nor repeats input.  The
current result is the newest update of every key, read with
:func:`current_snapshot`.

State stays bounded by the number of keys: one row per term, per (faculty,
course), per file seen or per roster key; never per input row.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import analysis_tokens, distinct_stems, stem_column
from tessera.operators import replicas as R
from tessera.operators.common import broadcast_if_small, epoch_if_null
from tessera.operators.enrollment import drop_header_rows
from tessera.operators.text import clean_word_list, remove_stopwords
from tessera.sources.oplog import parse_oplog_lines


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    inner = spark._jvm.org.apache.hadoop.fs.Path(path)
    return inner.getFileSystem(spark._jsc.hadoopConfiguration()), inner


def _finished(spark: SparkSession, folder: str) -> dict[int, str]:
    """The completely written tables ``<label>=<number>`` in ``folder`` by number."""
    store, inner = _file_system(spark, folder)
    if not store.exists(inner):
        return {}
    names = [status.getPath().getName() for status in store.listStatus(inner)]
    done = [n for n in names if "=" in n and store.exists(_file_system(spark, os.path.join(folder, n, "_SUCCESS"))[1])]
    return {int(n.partition("=")[2].partition("-")[0]): os.path.join(folder, n) for n in done}


def table_stream(spark: SparkSession, data_dir: str, name: str, bytes_per_batch: str | None = None) -> DataFrame:
    """Stream table ``name`` of ``data_dir`` as its Parquet files appear.

    The table is either one file ``<name>.parquet`` or a folder of that name
    whose part files arrive over time.  ``bytes_per_batch`` (such as ``"10g"``)
    bounds what one micro-batch reads.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    store, inner = _file_system(spark, path)
    if store.getFileStatus(inner).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, "updates", f"batch={batch_id}"))
    return write


def run_until_caught_up(df: DataFrame, out_dir: str, checkpoint_dir: str, mode: str = "update",
                        writer: Callable[[DataFrame, int], None] | None = None) -> None:
    """Process everything available now, then stop; state and progress stay in ``checkpoint_dir``."""
    q = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir)
         .foreachBatch(writer or _batch_writer(out_dir)).trigger(availableNow=True).start())
    q.awaitTermination()


def current_snapshot(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """The newest update of every key across all written batches.

    The result is kept in ``<out>/snapshots/upto=<last batch>-<unique name>``.
    The next call starts from it and reads only the batches written since, so
    a job that has run for years costs no more than its keys and its newest
    updates.  Older snapshots and the batches before them are never read again.
    """
    batches = _finished(spark, os.path.join(out_dir, "updates"))
    snapshots = _finished(spark, os.path.join(out_dir, "snapshots"))
    known = max(snapshots, default=-1)
    tables = {b: path for b, path in batches.items() if b > known}
    if known >= 0:
        if not tables:
            return spark.read.parquet(snapshots[known])
        tables[known] = snapshots[known]
    if not tables:
        raise FileNotFoundError(f"no batch has been written to {out_dir}")
    read = spark.read.parquet(*tables.values())
    values = [c for c in read.columns if c not in keys]
    # Both kinds of folder name the batch after the equals sign.
    batch = F.regexp_extract("_metadata.file_path", r"/(?:batch|upto)=(\d+)[^/]*/[^/]+$", 1).cast("long")
    latest = read.groupBy(*keys).agg(F.max_by(F.struct(*values), batch).alias("v"))
    path = os.path.join(out_dir, "snapshots", f"upto={max(tables)}-{uuid.uuid4().hex}")
    latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- corpus

def term_counts_stream(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Keep corpus term counts up to date as articles arrive; returns ``(term, n)``."""
    stop = broadcast_if_small(clean_word_list(spark.read.parquet(os.path.join(data_dir, "stopword_lines.parquet"))))
    docs = table_stream(spark, data_dir, "articles")
    toks = docs.select(F.explode(analysis_tokens(F.col("text"))).alias("token"))
    kept = remove_stopwords(toks, stop)
    terms = kept.select(stem_column(F.lower(F.col("token"))).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    run_until_caught_up(counts, out_dir, os.path.join(out_dir, "_checkpoint"))
    return current_snapshot(spark, out_dir, ["term"])


def document_frequency_stream(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Keep document frequencies up to date as files arrive; returns ``(term, df)``.

    A file is counted once however often it arrives (state: one row per file
    name).  Each file is one row, so its distinct terms are found inside the
    row, without per-(file, term) state.
    """
    words = clean_word_list(spark.read.parquet(os.path.join(data_dir, "stopword_lines.parquet")))
    # A single row, so every document meets it once.
    stop = F.broadcast(words.agg(F.collect_list("word").alias("stop")))
    docs = table_stream(spark, data_dir, "articles").dropDuplicates(["file_name"]).join(stop, F.lit(True))
    kept = F.array_except(analysis_tokens(F.col("text")), "stop")
    terms = docs.select(F.explode(distinct_stems(F.transform(kept, F.lower))).alias("term"))
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    run_until_caught_up(df, out_dir, os.path.join(out_dir, "_checkpoint"))
    return current_snapshot(spark, out_dir, ["term"])


# ------------------------------------------------------------ enrollment

def pass_rate_stream(spark: SparkSession, data_dir: str, out_dir: str, passing: str = "Pass") -> DataFrame:
    """Keep exam pass counts per (faculty_name, course) up to date as rows arrive."""
    rows = drop_header_rows(table_stream(spark, data_dir, "enrollment_records"))
    rows = rows.where(F.col("exam_result").isNotNull())
    agg = rows.groupBy("faculty_name", "course").agg(
        F.count_if(F.col("exam_result") == F.lit(passing)).alias("pass_count"),
        F.count(F.lit(1)).alias("total_students"))
    run_until_caught_up(agg, out_dir, os.path.join(out_dir, "_checkpoint"))
    snap = current_snapshot(spark, out_dir, ["faculty_name", "course"])
    return snap.withColumn("pass_rate", F.col("pass_count") * F.lit(100.0) / F.col("total_students"))


# ---------------------------------------------------------------- replicas

def oplog_parse_stream(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Parse log lines as they are appended; skipped lines go to ``<out>/quarantine``."""
    lines = table_stream(spark, data_dir, "oplog_lines")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good, bad = parse_oplog_lines(batch)
        good.write.mode("overwrite").parquet(os.path.join(out_dir, "operations", f"batch={batch_id}"))
        bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"batch={batch_id}"))
        batch.unpersist()

    run_until_caught_up(lines, out_dir, os.path.join(out_dir, "_checkpoint"), mode="append", writer=write)
    return spark.read.parquet(os.path.join(out_dir, "operations")).drop("batch")


def _version(rank: Column, grade: Column) -> Column:
    return F.struct(epoch_if_null(F.col("ts")).alias("v_ts"), rank.alias("v_rank"), grade.alias("v_grade"),
                    F.col("ts").alias("raw_ts"))


def tombstone_merge_stream(spark: SparkSession, data_dir: str, out_dir: str, target: str = "mongo",
                           source: str = "sql") -> DataFrame:
    """Keep ``target``'s roster merged with ``source``'s log as operations arrive.

    Order-free last-writer-wins with tombstones: the state is the winning
    version per key, a ``max`` that arrival order, late rows and repeats
    cannot change.  Returns ``(sid, course, grade, ts, deleted)``.
    """
    ops = table_stream(spark, data_dir, "oplog_entries")
    ops = R.mutations(ops.where(F.col("replica") == source))
    is_delete = F.col("op") == "DELETE"
    version = _version(F.when(is_delete, F.lit(1)).otherwise(F.lit(0)),
                       F.when(is_delete, F.lit(None).cast("string")).otherwise(F.col("grade")))
    best = ops.groupBy(*R.KEY).agg(F.max(version).alias("v"))
    run_until_caught_up(best, out_dir, os.path.join(out_dir, "_checkpoint"))
    stream_best = current_snapshot(spark, out_dir, list(R.KEY))
    roster = R.roster_of(spark.read.parquet(os.path.join(data_dir, "roster.parquet")), target)
    stored = roster.select(*R.KEY, _version(F.lit(2), F.col("grade")).alias("v"))
    merged = stored.unionByName(stream_best.select(*R.KEY, "v")).groupBy(*R.KEY).agg(F.max("v").alias("w"))
    snapshot = merged.select(*R.KEY, F.col("w.v_grade").alias("grade"), F.col("w.raw_ts").alias("ts"),
                             (F.col("w.v_rank") == 1).alias("deleted"))
    snapshot.write.mode("overwrite").parquet(os.path.join(out_dir, "snapshot"))
    return spark.read.parquet(os.path.join(out_dir, "snapshot"))
