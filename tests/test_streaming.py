"""Streams resume from their checkpoints: files added between runs are
processed once, and a restart with nothing new changes nothing."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.plans import corpus, enrollment, replicas
from tessera.streaming import jobs as S


def split_copy(src_dir, dst_dir, name, parts):
    """Copy table ``name`` as a folder of ``parts`` part files; return the part paths."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder)
    n = table.num_rows
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"part-{name}-{i}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        paths.append(path)
    return folder, paths


def same(a, b):
    cols = b.columns
    return a.select(*cols).exceptAll(b).isEmpty() and b.exceptAll(a.select(*cols)).isEmpty()


def test_term_counts_resume(spark, data_dir):
    work = tempfile.mkdtemp(prefix="stream-test-")
    folder, parts = split_copy(data_dir, work, "articles", 3)
    shutil.copy(os.path.join(data_dir, "stopword_lines.parquet"), work)
    out = os.path.join(work, "out")
    shutil.move(parts[0], folder)
    S.term_counts_stream(spark, work, out)
    for p in parts[1:]:
        shutil.move(p, folder)
    S.term_counts_stream(spark, work, out)
    again = S.term_counts_stream(spark, work, out)
    assert same(again, corpus.term_counts(spark, data_dir))


def test_document_frequency_counts_a_file_once(spark, data_dir):
    work = tempfile.mkdtemp(prefix="stream-test-")
    folder, parts = split_copy(data_dir, work, "articles", 2)
    shutil.copy(os.path.join(data_dir, "stopword_lines.parquet"), work)
    out = os.path.join(work, "out")
    shutil.move(parts[0], folder)
    S.document_frequency_stream(spark, work, out)
    shutil.move(parts[1], folder)
    # The first half arrives a second time under another file name.
    shutil.copy(os.path.join(folder, os.path.basename(parts[0])), os.path.join(folder, "again.parquet"))
    got = S.document_frequency_stream(spark, work, out)
    assert same(got, corpus.file_document_frequency(spark, data_dir))


def test_pass_rate_and_log_parsing_resume(spark, data_dir):
    work = tempfile.mkdtemp(prefix="stream-test-")
    for name in ("enrollment_records", "oplog_lines"):
        folder, parts = split_copy(data_dir, work, name, 2)
        shutil.move(parts[0], folder)
    S.pass_rate_stream(spark, work, os.path.join(work, "rate"))
    S.oplog_parse_stream(spark, work, os.path.join(work, "parse"))
    for name in ("enrollment_records", "oplog_lines"):
        for f in os.listdir(work):
            if f.startswith(f"part-{name}-"):
                shutil.move(os.path.join(work, f), os.path.join(work, f"{name}.parquet"))
    rate = S.pass_rate_stream(spark, work, os.path.join(work, "rate"))
    assert same(rate, enrollment.faculty_pass_rate(spark, data_dir))
    parsed = S.oplog_parse_stream(spark, work, os.path.join(work, "parse"))
    assert same(parsed, replicas.oplog_scan(spark, data_dir))
    skipped = spark.read.parquet(os.path.join(work, "parse", "quarantine")).count()
    total = spark.read.parquet(os.path.join(data_dir, "oplog_lines.parquet")).count()
    assert skipped + parsed.count() == total


def test_tombstone_merge_stream_resume(spark, data_dir):
    work = tempfile.mkdtemp(prefix="stream-test-")
    folder, parts = split_copy(data_dir, work, "oplog_entries", 3)
    shutil.copy(os.path.join(data_dir, "roster.parquet"), work)
    out = os.path.join(work, "out")
    shutil.move(parts[2], folder)
    S.tombstone_merge_stream(spark, work, out)
    shutil.move(parts[0], folder)
    shutil.move(parts[1], folder)
    got = S.tombstone_merge_stream(spark, work, out)
    assert same(got, replicas.merge_with_tombstones(spark, data_dir))


def test_stop_list_of_any_length(spark, tmp_path):
    spark.createDataFrame([(1, "a.txt", "w7 river w100000"), (2, "b.txt", "river")], "doc_id long, file_name string, text string").write.parquet(str(tmp_path / "articles.parquet"))
    words = spark.range(100_001).select("id", F.concat(F.lit("river"), "id").alias("line")).unionByName(
        spark.createDataFrame([(-1, "w")], "id long, line string"))
    words.select(F.col("id").alias("line_no"), "line").write.parquet(str(tmp_path / "stopword_lines.parquet"))
    got = {r.term: r.df for r in S.document_frequency_stream(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert got == {"7": 1, "100000": 1, "river": 2}


def test_snapshots_read_each_batch_once(spark, tmp_path):
    out = str(tmp_path)
    write = lambda batch, rows: spark.createDataFrame(rows, "k string, n long").write.parquet(f"{out}/updates/batch={batch}")
    read = lambda: {r.k: r.n for r in S.current_snapshot(spark, out, ["k"]).collect()}
    write(0, [("a", 1), (None, 1)])
    write(9, [("a", 5), ("b", 1)])
    assert read() == {"a": 5, "b": 1, None: 1}
    write(10, [("a", 2), ("c", None)])
    # Half a batch, as a job that was stopped leaves it.
    write(11, [("a", 99)])
    os.remove(f"{out}/updates/batch=11/_SUCCESS")
    assert read() == read() == {"a": 2, "b": 1, "c": None, None: 1}
    assert len(os.listdir(f"{out}/snapshots")) == 2
    # Batches that a snapshot holds are no longer needed.
    os.rename(f"{out}/updates/batch=9", f"{out}/old")
    write(12, [("b", 7)])
    assert read() == {"a": 2, "b": 7, "c": None, None: 1}
