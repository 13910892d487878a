"""Round trips through the store formats: appended log folders, partitioned
text, JSON documents, and the range predicates of the relational reader."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import replicas as P
from tessera.session import new_output_dir
from tessera.sources import oplog, rosters


def test_appended_logs_keep_earlier_lines(spark, folder):
    log = P.entries(spark, folder)
    path = new_output_dir(spark, "append-test")
    first = log.where(F.col("op_id") % 2 == 0)
    second = log.where(F.col("op_id") % 2 == 1)
    oplog.append_oplog(first, path)
    oplog.append_oplog(second, path)
    for replica in ("hive", "mongo", "sql"):
        good, bad = oplog.read_appended_oplog(spark, path, replica)
        assert bad.count() == 0
        want = Counter(tuple(r) for r in log.where((F.col("replica") == replica) & F.col("op").isin("SET", "GET", "DELETE"))
                       .select("op_id", "op", "sid", "course", "grade", "ts").collect())
        got = Counter(tuple(r) for r in good.select("op_id", "op", "sid", "course", "grade", "ts").collect())
        assert got == want


def test_missing_log_folder_is_an_empty_log(spark):
    good, bad = oplog.read_oplog(spark, new_output_dir(spark, "no-such-log"), "hive")
    assert good.count() == 0 and bad.count() == 0


def test_partitioned_rewrite_replaces_changed_and_drops_emptied(spark, folder):
    rows = P.roster_of(spark, folder, "hive")
    table = rosters.PartitionedTable.create(rows, new_output_dir(spark, "part-test"), "roster")
    courses = sorted(r.course for r in rows.select("course").distinct().collect())
    gone, changed = courses[0], courses[1]
    new = (rows.where(F.col("course") != gone)
           .withColumn("grade", F.when(F.col("course") == changed, F.lit("A")).otherwise(F.col("grade"))))
    diff_rows, emptied = rosters.changed_partitions(table.read(), new)
    assert {r.course for r in emptied.collect()} == {gone}
    table.rewrite(diff_rows, [r.course for r in emptied.collect()])
    assert gone not in table.partitions()
    assert Counter(tuple(r) for r in table.read().collect()) == Counter(tuple(r) for r in new.collect())


def test_documents_round_trip(spark, folder):
    rows = P.roster_of(spark, folder, "mongo")
    back = P.document_roster_roundtrip(spark, folder)
    want = Counter((r.sid, r.course, r.grade, r.ts or dt.datetime(1970, 1, 1)) for r in rows.collect())
    assert Counter(tuple(r) for r in back.collect()) == want


def test_range_predicates_cover_every_row_once(spark, folder):
    rows = P.roster_of(spark, folder, "sql")
    preds = rosters.sid_range_predicates(["SID1001", "SID11", "SID15"])
    parts = [rows.where(p) for p in preds]
    total = sum(p.count() for p in parts)
    assert total == rows.count()


def test_tsv_round_trip_keeps_awkward_words(spark):
    from tessera.plans.corpus import POSTING_SCHEMA
    from tessera.sources.corpus import read_tsv, write_tsv
    # Made-up words with characters a CSV reader might treat specially.
    words = ['"quoted"', "#hash", "back\\slash", "a,b", "it's", "nbsp word", "😀", "\\N", "''", '"']
    rows = [(1, 0, i, w) for i, w in enumerate(words)]
    df = spark.createDataFrame(rows, POSTING_SCHEMA)
    path = new_output_dir(spark, "tsv-test")
    write_tsv(df, path)
    assert sorted(tuple(r) for r in read_tsv(spark, path, POSTING_SCHEMA).collect()) == sorted(rows)
