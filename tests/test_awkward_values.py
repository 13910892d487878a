"""Values that text formats, time zones and pandas tend to spoil.  All rows are made up for the test."""

import datetime as dt


from tessera.operators import replicas as R
from tessera.operators.sketches import approx_distinct
from tessera.operators.text import tf_idf
from tessera.plans.corpus import positional_index_from_folder
from tessera.session import new_output_dir, written
from tessera.sources.corpus import read_corpus
from tessera.sources.delimited import parse_delimited
from tessera.sources.oplog import format_oplog_lines, read_oplog
from tessera.sources.rosters import PartitionedTable

LOG = "replica string, op_id long, op string, sid string, course string, grade string, ts timestamp_ntz"


def test_partitioned_store_keeps_text_and_drops_awkward_courses(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [("a", "C/5", "", t), ("b", "C:1", " A ", None), ("c", "C1", None, t), (" d", "C2", "B", t)]
    store = PartitionedTable.create(spark.createDataFrame(rows, R.ROSTER_SCHEMA), new_output_dir(spark, "awkward"))
    assert {tuple(r) for r in store.read().collect()} == set(rows)
    assert store.partitions() == ["C/5", "C1", "C2", "C:1"]
    store.rewrite(spark.createDataFrame([("c", "C1", "F", t)], R.ROSTER_SCHEMA), ["C/5", "C:1"])
    assert {tuple(r) for r in store.read().collect()} == {("c", "C1", "F", t), rows[3]}


def test_partitioned_store_keeps_values_that_look_like_markers(spark):
    rows = [("a", "", "\\N", None), ("b", "c", "\\E", None), ("c", "\\E", "\\\\N", None), ("d", "\\N", "", None), ("\\", "c", None, None), ("", "d\\", "A", None)]
    store = PartitionedTable.create(spark.createDataFrame(rows, R.ROSTER_SCHEMA), new_output_dir(spark, "markers"))
    assert {tuple(r) for r in store.read().collect()} == set(rows) and store.partitions() == sorted({r[1] for r in rows})
    store.rewrite(spark.createDataFrame([("x", "c", "\\N", None)], R.ROSTER_SCHEMA), ["", "\\E"])
    assert {tuple(r) for r in store.read().collect()} == {("x", "c", "\\N", None), rows[3], rows[5]}


def test_log_times_do_not_depend_on_the_zone(spark):
    ops = spark.createDataFrame([("s", 1, "SET", "a", "c", "A", dt.datetime(2025, 3, 9, 2, 30)),
                                 ("s", 2, "SET", "a", "c", "A", dt.datetime(2025, 3, 9, 2, 30, 0, 1200))], LOG)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = [r.line for r in format_oplog_lines(ops).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [x.split(", ")[-1] for x in lines] == ["2025-03-09T02:30:00)", "2025-03-09T02:30:00.001200)"]


def test_far_dates_in_the_strict_merge(spark):
    end = dt.datetime(9999, 12, 31)
    roster = spark.createDataFrame([("a", "c", "A", dt.datetime(2025, 1, 1)), ("b", "c", "B", end), ("n", "c", "C", None)], R.ROSTER_SCHEMA)
    ops = spark.createDataFrame([("s", 1, "SET", "a", "c", "F", end), ("s", 2, "DELETE", "b", "c", None, dt.datetime(2025, 1, 1))], LOG)
    got = {tuple(r) for r in R.merge_last_writer_wins(roster, ops).collect()}
    assert got == {("a", "c", "F", end), ("b", "c", "B", end), ("n", "c", "C", None)}


def test_small_departures(spark, tmp_path):
    ids = spark.createDataFrame([("g", ""), ("g", "x"), ("g", None)], "k string, v string")
    assert approx_distinct(ids, ["k"], "v", "n").first().n == 2
    lines = spark.createDataFrame([("\t",), (" ",), ("a,b",)], "line string")
    assert parse_delimited(lines).count() == 1
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "part.txt").write_text("1, SET (a,c, A, 2025-01-01T00:00:00)\n\nnonsense\n")
    good, bad = read_oplog(spark, str(tmp_path / "log"), "s")
    assert good.count() == 1 and bad.count() == 2
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "7.txt").write_bytes(b"one \xff two")
    (tmp_path / "texts" / "notes.txt").write_text("skipped")
    assert {r.text for r in read_corpus(spark, str(tmp_path / "texts")).collect()} == {"one � two", "skipped"}
    index = positional_index_from_folder(spark, str(tmp_path / "texts"), new_output_dir(spark, "index"))
    assert {(r.doc_id, r.word) for r in index.collect()} == {(7, "one"), (7, "�"), (7, "two")}


def test_a_term_of_every_file_joins_in_several_tasks(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(60_000, numPartitions=8).selectExpr("concat('file', id) file_name", "if(id % 3 < 2, 'common', concat('t', id % 50)) term", "1L tf")
        tf = written(rows, "test-tf")
        df = written(tf.groupBy("term").count().withColumnRenamed("count", "df"), "test-df")
        scores = tf_idf(tf, df, 60_000)
        assert len(scores.collect()) == 60_000
        assert "skew=true" in scores._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
