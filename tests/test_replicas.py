import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import replica_model as M
from tessera.operators import replicas as R
from tessera.plans import replicas as P


@pytest.fixture(scope="module")
def roster_rows(folder):
    return pq.read_table(os.path.join(folder, "roster.parquet")).to_pylist()


@pytest.fixture(scope="module")
def log_rows(folder):
    return pq.read_table(os.path.join(folder, "oplog_entries.parquet")).to_pylist()


def store(rows, replica):
    return [r for r in rows if r["replica"] == replica]


def as_state(df):
    return {(r.sid, r.course): (r.grade, r.ts) for r in df.collect()}


# ---------------------------------------------------------- hand-made cases

B5 = ("B", dt.datetime(2025, 1, 5))


def _ops(spark, rows):
    data = [("x", i + 1, op, "S1", "C1", g, None if ts is None else dt.datetime(2025, 1, ts))
            for i, (op, g, ts) in enumerate(rows)]
    return spark.createDataFrame(data, "replica string, op_id long, op string, sid string, course string, "
                                       "grade string, ts timestamp_ntz")


@pytest.mark.parametrize("ops, lww, tomb, src", [
    ([("SET", "A", 3)], "B5", "B5", "merge"),
    ([("SET", "A", 5)], "B5", "B5", "merge"),
    ([("SET", "A", 7)], ("A", 7), ("A", 7), "merge"),
    ([("SET", "B", 3)], "B5", "B5", "B5"),
    ([("DELETE", None, 3)], "B5", "B5", None),
    ([("DELETE", None, 7)], None, None, None),
    ([("DELETE", None, 7), ("SET", "A", 3)], ("A", 3), None, "merge"),
    ([("GET", None, 9)], "B5", "B5", "B5"),
])
def test_merge_conflicts(spark, ops, lww, tomb, src):
    table = spark.createDataFrame([("S1", "C1", "B", dt.datetime(2025, 1, 5))], R.ROSTER_SCHEMA)
    log = _ops(spark, ops)
    merge_ts = dt.datetime(2026, 1, 1)

    def expect(v):
        if v == "B5":
            return {("S1", "C1"): B5}
        if v == "merge":
            return {("S1", "C1"): ("A", merge_ts)}
        if v is None:
            return {}
        return {("S1", "C1"): (v[0], dt.datetime(2025, 1, v[1]))}

    assert as_state(R.merge_last_writer_wins(table, log)) == expect(lww)
    live = {(r.sid, r.course): (r.grade, r.ts) for r in R.merge_tombstones(table, log).collect() if not r.deleted}
    assert live == expect(tomb)
    assert as_state(R.merge_source_wins(table, log, "2026-01-01 00:00:00")) == expect(src)


def test_struct_order_puts_null_grade_first(spark):
    df = spark.createDataFrame([("SET", "A"), ("SET", None)], "op string, grade string")
    first = df.selectExpr("min(struct(grade, op)) AS m").first().m
    assert first.grade is None


# ------------------------------------------------------ whole tables (sf0.01 and odd)

def test_apply_and_replay(spark, folder, roster_rows, log_rows):
    for replica, mode in (("mongo", "upsert"), ("hive", "insert_only")):
        want = M.apply(M.roster_dict(store(roster_rows, replica)), store(log_rows, replica), mode)
        got = as_state(P.replica_command_replay(spark, folder, replica))
        assert got == want, replica
    want = M.apply(M.roster_dict(store(roster_rows, "mongo")), store(log_rows, "mongo"))
    assert as_state(P.oplog_apply(spark, folder)) == want


def test_roster_as_of(spark, folder, log_rows):
    cut = dt.datetime(2025, 4, 1)
    ops = [r for r in store(log_rows, "sql") if M.t(r["ts"]) <= cut]
    assert as_state(P.roster_as_of(spark, folder)) == M.apply({}, ops)


def test_reads(spark, folder, roster_rows, log_rows):
    want = M.reads(M.roster_dict(store(roster_rows, "mongo")), store(log_rows, "mongo"))
    got = [tuple(r) for r in P.oplog_reads(spark, folder).collect()]
    assert Counter(got) == Counter(want)
    want = M.reads(M.roster_dict(store(roster_rows, "hive")), store(log_rows, "hive"), "insert_only")
    got = [tuple(r) for r in R.answer_reads_insert_only(P.roster_of(spark, folder, "hive"),
                                                        P.log_of(spark, folder, "hive")).collect()]
    assert Counter(got) == Counter(want)


def test_last_writer_wins_and_propagation(spark, folder, roster_rows, log_rows):
    table = M.roster_dict(store(roster_rows, "mongo"))
    state, applied = M.lww(table, store(log_rows, "sql"))
    assert as_state(P.merge_last_writer_wins(spark, folder)) == state
    base = max(r["op_id"] for r in store(log_rows, "mongo"))
    want = Counter()
    for key, rs in applied.items():
        for i, r in enumerate(rs, 1):
            want[("mongo", base + i, r["op"], key[0], key[1], r["grade"] if r["op"] == "SET" else None, r["ts"])] += 1
    got = Counter(tuple(r) for r in P.merge_propagation(spark, folder).collect())
    assert got == want


def test_last_writer_wins_jobs(spark, folder, roster_rows, log_rows):
    for job, target, source in ((P.mongo_merge_job, "mongo", "sql"), (P.sql_merge_job, "sql", "hive")):
        state, _ = M.lww(M.roster_dict(store(roster_rows, target)), store(log_rows, source))
        assert as_state(job(spark, folder)) == state


def test_tombstones(spark, folder, roster_rows, log_rows):
    want = M.tombstones(M.roster_dict(store(roster_rows, "mongo")), store(log_rows, "sql"))
    got = {(r.sid, r.course): (r.grade, r.ts, r.deleted) for r in P.merge_with_tombstones(spark, folder).collect()}
    assert got == want


def test_source_wins(spark, folder, roster_rows, log_rows):
    want = M.source_wins(M.roster_dict(store(roster_rows, "hive")), store(log_rows, "mongo"),
                         dt.datetime(2026, 1, 1))
    assert as_state(P.merge_source_wins(spark, folder)) == want
    assert as_state(P.hive_merge_job(spark, folder)) == want


def test_keyed_batches(spark, folder, roster_rows, log_rows):
    sets = lambda rep: [r for r in store(log_rows, rep) if r["op"] == "SET"]
    assert as_state(P.keyed_upsert(spark, folder)) == M.apply(M.roster_dict(store(roster_rows, "mongo")), sets("mongo"))
    assert as_state(P.keyed_insert_only(spark, folder)) == M.apply(
        M.roster_dict(store(roster_rows, "hive")), sets("hive"), "insert_only")
    table = M.roster_dict(store(roster_rows, "sql"))
    upd = M.apply(table, sets("sql"))
    assert as_state(P.keyed_update_only(spark, folder)) == {k: v for k, v in upd.items() if k in table}
    table = M.roster_dict(store(roster_rows, "mongo"))
    gone = {(r["sid"], r["course"]) for r in store(log_rows, "mongo") if r["op"] == "DELETE"}
    assert as_state(P.keyed_delete(spark, folder)) == {k: v for k, v in table.items() if k not in gone}


def test_mutation_numbering(spark, folder, log_rows):
    got = Counter(tuple(r) for r in P.oplog_mutations(spark, folder).collect())
    want = Counter()
    groups = {}
    for r in log_rows:
        if M.is_mutation(r):
            groups.setdefault((r["replica"], r["sid"], r["course"]), []).append(r)
    for rs in groups.values():
        rs.sort(key=M.order)
        for i, r in enumerate(rs, 1):
            want[(r["replica"], r["op_id"], r["op"], r["sid"], r["course"], r["grade"], r["ts"], i)] += 1
    assert got == want


def test_oplog_lines_round_trip(spark, folder, log_rows):
    from tessera.sources.oplog import format_oplog_lines, parse_oplog_lines
    ops = P.entries(spark, folder)
    good, bad = parse_oplog_lines(format_oplog_lines(ops))
    assert bad.count() == 0
    want = Counter((r["replica"], r["op_id"], r["op"], r["sid"], r["course"], r["grade"], r["ts"])
                   for r in log_rows if r["op"] in ("SET", "GET", "DELETE"))
    assert Counter(tuple(r) for r in good.collect()) == want


def test_oplog_parse_rules(spark):
    # Made-up log lines, malformed on purpose.
    lines = [
        (1, "1, SET (SID1,CSE1, A, 2025-01-06T04:56:07.734132)"),
        (2, "  2, GET (SID1,CSE1, None, 2025-01-06T04:56:08)  "),
        (3, "abc, SET (SID1,CSE1, A, 2025-01-06T04:56:07)"),
        (4, ""),
        (5, "5, SET (SID1, A, 2025-01-06T04:56:07)"),
        (6, "6, UPDATE (SID2,CSE2, B, 2025-01-06T04:56:07)"),
        (7, "7, DELETE (SID3,CSE3, 2025-01-20T23:01:15.781881, 2025-01-20T23:01:17.016448)"),
        (8, "8, DELETE (SID4,CSE4, No"),
        (9, "9, SET (SID5 ,CSE5, C, not-a-time)"),
        (10, "10, SET (SID6, CSE6, C, 2025-01-06T04:56:07)"),
    ]
    df = spark.createDataFrame([("hive", n, l) for n, l in lines], "replica string, line_no long, line string")
    from tessera.sources.oplog import parse_oplog_lines
    good, bad = parse_oplog_lines(df)
    got = {r.line_no: (r.op_id, r.op, r.sid, r.course, r.grade, r.ts) for r in good.collect()}
    assert got == {
        1: (1, "SET", "SID1", "CSE1", "A", dt.datetime(2025, 1, 6, 4, 56, 7, 734132)),
        2: (2, "GET", "SID1", "CSE1", None, dt.datetime(2025, 1, 6, 4, 56, 8)),
        6: (6, "UPDATE", "SID2", "CSE2", "B", dt.datetime(2025, 1, 6, 4, 56, 7)),
        7: (7, "DELETE", "SID3", "CSE3", "2025-01-20T23:01:15.781881", dt.datetime(2025, 1, 20, 23, 1, 17, 16448)),
        8: (8, "DELETE", "SID4", "CSE4", "No", None),
        9: (9, "SET", "SID5", "CSE5", "C", None),
    }
    assert sorted(r.line_no for r in bad.collect()) == [3, 4, 5, 10]
