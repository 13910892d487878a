"""Random logs checked against the sequential model, many keys per Spark run.

The logs mix time-ordered histories (where most operations apply), shuffled ones, equal times, null times, repeated rows and
keys with and without a stored row.
"""

import datetime as dt
import random
from collections import Counter

import pytest

import replica_model as M
from tessera.operators import replicas as R

LOG_SCHEMA = ("replica string, op_id long, op string, sid string, course string, grade string, "
              "ts timestamp_ntz")


@pytest.fixture
def many_ranges(spark):
    """Keep adaptive execution from joining small ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def random_case(seed: int, keys: int = 300):
    rnd = random.Random(seed)
    roster, log = [], []
    base = dt.datetime(2025, 1, 1)
    for k in range(keys):
        sid, course = f"SID{k}", f"CSE{k % 7}"
        n = rnd.choice([1, 2, 5, 20, 60]) if keys > 2 else 400
        ordered = rnd.random() < 0.5
        if rnd.random() < 0.6:
            t0 = None if rnd.random() < 0.2 else base + dt.timedelta(minutes=rnd.randint(0, 50))
            roster.append((sid, course, rnd.choice("ABC"), t0))
        for i in range(n):
            minute = i * 3 if ordered else rnd.randint(0, 60)
            ts = None if rnd.random() < 0.05 else base + dt.timedelta(minutes=minute)
            op_id = i + 1 if ordered else rnd.randint(1, 8)
            op = rnd.choices(["SET", "DELETE", "GET"], [6, 3, 1])[0]
            grade = rnd.choice("ABCDEF") if op == "SET" else None
            row = ("x", op_id, op, sid, course, grade, ts)
            log.append(row)
            if rnd.random() < 0.05:
                log.append(row)
    return roster, log


@pytest.mark.parametrize("seed, keys", [(1, 300), (2, 300), (3, 40), (6, 2), (7, 1), (8, 1)])
def test_last_writer_wins_matches_model(spark, many_ranges, seed, keys):
    """With one or two keys every range holds a part of a key's history."""
    roster, log = random_case(seed, keys)
    table = spark.createDataFrame(roster, R.ROSTER_SCHEMA)
    ops = spark.createDataFrame(log, LOG_SCHEMA)
    names = ["replica", "op_id", "op", "sid", "course", "grade", "ts"]
    model_log = [dict(zip(names, r)) for r in log]
    state, applied = M.lww(M.roster_dict([dict(zip(["sid", "course", "grade", "ts"], r)) for r in roster]),
                           model_log)
    assert {(r.sid, r.course): (r.grade, r.ts) for r in R.merge_last_writer_wins(table, ops).collect()} == state
    want = Counter()
    for key, rs in applied.items():
        for i, r in enumerate(rs, 1):
            want[(key[0], key[1], r["op"], r["grade"], r["ts"], i)] += 1
    got = Counter((r.sid, r.course, r.op, r.grade, r.ts, r.seq) for r in R.applied_operations(table, ops).collect())
    assert got == want


@pytest.mark.parametrize("seed, keys", [(4, 300), (5, 300), (9, 1)])
def test_source_wins_and_reads_match_model(spark, many_ranges, seed, keys):
    roster, log = random_case(seed, keys)
    table = spark.createDataFrame(roster, R.ROSTER_SCHEMA)
    ops = spark.createDataFrame(log, LOG_SCHEMA)
    names = ["replica", "op_id", "op", "sid", "course", "grade", "ts"]
    model_log = [dict(zip(names, r)) for r in log]
    stored = M.roster_dict([dict(zip(["sid", "course", "grade", "ts"], r)) for r in roster])
    merge_ts = dt.datetime(2026, 1, 1)
    got = {(r.sid, r.course): (r.grade, r.ts) for r in R.merge_source_wins(table, ops, merge_ts).collect()}
    assert got == M.source_wins(stored, model_log, merge_ts)
    got = Counter(tuple(r) for r in R.answer_reads(table, ops).collect())
    assert got == Counter(M.reads(stored, model_log))
    got = Counter(tuple(r) for r in R.answer_reads_insert_only(table, ops).collect())
    assert got == Counter(M.reads(stored, model_log, "insert_only"))


def test_keys_of_three_columns(spark):
    """The student number is split into a campus and a number within it."""
    roster, log = random_case(11, 60)
    keys = ["campus", "sid", "course"]
    cut = lambda sid: (int(sid[3:]) % 3, int(sid[3:]) // 3)
    table = spark.createDataFrame([(*cut(r[0]), *r[1:]) for r in roster], "campus int, sid int, course string, grade string, ts timestamp_ntz")
    ops = spark.createDataFrame([(*r[:3], *cut(r[3]), *r[4:]) for r in log],
                                "replica string, op_id long, op string, campus int, sid int, course string, grade string, ts timestamp_ntz")
    names = ["replica", "op_id", "op", "sid", "course", "grade", "ts"]
    model_log = [dict(zip(names, r)) for r in log]
    stored = M.roster_dict([dict(zip(["sid", "course", "grade", "ts"], r)) for r in roster])
    state, applied = M.lww(stored, model_log)
    rows = lambda df: {(f"SID{r.sid * 3 + r.campus}", r.course): (r.grade, r.ts) for r in df.collect()}
    merge_ts = dt.datetime(2026, 1, 1)
    assert rows(R.merge_last_writer_wins(table, ops, keys)) == state
    assert rows(R.apply_ops(table, ops, keys=keys)) == M.apply(stored, model_log)
    assert rows(R.apply_ops(table, ops, "insert_only", keys)) == M.apply(stored, model_log, "insert_only")
    assert rows(R.merge_source_wins(table, ops, merge_ts, keys)) == M.source_wins(stored, model_log, merge_ts)
    assert rows(R.merge_tombstones(table, ops, keys)) == {k: v[:2] for k, v in M.tombstones(stored, model_log).items()}
    assert R.applied_operations(table, ops, keys).count() == sum(map(len, applied.values()))
    reads = Counter((f"SID{r.sid * 3 + r.campus}", r.course, r.op_id, r.ts, r.grade) for r in R.answer_reads(table, ops, keys).collect())
    assert reads == Counter(M.reads(stored, model_log))
