"""Three stores run random commands of their own and then merge in random
pairs with log propagation; a sequential model runs the same script."""

import datetime as dt
import random

import pytest

import replica_model as model
from tessera.operators import ranges, replicas as R
from tessera.plans.replicas import MERGE_SCRIPT, MERGE_TS, STORE_POLICY, converge, merge_into, side_by_side
from tessera.session import ensure_checkpoint_dir

STORES = ["hive", "mongo", "sql"]
LOG_SCHEMA = "replica string, op_id long, op string, sid string, course string, grade string, ts timestamp_ntz"


def random_script(seed):
    """Made-up commands on a few keys, so that stores conflict, and pairs to merge."""
    rnd = random.Random(seed)
    ops, ids = [], dict.fromkeys(STORES, 0)
    for second in range(45):
        store = rnd.choice(STORES)
        ids[store] += 1
        op = rnd.choice(["SET", "SET", "SET", "DELETE", "GET"])
        ops.append({"replica": store, "op_id": ids[store], "op": op, "sid": f"s{rnd.randrange(3)}", "course": f"c{rnd.randrange(2)}",
                    "grade": rnd.choice("ABCDEF") if op == "SET" else None, "ts": dt.datetime(2025, 3, 1) + dt.timedelta(seconds=second)})
    return ops, [rnd.sample(STORES, 2) for _ in range(4)]


def expected(ops, merges):
    logs = {s: [r for r in ops if r["replica"] == s] for s in STORES}
    tables = {s: model.apply({}, logs[s], "insert_only" if s == "hive" else "upsert") for s in STORES}
    for target, source in merges:
        policy, relog = STORE_POLICY[target]
        records = model.by_key([r for r in logs[source] if model.is_mutation(r)])
        if policy == "source_wins":
            tables[target] = model.source_wins(tables[target], logs[source], dt.datetime.fromisoformat(MERGE_TS))
        else:
            tables[target], applied = model.lww(tables[target], logs[source])
            records = applied if relog == "applied" else records
        base = max((r["op_id"] for r in logs[target]), default=0)
        logs[target] = logs[target] + [{**r, "op_id": base + i} for rows in records.values() for i, r in enumerate(rows, 1)]
    return tables


@pytest.mark.parametrize("seed", [1, 2])
def test_merges_follow_the_model(spark, seed):
    ensure_checkpoint_dir(spark)
    ops, merges = random_script(seed)
    log = spark.createDataFrame([tuple(r.values()) for r in ops], LOG_SCHEMA)
    logs = {s: log.where(log.replica == s).select(*R.LOG_COLUMNS) for s in STORES}
    tables = {s: R.apply_ops(spark.createDataFrame([], R.ROSTER_SCHEMA), logs[s], "insert_only" if s == "hive" else "upsert") for s in STORES}
    for target, source in merges:
        merge_into(tables, logs, target, source)
    got = {s: {(r.sid, r.course): (r.grade, r.ts) for r in t.collect()} for s, t in tables.items()}
    assert got == expected(ops, merges)


def test_repeated_merges_stop_growing_the_logs(spark):
    ensure_checkpoint_dir(spark)
    ops, _ = random_script(3)
    log = spark.createDataFrame([tuple(r.values()) for r in ops], LOG_SCHEMA)
    logs = {s: log.where(log.replica == s).select(*R.LOG_COLUMNS) for s in STORES}
    tables = {s: R.apply_ops(spark.createDataFrame([], R.ROSTER_SCHEMA), logs[s]) for s in STORES}
    sizes = [None]
    while len(sizes) < 8 and sizes[-1] not in sizes[:-1]:
        for target, source in [("mongo", "sql"), ("sql", "hive"), ("hive", "sql")]:
            merge_into(tables, logs, target, source, only_new=True)
        sizes.append([logs[s].count() for s in STORES])
    assert sizes[-1] == sizes[-2]


def converged(rows):
    """The rosters after merging every store from every other until a round changes nothing, and the rounds."""
    tables, logs = {s: {} for s in STORES}, {s: [r for r in rows if r["replica"] == s] for s in STORES}
    known = {s: {same(r) for r in logs[s] if model.is_mutation(r)} for s in STORES}
    for rounds in range(1, 20):
        before = {s: dict(t) for s, t in tables.items()}, {s: len(k) for s, k in known.items()}
        for target, source in MERGE_SCRIPT:
            policy, relog = STORE_POLICY[target]
            records = model.by_key([r for r in logs[source] if model.is_mutation(r)])
            if policy == "source_wins":
                tables[target] = model.source_wins(tables[target], logs[source], dt.datetime.fromisoformat(MERGE_TS))
            else:
                tables[target], applied = model.lww(tables[target], logs[source])
                records = applied if relog == "applied" else records
            last = max((r["op_id"] for r in logs[target]), default=0)
            for i, r in enumerate((r for key in records.values() for r in key), 1):
                if same(r) not in known[target]:
                    known[target].add(same(r))
                    logs[target] = logs[target] + [{**r, "op_id": last + i}]
        if rounds > 1 and before == (tables, {s: len(k) for s, k in known.items()}):
            return tables, rounds


def same(r):
    return r["op"], r["sid"], r["course"], r["grade"] if r["op"] == "SET" else None, r["ts"]


@pytest.mark.parametrize("large", [100_000, 3])
def test_convergence_follows_the_model(spark, monkeypatch, large):
    monkeypatch.setattr(ranges, "LARGE_GROUP", large)
    monkeypatch.setattr(ranges, "SAMPLED", 1.0)
    ops, _ = random_script(5)
    log = spark.createDataFrame([tuple(r.values()) for r in ops], LOG_SCHEMA)
    logs = {s: log.where(log.replica == s).select(*R.LOG_COLUMNS) for s in STORES}
    out, rounds = converge({s: spark.createDataFrame([], R.ROSTER_SCHEMA) for s in STORES}, logs)
    rows = out.collect()
    got = {s: {(r.sid, r.course): (r.grade, r.ts) for r in rows if r.replica == s} for s in STORES}
    assert (got, rounds) == converged(ops) and len(rows) == sum(map(len, got.values()))


def test_merges_side_by_side_do_not_need_each_other():
    assert side_by_side([("a", "b"), ("b", "c"), ("c", "a"), ("c", "b")]) == [[("a", "b"), ("b", "c")], [("c", "a")], [("c", "b")]]
