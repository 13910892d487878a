"""Scripts that run side by side leave what each leaves when run alone, one command at a time."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq

import replica_model as model
from tessera.plans.replicas import STORE_POLICY
from tessera.plans.scripts import command_scripts_run, run_scripts

COLUMNS = ["script_id", "step", "replica", "op", "source", "sid", "course", "grade", "ts"]


def left_by(script):
    """The rosters of three stores after the commands of one script."""
    tables, logs = {s: {} for s in STORE_POLICY}, {s: [] for s in STORE_POLICY}
    for command in script:
        store = command["replica"]
        last = max((r["op_id"] for r in logs[store]), default=0)
        if command["op"] != "MERGE":
            if command["sid"] is not None and command["course"] is not None:
                entry = {**command, "op_id": last + 1}
                tables[store] = model.apply(tables[store], [entry], "insert_only" if store == "hive" else "upsert")
                logs[store].append(entry)
        elif command["source"] is not None:
            source = logs[command["source"]]
            policy, relog = STORE_POLICY[store]
            records = model.by_key([r for r in source if model.is_mutation(r)])
            if policy == "source_wins":
                tables[store] = model.source_wins(tables[store], source, command["ts"])
            else:
                tables[store], applied = model.lww(tables[store], source)
                records = applied if relog == "applied" else records
            logs[store] = logs[store] + [{**r, "op_id": last + i} for rows in records.values() for i, r in enumerate(rows, 1)]
    return {(store, *key, *row) for store, rows in tables.items() for key, row in rows.items()}


def expected(commands):
    steps = {}
    for c in commands:
        at = c["script_id"], c["step"]
        steps[at] = max(steps.get(at, c), c, key=lambda r: [(r[k] is not None, r[k]) for k in COLUMNS])
    scripts = defaultdict(list)
    for (script, _), command in sorted(steps.items(), key=lambda s: s[0]):
        scripts[script].append(command)
    return sorted(((script, *row) for script, rows in scripts.items() for row in left_by(rows)), key=str)


def test_given_scripts(spark, folder):
    commands = pq.read_table(os.path.join(folder, "script_commands.parquet")).to_pylist()
    assert sorted(map(tuple, command_scripts_run(spark, folder).collect()), key=str) == expected(commands)


def test_odd_commands(spark):
    at = [dt.datetime(2025, 3, 1, 0, 0, s) for s in range(9)]
    # Made-up commands: an empty grade, a missing course, a merge without a source, a merge of a store that wrote nothing.
    rows = [(1, 1, "sql", "SET", None, "s", "c", "A", at[1]), (1, 2, "sql", "SET", None, "s", "c", "", at[2]), (1, 3, "hive", "MERGE", None, None, None, None, at[3]),
            (1, 4, "hive", "MERGE", "sql", None, None, None, at[4]), (1, 5, "hive", "SET", None, "s", "c", "B", at[5]), (1, 6, "mongo", "SET", None, "s", None, "B", at[6]),
            (2, 1, "sql", "MERGE", "mongo", None, None, None, at[1]), (2, 1, "sql", "MERGE", "mongo", None, None, None, at[1])]
    schema = "script_id long, step long, replica string, op string, source string, sid string, course string, grade string, ts timestamp_ntz"
    assert sorted(map(tuple, run_scripts(spark.createDataFrame(rows, schema)).collect())) == [
        (1, "hive", "s", "c", "A", at[4]), (1, "sql", "s", "c", "A", at[1])]
    assert run_scripts(spark.createDataFrame([], schema)).collect() == []
