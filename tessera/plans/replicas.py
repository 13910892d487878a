"""Named replica jobs over three grade stores (``hive``, ``mongo``, ``sql``).

Inputs: ``roster`` (each store's grade table, with a ``replica`` column),
``oplog_entries`` (each store's parsed operation log) and ``oplog_lines``
(the raw log files, one row per line).  The store a job reads or writes is
a parameter; the defaults are the stores the jobs were written for.

Jobs that stand for a store's batch job write their outputs to new folders
under the session's shared folder (new snapshot, appended log lines) and
return the snapshot read back, so it is computed once.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import replicas as R
from tessera.operators.ranges import same
from tessera.plans.tables import table
from tessera.session import new_output_dir, written
from tessera.sources import oplog as logio
from tessera.sources.rosters import PartitionedTable, changed_partitions

MERGE_TS = "2026-01-01 00:00:00"
AS_OF = "2025-04-01 00:00:00"


def rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store's roster, with its ``replica``."""
    return table(spark, data_dir, "roster")


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store's parsed operation log."""
    return table(spark, data_dir, "oplog_entries")


def roster_of(spark: SparkSession, data_dir: str, replica: str) -> DataFrame:
    """One store's roster."""
    return R.roster_of(rosters(spark, data_dir), replica)


def log_of(spark: SparkSession, data_dir: str, replica: str) -> DataFrame:
    """One store's operation log."""
    return entries(spark, data_dir).where(F.col("replica") == replica)


# --------------------------------------------------------------- logs

def oplog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed operations parsed from the raw log lines; skipped lines go to a quarantine folder."""
    good, bad = logio.parse_oplog_lines(table(spark, data_dir, "oplog_lines"))
    bad.write.parquet(new_output_dir(spark, "oplog_skipped"))
    return good


def oplog_scan_folder(spark: SparkSession, logs_dir: str, stores=("hive", "mongo", "sql")) -> DataFrame:
    """Typed operations from each store's log files under ``<logs_dir>/<store>``.

    A store without a log folder has an empty log.  Skipped lines are written
    to a quarantine folder.
    """
    good = bad = None
    for store in stores:
        g, b = logio.read_oplog(spark, os.path.join(logs_dir, store), store)
        good = g if good is None else good.unionByName(g)
        bad = b if bad is None else bad.unionByName(b)
    bad.write.parquet(new_output_dir(spark, "oplog_skipped"))
    return good


def oplog_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs without lines that were written twice (all seven columns equal)."""
    return entries(spark, data_dir).select(*R.LOG_COLUMNS).distinct()


def oplog_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-changing operations numbered in replay order per (store, key)."""
    return R.number_mutations(entries(spark, data_dir).select(*R.LOG_COLUMNS))


def oplog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last mutation per (store, key); written as log lines per store."""
    compact = R.compact_log(entries(spark, data_dir))
    out = new_output_dir(spark, "oplog_compact")
    compact.write.parquet(os.path.join(out, "table"))
    stored = spark.read.parquet(os.path.join(out, "table"))
    logio.append_oplog(stored, os.path.join(out, "logs"))
    return stored


def oplog_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations formatted as log lines and appended to each store's log folder."""
    out = new_output_dir(spark, "oplog_append")
    logio.append_oplog(entries(spark, data_dir), out)
    return spark.read.text(out).select("replica", F.col("value").alias("line"))


def grade_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's grades per course with the time for which each held, from all stores' logs; written as a table."""
    return written(R.grade_history(entries(spark, data_dir)), "grade_history")


def overwritten_grades_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades that another store's later write replaced or deleted, for a review of conflicting updates."""
    return R.overwritten_grades(entries(spark, data_dir))


# ---------------------------------------------------------- keyed ops

def keyed_get(spark: SparkSession, data_dir: str, replica: str = "sql") -> DataFrame:
    """Answers to a store's GET keys against its roster ``(sid, course, grade, found)``."""
    gets = log_of(spark, data_dir, replica).where(F.col("op") == "GET")
    return R.keyed_get(roster_of(spark, data_dir, replica), gets)


def _upsert(spark, data_dir, replica, mode):
    return R.upsert(roster_of(spark, data_dir, replica), log_of(spark, data_dir, replica), mode)


def keyed_upsert(spark: SparkSession, data_dir: str, replica: str = "mongo") -> DataFrame:
    """A store's roster after its SETs as inserts-or-overwrites, the last SET per key winning."""
    return _upsert(spark, data_dir, replica, "upsert")


def keyed_insert_only(spark: SparkSession, data_dir: str, replica: str = "hive") -> DataFrame:
    """A store's roster after its SETs as inserts only, existing keys untouched."""
    return _upsert(spark, data_dir, replica, "insert_only")


def keyed_update_only(spark: SparkSession, data_dir: str, replica: str = "sql") -> DataFrame:
    """A store's roster after its SETs as updates only, absent keys ignored."""
    return _upsert(spark, data_dir, replica, "update_only")


def keyed_delete(spark: SparkSession, data_dir: str, replica: str = "mongo") -> DataFrame:
    """A store's roster without the keys its DELETEs name."""
    deletes = log_of(spark, data_dir, replica).where(F.col("op") == "DELETE")
    return R.delete(roster_of(spark, data_dir, replica), deletes)


# ------------------------------------------------------------- replay

def oplog_apply(spark: SparkSession, data_dir: str, replica: str = "mongo") -> DataFrame:
    """A store's roster after its own SETs and DELETEs in replay order, with no time test."""
    return R.apply_ops(roster_of(spark, data_dir, replica), log_of(spark, data_dir, replica), "upsert")


def oplog_reads(spark: SparkSession, data_dir: str, replica: str = "mongo") -> DataFrame:
    """Each GET of a store answered with the grade at that point of its replay."""
    return R.answer_reads(roster_of(spark, data_dir, replica), log_of(spark, data_dir, replica))


def oplog_reads_insert_only(spark: SparkSession, data_dir: str, replica: str = "hive") -> DataFrame:
    """GET answers of the warehouse store, whose SETs never overwrite a present key."""
    return R.answer_reads_insert_only(roster_of(spark, data_dir, replica), log_of(spark, data_dir, replica))


def roster_as_of(spark: SparkSession, data_dir: str, replica: str = "sql", as_of: str = AS_OF) -> DataFrame:
    """A store's table rebuilt from its own log up to ``as_of``."""
    return R.roster_as_of(log_of(spark, data_dir, replica), as_of)


def replica_command_replay(spark: SparkSession, data_dir: str, replica: str = "mongo") -> DataFrame:
    """Run a store's own logged commands against its roster.

    The warehouse store (``hive``) inserts only; the others insert or
    overwrite.  GET answers are written beside the new snapshot, which goes
    to a new folder and is returned read back.
    """
    table_ = roster_of(spark, data_dir, replica)
    log = log_of(spark, data_dir, replica)
    mode = "insert_only" if replica == "hive" else "upsert"
    out = new_output_dir(spark, f"replay_{replica}")
    answers = R.answer_reads(table_, log) if mode == "upsert" else R.answer_reads_insert_only(table_, log)
    answers.write.parquet(os.path.join(out, "get_answers"))
    R.apply_ops(table_, log, mode).write.parquet(os.path.join(out, "snapshot"))
    return spark.read.parquet(os.path.join(out, "snapshot"))


# ------------------------------------------------------------- merges

def merge_last_writer_wins(spark: SparkSession, data_dir: str, target: str = "mongo",
                           source: str = "sql") -> DataFrame:
    """``target``'s roster after merging ``source``'s log; writes apply only if strictly newer."""
    return R.merge_last_writer_wins(roster_of(spark, data_dir, target), log_of(spark, data_dir, source))


def merge_with_tombstones(spark: SparkSession, data_dir: str, target: str = "mongo",
                          source: str = "sql") -> DataFrame:
    """Order-free last-writer-wins merge that keeps deleted keys as tombstones."""
    return R.merge_tombstones(roster_of(spark, data_dir, target), log_of(spark, data_dir, source))


def merge_source_wins(spark: SparkSession, data_dir: str, target: str = "hive", source: str = "mongo",
                      merge_ts: str = MERGE_TS) -> DataFrame:
    """``target``'s roster after a merge where ``source``'s last mutation wins."""
    return R.merge_source_wins(roster_of(spark, data_dir, target), log_of(spark, data_dir, source), merge_ts)


def merge_propagation(spark: SparkSession, data_dir: str, target: str = "mongo",
                      source: str = "sql") -> DataFrame:
    """The records a last-writer-wins merge appends to ``target``'s log."""
    return R.merged_log(log_of(spark, data_dir, target), roster_of(spark, data_dir, target),
                        log_of(spark, data_dir, source), target, relog="applied")


def _lww_merge_job(spark, data_dir, target, source, relog):
    table_ = roster_of(spark, data_dir, target)
    src = log_of(spark, data_dir, source)
    out = new_output_dir(spark, f"merge_{source}_into_{target}")
    replay = R.replay_ranges(table_, src)
    merged = R.merge_last_writer_wins(table_, src, replay=replay)
    records = R.merged_log(log_of(spark, data_dir, target), table_, src, target, relog=relog, replay=replay)
    logio.append_oplog(records, os.path.join(out, "logs"))
    snapshot = os.path.join(out, "snapshot")
    merged.write.parquet(snapshot)
    return spark.read.parquet(snapshot)


def mongo_merge_job(spark: SparkSession, data_dir: str, target: str = "mongo", source: str = "sql") -> DataFrame:
    """Last-writer-wins merge into the document store; applied operations are re-logged."""
    return _lww_merge_job(spark, data_dir, target, source, "applied")


def sql_merge_job(spark: SparkSession, data_dir: str, target: str = "sql", source: str = "hive") -> DataFrame:
    """Last-writer-wins merge into the relational store; every mutation seen is re-logged."""
    return _lww_merge_job(spark, data_dir, target, source, "all")


def hive_merge_job(spark: SparkSession, data_dir: str, target: str = "hive", source: str = "mongo",
                   merge_ts: str = MERGE_TS) -> DataFrame:
    """Source-wins merge into the warehouse store, kept as course-partitioned text.

    Only partitions whose rows changed are rewritten; partitions left empty
    are dropped.  Every source mutation is appended to the target's log.
    """
    out = new_output_dir(spark, f"merge_{source}_into_{target}")
    old = roster_of(spark, data_dir, target)
    stored = PartitionedTable.create(old, out, "roster")
    before = stored.read()
    src = log_of(spark, data_dir, source)
    merged = R.merge_source_wins(before, src, merge_ts)
    merged_dir = os.path.join(out, "merged")
    merged.write.parquet(merged_dir)
    merged = spark.read.parquet(merged_dir)
    rows, emptied = changed_partitions(before, merged)
    stored.rewrite(rows, [r["course"] for r in emptied.collect()])
    records = R.merged_log(log_of(spark, data_dir, target), before, src, target, relog="all")
    logio.append_oplog(records, os.path.join(out, "logs"))
    return stored.read()


def replica_divergence(spark: SparkSession, data_dir: str, a: str = "mongo", b: str = "hive") -> DataFrame:
    """Keys on which two stores' rosters disagree by presence or grade."""
    return R.divergence(roster_of(spark, data_dir, a), roster_of(spark, data_dir, b))


# ---------------------------------------------------- multi-store runs

# Merge policy and re-logging of each store: the warehouse lets the source
# win and re-logs everything; the relational store applies newer writes and
# re-logs everything; the document store applies newer writes and re-logs
# what it applied.
STORE_POLICY = {"hive": ("source_wins", "all"), "sql": ("lww", "all"), "mongo": ("lww", "applied")}

# A scripted sequence of (target, source) merges: every store pulls from
# every other store once, in this order.
MERGE_SCRIPT = [("mongo", "sql"), ("sql", "hive"), ("hive", "mongo"),
                ("sql", "mongo"), ("mongo", "hive"), ("hive", "sql")]


def merge_into(tables: dict, logs: dict, target: str, source: str, merge_ts: str = MERGE_TS,
               only_new: bool = False) -> DataFrame:
    """One pairwise merge with log propagation; updates ``tables`` and ``logs`` in place.

    With ``only_new``, mutations that the target's log already holds are not
    logged again, so repeated merges stop adding to it.

    The new roster and the records that the log gains, which are returned, are
    written to the shared folder; what the log held before is not written again.
    """
    policy, relog = STORE_POLICY[target]
    table_, src = tables[target], logs[source]
    replay = None
    if policy == "source_wins":
        new_table = R.merge_source_wins(table_, src, merge_ts)
    else:
        replay = R.replay_ranges(table_, src)
        new_table = R.merge_last_writer_wins(table_, src, replay=replay)
    if relog == "all" and only_new:
        src = written(R.unlogged(src, logs[target]), "unlogged")
    records = R.merged_log(logs[target], table_, src, target, relog=relog, replay=replay)
    if relog == "applied" and only_new:
        records = R.unlogged(records, logs[target]).withColumn("replica", F.lit(target))
    records = written(records.select(*R.LOG_COLUMNS), "merged_log")
    logs[target] = logs[target].unionByName(records)
    tables[target] = written(new_table, "merged_roster")
    return records


def side_by_side(script) -> list[list[tuple[str, str]]]:
    """Cut a sequence of ``(target, source)`` merges into batches of merges that do not need each other's results."""
    batches = []
    for merge in script:
        if not batches or {target for target, _ in batches[-1]} & set(merge):
            batches.append([])
        batches[-1].append(merge)
    return batches


def run_merges(tables: dict, logs: dict, script, only_new: bool = False) -> list[DataFrame]:
    """Carry out a sequence of merges, in place; returns the records that each adds to its target's log."""
    def merge(pair):
        own = dict(tables), dict(logs)
        records = merge_into(*own, *pair, only_new=only_new)
        return pair[0], *(held[pair[0]] for held in own), records

    added = []
    for batch in side_by_side(script):
        with ThreadPoolExecutor(len(batch)) as pool:
            for target, table_, log, records in list(pool.map(merge, batch)):
                tables[target], logs[target] = table_, log
                added.append(records)
    return added


def _start(spark: SparkSession, data_dir: str):
    """Every store's roster, and the mutations in its log; merges do not look at GETs."""
    stores = ["hive", "mongo", "sql"]
    tables = {s: roster_of(spark, data_dir, s) for s in stores}
    logs = {s: R.mutations(log_of(spark, data_dir, s)).select(*R.LOG_COLUMNS) for s in stores}
    return tables, logs


def _all_rosters(tables: dict) -> DataFrame:
    out = None
    for store, t in sorted(tables.items()):
        t = t.select(F.lit(store).alias("replica"), *R.ROSTER_COLUMNS)
        out = t if out is None else out.unionByName(t)
    return out


def replica_merge_sequence(spark: SparkSession, data_dir: str, script=tuple(MERGE_SCRIPT)) -> DataFrame:
    """Replay a scripted sequence of pairwise merges; every store's final roster.

    Returns ``(replica, sid, course, grade, ts)``.
    """
    tables, logs = _start(spark, data_dir)
    run_merges(tables, logs, script)
    return _all_rosters(tables)


def converge(tables: dict, logs: dict) -> tuple[DataFrame, int]:
    """Repeat rounds of pairwise merges until one changes nothing: the final rosters, and the rounds run.

    Merges treat every key by itself.  A key whose rows and log entries a whole
    round leaves as they were is settled, and later rounds go on without it.

    This always ends.  Logs take only mutations that they do not hold, so they
    stop growing.  From then on a merge of newer writes either keeps a row or
    puts one in its place that depends on the log alone, and the warehouse
    store's rows only ever change to the merge time, so no roster can return
    to an earlier state.
    """
    settled, rounds = [], 0
    while True:
        before = _all_rosters(tables)
        logged = run_merges(tables, logs, MERGE_SCRIPT, only_new=True)
        rounds += 1
        after = _all_rosters(tables)
        rows = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
        changed = rows.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n != 0").select(*R.KEY)
        open_keys = written(reduce(DataFrame.unionByName, (r.select(*R.KEY) for r in logged), changed).distinct(), "open_keys")
        at = lambda df, how: df.alias("r").join(open_keys.alias("o"), same(R.KEY, "r", "o"), how)
        settled.append(at(after, "left_anti"))
        if rounds > 1 and open_keys.isEmpty():
            return reduce(DataFrame.unionByName, settled), rounds
        for held, name in ((tables, "open_roster"), (logs, "open_log")):
            held.update({store: written(at(df, "left_semi"), name) for store, df in held.items()})


def replica_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rounds of pairwise merges until no store's roster or log changes.

    A round merges every store from every other store.  Returns the rosters
    with ``round`` (the rounds run, the last of which changed nothing) and
    ``converged``, which :func:`converge` always reaches.  A fixed point
    need not mean agreement: merges replay the source's log, so rows that
    were only ever in a starting roster never reach the other stores; use
    :func:`replica_divergence` to list the keys still in dispute.
    """
    out, rounds = converge(*_start(spark, data_dir))
    return out.withColumn("round", F.lit(rounds)).withColumn("converged", F.lit(True))


# --------------------------------------------------------- store formats

def partitioned_roster_write(spark: SparkSession, data_dir: str, replica: str = "hive",
                             previous: str = "mongo") -> DataFrame:
    """Keep a roster as course-partitioned tab-separated text and read it back.

    The store first holds the roster of ``previous`` and is then brought to
    that of ``replica``: changed courses are replaced, emptied ones dropped.
    """
    rows = roster_of(spark, data_dir, replica)
    stored = PartitionedTable.create(roster_of(spark, data_dir, previous), new_output_dir(spark, "partitioned_roster"), "roster")
    back = stored.read()
    changed, emptied = changed_partitions(back, rows)
    stored.rewrite(changed, [r["course"] for r in emptied.collect()])
    return stored.read()


def document_roster_roundtrip(spark: SparkSession, data_dir: str, replica: str = "mongo") -> DataFrame:
    """Export a roster as JSON documents and import it back (a missing time reads as the epoch)."""
    from tessera.sources.rosters import read_documents, write_documents
    out = new_output_dir(spark, "roster_documents")
    write_documents(roster_of(spark, data_dir, replica), out)
    return read_documents(spark, out)


# ------------------------------------------------ result SQL (DuckDB)
# Each statement states a job's result over the tables registered as views
# under their own names; the tests compare the job with it.

_EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"
_MUTATION = "(op = 'DELETE' OR (op = 'SET' AND grade IS NOT NULL AND grade <> ''))"
# Latest first in replay order: op_id, time (null as the epoch), op, grade with nulls first.
_LATEST_FIRST = f"op_id DESC, coalesce(ts, {_EPOCH}) DESC, op DESC, grade DESC NULLS LAST"
_REPLAY = f"op_id, coalesce(ts, {_EPOCH}), op, grade NULLS FIRST"

DISTINCT_LOG_ROWS_SQL = "SELECT DISTINCT replica, op_id, op, sid, course, grade, ts FROM oplog_entries"

NUMBERED_MUTATIONS_SQL = f"""
SELECT replica, op_id, op, sid, course, grade, ts,
       row_number() OVER (PARTITION BY replica, sid, course ORDER BY {_REPLAY}) AS seq
FROM oplog_entries WHERE {_MUTATION}
"""

LAST_MUTATION_PER_KEY_SQL = f"""
SELECT replica, sid, course, op_id, op, CASE WHEN op = 'SET' THEN grade END AS grade, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY replica, sid, course ORDER BY {_LATEST_FIRST}) AS r
  FROM oplog_entries WHERE {_MUTATION}) WHERE r = 1
"""

GRADE_LOOKUPS_SQL = """
WITH req AS (SELECT DISTINCT sid, course FROM oplog_entries WHERE replica = 'sql' AND op = 'GET'),
     t AS (SELECT sid, course, grade FROM roster WHERE replica = 'sql')
SELECT req.sid, req.course, t.grade, t.sid IS NOT NULL AS found
FROM req LEFT JOIN t ON req.sid = t.sid AND req.course = t.course
"""

ROSTER_WITHOUT_DELETED_KEYS_SQL = """
SELECT sid, course, grade, ts FROM roster r
WHERE replica = 'mongo' AND NOT EXISTS (
  SELECT 1 FROM oplog_entries o
  WHERE o.replica = 'mongo' AND o.op = 'DELETE' AND o.sid = r.sid AND o.course = r.course)
"""


def _pick_change_sql(replica: str, newest: bool) -> str:
    order = f"op_id DESC, coalesce(ts, {_EPOCH}) DESC, grade DESC" if newest else \
        f"op_id, coalesce(ts, {_EPOCH}), grade"
    return f"""
  SELECT sid, course, grade, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY sid, course ORDER BY {order}) AS r
    FROM oplog_entries WHERE replica = '{replica}' AND op = 'SET' AND grade IS NOT NULL AND grade <> '')
  WHERE r = 1"""


UPSERTED_ROSTER_SQL = f"""
WITH c AS ({_pick_change_sql('mongo', True)}),
     t AS (SELECT sid, course, grade, ts FROM roster WHERE replica = 'mongo')
SELECT coalesce(c.sid, t.sid) AS sid, coalesce(c.course, t.course) AS course,
       CASE WHEN c.sid IS NOT NULL THEN c.grade ELSE t.grade END AS grade,
       CASE WHEN c.sid IS NOT NULL THEN c.ts ELSE t.ts END AS ts
FROM t FULL OUTER JOIN c ON t.sid = c.sid AND t.course = c.course
"""

INSERT_ONLY_ROSTER_SQL = f"""
WITH c AS ({_pick_change_sql('hive', False)}),
     t AS (SELECT sid, course, grade, ts FROM roster WHERE replica = 'hive')
SELECT * FROM t
UNION ALL
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.sid = c.sid AND t.course = c.course)
"""

UPDATE_ONLY_ROSTER_SQL = f"""
WITH c AS ({_pick_change_sql('sql', True)}),
     t AS (SELECT sid, course, grade, ts FROM roster WHERE replica = 'sql')
SELECT t.sid, t.course, CASE WHEN c.sid IS NOT NULL THEN c.grade ELSE t.grade END AS grade,
       CASE WHEN c.sid IS NOT NULL THEN c.ts ELSE t.ts END AS ts
FROM t LEFT JOIN c ON t.sid = c.sid AND t.course = c.course
"""


def _replayed_sql(replica: str, start_from_roster: bool, extra_filter: str = "TRUE") -> str:
    start = f"SELECT sid, course, grade, ts FROM roster WHERE replica = '{replica}'" if start_from_roster \
        else "SELECT NULL::VARCHAR AS sid, NULL::VARCHAR AS course, NULL::VARCHAR AS grade, NULL::TIMESTAMP AS ts WHERE FALSE"
    return f"""
WITH m AS (
  SELECT sid, course, op, grade, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY sid, course ORDER BY {_LATEST_FIRST}) AS r
    FROM oplog_entries WHERE replica = '{replica}' AND {_MUTATION} AND {extra_filter}) WHERE r = 1),
     t AS ({start})
SELECT coalesce(m.sid, t.sid) AS sid, coalesce(m.course, t.course) AS course,
       CASE WHEN m.sid IS NOT NULL THEN m.grade ELSE t.grade END AS grade,
       CASE WHEN m.sid IS NOT NULL THEN m.ts ELSE t.ts END AS ts
FROM t FULL OUTER JOIN m ON t.sid = m.sid AND t.course = m.course
WHERE m.op IS NULL OR m.op = 'SET'
"""


REPLAYED_ROSTER_SQL = _replayed_sql("mongo", True)
ROSTER_AS_OF_APRIL_SQL = _replayed_sql("sql", False, f"coalesce(ts, {_EPOCH}) <= TIMESTAMP '2025-04-01 00:00:00'")

GET_ANSWERS_SQL = f"""
WITH ops AS (
  SELECT sid, course, op_id, op, grade, ts FROM oplog_entries
  WHERE replica = 'mongo' AND (op = 'GET' OR {_MUTATION})),
     w AS (
  SELECT *, last_value(CASE WHEN op = 'SET' THEN 'S' || grade WHEN op = 'DELETE' THEN 'D' END IGNORE NULLS)
              OVER (PARTITION BY sid, course ORDER BY {_REPLAY}
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM ops)
SELECT w.sid, w.course, w.op_id, w.ts,
       CASE WHEN prior IS NULL THEN r.grade WHEN prior LIKE 'S%' THEN substr(prior, 2) END AS grade
FROM w LEFT JOIN (SELECT sid, course, grade FROM roster WHERE replica = 'mongo') r
  ON w.sid = r.sid AND w.course = r.course
WHERE w.op = 'GET'
"""

TOMBSTONE_MERGE_SQL = f"""
WITH v AS (
  SELECT sid, course, grade, ts, 2 AS rank FROM roster WHERE replica = 'mongo'
  UNION ALL
  SELECT sid, course, CASE WHEN op = 'SET' THEN grade END, ts, CASE WHEN op = 'DELETE' THEN 1 ELSE 0 END
  FROM oplog_entries WHERE replica = 'sql' AND {_MUTATION})
SELECT sid, course, grade, ts, rank = 1 AS deleted FROM (
  SELECT *, row_number() OVER (PARTITION BY sid, course
                               ORDER BY coalesce(ts, {_EPOCH}) DESC, rank DESC, grade DESC NULLS LAST) AS r
  FROM v) WHERE r = 1
"""

ROSTER_DISAGREEMENTS_SQL = """
WITH a AS (SELECT sid, course, grade FROM roster WHERE replica = 'mongo'),
     b AS (SELECT sid, course, grade FROM roster WHERE replica = 'hive')
SELECT coalesce(a.sid, b.sid) AS sid, coalesce(a.course, b.course) AS course, a.grade AS grade_a,
       b.grade AS grade_b, a.sid IS NOT NULL AS in_a, b.sid IS NOT NULL AS in_b
FROM a FULL OUTER JOIN b ON a.sid = b.sid AND a.course = b.course
WHERE a.sid IS NULL OR b.sid IS NULL OR a.grade IS DISTINCT FROM b.grade
"""

# Of operations on a key at one time a DELETE counts, else the largest grade.
GRADE_SPANS_SQL = f"""
WITH states AS (
  SELECT sid, course, coalesce(ts, {_EPOCH}) AS began, CASE WHEN NOT bool_or(op = 'DELETE') THEN max(grade) END AS grade
  FROM oplog_entries WHERE {_MUTATION} GROUP BY ALL),
     changes AS (
  SELECT * FROM (SELECT *, lag(grade) OVER w AS before FROM states WINDOW w AS (PARTITION BY sid, course ORDER BY began))
  WHERE grade IS DISTINCT FROM before),
     spans AS (SELECT *, lead(began) OVER (PARTITION BY sid, course ORDER BY began) AS until FROM changes)
SELECT sid, course, grade, began AS valid_from, until AS valid_to FROM spans WHERE grade IS NOT NULL
"""

OVERWRITTEN_GRADES_SQL = f"""
WITH ops AS (SELECT DISTINCT replica, op, sid, course, grade, coalesce(ts, {_EPOCH}) AS ts FROM oplog_entries WHERE {_MUTATION}),
     linked AS (
  SELECT *, lead(replica) OVER w AS by_replica, lead(op) OVER w AS by_op, lead(grade) OVER w AS by_grade, lead(ts) OVER w AS by_ts
  FROM ops WINDOW w AS (PARTITION BY sid, course ORDER BY ts, op, grade NULLS FIRST, replica))
SELECT sid, course, replica, grade, ts, by_replica, CASE WHEN by_op = 'SET' THEN by_grade END AS by_grade, by_ts
FROM linked WHERE op = 'SET' AND by_replica <> replica AND (by_op = 'DELETE' OR by_grade <> grade)
"""
