"""Replica reconciliation: keyed batch writes, replay of operation logs and
merges of one store's log into another store's roster.

A roster is a DataFrame ``(sid, course, grade, ts)`` keyed by (sid, course).
An operation log is ``(replica, op_id, op, sid, course, grade, ts)`` with
``op`` one of SET, GET and DELETE.  ``op_id`` restarts with every client
session, so it repeats and disagrees with ``ts``; the *replay order* of a
key's operations is ``(op_id, ts with null as the epoch, op, grade with nulls
first)``.  Only the order within a key matters, so nothing here sorts a whole
log.

How each job scales
-------------------
One key may hold a large share of a log.  Every job below that can be
written as an associative reduction is: the last mutation per key is a
``max`` over a struct that starts with the replay order, computed partially
in each task before the shuffle.  That covers plain replay, batch upserts,
compaction, point-in-time reads, the order-free merge with tombstones and
the source-wins merge (whose outcome depends only on the last mutation,
whether any DELETE occurs and the spread of the SETs' times and grades).

Answering GETs and numbering mutations are running aggregates, for which
:mod:`tessera.operators.ranges` cuts the history of a hot key into sorted
ranges, so no window holds all of it.

The rows that the strict last-writer-wins merge leaves follow from a running
maximum over each key's later operations.  Which operations applied on the
way is sequential, since it depends on the time held at that point; ranges are
replayed in parallel from the times held at their borders.

Operators take the names of the key columns as ``keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tessera.operators.common import epoch_if_null
from tessera.operators.ranges import large_in_ranges, running, same
from tessera.session import written

KEY = ("sid", "course")
ROSTER_COLUMNS = ["sid", "course", "grade", "ts"]
LOG_COLUMNS = ["replica", "op_id", "op", "sid", "course", "grade", "ts"]
ROSTER_SCHEMA = StructType([
    StructField("sid", StringType()), StructField("course", StringType()),
    StructField("grade", StringType()), StructField("ts", TimestampNTZType()),
])


# ------------------------------------------------------------ basics

def is_mutation() -> Column:
    """DELETEs, and SETs with a non-null, non-empty grade."""
    return (F.col("op") == "DELETE") | ((F.col("op") == "SET") & F.col("grade").isNotNull()
                                        & (F.col("grade") != ""))


def mutations(log: DataFrame) -> DataFrame:
    """The operations that change state."""
    return log.where(is_mutation())


def replay_order(*payload: Column) -> Column:
    """A struct that sorts operations of one key in replay order, carrying ``payload``.

    Struct comparison is field by field with nulls first, so the grade of a
    DELETE (null) sorts before any SET grade on a tie.
    """
    return F.struct(F.col("op_id").alias("o_op_id"), epoch_if_null(F.col("ts")).alias("o_ts"),
                    F.col("op").alias("o_op"), F.col("grade").alias("o_grade"), *payload)


def for_replica(df: DataFrame, replica: str) -> DataFrame:
    """Rows of one store, without the ``replica`` column."""
    return df.where(F.col("replica") == F.lit(replica)).drop("replica")


def roster_of(roster: DataFrame, replica: str) -> DataFrame:
    """One store's roster ``(sid, course, grade, ts)``."""
    return for_replica(roster, replica).select(*ROSTER_COLUMNS)


def last_mutation(ops: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """The last mutation of every key in replay order: ``keys + (op_id, op, grade, ts)``."""
    last = F.max(replay_order(F.col("ts").alias("raw_ts"))).alias("m")
    return (mutations(ops).groupBy(*keys).agg(last)
            .select(*keys, F.col("m.o_op_id").alias("op_id"), F.col("m.o_op").alias("op"),
                    F.col("m.o_grade").alias("grade"), F.col("m.raw_ts").alias("ts")))


# ------------------------------------------------------ keyed batch ops

def keyed_get(table: DataFrame, requests: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Answer distinct key lookups: ``(sid, course, grade, found)``."""
    req = requests.select(*keys).distinct()
    t = table.select(*keys, "grade").withColumn("_found", F.lit(True))
    out = req.join(t, list(keys), "left")
    return out.select(*keys, "grade", F.coalesce(F.col("_found"), F.lit(False)).alias("found"))


def upsert(table: DataFrame, changes: DataFrame, mode: str = "upsert", keys: Sequence[str] = KEY) -> DataFrame:
    """Apply a batch of SETs to a roster.

    ``upsert`` inserts or overwrites with the last change per key;
    ``insert_only`` inserts the first change of keys the roster lacks and
    leaves existing keys alone; ``update_only`` overwrites existing keys
    with their last change and ignores the rest.  Only SETs with a non-empty
    grade count.  Changes are reduced to one row per key before the join.
    """
    sets = changes.where((F.col("op") == "SET") & F.col("grade").isNotNull() & (F.col("grade") != ""))
    pick = F.min if mode == "insert_only" else F.max
    best = (sets.groupBy(*keys).agg(pick(replay_order(F.col("ts").alias("raw_ts"))).alias("m"))
            .select(*keys, F.col("m.o_grade").alias("c_grade"), F.col("m.raw_ts").alias("c_ts")))
    t = table.select(*keys, "grade", "ts", F.lit(True).alias("_present"))
    if mode == "update_only":
        j = t.join(best, list(keys), "left")
        return j.select(*keys, F.when(F.col("c_grade").isNotNull(), F.col("c_grade")).otherwise(F.col("grade")).alias("grade"),
                        F.when(F.col("c_grade").isNotNull(), F.col("c_ts")).otherwise(F.col("ts")).alias("ts"))
    j = t.join(best, list(keys), "full")
    if mode == "insert_only":
        use_change = F.col("_present").isNull()
    elif mode == "upsert":
        use_change = F.col("c_grade").isNotNull()
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return j.select(*keys, F.when(use_change, F.col("c_grade")).otherwise(F.col("grade")).alias("grade"),
                    F.when(use_change, F.col("c_ts")).otherwise(F.col("ts")).alias("ts"))


def delete(table: DataFrame, gone: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Remove the keys of ``gone``; missing keys are ignored."""
    return table.join(gone.select(*keys).distinct(), list(keys), "left_anti")


# ------------------------------------------------------------ replay

def apply_ops(table: DataFrame, ops: DataFrame, set_mode: str = "upsert", keys: Sequence[str] = KEY) -> DataFrame:
    """Apply a store's own SETs and DELETEs in replay order, with no time test.

    ``upsert``: the last mutation per key decides (a DELETE removes the key,
    a SET stores its grade and time).  ``insert_only``: a SET on a present
    key changes nothing, so the key ends as the first SET after its last
    DELETE, or, with no DELETE, as the roster row or else its first SET.
    """
    t = table.select(*keys, "grade", "ts")
    if set_mode == "upsert":
        last = last_mutation(ops, keys).select(*keys, F.col("op").alias("m_op"), F.col("grade").alias("m_grade"),
                                         F.col("ts").alias("m_ts"))
        j = t.withColumn("_present", F.lit(True)).join(last, list(keys), "full")
        j = j.where(F.coalesce(F.col("m_op"), F.lit("SET")) != "DELETE")
        return j.select(*keys, F.when(F.col("m_op").isNotNull(), F.col("m_grade")).otherwise(F.col("grade")).alias("grade"),
                        F.when(F.col("m_op").isNotNull(), F.col("m_ts")).otherwise(F.col("ts")).alias("ts"))
    if set_mode != "insert_only":
        raise ValueError(f"unknown set_mode {set_mode!r}")
    muts = mutations(ops).select(*keys, "op_id", "op", "grade", "ts")
    # Written first, so that a key with very many SETs joins in several tasks.
    last_del = written(muts.where(F.col("op") == "DELETE").groupBy(*keys).agg(F.max(replay_order()).alias("d")), "last_deletes")
    sets = muts.where(F.col("op") == "SET").join(last_del, list(keys), "left")
    sets = sets.where(F.col("d").isNull() | (replay_order() > F.col("d")))
    first_set = (sets.groupBy(*keys).agg(F.min(replay_order(F.col("ts").alias("raw_ts"))).alias("s"))
                 .select(*keys, F.col("s.o_grade").alias("s_grade"), F.col("s.raw_ts").alias("s_ts")))
    deleted = last_del.select(*keys, F.lit(True).alias("_deleted"))
    j = (t.withColumn("_present", F.lit(True)).join(deleted, list(keys), "full")
         .join(first_set, list(keys), "full"))
    keep_row = F.col("_present").isNotNull() & F.col("_deleted").isNull()
    out = j.select(*keys, F.when(keep_row, F.col("grade")).otherwise(F.col("s_grade")).alias("grade"),
                   F.when(keep_row, F.col("ts")).otherwise(F.col("s_ts")).alias("ts"),
                   (keep_row | F.col("s_grade").isNotNull()).alias("_live"))
    return out.where("_live").drop("_live")


def roster_as_of(ops: DataFrame, as_of, keys: Sequence[str] = KEY) -> DataFrame:
    """The table a store's own log builds from empty up to time ``as_of``.

    Mutations with a time (null as the epoch) after ``as_of`` are ignored.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    upto = ops.where(epoch_if_null(F.col("ts")) <= cutoff)
    return apply_ops(ops.select(*keys, "grade", "ts").where("false"), upto, "upsert", keys)


def spark_empty_roster(like: DataFrame) -> DataFrame:
    """An empty roster in the session of ``like``."""
    return like.sparkSession.createDataFrame([], ROSTER_SCHEMA)


def compact_log(log: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """The last mutation per (replica, key): the smallest log that rebuilds each table.

    A DELETE keeps no grade.
    """
    last = last_mutation(log, ("replica", *keys))
    return last.select("replica", *keys, "op_id", "op", F.when(F.col("op") == "SET", F.col("grade")).alias("grade"),
                       "ts")


def number_mutations(log: DataFrame, keys: Sequence[str] = ("replica",) + KEY) -> DataFrame:
    """Mutations with ``seq`` = 1, 2, ... in replay order within each key.

    ``seq`` is one plus a running count of the key's earlier mutations;
    repeated rows get consecutive numbers.
    """
    ranges = large_in_ranges(_timed(mutations(log)), keys, REPLAY_ORDER)
    counted = running(ranges, {"_before": (F.lit(1).cast("bigint"), "sum")}, keys, REPLAY_ORDER)
    return counted.select(*log.columns, (F.col("_before") + 1).alias("seq"))


def answer_reads(table: DataFrame, ops: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Answer each GET with the key's grade at that point of the replay.

    The state before a GET is the last mutation preceding it in replay order
    (a SET gives its grade, a DELETE null), or the roster row when none
    does: a running maximum over the key's earlier rows.
    Returns one row per GET: ``(sid, course, op_id, ts, grade)``.
    """
    rows = _timed(ops.where(is_mutation() | (F.col("op") == "GET")).select(*keys, "op_id", "op", "grade", "ts"))
    last = F.when(F.col("op") != "GET", F.struct("op_id", "_ots", "op", "grade"))
    rows = running(large_in_ranges(rows, keys, REPLAY_ORDER), {"_prior": (last, "max")}, keys, REPLAY_ORDER)
    gets = rows.where(F.col("op") == "GET")
    t = table.select(*keys, F.col("grade").alias("t_grade"))
    gets = gets.join(t, list(keys), "left")
    grade = (F.when(F.col("_prior").isNull(), F.col("t_grade"))
             .when(F.col("_prior.op") == "SET", F.col("_prior.grade")))
    return gets.select(*keys, "op_id", "ts", grade.alias("grade"))


# ------------------------------------------------------------- merges

def merge_tombstones(table: DataFrame, ops: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Order-free last-writer-wins merge that keeps deleted keys as tombstones.

    The versions of a key are the roster row, each SET and each DELETE; the
    latest time wins (null as the epoch), then the roster row, then a DELETE,
    then the larger grade.  A ``max`` over versions is associative, so the
    merge is idempotent, commutative and fully partial-aggregated.
    Returns ``(sid, course, grade, ts, deleted)``.
    """
    muts = mutations(ops)
    def version(rank: int, grade: Column) -> Column:
        return F.struct(epoch_if_null(F.col("ts")).alias("v_ts"), F.lit(rank).alias("v_rank"),
                        grade.alias("v_grade"), F.col("ts").alias("raw_ts"))
    op_version = F.when(F.col("op") == "DELETE", version(1, F.lit(None).cast("string"))) \
        .otherwise(version(0, F.col("grade")))
    versions = (table.select(*keys, version(2, F.col("grade")).alias("v"))
                .unionByName(muts.select(*keys, op_version.alias("v"))))
    win = versions.groupBy(*keys).agg(F.max("v").alias("w"))
    return win.select(*keys, F.col("w.v_grade").alias("grade"), F.col("w.raw_ts").alias("ts"),
                      (F.col("w.v_rank") == 1).alias("deleted"))


def merge_source_wins(table: DataFrame, ops: DataFrame, merge_ts, keys: Sequence[str] = KEY) -> DataFrame:
    """Merge where the source's last mutation wins, stamping changed rows.

    A SET applies when the key is absent, the stored time is null or older,
    or the grade differs, and stores ``merge_ts``; a DELETE always applies.
    Hence the last mutation decides presence and grade, and the stored row
    keeps its time only if nothing ever applied: no DELETE, and every SET
    carries the stored grade with a time no later than the stored one.
    """
    stamp = F.lit(merge_ts).cast("timestamp_ntz")
    muts = mutations(ops)
    is_set = F.col("op") == "SET"
    summary = muts.groupBy(*keys).agg(
        F.max(replay_order()).alias("last"),
        F.bool_or(F.col("op") == "DELETE").alias("any_delete"),
        F.max(F.when(is_set, epoch_if_null(F.col("ts")))).alias("set_ts_max"),
        F.min(F.when(is_set, F.col("grade"))).alias("set_grade_min"),
        F.max(F.when(is_set, F.col("grade"))).alias("set_grade_max"))
    t = table.select(*keys, "grade", "ts", F.lit(True).alias("_present"))
    j = t.join(summary, list(keys), "full")
    touched = F.col("last").isNotNull()
    untouched_row = (F.col("_present").isNotNull() & ~F.col("any_delete") & F.col("ts").isNotNull()
                     & (F.col("set_ts_max") <= F.col("ts")) & (F.col("set_grade_min") == F.col("grade"))
                     & (F.col("set_grade_max") == F.col("grade")))
    out = j.where(~touched | (F.col("last.o_op") == "SET"))
    return out.select(
        *keys,
        F.when(touched, F.col("last.o_grade")).otherwise(F.col("grade")).alias("grade"),
        F.when(~touched | untouched_row, F.col("ts")).otherwise(stamp).alias("ts"))


# Replay order of a key's operations; the raw time makes it total on distinct rows.
REPLAY_ORDER = ["op_id", "_ots", "op", "grade", "ts"]
# op_id of the stored row in a replay: it sorts before every operation.
_STORED_OP_ID = -(2 ** 63)


def _timed(ops: DataFrame) -> DataFrame:
    return ops.withColumn("_ots", epoch_if_null(F.col("ts")))


def answer_reads_insert_only(table: DataFrame, ops: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Answer each GET of a store whose SETs never overwrite a present key.

    Before a GET, the key holds: after the last preceding DELETE, the grade
    of the first SET that follows it (null if none yet); with no preceding
    DELETE, the stored row's grade, or else the first SET's.  Both the last
    DELETE and the latest "opening" SET (the first SET after a DELETE, or
    the first SET at all) are running maxima.  Returns one row per GET:
    ``keys + (op_id, ts, grade)``.
    """
    rows = _timed(ops.where(is_mutation() | (F.col("op") == "GET")).select(*keys, "op_id", "op", "grade", "ts"))
    position = F.struct("op_id", "_ots", "op", "grade")
    rows = running(large_in_ranges(rows, keys, REPLAY_ORDER), {
        "_last_delete": (F.when(F.col("op") == "DELETE", position), "max"),
        "_last_set": (F.when(F.col("op") == "SET", position), "max")}, keys, REPLAY_ORDER)
    opening = (F.col("op") == "SET") & (F.col("_last_set").isNull() | (
        F.col("_last_delete").isNotNull() & (F.col("_last_set") < F.col("_last_delete"))))
    rows = running(rows, {"_opening": (F.when(opening, F.struct(position.alias("at"), F.col("grade").alias("g"))), "max")},
                   keys, REPLAY_ORDER)
    gets = rows.where(F.col("op") == "GET")
    t = table.select(*keys, F.col("grade").alias("t_grade"), F.lit(True).alias("_present"))
    gets = gets.join(t, list(keys), "left")
    after_delete = F.col("_opening").isNotNull() & (F.col("_opening.at") > F.col("_last_delete"))
    grade = (F.when(F.col("_last_delete").isNotNull(), F.when(after_delete, F.col("_opening.g")))
             .when(F.col("_present").isNotNull(), F.col("t_grade"))
             .otherwise(F.col("_opening.g")))
    return gets.select(*keys, "op_id", "ts", grade.alias("grade"))


def replay_ranges(table: DataFrame, ops: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """A roster's rows and the mutations of a log in replay order, in ranges; stored rows have no ``op``."""
    stored = table.select(*keys, F.lit(_STORED_OP_ID).cast("bigint").alias("op_id"), F.lit(None).cast("string").alias("op"),
                          "grade", "ts")
    muts = mutations(ops).select(*keys, "op_id", "op", "grade", "ts")
    return large_in_ranges(_timed(stored.unionByName(muts)), keys, REPLAY_ORDER)


def _lasting(later: str) -> Column:
    """Stored rows and SETs whose time no later mutation exceeds."""
    return F.coalesce(F.col("op") != "DELETE", F.lit(True)) & (F.col(later).isNull() | (F.col("_ots") >= F.col(later)))


def _survivor(*fields: str) -> Column:
    """Of a group's lasting rows, the one that stays: of repeated stored rows the last, else the first SET."""
    row = F.struct("op_id", "_ots", *fields)
    return F.coalesce(F.max(F.when(F.col("op").isNull(), row)), F.min(row))


def merge_last_writer_wins(table: DataFrame, ops: DataFrame, keys: Sequence[str] = KEY,
                           replay: DataFrame | None = None) -> DataFrame:
    """Merge another store's log into a roster; a write applies only if strictly newer.

    Without tombstones an older SET replayed after a DELETE brings the key
    back, so the replay order matters.  Yet no replay is needed: with the
    stored row as a SET before all others, a key ends with the first SET
    whose time no later mutation exceeds, and is absent if there is none.
    An earlier SET cannot outlast the mutation that exceeds it, and from that
    first SET on nothing is strictly newer.  ``replay`` passes the rows of
    :func:`replay_ranges` where they are needed for more than this.
    """
    ranges = replay if replay is not None else replay_ranges(table, ops, keys)
    rows = running(ranges, {"_later": (F.col("_ots"), "max")}, keys, REPLAY_ORDER, backwards=True)
    final = rows.where(_lasting("_later")).groupBy(*keys).agg(_survivor("grade", "ts").alias("f"))
    return final.select(*keys, "f.grade", "f.ts")


def _held_at_borders(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The time that each key with several ranges holds where it enters one: ``_range + keys + _held``, null if absent.

    What a range does to a key is told by two times, whatever its length: the
    latest time of its mutations, and the time of the row that it leaves to
    an absent key.  A row at least as new as the first passes through the
    range untouched, and anything else ends as the second.  There is one such
    summary per range and one per large group at most, so the driver chains them.
    """
    inside = (Window.partitionBy("_range", *keys).orderBy(*map(F.desc_nulls_last, REPLAY_ORDER))
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = ranges.where("_range is not null").withColumn("_later", F.max("_ots").over(inside))
    kept = F.when(_lasting("_later"), F.struct("op_id", "_ots", "op"))
    effects = (rows.withColumn("_kept", kept).groupBy("_range", *keys)
               .agg(F.max("_ots").alias("latest"), F.coalesce(F.max(F.when(F.col("op").isNull(), F.col("_kept"))), F.min("_kept"))["_ots"].alias("left")))
    effects, held, times = effects.orderBy("_range").toArrow(), [], {}
    for row in effects.to_pylist():
        key = tuple(row[k] for k in keys)
        before = times.get(key)
        held.append(before)
        times[key] = before if before is not None and before >= row["latest"] else row["left"]
    entered = effects.select(["_range", *keys]).append_column("_held", pa.array(held, effects.schema.field("latest").type))
    return ranges.sparkSession.createDataFrame(entered, ranges.select("_range", *keys, F.col("_ots").alias("_held")).schema)


def applied_operations(table: DataFrame, ops: DataFrame, keys: Sequence[str] = KEY, replay: DataFrame | None = None) -> DataFrame:
    """The operations that a last-writer-wins merge of ``ops`` into ``table`` applies.

    Whether an operation applies depends on the time held at that point, and
    so on every earlier operation of its key.  Every range is replayed by
    itself, from the times that keys hold where they enter it, so a key with
    very many operations is replayed by many tasks.  Returns
    ``keys + (op_id, op, grade, ts, seq)`` with ``seq`` from 1 in replay order per key.
    """
    ranges = replay if replay is not None else replay_ranges(table, ops, keys)
    # One row per range and one per large group at most.
    entering = F.broadcast(_held_at_borders(ranges, keys))
    group = ["_range", *keys]
    rows = ranges.alias("r").join(entering.alias("e"), same(group, "r", "e"), "left").select("r.*", "e._held")
    ordered = rows.repartition(*group).sortWithinPartitions(*group, *REPLAY_ORDER)

    def replayed(batches):
        current = held = None
        for batch in batches:
            times, entered = (batch[c].cast(pa.int64()).to_pylist() for c in ("_ots", "_held"))
            owners = zip(*(batch[c].to_pylist() for c in group))
            applied = []
            for row, (op, time, key) in enumerate(zip(batch["op"].to_pylist(), times, owners)):
                if key != current:
                    current, held = key, entered[row]
                if op is None:
                    held = time
                elif (held is None or held < time) if op == "SET" else (held is not None and held < time):
                    held = time if op == "SET" else None
                    applied.append(row)
            yield batch.take(pa.array(applied, pa.int64()))

    done = written(ordered.mapInArrow(replayed, ordered.schema).drop("_held"), "applied")
    numbered = running(done, {"_before": (F.lit(1).cast("bigint"), "sum")}, keys, REPLAY_ORDER)
    return numbered.select(*keys, "op_id", "op", "grade", "ts", (F.col("_before") + 1).alias("seq"))


def unlogged(ops: DataFrame, log: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """The mutations of ``ops`` that ``log`` does not hold, each once, at its first place: ``LOG_COLUMNS`` without the store.

    Mutations are the same if operation, key, time and a SET's grade are.
    """
    same_if = ["op", *keys, F.when(F.col("op") == "SET", F.col("grade")).alias("grade"), "ts"]
    known = mutations(log).select(*same_if, F.lit(None).cast("bigint").alias("op_id"), F.lit(True).alias("known"))
    new = mutations(ops).select(*same_if, F.col("op_id").cast("bigint").alias("op_id"), F.lit(False).alias("known"))
    seen = known.unionByName(new).groupBy("op", *keys, "grade", "ts").agg(F.min("op_id").alias("op_id"), F.bool_or("known").alias("known"))
    return seen.where("not known").select("op_id", "op", *keys, "grade", "ts")


def merged_log(target_log: DataFrame, table: DataFrame, source_ops: DataFrame, target: str,
               relog: str = "applied", replay: DataFrame | None = None, keys: Sequence[str] = KEY) -> DataFrame:
    """The records a merge appends to the target's log.

    ``relog='applied'`` logs the operations the last-writer-wins merge
    applied; ``relog='all'`` logs every source mutation seen.  Records keep
    their original time; ``op_id`` is the target log's largest ``op_id``
    (0 if empty) plus the record's position among its key's records.  The
    base is a single value read with one small aggregation.
    """
    base = target_log.agg(F.max("op_id")).first()[0] or 0
    if relog == "applied":
        recs = applied_operations(table, source_ops, keys, replay)
    elif relog == "all":
        recs = number_mutations(source_ops.select(*keys, "op_id", "op", "grade", "ts"), keys)
    else:
        raise ValueError(f"unknown relog {relog!r}")
    return recs.select(F.lit(target).alias("replica"), (F.lit(base) + F.col("seq")).cast("bigint").alias("op_id"),
                       "op", *keys, F.when(F.col("op") == "SET", F.col("grade")).alias("grade"), "ts")


def divergence(a: DataFrame, b: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Keys on which two rosters disagree by presence or by grade.

    Returns ``(sid, course, grade_a, grade_b, in_a, in_b)``; two null grades
    are equal.
    """
    ta = a.select(*keys, F.col("grade").alias("grade_a"), F.lit(True).alias("in_a"))
    tb = b.select(*keys, F.col("grade").alias("grade_b"), F.lit(True).alias("in_b"))
    j = ta.join(tb, list(keys), "full")
    j = j.select(*keys, "grade_a", "grade_b", F.coalesce("in_a", F.lit(False)).alias("in_a"),
                 F.coalesce("in_b", F.lit(False)).alias("in_b"))
    return j.where(~(F.col("in_a") & F.col("in_b")) | ~F.col("grade_a").eqNullSafe(F.col("grade_b")))


# ---------------------------------------------------------- histories

def grade_history(ops: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """The spans of time in which each key held a grade, over all logs together.

    Time alone orders the operations (null as the epoch).  Of those of a key
    at one time a DELETE counts before a SET, and of SETs the largest grade.
    Setting the held grade again does not end a span.  Returns
    ``keys + (grade, valid_from, valid_to)``; ``valid_to`` is null for a span
    that has not ended.
    """
    states = written(_timed(mutations(ops)).groupBy(*keys, "_ots").agg(
        F.when(~F.bool_or(F.col("op") == "DELETE"), F.max("grade")).alias("grade")), "grade_states")
    before = running(large_in_ranges(states, keys, ["_ots"]), {"_before": (F.struct("_ots", "grade"), "max")}, keys, ["_ots"])
    changes = written(before.where(~F.col("grade").eqNullSafe(F.col("_before.grade"))).drop("_before"), "grade_changes")
    spans = running(changes, {"valid_to": (F.col("_ots"), "min")}, keys, ["_ots"], backwards=True)
    return spans.where("grade is not null").select(*keys, "grade", F.col("_ots").alias("valid_from"), "valid_to")


def overwritten_grades(ops: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """SETs that another store's next operation on the key replaced or deleted.

    Operations are ordered by time (null as the epoch), then DELETEs before
    SETs, grade and store; repeats count once.  Returns ``keys + (replica,
    grade, ts, by_replica, by_grade, by_ts)``.
    """
    order = ["_ots", "op", "grade", "replica"]
    distinct = written(_timed(mutations(ops)).select(*keys, *order).distinct(), "distinct_operations")
    rows = running(large_in_ranges(distinct, keys, order), {"_next": (F.struct(*order), "min")}, keys, order, backwards=True)
    replaced = (F.col("_next.op") == "DELETE") | (F.col("_next.grade") != F.col("grade"))
    return rows.where((F.col("op") == "SET") & (F.col("_next.replica") != F.col("replica")) & replaced).select(
        *keys, "replica", "grade", F.col("_ots").alias("ts"), F.col("_next.replica").alias("by_replica"),
        F.when(F.col("_next.op") == "SET", F.col("_next.grade")).alias("by_grade"), F.col("_next._ots").alias("by_ts"))
