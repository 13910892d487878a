"""Command scripts for the three grade stores, all run side by side.

A script numbers its commands: SETs, GETs and DELETEs of single stores, and
MERGEs that replay another store's log in the store that is named.  Every
script starts with empty stores of its own.  With the script as part of the
key, the commands up to the next merge of all scripts are one batch, and so
are these merges.  The number of Spark jobs thus follows the most merges in
one script, not the number of scripts or commands, and a script or key that
holds a large share of all commands is spread like any other hot key.  Scripts
without another merge are set aside, so later batches hold only the others.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import replicas as R
from tessera.operators.ranges import large_in_ranges, running
from tessera.plans.replicas import STORE_POLICY
from tessera.plans.tables import table
from tessera.session import written

OWNED_KEY = ("script_id", "replica", *R.KEY)
LOGGED = [*OWNED_KEY, "op_id", "op", "grade", "ts"]
# Log entries are numbered from a multiple of this in every batch, so later batches sort behind earlier ones.
BATCH = 1 << 40


def _stores(policy: str) -> list[str]:
    return [store for store, policies in STORE_POLICY.items() if policy in policies]


def in_rounds(commands: DataFrame) -> DataFrame:
    """One row per script and step, with ``round``, the number of merges before it in its script."""
    fields = ["replica", "op", "source", *R.KEY, "grade", F.col("ts").cast("timestamp_ntz").alias("ts")]
    steps = commands.groupBy("script_id", "step").agg(F.max(F.struct(*fields)).alias("command")).select("script_id", "step", "command.*")
    steps = written(steps, "script_steps")
    merges = F.when(F.col("op") == "MERGE", 1).otherwise(0).cast("bigint")
    counted = running(large_in_ranges(steps, ["script_id"], ["step"]), {"_before": (merges, "sum")}, ["script_id"], ["step"])
    return written(counted.select(*steps.columns, F.coalesce("_before", F.lit(0)).alias("round")), "script_rounds")


def merge_all(rosters: DataFrame, logs: DataFrame, merges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Carry out at most one merge per script: the new rosters, and the entries with ``seq`` that the targets log."""
    into = merges.select("script_id", F.col("replica").alias("target"), F.col("source").alias("replica"), F.col("ts").alias("merged_at"))
    ops = written(logs.join(into, ["script_id", "replica"]).drop("replica").withColumnRenamed("target", "replica"), "merged_operations")
    stamping = F.col("replica").isin(_stores("source_wins"))

    merge_times = into.select("script_id", F.col("target").alias("replica"), "merged_at")
    stamped = rosters.where(stamping).join(merge_times, ["script_id", "replica"], "left")
    replaced = R.merge_source_wins(stamped, ops.where(stamping), F.col("merged_at"), (*OWNED_KEY, "merged_at")).drop("merged_at")

    newer = rosters.where(~stamping), ops.where(~stamping)
    replay = R.replay_ranges(*newer, OWNED_KEY)
    kept = R.merge_last_writer_wins(*newer, OWNED_KEY, replay)

    seen = R.number_mutations(ops.where(F.col("replica").isin(_stores("all"))).select(*LOGGED), OWNED_KEY)
    applied = R.applied_operations(*newer, OWNED_KEY, replay.where(F.col("replica").isin(_stores("applied"))))
    return replaced.unionByName(kept), seen.unionByName(applied)


def run_scripts(commands: DataFrame) -> DataFrame:
    """The rosters that every script leaves: ``(script_id, replica, sid, course, grade, ts)``.

    ``commands`` are ``(script_id, step, replica, op, source, sid, course,
    grade, ts)``.  Stores write and merge by the rules of ``STORE_POLICY``;
    the warehouse store never overwrites a present key by a SET of its own,
    and rows that a merge changes there take the time of the MERGE.
    Commands without a student or course, SETs without a grade and merges
    without a source do nothing.  Of rows that repeat a step the largest counts.
    """
    commands = in_rounds(commands)
    rosters = commands.where(F.lit(False)).select(*OWNED_KEY, "grade", "ts")
    logs = commands.where(F.lit(False)).select(*OWNED_KEY, F.col("step").alias("op_id"), "op", "grade", "ts")
    inserts_only = F.col("replica") == "hive"
    finished = []
    for number in range((commands.agg(F.max("round")).first()[0] or 0) + 1):
        now = commands.where(F.col("round") == number)
        own = R.mutations(now).where("sid is not null and course is not null").withColumn(
            "op_id", F.lit(2 * number * BATCH) + F.col("step")).select(*LOGGED)
        rosters = written(
            R.apply_ops(rosters.where(inserts_only), own.where(inserts_only), "insert_only", OWNED_KEY).unionByName(
                R.apply_ops(rosters.where(~inserts_only), own.where(~inserts_only), keys=OWNED_KEY)), "script_rosters")
        logs = logs.unionByName(own)
        merges = now.where("op = 'MERGE'")
        finished.append(rosters.join(merges.select("script_id"), "script_id", "left_anti"))
        going = (df.join(merges.select("script_id"), "script_id", "left_semi") for df in (rosters, logs))
        rosters, entries = merge_all(*going, merges)
        entries = entries.withColumn("op_id", F.lit((2 * number + 1) * BATCH) + F.col("seq")).select(*LOGGED)
        with ThreadPoolExecutor(2) as pool:
            rosters, entries = pool.map(written, (rosters, entries), ("script_rosters", "script_logs"))
        logs = logs.unionByName(entries)
    return reduce(DataFrame.unionByName, finished, rosters)


def command_scripts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every script's final rosters, to compare with what the stores themselves hold after it."""
    return run_scripts(table(spark, data_dir, "script_commands"))
