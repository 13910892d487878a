"""No result changes with the number of shuffle partitions."""

import math
from collections import Counter

import pytest

from tessera.plans import corpus, enrollment, replicas

JOBS = [corpus.term_counts, corpus.latest_word_from_corpus, corpus.stripe_cooccurrence_build,
        enrollment.attendance_summary, replicas.oplog_mutations, replicas.oplog_reads,
        replicas.merge_last_writer_wins, replicas.merge_source_wins]


def normal(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def collected(df):
    return Counter(tuple(normal(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_result_independent_of_partitions(spark, data_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = collected(job(spark, data_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = collected(job(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
