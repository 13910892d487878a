"""Approximate jobs against exact counts, within their stated error."""

from tessera.plans import corpus, enrollment


def test_document_frequency_estimates_within_five_percent(spark, folder):
    exact = {r.term: r.df for r in corpus.file_document_frequency(spark, folder).collect()}
    est = {r.term: r.df_est for r in corpus.approx_document_frequency(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_distinct_students_within_five_percent(spark, folder):
    from pyspark.sql import functions as F
    from tessera.functions.parse import parse_float
    from tessera.operators.enrollment import drop_header_rows
    rows = drop_header_rows(enrollment.records(spark, folder))
    rows = rows.where(parse_float(F.col("avg_attendance_percent")).isNotNull())
    exact = {(r.program, r.course): r.n for r in
             rows.groupBy("program", "course").agg(F.count_distinct("student_id").alias("n")).collect()}
    est = {(r.program, r.course): r.students_est for r in enrollment.approx_distinct_students(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_top_terms_within_bounds(spark, folder):
    counts = {r.term: r.n for r in corpus.term_counts(spark, folder).collect()}
    total = sum(counts.values())
    c50 = sorted(counts.values(), reverse=True)[min(49, len(counts) - 1)]
    got = {r.term: r.n_est for r in corpus.approx_top_terms(spark, folder).collect()}
    assert len(got) == min(50, len(counts))
    margin = 0.001 * total
    for t, n in counts.items():
        if n > c50 + margin:
            assert t in got
        if n < c50 - margin:
            assert t not in got
    assert all(abs(got[t] - counts[t]) <= margin for t in got)


def test_misra_gries_small_summary_keeps_heavy_terms(spark):
    # With two counters per task, only terms above a third of a task's rows are sure to survive.
    rows = [("a",)] * 50 + [("b",)] * 30 + [(c,) for c in "cdefghij"] * 2
    df = spark.createDataFrame(rows, "term string").repartition(1)
    from tessera.operators.sketches import approx_top_terms
    got = {r.term: r.n_est for r in approx_top_terms(df, k=2, m=2).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"] <= 50 and got["a"] >= 50 - len(rows) / 3
