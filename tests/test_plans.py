"""Physical plans of every job: no cartesian products or nested-loop joins,
scans read only the columns they need, and Python runs only where a job
needs it (stemming, the ordered replay, the frequent-items summary)."""

import pytest

from tessera.plans import corpus, enrollment, replicas

PYTHON_ALLOWED = {
    "stem_vocabulary", "stopword_filter", "corpus_terms", "corpus_terms_fold_first", "term_counts",
    "term_frequency", "top_terms_build", "top_terms_collapse_ties", "document_frequency_build",
    "terms_by_df", "terms_by_df_descending", "tfidf_lowest_df_build", "tfidf_full_corpus",
    "top_tfidf_terms_per_document", "approx_document_frequency", "approx_top_terms",
    "pair_cooccurrence_build", "cooccurrence_stripes_vocabulary", "merge_propagation",
}

JOBS = {
    **{n: getattr(corpus, n) for n in [
        "positional_index_document_scope", "latest_word_from_corpus", "latest_word_document_scope",
        "postings_scan", "word_list_scan", "corpus_tokens", "stem_vocabulary", "stopword_filter",
        "corpus_terms", "corpus_terms_fold_first", "term_counts", "term_frequency", "top_terms_collapse_ties",
        "terms_by_df", "terms_by_df_descending", "tfidf_full_corpus", "top_tfidf_terms_per_document",
        "approx_document_frequency", "approx_top_terms", "window_neighbors", "vocabulary_filter",
        "cooccurrence_pairs_all_words", "stripe_cooccurrence_build", "cooccurrence_stripes_vocabulary"]},
    **{n: getattr(enrollment, n) for n in [
        "csv_scan", "csv_scan_unquoted", "drop_header_rows", "safe_cast_attendance", "require_fields",
        "fill_defaults", "attendance_summary", "attendance_report_strict", "faculty_pass_rate",
        "student_details", "approx_distinct_students"]},
    **{n: getattr(replicas, n) for n in [
        "oplog_dedup", "oplog_mutations", "keyed_get", "keyed_upsert", "keyed_insert_only",
        "keyed_update_only", "keyed_delete", "oplog_apply", "oplog_reads", "roster_as_of",
        "merge_last_writer_wins", "merge_with_tombstones", "merge_source_wins", "merge_propagation",
        "replica_divergence"]},
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, data_dir, name):
    plan = plan_text(JOBS[name](spark, data_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan and "BatchEvalPython" not in plan


def test_store_filter_and_pruning_reach_the_scan(spark, data_dir):
    plan = plan_text(replicas.merge_source_wins(spark, data_dir))
    assert "PushedFilters: [IsNotNull(replica), EqualTo(replica,mongo)" in plan
    plan = plan_text(corpus.term_counts(spark, data_dir))
    assert "ReadSchema: struct<text:string>" in plan
