"""Each job against the DuckDB statement that states its result."""

import math
import os
from collections import Counter

import duckdb
import pytest

from tessera.plans import corpus, enrollment, replicas

TABLES = ["articles", "stopword_lines", "posting_lines", "enrollment_records", "enrollment_csv",
          "roster", "oplog_entries", "oplog_lines"]

CASES = [
    (corpus.positional_index_document_scope, corpus.DOCUMENT_WORD_POSITIONS_SQL),
    (corpus.tsv_roundtrip, corpus.LINE_WORD_POSITIONS_SQL),
    (corpus.latest_word_document_scope, corpus.LATEST_WORD_PER_DOCUMENT_POSITION_SQL),
    (corpus.latest_word_from_corpus, corpus.LATEST_WORD_PER_LINE_POSITION_SQL),
    (corpus.word_list_scan, corpus.STOP_LIST_WORDS_SQL),
    (corpus.postings_scan, corpus.PARSED_POSTINGS_SQL),
    (corpus.latest_word_from_postings, corpus.LATEST_WORD_FROM_POSTINGS_SQL),
    (corpus.cooccurrence_pairs_all_words, corpus.FORWARD_WORD_PAIRS_SQL),
    (corpus.postings_index_refresh, corpus.REFRESHED_POSTINGS_SQL),
    (corpus.word_associations_build, corpus.WORD_ASSOCIATIONS_SQL),
    (enrollment.attendance_outcome_report, enrollment.ATTENDANCE_BY_OUTCOME_SQL),
    (enrollment.student_credit_report, enrollment.CREDITS_BY_STUDENT_SQL),
    (enrollment.drop_header_rows, enrollment.ENROLLMENT_WITHOUT_HEADERS_SQL),
    (enrollment.safe_cast_attendance, enrollment.ATTENDANCE_AS_NUMBER_SQL),
    (enrollment.require_fields, enrollment.ROWS_WITH_REQUIRED_FIELDS_SQL),
    (enrollment.fill_defaults, enrollment.LISTING_WITH_DEFAULTS_SQL),
    (enrollment.attendance_summary, enrollment.ATTENDANCE_BY_GROUP_WITHOUT_HEADERS_SQL),
    (enrollment.attendance_report_strict, enrollment.ATTENDANCE_BY_GROUP_ALL_ROWS_SQL),
    (enrollment.faculty_pass_rate, enrollment.PASS_RATE_BY_FACULTY_SQL),
    (enrollment.student_details, enrollment.FIRST_TEN_LISTING_ROWS_SQL),
    (replicas.oplog_dedup, replicas.DISTINCT_LOG_ROWS_SQL),
    (replicas.oplog_mutations, replicas.NUMBERED_MUTATIONS_SQL),
    (replicas.oplog_compact, replicas.LAST_MUTATION_PER_KEY_SQL),
    (replicas.keyed_get, replicas.GRADE_LOOKUPS_SQL),
    (replicas.keyed_delete, replicas.ROSTER_WITHOUT_DELETED_KEYS_SQL),
    (replicas.keyed_upsert, replicas.UPSERTED_ROSTER_SQL),
    (replicas.keyed_insert_only, replicas.INSERT_ONLY_ROSTER_SQL),
    (replicas.keyed_update_only, replicas.UPDATE_ONLY_ROSTER_SQL),
    (replicas.oplog_apply, replicas.REPLAYED_ROSTER_SQL),
    (replicas.roster_as_of, replicas.ROSTER_AS_OF_APRIL_SQL),
    (replicas.oplog_reads, replicas.GET_ANSWERS_SQL),
    (replicas.merge_with_tombstones, replicas.TOMBSTONE_MERGE_SQL),
    (replicas.grade_history_build, replicas.GRADE_SPANS_SQL),
    (replicas.overwritten_grades_report, replicas.OVERWRITTEN_GRADES_SQL),
    (replicas.replica_divergence, replicas.ROSTER_DISAGREEMENTS_SQL),
]


def normal(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows(records):
    return Counter(tuple(normal(v) for v in r) for r in records)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("job, sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_result_sql(spark, folder, job, sql):
    df = job(spark, folder)
    want = rows(duck(folder).execute(sql).fetchall())
    got = rows(df.collect())
    assert got == want
