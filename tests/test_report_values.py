"""The enrollment reports built from raw lines, recomputed row by row."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from test_enrollment import as_float32, norm, parse_line
from tessera.operators import enrollment as E
from tessera.plans import enrollment as P


@pytest.fixture(scope="module")
def students(folder):
    """The parsed lines without header rows."""
    lines = pq.read_table(os.path.join(folder, "enrollment_csv.parquet"))["line"].to_pylist()
    rows = [dict(zip(E.ENROLLMENT_COLUMNS, parse_line(line, True))) for line in lines if line.strip()]
    return [r for r in rows if r["student_id"] not in (None, "student_id")]


def test_attendance_report(spark, folder, students):
    groups = defaultdict(list)
    for r in students:
        attendance = as_float32(r["avg_attendance_percent"])
        if attendance is not None:
            groups[r["program"], r["course"]].append((attendance, r["student_id"]))
    want = {k: (norm(math.fsum(a for a, _ in rows) / len(rows)), len({s for _, s in rows})) for k, rows in groups.items()}
    got = P.attendance_report_build(spark, folder).collect()
    assert {(r.program, r.course): (norm(r.avg_attendance), r.student_count) for r in got} == want and len(got) == len(want)


def test_faculty_report(spark, folder, students):
    results = [r for r in students if r["exam_result"] is not None]
    total = Counter((r["faculty_name"], r["course"]) for r in results)
    passed = Counter((r["faculty_name"], r["course"]) for r in results if r["exam_result"] == "Pass")
    want = sorted(((*k, passed[k], n, norm(100 * passed[k] / n)) for k, n in total.items()), key=str)
    assert sorted((tuple(map(norm, r)) for r in P.faculty_report_build(spark, folder).collect()), key=str) == want


def test_student_listing(spark, folder, students):
    want = sorted((r["course"], r["student_id"], r["faculty_name"] or E.LISTING_DEFAULTS["faculty_name"], r["program"],
                   r["batch"] or E.LISTING_DEFAULTS["batch"]) for r in students if r["course"] and r["program"])
    assert sorted(map(tuple, P.student_details_build(spark, folder).collect())) == want[:10]
