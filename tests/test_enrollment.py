import csv
import math
import os
import re
import struct

import pyarrow.parquet as pq
import pytest

from tessera.operators import enrollment as E
from tessera.plans import enrollment as P
from tessera.sources.delimited import parse_delimited

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def as_float32(text):
    """Trimmed decimal or exponent number as a 32-bit float, NaN kept, else None."""
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if NUMBER.fullmatch(t):
        return struct.unpack("f", struct.pack("f", float(t)))[0]
    return float("nan") if t == "NaN" else None


def as_int(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31:
        return int(t)
    return None


def parse_line(line, quoted):
    line = line[:-1] if line.endswith("\r") else line
    if quoted:
        fields = next(csv.reader([line], quotechar='"', doublequote=True))
    else:
        fields = line.split(",")
    fields = (fields + [None] * 15)[:15]
    fields = [None if f == "" else f for f in fields]
    out = []
    for name, f in zip(E.ENROLLMENT_COLUMNS, fields):
        if name in ("classes_attended", "classes_absent"):
            out.append(as_int(f))
        elif name == "course_credit":
            out.append(as_float32(f))
        else:
            out.append(f)
    return out


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 4)
    return v


@pytest.fixture(scope="module")
def csv_rows(folder):
    return pq.read_table(os.path.join(folder, "enrollment_csv.parquet")).to_pylist()


@pytest.mark.parametrize("quoted", [True, False])
def test_csv_scan_matches_python_csv(spark, folder, csv_rows, quoted):
    want = sorted(tuple(norm(v) for v in [r["file_name"], r["line_no"]] + parse_line(r["line"], quoted))
                  for r in csv_rows if r["line"].strip() != "")
    job = P.csv_scan if quoted else P.csv_scan_unquoted
    got = sorted(tuple(norm(v) for v in r) for r in job(spark, folder).collect())
    assert got == want


def test_clean_export_drops_headers_and_parses_attendance(spark, folder, csv_rows):
    want = []
    for r in csv_rows:
        if r["line"].strip() == "":
            continue
        row = parse_line(r["line"], True)
        if row[0] is None or row[0] == "student_id":
            continue
        row[9] = as_float32(row[9])
        want.append(tuple(norm(v) for v in [r["file_name"], r["line_no"]] + row))
    got = [tuple(norm(v) for v in r) for r in P.enrollment_clean_export(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_attendance_summary_small_group(spark):
    rows = [("s1", "80"), ("s1", "60"), ("s2", "100"), ("s3", None), ("student_id", "avg_attendance_percent")]
    df = spark.createDataFrame([(s, "P", "C", a) for s, a in rows],
                               "student_id string, program string, course string, avg_attendance_percent string")
    got = E.attendance_summary(df, 0).collect()
    assert [(r.avg_attendance, r.student_count) for r in got] == [(80.0, 2)]


def test_pass_rate_is_case_and_space_sensitive(spark):
    df = spark.createDataFrame([("s", "F", "C", r) for r in ["Pass", "pass", "Fail", None, " Pass"]],
                               "student_id string, faculty_name string, course string, exam_result string")
    r = E.pass_rate(df).first()
    assert (r.pass_count, r.total_students) == (1, 4)
    assert r.pass_rate == pytest.approx(25.0)


def test_lenient_numbers(spark):
    # Made-up attendance texts, junk on purpose.
    texts = [" 72.5 ", "1e2", "NaN", "NA", "87%", "-", "abc", "100.0.0", "", None, ".5", "inf"]
    df = spark.createDataFrame([(t,) for t in texts], "avg_attendance_percent string")
    got = [r[0] for r in E.safe_cast(df).collect()]
    want = [as_float32(t) for t in texts]
    assert [norm(v) for v in got] == [norm(v) for v in want]


def test_quoted_comma_shifts_columns_only_when_unquoted(spark):
    # A made-up enrollment line whose course name holds a comma.
    line = 'S1,Ann,"Big Data, Advanced",MCA,2020,Dr. X,Core,10,40,20.0,2020-01-01,3.0,B,Pass,Spring\r'
    lines = spark.createDataFrame([("f.csv", 2, line)], "file_name string, line_no long, line string")
    quoted = parse_delimited(lines, quoted=True).first()
    assert quoted.course == "Big Data, Advanced" and quoted.period == "Spring"
    shifted = parse_delimited(lines, quoted=False).first()
    assert shifted.course == '"Big Data' and shifted.program == ' Advanced"' and shifted.period == "Pass"


def test_report_lines_have_no_quoting(spark, folder):
    lines = [r.line for r in P.csv_sink(spark, folder).collect()]
    report = P.attendance_report_strict(spark, folder).collect()
    want = {",".join(["" if v is None else ("NaN" if isinstance(v, float) and math.isnan(v) else str(v))
                      for v in r]) for r in report}
    assert set(lines) == want
