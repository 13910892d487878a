"""Named enrollment jobs.

``enrollment_records`` holds rows already loaded by position into the 15
enrollment columns; ``enrollment_csv`` holds the raw lines of the
comma-separated files (``file_name``, 1-based ``line_no``, ``line``).  The
"build" jobs start from the raw lines, as the report scripts did, and write
their report as headerless comma-separated text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parse import parse_float
from tessera.operators import enrollment as E
from tessera.plans.tables import table
from tessera.session import new_output_dir, written
from tessera.sources import delimited as io

REPORT_COLUMNS = {
    "attendance": ["program", "course", "avg_attendance", "student_count"],
    "faculty": ["faculty_name", "course", "pass_count", "total_students", "pass_rate"],
    "listing": ["course", "student_id", "faculty_name", "program", "batch"],
}


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded enrollment rows."""
    return table(spark, data_dir, "enrollment_records")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines of the enrollment files."""
    return table(spark, data_dir, "enrollment_csv")


def _report_order(kind: str) -> list:
    """The order each report is stored in."""
    return {
        "attendance": [F.desc("avg_attendance"), "program", "course"],
        "faculty": [F.desc("pass_rate"), "faculty_name", "course"],
        "listing": ["course", "student_id", "faculty_name", "program", "batch"],
    }[kind]


def _write_report(spark: SparkSession, report: DataFrame, name: str, kind: str) -> DataFrame:
    """Write a report as headerless CSV in its order; return it read back from a typed copy.

    Reading Parquet back packs file splits by size, so the lines are sorted
    again before they are written.
    """
    out = new_output_dir(spark, name)
    report.write.parquet(os.path.join(out, "table"))
    stored = spark.read.parquet(os.path.join(out, "table"))
    io.write_delimited(stored.orderBy(*_report_order(kind)), os.path.join(out, "report"), REPORT_COLUMNS[kind])
    return stored


# ------------------------------------------------------------- loading

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw enrollment lines parsed by position, honouring quotes."""
    return io.parse_delimited(csv_lines(spark, data_dir), quoted=True)


def csv_scan_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw enrollment lines split at every comma, reproducing the column shift of quoted commas."""
    return io.parse_delimited(csv_lines(spark, data_dir), quoted=False)


def enrollment_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, header-free enrollment table with numeric attendance, written as Parquet."""
    parsed = io.parse_delimited(csv_lines(spark, data_dir), quoted=True,
                                numeric_text=("avg_attendance_percent",))
    clean = E.drop_header_rows(parsed)
    out = new_output_dir(spark, "enrollment_clean")
    clean.write.parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------- cleaning

def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rows without stray header rows or null student ids."""
    return E.drop_header_rows(records(spark, data_dir))


def safe_cast_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rows with attendance read as a number (junk becomes null)."""
    return E.safe_cast(records(spark, data_dir), "avg_attendance_percent")


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rows that have a course, a student id and a program."""
    return E.require_fields(records(spark, data_dir), ("course", "student_id", "program"))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing columns with defaults for missing values, one row per input row."""
    return E.fill_defaults(records(spark, data_dir))


# -------------------------------------------------------------- reports

def attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance per (program, course) after dropping header rows; more than 5 students."""
    return E.attendance_summary(records(spark, data_dir), 5, drop_headers=True)


def attendance_report_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance per (program, course) with no header filter; more than 5 students."""
    return E.attendance_summary(records(spark, data_dir), 5, drop_headers=False)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict attendance report as headerless comma-separated lines ``(line)``."""
    report = E.attendance_summary(records(spark, data_dir), 5, drop_headers=False)
    out = new_output_dir(spark, "attendance_csv")
    io.write_delimited(report, out, REPORT_COLUMNS["attendance"])
    return spark.read.text(out).withColumnRenamed("value", "line")


def attendance_report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw CSV: attendance per (program, course), every group with a student."""
    parsed = io.parse_delimited(csv_lines(spark, data_dir), quoted=True)
    report = E.attendance_summary(parsed, 0, drop_headers=True)
    return _write_report(spark, report, "attendance_report", "attendance")


def faculty_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass count, total and pass rate per (faculty_name, course)."""
    return E.pass_rate(records(spark, data_dir))


def faculty_report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw CSV: the pass-rate report, also written as headerless CSV."""
    parsed = io.parse_delimited(csv_lines(spark, data_dir), quoted=True)
    return _write_report(spark, E.pass_rate(parsed), "faculty_report", "faculty")


def student_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-row cleaned listing of course, student, faculty, program and batch."""
    return E.student_details(records(spark, data_dir))


def student_details_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw CSV: the ten-row listing, also written as headerless CSV."""
    parsed = io.parse_delimited(csv_lines(spark, data_dir), quoted=True)
    return _write_report(spark, E.student_details(parsed), "student_details", "listing")


def attendance_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course, whether students who pass the exam attended more than those who do not."""
    return E.outcome_attendance(records(spark, data_dir))


def student_credit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses taken, passed and still open, and credits earned, for every student."""
    return E.student_credits(records(spark, data_dir))


def enrollment_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored enrollment table brought up to date with newly delivered files.

    A delivered line replaces all stored rows of its student, course and
    period; of several such lines the last by file name and line number
    counts.  Lines that lack a part of this key go to a quarantine folder.
    The refreshed table is written to a new folder, never over the one read.
    """
    keys = ["student_id", "course", "period"]
    lines = csv_lines(spark, data_dir).withColumn("raw_line", F.col("line"))
    rows = io.parse_delimited(lines).where("student_id is null or student_id != 'student_id'")
    complete = F.expr(" and ".join(f"{k} is not null" for k in keys))
    rows.where(~complete).select("file_name", "line_no", F.col("raw_line").alias("line")).write.parquet(
        new_output_dir(spark, "enrollment_rejected"))
    fresh = E.replace_by_key(records(spark, data_dir), rows.where(complete), keys, ["file_name", "line_no"])
    return written(fresh, "enrollment_refreshed")


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students with attendance per (program, course).

    A mergeable distinct-count sketch per group is combined in each task, so
    a large course costs one sketch per task in the shuffle.
    """
    from tessera.operators.sketches import approx_distinct
    rows = E.drop_header_rows(records(spark, data_dir))
    rows = rows.where(parse_float(F.col("avg_attendance_percent")).isNotNull())
    return approx_distinct(rows, ["program", "course"], "student_id", "students_est")


# ------------------------------------------------ result SQL (DuckDB)
# Each statement states a job's result over the tables registered as views
# under their own names; the tests compare the job with it.

_TRIMMED_ATTENDANCE = ("trim(avg_attendance_percent, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))")
# Attendance text read as a 32-bit float: a decimal or exponent number, or NaN.
ATTENDANCE_AS_FLOAT_SQL = (
    "CASE WHEN regexp_full_match(" + _TRIMMED_ATTENDANCE + ", '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(" + _TRIMMED_ATTENDANCE + " AS FLOAT) "
    "WHEN " + _TRIMMED_ATTENDANCE + " = 'NaN' THEN CAST('NaN' AS FLOAT) END")

ENROLLMENT_WITHOUT_HEADERS_SQL = "SELECT * FROM enrollment_records WHERE student_id <> 'student_id'"

ATTENDANCE_AS_NUMBER_SQL = f"""
SELECT student_id, student_name, course, program, batch, faculty_name, course_type, classes_attended,
       classes_absent, {ATTENDANCE_AS_FLOAT_SQL} AS avg_attendance_percent, enrollment_date, course_credit,
       obtained_marks_grade, exam_result, period
FROM enrollment_records
"""

ROWS_WITH_REQUIRED_FIELDS_SQL = """
SELECT * FROM enrollment_records
WHERE course IS NOT NULL AND student_id IS NOT NULL AND program IS NOT NULL
"""

LISTING_WITH_DEFAULTS_SQL = """
SELECT coalesce(course, 'Unknown') AS course, coalesce(student_id, 'Unknown') AS student_id,
       coalesce(faculty_name, 'N/A') AS faculty_name, coalesce(program, 'Not Provided') AS program,
       coalesce(batch, 'Unassigned') AS batch
FROM enrollment_records
"""


def _attendance_by_group_sql(where: str) -> str:
    return f"""
SELECT program, course, avg(att) AS avg_attendance, count(DISTINCT student_id) AS student_count
FROM (SELECT program, course, student_id, {ATTENDANCE_AS_FLOAT_SQL} AS att FROM enrollment_records {where}) r
WHERE att IS NOT NULL
GROUP BY program, course
HAVING count(DISTINCT student_id) > 5
"""


ATTENDANCE_BY_GROUP_WITHOUT_HEADERS_SQL = _attendance_by_group_sql("WHERE student_id <> 'student_id'")
ATTENDANCE_BY_GROUP_ALL_ROWS_SQL = _attendance_by_group_sql("")

PASS_RATE_BY_FACULTY_SQL = """
SELECT faculty_name, course,
       count(*) FILTER (WHERE exam_result = 'Pass') AS pass_count,
       count(*) AS total_students,
       CAST(count(*) FILTER (WHERE exam_result = 'Pass') AS DOUBLE) * 100.0 / count(*) AS pass_rate
FROM enrollment_records
WHERE student_id <> 'student_id' AND exam_result IS NOT NULL
GROUP BY faculty_name, course
"""

FIRST_TEN_LISTING_ROWS_SQL = """
SELECT course, student_id, coalesce(faculty_name, 'N/A') AS faculty_name, program,
       coalesce(batch, 'Unassigned') AS batch
FROM enrollment_records
WHERE student_id <> 'student_id' AND course IS NOT NULL AND program IS NOT NULL
ORDER BY course, student_id, faculty_name, program, batch
LIMIT 10
"""

ATTENDANCE_BY_OUTCOME_SQL = f"""
SELECT course, count(*) FILTER (WHERE passed) AS pass_count, count(*) FILTER (WHERE NOT passed) AS other_count,
       avg(att) FILTER (WHERE passed) AS pass_attendance, avg(att) FILTER (WHERE NOT passed) AS other_attendance
FROM (SELECT course, exam_result = 'Pass' AS passed, CAST({ATTENDANCE_AS_FLOAT_SQL} AS DOUBLE) AS att FROM enrollment_records
      WHERE student_id <> 'student_id' AND exam_result IS NOT NULL)
WHERE att IS NOT NULL AND NOT isnan(att)
GROUP BY course
"""

CREDITS_BY_STUDENT_SQL = """
WITH courses AS (
  SELECT student_id, course, coalesce(bool_or(exam_result = 'Pass'), FALSE) AS passed,
         CAST(max(course_credit) FILTER (WHERE exam_result = 'Pass') AS DOUBLE) AS credit
  FROM enrollment_records WHERE student_id <> 'student_id' AND course IS NOT NULL GROUP BY student_id, course)
SELECT student_id, count(*) AS courses_taken, count(*) FILTER (WHERE passed) AS courses_passed, coalesce(sum(credit), 0) AS credits,
       coalesce(list(course ORDER BY course) FILTER (WHERE NOT passed), []) AS open_courses
FROM courses GROUP BY student_id
"""
