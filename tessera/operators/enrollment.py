"""Enrollment report operators: cleaning, attendance summary, pass rate and
the cleaned listing.

Enrollment rows have 15 nullable columns, loaded by position.  The reports
group by (program, course) or (faculty_name, course); null keys form their
own groups.  All aggregations are partial before the shuffle, so a course
that holds a large share of the rows is combined in each task first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StringType, StructField, StructType

from tessera.functions.parse import parse_float

# The 15 enrollment columns in file order, with their loaded types.
ENROLLMENT_SCHEMA = StructType([
    StructField("student_id", StringType()),
    StructField("student_name", StringType()),
    StructField("course", StringType()),
    StructField("program", StringType()),
    StructField("batch", StringType()),
    StructField("faculty_name", StringType()),
    StructField("course_type", StringType()),
    StructField("classes_attended", IntegerType()),
    StructField("classes_absent", IntegerType()),
    StructField("avg_attendance_percent", StringType()),
    StructField("enrollment_date", StringType()),
    StructField("course_credit", FloatType()),
    StructField("obtained_marks_grade", StringType()),
    StructField("exam_result", StringType()),
    StructField("period", StringType()),
])
ENROLLMENT_COLUMNS = [f.name for f in ENROLLMENT_SCHEMA.fields]

# Defaults of the cleaned listing for missing values.
LISTING_DEFAULTS = {
    "course": "Unknown",
    "student_id": "Unknown",
    "faculty_name": "N/A",
    "program": "Not Provided",
    "batch": "Unassigned",
}


def drop_header_rows(df: DataFrame, col: str = "student_id", marker: str = "student_id") -> DataFrame:
    """Remove stray header rows; rows with a null ``col`` are removed too."""
    return df.where(F.col(col) != F.lit(marker))


def safe_cast(df: DataFrame, col: str = "avg_attendance_percent", to: str = "float") -> DataFrame:
    """Replace a text column by its number: trimmed, ``NaN`` kept, junk null."""
    return df.withColumn(col, parse_float(F.col(col), to))


def require_fields(df: DataFrame, cols: Sequence[str] = ("course", "student_id", "program")) -> DataFrame:
    """Keep rows where every listed column is non-null (empty strings count)."""
    return df.dropna(how="any", subset=list(cols))


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = LISTING_DEFAULTS) -> DataFrame:
    """Project the listed columns, replacing nulls by their defaults."""
    return df.select(*[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in defaults.items()])


def attendance_summary(df: DataFrame, min_students: int = 5, drop_headers: bool = True) -> DataFrame:
    """Mean attendance per row and distinct students per (program, course).

    Only rows whose attendance parses as a number count.  Groups need more
    than ``min_students`` distinct non-null student ids.  Sorted by mean
    attendance, descending.  Returns ``(program, course, avg_attendance,
    student_count)``.
    """
    rows = drop_header_rows(df) if drop_headers else df
    att = parse_float(F.col("avg_attendance_percent"))
    kept = rows.select("program", "course", "student_id", att.alias("attendance")).where(
        F.col("attendance").isNotNull())
    return summarise_attendance(kept, min_students)


def summarise_attendance(kept: DataFrame, min_students: int = 5) -> DataFrame:
    """Group rows ``(program, course, student_id, attendance)`` with a
    non-null numeric ``attendance`` by (program, course).

    With one distinct aggregate, Spark first aggregates by (program, course,
    student_id) and only then by (program, course), so one large course is
    spread over many tasks before its final merge.
    """
    out = kept.groupBy("program", "course").agg(
        F.avg("attendance").alias("avg_attendance"),
        F.count_distinct("student_id").alias("student_count"))
    return (out.where(F.col("student_count") > min_students)
            .orderBy(F.desc("avg_attendance"), "program", "course"))


def pass_rate(df: DataFrame, passing: str = "Pass", drop_headers: bool = True) -> DataFrame:
    """Exam pass count, total and percentage per (faculty_name, course).

    Header rows and rows with a null result are dropped; ``passing`` is
    compared exactly.  Sorted by pass rate, descending.
    """
    rows = drop_header_rows(df) if drop_headers else df
    rows = rows.where(F.col("exam_result").isNotNull())
    out = rows.groupBy("faculty_name", "course").agg(
        F.count_if(F.col("exam_result") == F.lit(passing)).alias("pass_count"),
        F.count(F.lit(1)).alias("total_students"))
    out = out.withColumn("pass_rate", F.col("pass_count") * F.lit(100.0) / F.col("total_students"))
    return out.orderBy(F.desc("pass_rate"), "faculty_name", "course")


def student_details(df: DataFrame, limit: int = 10) -> DataFrame:
    """A cleaned listing: the first ``limit`` rows in order of all output columns.

    Header rows and rows without course or program are dropped; faculty and
    batch get their defaults.  Repeated rows are kept.
    """
    rows = require_fields(drop_header_rows(df), ("course", "student_id", "program"))
    listing = rows.select(
        "course", "student_id",
        F.coalesce(F.col("faculty_name"), F.lit(LISTING_DEFAULTS["faculty_name"])).alias("faculty_name"),
        "program",
        F.coalesce(F.col("batch"), F.lit(LISTING_DEFAULTS["batch"])).alias("batch"))
    cols = ["course", "student_id", "faculty_name", "program", "batch"]
    return listing.orderBy(*cols).limit(limit)


def outcome_attendance(rows: DataFrame, passing: str = "Pass") -> DataFrame:
    """Per course, how many rows are passes and how many are not, and the mean attendance of both.

    Header rows and rows without a student, an exam result or a numeric
    attendance are left out.  Returns ``(course, pass_count, other_count,
    pass_attendance, other_attendance)``.
    """
    rows = drop_header_rows(rows).where("exam_result is not null")
    rows = rows.select("course", parse_float(F.col("avg_attendance_percent")).cast("double").alias("attendance"),
                       (F.col("exam_result") == passing).alias("passed")).where("attendance is not null and not isnan(attendance)")
    return rows.groupBy("course").agg(
        F.count_if("passed").alias("pass_count"), F.count_if(~F.col("passed")).alias("other_count"),
        F.avg(F.when(F.col("passed"), F.col("attendance"))).alias("pass_attendance"),
        F.avg(F.when(~F.col("passed"), F.col("attendance"))).alias("other_attendance"))


def student_credits(rows: DataFrame, passing: str = "Pass") -> DataFrame:
    """Per student, courses taken and passed, credits earned and courses still open.

    A course is passed if any of the student's rows for it is a pass, and
    counts once with the largest credit of those rows.  Returns
    ``(student_id, courses_taken, courses_passed, credits, open_courses)``.
    """
    passed = F.coalesce(F.col("exam_result") == passing, F.lit(False))
    courses = drop_header_rows(rows).where("course is not null").groupBy("student_id", "course").agg(
        F.bool_or(passed).alias("passed"), F.max(F.when(passed, F.col("course_credit"))).cast("double").alias("credit"))
    return courses.groupBy("student_id").agg(
        F.count("*").alias("courses_taken"), F.count_if("passed").alias("courses_passed"),
        F.coalesce(F.sum("credit"), F.lit(0.0)).alias("credits"),
        F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("course")))).alias("open_courses"))


def replace_by_key(stored: DataFrame, delivered: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """``stored`` with the rows of every delivered key replaced by its last delivered row.

    ``delivered`` holds the stored columns and ``version``, whose largest value
    is last.  All stored rows with a delivered key go; rows with a null in
    their key, and repeated rows of other keys, stay.
    """
    values = [c for c in stored.columns if c not in keys]
    last = delivered.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*version)).alias("v")).select(*keys, "v.*")
    return stored.join(last.select(*keys), list(keys), "left_anti").select(*stored.columns).unionByName(last)
