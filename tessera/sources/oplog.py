"""Operation-log text: parsing log lines, formatting and appending them.

A log line reads ``<op_id>, <OP> (<sid>,<course>, <grade or None>, <ISO time>)``.
Parsing follows the log reader's rules: the trimmed line is split at
``', '``; the first part must be a decimal integer; the verb is the second
part up to its first space; the key is the text between the second part's
first ``(`` and its last ``)`` (or its end) and must split at ``,`` into
exactly two pieces; the grade is the third part (``None`` is null); the
time is the fourth part without one trailing ``)``.  Anything else is a
skipped line.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.functions.parse import DECIMAL_INTEGER, parse_iso_timestamp
from tessera.sources.lines import numbered_lines

# Characters Python's str.strip() removes: ASCII whitespace, the information
# separators, NEL, no-break space and the Unicode space separators.
_PY_SPACE = "[\\s\\x1C-\\x1F\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
_PY_EDGES = f"^{_PY_SPACE}+|{_PY_SPACE}+$"

LINE_SCHEMA = StructType([
    StructField("replica", StringType()), StructField("line_no", LongType()), StructField("line", StringType()),
])


def py_strip(c: Column) -> Column:
    """Remove surrounding whitespace as Python's ``str.strip()`` does."""
    return F.regexp_replace(c, _PY_EDGES, "")


def _parts(line: Column) -> Column:
    return F.split(py_strip(line), ", ", -1)


def parse_oplog_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse log lines into operations; return ``(operations, skipped)``.

    Operations carry the other columns of ``lines`` (such as replica and
    line number) followed by ``op_id, op, sid, course, grade, ts``.  Skipped
    lines are returned unchanged, for a quarantine output.
    """
    others = [c for c in lines.columns if c != line_col]
    parts = _parts(F.col(line_col))
    step = lines.select(*others, F.col(line_col), parts.alias("_p"))
    second = F.try_element_at(F.col("_p"), F.lit(2))
    close_rev = F.instr(F.reverse(second), ")")
    end = F.when(close_rev > 0, F.length(second) - close_rev + 1).otherwise(F.length(second) + 1)
    step = step.select("*", second.alias("_s2"), end.alias("_e2"))
    start = F.instr(F.col("_s2"), "(") + F.lit(1)
    key_text = F.substring(F.col("_s2"), start, F.greatest(F.col("_e2") - start, F.lit(0)))
    first = py_strip(F.try_element_at(F.col("_p"), F.lit(1)))
    pieces = F.split(key_text, ",", -1)
    grade = py_strip(F.try_element_at(F.col("_p"), F.lit(3)))
    ts_text = py_strip(F.try_element_at(F.col("_p"), F.lit(4)))
    ts_text = F.regexp_replace(ts_text, "\\)$", "")
    step = step.select(
        *others, F.col(line_col), F.size("_p").alias("_n"),
        F.when(first.rlike(DECIMAL_INTEGER), first.try_cast("bigint")).alias("op_id"),
        F.substring_index(F.col("_s2"), " ", 1).alias("op"),
        F.size(pieces).alias("_k"),
        py_strip(F.try_element_at(pieces, F.lit(1))).alias("sid"),
        py_strip(F.try_element_at(pieces, F.lit(2))).alias("course"),
        F.when(grade != "None", grade).alias("grade"),
        parse_iso_timestamp(ts_text).alias("ts"),
    )
    ok = (F.col("_n") >= 2) & F.col("op_id").isNotNull() & (F.col("_k") == 2)
    good = step.where(ok).select(*others, "op_id", "op", "sid", "course", "grade", "ts")
    bad = step.where(~ok | ok.isNull()).select(*others, F.col(line_col))
    return good, bad


def read_oplog(spark: SparkSession, path: str, replica: str) -> tuple[DataFrame, DataFrame]:
    """Read one store's log folder; a missing folder is an empty log.

    Line numbers are positions within each file, which several tasks may read.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return parse_oplog_lines(spark.createDataFrame([], LINE_SCHEMA))
    return parse_oplog_lines(numbered_lines(spark, path).select(F.lit(replica).alias("replica"), "line_no", "line"))


def _time_text(ts: Column) -> Column:
    """ISO time with a six-digit fraction only when the microseconds are not zero.

    The cast to text involves no time zone, so hours that a zone skips stay as they are.
    """
    text = F.translate(ts.cast("string"), " ", "T")
    frac = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return (F.when(ts.isNull(), F.lit("None")).when(~F.contains(text, F.lit(".")), text)
            .otherwise(F.concat(F.substring_index(text, ".", 1), F.lit("."), frac)))


def format_oplog_lines(ops: DataFrame) -> DataFrame:
    """Operations as log lines ``(replica, line)``; verbs other than SET, GET and DELETE are dropped."""
    kept = ops.where(F.col("op").isin("SET", "GET", "DELETE"))
    line = F.concat(F.col("op_id").cast("string"), F.lit(", "), F.col("op"), F.lit(" ("), F.col("sid"),
                    F.lit(","), F.col("course"), F.lit(", "), F.coalesce(F.col("grade"), F.lit("None")),
                    F.lit(", "), _time_text(F.col("ts")), F.lit(")"))
    return kept.select("replica", line.alias("line"))


def append_oplog(ops: DataFrame, path: str) -> None:
    """Append operations as lines to each store's own log folder, ``<path>/replica=<store>``.

    Appending adds new part files and never rewrites earlier ones.
    """
    format_oplog_lines(ops).write.mode("append").partitionBy("replica").text(path)


def read_appended_oplog(spark: SparkSession, path: str, replica: str) -> tuple[DataFrame, DataFrame]:
    """Read back the log folder of one store written by :func:`append_oplog`."""
    return read_oplog(spark, os.path.join(path, f"replica={replica}"), replica)
