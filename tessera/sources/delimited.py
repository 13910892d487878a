"""Comma-separated enrollment text: loading by position and headerless sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.parse import parse_float, parse_int
from tessera.operators.enrollment import ENROLLMENT_SCHEMA
from tessera.sources.lines import numbered_lines


def _fields_quoted(line: Column, n: int) -> list[Column]:
    """The first ``n`` fields of a CSV line, honouring double quotes.

    A quoted field may hold commas and a doubled quote stands for one quote.
    Missing trailing fields are null and extra ones are ignored.
    """
    schema = ", ".join(f"f{i} string" for i in range(n))
    opts = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "", "emptyValue": ""}
    parsed = F.from_csv(line, schema, opts)
    return [parsed[f"f{i}"] for i in range(n)]


def _fields_unquoted(line: Column, n: int) -> list[Column]:
    """The first ``n`` fields of a line split at every comma; quotes are plain characters."""
    parts = F.split(line, ",", -1)
    return [F.try_element_at(parts, F.lit(i + 1)) for i in range(n)]


def _typed(field: Column, dtype: str) -> Column:
    if dtype == "int":
        return parse_int(field, "int")
    if dtype == "float":
        return parse_float(field, "float")
    return field


def parse_delimited(lines: DataFrame, schema: StructType = ENROLLMENT_SCHEMA, quoted: bool = True,
                    line_col: str = "line", numeric_text: Sequence[str] = ()) -> DataFrame:
    """Load comma-separated lines by position into ``schema``.

    A trailing carriage return is removed first; blank lines give no row.
    Empty fields are null.  Integer and float columns are trimmed and parsed
    leniently (junk is null); text is kept exactly.  Columns named in
    ``numeric_text`` are string columns parsed as floats as well.  Other
    columns of ``lines`` (file name, line number) are kept in front.
    """
    line = F.regexp_replace(F.col(line_col), "\r$", "")
    keep = [c for c in lines.columns if c != line_col]
    cleaned = lines.select(*keep, line.alias("_line")).where(F.col("_line").rlike(r"\S"))
    n = len(schema.fields)
    fields = (_fields_quoted if quoted else _fields_unquoted)(F.col("_line"), n)
    cols = []
    for f, raw in zip(schema.fields, fields):
        raw = F.when(raw != "", raw)
        dtype = f.dataType.simpleString()
        if f.name in numeric_text:
            dtype = "float"
        cols.append(_typed(raw, dtype).alias(f.name))
    return cleaned.select(*keep, *cols)


def read_delimited(spark: SparkSession, path: str, schema: StructType = ENROLLMENT_SCHEMA,
                   quoted: bool = True) -> DataFrame:
    """Read comma-separated text files by position, with file name and line number."""
    return parse_delimited(numbered_lines(spark, path), schema, quoted)


def _text(c: Column) -> Column:
    """A value as report text: doubles in shortest form, NaN as ``NaN``, null as empty."""
    return F.coalesce(c.cast("string"), F.lit(""))


def delimited_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows as headerless comma-separated lines ``(line)`` with no quoting."""
    cols = list(columns or df.columns)
    return df.select(F.concat_ws(",", *[_text(F.col(c)) for c in cols]).alias("line"))


def write_delimited(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Store a report as headerless comma-separated text part files."""
    delimited_lines(df, columns).write.mode("errorifexists").text(path)
