"""Roster stores: course-partitioned tab-separated text, JSON documents and
relational tables, each read and written in bulk."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tessera.operators.common import epoch_if_null
from tessera.operators.replicas import ROSTER_SCHEMA

# Text form of times that keeps the microseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Marker for a null value in tab-separated text.
NULL_TEXT = "\\N"
# Marker for an empty value, which the reader would take for a null.
EMPTY_TEXT = "\\E"


def _marked(c: str) -> Column:
    """Text in which no value looks like a marker: backslashes are doubled and an empty value is marked."""
    return F.when(F.col(c) == "", EMPTY_TEXT).otherwise(F.replace(c, F.lit("\\"), F.lit("\\\\")))


def _marked_value(value: str | None) -> str | None:
    """The same for a single value."""
    return EMPTY_TEXT if value == "" else value and value.replace("\\", "\\\\")


def _unmarked(c: str) -> Column:
    return F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.replace(c, F.lit("\\\\"), F.lit("\\")))


def _tsv_options(writer_or_reader):
    return (writer_or_reader.option("sep", "\t").option("quote", "").option("escape", "")
            .option("nullValue", NULL_TEXT).option("emptyValue", EMPTY_TEXT)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").option("timestampNTZFormat", TIME_FORMAT)
            .option("header", "false"))


class PartitionedTable:
    """A roster kept as tab-separated text partitioned by one column.

    The table owns its folder: :meth:`create` makes it under a parent the
    caller names, and only this object removes partitions inside it.
    Rewrites replace the partitions present in the new rows (dynamic
    partition overwrite) and drop the partitions the caller lists as
    emptied, so unchanged partitions are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, by: str, schema: StructType, owned: bool = False):
        self.spark, self.path, self.by, self.schema = spark, path, by, schema
        # Only a folder this object wrote itself may have partitions removed.
        self._owned = owned

    @classmethod
    def create(cls, df: DataFrame, parent: str, name: str = "table", by: str = "course",
               schema: StructType = ROSTER_SCHEMA) -> "PartitionedTable":
        path = os.path.join(parent, name)
        table = cls(df.sparkSession, path, by, schema, owned=True)
        _tsv_options(table._to_text(df).write.mode("errorifexists").partitionBy(by)).csv(path)
        return table

    def _texts(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, StringType) or f.name == self.by]

    def _to_text(self, df: DataFrame) -> DataFrame:
        return df.select(*(_marked(c).alias(c) if c in self._texts() else c for c in self.schema.fieldNames()))

    def read(self) -> DataFrame:
        data_fields = [f for f in self.schema.fields if f.name != self.by]
        file_schema = StructType(data_fields + [StructField(self.by, StringType())])
        df = _tsv_options(self.spark.read.schema(file_schema)).csv(self.path)
        return df.select(*(_unmarked(c).alias(c) if c in self._texts() else c for c in self.schema.fieldNames()))

    def rewrite(self, changed_rows: DataFrame, emptied: Sequence[str] = ()) -> None:
        """Replace the partitions present in ``changed_rows``; drop ``emptied`` ones."""
        writer = (self._to_text(changed_rows).write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic").partitionBy(self.by))
        _tsv_options(writer).csv(self.path)
        if emptied and not self._owned:
            raise ValueError("partitions are only removed from a table this object created")
        jvm = self.spark._jvm
        fs = jvm.org.apache.hadoop.fs.Path(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())
        # Folder names escape characters such as / and : in the value.
        names = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        for value in emptied:
            part = jvm.org.apache.hadoop.fs.Path(self.path, names.getPartitionPathString(self.by, _marked_value(value)))
            if fs.exists(part):
                fs.delete(part, True)

    def partitions(self) -> list[str]:
        """Partition values present on storage (one listing of the table folder)."""
        jvm = self.spark._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        prefix = f"{self.by}="
        names = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        found = [names.unescapePathName(s.getPath().getName()[len(prefix):]) for s in fs.listStatus(root)
                 if s.isDirectory() and s.getPath().getName().startswith(prefix)]
        return sorted("" if value == EMPTY_TEXT else value.replace("\\\\", "\\") for value in found)


def changed_partitions(old: DataFrame, new: DataFrame, by: str = "course") -> tuple[DataFrame, DataFrame]:
    """Rows of the partitions whose content differs, and the partitions left empty.

    Returns ``(rows to write, emptied partition values)`` as DataFrames; the
    comparison is a per-partition symmetric difference, so unchanged
    partitions are not rewritten.
    """
    diff = old.exceptAll(new).unionByName(new.exceptAll(old)).select(by).distinct()
    rows = new.join(diff, by, "left_semi")
    emptied = diff.join(new.select(by).distinct(), by, "left_anti")
    return rows, emptied


DOCUMENT_SCHEMA = StructType([
    StructField("sid", StringType()), StructField("course", StringType()),
    StructField("grade", StringType()), StructField("timestamp", TimestampNTZType()),
])


def write_documents(df: DataFrame, path: str) -> None:
    """Export a roster as JSON Lines; null fields (such as a missing time) are left out."""
    docs = df.select("sid", "course", "grade", F.col("ts").alias("timestamp"))
    docs.write.mode("errorifexists").option("timestampNTZFormat", TIME_FORMAT).json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Import JSON Lines documents; a missing time counts as the epoch."""
    docs = spark.read.schema(DOCUMENT_SCHEMA).option("timestampNTZFormat", TIME_FORMAT).json(path)
    return docs.select("sid", "course", "grade", epoch_if_null(F.col("timestamp")).alias("ts"))


JDBC_COLUMN_TYPES = "sid TEXT, course TEXT, grade TEXT, ts TIMESTAMP"


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Bulk-write a roster into a new relational table with explicit column types.

    The primary key on (sid, course) is added by the caller's DDL where the
    database needs it; Spark writes the rows in parallel, one connection per
    partition.
    """
    (df.select("sid", "course", "grade", "ts").write.mode("errorifexists")
     .option("createTableColumnTypes", JDBC_COLUMN_TYPES)
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, predicates: Sequence[str],
              properties: dict | None = None) -> DataFrame:
    """Read a relational roster in parallel, one task per predicate range."""
    df = spark.read.jdbc(url, table, predicates=list(predicates), properties=properties or {})
    return df.select("sid", "course", "grade", F.col("ts").cast("timestamp_ntz").alias("ts"))


def sid_range_predicates(bounds: Sequence[str]) -> list[str]:
    """Range predicates on ``sid`` that together cover every row exactly once."""
    preds = []
    lo = None
    for b in list(bounds) + [None]:
        parts = []
        if lo is not None:
            parts.append(f"sid >= '{lo}'")
        if b is not None:
            parts.append(f"sid < '{b}'")
        preds.append(" AND ".join(parts) if parts else "1 = 1")
        lo = b
    preds.append("sid IS NULL")
    return preds
