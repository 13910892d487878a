"""Lines of text files with their numbers, reading large files in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path`` as ``(file_name, line_no, line)``, numbered from 1 in each file.

    Lines end in LF; what follows the last one is a line only if it is not
    empty.  A file is cut into blocks that are read by different tasks.
    Inside a block lines have consecutive numbers, and the lines of the blocks
    before it are counted first, so no task reads a whole large file.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    blocks = raw.groupBy("file", "block").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return raw.join(blocks, ["file", "block"]).select(
        "file_name", (F.col("at") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")
