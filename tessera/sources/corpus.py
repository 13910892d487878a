"""Corpus sources and sinks: text folders, word lists, postings text and
tab-separated part files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.parse import DECIMAL_INTEGER
from tessera.operators.text import clean_word_list


# Levels of folders that are dealt out one by one before each task lists the rest below its own.
DEALT_LEVELS = 2


def _empty_files(recursive: bool):
    """Replace folders by the zero-length, non-hidden files in them; unless ``recursive``, folders in them stay folders."""
    import pyarrow as pa
    import pyarrow.fs as pafs

    def entries(folder: str):
        if folder.startswith("file:"):
            fs, root = pafs.LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
        elif "://" in folder:
            fs, root = pafs.FileSystem.from_uri(folder)
        else:
            fs, root = pafs.LocalFileSystem(), folder
        outer = folder.rstrip("/")
        for info in fs.get_file_info(pafs.FileSelector(root, recursive=recursive)):
            inner = info.path[len(root.rstrip("/")):].strip("/")
            if any(part.startswith(("_", ".")) for part in inner.split("/")):
                continue
            if info.type == pafs.FileType.File and info.size == 0:
                yield None, info.base_name
            elif info.type == pafs.FileType.Directory and not recursive:
                yield f"{outer}/{inner}", None

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = [(None, row["file_name"])] if row["folder"] is None else list(entries(row["folder"]))
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], names=["folder", "file_name"])

    return run


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Names of the zero-length files below a folder, as ``(file_name)``, listed by a task for each folder in it."""
    schema = "folder string, file_name string"
    found = spark.createDataFrame([(path, None)], schema)
    for _ in range(DEALT_LEVELS):
        found = found.mapInArrow(_empty_files(recursive=False), schema).repartition(spark.sparkContext.defaultParallelism, "folder", "file_name")
    return found.mapInArrow(_empty_files(recursive=True), schema).select("file_name")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files, one document per file.

    Returns ``(doc, file_name, text)``: ``text`` is the whole file decoded as
    UTF-8 (invalid bytes become U+FFFD), line breaks and surrounding spaces included; ``doc`` is the file
    name up to its first dot, so ``123.txt.bak`` and ``123.TXT`` both give
    ``123``.  Files are read whole and packed into tasks by size.

    Spark's file scans skip zero-length files, so these are listed apart, by
    tasks that share the folders below ``path``; each gives a row with empty text.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    read = raw.select(F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
                      F.make_valid_utf8(F.col("content").cast("string")).alias("text"))
    files = read.unionByName(list_empty_files(spark, path).withColumn("text", F.lit("")))
    return files.select(F.substring_index(F.col("file_name"), ".", 1).alias("doc"), "file_name", "text")


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A one-word-per-line file as a set of trimmed words ``(word)``.

    Each line gives its text before the first tab, trimmed; blank lines are
    ignored and repeats collapse.
    """
    return clean_word_list(spark.read.text(path).withColumnRenamed("value", "line"))


def parse_postings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``pos<TAB>(doc, word)`` lines into ``(pos int, doc_id bigint, word)``.

    Lines with fewer than two tab fields, a non-integer position, fewer than
    two ``', '``-separated pieces inside the brackets, a non-integer document
    or an empty word are skipped.  Every parenthesis in the second field is
    removed first, so ``(7, f(x))`` gives the word ``fx``.  Other columns of
    ``lines`` are kept.
    """
    fields = F.split(F.col(line_col), "\t", -1)
    second = F.translate(F.try_element_at(fields, F.lit(2)), "()", "")
    pieces = F.split(second, ", ", -1)
    pos_txt = F.try_element_at(fields, F.lit(1))
    doc_txt = F.try_element_at(pieces, F.lit(1))
    word = F.try_element_at(pieces, F.lit(2))
    others = [c for c in lines.columns if c != line_col]
    parsed = lines.select(
        *others,
        F.when(pos_txt.rlike(DECIMAL_INTEGER), pos_txt.try_cast("int")).alias("pos"),
        F.when(doc_txt.rlike(DECIMAL_INTEGER), doc_txt.try_cast("bigint")).alias("doc_id"),
        word.alias("word"),
    )
    return parsed.where(F.col("pos").isNotNull() & F.col("doc_id").isNotNull()
                        & F.col("word").isNotNull() & (F.col("word") != ""))


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read postings text written by the index job."""
    return parse_postings(spark.read.text(path).withColumnRenamed("value", "line"))


def format_postings(postings: DataFrame) -> DataFrame:
    """Postings as ``pos<TAB>(doc_id, word)`` text lines ``(value)``."""
    pos, doc, word = (F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in ("pos", "doc_id", "word"))
    return postings.select(F.concat(pos, F.lit("\t("), doc, F.lit(", "), word, F.lit(")")).alias("value"))


def write_tsv(df: DataFrame, path: str, columns: Sequence[str] | None = None, files: int | None = None) -> None:
    """Write rows as tab-separated text part files (``files`` of them, if given), no quoting, no header.

    Values are written with their plain string form; the columns must not
    hold tabs or line breaks.
    """
    cols = list(columns or df.columns)
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in cols])
    write_lines(df.select(line.alias("value")), path, files=files)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read tab-separated part files with an explicit schema and no quoting."""
    return (spark.read.schema(schema)
            .option("sep", "\t").option("quote", "").option("escape", "")
            .option("mode", "FAILFAST").csv(path))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> None:
    """Write a one-column DataFrame of strings as text part files, in ``files`` of similar size if given."""
    (lines.repartition(files) if files else lines).write.mode(mode).text(path)
