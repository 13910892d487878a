"""Intermediate tables and binary files in the cluster's shared folder."""

from __future__ import annotations

import sys
import types
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir


# The folder that takes new tables while ``scratch_folder`` is open.
SCRATCH: ContextVar[str | None] = ContextVar("scratch", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder, or under the open scratch folder, that no other run uses."""
    return f"{(SCRATCH.get() or shared_dir(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str):
    """Collect all tables stored inside the block in a new folder, and delete it when the block ends.

    What is to outlive the block must be written to a path made before it.
    """
    path = new_folder(spark, name)
    token = SCRATCH.set(path)
    try:
        yield
    finally:
        SCRATCH.reset(token)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, keeps the rows safe from lost executors, and lets
    adaptive execution split skewed keys of the joins that follow.
    """
    return stored_at(df, new_folder(df.sparkSession, name))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_place(df: DataFrame) -> DataFrame:
    """Each row as ``row``, with its ``place`` in the Parquet files that ``df`` reads; other tables are written first."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("number")).alias("place")
    try:
        return df.select(place, F.struct("*").alias("row"))
    except AnalysisException:
        return stored(df, "rows").select(place, F.struct("*").alias("row"))


def filesystem(path: str):
    """The Arrow file system that holds ``path`` and the path inside it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def output_stream(path: str):
    """Open a new file for writing, with the folders above it."""
    store, inner = filesystem(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner)


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker.

    Functions reach the workers by value, so their module globals are new in
    every task; a module of its own in ``sys.modules`` is not.
    """
    module = sys.modules.setdefault("tessera_worker_cache", types.ModuleType("tessera_worker_cache"))
    return module.__dict__.setdefault(name, {})
