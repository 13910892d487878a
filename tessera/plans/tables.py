"""Loading the named input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A small Parquet file is a single row group and so a single task; text
    jobs on it would run on one core.  Large inputs already have many
    partitions and are returned as they are, without a shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        return df  # sessions without RDD access plan the scan as it is
    if parts < cores:
        return df.repartition(cores)
    return df


def gathered(df: DataFrame, files: int) -> DataFrame:
    """A stored table in ``files`` partitions.

    With enough parts each task reads several of them as they are stored,
    which is far less than the same rows take in a shuffle.
    """
    try:
        parts = df.rdd.getNumPartitions()
    except Exception:
        parts = 0  # sessions without RDD access shuffle the rows
    return df.coalesce(files) if parts >= files else df.repartition(files)
