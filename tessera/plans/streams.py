"""Named incremental jobs: each runs its stream over everything available
in ``data_dir`` into a new folder under the shared folder, then returns the
current result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_output_dir
from tessera.streaming import jobs as S


def term_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts kept up to date as articles arrive."""
    return S.term_counts_stream(spark, data_dir, new_output_dir(spark, "term_counts_stream"))


def document_frequency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequencies kept up to date as files arrive; a file counts once."""
    return S.document_frequency_stream(spark, data_dir, new_output_dir(spark, "document_frequency_stream"))


def enrollment_stream_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass counts and pass rate kept up to date as enrollment rows arrive."""
    return S.pass_rate_stream(spark, data_dir, new_output_dir(spark, "pass_rate_stream"))


def oplog_stream_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines parsed as they are appended; skipped lines go to a quarantine folder."""
    return S.oplog_parse_stream(spark, data_dir, new_output_dir(spark, "oplog_parse_stream"))


def oplog_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """A roster kept merged with another store's log by order-free last-writer-wins."""
    return S.tombstone_merge_stream(spark, data_dir, new_output_dir(spark, "oplog_merge_stream"))
