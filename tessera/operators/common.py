"""Helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup table is broadcast by hint.  Above it the
# join is left to the optimizer, which still broadcasts when adaptive
# execution measures the built side below its own byte threshold.
BROADCAST_MAX_ROWS = 100_000

EPOCH = "1970-01-01 00:00:00"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` is small.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a
    large table.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def epoch_if_null(ts):
    """A timestamp column with null read as 1970-01-01 00:00:00."""
    return F.coalesce(ts, F.lit(EPOCH).cast("timestamp_ntz"))
