"""Running aggregates over groups of any size.

A window function puts all rows of a group into one task.  That suits most
groups, so only the rows of very large ones are sorted and cut into ranges of
similar size.  Each range is scanned by itself; a group that lies in several
ranges also needs one carried value per range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import written

_COMBINE = {"max": (F.max, F.greatest), "min": (F.min, F.least), "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))}

# Groups of about this many rows or more are cut into ranges.  They are found
# in a sample of the rows; where it errs, only the sizes of tasks change.
LARGE_GROUP = 100_000
SAMPLED = 0.01


def same(keys: Sequence[str], a: str, b: str) -> Column:
    """Equality of two tables' ``keys``, in which nulls are equal."""
    return reduce(and_, (F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys))


def in_ranges(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Store ``rows`` cut into ranges by ``keys`` and ``order``, numbered in that order by ``_range``.

    Rows that are equal in all these columns share a range.
    """
    return written(rows.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), "ranges")


def large_in_ranges(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_range``: null for most groups; those of large groups number their ranges by ``keys`` and ``order``.

    ``rows`` are read several times, so what is costly to compute should be
    stored before.
    """
    whole = rows.withColumn("_range", F.lit(None).cast("int"))
    # One row per LARGE_GROUP input rows or so.
    large = (rows.select(*keys).sample(SAMPLED, seed=0).groupBy(*keys).count()
             .where(F.col("count") >= LARGE_GROUP * SAMPLED).drop("count").toArrow())
    if not large.num_rows:
        return whole
    found = F.broadcast(rows.sparkSession.createDataFrame(large, rows.select(*keys).schema)).alias("l")
    return whole.alias("r").join(found, same(keys, "r", "l"), "left_anti").unionByName(
        in_ranges(rows.alias("r").join(found, same(keys, "r", "l"), "left_semi"), keys, order))


def running(ranges: DataFrame, values: dict[str, tuple[Column, str]], keys: Sequence[str], order: Sequence[str],
            backwards: bool = False) -> DataFrame:
    """Add aggregates over the rows of the same key before each row, or after it if ``backwards``.

    ``ranges`` comes from :func:`large_in_ranges` with the same keys and order.
    ``values`` maps a new column to ``(expression, "max" | "min" | "sum")``.
    Where there is no such row, a sum is 0 and the others are null.
    """
    direction = F.desc_nulls_last if backwards else F.asc_nulls_first
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    inside = before(Window.partitionBy("_range", *keys).orderBy(*map(direction, order)))
    across = before(Window.partitionBy(*keys).orderBy(direction("_range")))
    own = ranges.select("*", *(_COMBINE[how][0](value).over(inside).alias(f"_own_{name}") for name, (value, how) in values.items()))
    totals = ranges.where("_range is not null").groupBy("_range", *keys).agg(*(
        _COMBINE[how][0](value).alias(name) for name, (value, how) in values.items()))
    carried = totals.select("_range", *keys, *(_COMBINE[how][0](name).over(across).alias(f"_carried_{name}") for name, (_, how) in values.items()))
    # One row per range and one per large group at most.
    joined = own.alias("r").join(F.broadcast(carried).alias("c"), same(["_range", *keys], "r", "c"), "left")
    return joined.select("r.*", *(_COMBINE[how][1](F.col(f"_own_{name}"), F.col(f"_carried_{name}")).alias(name)
                                  for name, (_, how) in values.items())).drop(*(f"_own_{name}" for name in values))
