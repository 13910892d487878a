"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import stored

# Times the parent table is composed with itself in a round; each doubles the length of the chains it follows.
JUMPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every vertex of ``edges (a, b)`` to the smallest vertex it can reach, as ``(id, root)``.

    In each round every vertex takes its smallest neighbour as parent, chains
    of parents are shortened, and the graph is contracted to the vertices
    that remain.  The number of rounds grows with the logarithm of the size.
    """
    left = stored(_pairs(edges, F.col("a"), F.col("b")), "edges")
    roots = stored(left.select(F.explode(F.array("high", "low")).alias("id")).distinct().withColumn("root", F.col("id")), "roots")
    while not left.isEmpty():
        parents = stored(left.groupBy("high").agg(F.min("low").alias("low")), "parents")
        for _ in range(JUMPS):
            above = parents.select(F.col("high").alias("low"), F.col("low").alias("top"))
            parents = stored(parents.join(above, "low", "left").select("high", F.coalesce("top", "low").alias("low")), "parents")
        roots = stored(_follow(roots, "root", parents), "roots")
        moved = _follow(_follow(left, "high", parents), "low", parents)
        left = stored(_pairs(moved, F.col("high"), F.col("low")), "edges")
    return roots


def _pairs(edges: DataFrame, a, b) -> DataFrame:
    return edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def _follow(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace the vertices in ``column`` by their parents, where they have one."""
    to = parents.select(F.col("high").alias(column), F.col("low").alias("parent"))
    others = [c for c in rows.columns if c != column]
    return rows.join(to, column, "left").select(*others, F.coalesce("parent", column).alias(column))
