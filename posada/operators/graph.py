"""Connected components by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a vertex to the smallest vertex in its
neighbourhood; a small-star step does the same for the smaller ones. Alternating them turns
any component into a star around its smallest vertex in a number of rounds near the logarithm
of its size, also along a chain. Each round's edges are written to the shared checkpoint
folder and read back, so plans and their size estimates don't grow with the rounds and a lost
executor only repeats a part of one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.sources.staging import staged

#: Set in the vertex number of right vertices, so that a left vertex is always the smaller one.
_RIGHT = 1 << 62


def _checksum(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed % 1_000_003)).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``vertex, component`` for every vertex that isn't the smallest of its component.

    ``edges`` joins whole-number ids in columns ``a`` and ``b``, in any direction and as often as it
    likes. ``component`` is the smallest vertex reachable. Vertices without an edge to another, and
    smallest ones, have no row: they name their own component.
    """
    pairs = edges.select(F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b"))
    current = staged(pairs.where("a > b").distinct())
    before, now = None, _checksum(current)
    while now != before:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(lowest.withColumnRenamed("m", "b")))
        current = staged(small.distinct())
        before, now = now, _checksum(current)
    return current.select(F.col("a").alias("vertex"), F.col("b").alias("component"))


def bipartite_components(left_ids: DataFrame, right_ids: DataFrame, edges: DataFrame,
                         left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Return ``(left_labels, right_labels)``: the smallest left id of each vertex's component.

    ``left_ids`` and ``right_ids`` hold one column each (``left`` and ``right``), with ids from 0 to
    2^62; ``edges`` holds ``(left, right)`` pairs whose endpoints both exist. A right vertex without
    edges gets a NULL label.
    """
    found = connected_components(edges.select(left, F.col(right).bitwiseOR(F.lit(_RIGHT)).alias(right)), left, right)
    of_left = left_ids.select(left).join(found.withColumnRenamed("vertex", left), left, "left")
    of_right = found.where(F.col("vertex") >= _RIGHT).withColumn(right, F.col("vertex").bitwiseAND(F.lit(_RIGHT - 1)))
    return (of_left.select(left, F.coalesce("component", left).alias("label")),
            right_ids.select(right).join(of_right, right, "left").select(right, F.col("component").alias("label")))
