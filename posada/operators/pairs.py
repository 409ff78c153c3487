"""Unordered pairs of items sharing a group, with large groups split across tasks.

Pairs are joined on the group key. A group holding a large share of all
members would send all of its pairs to one task, so each group is cut into
``ceil(size / chunk)`` buckets: the left side is hashed into one bucket, the
right side is copied to every bucket of its group, and each task sees at most
``chunk`` left members. Small groups get one bucket and are not copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within_groups(members: DataFrame, group: str, item: str,
                        chunk: int = 2048) -> DataFrame:
    """``(group, item_a, item_b)`` for every two distinct items of a group, ``item_a < item_b``.

    ``members`` must hold each (group, item) once.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    bucketed = members.join(sizes, group).withColumn(
        "_buckets", F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(chunk))).cast("int"))
    left = bucketed.select(group, F.col(item).alias(f"{item}_a"),
                           F.pmod(F.xxhash64(item), F.col("_buckets")).cast("int").alias("_bucket"))
    right = bucketed.select(group, F.col(item).alias(f"{item}_b"),
                            F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_bucket"))
    return (left.join(right, [group, "_bucket"])
                .where(F.col(f"{item}_a") < F.col(f"{item}_b"))
                .drop("_bucket"))
