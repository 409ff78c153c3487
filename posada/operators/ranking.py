"""Competition ranking (1, 2, 2, 4) over a whole table without a one-task window.

A window ordered over every row runs in a single task. The rank of a value
is one plus the number of rows with a strictly better value, so it is enough
to rank the *distinct values* with their multiplicities and join the ranks
back. The distinct values of a count column are few (at most about the
square root of twice the total), so the small window stays small as the
table grows, and the join back is against one row per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def competition_rank(df: DataFrame, value: str, rank_col: str, descending: bool = True) -> DataFrame:
    """Add ``rank_col``: SQL ``rank()`` over ``value`` (NULL values are not ranked)."""
    levels = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        value, (F.coalesce(F.sum("_rows").over(before), F.lit(0)) + 1).cast("int").alias(rank_col))
    return df.join(ranks, value, "left")
