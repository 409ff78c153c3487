"""Array-membership join: ``x = ANY(array)`` planned as an equi-join.

Spark plans ``array_contains`` in a join condition as a nested-loop join.
Exploding the distinct elements first turns the membership test into a
hash-partitioned equi-join, so neither side is compared row by row with the
other. Repeated elements match once; empty and NULL arrays match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def array_members(df: DataFrame, keep: list[str], array_col: str, member: str) -> DataFrame:
    """One row per distinct non-NULL element of ``array_col``, with the ``keep`` columns."""
    return (df.select(*keep, F.explode(F.array_distinct(F.col(array_col))).alias(member))
              .where(F.col(member).isNotNull()))
