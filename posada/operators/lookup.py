"""Lookups that keep every row, also where very many rows have no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts over which rows without a key are spread.
SPREAD = 1024


def look_up(rows: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """``rows`` with the other columns of ``table``, NULL where ``key`` is NULL or unknown.

    ``table`` has each key once, so no row is lost or repeated. Rows without a key can't match; they
    take part under made-up second keys, or one task would get them all. The names of the other columns must
    be new to ``rows``.
    """
    second = F.when(F.col(key).isNull(), 1 + F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))).otherwise(0)
    known = table.where(F.col(table_key).isNotNull()).withColumnsRenamed({table_key: "_key"}).withColumn("_second", F.lit(0).cast("long"))
    spread = rows.withColumn("_spread", second.cast("long"))
    return spread.join(known, (F.col(key) == F.col("_key")) & (F.col("_spread") == F.col("_second")), "left").drop("_key", "_second", "_spread")
