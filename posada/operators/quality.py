"""Row checks a warehouse would otherwise enforce: key presence, key uniqueness, text length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rejection reasons, in the order they are tested.
NULL_KEY = "clave_nula"
DUPLICATE_KEY = "clave_repetida"
TOO_LONG = "longitud"


def key_and_length_checks(df: DataFrame, key: str, max_lengths: dict[str, int]) -> DataFrame:
    """Distinct rows of ``df`` with a ``motivo`` column: NULL when the row may load.

    Exact repeats count once. A row is rejected when its key is NULL, when a
    different row shares its key (every such row is rejected), or when a text
    column is longer, in characters, than its limit. The key conflict is found
    with a per-key count joined back, so a key holding many rows is counted by
    partial aggregation instead of being gathered in one task.
    """
    rows = df.distinct()
    per_key = (rows.where(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.count(F.lit(1)).alias("_versions")))
    too_long = F.lit(False)
    for column, limit in max_lengths.items():
        too_long = too_long | F.coalesce(F.length(column) > limit, F.lit(False))
    checked = rows.join(per_key, key, "left")
    motivo = (F.when(F.col(key).isNull(), F.lit(NULL_KEY))
               .when(F.col("_versions") > 1, F.lit(DUPLICATE_KEY))
               .when(too_long, F.lit(TOO_LONG)))
    return checked.withColumn("motivo", motivo).drop("_versions")
