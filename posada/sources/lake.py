"""Lake tables kept as a log of row versions, for loads that upsert by key.

A load only appends its rows; a reader keeps the greatest version of each key. So the cost of a
load follows from what it brings, not from the size of the table, an empty load changes nothing,
and a load that broke off leaves rows that running it again repeats or completes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.sources.compaction import is_merged, live_files, merge_files


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All row versions of the table at ``root`` that count; no rows if nothing was ever loaded."""
    try:
        rows = spark.read.schema(schema).parquet(root)
        return spark.read.schema(schema).parquet(*live_files(spark, root)) if is_merged(spark, root) else rows
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_versions(rows: DataFrame, root: str, schema: T.StructType) -> None:
    """Append ``rows``, cast to ``schema``, to the table at ``root``."""
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode("append").parquet(root)


def drop_old_versions(spark: SparkSession, root: str, schema: T.StructType, keys: list[str], order: list[str]) -> int:
    """Shorten the log at ``root`` to the latest version of each key, in few files; return their number.

    Readers see the same table before, during and after it. Tables partitioned into folders aren't supported.
    """
    def latest(rows: DataFrame) -> DataFrame:
        return latest_by_key(rows.select(*schema.fieldNames()), keys, order)

    return merge_files(spark, root, "parquet", latest)


def latest_by_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` of each combination of ``keys``."""
    best = F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("_row")
    return rows.groupBy(*keys).agg(best).select("_row.*")
