"""Named views and SQL over them, for analysts who state a question in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Run ``query`` with ``tables`` visible as views; Catalyst plans it like the DataFrame API."""
    register_views(tables)
    return spark.sql(query)


def from_rows(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small table from literal rows (reference lists, hand-made cases)."""
    return spark.createDataFrame(rows, names)
