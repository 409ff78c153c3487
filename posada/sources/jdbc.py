"""Relational databases over JDBC: parallel table reads and batched appends.

The driver class must be on the cluster's classpath. Reads can be split on a
numeric column into ``num_partitions`` ranges so that one large table is read
by many tasks; writes are batched and append-only, and a target can be
created first with declared column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table; with a partition column the read is split into ranges."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def sink_jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                     batch_size: int = 10_000) -> None:
    """Append rows to a table in batches of ``batch_size`` per round trip."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)


def sink_jdbc_create(df: DataFrame, url: str, table: str, column_types: str,
                     properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Create ``table`` with ``column_types`` (e.g. ``"nombre VARCHAR(100)"``) if absent, then append.

    Spark creates the table only when it does not exist and appends otherwise.
    """
    props = {"batchsize": str(batch_size), "createTableColumnTypes": column_types, **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)
