"""Access to the landed tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """A pattern that only the table's path matches, for reading it as a stream.

    The table may be one file or a folder of files; streams take a single file only by a pattern.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan.

    Files are split by ``spark.sql.files.maxPartitionBytes`` and their row groups.
    """
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy handle on the tables of one data folder: ``Tables(spark, d).reservas``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
