"""Intermediate results written once to the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from posada.session import checkpoint_dir


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    What follows starts from files, so a lost executor costs only its own tasks, and joins are
    planned by the size of the files.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
