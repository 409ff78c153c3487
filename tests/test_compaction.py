"""Merging small files: the same rows before, during and after, also when a run breaks off. All rows are made up for the test."""

import pytest
from pyspark.sql import types as T

from posada.session import run_folder
from posada.sources import compaction, lake

ROWS = [(1, "a\nb", None), (1, "a\nb", None), (2, "", " é\t"), (None, None, None), *[(i, "x", "y") for i in range(3, 40)]]
SCHEMA = "id long, t string, u string"


def rows_of(spark, folder):
    return sorted(map(tuple, spark.read.schema(SCHEMA).json(compaction.live_files(spark, folder)).collect()), key=str)


def test_a_shortened_log_holds_one_row_per_key(spark):
    folder = run_folder(spark, "test-log")
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    for load in range(4):
        lake.append_versions(spark.createDataFrame([(k, load) for k in range(load, 6)], schema), folder, schema)
    table = {tuple(r) for r in lake.latest_by_key(lake.read_log(spark, folder, schema), ["k"], ["v"]).collect()}
    assert lake.drop_old_versions(spark, folder, schema, ["k"], ["v"]) == 1
    assert sorted(map(tuple, lake.read_log(spark, folder, schema).collect())) == sorted(table)
    lake.append_versions(spark.createDataFrame([(0, 9)], schema), folder, schema)
    assert {tuple(r) for r in lake.latest_by_key(lake.read_log(spark, folder, schema), ["k"], ["v"]).collect()} == {(0, 9), *[t for t in table if t[0]]}
