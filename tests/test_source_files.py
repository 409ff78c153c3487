"""Files without a given schema: JSON arrays in odd layouts, CSV splits and inferred types. All values are made up for the test."""

import json
import os

import pytest
from pyspark.sql import functions as F

from posada.operators.profile import profile_elements, profile_texts
from posada.sources.json_arrays import scan_json_array

ELEMENTS = [{"id": i, "t": text, "in": {"a": [1, {"b": "]"}]}} for i, text in enumerate(["x", "", '"[{', "a\nb\\", "é", None] * 20)]
LAYOUTS = {"pretty": json.dumps(ELEMENTS, indent=2), "one line": json.dumps(ELEMENTS), "empty": "[\n]\n", "blank": "\n",
           "by line": "[\n" + ",\n".join(map(json.dumps, ELEMENTS)) + "\n]\n", "leading commas": "\n [" + "\n,".join(map(json.dumps, ELEMENTS)) + "]"}


@pytest.fixture
def small_splits(spark):
    for key, value in (("maxPartitionBytes", "700"), ("openCostInBytes", "100")):
        spark.conf.set(f"spark.sql.files.{key}", value)
    yield
    for key in ("maxPartitionBytes", "openCostInBytes"):
        spark.conf.unset(f"spark.sql.files.{key}")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_json_arrays_in_any_layout_and_split(spark, small_splits, tmp_path, layout):
    for name in ("one.json", "two.json"):
        (tmp_path / name).write_text(LAYOUTS[layout])
    found = scan_json_array(spark, str(tmp_path)).select("file", F.to_json("element").alias("e")).collect()
    for name in ("one.json", "two.json"):
        values = [json.loads(r["e"]) for r in found if os.path.basename(r["file"]) == name]
        assert sorted(values, key=lambda v: v["id"]) == ([] if layout in ("empty", "blank") else ELEMENTS)


def test_json_elements_longer_than_a_split(spark, small_splits, tmp_path):
    elements = [{"id": i, "n": [{"k": k} for k in range(size)]} for i, size in enumerate([1, 200, 0, 90, 2])]
    (tmp_path / "long.json").write_text(json.dumps(elements, indent=1))
    found = scan_json_array(spark, str(tmp_path)).select(F.to_json("element").alias("e")).collect()
    assert sorted((json.loads(r["e"]) for r in found), key=lambda v: v["id"]) == elements


def test_lines_of_json_arrays_are_neither_sorted_nor_read_again_for_every_figure(spark, tmp_path):
    (tmp_path / "one.json").write_text(LAYOUTS["pretty"])
    plan = profile_elements(scan_json_array(spark, str(tmp_path)))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan text") <= 4
    assert not [line for line in plan.splitlines() if "Window" in line and "value" in line]


@pytest.mark.parametrize("values, odd, before, after", [
    (["1", "-20", "0"], "2.5", "entero", "decimal"), (["1", "2"], str(2**63), "entero", "decimal"), (["1", "2"], " 3", "entero", "texto"),
    (["1.5", "-.5", "7"], "1e3", "decimal", "texto"), (["True", "false"], "yes", "booleano", "texto"),
    (["2024-02-29", "2023-01-01"], "2023-02-29", "fecha", "texto")])
def test_one_value_changes_the_type_wherever_it_stands(spark, values, odd, before, after):
    def kind(column):
        return profile_texts(spark.createDataFrame([(v,) for v in column], "c string").repartition(3)).first()["tipo"]
    many = [None, "", *values * 50]
    assert kind(many) == before
    assert kind([odd, *many]) == kind([*many, odd]) == after


def test_empty_columns_and_fields(spark):
    rows = profile_texts(spark.createDataFrame([("", None), (" ", None), (" ", "")], "a string, `b c` string")).collect()
    assert {tuple(r) for r in rows} == {("a", "texto", 3, 1, 1), ("b c", "texto", 3, 3, 0)}
    texts = ['{"a":1,"b":"1"}', '{"a":2.5}', '{"b":null,"c":true}', '{"b":"1"}']
    elements = spark.createDataFrame([(t,) for t in texts], "t string").select(F.parse_json("t").alias("element"))
    assert {tuple(r) for r in profile_elements(elements).collect()} == {
        ("a", "decimal", 4, 2, 2), ("b", "texto", 4, 2, 1), ("c", "booleano", 4, 3, 1)}


def test_elements_without_fields_count_as_rows(spark):
    texts = ['{"a":1}', "{}", "[3,4]", "7", "null", None, '{"a":"1"}']
    elements = spark.createDataFrame([(t,) for t in texts], "t string").select(F.parse_json("t").alias("element"))
    assert {tuple(r) for r in profile_elements(elements).collect()} == {("a", "texto", 7, 5, 1), (None, "texto", 7, 7, 0)}
    assert profile_elements(elements.where("element IS NULL")).collect() == []
    assert [tuple(r) for r in profile_texts(spark.createDataFrame([], "a string")).collect()] == [("a", "texto", 0, 0, 0)]
