"""Texts that end in line breaks and values that are not quite JSON. The values are made up for the test."""

import datetime as dt

from posada import schemas
from posada.functions.dates import valid_date
from posada.functions.decode import is_json_object
from posada.plans import messages
from posada.plans.legacy import text_lines


def test_only_the_last_line_break_adds_no_line(spark):
    texts = spark.createDataFrame([("a\n\n",), ("b\n",), ("",)], "text string")
    assert [r["value"] for r in text_lines(texts).collect()] == ["a", "", "b", ""]


def test_a_date_followed_by_a_line_break_is_invalid(spark):
    dates = spark.createDataFrame([("2024-01-01",), ("2024-01-01\n",)], "d string")
    assert [r[0] is None for r in dates.select(valid_date("d")).collect()] == [False, True]


def test_one_json_object_and_nothing_else(spark):
    right = ['{"a":1}', ' {"a":{"b":[1]}}\n', "{}", '{"a":1,"a":2}']
    wrong = ['{"a":1}{"b":2}', '{"a":1} x}', "{'a':1}", '{"a":"x\ty"}', "[1]", '{"a":', '{"a":1},{"b":2}', '{"a":1}] [{"b":1}', "", None]
    rows = spark.createDataFrame([(v,) for v in right + wrong], "v string").select(is_json_object("v")).collect()
    assert [r[0] for r in rows] == [True] * len(right) + [False] * len(wrong)


def records(spark, topic, values):
    """Made-up topic records, one for each value, at offsets 0, 1, ..."""
    at = dt.datetime(2024, 5, 1)
    rows = [(None, v.encode(), topic, 0, i, at, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD)


def test_text_fields_take_only_strings(spark):
    values = ['{"id_cliente":"7","nombre":"Eva"}', '{"id_cliente":8,"nombre":123}', '{"id_cliente":8.0,"nombre":true}',
              '{"id_cliente":9,"nombre":{"x":1}}', '{"id_cliente":1,"id_cliente":2,"nombre":" "}', '{"nombre":null}', "[7]"]
    rows = messages.decode_guests(records(spark, schemas.TOPIC_GUESTS, values)).orderBy("offset").collect()
    assert [(r["id_cliente"], r["nombre"]) for r in rows] == [
        (7, "Eva"), (8, None), (None, None), (9, None), (2, " "), (None, None), (None, None)]


def test_sale_times_out_of_range_give_no_instant(spark):
    times = [0, 1_700_000_000_000, 1_700_000_000_000_000_000, 2**63 - 1, -2**63, 2**63]
    values = [f'{{"timestamp":{t},"store_id":1}}' for t in times]
    rows = messages.decode_sales(records(spark, schemas.TOPIC_SALES, values)).orderBy("offset").collect()
    assert [r["event_time"] is None for r in rows] == [False, False, True, True, True, True]
    assert [r["timestamp"] for r in rows] == [*times[:-1], None]
