"""Operators and column functions on small hand-made inputs, including awkward rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from posada.functions import iso_weekday, month_start, nights, normalized_tokens, split_exact, valid_date
from posada.functions.decode import as_flag, as_long, as_money, as_money_two_decimals, is_json_object
from posada.operators import array_members, competition_rank, key_and_length_checks
from posada.plans.positions import clean_position_reports, invalid_position_reports
from posada.sources.views import from_rows, sql_over_views


def test_valid_dates_and_nights(spark):
    # Made-up date texts: real, impossible, padded, other layouts, blank and NULL.
    rows = [("2024-02-27", "2024-03-02"), ("2024-02-27", "2024-02-27"), ("2024-03-02", "2024-02-27"),
            ("2023-02-30", "2023-03-01"), (" 2024-01-01", "2024-01-02"), ("31/12/2024", "2025-01-01"),
            ("pendiente", None), ("", "2024-01-01"), ("2024-5-01", "2024-05-03")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(nights("a", "b")).collect()]
    assert got == [4, 0, -4, None, None, None, None, None, None]
    first = df.select(valid_date("a").alias("d"), month_start(valid_date("a")).alias("m"),
                      iso_weekday(valid_date("a")).alias("w")).first()
    assert first.d == dt.date(2024, 2, 27) and first.m == dt.date(2024, 2, 1) and first.w == 2


def test_token_splitting(spark):
    df = spark.createDataFrame([("a, b",), ("",), (None,), ("x,,y,",), (" Gluten ,gluten, soja",)], "s string")
    assert [r[0] for r in df.select(split_exact("s")).collect()] == [
        ["a", " b"], [""], None, ["x", "", "y", ""], [" Gluten ", "gluten", " soja"]]
    assert [r[0] for r in df.select(normalized_tokens("s")).collect()] == [
        ["a", "b"], [], None, ["x", "y"], ["gluten", "soja"]]


def test_array_membership_matches_once(spark):
    hotels = spark.createDataFrame([(1, [1, 1, 2]), (2, []), (3, None), (4, [2, None])],
                                   "id_hotel long, empleados array<long>")
    got = sorted(tuple(r) for r in array_members(hotels, ["id_hotel"], "empleados", "n").collect())
    assert got == [(1, 1), (1, 2), (4, 2)]


def test_competition_rank_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 3), ("c", 3), ("d", 1), ("e", None)], "k string, v long")
    got = {r.k: r.p for r in competition_rank(df, "v", "p").collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4, "e": None}


def test_key_and_length_checks(spark):
    # Made-up rows: a repeated copy, a key conflict, a NULL key and an over-long name.
    rows = [(1, "ok"), (1, "ok"), (2, "x"), (2, "y"), (None, "z"), (3, "a" * 101), (4, "b" * 100)]
    df = spark.createDataFrame(rows, "id long, nombre string")
    checked = key_and_length_checks(df, "id", {"nombre": 100}).collect()
    got = sorted((-1 if r.id is None else r.id, r.motivo or "") for r in checked)
    assert got == [(-1, "clave_nula"), (1, ""), (2, "clave_repetida"), (2, "clave_repetida"),
                   (3, "longitud"), (4, "")]


def test_coordinate_checks(spark):
    # Made-up reports on the range edges, zeros and NULLs.
    pts = [(90.0, 180.0), (-90.0, -180.0), (0.0, 5.0), (5.0, 0.0), (0.0, 0.0), (90.1, 0.0), (None, 5.0)]
    rows = [(i, "v", dt.datetime(2024, 1, 1, 10, 30), lat, lon, 1.0) for i, (lat, lon) in enumerate(pts)]
    df = spark.createDataFrame(rows, "report_id long, vehicle_id string, time_received timestamp, "
                                     "latitude double, longitude double, speed_kmh double")
    kept = clean_position_reports(df)
    assert sorted(r.report_id for r in kept.collect()) == [0, 1, 2, 3]
    assert kept.first().report_hour == "2024-01-01 10:00:00"
    reasons = {r.report_id: r.motivo for r in invalid_position_reports(df).collect()}
    assert reasons == {4: "origen", 5: "fuera_de_rango", 6: "coordenada_nula"}


def test_lenient_field_conversion(spark):
    df = spark.createDataFrame([("1",), ("2.5",), ("True",), (" 7 ",), ("1716000000000",), ("x",), (None,),
                                ("12.345",)], "s string")
    got = df.select(as_long("s"), as_money("s"), as_money_two_decimals("s"), as_flag("s")).collect()
    assert [r[0] for r in got] == [1, None, None, 7, 1716000000000, None, None, None]
    assert [None if r[1] is None else str(r[1]) for r in got][:2] == ["1.00", "2.50"]
    assert str(got[7][1]) == "12.35" and got[7][2] is None
    assert [r[3] for r in got][2] is True


def test_json_object_detection(spark):
    # Made-up message values: valid, truncated, non-object, trailing text, blank.
    values = ['{"a": 1}', '{"a": 1', '[1, 2]', '"s"', '{"a": 1} x', '', ' {"b": null} ', None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(is_json_object("v")).collect()] == [
        True, False, False, False, False, False, True, False]


def test_sql_over_views(spark):
    left = from_rows(spark, [(1, "Ana"), (2, "Luis"), (3, "Eva")], ["id", "name"])
    right = from_rows(spark, [(1, 30), (2, 41), (4, 22)], ["id", "age"])
    got = sql_over_views(spark, {"people": left, "ages": right},
                         "SELECT p.id, p.name, a.age FROM people p JOIN ages a USING (id) ORDER BY p.id")
    assert [tuple(r) for r in got.collect()] == [(1, "Ana", 30), (2, "Luis", 41)]
    assert left.join(right, "id").columns == ["id", "name", "age"]
    assert left.join(right, "id").where(F.col("age") > 35).count() == 1


def test_command_line_lists_every_job(spark):
    from posada import jobs
    from posada.__main__ import available_jobs
    names = available_jobs()
    assert "peak_booking_months" in names and "business_report" in names
    assert all(not n.startswith("_") for n in names)
    assert set(names) <= set(dir(jobs))


def test_components_of_a_shuffled_chain_take_few_rounds(spark, monkeypatch):
    import random

    from posada.operators import graph

    rounds = []
    monkeypatch.setattr(graph, "_checksum", lambda edges, f=graph._checksum: rounds.append(f(edges)) or rounds[-1])
    names = list(range(1, 1001))
    random.Random(3).shuffle(names)
    edges = spark.createDataFrame([*zip(names, names[1:]), (2000, 2001), (2001, 2000), (2002, 2002)], "a long, b long")
    found = {r["vertex"]: r["component"] for r in graph.connected_components(edges, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(2, 1001), 1), 2001: 2000}
    assert len(rounds) <= 16
