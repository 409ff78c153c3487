"""Stays, profiles and received tables: against reference SQL, and on a few rows worked out by hand (made up for the test)."""

import datetime as dt

import pytest

from posada import jobs, schemas
from posada.plans import positions, received_tables, stays
from posada.session import run_folder
from tests.oracle import check_against_sql

SQL_CASES = [(jobs.booking_facts, stays.BOOKING_FACTS_SQL), (jobs.room_free_periods, stays.ROOM_FREE_PERIODS_SQL),
             (jobs.daily_kitchen_demand, stays.DAILY_KITCHEN_DEMAND_SQL), (jobs.guest_profile_history, received_tables.GUEST_PROFILE_HISTORY_SQL),
             (jobs.vehicle_trips, positions.VEHICLE_TRIPS_SQL), (jobs.booking_stream_with_profiles, received_tables.BOOKINGS_WITH_PROFILES_SQL)]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    check_against_sql(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}", job.__name__)


def booking(i, first, last, room=1, guest=None, wish=None, place=5):
    return (i, guest, first, last, None, wish, room, place)


def test_free_periods_between_contained_repeated_and_touching_stays(spark):
    rows = [booking(1, "2024-01-01", "2024-01-10"), booking(2, "2024-01-02", "2024-01-03"), booking(2, "2024-01-02", "2024-01-03"),
            booking(3, "2024-01-10", "2024-01-11"), booking(4, "2024-01-13", "2024-01-14"), booking(5, "2024-02-01", "2024-01-01"),
            booking(6, "2024-01-20", "2024-01-21", room=9), booking(7, "2024-01-15", "2024-01-16")]
    rooms = spark.createDataFrame([(1, "Deluxe", None)], schemas.HABITACIONES)
    found = stays.room_free_periods(spark.createDataFrame(rows, schemas.RESERVAS), rooms).collect()
    day = dt.date(2024, 1, 1).replace
    assert sorted(map(tuple, found)) == [(1, day(day=11), day(day=12), 2, "Deluxe"), (1, day(day=14), day(day=14), 1, "Deluxe")]


def test_kitchen_demand_falls_back_on_the_guest(spark):
    rows = [booking(1, "2024-01-01", "2024-01-04", guest=7, wish=" VEGANO"), booking(2, "2024-01-02", "2024-01-03", guest=7, wish=" \t"),
            booking(3, "2024-01-02", "2024-01-03", guest=None), booking(4, "2024-01-02", "2024-01-03", guest=8, place=None)]
    guests = spark.createDataFrame([(7, "Eva", None, "Vegano ")], schemas.CLIENTES)
    found = stays.daily_kitchen_demand(spark.createDataFrame(rows, schemas.RESERVAS), guests).collect()
    assert sorted(((r["dia"].day, r["preferencia"], r["reservas"]) for r in found), key=str) == [
        (1, "vegano", 1), (2, "vegano", 2), (2, None, 1), (3, "vegano", 1)]


def records(spark, topic, values):
    rows = [(None, v.encode(), topic, 0, i, dt.datetime(2024, 5, 1) + dt.timedelta(hours=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD)


def test_a_profile_that_returns_is_a_new_version(spark):
    values = [f'{{"id_cliente":1,"nombre":{n}}}' for n in ('"a"', '"a"', "null", "null", '"a"')] + ['{"nombre":"x"}']
    found = received_tables.guest_profile_history(records(spark, schemas.TOPIC_GUESTS, values)).collect()
    assert [(r["version"], r["nombre"], r["desde"].hour, r["hasta"] and r["hasta"].hour) for r in sorted(found)] == [(1, "a", 0, 2), (2, None, 2, 4), (3, "a", 4, None)]


def test_received_tables_load_once_and_show_what_is_stale(spark):
    long_name = "x" * 101
    values = ['{"id_cliente":1,"nombre":"old"}', '{"id_cliente":1,"nombre":"new"}', '{"id_cliente":2,"nombre":"fits"}',
              f'{{"id_cliente":2,"nombre":"{long_name}"}}', '{"nombre":"no key"}', "broken", '{"id_cliente":3,"nombre":null}']
    mensajes, warehouse = records(spark, schemas.TOPIC_GUESTS, values), run_folder(spark, "test-received-tables")
    for _ in range(2):
        counts = {r["tabla"]: tuple(r)[1:] for r in received_tables.warehouse_from_topics(mensajes.union(mensajes), warehouse).collect()}
        assert counts == {"clientes": (2, 1, 2), "reservas": (0, 0, 0), "menus": (0, 0, 0), "platos": (0, 0, 0)}
        table = received_tables.received_table(spark, warehouse, "clientes")
        assert sorted((r["id_cliente"], r["nombre"]) for r in table.collect()) == [(1, "new"), (3, None)]
        assert spark.read.parquet(f"{warehouse}/clientes").count() == 2
    held = spark.createDataFrame([(1, "New", None, None), (3, None, "street", None), (9, "z", None, None)], schemas.CLIENTES)
    stale = received_tables.stale_warehouse_values(mensajes, {"clientes": held.union(held)}).collect()
    assert sorted(map(tuple, stale), key=str) == [("clientes", 1, "nombre", "New", "new"), ("clientes", 2, None, None, None), ("clientes", 3, "direccion", "street", None)]
    assert received_tables.stale_warehouse_values(mensajes.where("offset < 2"), {"clientes": table}).count() == 0


def test_a_booking_gets_the_profile_in_force_when_it_came(spark):
    guests = records(spark, schemas.TOPIC_GUESTS, [f'{{"id_cliente":1,"nombre":{n}}}' for n in ('"a"', '"b"', "null")])
    bookings = records(spark, schemas.TOPIC_BOOKINGS, ['{"id_cliente":2}', '{"id_cliente":1}', "{}", '{"id_cliente":1}'])
    found = received_tables.bookings_with_profiles(bookings.union(guests).union(guests).union(bookings)).collect()
    assert sorted((r["offset"], r["nombre"], r["perfil_desde"] and r["perfil_desde"].hour) for r in found) == [
        (0, None, None), (1, "b", 1), (2, None, None), (3, None, 2)]


def test_trips_part_after_a_long_pause(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(i, v, at + dt.timedelta(hours=h), lat, 0.5, None) for i, (v, h, lat) in enumerate(
        [("a", 0, 10.0), ("a", 16, 12.0), ("a", 8, 11.0), ("a", 24.001, 50.0), ("a", 25, 200.0), ("b", 1, 1.0)])]
    found = positions.vehicle_trips(spark.createDataFrame(rows + rows[:1], schemas.POSICIONES)).collect()
    degree = 3.141592653589793 * 6371 / 180
    assert sorted((r["vehicle_id"], r["informes"], round(r["km"] / degree, 6)) for r in found) == [("a", 1, 0), ("a", 3, 2), ("b", 1, 0)]
