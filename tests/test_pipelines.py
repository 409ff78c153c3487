"""Lake pipelines: round trips, replacement, upserts and published messages."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from posada import jobs, schemas
from posada.plans import legacy, pipelines, positions
from posada.session import run_folder
from tests.oracle import assert_same_rows, check_against_sql


def _rows(path):
    return [tuple(r.values()) for r in pq.read_table(path).to_pylist()]


def test_restage_keeps_every_value(spark):
    # Made-up guest rows with the awkward values a CSV hop must keep.
    rows = [(1, None, "", " Vegano "), (2, "Ana, \"la\" Ñ", "línea\nnueva", "x\\"), (2, "Ana, \"la\" Ñ", "línea\nnueva", "x\\"),
            (3, "  ", "a\r\nb", None)]
    df = spark.createDataFrame(rows, schemas.CLIENTES)
    target = f"{run_folder(spark, 'test-restage')}/clientes"
    pipelines.restage_csv(df, target)
    back = pipelines.restage_csv(df, target)
    want = [tuple(None if v is None else str(v) for v in r) for r in rows]
    assert_same_rows(back.collect(), want, "restage")
    assert dict(back.dtypes) == {c: "string" for c in df.columns}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_land_bookings_partitioned(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    reservas = spark.read.parquet(f"{data_dir}/reservas.parquet")
    target = f"{run_folder(spark, 'test-landing')}/reservas"
    pipelines.land_bookings_partitioned(reservas, target)
    back = pipelines.land_bookings_partitioned(reservas, target)
    assert back.count() == back.select("id_reserva").distinct().count() == reservas.select("id_reserva").distinct().count()
    one = spark.read.parquet(f"{target}/anio=2024/mes=7")
    july = back.where((F.col("anio") == 2024) & (F.col("mes") == 7))
    assert sorted(one.select("id_reserva").collect()) == sorted(july.select("id_reserva").collect())
    assert july.where(~F.col("fecha_llegada").startswith("2024-07-")).count() == 0
    assert back.where(F.col("anio").isNull()).count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_position_reports_appends(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    check_against_sql(jobs.clean_position_reports(spark, data_dir), positions.CLEAN_POSITION_REPORTS_SQL,
                      data_dir, "clean")
    table = f"{run_folder(spark, 'test-positions')}/informes"
    posiciones = spark.read.parquet(f"{data_dir}/posiciones.parquet")
    first = pipelines.append_position_reports(posiciones, table).count()
    assert pipelines.append_position_reports(posiciones, table).count() == 2 * first


def _expected_load(rows, key_index, limits, columns):
    distinct = set(rows)
    per_key = Counter(r[key_index] for r in distinct if r[key_index] is not None)
    loaded = rejected = 0
    for r in distinct:
        too_long = any(r[columns.index(c)] is not None and len(r[columns.index(c)]) > n for c, n in limits.items())
        if r[key_index] is None or per_key[r[key_index]] > 1 or too_long:
            rejected += 1
        else:
            loaded += 1
    return loaded, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_warehouse_counts_and_upsert(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    t = {n: spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ["clientes", "platos", "menus", "reservas"]}
    warehouse = run_folder(spark, "test-warehouse")
    got = {r.tabla: (r.filas_cargadas, r.filas_rechazadas)
           for r in pipelines.load_warehouse(t["clientes"], t["platos"], t["menus"], t["reservas"],
                                             warehouse).collect()}
    for name, df in t.items():
        rows = _rows(f"{data_dir}/{name}.parquet")
        want = _expected_load(rows, 0, pipelines.WAREHOUSE_LIMITS[name], df.columns)
        assert got[name] == want, name
    pipelines.load_warehouse(t["clientes"], t["platos"], t["menus"], t["reservas"], warehouse).collect()
    for name in t:
        table = pipelines.warehouse_table(spark, warehouse, name, schemas.TABLES[name])
        key = schemas.KEYS[name]
        assert table.count() == table.select(key).distinct().count() == got[name][0]


def test_staff_and_hotels_load(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = {r.tabla: (r.filas_cargadas, r.filas_rechazadas) for r in jobs.load_staff_and_hotels(spark, data_dir).collect()}
    emp = _rows(f"{data_dir}/empleados.parquet")
    assert got["empleados"] == _expected_load(emp, 0, pipelines.STAFF_LIMITS["empleados"],
                                              schemas.EMPLEADOS.fieldNames())
    hot = [r[:3] for r in _rows(f"{data_dir}/hoteles.parquet")]
    assert got["hoteles"] == _expected_load(hot, 0, pipelines.STAFF_LIMITS["hoteles"], pipelines.HOTEL_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_guest_documents(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    check_against_sql(jobs.distinct_guest_documents(spark, data_dir), pipelines.DISTINCT_GUEST_DOCUMENTS_SQL,
                      data_dir, "distinct guests")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_messages_decode_back(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    guests = jobs.publish_guest_documents(spark, data_dir).collect()
    decoded = [tuple(json.loads(r.value)[k] for k in ["id_cliente", "nombre", "direccion",
                                                     "preferencias_alimenticias"]) for r in guests]
    assert Counter(decoded) == Counter(_rows(f"{data_dir}/clientes.parquet"))
    assert all(r.topic == "clientes_stream" for r in guests)

    menus = jobs.publish_menu_dish_pairs(spark, data_dir).collect()
    pairs = spark.read.parquet(f"{data_dir}/relaciones.parquet").join(
        spark.read.parquet(f"{data_dir}/menus.parquet"), "id_menu").join(
        spark.read.parquet(f"{data_dir}/platos.parquet"), "id_plato").count()
    assert len(menus) == pairs
    sample = json.loads(menus[0].value)
    assert set(sample) == {"id_menu", "precio", "disponibilidad", "id_restaurante", "id_plato", "nombre",
                           "ingredientes", "alergenos"}
    assert all(v is None or isinstance(v, str) for v in sample.values())

    sent = jobs.publish_booking_messages(spark, data_dir)
    blocks = jobs.parse_booking_blocks(spark, data_dir).where(~F.col("rechazada"))
    assert sent.count() == blocks.count()
    back = [tuple([r.archivo, r.bloque, *[json.loads(r.value)[k] for k in
                   ["id_reserva", "id_cliente", "fecha_llegada", "fecha_salida", "tipo_habitacion",
                    "preferencias_comida", "id_habitacion", "id_restaurante"]]]) for r in sent.collect()]
    assert_same_rows(back, [tuple(r)[:-1] for r in blocks.collect()], "bookings")


def test_word_count_keeps_empty_tokens(spark):
    # Made-up lines: double space, trailing space, punctuation and case.
    lines = spark.createDataFrame([("a  b ",), ("A, a",)], "value string")
    got = dict(legacy.word_count(lines).collect())
    assert got == {"a": 2, "b": 1, "": 2, "A,": 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_count_matches_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = Counter()
    for r in pq.read_table(f"{data_dir}/documents.parquet", columns=["text"]).to_pylist():
        if r["text"] is not None:
            text = r["text"][:-1] if r["text"].endswith("\n") else r["text"]
            for line in text.split("\n"):
                want.update(line.split(" "))
    assert dict(jobs.word_count(spark, data_dir).collect()) == dict(want)


def test_month_of_year_rules(spark):
    # Made-up export lines covering the field and dash rules.
    lines = ["1,2023-05-01", "2,2024-05-09", "3,2024-5-01", "4,a-b-c", "5,2024-05-01,", "id,fecha",
             "6,2024-05-01,x", "7,2024-05-", "", "9,", "10,2024-05-01--", "11,2024--01"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    assert dict(legacy.bookings_by_month_of_year(df).collect()) == {"05": 4, "5": 1, "b": 1, "": 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_constraint_report_matches_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    names = ["clientes", "platos", "menus", "reservas"]
    tables = {n: spark.read.parquet(f"{data_dir}/{n}.parquet") for n in names}
    want = []
    for name, df in tables.items():
        rows = set(_rows(f"{data_dir}/{name}.parquet"))
        per_key = Counter(r[0] for r in rows)
        for key, n in per_key.items():
            if key is None:
                want.append((name, "clave_nula", None, None, n))
            elif n > 1:
                want.append((name, "clave_repetida", None, key, n))
        long_rows = Counter()
        for r in rows:
            for column, limit in pipelines.WAREHOUSE_LIMITS[name].items():
                value = r[df.columns.index(column)]
                if value is not None and len(value) > limit:
                    long_rows[(column, r[0])] += 1
        want += [(name, "longitud", column, key, n) for (column, key), n in long_rows.items()]
    assert_same_rows(pipelines.warehouse_constraint_violations(tables).collect(), want, "constraints")


def test_business_report_stores_every_answer(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    names = ["reservas", "clientes", "menus", "platos", "relaciones", "habitaciones", "restaurantes", "hoteles"]
    tables = {n: spark.read.parquet(f"{data_dir}/{n}.parquet") for n in names}
    output = run_folder(spark, "test-report")
    listing = dict(pipelines.business_report(tables, output).collect())
    assert list(listing) == [name for name, _ in pipelines.REPORT_QUESTIONS]
    for name, _ in pipelines.REPORT_QUESTIONS:
        direct = getattr(jobs, name)(spark, data_dir)
        stored = spark.read.parquet(f"{output}/{name}")
        assert listing[name] == stored.count()
        assert_same_rows(stored.collect(), direct.collect(), name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_and_constraints_match_reference_sql(spark, data_root, folder):
    from tests.oracle import check_against_sql
    data_dir = f"{data_root}/{folder}"
    check_against_sql(jobs.word_count(spark, data_dir), legacy.WORD_COUNT_SQL, data_dir, "word_count")
    check_against_sql(jobs.warehouse_constraint_violations(spark, data_dir),
                      pipelines.WAREHOUSE_CONSTRAINT_VIOLATIONS_SQL, data_dir, "constraints")


def test_warehouse_load_after_one_that_loaded_nothing_and_one_that_broke_off(spark):
    # Made-up rows; only the dishes change between the loads.
    def load(dishes):
        empty = {n: spark.createDataFrame([], schemas.TABLES[n]) for n in ("clientes", "menus", "reservas")}
        platos = spark.createDataFrame(dishes, schemas.PLATOS)
        counts = pipelines.load_warehouse(empty["clientes"], platos, empty["menus"], empty["reservas"], warehouse)
        return {r.tabla: (r.filas_cargadas, r.filas_rechazadas) for r in counts.collect()}["platos"]

    def loaded():
        table = pipelines.warehouse_table(spark, warehouse, "platos", schemas.PLATOS)
        return sorted((r.id_plato, r.nombre) for r in table.collect())

    warehouse = run_folder(spark, "test-warehouse")
    assert load([(None, "Sopa", "agua", None)]) == (0, 1) and loaded() == []
    assert load([(1, "Sopa", "agua", None), (2, "Pan", "trigo", "gluten")]) == (2, 0)
    # What a load leaves that broke off after its first row.
    (spark.createDataFrame([(1, "Sopa fría", "agua", None)], schemas.PLATOS)
     .withColumn(pipelines.LOADED_AT.name, F.current_timestamp()).write.mode("append").parquet(f"{warehouse}/platos"))
    assert load([(1, "Sopa fría", "agua", None), (3, "Flan", "huevo", None)]) == (2, 0)
    assert loaded() == [(1, "Sopa fría"), (2, "Pan"), (3, "Flan")]
