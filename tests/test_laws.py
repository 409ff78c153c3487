"""Invariants the answers must satisfy, checked on the sample and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from posada import jobs
from posada.plans import bookings, hotels, menus, positions
from posada.plans.common import with_stay
from tests.oracle import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def _t(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_counts_sum_to_totals(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    reservas, clientes, menus_t = _t(spark, d, "reservas"), _t(spark, d, "clientes"), _t(spark, d, "menus")
    assert _total(jobs.dietary_preference_counts(spark, d), "count") == clientes.select("id_cliente").distinct().count()
    assert _total(jobs.peak_booking_months(spark, d), "numero_reservas") == reservas.select("id_reserva").distinct().count()
    platos = _t(spark, d, "platos").where(F.col("ingredientes").isNotNull())
    commas = platos.select(F.sum(F.length("ingredientes") - F.length(F.regexp_replace("ingredientes", ",", "")) + 1)).first()[0]
    assert _total(jobs.ingredient_frequency(spark, d), "frecuencia") == commas
    with_restaurant = menus_t.join(_t(spark, d, "restaurantes"), "id_restaurante", "left_semi").count()
    assert _total(jobs.menu_availability_by_restaurant(spark, d), "count") == with_restaurant
    positive = (with_stay(reservas.distinct()).where(F.col("salida") > F.col("llegada"))
                .agg(F.sum("noches")).first()[0])
    assert _total(jobs.occupancy_per_night(spark, d), "reservas") == positive
    mensajes = _t(spark, d, "mensajes")
    surplus = mensajes.count() - mensajes.select("topic", "partition", "offset").distinct().count()
    replays = jobs.message_replays(spark, d)
    assert _total(replays, "entregas") - replays.count() == surplus


@pytest.mark.parametrize("folder", FOLDERS)
def test_position_checks_partition_the_reports(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    posiciones = _t(spark, d, "posiciones")
    kept = {r[0] for r in positions.clean_position_reports(posiciones).select("report_id").distinct().collect()}
    rejected = [r[0] for r in positions.invalid_position_reports(posiciones).select("report_id").collect()]
    assert len(rejected) == len(set(rejected))
    assert kept.isdisjoint(rejected)
    assert kept | set(rejected) == {r[0] for r in posiciones.select("report_id").distinct().collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_component_labels_never_exceed_menu_ids(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    comps = jobs.menu_dish_components(spark, d)
    assert comps.where((F.col("tipo") == "menu") & (F.col("componente") > F.col("id"))).count() == 0
    assert comps.where((F.col("tipo") == "menu") & F.col("componente").isNull()).count() == 0


def _shout(df, *columns):
    """The same rows with labels upper-cased and padded, which the laws say must not matter."""
    return df.withColumns({c: F.concat(F.lit("  "), F.upper(c), F.lit("\t")) for c in columns})


@pytest.mark.parametrize("folder", FOLDERS)
def test_case_and_space_do_not_matter(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    reservas, clientes = _t(spark, d, "reservas"), _t(spark, d, "clientes")
    plain = bookings.dietary_mismatch(reservas, clientes).collect()
    loud = bookings.dietary_mismatch(_shout(reservas, "preferencias_comida"),
                                     _shout(clientes, "preferencias_alimenticias")).collect()
    assert_same_rows(plain, loud, "dietary_mismatch")

    tables = [_t(spark, d, n) for n in ("restaurantes", "menus", "relaciones", "platos")]
    plain = menus.restaurant_allergen_exposure(*tables).collect()
    platos_loud = tables[3].withColumn(
        "alergenos", F.array_join(F.transform(F.split("alergenos", ","), lambda t: F.concat(F.lit(" "), F.upper(t))), ","))
    loud = menus.restaurant_allergen_exposure(*tables[:3], platos_loud).collect()
    assert_same_rows(plain, loud, "allergen exposure")

    hoteles, empleados = _t(spark, d, "hoteles"), _t(spark, d, "empleados")
    assert_same_rows(hotels.staff_by_position_per_hotel(hoteles, empleados).collect(),
                     hotels.staff_by_position_per_hotel(hoteles, _shout(empleados, "posicion")).collect(),
                     "staff by position")


@pytest.mark.parametrize("folder", FOLDERS)
def test_cooccurrence_is_symmetric_without_self_pairs(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    pairs = jobs.dish_cooccurrence(spark, d)
    assert pairs.where(F.col("id_plato_a") >= F.col("id_plato_b")).count() == 0
    assert pairs.select("id_plato_a", "id_plato_b").distinct().count() == pairs.count()
