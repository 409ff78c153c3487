"""The thirteen business questions against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from posada import jobs
from posada.plans import business
from tests.oracle import check_against_sql

CASES = [
    (jobs.dietary_preference_counts, business.DIETARY_PREFERENCE_COUNTS_SQL),
    (jobs.top_restaurant_by_menu_price, business.TOP_RESTAURANT_BY_MENU_PRICE_SQL),
    (jobs.avg_stay_by_hotel, business.AVG_STAY_BY_HOTEL_SQL),
    (jobs.peak_booking_months, business.PEAK_BOOKING_MONTHS_SQL),
    (jobs.estimated_revenue_by_hotel, business.ESTIMATED_REVENUE_BY_HOTEL_SQL),
    (jobs.ingredient_frequency, business.INGREDIENT_FREQUENCY_SQL),
    (jobs.allergen_frequency, business.ALLERGEN_FREQUENCY_SQL),
    (jobs.preferences_by_month, business.PREFERENCES_BY_MONTH_SQL),
    (jobs.preferences_by_restaurant, business.PREFERENCES_BY_RESTAURANT_SQL),
    (jobs.room_rates_by_hotel, business.ROOM_RATES_BY_HOTEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    check_against_sql(job(spark, data_dir), sql, data_dir, job.__name__)


def test_menu_questions_on_hand_worked_rows(spark):
    menus = spark.createDataFrame([(1, True, 10), (2, True, 10), (3, False, 11), (4, None, 99)],
                                  "id_menu long, disponibilidad boolean, id_restaurante long")
    restaurants = spark.createDataFrame([(10, "Sol"), (11, "Sol")], "id_restaurante long, nombre string")
    links = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (3, 8), (3, 9)], "id_menu long, id_plato long")
    dishes = spark.createDataFrame([(7, "Paella"), (8, "Flan")], "id_plato long, nombre string")
    by_restaurant = business.menu_availability_by_restaurant(menus, restaurants).collect()
    assert sorted(map(tuple, by_restaurant)) == [("Sol", False, 1), ("Sol", True, 2)]
    assert sorted(map(tuple, business.dish_popularity(dishes, links).collect())) == [("Flan", 2), ("Paella", 2)]
    different = business.menu_availability_discrepancies(menus, links).collect()
    assert sorted(r["id_menu"] for r in different) == [2, 3]
