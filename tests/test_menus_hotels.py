"""Menu, dish, hotel and staff questions against reference SQL, and graph laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from posada import jobs
from posada.plans import hotels, menus
from tests.oracle import check_against_sql, duck_rows

CASES = [
    (jobs.menu_dish_edges, menus.MENU_DISH_EDGES_SQL),
    (jobs.menu_dish_pairs, menus.MENU_DISH_PAIRS_SQL),
    (jobs.dishes_per_menu, menus.DISHES_PER_MENU_SQL),
    (jobs.menus_without_dishes, menus.MENUS_WITHOUT_DISHES_SQL),
    (jobs.dish_cooccurrence, menus.DISH_COOCCURRENCE_SQL),
    (jobs.restaurant_menu_price_stats, menus.RESTAURANT_MENU_PRICE_STATS_SQL),
    (jobs.restaurant_allergen_exposure, menus.RESTAURANT_ALLERGEN_EXPOSURE_SQL),
    (jobs.allergen_free_menus, menus.ALLERGEN_FREE_MENUS_SQL),
    (jobs.restaurant_dish_variety, menus.RESTAURANT_DISH_VARIETY_SQL),
    (jobs.menu_price_outliers, menus.MENU_PRICE_OUTLIERS_SQL),
    (jobs.dangling_references, menus.DANGLING_REFERENCES_SQL),
    (jobs.room_rate_outliers, hotels.ROOM_RATE_OUTLIERS_SQL),
    (jobs.room_category_rate_stats, hotels.ROOM_CATEGORY_RATE_STATS_SQL),
    (jobs.hotel_staff_roster, hotels.HOTEL_STAFF_ROSTER_SQL),
    (jobs.staff_by_position_per_hotel, hotels.STAFF_BY_POSITION_PER_HOTEL_SQL),
    (jobs.staff_hiring_by_year, hotels.STAFF_HIRING_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    check_against_sql(job(spark, data_dir), sql, data_dir, job.__name__)


def _components_brute_force(data_dir):
    """Union-find over the same graph, computed in plain Python on the small tables."""
    menus_ids = [r[0] for r in duck_rows("SELECT id_menu FROM menus", data_dir)]
    dish_ids = [r[0] for r in duck_rows("SELECT id_plato FROM platos", data_dir)]
    links = duck_rows("SELECT r.id_menu, r.id_plato FROM relaciones r JOIN menus m ON r.id_menu = m.id_menu "
                      "JOIN platos p ON r.id_plato = p.id_plato", data_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, d in links:
        parent[find(("menu", m))] = find(("plato", d))
    smallest = {}
    for m in menus_ids:
        root = find(("menu", m))
        smallest[root] = min(smallest.get(root, m), m)
    out = {("menu", m): smallest[find(("menu", m))] for m in menus_ids}
    out.update({("plato", d): smallest.get(find(("plato", d))) for d in dish_ids})
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r[0], r[1]): r[2] for r in jobs.menu_dish_components(spark, data_dir).collect()}
    assert got == _components_brute_force(data_dir)


def test_cooccurrence_splits_large_menus_identically(spark):
    # Made-up links: one large menu and two small ones.
    from posada.operators import pairs_within_groups
    rows = [(1, d) for d in range(1, 40)] + [(2, 3), (2, 5), (3, 5)]
    links = spark.createDataFrame(rows, "id_menu long, id_plato long")
    whole = pairs_within_groups(links, "id_menu", "id_plato", chunk=10_000)
    split = pairs_within_groups(links, "id_menu", "id_plato", chunk=4)
    assert sorted(whole.collect()) == sorted(split.collect())
    assert whole.count() == 39 * 38 // 2 + 1
    assert split.where(F.col("id_plato_a") >= F.col("id_plato_b")).count() == 0
