"""Menu, dish and restaurant questions, and the menu graph.

The menu graph has menus (label ``Menus``) and dishes (label ``Platos``) as
vertices and one ``ESTA`` edge per link row whose two endpoints exist. The
link table is the large side; the catalogues are joined to it by key, and
links are reduced per menu or per dish before any join that allows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions import normalized, normalized_tokens
from posada.operators import bipartite_components, pairs_within_groups
from posada.plans.common import exact_mean
from posada.session import cut_lineage

MENU_LABEL = "Menus"
DISH_LABEL = "Platos"
EDGE_TYPE = "ESTA"


# --- graph -----------------------------------------------------------------------------

def graph_vertices(df: DataFrame, label: str, id_column: str) -> DataFrame:
    """One labelled vertex per row, with the row's columns as properties."""
    return df.select(F.lit(label).alias("label"), F.col(id_column).alias("id"), *df.columns)


def write_menu_graph(menus: DataFrame, platos: DataFrame, relaciones: DataFrame, folder: str) -> DataFrame:
    """Store the menu graph under ``folder`` (a new folder): labelled vertex sets and the edge list.

    ``vertices/menus`` and ``vertices/platos`` keep every catalogue row with its
    properties; ``edges`` holds one row per edge. Returns the edges read back.
    Existing data is never replaced: writing into a used folder fails.
    """
    spark = menus.sparkSession
    graph_vertices(menus, MENU_LABEL, "id_menu").write.parquet(f"{folder}/vertices/menus")
    graph_vertices(platos, DISH_LABEL, "id_plato").write.parquet(f"{folder}/vertices/platos")
    menu_dish_edges(menus, platos, relaciones).write.parquet(f"{folder}/edges")
    return spark.read.parquet(f"{folder}/edges")


def menu_dish_edges(menus: DataFrame, platos: DataFrame, relaciones: DataFrame) -> DataFrame:
    """One directed ``ESTA`` edge per link whose menu and dish exist; repeated links repeat."""
    return (relaciones.join(menus.select("id_menu"), "id_menu", "left_semi")
            .join(platos.select("id_plato"), "id_plato", "left_semi")
            .select("id_menu", "id_plato", F.lit(EDGE_TYPE).alias("tipo")))


MENU_DISH_EDGES_SQL = """
SELECT r.id_menu, r.id_plato, 'ESTA' AS tipo FROM relaciones r
WHERE r.id_menu IN (SELECT id_menu FROM menus) AND r.id_plato IN (SELECT id_plato FROM platos)
"""


def menu_dish_pairs(menus: DataFrame, platos: DataFrame, relaciones: DataFrame) -> DataFrame:
    """Every menu-dish edge with the menu's and the dish's properties."""
    return (relaciones.join(menus, "id_menu").join(platos, "id_plato")
            .select("id_menu", "precio", "disponibilidad", "id_restaurante",
                    "id_plato", "nombre", "ingredientes", "alergenos"))


MENU_DISH_PAIRS_SQL = """
SELECT m.id_menu, m.precio, m.disponibilidad, m.id_restaurante, p.id_plato, p.nombre, p.ingredientes,
       p.alergenos
FROM relaciones r JOIN menus m ON r.id_menu = m.id_menu JOIN platos p ON r.id_plato = p.id_plato
"""


def dishes_per_menu(menus: DataFrame, platos: DataFrame, relaciones: DataFrame) -> DataFrame:
    """Per menu: link rows naming it and distinct existing dishes linked to it (0 when none)."""
    existing = platos.select("id_plato", F.lit(True).alias("_existe"))
    per_link = (relaciones.groupBy("id_menu", "id_plato").agg(F.count(F.lit(1)).alias("_n"))
                .join(existing, "id_plato", "left"))
    per_menu = (per_link.groupBy("id_menu")
                .agg(F.sum("_n").alias("enlaces"),
                     F.count(F.when(F.col("_existe"), True)).alias("platos_distintos")))
    return (menus.select("id_menu", "id_restaurante").join(per_menu, "id_menu", "left")
            .select("id_menu", "id_restaurante",
                    F.coalesce("enlaces", F.lit(0)).alias("enlaces"),
                    F.coalesce("platos_distintos", F.lit(0)).alias("platos_distintos")))


DISHES_PER_MENU_SQL = """
SELECT m.id_menu, m.id_restaurante,
       (SELECT count(*) FROM relaciones r WHERE r.id_menu = m.id_menu) AS enlaces,
       (SELECT count(DISTINCT r.id_plato) FROM relaciones r JOIN platos p ON r.id_plato = p.id_plato
         WHERE r.id_menu = m.id_menu) AS platos_distintos
FROM menus m
"""


def menus_without_dishes(menus: DataFrame, platos: DataFrame, relaciones: DataFrame) -> DataFrame:
    """Menus with no link to an existing dish."""
    offered = relaciones.join(platos.select("id_plato"), "id_plato", "left_semi").select("id_menu")
    return (menus.join(offered, "id_menu", "left_anti")
            .select("id_menu", "id_restaurante", "precio", "disponibilidad"))


MENUS_WITHOUT_DISHES_SQL = """
SELECT id_menu, id_restaurante, precio, disponibilidad FROM menus m
WHERE NOT EXISTS (SELECT 1 FROM relaciones r JOIN platos p ON r.id_plato = p.id_plato
                  WHERE r.id_menu = m.id_menu)
"""


def _existing_links(menus: DataFrame, platos: DataFrame, relaciones: DataFrame) -> DataFrame:
    """Distinct (menu, dish) links whose two endpoints exist."""
    return (relaciones.join(menus.select("id_menu"), "id_menu", "left_semi")
            .join(platos.select("id_plato"), "id_plato", "left_semi")
            .select("id_menu", "id_plato").distinct())


def dish_cooccurrence(menus: DataFrame, platos: DataFrame, relaciones: DataFrame,
                      chunk: int = 2048) -> DataFrame:
    """For each two dishes sharing a menu, the number of menus offering both.

    The pairs of a menu are generated by a join on the menu id in which large
    menus are split across tasks (see ``pairs_within_groups``); the per-pair
    counts then combine map-side before the shuffle on the pair.
    """
    # Read three times by the pair generation (sizes, left side, right side).
    links = cut_lineage(_existing_links(menus, platos, relaciones))
    return (pairs_within_groups(links, "id_menu", "id_plato", chunk)
            .groupBy("id_plato_a", "id_plato_b").agg(F.count(F.lit(1)).alias("menus")))


DISH_COOCCURRENCE_SQL = """
WITH l AS (SELECT DISTINCT r.id_menu, r.id_plato FROM relaciones r
           JOIN menus m ON r.id_menu = m.id_menu JOIN platos p ON r.id_plato = p.id_plato)
SELECT a.id_plato AS id_plato_a, b.id_plato AS id_plato_b, count(*) AS menus
FROM l a JOIN l b ON a.id_menu = b.id_menu AND a.id_plato < b.id_plato
GROUP BY 1, 2
"""


def menu_dish_components(menus: DataFrame, platos: DataFrame, relaciones: DataFrame) -> DataFrame:
    """Connected component of every menu and dish, named by its smallest menu id.

    A dish linked to no existing menu forms a component without menus: NULL.
    """
    links = _existing_links(menus, platos, relaciones)
    menu_labels, dish_labels = bipartite_components(
        menus.select("id_menu"), platos.select("id_plato"), links, "id_menu", "id_plato")
    return (menu_labels.select(F.lit("menu").alias("tipo"), F.col("id_menu").alias("id"),
                               F.col("label").alias("componente"))
            .unionByName(dish_labels.select(F.lit("plato").alias("tipo"), F.col("id_plato").alias("id"),
                                            F.col("label").alias("componente"))))


def restaurant_menu_price_stats(menus: DataFrame, restaurantes: DataFrame) -> DataFrame:
    """Per restaurant with menus: counts, price range and exact mean price."""
    per_key = (menus.groupBy("id_restaurante")
               .agg(F.count(F.lit(1)).alias("menus"), F.count("precio").alias("con_precio"),
                    F.count(F.when(F.col("disponibilidad"), True)).alias("disponibles"),
                    F.min("precio").alias("precio_min"), F.max("precio").alias("precio_max"),
                    F.sum("precio").alias("_total")))
    return (per_key.join(restaurantes.select("id_restaurante", "nombre"), "id_restaurante")
            .select("id_restaurante", "nombre", "menus", "con_precio", "disponibles", "precio_min",
                    "precio_max",
                    F.when(F.col("con_precio") > 0, exact_mean("_total", "con_precio"))
                    .cast("double").alias("precio_medio")))


RESTAURANT_MENU_PRICE_STATS_SQL = """
SELECT r.id_restaurante, r.nombre, count(*) AS menus, count(m.precio) AS con_precio,
       count(*) FILTER (WHERE m.disponibilidad) AS disponibles, min(m.precio) AS precio_min,
       max(m.precio) AS precio_max, sum(m.precio)::DOUBLE / count(m.precio) AS precio_medio
FROM menus m JOIN restaurantes r ON m.id_restaurante = r.id_restaurante
GROUP BY r.id_restaurante, r.nombre
"""


def _dish_allergens(platos: DataFrame) -> DataFrame:
    """(id_plato, alergeno): each normalised allergen token of a dish once."""
    return platos.select("id_plato", F.explode(normalized_tokens("alergenos")).alias("alergeno"))


def restaurant_allergen_exposure(restaurantes: DataFrame, menus: DataFrame,
                                 relaciones: DataFrame, platos: DataFrame) -> DataFrame:
    """Per restaurant and allergen, the distinct offered dishes carrying it."""
    offered = (relaciones.join(menus.select("id_menu", "id_restaurante"), "id_menu")
               .join(restaurantes.select("id_restaurante"), "id_restaurante", "left_semi")
               .select("id_restaurante", "id_plato").distinct())
    return (offered.join(_dish_allergens(platos), "id_plato")
            .groupBy("id_restaurante", "alergeno").agg(F.count(F.lit(1)).alias("platos")))


_DUCK_TOKENS = ("list_distinct(list_filter(list_transform(string_split(alergenos, ','), "
                "lambda t: lower(regexp_replace(t, '^\\s+|\\s+$', '', 'g'))), lambda t: t <> ''))")

RESTAURANT_ALLERGEN_EXPOSURE_SQL = f"""
WITH o AS (SELECT DISTINCT m.id_restaurante, r.id_plato FROM relaciones r
           JOIN menus m ON r.id_menu = m.id_menu
           JOIN restaurantes x ON m.id_restaurante = x.id_restaurante),
a AS (SELECT id_plato, unnest({_DUCK_TOKENS}) AS alergeno FROM platos)
SELECT o.id_restaurante, a.alergeno, count(DISTINCT o.id_plato) AS platos
FROM o JOIN a ON o.id_plato = a.id_plato GROUP BY 1, 2
"""


def allergen_free_menus(menus: DataFrame, relaciones: DataFrame, platos: DataFrame,
                        allergen: str = "gluten") -> DataFrame:
    """Menus linked to at least one existing dish, none carrying ``allergen`` or of unknown allergens."""
    wanted = normalized(F.lit(allergen))
    dishes = platos.select(
        "id_plato",
        F.array_contains(normalized_tokens("alergenos"), wanted).alias("_lleva"),
        F.col("alergenos").isNull().alias("_desconocido"))
    per_menu = (relaciones.join(dishes, "id_plato").groupBy("id_menu")
                .agg(F.bool_or(F.col("_lleva") | F.col("_desconocido")).alias("_excluido")))
    return (menus.join(per_menu.where(~F.col("_excluido")), "id_menu")
            .select("id_menu", "id_restaurante", "precio", "disponibilidad"))


ALLERGEN_FREE_MENUS_SQL = f"""
WITH d AS (SELECT id_plato, alergenos IS NULL OR list_contains({_DUCK_TOKENS}, 'gluten') AS excluido
           FROM platos),
pm AS (SELECT r.id_menu, bool_or(d.excluido) AS excluido FROM relaciones r JOIN d ON r.id_plato = d.id_plato
       GROUP BY r.id_menu)
SELECT m.id_menu, m.id_restaurante, m.precio, m.disponibilidad FROM menus m JOIN pm ON m.id_menu = pm.id_menu
WHERE NOT pm.excluido
"""


#: References checked by ``dangling_references``: (child table, column, parent table, column).
REFERENCES = [
    ("reservas", "id_cliente", "clientes", "id_cliente"),
    ("reservas", "id_habitacion", "habitaciones", "numero_habitacion"),
    ("reservas", "id_restaurante", "restaurantes", "id_restaurante"),
    ("menus", "id_restaurante", "restaurantes", "id_restaurante"),
    ("relaciones", "id_menu", "menus", "id_menu"),
    ("relaciones", "id_plato", "platos", "id_plato"),
]


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Referenced ids absent from their parent table, with the number of referencing rows.

    The referencing column is counted per value first, so the anti-join with
    the parent keys carries one row per distinct value.
    """
    parts = []
    for child, column, parent, key in REFERENCES:
        counts = (tables[child].where(F.col(column).isNotNull()).groupBy(column)
                  .agg(F.count(F.lit(1)).alias("filas")))
        missing = counts.join(tables[parent].select(F.col(key).alias(column)), column, "left_anti")
        parts.append(missing.select(F.lit(f"{child}.{column}").alias("referencia"),
                                    F.col(column).alias("valor"), "filas"))
    return reduce(DataFrame.unionByName, parts)


DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{column}' AS referencia, {column} AS valor, count(*) AS filas FROM {child} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) "
    f"GROUP BY {column}"
    for child, column, parent, key in REFERENCES)


def restaurant_dish_variety(restaurantes: DataFrame, menus: DataFrame, relaciones: DataFrame,
                            platos: DataFrame) -> DataFrame:
    """Per existing restaurant with dishes: distinct dishes offered and distinct ingredients in them.

    Ingredients are the comma-separated tokens of ``ingredientes`` without case
    and surrounding white space; empty tokens do not count. Both counts are
    taken in two levels (restaurant and item, then restaurant).
    """
    offered = (relaciones.join(menus.select("id_menu", "id_restaurante"), "id_menu")
               .join(restaurantes.select("id_restaurante"), "id_restaurante", "left_semi")
               .join(platos.select("id_plato"), "id_plato", "left_semi")
               .select("id_restaurante", "id_plato").distinct())
    tokens = platos.select("id_plato", F.explode(normalized_tokens("ingredientes")).alias("ingrediente"))
    ingredients = (offered.join(tokens, "id_plato").select("id_restaurante", "ingrediente").distinct()
                   .groupBy("id_restaurante").agg(F.count(F.lit(1)).alias("ingredientes")))
    dishes = offered.groupBy("id_restaurante").agg(F.count(F.lit(1)).alias("platos"))
    return (dishes.join(ingredients, "id_restaurante", "left")
            .select("id_restaurante", "platos", F.coalesce("ingredientes", F.lit(0)).alias("ingredientes")))


_DUCK_INGREDIENTS = _DUCK_TOKENS.replace("alergenos", "ingredientes")

RESTAURANT_DISH_VARIETY_SQL = f"""
WITH o AS (SELECT DISTINCT m.id_restaurante, r.id_plato FROM relaciones r
           JOIN menus m ON r.id_menu = m.id_menu
           JOIN restaurantes x ON m.id_restaurante = x.id_restaurante
           JOIN platos p ON r.id_plato = p.id_plato),
i AS (SELECT id_plato, unnest({_DUCK_INGREDIENTS}) AS ingrediente FROM platos)
SELECT o.id_restaurante, count(DISTINCT o.id_plato) AS platos, count(DISTINCT i.ingrediente) AS ingredientes
FROM o LEFT JOIN i ON o.id_plato = i.id_plato GROUP BY o.id_restaurante
"""


def menu_price_outliers(menus: DataFrame, restaurantes: DataFrame) -> DataFrame:
    """Menus priced outside [q1 - 1.5 IQR, q3 + 1.5 IQR] of their restaurant's menu prices.

    Quartiles are exact with linear interpolation between order statistics
    (``percentile`` keeps a value-to-count map per restaurant and merges it
    map-side, so its memory is bounded by the distinct prices of a restaurant).
    Only menus of existing restaurants with a price count.
    """
    priced = (menus.where(F.col("precio").isNotNull())
              .join(restaurantes.select("id_restaurante"), "id_restaurante", "left_semi"))
    price = F.col("precio").cast("double")
    bounds = (priced.groupBy("id_restaurante")
              .agg(F.percentile(price, F.lit(0.25)).alias("q1"), F.percentile(price, F.lit(0.75)).alias("q3")))
    spread = F.col("q3") - F.col("q1")
    return (priced.join(bounds, "id_restaurante")
            .where((price < F.col("q1") - 1.5 * spread) | (price > F.col("q3") + 1.5 * spread))
            .select("id_restaurante", "id_menu", "precio", "q1", "q3"))


MENU_PRICE_OUTLIERS_SQL = """
WITH p AS (SELECT m.* FROM menus m JOIN restaurantes r ON m.id_restaurante = r.id_restaurante
           WHERE m.precio IS NOT NULL),
q AS (SELECT id_restaurante, quantile_cont(precio::DOUBLE, 0.25) AS q1, quantile_cont(precio::DOUBLE, 0.75) AS q3
      FROM p GROUP BY id_restaurante)
SELECT p.id_restaurante, p.id_menu, p.precio, q.q1, q.q3 FROM p JOIN q ON p.id_restaurante = q.id_restaurante
WHERE p.precio::DOUBLE < q.q1 - 1.5 * (q.q3 - q.q1) OR p.precio::DOUBLE > q.q3 + 1.5 * (q.q3 - q.q1)
"""
