"""The thirteen business questions asked of the warehouse.

Each function takes the landed tables and returns the answer as a DataFrame.
Bookings and guest documents can arrive twice, so every question that counts
them deduplicates on the id first. Where a question joins the large booking
table to a small catalogue, the bookings are aggregated to the join key
first, so the shuffle and the join carry one row per key instead of one per
booking. Sort orders are for presentation; the row sets do not depend on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions import month_start, split_exact
from posada.plans.common import (BOOKINGS_CTE, HOTEL_ROOMS_SQL, distinct_bookings,
                                 distinct_guests, exact_mean, hotel_rooms, with_stay)


def dietary_preference_counts(clientes: DataFrame) -> DataFrame:
    """Guests per dietary preference, compared exactly, most common first."""
    return (distinct_guests(clientes, "preferencias_alimenticias")
            .groupBy("preferencias_alimenticias").count()
            .orderBy(F.desc("count")))


DIETARY_PREFERENCE_COUNTS_SQL = """
SELECT preferencias_alimenticias, count(*) AS count
FROM (SELECT DISTINCT * FROM clientes) GROUP BY preferencias_alimenticias
"""


def top_restaurant_by_menu_price(menus: DataFrame, restaurantes: DataFrame) -> DataFrame:
    """The restaurant (by id) with the highest exact mean menu price; ties go to the lowest id."""
    per_restaurant = (menus.where(F.col("precio").isNotNull())
                      .groupBy("id_restaurante")
                      .agg(F.sum("precio").alias("_total"), F.count("precio").alias("_n")))
    return (per_restaurant.join(restaurantes.select("id_restaurante", "nombre"), "id_restaurante")
            .withColumn("_mean", exact_mean("_total", "_n"))
            .orderBy(F.desc("_mean"), F.asc("id_restaurante"))
            .limit(1)
            .select("id_restaurante", F.col("nombre").alias("nombre_restaurante"),
                    F.col("_mean").cast("double").alias("precio_medio")))


TOP_RESTAURANT_BY_MENU_PRICE_SQL = """
SELECT id_restaurante, nombre AS nombre_restaurante, precio_medio FROM (
  SELECT r.id_restaurante, r.nombre, sum(m.precio)::DOUBLE / count(m.precio) AS precio_medio,
         sum(m.precio)::DECIMAL(38,2)::DECIMAL(38,10) / count(m.precio) AS exacto
  FROM menus m JOIN restaurantes r ON m.id_restaurante = r.id_restaurante
  WHERE m.precio IS NOT NULL
  GROUP BY r.id_restaurante, r.nombre)
ORDER BY exacto DESC, id_restaurante ASC LIMIT 1
"""


def menu_availability_by_restaurant(menus: DataFrame, restaurantes: DataFrame) -> DataFrame:
    """Menus per restaurant name and availability flag."""
    per_restaurant = menus.groupBy("id_restaurante", "disponibilidad").agg(F.count(F.lit(1)).alias("n"))
    return (per_restaurant.join(restaurantes.select("id_restaurante", "nombre"), "id_restaurante")
            .groupBy(F.col("nombre").alias("nombre_restaurante"), "disponibilidad")
            .agg(F.sum("n").alias("count"))
            .orderBy(F.asc("nombre_restaurante"), F.desc("disponibilidad")))


def avg_stay_by_hotel(reservas: DataFrame, hoteles: DataFrame) -> DataFrame:
    """Mean signed nights per hotel name; a booking reaches its hotel through ``id_restaurante``."""
    per_key = (with_stay(distinct_bookings(reservas, "id_restaurante", "fecha_llegada", "fecha_salida"))
               .groupBy("id_restaurante")
               .agg(F.sum("noches").alias("_noches"), F.count("noches").alias("_con_noches")))
    return (per_key.join(hoteles.select("id_hotel", "nombre_hotel"),
                         per_key["id_restaurante"] == F.col("id_hotel"))
            .groupBy("nombre_hotel")
            .agg(F.try_divide(F.sum("_noches").cast("double"), F.sum("_con_noches"))
                 .alias("duracion_media_estancia")))


AVG_STAY_BY_HOTEL_SQL = BOOKINGS_CTE + """
SELECT h.nombre_hotel, avg(st.noches) AS duracion_media_estancia
FROM st JOIN hoteles h ON st.id_restaurante = h.id_hotel
GROUP BY h.nombre_hotel
"""


def peak_booking_months(reservas: DataFrame) -> DataFrame:
    """Bookings per arrival month (years apart), busiest first; invalid arrivals form a NULL month."""
    return (with_stay(distinct_bookings(reservas, "fecha_llegada", "fecha_salida"))
            .groupBy(month_start("llegada").alias("mes"))
            .agg(F.count(F.lit(1)).alias("numero_reservas"))
            .orderBy(F.desc("numero_reservas")))


PEAK_BOOKING_MONTHS_SQL = BOOKINGS_CTE + """
SELECT CAST(date_trunc('month', llegada) AS DATE) AS mes, count(*) AS numero_reservas
FROM st GROUP BY 1
"""


def estimated_revenue_by_hotel(reservas: DataFrame, habitaciones: DataFrame,
                               hoteles: DataFrame) -> DataFrame:
    """Room rate times nights, summed exactly per hotel name.

    A room's rate is constant, so the bookings are first reduced to one row
    per room (booking count and summed nights); rate times summed nights then
    equals the sum of rate times nights over the room's bookings.
    """
    per_room = (with_stay(distinct_bookings(reservas, "id_habitacion", "fecha_llegada", "fecha_salida"))
                .where(F.col("id_habitacion").isNotNull())
                .groupBy("id_habitacion")
                .agg(F.sum("noches").alias("_noches")))
    rooms = hotel_rooms(hoteles, habitaciones)
    return (per_room.join(rooms, per_room["id_habitacion"] == rooms["numero_habitacion"])
            .groupBy("nombre_hotel")
            .agg(F.sum(F.col("tarifa_por_noche") * F.col("_noches")).cast("double").alias("ingresos_est")))


ESTIMATED_REVENUE_BY_HOTEL_SQL = BOOKINGS_CTE + f"""
, hr AS ({HOTEL_ROOMS_SQL})
SELECT hr.nombre_hotel, sum(hab.tarifa_por_noche * st.noches)::DOUBLE AS ingresos_est
FROM st JOIN habitaciones hab ON st.id_habitacion = hab.numero_habitacion
JOIN hr ON hr.numero_habitacion = hab.numero_habitacion
GROUP BY hr.nombre_hotel
"""


def dish_popularity(platos: DataFrame, relaciones: DataFrame) -> DataFrame:
    """Menu links per dish name (repeated links count), most linked first."""
    per_dish = relaciones.groupBy("id_plato").agg(F.count(F.lit(1)).alias("_links"))
    return (per_dish.join(platos.select("id_plato", "nombre"), "id_plato")
            .groupBy(F.col("nombre").alias("nombre_plato"))
            .agg(F.sum("_links").alias("numero_veces_ordenado"))
            .orderBy(F.desc("numero_veces_ordenado")))


def _token_frequency(platos: DataFrame, column: str, token_name: str) -> DataFrame:
    return (platos.select(F.explode(split_exact(column)).alias(token_name))
            .groupBy(token_name).agg(F.count(F.lit(1)).alias("frecuencia"))
            .orderBy(F.desc("frecuencia")))


def ingredient_frequency(platos: DataFrame) -> DataFrame:
    """Occurrences of each comma-separated ingredient token, kept exactly as written."""
    return _token_frequency(platos, "ingredientes", "ingrediente")


def allergen_frequency(platos: DataFrame) -> DataFrame:
    """Occurrences of each comma-separated allergen token, kept exactly as written."""
    return _token_frequency(platos, "alergenos", "alergeno")


INGREDIENT_FREQUENCY_SQL = """
SELECT t AS ingrediente, count(*) AS frecuencia
FROM (SELECT unnest(string_split(ingredientes, ',')) AS t FROM platos WHERE ingredientes IS NOT NULL)
GROUP BY t
"""

ALLERGEN_FREQUENCY_SQL = """
SELECT t AS alergeno, count(*) AS frecuencia
FROM (SELECT unnest(string_split(alergenos, ',')) AS t FROM platos WHERE alergenos IS NOT NULL)
GROUP BY t
"""


def preferences_by_month(reservas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Bookings per arrival month and the guest's profile preference."""
    per_guest = (with_stay(distinct_bookings(reservas, "id_cliente", "fecha_llegada", "fecha_salida"))
                 .where(F.col("id_cliente").isNotNull())
                 .groupBy("id_cliente", month_start("llegada").alias("mes"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    guests = distinct_guests(clientes, "preferencias_alimenticias")
    return (per_guest.join(guests, "id_cliente")
            .groupBy("mes", "preferencias_alimenticias").agg(F.sum("_n").alias("count"))
            .orderBy(F.asc("mes"), F.desc("count")))


PREFERENCES_BY_MONTH_SQL = BOOKINGS_CTE + """
SELECT CAST(date_trunc('month', st.llegada) AS DATE) AS mes, c.preferencias_alimenticias, count(*) AS count
FROM st JOIN (SELECT DISTINCT * FROM clientes) c ON st.id_cliente = c.id_cliente
GROUP BY 1, 2
"""


def preferences_by_restaurant(reservas: DataFrame, clientes: DataFrame,
                              restaurantes: DataFrame) -> DataFrame:
    """Bookings per guest preference and restaurant name."""
    per_pair = (distinct_bookings(reservas, "id_cliente", "id_restaurante")
                .where(F.col("id_cliente").isNotNull() & F.col("id_restaurante").isNotNull())
                .groupBy("id_cliente", "id_restaurante").agg(F.count(F.lit(1)).alias("_n")))
    guests = distinct_guests(clientes, "preferencias_alimenticias")
    return (per_pair.join(guests, "id_cliente")
            .join(restaurantes.select("id_restaurante", F.col("nombre").alias("nombre_restaurante")),
                  "id_restaurante")
            .groupBy("preferencias_alimenticias", "nombre_restaurante")
            .agg(F.sum("_n").alias("count"))
            .orderBy(F.desc("count")))


PREFERENCES_BY_RESTAURANT_SQL = """
SELECT c.preferencias_alimenticias, r.nombre AS nombre_restaurante, count(*) AS count
FROM (SELECT DISTINCT * FROM reservas) b
JOIN (SELECT DISTINCT * FROM clientes) c ON b.id_cliente = c.id_cliente
JOIN restaurantes r ON b.id_restaurante = r.id_restaurante
GROUP BY 1, 2
"""


def menu_availability_discrepancies(menus: DataFrame, relaciones: DataFrame) -> DataFrame:
    """Linked menus whose availability flag, read as 0 or 1, differs from their link count."""
    links = relaciones.groupBy("id_menu").agg(F.count(F.lit(1)).alias("reservas_reales"))
    return (menus.select("id_menu", "disponibilidad").join(links, "id_menu")
            .where(F.col("disponibilidad").cast("long") != F.col("reservas_reales")))


def room_rates_by_hotel(habitaciones: DataFrame, hoteles: DataFrame) -> DataFrame:
    """Every (hotel, room) pair from the staff arrays with the room's rate, highest first."""
    return (hotel_rooms(hoteles, habitaciones)
            .select("id_hotel", "nombre_hotel", "numero_habitacion", "tarifa_por_noche")
            .orderBy(F.desc_nulls_last("tarifa_por_noche")))


ROOM_RATES_BY_HOTEL_SQL = f"""
SELECT hr.id_hotel, hr.nombre_hotel, hr.numero_habitacion, h.tarifa_por_noche
FROM ({HOTEL_ROOMS_SQL}) hr JOIN habitaciones h ON hr.numero_habitacion = h.numero_habitacion
"""
