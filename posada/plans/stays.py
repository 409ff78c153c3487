"""Bookings put to use: the wide table that analyses share, free rooms and what kitchens must cater for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.functions.text import normalized
from posada.operators.lookup import look_up
from posada.plans.common import BOOKINGS_CTE, distinct_bookings, distinct_guests, with_stay


def booking_facts(reservas: DataFrame, clientes: DataFrame, habitaciones: DataFrame, restaurantes: DataFrame, hoteles: DataFrame) -> DataFrame:
    """Every booking once, with its guest, room, restaurant, hotel, nights and exact estimated amount.

    What a booking refers to may be missing; its columns are then NULL and the booking stays.
    """
    guests = distinct_guests(clientes, "nombre", "preferencias_alimenticias").withColumnsRenamed(
        {"nombre": "nombre_cliente", "preferencias_alimenticias": "preferencia_cliente"})
    places = restaurantes.select("id_restaurante", F.col("nombre").alias("nombre_restaurante"), "ciudad")
    facts = with_stay(distinct_bookings(reservas))
    for key, table, table_key in (("id_habitacion", habitaciones.select("numero_habitacion", "categoria", "tarifa_por_noche"), "numero_habitacion"),
                                  ("id_restaurante", places, "id_restaurante"), ("id_restaurante", hoteles.select("id_hotel", "nombre_hotel"), "id_hotel"),
                                  ("id_cliente", guests, "id_cliente")):
        facts = look_up(facts, key, table, table_key)
    amount = (F.col("tarifa_por_noche") * F.col("noches").cast("decimal(9,0)")).cast("decimal(20,2)")
    return facts.select("id_reserva", "id_cliente", "nombre_cliente", "preferencia_cliente", "preferencias_comida", "llegada", "salida", "noches",
                        "tipo_habitacion", "id_habitacion", "categoria", "tarifa_por_noche", amount.alias("importe"), "id_restaurante",
                        "nombre_restaurante", "ciudad", "nombre_hotel")


BOOKING_FACTS_SQL = BOOKINGS_CTE + """
SELECT id_reserva, st.id_cliente, c.nombre, c.preferencias_alimenticias, preferencias_comida, llegada, salida, noches, tipo_habitacion,
       id_habitacion, categoria, tarifa_por_noche, (tarifa_por_noche * noches)::DECIMAL(20,2), st.id_restaurante, r.nombre, ciudad, nombre_hotel
FROM st LEFT JOIN (SELECT DISTINCT * FROM clientes) c USING (id_cliente) LEFT JOIN habitaciones ON numero_habitacion = id_habitacion
LEFT JOIN restaurantes r ON r.id_restaurante = st.id_restaurante LEFT JOIN hoteles ON id_hotel = st.id_restaurante
"""


def room_free_periods(reservas: DataFrame, habitaciones: DataFrame) -> DataFrame:
    """The runs of free nights between the stays of each existing room: ``numero_habitacion, desde, hasta, noches, categoria``.

    Stays may overlap, repeat or contain one another. In order of arrival, a room is free from the latest
    departure so far to the next arrival. Of stays that arrive on one day only the longest
    matters, so a room takes part with one row a day at most, however often it is booked.
    """
    stays = with_stay(reservas.select("id_habitacion", "fecha_llegada", "fecha_salida")).where("salida > llegada and id_habitacion is not null")
    longest = stays.groupBy("id_habitacion", "llegada").agg(F.max("salida").alias("salida"))
    earlier = Window.partitionBy("id_habitacion").orderBy("llegada").rowsBetween(Window.unboundedPreceding, -1)
    gaps = longest.withColumn("desde", F.max("salida").over(earlier)).where("llegada > desde")
    return (gaps.join(habitaciones, gaps["id_habitacion"] == habitaciones["numero_habitacion"])
            .select("numero_habitacion", "desde", F.date_sub("llegada", 1).alias("hasta"), F.datediff("llegada", "desde").alias("noches"), "categoria"))


#: Counts night by night, unlike the job.
ROOM_FREE_PERIODS_SQL = BOOKINGS_CTE + """
, n AS (SELECT DISTINCT id_habitacion, CAST(unnest(generate_series(llegada, salida - 1, INTERVAL 1 DAY)) AS DATE) AS noche FROM st WHERE salida > llegada)
, g AS (SELECT id_habitacion, noche, lead(noche) OVER (PARTITION BY id_habitacion ORDER BY noche) AS sig FROM n)
SELECT numero_habitacion, noche + 1, sig - 1, CAST(sig - noche - 1 AS INTEGER), categoria
FROM g JOIN habitaciones ON numero_habitacion = id_habitacion WHERE sig > noche + 1
"""


def daily_kitchen_demand(reservas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Bookings to cater for per restaurant, day and food preference: ``id_restaurante, dia, preferencia, reservas``.

    The booking's own preference counts, or else its guest's; case and surrounding white space don't
    matter, and a blank one is NULL. A stay adds one on its first day and takes one off on the day of
    departure; running sums give the days between, so long stays cost no more than short ones.
    """
    def preference(column: str):
        return F.nullif(normalized(column), F.lit(""))

    stays = (with_stay(distinct_bookings(reservas, "id_cliente", "id_restaurante", "preferencias_comida", "fecha_llegada", "fecha_salida"))
             .where("salida > llegada and id_restaurante is not null")
             .select("id_reserva", "id_cliente", "id_restaurante", "llegada", "salida", preference("preferencias_comida").alias("preferencia")))
    guests = distinct_guests(clientes, "preferencias_alimenticias").select("id_cliente", preference("preferencias_alimenticias").alias("_perfil"))
    open_ones = look_up(stays.where("preferencia is null").drop("preferencia"), "id_cliente", guests, "id_cliente")
    wishes = stays.where("preferencia is not null").unionByName(open_ones.withColumnRenamed("_perfil", "preferencia"))
    changes = (wishes.select("id_restaurante", "preferencia", F.inline(F.array(
        F.struct(F.col("llegada").alias("dia"), F.lit(1).alias("n")), F.struct(F.col("salida").alias("dia"), F.lit(-1).alias("n")))))
        .groupBy("id_restaurante", "preferencia", "dia").agg(F.sum("n").alias("n")))
    in_order = Window.partitionBy("id_restaurante", "preferencia").orderBy("dia")
    levels = changes.select("id_restaurante", "preferencia", "dia", F.sum("n").over(in_order).alias("reservas"), F.lead("dia").over(in_order).alias("_hasta"))
    return (levels.where("reservas > 0")
            .select("id_restaurante", F.explode(F.sequence("dia", F.date_sub("_hasta", 1))).alias("dia"), "preferencia", "reservas"))


#: One row per booking and day, unlike the job.
DAILY_KITCHEN_DEMAND_SQL = BOOKINGS_CTE + r"""
, p AS (SELECT st.*, nullif(lower(regexp_replace(preferencias_comida, '^\s+|\s+$', '', 'g')), '') AS propia,
               nullif(lower(regexp_replace(preferencias_alimenticias, '^\s+|\s+$', '', 'g')), '') AS perfil
        FROM st LEFT JOIN (SELECT DISTINCT id_cliente, preferencias_alimenticias FROM clientes) USING (id_cliente)
        WHERE salida > llegada AND id_restaurante IS NOT NULL)
SELECT id_restaurante, dia, preferencia, count(*) FROM (
  SELECT id_restaurante, coalesce(propia, perfil) AS preferencia, CAST(unnest(generate_series(llegada, salida - 1, INTERVAL 1 DAY)) AS DATE) AS dia FROM p)
GROUP BY ALL
"""
