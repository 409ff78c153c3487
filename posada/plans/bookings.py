"""Questions about bookings: stays, guests, hotels, nights and restaurants.

Every booking counts once (redelivered rows repeat the whole row). Dates are
parsed strictly: only real calendar dates written ``yyyy-MM-dd`` count, and
``noches`` is departure minus arrival in days, signed. Large inputs are
reduced to their join key before joining the small catalogues, and
per-night questions expand a stay into nights (or months) only after the
dimension columns they do not need have been dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.functions import iso_weekday, month_start, normalized
from posada.operators import competition_rank
from posada.plans.common import (BOOKINGS_CTE, HOTEL_ROOMS_SQL, distinct_bookings,
                                 distinct_guests, hotel_rooms, with_stay)
from posada.session import cut_lineage


def _stays(reservas: DataFrame, *columns: str) -> DataFrame:
    return with_stay(distinct_bookings(reservas, *columns, "fecha_llegada", "fecha_salida"))


def _occupied_nights(stays: DataFrame) -> DataFrame:
    """One row per night ``noche`` with arrival <= noche < departure (positive stays only)."""
    return (stays.where(F.col("salida") > F.col("llegada"))
                 .withColumn("noche", F.explode(F.sequence("llegada", F.date_sub("salida", 1)))))


def guest_stay_summary(reservas: DataFrame) -> DataFrame:
    """Per guest: bookings, summed nights, first and last valid arrival."""
    return (_stays(reservas, "id_cliente").where(F.col("id_cliente").isNotNull())
            .groupBy("id_cliente")
            .agg(F.count(F.lit(1)).alias("reservas"), F.sum("noches").alias("noches"),
                 F.min("llegada").alias("primera_llegada"), F.max("llegada").alias("ultima_llegada")))


GUEST_STAY_SUMMARY_SQL = BOOKINGS_CTE + """
SELECT id_cliente, count(*) AS reservas, sum(noches) AS noches,
       min(llegada) AS primera_llegada, max(llegada) AS ultima_llegada
FROM st WHERE id_cliente IS NOT NULL GROUP BY id_cliente
"""


def top_guests_by_bookings(reservas: DataFrame, clientes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` guests with most bookings (ties: lower id first), numbered 1..k, with their name."""
    counts = (distinct_bookings(reservas, "id_cliente").where(F.col("id_cliente").isNotNull())
              .groupBy("id_cliente").agg(F.count(F.lit(1)).alias("reservas")))
    top = counts.orderBy(F.desc("reservas"), F.asc("id_cliente")).limit(k)
    named = (top.join(clientes.select("id_cliente", "nombre"), "id_cliente", "left")
             .dropDuplicates(["id_cliente"]))
    order = Window.orderBy(F.desc("reservas"), F.asc("id_cliente"))
    return named.select(F.row_number().over(order).cast("int").alias("puesto"),
                        "id_cliente", "nombre", "reservas")


TOP_GUESTS_BY_BOOKINGS_SQL = """
WITH c AS (SELECT id_cliente, count(*) AS reservas
           FROM (SELECT DISTINCT * FROM reservas) WHERE id_cliente IS NOT NULL GROUP BY id_cliente),
t AS (SELECT *, row_number() OVER (ORDER BY reservas DESC, id_cliente) AS puesto FROM c)
SELECT CAST(puesto AS INTEGER) AS puesto, t.id_cliente, g.nombre, t.reservas
FROM t LEFT JOIN (SELECT DISTINCT id_cliente, nombre FROM clientes) g ON t.id_cliente = g.id_cliente
WHERE puesto <= 100
"""


def stay_length_by_room_type(reservas: DataFrame) -> DataFrame:
    """Per booked room type (exact text): bookings and mean, least and greatest nights."""
    return (_stays(reservas, "tipo_habitacion").groupBy("tipo_habitacion")
            .agg(F.count(F.lit(1)).alias("reservas"), F.count("noches").alias("con_noches"),
                 F.avg("noches").alias("noches_media"), F.min("noches").alias("noches_min"),
                 F.max("noches").alias("noches_max")))


STAY_LENGTH_BY_ROOM_TYPE_SQL = BOOKINGS_CTE + """
SELECT tipo_habitacion, count(*) AS reservas, count(noches) AS con_noches, avg(noches) AS noches_media,
       min(noches) AS noches_min, max(noches) AS noches_max
FROM st GROUP BY tipo_habitacion
"""


def monthly_bookings_by_hotel(reservas: DataFrame, hoteles: DataFrame) -> DataFrame:
    """Bookings per hotel (reached through ``id_restaurante``) and arrival month."""
    per_key = (_stays(reservas, "id_restaurante").where(F.col("id_restaurante").isNotNull())
               .groupBy("id_restaurante", month_start("llegada").alias("mes"))
               .agg(F.count(F.lit(1)).alias("reservas")))
    return (per_key.join(hoteles.select("id_hotel", "nombre_hotel"),
                         per_key["id_restaurante"] == F.col("id_hotel"))
            .select("id_hotel", "mes", "nombre_hotel", "reservas"))


MONTHLY_BOOKINGS_BY_HOTEL_SQL = BOOKINGS_CTE + """
SELECT h.id_hotel, CAST(date_trunc('month', st.llegada) AS DATE) AS mes, h.nombre_hotel, count(*) AS reservas
FROM st JOIN hoteles h ON st.id_restaurante = h.id_hotel GROUP BY 1, 2, 3
"""


def occupancy_per_night(reservas: DataFrame) -> DataFrame:
    """Per calendar night: bookings occupying it and distinct rooms among them.

    Counted in two levels, (night, room) then night, so the distinct count
    needs no row expansion and a busy night is spread over its rooms.
    """
    per_room = (_occupied_nights(_stays(reservas, "id_habitacion"))
                .groupBy("noche", "id_habitacion").agg(F.count(F.lit(1)).alias("_n")))
    return (per_room.groupBy("noche")
            .agg(F.sum("_n").alias("reservas"), F.count("id_habitacion").alias("habitaciones")))


_NIGHTS_CTE = BOOKINGS_CTE + """
, n AS (SELECT st.*, CAST(unnest(generate_series(llegada, salida - 1, INTERVAL 1 DAY)) AS DATE) AS noche
        FROM st WHERE salida > llegada)
"""

OCCUPANCY_PER_NIGHT_SQL = _NIGHTS_CTE + """
SELECT noche, count(*) AS reservas, count(DISTINCT id_habitacion) AS habitaciones FROM n GROUP BY noche
"""


def overbooked_room_nights(reservas: DataFrame) -> DataFrame:
    """Room-nights occupied by two or more bookings."""
    return (_occupied_nights(_stays(reservas, "id_habitacion").where(F.col("id_habitacion").isNotNull()))
            .groupBy("id_habitacion", "noche").agg(F.count(F.lit(1)).alias("reservas"))
            .where(F.col("reservas") > 1))


OVERBOOKED_ROOM_NIGHTS_SQL = _NIGHTS_CTE + """
SELECT id_habitacion, noche, count(*) AS reservas FROM n WHERE id_habitacion IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""


def dietary_mismatch(reservas: DataFrame, clientes: DataFrame) -> DataFrame:
    """Bookings whose requested food differs from the guest's profile, by (profile, request).

    Both sides are compared without case and surrounding white space.
    """
    requests = (distinct_bookings(reservas, "id_cliente", "preferencias_comida")
                .select("id_cliente", normalized("preferencias_comida").alias("reserva"))
                .where(F.col("id_cliente").isNotNull() & (F.col("reserva") != ""))
                .groupBy("id_cliente", "reserva").agg(F.count(F.lit(1)).alias("_n")))
    profiles = (distinct_guests(clientes, "preferencias_alimenticias")
                .select("id_cliente", normalized("preferencias_alimenticias").alias("perfil"))
                .where(F.col("perfil") != ""))
    return (requests.join(profiles, "id_cliente").where(F.col("perfil") != F.col("reserva"))
            .groupBy("perfil", "reserva").agg(F.sum("_n").alias("reservas")))


DIETARY_MISMATCH_SQL = """
WITH b AS (SELECT DISTINCT id_reserva, id_cliente,
                  lower(regexp_replace(preferencias_comida, '^\\s+|\\s+$', '', 'g')) AS reserva FROM reservas),
c AS (SELECT DISTINCT id_cliente,
             lower(regexp_replace(preferencias_alimenticias, '^\\s+|\\s+$', '', 'g')) AS perfil FROM clientes)
SELECT c.perfil, b.reserva, count(*) AS reservas
FROM b JOIN c ON b.id_cliente = c.id_cliente
WHERE b.reserva <> '' AND c.perfil <> '' AND b.reserva <> c.perfil
GROUP BY 1, 2
"""


def _room_revenue(reservas: DataFrame, keys: list, valid_arrival_only: bool) -> DataFrame:
    """Bookings reduced to (room, *keys): booking count and summed non-NULL nights."""
    stays = _stays(reservas, "id_habitacion").where(F.col("id_habitacion").isNotNull())
    if valid_arrival_only:
        stays = stays.where(F.col("llegada").isNotNull())
    return (stays.groupBy("id_habitacion", *keys)
            .agg(F.count(F.lit(1)).alias("_reservas"), F.sum("noches").alias("_noches")))


def monthly_revenue_by_hotel(reservas: DataFrame, habitaciones: DataFrame,
                             hoteles: DataFrame) -> DataFrame:
    """Rate times nights per hotel and arrival month, summed exactly (room under two hotels: both)."""
    per_room = _room_revenue(reservas, [month_start("llegada").alias("mes")], True)
    rooms = hotel_rooms(hoteles, habitaciones, extra=())
    return (per_room.join(rooms, per_room["id_habitacion"] == rooms["numero_habitacion"])
            .groupBy("id_hotel", "mes")
            .agg(F.sum(F.col("tarifa_por_noche") * F.col("_noches")).cast("double").alias("ingresos")))


MONTHLY_REVENUE_BY_HOTEL_SQL = BOOKINGS_CTE + f"""
, hr AS ({HOTEL_ROOMS_SQL})
SELECT hr.id_hotel, CAST(date_trunc('month', st.llegada) AS DATE) AS mes,
       sum(hab.tarifa_por_noche * st.noches)::DOUBLE AS ingresos
FROM st JOIN habitaciones hab ON st.id_habitacion = hab.numero_habitacion
JOIN hr ON hr.numero_habitacion = hab.numero_habitacion
WHERE st.llegada IS NOT NULL
GROUP BY 1, 2
"""


def revenue_by_room_category(reservas: DataFrame, habitaciones: DataFrame) -> DataFrame:
    """Bookings and exact rate-times-nights revenue per booked room category."""
    per_room = _room_revenue(reservas, [], False)
    return (per_room.join(habitaciones, per_room["id_habitacion"] == habitaciones["numero_habitacion"])
            .groupBy("categoria")
            .agg(F.sum("_reservas").alias("reservas"),
                 F.sum(F.col("tarifa_por_noche") * F.col("_noches")).cast("double").alias("ingresos")))


REVENUE_BY_ROOM_CATEGORY_SQL = BOOKINGS_CTE + """
SELECT hab.categoria, count(*) AS reservas, sum(hab.tarifa_por_noche * st.noches)::DOUBLE AS ingresos
FROM st JOIN habitaciones hab ON st.id_habitacion = hab.numero_habitacion
GROUP BY hab.categoria
"""


def restaurant_booking_ranking(reservas: DataFrame, restaurantes: DataFrame) -> DataFrame:
    """Restaurants by bookings: count, share of all joined bookings and competition rank."""
    per_key = (distinct_bookings(reservas, "id_restaurante").where(F.col("id_restaurante").isNotNull())
               .groupBy("id_restaurante").agg(F.count(F.lit(1)).alias("reservas")))
    # One row per restaurant, read three times below (rows, total, rank levels):
    # materialised once so the booking deduplication runs once.
    joined = cut_lineage(per_key.join(restaurantes.select("id_restaurante", "nombre"), "id_restaurante"))
    total = joined.agg(F.sum("reservas")).scalar()
    ranked = competition_rank(joined, "reservas", "puesto")
    return ranked.select("id_restaurante", "nombre", "reservas",
                         (F.col("reservas") / total).alias("cuota"), "puesto")


RESTAURANT_BOOKING_RANKING_SQL = """
WITH j AS (SELECT r.id_restaurante, r.nombre, count(*) AS reservas
           FROM (SELECT DISTINCT id_reserva, id_restaurante FROM reservas) b
           JOIN restaurantes r ON b.id_restaurante = r.id_restaurante GROUP BY 1, 2)
SELECT id_restaurante, nombre, reservas, reservas / sum(reservas) OVER () AS cuota,
       CAST(rank() OVER (ORDER BY reservas DESC) AS INTEGER) AS puesto
FROM j
"""


def hotel_occupancy_by_month(reservas: DataFrame, habitaciones: DataFrame,
                             hoteles: DataFrame) -> DataFrame:
    """Occupied room-nights per hotel and month against rooms times days in the month.

    A stay is cut into its calendar months (usually one or two) rather than
    into nights, and the nights are summed per (room, month) before the join
    with the hotels' room lists.
    """
    stays = (_stays(reservas, "id_habitacion")
             .where(F.col("id_habitacion").isNotNull() & (F.col("salida") > F.col("llegada"))))
    months = stays.withColumn(
        "mes", F.explode(F.sequence(month_start("llegada"), month_start(F.date_sub("salida", 1)),
                                    F.expr("INTERVAL 1 MONTH"))))
    in_month = F.datediff(F.least("salida", F.add_months("mes", 1)), F.greatest("llegada", "mes"))
    per_room = (months.groupBy("id_habitacion", "mes")
                .agg(F.sum(in_month).alias("_noches")))
    rooms = hotel_rooms(hoteles, habitaciones, extra=())
    room_counts = rooms.groupBy("id_hotel").agg(F.count(F.lit(1)).alias("_rooms"))
    occupied = (per_room.join(rooms, per_room["id_habitacion"] == rooms["numero_habitacion"])
                .groupBy("id_hotel", "mes").agg(F.sum("_noches").alias("noches_ocupadas"))
                .where(F.col("noches_ocupadas") > 0))
    capacity = F.col("_rooms") * F.dayofmonth(F.last_day("mes"))
    return (occupied.join(room_counts, "id_hotel")
            .select("id_hotel", "mes", "noches_ocupadas", capacity.cast("long").alias("capacidad"),
                    (F.col("noches_ocupadas") / capacity).alias("ocupacion")))


HOTEL_OCCUPANCY_BY_MONTH_SQL = _NIGHTS_CTE + f"""
, hr AS (SELECT DISTINCT x.id_hotel, x.numero_habitacion FROM ({HOTEL_ROOMS_SQL}) x
         JOIN habitaciones h ON x.numero_habitacion = h.numero_habitacion),
rc AS (SELECT id_hotel, count(*) AS rooms FROM hr GROUP BY id_hotel),
o AS (SELECT hr.id_hotel, CAST(date_trunc('month', n.noche) AS DATE) AS mes, count(*) AS noches_ocupadas
      FROM n JOIN hr ON n.id_habitacion = hr.numero_habitacion GROUP BY 1, 2)
SELECT o.id_hotel, o.mes, o.noches_ocupadas,
       rc.rooms * day(last_day(o.mes)) AS capacidad,
       o.noches_ocupadas / (rc.rooms * day(last_day(o.mes))) AS ocupacion
FROM o JOIN rc ON o.id_hotel = rc.id_hotel
"""


def bookings_by_weekday(reservas: DataFrame) -> DataFrame:
    """Bookings and mean nights per ISO arrival weekday (1 Monday .. 7 Sunday)."""
    return (_stays(reservas).where(F.col("llegada").isNotNull())
            .groupBy(iso_weekday("llegada").cast("int").alias("dia_semana"))
            .agg(F.count(F.lit(1)).alias("reservas"), F.avg("noches").alias("noches_media")))


BOOKINGS_BY_WEEKDAY_SQL = BOOKINGS_CTE + """
SELECT CAST(isodow(llegada) AS INTEGER) AS dia_semana, count(*) AS reservas, avg(noches) AS noches_media
FROM st WHERE llegada IS NOT NULL GROUP BY 1
"""


def guest_return_cohorts(reservas: DataFrame) -> DataFrame:
    """Guests by month of first valid arrival, and how many of them booked at least twice."""
    per_guest = (_stays(reservas, "id_cliente")
                 .where(F.col("id_cliente").isNotNull() & F.col("llegada").isNotNull())
                 .groupBy("id_cliente")
                 .agg(F.min("llegada").alias("_primera"), F.count(F.lit(1)).alias("_n")))
    return (per_guest.groupBy(month_start("_primera").alias("cohorte"))
            .agg(F.count(F.lit(1)).alias("huespedes"),
                 F.count(F.when(F.col("_n") >= 2, True)).alias("repetidores")))


GUEST_RETURN_COHORTS_SQL = BOOKINGS_CTE + """
, g AS (SELECT id_cliente, min(llegada) AS primera, count(*) AS n FROM st
        WHERE id_cliente IS NOT NULL AND llegada IS NOT NULL GROUP BY id_cliente)
SELECT CAST(date_trunc('month', primera) AS DATE) AS cohorte, count(*) AS huespedes,
       count(*) FILTER (WHERE n >= 2) AS repetidores
FROM g GROUP BY 1
"""


def approx_distinct_guests_by_restaurant(reservas: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate of distinct guests per restaurant id from a mergeable HLL sketch.

    The sketch counts small groups almost exactly (it keeps individual hash
    coupons until it fills) and large ones with a relative standard error of
    about ``1.04 / sqrt(2 ** lg_config_k)`` (0.8% by default). Sketches merge
    map-side, so a restaurant holding a large share of the bookings costs one
    sketch per task rather than a shuffle of its guests.
    """
    return (reservas.where(F.col("id_restaurante").isNotNull() & F.col("id_cliente").isNotNull())
            .groupBy("id_restaurante")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id_cliente", lg_config_k)).alias("huespedes")))


def approx_stay_quantiles_by_hotel(reservas: DataFrame, hoteles: DataFrame,
                                   accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of nights per hotel; ``n`` is exact.

    ``percentile_approx`` keeps a mergeable sketch per group whose rank error is
    at most ``1/accuracy`` of the group size (0.1% by default). Bookings are
    restricted to hotel ids first, so sketches are built for hotels only.
    """
    hotel_ids = hoteles.select(F.col("id_hotel").alias("id_restaurante"))
    stays = (_stays(reservas, "id_restaurante").where(F.col("noches").isNotNull())
             .join(hotel_ids, "id_restaurante", "left_semi"))
    per_key = (stays.groupBy("id_restaurante")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.percentile_approx("noches", [0.5, 0.9], accuracy).alias("_q")))
    return (per_key.join(hoteles.select("id_hotel"), per_key["id_restaurante"] == F.col("id_hotel"))
            .select("id_hotel", "n", F.col("_q")[0].cast("int").alias("mediana"),
                    F.col("_q")[1].cast("int").alias("p90")))


def room_type_mismatch(reservas: DataFrame, habitaciones: DataFrame) -> DataFrame:
    """Bookings whose requested room type differs from the category of the room they got.

    Both labels are compared without case and surrounding white space (accents
    matter); bookings whose room is missing, or where either label is NULL or
    empty, are not compared. One row per (requested type, room category).
    """
    requested = (distinct_bookings(reservas, "id_habitacion", "tipo_habitacion")
                 .select("id_habitacion", normalized("tipo_habitacion").alias("tipo_reservado"))
                 .where(F.col("id_habitacion").isNotNull() & (F.col("tipo_reservado") != ""))
                 .groupBy("id_habitacion", "tipo_reservado").agg(F.count(F.lit(1)).alias("_n")))
    rooms = (habitaciones.select(F.col("numero_habitacion").alias("id_habitacion"),
                                 normalized("categoria").alias("categoria_asignada"))
             .where(F.col("categoria_asignada") != ""))
    return (requested.join(rooms, "id_habitacion")
            .where(F.col("tipo_reservado") != F.col("categoria_asignada"))
            .groupBy("tipo_reservado", "categoria_asignada").agg(F.sum("_n").alias("reservas")))


ROOM_TYPE_MISMATCH_SQL = """
WITH b AS (SELECT DISTINCT id_reserva, id_habitacion,
                  lower(regexp_replace(tipo_habitacion, '^\\s+|\\s+$', '', 'g')) AS t FROM reservas),
h AS (SELECT numero_habitacion, lower(regexp_replace(categoria, '^\\s+|\\s+$', '', 'g')) AS c FROM habitaciones)
SELECT b.t AS tipo_reservado, h.c AS categoria_asignada, count(*) AS reservas
FROM b JOIN h ON b.id_habitacion = h.numero_habitacion
WHERE b.t <> '' AND h.c <> '' AND b.t <> h.c
GROUP BY 1, 2
"""


def bookings_by_city(reservas: DataFrame, restaurantes: DataFrame) -> DataFrame:
    """Bookings and distinct guests per city of the booked restaurant (NULL city is a group).

    Bookings are reduced to (restaurant, guest) pairs with counts before the
    join, and distinct guests are counted after a shuffle on (city, guest), so
    a city holding most bookings is still spread over many tasks.
    """
    per_pair = (distinct_bookings(reservas, "id_restaurante", "id_cliente")
                .where(F.col("id_restaurante").isNotNull())
                .groupBy("id_restaurante", "id_cliente").agg(F.count(F.lit(1)).alias("_n")))
    per_guest = (per_pair.join(restaurantes.select("id_restaurante", "ciudad"), "id_restaurante")
                 .groupBy("ciudad", "id_cliente").agg(F.sum("_n").alias("_n")))
    return (per_guest.groupBy("ciudad")
            .agg(F.sum("_n").alias("reservas"), F.count("id_cliente").alias("huespedes")))


BOOKINGS_BY_CITY_SQL = """
SELECT r.ciudad, count(*) AS reservas, count(DISTINCT b.id_cliente) AS huespedes
FROM (SELECT DISTINCT id_reserva, id_restaurante, id_cliente FROM reservas) b
JOIN restaurantes r ON b.id_restaurante = r.id_restaurante
GROUP BY r.ciudad
"""


def new_vs_returning_by_month(reservas: DataFrame) -> DataFrame:
    """Per arrival month: bookings by guests arriving for the first time, and by returning guests.

    A guest's first month is the month of their earliest valid arrival; a
    booking in that month counts as ``nuevas`` (all of them, if the guest
    books twice in their first month), later ones as ``recurrentes``. Only
    bookings with a guest and a valid arrival count. The per-guest first
    month is one row per guest, joined back on the guest id.
    """
    stays = (_stays(reservas, "id_cliente")
             .where(F.col("id_cliente").isNotNull() & F.col("llegada").isNotNull())
             .select("id_cliente", month_start("llegada").alias("mes")))
    per_month = stays.groupBy("id_cliente", "mes").agg(F.count(F.lit(1)).alias("_n"))
    first = per_month.groupBy("id_cliente").agg(F.min("mes").alias("_primera"))
    is_first = F.col("mes") == F.col("_primera")
    return (per_month.join(first, "id_cliente")
            .groupBy("mes")
            .agg(F.sum(F.when(is_first, F.col("_n")).otherwise(0)).alias("nuevas"),
                 F.sum(F.when(~is_first, F.col("_n")).otherwise(0)).alias("recurrentes")))


NEW_VS_RETURNING_BY_MONTH_SQL = BOOKINGS_CTE + """
, g AS (SELECT id_cliente, CAST(date_trunc('month', llegada) AS DATE) AS mes FROM st
        WHERE id_cliente IS NOT NULL AND llegada IS NOT NULL),
f AS (SELECT id_cliente, min(mes) AS primera FROM g GROUP BY id_cliente)
SELECT g.mes, sum(CASE WHEN g.mes = f.primera THEN 1 ELSE 0 END) AS nuevas,
       sum(CASE WHEN g.mes = f.primera THEN 0 ELSE 1 END) AS recurrentes
FROM g JOIN f ON g.id_cliente = f.id_cliente GROUP BY g.mes
"""


def revpar_by_hotel_month(reservas: DataFrame, habitaciones: DataFrame, hoteles: DataFrame) -> DataFrame:
    """Room revenue per available room-night (RevPAR) and per sold room-night (ADR), per hotel and month.

    Each occupied night (arrival <= night < departure, both dates valid) earns
    its room's nightly rate in the night's calendar month. Stays are cut into
    months and nights are summed per (room, month) before the join with the
    hotels' room lists, as in ``hotel_occupancy_by_month``. ``ingresos`` is the
    exact sum of rate times nights (rooms without a rate earn nothing but stay
    occupied); ``revpar`` divides it by rooms times days in the month, ``adr``
    by the occupied nights of rated rooms. One row per (hotel, month) with
    occupied nights.
    """
    stays = (_stays(reservas, "id_habitacion")
             .where(F.col("id_habitacion").isNotNull() & (F.col("salida") > F.col("llegada"))))
    months = stays.withColumn(
        "mes", F.explode(F.sequence(month_start("llegada"), month_start(F.date_sub("salida", 1)),
                                    F.expr("INTERVAL 1 MONTH"))))
    in_month = F.datediff(F.least("salida", F.add_months("mes", 1)), F.greatest("llegada", "mes"))
    per_room = months.groupBy("id_habitacion", "mes").agg(F.sum(in_month).alias("_noches"))
    rooms = hotel_rooms(hoteles, habitaciones, extra=())
    room_counts = rooms.groupBy("id_hotel").agg(F.count(F.lit(1)).alias("_rooms"))
    rated = F.col("tarifa_por_noche").isNotNull()
    per_hotel = (per_room.join(rooms, per_room["id_habitacion"] == rooms["numero_habitacion"])
                 .groupBy("id_hotel", "mes")
                 .agg(F.sum("_noches").alias("noches_ocupadas"),
                      F.sum(F.when(rated, F.col("_noches"))).alias("_noches_tarifa"),
                      F.sum(F.col("tarifa_por_noche") * F.col("_noches")).alias("_ingresos")))
    capacity = (F.col("_rooms") * F.dayofmonth(F.last_day("mes"))).cast("long")
    return (per_hotel.join(room_counts, "id_hotel")
            .select("id_hotel", "mes", "noches_ocupadas", capacity.alias("capacidad"),
                    F.col("_ingresos").cast("double").alias("ingresos"),
                    (F.col("_ingresos").cast("double") / capacity).alias("revpar"),
                    F.try_divide(F.col("_ingresos").cast("double"), F.col("_noches_tarifa")).alias("adr")))


REVPAR_BY_HOTEL_MONTH_SQL = _NIGHTS_CTE + f"""
, hr AS (SELECT DISTINCT x.id_hotel, x.numero_habitacion, h.tarifa_por_noche FROM ({HOTEL_ROOMS_SQL}) x
         JOIN habitaciones h ON x.numero_habitacion = h.numero_habitacion),
rc AS (SELECT id_hotel, count(*) AS rooms FROM hr GROUP BY id_hotel),
o AS (SELECT hr.id_hotel, CAST(date_trunc('month', n.noche) AS DATE) AS mes, count(*) AS noches_ocupadas,
             count(hr.tarifa_por_noche) AS noches_tarifa, sum(hr.tarifa_por_noche) AS ingresos
      FROM n JOIN hr ON n.id_habitacion = hr.numero_habitacion GROUP BY 1, 2)
SELECT o.id_hotel, o.mes, o.noches_ocupadas, rc.rooms * day(last_day(o.mes)) AS capacidad,
       o.ingresos::DOUBLE AS ingresos, o.ingresos::DOUBLE / (rc.rooms * day(last_day(o.mes))) AS revpar,
       CASE WHEN o.noches_tarifa > 0 THEN o.ingresos::DOUBLE / o.noches_tarifa END AS adr
FROM o JOIN rc ON o.id_hotel = rc.id_hotel
"""
