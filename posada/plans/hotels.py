"""Room, hotel and staff questions.

Hotels list their staff in an array whose elements also serve as room
numbers, so hotel-to-room and hotel-to-staff are array-membership joins,
planned as equi-joins on the exploded distinct elements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions import normalized
from posada.operators import array_members
from posada.plans.common import HOTEL_ROOMS_SQL, exact_mean, hotel_rooms


def room_rate_outliers(habitaciones: DataFrame, hoteles: DataFrame) -> DataFrame:
    """Rooms whose rate lies outside [q1 - 1.5 IQR, q3 + 1.5 IQR] of their hotel's rates.

    ``percentile`` is exact with linear interpolation between order statistics;
    its buffer per group holds one hotel's rates, which the room catalogue bounds.
    """
    rooms = hotel_rooms(hoteles, habitaciones, extra=())
    bounds = (rooms.where(F.col("tarifa_por_noche").isNotNull()).groupBy("id_hotel")
              .agg(F.percentile(F.col("tarifa_por_noche").cast("double"), F.lit(0.25)).alias("q1"),
                   F.percentile(F.col("tarifa_por_noche").cast("double"), F.lit(0.75)).alias("q3")))
    rate = F.col("tarifa_por_noche").cast("double")
    spread = F.col("q3") - F.col("q1")
    return (rooms.join(bounds, "id_hotel")
            .where((rate < F.col("q1") - 1.5 * spread) | (rate > F.col("q3") + 1.5 * spread))
            .select("id_hotel", "numero_habitacion", "tarifa_por_noche", "q1", "q3"))


ROOM_RATE_OUTLIERS_SQL = f"""
WITH r AS (SELECT DISTINCT x.id_hotel, x.numero_habitacion, h.tarifa_por_noche FROM ({HOTEL_ROOMS_SQL}) x
           JOIN habitaciones h ON x.numero_habitacion = h.numero_habitacion),
q AS (SELECT id_hotel, quantile_cont(tarifa_por_noche::DOUBLE, 0.25) AS q1,
             quantile_cont(tarifa_por_noche::DOUBLE, 0.75) AS q3
      FROM r WHERE tarifa_por_noche IS NOT NULL GROUP BY id_hotel)
SELECT r.id_hotel, r.numero_habitacion, r.tarifa_por_noche, q.q1, q.q3 FROM r JOIN q ON r.id_hotel = q.id_hotel
WHERE r.tarifa_por_noche::DOUBLE < q.q1 - 1.5 * (q.q3 - q.q1)
   OR r.tarifa_por_noche::DOUBLE > q.q3 + 1.5 * (q.q3 - q.q1)
"""


def room_category_rate_stats(habitaciones: DataFrame) -> DataFrame:
    """Per room category: rooms, rooms with a rate, rate range and exact mean rate."""
    return (habitaciones.groupBy("categoria")
            .agg(F.count(F.lit(1)).alias("habitaciones"), F.count("tarifa_por_noche").alias("con_tarifa"),
                 F.min("tarifa_por_noche").alias("tarifa_min"), F.max("tarifa_por_noche").alias("tarifa_max"),
                 F.sum("tarifa_por_noche").alias("_total"))
            .select("categoria", "habitaciones", "con_tarifa", "tarifa_min", "tarifa_max",
                    F.when(F.col("con_tarifa") > 0, exact_mean("_total", "con_tarifa"))
                    .cast("double").alias("tarifa_media")))


ROOM_CATEGORY_RATE_STATS_SQL = """
SELECT categoria, count(*) AS habitaciones, count(tarifa_por_noche) AS con_tarifa,
       min(tarifa_por_noche) AS tarifa_min, max(tarifa_por_noche) AS tarifa_max,
       sum(tarifa_por_noche)::DOUBLE / count(tarifa_por_noche) AS tarifa_media
FROM habitaciones GROUP BY categoria
"""


def hotel_staff_roster(hoteles: DataFrame, empleados: DataFrame) -> DataFrame:
    """One row per (hotel, employee) from the staff arrays, with the employee's details."""
    members = array_members(hoteles, ["id_hotel", "nombre_hotel"], "empleados", "id_empleado")
    return (members.join(empleados, "id_empleado")
            .select("id_hotel", "nombre_hotel", "id_empleado", "nombre", "posicion", "fecha_contratacion"))


_ROSTER_SQL = """
SELECT DISTINCT x.id_hotel, x.nombre_hotel, e.id_empleado, e.nombre, e.posicion, e.fecha_contratacion
FROM (SELECT id_hotel, nombre_hotel, unnest(empleados) AS id_empleado FROM hoteles) x
JOIN empleados e ON x.id_empleado = e.id_empleado
"""

HOTEL_STAFF_ROSTER_SQL = _ROSTER_SQL


def staff_by_position_per_hotel(hoteles: DataFrame, empleados: DataFrame) -> DataFrame:
    """Distinct staff per hotel and position (position without case or surrounding spaces)."""
    return (hotel_staff_roster(hoteles, empleados)
            .groupBy("id_hotel", normalized("posicion").alias("posicion"))
            .agg(F.countDistinct("id_empleado").alias("empleados")))


STAFF_BY_POSITION_PER_HOTEL_SQL = f"""
SELECT id_hotel, lower(regexp_replace(posicion, '^\\s+|\\s+$', '', 'g')) AS posicion,
       count(DISTINCT id_empleado) AS empleados
FROM ({_ROSTER_SQL}) GROUP BY 1, 2
"""


def staff_hiring_by_year(empleados: DataFrame) -> DataFrame:
    """Staff hired per calendar year, with the first and last hire date of the year."""
    return (empleados.groupBy(F.year("fecha_contratacion").alias("anio"))
            .agg(F.count(F.lit(1)).alias("empleados"), F.min("fecha_contratacion").alias("primera"),
                 F.max("fecha_contratacion").alias("ultima")))


STAFF_HIRING_BY_YEAR_SQL = """
SELECT CAST(year(fecha_contratacion) AS INTEGER) AS anio, count(*) AS empleados,
       min(fecha_contratacion) AS primera, max(fecha_contratacion) AS ultima
FROM empleados GROUP BY 1
"""
