"""Building blocks shared by the booking, hotel and menu questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions import nights, valid_date
from posada.operators import array_members


def distinct_bookings(reservas: DataFrame, *columns: str) -> DataFrame:
    """Each booking once, with the id and ``columns``.

    Redelivered rows repeat the whole row, so distinct rows of the projection
    are distinct bookings. ``distinct`` plans a hash aggregation with map-side
    combining; deduplicating on the id alone would keep ``first()`` of every
    text column, which Spark can only run as a sort-based aggregation.
    Only the projected columns travel through the shuffle.
    """
    cols = ["id_reserva", *[c for c in columns if c != "id_reserva"]] if columns else reservas.columns
    return reservas.select(*cols).distinct()


def with_stay(bookings: DataFrame) -> DataFrame:
    """Add ``llegada``/``salida`` (valid dates or NULL) and signed ``noches``."""
    return (bookings.withColumn("llegada", valid_date("fecha_llegada"))
                    .withColumn("salida", valid_date("fecha_salida"))
                    .withColumn("noches", nights("fecha_llegada", "fecha_salida")))


def distinct_guests(clientes: DataFrame, *columns: str) -> DataFrame:
    """Each guest document once (appended copies are identical, so distinct rows suffice)."""
    cols = ["id_cliente", *[c for c in columns if c != "id_cliente"]] if columns else clientes.columns
    return clientes.select(*cols).distinct()


def hotel_rooms(hoteles: DataFrame, habitaciones: DataFrame | None = None,
                extra: tuple[str, ...] = ("nombre_hotel",)) -> DataFrame:
    """``(id_hotel, *extra, numero_habitacion)`` for each distinct element of a staff array.

    Staff ids double as room numbers. With ``habitaciones`` given, only existing
    rooms are kept and their category and rate are attached.
    """
    members = array_members(hoteles, ["id_hotel", *extra], "empleados", "numero_habitacion")
    if habitaciones is None:
        return members
    return members.join(habitaciones.select("numero_habitacion", "categoria", "tarifa_por_noche"),
                        "numero_habitacion")


def exact_mean(total, count):
    """Exact mean of a decimal sum, as a decimal with 20 fractional digits."""
    return F.col(total).cast("decimal(20,2)") / F.col(count).cast("decimal(20,0)")


#: DuckDB fragment: a date is valid only when written yyyy-MM-dd and real.
def duck_valid(column: str) -> str:
    return (f"(CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_strptime({column}, '%Y-%m-%d')::DATE END)")


#: DuckDB common table expressions: distinct bookings with parsed dates and nights.
BOOKINGS_CTE = f"""
WITH b AS (SELECT DISTINCT * FROM reservas),
s AS (SELECT *, {duck_valid('fecha_llegada')} AS llegada, {duck_valid('fecha_salida')} AS salida FROM b),
st AS (SELECT *, CAST(date_diff('day', llegada, salida) AS INTEGER) AS noches FROM s)
"""

#: DuckDB relation of hotel rooms: distinct (hotel, room number) from the staff arrays.
HOTEL_ROOMS_SQL = """
SELECT DISTINCT id_hotel, nombre_hotel, e AS numero_habitacion
FROM (SELECT id_hotel, nombre_hotel, unnest(empleados) AS e FROM hoteles) WHERE e IS NOT NULL
"""
