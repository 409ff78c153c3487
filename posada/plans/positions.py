"""Vehicle position reports: coordinate checks, time buckets and per-vehicle state.

Reports are checked with plain column predicates, which Catalyst pushes
into the Parquet scan as far as they go. Buckets are UTC strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_FORMAT = "yyyy-MM-dd HH:00:00"
DAY_FORMAT = "yyyy-MM-dd"

#: Rejection reasons, in the order they are tested.
NULL_COORDINATE = "coordenada_nula"
OUT_OF_RANGE = "fuera_de_rango"
ORIGIN = "origen"


def in_range(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180], bounds included; NULL fails."""
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def not_origin(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Not the point (0, 0); a single zero coordinate passes."""
    return ~((F.col(lat) == 0) & (F.col(lon) == 0))


def valid_position(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Both checks; a NULL coordinate makes the whole predicate NULL, which drops the row."""
    return in_range(lat, lon) & not_origin(lat, lon)


def with_report_buckets(df: DataFrame, ts: str = "time_received") -> DataFrame:
    """Add ``report_hour`` and ``report_date`` strings (NULL time gives NULL buckets)."""
    return df.withColumns({"report_hour": F.date_format(ts, HOUR_FORMAT),
                           "report_date": F.date_format(ts, DAY_FORMAT)})


def clean_position_reports(posiciones: DataFrame) -> DataFrame:
    """Reports with valid coordinates, unchanged and repeats kept, plus hour and day buckets."""
    return with_report_buckets(posiciones.where(valid_position()))


CLEAN_POSITION_REPORTS_SQL = """
SELECT *, strftime(time_received AT TIME ZONE 'UTC', '%Y-%m-%d %H:00:00') AS report_hour,
       strftime(time_received AT TIME ZONE 'UTC', '%Y-%m-%d') AS report_date
FROM posiciones
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
"""


def invalid_position_reports(posiciones: DataFrame) -> DataFrame:
    """Distinct reports failing the checks, with the first reason that applies."""
    motivo = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit(NULL_COORDINATE))
               .when(~in_range(), F.lit(OUT_OF_RANGE))
               .when(~not_origin(), F.lit(ORIGIN)))
    return (posiciones.select("report_id", "vehicle_id", "time_received", "latitude", "longitude")
            .distinct()
            .withColumn("motivo", motivo)
            .where(F.col("motivo").isNotNull()))


INVALID_POSITION_REPORTS_SQL = """
SELECT DISTINCT report_id, vehicle_id, time_received, latitude, longitude,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'coordenada_nula'
       WHEN NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) THEN 'fuera_de_rango'
       WHEN latitude = 0 AND longitude = 0 THEN 'origen' END AS motivo
FROM posiciones
WHERE latitude IS NULL OR longitude IS NULL OR NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
   OR (latitude = 0 AND longitude = 0)
"""


def position_reports_by_hour(posiciones: DataFrame) -> DataFrame:
    """Per UTC hour: distinct valid reports and distinct vehicles reporting."""
    return (posiciones.where(valid_position())
            .select("report_id", "vehicle_id", F.date_format("time_received", HOUR_FORMAT).alias("report_hour"))
            .groupBy("report_hour")
            .agg(F.countDistinct("report_id").alias("informes"),
                 F.countDistinct("vehicle_id").alias("vehiculos")))


POSITION_REPORTS_BY_HOUR_SQL = """
SELECT strftime(time_received AT TIME ZONE 'UTC', '%Y-%m-%d %H:00:00') AS report_hour,
       count(DISTINCT report_id) AS informes, count(DISTINCT vehicle_id) AS vehiculos
FROM posiciones
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1
"""


def vehicle_last_position(posiciones: DataFrame) -> DataFrame:
    """Each vehicle's latest valid report (latest time, then highest report id).

    ``max_by`` over a struct is a partial aggregation: every task keeps one
    candidate per vehicle, so a vehicle with a huge share of the reports is
    reduced map-side instead of being sorted in one task.
    """
    latest = F.max_by(F.struct("report_id", "time_received", "latitude", "longitude"),
                      F.struct("time_received", "report_id"))
    return (posiciones.where(valid_position() & F.col("time_received").isNotNull()
                             & F.col("vehicle_id").isNotNull())
            .groupBy("vehicle_id").agg(latest.alias("_last"))
            .select("vehicle_id", "_last.*"))


VEHICLE_LAST_POSITION_SQL = """
SELECT vehicle_id, report_id, time_received, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY time_received DESC, report_id DESC) AS rn
  FROM posiciones
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
    AND time_received IS NOT NULL AND vehicle_id IS NOT NULL)
WHERE rn = 1
"""


#: Mean radius of the earth.
EARTH_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere between two points in degrees (haversine form, exact for near points too)."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def vehicle_trips(posiciones: DataFrame, longest_pause_hours: int = 8) -> DataFrame:
    """Trips of each vehicle: ``vehicle_id, inicio, fin, informes, km``.

    A trip ends where the next valid report comes more than ``longest_pause_hours`` later. Late reports
    take their place by time, and repeated ones count once. ``km`` adds up the great-circle distances
    between neighbouring reports.
    """
    reports = (posiciones.where(valid_position() & F.col("vehicle_id").isNotNull() & F.col("time_received").isNotNull())
               .select("vehicle_id", "time_received", "report_id", "latitude", "longitude").distinct())
    in_order = Window.partitionBy("vehicle_id").orderBy("time_received", "report_id")
    before = {name: F.lag(name).over(in_order) for name in ("time_received", "latitude", "longitude")}
    pause = F.unix_micros("time_received") - F.unix_micros(before["time_received"])
    steps = reports.select("vehicle_id", "time_received", "report_id",
                           F.coalesce(pause > longest_pause_hours * 3_600_000_000, F.lit(True)).alias("starts"),
                           great_circle_km(before["latitude"], before["longitude"], F.col("latitude"), F.col("longitude")).alias("km"))
    trips = steps.withColumn("trip", F.sum(F.col("starts").cast("long")).over(in_order))
    return (trips.groupBy("vehicle_id", "trip")
            .agg(F.min("time_received").alias("inicio"), F.max("time_received").alias("fin"), F.count(F.lit(1)).alias("informes"),
                 F.sum(F.when(F.col("starts"), 0.0).otherwise(F.col("km"))).alias("km")).drop("trip"))


#: Takes distances from the angle between two vectors, unlike the job.
VEHICLE_TRIPS_SQL = """
WITH r AS (SELECT DISTINCT vehicle_id, time_received AS t, report_id, radians(latitude) AS la, radians(longitude) AS lo FROM posiciones
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
             AND vehicle_id IS NOT NULL AND time_received IS NOT NULL),
v AS (SELECT *, cos(la) * cos(lo) AS x, cos(la) * sin(lo) AS y, sin(la) AS z FROM r),
s AS (SELECT *, lag(t) OVER w AS t0, sqrt((x - lag(x) OVER w)^2 + (y - lag(y) OVER w)^2 + (z - lag(z) OVER w)^2) AS chord
      FROM v WINDOW w AS (PARTITION BY vehicle_id ORDER BY t, report_id)),
g AS (SELECT *, t0 IS NULL OR t - t0 > INTERVAL 8 HOUR AS nuevo FROM s),
n AS (SELECT *, sum(nuevo::INT) OVER (PARTITION BY vehicle_id ORDER BY t, report_id) AS viaje FROM g)
SELECT vehicle_id, min(t), max(t), count(*), sum(CASE WHEN nuevo THEN 0 ELSE 2 * 6371 * asin(least(1, chord / 2)) END) FROM n GROUP BY vehicle_id, viaje
"""
