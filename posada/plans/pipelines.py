"""Batch pipelines: landing files in the lake, restaging datasets and loading the warehouse.

Every pipeline writes with an explicit mode (replace or append) and reads its
output back, so the returned DataFrame is what a later job will see. Checks
and counts are computed from a staged copy written once, never by running
the validation twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada import schemas
from posada.functions import valid_date
from posada.operators import key_and_length_checks
from posada.operators.quality import DUPLICATE_KEY, NULL_KEY, TOO_LONG
from posada.operators.profile import profile_elements, profile_texts
from posada.plans import business
from posada.plans.positions import clean_position_reports
from posada.sources.files import scan_csv_header, scan_csv_typed, scan_json_lines, sink_csv, sink_json
from posada.sources.json_arrays import scan_json_array
from posada.sources.lake import append_versions, drop_old_versions, latest_by_key, read_log

#: Text limits of the warehouse tables, in characters.
WAREHOUSE_LIMITS = {
    "clientes": {"nombre": 100, "direccion": 255, "preferencias_alimenticias": 255},
    "platos": {"nombre": 100, "ingredientes": 100, "alergenos": 100},
    "menus": {},
    "reservas": {"fecha_llegada": 100, "fecha_salida": 100, "tipo_habitacion": 100,
                 "preferencias_comida": 100},
}
STAFF_LIMITS = {
    "empleados": {"nombre": 255},
    "hoteles": {"nombre_hotel": 255, "direccion_hotel": 255},
}
#: When a row of a warehouse table was loaded.
LOADED_AT = T.StructField("cargado_en", T.TimestampType())
HOTEL_COLUMNS = ["id_hotel", "nombre_hotel", "direccion_hotel"]


def land_rooms_and_restaurants(habitaciones: DataFrame, restaurantes: DataFrame, lake: str) -> DataFrame:
    """Replace ``lake/habitaciones`` (headered CSV) and ``lake/restaurantes`` (JSON Lines).

    Returns ``(dataset, filas)`` counted on the landed folders read back.
    """
    spark = habitaciones.sparkSession
    rooms_path, restaurants_path = f"{lake}/habitaciones", f"{lake}/restaurantes"
    sink_csv(habitaciones, rooms_path)
    sink_json(restaurantes, restaurants_path)
    rooms = scan_csv_typed(spark, rooms_path, habitaciones.schema, header=True)
    restaurants = scan_json_lines(spark, restaurants_path, restaurantes.schema)
    return (rooms.agg(F.lit("habitaciones").alias("dataset"), F.count(F.lit(1)).alias("filas"))
            .unionByName(restaurants.agg(F.lit("restaurantes").alias("dataset"),
                                         F.count(F.lit(1)).alias("filas"))))


def source_file_schemas(spark: SparkSession, csv_files: dict[str, str], json_files: dict[str, str]) -> DataFrame:
    """Type and fill of every column of headered CSV files and JSON array files, by dataset name and path.

    Returns ``dataset, columna, tipo, filas, vacios, distintos`` (see ``profile_texts``).
    """
    profiles = [profile_texts(scan_csv_header(spark, path)).select(F.lit(name).alias("dataset"), "*") for name, path in csv_files.items()]
    profiles += [profile_elements(scan_json_array(spark, path)).select(F.lit(name).alias("dataset"), "*") for name, path in json_files.items()]
    return reduce(DataFrame.unionByName, profiles)


def restage_csv(df: DataFrame, target: str) -> DataFrame:
    """Replace ``target`` with ``df`` as headered CSV and return it read back, every column as text."""
    sink_csv(df, target)
    return scan_csv_header(df.sparkSession, target, columns=df.columns)


def land_bookings_partitioned(reservas: DataFrame, target: str,
                              max_records_per_file: int = 1_000_000) -> DataFrame:
    """Replace ``target`` with the distinct bookings, one folder per arrival year and month.

    Bookings without a valid arrival land in the NULL partition. Months are gathered before the
    write, a large one over several tasks, so the number of files follows from the data.
    """
    arrival = valid_date("fecha_llegada")
    landed = (reservas.distinct()
              .withColumns({"anio": F.year(arrival), "mes": F.month(arrival)})
              .hint("rebalance", "anio", "mes").sortWithinPartitions("anio", "mes"))
    (landed.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("anio", "mes").parquet(target))
    schema = T.StructType([*schemas.RESERVAS.fields, T.StructField("anio", T.IntegerType()),
                           T.StructField("mes", T.IntegerType())])
    return reservas.sparkSession.read.schema(schema).parquet(target)


def append_position_reports(posiciones: DataFrame, table: str) -> DataFrame:
    """Append the cleaned reports of this input to ``table``; return the appended rows read back."""
    clean_position_reports(posiciones).write.mode("append").parquet(table)
    return posiciones.sparkSession.read.parquet(table)


def _stage_checks(df: DataFrame, key: str, limits: dict[str, int], staging: str) -> DataFrame:
    key_and_length_checks(df, key, limits).write.parquet(staging)
    return df.sparkSession.read.parquet(staging)


def _load_tables(spark: SparkSession, inputs: dict[str, DataFrame], limits: dict[str, dict[str, int]],
                 table_schemas: dict[str, T.StructType], warehouse: str) -> DataFrame:
    counts = []
    load = uuid.uuid4().hex  # every load stages and rejects into folders of its own
    for name, df in inputs.items():
        key = schemas.KEYS[name]
        checked = _stage_checks(df, key, limits[name], f"{warehouse}/_staging/{name}/carga={load}")
        (checked.where(F.col("motivo").isNotNull())
         .write.parquet(f"{warehouse}/_rechazadas/{name}/carga={load}"))
        append_versions(checked.where(F.col("motivo").isNull()).withColumn(LOADED_AT.name, F.current_timestamp()),
                        f"{warehouse}/{name}", T.StructType([*table_schemas[name].fields, LOADED_AT]))
        counts.append(checked.agg(F.lit(name).alias("tabla"),
                                  F.count(F.when(F.col("motivo").isNull(), True)).alias("filas_cargadas"),
                                  F.count("motivo").alias("filas_rechazadas")))
    return reduce(DataFrame.unionByName, counts)


def warehouse_table(spark: SparkSession, warehouse: str, name: str, schema: T.StructType) -> DataFrame:
    """The loaded table ``name``: for each key the row of the last load that brought it."""
    versions = read_log(spark, f"{warehouse}/{name}", T.StructType([*schema.fields, LOADED_AT]))
    return latest_by_key(versions, [schemas.KEYS[name]], [LOADED_AT.name]).drop(LOADED_AT.name)


def shorten_warehouse_table(spark: SparkSession, warehouse: str, name: str, schema: T.StructType) -> int:
    """Drop the superseded row versions of the loaded table ``name``; return its number of files."""
    versions = T.StructType([*schema.fields, LOADED_AT])
    return drop_old_versions(spark, f"{warehouse}/{name}", versions, [schemas.KEYS[name]], [LOADED_AT.name])


def load_warehouse(clientes: DataFrame, platos: DataFrame, menus: DataFrame, reservas: DataFrame,
                   warehouse: str) -> DataFrame:
    """Validate and upsert guests, dishes, menus and bookings; return loaded and rejected counts."""
    inputs = {"clientes": clientes, "platos": platos, "menus": menus, "reservas": reservas}
    return _load_tables(clientes.sparkSession, inputs, WAREHOUSE_LIMITS,
                        {name: schemas.TABLES[name] for name in inputs}, warehouse)


def load_staff_and_hotels(empleados: DataFrame, hoteles: DataFrame, warehouse: str) -> DataFrame:
    """Validate and upsert staff and the three scalar hotel columns; return the counts."""
    hotel_schema = T.StructType([f for f in schemas.HOTELES.fields if f.name in HOTEL_COLUMNS])
    inputs = {"empleados": empleados, "hoteles": hoteles.select(*HOTEL_COLUMNS)}
    return _load_tables(empleados.sparkSession, inputs, STAFF_LIMITS,
                        {"empleados": schemas.EMPLEADOS, "hoteles": hotel_schema}, warehouse)


def warehouse_constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rule violations in the landed tables, before loading: one row per (tabla, regla, columna, clave).

    Rules, each checked on its own over the distinct rows: ``clave_nula`` (the
    key is NULL; ``clave`` is NULL), ``clave_repetida`` (two or more different
    rows share the key) and ``longitud`` (a text value longer than its column
    allows; ``columna`` names the column). ``filas`` counts the distinct rows
    concerned. Every rule is one aggregation over the distinct rows, so a key
    holding many rows is combined map-side.
    """
    parts = []
    for name, df in tables.items():
        key = schemas.KEYS[name]
        rows = df.distinct()
        per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("filas"))
        parts.append(per_key.where(F.col(key).isNull())
                     .select(F.lit(name).alias("tabla"), F.lit(NULL_KEY).alias("regla"),
                             F.lit(None).cast("string").alias("columna"), F.col(key).alias("clave"), "filas"))
        parts.append(per_key.where(F.col(key).isNotNull() & (F.col("filas") > 1))
                     .select(F.lit(name).alias("tabla"), F.lit(DUPLICATE_KEY).alias("regla"),
                             F.lit(None).cast("string").alias("columna"), F.col(key).alias("clave"), "filas"))
        limits = WAREHOUSE_LIMITS.get(name) or STAFF_LIMITS.get(name) or {}
        if limits:
            long_columns = F.filter(F.array(*[F.when(F.length(c) > n, F.lit(c)) for c, n in limits.items()]),
                                    lambda c: c.isNotNull())
            parts.append(rows.select(F.col(key).alias("clave"), F.explode(long_columns).alias("columna"))
                         .groupBy("columna", "clave").agg(F.count(F.lit(1)).alias("filas"))
                         .select(F.lit(name).alias("tabla"), F.lit(TOO_LONG).alias("regla"),
                                 "columna", "clave", "filas"))
    return reduce(DataFrame.unionByName, parts)


def _constraint_sql(table: str, key: str, limits: dict[str, int]) -> str:
    rows = f"(SELECT DISTINCT * FROM {table})"
    parts = [f"SELECT '{table}' AS tabla, 'clave_nula' AS regla, NULL AS columna, NULL::BIGINT AS clave, "
             f"count(*) AS filas FROM {rows} WHERE {key} IS NULL HAVING count(*) > 0",
             f"SELECT '{table}', 'clave_repetida', NULL, {key}, count(*) FROM {rows} WHERE {key} IS NOT NULL "
             f"GROUP BY {key} HAVING count(*) > 1"]
    parts += [f"SELECT '{table}', 'longitud', '{column}', {key}, count(*) FROM {rows} "
              f"WHERE length({column}) > {limit} GROUP BY {key}" for column, limit in limits.items()]
    return "\nUNION ALL\n".join(parts)


#: DuckDB reading of ``warehouse_constraint_violations`` over the four landed tables.
WAREHOUSE_CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _constraint_sql(name, schemas.KEYS[name], WAREHOUSE_LIMITS[name])
    for name in ("clientes", "platos", "menus", "reservas"))


def distinct_guest_documents(clientes: DataFrame) -> DataFrame:
    """One row per guest: appended copies of a document are identical, so any copy serves."""
    return clientes.select(*schemas.CLIENTES.fieldNames()).distinct()


DISTINCT_GUEST_DOCUMENTS_SQL = "SELECT DISTINCT id_cliente, nombre, direccion, preferencias_alimenticias FROM clientes"

#: The thirteen business questions of the report, in their presentation order.
REPORT_QUESTIONS = [
    ("dietary_preference_counts", lambda t: business.dietary_preference_counts(t["clientes"])),
    ("top_restaurant_by_menu_price",
     lambda t: business.top_restaurant_by_menu_price(t["menus"], t["restaurantes"])),
    ("menu_availability_by_restaurant",
     lambda t: business.menu_availability_by_restaurant(t["menus"], t["restaurantes"])),
    ("avg_stay_by_hotel", lambda t: business.avg_stay_by_hotel(t["reservas"], t["hoteles"])),
    ("peak_booking_months", lambda t: business.peak_booking_months(t["reservas"])),
    ("estimated_revenue_by_hotel",
     lambda t: business.estimated_revenue_by_hotel(t["reservas"], t["habitaciones"], t["hoteles"])),
    ("dish_popularity", lambda t: business.dish_popularity(t["platos"], t["relaciones"])),
    ("ingredient_frequency", lambda t: business.ingredient_frequency(t["platos"])),
    ("allergen_frequency", lambda t: business.allergen_frequency(t["platos"])),
    ("preferences_by_month", lambda t: business.preferences_by_month(t["reservas"], t["clientes"])),
    ("preferences_by_restaurant",
     lambda t: business.preferences_by_restaurant(t["reservas"], t["clientes"], t["restaurantes"])),
    ("menu_availability_discrepancies",
     lambda t: business.menu_availability_discrepancies(t["menus"], t["relaciones"])),
    ("room_rates_by_hotel", lambda t: business.room_rates_by_hotel(t["habitaciones"], t["hoteles"])),
]


def business_report(tables: dict[str, DataFrame], output: str, show_rows: int = 0) -> DataFrame:
    """Answer the thirteen questions, store each under ``output/<question>`` and list them.

    ``output`` must be a new folder; existing answers are never replaced.

    The distinct bookings and guests are staged once under ``output/_staging``
    and shared by every question, so the large tables are deduplicated once
    instead of thirteen times. With ``show_rows`` each answer is also printed.
    Returns ``(pregunta, filas)`` counted on the stored answers.
    """
    spark = next(iter(tables.values())).sparkSession
    staged = dict(tables)
    for name in ("reservas", "clientes"):
        tables[name].distinct().write.parquet(f"{output}/_staging/{name}")
        staged[name] = spark.read.parquet(f"{output}/_staging/{name}")
    listing = []
    for name, question in REPORT_QUESTIONS:
        answer = question(staged)
        answer.write.parquet(f"{output}/{name}")
        stored = spark.read.parquet(f"{output}/{name}")
        if show_rows:
            stored.show(show_rows, truncate=False)
        listing.append(stored.agg(F.lit(name).alias("pregunta"), F.count(F.lit(1)).alias("filas")))
    return reduce(DataFrame.unionByName, listing)
