"""The warehouse tables as the topics deliver them: loading, comparing and keeping history.

Each target takes its columns from the records of one topic. Of each key the latest record
counts: greatest record time, then partition, then offset.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada import schemas
from posada.functions.decode import is_json_object, value_text
from posada.operators.quality import TOO_LONG
from posada.plans.messages import _DUCK_BOOKINGS, _DUCK_GUESTS, BOOKING_COLUMNS, GUEST_FIELDS, decode_bookings, decode_guests, decode_menu_dishes
from posada.plans.pipelines import WAREHOUSE_LIMITS
from posada.sources.lake import append_versions, latest_by_key, read_log
from posada.sources.staging import staged

#: Target table -> topic, decoder.
TARGETS = {"reservas": (schemas.TOPIC_BOOKINGS, decode_bookings), "clientes": (schemas.TOPIC_GUESTS, decode_guests),
           "menus": (schemas.TOPIC_MENUS, decode_menu_dishes), "platos": (schemas.TOPIC_MENUS, decode_menu_dishes)}
#: Where a row comes from; later versions of a key are greater.
RECORD = T.StructType([T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()),
                       T.StructField("offset", T.LongType())])
RECORD_ORDER = RECORD.fieldNames()


def received_rows(mensajes: DataFrame, name: str) -> DataFrame:
    """All rows that the topics bring for the table ``name``, those without a key included, with their record."""
    topic, decoder = TARGETS[name]
    return decoder(mensajes.where(F.col("topic") == topic)).select(*schemas.TABLES[name].fieldNames(), *RECORD_ORDER)


def latest_received(mensajes: DataFrame, name: str) -> DataFrame:
    """The latest received row of each key of the table ``name``."""
    key = schemas.KEYS[name]
    return latest_by_key(received_rows(mensajes, name).where(F.col(key).isNotNull()), [key], RECORD_ORDER)


def _versions(name: str) -> T.StructType:
    return T.StructType([*schemas.TABLES[name].fields, *RECORD.fields])


def received_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The table ``name`` as ``warehouse_from_topics`` keeps it, one row per key."""
    return latest_by_key(read_log(spark, f"{warehouse}/{name}", _versions(name)), [schemas.KEYS[name]], RECORD_ORDER).drop(*RECORD_ORDER)


def warehouse_from_topics(mensajes: DataFrame, warehouse: str) -> DataFrame:
    """Load the latest row of each key into the four tables below ``warehouse``.

    A latest row with a text longer than its column allows is rejected and written apart with the
    reason, and no older record takes its place. Malformed records are kept apart as they came.
    Only versions newer than the table's are appended, so loading the same records again changes
    no table. Returns ``tabla, filas_cargadas, filas_rechazadas, sin_clave``, the last being the
    number of records without a key, malformed ones included.
    """
    spark = mensajes.sparkSession
    topics = sorted({topic for topic, _ in TARGETS.values()})
    own = mensajes.where(F.col("topic").isin(topics))
    malformed = own.where(~is_json_object(value_text("value"))).dropDuplicates(["topic", "partition", "offset"])
    load = f"carga={uuid.uuid4().hex}"  # what a load keeps apart has a folder of its own
    malformed.write.parquet(f"{warehouse}/_malformados/{load}")
    counts = []
    for name in TARGETS:
        key, columns = schemas.KEYS[name], schemas.TABLES[name].fieldNames()
        too_long = reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in WAREHOUSE_LIMITS[name].items()], F.lit(False))
        checked = staged(latest_received(own, name).withColumn("motivo", F.when(too_long, F.lit(TOO_LONG))))
        held = latest_by_key(read_log(spark, f"{warehouse}/{name}", _versions(name)), [key], RECORD_ORDER)
        loaded = checked.where("motivo is null").drop("motivo")
        newer = loaded.alias("new").join(held.select(key, F.struct(*RECORD_ORDER).alias("_held")), key, "left").where(
            F.col("_held").isNull() | (F.struct(*RECORD_ORDER) > F.col("_held"))).select(*columns, *RECORD_ORDER)
        append_versions(staged(newer), f"{warehouse}/{name}", _versions(name))
        checked.where("motivo is not null").write.parquet(f"{warehouse}/_rechazadas/{name}/{load}")
        keyless = received_rows(own, name).where(F.col(key).isNull()).select("partition", "offset").distinct()
        counts.append(checked.agg(F.lit(name).alias("tabla"), F.count(F.when(F.col("motivo").isNull(), True)).alias("filas_cargadas"),
                                  F.count("motivo").alias("filas_rechazadas"), F.lit(keyless.count()).cast("long").alias("sin_clave")))
    return reduce(DataFrame.unionByName, counts)


def stale_warehouse_values(mensajes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Where the warehouse ``tables`` differ from the latest rows received: ``tabla, clave, columna, valor_almacen, valor_recibido``.

    A key that the table lacks gives one row without a column; otherwise every differing column gives
    one. NULL equals NULL and differs from all else. Keys that no topic brought aren't looked at.
    """
    parts = []
    for name, table in tables.items():
        key, fields = schemas.KEYS[name], schemas.TABLES[name].fields
        held = table.select(F.col(key), F.struct(*table.columns).alias("_held")).distinct()
        both = latest_received(mensajes, name).join(held, key, "left")
        values = [F.when(~F.col(f.name).eqNullSafe(F.col("_held")[f.name]), F.struct(
            F.lit(f.name).alias("columna"), F.col("_held")[f.name].cast("string").alias("valor_almacen"),
            F.col(f.name).cast("string").alias("valor_recibido"))) for f in fields if f.name != key]
        absent = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("columna", "valor_almacen", "valor_recibido")]))
        differing = F.when(F.col("_held").isNull(), absent).otherwise(F.array_compact(F.array(*values)))
        parts.append(both.select(F.lit(name).alias("tabla"), F.col(key).alias("clave"), F.inline(differing)))
    return reduce(DataFrame.unionByName, parts)


def guest_profile_history(mensajes: DataFrame) -> DataFrame:
    """Every version of each guest's profile with the time it was in force, from the guest topic.

    A guest's records are put in order; one whose profile equals the one before it, NULLs included,
    adds no version, so records delivered twice need no other care. ``hasta`` is the start of the
    guest's next version, NULL for the last.
    """
    profile = GUEST_FIELDS[1:]
    records = received_rows(mensajes, "clientes").where("id_cliente is not null")
    by_guest = Window.partitionBy("id_cliente").orderBy(*RECORD_ORDER)
    before = F.lag(F.struct(*profile)).over(by_guest)
    firsts = records.withColumn("_before", before).where(F.col("_before").isNull() | ~F.struct(*profile).eqNullSafe(F.col("_before")))
    return firsts.select("id_cliente", F.row_number().over(by_guest).alias("version"), *profile, F.col("timestamp").alias("desde"),
                         F.lead("timestamp").over(by_guest).alias("hasta"))


_LATEST_GUEST_VERSIONS = """SELECT *, lag(f) OVER w AS anterior FROM (
  SELECT *, {'n': nombre, 'd': direccion, 'p': preferencias_alimenticias} AS f FROM """ + _DUCK_GUESTS + """
  WHERE id_cliente IS NOT NULL) WINDOW w AS (PARTITION BY id_cliente ORDER BY recibido, "partition", "offset")"""
#: DuckDB reading of ``guest_profile_history``.
GUEST_PROFILE_HISTORY_SQL = f"""SELECT id_cliente, CAST(row_number() OVER w AS INTEGER) AS version, nombre, direccion,
  preferencias_alimenticias, recibido AS desde, lead(recibido) OVER w AS hasta
FROM ({_LATEST_GUEST_VERSIONS}) WHERE anterior IS NULL OR f IS DISTINCT FROM anterior
WINDOW w AS (PARTITION BY id_cliente ORDER BY recibido, "partition", "offset")"""


def bookings_with_profiles(mensajes: DataFrame) -> DataFrame:
    """Every booking record with the guest's profile that was in force when it arrived, since ``perfil_desde``.

    Profiles and bookings of a guest are put in one order by record time, a profile before a booking of the
    same instant, and each booking takes the last profile before it. So no booking is lost or
    multiplied, and a late profile counts from its own time. Bookings without a guest stay out of that order.
    """
    profile = F.struct(*GUEST_FIELDS[1:], F.col("timestamp").alias("perfil_desde")).alias("_perfil")
    bookings = received_rows(mensajes, "reservas").distinct()
    profiles = received_rows(mensajes, "clientes").where("id_cliente is not null").select("id_cliente", *RECORD_ORDER, profile, F.lit(0).alias("_kind"))
    in_order = Window.partitionBy("id_cliente").orderBy("timestamp", "_kind", "partition", "offset")
    known = bookings.where("id_cliente is not null").withColumn("_kind", F.lit(1)).unionByName(profiles, allowMissingColumns=True)
    found = known.withColumn("_perfil", F.last("_perfil", ignorenulls=True).over(in_order)).where("_kind = 1").drop("_kind")
    everyone = found.unionByName(bookings.where("id_cliente is null"), allowMissingColumns=True)
    return everyone.select(*BOOKING_COLUMNS, "_perfil.*")


BOOKINGS_WITH_PROFILES_SQL = f"""SELECT {", ".join(f'b."{c}"' for c in BOOKING_COLUMNS)}, nombre, direccion, preferencias_alimenticias, g.recibido
FROM {_DUCK_BOOKINGS} b LEFT JOIN {_DUCK_GUESTS} g ON g.id_cliente = b.id_cliente AND g.recibido <= b.recibido
QUALIFY row_number() OVER (PARTITION BY b."partition", b."offset" ORDER BY g.recibido DESC NULLS LAST, g."partition" DESC, g."offset" DESC) = 1"""
