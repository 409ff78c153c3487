"""Topic records: decoding per topic, delivery checks and sales questions.

A topic record is identified by (topic, partition, offset); a record
delivered twice is the same record. Decoding is a pure projection, so the
same functions serve the batch questions here and the streaming ingest jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.functions.decode import (INTEGER_KINDS, TEXT_KINDS, as_flag, as_int, as_long, as_money, as_money_two_decimals,
                                     field_text, instant_of_millis, is_json_object, parsed_object, value_text)
from posada.schemas import TOPIC_BOOKINGS, TOPIC_GUESTS, TOPIC_MENUS, TOPIC_SALES

BOOKING_FIELDS = ["id_reserva", "id_cliente", "fecha_llegada", "fecha_salida", "tipo_habitacion",
                  "preferencias_comida", "id_habitacion", "id_restaurante"]
GUEST_FIELDS = ["id_cliente", "nombre", "direccion", "preferencias_alimenticias"]
MENU_DISH_FIELDS = ["id_menu", "precio", "disponibilidad", "id_restaurante", "id_plato", "nombre",
                    "ingredientes", "alergenos"]
SALE_FIELDS = ["timestamp", "store_id", "product_id", "quantity_sold", "revenue"]

_BOOKING_LONGS = {"id_reserva", "id_cliente", "id_habitacion", "id_restaurante"}

MOTIVO_NULL = "nulo"
MOTIVO_INVALID = "json_invalido"


def _decoded(records: DataFrame, names: list[str], typed, record_time: str = "timestamp",
             kinds: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Parse each value once, then expose the typed fields as columns.

    ``typed`` turns the texts of the fields ``names`` into columns; ``kinds`` names the JSON kinds
    that a field takes. The fields come out of a generator (``inline`` of a one-element array), so
    a later filter on a decoded field stays above it: Catalyst cannot push such a filter under
    the parse, which would otherwise be copied into the filter and run twice for every record.
    """
    parsed = records.select(F.col("partition"), F.col("offset"), F.col("timestamp").alias(record_time),
                            parsed_object(value_text("value")).alias("_v"))
    texts = F.struct(*[field_text("_v", name, (kinds or {}).get(name, ())).alias(name) for name in names])
    return (parsed.select("partition", "offset", record_time, texts.alias("_t"))
            .select("partition", "offset", record_time, F.inline(F.array(F.struct(*typed(F.col("_t")))))))


def decode_bookings(records: DataFrame) -> DataFrame:
    """Booking records as typed rows with their partition, offset and record time."""
    kinds = {n: INTEGER_KINDS if n in _BOOKING_LONGS else TEXT_KINDS for n in BOOKING_FIELDS}
    return _decoded(records, BOOKING_FIELDS, lambda v: [
        (as_long(v[n]) if n in _BOOKING_LONGS else v[n]).alias(n) for n in BOOKING_FIELDS], kinds=kinds)


def decode_guests(records: DataFrame) -> DataFrame:
    kinds = {"id_cliente": INTEGER_KINDS, **dict.fromkeys(GUEST_FIELDS[1:], TEXT_KINDS)}
    return _decoded(records, GUEST_FIELDS, lambda v: [
        as_long(v["id_cliente"]).alias("id_cliente"), *[v[n].alias(n) for n in GUEST_FIELDS[1:]]], kinds=kinds)


def decode_menu_dishes(records: DataFrame) -> DataFrame:
    """Menu-dish records; the catalogue export may write its texts as numbers, which keep their digits."""
    return _decoded(records, MENU_DISH_FIELDS, lambda v: [
        as_long(v["id_menu"]).alias("id_menu"), as_money_two_decimals(v["precio"]).alias("precio"),
        as_flag(v["disponibilidad"]).alias("disponibilidad"),
        as_long(v["id_restaurante"]).alias("id_restaurante"), as_long(v["id_plato"]).alias("id_plato"),
        v["nombre"].alias("nombre"), v["ingredientes"].alias("ingredientes"), v["alergenos"].alias("alergenos")],
        kinds=dict.fromkeys(["id_menu", "id_restaurante", "id_plato"], INTEGER_KINDS))


def decode_sales(records: DataFrame) -> DataFrame:
    """Sale records; the record time is kept as ``recibido``, ``timestamp`` is the sale's epoch ms.

    ``event_time`` is NULL where that number is no instant between the years 1 and 9999.
    """
    def typed(v):
        millis = as_long(v["timestamp"])
        return [millis.alias("timestamp"), instant_of_millis(millis).alias("event_time"),
                as_long(v["store_id"]).alias("store_id"), v["product_id"].alias("product_id"),
                as_int(v["quantity_sold"]).alias("quantity_sold"), as_money(v["revenue"]).alias("revenue")]
    return _decoded(records, SALE_FIELDS, typed, record_time="recibido",
                    kinds=dict.fromkeys(["timestamp", "store_id", "quantity_sold"], INTEGER_KINDS))


def topic_records(mensajes: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, each (partition, offset) once (redeliveries are identical rows)."""
    return mensajes.where(F.col("topic") == topic).distinct()


BOOKING_COLUMNS = ["partition", "offset", *BOOKING_FIELDS]
GUEST_COLUMNS = ["partition", "offset", *GUEST_FIELDS]
MENU_DISH_COLUMNS = ["partition", "offset", *MENU_DISH_FIELDS]
SALE_COLUMNS = ["partition", "offset", "timestamp", "event_time", "store_id", "product_id",
                "quantity_sold", "revenue"]


def _from_topic(mensajes: DataFrame, topic: str, decoder) -> DataFrame:
    """Decoded records of one topic, each (partition, offset) once.

    Redelivered records are identical rows, so they decode to identical rows;
    deduplicating after decoding shuffles the typed fields instead of the raw
    record bytes.
    """
    return decoder(mensajes.where(F.col("topic") == topic)).distinct()


def bookings_from_topic(mensajes: DataFrame) -> DataFrame:
    return _from_topic(mensajes, TOPIC_BOOKINGS, decode_bookings).select(*BOOKING_COLUMNS)


def guests_from_topic(mensajes: DataFrame) -> DataFrame:
    return _from_topic(mensajes, TOPIC_GUESTS, decode_guests).select(*GUEST_COLUMNS)


def menu_dishes_from_topic(mensajes: DataFrame) -> DataFrame:
    return _from_topic(mensajes, TOPIC_MENUS, decode_menu_dishes).select(*MENU_DISH_COLUMNS)


def sales_from_topic(mensajes: DataFrame) -> DataFrame:
    """Decoded sales with the record time kept as ``recibido``."""
    return _from_topic(mensajes, TOPIC_SALES, decode_sales)


def message_replays(mensajes: DataFrame) -> DataFrame:
    """Records delivered more than once, with the number of deliveries."""
    return (mensajes.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("entregas"))
            .where(F.col("entregas") > 1))


MESSAGE_REPLAYS_SQL = """
SELECT topic, "partition", "offset", count(*) AS entregas FROM mensajes GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def malformed_messages(mensajes: DataFrame) -> DataFrame:
    """Records whose value is NULL or not valid UTF-8 text holding one JSON object."""
    records = mensajes.select("topic", "partition", "offset", "value").distinct()
    raw = F.col("value").cast("string")
    motivo = (F.when(F.col("value").isNull(), F.lit(MOTIVO_NULL))
               .when(~is_json_object(value_text("value")), F.lit(MOTIVO_INVALID)))
    return (records.withColumn("motivo", motivo).where(F.col("motivo").isNotNull())
            .select("topic", "partition", "offset", "motivo", F.make_valid_utf8(raw).alias("valor")))


def late_sales(mensajes: DataFrame, max_delay_seconds: int = 600) -> DataFrame:
    """Sales whose record reached the topic more than ``max_delay_seconds`` after the sale."""
    sales = sales_from_topic(mensajes).where(F.col("event_time").isNotNull())
    delay = F.floor((F.unix_micros("recibido") - F.unix_micros("event_time")) / F.lit(1_000_000))
    return (sales.select("partition", "offset", "store_id", "event_time", "recibido",
                         delay.cast("long").alias("retraso_segundos"))
            .where(F.col("retraso_segundos") > max_delay_seconds))


def sales_by_store(mensajes: DataFrame) -> DataFrame:
    """Per store: sales, units, exact revenue, distinct products and first and last sale time.

    Aggregated per (store, product) first, then per store: the distinct
    product count needs no row expansion, and a store with a large share of
    the sales is spread over its products in the first shuffle.
    """
    per_product = (sales_from_topic(mensajes).where(F.col("store_id").isNotNull())
                   .groupBy("store_id", "product_id")
                   .agg(F.count(F.lit(1)).alias("_ventas"), F.sum("quantity_sold").alias("_unidades"),
                        F.sum("revenue").alias("_ingresos"),
                        F.min("event_time").alias("_primera"), F.max("event_time").alias("_ultima")))
    return (per_product.groupBy("store_id")
            .agg(F.sum("_ventas").alias("ventas"), F.sum("_unidades").alias("unidades"),
                 F.sum("_ingresos").cast("decimal(20,2)").alias("ingresos"),
                 F.count("product_id").alias("productos"),
                 F.min("_primera").alias("primera"), F.max("_ultima").alias("ultima")))


def top_stores_by_revenue(mensajes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with the highest exact revenue (ties: lower store id), numbered 1..k."""
    totals = (sales_from_topic(mensajes).where(F.col("store_id").isNotNull())
              .groupBy("store_id").agg(F.sum("revenue").cast("decimal(20,2)").alias("ingresos")))
    top = totals.orderBy(F.desc_nulls_last("ingresos"), F.asc("store_id")).limit(k)
    order = Window.orderBy(F.desc_nulls_last("ingresos"), F.asc("store_id"))
    return top.select(F.row_number().over(order).cast("int").alias("puesto"), "store_id", "ingresos")


def approx_distinct_products_by_store(mensajes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact sales and an HLL-sketch estimate of distinct products per store and UTC day."""
    sales = sales_from_topic(mensajes).where(
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_time").isNotNull())
    return (sales.groupBy("store_id", F.to_date("event_time").alias("dia"))
            .agg(F.count(F.lit(1)).alias("ventas"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k)).alias("productos")))


def topic_partition_summary(mensajes: DataFrame) -> DataFrame:
    """Per topic partition: records, surplus deliveries, offset and time range, malformed records."""
    per_record = (mensajes.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_entregas"), F.min("timestamp").alias("_desde"),
                       F.max("timestamp").alias("_hasta"),
                       F.max(F.when(~is_json_object(value_text("value")), 1).otherwise(0)).alias("_malo")))
    return (per_record.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("registros"),
                 (F.sum("_entregas") - F.count(F.lit(1))).alias("repetidos"),
                 F.min("offset").alias("primer_offset"), F.max("offset").alias("ultimo_offset"),
                 F.min("_desde").alias("desde"), F.max("_hasta").alias("hasta"),
                 F.sum("_malo").cast("long").alias("malformados")))


def guest_preference_changes(mensajes: DataFrame) -> DataFrame:
    """Changes of dietary preference between consecutive profile records of the same guest.

    Records of the guest topic are decoded, taken once per (partition, offset),
    and ordered per guest by record time, partition and offset. Every record
    whose preference differs from the previous record's (compared exactly, NULL
    included as a value) is a change. One row per (anterior, nueva) with
    ``cambios``, the number of changes, and ``huespedes``, the guests concerned.
    The window runs per guest and only looks one record back.
    """
    profiles = (_from_topic(mensajes, TOPIC_GUESTS, decode_guests)
                .where(F.col("id_cliente").isNotNull()))
    order = Window.partitionBy("id_cliente").orderBy("timestamp", "partition", "offset")
    steps = profiles.select("id_cliente", F.lag("preferencias_alimenticias").over(order).alias("anterior"),
                         F.col("preferencias_alimenticias").alias("nueva"),
                         (F.row_number().over(order) > 1).alias("_tiene_anterior"))
    changes = steps.where(F.col("_tiene_anterior") & ~F.col("anterior").eqNullSafe(F.col("nueva")))
    return (changes.groupBy("anterior", "nueva", "id_cliente").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("anterior", "nueva")
            .agg(F.sum("_n").alias("cambios"), F.count(F.lit(1)).alias("huespedes")))


#: DuckDB reading of ``topic_partition_summary``.
TOPIC_PARTITION_SUMMARY_SQL = """
WITH r AS (SELECT topic, "partition", "offset", count(*) AS entregas, min("timestamp") AS desde,
                  max("timestamp") AS hasta,
                  max(CASE WHEN json_valid(try(decode(value)))
                           THEN CASE WHEN json_type(try(decode(value))) = 'OBJECT' THEN 0 ELSE 1 END
                           ELSE 1 END) AS malo
           FROM mensajes GROUP BY 1, 2, 3)
SELECT topic, "partition", count(*) AS registros, sum(entregas) - count(*) AS repetidos,
       min("offset") AS primer_offset, max("offset") AS ultimo_offset, min(desde) AS desde, max(hasta) AS hasta,
       sum(malo) AS malformados
FROM r GROUP BY 1, 2
"""


def _duck_field(name: str, kind: str) -> str:
    text = f"json_extract_string(_j, '$.{name}')"
    if kind == "text":
        return f"{text} AS {name}"
    if kind in ("long", "int"):
        target = "BIGINT" if kind == "long" else "INTEGER"
        return (f"(CASE WHEN regexp_full_match({text}, '\\s*[+-]?\\d+\\s*') "
                f"THEN TRY_CAST(trim({text}) AS {target}) END) AS {name}")
    if kind == "money":
        return f"TRY_CAST(trim({text}) AS DECIMAL(10,2)) AS {name}"
    if kind == "money2":
        return (f"(CASE WHEN regexp_full_match({text}, '\\s*[+-]?\\d+(\\.\\d{{1,2}})?\\s*') "
                f"THEN TRY_CAST(trim({text}) AS DECIMAL(10,2)) END) AS {name}")
    if kind == "flag":
        return f"(CASE {text} WHEN 'True' THEN true WHEN 'False' THEN false END) AS {name}"
    raise ValueError(kind)


def _duck_topic(topic: str, fields: list[tuple[str, str]]) -> str:
    """DuckDB relation of the decoded records of ``topic``, each (partition, offset) once."""
    decoded = ", ".join(_duck_field(n, k) for n, k in fields)
    return f"""(SELECT DISTINCT "partition", "offset", "timestamp" AS recibido, {decoded} FROM (
      SELECT *, CASE WHEN json_valid(_raw) THEN CASE WHEN json_type(_raw) = 'OBJECT' THEN _raw END END AS _j FROM (
        SELECT *, try(decode(value)) AS _raw FROM mensajes WHERE topic = '{topic}')))"""


_DUCK_BOOKINGS = _duck_topic(TOPIC_BOOKINGS, [(n, "long" if n in _BOOKING_LONGS else "text")
                                              for n in BOOKING_FIELDS])
_DUCK_GUESTS = _duck_topic(TOPIC_GUESTS, [("id_cliente", "long")] + [(n, "text") for n in GUEST_FIELDS[1:]])
_DUCK_MENUS = _duck_topic(TOPIC_MENUS, [("id_menu", "long"), ("precio", "money2"), ("disponibilidad", "flag"),
                                        ("id_restaurante", "long"), ("id_plato", "long"), ("nombre", "text"),
                                        ("ingredientes", "text"), ("alergenos", "text")])
_DUCK_SALES = f"""(SELECT *, make_timestamp("timestamp" * 1000) AS event_time FROM {_duck_topic(
    TOPIC_SALES, [("timestamp", "long"), ("store_id", "long"), ("product_id", "text"), ("quantity_sold", "int"),
                  ("revenue", "money")])})"""

#: DuckDB readings of the topic questions (records decoded as the ingest jobs decode them).
INGEST_BOOKING_STREAM_SQL = f'SELECT "partition", "offset", {", ".join(BOOKING_FIELDS)} FROM {_DUCK_BOOKINGS}'
INGEST_GUEST_STREAM_SQL = f'SELECT "partition", "offset", {", ".join(GUEST_FIELDS)} FROM {_DUCK_GUESTS}'
INGEST_MENU_DISH_STREAM_SQL = f'SELECT "partition", "offset", {", ".join(MENU_DISH_FIELDS)} FROM {_DUCK_MENUS}'
INGEST_SALES_STREAM_SQL = f"""SELECT "partition", "offset", "timestamp", event_time, store_id, product_id,
quantity_sold, revenue FROM {_DUCK_SALES}"""
SALES_BY_STORE_SQL = f"""SELECT store_id, count(*) AS ventas, sum(quantity_sold) AS unidades,
sum(revenue)::DECIMAL(20,2) AS ingresos, count(DISTINCT product_id) AS productos, min(event_time) AS primera,
max(event_time) AS ultima FROM {_DUCK_SALES} WHERE store_id IS NOT NULL GROUP BY store_id"""
TOP_STORES_BY_REVENUE_SQL = f"""SELECT CAST(puesto AS INTEGER) AS puesto, store_id, ingresos FROM (
  SELECT store_id, ingresos, row_number() OVER (ORDER BY ingresos DESC NULLS LAST, store_id) AS puesto FROM (
    SELECT store_id, sum(revenue)::DECIMAL(20,2) AS ingresos FROM {_DUCK_SALES}
    WHERE store_id IS NOT NULL GROUP BY store_id)) WHERE puesto <= 10"""
LATE_SALES_SQL = f"""SELECT "partition", "offset", store_id, event_time, recibido,
  (epoch_us(recibido) - "timestamp" * 1000) // 1000000 AS retraso_segundos
FROM {_DUCK_SALES} WHERE event_time IS NOT NULL AND (epoch_us(recibido) - "timestamp" * 1000) // 1000000 > 600"""
SALES_PER_STORE_HOUR_SQL = f"""SELECT store_id, date_trunc('hour', event_time) AS hora, count(*) AS ventas,
  sum(quantity_sold) AS unidades, sum(revenue)::DECIMAL(20,2) AS ingresos
FROM {_DUCK_SALES} WHERE event_time IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2"""
GUEST_LATEST_PROFILE_SQL = f"""SELECT id_cliente, nombre, direccion, preferencias_alimenticias, recibido AS actualizado
FROM (SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY recibido DESC, "partition" DESC, "offset" DESC) AS rn
      FROM {_DUCK_GUESTS} WHERE id_cliente IS NOT NULL) WHERE rn = 1"""
UPSERT_BOOKING_STREAM_SQL = f"""SELECT {", ".join(BOOKING_FIELDS)}, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY id_reserva ORDER BY recibido DESC, "partition" DESC, "offset" DESC) AS rn
      FROM {_DUCK_BOOKINGS} WHERE id_reserva IS NOT NULL) WHERE rn = 1"""
