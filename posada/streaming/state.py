"""Keyed tables kept up to date from topic streams.

Each micro-batch is reduced to one row per key (the latest record by
record time, partition and offset) and appended to a lake table of row
versions, so replaying a batch after a failure leaves the table's content
unchanged, and a restart resumes from the checkpointed offsets. Monthly booking
counts are recomputed from that table after every batch. Sales are landed by
day, and the store-hours that a batch touches are summed again from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from posada.functions import month_start, valid_date
from posada.plans import messages
from posada.schemas import TOPIC_BOOKINGS, TOPIC_GUESTS, TOPIC_SALES
from posada.sources.lake import append_versions, latest_by_key, read_log
from posada.sources.topics import read_topic_stream
from posada.streaming.ingest import TopicSource

RECORD_ORDER = ["actualizado", "partition", "offset"]

BOOKING_STATE = T.StructType([
    T.StructField("id_reserva", T.LongType()), T.StructField("id_cliente", T.LongType()),
    T.StructField("fecha_llegada", T.StringType()), T.StructField("fecha_salida", T.StringType()),
    T.StructField("tipo_habitacion", T.StringType()), T.StructField("preferencias_comida", T.StringType()),
    T.StructField("id_habitacion", T.LongType()), T.StructField("id_restaurante", T.LongType()),
    T.StructField("actualizado", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])
GUEST_STATE = T.StructType([
    T.StructField("id_cliente", T.LongType()), T.StructField("nombre", T.StringType()),
    T.StructField("direccion", T.StringType()), T.StructField("preferencias_alimenticias", T.StringType()),
    T.StructField("actualizado", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])
MONTH_COUNTS = T.StructType([T.StructField("mes", T.DateType()), T.StructField("numero_reservas", T.LongType())])
HOURLY_SALES = T.StructType([
    T.StructField("store_id", T.LongType()), T.StructField("hora", T.TimestampType()),
    T.StructField("ventas", T.LongType()), T.StructField("unidades", T.LongType()),
    T.StructField("ingresos", T.DecimalType(20, 2)),
])
#: Sales as landed; ``dia`` counts days from 1970-01-01.
LANDED_SALES = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("store_id", T.LongType()), T.StructField("hora", T.TimestampType()),
    T.StructField("quantity_sold", T.IntegerType()), T.StructField("revenue", T.DecimalType(10, 2)),
    T.StructField("dia", T.IntegerType()),
])
_HOUR, _DAY = 3_600_000, 86_400_000  # milliseconds

_DECODE = {TOPIC_BOOKINGS: (messages.decode_bookings, "id_reserva", BOOKING_STATE),
           TOPIC_GUESTS: (messages.decode_guests, "id_cliente", GUEST_STATE)}


def _records(spark: SparkSession, source: TopicSource, topic: str) -> DataFrame:
    return read_topic_stream(spark, [topic], servers=source.servers, folder=source.folder,
                             file_glob=source.file_glob, max_files_per_trigger=source.max_files_per_trigger,
                             max_offsets_per_trigger=source.max_offsets_per_trigger)


def monthly_counts(bookings: DataFrame) -> DataFrame:
    """Distinct bookings per arrival month of the latest version of each booking."""
    return (bookings.groupBy(month_start(valid_date("fecha_llegada")).alias("mes"))
            .agg(F.count(F.lit(1)).alias("numero_reservas")))


def latest_records(spark: SparkSession, table: str, topic: str) -> DataFrame:
    """The latest record of each key in a table that ``keep_latest`` maintains."""
    _, key, schema = _DECODE[topic]
    return latest_by_key(read_log(spark, table, schema), [key], RECORD_ORDER)


def keep_latest(spark: SparkSession, source: TopicSource, topic: str, table: str, checkpoint: str,
                after_merge: Callable[[], None] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Maintain ``table`` with the latest record of each key received on ``topic``.

    ``after_merge()`` runs after each batch, e.g. to rewrite a result derived from the table.
    """
    decoder, key, schema = _DECODE[topic]

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = decoder(batch).withColumnRenamed("timestamp", "actualizado").where(F.col(key).isNotNull())
        append_versions(latest_by_key(rows, [key], RECORD_ORDER), table, schema)
        if after_merge is not None:
            after_merge()

    return (_records(spark, source, topic).writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def booking_monthly_counts(spark: SparkSession, source: TopicSource, state_table: str, result: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``result`` equal to the monthly counts of the distinct streamed bookings.

    The whole (small) result is rewritten after each batch from the
    latest-version booking table, so a booking whose arrival changes moves
    between months instead of being counted twice.
    """
    def rewrite() -> None:
        arrivals = read_log(spark, state_table, BOOKING_STATE).select("id_reserva", "fecha_llegada", *RECORD_ORDER)
        monthly_counts(latest_by_key(arrivals, ["id_reserva"], RECORD_ORDER)).write.mode("overwrite").parquet(result)

    return keep_latest(spark, source, TOPIC_BOOKINGS, state_table, checkpoint, rewrite, trigger)


def hourly_sales(spark: SparkSession, source: TopicSource, table: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Sales per store and UTC event-time hour, updated in ``table`` as sales arrive, however late.

    Every sale is landed below its day. The hours of the stores that a batch brings sales for are
    then summed from all landed sales, so a late or replayed record counts once in its own hour.
    """
    sales_path, hours_path = f"{table}/ventas", f"{table}/horas"

    def land(batch: DataFrame, batch_id: int) -> None:
        millis = F.col("timestamp")
        sales = (messages.decode_sales(batch).where(F.col("event_time").isNotNull() & F.col("store_id").isNotNull())
                 .withColumns({"hora": F.timestamp_millis(millis - F.pmod(millis, F.lit(_HOUR))),
                               "dia": F.floor(millis / _DAY).cast("int")})
                 .select(*LANDED_SALES.fieldNames()).persist())
        sales.write.mode("append").partitionBy("dia").parquet(sales_path)
        days = [row["dia"] for row in sales.select("dia").distinct().collect()]
        if days:
            touched = sales.select("store_id", "hora").distinct()
            landed = (read_log(spark, sales_path, LANDED_SALES).where(F.col("dia").isin(days))
                      .join(touched, ["store_id", "hora"], "left_semi").dropDuplicates(["partition", "offset"]))
            hours = landed.groupBy("store_id", "hora").agg(
                F.count(F.lit(1)).alias("ventas"), F.sum("quantity_sold").alias("unidades"),
                F.sum("revenue").alias("ingresos"))
            append_versions(hours, hours_path, HOURLY_SALES)
        sales.unpersist()

    return (_records(spark, source, TOPIC_SALES).writeStream.foreachBatch(land)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def hourly_sales_table(spark: SparkSession, table: str) -> DataFrame:
    """The current hourly sales per store: of each hour's versions the one that counts most sales."""
    return latest_by_key(read_log(spark, f"{table}/horas", HOURLY_SALES), ["store_id", "hora"], ["ventas"])


__all__ = ["booking_monthly_counts", "hourly_sales", "hourly_sales_table", "keep_latest", "latest_records", "monthly_counts"]
