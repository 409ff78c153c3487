"""Streaming jobs: the final result equals the batch result, and restarts add nothing twice."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from posada import jobs, schemas
from posada.plans import messages
from posada.session import run_folder
from posada.streaming import state
from tests.oracle import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def _mensajes(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/mensajes.parquet")


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_streams_equal_batch_decoding(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    m = _mensajes(spark, data_dir)
    assert_same_rows(jobs.ingest_booking_stream(spark, data_dir).collect(),
                     messages.bookings_from_topic(m).collect(), "bookings")
    assert_same_rows(jobs.ingest_guest_stream(spark, data_dir).collect(),
                     messages.guests_from_topic(m).collect(), "guests")
    assert_same_rows(jobs.ingest_menu_dish_stream(spark, data_dir).collect(),
                     messages.menu_dishes_from_topic(m).collect(), "menus")
    assert_same_rows(jobs.ingest_sales_stream(spark, data_dir).collect(),
                     messages.sales_from_topic(m).select(*messages.SALE_COLUMNS).collect(), "sales")


def _latest(records, key):
    best = {}
    for r in records:
        k = r[key]
        if k is not None and (k not in best or (r["ts"], r["partition"], r["offset"]) >
                              (best[k]["ts"], best[k]["partition"], best[k]["offset"])):
            best[k] = r
    return best


def _decoded_rows(spark, data_dir, decoder):
    rows = decoder(_mensajes(spark, data_dir).dropDuplicates(["topic", "partition", "offset"]))
    return [r.asDict() | {"ts": r["timestamp"]} for r in rows.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_state_tables_equal_batch(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    m = _mensajes(spark, data_dir)
    guests = _latest(_decoded_rows(spark, data_dir, lambda d: messages.decode_guests(
        d.where(F.col("topic") == schemas.TOPIC_GUESTS))), "id_cliente")
    want = [(k, r["nombre"], r["direccion"], r["preferencias_alimenticias"], r["ts"]) for k, r in guests.items()]
    assert_same_rows(jobs.guest_latest_profile(spark, data_dir).collect(), want, "guests")

    bookings = _latest(_decoded_rows(spark, data_dir, lambda d: messages.decode_bookings(
        d.where(F.col("topic") == schemas.TOPIC_BOOKINGS))), "id_reserva")
    booked = spark.createDataFrame([(r["fecha_llegada"],) for r in bookings.values()],
                                   "fecha_llegada string")
    assert_same_rows(jobs.booking_stream_monthly_counts(spark, data_dir).collect(),
                     state.monthly_counts(booked).collect(), "monthly")
    assert jobs.upsert_booking_stream(spark, data_dir).count() == len(bookings)
    del m


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_sales_equal_batch(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sales = messages.sales_from_topic(_mensajes(spark, data_dir)).where(
        F.col("event_time").isNotNull() & F.col("store_id").isNotNull())
    want = (sales.groupBy("store_id", F.date_trunc("hour", "event_time").alias("hora"))
            .agg(F.count(F.lit(1)), F.sum("quantity_sold"), F.sum("revenue").cast("decimal(20,2)")))
    assert_same_rows(jobs.sales_per_store_hour(spark, data_dir).collect(), want.collect(), "hourly")


def test_stream_word_count_per_document(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    want = []
    for r in pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"]).to_pylist():
        if r["text"] is None:
            continue
        text = r["text"][:-1] if r["text"].endswith("\n") else r["text"]
        counts = Counter(w for line in text.split("\n") for w in line.split(" "))
        want.extend((r["doc_id"], w, n) for w, n in counts.items())
    assert_same_rows(jobs.stream_word_count(spark, data_dir).collect(), want, "word counts")


@pytest.fixture(scope="module")
def tables_in_folders(spark, data_root):
    """The streamed tables as folders of three files each."""
    data_dir = run_folder(spark, "test-folders")
    for name in ("mensajes", "documents"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


@pytest.mark.parametrize("job", [
    jobs.booking_stream_monthly_counts, jobs.received_offset_ranges, jobs.stream_word_count, jobs.ingest_booking_stream,
    jobs.upsert_booking_stream, jobs.guest_latest_profile, jobs.sales_per_store_hour], ids=lambda job: job.__name__)
def test_streams_read_tables_that_are_folders(spark, data_root, tables_in_folders, job):
    rows = job(spark, tables_in_folders).collect()
    assert rows
    assert_same_rows(rows, job(spark, f"{data_root}/sf0.001").collect(), job.__name__)


def test_upsert_table_holds_latest_version_of_each_booking(spark, data_root):
    data_dir = f"{data_root}/odd"
    latest = _latest(_decoded_rows(spark, data_dir, lambda d: messages.decode_bookings(
        d.where(F.col("topic") == schemas.TOPIC_BOOKINGS))), "id_reserva")
    want = [(k, *[r[c] for c in messages.BOOKING_FIELDS[1:]], r["partition"], r["offset"])
            for k, r in latest.items()]
    assert_same_rows(jobs.upsert_booking_stream(spark, data_dir).collect(), want, "upserts")


def test_stream_word_count_matches_reference_sql(spark, data_root):
    from posada.plans import legacy
    from tests.oracle import check_against_sql
    data_dir = f"{data_root}/sf0.01"
    check_against_sql(jobs.stream_word_count(spark, data_dir), legacy.STREAM_WORD_COUNT_SQL, data_dir, "stream")


def test_latest_version_does_not_depend_on_arrival_order(spark):
    import datetime as dt

    from pyspark.sql import types as T

    from posada.sources.lake import append_versions, latest_by_key, read_log
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                           T.StructField("actualizado", T.TimestampType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType())])
    t = dt.datetime(2024, 1, 1)
    # Made-up versions of three keys, delivered newest first, then older, then a replay.
    newer = [(1, "b", t + dt.timedelta(hours=2), 0, 5), (2, "x", t, 1, 9)]
    older = [(1, "a", t, 0, 1), (2, "y", t, 1, 3), (3, "z", t, 0, 2)]
    root = f"{run_folder(spark, 'test-merge')}/tabla"
    order = ["actualizado", "partition", "offset"]
    for rows in (newer, older, newer):
        append_versions(spark.createDataFrame(rows, schema), root, schema)
    final = latest_by_key(read_log(spark, root, schema), ["k"], order)
    assert sorted((r.k, r.v) for r in final.collect()) == [(1, "b"), (2, "x"), (3, "z")]


STREAM_SQL_CASES = [
    (jobs.ingest_booking_stream, messages.INGEST_BOOKING_STREAM_SQL),
    (jobs.ingest_guest_stream, messages.INGEST_GUEST_STREAM_SQL),
    (jobs.ingest_menu_dish_stream, messages.INGEST_MENU_DISH_STREAM_SQL),
    (jobs.ingest_sales_stream, messages.INGEST_SALES_STREAM_SQL),
    (jobs.sales_per_store_hour, messages.SALES_PER_STORE_HOUR_SQL),
    (jobs.guest_latest_profile, messages.GUEST_LATEST_PROFILE_SQL),
    (jobs.upsert_booking_stream, messages.UPSERT_BOOKING_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_SQL_CASES, ids=[c[0].__name__ for c in STREAM_SQL_CASES])
def test_streams_match_reference_sql(spark, data_root, job, sql):
    from tests.oracle import check_against_sql
    data_dir = f"{data_root}/odd"
    check_against_sql(job(spark, data_dir), sql, data_dir, job.__name__)


def _publish(spark, folder, topic, records):
    """Append made-up (partition, offset, JSON value) records to a topic folder."""
    rows = [(topic, p, o, v) for p, o, v in records]
    (spark.createDataFrame(rows, "topic string, partition int, offset long, text string")
     .select("topic", "partition", "offset", F.lit("2024-03-01 00:00:00").cast("timestamp").alias("timestamp"),
             F.lit(None).cast("binary").alias("key"), F.col("text").cast("binary").alias("value"))
     .coalesce(1).write.mode("append").parquet(folder))


def test_words_are_shuffled_only_if_texts_share_an_id(spark):
    from posada.streaming.word_count import batch_word_counts

    def counted(*texts):
        counts = batch_word_counts(spark.createDataFrame(texts, "doc_id long, text string").repartition(3))
        rows = sorted(counts.collect(), key=str)
        return [tuple(r) for r in rows], "Aggregate" in counts._jdf.queryExecution().optimizedPlan().toString()

    assert counted((1, "a  b\n\na\n"), (2, None)) == (sorted([(1, "", 2), (1, "a", 2), (1, "b", 1)], key=str), False)
    rows, summed = counted((1, "a b"), (None, "x"), (1, "a  \n"), (None, "x y"), (3, ""), (1, None))
    assert summed and set(rows) == {(1, "a", 2), (1, "b", 1), (1, "", 2), (None, "x", 2), (None, "y", 1), (3, "", 1)}
