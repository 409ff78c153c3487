"""One entry point per question or pipeline: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding one Parquet dataset per landed table
(``reservas.parquet``, ``clientes.parquet``, ...). Jobs that write to the lake
write under a fresh folder below ``posada.lake.dir`` (or the SQL warehouse
folder); lineage cuts go to the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posada import schemas
from posada.plans import (bookings, business, hotels, legacy, menus, messages, pipelines, positions,
                          publishing, received_tables, stays)
from posada.session import run_folder, use_utc
from posada.sources import booking_text, topics
from posada.sources.files import scan_csv_typed, sink_text_counts
from posada.sources.tables import Tables, table_pattern
from posada.streaming import ingest, received, state
from posada.streaming import word_count as word_counts
from posada.streaming.ingest import TopicSource


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, data_dir)


# --- the thirteen business questions -------------------------------------------------

def dietary_preference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return business.dietary_preference_counts(t.clientes)


def top_restaurant_by_menu_price(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return business.top_restaurant_by_menu_price(t.menus, t.restaurantes)


def menu_availability_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return business.menu_availability_by_restaurant(t.menus, t.restaurantes)


def avg_stay_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return business.avg_stay_by_hotel(t.reservas, t.hoteles)


def peak_booking_months(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return business.peak_booking_months(t.reservas)


def estimated_revenue_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return business.estimated_revenue_by_hotel(t.reservas, t.habitaciones, t.hoteles)


def dish_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return business.dish_popularity(t.platos, t.relaciones)


def ingredient_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return business.ingredient_frequency(t.platos)


def allergen_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return business.allergen_frequency(t.platos)


def preferences_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return business.preferences_by_month(t.reservas, t.clientes)


def preferences_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return business.preferences_by_restaurant(t.reservas, t.clientes, t.restaurantes)


def menu_availability_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return business.menu_availability_discrepancies(t.menus, t.relaciones)


def room_rates_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return business.room_rates_by_hotel(t.habitaciones, t.hoteles)


# --- booking questions -------------------------------------------------------------

def guest_stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.guest_stay_summary(t.reservas)

def top_guests_by_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.top_guests_by_bookings(t.reservas, t.clientes)

def stay_length_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.stay_length_by_room_type(t.reservas)

def monthly_bookings_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.monthly_bookings_by_hotel(t.reservas, t.hoteles)

def occupancy_per_night(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.occupancy_per_night(t.reservas)

def overbooked_room_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.overbooked_room_nights(t.reservas)

def dietary_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.dietary_mismatch(t.reservas, t.clientes)

def monthly_revenue_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.monthly_revenue_by_hotel(t.reservas, t.habitaciones, t.hoteles)

def revenue_by_room_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.revenue_by_room_category(t.reservas, t.habitaciones)

def restaurant_booking_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.restaurant_booking_ranking(t.reservas, t.restaurantes)

def hotel_occupancy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.hotel_occupancy_by_month(t.reservas, t.habitaciones, t.hoteles)

def bookings_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.bookings_by_weekday(t.reservas)

def guest_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.guest_return_cohorts(t.reservas)

def approx_distinct_guests_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.approx_distinct_guests_by_restaurant(t.reservas)

def room_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.room_type_mismatch(t.reservas, t.habitaciones)


def bookings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.bookings_by_city(t.reservas, t.restaurantes)


def new_vs_returning_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.new_vs_returning_by_month(t.reservas)


def restaurant_dish_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return menus.restaurant_dish_variety(t.restaurantes, t.menus, t.relaciones, t.platos)


def revpar_by_hotel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.revpar_by_hotel_month(t.reservas, t.habitaciones, t.hoteles)


def approx_stay_quantiles_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return bookings.approx_stay_quantiles_by_hotel(t.reservas, t.hoteles)


# --- menus ---------------------------------------------------------------------------

def menu_dish_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the menu graph (vertex sets with properties, edges) and return its edges."""
    t = _tables(spark, data_dir)
    return menus.write_menu_graph(t.menus, t.platos, t.relaciones, run_folder(spark, "menu_graph"))

def menu_dish_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return menus.menu_dish_pairs(t.menus, t.platos, t.relaciones)

def dishes_per_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return menus.dishes_per_menu(t.menus, t.platos, t.relaciones)

def menus_without_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return menus.menus_without_dishes(t.menus, t.platos, t.relaciones)

def dish_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return menus.dish_cooccurrence(t.menus, t.platos, t.relaciones)

def menu_dish_components(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return menus.menu_dish_components(t.menus, t.platos, t.relaciones)

def menu_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return menus.menu_price_outliers(t.menus, t.restaurantes)


def restaurant_menu_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return menus.restaurant_menu_price_stats(t.menus, t.restaurantes)

def restaurant_allergen_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return menus.restaurant_allergen_exposure(t.restaurantes, t.menus, t.relaciones, t.platos)

def allergen_free_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return menus.allergen_free_menus(t.menus, t.relaciones, t.platos)


# --- hotels --------------------------------------------------------------------------

def room_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return hotels.room_rate_outliers(t.habitaciones, t.hoteles)

def room_category_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return hotels.room_category_rate_stats(t.habitaciones)

def hotel_staff_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return hotels.hotel_staff_roster(t.hoteles, t.empleados)

def staff_by_position_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return hotels.staff_by_position_per_hotel(t.hoteles, t.empleados)

def staff_hiring_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return hotels.staff_hiring_by_year(t.empleados)


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    names = {child for child, _, _, _ in menus.REFERENCES} | {p for _, _, p, _ in menus.REFERENCES}
    return menus.dangling_references({name: getattr(t, name) for name in names})


# --- positions ---------------------------------------------------------------------------

def invalid_position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return positions.invalid_position_reports(t.posiciones)

def position_reports_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return positions.position_reports_by_hour(t.posiciones)

def vehicle_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return positions.vehicle_last_position(t.posiciones)


# --- topic records -----------------------------------------------------------------------

def message_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return messages.message_replays(t.mensajes)

def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable records in their own folder and return them."""
    t = _tables(spark, data_dir)
    quarantine = f"{run_folder(spark, 'quarantine')}/mensajes"
    messages.malformed_messages(t.mensajes).write.parquet(quarantine)
    return spark.read.parquet(quarantine)

def late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return messages.late_sales(t.mensajes)

def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return messages.sales_by_store(t.mensajes)

def top_stores_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return messages.top_stores_by_revenue(t.mensajes)

def approx_distinct_products_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return messages.approx_distinct_products_by_store(t.mensajes)

def guest_preference_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return messages.guest_preference_changes(t.mensajes)


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return messages.topic_partition_summary(t.mensajes)


# --- pipelines ---------------------------------------------------------------------------

def land_rooms_and_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land rooms (CSV) and restaurants (JSON Lines) under a fresh lake folder."""
    t = _tables(spark, data_dir)
    return pipelines.land_rooms_and_restaurants(t.habitaciones, t.restaurantes,
                                                run_folder(spark, "landing"))


def restage_csv_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the guest documents to a lake folder as headered CSV and read the copy back."""
    t = _tables(spark, data_dir)
    return pipelines.restage_csv(t.clientes, f"{run_folder(spark, 'restage')}/clientes")


def land_bookings_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the distinct bookings in one lake folder per arrival year and month; read them back."""
    t = _tables(spark, data_dir)
    return pipelines.land_bookings_partitioned(t.reservas, f"{run_folder(spark, 'landing')}/reservas")


def clean_position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned position reports to a reports table and read it back."""
    t = _tables(spark, data_dir)
    return pipelines.append_position_reports(t.posiciones, f"{run_folder(spark, 'positions')}/informes")


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return pipelines.load_warehouse(t.clientes, t.platos, t.menus, t.reservas,
                                    run_folder(spark, "warehouse"))


def load_staff_and_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return pipelines.load_staff_and_hotels(t.empleados, t.hoteles, run_folder(spark, "warehouse"))


def warehouse_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    names = ["clientes", "platos", "menus", "reservas"]
    return pipelines.warehouse_constraint_violations({n: getattr(t, n) for n in names})


def distinct_guest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return pipelines.distinct_guest_documents(t.clientes)


def business_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the thirteen business questions, store each answer and list them with row counts."""
    t = _tables(spark, data_dir)
    names = ["reservas", "clientes", "menus", "platos", "relaciones", "habitaciones", "restaurantes",
             "hoteles"]
    return pipelines.business_report({n: getattr(t, n) for n in names}, run_folder(spark, "report"))


def warehouse_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load guests, bookings, menus and dishes from the topic records; return loaded, rejected and keyless counts."""
    t = _tables(spark, data_dir)
    return received_tables.warehouse_from_topics(t.mensajes, run_folder(spark, "received"))


def stale_warehouse_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose warehouse value is missing or differs from the latest record received."""
    t = _tables(spark, data_dir)
    return received_tables.stale_warehouse_values(t.mensajes, {name: getattr(t, name) for name in received_tables.TARGETS})


def guest_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each guest's profile received, with the time it was in force."""
    t = _tables(spark, data_dir)
    return received_tables.guest_profile_history(t.mensajes)


def booking_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the wide bookings table (guest, room, restaurant, hotel, nights, amount) in the lake and read it back."""
    t = _tables(spark, data_dir)
    table = f"{run_folder(spark, 'facts')}/reservas"
    stays.booking_facts(t.reservas, t.clientes, t.habitaciones, t.restaurantes, t.hoteles).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def room_free_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free periods between the stays of each room."""
    t = _tables(spark, data_dir)
    return stays.room_free_periods(t.reservas, t.habitaciones)


def daily_kitchen_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings to cater for per restaurant, day and food preference."""
    t = _tables(spark, data_dir)
    return stays.daily_kitchen_demand(t.reservas, t.clientes)


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of each vehicle with start, end, reports and distance driven."""
    t = _tables(spark, data_dir)
    return positions.vehicle_trips(t.posiciones)


# --- publishing --------------------------------------------------------------------------

def publish_booking_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the booking files, keep rejected blocks apart and publish the rest to a topic folder."""
    t = _tables(spark, data_dir)
    run = run_folder(spark, "publish_bookings")
    messages, rejected = publishing.booking_messages(t.reserva_textos, f"{run}/bloques")
    rejected.write.parquet(f"{run}/rechazadas")
    messages.write.parquet(f"{run}/mensajes")
    sent = spark.read.parquet(f"{run}/mensajes")
    topics.publish(sent, schemas.TOPIC_BOOKINGS, folder=f"{run}/topic")
    return sent


def publish_guest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every guest document, repeats included, as a four-field message on the guest topic."""
    t = _tables(spark, data_dir)
    run = run_folder(spark, "publish_guests")
    publishing.guest_messages(t.clientes).write.parquet(f"{run}/mensajes")
    sent = spark.read.parquet(f"{run}/mensajes")
    topics.publish(sent, schemas.TOPIC_GUESTS, folder=f"{run}/topic")
    return sent


def publish_menu_dish_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the menu graph, then publish one eight-field text message per menu-dish edge."""
    t = _tables(spark, data_dir)
    run = run_folder(spark, "publish_menus")
    menus.write_menu_graph(t.menus, t.platos, t.relaciones, f"{run}/grafo")
    publishing.menu_dish_messages(t.menus, t.platos, t.relaciones).write.parquet(
        f"{run}/mensajes")
    sent = spark.read.parquet(f"{run}/mensajes")
    topics.publish(sent, schemas.TOPIC_MENUS, folder=f"{run}/topic")
    return sent


def parse_booking_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the booking files; accepted and rejected blocks land in separate folders."""
    t = _tables(spark, data_dir)
    run = run_folder(spark, "booking_blocks")
    parsed = booking_text.parse_booking_blocks(t.reserva_textos)
    parsed.write.partitionBy("rechazada").parquet(run)
    return spark.read.schema(parsed.schema).parquet(run).select(*booking_text.OUTPUT_COLUMNS)


# --- text counts -------------------------------------------------------------------------

def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over every line of every document text, also written as ``('word', n)`` lines."""
    t = _tables(spark, data_dir)
    run = run_folder(spark, "word_count")
    legacy.word_count(legacy.text_lines(t.documents)).write.parquet(f"{run}/conteos")
    counts = spark.read.parquet(f"{run}/conteos")
    sink_text_counts(counts, f"{run}/lineas", "word", "count", style="tuple")
    return counts


# --- streams -----------------------------------------------------------------------------

def _topic_folder(data_dir: str) -> TopicSource:
    """The landed topic records of a data folder, read as a stream of files."""
    return TopicSource(folder=table_pattern(data_dir, "mensajes"), file_glob="*")


def ingest_booking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking topic into a JSON Lines lake folder and read the folder back."""
    use_utc(spark)
    root = run_folder(spark, "ingest")
    data, checkpoint = ingest.lake_paths(root, schemas.TOPIC_BOOKINGS, "json")
    ingest.run_to_completion(ingest.ingest_topic(spark, _topic_folder(data_dir), schemas.TOPIC_BOOKINGS,
                                                 [ingest.Sink("json", data, checkpoint)]))
    return spark.read.schema(ingest.schema_of(schemas.TOPIC_BOOKINGS)).json(data)


def ingest_guest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the guest topic into JSON Lines plus a headered CSV copy; read the JSON back."""
    use_utc(spark)
    root = run_folder(spark, "ingest")
    topic = schemas.TOPIC_GUESTS
    json_path, json_ck = ingest.lake_paths(root, topic, "json")
    csv_path, csv_ck = ingest.lake_paths(root, topic, "csv")
    ingest.run_to_completion(ingest.ingest_topic(
        spark, _topic_folder(data_dir), topic,
        [ingest.Sink("json", json_path, json_ck), ingest.Sink("csv", csv_path, csv_ck)]))
    return spark.read.schema(ingest.schema_of(topic)).json(json_path)


def ingest_menu_dish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the menu topic into two CSV folders (all fields, first six); read the full one back."""
    use_utc(spark)
    root = run_folder(spark, "ingest")
    topic = schemas.TOPIC_MENUS
    full_path, full_ck = ingest.lake_paths(root, topic, "csv")
    narrow_path, narrow_ck = ingest.lake_paths(root, topic, "csv_seis")
    ingest.run_to_completion(ingest.ingest_topic(
        spark, _topic_folder(data_dir), topic,
        [ingest.Sink("csv", full_path, full_ck),
         ingest.Sink("csv", narrow_path, narrow_ck, columns=ingest.MENU_DISH_NARROW)]))
    return scan_csv_typed(spark, full_path, ingest.schema_of(topic), header=True)


def ingest_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales topic into a headered CSV folder and the console; read the CSV back."""
    use_utc(spark)
    root = run_folder(spark, "ingest")
    topic = schemas.TOPIC_SALES
    csv_path, csv_ck = ingest.lake_paths(root, topic, "csv")
    _, console_ck = ingest.lake_paths(root, topic, "console")
    ingest.run_to_completion(ingest.ingest_topic(
        spark, _topic_folder(data_dir), topic,
        [ingest.Sink("csv", csv_path, csv_ck),
         ingest.Sink("console", checkpoint=console_ck, options={"numRows": "20"})]))
    return scan_csv_typed(spark, csv_path, ingest.schema_of(topic), header=True)


def received_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the records of all topics exactly once and list the runs of offsets received, with the gaps."""
    use_utc(spark)
    root = run_folder(spark, "archive")
    topics_kept = [schemas.TOPIC_BOOKINGS, schemas.TOPIC_GUESTS, schemas.TOPIC_MENUS, schemas.TOPIC_SALES]
    ingest.run_to_completion([ingest.archive_records(spark, _topic_folder(data_dir), topics_kept, f"{root}/mensajes", f"{root}/_checkpoint")])
    return received.received_ranges(spark, f"{root}/_checkpoint")


def booking_stream_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bookings and guests into an archive, then store each booking with the profile in force when it arrived."""
    use_utc(spark)
    root = run_folder(spark, "booking_profiles")
    ingest.run_to_completion([ingest.archive_records(spark, _topic_folder(data_dir), [schemas.TOPIC_BOOKINGS, schemas.TOPIC_GUESTS],
                                                     f"{root}/mensajes", f"{root}/_checkpoint")])
    archive = spark.read.schema(schemas.TOPIC_RECORD).parquet(f"{root}/mensajes")
    received_tables.bookings_with_profiles(archive).write.parquet(f"{root}/reservas")
    return spark.read.parquet(f"{root}/reservas")


def booking_stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running monthly counts of distinct streamed bookings, rewritten after each batch."""
    use_utc(spark)
    root = run_folder(spark, "booking_counts")
    ingest.run_to_completion([state.booking_monthly_counts(
        spark, _topic_folder(data_dir), f"{root}/reservas", f"{root}/por_mes", f"{root}/_checkpoint")])
    return spark.read.schema(state.MONTH_COUNTS).parquet(f"{root}/por_mes")


def guest_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest table holding the latest profile received for each guest."""
    use_utc(spark)
    root = run_folder(spark, "guest_profiles")
    ingest.run_to_completion([state.keep_latest(spark, _topic_folder(data_dir), schemas.TOPIC_GUESTS,
                                                f"{root}/clientes", f"{root}/_checkpoint")])
    return (state.latest_records(spark, f"{root}/clientes", schemas.TOPIC_GUESTS)
            .select("id_cliente", "nombre", "direccion", "preferencias_alimenticias", "actualizado"))


def upsert_booking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings table holding the latest version of each booking received on the topic."""
    use_utc(spark)
    root = run_folder(spark, "booking_upserts")
    ingest.run_to_completion([state.keep_latest(spark, _topic_folder(data_dir), schemas.TOPIC_BOOKINGS,
                                                f"{root}/reservas", f"{root}/_checkpoint")])
    return state.latest_records(spark, f"{root}/reservas", schemas.TOPIC_BOOKINGS).drop("actualizado")


def sales_per_store_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time sales per store, kept in a table that streaming updates replace."""
    use_utc(spark)
    root = run_folder(spark, "hourly_sales")
    ingest.run_to_completion([state.hourly_sales(spark, _topic_folder(data_dir), f"{root}/ventas_hora",
                                                 f"{root}/_checkpoint")])
    return state.hourly_sales_table(spark, f"{root}/ventas_hora")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of each streamed document, labelled by document and never accumulated."""
    root = run_folder(spark, "word_counts")
    schema = spark.read.parquet(f"{data_dir}/documents.parquet").schema
    ingest.run_to_completion([word_counts.stream_word_counts(
        spark, table_pattern(data_dir, "documents"), schema, f"{root}/conteos", f"{root}/_checkpoint", file_glob="*")])
    return spark.read.parquet(f"{root}/conteos").select("doc_id", "word", "count")
