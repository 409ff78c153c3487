"""Physical-plan properties of the batch jobs, and independence from partitioning."""

from __future__ import annotations

import pytest

from posada import jobs
from posada.__main__ import available_jobs
from tests.oracle import assert_same_rows

#: Jobs that write to the lake or run streams; their plans are not a single query.
SIDE_EFFECT_JOBS = {
    "land_rooms_and_restaurants", "restage_csv_dataset", "land_bookings_partitioned", "clean_position_reports",
    "load_warehouse", "load_staff_and_hotels", "business_report", "publish_booking_messages",
    "publish_guest_documents", "publish_menu_dish_pairs", "parse_booking_blocks", "malformed_messages",
    "menu_dish_edges", "menu_dish_components", "ingest_booking_stream", "ingest_guest_stream",
    "ingest_menu_dish_stream", "ingest_sales_stream", "booking_stream_monthly_counts",
    "guest_latest_profile", "upsert_booking_stream", "sales_per_store_hour", "stream_word_count",
}
BATCH_JOBS = sorted(set(available_jobs()) - SIDE_EFFECT_JOBS)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin",
             "CartesianProduct", "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_in_the_jvm_and_joins_on_keys(spark, medium_dir, name):
    plan = getattr(jobs, name)(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan], plan


@pytest.mark.parametrize("name", ["estimated_revenue_by_hotel", "occupancy_per_night", "sales_by_store",
                                  "dish_cooccurrence", "restaurant_booking_ranking", "dietary_mismatch"])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = getattr(jobs, name)(spark, odd_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = getattr(jobs, name)(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many, name)
