"""Booking questions against reference SQL, plus bounds for the approximate ones."""

from __future__ import annotations

import pytest

from posada import jobs
from posada.plans import bookings
from tests.oracle import check_against_sql, duck_rows

CASES = [
    (jobs.guest_stay_summary, bookings.GUEST_STAY_SUMMARY_SQL),
    (jobs.top_guests_by_bookings, bookings.TOP_GUESTS_BY_BOOKINGS_SQL),
    (jobs.stay_length_by_room_type, bookings.STAY_LENGTH_BY_ROOM_TYPE_SQL),
    (jobs.monthly_bookings_by_hotel, bookings.MONTHLY_BOOKINGS_BY_HOTEL_SQL),
    (jobs.occupancy_per_night, bookings.OCCUPANCY_PER_NIGHT_SQL),
    (jobs.overbooked_room_nights, bookings.OVERBOOKED_ROOM_NIGHTS_SQL),
    (jobs.dietary_mismatch, bookings.DIETARY_MISMATCH_SQL),
    (jobs.monthly_revenue_by_hotel, bookings.MONTHLY_REVENUE_BY_HOTEL_SQL),
    (jobs.revenue_by_room_category, bookings.REVENUE_BY_ROOM_CATEGORY_SQL),
    (jobs.restaurant_booking_ranking, bookings.RESTAURANT_BOOKING_RANKING_SQL),
    (jobs.hotel_occupancy_by_month, bookings.HOTEL_OCCUPANCY_BY_MONTH_SQL),
    (jobs.bookings_by_weekday, bookings.BOOKINGS_BY_WEEKDAY_SQL),
    (jobs.guest_return_cohorts, bookings.GUEST_RETURN_COHORTS_SQL),
    (jobs.room_type_mismatch, bookings.ROOM_TYPE_MISMATCH_SQL),
    (jobs.bookings_by_city, bookings.BOOKINGS_BY_CITY_SQL),
    (jobs.new_vs_returning_by_month, bookings.NEW_VS_RETURNING_BY_MONTH_SQL),
    (jobs.revpar_by_hotel_month, bookings.REVPAR_BY_HOTEL_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    check_against_sql(job(spark, data_dir), sql, data_dir, job.__name__)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_guests_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r[0]: r[1] for r in jobs.approx_distinct_guests_by_restaurant(spark, data_dir).collect()}
    exact = dict(duck_rows("SELECT id_restaurante, count(DISTINCT id_cliente) FROM reservas "
                           "WHERE id_restaurante IS NOT NULL AND id_cliente IS NOT NULL GROUP BY 1",
                           data_dir))
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_stay_quantiles_rank_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r[0]: r[1:] for r in jobs.approx_stay_quantiles_by_hotel(spark, data_dir).collect()}
    rows = duck_rows(bookings.BOOKINGS_CTE + """
        SELECT h.id_hotel, list(st.noches ORDER BY st.noches) FROM st JOIN hoteles h
        ON st.id_restaurante = h.id_hotel WHERE st.noches IS NOT NULL GROUP BY 1""", data_dir)
    assert set(got) == {r[0] for r in rows}
    for hotel, values in rows:
        n, median, p90 = got[hotel]
        assert n == len(values)
        for value, q in ((median, 0.5), (p90, 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (hotel, value)
            assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n), (hotel, value, q)
