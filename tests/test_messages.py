"""Topic decoding against a plain-Python decoder, and the record and sales questions."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from posada import jobs
from posada.plans import messages, positions
from tests.oracle import assert_same_rows, check_against_sql

SQL_CASES = [
    (jobs.message_replays, messages.MESSAGE_REPLAYS_SQL),
    (jobs.topic_partition_summary, messages.TOPIC_PARTITION_SUMMARY_SQL),
    (jobs.sales_by_store, messages.SALES_BY_STORE_SQL),
    (jobs.top_stores_by_revenue, messages.TOP_STORES_BY_REVENUE_SQL),
    (jobs.late_sales, messages.LATE_SALES_SQL),
    (jobs.invalid_position_reports, positions.INVALID_POSITION_REPORTS_SQL),
    (jobs.position_reports_by_hour, positions.POSITION_REPORTS_BY_HOUR_SQL),
    (jobs.vehicle_last_position, positions.VEHICLE_LAST_POSITION_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    check_against_sql(job(spark, data_dir), sql, data_dir, job.__name__)


# --- a plain-Python reading of the record rules, for the brute-force comparison ---------

def _obj(value):
    if value is None:
        return None
    try:
        o = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return o if isinstance(o, dict) else None


def _long(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, str) and re.fullmatch(r"\s*[+-]?\d+\s*", x):
        return int(x)
    return None


def _text(x):
    return x if isinstance(x, str) else None


def _money(x):
    if isinstance(x, bool) or x is None:
        return None
    try:
        d = Decimal(x.strip()) if isinstance(x, str) else Decimal(repr(x))
    except InvalidOperation:
        return None
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _records(data_dir, topic):
    seen = {}
    for r in pq.read_table(f"{data_dir}/mensajes.parquet").to_pylist():
        if r["topic"] == topic:
            seen[(r["partition"], r["offset"])] = r
    return seen


def _sales(data_dir):
    out = []
    for (part, off), r in _records(data_dir, "sales_stream").items():
        o = _obj(r["value"]) or {}
        ms = _long(o.get("timestamp"))
        ev = None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
        q = _long(o.get("quantity_sold"))
        out.append(dict(partition=part, offset=off, timestamp=ms, event_time=ev,
                        store_id=_long(o.get("store_id")), product_id=_text(o.get("product_id")),
                        quantity_sold=q, revenue=_money(o.get("revenue")),
                        recibido=r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_booking_decoding_matches_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = []
    for (part, off), r in _records(data_dir, "reservas_stream").items():
        o = _obj(r["value"]) or {}
        want.append((part, off, *[_long(o.get(n)) if n.startswith("id_") else _text(o.get(n))
                                  for n in messages.BOOKING_FIELDS]))
    got = messages.bookings_from_topic(spark.read.parquet(f"{data_dir}/mensajes.parquet")).collect()
    assert_same_rows(got, want, "bookings")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_questions_match_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sales = _sales(data_dir)
    by_store = defaultdict(list)
    for s in sales:
        if s["store_id"] is not None:
            by_store[s["store_id"]].append(s)
    want = []
    for store, rows in by_store.items():
        times = [s["event_time"] for s in rows if s["event_time"] is not None]
        want.append((store, len(rows), sum(s["quantity_sold"] or 0 for s in rows)
                     if any(s["quantity_sold"] is not None for s in rows) else None,
                     sum((s["revenue"] for s in rows if s["revenue"] is not None), Decimal(0))
                     if any(s["revenue"] is not None for s in rows) else None,
                     len({s["product_id"] for s in rows if s["product_id"] is not None}),
                     min(times, default=None), max(times, default=None)))
    assert_same_rows(jobs.sales_by_store(spark, data_dir).collect(), want, "sales_by_store")

    late = [(s["partition"], s["offset"], s["store_id"], s["event_time"], s["recibido"],
             (s["recibido"] - s["event_time"]) // dt.timedelta(seconds=1))
            for s in sales if s["event_time"] is not None
            and (s["recibido"] - s["event_time"]) // dt.timedelta(seconds=1) > 600]
    assert_same_rows(jobs.late_sales(spark, data_dir).collect(), late, "late_sales")

    ranked = sorted(((rows_total, store) for store, rows_total in
                     ((st, sum((s["revenue"] for s in rs if s["revenue"] is not None), Decimal(0)))
                      for st, rs in by_store.items())), key=lambda x: (-x[0], x[1]))[:10]
    top = [(i + 1, store, total) for i, (total, store) in enumerate(ranked)]
    assert_same_rows(jobs.top_stores_by_revenue(spark, data_dir).collect(), top, "top_stores")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_malformed_messages_match_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    seen = {}
    for r in pq.read_table(f"{data_dir}/mensajes.parquet").to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r["value"]
    want = []
    for (topic, part, off), v in seen.items():
        if v is None:
            want.append((topic, part, off, "nulo", None))
        elif _obj(v) is None:
            want.append((topic, part, off, "json_invalido", bytes(v).decode("utf-8", "replace")))
    assert_same_rows(jobs.malformed_messages(spark, data_dir).collect(), want, "malformed")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_partition_summary_matches_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    per_part = defaultdict(lambda: {"records": {}, "rows": 0})
    for r in pq.read_table(f"{data_dir}/mensajes.parquet").to_pylist():
        p = per_part[(r["topic"], r["partition"])]
        p["rows"] += 1
        p["records"][r["offset"]] = r
    want = []
    for (topic, part), p in per_part.items():
        recs = p["records"]
        times = [r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None) for r in recs.values()]
        bad = sum(1 for r in recs.values() if _obj(r["value"]) is None)
        want.append((topic, part, len(recs), p["rows"] - len(recs), min(recs), max(recs), min(times), max(times),
                     bad))
    assert_same_rows(jobs.topic_partition_summary(spark, data_dir).collect(), want, "summary")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_guest_preference_changes_match_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    per_guest = defaultdict(list)
    for (part, off), r in _records(data_dir, "clientes_stream").items():
        o = _obj(r["value"]) or {}
        guest = _long(o.get("id_cliente"))
        if guest is not None:
            per_guest[guest].append((r["timestamp"], part, off, _text(o.get("preferencias_alimenticias"))))
    changes, guests = Counter(), defaultdict(set)
    for guest, recs in per_guest.items():
        recs.sort(key=lambda x: x[:3])
        for before, after in zip(recs, recs[1:]):
            if before[3] != after[3]:
                changes[(before[3], after[3])] += 1
                guests[(before[3], after[3])].add(guest)
    want = [(a, b, n, len(guests[(a, b)])) for (a, b), n in changes.items()]
    assert_same_rows(jobs.guest_preference_changes(spark, data_dir).collect(), want, "changes")
