"""Stream rules in batch form: reference SQL and the edge cases of the rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from possum.plans import events
from possum.streaming import routing
from tests.oracle import assert_matches_sql

CASES = [
    (events.file_watermarks, routing.FILE_WATERMARKS_SQL),
    (events.routed_events, routing.ROUTED_EVENTS_SQL),
    (events.accepted_sales_events, routing.SALES_EVENT_STREAM_SQL),
    (events.late_sales_events, routing.LATE_SALES_EVENTS_SQL),
    (events.sales_15min_by_location, routing.SALES_15MIN_BY_LOCATION_SQL),
    (events.stream_state, routing.STREAM_STATE_SQL),
    (events.stream_summary, routing.STREAM_SUMMARY_SQL),
    (events.late_events_export, routing.LATE_EVENTS_EXPORT_SQL),
    (events.window_sales_export, routing.WINDOW_SALES_EXPORT_SQL),
    (events.events_accepted_and_late, routing.EVENTS_ACCEPTED_AND_LATE_SQL),
    (events.repeated_event_ids, routing.REPEATED_EVENT_IDS_SQL),
    (events.event_file_row_counts, routing.EVENT_FILE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_query_matches_reference_sql(spark, sf_small, query, sql):
    assert_matches_sql(query(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("query,sql", CASES[2:5], ids=[c[0].__name__ for c in CASES[2:5]])
def test_stream_query_matches_reference_sql_on_odd_rows(spark, sf_odd, query, sql):
    assert_matches_sql(query(spark, sf_odd), sf_odd, sql)


BASE = dt.datetime(2026, 4, 1, 11, 0, 0)


def event_rows(spark, rows):
    """rows: (event_id, minute offset, file, amount, arrival offset minutes)."""
    data = [
        (eid, "clover", 1, "I1", 1, Decimal(amount), BASE + dt.timedelta(minutes=m),
         BASE + dt.timedelta(minutes=m + arr), f)
        for eid, m, f, amount, arr in rows
    ]
    return spark.createDataFrame(
        data,
        "event_id string, source_pos string, location_id bigint, master_item_id string, quantity int, "
        "amount_usd decimal(12,2), event_ts timestamp_ntz, arrival_ts timestamp_ntz, source_file string",
    )


def test_first_file_can_hold_late_rows(spark):
    ev = event_rows(spark, [("E1", 0, "f1", "1.00", 1), ("E2", 70, "f1", "1.00", 1), ("E3", 100, "f1", "1.00", 1)])
    routed = routing.route_events(ev, routing.file_watermarks(ev))
    got = {r.event_id: r.routed for r in routed.collect()}
    assert got == {"E1": "late", "E2": "accepted", "E3": "accepted"}


def test_watermark_never_moves_back(spark):
    ev = event_rows(spark, [("E1", 100, "f1", "1.00", 1), ("E2", 10, "f2", "1.00", 1), ("E3", 90, "f2", "1.00", 1)])
    marks = {r.file_name: r.watermark_ts for r in routing.file_watermarks(ev).collect()}
    assert marks["f1"] == marks["f2"] == BASE + dt.timedelta(minutes=70)
    routed = {r.event_id: r.routed for r in routing.route_events(ev, routing.file_watermarks(ev)).collect()}
    assert routed == {"E1": "accepted", "E2": "late", "E3": "accepted"}


def test_replayed_event_keeps_first_amount_and_can_be_in_both_sinks(spark):
    ev = event_rows(spark, [
        ("E1", 0, "f1", "5.00", 1),
        ("E1", 1, "f2", "9.00", 1),      # on-time replay with a new amount
        ("E2", 2, "f1", "3.00", 1),
        ("E9", 200, "f3", "1.00", 1),    # pushes the watermark far ahead
        ("E2", 3, "f3", "3.00", 100),    # late replay of an accepted id
    ])
    routed = routing.route_events(ev, routing.file_watermarks(ev))
    acc = {r.event_id: r.amount_usd for r in routing.accepted_events(routed).collect()}
    assert acc == {"E1": Decimal("5.00"), "E2": Decimal("3.00"), "E9": Decimal("1.00")}
    both = {r.event_id for r in routing.events_in_both_sinks(routing.accepted_events(routed),
                                                            routing.late_events(routed)).collect()}
    assert both == {"E2"}
    ledger = {r.file_name: (r.accepted_events, r.late_events) for r in routing.file_ledger(routed).collect()}
    assert ledger == {"f1": (2, 0), "f2": (1, 0), "f3": (1, 1)}


def test_window_edges(spark):
    ev = event_rows(spark, [("A", 14, "f1", "1.00", 1), ("B", 15, "f1", "2.00", 1)])
    ev = ev.withColumn("event_ts", ev.event_ts + F.expr(
        "CASE WHEN event_id = 'A' THEN INTERVAL 59 SECOND ELSE INTERVAL 0 SECOND END"))
    w = {r.window_start: r.event_count for r in routing.sales_by_window(ev).collect()}
    assert w == {BASE: 1, BASE + dt.timedelta(minutes=15): 1}


def test_arrival_delay_profile_counts_are_exact(spark, sf_small):
    import duckdb

    got = {r.location_id: (r.rows, r.late_rows, r.max_delay_seconds)
           for r in events.arrival_delay_profile(spark, sf_small).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pos_events AS SELECT * FROM read_parquet('{sf_small}/pos_events.parquet')")
    sql = routing.ROUTED_EVENTS_SQL.replace("SELECT * FROM routed", """
SELECT location_id, COUNT(*), COUNT(*) FILTER (WHERE routed = 'late'),
       MAX(date_diff('second', event_ts, arrival_ts)) FROM routed GROUP BY 1""")
    want = {r[0]: (r[1], r[2], r[3]) for r in con.execute(sql).fetchall()}
    assert got == want
    row = events.arrival_delay_profile(spark, sf_small).orderBy("location_id").first()
    assert row.p50_delay_seconds <= row.p90_delay_seconds <= row.p99_delay_seconds <= row.max_delay_seconds


def test_running_high_is_the_same_for_any_split(spark):
    import random

    rng = random.Random(7)
    rows = [(f"E{i}", BASE + dt.timedelta(minutes=rng.randint(0, 500)), f"f{rng.randint(0, 60):03d}")
            for i in range(400)]
    df = spark.createDataFrame(rows, "event_id string, event_ts timestamp_ntz, source_file string")
    want, high = {}, None
    for name in sorted({r[2] for r in rows}):
        top = max(r[1] for r in rows if r[2] == name)
        high = top if high is None else max(high, top)
        want[name] = high
    for parts in (1, 3, 16, 100):
        got = {r.file_name: r.max_event_ts for r in routing.file_watermarks(df, partitions=parts).collect()}
        assert got == want, parts
