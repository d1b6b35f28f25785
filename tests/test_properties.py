"""Properties: estimates within bound, rules equal to brute-force versions."""

from __future__ import annotations

import datetime as dt
import os
import itertools
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from possum.operators import marts
from possum.plans import batch
from possum.streaming import routing

BASE = dt.datetime(2026, 4, 1, 10, 0, 0)
EVENT_SCHEMA = ("event_id string, source_pos string, location_id bigint, master_item_id string, quantity int, "
                "amount_usd decimal(12,2), event_ts timestamp_ntz, arrival_ts timestamp_ntz, source_file string")


def test_approx_orders_within_five_percent(spark, data_root):
    fact = batch.fact_lines(spark, os.path.join(data_root, "sf0.1"))
    exact = marts.daily_sales_by_location(fact).select("location_id", "sales_date", "approx_orders")
    approx = marts.approx_orders_by_location_day(fact).withColumnRenamed("approx_orders", "estimate")
    joined = exact.join(approx, ["location_id", "sales_date"], "full_outer")
    bad = joined.where(F.col("estimate").isNull() | F.col("approx_orders").isNull()
                       | (F.abs(F.col("estimate") - F.col("approx_orders")) > 0.05 * F.col("approx_orders")))
    assert joined.count() == exact.count() and bad.count() == 0


def test_location_revenue_adds_up_to_fact_revenue(spark, sf_small):
    fact = batch.fact_lines(spark, sf_small)
    total = fact.agg(F.sum("amount")).collect()[0][0]
    by_loc = marts.daily_sales_by_location(fact).agg(F.sum("revenue")).collect()[0][0]
    assert total == by_loc


def brute_force_stream(rows, lateness=dt.timedelta(minutes=30)):
    """File by file in name order, as the stream processes them."""
    high = None
    accepted, late = {}, {}
    for name in sorted({r[8] for r in rows}):
        batch_rows = [r for r in rows if r[8] == name]
        top = max(r[6] for r in batch_rows)
        high = top if high is None else max(high, top)
        wm = high - lateness
        ordered = sorted(batch_rows, key=lambda r: (r[8], r[7], r[1], r[2], r[3], r[4], r[5], r[6]))
        for r in ordered:
            sink = late if r[6] < wm else accepted
            value = r + ((wm,) if sink is late else ())
            sink.setdefault(r[0], value)
    return accepted, late


events_strategy = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 180), st.integers(0, 3), st.integers(0, 300),
              st.sampled_from(["1.00", "2.50"])),
    min_size=1, max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events_strategy)
def test_stream_rules_equal_file_by_file_processing(spark, raw):
    rows = [
        (f"E{eid}", "clover", 1, "I1", 1, Decimal(amount), BASE + dt.timedelta(minutes=m),
         BASE + dt.timedelta(minutes=m, seconds=arr), f"f{fid}")
        for eid, m, fid, arr, amount in raw
    ]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    routed = routing.route_events(df, routing.file_watermarks(df))
    acc = {r.event_id: tuple(r) for r in routing.accepted_events(routed).collect()}
    late = {r.event_id: tuple(r)[:10] for r in routing.late_events(routed).collect()}
    want_acc, want_late = brute_force_stream(rows)
    assert acc == want_acc
    assert late == want_late
