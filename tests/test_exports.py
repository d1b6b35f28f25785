"""Basket and stream exports, the windows comparison and the build parity check."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from possum.plans import batch, events
from possum.plans.basket_job import exported_pair_counts, run_basket_job
from possum.sources.tables import require_inputs
from possum.streaming import routing
from possum.streaming.job import EventStream, export_stream_outputs, read_window_export


def test_basket_job_exports_ordered_pairs_and_summary(spark, sf_small, scratch):
    files = run_basket_job(spark, sf_small, os.path.join(scratch, "baskets"))
    with open(files["pairs"]) as f:
        rows = list(csv.DictReader(f))
    keys = [(-int(r["basket_count"]), r["item_a"], r["item_b"]) for r in rows]
    assert keys == sorted(keys)
    back = exported_pair_counts(spark, files["pairs"])
    expected = batch.basket_pair_counts(spark, sf_small)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    with open(files["summary"]) as f:
        summary = json.loads(f.read())
    want = batch.basket_summary(spark, sf_small).collect()[0].asDict()
    assert summary == want


def test_missing_inputs_are_all_named(spark, scratch):
    with pytest.raises(FileNotFoundError) as err:
        require_inputs(spark, [os.path.join(scratch, "a.parquet"), os.path.join(scratch, "b.parquet")])
    assert "a.parquet" in str(err.value) and "b.parquet" in str(err.value)


def test_stream_exports_round_trip(spark, sf_small, scratch):
    stream = EventStream(spark, sf_small, os.path.join(scratch, "s"), glob="pos_events.parquet").run()
    files = export_stream_outputs(stream, os.path.join(scratch, "out"))
    with open(files["summary"]) as f:
        assert json.loads(f.read()) == stream.summary().collect()[0].asDict()
    parsed = read_window_export(spark, files["windows"])
    assert routing.compare_windows(events.sales_15min_by_location(spark, sf_small), parsed).count() == 0
    with open(files["late"]) as f:
        late = list(csv.DictReader(f))
    assert [r["event_id"] for r in late] == sorted(r["event_id"] for r in late)
    assert all(len(r["event_ts"]) == 19 for r in late)


def test_compare_windows_lists_both_sides(spark):
    t = dt.datetime(2026, 4, 1, 11, 0)
    schema = "window_start timestamp_ntz, location_id bigint, event_count int, gross_sales_usd decimal(12,2)"
    actual = spark.createDataFrame([(t, 1, 2, Decimal("3.00")), (t, 2, 1, Decimal("1.00"))], schema)
    expected = spark.createDataFrame([(t, 1, 2, Decimal("3.00")), (t, 2, 1, Decimal("1.50")),
                                      (t, 2, 1, Decimal("1.50"))], schema)
    got = sorted((r.side, r.location_id, str(r.gross_sales_usd)) for r in routing.compare_windows(actual, expected).collect())
    assert got == [("missing", 2, "1.50"), ("missing", 2, "1.50"), ("unexpected", 2, "1.00")]
