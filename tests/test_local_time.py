"""Local sale times against SQL and rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from possum.operators.local_time import LOCALIZE_SALES_TIMES_SQL, localize, metro_clocks
from possum.plans import batch
from tests.oracle import assert_matches_sql

LINES = "transaction_id string, location_id bigint, transaction_ts timestamp_ntz, utc_offset_minutes int"


@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_local_times_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(batch.localize_sales_times(spark, data_dir), data_dir, LOCALIZE_SALES_TIMES_SQL)


def test_clock_changes_by_hand(spark):
    """Stores 1 and 2 share a metro whose clock changes at noon; 3 has no toast lines near, 4 no metro, 5 is not listed."""
    at = lambda hour, minute=0: dt.datetime(2026, 3, 8, hour, minute, 0, 250000)
    locations = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None)], "location_id bigint, metro string")
    toast = [("t1", 1, at(9), -300), ("t2", 1, at(10), -300), ("t3", 1, at(12), -240), ("t4", 2, at(12), -300), ("t5", 1, at(12, 30), -240),
             ("t6", 5, at(9), 60)]
    other = [("before", 2, at(1), None), ("between", 2, at(11), None), ("tie", 2, at(12), None), ("after", 2, at(23), None),
             ("metro", 3, at(9), None), ("none", 4, at(9), None), ("unlisted", 5, at(9), None)]
    clocks = metro_clocks(spark.createDataFrame(toast, LINES), locations)
    assert {tuple(r) for r in clocks.collect()} == {("A", None, at(12, 30), -300), ("A", at(12, 30), None, -240)}
    got = {r.transaction_id: (r.utc_offset_minutes, r.local_ts) for r in localize(spark.createDataFrame(toast + other, LINES), locations, clocks).collect()}
    assert len(got) == len(toast) + len(other)
    assert got["t3"] == (-240, at(8)) and got["t4"] == (-300, at(7)) and got["t6"] == (60, at(10))
    assert got["before"] == (-300, at(1) - dt.timedelta(hours=5)) and got["between"] == (-300, at(6))
    assert got["tie"] == (-300, at(7)) and got["after"] == (-240, at(19))
    assert got["metro"] == got["none"] == got["unlisted"] == (None, None)
    nothing = metro_clocks(spark.createDataFrame([], LINES), locations)
    assert {r.local_ts for r in localize(spark.createDataFrame(other, LINES), locations, nothing).collect()} == {None}
