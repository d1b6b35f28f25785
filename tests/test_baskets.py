"""Basket job operators: reference SQL (pairs by self-join) and edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from possum.functions import item_pairs


def test_item_pairs_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, None), (2, []), (3, ["A"]), (4, ["B", "A", "A"]), (5, ["c", "a", "b"])],
        "id int, items array<string>",
    )
    got = {r.id: [(p.item_a, p.item_b) for p in r.pairs]
           for r in df.select("id", item_pairs("items").alias("pairs")).collect()}
    assert got == {1: [], 2: [], 3: [], 4: [("A", "B")], 5: [("a", "b"), ("a", "c"), ("b", "c")]}


def _lines(spark, rows):
    return spark.createDataFrame(
        [(f"L{i}", pos, loc, item, 1, Decimal("1.00"), ts, pay) for i, (pos, loc, item, ts, pay) in enumerate(rows)],
        "line_id string, source_pos string, location_id bigint, master_item_id string, quantity int, "
        "amount_usd decimal(12,2), transaction_ts timestamp_ntz, payment_method string",
    )
