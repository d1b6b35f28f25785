"""Voids against a plain walk over the lines; revenue changes against SQL and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from possum.operators.revenue import EXPLAIN_REVENUE_CHANGE_SQL, explain_revenue_change
from possum.operators.voids import VOID_COLUMNS, match_voids_to_sales
from possum.plans import batch, checks
from tests.oracle import assert_matches_sql

STAGED = ("transaction_id string, source_pos string, location_id bigint, source_item_name string, quantity int, "
          "amount decimal(10,2), transaction_ts timestamp_ntz")


def cancelled_sales(lines) -> dict[str, str | None]:
    """Each void takes the latest fitting sale that is left, one void after another."""
    sales = {}
    for line in lines:
        if line.quantity > 0:
            key = (line.source_pos, line.location_id, line.source_item_name, line.quantity, line.amount)
            sales.setdefault(key, []).append((line.transaction_ts, line.transaction_id))
    found = {}
    for void in sorted((line for line in lines if line.quantity < 0), key=lambda v: (v.transaction_ts, v.transaction_id)):
        left = sales.get((void.source_pos, void.location_id, void.source_item_name, -void.quantity, -void.amount), [])
        fitting = [sale for sale in left if sale[0] <= void.transaction_ts]
        found[void.transaction_id] = max(fitting)[1] if fitting else None
        if fitting:
            left.remove(max(fitting))
    return found


def test_voids_equal_a_walk_over_made_up_lines(spark):
    rng = random.Random(7)
    start = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(3000):
        quantity = rng.choice([1, 1, 1, 2, -1, -1, -2, 0])
        rows.append((f"t{rng.random():.12f}", rng.choice(["toast", "square"]), rng.randint(1, 3), rng.choice(["Soup", "soup"]),
                     quantity, Decimal(quantity * rng.choice([3, 4])), start + dt.timedelta(minutes=rng.randint(0, 400))))
    lines = spark.createDataFrame(rows, STAGED)
    result = match_voids_to_sales(lines)
    assert result.columns == [*VOID_COLUMNS, "sale_transaction_id", "sale_ts"]
    got = {r.transaction_id: r.sale_transaction_id for r in result.collect()}
    want = cancelled_sales(lines.collect())
    assert got == want
    assert None in want.values() and len(set(want.values())) > 100


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_voids_equal_a_walk_over_the_exports(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = sorted((r.transaction_id, r.sale_transaction_id or "") for r in checks.match_voids_to_sales(spark, data_dir).collect())
    want = cancelled_sales(batch.staged_lines(spark, data_dir).collect())
    assert got == sorted((void, sale or "") for void, sale in want.items())


@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_revenue_change_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(batch.explain_revenue_change(spark, data_dir), data_dir, EXPLAIN_REVENUE_CHANGE_SQL)


def test_revenue_change_by_hand(spark):
    """Store 1 sells soup at 5 instead of 4 and drops tea. Store 2 only sold before. The oldest line is outside."""
    end = dt.datetime(2026, 3, 31, 12)
    old, edge, outside = (end - dt.timedelta(days=d) for d in (40, 30, 60))
    rows = [
        (1, "soup", 10, Decimal("40.00"), edge), (1, "soup", 12, Decimal("60.00"), end), (1, "tea", 3, Decimal("6.00"), old),
        (2, "tea", 1, Decimal("2.00"), old), (3, "tea", 1, Decimal("2.00"), outside),
    ]
    fact = spark.createDataFrame(rows, "location_id bigint, master_item_id string, quantity int, amount decimal(10,2), transaction_ts timestamp_ntz")
    got = {r[0]: tuple(float(x) for x in r[1:]) for r in explain_revenue_change(fact).collect()}
    assert got == {1: (46.0, 60.0, 8.0, 12.0, -6.0), 2: (2.0, 0.0, 0.0, 0.0, -2.0)}
