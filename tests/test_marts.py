"""Staging, fact and mart queries against their reference SQL."""

from __future__ import annotations

import pytest

from possum import schemas
from possum.operators import marts, staging_sql
from possum.plans import batch
from tests.oracle import assert_matches_sql

CASES = [
    (batch.staged_lines, staging_sql.STAGE_POS_TRANSACTIONS_SQL),
    (batch.fact_lines, staging_sql.FACT_SALES_SQL),
    (batch.normalize_clover_lines, staging_sql.NORMALIZE_CLOVER_LINES_SQL),
    (batch.normalize_square_lines, staging_sql.NORMALIZE_SQUARE_LINES_SQL),
    (batch.normalize_toast_lines, staging_sql.NORMALIZE_TOAST_LINES_SQL),
    (batch.item_alias_map, staging_sql.ITEM_ALIAS_MAP_SQL),
    (batch.daily_menu_sales, marts.DAILY_MENU_SALES_SQL),
    (batch.daily_sales_by_location, marts.DAILY_SALES_BY_LOCATION_SQL),
    (batch.trailing_window_bounds, marts.TRAILING_WINDOW_BOUNDS_SQL),
    (batch.trailing_30d_lines, marts.TRAILING_30D_LINES_SQL),
    (batch.top_items_30d, marts.TOP_ITEMS_30D_SQL),
    (batch.hourly_sales_by_location, marts.HOURLY_SALES_BY_LOCATION_SQL),
    (batch.payment_mix_by_location, marts.PAYMENT_MIX_BY_LOCATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, sf_small, query, sql):
    assert_matches_sql(query(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("query,sql", CASES[:2] + CASES[6:8], ids=[c[0].__name__ for c in CASES[:2] + CASES[6:8]])
def test_query_matches_reference_sql_on_odd_rows(spark, sf_odd, query, sql):
    assert_matches_sql(query(spark, sf_odd), sf_odd, sql)


def test_ordered_daily_menu_sales_move_each_line_once(spark, sf_small, capsys):
    batch.daily_menu_sales(spark, sf_small).orderBy(*schemas.DAILY_MENU_KEY).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange rangepartitioning") == 1 and "Expand" not in plan
