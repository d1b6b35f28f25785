"""Quality reports, layouts and run-log checks against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from possum.operators import feeds, followups, layouts, quality, runlog
from possum.plans import checks, events
from possum.plans.batch import fact_lines
from possum.sources.tables import read_table
from possum.streaming import routing
from tests.oracle import assert_matches_sql

CASES = [
    (checks.unmatched_item_lines, quality.UNMATCHED_ITEM_LINES_SQL),
    (checks.store_reporting_gaps, followups.STORE_REPORTING_GAPS_SQL),
    (events.restate_late_window_sales, routing.RESTATE_LATE_WINDOW_SALES_SQL),
    (checks.catalog_alias_conflicts, quality.CATALOG_ALIAS_CONFLICTS_SQL),
    (checks.staged_duplicate_ids, quality.STAGED_DUPLICATE_IDS_SQL),
    (checks.unexpected_payment_methods, quality.UNEXPECTED_PAYMENT_METHODS_SQL),
    (checks.orphan_location_lines, quality.ORPHAN_LOCATION_LINES_SQL),
    (checks.vendor_switch_locations, quality.VENDOR_SWITCH_LOCATIONS_SQL),
    (checks.render_clover_layout, layouts.RENDER_CLOVER_LAYOUT_SQL),
    (checks.render_toast_layout, layouts.RENDER_TOAST_LAYOUT_SQL),
    (checks.render_square_layout, layouts.RENDER_SQUARE_LAYOUT_SQL),
    (checks.latest_run_health, runlog.LATEST_RUN_HEALTH_SQL),
    (checks.run_log_null_counts, runlog.RUN_LOG_NULL_COUNTS_SQL),
    (checks.orphan_step_runs, runlog.ORPHAN_STEP_RUNS_SQL),
    (checks.step_timings, runlog.STEP_TIMINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_reference_sql(spark, sf_mid, query, sql):
    assert_matches_sql(query(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_reference_sql_on_odd_rows(spark, sf_odd, query, sql):
    assert_matches_sql(query(spark, sf_odd), sf_odd, sql)


def test_alias_conflict_is_found(spark):
    # A made-up catalog where two items share one square name.
    cat = spark.createDataFrame(
        [("A", "rolls", 1.0, "Roll A", "roll", "ROLL A"), ("B", "rolls", 1.0, "Roll B", "roll", "ROLL B")],
        "master_item_id string, category string, base_price_usd double, clover_name string, "
        "square_name string, toast_name string",
    )
    got = quality.catalog_alias_conflicts(feeds.item_alias_map(cat)).collect()
    assert [(r.source_pos, r.source_item_name, r.item_count, r.items) for r in got] == [("square", "roll", 2, ["A", "B"])]


def test_empty_run_log_fails(spark):
    runs = spark.createDataFrame([], "run_id string, started_at timestamp_ntz, completed_at timestamp_ntz, "
                                     "status string, error_text string")
    steps = spark.createDataFrame([], "run_id string, step_name string, status string")
    with pytest.raises(Exception, match="run log is empty"):
        runlog.latest_run_health(runs, steps).collect()


@pytest.mark.parametrize("vendor", ["clover", "square", "toast"])
def test_rendered_layout_normalizes_back_to_fact(spark, sf_small, vendor):
    catalog = read_table(spark, sf_small, "master_items")
    fact = fact_lines(spark, sf_small)
    render = {"clover": layouts.render_clover_layout, "square": layouts.render_square_layout,
              "toast": layouts.render_toast_layout}[vendor]
    back = feeds.normalize_feed(render(fact, catalog), catalog, vendor).drop("source_item_name", "source_pos")
    expected = fact.drop("source_pos")
    if vendor != "square":
        expected = expected.withColumn(
            "transaction_ts", F.date_trunc("second", "transaction_ts").cast("timestamp_ntz"))
    cols = expected.columns
    assert back.select(cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(back.select(cols)).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_in_python(spark, sf_mid):
    items = read_table(spark, sf_mid, "master_items").collect()
    aliases = {(name.strip().lower(), r.master_item_id) for r in items for name in (r.clover_name, r.square_name, r.toast_name)}
    rows = checks.suggest_item_matches(spark, sf_mid).collect()
    assert len(rows) == checks.unmatched_item_lines(spark, sf_mid).count() > 0
    for r in rows:
        found = [(edits(r.source_item_name.strip().lower(), name), item) for name, item in aliases]
        least = min(found)[0]
        assert (r.distance, r.suggested_items) == (least, sorted({i for d, i in found if d == least}))


def test_suggestions_without_a_catalog(spark, sf_small):
    catalog = read_table(spark, sf_small, "master_items").limit(0)
    row = followups.suggest_item_matches(checks.unmatched_item_lines(spark, sf_small).limit(1), catalog).first()
    assert row.distance is None and row.suggested_items == []


@pytest.mark.parametrize("most", [0, 2])
def test_suggestions_within_some_edits(spark, sf_mid, most):
    lines, catalog = checks.unmatched_item_lines(spark, sf_mid), read_table(spark, sf_mid, "master_items")
    some = sorted(followups.suggest_item_matches(lines, catalog, most_edits=most).collect())
    assert some == sorted(followups.suggest_item_matches(lines, catalog).where(f"distance <= {most}").collect()) != []
