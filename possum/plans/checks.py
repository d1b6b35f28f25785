"""Data-quality, layout and run-log queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from possum.operators import feeds, followups, layouts, quality, runlog, voids
from possum.plans.batch import fact_lines, staged_lines
from possum.sources.tables import read_feeds, read_table


def unmatched_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor item names that match no catalog alias."""
    return quality.unmatched_item_lines(staged_lines(spark, data_dir))


def catalog_alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor names mapped to more than one catalog item."""
    return quality.catalog_alias_conflicts(feeds.item_alias_map(read_table(spark, data_dir, "master_items")))


def staged_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids on more than one feed line."""
    return quality.staged_duplicate_ids(read_feeds(spark, data_dir))


def unexpected_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment values outside the accepted set after cleaning."""
    return quality.unexpected_payment_methods(read_feeds(spark, data_dir))


def orphan_location_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of stores missing from the store list."""
    return quality.orphan_location_lines(read_feeds(spark, data_dir), read_table(spark, data_dir, "locations"))


def store_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a listed store delivered no lines."""
    return followups.store_reporting_gaps(read_feeds(spark, data_dir), read_table(spark, data_dir, "locations"))


def suggest_item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog items with the name closest to each unmatched one."""
    return followups.suggest_item_matches(unmatched_item_lines(spark, data_dir), read_table(spark, data_dir, "master_items"))


def vendor_switch_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores seen in more than one vendor's feed, with dates per vendor."""
    return quality.vendor_switch_locations(read_feeds(spark, data_dir), read_table(spark, data_dir, "locations"))


def render_clover_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines in the clover export layout."""
    return layouts.render_clover_layout(fact_lines(spark, data_dir), read_table(spark, data_dir, "master_items"))


def render_square_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines in the square export layout."""
    return layouts.render_square_layout(fact_lines(spark, data_dir), read_table(spark, data_dir, "master_items"))


def render_toast_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines in the toast export layout."""
    return layouts.render_toast_layout(fact_lines(spark, data_dir), read_table(spark, data_dir, "master_items"))


def match_voids_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every voided line with the sale it cancels."""
    return voids.match_voids_to_sales(staged_lines(spark, data_dir))


def latest_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the newest batch run."""
    return runlog.latest_run_health(read_table(spark, data_dir, "pipeline_runs"),
                                    read_table(spark, data_dir, "step_runs"))


def run_log_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the run-log tables."""
    return runlog.run_log_null_counts(read_table(spark, data_dir, "pipeline_runs"),
                                      read_table(spark, data_dir, "step_runs"))


def orphan_step_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step rows without a run row."""
    return runlog.orphan_step_runs(read_table(spark, data_dir, "pipeline_runs"),
                                   read_table(spark, data_dir, "step_runs"))


def step_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions, failures and elapsed time per build step."""
    return runlog.step_timings(read_table(spark, data_dir, "step_runs"))
