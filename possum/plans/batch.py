"""Batch sales queries over a folder of raw tables.

Every function takes ``(spark, data_dir)``, reads the raw Parquet tables it
needs from ``data_dir`` and returns a lazy DataFrame; nothing runs until the
caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from possum.operators import baskets, feeds, local_time, marts, revenue
from possum.session import stored
from possum.sources.tables import read_feeds, read_table


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of the three vendor exports, typed, with catalog ids."""
    return feeds.stage_transactions(read_feeds(spark, data_dir), read_table(spark, data_dir, "master_items"))


def fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table: staged lines whose item matched the catalog."""
    return feeds.fact_sales(staged_lines(spark, data_dir))


def localize_sales_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines with their store's UTC offset and local time."""
    staged = feeds.stage_transactions(read_feeds(spark, data_dir), read_table(spark, data_dir, "master_items"), "left", "utc_offset_minutes")
    locations = read_table(spark, data_dir, "locations")
    clocks = stored(local_time.metro_clocks(staged.where("source_pos = 'toast'"), locations), "metro_clocks")
    lines = staged.where("master_item_id is not null").drop("source_item_name")
    return local_time.localize(lines, locations, clocks)


def _vendor_lines(spark: SparkSession, data_dir: str, vendor: str) -> DataFrame:
    raw = read_table(spark, data_dir, f"{vendor}_transactions")
    return feeds.normalize_feed(raw, read_table(spark, data_dir, "master_items"), vendor)


def normalize_clover_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clover export in staged-line form."""
    return _vendor_lines(spark, data_dir, "clover")


def normalize_square_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square export in staged-line form."""
    return _vendor_lines(spark, data_dir, "square")


def normalize_toast_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toast export in staged-line form, local offset times converted to UTC."""
    return _vendor_lines(spark, data_dir, "toast")


def item_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's vendor names as one lookup table."""
    return feeds.item_alias_map(read_table(spark, data_dir, "master_items"))


def daily_menu_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, store and item: lines, orders, units and sales, labelled."""
    return marts.daily_menu_sales(
        fact_lines(spark, data_dir),
        read_table(spark, data_dir, "locations"),
        read_table(spark, data_dir, "master_items"),
    )


def daily_sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and UTC day over all fact lines."""
    return marts.daily_sales_by_location(fact_lines(spark, data_dir))


def hourly_sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, UTC day and hour: lines, orders, units and revenue."""
    return marts.hourly_sales_by_location(fact_lines(spark, data_dir))


def payment_mix_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, UTC month and payment method: lines, revenue and revenue share."""
    return marts.payment_mix_by_location(fact_lines(spark, data_dir))


def approx_orders_by_location_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct order timestamps per store and UTC day."""
    return marts.approx_orders_by_location_day(fact_lines(spark, data_dir))


def trailing_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing 30-day window anchored on the latest fact timestamp."""
    return marts.window_bounds(fact_lines(spark, data_dir))


def trailing_30d_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines inside the trailing 30-day window."""
    return marts.trailing_lines(fact_lines(spark, data_dir))


def top_items_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold in the trailing 30 days, ranked by revenue and by units."""
    return marts.top_items_30d(fact_lines(spark, data_dir))


def explain_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: how volume, prices and range changed revenue between the last two 30-day periods."""
    return revenue.explain_revenue_change(fact_lines(spark, data_dir))


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched vendor lines with payment methods exactly as stored."""
    return feeds.basket_lines(read_feeds(spark, data_dir), read_table(spark, data_dir, "master_items"))


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets rebuilt from vendor, store, timestamp and payment method."""
    return baskets.build_baskets(basket_lines(spark, data_dir))


def eligible_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets with at least two distinct items."""
    return baskets.eligible_baskets(build_baskets(spark, data_dir))


def basket_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets holding each unordered item pair."""
    return baskets.basket_pair_counts(build_baskets(spark, data_dir))


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total baskets, eligible baskets and distinct pairs, as one row."""
    return baskets.basket_summary(baskets.basket_tallies(build_baskets(spark, data_dir)))


def top_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pairs bought together most often."""
    return baskets.top_pairs(basket_pair_counts(spark, data_dir))


def pair_association_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, confidence and lift of every co-purchased pair."""
    return baskets.pair_association_metrics(stored(baskets.basket_tallies(build_baskets(spark, data_dir)), "basket_tallies"))
