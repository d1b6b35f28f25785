"""Sales marts built from the fact lines.

* ``daily_menu_sales``: per UTC day, store and item, labelled with store and
  item attributes. Aggregation runs before the dimension joins, so the joins
  see one row per group instead of one per line.
* ``daily_sales_by_location``: per store and UTC day, over every fact line.
* ``window_bounds`` / ``trailing_lines`` / ``top_items_30d``: the trailing
  30-day window anchored on the latest fact timestamp and the item ranking
  inside it.

"Orders" are distinct timestamps: the exports carry no order id, and lines
of one order share their timestamp. The count is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.functions import minus_interval, sales_date
from possum.operators.staging_sql import FACT_WITH


def daily_menu_sales(fact: DataFrame, locations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (sales_date, location_id, master_item_id): lines, orders, units and sales.

    Groups of stores missing from ``locations`` (or items missing from the
    catalog) are dropped by the inner joins after aggregation. Few lines share
    a store, day and item, so counting them before a shuffle would save little.
    Each line moves once instead, into the range of its group; both exact distinct
    counts are then taken in place, and the rows come in the order in which the
    table is stored.
    """
    key = ["sales_date", "location_id", "master_item_id"]
    lines = fact.select(sales_date("transaction_ts").alias("sales_date"), *key[1:], "transaction_ts", "quantity", "amount", "source_pos")
    of_vendor = F.row_number().over(Window.partitionBy(*key, "source_pos").orderBy("transaction_ts"))
    daily = (
        lines.repartitionByRange(*key)
        .withColumn("_new_vendor", (of_vendor == 1) & F.col("source_pos").isNotNull())
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("line_items"),
            F.countDistinct("transaction_ts").alias("approx_orders"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.sum("amount").cast("decimal(12,2)").alias("gross_sales"),
            F.count_if("_new_vendor").alias("source_system_count"),
        )
    )
    stores = locations.select("location_id", "location_name", "metro")
    items = catalog.select(
        "master_item_id", F.col("category").alias("menu_category"), "base_price_usd")
    return (
        daily.join(stores, "location_id", "inner")
        .join(items, "master_item_id", "inner")
        .select(
            "sales_date", "location_id", "location_name", "metro", "master_item_id",
            "menu_category", "base_price_usd", "line_items", "approx_orders", "units_sold",
            "gross_sales", F.lit(0).cast("decimal(12,2)").alias("discount_amount"),
            F.col("gross_sales").alias("net_sales"), "source_system_count",
        )
    )


def daily_sales_by_location(fact: DataFrame) -> DataFrame:
    """Per (location_id, sales_date) over all fact lines; no dimension join.

    Not a roll-up of ``daily_menu_sales``: distinct timestamps do not add
    across items, and that table drops unknown stores.
    """
    return (
        fact.groupBy("location_id", sales_date("transaction_ts").alias("sales_date"))
        .agg(
            F.count(F.lit(1)).alias("line_items"),
            F.countDistinct("transaction_ts").alias("approx_orders"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.sum("amount").cast("decimal(12,2)").alias("revenue"),
        )
    )


def approx_orders_by_location_day(fact: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Distinct order timestamps per store and UTC day, estimated within 5%.

    A HyperLogLog sketch per group. It keeps the values themselves while they
    are few, so small groups are counted exactly, and its memory is bounded
    however many lines a store-day holds.
    """
    return (
        fact.groupBy("location_id", sales_date("transaction_ts").alias("sales_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("transaction_ts").cast("string"), log2_buckets)).cast("double").alias("approx_orders"))
    )


def window_bounds(fact: DataFrame, days: int = 30) -> DataFrame:
    """One row: ``window_end`` is the latest fact timestamp, ``window_start``
    exactly ``days`` days (24-hour days) earlier. NULLs when there are no lines."""
    return fact.agg(F.max("transaction_ts").alias("window_end")).select(
        minus_interval("window_end", days=days).alias("window_start"), "window_end"
    )


def trailing_lines(fact: DataFrame, days: int = 30) -> DataFrame:
    """Fact lines with ``window_start < transaction_ts <= window_end``.

    The bound is a scalar subquery over the same lines, so the plan has no
    join: one aggregate pass finds the bound and a filter applies it.
    """
    end = fact.agg(F.max("transaction_ts")).scalar()
    return fact.where(
        (F.col("transaction_ts") > minus_interval(end, days=days))
        & (F.col("transaction_ts") <= end)
    )


def trailing_lines_between(fact: DataFrame, start, end) -> DataFrame:
    """Fact lines in ``(start, end]`` for bounds already known as values.

    Used on stored fact tables partitioned by ``sales_date``: literal bounds
    let Spark prune whole date partitions and push the filter to Parquet.
    """
    pruned = fact
    if "sales_date" in fact.columns:
        pruned = fact.where(
            (F.col("sales_date") >= F.lit(start).cast("date")) & (F.col("sales_date") <= F.lit(end).cast("date"))
        )
    return pruned.where(
        (F.col("transaction_ts") > F.lit(start).cast("timestamp_ntz"))
        & (F.col("transaction_ts") <= F.lit(end).cast("timestamp_ntz"))
    )


def rank_items(totals: DataFrame) -> DataFrame:
    """Add ``rank_by_revenue`` and ``rank_by_units``: 1 plus the number of
    items with a strictly greater value, so ties share a rank and leave a gap.

    The input has one row per catalog item, so the global window sorts at
    most the catalog's size on one task, however many lines fed it.
    """
    by_revenue = Window.orderBy(F.desc("revenue"))
    by_units = Window.orderBy(F.desc("units_sold"))
    return totals.select(
        "master_item_id", "units_sold", "revenue",
        F.rank().over(by_revenue).cast("bigint").alias("rank_by_revenue"),
        F.rank().over(by_units).cast("bigint").alias("rank_by_units"),
    )


def item_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("master_item_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("amount").cast("decimal(12,2)").alias("revenue"),
    )


def top_items_30d(fact: DataFrame, days: int = 30) -> DataFrame:
    """Every item sold in the trailing window, with units, revenue and ranks."""
    return rank_items(item_totals(trailing_lines(fact, days)))


DAILY_MENU_SALES_SQL = FACT_WITH + """,
daily AS (
  SELECT CAST(transaction_ts AS DATE) AS sales_date, location_id, master_item_id,
         COUNT(*) AS line_items, COUNT(DISTINCT transaction_ts) AS approx_orders,
         CAST(SUM(quantity) AS BIGINT) AS units_sold, CAST(SUM(amount) AS DECIMAL(12,2)) AS gross_sales,
         COUNT(DISTINCT source_pos) AS source_system_count
  FROM fact GROUP BY 1, 2, 3
)
SELECT d.sales_date, d.location_id, l.location_name, l.metro, d.master_item_id,
       m.category AS menu_category, m.base_price_usd, d.line_items, d.approx_orders, d.units_sold,
       d.gross_sales, CAST(0 AS DECIMAL(12,2)) AS discount_amount, d.gross_sales AS net_sales,
       d.source_system_count
FROM daily d JOIN locations l ON d.location_id = l.location_id
JOIN master_items m ON d.master_item_id = m.master_item_id
"""

DAILY_SALES_BY_LOCATION_SQL = FACT_WITH + """
SELECT location_id, CAST(transaction_ts AS DATE) AS sales_date, COUNT(*) AS line_items,
       COUNT(DISTINCT transaction_ts) AS approx_orders, CAST(SUM(quantity) AS BIGINT) AS units_sold,
       CAST(SUM(amount) AS DECIMAL(12,2)) AS revenue
FROM fact GROUP BY 1, 2
"""

TRAILING_WINDOW_BOUNDS_SQL = FACT_WITH + """
SELECT MAX(transaction_ts) - INTERVAL 30 DAY AS window_start, MAX(transaction_ts) AS window_end FROM fact
"""

TRAILING_30D_LINES_SQL = FACT_WITH + """,
b AS (SELECT MAX(transaction_ts) AS window_end FROM fact)
SELECT f.* FROM fact f, b
WHERE f.transaction_ts > b.window_end - INTERVAL 30 DAY AND f.transaction_ts <= b.window_end
"""

TOP_ITEMS_30D_SQL = FACT_WITH + """,
b AS (SELECT MAX(transaction_ts) AS window_end FROM fact),
t AS (
  SELECT f.master_item_id, CAST(SUM(f.quantity) AS BIGINT) AS units_sold,
         CAST(SUM(f.amount) AS DECIMAL(12,2)) AS revenue
  FROM fact f, b
  WHERE f.transaction_ts > b.window_end - INTERVAL 30 DAY AND f.transaction_ts <= b.window_end
  GROUP BY 1
)
SELECT master_item_id, units_sold, revenue,
       CAST(RANK() OVER (ORDER BY revenue DESC) AS BIGINT) AS rank_by_revenue,
       CAST(RANK() OVER (ORDER BY units_sold DESC) AS BIGINT) AS rank_by_units
FROM t
"""



def hourly_sales_by_location(fact: DataFrame) -> DataFrame:
    """Per store, UTC day and hour of day: lines, distinct order timestamps,
    units and revenue, for daypart staffing and prep planning."""
    return (
        fact.groupBy(
            "location_id", sales_date("transaction_ts").alias("sales_date"),
            F.hour("transaction_ts").alias("sales_hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("line_items"),
            F.countDistinct("transaction_ts").alias("approx_orders"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.sum("amount").cast("decimal(12,2)").alias("revenue"),
        )
    )


HOURLY_SALES_BY_LOCATION_SQL = FACT_WITH + """
SELECT location_id, CAST(transaction_ts AS DATE) AS sales_date, CAST(hour(transaction_ts) AS INTEGER) AS sales_hour,
       COUNT(*) AS line_items, COUNT(DISTINCT transaction_ts) AS approx_orders,
       CAST(SUM(quantity) AS BIGINT) AS units_sold, CAST(SUM(amount) AS DECIMAL(12,2)) AS revenue
FROM fact GROUP BY 1, 2, 3
"""




def payment_mix_by_location(fact: DataFrame) -> DataFrame:
    """Per store, UTC month and cleaned payment method: lines, revenue and the
    method's share of the store-month revenue. A blank payment method is
    reported as NULL. The share window sees at most a handful of methods per
    store and month."""
    month = F.trunc(sales_date("transaction_ts"), "month").alias("sales_month")
    per_method = fact.groupBy("location_id", month, "payment_method").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.sum("amount").cast("decimal(18,2)").alias("revenue"),
    )
    store_month = Window.partitionBy("location_id", "sales_month")
    total = F.sum("revenue").over(store_month)
    return per_method.withColumn(
        "revenue_share",
        F.when(total != 0, (F.col("revenue") / total).cast("double")),
    )


PAYMENT_MIX_BY_LOCATION_SQL = FACT_WITH + """,
m AS (
  SELECT location_id, CAST(date_trunc('month', transaction_ts) AS DATE) AS sales_month, payment_method,
         COUNT(*) AS line_items, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
  FROM fact GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN SUM(revenue) OVER (PARTITION BY location_id, sales_month) <> 0
               THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY location_id, sales_month) AS DOUBLE)
          END AS revenue_share
FROM m
"""


__all__ = [
    "approx_orders_by_location_day", "daily_menu_sales", "daily_sales_by_location", "hourly_sales_by_location",
    "item_totals", "payment_mix_by_location", "rank_items", "top_items_30d", "trailing_lines", "trailing_lines_between",
    "window_bounds",
]
