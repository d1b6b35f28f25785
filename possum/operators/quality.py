"""Data-quality reports on the raw feeds and the catalog.

Each report groups first and joins afterwards, so any join sees one row per
group (vendor and name, or vendor and store) instead of one per line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.functions import clean_payment_method
from possum.operators.feeds import VENDOR_SPECS, union_feeds
from possum.operators.staging_sql import STAGED_CTE

# Payment methods the staging table accepts, compared case-sensitively.
ACCEPTED_PAYMENT_METHODS = ("card", "cash", "mobile", "gift_card")


def unmatched_item_lines(staged: DataFrame) -> DataFrame:
    """Vendor item names that match no catalog alias, with what the fact table loses."""
    return staged.where(F.col("master_item_id").isNull()).groupBy("source_pos", "source_item_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
    )


def catalog_alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Vendor names that belong to two or more catalog items."""
    return aliases.groupBy("source_pos", "source_item_name").agg(
        F.countDistinct("master_item_id").alias("item_count"),
        F.array_sort(F.collect_set("master_item_id")).alias("items"),
    ).where(F.col("item_count") >= 2)


def _feed_column(feeds: Mapping[str, DataFrame], *cols) -> DataFrame:
    return union_feeds(*(df.select(F.lit(v).alias("source_pos"), *cols) for v, df in feeds.items()))


def staged_duplicate_ids(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Transaction ids on more than one line, within or across feeds."""
    ids = _feed_column(feeds, "transaction_id")
    return ids.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_set("source_pos")).alias("vendors"),
    ).where(F.col("row_count") > 1)


def unexpected_payment_methods(feeds: Mapping[str, DataFrame],
                               accepted=ACCEPTED_PAYMENT_METHODS) -> DataFrame:
    """Stored payment values whose cleaned form is not accepted (NULL is accepted)."""
    counts = _feed_column(feeds, "payment_method").groupBy("source_pos", "payment_method").agg(
        F.count(F.lit(1)).alias("lines")
    )
    cleaned = clean_payment_method("payment_method")
    return counts.select("source_pos", "payment_method", cleaned.alias("cleaned_value"), "lines").where(
        F.col("cleaned_value").isNotNull() & ~F.col("cleaned_value").isin(*accepted)
    )


def orphan_location_lines(feeds: Mapping[str, DataFrame], locations: DataFrame) -> DataFrame:
    """Lines whose store is missing from the store list, per vendor and store."""
    parts = [
        df.select(F.lit(v).alias("source_pos"), F.col("location_id").cast("bigint").alias("location_id"),
                  VENDOR_SPECS[v].amount().alias("amount"))
        for v, df in feeds.items()
    ]
    per_store = union_feeds(*parts).groupBy("source_pos", "location_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(18,2)").alias("amount")
    )
    known = locations.select("location_id")
    return per_store.join(known, "location_id", "left_anti").select("source_pos", "location_id", "lines", "amount")


UNMATCHED_ITEM_LINES_SQL = "WITH " + STAGED_CTE + """
SELECT source_pos, source_item_name, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM staged WHERE master_item_id IS NULL GROUP BY 1, 2
"""

CATALOG_ALIAS_CONFLICTS_SQL = """
WITH a AS (
  SELECT 'clover' AS source_pos, clover_name AS source_item_name, master_item_id FROM master_items
  UNION ALL SELECT 'square', square_name, master_item_id FROM master_items
  UNION ALL SELECT 'toast', toast_name, master_item_id FROM master_items
)
SELECT source_pos, source_item_name, COUNT(DISTINCT master_item_id) AS item_count,
       list_sort(list_distinct(list(master_item_id))) AS items
FROM a GROUP BY 1, 2 HAVING COUNT(DISTINCT master_item_id) >= 2
"""

STAGED_DUPLICATE_IDS_SQL = """
WITH ids AS (
  SELECT transaction_id, 'clover' AS source_pos FROM clover_transactions
  UNION ALL SELECT transaction_id, 'square' FROM square_transactions
  UNION ALL SELECT transaction_id, 'toast' FROM toast_transactions
)
SELECT transaction_id, COUNT(*) AS row_count, list_sort(list_distinct(list(source_pos))) AS vendors
FROM ids GROUP BY 1 HAVING COUNT(*) > 1
"""

UNEXPECTED_PAYMENT_METHODS_SQL = r"""
WITH p AS (
  SELECT 'clover' AS source_pos, payment_method FROM clover_transactions
  UNION ALL SELECT 'square', payment_method FROM square_transactions
  UNION ALL SELECT 'toast', payment_method FROM toast_transactions
),
c AS (
  SELECT source_pos, payment_method,
         NULLIF(regexp_replace(payment_method, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS cleaned_value,
         COUNT(*) AS lines
  FROM p GROUP BY 1, 2
)
SELECT * FROM c WHERE cleaned_value IS NOT NULL AND cleaned_value NOT IN ('card', 'cash', 'mobile', 'gift_card')
"""

ORPHAN_LOCATION_LINES_SQL = """
WITH l AS (
  SELECT 'clover' AS source_pos, CAST(location_id AS BIGINT) AS location_id,
         CAST(amount_cents AS DECIMAL(18,0)) * 0.01 AS amount FROM clover_transactions
  UNION ALL SELECT 'square', location_id, amount FROM square_transactions
  UNION ALL SELECT 'toast', location_id, amount FROM toast_transactions
)
SELECT source_pos, location_id, COUNT(*) AS lines, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM l WHERE location_id NOT IN (SELECT location_id FROM locations) GROUP BY 1, 2
"""


def vendor_switch_locations(feeds: Mapping[str, DataFrame], locations: DataFrame) -> DataFrame:
    """Stores that appear in more than one vendor's feed, one row per store and vendor.

    A store that moved between POS systems shows up in both feeds; first and
    last sale dates per vendor show when it switched, and the store list's
    current vendor shows where it ended. Lines are grouped per (store,
    vendor) first, so the window over a store's vendors sees at most one row
    per vendor.
    """
    parts = [
        df.select(F.col("location_id").cast("bigint").alias("location_id"), F.lit(v).alias("source_pos"),
                  VENDOR_SPECS[v].transaction_ts().cast("date").alias("sales_date"))
        for v, df in feeds.items()
    ]
    per_vendor = union_feeds(*parts).groupBy("location_id", "source_pos").agg(
        F.min("sales_date").alias("first_sales_date"),
        F.max("sales_date").alias("last_sales_date"),
        F.count(F.lit(1)).alias("lines"),
    )
    vendors = F.count(F.lit(1)).over(Window.partitionBy("location_id"))
    multi = per_vendor.withColumn("vendor_count", vendors).where(F.col("vendor_count") > 1)
    current = locations.select("location_id", F.col("pos_system").alias("current_pos_system"))
    return multi.join(current, "location_id", "left").select(
        "location_id", "source_pos", "first_sales_date", "last_sales_date", "lines", "current_pos_system"
    )


VENDOR_SWITCH_LOCATIONS_SQL = """
WITH l AS (
  SELECT CAST(location_id AS BIGINT) AS location_id, 'clover' AS source_pos, txn_date AS sales_date
  FROM clover_transactions
  UNION ALL SELECT location_id, 'square', CAST(transaction_at AS DATE) FROM square_transactions
  UNION ALL SELECT location_id, 'toast', CAST(timezone('UTC', CAST(transaction_ts AS TIMESTAMPTZ)) AS DATE)
  FROM toast_transactions
),
v AS (
  SELECT location_id, source_pos, MIN(sales_date) AS first_sales_date, MAX(sales_date) AS last_sales_date,
         COUNT(*) AS lines
  FROM l GROUP BY 1, 2
)
SELECT v.location_id, v.source_pos, v.first_sales_date, v.last_sales_date, v.lines,
       loc.pos_system AS current_pos_system
FROM v LEFT JOIN locations loc ON v.location_id = loc.location_id
WHERE v.location_id IN (SELECT location_id FROM v GROUP BY 1 HAVING COUNT(*) > 1)
"""
