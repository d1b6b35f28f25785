"""Why a store's revenue changed from one period to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions import minus_interval
from possum.operators.staging_sql import FACT_WITH


def explain_revenue_change(fact: DataFrame, days: int = 30) -> DataFrame:
    """Each store's revenue in the last two periods and what made the difference.

    The latest period ends with the latest line. Items with units sold in both
    periods changed by volume (more or fewer units at the old price) and by price
    (the new units at another price); all others changed the range on offer. The
    three effects add up to the change in revenue. Volume and price effects are
    rounded to six places, as sums of doubles depend on their order.
    """
    end = fact.agg(F.max("transaction_ts")).scalar()
    is_current = F.col("transaction_ts") > minus_interval(end, days=days)
    lines = fact.where(F.col("transaction_ts") > minus_interval(end, days=2 * days))
    total = lambda column, own: F.sum(F.when(own, F.col(column)).otherwise(0))
    items = lines.groupBy("location_id", "master_item_id").agg(
        total("quantity", ~is_current).alias("old_units"), total("quantity", is_current).alias("new_units"),
        total("amount", ~is_current).alias("old_revenue"), total("amount", is_current).alias("new_revenue"),
    )
    comparable = (F.col("old_units") > 0) & (F.col("new_units") > 0)
    old_price = F.when(comparable, F.col("old_revenue").cast("double") / F.when(comparable, F.col("old_units")))
    volume = (F.col("new_units") - F.col("old_units")) * old_price
    price = F.col("new_revenue").cast("double") - F.col("new_units") * old_price
    changed_range = F.when(~comparable, F.col("new_revenue") - F.col("old_revenue"))
    effect = lambda change: F.round(F.coalesce(F.sum(change), F.lit(0.0)), 6)
    money = "decimal(12,2)"
    return items.groupBy("location_id").agg(
        F.sum("old_revenue").cast(money).alias("previous_revenue"), F.sum("new_revenue").cast(money).alias("current_revenue"),
        effect(volume).alias("volume_effect"), effect(price).alias("price_effect"),
        F.coalesce(F.sum(changed_range), F.lit(0)).cast(money).alias("range_effect"),
    )


EXPLAIN_REVENUE_CHANGE_SQL = FACT_WITH + """,
b AS (SELECT MAX(transaction_ts) AS e FROM fact),
old AS (
  SELECT location_id, master_item_id, SUM(quantity) AS units, SUM(amount) AS revenue FROM fact, b
  WHERE transaction_ts > e - INTERVAL 60 DAY AND transaction_ts <= e - INTERVAL 30 DAY GROUP BY ALL
),
new AS (
  SELECT location_id, master_item_id, SUM(quantity) AS units, SUM(amount) AS revenue FROM fact, b
  WHERE transaction_ts > e - INTERVAL 30 DAY GROUP BY ALL
),
items AS (
  SELECT location_id, COALESCE(old.revenue, 0) AS r0, COALESCE(new.revenue, 0) AS r1, old.units AS u0, new.units AS u1,
         COALESCE(old.units > 0 AND new.units > 0, FALSE) AS both_sold
  FROM old FULL JOIN new USING (location_id, master_item_id)
)
SELECT location_id, CAST(SUM(r0) AS DECIMAL(12,2)) AS previous_revenue, CAST(SUM(r1) AS DECIMAL(12,2)) AS current_revenue,
       ROUND(COALESCE(SUM((u1 - u0) * (r0::DOUBLE / u0)) FILTER (both_sold), 0), 6) AS volume_effect,
       ROUND(COALESCE(SUM(r1::DOUBLE - u1 * (r0::DOUBLE / u0)) FILTER (both_sold), 0), 6) AS price_effect,
       CAST(COALESCE(SUM(r1 - r0) FILTER (NOT both_sold), 0) AS DECIMAL(12,2)) AS range_effect
FROM items GROUP BY location_id
"""
