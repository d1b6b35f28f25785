"""Units that each store will sell of each menu category, by date.

Every series has a level, its recent units a day, and a weekday profile. Both come from
one pass over the daily sums, in which a date's weight halves every four weeks. Series
with few units follow the weekday profile of all stores; the more they sell, the more
their own weekdays count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.functions import sales_date
from possum.operators.staging_sql import FACT_WITH

SERIES = ("location_id", "menu_category")
HALF_LIFE_DAYS = 28
#: Units that the profile of all stores is worth against a series' own.
SHARED_UNITS = 500.0
#: Weight of the date before the forecast starts.
FULL_WEIGHT = 1 << 20


def daily_units(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units by ``sales_date``, ``location_id`` and ``menu_category``; dates without lines have no row."""
    items = catalog.select("master_item_id", F.col("category").alias("menu_category"))
    by_item = fact.groupBy(sales_date("transaction_ts").alias("sales_date"), "location_id", "master_item_id").agg(
        F.sum("quantity").alias("units"))
    return by_item.join(items, "master_item_id").groupBy("sales_date", *SERIES).agg(F.sum("units").alias("units"))


def _weight(day: Column | str, before: dt.date) -> Column:
    """A whole number, so that sums do not depend on the order of rows."""
    return F.round(F.pow(F.lit(0.5), F.datediff(F.lit(before), day) / HALF_LIFE_DAYS) * FULL_WEIGHT).cast("bigint")


def forecast(daily: DataFrame, start: dt.date, days: int) -> DataFrame:
    """``predicted_units`` for ``days`` dates from ``start`` on, of every series sold before ``start``.

    Learned only from dates before ``start``. Dates without sales count as zero from the store's first
    date on. Predictions are never negative, though returns can make a day's units so.
    """
    known = daily.where(F.col("sales_date") < F.lit(start))
    sums = [F.sum(F.when(F.weekday("sales_date") == day, F.col("units") * _weight("sales_date", start)).otherwise(0)) for day in range(7)]
    series = known.groupBy(*SERIES).agg(F.array(*sums).alias("sold"), F.min("sales_date").alias("first"))
    opened = F.min("first").over(Window.partitionBy("location_id"))
    dates = F.sequence(opened, F.date_sub(F.lit(start), 1))
    on = lambda day: F.aggregate(
        F.filter(dates, lambda d: F.weekday(d) == day), F.lit(0).cast("bigint"), lambda total, d: total + _weight(d, start))
    series = series.withColumn("open_days", F.array(*map(on, range(7))))

    totals = series.agg(*[F.sum(F.get(c, F.lit(day))).alias(f"{c}_{day}") for c in ("sold", "open_days") for day in range(7)])
    rate = lambda day: F.col(f"sold_{day}") / F.nullif(F.col(f"open_days_{day}"), F.lit(0))
    all_sold, all_days = (sum(F.col(f"{c}_{day}") for day in range(7)) for c in ("sold", "open_days"))
    profile = totals.select(F.array(*[F.coalesce(F.try_divide(rate(day) * all_days, all_sold), F.lit(1.0)) for day in range(7)]))

    plus = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)
    level = F.greatest(plus(F.col("sold")) / plus(F.col("open_days")), F.lit(0.0))
    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1))))
    dated = series.select("*", level.alias("level"), profile.scalar().alias("profile"), ahead.alias("sales_date"))
    at = lambda values: F.get(values, F.weekday("sales_date"))
    expected = F.greatest(F.col("level") * at("profile"), F.lit(0.0))
    own = (at("sold") / FULL_WEIGHT + SHARED_UNITS) / (at("open_days") / FULL_WEIGHT + SHARED_UNITS / expected)
    return dated.select(
        "sales_date", *SERIES, F.when(expected > 0, F.greatest(own, F.lit(0.0))).otherwise(0.0).alias("predicted_units"))


def compare_forecast(daily: DataFrame, start: dt.date, days: int) -> DataFrame:
    """The forecast of ``days`` past dates beside the units sold then and as many days earlier."""
    sold = lambda name, later: daily.select(F.date_add("sales_date", later).alias("sales_date"), *SERIES, F.col("units").alias(name))
    keys = ["sales_date", *SERIES]
    found = forecast(daily, start, days).join(sold("actual", 0), keys, "left").join(sold("earlier", days), keys, "left")
    return found.select(
        *keys, "predicted_units",
        F.coalesce("actual", F.lit(0)).alias("actual_units"), F.coalesce("earlier", F.lit(0)).alias("baseline_units"))


# What the forecast is judged by: units on the last 14 full dates and 14 days before each.
FORECAST_OUTCOMES_SQL = FACT_WITH + """,
daily AS (
  SELECT CAST(f.transaction_ts AS DATE) AS sales_date, f.location_id, m.category AS menu_category,
         CAST(SUM(f.quantity) AS BIGINT) AS units
  FROM fact f JOIN master_items m ON f.master_item_id = m.master_item_id GROUP BY ALL
),
test_dates AS (
  SELECT CAST(unnest(generate_series(MAX(sales_date) - 14, MAX(sales_date) - 1, INTERVAL 1 DAY)) AS DATE) AS sales_date FROM daily
),
series AS (
  SELECT DISTINCT location_id, menu_category FROM daily WHERE sales_date < (SELECT MIN(sales_date) FROM test_dates)
)
SELECT t.sales_date, s.location_id, s.menu_category,
       COALESCE(a.units, 0) AS actual_units, COALESCE(b.units, 0) AS baseline_units
FROM series s CROSS JOIN test_dates t
LEFT JOIN daily a ON a.sales_date = t.sales_date AND a.location_id = s.location_id AND a.menu_category = s.menu_category
LEFT JOIN daily b ON b.sales_date = t.sales_date - 14 AND b.location_id = s.location_id AND b.menu_category = s.menu_category
"""
