"""Reports that start a repair: missing store exports and misspelt item names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.functions import sales_date
from possum.operators.feeds import VENDOR_SPECS, item_alias_map, union_feeds
from possum.operators.staging_sql import STAGED_CTE


def store_reporting_gaps(feeds: Mapping[str, DataFrame], locations: DataFrame) -> DataFrame:
    """Runs of dates without a line of a listed store, over all vendors.

    The dates end before the latest one, which may be incomplete. A marker before
    the first date and one after the last make the outer gaps like any other.
    """
    parts = [df.select(F.col("location_id").cast("bigint").alias("location_id"), sales_date(VENDOR_SPECS[v].transaction_ts()).alias("day"))
             for v, df in feeds.items()]
    days = union_feeds(*parts).distinct()
    before, after = F.date_sub(days.agg(F.min("day")).scalar(), 1), days.agg(F.max("day")).scalar()
    markers = locations.select("location_id", F.explode(F.array(before, after)).alias("day"))
    listed = days.join(locations.select("location_id"), "location_id", "left_semi").unionByName(markers).distinct()
    following = F.lead("day").over(Window.partitionBy("location_id").orderBy("day"))
    return listed.withColumn("following", following).where(F.datediff("following", "day") > 1).select(
        "location_id", F.date_add("day", 1).alias("gap_start"), F.date_sub("following", 1).alias("gap_end"),
        (F.datediff("following", "day") - 1).alias("gap_days"),
    )


def _comparable(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


#: The alias with the fewest edits so far, kept with all others that take as many. A comparison ends where it takes more.
NEAREST_ALIASES = """aggregate(_aliases, named_struct('edits', {most}, 'items', cast(array() as array<string>)), (best, a) ->
  if(coalesce(levenshtein(_name, a.name, best.edits), -1) < 0, best, named_struct(
    'edits', levenshtein(_name, a.name),
    'items', if(size(best.items) > 0 and levenshtein(_name, a.name) = best.edits, array_append(best.items, a.item), array(a.item)))))"""


def suggest_item_matches(unmatched: DataFrame, catalog: DataFrame, most_edits: int | None = None) -> DataFrame:
    """The catalog items whose alias takes the fewest edits to become each unmatched name.

    A join finds the names that equal an alias but for case and outer spaces. Only the others are
    compared with all aliases, which form one array, by as many tasks as a shuffle has partitions.
    With ``most_edits``, names that are further from every alias have no row; with 0, the join is all it takes.
    """
    alias = item_alias_map(catalog).select(_comparable(F.col("source_item_name")).alias("name"), F.col("master_item_id").alias("item"))
    same = alias.groupBy(F.col("name").alias("_name")).agg(F.collect_set("item").alias("_same"))
    named = unmatched.withColumn("_name", _comparable(F.col("source_item_name")))
    columns = lambda distance, items: ["source_pos", "source_item_name", distance.alias("distance"), F.array_sort(F.array_distinct(items)).alias("suggested_items"), "lines", "amount"]
    if most_edits == 0:
        return named.join(same, "_name").select(*columns(F.lit(0), F.col("_same")))
    n_tasks = int(unmatched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = named.join(same, "_name", "left").repartition(n_tasks, "source_item_name", "source_pos")
    aliases = alias.where("name is not null").agg(F.collect_set(F.struct("name", "item"))).scalar()
    most = 2**31 - 1 if most_edits is None else most_edits
    equal = F.struct(F.lit(0).alias("edits"), F.col("_same").alias("items"))
    found = spread.withColumn("_aliases", aliases).withColumn("_found", F.when(F.col("_same").isNotNull(), equal).otherwise(F.expr(NEAREST_ALIASES.format(most=most))))
    if most_edits is not None:
        found = found.where("size(_found.items) > 0")
    return found.select(*columns(F.when(F.size("_found.items") > 0, F.col("_found.edits")), F.col("_found.items")))


STORE_REPORTING_GAPS_SQL = "WITH " + STAGED_CTE + """,
days AS (SELECT DISTINCT location_id, CAST(transaction_ts AS DATE) AS day FROM staged),
span AS (SELECT unnest(generate_series(MIN(day), MAX(day) - 1, INTERVAL 1 DAY))::DATE AS day FROM days),
missing AS (
  SELECT l.location_id, s.day, s.day - CAST(ROW_NUMBER() OVER (PARTITION BY l.location_id ORDER BY s.day) AS INTEGER) AS run
  FROM locations l CROSS JOIN span s ANTI JOIN days d ON d.location_id = l.location_id AND d.day = s.day
)
SELECT location_id, MIN(day) AS gap_start, MAX(day) AS gap_end, CAST(COUNT(*) AS INTEGER) AS gap_days
FROM missing GROUP BY location_id, run
"""
