"""Sales on their store's local clock.

Only the toast export writes UTC offsets. They show each metro's clock, and
so give the offset of every other vendor's sales there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def metro_clocks(toast_lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Per metro, the spans of UTC time with one offset: ``metro``, ``starts``, ``ends`` (exclusive), ``metro_offset``.

    A span starts at the first toast line with its offset; the first of a metro has no start
    and the last no end. Of offsets written at one instant the smallest counts. Lines are first
    reduced to the changes within each hour, so no task holds all lines of a metro, and the
    result has as many rows as clocks were changed.
    """
    read = toast_lines.join(_metros(locations), "location_id").groupBy("metro", "transaction_ts") \
        .agg(F.min("utc_offset_minutes").alias("metro_offset"))
    hour = Window.partitionBy("metro", F.date_trunc("hour", "transaction_ts")).orderBy("transaction_ts")
    metro = Window.partitionBy("metro").orderBy("transaction_ts")
    changes = lambda rows, over: rows.withColumn("_before", F.lag("metro_offset").over(over)) \
        .where(~F.col("_before").eqNullSafe(F.col("metro_offset")))
    spans = changes(changes(read, hour), metro)
    return spans.select(
        "metro", F.when(F.col("_before").isNotNull(), F.col("transaction_ts")).alias("starts"),
        F.lead("transaction_ts").over(metro).alias("ends"), "metro_offset",
    )


def localize(lines: DataFrame, locations: DataFrame, clocks: DataFrame) -> DataFrame:
    """Add ``local_ts`` and fill ``utc_offset_minutes`` where a line has none of its own.

    Such a line takes the offset of its store's metro. Lines of unlisted stores, or of metros
    without toast lines, keep NULL in both columns.
    """
    at = F.col("transaction_ts")
    within = (F.col("starts").isNull() | (F.col("starts") <= at)) & (F.col("ends").isNull() | (at < F.col("ends")))
    found = lines.join(_metros(locations), "location_id", "left").alias("_lines") \
        .join(clocks.alias("_clocks"), (F.col("_lines.metro") == F.col("_clocks.metro")) & within, "left")
    offset = F.coalesce("utc_offset_minutes", "metro_offset")
    return found.select(
        *[F.col(f"_lines.{c}") for c in lines.columns if c != "utc_offset_minutes"],
        offset.alias("utc_offset_minutes"), F.timestamp_add("MINUTE", offset, at).alias("local_ts"),
    )


def _metros(locations: DataFrame) -> DataFrame:
    return locations.where("metro is not null").groupBy("location_id").agg(F.min("metro").alias("metro"))


LOCALIZE_SALES_TIMES_SQL = r"""
WITH raw AS (
  SELECT transaction_id, 'clover' AS source_pos, location_id, item_name, quantity,
         CAST(CAST(amount_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS amount,
         CAST(CAST(txn_date AS VARCHAR) || ' ' || txn_time AS TIMESTAMP) AS transaction_ts, payment_method, NULL AS written
  FROM clover_transactions
  UNION ALL
  SELECT transaction_id, 'square', location_id, item_name, quantity, amount, transaction_at, payment_method, NULL
  FROM square_transactions
  UNION ALL
  SELECT transaction_id, 'toast', location_id, item_name, quantity, amount,
         timezone('UTC', CAST(transaction_ts AS TIMESTAMPTZ)), payment_method, right(transaction_ts, 6)
  FROM toast_transactions
),
lines AS (
  SELECT raw.*, l.metro,
         CAST(written[1] || '1' AS INTEGER) * (CAST(written[2:3] AS INTEGER) * 60 + CAST(written[5:6] AS INTEGER)) AS own
  FROM raw LEFT JOIN locations l USING (location_id)
),
clock AS (SELECT metro, transaction_ts AS at_ts, MIN(own) AS minutes FROM lines WHERE own IS NOT NULL AND metro IS NOT NULL GROUP BY 1, 2),
earliest AS (SELECT metro, arg_min(minutes, at_ts) AS minutes FROM clock GROUP BY 1),
sold AS (
  SELECT x.*, m.master_item_id FROM lines x JOIN master_items m
    ON x.item_name = CASE x.source_pos WHEN 'clover' THEN m.clover_name WHEN 'square' THEN m.square_name ELSE m.toast_name END
),
timed AS (
  SELECT s.*, COALESCE(s.own, c.minutes, e.minutes) AS utc_offset_minutes
  FROM sold s ASOF LEFT JOIN clock c ON s.metro = c.metro AND s.transaction_ts >= c.at_ts
  LEFT JOIN earliest e ON s.metro = e.metro
)
SELECT transaction_id, source_pos, CAST(location_id AS BIGINT) AS location_id, master_item_id, quantity, amount, transaction_ts,
       NULLIF(regexp_replace(payment_method, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS payment_method,
       utc_offset_minutes, transaction_ts + utc_offset_minutes * INTERVAL 1 MINUTE AS local_ts
FROM timed
"""
