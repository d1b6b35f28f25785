"""Fact lines rendered in a vendor's export layout.

The inverse of the feed normalizers: normalizing a rendered export as that
vendor's feed gives back the fact lines, apart from the vendor tag, dropped
fractions of a second and blank payment methods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions import format_seconds
from possum.operators.staging_sql import FACT_WITH


def _with_alias(fact: DataFrame, catalog: DataFrame, alias_column: str) -> DataFrame:
    names = catalog.select("master_item_id", F.col(alias_column).alias("item_name"))
    return fact.join(names, "master_item_id", "inner")


def render_clover_layout(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cents, split UTC date and ``HH:mm:ss`` time, clover item names."""
    return _with_alias(fact, catalog, "clover_name").select(
        "transaction_id", "location_id", "item_name",
        (F.col("amount") * 100).cast("int").alias("amount_cents"),
        "quantity",
        F.coalesce(F.col("payment_method"), F.lit("")).alias("payment_method"),
        F.col("transaction_ts").cast("date").alias("txn_date"),
        F.substring(format_seconds("transaction_ts"), 12, 8).alias("txn_time"),
    )


def render_square_layout(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dollars, square item names and the naive UTC timestamp, fractions kept."""
    return _with_alias(fact, catalog, "square_name").select(
        "transaction_id", "location_id", "item_name", "amount", "quantity",
        F.coalesce(F.col("payment_method"), F.lit("")).alias("payment_method"),
        F.col("transaction_ts").alias("transaction_at"),
    )


def render_toast_layout(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dollars, toast item names, UTC time as text with a ``+00:00`` offset."""
    return _with_alias(fact, catalog, "toast_name").select(
        "transaction_id", "location_id", "item_name", "amount", "quantity",
        F.coalesce(F.col("payment_method"), F.lit("")).alias("payment_method"),
        F.concat(format_seconds("transaction_ts"), F.lit("+00:00")).alias("transaction_ts"),
    )


RENDER_CLOVER_LAYOUT_SQL = FACT_WITH + """
SELECT f.transaction_id, f.location_id, m.clover_name AS item_name,
       CAST(f.amount * 100 AS INTEGER) AS amount_cents, f.quantity,
       COALESCE(f.payment_method, '') AS payment_method, CAST(f.transaction_ts AS DATE) AS txn_date,
       strftime(f.transaction_ts, '%H:%M:%S') AS txn_time
FROM fact f JOIN master_items m ON f.master_item_id = m.master_item_id
"""

RENDER_SQUARE_LAYOUT_SQL = FACT_WITH + """
SELECT f.transaction_id, f.location_id, m.square_name AS item_name, f.amount, f.quantity,
       COALESCE(f.payment_method, '') AS payment_method, f.transaction_ts AS transaction_at
FROM fact f JOIN master_items m ON f.master_item_id = m.master_item_id
"""

RENDER_TOAST_LAYOUT_SQL = FACT_WITH + """
SELECT f.transaction_id, f.location_id, m.toast_name AS item_name, f.amount, f.quantity,
       COALESCE(f.payment_method, '') AS payment_method,
       strftime(f.transaction_ts, '%Y-%m-%d %H:%M:%S') || '+00:00' AS transaction_ts
FROM fact f JOIN master_items m ON f.master_item_id = m.master_item_id
"""
