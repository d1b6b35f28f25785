"""Vendor feeds to one staged line table.

Each vendor exports sold lines in its own layout. A ``VendorSpec`` says how
that layout maps onto the staged columns; one function applies any spec, so
adding a vendor is a new spec, not new code. The item lookup is an exact
equi-join of the line's item name to that vendor's alias column of the
catalog; the catalog is small and does not grow with sales, so it is
broadcast after a size check and every feed is normalized without a shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum import schemas
from possum.functions import cents_to_amount, clean_payment_method, combine_date_time, offset_minutes, parse_offset_timestamp


@dataclass(frozen=True)
class VendorSpec:
    """How one vendor's export maps onto staged lines."""

    name: str
    alias_column: str
    amount: Callable[[], Column]
    transaction_ts: Callable[[], Column]
    utc_offset: Callable[[], Column] = lambda: F.lit(None)


VENDOR_SPECS: dict[str, VendorSpec] = {
    "clover": VendorSpec(
        "clover", "clover_name",
        amount=lambda: cents_to_amount("amount_cents"),
        transaction_ts=lambda: combine_date_time("txn_date", "txn_time"),
    ),
    "square": VendorSpec(
        "square", "square_name",
        amount=lambda: F.col("amount").cast("decimal(10,2)"),
        transaction_ts=lambda: F.col("transaction_at").cast("timestamp_ntz"),
    ),
    "toast": VendorSpec(
        "toast", "toast_name",
        amount=lambda: F.col("amount").cast("decimal(10,2)"),
        transaction_ts=lambda: parse_offset_timestamp("transaction_ts"),
        utc_offset=lambda: offset_minutes("transaction_ts"),
    ),
}


def item_alias_map(catalog: DataFrame) -> DataFrame:
    """One row per catalog item and vendor: (source_pos, source_item_name, master_item_id)."""
    pairs = [F.struct(F.lit(v).alias("source_pos"), F.col(s.alias_column).alias("source_item_name"))
             for v, s in VENDOR_SPECS.items()]
    return catalog.select(F.inline(F.array(*pairs)), "master_item_id")


def _with_items(lines: DataFrame, catalog: DataFrame, vendors: Iterable[str], how: str) -> DataFrame:
    """Add the catalog id of each line's item name. Names match exactly: case, spaces and accents count.

    The lookup of all vendors is built once and sent to the lines. An alias that
    names two items is an error, as it would multiply lines.
    """
    ids = item_alias_map(catalog).where(F.col("source_pos").isin(*vendors)).groupBy("source_pos", "source_item_name").agg(
        F.min("master_item_id").alias("_low"), F.max("master_item_id").alias("_high")
    )
    clash = F.raise_error(F.concat("source_pos", F.lit(" alias names two catalog items: "), "source_item_name"))
    lookup = ids.select("source_pos", "source_item_name", F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(
        F.when(F.col("_low").isNotNull(), clash)).alias("master_item_id"))
    return lines.join(lookup, ["source_pos", "source_item_name"], how)


def _typed_lines(raw: DataFrame, vendor: str) -> DataFrame:
    """One vendor's lines with staged names and types, the payment method as stored."""
    spec = VENDOR_SPECS[vendor]
    return raw.select(
        "transaction_id",
        F.lit(vendor).alias("source_pos"),
        F.col("location_id").cast("bigint").alias("location_id"),
        F.col("item_name").alias("source_item_name"),
        F.col("quantity").cast("int").alias("quantity"),
        spec.amount().alias("amount"),
        spec.transaction_ts().alias("transaction_ts"),
        "payment_method",
        spec.utc_offset().cast("int").alias("utc_offset_minutes"),
    )


def stage_transactions(feeds: Mapping[str, DataFrame], catalog: DataFrame, how: str = "left", *extra: str) -> DataFrame:
    """The staging table: every line of every feed, typed, with its catalog id.

    ``how="left"`` keeps unmatched lines with a NULL ``master_item_id``;
    ``how="inner"`` drops them. ``extra`` names further columns to keep, such as
    ``utc_offset_minutes``, the offset that a line was written with. Lines are not shuffled: the feeds are read one
    after another and joined to one broadcast lookup.
    """
    lines = union_feeds(*(_typed_lines(raw, vendor) for vendor, raw in feeds.items()))
    return _with_items(lines, catalog, feeds, how).select(
        "transaction_id", "source_pos", "location_id", "source_item_name", "master_item_id",
        "quantity", "amount", "transaction_ts",
        clean_payment_method("payment_method").alias("payment_method"), *extra,
    )


def normalize_feed(raw: DataFrame, catalog: DataFrame, vendor: str, how: str = "left") -> DataFrame:
    """One vendor export in staged-line form."""
    return stage_transactions({vendor: raw}, catalog, how)


def normalize_clover(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clover: cents to dollars, split UTC date and time joined."""
    return normalize_feed(raw, catalog, "clover")


def normalize_square(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Square: the naive timestamp is already UTC; fractions are kept."""
    return normalize_feed(raw, catalog, "square")


def normalize_toast(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Toast: local time with an offset, in either text form, to UTC."""
    return normalize_feed(raw, catalog, "toast")


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; nothing is de-duplicated."""
    return functools.reduce(lambda a, b: a.unionByName(b), dfs)


def fact_sales(staged: DataFrame) -> DataFrame:
    """Staged lines whose item matched the catalog, without the source name.

    Stores are not checked and voids or comps stay: the fact table holds
    every sold line the catalog knows.
    """
    return staged.where(F.col("master_item_id").isNotNull()).select(*schemas.FACT_COLUMNS)


def basket_lines(feeds: Mapping[str, DataFrame], catalog: DataFrame) -> DataFrame:
    """The basket job's own lines: matched lines only, payment method as stored.

    Unlike staging, the payment method is not cleaned, so ``' card'`` and
    ``'card'`` stay different and split baskets exactly as the export does.
    """
    lines = union_feeds(*(_typed_lines(raw, vendor) for vendor, raw in feeds.items()))
    return _with_items(lines, catalog, feeds, "inner").select(
        F.col("transaction_id").alias("line_id"), "source_pos", "location_id", "master_item_id", "quantity",
        F.col("amount").cast("decimal(12,2)").alias("amount_usd"), "transaction_ts", "payment_method",
    )
