"""Which sale each voided line cancels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VOID_COLUMNS = ["transaction_id", "source_pos", "location_id", "source_item_name", "quantity", "amount", "transaction_ts"]


def match_voids_to_sales(staged: DataFrame) -> DataFrame:
    """Every line of negative quantity with the sale it cancels, or NULLs if none is left.

    A void fits earlier sales of the same vendor, store and item name with the
    opposite quantity and amount, and cancels the latest that no void before it
    has cancelled. So sales and voids pair up like opening and closing brackets.
    The running count of sales less voids gives each line its level: a sale the
    count after it, a void the count before it. Of the lines on one level, sales
    and voids take turns, and a void's sale is the line before it. A void without
    a sale left is the first line on its level.

    Both windows stream over sorted rows, so an item sold very often needs no
    more memory than others.
    """
    is_void = F.col("quantity") < 0
    step = F.when(is_void, -1).otherwise(1)
    fits = ["source_pos", "location_id", "source_item_name", "_quantity", "_amount"]
    # A sale at the instant of a void counts as before it.
    order = ["transaction_ts", "_void", "transaction_id"]
    lines = staged.where(F.col("quantity") != 0).select(
        *VOID_COLUMNS, is_void.alias("_void"), F.abs("quantity").alias("_quantity"), (F.col("amount") * step).alias("_amount")
    )
    running = Window.partitionBy(*fits).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = lines.withColumn("_level", F.sum(step).over(running) + F.when(F.col("_void"), 1).otherwise(0))
    before = Window.partitionBy(*fits, "_level").orderBy(*order)
    return levels.select(
        *VOID_COLUMNS, "_void",
        F.lag("transaction_id").over(before).alias("sale_transaction_id"), F.lag("transaction_ts").over(before).alias("sale_ts"),
    ).where("_void").drop("_void")
