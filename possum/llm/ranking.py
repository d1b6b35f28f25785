"""Highest rows and their ranks, found by counting and by ranges, never by one global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.session import stored


def nth_greatest(rows: DataFrame, column: str, n: int, parts: int = 16) -> int:
    """The ``n``-th greatest value of an integer column that has no nulls, for ``n`` from 1 to its rows.

    Each job counts the rows at or above a few thresholds and leaves one of the ``parts``
    of the interval that holds the value, until one number is left.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = -(-(high - low) // parts)
        marks = list(range(low + step, high + 1, step))
        counts = rows.agg(*(F.count_if(F.col(column) >= mark) for mark in marks)).first()
        enough = sum(count >= n for count in counts)
        high = marks[enough] - 1 if enough < len(marks) else high
        low = marks[enough - 1] if enough else low
    return low


def greatest_rows(rows: DataFrame, columns: list[str], n: int) -> Column:
    """Whether a row is one of the ``n`` greatest by ``columns``, each compared only where the ones before tie.

    The columns hold integers without nulls; together they should differ in all rows, else
    all rows that tie for the last place count.
    """
    chosen, tied = F.lit(False), F.lit(True)
    for name in columns if n > 0 else []:
        cut = nth_greatest(rows.where(tied), name, n)
        above, equal = rows.where(tied).agg(F.count_if(F.col(name) > cut), F.count_if(F.col(name) == cut)).first()
        chosen = chosen | (tied & (F.col(name) > cut))
        tied = tied & (F.col(name) == cut)
        n -= above
        if equal == n:
            break
    else:
        tied = tied & F.lit(n > 0)
    return chosen | tied


def with_ranks(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rows with their place in ``order``, from 1.

    Rows are dealt to ranges of the order; a place is that within the range plus the
    sizes of the ranges before. ``rows`` must be a stored table, as it is read twice.
    """
    ranges = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = ranges.withColumn("_place", place).join(F.broadcast(sizes.select("_range", before.alias("_before"))), "_range")
    return ranked.select(*rows.columns, (F.col("_place") + F.col("_before")).alias(name))
