"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with, for every linked id.

    ``links`` has two columns of ids. Each round ties the larger neighbours of
    every node, then its smaller ones, to the smallest of them, until all trees
    are stars. Neighbours are never gathered in one place: each step is a
    minimum by node and a join. Null ids link nothing.
    """
    a, b = links.columns
    pair = lambda x, y: (F.greatest(x, y).alias("high"), F.least(x, y).alias("low"))
    known = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = stored(known.select(*pair(F.col(a), F.col(b))).where("high != low").distinct(), "links")
    state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    while True:
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        larger = larger.distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(smallest, "high").select(*pair(F.col("low"), F.col("least")))
        edges = stored(smaller.unionAll(smallest.toDF("high", "low")).where("high != low").distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            roots = edges.select("low").distinct().select(F.col("low").alias("id"), F.col("low").alias("component"))
            return edges.toDF("id", "component").unionAll(roots)
