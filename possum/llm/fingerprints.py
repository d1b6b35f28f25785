"""Mergeable fingerprints of texts, in DataFrame operations only.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range.
Its size follows the text's, so a short text can be found inside a very long
one, and the union of two fingerprints is the fingerprint of both texts together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.decontamination import words
from possum.session import stored

#: One in so many hashes is kept. A short text has few, and with fewer left its likeness is lost.
SCALE = 2


def with_sketch(rows: DataFrame, text: str, name: str, width: int = 3, scale: int = SCALE) -> DataFrame:
    """Add ``name``: the sorted distinct kept hashes of a text's word shingles.

    The least hash is always kept, so only texts without words have an empty
    sketch. Texts of fewer than ``width`` words are one shingle. Null counts as empty.
    """
    rows = rows.withColumn("_words", words(F.coalesce(F.col(text), F.lit(""))))
    whole = F.col("_words")
    last = F.greatest(F.size(whole) - width, F.lit(0))
    starts = F.when(F.size(whole) > 0, F.sequence(F.lit(0), last))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(whole, i + k) for k in range(width)]))
    rows = rows.withColumn("_hashes", hashes).drop("_words")
    low = F.filter("_hashes", lambda h: h < F.lit(-(2**63) + 2**64 // scale))
    kept = F.array_sort(F.array_distinct(F.concat(low, F.array(F.array_min("_hashes")))))
    return rows.withColumn(name, F.coalesce(kept, F.array().cast("array<bigint>"))).drop("_hashes")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common; 1 for two texts without words."""
    united = F.size(F.array_union(a, b))
    return F.when(united == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / united)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second holds; null if the first has none."""
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a))


def written(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal digits, joined by spaces."""
    return F.array_join(F.transform(sketch, F.hex), " ")


def next_lower(ids: DataFrame, key: str) -> DataFrame:
    """Add ``next``: the next lower key, and for the lowest the highest. Keys are distinct and not null.

    Keys are sorted in ranges. Only the bounds of the ranges, one row for each, are
    sorted in one place.
    """
    ranged = stored(ids.repartitionByRange(key).withColumn("range", F.spark_partition_id()), "ranges")
    bounds = ranged.groupBy("range").agg(F.max(key).alias("highest"))
    down = Window.orderBy(F.desc("range"))
    top = F.first("highest").over(down)
    bounds = bounds.select("range", F.coalesce(F.lead("highest").over(down), top).alias("below"))
    within = F.lead(key).over(Window.partitionBy("range").orderBy(F.desc(key)))
    return ranged.withColumn("within", within).join(bounds, "range").select(*ids.columns, F.coalesce("within", "below").alias("next"))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one, to see how well likeness is kept.

    The edit replaces the last half of a text by as much of the beginning of the
    document with the next lower key. Columns: the key, ``n_chars``, ``edited``,
    ``sketch``, ``edited_sketch``, ``next_sketch``. Null texts count as empty.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = next_lower(rows.select("id"), "id").withColumnRenamed("id", "before")
    after = rows.join(order, F.col("id") == F.col("next")).select("before", F.col("text").alias("next_text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    # Texts take less room in a shuffle than their sketches, so those are made after the joins.
    both = rows.join(after, F.col("id") == F.col("before")).withColumn("edited", edited)
    for name, sketch in (("text", "sketch"), ("edited", "edited_sketch"), ("next_text", "next_sketch")):
        both = with_sketch(both, name, sketch)
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return both.select(F.col("id").alias(key), n_chars, "edited", "sketch", "edited_sketch", "next_sketch")
