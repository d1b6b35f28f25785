"""Find benchmark items inside documents, in DataFrame operations only.

1. A window can only resemble an item with which it shares runs of shingles. The
   place of a shared shingle in both says where an item-sized window lies.
2. Windows and items get SimHash fingerprints. The 64 bits are cut into one block
   more than the radius, so two fingerprints within the radius agree in a whole
   block. Windows meet the items of their size through equal blocks.
3. Pairs within the radius are compared by their shingles, each weighted by how often
   it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\v\f\r"
BITS = 64


def words(text: Column) -> Column:
    """Lower-case words; splitting at one fixed character is much faster than by an expression."""
    spaced = reduce(lambda t, space: F.replace(t, F.lit(space), F.lit(" ")), WHITE_SPACE, F.lower(text))
    return F.array_remove(F.split(spaced, " "), "")


def shingles(column: str, width: int, of: Callable[..., Column], step: int = 1) -> Column:
    """``of`` the words of every ``step``-th shingle; an array of words shorter than ``width`` has none."""
    whole = F.col(column)
    starts = F.when(F.size(whole) >= width, F.sequence(F.lit(0), F.size(whole) - width, F.lit(step)))
    return F.transform(starts, lambda i: of(*[F.get(whole, i + k) for k in range(width)]))


def simhash(hashes: Column) -> Column:
    """64 bits, each set if it is set in more than half of the hashes."""
    ones = lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit))
    value = lambda bit: F.when(2 * ones(bit) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).otherwise(F.lit(0).cast("bigint"))
    bits = F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("bigint"), lambda bits, bit: bits.bitwiseOR(value(bit)))
    return F.coalesce(bits, F.lit(0).cast("bigint"))  # never null, or joins would first compute it again to filter nulls


def blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint's bits in ``radius + 1`` numbered blocks."""
    edges = [k * BITS // (radius + 1) for k in range(radius + 2)]
    cut = lambda a, b: F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    return F.array(*[F.struct(F.lit(k).alias("block"), cut(a, b).alias("bits")) for k, (a, b) in enumerate(zip(edges, edges[1:]))])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Summed minima over summed maxima of how often each shingle occurs in two arrays."""
    times = lambda shingle, among: F.size(F.filter(among, lambda x: x == shingle))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, s: n + F.least(times(s, a), times(s, b)))
    return shared / (F.size(a) + F.size(b) - shared)


def fingerprinted(rows: DataFrame, width: int, radius: int) -> DataFrame:
    """Add ``shingles`` of the column ``words``, their ``fingerprint``, and a row for each of its blocks."""
    rows = rows.withColumn("shingles", shingles("words", width, lambda *w: F.concat_ws(" ", *w)))
    rows = rows.withColumn("hashes", F.transform("shingles", lambda s: F.xxhash64(s)))
    rows = rows.withColumn("fingerprint", simhash(F.col("hashes"))).drop("hashes", "words")
    return rows.withColumn("at", F.explode(blocks(F.col("fingerprint"), radius)))


def safe_step(n_shingles: list[int], least_similarity: float) -> int:
    """How many of a window's shingles may be skipped between two that are looked up.

    A window as similar as asked holds at least ``shared`` of an item's shingles.
    The others cut them into runs, and every shingle of the longest run is the
    item's; one is looked up if the step is no longer than that run.
    """
    steps = [1_000]
    for n in n_shingles:
        shared = math.ceil(round(2 * least_similarity * n / (1 + least_similarity), 6))
        steps.append(math.ceil(shared / (n - shared + 1)))
    return max(1, min(steps))


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
    width: int = 5, least_similarity: float = 0.8, radius: int = 19,
) -> DataFrame:
    """``doc``, ``item``, ``similarity``, ``first_word`` and ``n_words`` of each item found in a document.

    Windows have as many words as the item, or are the whole text if that is shorter.

    An item found several times in a document has one row, for its most similar
    and then first window. Null keys, null texts, and texts or items of fewer than ``width``
    words have no row. Fingerprints of texts as similar as ``least_similarity`` differ in
    some ten bits; the ``radius`` leaves room for the spread around that.
    """
    items = items.select(F.col(item_key).alias("item"), words(F.col(item_text)).alias("words")).where("item is not null").distinct()
    sizes = items.select(F.size("words").alias("n")).where(F.col("n") >= width).distinct().collect()
    step = safe_step([row.n - width + 1 for row in sizes], least_similarity)

    def hashed(rows: DataFrame, keep: Column, step: int) -> DataFrame:
        found = F.posexplode(shingles("words", width, lambda *w: F.xxhash64(*w), step)).alias("at", "hash")
        return rows.select(keep, found).withColumn("at", F.col("at") * step)

    parts = hashed(items, F.size("words").alias("n_words"), 1).distinct()
    known = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    places = hashed(known.select("doc", words(F.col("text")).alias("words")), F.col("doc"), step)
    starts = places.join(parts.withColumnRenamed("at", "within"), "hash").select(
        "doc", (F.col("at") - F.col("within")).alias("first_word"), "n_words"
    )
    starts = starts.distinct().groupBy("doc").agg(F.collect_set(F.struct("first_word", "n_words")).alias("starts"))

    found = known.join(starts, "doc").select("doc", words(F.col("text")).alias("all"), "starts")
    windows = found.select("doc", "all", F.explode("starts").alias("start")).select("doc", "all", "start.*")
    inside = F.greatest(F.lit(0), F.least("first_word", F.size("all") - F.col("n_words")))
    windows = windows.withColumn("first_word", inside)
    windows = windows.select("doc", "first_word", "n_words", F.slice("all", F.col("first_word") + 1, F.col("n_words")).alias("words"))
    windows = fingerprinted(windows, width, radius)
    index = fingerprinted(items.withColumn("n_words", F.size("words")), width, radius).select(
        "item", "n_words", "at", F.col("shingles").alias("item_shingles"), F.col("fingerprint").alias("item_fingerprint")
    )
    near = windows.join(index, ["n_words", "at"]).where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= radius)
    near = near.withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles")))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "n_words")).alias("best")
    found = near.where(F.col("similarity") >= least_similarity).groupBy("doc", "item").agg(best)
    return found.select("doc", "item", "best.similarity", (-F.col("best.before")).alias("first_word"), "best.n_words")


def without_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay."""
    leaks = benchmark_leaks(docs, items, key, text, **options).select(F.col("doc").alias(key)).distinct()
    return docs.join(leaks, key, "left_anti")
