"""Groups of vectors that point almost the same way.

Random hashes of a vector's direction, strung together, give an order in which close
vectors often stand near each other. Every pass sorts all vectors by other hashes and
compares each with those shortly before it; links of all passes are united. Within the
groups found, links are then counted in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from possum.llm.components import connected_components
from possum.session import stored

#: Hashes in a sort key, and bits for each.
HASHES, HASH_BITS = 4, 15
#: Most vectors of a group that are compared with as many others at once.
BLOCK_ROWS = 4096


def directions(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length scaled to length 1, one a row."""
    x = np.asarray(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sort_key(vector: Column, size: int, seed: int) -> Column:
    """Random hashes of a direction, one after another in a number.

    A hash names the axis closest to the vector, and on which side, after a random rotation.
    """
    turns = np.random.default_rng(seed).normal(size=(HASHES, size, size))

    @F.arrow_udf("bigint")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        axes = [np.linalg.qr(turn)[0] for turn in turns]
        for batch in batches:
            x, key = directions(batch), np.zeros(len(batch), np.int64)
            for axis in axes if len(batch) else []:
                turned = x @ axis
                closest = np.abs(turned).argmax(axis=1)
                key = (key << HASH_BITS) | (2 * closest + (turned[np.arange(len(x)), closest] > 0)) % 2**HASH_BITS
            yield pa.array(key)

    return keys(vector)


def joined(links: np.ndarray) -> np.ndarray:
    """For rows and columns of a link matrix, whose last columns are its rows: the first column each is joined with."""
    n = len(links)
    first = np.arange(links.shape[1])
    while True:
        before = first.copy()
        first[-n:] = np.minimum(first[-n:], np.where(links, first, links.shape[1]).min(axis=1))
        first = np.minimum(first, np.where(links, first[-n:, None], links.shape[1]).min(axis=0))
        first = first[first]
        if (first == before).all():
            return first


def near_in_order(rows: DataFrame, least: float, window: int) -> DataFrame:
    """``a`` and ``b``: links that join all vectors whose cosine is ``least`` or more and that stand close to each other.

    ``rows`` has an id and a vector, equal vectors one after another. Each vector is compared with
    at least ``window`` different ones before it in its partition.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, seen = np.zeros(0, np.int64), None
        for batch in batches:
            for start in range(0, len(batch), window):
                part = batch.slice(start, window)
                x = directions(part.column(1))
                x = x if seen is None else np.concatenate([seen, x])
                ids = np.concatenate([ids, np.asarray(part.column(0))])
                first = np.append(True, (x[1:] != x[:-1]).any(axis=1))
                leader = ids[np.maximum.accumulate(np.where(first, np.arange(len(x)), 0))]
                found = [(ids[~first], leader[~first])]
                new = int(first[len(x) - len(part) :].sum())
                ids, x = ids[first], x[first]
                if new:
                    links = x[-new:] @ x.T >= least
                    links[np.arange(new), np.arange(len(x) - new, len(x))] = True
                    if links.sum() > new:
                        to = joined(links)
                        moved = to != np.arange(len(x))
                        found.append((ids[moved], ids[to[moved]]))
                ids, seen = ids[-window:], x[-window:]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


@F.arrow_udf(DoubleType())
def cosine(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for a, b in batches:
        yield pa.array(np.einsum("ij,ij->i", directions(a), directions(b)) if len(a) else [], pa.float64())


def count_links(members: DataFrame, least: float) -> DataFrame:
    """``id`` and ``n_links``, the other vectors of its group within ``least``, for ``id``, ``vector`` and ``component``.

    Vectors within half the allowed angle of the group's first are all linked with each other, so only
    the others are compared, in blocks.
    """
    half = np.sqrt((1 + least) / 2) + 1e-12
    firsts = members.where("id = component").select("component", F.col("vector").alias("first"))
    placed = members.join(firsts, "component").withColumn("inner", cosine("vector", "first") >= half).drop("first")
    placed = stored(placed, "placed")
    sizes = placed.groupBy("component").agg(F.count_if("inner").alias("n_inner"), F.count_if(~F.col("inner")).alias("n_outer"))
    inner = placed.where("inner").join(sizes, "component").select("id", (F.col("n_inner") - 1).alias("n_links"))

    blocks = lambda n: F.ceil(n / BLOCK_ROWS).cast("int")
    own_block = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    every_block = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    all_rows = F.col("n_inner") + F.col("n_outer")
    mixed = placed.join(sizes.where("n_outer > 0"), "component")
    columns = ["component", "id", "vector", "inner"]
    outer_side = mixed.where("not inner").select(*columns, own_block(F.col("n_outer")).alias("i"), every_block(all_rows).alias("j"), F.lit(True).alias("asks"))
    all_side = mixed.select(*columns, every_block(F.col("n_outer")).alias("i"), own_block(all_rows).alias("j"), F.lit(False).alias("asks"))

    def compare(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        ids, inner, asks = (np.asarray(part[name]) for name in ("id", "inner", "asks"))
        x = directions(part["vector"].combine_chunks())
        links = (x[asks] @ x[~asks].T >= least) & (ids[asks][:, None] != ids[~asks])
        of_all = links.sum(axis=0)[inner[~asks]]
        found = np.concatenate([ids[asks], ids[~asks][inner[~asks]]]), np.concatenate([links.sum(axis=1), of_all])
        return pa.table({"id": found[0], "n_links": found[1].astype(np.int64)})

    blocks_apart = outer_side.unionByName(all_side).repartition("component", "i", "j")  # else large groups stay whole
    others = blocks_apart.groupBy("component", "i", "j").applyInArrow(compare, "id long, n_links long")
    return inner.unionByName(others).groupBy("id").agg(F.sum("n_links").alias("n_links"))


def vector_groups(vectors: DataFrame, vec_id: str, vector: str, least: float = 0.9, passes: int = 4, window: int = 512) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Vectors are linked where their cosine is ``least`` or more; a component is the smallest id that
    links lead to, and its vector is kept. No link below ``least`` is made; a group that no pass brings
    together stays apart, so more ``passes`` or a wider ``window`` find more. Vectors that are null or
    zero, hold null or non-finite values, or are shorter than the longest link with nothing, nor do null ids.
    Rows that repeat an id count as one vector.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector"))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    sound = rows.where(F.col("id").isNotNull() & (F.size("vector") == size) & usable)
    links = None
    for seed in range(passes):
        order = [sort_key(F.col("vector"), size, seed).alias("key"), F.xxhash64("vector").alias("same")]
        dealt = sound.select("id", "vector", *order).repartitionByRange("key", "same", "id").sortWithinPartitions("key", "same", "id")
        found = near_in_order(dealt, least, window)
        links = found if links is None else links.unionByName(found)
    components = stored(connected_components(links).dropDuplicates(["id"]), "components")
    counts = count_links(sound.join(components, "id").dropDuplicates(["id"]), least)
    found = components.join(counts, "id")
    result = rows.select("id").join(found, "id", "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"),
    )
