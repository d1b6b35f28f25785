"""Links between texts that share most of their word shingles.

Two texts link when ``100 * shared >= percent * united`` over their sets of
shingles. No link is lost:

1. Two linked sets share at least one shingle among the first few of each, in
   any one order of all shingles. Long shingles come first, as they are rare,
   and shingles common in the corpus last. Texts that share one of these keys
   are tied into families.
2. In a family, an R-tree indexes each set as a point: its shingles counted by
   hash group. The summed minima of two points bound the overlap of their sets, and
   a node's largest coordinates bound it for all points below. Only pairs that
   pass are compared shingle by shingle.

Long texts have so many keys that nearly all of them end up in one family. Such a family first meets as
finer counts, which take a small part of the texts' room, and falls apart into those whose counts allow a link.

Texts with equal sets link with the first of them, which alone is compared with
others. A family too large for one task is cut into parts by set size, and every two parts
whose sizes allow a link meet in a task of their own.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.components import connected_components
from possum.llm.text_arrays import IS_SPACE, LOWER, Texts, byte_runs, mixed
from possum.session import pass_small_batches, stored

#: Bytes of text whose shingles are compared, or counted together.
RUN_BYTES = 4_000_000
#: Bytes of text split into shingles at a time; arrays over them take some 40 times as much.
PART_BYTES = 300_000
GROUPS = 128
#: Groups of the finer counts, enough to tell texts of some ten thousand words apart.
FINE_GROUPS = 2048
LEAF = 64
#: Shingles of the texts that meet in one task, at most about twice this.
PART_SHINGLES = 1_500_000
#: A text's counts by hash group take as much memory as so many shingles.
TEXT_SHINGLES = 32
#: A shingle in this share of a run's texts, and in three of them, is common.
COMMON_SHARE = 0.001
#: Most keys named as frequent at a time; they go to every task.
FREQUENT_KEYS = 1_000_000
#: Size of the filter that finds the texts of given ids. A full one lets more texts pass, and results stay the same.
FILTER_BITS = 1 << 26
#: So many texts make a shared key a frequent one.
FREQUENT_TEXTS = 8


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash and length in letters of each distinct shingle of each text, by owner and hash.

    Words are lower-cased from A to Z. A text of fewer than ``width`` words has
    its whole sequence as one shingle; a text without words has none.
    """
    starts, ends = texts.runs(~IS_SPACE[texts.data])
    owner, sizes = texts.owner(starts), ends - starts
    words = texts.hashes(starts, ends, LOWER[texts.data])
    n = len(words)
    total, letters = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    whole = np.ones(n, bool)
    for k in range(width):
        at = np.minimum(np.arange(n) + k, max(n - 1, 0))
        inside = (np.arange(n) + k < n) & (owner[at] == owner)
        factor = np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 2**64))
        total += np.where(inside, words[at], np.uint64(k)) * factor
        letters += np.where(inside, sizes[at], 0)
        whole &= inside
    first = np.ones(n, bool)
    first[1:] = owner[1:] != owner[:-1]
    keep = whole | first
    owner, total, letters = owner[keep], mixed(total[keep]), letters[keep]
    order = np.lexsort((total, owner))
    owner, total, letters = owner[order], total[order], letters[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (total[1:] != total[:-1])
    return owner[new], total[new], letters[new]


def common_shingles(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """Hashes of shingles that many texts hold, counted over all texts.

    What is common in the corpus is common in some run of texts, so each run names
    only its own common ones. A share of the corpus bounds how many there can be.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in byte_runs(batch.column(0), RUN_BYTES):
                parts = [shingles(Texts.of(part), width)[1] for part in byte_runs(run, PART_BYTES)]
                found, times = np.unique(np.concatenate(parts), return_counts=True)
                common = times >= max(3, COMMON_SHARE * len(run))
                yield pa.RecordBatch.from_arrays([pa.array(found[common].view(np.int64)), pa.array(times[common])], ["shingle", "n"])

    n_docs = docs.count()
    counted = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") >= max(3, COMMON_SHARE * n_docs / 2)).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def held(values: np.ndarray, in_sorted: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(in_sorted):
        return np.zeros(len(values), bool)
    return in_sorted[np.minimum(np.searchsorted(in_sorted, values), len(in_sorted) - 1)] == values


def set_keys(docs: DataFrame, key: str, text: str, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """``id``, ``n_shingles``, ``digest``, and ``keys``: the shingles of which linked sets share at least one.

    Equal sets have equal digests. ``common`` are shingles to be chosen last.
    """
    common = docs.sparkSession.sparkContext.broadcast(common)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for run in byte_runs(batch.column(1), PART_BYTES):
                owner, hashes, letters = shingles(Texts.of(run), width)
                size = np.bincount(owner, minlength=len(run))
                sums, ends = np.append(np.uint64(0), np.cumsum(hashes)), np.cumsum(size)
                digest = sums[ends] - sums[ends - size]
                order = np.lexsort((hashes, -letters, held(hashes, common.value), owner))
                place = np.arange(len(order)) - (ends - size)[owner]
                n_keys = np.where(size > 0, size + (-percent * size) // 100 + 1, 0)
                kept = hashes[order][place < n_keys[owner]]
                keys = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_keys)]), pa.int32()), pa.array(kept.view(np.int64)))
                columns = [batch.column(0).slice(at, len(run)), pa.array(size), pa.array(digest.view(np.int64)), keys]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "digest", "keys"])
                at += len(run)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(choose, f"id {kind}, n_shingles long, digest long, keys array<long>")


def counts_by_group(owner: np.ndarray, hashes: np.ndarray, n_sets: int, groups: int, kind: type) -> np.ndarray:
    """How many shingles of each set fall into each hash group."""
    points = np.zeros((n_sets, groups), kind)
    bounds = np.searchsorted(owner, np.arange(n_sets + 1))
    for start in range(0, n_sets, 1000):
        end = min(start + 1000, n_sets)
        rows = slice(bounds[start], bounds[end])
        cells = (owner[rows] - start) * groups + (hashes[rows] % np.uint64(groups)).astype(np.int64)
        points[start:end] = np.bincount(cells, minlength=(end - start) * groups).reshape(-1, groups)
    return points


class CountTree:
    """Sets of shingles as points of counts by hash group, in leaves of points of like size."""

    def __init__(self, owner: np.ndarray, hashes: np.ndarray, n_sets: int, percent: int):
        self.hashes, self.percent = hashes, percent
        self.index(counts_by_group(owner, hashes, n_sets, GROUPS, np.int32))

    def index(self, points: np.ndarray) -> None:
        self.sizes = points.sum(1, dtype=np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        self.order = np.lexsort((points.argmax(1), self.sizes))
        self.points = points[self.order]
        self.place = np.argsort(self.order)
        self.leaves = np.arange(0, len(points), LEAF)
        self.corners = np.maximum.reduceat(self.points, self.leaves)
        self.least = np.minimum.reduceat(self.sizes[self.order], self.leaves)
        self.left = np.ones(len(points), bool)  # by place: not yet in a group
        self.left_in = np.diff(np.append(self.leaves, len(points)))

    def may_link(self, size: int, sizes: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        return (100 + self.percent) * overlap >= self.percent * (size + sizes)

    def take(self, places: np.ndarray) -> None:
        self.left[places] = False
        np.subtract.at(self.left_in, places // LEAF, 1)

    def linked(self, member: int) -> np.ndarray:
        """Take and return the sets without a group that link with a set."""
        point, size = self.points[self.place[member]], self.sizes[member]
        open_ = np.flatnonzero(self.left_in)
        open_ = open_[self.may_link(size, self.least[open_], np.minimum(self.corners[open_], point).sum(1, dtype=np.int64))]
        places = (open_[:, None] * LEAF + np.arange(LEAF)).ravel()
        places = places[places < len(self.left)]
        places = places[self.left[places]]
        own = None if self.hashes is None else self.hashes[self.bounds[member] : self.bounds[member + 1]]
        found = [places[:0]]
        for start in range(0, len(places), 1000):  # copies of points and shingles stay small
            some = places[start : start + 1000]
            some = some[self.may_link(size, self.sizes[self.order[some]], np.minimum(self.points[some], point).sum(1, dtype=np.int64))]
            if own is None or not len(some):
                found.append(some)
                continue
            sets = self.order[some]
            sizes = self.sizes[sets]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(self.bounds[sets] - (ends - sizes), sizes)
            shared = np.add.reduceat(held(self.hashes[at], own).astype(np.int64), ends - sizes)
            found.append(some[self.may_link(size, sizes, shared)])
        places = np.concatenate(found)
        self.take(places)
        return self.order[places]


class PointTree(CountTree):
    """Points alone: sets link if their counts allow it."""

    def __init__(self, points: np.ndarray, percent: int):
        self.hashes, self.percent = None, percent
        self.index(points)


def linked_groups(tree: CountTree) -> np.ndarray:
    """For each set, the first one of the group that links connect it with; -1 for empty sets."""
    group = np.full(len(tree.sizes), -1)
    for first in np.flatnonzero(tree.sizes):
        if group[first] < 0:
            tree.take(tree.place[[first]])
            group[first] = first
            waiting = deque([first])
            while waiting:
                found = tree.linked(waiting.popleft())
                group[found] = first
                waiting.extend(found.tolist())
    return group


def shared_key_ties(keys: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all ids under one shingle whose set sizes allow a link."""
    return ties_and_counts(keys, percent)[0]


def ties_and_counts(keys: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The pairs of ``shared_key_ties``, and how many ids they connect under each shingle of many.

    ``keys`` has ``shingle``, ``n_shingles`` and ``id``. Under a shingle, rows are
    sorted by set size and cut where the next set is too large for the one before
    it. Sorting is by range, so that a shingle of very many texts spreads over several
    tasks. Each task ties the rows between two cuts to the first of them; the shingles at
    its edges are then tied across tasks.

    Counts have ``shingle``, ``id``, the first of the ids tied, and ``n``. A shingle may have several to be
    added up; those below ``FREQUENT_TEXTS`` are left out unless they go on in another batch.
    """

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shingle", "a", "b", "n"]
        none = lambda n: pa.nulls(n, pa.int64())
        shingle, size, first = None, 0, None  # of the last row, and the first id of its run
        for batch in batches:
            if not len(batch):
                continue
            values, sizes, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            before = np.append(size, sizes[:-1])
            begins = np.append(values[0] != shingle, values[1:] != values[:-1]) | (100 * before < percent * sizes)
            if first is None:
                yield pa.RecordBatch.from_arrays([batch.column(0)[:1], ids[:1], ids[:1], none(1)], names)
                first = ids[:0]
            pool = pa.concat_arrays([first, ids])
            at = np.maximum.accumulate(np.where(begins, np.arange(len(ids)) + len(first), 0))
            tied = np.flatnonzero(~begins)
            yield pa.RecordBatch.from_arrays([none(len(tied)), ids.take(tied), pool.take(at[tied]), none(len(tied))], names)
            starts = np.flatnonzero(np.append(True, begins[1:]))
            n = np.diff(np.append(starts, len(ids)))
            many = n >= FREQUENT_TEXTS
            many[[0, -1]] = True
            firsts = pool.take(at[starts[many]])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(starts[many]), firsts, firsts, pa.array(n[many])], names)
            shingle, size, first = values[-1], sizes[-1], pool.take(at[-1:])
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([shingle], pa.int64()), first, first, none(1)], names)

    kind = keys.schema["id"].dataType.simpleString()
    order = ["shingle", "n_shingles", "id"]
    ranged = keys.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
    ties = stored(ranged.mapInArrow(tie, f"shingle long, a {kind}, b {kind}, n long"), "ties")
    edges = ties.where("shingle is not null and n is null").select("shingle", "a")
    across = edges.join(edges.groupBy("shingle").agg(F.min("a").alias("b")), "shingle")
    pairs = ties.where("shingle is null").select("a", "b").unionAll(across.select("a", "b"))
    return pairs, ties.where("n is not null").select("shingle", F.col("a").alias("id"), "n")


def links_in_meetings(members: DataFrame, compare: Callable[[pa.Table], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Pairs ``a``, ``b`` that ``compare`` yields for rows of whole meetings, in order of ``meeting``."""

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0  # whole meetings, and the open one at the end
        for batch in batches:
            for start in range(0, len(batch), 500):
                waiting.append(batch.slice(start, 500))
                size += waiting[-1].nbytes
                if size < RUN_BYTES:
                    continue
                rows = pa.Table.from_batches(waiting)
                meeting = rows["meeting"].to_numpy()
                whole = int(np.searchsorted(meeting, meeting[-1]))
                if whole:
                    yield from compare(rows.slice(0, whole))
                    rows = rows.slice(whole)
                waiting, size = rows.to_batches(), 0 if whole else -rows.nbytes
        if waiting:
            yield from compare(pa.Table.from_batches(waiting))

    kind = members.schema["id"].dataType.simpleString()
    return members.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare_all, f"a {kind}, b {kind}")


def grouped_links(ids: pa.Array, meeting: np.ndarray, tree: Callable[[int, int], CountTree]) -> pa.RecordBatch:
    """Each id with the first of its group, for all that are not the first; ``tree`` indexes a range of rows."""
    begins = np.flatnonzero(np.append(True, meeting[1:] != meeting[:-1]))
    a, b = [], []
    for start, end in zip(begins, np.append(begins[1:], len(meeting))):
        group = linked_groups(tree(start, end))
        tied = np.flatnonzero((group >= 0) & (group != np.arange(end - start)))
        a.append(tied + start)
        b.append(group[tied] + start)
    return pa.RecordBatch.from_arrays([ids.take(np.concatenate(a)), ids.take(np.concatenate(b))], ["a", "b"])


def verified_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all linked texts which meet; ``members`` has ``meeting``, ``id`` and ``text``."""

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Rows of whole meetings, in order."""
        meeting, ids = rows["meeting"].to_numpy(), rows["id"].combine_chunks()
        owner, hashes = [], []
        offset = 0
        for run in byte_runs(rows["text"].combine_chunks(), PART_BYTES):
            of, found, _ = shingles(Texts.of(run), width)
            owner.append(of + offset)
            hashes.append(found)
            offset += len(run)
        owner, hashes = np.concatenate(owner), np.concatenate(hashes)

        def tree(start: int, end: int) -> CountTree:
            low, high = np.searchsorted(owner, [start, end])
            return CountTree(owner[low:high] - start, hashes[low:high], end - start, percent)

        yield grouped_links(ids, meeting, tree)

    return links_in_meetings(members.select("meeting", "id", "text"), compare)


def fine_counts(texts: DataFrame, width: int) -> DataFrame:
    """``id`` and ``counts``, the shingles of its ``text`` by fine hash group as two-byte numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for run in byte_runs(batch.column(1), PART_BYTES):
                owner, hashes, _ = shingles(Texts.of(run), width)
                points = counts_by_group(owner, hashes, len(run), FINE_GROUPS, np.uint16)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(run)), pa.array([p.tobytes() for p in points], pa.binary())], ["id", "counts"])
                at += len(run)

    return texts.select("id", "text").mapInArrow(count, f"id {texts.schema['id'].dataType.simpleString()}, counts binary")


def possible_links(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all ids which meet and whose ``counts`` allow a link."""

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        points = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint16).reshape(-1, FINE_GROUPS)
        yield grouped_links(rows["id"].combine_chunks(), rows["meeting"].to_numpy(), lambda start, end: PointTree(points[start:end], percent))

    return links_in_meetings(members.select("meeting", "id", "counts"), compare)


def first_of_equal(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The smallest ``id`` of each different set, and pairs ``a``, ``b`` that connect all ids of equal sets."""
    known = sets.where("id is not null and n_shingles > 0")
    firsts = known.groupBy("digest", "n_shingles").agg(F.min("id").alias("id")).select("id").distinct()
    ties = shared_key_ties(known.select(F.col("digest").alias("shingle"), "n_shingles", "id"), 100)
    return stored(firsts, "different_sets"), ties.where("a != b")


def families_of(sets: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """``id``, ``family`` and ``parts`` of the ``compared`` ids that share a key with another of them.

    ``parts`` is the number of pieces that a family is cut into for comparison.
    """
    return families_and_counts(sets, compared, percent)[0]


def families_and_counts(sets: DataFrame, compared: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``families_of``, and the counts of keys that many texts share."""
    keys = sets.where(F.col("id").isNotNull()).select("id", "n_shingles", F.explode("keys").alias("shingle"))
    ties, counts = ties_and_counts(keys, percent)
    families = connected_components(ties).withColumnRenamed("component", "family")
    return in_parts(families.join(compared, "id", "left_semi"), sets), counts


def in_parts(families: DataFrame, sets: DataFrame) -> DataFrame:
    """Families of two or more, with the number of ``parts`` that each is cut into for comparison."""
    weight = F.sum(F.col("n_shingles") + TEXT_SHINGLES).alias("weight")
    weights = sets.select("id", "n_shingles").join(families, "id").groupBy("family").agg(weight, F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("weight") / PART_SHINGLES).cast("int").alias("parts")
    return stored(families.join(weights.select("family", parts), "family"), "families")


def meetings(families: DataFrame, sets: DataFrame, percent: int, weight: Column | None = None) -> DataFrame:
    """``id`` and ``meeting`` so that all sets of a family that may link meet, once or more.

    Sets are ordered by size and cut into parts of about equal weight. As linked sets differ little
    in size, a part meets only some of the others. A text weighs as much as its shingles, if ``weight`` does
    not say how many others take its room.
    """
    whole = families.where("parts = 1").select("id", F.xxhash64("family").alias("meeting"))
    size = F.col("n_shingles")
    weight = size + TEXT_SHINGLES if weight is None else weight
    large = families.where("parts > 1").join(sets.select("id", "n_shingles"), "id")
    banded = large.select("id", "family", "n_shingles", F.floor(20 * F.log(size)).alias("band"))
    bands = banded.groupBy("family", "band").agg(F.sum(weight).alias("weight"))
    earlier = Window.partitionBy("family").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.withColumn("before", F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    part = F.floor((F.col("before") + share * F.col("weight")) / PART_SHINGLES)
    placed = stored(banded.join(bands, ["family", "band"]).select("id", "family", "n_shingles", part.alias("part")), "parts")

    ranges = placed.groupBy("family", "part").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    other = ranges.select("family", F.col("part").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    may_link = (percent * F.col("low") <= 100 * F.col("other_high")) & (percent * F.col("other_low") <= 100 * F.col("high"))
    partners = ranges.join(other, "family").where(may_link & (F.col("part") != F.col("other")))
    named = partners.select("family", "part", F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"))
    alone = ranges.join(named, ["family", "part"], "left_anti").select("family", "part", F.xxhash64("family", "part").alias("meeting"))
    return whole.unionByName(placed.join(named.unionByName(alone), ["family", "part"]).select("id", "meeting"))


def frequent_keys(counts: DataFrame, ids: DataFrame) -> np.ndarray:
    """The keys that most texts share in the families of the given ids, at most ``FREQUENT_KEYS``."""
    keys = counts.join(ids, "id", "left_semi").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT_TEXTS)
    rows = keys.orderBy(F.desc("n"), "shingle").limit(FREQUENT_KEYS).select("shingle").toPandas()
    return rows["shingle"].to_numpy(np.int64).view(np.uint64)


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is among the given ones, and a few others. Only a filter of fixed size moves, not the rows."""
    place = F.xxhash64("id").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    placed = ids.select(F.bitmap_bucket_number(place).alias("block"), F.bitmap_bit_position(place).alias("position"))
    blocks = placed.groupBy("block").agg(F.bitmap_construct_agg("position").alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (at % 8).cast("int")) == 1
    found = rows.withColumn("block", F.bitmap_bucket_number(place)).join(F.broadcast(blocks), "block")
    return found.where(is_set).select(rows.columns)


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links, for every row.

    Null, empty and blank texts have no shingles and link with nothing. Rows
    with a null key link with nothing and have a null component. Rows that repeat
    a key share its component.
    """
    pass_small_batches(docs.sparkSession)
    common = common_shingles(docs, text, width)
    sets = all_sets = stored(set_keys(docs, key, text, width, percent, common), "shingle_keys")
    compared, copies = first_of_equal(sets)
    families, counts = families_and_counts(sets, compared, percent)

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    # Passages that many texts quote tie unrelated ones into large families. With
    # their shingles chosen last, most of these fall apart; families of true copies stay.
    heavy, before = families.where("parts > 1").select("id"), math.inf
    while 0 < (n_heavy := heavy.count()) < 0.7 * before:
        common = np.union1d(common, frequent_keys(counts, heavy))
        sets = stored(set_keys(likely_among(texts, heavy), "id", "text", width, percent, common), "shingle_keys")
        smaller, counts = families_and_counts(sets, heavy, percent)
        families = families.where("parts = 1").unionByName(smaller)
        heavy, before = families.where("parts > 1").select("id"), n_heavy

    if n_heavy:
        room = F.lit(FINE_GROUPS // 4)  # as many shingles take the room of a text's counts
        large = meetings(families.where("parts > 1"), all_sets, percent, room)
        near = connected_components(possible_links(fine_counts(likely_among(texts, heavy), width).join(large, "id"), percent))
        families = families.where("parts = 1").unionByName(in_parts(near.withColumnRenamed("component", "family"), all_sets))

    # Families grow with the corpus, so they are not to be broadcast, however few they are.
    met = likely_among(texts, families.select("id")).join(meetings(families, all_sets, percent).hint("merge"), "id")
    components = connected_components(verified_links(met, width, percent).unionAll(copies))
    joined = all_sets.select("id", "n_shingles").join(components, "id", "left")
    return joined.select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows without those that have a similar one with a smaller key; all columns stay."""
    groups = similar_groups(docs, key, text, width, percent)
    # Stored, so that Spark knows how few they are and leaves the texts where they are.
    extra = stored(groups.where(F.col(key) != F.col("component_id")).select(key), "similar_ones")
    return docs.join(extra, key, "left_anti")
