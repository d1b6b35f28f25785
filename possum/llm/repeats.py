"""Remove every long byte string that also stands somewhere else in the corpus.

All suffixes of a corpus would take hundreds of times its size. Only some are
needed: every string of ``length`` bytes has a mark, the 40 bytes in it with the least
hash, and equal strings have equal marks at equal places. So suffixes start at marks
only, each with the bytes around it that its mark stands for.

1. Marks are counted; a filter of fixed size remembers those that repeat.
2. Suffixes at repeated marks are dealt by sampled splitters into ranges of their leading
   bytes, and sorted in each range. Equal marks are then neighbours, and the strings
   around them are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.text_arrays import Texts, byte_runs

MARK = 40
RUN_BYTES = 2_000_000
#: Size of the filter of repeated marks. A full filter lets more suffixes pass, and results stay the same.
FILTER_BITS = 1 << 27
#: Size of the bitmaps that Spark builds.
BLOCK_BYTES = 4096


def marks(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and position of each mark, and the first and last start of the strings that it stands for."""
    n = len(texts.data) - MARK + 1
    none = np.zeros(0, np.int64)
    if n < 1:
        return none.astype(np.uint64), none, none, none
    every = np.arange(n)
    least, place, covered = texts.hashes(every, every + MARK), every, 1
    span = length - MARK + 1  # places at which a string's mark can start
    while covered < span:
        step = min(covered, span - covered)
        left, right = slice(0, max(0, len(least) - step)), slice(step, None)
        first = least[left] <= least[right]
        least, place = np.where(first, least[left], least[right]), np.where(first, place[left], place[right])
        covered += step
    starts = np.arange(len(place))
    owner = texts.owner(starts)
    whole = starts + length <= texts.bounds[owner + 1]
    starts, place, least = starts[whole], place[whole], least[whole]
    new = np.ones(len(starts), bool)
    new[1:] = (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(starts))[: len(at)] - 1
    return least[at], place[at], starts[at], starts[last]


def repeated_mark_blocks(docs: DataFrame, text: str, length: int) -> DataFrame:
    """``block``, counted from 1, and ``bits``: a bit for each hash value, set if a mark with that value may repeat.

    A block has 4,096 bytes, so all of them together never take more than the filter, however many marks repeat.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in byte_runs(batch.column(0), RUN_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(marks(Texts.of(run), length)[0].view(np.int64))], ["mark"])

    repeated = docs.select(text).mapInArrow(find, "mark long").groupBy("mark").count().where("count > 1")
    value = F.col("mark").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    placed = repeated.select(F.bitmap_bucket_number(value).alias("block"), F.bitmap_bit_position(value).alias("position"))
    return placed.groupBy("block").agg(F.bitmap_construct_agg("position").alias("bits"))


def repeated_marks(docs: DataFrame, text: str, length: int) -> np.ndarray:
    """The filter of repeated marks as one array of bytes."""
    found = np.zeros((-(-FILTER_BITS // (8 * BLOCK_BYTES)), BLOCK_BYTES), np.uint8)
    for row in repeated_mark_blocks(docs, text, length).collect():
        found[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``id``, ``start`` and ``end`` in bytes of runs of strings that stand elsewhere too; runs may overlap.

    Keys are distinct; a null key is a document like any other. Texts shorter than ``length`` have none.
    """
    known = docs.sparkSession.sparkContext.broadcast(repeated_marks(docs, text, length))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for run in byte_runs(batch.column(1), RUN_BYTES):
                texts = Texts.of(run)
                mark, place, first, last = marks(texts, length)
                bit = mark & np.uint64(FILTER_BITS - 1)
                keep = (known.value[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                place, first, last = place[keep], first[keep], last[keep]
                owner = texts.owner(first)
                data = texts.data.tobytes()
                around = [data[a:b] for a, b in zip(first.tolist(), (last + length).tolist())]
                lead = [data[a : a + MARK] for a in place.tolist()]
                ids = batch.column(0).take(pa.array(owner + at))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lead, pa.binary()), ids, pa.array(first - texts.bounds[owner]), pa.array(around, pa.binary())],
                    ["lead", "id", "start", "around"],
                )
                at += len(run)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead, seen = None, np.zeros(0, np.uint64)  # of the last mark: strings known to repeat
        lone_hash, lone_start, lone_id = np.zeros(0, np.uint64), np.zeros(0, np.int64), None  # and those met once
        for batch in (b.slice(k, 5000) for b in batches for k in range(0, len(b), 5000)):
            leads = batch.column(0)
            if leads[0].as_py() != lead:
                seen, lone_hash, lone_start, lone_id = seen[:0], lone_hash[:0], lone_start[:0], None
            texts = Texts.of_binary(batch.column(3))
            sizes = np.diff(texts.bounds) - length + 1
            row = np.repeat(np.arange(len(batch)), sizes)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            begin = texts.bounds[row] + inside
            hashes = np.concatenate([lone_hash, texts.hashes(begin, begin + length)])
            start = np.concatenate([lone_start, batch.column(2).to_numpy()[row] + inside])
            ids = batch.column(1).take(pa.array(row))
            ids = ids if lone_id is None else pa.concat_arrays([lone_id, ids])
            order = np.argsort(hashes, kind="stable")
            ranked = hashes[order]
            twice = np.zeros(len(ranked), bool)
            same = ranked[1:] == ranked[:-1]
            twice[1:] |= same
            twice[:-1] |= same
            repeated = np.zeros(len(ranked), bool)
            repeated[order] = twice
            repeated |= np.isin(hashes, seen)

            found = np.flatnonzero(repeated)
            source = np.concatenate([np.arange(-len(lone_hash), 0), row])[found]
            cut = np.ones(len(found), bool)
            cut[1:] = (source[1:] != source[:-1]) | (start[found][1:] != start[found][:-1] + 1)
            a = np.flatnonzero(cut)
            b = np.append(a[1:], len(found))[: len(a)] - 1
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(found[a])), pa.array(start[found[a]]), pa.array(start[found[b]] + length)], ["id", "start", "end"]
            )
            lead = leads[-1].as_py()
            open_row = pc.equal(leads, leads[-1]).to_numpy(zero_copy_only=False)
            going_on = np.concatenate([np.full(len(lone_hash), leads[0].as_py() == lead), open_row[row]])
            seen = np.union1d(seen if leads[0].as_py() == lead else seen[:0], hashes[going_on & repeated])
            lone = np.flatnonzero(going_on & ~repeated)
            lone_hash, lone_start, lone_id = hashes[lone], start[lone], ids.take(pa.array(lone))

    kind = docs.schema[key].dataType.simpleString()
    some = docs.select(key, text).mapInArrow(suffixes, f"lead binary, id {kind}, start long, around binary")
    ranged = some.repartitionByRange("lead").sortWithinPartitions("lead")
    return ranged.mapInArrow(compare, f"id {kind}, start long, end long")


def without_spans(text: Column, spans: Column) -> Column:
    """``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans`` of each text without its spans (null: none)."""

    @F.arrow_udf("struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans):
            data = (text.as_py() or "").encode()
            kept, at, removed, n_spans = [], 0, 0, 0
            for span in sorted((s["start"], s["end"]) for s in found.as_py() or []):
                if span[0] > at or not n_spans:
                    kept.append(data[at : span[0]])
                    n_spans += 1
                    at = span[0]
                removed += max(0, span[1] - at)
                at = max(at, span[1])
            rows.append({"kept": b"".join([*kept, data[at:]]), "n_bytes": len(data), "n_removed": removed, "n_spans": n_spans})
        return pa.array(rows, pa.struct({"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}))

    return cut(text, spans)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """The key and what ``without_spans`` says of each document."""
    spans = repeated_spans(docs, key, text, length).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(spans, "id", "left")
    return rows.select(F.col("id").alias(key), without_spans(F.col("text"), F.col("spans")).alias("result")).select(key, "result.*")
