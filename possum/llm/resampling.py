"""Draw the documents that look most like a target collection.

Texts are seen as bags of one to three consecutive words, hashed to a fixed number of
buckets. A bucket's gain says how much more frequent it is in the target than in the
corpus. The sum of gains weighs a document, random noise of its own turns the highest
sums into a sample without repeats, and its share of all documents is drawn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.ranking import greatest_rows, with_ranks
from possum.session import stored

BUCKETS = 10_000
#: Digits, letters in lower case and all bytes beyond ASCII stay; everything else parts words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Bytes of a text that are split into words at a time.
PART_BYTES = 1 << 20


def feature_buckets(text: bytes | None, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """Words of each part of a text, and the buckets of all word runs that end there."""
    text, start, last = (text or b"").translate(WORD_BYTES), 0, []
    while start < len(text):
        end = text.find(b" ", start + PART_BYTES)
        end = len(text) if end < 0 else end
        new, old = text[start:end].split(), len(last)
        words = last + new
        ones = list(map(crc32, words))
        following = [b" " + word for word in words[1:]]
        twos = list(map(crc32, following, ones))
        threes = list(map(crc32, following[1:], twos))
        found = ones[old:] + twos[max(old - 1, 0) :] + threes[max(old - 2, 0) :]
        yield len(new), np.array(found, np.int64) % buckets
        start, last = end, words[-2:]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features by bucket over all texts of a one-column table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                for _, found in feature_buckets(text.as_py(), buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to all counts."""
    all_corpus, all_target = float(corpus.sum()) + len(corpus), float(target.sum()) + len(target)
    ratio = lambda s, t: (t + 1) * all_corpus / ((s + 1) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """``n_words``, ``n_features`` and ``weight``, the sum of gains, of each text; zeros for null and empty ones."""

    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sums = np.zeros((3, len(batch)), np.int64)
            for i, value in enumerate(batch.cast(pa.binary())):
                for words, found in feature_buckets(value.as_py(), len(gains)):
                    sums[:, i] += words, len(found), gains[found].sum()
            yield pa.StructArray.from_arrays([pa.array(row) for row in sums], ["n_words", "n_features", "weight"])

    return weights(text)


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on the id and seed alone; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``docs`` has an integer ``doc_id`` and ``text``, ``target`` has ``text``. Of the documents
    with ``least_words`` or more, ``percent`` in a hundred are drawn, rounded down: those of the
    highest scores, ties to smaller ids, then to any one of the rows that repeat an id. Their
    ranks count from 1; all others have none. Null and empty texts weigh 0 and are never drawn
    unless ``least_words`` is 0. Null ids come after all others.
    """
    gains = bucket_gains(bucket_counts(docs.select("text")), bucket_counts(target.select("text")))
    found = docs.select("doc_id", weigh(F.col("text"), gains).alias("f")).select("doc_id", "f.*")
    scored = stored(
        found.select(
            "*",
            (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score"),
            F.coalesce(F.bitwise_not("doc_id"), F.lit(-(2**63))).cast("bigint").alias("low_id"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "scores",
    )
    eligible = F.col("n_words") >= least_words
    order = ["score", "low_id", "row"]
    n = scored.where(eligible).count() * percent // 100
    drawn = eligible & greatest_rows(scored.where(eligible), order, n)
    ranked = with_ranks(scored.where(drawn), [F.desc(name) for name in order])
    rest = scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("bigint"))
