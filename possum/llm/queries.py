"""Corpus queries: each applies one operator to its whole table.

Every function takes ``(spark, data_dir)``. Vocabulary files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm import secrets
from possum.llm.decontamination import benchmark_leaks
from possum.llm.fingerprints import compare_with_edits, likeness, written
from possum.llm.html_text import learn_blocks, main_text
from possum.llm.ngram_join import similar_groups
from possum.llm.quality import learn_quality, quality_score
from possum.llm.repeats import remove_repeats
from possum.llm.resampling import resample
from possum.llm.segmentation import segment
from possum.llm.token_counts import count_tokens
from possum.llm.url_filters import judge_urls
from possum.llm.vector_groups import vector_groups
from possum.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
#: Texts that score lower count as bad.
LEAST_QUALITY = 0.3
#: host, path, verdict
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def piece_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), piece_model()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets: counts and digest of the fixed patterns, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secrets.find_secrets(F.col("text"), secrets.learn_formats(docs)).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    by_pattern = F.filter("found", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(secrets.spans_text(by_pattern), 256).alias("base_sha256"),
        secrets.spans_text(F.col("found")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the url of every page may be used, and the rule that says so."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def held_out(doc_id: str) -> Column:
    """A fifth of all ids, from whose labels nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of the ids that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    scored = docs.select(
        "doc_id", held_out("doc_id").alias("held_out"), quality_score(F.col("text"), learn_quality(docs, labels)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"), "doc_id", "text", width=3, percent=90)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it is."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    leaks = benchmark_leaks(docs, items)
    return leaks.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "similarity", "first_word", "n_words")


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best segmentations of every document into pieces, and whether decoding restores the text.

    A ``▁`` in a text stands for a space to the vocabulary and comes back as one.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = segment(docs, piece_model(), n_best=2)
    return found.select("doc_id", "rank", "score", F.size("ids").alias("n_pieces"), "ids", "restored")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy's and to another document's."""
    found = compare_with_edits(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("sketch")).alias("fingerprint"),
        written(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page as text, a block to a line."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = pages.select("page_id", "url", main_text(F.col("html"), learn_blocks()).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that stand elsewhere too."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of all documents, drawn by how much they look like the benchmark."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.9 or more, and the one of each to keep."""
    return vector_groups(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
