"""Counts must equal the library's for every text, however it is split."""


import pytest
import sentencepiece as spm
from pyspark.sql import functions as F

from possum.llm.queries import piece_model
from possum.llm.token_counts import count_tokens

TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a b c", "one\ntwo  three\tfour", "▁x ▁ y", "<s> </s> <unk>",
    "É ça va", "日本語 の 文", "x" * 5000, "word " * 3000, "0123 456", "a b c",
]


@pytest.mark.parametrize("run_bytes, known", [(4_000_000, 400_000), (10, 3)])
def test_counts_equal_the_library(spark, run_bytes, known):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    got = {r.id: r.n for r in rows.select("id", count_tokens(F.col("text"), piece_model(), run_bytes, known).alias("n")).collect()}
    library = spm.SentencePieceProcessor(model_proto=piece_model())
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_no_rows(spark):
    rows = spark.createDataFrame([], "id int, text string")
    assert rows.select(count_tokens(F.col("text"), piece_model())).collect() == []

