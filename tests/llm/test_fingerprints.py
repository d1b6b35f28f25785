"""Edits against plain Python, and estimates against true likeness."""

import random

from pyspark.sql import functions as F

from possum.llm.fingerprints import compare_with_edits, containment, likeness, with_sketch


def shingle_set(text):
    w = text.lower().split()
    return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()


def test_edits_and_likeness(spark):
    draw = random.Random(3)
    some = lambda n: " ".join("".join(draw.choices("aeinrstlé", k=draw.randint(2, 9))) for _ in range(n))
    texts = {draw.randrange(10**12) - 10**11: some(n) for n in [0, 1, 2, 3, 40, 2000, 8000] * 8}
    texts |= {5: None, 6: "", 7: " \n", 8: "É x y", 9: "É x y"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = compare_with_edits(docs).withColumns(
        {"near": likeness(F.col("sketch"), F.col("edited_sketch")), "far": likeness(F.col("sketch"), F.col("next_sketch"))}
    ).collect()
    got = {r.doc_id: r for r in rows}
    down = sorted(texts, reverse=True)
    assert len(rows) == len(texts)
    for doc, after in zip(down, down[1:] + down[:1]):
        text, other = texts[doc] or "", texts[after] or ""
        half = len(text) // 2
        assert got[doc].edited == text[: len(text) - half] + other[:half] and got[doc].n_chars == len(text)
        a, b = shingle_set(text), shingle_set(got[doc].edited)
        if len(a | b) > 1500:
            assert abs(got[doc].near - len(a & b) / len(a | b)) < 0.12 and got[doc].far < 0.05
    assert got[8].sketch == got[9].sketch != [] and got[5].sketch == got[7].sketch == []


def test_short_texts_keep_their_likeness(spark):
    draw = random.Random(5)
    pairs = []
    for _ in range(400):
        text = [f"w{draw.randrange(10**6)}" for _ in range(draw.randint(30, 90))]
        at = draw.randrange(len(text))
        pairs.append((" ".join(text), " ".join([*text[:at], "other", *text[at + 1 :]])))
    rows = with_sketch(with_sketch(spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y")
    errors = []
    for row in rows.select("a", "b", likeness(F.col("x"), F.col("y")).alias("near")).collect():
        a, b = shingle_set(row.a), shingle_set(row.b)
        errors.append(abs(row.near - len(a & b) / len(a | b)))
    assert sum(errors) / len(errors) < 0.05 and max(errors) < 0.3


def test_a_short_text_in_a_long_one(spark):
    long = " ".join(f"w{i}" for i in range(20_000))
    part = " ".join(f"w{i}" for i in range(7000, 8000))
    row = with_sketch(with_sketch(spark.createDataFrame([(long, part)], "a string, b string"), "a", "x"), "b", "y")
    assert row.select(containment(F.col("y"), F.col("x"))).first()[0] > 0.99
    assert row.limit(0).select(likeness(F.col("x"), F.col("y"))).collect() == []


def test_empty_table(spark):
    assert compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).collect() == []
