"""The model on made-up texts: held-out accuracy, odd rows, and its tables."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from possum.llm.quality import FEATURES, fit, learn_quality, quality_score, text_features


def made_up(n, seed):
    draw = random.Random(seed)
    for i in range(n):
        words = ["".join(draw.choices("aeinrst", k=draw.randint(2, 9))) for _ in range(draw.randint(3, 80))]
        good = draw.random() < 0.7
        yield i, " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words), int(good)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = list(made_up(600, 1))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9001, None), (9002, ""), (9003, "word " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 2] + [(None, 1), (3, None), (1, 1)], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    got = {r.doc_id: r.score for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in got.values()) and got[9001] == got[9002]
    held = [(got[i] > 0.5) == bool(q) for i, _, q in rows if i % 2 == 0]
    assert sum(held) / len(held) > 0.97


def test_nothing_labelled(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality_score(F.col("text"), model)).first()[0] == 0.5
    assert docs.limit(0).select(quality_score(F.col("text"), model)).collect() == []


def test_features_by_hand():
    found = dict(zip(FEATURES, text_features(pa.array(["Ab é ab!!\nAb é ab!!"]))[0]))
    assert found["characters"] == np.log2(20) and found["upper"] == 2 / 19 and found["doubled_symbols"] == 2 / 19
    assert found["distinct_words"] == 0.5 and found["distinct_lines"] == 0.5 and found["beyond_ascii"] == 2 / 19


def test_pairs_learn_what_single_features_cannot():
    draw = np.random.default_rng(0)
    rows = np.zeros((4000, len(FEATURES)))
    rows[:, :2] = draw.random((4000, 2))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = fit(rows[:3000], labels[:3000])
    assert ((model.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
