"""N-best segmentations against all segmentations, and exact round trips."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from possum.llm.queries import piece_model
from possum.llm.segmentation import UNIT, Vocabulary, decode, segment

TEXTS = [None, "", " ", "a", "  two  spaces ", "line\nbreak\ttab", "日本 é 😀", "\x00 nul", "<s> </s>", "w" * 3000, "word again " * 2000, "word again"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(piece_model())


def all_scores(vocabulary, string):
    """Scores of every way to cut a string, best first."""
    scores = []
    for n in range(len(string)):
        for cuts in combinations(range(1, len(string)), n):
            pieces = [string[a:b] for a, b in zip((0, *cuts), (*cuts, len(string)))]
            if all(p in vocabulary.scores or len(p) == 1 for p in pieces):
                scores.append(sum(vocabulary.scores.get(p, vocabulary.byte_score * len(p.encode())) for p in pieces))
    return sorted(scores, reverse=True)


def test_equals_all_segmentations(vocabulary):
    draw = random.Random(6)
    for _ in range(60):
        text = " ".join("".join(draw.choices("thean😀", k=draw.randint(1, 4))) for _ in range(draw.randint(1, 3)))[:11]
        text = text.strip() or "a"
        found = vocabulary.text_segmentations(words := vocabulary.strings(text), 6, dict(vocabulary.solve(words)))
        expected = all_scores(vocabulary, "▁" + text.replace(" ", "▁"))[:6]
        assert [round(score / UNIT) for score, _ in found] == expected
        assert len({ids for _, ids in found}) == len(found)
        ids = [np.frombuffer(ids, np.int32) for _, ids in found]
        assert set(vocabulary.decode(np.concatenate(ids), np.append(0, np.cumsum([len(i) for i in ids])))) == {text}


def test_round_trip_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(TEXTS)], "id int, text string, score double")
    found = segment(docs, piece_model(), n_best=3)
    assert found.columns == ["id", "rank", "score", "ids", "restored"]
    rows = found.withColumn("back", decode(F.col("ids"), piece_model())).collect()
    assert {(r.id, r.back) for r in rows} == {(i, t or "") for i, t in enumerate(TEXTS)}
    assert all(r.restored for r in rows)
    by_id = {i: [r.score for r in sorted(rows, key=lambda r: r["rank"]) if r.id == i] for i in range(len(TEXTS))}
    assert all(s == sorted(s, reverse=True) for s in by_id.values()) and len(by_id[0]) == 1 and len(by_id[10]) == 3
    assert spark.sql("select cast(null as array<int>) ids").select(decode(F.col("ids"), piece_model())).first()[0] is None
    assert segment(docs.limit(0), piece_model()).collect() == []
