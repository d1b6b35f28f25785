"""Spelling variants against a comparison of all pairs of words made up for the test."""

import random
from collections import Counter

import pyarrow as pa

from possum.llm import spelling
from possum.llm.spelling import spelling_variants


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[i:] == long[i + 1 :] or (len(a) == len(b) and short[i + 1 :] == long[i + 1 :])


def plain(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in words if one_apart(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        if best and words[best] >= 2 * words[w]:
            form[w] = best
    rows = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return rows


def test_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(11)
    counts = Counter({"".join(rng.choices("abé", k=rng.randrange(4, 8))): rng.randrange(1, 60) for _ in range(260)})
    long = "xyzé" * 30
    counts.update({long: 20, long[:40] + "q" + long[41:]: 8, long + "x": 4, long[1:]: 3, "aaaaa": 9, "aaaaaa": 90, "aaaaaaa": 3})
    written = [w.upper() if w.isascii() and i % 3 == 0 else w for w, n in counts.items() for i in range(n)]
    rng.shuffle(written)
    texts = [" ".join(written[i : i + 50]) for i in range(0, len(written), 50)] + [None, "", "1 2 3", "no_such-thing"]
    monkeypatch.setattr(spelling, "PART_CHARS", 100)
    monkeypatch.setattr(spelling, "KNOWN_WORDS", 20)
    found = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    key = lambda row: row[0]
    assert sorted(map(tuple, found), key=key) == sorted(plain(counts + Counter(["thing"])), key=key)
    assert max(r.n_near for r in found) > 3 and any(r.form != r.root for r in found if r.form)


def test_no_texts(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def test_few_words_are_held_at_a_time(spark, monkeypatch):
    """One long text of different words passes its counts on before it ends. The text is made up for the test."""
    monkeypatch.setattr(spelling, "PART_CHARS", 1000)
    monkeypatch.setattr(spelling, "KNOWN_WORDS", 500)
    letters = "abcdefghij"
    text = " ".join("w" + "".join(letters[int(d)] for d in f"{i:05}") for i in range(5000))
    tables = []

    class Rows:
        def mapInArrow(self, count, schema):
            tables.extend(count(iter([pa.RecordBatch.from_arrays([pa.array([text])], ["text"])])))
            return spark.createDataFrame([("w", 1)], schema)

    spelling.word_counts(Rows())
    assert sum(len(t) for t in tables) == 5000 and max(len(t) for t in tables) < 1000


def test_texts_reach_python_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('many words ', 1000) AS text")
    assert [(r.word, r.n) for r in spelling_variants(texts).collect()] == [("words", 3_000_000)]
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches), "size long")
    assert max(r.size for r in sizes.collect()) < 5_000_000
