"""Links against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from possum.llm import ngram_join
from possum.llm.components import connected_components
from possum.llm.ngram_join import CountTree, families_of, keep_one_of_each, linked_groups, meetings, shared_key_ties, shingles, similar_groups
from possum.llm.text_arrays import Texts


def plain_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_components(rows, width, percent):
    sets = {i: plain_set(t, width) for i, t in rows}
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def near_copies(seed, n):
    draw = random.Random(seed)
    words = ["of", "the", "to"] + ["".join(draw.choices("abcdefg", k=draw.randint(2, 8))) for _ in range(400)]
    line = " ".join(draw.choices(words, k=9))
    texts = []
    for _ in range(n):
        if texts and draw.random() < 0.6:
            text = draw.choice(texts).split()
            for _ in range(draw.randint(0, 3)):
                if text:
                    text[draw.randrange(len(text))] = draw.choice(words)
            texts.append(" ".join(text))
        else:
            texts.append(" ".join(draw.choices(words, k=draw.choice([1, 2, 3, 20, 60, 200]))) + (" " + line if draw.random() < 0.5 else ""))
    return texts


ODD = [None, "", " \t\n", "one", "ONE", "one two", "One  Two", "one two three", "É x y", "é x y", "w " * 40_000]


@pytest.mark.parametrize("width, percent, part", [(3, 90, 1_500_000), (5, 80, 1_500_000), (3, 90, 500)])
def test_equals_all_pairs(spark, monkeypatch, width, percent, part):
    monkeypatch.setattr(ngram_join, "PART_SHINGLES", part)
    rows = list(enumerate(near_copies(width, 250) + ODD))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string").repartition(3)
    got = similar_groups(docs, width=width, percent=percent).collect()
    expected = plain_components(rows, width, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected and len(got) == len(rows)


def test_equal_sets_are_compared_once(spark, monkeypatch):
    met = []
    monkeypatch.setattr(ngram_join, "verified_links", lambda members, *a, f=ngram_join.verified_links: met.append(members.count()) or f(members, *a))
    line = " ".join(f"w{i}" for i in range(60))
    texts = ["one two", "One  TWO"] * 1000 + [line] * 500 + [line + " more"] * 500 + ["alone"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    got = {r.doc_id: r.component_id for r in similar_groups(docs).collect()}
    assert got == {i: 0 if i < 2000 else 2000 if i < 3000 else i for i in range(len(texts))}
    assert met == [2]


def test_long_texts_that_share_a_line_do_not_meet(spark, monkeypatch):
    """Each line stands in two texts and ties all of them into one family. Only the two near copies are compared."""
    met = []
    monkeypatch.setattr(ngram_join, "PART_SHINGLES", 20_000)
    monkeypatch.setattr(ngram_join, "verified_links", lambda members, *a, f=ngram_join.verified_links: met.append(members.count()) or f(members, *a))
    draw = random.Random(4)
    some = lambda n, letters: " ".join("".join(draw.choices("abcdefg", k=letters)) for _ in range(n))
    lines = [some(12, 15) for _ in range(61)]
    texts = [f"{lines[i]} {some(900, 8)} {lines[i + 1]}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.component_id for r in similar_groups(docs).collect()} == {i: i % 60 for i in range(61)}
    assert met == [2]


def test_parts_follow_the_number_of_texts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART_SHINGLES", 10_000)
    sets = spark.createDataFrame([(i, 1, [7]) for i in range(1000)], "id long, n_shingles long, keys array<long>")
    assert {r.parts for r in families_of(sets, sets.select("id"), 80).collect()} == {4}


def test_parts_meet_where_sizes_allow_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART_SHINGLES", 20_000)
    sizes = {i: round(10 * 1.01**i) for i in range(600)} | {i: 50 for i in range(600, 1800)} | {2000: 9}
    sets = spark.createDataFrame(list(sizes.items()), "id long, n_shingles long")
    families = spark.createDataFrame([(i, i // 2000, 2 - i // 2000) for i in sizes], "id long, family long, parts int")
    met = {}
    for row in meetings(families, sets, 80).collect():
        met.setdefault(row.id, set()).add(row.meeting)
    n_meetings = len(set().union(*met.values()))
    may_link = [(a, b) for a in range(0, 1800, 7) for b in range(0, 1800, 11) if 80 <= 100 * sizes[a] / sizes[b] <= 125]
    assert all(met[a] & met[b] for a, b in may_link) and met[2000].isdisjoint(set().union(*[met[i] for i in range(1800)]))
    assert n_meetings > 20 and sum(map(len, met.values())) < 0.35 * n_meetings * len(sizes)


def test_one_of_each_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(7, text, "a"), (3, text + " more", "b"), (9, "other", "c"), (None, text, "d"), (1, None, "e"), (2, None, "f")], "doc_id long, text string, id string")
    kept = keep_one_of_each(docs)
    assert sorted(r.id for r in kept.collect()) == ["b", "c", "d", "e", "f"] and kept.columns == docs.columns
    assert keep_one_of_each(docs.limit(0)).collect() == []


def test_groups_in_one_task():
    texts = near_copies(8, 300)
    owner, hashes, _ = shingles(Texts.of(pa.array(texts)), 3)
    expected = plain_components(list(enumerate(texts)), 3, 90)
    assert np.array_equal(linked_groups(CountTree(owner, hashes, len(texts), 90)), [expected[i][1] for i in range(len(texts))])


def test_ties_connect_a_shingle_across_tasks(spark):
    rows = [(7, 10, i) for i in range(1, 3000)] + [(s, 10, 5000 + s % 3) for s in range(8, 600)] + [(700, n, 6000 + n) for n in (10, 11, 14, 15)]
    keys = spark.createDataFrame(rows, "shingle long, n_shingles long, id long")
    groups = {r.id: r.component for r in connected_components(shared_key_ties(keys, 90)).collect()}
    assert groups == {i: 1 for i in range(1, 3000)} | {6010: 6010, 6011: 6010, 6014: 6014, 6015: 6014}


def test_frequent_keys_are_counted_as_they_are_tied(spark):
    """Key 7 ties 3,000 texts in several tasks, key 8 ten, key 9 too few; key 5 stands in another family."""
    rows = [(7, 10, i) for i in range(3000)] + [(8, 10, i) for i in range(10)] + [(9, 10, i) for i in range(5)] + [(5, 10, 5000 + i) for i in range(20)]
    keys = spark.createDataFrame(rows, "shingle long, n_shingles long, id long").repartition(5)
    _, counts = ngram_join.ties_and_counts(keys, 90)
    assert {r.shingle: r.n for r in counts.groupBy("shingle").sum("n").toDF("shingle", "n").collect() if r.n >= 8} == {7: 3000, 8: 10, 5: 20}
    assert ngram_join.frequent_keys(counts, spark.range(3000)).tolist() == [7, 8]


def test_texts_of_given_ids_stay_where_they_are(spark):
    texts = spark.range(20_000).selectExpr("id", "'x' AS text").repartition(3)
    found = ngram_join.likely_among(texts, spark.range(0, 20_000, 50))
    ids = {r.id for r in found.collect()}
    assert ids >= set(range(0, 20_000, 50)) and len(ids) < 450 and found.columns == ["id", "text"]
    assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
