"""Removal against a comparison of all strings."""

import random
from collections import Counter

import pytest

from possum.llm import repeats
from possum.llm.repeats import remove_repeats


def plainly(texts, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(d[k : k + length] for d in data.values() for k in range(len(d) - length + 1))
    found = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if count[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        n_spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        found[i] = (bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), n_spans)
    return found


@pytest.mark.parametrize("length, bits", [(200, 1 << 27), (60, 64)])
def test_equals_all_strings(spark, monkeypatch, length, bits):
    monkeypatch.setattr(repeats, "FILTER_BITS", bits)
    draw = random.Random(length)
    some = lambda n: "".join(draw.choices("abc dé", k=n))
    passages = [some(n) for n in (length - 8, length, length + 1, 300, 900)]
    texts = {i: some(draw.randint(0, 300)) + draw.choice(passages)[draw.randint(0, 9) :] + some(draw.randint(0, 300)) for i in range(120)}
    texts |= {200: None, 201: "", 202: "x" * 700, 203: "ab" * 400, 204: some(400) * 2, 205: texts[3], 206: texts[3]}
    texts |= {300 + i: passages[4] for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs, length=length).collect()}
    assert got == plainly(texts, length)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_marks_reach_the_driver_in_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FILTER_BITS", 1 << 16)
    draw = random.Random(2)
    text = "".join(draw.choices("abcdefgh", k=300_000))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    blocks = repeats.repeated_mark_blocks(docs, "text", 200).collect()
    assert sorted((r.block, len(r.bits)) for r in blocks) == [(1, 4096), (2, 4096)]
