"""Planted items against a sliding comparison of every window."""

import random
from collections import Counter

from possum.llm.decontamination import benchmark_leaks, without_leaks


def plain_leaks(docs, items, width=5, least=0.8):
    bag = lambda w: Counter(tuple(w[i : i + width]) for i in range(len(w) - width + 1))
    found = {}
    for doc, text in docs:
        own = (text or "").lower().split()
        for item, question in items:
            asked = (question or "").lower().split()
            for i in range(max(1, len(own) - len(asked) + 1)):
                a, b = bag(own[i : i + len(asked)]), bag(asked)
                if b and a and (s := sum((a & b).values()) / sum((a | b).values())) >= least:
                    found[doc, item] = max(found.get((doc, item), 0), s)
    return found


def made_up():
    draw = random.Random(4)
    some = lambda n: [draw.choice(["of", "the", "to"] + [f"w{i}" for i in range(300)]) for _ in range(n)]
    items = [(i, " ".join(some(draw.randint(14, 50)))) for i in range(20)] + [(50, None), (51, ""), (52, "of the to")]
    docs = [(i, " ".join(some(draw.choice([0, 3, 40, 200])))) for i in range(60)]
    for i in range(100, 200):
        passage = draw.choice(items[:20])[1].split()
        edit = draw.randrange(4)
        passage = passage[edit:] if i % 3 else passage[: len(passage) - edit]
        docs.append((i, " ".join(some(draw.randint(0, 30)) + passage + some(draw.randint(0, 30))).upper()))
    docs += [(300, None), (301, ""), (302, " ".join([items[0][1]] * 300)), (303, "of " * 20_000)]
    return docs, items


def test_equals_a_comparison_of_every_window(spark):
    docs, items = made_up()
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs] + [(None, items[0][1], "x"), docs[70] + ("x",)], "doc_id long, text string, item string")
    bench = spark.createDataFrame(items + [items[0]], "item_id long, text string")
    got = {(r.doc, r.item): r.similarity for r in benchmark_leaks(frame, bench).collect()}
    expected = plain_leaks(docs[:-1], items)
    assert got.keys() == expected.keys() and len(got) > 60
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    kept = without_leaks(frame, bench)
    leaked = {d for d, _ in expected}
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted([-1] + [d for d, _ in docs if d not in leaked])
    assert kept.columns == frame.columns


def test_empty_tables(spark):
    docs, items = made_up()
    frame, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert benchmark_leaks(frame.limit(0), bench).collect() == [] == benchmark_leaks(frame, bench.limit(0)).collect()
