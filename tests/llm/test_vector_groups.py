"""Vector groups against the cosines of all pairs."""

import numpy as np
import pytest

from possum.llm import vector_groups as groups
from possum.llm.vector_groups import joined, vector_groups

SCHEMA = "vec_id long, embedding array<float>, component_id string"


def plain(vectors, least=0.9):
    x = np.array(vectors, np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= least
    np.fill_diagonal(links, False)
    root = np.arange(len(x))
    while True:
        lower = np.minimum(root, np.where(links, root, len(x)).min(axis=1))
        if (lower == root).all():
            return links.sum(axis=1), root
        root = lower


def near(rng, centre, cosine, n):
    away = rng.normal(size=(n, len(centre)))
    away -= np.outer(away @ centre, centre)
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    return cosine * centre + np.sqrt(1 - cosine**2) * away


def planted(rng, alone, tight, copies):
    """Vectors made up for the test: most alone, one wide and one narrow group, and copies of one."""
    unit = lambda: (lambda v: v / np.linalg.norm(v))(rng.normal(size=32))
    parts = [rng.normal(size=(alone, 32)), near(rng, unit(), 0.96, tight), near(rng, unit(), 0.995, tight), np.tile(unit(), (copies, 1))]
    parts += [3.0 * near(rng, unit(), 0.93, 2) for _ in range(30)]
    return np.float32(np.concatenate(parts))[rng.permutation(alone + 2 * tight + copies + 60)]


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK_ROWS", 40)
    x = planted(np.random.default_rng(7), 600, 90, 300)
    table = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(x)], SCHEMA)
    n_links, root = plain(x)
    found = {r.vec_id: r for r in vector_groups(table, "vec_id", "embedding", passes=3, window=600).collect()}
    assert [found[i].n_links for i in range(len(x))] == n_links.tolist()
    assert [found[i].component_id for i in range(len(x))] == root.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_finds_most_links_in_small_windows(spark):
    x = planted(np.random.default_rng(8), 6000, 200, 500)
    table = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(x)], SCHEMA)
    n_links, _ = plain(x)
    found = {r.vec_id: r.n_links for r in vector_groups(table, "vec_id", "embedding", window=64).collect()}
    assert all(found[i] <= n for i, n in enumerate(n_links))
    assert sum(found.values()) >= 0.9 * n_links.sum()
    pairs = [i for i, n in enumerate(n_links) if n == 1]
    assert sum(found[i] for i in pairs) >= 0.9 * len(pairs)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0]]
    rows = [(i, v, "") for i, v in enumerate(odd)] + [(10, [1.0, 0.0], ""), (11, [1e-30, 0.0], ""), (11, [1e-30, 0.0], ""), (None, [1.0, 0.0], "")]
    found = [tuple(r) for r in vector_groups(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding").collect()]
    expected = [(i, 0, i, True) for i in range(len(odd))] + [(10, 1, 10, True), (11, 1, 10, False), (11, 1, 10, False), (None, 0, None, True)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_no_rows(spark):
    assert vector_groups(spark.createDataFrame([], SCHEMA), "vec_id", "embedding").collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_joined(seed):
    links = np.random.default_rng(seed).random((6, 10)) < 0.15
    links[np.arange(6), np.arange(4, 10)] = True
    links[:, 4:] |= links[:, 4:].T
    whole = np.eye(10, dtype=bool)
    whole[4:] |= links
    whole |= whole.T
    reach = np.linalg.matrix_power(whole.astype(int), 10) > 0
    assert joined(links).tolist() == reach.argmax(axis=1).tolist()
