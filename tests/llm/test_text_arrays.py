"""Array views against plain Python over the same texts."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from possum.llm.text_arrays import IS_SPACE, Texts, byte_runs

TEXTS = st.lists(st.none() | st.text("ab A\n\té!", max_size=30), max_size=12)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(0, 3))
def test_words_and_hashes(values, skip):
    array = pa.array(values, pa.string()).slice(skip)
    texts = Texts.of(array)
    starts, ends = texts.runs(~IS_SPACE[texts.data])
    owners = texts.owner(starts)
    words = [bytes(texts.data[a:b]) for a, b in zip(starts, ends)]
    plain = [(i, w) for i, t in enumerate(array.to_pylist()) for w in re.findall(rb"[^ \t\n\v\f\r]+", (t or "").encode())]
    assert list(zip(owners.tolist(), words)) == plain
    hashes = texts.hashes(starts, ends).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))
    assert texts.sums(np.ones(len(texts.data), bool)).tolist() == [len((t or "").encode()) for t in array.to_pylist()]


def test_no_bytes_at_all():
    none = np.zeros(0, int)
    assert Texts.of(pa.array(["", None])).hashes(none, none).tolist() == []


def test_runs_keep_every_text_in_order():
    texts = pa.array(["aaa", None, "b" * 50, "", "cc", "dd"])
    runs = list(byte_runs(texts, 4))
    assert pa.concat_arrays(runs).equals(texts) and len(runs) > 1
    assert list(byte_runs(texts.slice(0, 0), 4)) == []
