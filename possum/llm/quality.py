"""Text quality: an additive model of lookup tables, learned by boosting.

Every text is described by a few counts of its bytes, words and lines. Each
count has a table of scores by bin, and some pairs of counts have a table for
both. The tables are learned by boosting shallow trees on one count after
another, in cycles, so that no count takes the credit of the others. A text's
score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.text_arrays import IS_SPACE, Texts, byte_runs
from possum.session import pass_small_batches

BYTES = np.arange(256)
UPPER = (BYTES >= ord("A")) & (BYTES <= ord("Z"))
DIGIT = (BYTES >= ord("0")) & (BYTES <= ord("9"))
LETTER = UPPER | ((BYTES >= ord("a")) & (BYTES <= ord("z"))) | (BYTES >= 0x80)
SYMBOL = ~(LETTER | DIGIT | IS_SPACE)
CHARACTER = (BYTES & 0xC0) != 0x80  # the first byte of a character

FEATURES = (
    "characters", "upper", "digits", "symbols", "doubled_symbols", "beyond_ascii", "word_length",
    "distinct_words", "lines", "distinct_lines",
)
#: Bytes of text described at a time; arrays over them take some 40 times as much.
RUN_BYTES = 300_000


def distinct_share(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of ranges in each text, and the share of them that differ; 1 where there are none."""
    owner = texts.owner(starts)
    hashes = texts.hashes(starts, ends)
    order = np.lexsort((hashes, owner))
    owner_, hashes_ = owner[order], hashes[order]
    first = np.ones(len(order), bool)
    first[1:] = (owner_[1:] != owner_[:-1]) | (hashes_[1:] != hashes_[:-1])
    total = np.bincount(owner, minlength=len(texts))
    return total, np.where(total, np.bincount(owner_[first], minlength=len(texts)) / np.maximum(total, 1), 1.0)


def features(texts: Texts) -> np.ndarray:
    """A row of ``FEATURES`` for each text."""
    data = texts.data
    symbol = SYMBOL[data]
    doubled = np.zeros(len(data), bool)
    doubled[1:] = symbol[1:] & (data[1:] == data[:-1])
    n_chars = texts.sums(CHARACTER[data])
    share = lambda marked: texts.sums(marked) / np.maximum(n_chars, 1)
    n_words, distinct_words = distinct_share(texts, *texts.runs(~IS_SPACE[data]))
    n_lines, distinct_lines = distinct_share(texts, *texts.runs(data != ord("\n")))
    return np.column_stack([
        np.log2(1 + n_chars), share(UPPER[data]), share(DIGIT[data]), share(symbol), share(doubled),
        share((data >= 0x80) & CHARACTER[data]), texts.sums(~IS_SPACE[data] & CHARACTER[data]) / np.maximum(n_words, 1),
        distinct_words, np.log2(1 + n_lines), distinct_lines,
    ])


def text_features(texts: pa.Array) -> np.ndarray:
    parts = [features(Texts.of(run)) for run in byte_runs(texts, RUN_BYTES)]
    return np.concatenate([np.zeros((0, len(FEATURES))), *parts])


@dataclass
class AdditiveModel:
    """``edges`` cut each feature into bins; ``tables`` and ``pairs`` hold log odds by bin."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, rows[:, k], side="right") for k, e in enumerate(self.edges)])

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(self.bins(rows))))


def leaf(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope / (weight + 1.0)


def gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1.0)


def best_cut(slope: np.ndarray, weight: np.ndarray) -> int:
    """The bin before which a cut explains most."""
    left_s, left_w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    return int(np.argmax(gain(left_s, left_w) + gain(slope.sum() - left_s, weight.sum() - left_w))) + 1


def small_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values by bin of a tree with up to four leaves."""
    cut = best_cut(slope, weight)
    cuts = {0, cut, len(slope)}
    cuts |= {best_cut(slope[:cut], weight[:cut])} if cut > 1 else set()
    cuts |= {cut + best_cut(slope[cut:], weight[cut:])} if len(slope) - cut > 1 else set()
    out = np.zeros(len(slope))
    for start, end in zip(sorted(cuts), sorted(cuts)[1:]):
        out[start:end] = leaf(slope[start:end].sum(), weight[start:end].sum())
    return out


def best_quarters(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values by bin pair of the best cut of each of two features."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    quarters = lambda t: (t[:-1, :-1], t[:-1, -1:] - t[:-1, :-1], t[-1:, :-1] - t[:-1, :-1], t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1])
    parts = list(zip(quarters(s), quarters(w)))
    total = sum(gain(a, b) for a, b in parts)
    i, j = np.unravel_index(np.argmax(total), total.shape)
    out = np.zeros(slope.shape)
    corners = (np.s_[: i + 1, : j + 1], np.s_[: i + 1, j + 1 :], np.s_[i + 1 :, : j + 1], np.s_[i + 1 :, j + 1 :])
    for corner, (a, b) in zip(corners, parts):
        out[corner] = leaf(a[i, j], b[i, j])
    return float(total[i, j]), out


def fit(rows: np.ndarray, labels: np.ndarray, n_bins: int = 32, cycles: int = 200, n_pairs: int = 5, rate: float = 0.1) -> AdditiveModel:
    """Learn the tables. With no rows, or one label only, every text gets the labels' share (a half without rows)."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    quantiles = np.linspace(0, 1, n_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(rows[:, k], quantiles)) if len(rows) else np.zeros(0) for k in range(len(FEATURES))]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(set(labels.tolist())) < 2:
        return model
    bins = model.bins(rows)
    odds = model.log_odds(bins)
    useful = [k for k, e in enumerate(edges) if len(e)]

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return labels - p, p * (1 - p)

    for _ in range(cycles):
        for k in useful:
            s, w = (np.bincount(bins[:, k], x, len(model.tables[k])) for x in gradients())
            step = rate * small_tree(s, w)
            model.tables[k] += step
            odds += step[bins[:, k]]

    def pair_sums(i: int, j: int) -> list[np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        cell = bins[:, i] * shape[1] + bins[:, j]
        return [np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in gradients()]

    ranked = sorted(combinations(useful, 2), key=lambda p: -best_quarters(*pair_sums(*p))[0])
    for i, j in ranked[:n_pairs]:
        model.pairs[i, j] = np.zeros((len(model.tables[i]), len(model.tables[j])))
    for _ in range(cycles // 2):
        for i, j in model.pairs:
            step = rate * best_quarters(*pair_sums(i, j))[1]
            model.pairs[i, j] += step
            odds += step[bins[:, i], bins[:, j]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most_rows: int = 50_000) -> AdditiveModel:
    """Fit the model on up to ``most_rows`` labelled texts, chosen by a hash of their key.

    Rows with a null key or label teach nothing; null texts count as empty.
    """
    pass_small_batches(docs.sparkSession)
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).alias("_label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64(key), key, "_label").limit(most_rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_features(batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, found.T)], ["label", *FEATURES])

    schema = "label double, " + ", ".join(f"{f} double" for f in FEATURES)
    joined = docs.select(key, text).join(chosen, key).select(F.col(text), F.col("_label").cast("double"))
    rows = joined.mapInArrow(describe, schema).toPandas().sort_values(["label", *FEATURES]).to_numpy()
    return fit(rows[:, 1:], rows[:, 0])


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Probability that a text is of good quality; null and empty texts are scored as texts without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_features(texts)))

    return score(text)
