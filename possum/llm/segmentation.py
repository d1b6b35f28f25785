"""The n best segmentations of texts into the pieces of a SentencePiece vocabulary.

The pieces that fit a string form a lattice. A forward Viterbi pass finds the
best score from the start to each character. An A-star search then walks back from the
end; as the forward scores say exactly how good the rest can be, it reaches the start
in order of score and never visits a path that is not needed. No piece reaches across a word
break, so a text's lattice is a chain of small ones, and a word seen before is
not searched again.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush, nsmallest
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece as spm
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.text_arrays import byte_runs
from possum.llm.token_counts import breaks_at_spaces
from possum.session import pass_small_batches

SPACE = "▁"
BREAK = re.compile("(?<=[^▁])▁(?=[^▁])")
NEVER = -(1 << 60)
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
TOP_BITS = 18
UNIT = 1e-6  # scores are whole numbers of millionths, so that equal sums are equal


def codes_of(strings: list[str], size: int) -> np.ndarray:
    """Code points by position and string, with zeros behind strings shorter than ``size``."""
    padded = "".join([s.ljust(size, "\0") for s in strings]).encode("utf-32-le")
    return np.frombuffer(padded, np.uint32).reshape(len(strings), size).T.astype(np.uint64)


def at_single_spaces(text: str) -> list[str]:
    """The text cut at every ``▁`` that has other characters on both sides."""
    if SPACE * 2 in text or text.startswith(SPACE) or text.endswith(SPACE):
        return BREAK.split(text)
    return text.split(SPACE)


class Vocabulary:
    """Pieces with log scores.

    A model of merges has ranks as scores; by Zipf's law, the piece of rank r
    gets the log of 1 / (1 + r). Characters without a piece become bytes.
    """

    def __init__(self, model: bytes):
        tokenizer = spm.SentencePieceProcessor(model_proto=model)
        self.packed: dict[str, bytes] = {}  # ids as four bytes, so that joining them makes an Arrow buffer
        self.scores: dict[str, int] = {}
        self.byte_ids, text_of = [b""] * 256, []
        self.split = at_single_spaces if breaks_at_spaces(tokenizer) else lambda text: [text]
        size = tokenizer.get_piece_size()
        ranks = min(tokenizer.get_score(i) for i in range(size)) < -100
        for i in range(size):
            piece, score = tokenizer.id_to_piece(i), tokenizer.get_score(i)
            is_byte = tokenizer.is_byte(i)
            if is_byte:
                self.byte_ids[int(piece[3:5], 16)] = i.to_bytes(4, "little")
            elif not (tokenizer.is_control(i) or tokenizer.is_unknown(i) or tokenizer.is_unused(i)):
                self.packed[piece] = i.to_bytes(4, "little")
                self.scores[piece] = round((-math.log1p(-score) if ranks else score) / UNIT)
            text_of.append(bytes([int(piece[3:5], 16)]) if is_byte else piece.replace(SPACE, " ").encode())
        self.text = np.frombuffer(b"".join(text_of), np.uint8)
        self.ends = np.cumsum([len(t) for t in text_of])
        self.sizes = np.diff(self.ends, prepend=0)
        self.longest = max(map(len, self.scores))
        self.by_length = []  # of the pieces of each length: sorted hashes, scores, ids, and which top bits of a hash occur
        for size in range(1, self.longest + 1):
            pieces = [p for p in self.scores if len(p) == size]
            hashes = reduce(lambda h, at: h * HASH_BASE + codes_of(pieces, size)[at], range(size), np.zeros(len(pieces), np.uint64))
            order, occurs = np.argsort(hashes), np.zeros(1 << TOP_BITS, bool)
            occurs[hashes >> np.uint64(64 - TOP_BITS)] = True
            scores = np.array([self.scores[p] for p in pieces], np.int64)
            ids = np.frombuffer(b"".join([self.packed[p] for p in pieces]), "<i4")
            self.by_length.append((hashes[order], scores[order], ids[order], occurs))
        self.byte_score = min(self.scores.values())

    def strings(self, text: str) -> list[str]:
        """The text's words as the vocabulary writes them."""
        return [SPACE + word for word in self.split(text.replace(" ", SPACE))] if text else []

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each list of ids, with a space for each ``▁`` that it held."""
        sizes = self.sizes[ids]
        total = np.append(0, np.cumsum(sizes))
        data = self.text[np.arange(total[-1]) + np.repeat(self.ends[ids] - total[1:], sizes)].tobytes()
        at = total[bounds].tolist()
        return [data[a:b].decode("utf-8", "replace")[1:] for a, b in zip(at, at[1:])]

    def forward(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Viterbi over several strings at once, each by end and string.

        The best score, the second best, and where the last piece of the best starts; then the
        piece by length less 1, start and string, -1 where none fits.
        """
        size, n = max(map(len, strings)), len(strings)
        codes = codes_of(strings, size)
        lengths = min(size, self.longest)
        scores = np.full((lengths, size, n), NEVER)
        pieces = np.full((lengths, size, n), -1, np.int32)
        hashes = np.zeros((size, n), np.uint64)
        for at, (known, values, ids, occurs) in enumerate(self.by_length[:lengths]):
            hashes = hashes[: size - at] * HASH_BASE + codes[at:]
            maybe = np.flatnonzero(occurs[hashes >> np.uint64(64 - TOP_BITS)])
            if len(known):
                looked_up = hashes.ravel()[maybe]
                place = np.minimum(np.searchsorted(known, looked_up), len(known) - 1)
                fits = known[place] == looked_up
                scores[at].ravel()[maybe[fits]] = values[place[fits]]
                pieces[at].ravel()[maybe[fits]] = ids[place[fits]]
        n_bytes = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        scores[0] = np.where(scores[0] == NEVER, self.byte_score * n_bytes, scores[0])
        best, second = np.full((size + 1, n), NEVER), np.full((size + 1, n), NEVER)
        back = np.zeros((size + 1, n), np.int64)
        best[0] = 0
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                score = scores[end - start - 1, start]
                total = best[start] + score
                second[end] = np.maximum(second[end], np.maximum(np.minimum(best[end], total), second[start] + score))
                back[end] = np.where(total > best[end], start, back[end])
                best[end] = np.maximum(best[end], total)
        return best, second, back, pieces

    def best_ids(self, strings: list[str], back: np.ndarray, pieces: np.ndarray) -> list[bytes]:
        """Ids of the best segmentation of each string, walked back from its end in all strings at once."""
        open_, at = np.arange(len(strings)), np.array(list(map(len, strings)))
        owners, found = [], []
        while len(open_):
            start = back[at, open_]
            owners.append(open_)
            found.append(pieces[at - start - 1, start, open_])
            open_, at = open_[start > 0], start[start > 0]
        owner, ids = np.concatenate(owners[::-1]), np.concatenate(found[::-1])
        order = np.argsort(owner, kind="stable")
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(strings)))).tolist()
        data = ids[order].tobytes()
        cut = [data[a:b] for a, b in zip([0, *ends], ends)]
        for k in np.unique(owner[ids < 0]).tolist():  # characters without a piece
            end, path = len(strings[k]), None
            while end:
                start = int(back[end, k])
                end, path = start, (start, end, path)
            cut[k] = self._ids(strings[k], path)
        return cut

    def solve(self, strings: list[str], cells: int = 60_000) -> Iterator[tuple[str, tuple[int, bytes, float]]]:
        """Score and ids of the best segmentation of each string, and how much worse the second is."""
        strings = sorted(strings, key=len)
        done = 0
        while done < len(strings):
            n = max(1, cells // len(strings[done]))
            n = max(1, min(n, cells // len(strings[min(done + n, len(strings)) - 1])))
            some = strings[done : done + n]
            best, second, back, pieces = self.forward(some)
            last = np.array(list(map(len, some))), np.arange(len(some))
            scores, others = best[last], second[last]
            gaps = np.where(others > NEVER // 2, scores - others, math.inf).tolist()
            yield from zip(some, zip(scores.tolist(), self.best_ids(some, back, pieces), gaps))
            done += n

    def into(self, string: str, end: int) -> Iterator[tuple[int, int]]:
        """Start and score of every piece that ends there."""
        for start in range(max(0, end - self.longest), end):
            score = self.scores.get(string[start:end])
            if score is None and start == end - 1:
                score = self.byte_score * len(string[start].encode())
            if score is not None:
                yield start, score

    def segmentations(self, string: str, n_best: int) -> list[tuple[int, bytes]]:
        """Up to ``n_best`` pairs of score and ids, best first; equal scores in a fixed order."""
        into = [list(self.into(string, end)) for end in range(len(string) + 1)]
        best = [0]
        for pieces in into[1:]:
            best.append(max([best[start] + score for start, score in pieces]))
        found, n_pushed = [], 0
        waiting = [(-best[-1], 0, len(string), 0, None)]  # cost of the whole path, order, position, score so far, path
        while waiting and len(found) < n_best:
            cost, _, at, done, path = heappop(waiting)
            while at:  # go on with the best continuation, and leave the others waiting
                ahead = None
                for start, score in into[at]:
                    total = -(best[start] + score + done)
                    if ahead is None and total == cost:
                        ahead = start, score
                    else:
                        n_pushed += 1
                        heappush(waiting, (total, n_pushed, start, done + score, (start, at, path)))
                path = (ahead[0], at, path)
                at, done = ahead[0], done + ahead[1]
            found.append((-cost, self._ids(string, path)))
        return found

    def _ids(self, string: str, path: tuple | None) -> bytes:
        ids = []
        while path:
            start, end, path = path
            piece = string[start:end]
            ids += [self.packed[piece]] if piece in self.packed else [self.byte_ids[b] for b in piece.encode()]
        return b"".join(ids)

    def text_segmentations(self, words: list[str], n_best: int, known: dict) -> list[tuple[float, bytes]]:
        """As ``segmentations``, for the strings of a whole text; ``known`` has the best of each.

        The n best differ from the best only in the n - 1 words whose second choice costs least.
        """
        if not words:
            return [(0.0, b"")]
        scores, best, gaps = zip(*map(known.__getitem__, words))
        total = sum(scores)
        options = [(0, ())]  # cost above the best, and the words that change
        for k in [gaps.index(min(gaps))] if n_best == 2 else nsmallest(n_best - 1, range(len(words)), key=gaps.__getitem__):
            if gaps[k] < math.inf:
                others = self.segmentations(words[k], n_best)
                changes = [(0, ())] + [(others[0][0] - score, ((k, ids),)) for score, ids in others[1:]]
                options = sorted((a + b, x + y) for a, x in options for b, y in changes)[:n_best]
        found = []
        for cost, changes in options:
            parts = list(best)
            for k, ids in changes:
                parts[k] = ids
            found.append(((total - cost) * UNIT, b"".join(parts)))
        return found


NEW_COLUMNS = ("rank", "score", "ids", "restored")


def segment(docs: DataFrame, model: bytes, text: str = "text", n_best: int = 1, known_words: int = 250_000) -> DataFrame:
    """A row for each of the ``n_best`` segmentations of every text.

    In place of the text come ``rank`` (1 is best), ``score``, ``ids`` and ``restored``,
    whether decoding gives the text back (a ``▁`` in it counts as a space). Other
    columns stay, but for any with those names. Null and empty texts have one row without ids. Texts with
    fewer segmentations have fewer rows. ``known_words`` bounds memory only; words of more
    than ten letters count for several.
    """
    pass_small_batches(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text, *NEW_COLUMNS)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known, letters = Vocabulary(model), {}, 0
        for batch in batches:
            at = 0
            for run in byte_runs(batch.column(0), 1_000_000):
                owner, rank, score, ids = [], [], [], []
                whole = [(x or "").replace(SPACE, " ") for x in run.to_pylist()]
                texts = [vocabulary.strings(x) for x in whole]
                if max(len(known), letters / 10) > known_words:
                    known.clear()
                    letters = 0
                new = list({w for words in texts for w in words if w not in known})
                known.update(vocabulary.solve(new))
                letters += sum(map(len, new))
                for k, words in enumerate(texts, at):
                    found = vocabulary.text_segmentations(words, n_best, known)
                    owner += [k] * len(found)
                    rank += range(1, len(found) + 1)
                    score += [s for s, _ in found]
                    ids += [i for _, i in found]
                ends = pa.array([0, *accumulate(len(i) // 4 for i in ids)], pa.int32())
                values = pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(ids))])
                back = vocabulary.decode(values.to_numpy(), ends.to_numpy())
                restored = [text == whole[k - at] for k, text in zip(owner, back)]
                at += len(run)
                columns = [c.take(pa.array(owner, pa.int64())) for c in batch.columns[1:]]
                columns += [pa.array(rank, pa.int32()), pa.array(score, pa.float64()), pa.ListArray.from_arrays(ends, values), pa.array(restored, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, [*others, *NEW_COLUMNS])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others), "rank int, score double, ids array<int>, restored boolean"])
    return docs.select(text, *others).mapInArrow(search, schema)


def decode(ids: Column, model: bytes) -> Column:
    """The text of each list of ids; null for null."""

    @F.arrow_udf("string")
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model)
        for batch in batches:
            texts = []
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy()))
                found = vocabulary.decode(part.flatten().to_numpy(), bounds)
                texts.append(pa.array(found, pa.string(), mask=part.is_null().to_numpy(zero_copy_only=False)))
            yield pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return join(ids)
