"""Numpy views of Arrow texts: bytes, words and word hashes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Each byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: A random odd base, its inverse modulo 2**64, and a random value for each byte, for hashes of substrings.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.default_rng(20260301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_runs(texts: pa.Array, run_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of about ``run_bytes``; a longer text has a slice to itself or ends one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // run_bytes)) + 1
    bounds = [0, *cuts.tolist(), len(texts)]
    for start, end in zip(bounds, bounds[1:]):
        if end > start:
            yield texts.slice(start, end - start)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power 0 to n - 1, modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


@dataclass
class Texts:
    """UTF-8 bytes of several texts, one after another; text i ends where i + 1 begins."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        """Null texts become empty."""
        return cls.of_binary(pc.fill_null(texts, ""))

    @classmethod
    def of_binary(cls, texts: pa.Array) -> Texts:
        """As ``of``, for arrays of bytes or text without nulls."""
        filled = texts.cast(pa.large_binary())
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(whole[bounds[0] : bounds[-1]], bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return np.diff(total[self.bounds])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of marked bytes; none crosses from one text into the next."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[self.bounds] = True
        at = np.flatnonzero(edge)
        keep = inside[at[:-1]] if len(at) > 1 else np.zeros(0, bool)
        return at[:-1][keep], at[1:][keep]

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text in which each byte position lies."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each given range of bytes; equal ranges have equal hashes wherever they lie."""
        data = self.data if data is None else data
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=total[1:])
        return mixed((total[ends] - total[starts]) * powers(INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))
