"""Hash every word of a batch of texts with array operations.

A word is a maximal run of bytes other than blank, tab and line breaks
(``[^\\x20\\x09-\\x0D]+``); A-Z count as a-z on request. The hash of a word is a
polynomial over random 64-bit values of its bytes, taken from running sums,
so no Python code runs per word or per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in runs of about this many bytes; a longer text goes alone. Arrays of
# a run take up to a hundred times its size, in every task at once.
RUN_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a run of texts: ``hashes[first[i]:first[i + 1]]`` belong to text ``i``.

    ``starts`` and ``ends`` are byte positions within each word's own text.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


class WordHasher:
    """Hashes the words of Arrow string arrays; keeps its tables between calls."""

    def __init__(self, fold_case: bool = True):
        self.values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        if fold_case:
            self.values[65:91] = self.values[97:123]
        self.inside = np.ones(256, bool)
        self.inside[[9, 10, 11, 12, 13, 32]] = False
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.powers) <= n:
            for name, base in (("powers", _BASE), ("inverses", _BASE_INVERSE)):
                steps = np.full(n + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def words(self, texts: pa.Array) -> Words:
        """Words of ``texts`` (string array without nulls)."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][: len(texts) + 1]
        base = int(offsets[0])
        at = offsets.astype(np.int64) - base
        n = int(at[-1])
        if n == 0:
            none = np.zeros(0, np.int64)
            return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[base:][:n]
        inside = self.inside[data]
        edge = np.zeros(n + 1, bool)  # where a text starts
        edge[at] = True
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:n]
        stops[:-1] &= ~inside[1:] | edge[1:n]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self._reach(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:n], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * self.inverses[starts])
        first = np.searchsorted(starts, at)
        shift = np.repeat(at[:-1], np.diff(first))
        return Words(hashes, first, starts - shift, ends - shift)


def shingle_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every ``k`` consecutive words (``len(hashes) - k + 1`` values)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total *= np.uint64(_BASE)
        total += hashes[i : i + n]
    return mixed(total)


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into runs of bounded size: first index and slice."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][: len(texts) + 1]
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(offsets, int(offsets[lo]) + run_bytes, side="right")) - 1
        hi = min(max(hi, lo + 1), len(texts))
        yield lo, texts[lo:hi]
        lo = hi


def whole_texts(column: pa.Array) -> pa.Array:
    """A batch's text column with null as the empty text."""
    return column.cast(pa.string()).fill_null("")
