"""Words of whole batches of texts, found and hashed with array operations.

The texts of an Arrow batch lie one after another in a single byte buffer.
Word borders come from a table over the 256 byte values and word hashes from a
running polynomial sum, so no Python code runs per word.  Working memory is
bounded by ``PIECE`` bytes of text at a time plus a few numbers per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes of words made of letters and digits; every byte of a non-ASCII character counts.
ALPHANUMERIC = _byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Bytes of words that only ASCII white space separates.
NOT_BLANK = ~_byte_table((0x20, 0x20), (0x09, 0x0D))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A fixed random number per byte value; A-Z count as a-z."""
    values = np.random.Generator(np.random.PCG64(20)).integers(0, 2**64, 256, dtype=np.uint64)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _POWERS[i] = np.multiply.accumulate(factors)
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts: those of text ``i`` have the numbers ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``size`` consecutive words, and which of them lie within one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, bool)
        power, inverse = _powers(len(self.hashes))
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * power[: len(self.hashes)], out=sums[1:])
        inside = np.ones(len(self.hashes), bool)
        for back in range(1, size):
            crossing = self.first[1:-1] - back
            inside[crossing[crossing >= 0]] = False
        return mix((sums[size:] - sums[:-size]) * inverse[:n]), inside[:n]


def find_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> Words:
    """Hashes (A-Z as a-z) of the words of texts that lie in ``data`` between ``bounds``."""
    values, starts, hashes = _byte_values(), [], []
    a, n = int(bounds[0]), int(bounds[-1])
    while a < n:
        b = min(a + PIECE, n)
        if b < n:  # cut between words
            gaps = np.flatnonzero(~is_word[data[a:b]])
            if len(gaps):
                b = a + int(gaps[-1]) + 1
            while not len(gaps) and b < n:
                gaps = np.flatnonzero(~is_word[data[b : b + PIECE]])
                b = b + int(gaps[0]) if len(gaps) else min(b + PIECE, n)
        piece = data[a:b]
        word = is_word[piece]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        cuts = bounds[np.searchsorted(bounds, a, "right") : np.searchsorted(bounds, b, "left")] - a
        opens[cuts] = word[cuts]
        closes[cuts - 1] = word[cuts - 1]
        s, e = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        power, inverse = _powers(max(len(piece), min(PIECE, 1 << 16)))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * power[: len(piece)], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)))
        starts.append(s + a)
        a = b
    where = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return Words(np.searchsorted(where, bounds), np.concatenate(hashes) if hashes else np.empty(0, np.uint64))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the borders of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), bounds


def slices(batch: pa.RecordBatch, column: str, size: int = PIECE) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``size`` bytes of text together; a longer text comes alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths.astype(np.int64))
    at = 0
    while at < len(lengths):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def batch_words(batch: pa.RecordBatch, column: str, is_word: np.ndarray) -> Words:
    return find_words(*text_bytes(batch.column(column)), is_word)


def lists(first: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """A list column: row ``i`` holds ``values[first[i]:first[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def local_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Which positions hold the smallest hash of at least one run of ``window`` positions."""
    if len(hashes) < window:
        return np.ones(len(hashes), bool)
    low = hashes[: len(hashes) - window + 1].copy()
    for i in range(1, window):
        np.minimum(low, hashes[i : i + len(low)], out=low)
    high = np.zeros(len(hashes), hashes.dtype)
    for i in range(window):
        np.maximum(high[i : i + len(low)], low, out=high[i : i + len(low)])
    return high == hashes
