"""Words, lines and byte ranges of Arrow text columns as NumPy arrays.

Texts are handled as one buffer of UTF-8 bytes with document offsets, so a whole slice of
documents is split and hashed in a few vectorised steps. A range of bytes is hashed with a
polynomial over the 64-bit integers (prefix sums give any range in constant time) and a
final mix; equal bytes have equal hashes in every task, and unequal ones collide with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer document is handled alone.
SLICE_BYTES = 2 << 20

U64 = np.uint64
_BASE = 0xD1342543DE82EF95
_powers: dict[str, np.ndarray] = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that close inputs give unrelated outputs."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


EXACT = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
#: Byte values that treat A-Z as a-z.
CASELESS = EXACT.copy()
CASELESS[65:91] = EXACT[97:123]
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Hasher:
    """Hashes any byte range of one slice."""

    def __init__(self, data: np.ndarray, values: np.ndarray = EXACT):
        up, self._down = _power_tables(len(data))
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(values[data] * up[: len(data)], out=self._sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(raw + (end - start).astype(U64) * U64(0x9E3779B97F4A7C15))

    def windows(self, width: int) -> np.ndarray:
        """Hash of every ``width`` bytes, by start; unmixed lengths are equal, so none is added."""
        return mix((self._sums[width:] - self._sums[:-width]) * self._down[: len(self._sums) - width])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows with at most ``limit`` bytes.

    NULL texts are empty. ``offsets`` has one entry more than there are rows.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    raw = column.buffers()[2] if len(column) else None
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        j = min(j, len(column))
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of ``inside`` that stay within documents: starts, ends, first run of each document."""
    n = len(inside)
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    last = offsets[1:] - 1
    after[last[last >= 0]] = False
    end = np.flatnonzero(inside & ~after) + 1
    return start, end, np.searchsorted(start, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs without ASCII white space, and the first word of each document."""
    return spans(~SPACE[data], offsets)


def per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``bounds``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def word_windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive words of a document, and the index of its first word."""
    if len(hashes) < width:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    n = len(hashes) - width + 1
    total = np.zeros(n, U64)
    for k in range(width):
        total = mix(total + hashes[k : k + n])
    fits = np.ones(n, bool)
    for k in range(1, width):  # windows that begin in the last words of a document end in the next
        late = first[1:-1] - k
        fits[late[(late >= 0) & (late < n)]] = False
    at = np.flatnonzero(fits)
    return total[at], at


def owners(at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Row of the document that holds each position."""
    return np.searchsorted(first, at, "right") - 1
