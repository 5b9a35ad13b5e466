"""Simple-8b coding of unsigned integers: each 64-bit word packs as many values as fit.

The top four bits of a word select how many values of which width its other 60 bits hold.
Values of more than 60 bits are escaped: selector 15, then the value in a word of its own.
The last word of a block may hold fewer values than its selector says; the block's length
tells how many count. Coding and decoding work on whole blocks with NumPy; only the walk from
word to word is a plain loop.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
#: Values per word and bits of each, by selector.
SELECTORS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = 15


def encode(values: np.ndarray) -> np.ndarray:
    """Words for ``values``."""
    n = len(values)
    padded = np.concatenate([values.astype(U64), np.zeros(60, U64)])
    width = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)  # bits of each value, or one more if rounded up
    choice = np.full(n, ESCAPE, np.int64)
    widest, span = width, 1  # the most bits among the next ``span`` values
    for selector in range(len(SELECTORS) - 1, -1, -1):  # denser ones overrule
        count, bits = SELECTORS[selector]
        while span < count:
            step = min(span, count - span)
            widest = np.maximum(widest[: len(widest) - step], widest[step:])
            span += step
        choice[widest[:n] <= bits] = selector
    step = np.array([c for c, _ in SELECTORS] + [0, 1])[choice].tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i += step[i]
    at = np.array(starts, np.int64)
    chosen = choice[at]
    place = np.arange(len(at)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(at) + int((chosen == ESCAPE).sum()), U64)
    words[place] = chosen.astype(U64) << U64(60)
    for selector, (count, bits) in enumerate(SELECTORS):
        own = np.flatnonzero(chosen == selector)
        for k in range(count if len(own) else 0):
            words[place[own]] |= padded[at[own] + k] << U64(k * bits)
    escaped = chosen == ESCAPE
    words[place[escaped] + 1] = padded[at[escaped]]
    return words


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``words`` hold."""
    chosen = (words >> U64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(chosen == ESCAPE):  # a raw word may look like an escape itself
        if not raw[i]:
            raw[i + 1] = True
    count = np.array([c for c, _ in SELECTORS] + [0, 0])[chosen]
    count[raw] = 1
    first = np.cumsum(count) - count
    out = np.zeros(int(count.sum()), U64)
    out[first[raw]] = words[raw]
    for selector, (size, bits) in enumerate(SELECTORS):
        own = np.flatnonzero((chosen == selector) & ~raw)
        for k in range(size if len(own) else 0):
            out[first[own] + k] = (words[own] >> U64(k * bits)) & U64((1 << bits) - 1)
    return out[:n]
