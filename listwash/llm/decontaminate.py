"""Find benchmark passages in documents, with a budget of edits.

By the q-gram lemma, a region within ``k`` edits of an item of ``m`` bytes shares at least
``m - q + 1 - k * q`` of the item's q-grams with it, and the matching places lie on diagonals
(place in the text minus place in the item) at most ``k`` apart. Shared q-grams are counted
per document and item in overlapping bands of diagonals, as wide as the item's own budget asks
for; only bands that reach the bound are aligned, and within the band alone. Case of A-Z and
the kind of white space don't count.

Items go to the tasks in blocks of bounded size, each of which is held against all documents,
so a benchmark of any size can be used. Items shorter than ``q`` are never reported; NULL
texts hold and are nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwash.llm import textbytes as T

#: Bytes of items that are held against the documents in one pass.
BLOCK_BYTES = 4 << 20
FILTER_BITS = 22
#: At most two to this power counters are held at once.
COUNTER_BITS = 23
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[9:14] = 32
FOUND = "doc_id long, item_id long, start long, end long, edits long"


def align(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Fewest edits between ``item`` and a region of ``text`` that begins on the diagonals low..high.

    Returns (edits, start, end). Only cells within the band are filled; each carries the start
    of its region.
    """
    width = high - low + 1
    offset = np.arange(width)
    cost, begin = np.zeros(width, np.int64), low + offset
    outside = 1 << 30
    cost[(begin < 0) | (begin > len(text))] = outside
    scale = 1 << 40  # cost and start in one number, so that one minimum keeps both
    state = cost * scale + begin + (1 << 20)
    for i, byte in enumerate(item):
        at = low + offset + i  # byte of the text that this step may use
        inside = (at >= 0) & (at < len(text))
        match = np.zeros(width, bool)
        match[inside] = text[at[inside]] == byte
        step = state + np.where(inside, np.where(match, 0, scale), outside * scale >> 8)
        step[:-1] = np.minimum(step[:-1], state[1:] + scale)  # a byte of the item is missing in the text
        state = np.minimum.accumulate(step - offset * scale) + offset * scale  # the text has more bytes
    best = int(np.argmin(state))
    return int(state[best] // scale), int(state[best] % scale) - (1 << 20), min(low + best + len(item), len(text))


class Items:
    """q-gram index of a block of items."""

    def __init__(self, items: list[tuple[int, str]], q: int, edit_share: float):
        self.q = q
        texts = [(i, FOLD[np.frombuffer((t or "").encode(), np.uint8)]) for i, t in items]
        texts = [(i, t) for i, t in texts if len(t) >= q]
        self.ids = [i for i, _ in texts]
        self.texts = [t for _, t in texts]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        #: The budget leaves at least one shared q-gram to look for.
        self.edits = np.minimum((edit_share * sizes).astype(np.int64), (sizes - q) // q)
        self.need = sizes - q + 1 - self.edits * q
        self.band = 2 * self.edits + 2
        grams = [np.zeros(0, T.U64), *(T.Hasher(t).windows(q) for t in self.texts)]
        values = np.concatenate(grams)
        order = np.argsort(values, kind="stable")
        self.grams = values[order]
        self.item = np.repeat(np.arange(len(sizes)), sizes - q + 1)[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(n - q + 1) for n in sizes)])[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[(self.grams >> T.U64(64 - FILTER_BITS)).astype(np.int64)] = True

    def candidates(self, text: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(document, item, lowest diagonal) of bands with enough shared q-grams."""
        if len(text) < self.q or not len(self.grams):
            return
        values = T.Hasher(text).windows(self.q)
        at = np.flatnonzero(self.seen[(values >> T.U64(64 - FILTER_BITS)).astype(np.int64)])
        low, high = (np.searchsorted(self.grams, values[at], side) for side in ("left", "right"))
        n = high - low
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
        item, diagonal = self.item[entry], np.repeat(at, n) - self.place[entry]
        document = np.searchsorted(offsets, at, "right") - 1
        document, width, need = np.repeat(document, n), self.band[item], self.need[item]
        pair = document.astype(T.U64) * T.U64(0x9E3779B97F4A7C15) + item.astype(T.U64) * T.U64(0xC2B2AE3D27D4EB4F)
        bits = min(max(4 * len(entry), 2).bit_length(), COUNTER_BITS)
        for shift in (np.zeros_like(width), width // 2):
            band = (diagonal + shift) // width
            key = T.mix(pair + band.astype(T.U64))
            # Keys that share a counter only add candidates; counting in place is far faster than sorting.
            counter = (key >> T.U64(64 - bits)).astype(np.int64)
            enough = np.flatnonzero(np.bincount(counter, minlength=1)[counter] >= need)
            _, one, own = np.unique(key[enough], return_index=True, return_inverse=True)
            # Places of the item that occur several times in the band count once.
            places = np.unique(own << 32 | self.place[entry[enough]])
            one = enough[one]
            for e in one[np.bincount(places >> 32, minlength=len(one)) >= need[one]]:
                yield int(document[e]), int(item[e]), int(band[e] * width[e] - shift[e])

    def find(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """(edits, start, end) of the best region for each (document, item) within the budget."""
        text = FOLD[data]
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for doc, item, first in self.candidates(text, offsets):
            own = text[offsets[doc] : offsets[doc + 1]]
            k = int(self.edits[item])
            low = first - int(offsets[doc])
            result = align(self.texts[item], own, low - k, low + int(self.band[item]) + k)
            if result[0] <= k and result < found.get((doc, item), (k + 1, 0, 0)):
                found[doc, item] = result
        return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, items: DataFrame, q: int = 8, edit_share: float = 0.1) -> DataFrame:
    """One row per document and item that it holds: doc_id, item_id, start, end (bytes), edits."""

    def search(block: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Items(block, q, edit_share)
            for batch in batches:
                for i, _, data, offsets in T.text_slices(batch.column(1)):
                    found = index.find(data, offsets)
                    if found:
                        rows = [(batch.column(0)[i + d].as_py(), index.ids[k], start, end, edits) for (d, k), (edits, start, end) in found.items()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "item_id", "start", "end", "edits"])

        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, FOUND)

    passes = [search(block) for block in _blocks(items.select(F.col("item_id").cast("long"), F.col("text").cast("string")))]
    return reduce(DataFrame.unionByName, passes) if passes else docs.sparkSession.createDataFrame([], FOUND)
