"""Byte-pair encoding of whole corpora by replaying the merges, and its way back.

The merges of a vocabulary aren't applied text by text. Each task writes the distinct words of
its part of the corpus one after the other, and an index gives for every pair of neighbouring
tokens the places where it stands. Merges are then taken in the order of their ranks: one step
joins a pair at all its places at once, and only the pairs to the left and right of those places
are looked up again and indexed anew. A word is merged once per worker, however often it occurs.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwash.llm.token_cache import TokenCache

#: Split pattern that belongs to the rank files of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters whose words are merged together, and ids that are decoded together.
CHUNK_CHARS = 2 << 20
CHUNK_IDS = 1 << 19

_vocabularies: dict[str, "Vocabulary"] = {}


class Vocabulary:
    """Tokens by id, and the token that each pair of tokens merges to."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.head = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {
            ranks[token[:k]] * self.size + ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.merged = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], self.size)

    @classmethod
    def get(cls, rank_file: str) -> Vocabulary:
        """One vocabulary per Python worker."""
        if rank_file not in _vocabularies:
            _vocabularies[rank_file] = cls(rank_file)
        return _vocabularies[rank_file]

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token of each pair, or ``size`` where it has none. A negative id stands for no token."""
        key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.merged[at], self.size)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words (none empty), and the number of ids of each."""
        ends = np.cumsum([len(w) for w in words])
        n = int(ends[-1])
        token = np.append(self.of_byte[np.frombuffer(b"".join(words), np.uint8)], -1)  # place n belongs to no word
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = before[ends - np.diff(ends, prepend=0)] = n
        after[n] = n
        pair = self.merge(token, token[after])
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        ranks: list[int] = []

        def index(at: np.ndarray) -> None:
            found = pair[at]
            at, found = at[found < self.size], found[found < self.size]
            if len(at):
                order = np.argsort(found, kind="stable")
                at, found = at[order], found[order]
                cuts = np.flatnonzero(np.diff(found)) + 1
                for rank, group in zip(found[np.append(0, cuts)].tolist(), np.split(at, cuts)):
                    if rank not in places:
                        heappush(ranks, rank)
                    places[rank].append(group)

        index(np.arange(n))
        inside = np.ones(n, bool)
        while ranks:
            rank = heappop(ranks)
            at = np.concatenate(places.pop(rank))
            at = np.sort(at[pair[at] == rank])
            if not len(at):
                continue
            joined = after[at[:-1]] == at[1:]
            if joined.any():  # of pairs that share a token, as in "aaa", the left one merges
                step = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.append(False, joined), 0, step))
                at = at[(step - run) % 2 == 0]
            gone = after[at]
            token[at] = rank
            after[at] = after[gone]
            before[after[gone]] = at
            inside[gone] = False
            pair[gone] = self.size
            left = before[at]
            left = left[(left < n) & np.append(True, left[1:] != at[:-1])]
            touched = np.concatenate([left, at])
            pair[touched] = self.merge(token[touched], token[after[touched]])
            index(touched)
        return token[:n][inside], np.add.reduceat(inside, ends - np.diff(ends, prepend=0), dtype=np.int64)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids, and the number of bytes of each."""
        size = self.head[ids + 1] - self.head[ids]
        before = np.cumsum(size) - size
        return self.bytes[np.repeat(self.head[ids] - before, size) + np.arange(int(size.sum()))], size


def _chunks(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Runs of rows with at most ``limit`` in all, or one row."""
    ends = np.cumsum(sizes)
    i = 0
    while i < len(sizes):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] - sizes[i] + limit, "right")))
        yield i, j
        i = j


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def encode(docs: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """doc_id and ``ids``: the token ids of each text as little-endian unsigned 32-bit integers.

    Texts are split by ``pattern`` and each piece is encoded alone, without special tokens. NULL
    and empty texts have no ids. Every row of ``docs`` gives one row, repeated ones too; other
    columns are not read. ``rank_file`` must be readable by every executor, and its ranks come
    from training, so that merging never makes a pair of a lower rank. Letters and digits that
    Unicode added after version 16 may be split otherwise than by libraries with older tables.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(pattern).findall
        vocabulary, cache = Vocabulary.get(rank_file), _caches.setdefault((rank_file, pattern), TokenCache())

        def tokenise(new: list[str]) -> list[np.ndarray]:
            ids, sizes = vocabulary.encode([p.encode() for p in new])
            ends, ids = np.cumsum(sizes).tolist(), ids.tolist()
            return [ids[a:b] for a, b in zip([0, *ends], ends)]

        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            for i, j in _chunks(np.array([len(t) for t in texts], np.int64), CHUNK_CHARS):
                pieces: list[str] = []
                bounds = [0]
                for text in texts[i:j]:
                    pieces += split(text)
                    bounds.append(len(pieces))
                places = cache.places(pieces, lambda new: tokenise([pieces[k] for k in new]))
                sums = np.concatenate([[0], np.cumsum(np.diff(cache.head)[places])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), _binary(cache.expand(places).astype("<u4"), 4 * np.diff(sums[bounds]))], ["doc_id", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary")


_caches: dict[tuple[str, str], TokenCache] = {}


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The rows of :func:`encode` with ``decoded``, the bytes that the ids stand for, added.

    A part of a text that was cut between tokens may end within a character, so these are bytes.
    NULL ids decode to no bytes; an id outside the vocabulary is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.get(rank_file)
        for batch in batches:
            column = batch.column(1).fill_null(b"")
            sizes = np.asarray(pa.compute.binary_length(column)).astype(np.int64) // 4
            for i, j in _chunks(sizes, CHUNK_IDS):
                rows = batch.slice(i, j - i)
                ids = np.frombuffer(b"".join(column.slice(i, j - i).to_pylist()), "<u4").astype(np.int64)
                data, n_bytes = vocabulary.decode(ids)
                sums = np.concatenate([[0], np.cumsum(n_bytes)])
                ends = np.concatenate([[0], np.cumsum(sizes[i:j])])
                yield pa.RecordBatch.from_arrays([*rows.columns, _binary(data, np.diff(sums[ends]))], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
