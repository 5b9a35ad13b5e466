"""Score documents by a stupid-backoff language model of all other documents.

A word after another scores count(pair) / count(first word) if other documents have the pair,
else ``BACKOFF`` times the word's share of all words; a word that only this document has is
backed off once more, from one occurrence. A document's own counts are taken off before, so
that nothing vouches for itself, and copies score high. The score is the sum of the logarithms.

The documents' n-grams meet the count tables in three steps. A chunk of documents sends its
distinct words and pairs, with their counts, to the partitions of their hashes (exploded and
pre-aggregated; a word that every document has is one entry per chunk). There the counts of
all chunks are summed, and each chunk gets the totals of its own n-grams back. Joined with the
chunk's documents they are looked up by place and summed per document. N-grams travel as
arrays, one row per chunk and partition.

Chunks are known by their content, and the documents are read twice: ``docs`` must give the same
rows in the same order each time, as a stored table does. Words are runs without white space,
A-Z and a-z being equal. Documents without words (NULL texts too) have no score.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwash.llm import textbytes as T

BACKOFF = 0.4
CHUNK_BYTES = 8 << 20
#: Bytes of text hashed at once, which needs some fifty times their memory; one longer document is hashed alone.
HASHED_BYTES = 1 << 19
#: Stands for any word, to count all of them.
ANY_WORD = T.U64(0x5DEECE66D)


class Chunk:
    """Some documents, whose words and word pairs are hashed slice by slice to save memory."""

    def __init__(self, ids: pa.Array, data: np.ndarray, offsets: np.ndarray):
        self.ids, self.data, self.offsets = ids, data, offsets

    def key(self) -> int:
        digest = hashlib.blake2b(self.data, digest_size=8)
        digest.update(self.offsets.tobytes() + repr(self.ids.to_pylist()).encode())
        return int.from_bytes(digest.digest(), "little", signed=True)

    def slices(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Hashes of words, first word of each document, hashes of word pairs and the first word of each pair."""
        i, offsets = 0, self.offsets
        while i < len(self.ids):
            j = min(len(self.ids), max(i + 1, int(np.searchsorted(offsets, offsets[i] + HASHED_BYTES, "right")) - 1))
            part = self.data[offsets[i] : offsets[j]]
            start, end, first = T.words(part, offsets[i : j + 1] - offsets[i])
            words = T.Hasher(part, T.CASELESS).ranges(start, end)
            yield words, first, *T.word_windows(words, first, 2)
            i = j

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct words and pairs, and how often each occurs; :data:`ANY_WORD` occurs as often as all words."""
        found, n_words = [], 0
        for words, _, pairs, _ in self.slices():
            found += [words, pairs]
            n_words += len(words)
        if not n_words:
            return np.zeros(0, T.U64), np.zeros(0, np.int64)
        every = np.concatenate([np.array([ANY_WORD]), *found])
        del found
        every.sort()
        at = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        grams, counts = every[at], np.diff(at, append=len(every))
        counts[np.searchsorted(grams, ANY_WORD)] = n_words
        return grams, counts

    def scores(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of words and sum of their logarithmic scores for each document, given the totals of :meth:`grams`."""
        grams, _ = self.grams()
        n_words, sums = [np.zeros(0, np.int64)], [np.zeros(0)]

        def others(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
            """How often other documents have each n-gram."""
            distinct, place = np.unique(hashes, return_inverse=True)
            _, own, n = np.unique(place * len(self.ids) + owner, return_inverse=True, return_counts=True)
            return totals[np.searchsorted(grams, distinct)][place] - n[own]

        for words, first, pairs, pair_at in self.slices():
            size = np.diff(first)
            n_words.append(size)
            if not len(words):
                sums.append(np.zeros(len(size)))
                continue
            doc = np.repeat(np.arange(len(size)), size)
            word = others(words, doc)
            pair = others(pairs, doc[pair_at])
            everything = np.maximum(totals[np.searchsorted(grams, ANY_WORD)] - size[doc], 1)
            value = np.where(word > 0, word, BACKOFF) / everything
            later = pair_at + 1
            seen = pair > 0
            value[later[seen]] = pair[seen] / word[pair_at[seen]]
            value[later[~seen]] *= BACKOFF
            sums.append(np.bincount(doc, np.log(value), len(size)))
        return np.concatenate(n_words), np.concatenate(sums)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for i, j, data, offsets in T.text_slices(batch.column(1), CHUNK_BYTES):
            yield Chunk(batch.column(0).slice(i, j - i), data, offsets)


def gram_rows(docs: DataFrame, buckets: int) -> DataFrame:
    """(bucket, chunk, grams, counts): each chunk's n-grams by ranges of their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            grams, counts = chunk.grams()
            edges = np.array([(b << 64) // buckets for b in range(1, buckets)], T.U64)
            cut = np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(cut), pa.array(x)) for x in (grams.view(np.int64), counts)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), pa.array([chunk.key()] * buckets, pa.int64()), *lists], ["bucket", "chunk", "grams", "counts"])

    return docs.mapInArrow(run, "bucket int, chunk long, grams array<long>, counts array<long>")


def gram_totals(rows: DataFrame) -> DataFrame:
    """(chunk, bucket, totals): each chunk's counts replaced by the sums over all chunks."""

    def summed(bucket: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunks, grams, counts = (pa.concat_arrays([b.column(c) for b in held]) for c in ("chunk", "grams", "counts"))
        flat, own = grams.flatten().to_numpy(), counts.flatten().to_numpy()
        part = (flat & 7).astype(np.uint8)
        sums = np.empty(len(flat), np.int64)
        for k in range(8):  # sorting needs several times the memory of what is sorted
            at = np.flatnonzero(part == k)
            distinct, place = np.unique(flat[at], return_inverse=True)
            total = np.zeros(len(distinct), np.int64)
            np.add.at(total, place, own[at])
            sums[at] = total[place]
        bounds = np.concatenate([[0], np.cumsum(np.asarray(grams.value_lengths()))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(sums))
        return pa.RecordBatch.from_arrays([chunks, pa.array([bucket] * len(chunks), pa.int32()), lists], ["chunk", "bucket", "totals"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            own = batch.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
            for i, j in zip(cuts, cuts[1:]):
                if i == j:
                    continue
                if held and own[i] != bucket:
                    yield summed(bucket, held)
                    held = []
                bucket = int(own[i])
                held.append(batch.slice(i, j - i))
        if held:
            yield summed(bucket, held)

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "chunk long, bucket int, totals array<long>")


def chunk_rows(docs: DataFrame) -> DataFrame:
    """Each chunk's documents in one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            yield pa.RecordBatch.from_pylist(
                [{"chunk": chunk.key(), "ids": chunk.ids.to_pylist(), "data": chunk.data.tobytes(), "offsets": chunk.offsets.tolist()}],
                pa.schema([("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("data", pa.binary()), ("offsets", pa.list_(pa.int64()))]),
            )

    return docs.mapInArrow(run, "chunk long, ids array<long>, data binary, offsets array<long>")


def score(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, log_score (sum over the words) and mean_log_score of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets, totals in zip(*(batch.column(k) for k in range(4))):
                if not totals.is_valid:
                    raise ValueError("the documents were read in another order the second time; store them first")
                chunk = Chunk(ids.values, np.frombuffer(data.as_buffer(), np.uint8), offsets.values.to_numpy())
                n, sums = chunk.scores(np.concatenate([t.values.to_numpy() for t in totals.values.field("totals")]))
                none = n == 0
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(n), pa.array(sums, mask=none), pa.array(sums / np.maximum(n, 1), mask=none)], ["doc_id", "n_words", "log_score", "mean_log_score"]
                )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    totals = gram_totals(gram_rows(docs, buckets))
    listed = totals.groupBy(F.col("chunk").alias("_chunk")).agg(F.sort_array(F.collect_set(F.struct("bucket", "totals"))).alias("_totals"))
    joined = chunk_rows(docs).join(listed, F.col("chunk") == F.col("_chunk"), "left").select("ids", "data", "offsets", "_totals")
    return joined.mapInArrow(run, "doc_id long, n_words long, log_score double, mean_log_score double")
