"""Remove text that repeats earlier text, wherever it stands: exact matches of bytes.

A byte goes if it lies in a string of ``min_length`` bytes that also starts earlier, in a
smaller doc_id or further up in the same document. Documents without an id come last.

A suffix array of the whole corpus would need one entry per byte. Here every string of
``min_length`` bytes is filed under its anchor, the GRAM bytes in it with the smallest hash.
Equal strings have equal anchors, and neighbouring strings mostly share one, so there are
about 35 times fewer anchors than bytes. Each anchor comes with its context, the stretch of
text of all strings filed under it.

1. Contexts are compared by hash. Within a slice of documents only the first of equal ones is
   sent on, so a passage that very many documents share costs a row per slice.
2. Anchors whose contexts differ are where repeats begin or end. For them, the suffixes of the
   contexts are sorted (suffix array) with the lengths of common prefixes, and one scan with a
   stack walks the tree of common-prefix intervals. An interval is a maximal repeat if the
   bytes to the left of its members differ; all its members but the first are removed.
3. An anchor with more than ``MOST_CONTEXTS`` contexts isn't gathered in one task: its strings
   are compared one by one in a shuffle by their own hashes.

NULL texts are empty. Strings never reach across documents. Rows that share a doc_id, or have
none, can't be told apart: what is found in one of them is cut from all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwash.llm import textbytes as T
from listwash.session import stored

GRAM = 32
MOST_CONTEXTS = 20_000
#: Contexts sorted together; an anchor's are never parted.
CHUNK_CONTEXTS = 4_000
LAST = np.iinfo(np.int64).max
PLACES = "key long, context long, doc_id long, at long, lo long, hi long"


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: (document, anchor, first start, last start) and their hasher."""
    hasher = T.Hasher(data)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, hasher
    low_bits = T.U64(max(24, len(data).bit_length()))
    grams = hasher.windows(GRAM)
    rank = (grams >> low_bits << low_bits) | np.arange(len(grams), dtype=T.U64)
    reach, best = 1, rank
    width = length - GRAM + 1
    while reach < width:  # smallest rank of ever longer runs
        step = min(reach, width - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    anchor = (best & ((T.U64(1) << low_bits) - T.U64(1))).astype(np.int64)
    start = np.arange(len(anchor))
    doc = T.owners(start, offsets)
    fits = start + length <= offsets[doc + 1]
    start, anchor, doc = start[fits], anchor[fits], doc[fits]
    if not len(start):
        return none, none, none, none, hasher
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]))
    last = np.append(new[1:], len(start)) - 1
    return doc[new], anchor[new], start[new], start[last], hasher


def _rows(key: np.ndarray, context: np.ndarray | None, ids: np.ndarray, at: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> pa.RecordBatch:
    hashes = pa.nulls(len(key), pa.int64()) if context is None else pa.array(context.view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), hashes, *(pa.array(x.astype(np.int64)) for x in (ids, at, lo, hi))], ["key", "context", "doc_id", "at", "lo", "hi"])


def _first_copies(key: np.ndarray, context: np.ndarray, ids: np.ndarray, at: np.ndarray, lo: np.ndarray, hi: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The first of equal (key, context) in a slice, and the merged spans lo..end of the others.

    A span has no context, and a key of its own that spreads it in the shuffle.
    """
    both = T.mix(key + T.mix(context))
    order = np.lexsort((lo, ids, both))
    again = np.zeros(len(key), bool)
    again[order[1:]] = both[order][1:] == both[order][:-1]
    first = ~again
    yield _rows(key[first], context[first], ids[first], at[first], lo[first], hi[first])
    order = np.flatnonzero(again)
    if len(order):
        own, start, stop = merged(ids[order], lo[order], end[order])
        yield _rows(T.mix(own.astype(T.U64) + start.astype(T.U64)), None, own, start, start, stop)


def anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0).fill_null(LAST))
            for i, _, data, offsets in T.text_slices(batch.column(1)):
                doc, at, lo, hi, hasher = anchors(data, offsets, length)
                if len(doc):
                    base = offsets[doc]
                    yield from _first_copies(hasher.ranges(at, at + GRAM), hasher.ranges(lo, hi + length), ids[i + doc], at - base, lo - base, hi - base, hi + length - base)

    return docs.mapInArrow(run, PLACES)


def later_copies(rows: DataFrame, length: int) -> DataFrame:
    """doc_id, lo, hi and ``spot``: NULL for spans to remove, else the anchor whose contexts differ there."""
    by_key = Window.partitionBy("key")
    copy = F.lag("context").over(by_key.orderBy("context", "doc_id", "lo")).eqNullSafe(F.col("context")) & F.col("context").isNotNull()
    marked = rows.select(
        "*", copy.alias("_copy"), (F.min("context").over(by_key) != F.max("context").over(by_key)).alias("_differ"), F.count("*").over(by_key).alias("n_contexts")
    )
    span = F.col("context").isNull() | F.col("_copy")
    end = F.when(F.col("context").isNull(), F.col("hi")).otherwise(F.col("hi") + length)
    return marked.filter(span | F.col("_differ")).select(
        "doc_id", "lo", F.when(span, end).otherwise(F.col("hi")).alias("hi"), F.when(~span, F.col("key")).alias("spot"), "n_contexts"
    )


def with_lists(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """doc_id (NULL as the last id), text, and the document's rows as lists of their columns."""
    names = [c for c in rows.columns if c != "doc_id"]
    lists = rows.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct(*names)).alias("_rows"))
    known = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(int(LAST))))
    return known.join(lists, F.col("doc_id") == F.col("_id"), how).select("doc_id", "text", *(F.col(f"_rows.{c}").alias(c) for c in names))


def contexts(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The text of each place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, lo, hi, spot in zip(*(batch.column(k) for k in range(5))):
                raw = text.as_py().encode()
                at, end = lo.values.to_numpy(), hi.values.to_numpy() + length
                inside = end <= len(raw)  # places of another row with the same doc_id may not be
                at, end = at[inside], end[inside]
                yield pa.RecordBatch.from_arrays(
                    [spot.values.filter(pa.array(inside)), pa.array(np.full(len(at), doc_id.as_py())), pa.array(at), pa.array([raw[a:b] for a, b in zip(at.tolist(), end.tolist())], pa.binary())],
                    ["spot", "doc_id", "lo", "context"],
                )

    return with_lists(docs, places.select("doc_id", "lo", "hi", "spot"), "inner").mapInArrow(run, "spot long, doc_id long, lo long, context binary")


def repeat_intervals(common: np.ndarray, left: np.ndarray, first: np.ndarray, length: int) -> list[tuple[int, int, int, int]]:
    """Maximal repeats of a suffix array: (begin, end, bytes in common, entry of the first occurrence).

    ``common[i]`` is the common prefix of entries i - 1 and i, ``left`` the byte before each
    suffix (-1: unlike any other), ``first`` the order of the suffixes in the corpus.
    """
    found = []
    stack: list[list[int]] = []  # begin, depth, first entry, left byte or -1 once they differ
    common, left, first = common.tolist(), left.tolist(), first.tolist()
    for i in range(1, len(common) + 1):
        depth = common[i] if i < len(common) else 0
        entry = [i - 1, 0, i - 1, left[i - 1]]
        while stack and stack[-1][1] > depth:
            top = stack.pop()
            top[2], top[3] = _joined(top, entry, first)
            if top[3] < 0:
                found.append((top[0], i, top[1], top[2]))
            entry = top
        if depth >= length:
            if stack and stack[-1][1] == depth:
                stack[-1][2], stack[-1][3] = _joined(stack[-1], entry, first)
            else:
                stack.append([entry[0], depth, entry[2], entry[3]])
    return found


def _joined(a: list[int], b: list[int], first: list[int]) -> tuple[int, int]:
    return a[2] if first[a[2]] <= first[b[2]] else b[2], a[3] if a[3] == b[3] else -1


def repeats(texts: list[bytes], ids: np.ndarray, lo: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (doc_id, start, end) of the contexts' strings that occur earlier among them."""
    sizes = np.array([len(t) for t in texts])
    n_starts = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), n_starts)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(n_starts) - n_starts, n_starts)
    widest = int(sizes.max())
    buffer = np.frombuffer(b"".join(texts) + bytes(widest), np.uint8)
    at = (np.cumsum(sizes) - sizes)[owner] + shift
    rest = sizes[owner] - shift
    suffixes = buffer[at[:, None] + np.arange(widest)]
    suffixes[np.arange(widest) >= rest[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{widest}").ravel(), kind="stable")
    suffixes, rest, owner, shift, at = suffixes[order], rest[order], owner[order], shift[order], at[order]
    differ = suffixes[1:] != suffixes[:-1]
    same = np.where(differ.any(axis=1), differ.argmax(axis=1), widest)
    common = np.concatenate([[0], np.minimum(same, np.minimum(rest[1:], rest[:-1]))])
    left = np.where(shift > 0, buffer[at - 1].astype(np.int64), -1)
    doc, start = ids[owner], lo[owner] + shift
    rank = np.empty(len(doc), np.int64)
    rank[np.lexsort((start, doc))] = np.arange(len(doc))
    found = np.array(repeat_intervals(common, left, rank, length), np.int64).reshape(-1, 4)
    n = found[:, 1] - found[:, 0]
    member = np.repeat(found[:, 0] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
    later = member != np.repeat(found[:, 3], n)
    member, depth = member[later], np.repeat(found[:, 2], n)[later]
    return merged(doc[member], start[member], start[member] + depth)


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same bytes as spans that don't touch."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    base = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) << 40
    reach = np.maximum.accumulate(end + base)
    new = np.flatnonzero(np.concatenate([[True], (start + base)[1:] > reach[:-1]]))
    last = np.append(new[1:], len(doc)) - 1
    return doc[new], start[new], (reach - base)[last]


def interval_spans(places: DataFrame, length: int) -> DataFrame:
    """Spans to remove among the contexts of each anchor, by suffix arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.zeros(0, np.int64)] * 3
        texts: list[bytes] = []
        for batch in _and_end(batches):
            if batch is not None:
                rows = [np.concatenate([r, batch.column(k).to_numpy()]) for k, r in enumerate(rows)]
                texts += batch.column(3).to_pylist()
            while texts and (batch is None or len(texts) > CHUNK_CONTEXTS):
                # Up to the end of an anchor; the last one may go on in the next batch.
                ends = np.append(np.flatnonzero(rows[0][1:] != rows[0][:-1]) + 1, len(texts))
                cut = int(ends[min(np.searchsorted(ends, CHUNK_CONTEXTS), len(ends) - 1)])
                if cut == len(texts) and batch is not None:
                    break
                doc, start, end = repeats(texts[:cut], rows[1][:cut], rows[2][:cut], length)
                yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(end)], ["doc_id", "lo", "hi"])
                rows, texts = [r[cut:] for r in rows], texts[cut:]

    return places.repartition("spot").sortWithinPartitions("spot").mapInArrow(run, "doc_id long, lo long, hi long")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def string_rows(places: DataFrame, length: int) -> DataFrame:
    """Every string of the contexts under its own hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lo = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            data = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8)
            sizes = np.array([len(x) for x in batch.column(3).to_pylist()], np.int64)
            ends = np.cumsum(sizes)
            n = sizes - length + 1
            owner = np.repeat(np.arange(len(n)), n)
            shift = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            at = (ends - sizes)[owner] + shift
            start = lo[owner] + shift
            if len(at):
                hashes = T.Hasher(data).ranges(at, at + length)
                yield from _first_copies(hashes, hashes, ids[owner], start, start, start, start + length)

    return places.mapInArrow(run, PLACES)


def repeated_spans(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """doc_id, lo, hi (bytes; they may overlap) of all text that repeats earlier text."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = stored(later_copies(anchor_rows(docs, min_length), min_length), "repeat_places")
    places = found.filter("spot is not null")
    few = contexts(docs, places.filter(F.col("n_contexts") <= MOST_CONTEXTS), min_length)
    many = contexts(docs, places.filter(F.col("n_contexts") > MOST_CONTEXTS), min_length)
    single = later_copies(string_rows(many, min_length), min_length).filter("spot is null")
    parts = [found.filter("spot is null"), interval_spans(few, min_length), single]
    return parts[0].select("doc_id", "lo", "hi").unionByName(parts[1]).unionByName(parts[2].select("doc_id", "lo", "hi"))


def cut_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes, of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, lo, hi in zip(*(batch.column(k) for k in range(4))):
                raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                gone = np.zeros(len(raw) + 1, np.int64)
                if lo.is_valid:
                    np.add.at(gone, np.minimum(lo.values.to_numpy(), len(raw)), 1)
                    np.subtract.at(gone, np.minimum(hi.values.to_numpy(), len(raw)), 1)
                gone = np.cumsum(gone)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1)
                own = doc_id.as_py()
                rows.append((None if own == LAST else own, len(raw), int(gone.sum()), len(edges), raw[~gone].tobytes()))
            ids, *counts, kept = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in (ids, *counts)), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = stored(repeated_spans(docs, min_length), "repeated_spans")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return with_lists(docs, spans, "left").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
