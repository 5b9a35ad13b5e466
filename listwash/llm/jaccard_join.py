"""Exact near-duplicate join on word shingles by parity sketches.

Every document is the set of its distinct shingles (runs of ``width`` words). A sketch has a
number of cells; each shingle is XORed into the cell that its hash picks. A shingle that only
one of two sets holds changes one cell, so the number of cells in which two sketches differ
is at most the size of the sets' symmetric difference. A Jaccard similarity of at least the
threshold bounds that difference by the sets' sizes. With more cells than the bound, two
similar sets must agree in some cell (pigeonhole), and joining the sketches on (size band,
cell number, cell value) finds every similar pair. Candidates are then verified on the sets.

Nearly empty cells hold common values and would join unrelated documents. Each sketch
therefore has a few cells more than needed and leaves out as many of its emptiest ones: of
the cells that two sets share, the fullest is left out by neither.

Copies never become pairs: equal sets are one node from the start, and the documents under
a cell value are compared with one of them only, their centre. That leaves pairs of
which at least one isn't similar to the centre. They are found on the differences from the
centre, which are far smaller than the sets: the symmetric difference of two sets is that of
their differences. Where few documents aren't similar to the centre, each of them is compared
with all others round it. Where many aren't, that would be too many pairs. Sets that differ
much from the centre can only be similar if their differences overlap, and then the first few
elements of these, in a common order, meet (prefix filter). A cell of two is settled by its
centre, and so is a centre to which all are similar: neither needs that search. Elements that
the centre lacks come first, as few others share them. Small parity sketches of the sets, one
bit a cell, drop most of the pairs that aren't similar before their elements are read. So
every similar pair is found or already connected, and a large group of near copies is not
expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwash.llm import textbytes as T
from listwash.operators.identity import connected_components
from listwash.session import stored, stored_meanwhile

#: Largest set of a band over its smallest.
BAND_RATIO = 1.5
#: Share of the cells that may be left out as too empty.
SPARE = 0.3
#: 64-bit words of the bit sketch of a set, and of the one sent with single elements.
SKETCH_WORDS = 16
SHORT_SKETCH_WORDS = 4
#: Bits of the map that tells most sets without a candidate before they are sent.
SIEVE_BITS = 1 << 25
#: Up to so many documents that aren't similar to their centre are compared with all others round it.
MOST_APART = 1000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each document; words are compared without the case of A-Z."""
    start, end, first = T.words(data, offsets)
    hashes = T.Hasher(data, T.CASELESS).ranges(start, end)
    shingles, at = T.word_windows(hashes, first, width)
    cut = np.searchsorted(at, first)
    sets = []
    for d in range(len(offsets) - 1):
        n = first[d + 1] - first[d]
        if 0 < n < width:  # the whole text is one shingle
            whole, _ = T.word_windows(hashes[first[d] : first[d + 1]], np.array([0, n]), int(n))
            sets.append(T.mix(whole + T.U64(n)))
        else:
            sets.append(np.unique(shingles[cut[d] : cut[d + 1]]))
    return sets


class Bands:
    """Size bands and the sketch of each."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        self.edges = [1]
        while self.edges[-1] < 1 << 40:
            self.edges.append(max(self.edges[-1] + 1, int(self.edges[-1] * BAND_RATIO)))

    def of(self, n: int) -> list[int]:
        """The band of a set, and the next one if that holds sets large enough to be similar."""
        own = int(np.searchsorted(self.edges, n, "right")) - 1
        reach = [own]
        while self.edges[reach[-1] + 1] * self.threshold <= n:
            reach.append(reach[-1] + 1)
        return reach

    def sketch(self, values: np.ndarray, band: int) -> np.ndarray:
        """Join keys of a set in a band: one for each cell that isn't left out."""
        most = self.edges[band + 1] - 1
        # |A ^ B| <= (1 - t) / (1 + t) * (|A| + |B|) when the similarity is t or more
        differ = int((1 - self.threshold) / (1 + self.threshold) * 2 * most)
        spare = int(SPARE * differ)
        cells = differ + 1 + spare
        cell = (T.mix(values ^ T.U64(0xA5A5)) >> T.U64(33)).astype(np.int64) % cells
        parity, count = np.zeros(cells, T.U64), np.bincount(cell, minlength=cells)
        np.bitwise_xor.at(parity, cell, values)
        kept = np.argsort(count, kind="stable")[spare:]
        return T.mix(parity[kept] + T.mix(kept.astype(T.U64) + T.U64(band << 40)))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit value per set, equal for equal sets."""
    values = np.concatenate([np.zeros(0, T.U64), *sets])
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    one, two = (np.concatenate([np.zeros(1, T.U64), np.cumsum(x)]) for x in (values, T.mix(values ^ T.U64(0x5BD1))))
    return T.mix(one[bounds[1:]] - one[bounds[:-1]] + T.mix(two[bounds[1:]] - two[bounds[:-1]]))


def set_keys(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles and the fingerprint (node) of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in T.text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), sizes, _signed(fingerprints(sets))], ["doc_id", "n_shingles", "node"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, node long")


def sketch_rows(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """(cell, node) for every sketch cell of every set; a set is sent once per slice of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(threshold)
        for batch in batches:
            for _, _, data, offsets in T.text_slices(batch.column(1)):
                sets = [s for s in shingle_sets(data, offsets, width) if len(s)]
                nodes, at = np.unique(fingerprints(sets), return_index=True)
                keys = [np.concatenate([bands.sketch(sets[k], b) for b in bands.of(len(sets[k]))]) for k in at]
                flat = np.concatenate([np.zeros(0, T.U64), *keys])
                yield pa.RecordBatch.from_arrays([_signed(flat), _signed(np.repeat(nodes, [len(k) for k in keys]))], ["cell", "node"])

    return docs.mapInArrow(run, "cell long, node long")


def bit_sketches(values: np.ndarray, sizes: list[int]) -> np.ndarray:
    """A row of :data:`SKETCH_WORDS` words for each set: each distinct value flips the bit that it picks."""
    owned = np.unique(np.repeat(np.arange(len(sizes), dtype=T.U64), sizes) << T.U64(32) | values)
    bits = np.zeros((len(sizes), SKETCH_WORDS), T.U64)
    word = (owned >> T.U64(6)) % T.U64(SKETCH_WORDS)
    np.bitwise_xor.at(bits, ((owned >> T.U64(32)).astype(np.int64), word.astype(np.int64)), T.U64(1) << (owned & T.U64(63)))
    return bits


def sieve(nodes: DataFrame) -> np.ndarray:
    """A map of :data:`SIEVE_BITS` bits, eight a byte, with the bit of each node set; its size doesn't grow with their number."""
    place = nodes.select((F.pmod("node", F.lit(SIEVE_BITS)) + 1).alias("_place"))
    parts = place.groupBy(F.bitmap_bucket_number("_place").alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")).collect()
    bits = np.zeros(SIEVE_BITS // 8, np.uint8)
    for part in parts:
        own = np.frombuffer(part["_bits"], np.uint8)
        bits[(part["_part"] - 1) * len(own) :][: len(own)] = own
    return bits


def set_values(docs: DataFrame, width: int, nodes: DataFrame) -> DataFrame:
    """The sets of ``nodes``, and of few others, with their bit sketches; 32 bits of a hash tell two sets' shingles apart."""
    words = [f"bits{w}" for w in range(SKETCH_WORDS)]
    wanted = docs.sparkSession.sparkContext.broadcast(sieve(nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in T.text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                nodes = fingerprints(sets)
                place = nodes % T.U64(SIEVE_BITS)
                kept = np.flatnonzero(wanted.value[place >> T.U64(3)] >> (place & T.U64(7)) & 1)
                nodes, sets = nodes[kept], [sets[k] for k in kept]
                sizes = [len(s) for s in sets]
                bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32)
                flat = np.concatenate([np.zeros(0, T.U64), *sets]).astype(np.uint32)
                values = pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.view(np.int32)))
                bits = [_signed(np.ascontiguousarray(column)) for column in bit_sketches(flat, sizes).T]
                yield pa.RecordBatch.from_arrays([_signed(nodes), values, *bits], ["node", "values", *words])

    return docs.mapInArrow(run, ", ".join(["node long, values array<int>", *(f"{w} long" for w in words)]))


def differences(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """For each (centre, node): whether the two are similar, the node's bit sketch and, if crowded, the elements that only one has."""
    c = sets.select(F.col("node").alias("centre"), F.col("values").alias("_c"))
    x = sets.withColumnRenamed("values", "_x")
    words = [f"bits{w}" for w in range(SKETCH_WORDS)]
    return (
        pairs.join(x, "node").join(c, "centre")
        .select(
            "centre", "node", "crowded", F.size("_x").alias("n"), F.size("_c").alias("_n"), *words,
            F.concat(F.array_sort(F.array_except("_x", "_c")), F.array_sort(F.array_except("_c", "_x"))).alias("diff"),
        )
        .select("centre", "node", "crowded", "n", F.when(F.col("crowded"), F.col("diff")).alias("diff"), within(F.size("diff"), F.col("n") + F.col("_n"), threshold).alias("linked"), *words)
    )


def within(differ: Column, sizes: Column, threshold: Fraction) -> Column:
    """Are two sets similar, given the size of their symmetric difference and the sum of their sizes?"""
    up, down = threshold.numerator, threshold.denominator
    return differ * (down + up) <= sizes * (down - up)


def flipped_bits(words: list[str], a: str, b: str) -> Column:
    """Bits in which two sketches differ: at most as many as elements in which the sets do."""
    return reduce(Column.__add__, (F.bit_count(F.col(w + a).bitwiseXOR(F.col(w + b))) for w in words))


def links_of_few(diffs: DataFrame, threshold: Fraction) -> DataFrame:
    """What :func:`links_round_centres` finds, by comparing each node that isn't similar to its centre with all others.

    Every difference is sent whole and once a side, not once for each of its elements.
    """
    words = [f"bits{w}" for w in range(SKETCH_WORDS)]
    near, far = (diffs.select("centre", *(F.col(c).alias(c + mark) for c in ("node", "linked", "n", "diff", *words))) for mark in ("_a", "_b"))
    sizes = F.col("n_a") + F.col("n_b")
    differ = F.size("diff_a") + F.size("diff_b") - 2 * F.size(F.array_intersect("diff_a", "diff_b"))
    # The sketches come first: they settle most pairs without a look at the elements.
    similar = within(flipped_bits(words, "_a", "_b"), sizes, threshold) & within(differ, sizes, threshold)
    met = near.join(far.filter("not linked_b").withColumnRenamed("centre", "_centre"), F.expr("centre = _centre and (linked_a or node_a < node_b)") & similar)
    return met.select(F.least("node_a", "node_b").alias("lo"), F.greatest("node_a", "node_b").alias("hi"))


def links_round_centres(diffs: DataFrame, threshold: Fraction) -> DataFrame:
    """Similar pairs (lo, hi) of nodes with a common centre that at least one of them isn't similar to."""
    up, down = threshold.numerator, threshold.denominator
    words = [f"short{w}" for w in range(SHORT_SKETCH_WORDS)]
    folded = [reduce(Column.bitwiseXOR, (F.col(f"bits{k}") for k in range(w, SKETCH_WORDS, SHORT_SKETCH_WORDS))).alias(f"short{w}") for w in range(SHORT_SKETCH_WORDS)]
    size = F.size("diff")
    most = F.floor(F.col("n") * (down - up) / up)  # elements in which any similar set may differ
    # For the node with the smaller difference; a linked one is only sought by nodes far from the centre.
    half = F.floor(most / 2) + 1
    short = F.when(F.col("linked"), F.least(half, size - F.floor(size * up / (down + up)))).otherwise(half)
    base = diffs.select("centre", "node", "linked", "n", size.alias("size"), "diff", short.alias("short"), (most + 1).alias("long"), *folded)

    def prefix(length: str, mark: str) -> DataFrame:
        first = F.posexplode(F.slice("diff", F.lit(1), F.col(length).cast("int"))).alias("place" + mark, "element" + mark)
        return base.select(F.col("centre").alias("centre" + mark), first, *(F.col(c).alias(c + mark) for c in ("node", "linked", "n", "size", *words)))

    # From where they meet on, both must have enough elements left for the overlap that similar sets need.
    left = F.least(F.col("size_s") - F.col("place_s"), F.col("size_l") - F.col("place_l"))
    enough = within(F.col("size_s") + F.col("size_l") - 2 * left, F.col("n_s") + F.col("n_l"), threshold)
    enough &= within(flipped_bits(words, "_s", "_l"), F.col("n_s") + F.col("n_l"), threshold)
    met = (
        prefix("short", "_s")
        .join(
            prefix("long", "_l"),
            F.expr("centre_s = centre_l and element_s = element_l and size_s <= size_l and node_s != node_l and not (linked_s and linked_l)") & enough,
        )
        .withColumnRenamed("centre_s", "centre")
    )
    pairs = met.select("centre", F.least("node_s", "node_l").alias("lo"), F.greatest("node_s", "node_l").alias("hi")).distinct()
    lo, hi = (diffs.select("centre", F.col("node").alias(k), F.col("n").alias(f"_n{k}"), F.col("diff").alias(f"_{k}")) for k in ("lo", "hi"))
    apart = F.size("_lo") + F.size("_hi") - 2 * F.size(F.array_intersect("_lo", "_hi"))
    return pairs.join(lo, ["centre", "lo"]).join(hi, ["centre", "hi"]).filter(within(apart, F.col("_nlo") + F.col("_nhi"), threshold)).select("lo", "hi")


def linked_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """(node, component) for every set that is similar to another one."""
    in_cell = Window.partitionBy("cell")
    cells = stored(
        sketch_rows(docs, width, threshold)
        .select("cell", "node", F.min("node").over(in_cell).alias("_a"), F.max("node").over(in_cell).alias("_b"), F.lag("node").over(in_cell.orderBy("node")).alias("_last"))
        .filter((F.col("_a") != F.col("_b")) & ~F.col("_last").eqNullSafe(F.col("node")))
        .select("cell", "node"),
        "shared_cells",
    )
    # The centre of a cell is the node that meets most others, such as the text that copies were made from.
    met = cells.join(cells.groupBy("cell").agg(F.count("*").alias("_n")), "cell").groupBy("node").agg(F.sum("_n").alias("_met"))
    ranked = stored(cells.join(met, "node"), "ranked_cells")
    centres = ranked.groupBy("cell").agg(F.max(F.struct("_met", "node")).alias("_c"), F.count("*").alias("_size")).select("cell", "_size", F.col("_c.node").alias("centre"))
    met_centre = ranked.join(centres, "cell").filter("node != centre")
    pairs = stored(met_centre.groupBy("node", "centre").agg((F.max("_size") > 2).alias("crowded")), "candidates")
    involved = stored(pairs.select("node").unionByName(pairs.select(F.col("centre").alias("node"))).distinct(), "involved_sets")
    with stored_meanwhile(set_values(docs, width, involved).join(involved, "node", "left_semi").dropDuplicates(["node"]), "shingle_sets") as sets:
        diffs = stored(differences(pairs, sets, threshold), "differences")
    direct = diffs.filter("linked").select(F.col("centre").alias("lo"), F.col("node").alias("hi"))
    # Two nodes that are both similar to the centre are connected already.
    open_centres = stored(diffs.filter("crowded and not linked").groupBy("centre").agg(F.count("*").alias("_apart")), "open_centres")
    few, many = (diffs.filter("crowded").join(open_centres.filter(f"_apart {side} {MOST_APART}"), "centre", "left_semi") for side in ("<=", ">"))
    round_centres = links_of_few(few, threshold).unionByName(links_round_centres(many, threshold))
    return connected_components(direct.unionByName(round_centres))


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over similar documents.

    A text of fewer than ``width`` words is one shingle. Documents without words (NULL texts
    too) have no shingle and stay alone. Repeated rows are copies of each other.
    """
    limit = Fraction(str(threshold))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keys = stored(set_keys(docs, width), "set_keys")
    components = stored(linked_sets(docs, width, limit), "components")
    labelled = keys.join(components, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("_part")
    )
    least = stored(labelled.filter("_part is not null").groupBy("_part").agg(F.min("doc_id").alias("_least")), "least_ids")
    return labelled.join(least, "_part", "left").select("doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))
