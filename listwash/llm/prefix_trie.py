"""Trie of conversations: which beginnings they share, and what storing those once would save.

A node is a sequence of turns that at least one conversation starts with. Totals over subtrees
are found by time-forward processing: nodes are sorted by falling depth, and each one sends its
totals to its parent through a priority queue that is ordered alike, so they are at the head when
the parent's turn comes. The trie is cut into shards for that. Nodes with many conversations are
few on every level; what hangs below them are subtrees with few conversations each, and every
such subtree is one shard. The totals of the shards' roots are summed by parent, and a last
pass takes them up through the nodes with many conversations.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwash.session import stored

ROOT = bytes(16)
#: Nodes with more than this part of all conversations are processed last; a level has fewer of them.
SHARED_PARTS = 1024
#: Entries of a queue in memory, and rows per Arrow batch.
QUEUE_ENTRIES = 200_000
BATCH_ROWS = 10_000


class SpillingQueue:
    """Priority queue whose entries beyond ``limit`` wait in sorted runs on disk.

    A run is a nameless file among the executor's own spill files. It ends with the task, and a
    task that is run again writes its own.
    """

    def __init__(self, limit: int = QUEUE_ENTRIES):
        self.limit = limit
        self.near: list[tuple] = []
        self.runs: list[tuple] = []
        self.spills = 0

    def push(self, entry: tuple) -> None:
        heappush(self.near, entry)
        if len(self.near) > self.limit:
            self.near.sort()
            keep = self.limit // 2
            run = self._written(self.near[keep:])
            del self.near[keep:]
            self.spills += 1
            heappush(self.runs, (next(run), self.spills, run))

    @staticmethod
    def _written(entries: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
        for i in range(0, len(entries), 1000):
            pickle.dump(entries[i : i + 1000], file)
        size = file.tell()
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                while file.tell() < size:
                    yield from pickle.load(file)

        return read()

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and return the entries that begin with ``key``, if they come next."""
        while True:
            spilled = bool(self.runs) and (not self.near or self.runs[0][0] < self.near[0])
            entry = self.runs[0][0] if spilled else self.near[0] if self.near else ()
            if entry[: len(key)] != key:
                return
            if spilled:
                _, number, run = self.runs[0]
                follower = next(run, None)
                heappop(self.runs) if follower is None else heapreplace(self.runs, (follower, number, run))
            else:
                heappop(self.near)
            yield entry


def _batches(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held))), names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held))), names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per conversation and depth: the node reached, its parent, the turn's length, and if it is the end.

    Nodes are named by a 128-bit hash of all turns so far. A conversation is read as a stream, so a
    very long one needs no more memory than others.
    """
    names = ["conv_id", "depth", "node", "parent", "length", "is_end"]

    def walk(rows: Iterator[tuple]) -> Iterator[tuple]:
        last = None
        for conv_id, role, text in rows:
            if last is None or last[0] != conv_id:
                if last:
                    yield (*last, True)
                last = (conv_id, 0, ROOT, ROOT, 0)
            if role is not None:
                yield (*last, False)
                said = role.encode()
                turn = hashlib.blake2b(last[2] + len(said).to_bytes(8, "little") + said + text.encode(), digest_size=16).digest()
                last = (conv_id, last[1] + 1, turn, last[2], len(text))
        if last:
            yield (*last, True)

    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(conv_id, F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"), *said)
    if conversations is not None:  # a row without a role, before all turns
        rows = rows.unionByName(conversations.select(conv_id, F.lit(0).alias("kind")), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        lambda batches: _batches(walk(_rows(batches)), names),
        "conv_id long, depth long, node binary, parent binary, length long, is_end boolean",
    )


NODE = ["node", "conv_id", "depth", "parent", "length", "n_convs"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def pass_totals(nodes: DataFrame, limit: int = QUEUE_ENTRIES) -> DataFrame:
    """Totals over subtrees. ``nodes`` are partitioned by shard; ``is_top`` marks the shard's root.

    The columns of totals hold what arrived from other shards.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        queue = SpillingQueue(limit)
        for node, conv_id, depth, parent, length, n_convs, children, leaves, saved, is_top in rows:
            for _, _, more_leaves, more_saved in queue.take((-depth, node)):
                children += 1
                leaves += more_leaves
                saved += more_saved
            leaves = leaves if children else 1
            saved += (n_convs - 1) * length
            if not is_top:
                queue.push((1 - depth, parent, leaves, saved))
            yield node, conv_id, depth, parent, length, n_convs, children, leaves, saved, is_top

    names = [*NODE, *TOTALS, "is_top"]
    ordered = nodes.select(names).sortWithinPartitions(F.desc("depth"), "node")
    schema = "node binary, conv_id long, depth long, parent binary, length long, n_convs long, n_children long, n_leaves long, saved_tokens long, is_top boolean"
    return ordered.mapInArrow(lambda batches: _batches(run(_rows(batches)), names), schema)


def ends_digest(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas."""

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        last, digest = None, hashlib.sha256()
        for node, conv_id in rows:
            if node != last:
                if last is not None:
                    yield last, digest.hexdigest()
                last, digest = node, hashlib.sha256(b"%d" % conv_id)
            else:
                digest.update(b",%d" % conv_id)
        if last is not None:
            yield last, digest.hexdigest()

    ends = paths.where("is_end").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ends.mapInArrow(lambda batches: _batches(digests(_rows(batches)), ["node", "ends_sha256"]), "node binary, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    * conv_id and depth name the node: the smallest conversation that starts with it, and its number of turns;
    * parent_conv_id: the same of its parent (NULL for the root, which has no turns);
    * n_convs: conversations that start with it; n_children; n_leaves: nodes without children below it, or itself;
    * saved_tokens: code points that storing each shared turn once would save, in its whole subtree;
    * ends_sha256: see :func:`ends_digest`; that of no bytes where none ends.

    Turns are ordered by ``turn``, NULL first, and equal ones by role and text; repeated rows are turns
    of their own. NULL roles and texts are empty. Rows without a conv_id belong to no conversation.
    ``conversations`` (conv_id) may name further ones, which have no turns and end at the root. Other
    columns are not read. Without any conversation there is no node.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation_paths")
    first = [F.min(c).alias(c) for c in ("conv_id", "depth", "parent", "length")]
    nodes = stored(paths.groupBy("node").agg(*first, F.count("*").alias("n_convs")), "trie_nodes")
    n_convs = nodes.where("depth = 0").agg(F.max("n_convs")).first()[0] or 0
    is_shared = (F.col("n_convs") > n_convs // SHARED_PARTS + 1) | (F.col("depth") == 0)

    shared = stored(nodes.where(is_shared), "shared_nodes")
    alone = paths.join(shared.select("node"), "node", "left_anti")
    tops = stored(alone.groupBy("conv_id").agg(F.min_by("node", "depth").alias("top")), "shard_roots")
    nothing = [F.lit(0).cast("long").alias(c) for c in TOTALS]
    shards = nodes.where(~is_shared).join(tops, "conv_id").select(*NODE, *nothing, (F.col("node") == F.col("top")).alias("is_top"), "top")
    below = stored(pass_totals(shards.repartition("top")), "shard_totals")

    arrived = below.where("is_top").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    upper = shared.join(arrived, "node", "left").fillna(0, TOTALS).withColumn("is_top", F.col("depth") == 0)
    whole = below.unionByName(pass_totals(upper.repartition(1)))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    own_parent = F.when(F.col("depth") > 0, F.col("parent")).alias("parent")
    return (
        whole.select("node", "conv_id", "depth", own_parent, "n_convs", *TOTALS)
        .join(parents, "parent", "left")
        .join(ends_digest(paths), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
