"""Mix sources to target weights: how often each document is taken so that every source's words meet its target.

A source's target is met in three steps. It first takes all its documents as often as they
fit. For what remains it takes the same share of the documents of every length, so the
choice keeps the source's mix of short and long texts. What rounding leaves open is a
subset-sum problem over the lengths that still have documents: a bounded knapsack, solved
by dynamic programming over the open words. Only the counts of documents by length are
needed for this; the documents themselves are then picked by a seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwash.session import stored


WEIGHTS = (3.0, 1.0, 2.0)
WORD = r"[^\x20\x09-\x0D]+"
#: Words left to the dynamic programme at most, unless single documents are longer.
KNAPSACK_WORDS = 1 << 16
#: Documents of one source and length are picked by the first bits of their hash, then exactly.
PICK_CELLS = 1024


def share_out(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target``: ``total`` shared by ``weight``, at most ``most`` times ``source_size`` each.

    What a full source can't take goes to the others by weight. The full ones are those with the
    smallest size for their weight, so each pass needs only two sums over the sources.
    """
    room = F.lit(most) * F.col("source_size")
    level = 0.0
    while True:
        full = room <= F.lit(level) * F.col("weight")
        taken, weight = sources.agg(F.sum(F.when(full, room).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", room.cast("double"))
        new = (total - taken) / weight
        if new <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(room, F.lit(level) * F.col("weight")).cast("double"))
        level = new


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as found."""
    whole = int((sizes * counts).sum())
    if not whole or budget <= 0:
        return np.zeros(len(sizes), np.int64)
    taken = np.array([int(c) * budget // whole for c in counts.tolist()], np.int64)
    left = budget - int((taken * sizes).sum())
    for k in np.argsort(-sizes, kind="stable"):  # long ones first, down to what the programme handles
        if left <= KNAPSACK_WORDS:
            break
        more = min(int(counts[k] - taken[k]), (left - KNAPSACK_WORDS) // int(sizes[k]))
        taken[k] += more
        left -= more * int(sizes[k])
    usable = [k for k in range(len(sizes)) if 0 < sizes[k] <= 2 * left and taken[k] < counts[k]]
    # Bit s of a stage is set when s words can be reached with the items before it.
    reach, stages, items = 1, [], []
    limit = (1 << (2 * left + 1)) - 1
    for k in usable:
        spare, lot = int(counts[k] - taken[k]), 1
        while spare and lot * int(sizes[k]) <= 2 * left:  # 1, 2, 4, ... documents at once
            lot = min(lot, spare)
            stages.append(reach)
            items.append((k, lot))
            reach |= (reach << (lot * int(sizes[k]))) & limit
            spare, lot = spare - lot, lot * 2
        if reach >> left & 1:
            break
    gap = next(g for g in range(left + 1) if reach >> (left - g) & 1 or reach >> (left + g) & 1)
    at = left - gap if reach >> (left - gap) & 1 else left + gap
    for before, (k, lot) in zip(reversed(stages), reversed(items)):
        if not before >> at & 1:
            taken[k] += lot
            at -= lot * int(sizes[k])
    return taken


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")
    sizes, counts = rows["size"].to_numpy(), rows["n"].to_numpy()
    whole, target = int((sizes * counts).sum()), round(rows["target"].iloc[0])
    passes = target // whole if whole else 0
    taken = fit_counts(sizes, counts, target - passes * whole)
    return pd.DataFrame({"_source": rows["source"], "_size": sizes, "passes": passes, "extra": taken})


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """doc_id, source, size, source_size, target and taken for every row of ``docs``.

    ``weights`` are given to the sources in order of their names, again and again; documents
    without a source are a source of their own, the last. NULL and empty texts have size 0 and
    are never taken. Together the sources take ``total_share`` times all words, none more than
    ``most`` times its own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size")), "document_sizes")
    lengths = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "length_counts")
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = stored(totals.withColumn("weight", F.array(*map(F.lit, weights))[rank % len(weights)]), "source_weights")
    whole = weighted.agg(F.sum("source_size")).first()[0] or 0
    sources = share_out(weighted, total_share * whole, most).select(F.col("source").alias("_s"), "source_size", "target")
    per_length = lengths.join(sources, F.col("source").eqNullSafe(F.col("_s")))
    fitted = (
        per_length.select("source", "size", "n", "target")
        .groupBy("source")
        .applyInPandas(_fit, "_source string, _size long, passes long, extra long")
    )
    # Of each source and length, the ``extra`` documents with the smallest hash are taken once more.
    picked = sized.withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id")).withColumn("_cell", F.pmod("_hash", F.lit(PICK_CELLS)))
    by_length = Window.partitionBy("source", "size").orderBy("_cell")
    cells = picked.groupBy("source", "size", "_cell").agg(F.count("*").alias("_n"))
    cells = cells.withColumn("_before", F.sum("_n").over(by_length) - F.col("_n"))
    plan = stored(
        cells.join(fitted, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
        .join(sources, F.col("source").eqNullSafe(F.col("_s")))
        .select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("_cell").alias("_c"), "_before", "passes", "extra", "source_size", "target"),
        "mixing_plan",
    )
    in_cell = F.row_number().over(Window.partitionBy("source", "size", "_cell").orderBy("_hash", "doc_id"))
    once_more = (F.col("_before") + in_cell <= F.col("extra")).cast("long")
    return (
        picked.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("_cell") == F.col("_c")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * (F.col("passes") + once_more)).alias("taken"))
    )
