"""Collapse logged snapshots of growing conversations, and render what remains as chat text.

A chat service that logs the whole history with each request leaves many conversations that
are the beginning of a longer one. Every turn gets a hash of its place, role and text; the
XOR of the first k of them, kept twice with different seeds, identifies a beginning of k
turns. Conversations whose full hash is a beginning of a longer one are removed by an
anti-join; of equal ones the smallest id stays. Everything is built from DataFrame functions.

Rows without a conv_id belong to no conversation and are left out. Repeated rows count
once. Turns are ordered by number (NULL first), role and text; a NULL role or text is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clean_turns(turns: DataFrame) -> DataFrame:
    return turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """conv_id, k, n_turns and the hash (h1, h2) of the first k turns, for every k."""
    marks = turns.select("conv_id", "turn", *(F.xxhash64(F.lit(seed), "role", "text").alias(f"_t{seed}") for seed in (1, 2)), "role", F.xxhash64("text").alias("_x")).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "_x")
    placed = marks.withColumn("k", F.row_number().over(order))
    return placed.select(
        "conv_id",
        "k",
        F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns"),
        *(F.bit_xor(F.xxhash64("k", f"_t{seed}")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"h{seed}") for seed in (1, 2)),
    )


def maximal(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and n_copies of the conversations that begin no longer one."""
    prefixes = prefix_hashes(turns)
    whole = prefixes.filter("k = n_turns").groupBy("n_turns", "h1", "h2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    begun = prefixes.filter("k < n_turns").select(F.col("k").cast("long").alias("n_turns"), "h1", "h2").distinct()
    return whole.join(begun, ["n_turns", "h1", "h2"], "left_anti").select("conv_id", "n_turns", "n_copies")


def turn_text(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n<|end|>\n"))


def render(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns, n_copies (equal conversations, itself included) and text of each maximal conversation."""
    turns = clean_turns(turns)
    kept = maximal(turns)
    row = F.struct(F.col("turn"), F.col("role"), F.xxhash64("text").alias("x"), F.col("text"))
    ordered = turns.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_copies").agg(F.sort_array(F.collect_set(row)).alias("_turns"))
    return ordered.select("conv_id", "n_turns", "n_copies", F.array_join(F.transform("_turns", turn_text), "").alias("text"))
