"""Overlap of tables from sketches of their keys, without joining them.

A theta sketch keeps the keys with the smallest hashes. Sketches of any two tables, made at
different times and places, tell how many keys they share, with a known error.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwash.functions.exprs import is_missing
from listwash.operators.reports import union_all

#: Keys that a sketch keeps (2**16), and sketches that a table's last merge receives at most.
LG_KEYS = 16
FANOUT = 256


def key_sketch(df: DataFrame, key: str, name: str, lg_keys: int = LG_KEYS) -> DataFrame:
    """One row: table_name and the sketch of the non-missing values of ``key``."""
    keys = df.where(~is_missing(key, df.schema[key].dataType)).select(F.col(key).alias("_key"), (F.spark_partition_id() % FANOUT).alias("_part"))
    parts = keys.groupBy("_part").agg(F.theta_sketch_agg("_key", lg_keys).alias("_sketch"))
    return parts.agg(F.theta_union_agg("_sketch", lg_keys).alias("sketch")).select(F.lit(name).alias("table_name"), "sketch")


def key_sketches(tables: Mapping[str, tuple[DataFrame, str]], lg_keys: int = LG_KEYS) -> DataFrame:
    """A sketch per table, from (table, key column) by name."""
    return union_all([key_sketch(df, key, name, lg_keys) for name, (df, key) in tables.items()])


def estimated_overlaps(sketches: DataFrame, lg_keys: int = LG_KEYS) -> DataFrame:
    """Shared keys of every two tables: left_table, right_table, left_keys, right_keys, shared_keys, shared_low, shared_high.

    A key of either table is in the sketches with probability p (the keys kept, over those of both
    tables), so the estimate has a standard error of sqrt(shared * (1 - p) / p). The bounds lie three
    of them away; where both tables fit into a sketch, the number is exact.
    """
    # A few tables have a row each: all of them are put side by side, and the order of names keeps each pair once.
    rows = sketches.agg(F.collect_list(F.struct("table_name", "sketch")).alias("_all")).select(F.explode("_all").alias("_l"), "_all")
    later = F.filter("_all", lambda r: r["table_name"] > F.col("_l.table_name"))
    pairs = rows.select("_l", F.explode(later).alias("_r")).select(
        F.col("_l.table_name").alias("left_table"), F.col("_r.table_name").alias("right_table"), F.col("_l.sketch").alias("_left"), F.col("_r.sketch").alias("_right")
    )
    size = F.theta_sketch_estimate
    shared = size(F.theta_intersection("_left", "_right"))
    kept = F.least(F.lit(1.0), F.lit(float(1 << lg_keys)) / F.greatest(F.lit(1), size(F.theta_union("_left", "_right", lg_keys))))
    # A sketch without any shared key still allows for a few.
    error = F.ceil(3 * F.sqrt(F.greatest(F.col("shared_keys"), 1 / F.col("_kept")) * (1 - F.col("_kept")) / F.col("_kept")))
    return pairs.select("left_table", "right_table", size("_left").alias("left_keys"), size("_right").alias("right_keys"), shared.alias("shared_keys"), kept.alias("_kept")).select(
        "left_table", "right_table", "left_keys", "right_keys", "shared_keys",
        F.greatest(F.lit(0), F.col("shared_keys") - error).cast("long").alias("shared_low"), (F.col("shared_keys") + error).cast("long").alias("shared_high"),
    )
