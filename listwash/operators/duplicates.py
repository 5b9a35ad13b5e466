"""Duplicate identities, sampling by key, overlap between tables and version comparison.

Counting joins never join raw rows: each side is first reduced to one row per key with its
row count (map-side partial aggregation), so a key that fills a third of a table is a
single row before any shuffle, and pair counts come from multiplying the counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwash.functions.exprs import is_missing, md5_bucket, pct
from listwash.session import stored


def approx_duplicates(df: DataFrame, key: str, lg_k: int = 16, fanout: int = 256) -> DataFrame:
    """Rows, NULL keys, an estimate of distinct keys, estimated surplus rows and its percent.

    The estimate is a HyperLogLog sketch (relative error about 0.4% at ``lg_k=16``), merged
    in two levels so that the final task receives at most ``fanout`` sketches. The surplus
    is clamped at zero because a count minus an estimate can go negative.
    """
    level1 = df.select(F.col(key).alias("_k"), (F.spark_partition_id() % fanout).alias("_s")).groupBy("_s").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("_k").isNull()).alias("_nulls"),
        F.hll_sketch_agg(F.col("_k").cast("string"), lg_k).alias("_h"),
    )
    totals = level1.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_h", True)), F.lit(0)).cast("long").alias("est_distinct"),
    )
    est_dup = F.greatest(F.lit(0).cast("long"), F.col("total_rows") - F.col("null_rows") - F.col("est_distinct"))
    return totals.select(
        "total_rows",
        "null_rows",
        "est_distinct",
        est_dup.alias("est_duplicates"),
        pct(est_dup, F.col("total_rows")).alias("duplicate_pct"),
    )


def exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Rows, NULL keys, exact distinct keys and surplus rows (keys compared as stored)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_distinct(key).alias("distinct_keys"),
    ).withColumn("surplus_rows", F.col("total_rows") - F.col("null_keys") - F.col("distinct_keys"))


def top_duplicate_keys(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """Non-NULL keys seen more than once, most frequent first, ties by key; at most ``k``."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("occurrences") > 1).orderBy(F.col("occurrences").desc(), F.col(key).asc()).limit(k)


def hash_sample(df: DataFrame, key: str, modulus: int = 100, keep: int = 0) -> DataFrame:
    """Rows whose non-missing key falls in bucket ``keep`` of ``modulus``, repeats kept.

    The bucket depends only on the key's text, so every table keeps the same keys and an
    overlap measured on two samples is the overlap of those keys.
    """
    return df.filter(~is_missing(key) & (md5_bucket(key, modulus) == keep))


def key_counts(df: DataFrame, key: Column | str, name: str) -> DataFrame:
    """One row per non-missing key with its row count (pre-aggregation before a join)."""
    k = F.col(key) if isinstance(key, str) else key
    return df.select(k.alias("_key")).filter(~is_missing("_key")).groupBy("_key").agg(F.count(F.lit(1)).alias(name))


def sampled_overlap(a: DataFrame, b: DataFrame, key: str, modulus: int = 100, keep: int = 0) -> DataFrame:
    """Join pairs and shared keys among matching hash samples, and the scaled estimate."""
    ca = key_counts(hash_sample(a, key, modulus, keep), key, "_na")
    cb = key_counts(hash_sample(b, key, modulus, keep), key, "_nb")
    joined = ca.join(cb, "_key", "inner")
    return joined.agg(
        F.coalesce(F.sum(F.col("_na") * F.col("_nb")), F.lit(0)).cast("long").alias("join_pairs"),
        F.count(F.lit(1)).alias("shared_addresses"),
    ).withColumn("estimated_shared", F.col("shared_addresses") * F.lit(modulus))


def exact_overlap(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Full overlap of keys between two tables: shared keys, join pairs, matched rows."""
    ca = key_counts(a, key, "_na")
    cb = key_counts(b, key, "_nb")
    joined = ca.join(cb, "_key", "left")
    shared = F.col("_nb").isNotNull()
    distinct_a = F.count(F.lit(1))
    shared_n = F.count_if(shared)
    return joined.agg(
        shared_n.alias("shared_addresses"),
        F.coalesce(F.sum(F.col("_na") * F.col("_nb")), F.lit(0)).cast("long").alias("join_pairs"),
        F.coalesce(F.sum(F.when(shared, F.col("_na"))), F.lit(0)).cast("long").alias("a_rows_matched"),
        F.coalesce(F.sum(F.col("_nb")), F.lit(0)).cast("long").alias("b_rows_matched"),
        pct(shared_n, distinct_a).alias("overlap_pct"),
    )


def version_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows only in the old version, only in the new one, and rows without a key on each side.

    Rows are counted, not keys. Each side is read once and reduced to a row count per key,
    with all rows lacking a key (NULL or '') in one NULL group; NULL never joins, so a
    missing key on one side cannot empty or change the other side's result as ``NOT IN``
    would.
    """

    def counts(df: DataFrame, name: str) -> DataFrame:
        k = F.when(~is_missing(key), F.col(key))
        return df.groupBy(k.alias("_key")).agg(F.count(F.lit(1)).alias(name))

    both = counts(old, "_no").join(counts(new, "_nn"), "_key", "full")
    has_key = F.col("_key").isNotNull()

    def total(expr: Column) -> Column:
        return F.coalesce(F.sum(expr), F.lit(0)).cast("long")

    return both.agg(
        total(F.when(has_key & F.col("_nn").isNull(), F.col("_no"))).alias("old_only_rows"),
        total(F.when(has_key & F.col("_no").isNull(), F.col("_nn"))).alias("new_only_rows"),
        total(F.when(~has_key, F.col("_no"))).alias("old_missing_key_rows"),
        total(F.when(~has_key, F.col("_nn"))).alias("new_missing_key_rows"),
    )


def _survivor_groups(key: Column, missing: Column) -> list[Column]:
    """Window partition columns: the key for keyed rows, a unique id for each unkeyed row.

    Every row without a key becomes a group of its own, so one window pass keeps all of
    them and picks one survivor per key. The id depends only on the input split and row
    position, so a retried task assigns the same ids.
    """
    return [
        missing.alias("_unkeyed"),
        F.when(missing, F.monotonically_increasing_id()).alias("_row"),
        F.when(~missing, key).alias("_group"),
    ]


def deduplicate(df: DataFrame, key: str | Column, order_by: Sequence[Column], keep_missing: bool = True) -> DataFrame:
    """One surviving row per non-missing key, the first by ``order_by``; missing keys all kept.

    The remaining columns break any tie, so the survivor is the same on every run. Spark
    runs ``row_number() = 1`` with a partial group limit before the shuffle, so each task
    sends at most one row per key: a key that fills a third of the table cannot overload
    the task that owns it. The table is read once.
    """
    k = F.col(key) if isinstance(key, str) else key
    missing = is_missing(k, df.schema[key].dataType if isinstance(key, str) else None)
    grouped = df.select("*", *_survivor_groups(k, missing))
    if not keep_missing:
        grouped = grouped.filter(~F.col("_unkeyed"))
    tiebreak = [F.col(c).asc_nulls_last() for c in df.columns if not isinstance(df.schema[c].dataType, T.MapType)]
    w = Window.partitionBy("_unkeyed", "_row", "_group").orderBy(*order_by, *tiebreak)
    return grouped.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*df.columns)


def consumer_survivor_order() -> list[Column]:
    """Latest verification, then latest registration, then smallest names, email, phone."""
    return [
        F.col("last_verified_at").desc_nulls_last(),
        F.col("registration_date").desc_nulls_last(),
        F.col("first_name").asc_nulls_last(),
        F.col("last_name").asc_nulls_last(),
        F.col("email_address").asc_nulls_last(),
        F.col("phone_number").asc_nulls_last(),
    ]


def cross_table_deduplicate(
    tables: Sequence[tuple[str, DataFrame]],
    identity: Column,
    columns: Sequence[str],
    order_by: Sequence[Column],
    missing_identities: Sequence[str] = ("", "none"),
) -> DataFrame:
    """One record per identity across tables, tagged with the table it came from.

    Tables earlier in ``tables`` win, then ``order_by``. Rows whose identity is NULL or one
    of ``missing_identities`` are all kept with a NULL identity.
    """
    frames = []
    for rank, (name, df) in enumerate(tables):
        frames.append(
            df.select(
                identity.alias("email"),
                F.lit(name).alias("origin"),
                F.lit(rank).alias("_origin_rank"),
                *[F.col(c) for c in columns],
            )
        )
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f)
    bad = F.col("email").isNull() | F.col("email").isin(list(missing_identities))
    grouped = merged.select("*", *_survivor_groups(F.col("email"), bad))
    w = Window.partitionBy("_unkeyed", "_row", "_group").orderBy(
        F.col("_origin_rank").asc(), *order_by, *[F.col(c).asc_nulls_last() for c in columns]
    )
    out = grouped.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    out = out.withColumn("email", F.when(F.col("_unkeyed"), F.lit(None).cast("string")).otherwise(F.col("email")))
    return out.select("email", "origin", *columns)


def merge_load(
    merged: DataFrame, origins: Sequence[str], name: str, load: DataFrame, identity: Column, columns: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """A table made by :func:`cross_table_deduplicate` with one more load, from the table ``name``.

    The result is that of merging all rows anew, with ``origins`` as the order of tables. Only
    identities of the load are compared again. All other records pass through as they are, and are
    not even shuffled while the load is small enough for Spark to broadcast its identities.
    """
    new = stored(cross_table_deduplicate([(name, load)], identity, columns, order_by), "load_survivors")
    known = new.filter("email IS NOT NULL")
    rivals = merged.join(known.select("email"), "email", "left_semi").unionByName(known)
    rank = F.array_position(F.array(*map(F.lit, origins)), F.col("origin"))
    w = Window.partitionBy("email").orderBy(rank, *order_by, *[F.col(c).asc_nulls_last() for c in columns])
    best = rivals.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    others = merged.join(known.select("email"), "email", "left_anti")
    return others.unionByName(best).unionByName(new.filter("email IS NULL"))


def shared_by_group(df: DataFrame, by: str, values: Mapping[str, Column]) -> DataFrame:
    """Per pair of ``by`` groups (a before b): distinct values of each kind that both hold.

    Each value is reduced to the set of groups that hold it, and equal sets are counted before
    they are spread to pairs. So the rows made grow with the number of different sets of groups,
    not with the number of values.
    """
    kinds = F.array(*(F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in values.items()))
    held = df.filter(F.col(by).isNotNull()).select(F.col(by).alias("_by"), F.inline(kinds)).filter("value is not null")
    sets = held.groupBy("kind", "value").agg(F.array_sort(F.collect_set("_by")).alias("groups")).filter("size(groups) > 1")
    counted = sets.groupBy("kind", "groups").count()
    pairs = counted.select("*", F.posexplode("groups").alias("i", "a")).select(
        "kind", "count", "a", F.explode(F.expr("slice(groups, i + 2, size(groups))")).alias("b")
    )
    sums = [F.sum(F.when(F.col("kind") == k, F.col("count")).otherwise(0)).alias(k) for k in values]
    return pairs.groupBy("a", "b").agg(*sums)
