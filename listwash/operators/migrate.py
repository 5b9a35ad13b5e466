"""Copying a large table in hash batches, resumably, and validating the copy.

While rows are written, Spark sums their hashes per batch, and each batch keeps the sums of
its source rows. The copy is checked against them batch by batch without reading the source
again, and only a batch that differs is copied anew.

A row's batch is a 64-bit hash of its key's text modulo n, so batches are disjoint, cover
every row, and equal keys share a batch in any table and run. Each batch is written as a new
attempt folder and then published with a marker; a restarted copy only writes unpublished
batches, and copying a batch again publishes a new attempt that replaces the old one for
readers without deleting any file.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from listwash.functions.exprs import hash_bucket
from listwash.operators.reports import attach_total
from listwash.sources.batches import markers, read_batches, write_batches

log = logging.getLogger(__name__)

BATCH_COL = "batch"
# Version of the on-disk layout of migrated tables; resumable targets are named with it, so a
# target written in an older layout is never resumed.
LAYOUT_VERSION = 2
# Batches written by one job: each adds three of the at most 100 sums that Spark compiles together.
BATCHES_PER_JOB = 30


def with_batch(df: DataFrame, key: str, n: int) -> DataFrame:
    """Add the batch number (0..n-1) of each row."""
    return df.withColumn(BATCH_COL, hash_bucket(key, n))


def hash_batch(df: DataFrame, key: str, n: int, i: int) -> DataFrame:
    """Rows of batch ``i`` of ``n``."""
    return df.filter(hash_bucket(key, n) == i)


def batch_balance(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows per batch under hashing and under raw modulo of the key, with ratio to the mean.

    Raw modulo exposes skew from clustered keys; hashing spreads them.
    """
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    both = df.select(
        F.inline(
            F.array(
                F.struct(F.lit("modulo").alias("method"), F.pmod(F.col(key).cast("long"), F.lit(n)).cast("int").alias(BATCH_COL)),
                F.struct(F.lit("hash").alias("method"), hash_bucket(key, n).alias(BATCH_COL)),
            )
        )
    )
    counts = both.groupBy("method", BATCH_COL).agg(F.count(F.lit(1)).alias("rows"))
    return attach_total(counts, total).select(
        "method", BATCH_COL, "rows", (F.col("rows") / (F.col("_n") / F.lit(float(n)))).alias("ratio_to_mean")
    )


def row_sums(columns: Sequence[str], where: Column | None = None) -> dict[str, Column]:
    """Aggregates that tell multisets of rows apart: their number and the sums of two 64-bit hashes.

    NULL and '' differ. The order of rows doesn't matter, and a repeated row changes the sums.
    """
    parts = [p for c in columns for p in (F.col(c), F.col(c).isNull())]
    where = F.lit(True) if where is None else where
    hashes = {"sum_a": F.xxhash64(*parts), "sum_b": F.xxhash64(F.lit("salt"), *parts)}
    sums = {name: F.coalesce(F.sum(F.when(where, h.cast("decimal(38,0)"))), F.lit(0).cast("decimal(38,0)")) for name, h in hashes.items()}
    return {"rows": F.coalesce(F.count_if(where), F.lit(0))} | sums


def completed_batches(spark: SparkSession, target: str, n: int) -> dict[int, tuple[int, str, str]]:
    """Published batches with the row sums of their source; an error if the copy was cut into another number of batches."""
    published = markers(spark, target, "of int, rows long, sum_a string, sum_b string", BATCH_COL)
    if any(m["of"] != n for m in published.values()):
        raise ValueError(f"{target} holds a copy in another number of batches than {n}")
    return {i: (m["rows"], m["sum_a"], m["sum_b"]) for i, m in published.items()}


def migrate_table(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    primary_key: str,
    total_batches: int = 10,
    batches: Sequence[int] | None = None,
    batches_per_job: int = BATCHES_PER_JOB,
) -> list[int]:
    """Copy ``source`` to ``target`` batch by batch; returns the batches copied now.

    Without ``batches`` only unpublished batches are copied, so a stopped copy resumes
    where it stopped. Naming ``batches`` recopies them; each new copy replaces the old one
    for readers (see :mod:`listwash.sources.batches`), so no row is ever doubled.

    One job reads the source once and writes up to ``batches_per_job`` batches, which are
    published together. With 1 a stopped copy loses one batch at most, at the price of one
    scan of the source per batch (a hash filter cannot be pushed into Parquet).
    """
    if batches is None:
        todo = sorted(set(range(total_batches)) - set(completed_batches(spark, target, total_batches)))
    else:
        todo = sorted(set(batches))
    staged = with_batch(source, primary_key, total_batches)
    for start in range(0, len(todo), batches_per_job):
        group = todo[start : start + batches_per_job]
        seen = Observation()
        sums = {f"{name}_{i}": c for i in group for name, c in row_sums(source.columns, F.col(BATCH_COL) == i).items()}

        def source_sums(i: int) -> dict:
            return {"of": total_batches, "rows": seen.get[f"rows_{i}"]} | {s: str(seen.get[f"{s}_{i}"]) for s in ("sum_a", "sum_b")}

        write_batches(staged.observe(seen, *[c.alias(name) for name, c in sums.items()]), target, group, BATCH_COL, source_sums)
        log.info("copied batches %s of %s to %s", group, total_batches, target)
    return todo


def read_migrated(spark: SparkSession, target: str) -> DataFrame:
    """The migrated table (published batches only) with its batch column."""
    df = read_batches(spark, target, BATCH_COL)
    if df is None:
        raise MigrationError(f"nothing has been copied to {target}")
    return df.withColumn(BATCH_COL, F.col(BATCH_COL).cast("int"))


def differing_batches(spark: SparkSession, target: str, columns: Sequence[str], total_batches: int) -> list[int]:
    """Batches of the copy whose rows aren't those that the source had, by their row sums."""
    want = completed_batches(spark, target, total_batches)
    sums = read_migrated(spark, target).groupBy(BATCH_COL).agg(*[c.alias(name) for name, c in row_sums(columns).items()])
    have = {r[BATCH_COL]: (r.rows, str(r.sum_a), str(r.sum_b)) for r in sums.collect()}
    return sorted(i for i, s in want.items() if have.get(i, (0, "0", "0")) != s)


def migrate_and_check(spark: SparkSession, source: DataFrame, target: str, primary_key: str, total_batches: int = 10) -> list[int]:
    """Copy what is missing, check the copy, and copy differing batches again; returns those.

    Raises :class:`MigrationError` when a batch differs even after that, or a key is repeated.
    """
    migrate_table(spark, source, target, primary_key, total_batches)
    again = differing_batches(spark, target, source.columns, total_batches)
    if again:
        log.warning("copying batches %s of %s again", again, target)
        migrate_table(spark, source, target, primary_key, total_batches, again)
        if differing_batches(spark, target, source.columns, total_batches):
            raise MigrationError(f"{target} differs from its source in batches {again}")
    repeated = read_migrated(spark, target).agg((F.count(primary_key) - F.count_distinct(primary_key)).alias("n")).first().n
    if repeated:
        raise MigrationError(f"{repeated} rows of {target} repeat a key")
    return again


def validate_migration(source: DataFrame, target: DataFrame, primary_key: str) -> DataFrame:
    """One-row verdict: equal counts, no repeated key in the target, equal content checksum.

    Source and target rows are tagged and aggregated together in one pass, so the verdict
    needs no join; the distinct key count is the only shuffle of keys.
    """
    cols = source.columns
    tagged = source.select(*cols, F.lit(0).alias("_side")).unionByName(target.select(*cols, F.lit(1).alias("_side")))
    is_src, is_tgt = F.col("_side") == 0, F.col("_side") == 1
    sums = {f"_{side}_{name}": c.alias(f"_{side}_{name}") for side, own in (("s", is_src), ("t", is_tgt)) for name, c in row_sums(cols, own).items()}
    v = tagged.agg(
        *sums.values(),
        F.count_distinct(F.when(is_tgt, F.col(primary_key))).alias("_distinct"),
        F.count_if(is_tgt & F.col(primary_key).isNull()).alias("_null_keys"),
    ).withColumnsRenamed({"_s_rows": "source_rows", "_t_rows": "target_rows"})
    repeated = F.col("target_rows") - F.col("_distinct") - F.col("_null_keys")
    checksum_equal = (F.col("_s_sum_a") == F.col("_t_sum_a")) & (F.col("_s_sum_b") == F.col("_t_sum_b"))
    return v.select(
        "source_rows",
        "target_rows",
        repeated.alias("repeated_keys"),
        checksum_equal.alias("checksum_equal"),
        ((F.col("source_rows") == F.col("target_rows")) & (repeated == 0) & checksum_equal).alias("passed"),
    )


class MigrationError(RuntimeError):
    """The migrated copy does not hold every source row exactly once."""


def require_valid(verdict: DataFrame) -> DataFrame:
    """Raise :class:`MigrationError` unless the verdict passed; returns its row, computed once."""
    row = verdict.first()
    if not row.passed:
        raise MigrationError(f"migration validation failed: {row.asDict()}")
    return verdict.sparkSession.createDataFrame([row], verdict.schema)


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Labelled row counts of source and target in one result."""
    return source.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("source").alias("side"), "rows").unionByName(
        target.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("target").alias("side"), "rows")
    )
