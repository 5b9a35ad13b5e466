"""Finding the rows in which a copy of a table differs from its source, and mending the copy.

Rows of both sides are hashed into the leaves of a tree by their keys, and only leaves whose row
sums differ are compared row by row. The mended table is the copy without its faulty keys, which
stays where it lies, together with the right rows for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwash.functions.exprs import hash_bucket
from listwash.operators.migrate import require_valid, row_sums, validate_migration
from listwash.session import stored

LEAVES = 1 << 16


def differing_leaves(source: DataFrame, copy: DataFrame, key: str, leaves: int = LEAVES) -> DataFrame:
    """Leaves (column leaf) whose rows differ between the two tables; at most ``leaves`` rows."""
    names = list(row_sums(source.columns))

    def sums(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(hash_bucket(key, leaves).alias("leaf")).agg(*[c.alias(f"{side}_{n}") for n, c in row_sums(source.columns).items()])

    both = sums(source, "s").join(sums(copy, "c"), "leaf", "full_outer")
    equal = [F.col(f"s_{n}").eqNullSafe(F.col(f"c_{n}")) for n in names]
    return both.where(~F.forall(F.array(*equal), lambda e: e)).select("leaf")


def find_faults(source: DataFrame, copy: DataFrame, key: str, leaves: int = LEAVES) -> DataFrame:
    """One row per faulty key: ``key``, fault, copies (its rows in the copy) and altered_columns.

    The fault is 'missing' (only in the source), 'foreign' (only in the copy), 'repeated' or
    'altered'; altered_columns names the columns that differ, in alphabetical order, and is NULL for
    other faults. NULL equals NULL, but not ''. Keys are unique in the source; NULL is a key.
    """
    others = [c for c in source.columns if c != key]
    suspect = stored(differing_leaves(source, copy, key, leaves), "differing_leaves")

    def rows(df: DataFrame) -> DataFrame:
        return df.withColumn("leaf", hash_bucket(key, leaves)).join(suspect, "leaf", "left_semi")

    want = rows(source).select(F.col(key).alias("_key"), F.struct(*others).alias("_want"))
    have = rows(copy).groupBy(F.col(key).alias("_copy_key")).agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct(*others)).alias("_have"))
    both = want.join(have, F.col("_key").eqNullSafe(F.col("_copy_key")), "full_outer")
    changed = [F.when(~F.col(f"_want.{c}").eqNullSafe(F.col(f"_have.{c}")), F.lit(c)) for c in sorted(others)]
    altered = F.array_compact(F.array(*changed))
    fault = (
        F.when(F.col("_have").isNull(), "missing").when(F.col("_want").isNull(), "foreign").when(F.col("copies") > 1, "repeated").when(F.size(altered) > 0, "altered")
    )
    return both.select(
        F.coalesce("_key", "_copy_key").alias(key),
        fault.alias("fault"),
        F.coalesce("copies", F.lit(0)).alias("copies"),
        F.when(fault == "altered", F.array_join(altered, ",")).alias("altered_columns"),
    ).where("fault IS NOT NULL")


def repair_copy(source: DataFrame, copy: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(mended copy, faults). The list of faults and the rows that replace them are written.

    Raises :class:`listwash.operators.migrate.MigrationError` unless the mended copy holds every
    source row exactly once, unchanged, and no other row.
    """
    faults = stored(find_faults(source, copy, key), "copy_faults")
    is_faulty = source[key].eqNullSafe(faults[key])
    right = stored(source.join(faults, is_faulty, "left_semi"), "copy_corrections")
    mended = copy.select(*source.columns).join(faults, copy[key].eqNullSafe(faults[key]), "left_anti").unionByName(right)
    require_valid(validate_migration(source, mended, key))
    return mended, faults
