"""Cleaning: conditional updates and deletes as projections, audited around one write.

Tables are never changed in place. A cleaning run writes the cleaned rows as a new version and
counts each rule's hits on the way, so the input is read once. It re-reads that version and requires every rule to
find nothing left and the row count to be unchanged; readers switch to the new version only
after it validates, and the old version is kept.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from listwash.functions.exprs import AS_OF, EPOCH_DATE, date_lit, norm_text
from listwash.functions.rules import Rule, apply_rules
from listwash.operators.reports import agg_rows

log = logging.getLogger(__name__)


class ValidationError(RuntimeError):
    """A written table failed its checks; readers must keep using the previous version."""


def write_counted(df: DataFrame, target: str, counts: Mapping[str, Column], helpers: Sequence[str] = (), partition_by: Sequence[str] = ()) -> dict[str, int]:
    """Write ``df`` without its ``helpers`` columns, and count rows on their way to the files.

    ``counts`` are aggregates over all columns. They are taken in the stage that writes, whose
    partitions Spark counts once each even when tasks are repeated, so ``df`` is read only once.
    """
    seen = Observation()
    counted = df.observe(seen, *[F.coalesce(c, F.lit(0)).alias(name) for name, c in counts.items()]).drop(*helpers)
    counted.write.mode("error").partitionBy(*partition_by).parquet(target)
    return {name: int(n) for name, n in seen.get.items()}


def write_cleaned(df: DataFrame, rules: Sequence[Rule], target: str, partition_by: Sequence[str] = ()) -> dict[str, int]:
    """Write rows that :func:`apply_rules` flagged; rows each rule changed, and all rows as ``_rows``."""
    hits = {f"_h{i}": F.count_if(f"_hit_{i}") for i in range(len(rules))}
    found = write_counted(df, target, {"_rows": F.count(F.lit(1)), **hits}, [f"_hit_{i}" for i in range(len(rules))], partition_by)
    return {r.name: found[f"_h{i}"] for i, r in enumerate(rules)} | {"_rows": found["_rows"]}


def rule_hits_after(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Rows of a (written) table on which each rule's test still holds, plus all rows."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(r.hit()).alias(f"_h{i}") for i, r in enumerate(rules)]).first()
    out = {r.name: int(row[f"_h{i}"]) for i, r in enumerate(rules)}
    out["_rows"] = int(row["_rows"])
    return out


def clean_with_audit(
    spark: SparkSession,
    df: DataFrame,
    rules: Sequence[Rule],
    target: str,
    partition_by: Sequence[str] = (),
    layout: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Clean and write to ``target`` while counting, then re-read and recount.

    Returns (written table, audit report). The report has one row per rule: rule,
    column_name, affected_before, remaining_after, rows_before, rows_after. Raises
    :class:`ValidationError` when a rule still finds rows or the row count changed.
    ``layout`` orders rows within files (range partitioning spreads a hot leading value
    over several files).
    """
    cleaned = apply_rules(df, rules, flags=True)
    if layout:
        cleaned = ordered_layout(cleaned, layout)
    before = write_cleaned(cleaned, rules, target, partition_by)
    written = spark.read.parquet(target)
    after = rule_hits_after(written, rules)
    report_rows = [
        (r.name, r.column, before[r.name], after[r.name], before["_rows"], after["_rows"]) for r in rules
    ]
    schema = "rule string, column_name string, affected_before bigint, remaining_after bigint, rows_before bigint, rows_after bigint"
    report = spark.createDataFrame(report_rows, schema)
    bad = [r for r in report_rows if r[3] != 0]
    if bad or before["_rows"] != after["_rows"]:
        raise ValidationError(f"cleaning of {target} left violations {bad} or changed the row count")
    log.info("cleaned %s: %s", target, report_rows)
    return written, report


def ordered_layout(df: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows by ``layout`` for files with tight min/max statistics.

    A per-row id breaks ties in the range key, so even a third of the table sharing one
    layout value (or a group of identical rows) is split over many tasks and files. The id
    depends only on the input split and row position, so a retried task gets the same ids.
    """
    tie = "_layout_tie"
    staged = df.withColumn(tie, F.monotonically_increasing_id())
    return staged.repartitionByRange(*[F.col(c) for c in layout], F.col(tie)).sortWithinPartitions(*layout, tie).drop(tie)


def dry_run(df: DataFrame, rules: Sequence[Rule], key: str, k: int = 3) -> DataFrame:
    """Preview rules without writing: rows each rule changes and its ``k`` smallest keys.

    One row per (rule, changed row) with the value before and after as text. The per-rule
    top-k keeps at most ``k`` rows per task before the shuffle.
    """
    staged = apply_rules(df, rules, flags=True, keep_before=True)
    changes = staged.select(
        F.col(key),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(r.name).alias("rule"),
                        F.lit(i).alias("_order"),
                        F.col(f"_hit_{i}").alias("_hit"),
                        F.col(f"_before_{i}").alias("before_value"),
                        F.col(f"_after_{i}").alias("after_value"),
                    )
                    for i, r in enumerate(rules)
                ]
            )
        ),
    ).filter(F.col("_hit"))
    counts = changes.groupBy("rule").agg(F.count(F.lit(1)).alias("affected_rows"))
    w = Window.partitionBy("rule").orderBy(F.col(key).asc())
    sample = changes.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    return sample.join(counts, "rule").select("rule", "affected_rows", key, "before_value", "after_value")


def delete_rows(spark: SparkSession, df: DataFrame, predicate: Column, target: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` to ``target`` without the rows where ``predicate`` is true.

    A row whose test is NULL is kept. Returns the written table and a report of one row:
    rows_before and rows_deleted, counted while writing, and rows_after, counted in the written
    table. Raises :class:`ValidationError` when they don't add up.
    """
    hit = "_deleted"
    seen = Observation()
    tested = df.withColumn(hit, F.coalesce(predicate, F.lit(False)))
    counted = tested.observe(seen, F.count(F.lit(1)).alias("before"), F.coalesce(F.count_if(hit), F.lit(0)).alias("deleted"))
    counted.filter(~F.col(hit)).drop(hit).write.mode("error").parquet(target)
    written = spark.read.schema(df.schema).parquet(target)
    before, deleted, after = seen.get["before"], seen.get["deleted"], written.count()
    if before - deleted != after:
        raise ValidationError(f"{before} rows less {deleted} deleted ones left {after} in {target}")
    return written, spark.createDataFrame([(before, deleted, after)], "rows_before bigint, rows_deleted bigint, rows_after bigint")


def invalid_demographics(gender: str = "gender", address: str = "address") -> Column:
    """Gender present but not exactly 'M' or 'F', or the address header leaked in."""
    g = F.col(gender)
    bad_gender = g.isNotNull() & (g != "") & ~g.isin("M", "F")
    return bad_gender | (norm_text(address) == "address")


def standard_code(c: str, mapping: Mapping[str, str]) -> Column:
    """Trimmed, case-folded value mapped through ``mapping``; anything else NULL."""
    v = norm_text(c)
    out = None
    for src, dst in mapping.items():
        out = F.when(v == src, F.lit(dst)) if out is None else out.when(v == src, F.lit(dst))
    return out.otherwise(F.lit(None).cast("string"))


GENDER_CODES = {"m": "M", "male": "M", "f": "F", "female": "F"}
OWNRENT_CODES = {"o": "O", "own": "O", "r": "R", "rent": "R"}


def standardize_demographics(df: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One coding of gender (M/F), own/rent (O/R) and birth date (no placeholders)."""
    dob = F.col("date_of_birth")
    return df.withColumns(
        {
            "gender": standard_code("gender", GENDER_CODES),
            "ownrent": standard_code("ownrent", OWNRENT_CODES),
            "date_of_birth": F.when((dob == date_lit(EPOCH_DATE)) | (dob > date_lit(as_of)), F.lit(None).cast("date")).otherwise(dob),
        }
    )


def normalize_codes(
    df: DataFrame, col: str, codes: DataFrame, code_col: str, alt_col: str, out: str
) -> DataFrame:
    """Map raw values to official codes: a code as is, or an alternative code's official one.

    The value is trimmed and upper-cased first; values matching neither give NULL.
    """
    key = F.upper(F.trim(F.col(col)))
    direct = codes.select(F.col(code_col).alias("_direct")).distinct()
    alt = codes.groupBy(F.col(alt_col).alias("_alt_key")).agg(F.min(code_col).alias("_via_alt"))
    keyed = df.withColumn("_k", key)
    joined = keyed.join(direct, F.col("_k") == F.col("_direct"), "left").join(alt, F.col("_k") == F.col("_alt_key"), "left")
    return joined.withColumn(out, F.coalesce("_direct", "_via_alt")).drop("_k", "_direct", "_alt_key", "_via_alt")


def layout_impact(df: DataFrame, rules: Sequence[Rule], layout_cols: Sequence[str]) -> DataFrame:
    """Per rule: rows it changes and whether its column orders the stored table.

    A rule on a layout column cannot be applied by an in-place update; it needs a rebuild
    of the table with the new layout (see ``rebuild_table``).
    """
    rows = [
        {
            "rule": F.lit(r.name),
            "column_name": F.lit(r.column),
            "affected_rows": F.count_if(r.hit()),
            "in_layout": F.lit(r.column in set(layout_cols)),
        }
        for r in rules
    ]
    return agg_rows(df, rows)


def rebuild_table(
    spark: SparkSession,
    df: DataFrame,
    rules: Sequence[Rule],
    target: str,
    sort_by: Sequence[str],
    derive=None,
) -> DataFrame:
    """Recreate a table from ``df``: clean it, re-derive columns, lay it out, validate it.

    ``derive`` (DataFrame -> DataFrame) recomputes derived columns such as a join key
    after cleaning, since cleaning may change their inputs. Rows are range-partitioned and
    sorted by ``sort_by`` and written to the new location ``target``; the source is never
    touched. Raises :class:`ValidationError` unless every rule finds nothing in the written
    table and the row count is unchanged.
    """
    cleaned = apply_rules(df, rules, flags=True)
    if derive is not None:
        cleaned = derive(cleaned)
    before = write_cleaned(ordered_layout(cleaned, sort_by), rules, target)
    written = spark.read.parquet(target)
    after = rule_hits_after(written, rules)
    left = {k: v for k, v in after.items() if k != "_rows" and v}
    if left or after["_rows"] != before["_rows"]:
        raise ValidationError(f"rebuilt table {target} failed validation: {left}, rows {after['_rows']} vs {before['_rows']}")
    return written
