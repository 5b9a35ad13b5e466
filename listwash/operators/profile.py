"""Column profiling: empty, malformed, placeholder, out-of-range and impossible values.

Each check is a predicate or an aggregate over a column, so any number of checks over any
number of columns run in one scan of the table (Spark reads only the referenced columns).
Rates use ``pct`` (half-up, two decimals, NULL on an empty table).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwash.functions.exprs import (
    AS_OF,
    EPOCH_DATE,
    EPOCH_TS,
    INT_MAX,
    INT_MIN,
    date_lit,
    is_missing,
    norm_text,
    pct,
    ts_lit,
)
from listwash.operators.reports import agg_rows, attach_total, union_all

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def empty_rate(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: all rows, rows that are NULL or '' and their percent."""
    total = F.count(F.lit(1))
    rows = []
    for c in cols:
        empty = F.count_if(is_missing(c, _dtype(df, c)))
        rows.append({"column_name": F.lit(c), "total_rows": total, "empty_rows": empty, "empty_pct": pct(empty, total)})
    return agg_rows(df, rows)


def length_check(df: DataFrame, col: str, n: int) -> DataFrame:
    """Non-missing values whose length in characters is not ``n``; digits are not tested."""
    checked = ~is_missing(col)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(checked).alias("checked_rows"),
        F.count_if(checked & (F.length(col) != n)).alias("wrong_length_rows"),
    )


def regex_check(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Non-missing values that do not match ``pattern`` (anchor it with ^ and \\z)."""
    checked = ~is_missing(col)
    return df.agg(
        F.count_if(checked).alias("checked_rows"),
        F.count_if(checked & ~F.col(col).rlike(pattern)).alias("invalid_rows"),
    )


def min_max(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column: non-NULL rows, minimum and maximum as doubles."""
    rows = [
        {
            "column_name": F.lit(c),
            "non_null_rows": F.count(c),
            "min_value": F.min(c).cast("double"),
            "max_value": F.max(c).cast("double"),
        }
        for c in cols
    ]
    return agg_rows(df, rows)


def out_of_range(bounds: Mapping[str, tuple[float, float]]) -> Column:
    """Any column outside its inclusive bounds; NULL is not out of range."""
    pred = F.lit(False)
    for c, (lo, hi) in bounds.items():
        pred = pred | F.coalesce(~F.col(c).between(lo, hi), F.lit(False))
    return pred


EARTH_BOUNDS = {"latitude": (-90.0, 90.0), "longitude": (-180.0, 180.0)}


def range_check(df: DataFrame, bounds: Mapping[str, tuple[float, float]] = EARTH_BOUNDS) -> DataFrame:
    """All rows and rows with any column outside its bounds; a row counts once."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(out_of_range(bounds)).alias("out_of_range_rows"))


def epoch_date_rate(df: DataFrame, col: str) -> DataFrame:
    """Rows whose date is the 1970-01-01 placeholder, over all rows."""
    total = F.count(F.lit(1))
    epoch = F.count_if(F.col(col) == date_lit(EPOCH_DATE))
    return df.agg(total.alias("total_rows"), epoch.alias("epoch_rows"), pct(epoch, total).alias("epoch_pct"))


def sentinel_pred(col: str, dtype: T.DataType, sentinels: Sequence[int] = (INT_MAX, INT_MIN)) -> Column:
    """Column equal to an integer-overflow sentinel, with literals in the column's type."""
    return F.coalesce(F.col(col).isin([F.lit(v).cast(dtype) for v in sentinels]), F.lit(False))


def overflow_check(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """All rows, rows per column at an overflow sentinel, and rows where any column is."""
    names = list(names or [f"{c}_overflow" for c in cols])
    preds = [sentinel_pred(c, _dtype(df, c)) for c in cols]
    any_pred = F.lit(False)
    for p in preds:
        any_pred = any_pred | p
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(p).alias(n) for p, n in zip(preds, names)],
        F.count_if(any_pred).alias("overflow_rows"),
    )


def placeholder_rate(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose value is one of the placeholders, matched exactly."""
    total = F.count(F.lit(1))
    hits = F.count_if(F.coalesce(F.col(col).isin(list(values)), F.lit(False)))
    return df.agg(total.alias("total_rows"), hits.alias("placeholder_rows"), pct(hits, total).alias("placeholder_pct"))


def negative_check(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows below zero (-0.0 and NULL are not negative)."""
    total = F.count(F.lit(1))
    rows = [{"column_name": F.lit(c), "total_rows": total, "negative_rows": F.count_if(F.col(c) < 0)} for c in cols]
    return agg_rows(df, rows)


def future_date_check(df: DataFrame, cols: Sequence[str], as_of: dt.date = AS_OF) -> DataFrame:
    """Per date column: rows strictly after ``as_of``."""
    total = F.count(F.lit(1))
    rows = [
        {"column_name": F.lit(c), "total_rows": total, "future_rows": F.count_if(F.col(c) > date_lit(as_of))}
        for c in cols
    ]
    return agg_rows(df, rows)


def header_leak_pred(col: str, names: Sequence[str]) -> Column:
    """The value, trimmed and lower-cased, is one of the column's header names."""
    return F.coalesce(norm_text(col).isin([n.lower() for n in names]), F.lit(False))


def header_leak_check(df: DataFrame, checks: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per column: rows whose value is one of its header names, ignoring case and spaces."""
    rows = [{"column_name": F.lit(c), "leak_rows": F.count_if(header_leak_pred(c, names))} for c, names in checks.items()]
    return agg_rows(df, rows)


def source_fill_rates(df: DataFrame, by: str, cols: Mapping[str, str]) -> DataFrame:
    """Per vendor: rows and percent of rows filled (neither NULL nor '') per column.

    ``cols`` maps a column to its output name. Largest vendor first, then by vendor name.
    """
    n = F.count(F.lit(1))
    aggs = [n.alias("total_records")]
    aggs += [pct(F.count_if(~is_missing(c, _dtype(df, c))), n).alias(out) for c, out in cols.items()]
    return df.groupBy(by).agg(*aggs).orderBy(F.col("total_records").desc(), F.col(by).asc_nulls_first())


def value_distribution(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values (as stored; NULL is a value) with count and share.

    The top-k is a distributed ``TakeOrderedAndProject``: every partition keeps only its own
    best k groups, so no task ever holds all distinct values.
    """
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("value").asc_nulls_first()).limit(k)
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("value").asc_nulls_first()))
    )
    return attach_total(ranked, total).select(
        F.col("rank").cast("int"), F.col("value").cast("string"), "rows", pct("rows", "_n").alias("share_pct")
    )


def _placeholder_pred(c: str, dtype: T.DataType) -> Column | None:
    if isinstance(dtype, T.StringType):
        return F.col(c).isin("0000000000", "00000")
    if isinstance(dtype, T.DateType):
        return F.col(c) == date_lit(EPOCH_DATE)
    if isinstance(dtype, T.TimestampType):
        return F.col(c) == ts_lit(EPOCH_TS)
    if isinstance(dtype, NUMERIC_TYPES):
        return F.col(c) == F.lit(INT_MAX).cast(dtype)
    return None


def dead_columns(df: DataFrame) -> DataFrame:
    """Columns that carry no information, with the first reason that applies.

    'empty': every value missing; 'placeholder': every value a placeholder or missing, with
    at least one placeholder; 'constant': every row holds one and the same non-NULL value.
    An empty table reports every column as 'empty'.
    """
    total = F.count(F.lit(1))
    rows = []
    for f in df.schema.fields:
        c, dtype = f.name, f.dataType
        missing = is_missing(c, dtype)
        ph = _placeholder_pred(c, dtype)
        n_missing = F.count_if(missing)
        if ph is not None:
            n_ph = F.count_if(F.coalesce(ph, F.lit(False)))
            n_ph_or_missing = F.count_if(missing | F.coalesce(ph, F.lit(False)))
        else:
            n_ph = F.lit(0).cast("long")
            n_ph_or_missing = n_missing
        is_constant = (F.count(c) == total) & (total > 0) & (F.min(c) == F.max(c))
        reason = (
            F.when(n_missing == total, F.lit("empty"))
            .when((n_ph_or_missing == total) & (n_ph > 0), F.lit("placeholder"))
            .when(is_constant, F.lit("constant"))
        )
        rows.append({"column_name": F.lit(c), "reason": reason})
    return agg_rows(df, rows, aggregates_per_row=7).filter(F.col("reason").isNotNull())


def freshness_profile(df: DataFrame, col: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rows by age since ``col`` (a timestamp), with placeholder or future times as 'unknown'.

    Ages count whole days between the UTC date of ``col`` and ``as_of``, whatever the
    session time zone.
    """
    ts = F.col(col)
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    age = F.datediff(date_lit(as_of), utc_day)
    band = (
        F.when(ts.isNull() | (ts == ts_lit(EPOCH_TS)) | (ts > ts_lit(as_of)), F.lit("unknown"))
        .when(age <= 90, F.lit("0-90"))
        .when(age <= 365, F.lit("91-365"))
        .when(age <= 730, F.lit("366-730"))
        .otherwise(F.lit("731+"))
    )
    return banded_share(df.select(band.alias("band")), "band")


def banded_share(banded: DataFrame, band_col: str, count_name: str = "rows", pct_name: str = "pct") -> DataFrame:
    """Rows per band and their share of all rows; bands without rows give no row."""
    counts = banded.groupBy(band_col).agg(F.count(F.lit(1)).alias(count_name))
    total = banded.agg(F.count(F.lit(1)).alias("_n"))
    return attach_total(counts, total).select(band_col, count_name, pct(count_name, "_n").alias(pct_name))


HEX_DEBRIS = r"(?i)\\x[0-9a-f]{2}|0x[0-9a-f]{4}"


def encoding_artifact_pred(col: str, pattern: str = HEX_DEBRIS) -> Column:
    return F.coalesce(F.col(col).rlike(pattern), F.lit(False))


def encoding_artifact_check(df: DataFrame, cols: Sequence[str], pattern: str = HEX_DEBRIS) -> DataFrame:
    """Per column: values carrying hex debris such as ``\\xE2`` or ``0xE2809C``."""
    rows = [{"column_name": F.lit(c), "artifact_rows": F.count_if(encoding_artifact_pred(c, pattern))} for c in cols]
    return agg_rows(df, rows)


def domain_check(df: DataFrame, col: str, allowed: DataFrame, allowed_col: str) -> DataFrame:
    """Distinct non-missing values outside the code list, with their row counts.

    Values are pre-aggregated before the anti join, so a hot value is one row by then.
    """
    counts = (
        df.filter(~is_missing(col))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    codes = allowed.select(F.col(allowed_col).alias("value")).distinct()
    return counts.join(codes, "value", "left_anti")


def approx_distinct_counts(
    df: DataFrame, cols: Sequence[str], lg_k: int = 14, fanout: int = 256, exact_below: int = 1000
) -> DataFrame:
    """Per column: exact non-NULL rows and the number of distinct values (as text).

    Every column gets a HyperLogLog sketch (about 0.8% relative error at ``lg_k=14``),
    merged in two levels: each task's partial sketch goes to one of ``fanout`` reducers
    (keyed by its partition number), so the final merge receives at most ``fanout``
    sketches however many input splits there are. Columns whose estimate is below
    ``exact_below`` are then counted exactly in a second pass over just those columns;
    that pass shuffles at most a few thousand distinct values per task, so codes and
    constants get exact counts cheaply while keys keep the one-pass estimate.
    """
    supported = (T.StringType, T.IntegerType, T.LongType, T.BinaryType)
    exprs = [
        (F.col(c) if isinstance(_dtype(df, c), supported) else F.col(c).cast("string")).alias(f"_c{i}")
        for i, c in enumerate(cols)
    ]
    salted = df.select(*exprs, (F.spark_partition_id() % fanout).alias("_s"))
    level1 = salted.groupBy("_s").agg(
        *[F.hll_sketch_agg(f"_c{i}", lg_k).alias(f"_h{i}") for i in range(len(cols))],
        *[F.count(f"_c{i}").alias(f"_n{i}") for i in range(len(cols))],
    )
    level2 = level1.agg(
        *[F.coalesce(F.sum(f"_n{i}"), F.lit(0)).cast("long").alias(f"_n{i}") for i in range(len(cols))],
        *[
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(f"_h{i}", True)), F.lit(0)).cast("long").alias(f"_e{i}")
            for i in range(len(cols))
        ],
    ).first()
    estimates = {c: (int(level2[f"_n{i}"]), int(level2[f"_e{i}"])) for i, c in enumerate(cols)}
    small = [c for c, (_, est) in estimates.items() if est < exact_below]
    exact: dict[str, int] = {}
    if small:
        pairs = df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("string").alias("_val")) for c in small]))
        ).filter(F.col("_val").isNotNull())
        counted = pairs.distinct().groupBy("_col").agg(F.count(F.lit(1)).alias("_d"))
        exact = {r["_col"]: int(r["_d"]) for r in counted.collect()}
    rows = [(c, n, exact.get(c, 0) if c in small else est) for c, (n, est) in estimates.items()]
    return df.sparkSession.createDataFrame(rows, "column_name string, non_null_rows bigint, approx_distinct bigint")


def hot_values(df: DataFrame, cols: Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Values (as stored; NULL is a value) holding at least ``min_share`` of a column's rows.

    One scan: each row is unpivoted into one (column, value) cell per column and the cells
    are counted with map-side partial aggregation, so a value that fills a third of the
    table costs one row per task before the shuffle.
    """
    cells = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
    )
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    counts = attach_total(counts, df.agg(F.count(F.lit(1)).alias("_n")))
    return counts.filter(F.col("rows") >= F.col("_n") * F.lit(min_share)).select(
        "column_name", "value", "rows", pct("rows", "_n").alias("share_pct")
    )


def _column_checks(c: str, dtype: T.DataType, as_of: dt.date) -> list[tuple[str, Column]]:
    total = F.count(F.lit(1))
    checks: list[tuple[str, Column]] = [
        ("rows", total.cast("double")),
        ("missing", F.count_if(is_missing(c, dtype)).cast("double")),
    ]
    if isinstance(dtype, T.StringType):
        checks.append(("header_leak", F.count_if(norm_text(c) == F.lit(c.lower())).cast("double")))
        checks.append(("all_zero", F.count_if(F.col(c).rlike(r"^0+\z")).cast("double")))
    elif isinstance(dtype, NUMERIC_TYPES):
        checks.append(("min", F.min(c).cast("double")))
        checks.append(("max", F.max(c).cast("double")))
        checks.append(("negative", F.count_if(F.col(c) < 0).cast("double")))
        checks.append(("int_overflow", F.count_if(sentinel_pred(c, dtype)).cast("double")))
    elif isinstance(dtype, T.DateType):
        checks.append(("epoch", F.count_if(F.col(c) == date_lit(EPOCH_DATE)).cast("double")))
        checks.append(("future", F.count_if(F.col(c) > date_lit(as_of)).cast("double")))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        checks.append(("epoch", F.count_if(F.col(c) == ts_lit(EPOCH_TS)).cast("double")))
        checks.append(("future", F.count_if(F.col(c) > ts_lit(as_of)).cast("double")))
    return checks


def profile_table(df: DataFrame, as_of: dt.date = AS_OF, max_aggregates: int = 90) -> DataFrame:
    """The whole checklist on every column, chosen by the column's type.

    One row per (column_name, check) with a double value. All checks are conditional
    aggregates of a scan. They are split into aggregates of at most ``max_aggregates``
    checks, each over only its own columns, so every column is still read once, each
    aggregate stays small enough for Spark to generate code for it, and a table of
    hundreds of columns does not become one aggregate of thousands of expressions.
    """
    rows = [
        {"column_name": F.lit(f.name), "check": F.lit(name), "value": expr}
        for f in df.schema.fields
        for name, expr in _column_checks(f.name, f.dataType, as_of)
    ]
    return agg_rows(df, rows, max_aggregates=max_aggregates)


# Issues rolled up across tables: name, the column it needs, and its predicate.
SCORECARD_ISSUES: list[tuple[str, tuple[str, ...]]] = [
    ("phone_missing", ("phone_number",)),
    ("phone_placeholder", ("phone_number",)),
    ("dob_epoch", ("date_of_birth",)),
    ("zip_placeholder", ("zip5",)),
    ("coordinates_invalid", ("latitude", "longitude")),
]


def _issue_pred(issue: str) -> Column:
    if issue == "phone_missing":
        return is_missing("phone_number")
    if issue == "phone_placeholder":
        return F.coalesce(F.col("phone_number").isin("0000000000", "2147483647"), F.lit(False))
    if issue == "dob_epoch":
        return F.coalesce(F.col("date_of_birth") == date_lit(EPOCH_DATE), F.lit(False))
    if issue == "zip_placeholder":
        return F.coalesce(F.col("zip5") == F.lit("00000"), F.lit(False))
    if issue == "coordinates_invalid":
        return out_of_range(EARTH_BOUNDS)
    raise ValueError(issue)


def issue_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (issue, table) that has the issue's columns: rows affected and all rows."""
    frames = []
    for name, df in tables.items():
        total = F.count(F.lit(1))
        rows = [
            {"issue": F.lit(issue), "table_name": F.lit(name), "rows_affected": F.count_if(_issue_pred(issue)), "total_rows": total}
            for issue, needs in SCORECARD_ISSUES
            if all(c in df.columns for c in needs)
        ]
        if rows:
            frames.append(agg_rows(df, rows))
    return union_all(frames)


def issue_rates_by(df: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """Per group of ``by``: rows, rows affected and rate of each scorecard issue it can test."""
    by = [by] if isinstance(by, str) else list(by)
    total = F.count(F.lit(1))
    rows = [
        {"issue": F.lit(issue), "total_rows": total, "rows_affected": F.count_if(_issue_pred(issue)), "rate": pct(F.count_if(_issue_pred(issue)), total)}
        for issue, needs in SCORECARD_ISSUES
        if all(c in df.columns for c in needs)
    ]
    return agg_rows(df, rows, group_by=by)


def issue_scorecard(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Findings rolled up across tables: tables checked and affected, rows, rate range."""
    findings = issue_findings(tables).withColumn("rate", pct("rows_affected", "total_rows"))
    return findings.groupBy("issue").agg(
        F.count(F.lit(1)).cast("int").alias("tables_checked"),
        F.count_if(F.col("rows_affected") > 0).cast("int").alias("tables_affected"),
        F.sum("rows_affected").cast("long").alias("rows_affected"),
        F.min("rate").alias("min_pct"),
        F.max("rate").alias("max_pct"),
    )


def table_inventory(tables: Mapping[str, DataFrame], total_name: str = "ALL") -> DataFrame:
    """Rows per table, a grand total row and an empty flag, from one scan of each table."""
    counts = union_all(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    )
    rolled = counts.rollup("table_name").agg(F.sum("rows").cast("long").alias("rows"), F.grouping("table_name").alias("_g"))
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit(total_name)).otherwise(F.col("table_name")).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) == 0).alias("is_empty"),
    )
