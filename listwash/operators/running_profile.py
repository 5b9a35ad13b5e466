"""Column profiles that grow with each load, without reading earlier loads again.

The profile of a load holds counts, extremes and two sketches per column. Those of several loads
merge to the profile of all their rows, so only a load's own rows are ever read, and a load that is
profiled again replaces its earlier profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwash.functions.exprs import is_missing
from listwash.operators.profile import NUMERIC_TYPES
from listwash.operators.reports import union_all
from listwash.sources.batches import read_batches, write_batch

#: Sketches that a column's last merge receives at most.
FANOUT = 256
#: Columns profiled by one scan; more would pass the aggregates that Spark compiles together.
COLUMNS_PER_SCAN = 15
#: Size of the sketch of distinct values (2**14 registers: a standard error of 0.8 %).
LG_REGISTERS = 14


def _parts(c: str, dtype: T.DataType) -> dict[str, Column]:
    numeric = isinstance(dtype, NUMERIC_TYPES)
    number = F.col(c).cast("double") if numeric else F.lit(None).cast("double")
    number = F.when(~F.isnan(number), number)
    # The sketch would leave out an empty text, so each value is marked by a letter.
    text = F.concat(F.lit("v"), F.col(c).cast("string"))
    return {
        "rows": F.count(F.lit(1)),
        "missing": F.count_if(is_missing(c, dtype)),
        "distinct": F.hll_sketch_agg(text, LG_REGISTERS),
        "min_value": F.min(number),
        "max_value": F.max(number),
        "quantiles": F.kll_sketch_agg_double(number),
    }


def _merged(window=None) -> dict[str, Column]:
    merges = {
        "rows": F.sum("rows"),
        "missing": F.sum("missing"),
        "distinct": F.hll_union_agg("distinct"),
        "min_value": F.min("min_value"),
        "max_value": F.max("max_value"),
        "quantiles": F.kll_merge_agg_double("quantiles"),
    }
    return {name: c.over(window) if window else c for name, c in merges.items()}


def profile_rows(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: column_name, rows, missing, distinct, min_value, max_value, quantiles.

    ``distinct`` is a HyperLogLog sketch and ``quantiles`` a KLL sketch of the numbers. Missing
    means NULL, or '' in text columns. NaN is a value, but never an extreme or a quantile.
    """
    part = (F.spark_partition_id() % FANOUT).alias("_part")
    frames = []
    for start in range(0, len(df.columns), COLUMNS_PER_SCAN):
        fields = df.schema.fields[start : start + COLUMNS_PER_SCAN]
        structs = [F.struct(F.lit(f.name).alias("column_name"), *[c.alias(n) for n, c in _parts(f.name, f.dataType).items()]) for f in fields]
        columns = df.select(*[f.name for f in fields], part).groupBy("_part").agg(*[s.alias(f"_{i}") for i, s in enumerate(structs)])
        frames.append(columns.select(F.inline(F.array(*[f"_{i}" for i in range(len(fields))]))))
    return union_all(frames).groupBy("column_name").agg(*[c.alias(n) for n, c in _merged().items()])


def add_load(df: DataFrame, base: str, load: int) -> None:
    """Profile the rows of one load and store the result under ``base``, in place of an earlier one of this load."""
    write_batch(profile_rows(df).coalesce(1), base, load, "load")


def stored_loads(spark: SparkSession, base: str) -> DataFrame | None:
    """The stored profiles, a row per load and column; None before the first load."""
    return read_batches(spark, base, "load")


def growing_profile(profiles: DataFrame) -> DataFrame:
    """The profile of each load together with all loads before it (by their numbers).

    Columns: load, column_name; load_rows and load_missing of the load alone; total_rows,
    total_missing, approx_distinct, min_value, max_value, and the estimated 1 %, 50 % and 99 % points
    (low_value, median_value, high_value) of all so far. A column that a load lacks has no row there.
    """
    so_far = Window.partitionBy("column_name").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    merged = profiles.select("load", "column_name", F.col("rows").alias("load_rows"), F.col("missing").alias("load_missing"), *[c.alias(n) for n, c in _merged(so_far).items()])
    points = {name: F.when(F.col("min_value").isNotNull(), F.kll_sketch_get_quantile_double("quantiles", F.lit(q))) for name, q in (("low_value", 0.01), ("median_value", 0.5), ("high_value", 0.99))}
    return merged.select(
        "load", "column_name", "load_rows", "load_missing",
        F.col("rows").alias("total_rows"), F.col("missing").alias("total_missing"), F.hll_sketch_estimate("distinct").alias("approx_distinct"),
        "min_value", "max_value", *[c.alias(n) for n, c in points.items()],
    )
