"""Verified-domain lookup: build a one-row-per-key lookup and update a large table from it.

The update is a left join of the large table to the lookup followed by a projection that
takes the lookup's values where a key matched and keeps the row's own values elsewhere.
When the lookup is within a checked row bound it is broadcast, so the large table is read
once and never shuffled; above the bound Spark plans a shuffle join and adaptive execution
splits partitions of hot keys (a company with thousands of contacts).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwash.functions.exprs import AS_OF, ts_lit
from listwash.session import stored

# Columns added to the large table, with their types and the defaults of unmatched rows.
VERIFIED_COLUMNS: dict[str, tuple[T.DataType, object]] = {
    "verified_name": (T.StringType(), ""),
    "verified_city": (T.StringType(), ""),
    "verified_phone": (T.StringType(), ""),
    "is_verified": (T.IntegerType(), 0),
    "confidence_score": (T.FloatType(), 0.0),
    "last_verified_at": (T.TimestampType(), None),
}

# How verified_domains columns map onto lookup columns.
LOOKUP_MAPPING = {
    "lookup_key": "domain",
    "verified_name": "normalized_name",
    "verified_city": "city",
    "verified_phone": "phone",
    "is_verified": "mx_valid",
    "confidence_score": "confidence_score",
    "last_verified_at": "last_verified_at",
}


def add_default_columns(df: DataFrame, specs: Mapping[str, tuple[T.DataType, object]]) -> DataFrame:
    """Add typed columns with defaults; a column that already exists keeps values and type."""
    new = {c: F.lit(v).cast(t) for c, (t, v) in specs.items() if c not in df.columns}
    return df.withColumns(new) if new else df


def confident(score: str, min_confidence: float) -> Column:
    """Score at least the threshold, with the threshold in the score's own (float) type.

    NaN would compare as larger than any number in Spark, so it is excluded explicitly.
    """
    s = F.col(score)
    return (s >= F.lit(min_confidence).cast("float")) & ~F.isnan(s)


def lookup_candidates(src: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Qualifying rows of the verified table, renamed to lookup columns (no deduplication)."""
    qualified = src.filter(confident("confidence_score", min_confidence) & (F.col("domain") != ""))
    return qualified.select(*[F.col(s).alias(t) for t, s in LOOKUP_MAPPING.items()])


def build_lookup(src: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """One row per key: highest confidence, then latest verification, then smallest values.

    ``row_number() = 1`` runs with a partial group limit before its shuffle, so a domain
    with many candidate rows sends one row per task.
    """
    cand = lookup_candidates(src, min_confidence)
    w = Window.partitionBy("lookup_key").orderBy(
        F.col("confidence_score").desc(),
        F.col("last_verified_at").desc_nulls_last(),
        F.col("verified_name").asc(),
        F.col("verified_city").asc(),
        F.col("verified_phone").asc(),
        F.col("is_verified").asc(),
    )
    return cand.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def lookup_update(
    big: DataFrame, lookup: DataFrame, on: str, cols: Sequence[str], key: str = "lookup_key"
) -> DataFrame:
    """Overwrite ``cols`` where ``big[on]`` equals a lookup key; other rows keep their values.

    Matched rows take the lookup's values as they are, NULLs included (a coalesce would
    silently keep old values). The lookup must have one row per key, so the row count of
    ``big`` never changes. It is stored first, so that a key with very many rows can be split.
    """
    lk = lookup.select(F.col(key).alias("_lk"), *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = big.join(stored(lk, "lookup"), F.col(on) == F.col("_lk"), "left")
    matched = F.col("_lk").isNotNull()
    updates = {c: F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in cols}
    return joined.withColumns(updates).drop("_lk", *[f"_new_{c}" for c in cols])


def verified_mail_server(df: DataFrame) -> DataFrame:
    """Rows whose mail server is verified."""
    return df.filter(F.col("is_verified") == 1)


def verified_high_confidence(df: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Rows with a verified name and confidence at least ``min_confidence``."""
    return df.filter((F.col("verified_name") != "") & confident("confidence_score", min_confidence))


def verified_premium(df: DataFrame, as_of: dt.datetime | dt.date = AS_OF, days: int = 90, min_confidence: float = 0.8) -> DataFrame:
    """Verified mail server, high confidence and verified within ``days`` of ``as_of``."""
    since = ts_lit(as_of) - F.make_dt_interval(F.lit(days))
    return df.filter(
        (F.col("is_verified") == 1) & confident("confidence_score", min_confidence) & (F.col("last_verified_at") >= since)
    )


def verification_summary(df: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Three independent counts: a verified name, a verified mail server, high confidence."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("verified_name") != "").alias("has_verified_name"),
        F.count_if(F.col("is_verified") == 1).alias("is_verified_count"),
        F.count_if(confident("confidence_score", min_confidence)).alias("high_confidence"),
    )


def publish_views(spark: SparkSession, updated: DataFrame, as_of: dt.datetime | dt.date = AS_OF) -> dict[str, DataFrame]:
    """Register the verified segments as named views over the updated table."""
    views = {
        "verified_mail_server": verified_mail_server(updated),
        "verified_high_confidence": verified_high_confidence(updated),
        "verified_premium": verified_premium(updated, as_of),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return {name: spark.table(name) for name in views}


def append_select(df: DataFrame, target: str, mapping: Mapping[str, str], target_schema: T.StructType) -> None:
    """Append a renamed projection of ``df`` to the Parquet table at ``target``, by name.

    ``mapping`` maps target columns to source columns; the projection is put in the
    target's column order and cast to its types, so positions never decide the binding.
    """
    by_name = {t: F.col(s) for t, s in mapping.items()}
    ordered = [by_name[f.name].cast(f.dataType).alias(f.name) for f in target_schema.fields]
    df.select(*ordered).write.mode("append").parquet(target)


def create_empty(spark: SparkSession, target: str, schema: T.StructType) -> None:
    """Create an empty Parquet table with ``schema`` at ``target`` if none exists there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(target)
