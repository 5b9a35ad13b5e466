"""Verified lookup jobs: update business contacts from the verified domain table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwash.functions.exprs import AS_OF
from listwash.operators import lookup as V
from listwash.session import new_location
from listwash.sources.tables import read_table

log = logging.getLogger(__name__)

LOOKUP_SCHEMA = T.StructType(
    [T.StructField("lookup_key", T.StringType())]
    + [T.StructField(c, t) for c, (t, _) in V.VERIFIED_COLUMNS.items()]
)


def _updated_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    big = V.add_default_columns(read_table(spark, data_dir, "business_contacts"), V.VERIFIED_COLUMNS)
    lookup = V.build_lookup(read_table(spark, data_dir, "verified_domains"))
    return V.lookup_update(big, lookup, "lookup_column", list(V.VERIFIED_COLUMNS))


def add_default_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business contacts with the six verification columns added with typed defaults."""
    df = V.add_default_columns(read_table(spark, data_dir, "business_contacts"), V.VERIFIED_COLUMNS)
    return df.select("row_id", *V.VERIFIED_COLUMNS)


DEFAULT_VERIFICATION_COLUMNS_SQL = """
SELECT row_id, '' AS verified_name, '' AS verified_city, '' AS verified_phone, 0::INTEGER AS is_verified,
       0.0::FLOAT AS confidence_score, NULL::TIMESTAMPTZ AS last_verified_at FROM business_contacts"""


def append_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying verified rows appended by column name to an empty lookup staging table."""
    target = new_location(spark, "verified_lookup_staging")
    V.create_empty(spark, target, LOOKUP_SCHEMA)
    src = read_table(spark, data_dir, "verified_domains")
    qualified = src.filter(V.confident("confidence_score", 0.5) & (F.col("domain") != ""))
    V.append_select(qualified, target, V.LOOKUP_MAPPING, LOOKUP_SCHEMA)
    return spark.read.schema(LOOKUP_SCHEMA).parquet(target)


_QUALIFIED_SQL = """
SELECT domain AS lookup_key, normalized_name AS verified_name, city AS verified_city, phone AS verified_phone,
       mx_valid AS is_verified, confidence_score, last_verified_at
FROM verified_domains WHERE confidence_score >= 0.5::FLOAT AND lower(confidence_score::VARCHAR) NOT IN ('nan', '-nan') AND domain <> ''"""
APPENDED_LOOKUP_ROWS_SQL = _QUALIFIED_SQL

LOOKUP_SQL = f"""
WITH c AS ({_QUALIFIED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY confidence_score DESC, last_verified_at DESC NULLS LAST,
             verified_name, verified_city, verified_phone, is_verified) AS rn FROM c)
SELECT lookup_key, verified_name, verified_city, verified_phone, is_verified, confidence_score, last_verified_at
FROM r WHERE rn = 1"""


def build_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verified row per domain."""
    return V.build_lookup(read_table(spark, data_dir, "verified_domains"))


UPDATED_CONTACTS_SQL = f"""
WITH l AS ({LOOKUP_SQL})
SELECT b.*,
  CASE WHEN l.lookup_key IS NULL THEN '' ELSE l.verified_name END AS verified_name,
  CASE WHEN l.lookup_key IS NULL THEN '' ELSE l.verified_city END AS verified_city,
  CASE WHEN l.lookup_key IS NULL THEN '' ELSE l.verified_phone END AS verified_phone,
  CASE WHEN l.lookup_key IS NULL THEN 0 ELSE l.is_verified END AS is_verified,
  CASE WHEN l.lookup_key IS NULL THEN 0.0::FLOAT ELSE l.confidence_score END AS confidence_score,
  CASE WHEN l.lookup_key IS NULL THEN NULL ELSE l.last_verified_at END AS last_verified_at
FROM business_contacts b LEFT JOIN l ON b.lookup_column = l.lookup_key"""


def verified_lookup_update_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business contacts updated from the verified lookup, written, checked and published.

    The updated table is written as a new version, its row count is checked against the
    source, the verified segment views are registered over it and the summary is logged.
    """
    source = read_table(spark, data_dir, "business_contacts")
    out = new_location(spark, "business_contacts_verified")
    _updated_contacts(spark, data_dir).write.mode("error").parquet(out)
    updated = spark.read.parquet(out)
    n_source, n_updated = source.count(), updated.count()
    if n_source != n_updated:
        raise RuntimeError(f"lookup update changed the row count: {n_source} -> {n_updated}")
    V.publish_views(spark, updated, AS_OF)
    log.info("verified lookup update of %s: %s", out, V.verification_summary(updated).first().asDict())
    return updated


def verified_mail_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updated business contacts whose mail server is verified (published as a view)."""
    views = V.publish_views(spark, _updated_contacts(spark, data_dir), AS_OF)
    return views["verified_mail_server"].select("row_id", "lookup_column", "verified_name", "confidence_score")


def verified_high_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updated business contacts with a verified name and confidence of at least 0.8."""
    views = V.publish_views(spark, _updated_contacts(spark, data_dir), AS_OF)
    return views["verified_high_confidence"].select("row_id", "lookup_column", "verified_name", "confidence_score")


def verified_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified, high-confidence contacts checked within 90 days of the as-of time."""
    views = V.publish_views(spark, _updated_contacts(spark, data_dir), AS_OF)
    return views["verified_premium"].select("row_id", "lookup_column", "confidence_score", "last_verified_at")


def verification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of verified names, verified mail servers and high confidence after the update."""
    return V.verification_summary(_updated_contacts(spark, data_dir))


MAIL_SERVER_SEGMENT_SQL = f"""
SELECT row_id, lookup_column, verified_name, confidence_score FROM ({UPDATED_CONTACTS_SQL}) WHERE is_verified = 1"""
HIGH_CONFIDENCE_SEGMENT_SQL = f"""
SELECT row_id, lookup_column, verified_name, confidence_score FROM ({UPDATED_CONTACTS_SQL})
WHERE verified_name <> '' AND confidence_score >= 0.8::FLOAT AND lower(confidence_score::VARCHAR) NOT IN ('nan', '-nan')"""
PREMIUM_SEGMENT_SQL = f"""
SELECT row_id, lookup_column, confidence_score, last_verified_at FROM ({UPDATED_CONTACTS_SQL})
WHERE is_verified = 1 AND confidence_score >= 0.8::FLOAT AND lower(confidence_score::VARCHAR) NOT IN ('nan', '-nan')
  AND last_verified_at >= TIMESTAMPTZ '2026-03-03 00:00:00+00'"""
VERIFICATION_COUNTS_SQL = f"""
SELECT count(*) AS total_rows, count_if(verified_name <> '')::BIGINT AS has_verified_name,
       count_if(is_verified = 1)::BIGINT AS is_verified_count,
       count_if(confidence_score >= 0.8::FLOAT AND lower(confidence_score::VARCHAR) NOT IN ('nan', '-nan'))::BIGINT AS high_confidence
FROM ({UPDATED_CONTACTS_SQL})"""
