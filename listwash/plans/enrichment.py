"""Enrichment jobs: person keys, match rates and the enrichment join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwash.operators import enrich as E
from listwash.operators.reports import union_all
from listwash.plans.sqltext import pct_sql
from listwash.session import new_location
from listwash.sources.tables import read_table

NAME_ZIP = ("first_name", "last_name", "zip5")


def _keyed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return E.with_join_key(read_table(spark, data_dir, table), *NAME_ZIP)


def build_join_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised name and ZIP parts and the person key, stored with each table."""
    frames = []
    for table, key in [("phone_listings", "listing_id"), ("enrichment_profiles", "profile_id")]:
        out = new_location(spark, f"{table}_keyed")
        _keyed(spark, data_dir, table).write.mode("error").parquet(out)
        stored = spark.read.parquet(out)
        frames.append(
            stored.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), *E.KEY_PARTS, "join_key")
        )
    return union_all(frames)


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many phone listings the enrichment reference can enrich: records and pairs."""
    return E.match_rate(_keyed(spark, data_dir, "phone_listings"), _keyed(spark, data_dir, "enrichment_profiles"))


def _parts_sql(alias: str) -> str:
    return (
        f"lower(trim({alias}.first_name, ' ')) AS f, lower(trim({alias}.last_name, ' ')) AS l, trim({alias}.zip5, ' ') AS z"
    )


_KEYED_SQL = f"""
WITH t AS (SELECT *, {_parts_sql('x')} FROM phone_listings x),
     r AS (SELECT f, l, z, count(*) AS m FROM (SELECT {_parts_sql('y')} FROM enrichment_profiles y)
           WHERE f <> '' AND l <> '' AND z <> '' AND z <> '00000' GROUP BY f, l, z),
     j AS (SELECT t.*, coalesce(r.m, 0) AS m FROM t LEFT JOIN r
           ON t.f = r.f AND t.l = r.l AND t.z = r.z AND t.z <> '00000' AND t.f <> '' AND t.l <> '' AND t.z <> '')"""

PHONE_MATCH_RATE_SQL = _KEYED_SQL + f"""
SELECT 'records' AS mode, count(*) AS total, count_if(m >= 1)::BIGINT AS matched,
       {pct_sql('count_if(m >= 1)', 'count(*)')} AS match_rate_pct FROM j
UNION ALL
SELECT 'pairs', sum(greatest(m, 1))::BIGINT, sum(m)::BIGINT, {pct_sql('sum(m)', 'sum(greatest(m, 1))')} FROM j"""


def match_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone-listing match rate per listing state, best first."""
    return E.match_rate_by_group(
        _keyed(spark, data_dir, "phone_listings"), _keyed(spark, data_dir, "enrichment_profiles"), "state"
    )


STATE_MATCH_RATES_SQL = _KEYED_SQL + f"""
SELECT state, count(*) AS total_records, count_if(m >= 1)::BIGINT AS matched_records,
       {pct_sql('count_if(m >= 1)', 'count(*)')} AS match_rate_pct
FROM j GROUP BY state ORDER BY match_rate_pct DESC, state NULLS FIRST"""

LEADER_TARGETS = ["phone_listings", "consumer_records", "consumer_supplemental"]


def match_rate_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled and mean state match rates, best and worst states, per target table."""
    ref = _keyed(spark, data_dir, "enrichment_profiles")
    targets = {t: _keyed(spark, data_dir, t).select("state", "join_key", *E.KEY_PARTS) for t in LEADER_TARGETS}
    return E.match_rate_leaders(targets, ref, "state")


def join_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder phones on both sides of a phone join and the false pairs they would create."""
    return E.join_contamination(
        read_table(spark, data_dir, "phone_listings"),
        read_table(spark, data_dir, "enrichment_profiles"),
        "phone_number",
        ["0000000000", "2147483647", ""],
    )


PHONE_JOIN_CONTAMINATION_SQL = " UNION ALL ".join(
    f"""SELECT '{p}' AS placeholder,
      (SELECT count_if(phone_number = '{p}') FROM phone_listings)::BIGINT AS a_rows,
      (SELECT {pct_sql(f"count_if(phone_number = '{p}')", 'count(*)')} FROM phone_listings) AS a_pct,
      (SELECT count_if(phone_number = '{p}') FROM enrichment_profiles)::BIGINT AS b_rows,
      (SELECT {pct_sql(f"count_if(phone_number = '{p}')", 'count(*)')} FROM enrichment_profiles) AS b_pct,
      ((SELECT count_if(phone_number = '{p}') FROM phone_listings) * (SELECT count_if(phone_number = '{p}') FROM enrichment_profiles))::BIGINT AS false_pairs"""
    for p in ["0000000000", "2147483647", ""]
)


def enrichment_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected enriched consumer records per state, from phone-list state match rates."""
    return E.enrichment_yield(
        read_table(spark, data_dir, "consumer_records").select("state"),
        _keyed(spark, data_dir, "phone_listings"),
        _keyed(spark, data_dir, "enrichment_profiles"),
        "state",
    )


ENRICHMENT_YIELD_SQL = _KEYED_SQL + f""",
rates AS (SELECT state, count(*) AS n, count_if(m >= 1) AS k FROM j GROUP BY state),
pop AS (SELECT state, count(*) AS population FROM consumer_records GROUP BY state)
SELECT pop.state, population, {pct_sql('k', 'n')} AS rate_pct,
       ((2 * population * k + n) // (2 * n))::BIGINT AS expected_enriched
FROM pop JOIN rates ON pop.state = rates.state"""


def match_rate_cleaning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: listings matched on raw versus normalised name and ZIP."""
    return E.raw_and_clean_matches(
        read_table(spark, data_dir, "phone_listings"),
        read_table(spark, data_dir, "enrichment_profiles"),
        *NAME_ZIP,
        by="state",
    )


CLEANING_GAIN_SQL = _KEYED_SQL + """,
raw AS (SELECT DISTINCT first_name, last_name, zip5 FROM enrichment_profiles
        WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND zip5 IS NOT NULL),
g AS (SELECT j.state, m, raw.first_name IS NOT NULL AS raw_hit FROM j LEFT JOIN raw
      ON j.first_name = raw.first_name AND j.last_name = raw.last_name AND j.zip5 = raw.zip5)
SELECT state, count(*) AS total_records, count_if(raw_hit)::BIGINT AS raw_matched, count_if(m >= 1)::BIGINT AS clean_matched,
       (count_if(m >= 1) - count_if(raw_hit))::BIGINT AS gain
FROM g GROUP BY state"""


def enrichment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone listings enriched with net worth, credit rating and home ownership.

    Both tables are stored with their key columns first; the join reads the stored keys and
    the enriched pairs are written and re-read.
    """
    stored = {}
    for table in ["phone_listings", "enrichment_profiles"]:
        loc = new_location(spark, f"{table}_keyed")
        _keyed(spark, data_dir, table).write.mode("error").parquet(loc)
        stored[table] = spark.read.parquet(loc)
    pairs = E.enrich(
        stored["phone_listings"],
        stored["enrichment_profiles"],
        ["listing_id", "state", "email_address"],
        ["profile_id", "net_worth_segment", "credit_rating", "home_owner_flag"],
    )
    out = new_location(spark, "phone_listings_enriched")
    pairs.write.mode("error").parquet(out)
    return spark.read.parquet(out).select(
        "listing_id", "profile_id", "state", "email_address", "net_worth_segment", "credit_rating", "home_owner_flag"
    )


ENRICHED_LISTINGS_SQL = f"""
WITH t AS (SELECT *, {_parts_sql('x')} FROM phone_listings x),
     r AS (SELECT *, {_parts_sql('y')} FROM enrichment_profiles y)
SELECT t.listing_id, r.profile_id, t.state, t.email_address, r.net_worth_segment, r.credit_rating, r.home_owner_flag
FROM t JOIN r ON t.f = r.f AND t.l = r.l AND t.z = r.z
WHERE t.f <> '' AND t.l <> '' AND t.z <> '' AND t.z <> '00000'"""


_NORM_PARTS = "lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z"
MATCH_RATE_LEADERS_SQL = f"""
WITH r AS (SELECT f, l, z, count(*) AS m FROM (SELECT {_NORM_PARTS} FROM enrichment_profiles)
           WHERE f <> '' AND l <> '' AND z <> '' AND z <> '00000' GROUP BY f, l, z),
t AS ({' UNION ALL '.join(f"SELECT '{x}' AS target, state, {_NORM_PARTS} FROM {x}" for x in LEADER_TARGETS)}),
j AS (SELECT t.target, t.state, r.m IS NOT NULL AS hit FROM t LEFT JOIN r ON t.f = r.f AND t.l = r.l AND t.z = r.z),
s AS (SELECT target, state, count(*) AS n, count_if(hit) AS k FROM j GROUP BY target, state),
p AS (SELECT target, {pct_sql('sum(k)', 'sum(n)')} AS pooled_pct FROM s GROUP BY target),
g AS (SELECT target, state, {pct_sql('k', 'n')} AS sp FROM s WHERE state IS NOT NULL AND state <> ''),
ranked AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY sp DESC, state) AS b,
                     row_number() OVER (PARTITION BY target ORDER BY sp, state) AS w FROM g),
st AS (SELECT target,
         ((2 * sum(round(sp * 100)::BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS mean_state_pct,
         max(CASE WHEN b = 1 THEN state END) AS best_state, max(CASE WHEN b = 1 THEN sp END) AS best_pct,
         max(CASE WHEN w = 1 THEN state END) AS worst_state, max(CASE WHEN w = 1 THEN sp END) AS worst_pct,
         count(*)::INTEGER AS states_counted
       FROM ranked GROUP BY target)
SELECT p.target, pooled_pct, mean_state_pct, best_state, best_pct, worst_state, worst_pct,
       coalesce(states_counted, 0) AS states_counted
FROM p LEFT JOIN st USING (target)"""
