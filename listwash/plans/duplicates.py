"""Duplicate, overlap and identity jobs over the consumer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwash.functions.exprs import all_digits, norm_text
from listwash.operators import duplicates as dup
from listwash.operators.audience import email_key, phone_key
from listwash.operators.identity import cluster_records, link_values
from listwash.operators.key_sketches import estimated_overlaps, key_sketches
from listwash.operators.reports import union_all
from listwash.plans.sqltext import norm_sql, pct_sql
from listwash.session import new_location, stored
from listwash.sources.tables import read_table


def approx_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated duplicate record ids of the consumer table, from a distinct-count sketch."""
    return dup.approx_duplicates(read_table(spark, data_dir, "consumer_records"), "record_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct record ids and surplus rows in both consumer email tables."""
    return union_all(
        [
            dup.exact_duplicates(read_table(spark, data_dir, t), "record_id").select(F.lit(t).alias("table_name"), "*")
            for t in ["consumer_records", "consumer_supplemental"]
        ]
    )


EXACT_DUPLICATE_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows, count_if(record_id IS NULL)::BIGINT AS null_keys, "
    f"count(DISTINCT record_id) AS distinct_keys, "
    f"(count(*) - count_if(record_id IS NULL) - count(DISTINCT record_id))::BIGINT AS surplus_rows FROM {t}"
    for t in ["consumer_records", "consumer_supplemental"]
)


def top_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most repeated consumer record ids."""
    return dup.top_duplicate_keys(read_table(spark, data_dir, "consumer_records"), "record_id", 20)


MOST_REPEATED_IDS_SQL = """
SELECT record_id, count(*) AS occurrences FROM consumer_records WHERE record_id IS NOT NULL
GROUP BY record_id HAVING count(*) > 1 ORDER BY occurrences DESC, record_id LIMIT 20"""


def hash_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer rows whose email falls in hash bucket 0 of 100."""
    return dup.hash_sample(read_table(spark, data_dir, "consumer_records"), "email_address", 100, 0)


_MD5_BUCKET = "(('0x' || substr(md5(email_address), 1, 15))::BIGINT % 100)"
EMAIL_HASH_SAMPLE_SQL = f"""
SELECT * FROM consumer_records
WHERE email_address IS NOT NULL AND email_address <> '' AND {_MD5_BUCKET} = 0"""


def sampled_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared emails of the two consumer tables, estimated from matching 1% samples."""
    return dup.sampled_overlap(
        read_table(spark, data_dir, "consumer_records"), read_table(spark, data_dir, "consumer_supplemental"), "email_address"
    )


SAMPLED_EMAIL_OVERLAP_SQL = f"""
WITH a AS (SELECT email_address, count(*) AS na FROM consumer_records
           WHERE email_address <> '' AND {_MD5_BUCKET} = 0 GROUP BY 1),
     b AS (SELECT email_address, count(*) AS nb FROM consumer_supplemental
           WHERE email_address <> '' AND {_MD5_BUCKET} = 0 GROUP BY 1)
SELECT coalesce(sum(na * nb), 0)::BIGINT AS join_pairs, count(*) AS shared_addresses, count(*) * 100 AS estimated_shared
FROM a JOIN b USING (email_address)"""


EMAIL_COLUMNS = {
    "consumer_records": "email_address",
    "consumer_supplemental": "email_address",
    "phone_listings": "email_address",
    "business_contacts": "email_address",
    "vendor_feed": "email",
}


def email_overlap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses that every two contact tables share, with bounds, from one stored sketch per table."""
    tables = {name: (read_table(spark, data_dir, name), column) for name, column in EMAIL_COLUMNS.items()}
    return estimated_overlaps(stored(key_sketches(tables), "email_sketches"))


def exact_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full overlap of email addresses between the two consumer tables."""
    return dup.exact_overlap(
        read_table(spark, data_dir, "consumer_records"), read_table(spark, data_dir, "consumer_supplemental"), "email_address"
    )


EXACT_EMAIL_OVERLAP_SQL = f"""
WITH a AS (SELECT email_address, count(*) AS na FROM consumer_records WHERE email_address <> '' GROUP BY 1),
     b AS (SELECT email_address, count(*) AS nb FROM consumer_supplemental WHERE email_address <> '' GROUP BY 1)
SELECT count(nb) AS shared_addresses, coalesce(sum(na * nb), 0)::BIGINT AS join_pairs,
       coalesce(sum(CASE WHEN nb IS NOT NULL THEN na END), 0)::BIGINT AS a_rows_matched,
       coalesce(sum(nb), 0)::BIGINT AS b_rows_matched,
       {pct_sql('count(nb)', 'count(*)')} AS overlap_pct
FROM a LEFT JOIN b USING (email_address)"""


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows only in the old or only in the current phone list, by phone number."""
    return dup.version_diff(
        read_table(spark, data_dir, "phone_listings_v0"), read_table(spark, data_dir, "phone_listings"), "phone_number"
    )


PHONE_VERSION_DIFF_SQL = """
SELECT
  (SELECT count(*) FROM phone_listings_v0 o WHERE o.phone_number <> ''
     AND NOT EXISTS (SELECT 1 FROM phone_listings n WHERE n.phone_number = o.phone_number)) AS old_only_rows,
  (SELECT count(*) FROM phone_listings n WHERE n.phone_number <> ''
     AND NOT EXISTS (SELECT 1 FROM phone_listings_v0 o WHERE o.phone_number = n.phone_number)) AS new_only_rows,
  (SELECT count_if(phone_number IS NULL OR phone_number = '')::BIGINT FROM phone_listings_v0) AS old_missing_key_rows,
  (SELECT count_if(phone_number IS NULL OR phone_number = '')::BIGINT FROM phone_listings) AS new_missing_key_rows"""


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One surviving consumer row per record id, written as a table and re-read."""
    df = read_table(spark, data_dir, "consumer_records")
    out = new_location(spark, "consumer_records_deduplicated")
    dup.deduplicate(df, "record_id", dup.consumer_survivor_order()).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def cross_table_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per contact email across both consumer tables, written and re-read."""
    tables = [(t, read_table(spark, data_dir, t)) for t in ["consumer_records", "consumer_supplemental"]]
    merged = dup.cross_table_deduplicate(
        tables,
        norm_text("email_address"),
        ["record_id", "first_name", "last_name", "state"],
        order_by=[],
    )
    out = new_location(spark, "consumer_contacts_merged")
    merged.write.mode("error").parquet(out)
    return spark.read.parquet(out)


MERGED_CONTACTS_SQL = f"""
WITH u AS (
  SELECT {norm_sql('email_address')} AS email, 'consumer_records' AS origin, 0 AS o, record_id, first_name, last_name, state FROM consumer_records
  UNION ALL
  SELECT {norm_sql('email_address')}, 'consumer_supplemental', 1, record_id, first_name, last_name, state FROM consumer_supplemental),
r AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY o, record_id NULLS LAST, first_name NULLS LAST,
                                   last_name NULLS LAST, state NULLS LAST) AS rn
      FROM u WHERE email IS NOT NULL AND email NOT IN ('', 'none'))
SELECT email, origin, record_id, first_name, last_name, state FROM r WHERE rn = 1
UNION ALL
SELECT NULL, origin, record_id, first_name, last_name, state FROM u WHERE email IS NULL OR email IN ('', 'none')"""


CONTACT_LISTS = {"consumer_records": "record_id", "consumer_supplemental": "record_id", "phone_listings": "listing_id"}


def contact_merge_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per contact email over three lists, which are merged one after the other.

    Each list is a load: it changes only records of emails that it holds, and a new version of the
    merged table is written.
    """
    columns = ["record_id", "first_name", "last_name", "state"]
    merged = None
    for name, key in CONTACT_LISTS.items():
        load = read_table(spark, data_dir, name).withColumn("record_id", F.col(key).cast("string"))
        if merged is None:
            merged = dup.cross_table_deduplicate([(name, load)], norm_text("email_address"), columns, [])
        else:
            merged = dup.merge_load(merged, list(CONTACT_LISTS), name, load, norm_text("email_address"), columns)
        merged = stored(merged, "contacts_merged_by_load")
    return merged


MERGED_LOADS_SQL = f"""
WITH u AS ({" UNION ALL ".join(
    f"SELECT {norm_sql('email_address')} AS email, '{t}' AS origin, {i} AS o, {k}::VARCHAR AS record_id, first_name, last_name, state FROM {t}"
    for i, (t, k) in enumerate(CONTACT_LISTS.items()))}),
r AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY o, record_id NULLS LAST, first_name NULLS LAST,
                                   last_name NULLS LAST, state NULLS LAST) AS rn
      FROM u WHERE email IS NOT NULL AND email NOT IN ('', 'none'))
SELECT email, origin, record_id, first_name, last_name, state FROM r WHERE rn = 1
UNION ALL
SELECT NULL, origin, record_id, first_name, last_name, state FROM u WHERE email IS NULL OR email IN ('', 'none')"""

USABLE_PHONE = r"^[0-9]{10}\z"


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer record ids grouped into persons through shared emails and phones.

    Emails of both tables and phones of consumer_records link record ids; the clusters are
    the connected components of those links, written as a record-to-cluster table. Each
    table is read once for its link values.
    """
    keyed = F.col("record_id").isNotNull() & (F.col("record_id") != "")
    cr = read_table(spark, data_dir, "consumer_records").filter(keyed)
    cs = read_table(spark, data_dir, "consumer_supplemental").filter(keyed)
    email = norm_text("email_address")
    email_id = F.when(~email.isin("", "none"), email)
    phone = F.col("phone_number")
    phone_id = F.when(all_digits(phone, 10, 10) & ~phone.isin("0000000000", "2147483647"), phone)
    values = link_values(cr, "record_id", [email_id, phone_id]).unionByName(
        link_values(cs, "record_id", [email_id])
    )
    nodes = cr.select("record_id").unionByName(cs.select("record_id"))
    clusters = cluster_records(nodes, "record_id", values)
    out = new_location(spark, "identity_clusters")
    clusters.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def phone_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable phone numbers shared by consumer_records and phone_listings.

    Sizes a phone append from the phone list: only ten-digit numbers that are not
    sentinels take part, so placeholder phones cannot inflate the overlap.
    """
    def usable(df: DataFrame) -> DataFrame:
        p = F.col("phone_number")
        return df.select(F.when(all_digits(p, 10, 10) & ~p.isin("0000000000", "2147483647"), p).alias("phone"))

    return dup.exact_overlap(
        usable(read_table(spark, data_dir, "consumer_records")), usable(read_table(spark, data_dir, "phone_listings")), "phone"
    ).withColumnRenamed("shared_addresses", "shared_phones")


SHARED_USABLE_PHONES_SQL = f"""
WITH a AS (SELECT phone_number AS p, count(*) AS na FROM consumer_records
           WHERE regexp_full_match(phone_number, '[0-9]{{10}}') AND phone_number NOT IN ('0000000000', '2147483647') GROUP BY 1),
     b AS (SELECT phone_number AS p, count(*) AS nb FROM phone_listings
           WHERE regexp_full_match(phone_number, '[0-9]{{10}}') AND phone_number NOT IN ('0000000000', '2147483647') GROUP BY 1)
SELECT count(nb) AS shared_phones, coalesce(sum(na * nb), 0)::BIGINT AS join_pairs,
       coalesce(sum(CASE WHEN nb IS NOT NULL THEN na END), 0)::BIGINT AS a_rows_matched,
       coalesce(sum(nb), 0)::BIGINT AS b_rows_matched,
       {pct_sql('count(nb)', 'count(*)')} AS overlap_pct
FROM a LEFT JOIN b USING (p)"""

_CONSUMER_COLUMNS = [
    "record_id", "source", "first_name", "last_name", "email_address", "phone_number", "address", "city", "county",
    "state", "zip5", "date_of_birth", "registration_date", "gender", "ownrent", "hhincome", "latitude", "longitude",
    "donotcall", "dnc", "main_interest", "sourced_at", "last_verified_at", "loaded_at",
]
DEDUPLICATED_CONSUMERS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY last_verified_at DESC NULLS LAST,
             registration_date DESC NULLS LAST, first_name NULLS LAST, last_name NULLS LAST, email_address NULLS LAST,
             phone_number NULLS LAST, {', '.join(c + ' NULLS LAST' for c in _CONSUMER_COLUMNS)}) AS rn
           FROM consumer_records WHERE record_id IS NOT NULL AND record_id <> '')
SELECT {', '.join(_CONSUMER_COLUMNS)} FROM r WHERE rn = 1
UNION ALL
SELECT * FROM consumer_records WHERE record_id IS NULL OR record_id = ''"""


def consumer_vendor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct emails and phones that two consumer vendors both hold, per pair of vendors."""
    values = {"shared_emails": email_key(), "shared_phones": phone_key()}
    return dup.shared_by_group(read_table(spark, data_dir, "consumer_records"), "source", values).withColumnsRenamed({"a": "vendor_a", "b": "vendor_b"})


VENDOR_OVERLAP_SQL = """
WITH v AS (
  SELECT DISTINCT source, 'email' AS kind, lower(trim(email_address, ' ')) AS value FROM consumer_records
  WHERE regexp_full_match(lower(trim(email_address, ' ')), '[^@]+@[^@]+', 's')
  UNION ALL SELECT DISTINCT source, 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g') FROM consumer_records
  WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) = 10
    AND regexp_replace(phone_number, '[^0-9]', '', 'g') NOT IN ('0000000000', '2147483647'))
SELECT a.source AS vendor_a, b.source AS vendor_b, count(*) FILTER (a.kind = 'email') AS shared_emails,
       count(*) FILTER (a.kind = 'phone') AS shared_phones
FROM v a JOIN v b ON a.kind = b.kind AND a.value = b.value AND a.source < b.source GROUP BY ALL"""
