"""Jobs that recover missing contact values from other rows of the same person or company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwash.functions.exprs import AS_OF, EPOCH_DATE, all_digits, date_lit, norm_text
from listwash.operators import recovery as R
from listwash.operators.audience import email_key
from listwash.operators.reports import union_all
from listwash.session import stored
from listwash.sources.feed import parse_date
from listwash.sources.tables import read_table


def birth_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth dates of consumers, placeholders replaced by the one date known for the same email.

    The consumer table is written as a new version with the recovered dates and their origin.
    """
    day = F.col("date_of_birth")
    real = (day != date_lit(EPOCH_DATE)) & (day <= date_lit(AS_OF))
    consumers, supplemental, feed = (read_table(spark, data_dir, t) for t in ("consumer_records", "consumer_supplemental", "vendor_feed"))
    typed_feed = feed.select(F.col("email").alias("email_address"), parse_date("dob")[1].alias("date_of_birth"))
    rows = union_all([t.select("email_address", "date_of_birth") for t in (consumers, supplemental, typed_feed)])
    known = R.known_values(rows.filter(real).select(email_key().alias("key"), day.alias("value")))
    recovered = R.recover(consumers, "date_of_birth", real, email_key(), known, "birth_date_origin")
    version = stored(recovered, "consumer_records_birth_dates")
    return version.select("record_id", "date_of_birth", F.col("birth_date_origin").alias("origin"))


BIRTH_DATES_SQL = r"""
WITH rows AS (
  SELECT lower(trim(email_address, ' ')) AS email, date_of_birth AS d FROM consumer_records
  UNION ALL SELECT lower(trim(email_address, ' ')), date_of_birth FROM consumer_supplemental
  UNION ALL SELECT lower(trim(email, ' ')),
    CASE WHEN regexp_full_match(trim(dob, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(dob, ' '), '%Y-%m-%d')::DATE
         WHEN regexp_full_match(trim(dob, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(dob, ' '), '%m/%d/%Y')::DATE END
  FROM vendor_feed),
known AS (
  SELECT email, count(DISTINCT d) AS n, any_value(d) AS d FROM rows
  WHERE regexp_full_match(email, '[^@]+@[^@]+', 's') AND d <> DATE '1970-01-01' AND d <= DATE '2026-06-01' GROUP BY email),
c AS (SELECT *, coalesce(date_of_birth <> DATE '1970-01-01' AND date_of_birth <= DATE '2026-06-01', false) AS own FROM consumer_records)
SELECT record_id, CASE WHEN own THEN date_of_birth WHEN n = 1 THEN d END AS date_of_birth,
       CASE WHEN own THEN 'own' WHEN n = 1 THEN 'recovered' WHEN n > 1 THEN 'conflict' ELSE 'unknown' END AS origin
FROM c LEFT JOIN known ON lower(trim(email_address, ' ')) = email"""


def business_zip_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIPs of business contacts stored with '00000', taken from their company's other contacts.

    The contacts are written as a new version with the recovered ZIPs filled in; a placeholder
    that can't be recovered stays as it was.
    """
    contacts = read_table(spark, data_dir, "business_contacts")
    zip5, company = F.col("zip5"), F.nullif(norm_text("lookup_column"), F.lit(""))
    known = R.known_values(contacts.filter(all_digits("zip5", 5, 5) & (zip5 != "00000")).select(company.alias("key"), zip5.alias("value")))
    placeholder = F.coalesce(zip5 == "00000", F.lit(False))
    recovered = R.recover(contacts.withColumn("_stored", zip5), "zip5", ~placeholder, company, known, "zip_origin")
    filled = F.when(F.col("zip_origin") == "own", F.col("_stored")).otherwise(F.coalesce("zip5", "_stored"))
    version = stored(recovered.withColumn("zip5", filled).drop("_stored"), "business_contacts_zips")
    outcome = F.when(F.col("zip_origin") == "conflict", "ambiguous").otherwise(F.col("zip_origin"))
    return version.filter("zip_origin != 'own'").select(
        "row_id", "source", outcome.alias("outcome"), F.when(outcome == "recovered", zip5).alias("recovered_zip")
    )


BUSINESS_ZIPS_SQL = """
WITH known AS (
  SELECT lower(trim(lookup_column, ' ')) AS company, count(DISTINCT zip5) AS n, any_value(zip5) AS zip FROM business_contacts
  WHERE regexp_full_match(zip5, '[0-9]{5}') AND zip5 <> '00000' AND lower(trim(lookup_column, ' ')) <> '' GROUP BY 1)
SELECT row_id, source, CASE WHEN n = 1 THEN 'recovered' WHEN n > 1 THEN 'ambiguous' ELSE 'unknown' END AS outcome,
       CASE WHEN n = 1 THEN zip END AS recovered_zip
FROM business_contacts LEFT JOIN known ON lower(trim(lookup_column, ' ')) = company WHERE zip5 = '00000'"""
