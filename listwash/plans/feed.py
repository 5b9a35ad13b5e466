"""Feed jobs: batch and streaming ingestion of the vendor feed, rejections, monitoring."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from listwash.operators.clean import ValidationError
from listwash.operators.merge import merge_feed
from listwash.session import new_location, stable_location, stored
from listwash.sources import feed
from listwash.sources.tables import read_table, table_path
from listwash.streaming import feed_stream as S


def consumer_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor feed loaded into a typed consumer table, rejected lines quarantined."""
    accepted, rejected = feed.ingest_feed(read_table(spark, data_dir, "vendor_feed"))
    base = new_location(spark, "vendor_feed_ingest")
    rejected.write.mode("error").parquet(os.path.join(base, "quarantine"))
    accepted.write.mode("error").parquet(os.path.join(base, "consumers"))
    return spark.read.parquet(os.path.join(base, "consumers"))


def feed_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines rejected at ingestion, per vendor and reason."""
    return feed.rejection_summary(read_table(spark, data_dir, "vendor_feed"))


def _feed_stream(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame]:
    """The folder where a stream job over this feed keeps results and progress, and the stream.

    The folder is named by the feed's path, so the job goes on where an earlier call stopped.
    """
    path = table_path(data_dir, "vendor_feed")
    base = stable_location(spark, job, hashlib.sha256(path.encode()).hexdigest()[:16])
    # As a pattern, the path stands for one file as well as for a folder of files.
    return base, S.read_feed_stream(spark, f"{path[:-1]}[{path[-1]}]")


def consumer_feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor feed ingested as a stream into the typed consumer table.

    The stream runs until it has consumed everything available; its checkpoint lets a
    stopped run resume exactly where it stopped.
    """
    base, stream = _feed_stream(spark, data_dir, "vendor_feed_lines")
    S.start_ingest(stream, os.path.join(base, "lines"), os.path.join(base, "_checkpoint")).awaitTermination()
    return S.read_ingested(spark, os.path.join(base, "lines"))


def ingest_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extraction day and vendor: quality counts of arriving feed lines and a flag."""
    base, stream = _feed_stream(spark, data_dir, "vendor_feed_monitor")
    q = S.start_monitor(stream, os.path.join(base, "quality"), os.path.join(base, "_checkpoint"), 10.0)
    q.awaitTermination()
    return S.read_monitor(spark, os.path.join(base, "quality"))


def feed_merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer table with the feed merged into it by email, written as a new version.

    Fails if the new version lacks a consumer row or has one too many.
    """
    consumers = read_table(spark, data_dir, "consumer_records")
    merged = stored(merge_feed(consumers, read_table(spark, data_dir, "vendor_feed")), "consumer_records_merged")
    before, after = consumers.count(), merged.filter("change != 'added'").count()
    if before != after:
        raise ValidationError(f"merging the feed turned {before} consumer rows into {after}")
    return merged


MERGED_FEED_SQL = """
WITH l AS (
  SELECT *, lower(trim(email, ' ')) AS e FROM vendor_feed
  WHERE regexp_full_match(lower(trim(email, ' ')), '[^@]+@[^@]+', 's') AND lower(trim(record_id, ' ')) NOT IN ('', 'record_id')),
f AS (SELECT DISTINCT ON (e) * FROM l ORDER BY e, received_at DESC, file_name DESC, line_no DESC),
c AS (SELECT *, lower(trim(email_address, ' ')) AS ce FROM consumer_records),
m AS (SELECT c.*, f.consent, CASE WHEN regexp_full_match(f.phone, '[0-9]{10}') AND f.phone NOT IN ('0000000000', '2147483647')
                                  THEN f.phone ELSE c.phone_number END AS new_phone FROM c LEFT JOIN f ON ce = e)
SELECT record_id, source, first_name, last_name, email_address, new_phone AS phone_number, zip5, state, consent,
       CASE WHEN new_phone IS DISTINCT FROM phone_number THEN 'updated' ELSE 'kept' END AS change FROM m
UNION ALL
SELECT record_id, vendor, first_name, last_name, email, phone, zip, state, consent, 'added'
FROM f WHERE e NOT IN (SELECT ce FROM c WHERE ce IS NOT NULL)"""


_TYPED_FEED_SQL = """
WITH d AS (SELECT DISTINCT ON (file_name, line_no) * FROM vendor_feed),
t AS (SELECT *, trim(record_id, ' ') AS rid, trim(dob, ' ') AS dob_t, trim(hhincome, ' ') AS inc_t,
             trim(registration_date, ' ') AS reg_t FROM d),
p AS (SELECT *,
  (dob IS NULL OR dob_t IN ('', 'NULL')) AS dob_missing,
  CASE WHEN regexp_full_match(dob_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dob_t, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(dob_t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(dob_t, '%m/%d/%Y')::DATE END AS dob_p,
  (hhincome IS NULL OR inc_t IN ('', 'N/A')) AS inc_missing,
  CASE WHEN regexp_full_match(inc_t, '[0-9]{1,3}(,[0-9]{3})+|[0-9]+') THEN TRY_CAST(replace(inc_t, ',', '') AS INTEGER) END AS inc_p,
  (registration_date IS NULL OR reg_t IN ('', 'NULL')) AS reg_missing,
  CASE WHEN regexp_full_match(reg_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(reg_t, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(reg_t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(reg_t, '%m/%d/%Y')::DATE END AS reg_p
  FROM t),
r AS (SELECT *, CASE
  WHEN lower(rid) = 'record_id' THEN 'header'
  WHEN record_id IS NULL OR rid = '' THEN 'missing_id'
  WHEN NOT dob_missing AND dob_p IS NULL THEN 'bad_dob'
  WHEN NOT inc_missing AND inc_p IS NULL THEN 'bad_hhincome'
  WHEN NOT reg_missing AND reg_p IS NULL THEN 'bad_registration_date' END AS reason FROM p)"""

ACCEPTED_FEED_LINES_SQL = _TYPED_FEED_SQL + """
SELECT file_name, line_no, received_at, extracted_at, vendor, record_id, first_name, last_name, email, phone, zip, state,
       CASE WHEN dob_missing THEN NULL ELSE dob_p END AS dob, CASE WHEN inc_missing THEN NULL ELSE inc_p END AS hhincome,
       CASE WHEN reg_missing THEN NULL ELSE reg_p END AS registration_date, consent
FROM r WHERE reason IS NULL"""

FEED_REJECTIONS_SQL = _TYPED_FEED_SQL + """
SELECT vendor, reason, count(*) AS lines FROM r WHERE reason IS NOT NULL GROUP BY vendor, reason"""

DAILY_FEED_QUALITY_SQL = """
WITH q AS (
  SELECT time_bucket(INTERVAL 1 DAY, extracted_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, vendor,
    count(*) AS rows, count_if(email IS NULL OR trim(email, ' ') = '')::BIGINT AS missing_email,
    count_if(coalesce(phone = '0000000000', false))::BIGINT AS placeholder_phone,
    count_if(coalesce(lower(trim(record_id, ' ')) = 'record_id', false))::BIGINT AS header_lines,
    count_if(coalesce(dob = '1970-01-01', false))::BIGINT AS epoch_dob
  FROM vendor_feed GROUP BY 1, 2)
SELECT *, ((20000 * placeholder_phone + rows) // (2 * rows)) / 100.0 AS placeholder_phone_pct,
       ((20000 * placeholder_phone + rows) // (2 * rows)) / 100.0 > 10.0 AS flagged
FROM q"""
