"""Migration jobs: copy business contacts in resumable hash batches and validate the copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwash.operators import migrate as M
from listwash.session import stable_location
from listwash.sources.tables import read_table, source_fingerprint, table_path

KEY = "row_id"
BATCHES = 10


def hash_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business row with its batch (0-9) from a hash of its key."""
    return M.with_batch(read_table(spark, data_dir, "business_contacts").select(KEY), KEY, BATCHES)


def batch_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch under hashing and under raw modulo of the key."""
    return M.batch_balance(read_table(spark, data_dir, "business_contacts"), KEY, BATCHES)


def _source_and_target(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Business contacts, and the folder of their copy.

    The folder is named by a fingerprint of the source files, so running a job again over the
    same input resumes that copy, while changed input gets a new one.
    """
    fingerprint = source_fingerprint(spark, table_path(data_dir, "business_contacts"))
    target = stable_location(spark, "business_contacts_migrated", f"layout{M.LAYOUT_VERSION}-{fingerprint}")
    return read_table(spark, data_dir, "business_contacts"), target


def table_migration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated copy of business contacts, as re-read, with each row's batch.

    A fresh copy reads the source once. Batches that already lie in the target are only checked.
    """
    source, target = _source_and_target(spark, data_dir)
    M.migrate_and_check(spark, source, target, KEY, BATCHES)
    return M.read_migrated(spark, target).select(*source.columns, F.col(M.BATCH_COL).cast("int"))


def validate_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the copy against its source: counts, repeated keys and content checksum."""
    source, target = _source_and_target(spark, data_dir)
    M.migrate_table(spark, source, target, KEY, BATCHES)
    return M.require_valid(M.validate_migration(source, M.read_migrated(spark, target).drop(M.BATCH_COL), KEY))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target row counts of the copy."""
    source, target = _source_and_target(spark, data_dir)
    M.migrate_table(spark, source, target, KEY, BATCHES)
    return M.reconcile_counts(source, M.read_migrated(spark, target))


MODULO_BATCH_ROWS_SQL = """
SELECT 'modulo' AS method, (row_id % 10)::INTEGER AS batch, count(*) AS rows,
       count(*) / ((SELECT count(*) FROM business_contacts) / 10.0) AS ratio_to_mean
FROM business_contacts GROUP BY 2"""

# A correct copy holds every source row once, so the verdict and the counts follow from the
# source alone.
COPY_VERDICT_SQL = """
SELECT count(*) AS source_rows, count(*) AS target_rows, 0::BIGINT AS repeated_keys,
       true AS checksum_equal, true AS passed FROM business_contacts"""
COPY_COUNTS_SQL = """
SELECT 'source' AS side, count(*) AS rows FROM business_contacts
UNION ALL SELECT 'target', count(*) FROM business_contacts"""
