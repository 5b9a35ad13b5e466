"""listwash: profile, clean, deduplicate, enrich and migrate large contact tables on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and plans
joins and aggregates for the cluster. Jobs that must write (cleaning runs, migrations,
feed ingestion) write a new version of a table and return the re-read result.
"""

__version__ = "0.1.0"
