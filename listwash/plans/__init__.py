"""Ready-to-run jobs over a folder of contact tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and
returns a DataFrame (jobs that write return their re-read output). Reference SQL beside a
job states the same result for DuckDB over the same tables, registered as views under their
table names; the tests compare the two.
"""
