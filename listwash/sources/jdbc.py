"""Partitioned reads of tables kept in a relational database, for the same profiling.

Spark reads the table with ``num_partitions`` parallel range queries on ``partition_col``.
The bounds come from one ``min``/``max`` query pushed to the database, so the ranges cover
the whole table; rows outside them would still be read by the first and last partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, properties: dict[str, str] | None = None) -> dict[str, str]:
    opts = {"url": url, "dbtable": table}
    opts.update(properties or {})
    return opts


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_col: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of a numeric ``partition_col``."""
    base = jdbc_options(url, table, properties)
    bounds = (
        spark.read.format("jdbc")
        .options(**{**base, "dbtable": f"(SELECT MIN({partition_col}) AS lo, MAX({partition_col}) AS hi FROM {table}) b"})
        .load()
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.format("jdbc").options(**base).load()
    return (
        spark.read.format("jdbc")
        .options(**base)
        .option("partitionColumn", partition_col)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"]))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
        .load()
    )
