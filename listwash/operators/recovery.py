"""Replace placeholder values by the one value that other rows of the same key agree on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwash.session import stored


def known_values(rows: DataFrame) -> DataFrame:
    """The smallest and largest ``value`` of each ``key``; they are equal if the key has just one.

    Rows without a key or a value don't count. Both come from one partial aggregate, so a very
    common key reaches its task as one row per scan task.
    """
    filled = rows.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    return filled.groupBy("key").agg(F.min("value").alias("least"), F.max("value").alias("largest"))


def look_up(df: DataFrame, key: Column, values: DataFrame, needed: Column) -> DataFrame:
    """``df`` with the columns of ``values``, NULL where nothing is found.

    Only rows that are ``needed`` and have a key are looked up. The others get a key of their own
    (a number after a space, which no trimmed key begins with), so they don't meet in one task.
    ``values`` holds one row per ``key``. It should be a stored table: Spark then broadcasts it if
    it is small, and else splits hot keys.
    """
    own = F.concat(F.lit(" "), F.monotonically_increasing_id().cast("string"))
    keyed = df.withColumn("_key", F.coalesce(F.when(needed, key), own))
    return keyed.join(values.withColumnRenamed("key", "_key"), "_key", "left").drop("_key")


def recover(df: DataFrame, column: str, real: Column, key: Column, known: DataFrame, origin: str) -> DataFrame:
    """``df`` with ``column`` filled from :func:`known_values` where it isn't ``real``.

    ``origin`` tells how: 'own' (it was real), 'recovered' (its key has one known value),
    'conflict' (several) or 'unknown' (none, or no key). The last two leave NULL.
    """
    real = F.coalesce(real, F.lit(False))
    marked = look_up(df.withColumn(origin, real), key, stored(known, "known_values"), ~F.col(origin))
    one = F.col("least") == F.col("largest")
    return marked.withColumns({
        column: F.when(F.col(origin), F.col(column)).when(one, F.col("least")),
        origin: F.when(F.col(origin), "own").when(F.col("least").isNull(), "unknown").when(one, "recovered").otherwise("conflict"),
    }).drop("least", "largest")
