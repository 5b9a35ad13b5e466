"""Person-level views over identity clusters: compliance conflicts and golden records.

A person may appear as several records. Do-not-contact duties apply to the person, so a
cluster holding both suppressed and contactable records is a compliance risk; and a single
best value per contact field gives one record to send to.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwash.functions.exprs import is_missing


def suppression_conflicts(records: DataFrame, clusters: DataFrame, compliant: Column, reachable: Column) -> DataFrame:
    """Clusters whose records disagree on compliance: some contactable, some suppressed.

    A record is contactable if it is ``compliant`` and ``reachable``, suppressed if it isn't compliant.

    ``records`` has ``record_id``; ``clusters`` maps record_id to cluster_id and
    cluster_size. Records are reduced to per-record counts before the join, so a record id
    repeated many times is one row by then.
    """
    per_record = records.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(compliant & reachable).alias("_ok"), F.count_if(~F.coalesce(compliant, F.lit(False))).alias("_stop")
    )
    joined = per_record.join(clusters, "record_id")
    out = joined.groupBy("cluster_id", "cluster_size").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_ok").cast("long").alias("contactable_rows"),
        F.sum("_stop").cast("long").alias("suppressed_rows"),
    )
    return out.filter((F.col("contactable_rows") > 0) & (F.col("suppressed_rows") > 0))


def golden_records(records: DataFrame, clusters: DataFrame, fields: Mapping[str, Column], freshness: str) -> DataFrame:
    """One row per cluster with, per field, the value of its freshest record that has one.

    ``fields`` maps output names to value expressions over ``records`` (NULL or '' means
    the record has no value). Freshness ties go to the larger value in binary order, so the
    result does not depend on row order. ``max_by`` is a combinable aggregate, so a large
    cluster is reduced on every task before the shuffle.
    """
    joined = records.join(clusters.select("record_id", "cluster_id"), "record_id")
    fresh = F.coalesce(F.unix_micros(F.col(freshness)), F.lit(-(2**62)))
    aggs = []
    for name, expr in fields.items():
        has = ~is_missing(expr)
        order = F.when(has, F.struct(fresh.alias("f"), expr.alias("v")))
        aggs.append(F.max_by(F.when(has, expr), order).alias(name))
    return joined.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("rows"), *aggs)
