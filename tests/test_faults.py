"""Cases that once lost rows or failed, on small made-up tables."""

import os

import pytest
from pyspark.sql import functions as F

from listwash.functions.exprs import round_half_up_ratio
from listwash.operators import enrich as E
from listwash.operators import migrate as M
from listwash.operators.lookup import lookup_update
from listwash.plans import feed
from listwash.session import new_location
from listwash.sources.tables import read_table
from tests.conftest import assert_same_frames


def test_stream_reads_a_folder_of_files_and_goes_on_after_a_stop(spark, sf001):
    folder = new_location(spark, "feed_in_parts")
    lines = read_table(spark, sf001, "vendor_feed")
    target = os.path.join(folder, "vendor_feed.parquet")
    lines.filter("line_no % 2 = 0").repartition(3).write.parquet(target)
    assert_same_frames(feed.consumer_feed_stream_ingest(spark, folder), feed.consumer_feed_ingest(spark, folder))
    lines.filter("line_no % 2 = 1 or line_no % 10 = 0").repartition(2).write.mode("append").parquet(target)
    resumed = feed.consumer_feed_stream_ingest(spark, folder)
    assert_same_frames(resumed, feed.consumer_feed_ingest(spark, folder))
    assert feed.ingest_quality_monitor(spark, folder).count() > 0


def test_a_target_without_rows_has_a_line(spark):
    people = E.with_join_key(spark.createDataFrame([("a", "b", "12345", "TX")], "f string, l string, z string, state string"), "f", "l", "z")
    rows = {r.target: r for r in E.match_rate_leaders({"full": people, "none": people.limit(0)}, people).collect()}
    assert rows["full"].pooled_pct == 100 and rows["none"].pooled_pct is None and rows["none"].states_counted == 0


def test_ratio_of_very_large_counts(spark):
    product = F.lit(7_000_000_000).cast("decimal(19,0)") * F.lit(700_000_000_000)
    assert spark.range(1).select(round_half_up_ratio(product, F.lit(700_000_000_000))).first()[0] == 7_000_000_000


def test_a_copy_in_other_batches_is_not_resumed(spark):
    target = new_location(spark, "copy")
    source = spark.range(50).withColumn("name", F.lit("x"))
    M.migrate_table(spark, source, target, "id", 4)
    with pytest.raises(ValueError):
        M.migrate_table(spark, source, target, "id", 8)


def test_lookup_keeps_rows_of_a_common_key(spark):
    big = spark.range(3000).select(F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("k"), F.lit("old").alias("v"))
    lookup = spark.createDataFrame([("hot", "new")], "lookup_key string, v string")
    assert {r.v: r["count"] for r in lookup_update(big, lookup, "k", ["v"]).groupBy("v").count().collect()} == {"new": 2000, "old": 1000}
