"""Tables where one key holds a third of all rows: results stay whole and exact."""

import datetime as dt

from pyspark.sql import functions as F

from listwash.functions import rules as R
from listwash.operators import clean, duplicates
from listwash.operators.enrich import match_rate, with_join_key
from listwash.operators.identity import connected_components, star_links


def _hot_table(spark, n=300):
    # Made-up contact rows: every third row shares record id 'HOT' and one email address.
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append(
            (
                "HOT" if hot else f"R{i}",
                "hot@example.com" if hot else f"u{i}@example.com",
                "5550000000" if hot else f"555{i:07d}",
                dt.datetime(2026, 1, 1) + dt.timedelta(days=i % 50),
                f"fn{i % 7}",
            )
        )
    rows.append((None, None, None, None, None))
    rows.append(("", "", "", None, ""))
    return spark.createDataFrame(rows, "record_id string, email_address string, phone_number string, last_verified_at timestamp, first_name string")


def test_deduplicate_with_hot_key(spark):
    df = _hot_table(spark)
    out = duplicates.deduplicate(df, "record_id", [F.col("last_verified_at").desc_nulls_last()])
    assert out.filter(F.col("record_id") == "HOT").count() == 1
    assert out.count() == 1 + 200 + 2
    winner = out.filter(F.col("record_id") == "HOT").first()
    assert winner.last_verified_at == df.filter(F.col("record_id") == "HOT").agg(F.max("last_verified_at")).first()[0]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_overlap_and_diff_with_hot_key(spark):
    a = _hot_table(spark)
    b = _hot_table(spark, 150)
    row = duplicates.exact_overlap(a, b, "email_address").first()
    assert row.join_pairs == 100 * 50 + 100 and row.shared_addresses == 101
    d = duplicates.version_diff(a, b, "phone_number").first()
    assert d.old_only_rows == 100 and d.new_only_rows == 0
    assert d.old_missing_key_rows == 2 and d.new_missing_key_rows == 2


def test_star_links_are_linear_in_group_size(spark):
    df = _hot_table(spark).withColumn("rid", F.concat(F.lit("x"), F.monotonically_increasing_id().cast("string")))
    edges = star_links(df, "rid", F.col("email_address"))
    assert edges.count() == 99


def test_placeholder_key_never_matches(spark):
    # Made-up names and ZIPs: fifty rows carry the all-zero ZIP placeholder on each side.
    t = spark.createDataFrame([("a", "b", "00000")] * 50 + [("a", "b", "12345")], "first_name string, last_name string, zip5 string")
    r = spark.createDataFrame([("A ", " B", "00000")] * 50 + [("a", "b", "12345")], "first_name string, last_name string, zip5 string")
    rows = {x.mode: x for x in match_rate(with_join_key(t, "first_name", "last_name", "zip5"), with_join_key(r, "first_name", "last_name", "zip5")).collect()}
    assert rows["records"].matched == 1 and rows["pairs"].matched == 1 and rows["pairs"].total == 51


def test_rules_on_missing_values(spark):
    # Made-up rows with a placeholder phone, a short numeric address, a stand-in county and
    # an impossible latitude.
    df = spark.createDataFrame([("0000000000", "12", "NA", 95.0, 10.0), (None, "Main", "x", 40.0, -70.0)], "phone string, address string, county string, latitude double, longitude double")
    rules = [R.clear_placeholders("phone", ["0000000000"]), R.clear_numeric_text("address", max_len=4), R.clear_null_tokens("county"), R.clear_bad_coordinates()]
    rows = R.apply_rules(df, rules).collect()
    assert (rows[0].phone, rows[0].address, rows[0].county, rows[0].latitude, rows[0].longitude) == ("", "", "", None, None)
    assert (rows[1].phone, rows[1].address, rows[1].county, rows[1].latitude) == (None, "Main", "x", 40.0)


def test_layout_splits_a_hot_layout_value(spark):
    from pyspark.sql import functions as F

    # Made-up rows: a third share one state and a missing key.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("CA")).otherwise(F.concat(F.lit("S"), (F.col("id") % 40).cast("string"))).alias("state"),
        F.when(F.col("id") % 3 == 0, F.lit(None).cast("long")).otherwise(F.col("id")).alias("join_key"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        laid = clean.ordered_layout(df.repartition(8), ["state", "join_key"])
        sizes = laid.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(r["count"] for r in sizes) < 1000
    assert sum(r["count"] for r in sizes) == 3000


def test_a_node_with_a_third_of_all_links_keeps_its_component(spark):
    hub = [(0, i) for i in range(1, 401)]
    chains = [(i, i + 1) for i in range(1000, 1800) if i % 5]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(hub + chains, "lo long, hi long")).collect()}
    assert found == {i: 0 for i in range(401)} | {i: 1001 + (i - 1001) // 5 * 5 for i in range(1001, 1801)}
