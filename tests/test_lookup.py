import pytest
from pyspark.sql import functions as F

from listwash.plans import lookup as jobs
from tests.conftest import assert_same_rows

CASES = [
    (jobs.add_default_columns, jobs.DEFAULT_VERIFICATION_COLUMNS_SQL),
    (jobs.append_select, jobs.APPENDED_LOOKUP_ROWS_SQL),
    (jobs.build_lookup, jobs.LOOKUP_SQL),
    (jobs.verified_mail_server, jobs.MAIL_SERVER_SEGMENT_SQL),
    (jobs.verified_high_confidence, jobs.HIGH_CONFIDENCE_SEGMENT_SQL),
    (jobs.verified_premium, jobs.PREMIUM_SEGMENT_SQL),
    (jobs.verification_summary, jobs.VERIFICATION_COUNTS_SQL),
    (jobs.verified_lookup_update_run, jobs.UPDATED_CONTACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_update_run_publishes_views_and_keeps_unmatched_rows(spark, sf001):
    updated = jobs.verified_lookup_update_run(spark, sf001)
    for view in ["verified_mail_server", "verified_high_confidence", "verified_premium"]:
        assert spark.catalog.tableExists(view)
    src = spark.read.parquet(f"{sf001}/business_contacts.parquet")
    assert updated.count() == src.count()
    unmatched = updated.filter(F.col("verified_name") == "").filter(F.col("is_verified") == 0)
    assert unmatched.select(*src.columns).exceptAll(src).count() == 0


def test_lookup_update_plan_broadcasts_small_lookup(spark, sf001):
    from listwash.operators import lookup as V
    from listwash.sources.tables import read_table

    big = V.add_default_columns(read_table(spark, sf001, "business_contacts"), V.VERIFIED_COLUMNS)
    out = V.lookup_update(big, V.build_lookup(read_table(spark, sf001, "verified_domains")), "lookup_column", list(V.VERIFIED_COLUMNS))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_append_twice_doubles(spark, sf001):
    from listwash.operators import lookup as V
    from listwash.session import new_location
    from listwash.sources.tables import read_table

    target = new_location(spark, "append_twice")
    V.create_empty(spark, target, jobs.LOOKUP_SCHEMA)
    src = read_table(spark, sf001, "verified_domains")
    V.append_select(src, target, V.LOOKUP_MAPPING, jobs.LOOKUP_SCHEMA)
    V.append_select(src, target, V.LOOKUP_MAPPING, jobs.LOOKUP_SCHEMA)
    assert spark.read.parquet(target).count() == 2 * src.count()


def test_large_lookup_is_not_broadcast(spark, sf001):
    from listwash.operators import lookup as V
    from listwash.sources.tables import read_table

    big = V.add_default_columns(read_table(spark, sf001, "business_contacts"), V.VERIFIED_COLUMNS)
    lookup = V.build_lookup(read_table(spark, sf001, "verified_domains"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        out = V.lookup_update(big, lookup, "lookup_column", list(V.VERIFIED_COLUMNS))
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Broadcast" not in plan
        assert out.count() == big.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
