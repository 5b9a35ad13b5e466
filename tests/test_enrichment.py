import pytest

from listwash.plans import enrichment as jobs
from tests.conftest import assert_same_rows

CASES = [
    (jobs.match_rate, jobs.PHONE_MATCH_RATE_SQL),
    (jobs.join_contamination, jobs.PHONE_JOIN_CONTAMINATION_SQL),
    (jobs.enrichment_yield, jobs.ENRICHMENT_YIELD_SQL),
    (jobs.match_rate_cleaning_gain, jobs.CLEANING_GAIN_SQL),
    (jobs.enrichment_run, jobs.ENRICHED_LISTINGS_SQL),
    (jobs.match_rate_leaders, jobs.MATCH_RATE_LEADERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_state_rates_in_order(spark, sf001, duck):
    assert_same_rows(jobs.match_rate_by_group(spark, sf001), duck, jobs.STATE_MATCH_RATES_SQL, ordered=True)


def test_pilot_filter_restricts_the_target(spark, sf001):
    from pyspark.sql import functions as F

    from listwash.operators import enrich as E
    from listwash.sources.tables import read_table

    t = E.with_join_key(read_table(spark, sf001, "phone_listings"), "first_name", "last_name", "zip5")
    r = E.with_join_key(read_table(spark, sf001, "enrichment_profiles"), "first_name", "last_name", "zip5")
    all_pairs = E.enrich(t, r, ["listing_id", "state"], ["profile_id"])
    state = all_pairs.groupBy("state").count().orderBy(F.desc("count")).first().state
    pilot = E.enrich(t, r, ["listing_id", "state"], ["profile_id"], where=F.col("state") == state)
    assert pilot.count() == all_pairs.filter(F.col("state") == state).count() > 0
