import pytest

from listwash.plans import profiling as jobs
from tests.conftest import assert_same_rows

CASES = [
    (jobs.empty_rate, jobs.CONSUMER_EMPTY_RATES_SQL),
    (jobs.length_check, jobs.PHONE_LENGTH_CHECK_SQL),
    (jobs.regex_check, jobs.SIC_FORMAT_CHECK_SQL),
    (jobs.min_max, jobs.CONSUMER_MIN_MAX_SQL),
    (jobs.range_check, jobs.COORDINATE_RANGE_CHECK_SQL),
    (jobs.epoch_date_rate, jobs.EPOCH_BIRTH_DATE_RATE_SQL),
    (jobs.overflow_check, jobs.BUSINESS_OVERFLOW_CHECK_SQL),
    (jobs.placeholder_rate, jobs.PLACEHOLDER_RATE_SQL),
    (jobs.negative_check, jobs.NEGATIVE_VALUE_CHECK_SQL),
    (jobs.future_date_check, jobs.FUTURE_DATE_CHECK_SQL),
    (jobs.header_leak_check, jobs.HEADER_LEAK_CHECK_SQL),
    (jobs.value_distribution, jobs.TOP_VALUES_SQL),
    (jobs.freshness_profile, jobs.FRESHNESS_BANDS_SQL),
    (jobs.encoding_artifact_check, jobs.HEX_DEBRIS_CHECK_SQL),
    (jobs.domain_check, jobs.STATES_OUTSIDE_CODE_LIST_SQL),
    (jobs.table_inventory, jobs.TABLE_INVENTORY_SQL),
    (jobs.hot_join_values, jobs.HOT_JOIN_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_fill_rates_are_ordered(spark, sf001, duck):
    assert_same_rows(jobs.source_fill_rates(spark, sf001), duck, jobs.VENDOR_FILL_RATES_SQL, ordered=True)


def test_freshness_uses_utc_days_in_any_session_zone(spark, sf001, duck):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = jobs.freshness_profile(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = {r[0]: r[1:] for r in duck.execute(jobs.FRESHNESS_BANDS_SQL).fetchall()}
    assert {r.band: (r.rows, r.pct) for r in rows} == want
