import re

from pyspark.sql import functions as F

from listwash.plans import duplicates, persons, profiling
from listwash.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_phone_overlap_matches_reference_sql(spark, sf001, duck):
    assert_same_rows(duplicates.phone_overlap(spark, sf001), duck, duplicates.SHARED_USABLE_PHONES_SQL)


def test_vendor_issue_rates_match_reference_sql(spark, sf001, duck):
    assert_same_rows(profiling.vendor_issue_rates(spark, sf001), duck, profiling.VENDOR_ISSUE_RATES_SQL)


def test_vendor_load_issue_rates_match_reference_sql(spark, sf001, duck, odd_dir):
    from tests.conftest import duck_for

    assert_same_rows(profiling.vendor_load_issue_rates(spark, sf001), duck, profiling.VENDOR_LOAD_ISSUE_RATES_SQL)
    assert_same_rows(profiling.vendor_load_issue_rates(spark, odd_dir), duck_for(odd_dir), profiling.VENDOR_LOAD_ISSUE_RATES_SQL)


def test_suppression_conflicts_by_brute_force(spark, sf001):
    clusters = {r.record_id: (r.cluster_id, r.cluster_size) for r in duplicates.identity_clusters(spark, sf001).collect()}
    per = {}
    for r in read_table(spark, sf001, "consumer_records").collect():
        if not r.record_id:
            continue
        cid = clusters[r.record_id][0]
        ok = r.donotcall == "False" and r.dnc == ""
        phone = re.fullmatch("[0-9]{10}", r.phone_number or "") and r.phone_number not in ("0000000000", "2147483647")
        rows, good, stop = per.get(cid, (0, 0, 0))
        per[cid] = (rows + 1, good + bool(ok and phone), stop + (not ok))
    want = {c: v for c, v in per.items() if v[1] and v[2]}
    got = {r.cluster_id: (r.rows, r.contactable_rows, r.suppressed_rows) for r in persons.suppression_conflicts(spark, sf001).collect()}
    assert got == want


def test_cluster_survivors_by_brute_force(spark, sf001):
    clusters = {r.record_id: r.cluster_id for r in duplicates.identity_clusters(spark, sf001).collect()}
    best = {}
    for r in [r for t in ("consumer_records", "consumer_supplemental") for r in read_table(spark, sf001, t).collect()]:
        if r.record_id not in clusters:
            continue
        cid = clusters[r.record_id]
        fresh = r.last_verified_at.timestamp() if r.last_verified_at else float("-inf")
        v = (r.last_name or "").strip(" ")
        if v and not re.fullmatch("[0-9]+", v) and v.lower() not in ("-", "na", "null", "last_name"):
            cur = best.get(cid)
            if cur is None or (fresh, v) > cur:
                best[cid] = (fresh, v)
    got = {r.cluster_id: r.last_name for r in persons.cluster_survivors(spark, sf001).collect()}
    assert set(got) == set(clusters.values())
    assert {c: v for c, (_, v) in best.items()} == {c: v for c, v in got.items() if v is not None}
