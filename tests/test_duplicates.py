import pytest
from pyspark.sql import functions as F

from listwash.functions.exprs import norm_text
from listwash.operators import duplicates as dup
from listwash.plans import duplicates as jobs
from listwash.sources.tables import read_table
from tests.conftest import assert_same_frames, assert_same_rows, duck_for

CASES = [
    (jobs.exact_duplicates, jobs.EXACT_DUPLICATE_IDS_SQL),
    (jobs.hash_sample, jobs.EMAIL_HASH_SAMPLE_SQL),
    (jobs.sampled_overlap, jobs.SAMPLED_EMAIL_OVERLAP_SQL),
    (jobs.exact_overlap, jobs.EXACT_EMAIL_OVERLAP_SQL),
    (jobs.version_diff, jobs.PHONE_VERSION_DIFF_SQL),
    (jobs.cross_table_deduplicate, jobs.MERGED_CONTACTS_SQL),
    (jobs.deduplicate, jobs.DEDUPLICATED_CONSUMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_top_keys_in_order(spark, sf001, duck):
    assert_same_rows(jobs.top_duplicate_keys(spark, sf001), duck, jobs.MOST_REPEATED_IDS_SQL, ordered=True)


def test_approx_within_two_percent(spark, sf001, duck):
    row = jobs.approx_duplicates(spark, sf001).first()
    exact = duck.execute("SELECT count(DISTINCT record_id), count(*), count_if(record_id IS NULL) FROM consumer_records").fetchone()
    assert abs(row.est_distinct - exact[0]) <= 0.02 * exact[0]
    assert row.total_rows == exact[1] and row.null_rows == exact[2]
    assert row.est_duplicates >= 0


def test_deduplicate_keeps_one_row_per_key(spark, sf001):
    out = jobs.deduplicate(spark, sf001)
    present = out.filter(F.col("record_id").isNotNull() & (F.col("record_id") != ""))
    assert present.count() == present.select("record_id").distinct().count()
    src = spark.read.parquet(f"{sf001}/consumer_records.parquet")
    assert present.select("record_id").distinct().count() == src.filter("record_id <> ''").select("record_id").distinct().count()


def test_merging_load_by_load_equals_one_merge(spark, sf001, duck, odd_dir):
    assert_same_rows(jobs.contact_merge_by_load(spark, sf001), duck, jobs.MERGED_LOADS_SQL)
    assert_same_rows(jobs.contact_merge_by_load(spark, odd_dir), duck_for(odd_dir), jobs.MERGED_LOADS_SQL)


def test_loads_in_any_order_give_the_same_survivors(spark, sf001):
    records = read_table(spark, sf001, "consumer_records")
    columns, email = ["record_id", "first_name"], norm_text("email_address")
    whole = dup.cross_table_deduplicate([("a", records)], email, columns, [])
    halves = [records.filter(F.crc32(F.col("record_id").cast("binary")) % 2 == k) for k in (1, 0)]
    merged = dup.cross_table_deduplicate([("a", halves[0])], email, columns, [])
    assert_same_frames(dup.merge_load(merged, ["a"], "a", halves[1], email, columns), whole)
    assert_same_frames(dup.merge_load(whole, ["a"], "a", records.limit(0), email, columns), whole)
