import pytest
from pyspark.sql import functions as F

from listwash.functions import rules as R
from listwash.operators import clean
from listwash.plans import cleaning as jobs
from listwash.session import new_location
from listwash.sources.tables import read_table
from tests.conftest import assert_same_rows

CASES = [
    (jobs.clear_placeholders, jobs.CLEARED_SENTINEL_PHONES_SQL),
    (jobs.null_epoch_dates, jobs.SUPPLEMENTAL_WITHOUT_EPOCH_DOB_SQL),
    (jobs.clear_header_leaks, jobs.CONSUMERS_WITHOUT_HEADER_LEAKS_SQL),
    (jobs.delete_rows, jobs.SUPPLEMENTAL_AFTER_DELETES_SQL),
    (jobs.clear_invalid_formats, jobs.BUSINESS_FORMATS_CLEARED_SQL),
    (jobs.clear_numeric_text, jobs.CONSUMERS_WITHOUT_NUMERIC_TEXT_SQL),
    (jobs.clear_null_tokens, jobs.CONSUMERS_WITHOUT_NULL_TOKENS_SQL),
    (jobs.clear_invalid_dates, jobs.CONSUMERS_WITHOUT_FUTURE_DATES_SQL),
    (jobs.clear_invalid_codes, jobs.SUPPLEMENTAL_CODES_CLEARED_SQL),
    (jobs.clear_numeric_outliers, jobs.NUMERIC_OUTLIERS_CLEARED_SQL),
    (jobs.clear_misplaced_values, jobs.MISPLACED_VALUES_CLEARED_SQL),
    (jobs.clear_bad_coordinates, jobs.CONSUMERS_WITH_VALID_COORDINATES_SQL),
    (jobs.standardize_demographics, jobs.STANDARD_DEMOGRAPHICS_SQL),
    (jobs.normalize_state_codes, jobs.STATE_CODES_NORMALIZED_SQL),
    (jobs.consumer_cleaning_run, jobs.CONSUMERS_CLEANED_SQL),
    (jobs.business_cleaning_run, jobs.BUSINESS_CLEANED_SQL),
    (jobs.enrichment_reference_cleaning, jobs.ENRICHMENT_REFERENCE_CLEANED_SQL),
    (jobs.layout_impact, jobs.LAYOUT_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_audit_reports_zero_remaining_and_matches_dry_run(spark, sf001):
    report = {r.rule: r for r in jobs.clean_with_audit(spark, sf001).collect()}
    assert list(report) == [r.name for r in R.business_audit_rules()]
    assert all(r.remaining_after == 0 and r.rows_before == r.rows_after for r in report.values())
    preview = jobs.dry_run(spark, sf001).collect()
    for row in preview:
        assert row.affected_rows == report[row.rule].affected_before
    by_rule = {}
    for row in preview:
        by_rule.setdefault(row.rule, []).append(row.row_id)
    for rule, ids in by_rule.items():
        assert len(ids) == min(3, report[rule].affected_before)


def test_cleaning_twice_changes_nothing(spark, sf001):
    once = jobs.consumer_cleaning_run(spark, sf001)
    twice = R.apply_rules(once, R.consumer_cleaning_rules())
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_rebuild_keeps_rows_and_adds_keys(spark, sf001):
    rebuilt = jobs.rebuild_table(spark, sf001)
    cleaned = jobs.consumer_cleaning_run(spark, sf001)
    assert rebuilt.count() == cleaned.count()
    assert rebuilt.drop("first_name_norm", "last_name_norm", "zip_norm", "join_key").exceptAll(cleaned).count() == 0


def test_format_rules_on_edge_values(spark):
    # Made-up values at the edges of each format.
    rows = [("https://\n", "a@b.c", "0123456789", "1234", "12345"), ("https://", "a@@b.c", "012345678\n", "123\n", " 12345")]
    df = spark.createDataFrame(rows, "profile_url string, email_address string, phone_number string, sic_code string, zip5 string")
    out = R.apply_rules(df, [R.clear_invalid_format(c, p) for c, p in jobs.FORMAT_RULES.items()]).collect()
    assert tuple(out[0]) == ("https://\n", "a@b.c", "0123456789", "1234", "12345")
    assert tuple(out[1]) == ("", "", "", "", "")


def test_audit_counts_equal_those_of_the_plain_tests(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        df = read_table(spark, folder, "business_contacts")
        report = {r.rule: r for r in jobs.clean_with_audit(spark, folder).collect()}
        for i, rule in enumerate(R.business_audit_rules()):
            reached = R.apply_rules(df, R.business_audit_rules()[:i])
            assert report[rule.name].affected_before == reached.filter(rule.test).count()
            assert report[rule.name].rows_before == df.count()


def test_audit_reads_the_source_once(spark):
    # The counter stands for a source whose reads can be counted.
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    source = spark.range(0, 5000, 1, 4).selectExpr("id", "string(id % 7) AS v").mapInArrow(counted, "id long, v string")
    rule = R.blank("sevens", "v", F.col("v") == "3")
    written, report = clean.clean_with_audit(spark, source, [rule], new_location(spark, "read_once"))
    assert reads.value == 5000 and written.filter("v = ''").count() == report.first().affected_before == 714
    rebuilt = clean.rebuild_table(spark, source, [rule], new_location(spark, "sorted"), ["v"], lambda df: df.withColumn("w", F.length("v")))
    assert rebuilt.columns == ["id", "v", "w"] and rebuilt.count() == 5000
    _, report = clean.clean_with_audit(spark, source, [rule], new_location(spark, "parts"), partition_by=["v"], layout=["id"])
    assert report.first().affected_before == 714


def test_deletion_reports_its_counts(spark, sf001):
    before = read_table(spark, sf001, "consumer_supplemental").count()
    kept, report = jobs.supplemental_deletion(spark, sf001)
    row = report.first()
    assert (row.rows_before, row.rows_after) == (before, kept.count()) and row.rows_deleted == before - row.rows_after > 0
    rows = spark.createDataFrame([(1, "x"), (2, None), (3, "y"), (3, "y")], "id int, v string")
    for df, want in ((rows, (4, 1, 3)), (rows.limit(0), (0, 0, 0))):
        left, report = clean.delete_rows(spark, df, F.col("v") == "x", new_location(spark, "deleted"))
        assert tuple(report.first()) == want and left.columns == ["id", "v"]
        again, report = clean.delete_rows(spark, left, F.col("v") == "x", new_location(spark, "deleted"))
        assert report.first().rows_deleted == 0 and again.count() == left.count()
