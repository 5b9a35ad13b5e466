import pytest
from pyspark.sql import functions as F

from listwash.operators import migrate as M
from listwash.plans import migration as jobs
from listwash.session import new_location
from listwash.sources.batches import write_batches
from listwash.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_batches_cover_every_row_once_and_are_balanced(spark, sf001):
    b = jobs.hash_batch(spark, sf001)
    src = read_table(spark, sf001, "business_contacts")
    assert b.count() == src.count() == b.select("row_id").distinct().count()
    counts = [r["count"] for r in b.groupBy("batch").count().collect()]
    assert len(counts) == 10 and min(counts) >= 0.08 * src.count() and max(counts) <= 0.12 * src.count()


def test_equal_keys_share_a_batch_across_types(spark):
    df = spark.createDataFrame([(7, 7)], "a int, b long")
    row = df.select(M.hash_bucket("a", 10).alias("x"), M.hash_bucket("b", 10).alias("y")).first()
    assert row.x == row.y


def test_modulo_balance_matches_reference_sql(spark, sf001, duck):
    out = jobs.batch_balance(spark, sf001).filter(F.col("method") == "modulo")
    assert_same_rows(out, duck, jobs.MODULO_BATCH_ROWS_SQL)
    hashed = jobs.batch_balance(spark, sf001).filter(F.col("method") == "hash")
    assert hashed.agg(F.sum("rows")).first()[0] == read_table(spark, sf001, "business_contacts").count()


def test_migration_resumes_and_recopies_without_doubling(spark, sf001):
    src = read_table(spark, sf001, "business_contacts")
    target = new_location(spark, "migration_resume")
    assert M.migrate_table(spark, src, target, "row_id", 10, batches=[0, 1, 2]) == [0, 1, 2]
    assert sorted(M.completed_batches(spark, target, 10)) == [0, 1, 2]
    assert M.migrate_table(spark, src, target, "row_id", 10) == [3, 4, 5, 6, 7, 8, 9]
    M.migrate_table(spark, src, target, "row_id", 10, batches=[4])
    assert M.migrate_table(spark, src, target, "row_id", 10) == []
    copy = M.read_migrated(spark, target)
    verdict = M.validate_migration(src, copy.drop("batch"), "row_id").first()
    assert verdict.passed and verdict.target_rows == src.count()


def test_validation_fails_on_altered_dropped_or_doubled_rows(spark, sf001):
    src = read_table(spark, sf001, "business_contacts")
    altered = src.withColumn("company_name", F.when(F.col("row_id") == src.first().row_id, F.lit("changed")).otherwise(F.col("company_name")))
    assert not M.validate_migration(src, altered, "row_id").first().passed
    assert not M.validate_migration(src, src.limit(src.count() - 1), "row_id").first().passed
    assert not M.validate_migration(src, src.unionByName(src.limit(1)), "row_id").first().passed
    assert M.validate_migration(src, src, "row_id").first().passed


def test_migration_run_and_reconcile(spark, sf001):
    out = jobs.table_migration_run(spark, sf001)
    src = read_table(spark, sf001, "business_contacts")
    assert out.drop("batch").exceptAll(src).count() == 0 and src.exceptAll(out.drop("batch")).count() == 0
    sides = {r.side: r.rows for r in jobs.reconcile_counts(spark, sf001).collect()}
    assert sides == {"source": src.count(), "target": src.count()}
    assert jobs.validate_migration(spark, sf001).first().passed


def test_grouped_batches_copy_in_fewer_jobs(spark, sf001):
    src = read_table(spark, sf001, "business_contacts")
    target = new_location(spark, "migration_grouped")
    assert M.migrate_table(spark, src, target, "row_id", 10, batches=[0, 1, 2, 3], batches_per_job=4) == [0, 1, 2, 3]
    assert M.migrate_table(spark, src, target, "row_id", 10, batches_per_job=10) == [4, 5, 6, 7, 8, 9]
    M.migrate_table(spark, src, target, "row_id", 10, batches=[2, 7], batches_per_job=2)
    copy = M.read_migrated(spark, target)
    assert M.validate_migration(src, copy.drop("batch"), "row_id").first().passed
    by_batch = {r.batch: r["count"] for r in copy.groupBy("batch").count().collect()}
    assert by_batch == {r.batch: r["count"] for r in M.with_batch(src, "row_id", 10).groupBy("batch").count().collect()}


def test_verdict_and_counts_match_reference_sql(spark, sf001, duck):
    assert_same_rows(jobs.validate_migration(spark, sf001), duck, jobs.COPY_VERDICT_SQL)
    assert_same_rows(jobs.reconcile_counts(spark, sf001), duck, jobs.COPY_COUNTS_SQL)


def test_one_altered_value_leads_to_one_batch_copied_again(spark, sf001):
    src = read_table(spark, sf001, "business_contacts")
    target = new_location(spark, "migration_altered")
    assert M.migrate_and_check(spark, src, target, "row_id", 10) == []
    changed = src.filter("industry <> ''").first().row_id
    batch = src.filter(F.col("row_id") == changed).select(M.hash_bucket("row_id", 10)).first()[0]
    # A copy that went wrong in one value, but was published with the sums of its source.
    sums = M.completed_batches(spark, target, 10)[batch]
    bad = src.withColumn("industry", F.when(F.col("row_id") == changed, F.lit("wrong")).otherwise(F.col("industry")))
    write_batches(M.with_batch(bad, "row_id", 10), target, [batch], info=lambda i: {"of": 10} | dict(zip(("rows", "sum_a", "sum_b"), sums)))
    assert M.differing_batches(spark, target, src.columns, 10) == [batch]
    assert M.migrate_and_check(spark, src, target, "row_id", 10) == [batch]
    assert M.validate_migration(src, M.read_migrated(spark, target).drop("batch"), "row_id").first().passed


def test_a_fresh_copy_reads_the_source_once(spark):
    # The counter stands for a source whose reads can be counted.
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    source = spark.range(0, 3000, 1, 4).selectExpr("id", "double(id) / 7 AS v").mapInArrow(counted, "id long, v double")
    target = new_location(spark, "migration_once")
    assert M.migrate_and_check(spark, source, target, "id", 10) == [] and reads.value == 3000
    assert M.migrate_and_check(spark, source, target, "id", 10) == [] and reads.value == 3000
    twice = new_location(spark, "migration_repeated")
    with pytest.raises(M.MigrationError):
        M.migrate_and_check(spark, source.unionByName(source.limit(1)), twice, "id", 10)
