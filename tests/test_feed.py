import os

from pyspark.sql import functions as F

from listwash.plans import feed as jobs
from listwash.session import new_location
from listwash.sources import feed
from listwash.sources.tables import read_table
from listwash.streaming import feed_stream as S
from tests.conftest import assert_same_frames, duck_for

BATCH_QUALITY_SQL = """
SELECT time_bucket(INTERVAL 1 DAY, extracted_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, vendor,
  count(*) AS rows, count_if(email IS NULL OR trim(email, ' ') = '')::BIGINT AS missing_email,
  count_if(coalesce(phone = '0000000000', false))::BIGINT AS placeholder_phone,
  count_if(coalesce(lower(trim(record_id, ' ')) = 'record_id', false))::BIGINT AS header_lines,
  count_if(coalesce(dob = '1970-01-01', false))::BIGINT AS epoch_dob
FROM vendor_feed GROUP BY 1, 2"""


def test_ingest_rejects_and_types(spark):
    # Feed lines made up for the test: a header, a missing id, an impossible date,
    # a grouped income, a US date, a too-large income and a repeated delivery.
    rows = [
        ("f1", 1, "record_id", "dob", "hhincome", "registration_date"),
        ("f1", 2, "  ", "1990-01-01", "", ""),
        ("f1", 3, "A1", "1990-02-31", "", ""),
        ("f1", 4, "A2", "02/29/2020", "52,000", "NULL"),
        ("f1", 5, "A3", "NULL", "N/A", "2026-13-01"),
        ("f1", 6, "A4", "", "99999999999", ""),
        ("f1", 7, "A5", " 1970-01-01 ", "1,234,567", "2026-05-31"),
        ("f1", 7, "A5", " 1970-01-01 ", "1,234,567", "2026-05-31"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, record_id string, dob string, hhincome string, registration_date string")
    for c in feed.TEXT_COLUMNS + ["consent"]:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("timestamp" if c.endswith("_at") else "string"))
    accepted, rejected = feed.ingest_feed(df)
    got = {r.line_no: r.reason for r in rejected.collect()}
    assert got == {1: "header", 2: "missing_id", 3: "bad_dob", 5: "bad_registration_date", 6: "bad_hhincome"}
    acc = {r.line_no: r for r in accepted.collect()}
    assert sorted(acc) == [4, 7]
    assert str(acc[4].dob) == "2020-02-29" and acc[4].hhincome == 52000 and acc[4].registration_date is None
    assert str(acc[7].dob) == "1970-01-01" and acc[7].hhincome == 1234567


def test_stream_equals_batch_across_restarts(spark, sf001, tmp_path):
    src = read_table(spark, sf001, "vendor_feed")
    landing = str(tmp_path / "landing")
    # Split the feed into files by day received, and deliver some lines again in a later
    # file, so copies arrive on both sides of a restart.
    staged = src.withColumn("_day", F.to_date("received_at"))
    days = sorted(r._day for r in staged.select("_day").distinct().collect())
    for i, d in enumerate(days):
        part = staged.filter(F.col("_day") == d).drop("_day")
        if i > 0:
            part = part.unionByName(staged.filter(F.col("_day") == days[i - 1]).limit(3).drop("_day"))
        part.write.parquet(os.path.join(landing, f"part_{i:04d}"))
    base = new_location(spark, "stream_restart_test")
    target, ckpt = (os.path.join(base, x) for x in ["lines", "_checkpoint"])
    half = len(days) // 2
    # First run: only the first half of the files exist.
    first_half = os.path.join(str(tmp_path), "feed_in")
    os.makedirs(first_half)
    for i in range(half):
        os.rename(os.path.join(landing, f"part_{i:04d}"), os.path.join(first_half, f"part_{i:04d}"))
    S.start_ingest(S.read_feed_stream(spark, first_half + "/*", files_per_trigger=2), target, ckpt).awaitTermination()
    for i in range(half, len(days)):
        os.rename(os.path.join(landing, f"part_{i:04d}"), os.path.join(first_half, f"part_{i:04d}"))
    S.start_ingest(S.read_feed_stream(spark, first_half + "/*", files_per_trigger=3), target, ckpt).awaitTermination()
    streamed = S.read_ingested(spark, target)
    accepted, rejected = feed.ingest_feed(src)
    assert_same_frames(streamed, accepted)
    assert_same_frames(S.read_quarantine(spark, target), rejected)


def test_monitor_matches_reference_sql(spark, sf001, duck):
    from tests.conftest import assert_same_rows

    assert_same_rows(jobs.ingest_quality_monitor(spark, sf001), duck, jobs.DAILY_FEED_QUALITY_SQL)


def test_monitor_equals_batch_totals(spark, sf001):
    monitored = jobs.ingest_quality_monitor(spark, sf001)
    con = duck_for(sf001)
    want = {(r[0].replace(tzinfo=None), r[1]): r[2:] for r in con.execute(BATCH_QUALITY_SQL).fetchall()}
    got = {(r.window_start, r.vendor): (r.rows, r.missing_email, r.placeholder_phone, r.header_lines, r.epoch_dob) for r in monitored.collect()}
    assert got == want
    for r in monitored.collect():
        assert r.flagged == (r.placeholder_phone_pct is not None and r.placeholder_phone_pct > 10.0)


def test_rejection_summary_counts_each_line_once(spark, sf001):
    summary = jobs.feed_rejection_summary(spark, sf001)
    total = summary.agg(F.sum("lines")).first()[0]
    accepted = jobs.consumer_feed_ingest(spark, sf001).count()
    distinct_lines = read_table(spark, sf001, "vendor_feed").select(*feed.LINE_KEY).distinct().count()
    assert total + accepted == distinct_lines


def test_ingest_matches_reference_sql(spark, sf001, duck, odd_dir):
    from tests.conftest import assert_same_rows

    assert_same_rows(jobs.consumer_feed_ingest(spark, sf001), duck, jobs.ACCEPTED_FEED_LINES_SQL)
    assert_same_rows(jobs.feed_rejection_summary(spark, sf001), duck, jobs.FEED_REJECTIONS_SQL)
    odd = duck_for(odd_dir)
    assert_same_rows(jobs.consumer_feed_ingest(spark, odd_dir), odd, jobs.ACCEPTED_FEED_LINES_SQL)
    assert_same_rows(jobs.feed_rejection_summary(spark, odd_dir), odd, jobs.FEED_REJECTIONS_SQL)


def test_an_empty_feed_gives_empty_tables(spark, sf001, tmp_path):
    read_table(spark, sf001, "vendor_feed").limit(0).write.parquet(f"{tmp_path}/vendor_feed.parquet")
    monitored, ingested = jobs.ingest_quality_monitor(spark, str(tmp_path)), jobs.consumer_feed_stream_ingest(spark, str(tmp_path))
    assert monitored.collect() == [] and ingested.collect() == []
    assert monitored.dtypes == jobs.ingest_quality_monitor(spark, sf001).dtypes
    assert ingested.columns == jobs.consumer_feed_ingest(spark, sf001).columns
    os.makedirs(f"{tmp_path}/nothing/vendor_feed.parquet")
    assert jobs.ingest_quality_monitor(spark, f"{tmp_path}/nothing").collect() == []


def test_monitor_keeps_few_tables_of_many_batches(spark, sf001, tmp_path):
    feed_lines = read_table(spark, sf001, "vendor_feed")
    feed_lines.repartition(7).write.parquet(str(tmp_path / "feed"))
    base = new_location(spark, "monitor_batches")
    stream = S.read_feed_stream(spark, str(tmp_path / "feed"), files_per_trigger=1)
    S.start_monitor(stream, f"{base}/quality", f"{base}/_checkpoint").awaitTermination()
    for folder in ("_commits", "data"):
        assert sorted(d for d in os.listdir(f"{base}/quality/{folder}") if d.startswith("batch_id=")) == ["batch_id=5", "batch_id=6"]
    assert_same_frames(S.read_monitor(spark, f"{base}/quality"), feed.quality_by_day(feed_lines))
