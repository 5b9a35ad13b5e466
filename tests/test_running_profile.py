import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from listwash.operators import running_profile as P
from listwash.plans import profiling as jobs
from listwash.session import new_location
from listwash.sources.tables import read_table


def exact(values, text):
    """(missing, distinct, extremes) of a column held in memory."""
    numbers = [float(v) for v in values if isinstance(v, (int, float)) and not math.isnan(v)]
    distinct = {("NaN" if isinstance(v, float) and math.isnan(v) else v) for v in values if v is not None}
    missing = sum(v is None or (text and v == "") for v in values)
    return missing, len(distinct), min(numbers, default=None), max(numbers, default=None)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_each_load_extends_the_profile_of_all_before(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = read_table(spark, folder, "business_contacts").collect()
    found = {(r.loaded_at, r.column_name): r for r in jobs.incremental_profile_run(spark, folder).collect()}
    loads = sorted({r.loaded_at for r in rows})
    assert len(found) == len(loads) * len(rows[0])
    for at in loads:
        own, so_far = [r for r in rows if r.loaded_at == at], [r for r in rows if r.loaded_at <= at]
        for c in rows[0].asDict():
            text = isinstance(next((r[c] for r in rows if r[c] is not None), None), str)
            got, (missing, distinct, low, high) = found[at, c], exact([r[c] for r in so_far], text)
            assert (got.load_rows, got.total_rows, got.total_missing) == (len(own), len(so_far), missing)
            assert got.load_missing == exact([r[c] for r in own], text)[0]
            assert abs(got.approx_distinct - distinct) <= max(1, 0.05 * distinct), c
            assert (got.min_value, got.max_value) == (low, high)


def test_only_new_loads_are_read_and_a_repeated_load_counts_once(spark):
    base = new_location(spark, "profile_twice")
    rows = spark.range(1000).select("id", (F.col("id") / 10).alias("tenth"), F.lit("").alias("empty"))
    for load in (1, 2, 2):
        P.add_load(rows.where(F.col("id") % 2 == load - 1), base, load)
    last = {r.column_name: r for r in P.growing_profile(P.stored_loads(spark, base)).where("load = 2").collect()}
    assert last["id"].total_rows == 1000 and last["id"].load_rows == 500 and last["empty"].total_missing == 1000
    assert last["tenth"].median_value == pytest.approx(50, abs=2) and last["tenth"].high_value == pytest.approx(99, abs=2)
    assert last["empty"].approx_distinct == 1 and last["empty"].median_value is None


def test_a_known_base_spares_old_loads(spark, sf001, tmp_path):
    contacts = read_table(spark, sf001, "business_contacts")
    first = contacts.agg(F.min("loaded_at")).first()[0]
    base, folder = new_location(spark, "profile_base"), str(tmp_path)
    contacts.where(F.col("loaded_at") == first).write.parquet(f"{folder}/business_contacts.parquet")
    jobs.incremental_profile_run(spark, folder, base)
    contacts.where(F.col("loaded_at") > first).write.mode("append").parquet(f"{folder}/business_contacts.parquet")
    grown = jobs.incremental_profile_run(spark, folder, base).drop("approx_distinct").collect()
    assert sorted(grown, key=str) == sorted(jobs.incremental_profile_run(spark, sf001).drop("approx_distinct").collect(), key=str)


def test_a_table_without_rows(spark, sf001, tmp_path):
    read_table(spark, sf001, "business_contacts").limit(0).write.parquet(f"{tmp_path}/business_contacts.parquet")
    assert jobs.incremental_profile_run(spark, str(tmp_path)).collect() == []
    assert {r.rows for r in P.profile_rows(spark.createDataFrame([(dt.date(2026, 1, 1), None)], "d date, x array<int>")).collect()} == {1}
