"""Physical-plan properties the jobs rely on at scale: pruning, pushdown, no needless shuffles."""

import re

from listwash.operators.enrich import KEY_PARTS, reference_key_counts, with_join_key
from listwash.plans import cleaning, enrichment, profiling
from listwash.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(plan: str) -> list[set[str]]:
    return [{f.split(":")[0] for f in m.split(",")} for m in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]


def test_profiling_reads_only_the_checked_columns(spark, sf001):
    cols = _read_columns(_plan(profiling.length_check(spark, sf001)))
    assert cols == [{"phone_number"}]
    cols = _read_columns(_plan(profiling.overflow_check(spark, sf001)))
    assert cols == [{"annual_revenue", "employee_count"}]


def test_match_rate_reads_only_key_columns(spark, sf001):
    parts = {"first_name", "last_name", "zip5"}
    counts = {"join_key", "_m", *KEY_PARTS}  # of the stored reference keys
    assert all(cols == parts or cols <= counts for cols in _read_columns(_plan(enrichment.match_rate(spark, sf001))))
    reference = with_join_key(read_table(spark, sf001, "enrichment_profiles"), "first_name", "last_name", "zip5")
    assert _read_columns(_plan(reference_key_counts(reference))) == [parts]


def test_cleaning_is_a_single_narrow_stage(spark, sf001):
    for job in [cleaning.clear_null_tokens, cleaning.clear_bad_coordinates, cleaning.clear_invalid_formats]:
        plan = _plan(job(spark, sf001))
        assert "Exchange" not in plan and ("WholeStageCodegen" in plan or "*(1)" in plan)
