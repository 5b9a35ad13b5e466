from itertools import combinations

import pytest

from listwash.operators import key_sketches as K
from listwash.plans import duplicates as jobs
from listwash.sources.tables import read_table


def addresses(spark, folder):
    rows = {name: read_table(spark, folder, name).select(c).collect() for name, c in jobs.EMAIL_COLUMNS.items()}
    return {name: {r[0] for r in own if r[0]} for name, own in rows.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_small_tables_give_exact_overlaps(spark, folder, request):
    folder = request.getfixturevalue(folder)
    own = addresses(spark, folder)
    found = {(r.left_table, r.right_table): tuple(r[2:]) for r in jobs.email_overlap_estimates(spark, folder).collect()}
    shared = {(a, b): len(own[a] & own[b]) for a, b in combinations(sorted(own), 2)}
    assert found == {(a, b): (len(own[a]), len(own[b]), n, n, n) for (a, b), n in shared.items()}


def test_bounds_hold_the_exact_overlap(spark, sf001):
    exact = jobs.exact_overlap(spark, sf001).first().shared_addresses
    tables = {n: (read_table(spark, sf001, n), "email_address") for n in ("consumer_records", "consumer_supplemental")}
    row = K.estimated_overlaps(K.key_sketches(tables, lg_keys=8), lg_keys=8).first()
    assert row.shared_low <= exact <= row.shared_high and row.shared_low < row.shared_high


def test_tables_without_keys(spark):
    none = spark.createDataFrame([(None,), ("",)], "k string")
    rows = K.estimated_overlaps(K.key_sketches({"a": (none, "k"), "b": (none.limit(0), "k"), "c": (spark.range(5), "id")})).collect()
    assert {tuple(r) for r in rows} == {("a", "b", 0, 0, 0, 0, 0), ("a", "c", 0, 5, 0, 0, 0), ("b", "c", 0, 5, 0, 0, 0)}
