from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listwash.functions import rules as R
from listwash.functions.exprs import hash_bucket, pct
from listwash.plans import cleaning
from listwash.sources.tables import read_table


def _half_up_pct(x: int, n: int):
    if n == 0:
        return None
    q = Fraction(100 * x, n) * 100
    return float((q + Fraction(1, 2)).__floor__()) / 100


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**12)), min_size=1, max_size=50))
def test_pct_rounds_half_up_exactly(spark, pairs):
    df = spark.createDataFrame([(x, n) for x, n in pairs], "x long, n long")
    got = [r[0] for r in df.select(pct("x", "n")).collect()]
    assert got == [_half_up_pct(x, n) for x, n in pairs]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.text(max_size=8), st.integers(-(10**6), 10**6).map(str)), min_size=1, max_size=80),
    st.integers(1, 40),
)
def test_batches_cover_every_row_once(spark, keys, n):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select("k", hash_bucket("k", n).alias("b")).collect()
    assert len(rows) == len(keys)
    seen = {}
    for r in rows:
        assert 0 <= r.b < n
        assert seen.setdefault(r.k, r.b) == r.b
    assert sum(df.filter(hash_bucket("k", n) == i).count() for i in range(n)) == len(keys)


def test_every_cleaning_run_is_idempotent(spark, sf001):
    for job, rules in [
        (cleaning.business_cleaning_run, R.business_cleaning_rules()),
        (cleaning.enrichment_reference_cleaning, R.enrichment_reference_rules()),
    ]:
        once = job(spark, sf001)
        assert once.agg(*[F.count_if(r.hit()) for r in rules]).first() == tuple([0] * len(rules))
        twice = R.apply_rules(once, rules)
        assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_updates_keep_rows_and_other_columns(spark, sf001):
    src = read_table(spark, sf001, "business_contacts")
    out = cleaning.business_cleaning_run(spark, sf001)
    assert out.count() == src.count()
    touched = {r.column for r in R.business_cleaning_rules()}
    same = [c for c in src.columns if c not in touched]
    assert sorted(map(tuple, out.select(*same).collect()), key=str) == sorted(map(tuple, src.select(*same).collect()), key=str)
