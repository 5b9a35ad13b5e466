import math

from pyspark.sql import functions as F

from listwash.operators.identity import connected_components
from listwash.plans import duplicates, enrichment, profiling
from listwash.sources.tables import read_table


def _components_by_brute_force(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_of_long_chain_and_star(spark):
    # A chain of 40 nodes (long diameter), a star, and a separate pair.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    star = [("s000", f"s{i:03d}") for i in range(1, 30)]
    pair = [("p1", "p2")]
    edges = chain + star + pair
    df = spark.createDataFrame(edges, "lo string, hi string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    nodes = {x for e in edges for x in e}
    assert got == _components_by_brute_force(edges, nodes)


def test_identity_clusters_match_union_find(spark, sf001):
    out = {r.record_id: (r.cluster_id, r.cluster_size) for r in duplicates.identity_clusters(spark, sf001).collect()}
    cr = read_table(spark, sf001, "consumer_records").collect()
    cs = read_table(spark, sf001, "consumer_supplemental").collect()
    nodes, edges, by_email, by_phone = set(), [], {}, {}
    for r in cr + cs:
        if r.record_id is None or r.record_id == "":
            continue
        nodes.add(r.record_id)
        e = (r.email_address or "").strip(" ").lower()
        if e not in ("", "none"):
            by_email.setdefault(e, []).append(r.record_id)
    for r in cr:
        p = r.phone_number
        if r.record_id and p and len(p) == 10 and p.isascii() and p.isdigit() and p not in ("0000000000", "2147483647"):
            by_phone.setdefault(p, []).append(r.record_id)
    for group in list(by_email.values()) + list(by_phone.values()):
        edges += [(group[0], x) for x in group[1:]]
    want = _components_by_brute_force(edges, nodes)
    sizes = {}
    for n, c in want.items():
        sizes[c] = sizes.get(c, 0) + 1
    assert set(out) == nodes
    assert all(out[n] == (want[n], sizes[want[n]]) for n in nodes)


def test_profile_table_rows_and_types(spark, sf001, duck):
    prof = profiling.profile_table(spark, sf001)
    rows = {(r.table_name, r.column_name, r.check): r.value for r in prof.collect()}
    n = duck.execute("SELECT count(*) FROM consumer_records").fetchone()[0]
    assert rows[("consumer_records", "record_id", "rows")] == n
    assert rows[("consumer_records", "phone_number", "all_zero")] == duck.execute(
        "SELECT count_if(regexp_full_match(phone_number, '0+')) FROM consumer_records").fetchone()[0]
    assert rows[("business_contacts", "employee_count", "int_overflow")] == duck.execute(
        "SELECT count_if(employee_count IN (2147483647, -2147483648)) FROM business_contacts").fetchone()[0]
    assert rows[("consumer_records", "last_verified_at", "epoch")] == duck.execute(
        "SELECT count_if(last_verified_at = TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM consumer_records").fetchone()[0]
    assert ("consumer_records", "latitude", "min") in rows and ("consumer_records", "city", "header_leak") in rows
    assert ("consumer_records", "city", "min") not in rows


def test_dead_columns_finds_constant_and_empty(spark, sf001):
    dead = {(r.table_name, r.column_name): r.reason for r in profiling.dead_columns(spark, sf001).collect()}
    assert dead[("consumer_records", "main_interest")] == "empty"
    assert dead[("consumer_records", "loaded_at")] == "constant"
    assert dead[("consumer_supplemental", "sourced_at")] == "placeholder"


def test_dead_columns_on_empty_table(spark):
    from listwash.operators.profile import dead_columns

    empty = spark.createDataFrame([], "a string, b int")
    assert {(r.column_name, r.reason) for r in dead_columns(empty).collect()} == {("a", "empty"), ("b", "empty")}


def test_issue_scorecard(spark, sf001, duck):
    got = {r.issue: r for r in profiling.issue_scorecard(spark, sf001).collect()}
    assert got["phone_missing"].tables_checked == 4
    assert got["dob_epoch"].tables_checked == 3
    assert got["coordinates_invalid"].tables_checked == 4
    want = sum(
        duck.execute(f"SELECT count_if(zip5 = '00000') FROM {t}").fetchone()[0]
        for t in ["consumer_records", "consumer_supplemental", "phone_listings", "enrichment_profiles", "business_contacts"]
    )
    assert got["zip_placeholder"].rows_affected == want


def test_column_cardinality_within_five_percent(spark, sf001, duck):
    for r in profiling.column_cardinality(spark, sf001).collect():
        exact = duck.execute(f"SELECT count(DISTINCT {r.column_name}::VARCHAR), count({r.column_name}) FROM consumer_records").fetchone()
        assert r.non_null_rows == exact[1]
        if exact[0] < 100:
            assert r.approx_distinct == exact[0], r.column_name
        else:
            assert abs(r.approx_distinct - exact[0]) <= 0.05 * exact[0], r.column_name


def test_join_keys_keep_part_boundaries(spark):
    from listwash.operators.enrich import with_join_key

    df = spark.createDataFrame([("ab", "c", "12345"), ("a", "bc", "12345"), (" AB ", "C", "12345 "), ("x", "y", "00000"), ("", "y", "1")], "f string, l string, z string")
    keys = [r.join_key for r in with_join_key(df, "f", "l", "z").collect()]
    assert keys[0] != keys[1] and keys[0] == keys[2] and keys[3] is None and keys[4] is None


def test_build_join_key_rows(spark, sf001):
    out = enrichment.build_join_key(spark, sf001)
    n = read_table(spark, sf001, "phone_listings").count() + read_table(spark, sf001, "enrichment_profiles").count()
    assert out.count() == n


def test_match_rate_leaders(spark, sf001, duck):
    rows = {r.target: r for r in enrichment.match_rate_leaders(spark, sf001).collect()}
    assert set(rows) == set(enrichment.LEADER_TARGETS)
    by_state = {r.state: r for r in enrichment.match_rate_by_group(spark, sf001).collect() if r.state}
    lead = rows["phone_listings"]
    best = sorted(by_state.values(), key=lambda r: (-r.match_rate_pct, r.state))[0]
    worst = sorted(by_state.values(), key=lambda r: (r.match_rate_pct, r.state))[0]
    assert (lead.best_state, lead.best_pct) == (best.state, best.match_rate_pct)
    assert (lead.worst_state, lead.worst_pct) == (worst.state, worst.match_rate_pct)
    assert lead.states_counted == len(by_state)
    mean = sum(round(r.match_rate_pct * 100) for r in by_state.values()) / len(by_state)
    assert lead.mean_state_pct == math.floor(mean + 0.5) / 100


def test_identity_clusters_on_odd_rows(spark, odd_dir):
    test_identity_clusters_match_union_find(spark, odd_dir)


def test_column_cardinality_on_odd_rows(spark, odd_dir):
    from tests.conftest import duck_for

    test_column_cardinality_within_five_percent(spark, odd_dir, duck_for(odd_dir))


def test_scorecard_matches_reference_sql(spark, sf001, duck):
    from tests.conftest import assert_same_rows

    assert_same_rows(profiling.issue_scorecard(spark, sf001), duck, profiling.ISSUE_SCORECARD_SQL)


def test_profile_and_dead_columns_match_reference_sql(spark, sf001, duck, odd_dir):
    from tests.conftest import assert_same_rows, duck_for

    assert_same_rows(profiling.profile_table(spark, sf001), duck, profiling.FULL_PROFILE_SQL)
    assert_same_rows(profiling.dead_columns(spark, sf001), duck, profiling.DEAD_COLUMNS_SQL)
    assert_same_rows(profiling.dead_columns(spark, odd_dir), duck_for(odd_dir), profiling.DEAD_COLUMNS_SQL)
