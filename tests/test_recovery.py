"""Recovered values, merged feeds and vendor overlap, on the test tables and on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from listwash.operators import duplicates as D
from listwash.operators.merge import merge_feed
from listwash.operators.recovery import known_values, recover


def test_recover_takes_only_a_value_that_all_agree_on(spark):
    rows = spark.createDataFrame(
        [(1, "a", "x"), (2, "a", "?"), (3, "b", "x"), (4, "b", "y"), (5, "b", "?"), (6, "c", "?"), (7, None, None)], "id int, k string, v string"
    )
    known = known_values(rows.filter("v != '?'").select(F.col("k").alias("key"), F.col("v").alias("value")))
    got = {r.id: (r.v, r.origin) for r in recover(rows, "v", F.col("v") != "?", F.col("k"), known, "origin").collect()}
    assert got == {
        1: ("x", "own"), 2: ("x", "recovered"), 3: ("x", "own"), 4: ("y", "own"), 5: (None, "conflict"), 6: (None, "unknown"), 7: (None, "unknown"),
    }


def test_a_value_counts_in_each_pair_of_its_holders(spark):
    rows = spark.createDataFrame([("b", "1"), ("a", "1"), ("c", "1"), ("a", "1"), ("a", "2"), ("c", "2"), ("c", None)], "g string, v string")
    got = {(r.a, r.b): r.n for r in D.shared_by_group(rows, "g", {"n": F.col("v")}).collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 2, ("b", "c"): 1}


def test_merging_a_feed_twice_changes_nothing_more(spark):
    columns = "record_id string, source string, first_name string, last_name string, email_address string, phone_number string, zip5 string, state string"
    contacts = spark.createDataFrame(  # made-up people
        [("1", "s", "A", "B", "A@x.org ", "5550100001", "1", "TX"), ("2", "s", "C", "D", None, None, "1", "TX")], columns
    )
    day = dt.datetime(2026, 3, 1)
    lines = spark.createDataFrame(
        [
            ("f", 1, day, "v", "9", "a", "b", "a@x.org", "5550100009", "1", "TX", "N"),
            ("f", 2, day, "v", "9", "a", "b", "a@x.org", "5550100002", "1", "TX", "Y"),
            ("f", 3, day, "v", "8", "e", "f", "new@x.org", "", "1", "TX", None),
            ("f", 4, day, "v", " record_id", "e", "f", "head@x.org", "", "1", "TX", None),
        ],
        "file_name string, line_no int, received_at timestamp, vendor string, record_id string, first_name string, last_name string, "
        "email string, phone string, zip string, state string, consent string",
    )
    once = merge_feed(contacts, lines)
    got = sorted((r.record_id, r.phone_number, r.consent, r.change) for r in once.fillna("none").collect())
    assert got == [("1", "5550100002", "Y", "updated"), ("2", "none", "none", "kept"), ("8", "", "none", "added")]
    assert {r.change for r in merge_feed(once, lines).collect()} == {"kept"}
