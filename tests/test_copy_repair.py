import math

import pytest
from pyspark.sql import functions as F

from listwash.operators import copy_repair
from listwash.operators.migrate import MigrationError
from tests.conftest import assert_same_frames

COLUMNS = "id long, a string, b double, leaf int, copies int"
SOURCE = [(i, f"v{i}", float(i), 0, 0) for i in range(60)] + [(100, None, math.nan, 0, 0), (None, "no id", 1.0, 0, 0)]


def test_every_kind_of_fault_is_found_and_mended(spark):
    source = spark.createDataFrame(SOURCE, COLUMNS).repartition(4)
    rows = {r[0]: r for r in SOURCE}
    copy = [r for r in SOURCE if r[0] not in (3, 5)] + [rows[7]] * 2 + [rows[8], (200, "x", 0.0, 0, 0), (201, "x", 0.0, 0, 0), (201, "x", 0.0, 0, 0)]
    copy = [(9, "", math.nan, 0, 0) if r[0] == 9 else (100, "", math.nan, 0, 0) if r[0] == 100 else r for r in copy]
    mended, faults = copy_repair.repair_copy(source, spark.createDataFrame(copy, COLUMNS), "id")
    assert {tuple(r) for r in faults.collect()} == {
        (3, "missing", 0, None), (5, "missing", 0, None), (7, "repeated", 3, None), (8, "repeated", 2, None),
        (200, "foreign", 1, None), (201, "foreign", 2, None), (9, "altered", 1, "a,b"), (100, "altered", 1, "a"),
    }
    assert_same_frames(mended, source)


def test_a_sound_copy_has_no_faults_and_is_not_compared_row_by_row(spark):
    source = spark.createDataFrame(SOURCE, COLUMNS)
    assert copy_repair.differing_leaves(source, source.repartition(3), "id").count() == 0
    one = source.withColumn("a", F.when(F.col("id") == 4, "z").otherwise(F.col("a")))
    assert copy_repair.differing_leaves(source, one, "id").count() == 1
    mended, faults = copy_repair.repair_copy(source, source, "id")
    assert faults.count() == 0 and mended.count() == len(SOURCE)


def test_empty_tables(spark):
    source = spark.createDataFrame(SOURCE, COLUMNS)
    _, faults = copy_repair.repair_copy(source, source.limit(0), "id")
    assert {r.fault for r in faults.collect()} == {"missing"} and faults.count() == len(SOURCE)
    _, faults = copy_repair.repair_copy(source.limit(0), source, "id")
    assert {r.fault for r in faults.collect()} == {"foreign"} and faults.count() == len(SOURCE)


def test_a_source_with_repeated_keys_is_refused(spark):
    source = spark.createDataFrame(SOURCE, COLUMNS)
    with pytest.raises(MigrationError):
        copy_repair.repair_copy(source.unionByName(source.where("id = 1")), source, "id")
