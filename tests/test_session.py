import os

from listwash.session import SHUFFLE_CLEANUP, new_location, shared_dir, shuffles_removed, stable_location, stored


def test_locations_live_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = new_location(spark, "t"), new_location(spark, "t")
    assert a != b and a.startswith(os.path.join(base, "listwash", "t"))
    assert stable_location(spark, "t", "x") == os.path.join(base, "listwash", "t", "x")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_stored_tables_leave_the_session_as_it_was(spark):
    df = spark.range(100).repartition(3, "id")
    assert stored(df, "t").count() == df.count() == 100
    assert spark.conf.get(SHUFFLE_CLEANUP, None) is None
    spark.conf.set(SHUFFLE_CLEANUP, "false")
    with shuffles_removed(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
    spark.conf.unset(SHUFFLE_CLEANUP)
