"""Session settings and the shared folder where jobs write their tables.

Jobs write new table versions, checkpoints and stream progress under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real cluster), so an
executor or driver restart finds them again. Only a local session without that setting
gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from runtime sizes,
# splits skewed join partitions and coalesces small shuffle partitions; UTC keeps every
# timestamp comparison about the same instant.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Sizing for large clusters: start shuffles with many partitions and let adaptive execution
# coalesce them to about 256 MB each; read files in splits of the same size.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
}


#: Removes the shuffle files of a query when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "listwash", cluster: bool = False, **conf: str) -> SparkSession:
    """A session with the recommended settings (plus cluster sizing); explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}), **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this application's tables and checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new scratch
    folder, which is also registered as the checkpoint folder; a cluster session without
    it is an error, since a machine-local folder would be lost with its machine.
    """
    base = _configured_checkpoint_dir(spark)
    if base is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running listwash jobs")
        base = tempfile.mkdtemp(prefix="listwash-")
        spark.sparkContext.setCheckpointDir(base)
        spark.sparkContext._conf.set("spark.checkpoint.dir", base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_location(spark: SparkSession, *parts: str) -> str:
    """A fresh, unused folder under the shared folder, e.g. for one version of a table."""
    return os.path.join(shared_dir(spark), "listwash", *parts, uuid.uuid4().hex)


def stable_location(spark: SparkSession, *parts: str) -> str:
    """A named folder under the shared folder that later runs find again (resumable jobs)."""
    return os.path.join(shared_dir(spark), "listwash", *parts)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries in this block leave no shuffle files behind, unless the session says otherwise."""
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    It is computed once and safe from lost executors, and Spark sees its true size: joins with
    it are broadcast only if it is small, and else split at keys with very many rows. What was
    shuffled for it is removed at once, so long jobs need disk for one step at a time.
    """
    path = new_location(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a large table that only the block needs: its new folder is removed at the end."""
    spark = df.sparkSession
    path = new_location(spark, name)
    try:
        with shuffles_removed(spark):
            df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
