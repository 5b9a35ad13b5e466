"""Tables written in numbered batches that can be recopied without deleting anything.

Each copy of a batch (an attempt) is appended under a new folder, and only after the write
has committed is an append-only marker file added that names the attempt. Readers take, for
every batch, the attempt named by its newest marker. Copying a batch again therefore
replaces it for every reader, a copy that dies half-way is never seen, and no file is ever
removed or overwritten. Layout under ``base``:

    data/<batch_col>=<i>/attempt=<id>/part-*.parquet
    _commits/<batch_col>=<i>/<nanoseconds>-<id>.json
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _list(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_batches(
    df: DataFrame, base: str, batches: Sequence[int], batch_col: str = "batch", info: Callable[[int], dict] = lambda batch: {}
) -> str:
    """Write one attempt of each of ``batches`` in one job and publish them; returns the attempt id.

    ``df`` carries ``batch_col``. The rows are appended under new ``attempt=<id>``
    folders (Spark's commit protocol makes them appear only when the job commits), then a
    marker per batch publishes the attempt. A batch without rows gets a marker and no folder.
    ``info`` gives what a batch's marker says besides; it is asked after the rows are written.
    """
    spark = df.sparkSession
    attempt = uuid.uuid4().hex
    staged = df.filter(F.col(batch_col).isin(list(batches))).withColumn("attempt", F.lit(attempt))
    staged.write.mode("append").partitionBy(batch_col, "attempt").parquet(os.path.join(base, "data"))
    for i in batches:
        marker = os.path.join(base, "_commits", f"{batch_col}={i}", f"{time.time_ns():020d}-{attempt}.json")
        fs, p = _fs(spark, marker)
        out = fs.create(p, False)
        out.write(bytearray(json.dumps({"batch": i, "attempt": attempt, **info(i)}).encode()))
        out.close()
    return attempt


def write_batch(df: DataFrame, base: str, batch: int, batch_col: str = "batch") -> str:
    """Write and publish one attempt of ``batch`` from ``df`` (which lacks ``batch_col``)."""
    return write_batches(df.withColumn(batch_col, F.lit(batch)), base, [batch], batch_col)


def discard(spark: SparkSession, base: str, batch: int, attempt: str, batch_col: str = "batch") -> None:
    """Remove a batch that the caller itself wrote in this run as ``attempt``, first for readers."""
    for folder in ("_commits", "data"):
        fs, p = _fs(spark, os.path.join(base, folder, f"{batch_col}={batch}"))
        if all(attempt in st.getPath().getName() for st in (fs.listStatus(p) if fs.exists(p) else [])):
            fs.delete(p, True)


def committed(spark: SparkSession, base: str, batch_col: str = "batch") -> dict[int, str]:
    """For every published batch, the folder of its newest attempt."""
    out: dict[int, str] = {}
    for d in _list(spark, os.path.join(base, "_commits")):
        if not d.startswith(f"{batch_col}="):
            continue
        markers = sorted(m for m in _list(spark, os.path.join(base, "_commits", d)) if m.endswith(".json"))
        if markers:
            attempt = markers[-1][:-5].split("-", 1)[1]
            out[int(d.split("=", 1)[1])] = os.path.join(base, "data", d, f"attempt={attempt}")
    return out


def markers(spark: SparkSession, base: str, schema: str, batch_col: str = "batch") -> dict[int, dict]:
    """What the newest marker of each published batch says, by the fields of ``schema``."""
    newest = {i: path.rsplit("attempt=", 1)[1] for i, path in committed(spark, base, batch_col).items()}
    if not newest:
        return {}
    files = spark.read.schema(f"batch int, attempt string, {schema}").option("recursiveFileLookup", "true").json(os.path.join(base, "_commits"))
    return {r.batch: r.asDict() for r in files.collect() if newest.get(r.batch) == r.attempt}


def read_batches(spark: SparkSession, base: str, batch_col: str = "batch") -> DataFrame | None:
    """The published attempts of all batches as one table with ``batch_col``; None if none."""
    paths = [p for _, p in sorted(committed(spark, base, batch_col).items()) if exists(spark, p)]
    if not paths:
        return None
    return spark.read.option("basePath", os.path.join(base, "data")).parquet(*paths).drop("attempt")
