"""Streaming ingestion and quality monitoring of the vendor landing feed.

Ingestion keeps its progress (source offsets and deduplication state) in a checkpoint
folder on shared storage. Typed lines go to Spark's own file sink, which logs the files of each
micro-batch and compacts that log: a batch replayed after a failure adds nothing, so a stop and
restart at any point neither loses nor doubles a line. Repeated deliveries are dropped with a
state-store deduplication on (file_name, line_no) that is kept for the life of the stream,
because copies may arrive days apart or on both sides of a restart.

The monitor aggregates by UTC day of extraction without a watermark: a line counts in its
own day however late it arrives. Its state is one row per (day, vendor), which stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from listwash.sources.batches import committed, discard, exists, write_batch
from listwash.sources.feed import LINE_KEY, TYPED_COLUMNS, quality_by_day, split_lines, typed_with_reason
from listwash.sources.tables import SCHEMAS

BATCH_DIR = "batch_id"
REASON = "reject_reason"


def read_feed_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """The feed folder ``source`` as a stream, read with the declared feed schema."""
    reader = spark.readStream.schema(SCHEMAS["vendor_feed"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def start_ingest(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingestion query: deduplicate and type the lines, and append them to ``target``.

    The table is partitioned by the reason of rejection, which accepted lines lack, so reading
    either kind skips the files of the other.
    """
    typed = typed_with_reason(stream.dropDuplicates(LINE_KEY))
    writer = typed.writeStream.format("parquet").partitionBy(REASON).option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read_lines(spark: SparkSession, target: str) -> DataFrame:
    """Everything the ingestion wrote; empty if no line has come yet."""
    schema = T.StructType([*typed_schema().fields, T.StructField(REASON, T.StringType())])
    return spark.read.schema(schema).parquet(target) if exists(spark, target) else spark.createDataFrame([], schema)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The typed consumer table written by the ingestion stream."""
    return split_lines(_read_lines(spark, target))[0]


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The lines that the ingestion stream rejected, with the reason."""
    return split_lines(_read_lines(spark, target))[1]


def typed_schema() -> T.StructType:
    """Schema of the typed consumer table."""
    base = {f.name: f for f in SCHEMAS["vendor_feed"].fields}
    typed = {"dob": T.DateType(), "hhincome": T.IntegerType(), "registration_date": T.DateType()}
    return T.StructType([T.StructField(c, typed.get(c, base[c].dataType)) for c in TYPED_COLUMNS])


def start_monitor(stream: DataFrame, target: str, checkpoint: str, threshold: float = 10.0, available_now: bool = True) -> StreamingQuery:
    """Start the quality monitor; each micro-batch writes the complete per-day table.

    Only the last two tables of a run stay.
    """

    written: list[tuple[int, str]] = []

    def write(df: DataFrame, batch_id: int) -> None:
        written.append((batch_id, write_batch(df, target, batch_id, BATCH_DIR)))
        if len(written) > 2:  # each table replaces the one before, which someone may still read
            discard(df.sparkSession, target, *written.pop(0), BATCH_DIR)

    writer = (
        quality_by_day(stream, threshold)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monitor(spark: SparkSession, target: str) -> DataFrame:
    """The latest complete monitor table; empty if no line has come yet."""
    published = committed(spark, target, BATCH_DIR)
    if not published or not exists(spark, published[max(published)]):  # a table without rows has no folder
        return quality_by_day(spark.createDataFrame([], SCHEMAS["vendor_feed"]))
    return spark.read.parquet(published[max(published)])
