"""Continuous ingestion of spooled log files with Structured Streaming.

New files in a spool folder are picked up as they arrive. Progress (which files were taken,
and the state of running aggregates) lives in a checkpoint folder on shared storage, and the
file sink commits each batch through its own log, so stopping and restarting a job at any
point neither loses nor repeats a line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.events import action_counts, decoded_events


def stream_spool_directory(spark: SparkSession, path: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the text lines (``value``) of the files arriving in ``path``, oldest file
    first; partition folders (``name=value``) become columns. Without a limit, every file that
    has arrived goes into the next micro-batch."""
    reader = spark.readStream.format("text").option("latestFirst", False).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stamp_ingest_time(stream: DataFrame, out: str = "ingest_ts") -> DataFrame:
    """Adds the processing time of the micro-batch that takes each line; the body is unchanged."""
    return stream.withColumn(out, F.current_timestamp())


def _run(writer, every: str | None):
    """Drain what has arrived and stop (``every`` None), or keep running with a micro-batch
    every ``every`` (such as '1 minute') and return the running query."""
    if every is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=every).start()


def ingest_spool(spark: SparkSession, spool: str, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, every: str | None = None):
    """Appends every line that arrives in ``spool``, with its ingest time, to JSON-lines files
    in ``sink``. By default it takes what has arrived since the last run and stops; with
    ``every`` it keeps running and returns the streaming query."""
    lines = stamp_ingest_time(stream_spool_directory(spark, spool, max_files_per_trigger))
    writer = (lines.select("value", "ingest_ts").writeStream.format("json")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _run(writer, every)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """What the ingest job committed, as a table (the sink's log hides partial batches)."""
    return spark.read.schema("value string, ingest_ts timestamp").json(sink)


def _publish_to(table: str):
    """A sink for running results. After every batch the whole current result goes to a new folder under
    ``table``, named for the batch and a fresh attempt id, together with its number of rows, so nothing is ever
    overwritten; a replayed batch only adds another copy of the same result."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        counted = batch.persist()
        try:
            (counted.withColumn("rows", F.lit(counted.count())).write.mode("errorifexists")
             .parquet(f"{table}/batch={batch_id:012d}-{attempt}"))
        finally:
            counted.unpersist()

    return publish


def _keep_counting(counts: DataFrame, table: str, checkpoint: str, every: str | None):
    return _run(counts.writeStream.outputMode("complete").foreachBatch(_publish_to(table))
                .option("checkpointLocation", checkpoint), every)


def count_actions(spark: SparkSession, spool: str, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, every: str | None = None):
    """Keeps the running count of decoded events per action over everything that arrived in
    ``spool``. The counts are state in the checkpoint; ``read_counts`` reads them from ``table``."""
    events = decoded_events(stream_spool_directory(spark, spool, max_files_per_trigger))
    return _keep_counting(action_counts(events), table, checkpoint, every)


HOURLY_COUNTS = "hour_start timestamp, action string, n bigint"


def count_hours(spark: SparkSession, spool: str, table: str, checkpoint: str,
                max_files_per_trigger: int | None = None, every: str | None = None):
    """Keeps the number of events per UTC hour in which they happened and per action as written.

    An event counts in its own hour however late it arrives. A line that was delivered before, in any file or
    batch, is recognised by its digest, which stays in the checkpoint's state: 32 bytes for each event. That
    state has no time limit and outgrows memory on a long stream, so set
    ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider there. ``read_counts`` with
    ``HOURLY_COUNTS`` reads the result."""
    lines = stream_spool_directory(spark, spool, max_files_per_trigger)
    lines = lines.select("value", F.unhex(F.sha2("value", 256)).alias("line"))
    events = decoded_events(lines, keep=("line",)).where("timestamp_ms is not null and action is not null")
    hour = F.timestamp_millis(F.col("timestamp_ms") - F.pmod("timestamp_ms", F.lit(3_600_000)))
    counts = (events.select("line", hour.alias("hour_start"), "action").dropDuplicates(["line"])
              .groupBy("hour_start", "action").agg(F.count("*").alias("n")))
    return _keep_counting(counts, table, checkpoint, every)


def read_counts(spark: SparkSession, table: str, schema: str = "action string, n bigint") -> DataFrame:
    """The running counts last published: the rows of the newest complete batch folder. Batch folders
    appear as a ``batch`` column; one whose write broke off holds fewer rows than it says, or none, and is
    never picked."""
    from pyspark.errors import AnalysisException

    try:
        published = spark.read.schema(f"{schema}, rows bigint, batch string").parquet(table)
        latest = (published.groupBy("batch").agg(F.count("*").alias("held"), F.max("rows").alias("rows"))
                  .where("held = rows").agg(F.max("batch")).first()[0])
    except AnalysisException:
        latest = None
    if latest is None:
        return spark.createDataFrame([], schema)
    return published.where(F.col("batch") == latest).drop("rows", "batch")
