"""Streaming jobs. Each reads the event log as a file stream, runs with a
checkpoint location so that a stopped job resumes from its saved progress, and
writes its result so that replaying a micro-batch changes nothing.

Runs use ``availableNow`` triggers: everything present is processed in
micro-batches, then the query stops; scheduling the next run is left to the
caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions import truncate_to_hour
from funnelkit.operators.eventlog import funnel_aggregates, funnel_stages
from funnelkit.operators.staging import stage_events
from funnelkit.schemas import STATUS_EVENTS
from funnelkit.sources.tables import TableStore


def read_event_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The raw status-event files under ``source_dir`` as a stream, with the
    declared schema; files are taken oldest first, ``files_per_batch`` at a time."""
    return (
        spark.readStream.schema(STATUS_EVENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def funnel_refresh_stream(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Keep a stored funnel current from the event stream.

    The funnel row is a set of mergeable aggregates (first and last times,
    counts, and latest-row values chosen by ``max_by`` over the event order
    key), so a streaming aggregation keeps each application's aggregation
    buffer in the state store and, per micro-batch, emits exactly the
    applications the batch touched, equal to recomputing them from every event
    received so far. Each batch's updated rows are stored as a change of the
    funnel; a replayed batch emits the same rows, so it
    changes nothing. Applications are chosen by arrival, so late events are
    never missed. Returns the stored funnel after the run."""
    spark = stream.sparkSession
    store = TableStore(spark, root)
    table = store.table("application_funnel_stages")
    updates = (
        stage_events(stream)
        .where(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(*funnel_aggregates())
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        if table.exists():
            table.upsert("application_id", batch)
        else:
            table.write(batch)

    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = table.read()
    if out is None:
        return funnel_stages(stage_events(spark.createDataFrame([], STATUS_EVENTS)))
    return out


def status_count_stream(stream: DataFrame, output_dir: str, checkpoint: str) -> DataFrame:
    """Hourly counts of distinct events per status, however late an event
    arrives. Replays are dropped by a streaming deduplication on ``event_id``
    (state kept across batches); the per-(hour, status) counts are a streaming
    aggregation whose complete result is rewritten each batch. Returns the
    final counts."""
    spark = stream.sparkSession
    events = (
        stage_events(stream)
        .where(F.col("status").isNotNull() & F.col("status_at").isNotNull())
        .dropDuplicates(["event_id"])
    )
    counts = events.groupBy(truncate_to_hour("status_at").alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("events")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch_id={batch_id:010d}")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_complete_counts(spark, output_dir)


def latest_complete_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The counts written by the newest micro-batch (each holds the complete
    result so far)."""
    written = spark.read.parquet(output_dir)
    newest = written.agg(F.max("batch_id")).scalar()
    return written.where(F.col("batch_id") == newest).select(
        "window_start",
        F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
        "status",
        F.col("events").cast("long"),
    )


def dedup_event_stream(stream: DataFrame, output_dir: str, checkpoint: str) -> DataFrame:
    """Append each event id once, with its raw columns, the first time it
    arrives; later copies in the same or later batches are dropped by the
    streaming deduplication state. The Parquet sink commits each batch with the
    checkpoint, so a restart neither loses nor repeats an event. Returns the
    deduplicated log."""
    spark = stream.sparkSession
    query = (
        stream.dropDuplicates(["event_id"])
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(STATUS_EVENTS).parquet(output_dir)
