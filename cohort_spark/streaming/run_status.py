"""Run and import status notifications: terminal-outcome monitoring, the per-sample
tracking table and its change feed.

The tracking table is Spark's keyed streaming state: one row per sample, its latest event.
Every micro-batch appends the rows that it changed, and readers take the latest row of each
sample, so a repeated batch or a late event changes nothing. The change feed appends every
event; readers put them in order, so a late event gets its place by its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_spark.operators.cumulative import binned_lag
from cohort_spark.sources.tables import SCHEMAS

TERMINAL = ["COMPLETED", "FAILED", "CANCELLED"]
EVENT_COLUMNS = ["event_id", "sample_id", "job_kind", "job_id", "status", "event_time", "received_at"]


def _events(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    r = spark.readStream.schema(SCHEMAS["run_events"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landing_dir)


def run_terminal_events(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Append finished outcomes (completed, failed, cancelled) to the monitoring sink, each
    event once. There is no watermark: an event may land however late, so the stream's state
    keeps the ids of all finished events."""
    ev = _events(spark, landing_dir, max_files_per_trigger).where(F.col("status").isin(TERMINAL))
    q = (ev.dropDuplicates(["event_id"]).select(*EVENT_COLUMNS).writeStream.format("parquet")
         .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


def stage_of(job_kind: Column, status: Column) -> Column:
    return F.concat(job_kind, F.lit(":"), status)


def latest_stage(events: DataFrame) -> DataFrame:
    """Current row per sample: the event with the greatest (event_time, event_id)."""
    row = F.struct(stage_of(F.col("job_kind"), F.col("status")).alias("processing_stage"), "job_id", "event_time", F.col("event_id").alias("last_event_id"))
    return events.groupBy("sample_id").agg(F.max_by(row, F.struct("event_time", "event_id")).alias("row")).select("sample_id", "row.*")


def run_sample_stage_upsert(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Merge each micro-batch into the latest row per sample and append the rows that changed."""
    latest = latest_stage(_events(spark, landing_dir, max_files_per_trigger).select(*EVENT_COLUMNS))
    q = (latest.writeStream.outputMode("update").foreachBatch(lambda batch, _: batch.write.mode("append").parquet(table_dir))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def read_tracking(spark: SparkSession, table_dir: str, stage: str | None = None) -> DataFrame:
    """The tracking table; with ``stage`` only samples at that stage."""
    rows = spark.read.parquet(table_dir)
    columns = ["processing_stage", "job_id", "event_time", "last_event_id"]
    latest = rows.groupBy("sample_id").agg(F.max_by(F.struct(*columns), F.struct("event_time", "last_event_id")).alias("row")).select("sample_id", "row.*")
    return latest.where(F.col("processing_stage") == stage) if stage else latest


def stage_changes(events: DataFrame) -> DataFrame:
    """Distinct events with the previous stage of their sample.

    The previous event is found per (sample, day) plus a per-day hand-over, so a busy
    sample's history is never sorted in one task."""
    d = events.dropDuplicates(["event_id"]).withColumn("new_stage", stage_of(F.col("job_kind"), F.col("status")))
    day = F.floor(F.unix_seconds("event_time") / 86400).cast("long")
    d = binned_lag(d, ["sample_id"], ["event_time", "event_id"], "new_stage", day, "old_stage")
    return d.select("sample_id", "event_id", "event_time", "old_stage", "new_stage")


def run_sample_stage_changes(spark: SparkSession, landing_dir: str, feed_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Append each micro-batch's events to the change feed, each file exactly once."""
    q = (_events(spark, landing_dir, max_files_per_trigger).select(*EVENT_COLUMNS).writeStream.format("parquet").option("path", feed_dir)
         .option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


def read_changes(spark: SparkSession, feed_dir: str, sample: str | None = None) -> DataFrame:
    """Every stage change so far; with ``sample`` only those of one sample."""
    events = spark.read.parquet(feed_dir)
    return stage_changes(events.where(F.col("sample_id") == sample) if sample else events)
