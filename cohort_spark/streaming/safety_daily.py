"""Streaming daily counts of received and serious safety reports over all products.

The latest version of every report is Spark's keyed streaming state. A micro-batch appends the
reports that it changed, and readers count the latest version of each: a follow-up moves its
report from the old day to the new one, however late, and a repeated batch counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_spark.functions.columns import parse_ymd_compact
from cohort_spark.sources.tables import SCHEMAS


def latest_reports(reports: DataFrame) -> DataFrame:
    """(safetyreportid, version, day, serious) of every report's highest version."""
    row = F.struct(F.col("safetyreportversion").alias("version"), parse_ymd_compact(F.col("receivedate")).alias("day"),
                   F.coalesce(F.col("serious") == "1", F.lit(False)).alias("serious"))
    return reports.groupBy("safetyreportid").agg(F.max_by(row, "safetyreportversion").alias("row")).select("safetyreportid", "row.*")


def run_ae_daily_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Keep each report's latest version and append the reports that a micro-batch changed."""
    r = spark.readStream.schema(SCHEMAS["safety_reports"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    latest = latest_reports(r.parquet(landing_dir).select("safetyreportid", "safetyreportversion", "receivedate", "serious"))
    q = (latest.writeStream.outputMode("update").foreachBatch(lambda batch, _: batch.write.mode("append").parquet(table_dir))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def daily_counts(latest: DataFrame) -> DataFrame:
    """Reports and serious reports per day; reports without a readable date count nowhere."""
    return latest.where("day is not null").groupBy("day").agg(F.count(F.lit(1)).alias("total"), F.count_if("serious").alias("serious"))


def read_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """The day table as of the last finished micro-batch."""
    rows = spark.read.parquet(table_dir)
    latest = rows.groupBy("safetyreportid").agg(F.max_by(F.struct("day", "serious"), "version").alias("row")).select("row.*")
    return daily_counts(latest)
