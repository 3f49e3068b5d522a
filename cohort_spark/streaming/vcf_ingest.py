"""Incremental parse of landed annotated VCF files into the parsed consequence table.

Landed files are text (``.vcf`` or ``.vcf.gz``, decompressed by the reader) below a
landing folder whose sub-folder ``file_name=<name>`` carries each file's original name.
The file source tracks processed files in the checkpoint, so only new files are read.
Each micro-batch holds whole files: lines are numbered, parsed with the batch parser and
appended under ``batch_id=<id>``; a replayed batch overwrites its own folder, and files
already present under other batch ids are skipped, so every row lands once.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_spark import fs

from cohort_spark.plans.vcf import vcf_csq_parse_lines
from cohort_spark.sources.vcf_text import number_lines, with_split_columns


def _write_batch(spark: SparkSession, target_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        rows = with_split_columns(batch).persist()
        try:
            lines = number_lines(rows)
            parsed = vcf_csq_parse_lines(lines)
            if any(n.startswith("batch_id=") for n in fs.list_names(spark, target_dir)):
                done = spark.read.parquet(target_dir).where(F.col("batch_id") != batch_id).select("file_name").distinct()
                parsed = parsed.join(done, "file_name", "left_anti")
            parsed.write.mode("overwrite").parquet(posixpath.join(target_dir, f"batch_id={batch_id}"))
        finally:
            rows.unpersist()

    return run


def run_vcf_ingest(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 1 << 30) -> None:
    """Process every landed file not processed before, then stop (AvailableNow).

    A micro-batch takes files of up to ``max_bytes_per_trigger``, so that many small files need few
    batches; ``max_files_per_trigger`` limits their number instead."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    stream = reader.schema("value string, file_name string").load(landing_dir).select(
        "value", "file_name", "_metadata"
    )
    q = (stream.writeStream.foreachBatch(_write_batch(spark, target_dir))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def read_parsed(spark: SparkSession, target_dir: str) -> DataFrame:
    """The parsed table (batch folders merged)."""
    return spark.read.parquet(target_dir).drop("batch_id")
