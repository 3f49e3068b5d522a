"""Raw annotated VCF text files (plain or gzip) as (file_name, line_number, line) rows.

Line numbers are exact without gathering a file into one task: Spark reads a file in
splits; inside a split rows keep file order, so a row's position in its split is its id
minus the split's smallest id (``monotonically_increasing_id`` is contiguous inside a
partition). Split sizes get a prefix sum per file over split start offsets (a table with
one row per split). Gzip files are not splittable and arrive as one split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def with_split_columns(text: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Add split identity and a per-partition ordinal to rows of a text scan that has
    ``_metadata`` and a file-name column."""
    return text.select(
        F.col(file_col).alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_id"),
    )


def number_lines(rows: DataFrame) -> DataFrame:
    """(file_name, line_number, line) from rows carrying _path, _blk and _id."""
    splits = rows.groupBy("_path", "_blk").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    j = rows.join(splits, ["_path", "_blk"])
    return j.select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_number"),
        "line",
    )


def read_vcf_text(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines of VCF text files, numbered from 1 within each file; file_name is the path."""
    text = spark.read.text(paths)
    rows = with_split_columns(text.withColumn("file_name", F.col("_metadata.file_path")))
    return number_lines(rows)
