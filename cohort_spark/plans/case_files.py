"""Slide images and pathology reports of cases, from the file manifests of both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A file name begins with its case: project, site and participant.
CASE = r"^([^-.\s]+-[^-.\s]+-[^-.\s]+)[-.]"


def manifest_files(slides: DataFrame, reports: DataFrame) -> DataFrame:
    """The distinct files of both manifests (id, filename, md5, size, state) with their kind and case;
    ``case_id`` is null where the name holds none."""
    files = slides.withColumn("kind", F.lit("slide")).unionByName(reports.withColumn("kind", F.lit("report")))
    case = F.regexp_extract("filename", CASE, 1)
    return files.select("id", "filename", "md5", "size", "kind", F.when(case != "", F.upper(case)).alias("case_id")).distinct()


def duplicate_files(files: DataFrame) -> DataFrame:
    """Every file with the content of another, by checksum, beside the first of them by id:
    (md5, id, case_id, first_id, first_case). Files without a checksum are never duplicates."""
    known = files.where("trim(md5) <> ''")
    firsts = known.groupBy("md5").agg(F.min(F.struct("id", "case_id")).alias("first"), F.count(F.lit(1)).alias("files")).where("files > 1")
    return known.join(firsts, "md5").where("id <> first.id").select("md5", "id", "case_id", F.col("first.id").alias("first_id"), F.col("first.case_id").alias("first_case"))


def case_file_inventory(slides: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per case: its slides, reports and bytes, what it lacks (``slide``, ``report`` or null), how many of
    its files repeat an earlier one, and the other cases that those belong to. Files of no case are left
    to ``manifest_files``."""
    files = manifest_files(slides, reports).where("case_id is not null")
    copies = duplicate_files(files).select("id", F.lit(True).alias("is_copy"), F.when(F.col("first_case") != F.col("case_id"), F.col("first_case")).alias("other_case"))
    cases = files.join(copies, "id", "left").groupBy("case_id").agg(
        F.count_if(F.col("kind") == "slide").alias("slides"), F.count_if(F.col("kind") == "report").alias("reports"), F.sum("size").alias("total_size"),
        F.count_if("is_copy").alias("duplicate_files"), F.array_sort(F.collect_set("other_case")).alias("duplicates_of_cases"))
    lacks = F.when(F.col("slides") == 0, "slide").when(F.col("reports") == 0, "report")
    return cases.select("case_id", "slides", "reports", "total_size", lacks.alias("lacks"), "duplicate_files", "duplicates_of_cases")
