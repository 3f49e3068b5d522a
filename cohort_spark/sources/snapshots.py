"""Tables that a job replaces as a whole: every run writes a new snapshot, readers take the newest.

A snapshot counts once it is written completely, so a failed run leaves the one before in
place, and nothing that readers may still use is removed.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from cohort_spark import fs


def _versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(n.rsplit("=", 1)[1]) for n in fs.list_names(spark, folder) if n.startswith("version="))


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete snapshot below ``folder``, or None."""
    for version in reversed(_versions(spark, folder)):
        path = posixpath.join(folder, f"version={version}")
        if fs.exists(spark, posixpath.join(path, "_SUCCESS")):
            return spark.read.parquet(path)
    return None


def write_snapshot(df: DataFrame, folder: str, partition_by: list[str] = ()) -> DataFrame:
    """Write ``df`` as the next snapshot below ``folder`` and return it as stored."""
    versions = _versions(df.sparkSession, folder)
    path = posixpath.join(folder, f"version={versions[-1] + 1 if versions else 1}")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)
