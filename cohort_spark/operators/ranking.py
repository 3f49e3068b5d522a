"""Global ranks without a single-task window.

``Window.orderBy`` with no partition sends every row to one task. A global sort instead
range-partitions the rows, so partition i holds the i-th key range in order; a row's
rank is the row count of all earlier partitions (a table with one row per partition)
plus its position inside its own partition (from ``monotonically_increasing_id``, which
is contiguous inside a partition). The order keys must be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_spark.session import ensure_checkpoint_dir

_MASK = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    # Sorted once and kept: a second sort may cut the partitions at other keys.
    s = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    s = s.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_ix", F.col("_mid").bitwiseAND(F.lit(_MASK)))
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offs = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    return s.join(F.broadcast(offs), "_pid").withColumn(name, (F.col("_off") + F.col("_ix") + 1).cast("int")).drop(
        "_mid", "_pid", "_ix", "_off"
    )
