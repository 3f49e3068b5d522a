"""Schedule animal studies per site so that daily use stays low and under a cap.

Within a site each placement depends on the earlier ones. Spark brings the studies of a site
together in the order of their placement, and a task places those of many sites one after
another, holding only the current site's daily use. Daily usage is computed with built-ins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCHEDULE_SCHEMA = ("site string, study_id string, animals_required int, duration_days int, "
                   "preferred_start_day int, priority int, assigned_start_day int, unscheduled_reason string")


def _place(in_use: np.ndarray, animals: int, length: int, wish: int | None, cap: int) -> tuple[int | None, str | None]:
    """Start day of the next study, or why it has none; adds its animals to the daily use."""
    if length > len(in_use):
        return None, "longer than the period"
    peak = np.lib.stride_tricks.sliding_window_view(in_use, length).max(axis=1)
    calmest = np.flatnonzero(peak == peak.min())
    best = int(calmest[0] if wish is None else calmest[np.argmin(np.abs(calmest + 1 - wish))])
    if peak[best] + animals > cap:
        return None, "no days with enough room"
    in_use[best:best + length] += animals
    return best + 1, None


def schedule_sites(studies: DataFrame, cap: int = 1000, days: int = 30) -> DataFrame:
    """Schedule every site's studies; ``studies`` has site, study_id, animals_required,
    duration_days, preferred_start_day, priority.

    The most urgent and then the largest (animals times days) are placed first. A study goes where
    the busiest of its days is least busy; ties go to the start nearest its preferred day, then to the
    earlier one. What fits nowhere under ``cap`` has no start day but a reason."""
    def filled(column: str, value: int):
        return F.coalesce(F.col(column).cast("int"), F.lit(value))

    rows = studies.select(
        F.col("site").cast("string"), F.col("study_id").cast("string"), filled("animals_required", 0).alias("animals_required"),
        F.greatest(filled("duration_days", 1), F.lit(1)).alias("duration_days"), F.col("preferred_start_day").cast("int"),
        filled("priority", 0).alias("priority"))
    work = F.col("animals_required").cast("long") * F.col("duration_days")
    # An explicit number of partitions: adaptive coalescing would pack small but CPU-heavy sites into very few tasks.
    n = int(studies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(n, "site").sortWithinPartitions("site", F.col("priority").desc(), work.desc(), F.col("study_id").asc_nulls_last())

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, in_use = object(), np.zeros(days, dtype=np.int64)
        for batch in batches:
            found = []
            columns = (batch.column(c).to_pylist() for c in ("site", "animals_required", "duration_days", "preferred_start_day"))
            for site, animals, length, wish in zip(*columns):
                if site != current:
                    current, in_use = site, np.zeros(days, dtype=np.int64)
                found.append(_place(in_use, animals, length, wish, cap))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.string())],
                                             names=[*batch.schema.names, "assigned_start_day", "unscheduled_reason"])

    return ordered.mapInArrow(placed, SCHEDULE_SCHEMA)


def daily_usage(schedule: DataFrame, days: int = 30) -> DataFrame:
    """Animals and studies per site and day (days past the period are cut; idle days 0)."""
    run = schedule.select(
        "site", "study_id", "animals_required",
        F.explode_outer(F.sequence(F.col("assigned_start_day"),
                                   F.least(F.lit(days), F.col("assigned_start_day") + F.col("duration_days") - 1))).alias("day"),
    )
    used = run.groupBy("site", "day").agg(
        F.sum("animals_required").alias("animal_count"), F.count(F.lit(1)).alias("study_count"),
        F.sort_array(F.collect_list("study_id")).alias("active_studies"),
    )
    # A site has at most one entry per day, so it fits a row, from which its idle days follow.
    entry = F.when(F.col("day").isNotNull(), F.struct("day", F.struct("animal_count", "study_count", "active_studies")))
    u = used.groupBy("site").agg(F.map_from_entries(F.collect_list(entry)).alias("used"))
    u = u.select("site", "used", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day")).withColumn("now", F.col("used")[F.col("day")]).select(
        "site", "day", F.coalesce("now.animal_count", F.lit(0)).cast("long").alias("animal_count"),
        F.coalesce("now.study_count", F.lit(0)).cast("long").alias("study_count"),
        F.coalesce("now.active_studies", F.array().cast("array<string>")).alias("active_studies"),
    )
    w = Window.partitionBy("site").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return u.withColumn("running_animals", F.sum("animal_count").over(w))


def usage_metrics(schedule: DataFrame, days: int = 30) -> DataFrame:
    """Per site with a scheduled study: total animals, max/mean/population-std per day, median of active days."""
    u = daily_usage(schedule, days)
    totals = schedule.where("assigned_start_day is not null").groupBy("site").agg(F.sum("animals_required").cast("long").alias("total_animals"))
    m = u.groupBy("site").agg(
        F.max("animal_count").alias("max_animals_per_day"),
        F.avg("animal_count").alias("avg_animals_per_day"),
        F.stddev_pop("animal_count").alias("std_dev_animals"),
        F.coalesce(F.median(F.when(F.col("animal_count") > 0, F.col("animal_count"))), F.lit(0.0))
        .alias("median_animals_per_active_day"),
        F.max("study_count").alias("max_studies_per_day"),
    )
    return totals.join(m, "site")


def schedule_matrix(schedule: DataFrame, days: int = 30) -> DataFrame:
    """Study x day matrix of animals in use (columns d1..d<days>, 0 when idle)."""
    last = F.least(F.lit(days), F.col("assigned_start_day") + F.col("duration_days") - 1)
    runs = schedule.where("assigned_start_day is not null").groupBy("site", "study_id").agg(
        F.collect_list(F.struct(F.col("assigned_start_day").alias("first"), last.alias("last"), F.col("animals_required").cast("long").alias("animals"))).alias("runs"))

    # Days become columns last, so only the few runs of a study are gathered, not its days.
    def animals(day: int) -> Column:
        return F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + F.when(F.lit(day).between(run["first"], run["last"]), run["animals"]).otherwise(0))

    return runs.select("site", "study_id", *[animals(day).alias(f"d{day}") for day in range(1, days + 1)])
