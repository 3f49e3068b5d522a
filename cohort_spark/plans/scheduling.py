"""Study scheduling over many sites: greedy placement, daily usage and usage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohort_spark.operators.schedule import daily_usage, schedule_sites, usage_metrics

__all__ = ["study_schedule", "daily_usage", "usage_metrics"]


def study_schedule(studies: DataFrame, cap: int = 1000, days: int = 30) -> DataFrame:
    """Assigned start day of every study, scheduled per site (see operators.schedule);
    ``daily_usage`` and ``usage_metrics`` summarise a schedule per day and per site."""
    return schedule_sites(studies, cap, days)
