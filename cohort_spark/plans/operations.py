"""Trial-operations exports beside sites and subjects: studies, milestones, enrolment plans
and teams. They arrive in one table of five layouts; columns of other layouts are null."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.functions.columns import parse_mdy
from cohort_spark.sources import read_table

# The columns of each export beside its record id.
LAYOUTS = {
    "trial_studies": ["study_number", "indication", "phase", "status", "enrollment_start_date", "enrollment_end_date", "total_planned_subjects"],
    "study_milestones": ["study", "milestone_type", "planned_date", "actual_date", "status"],
    "site_enrollment_plans": ["study", "site", "planned_subjects", "expected_screen_failure_rate", "expected_enrollment_rate",
                              "enrollment_start_date", "enrollment_end_date"],
    "study_team_members": ["study", "first_name", "last_name", "role", "start_date", "end_date"],
    "site_team_members": ["site", "study_team_member", "role", "assignment_date", "end_date"],
}
DEFAULT_AS_OF = "2025-06-30"


def checked_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of the five exports with the study that each belongs to (``of_study``) and
    its ``problems``: unreadable dates, an end before the start, links that lead nowhere."""
    exports = read_table(spark, data_dir, "operations_exports").where(F.col("export").isin(*LAYOUTS))
    sites = read_table(spark, data_dir, "study_sites").select(F.col("id").alias("site"), F.col("study").alias("site_study"), F.lit(True).alias("has_site"))
    members = exports.where("export = 'study_team_members'").select(F.col("id").alias("study_team_member"), F.lit(True).alias("has_member"))
    studies = exports.where("export = 'trial_studies'").select(F.col("id").alias("of_study"), F.lit(True).alias("has_study"))
    kind = F.col("export")
    of_study = F.when(kind == "trial_studies", F.col("id")).when(kind == "site_team_members", F.col("site_study")).otherwise(F.col("study"))
    linked = exports.join(sites, "site", "left").join(members, "study_team_member", "left")
    linked = linked.withColumn("of_study", of_study).join(studies, "of_study", "left")
    dates = {c: parse_mdy(c) for c in exports.columns if c.endswith("_date")}
    early = (dates["enrollment_end_date"] < dates["enrollment_start_date"], dates["end_date"] < dates["start_date"],
             dates["end_date"] < dates["assignment_date"])
    no = F.lit(False)
    checks = [F.when((F.col(c) != "") & day.isNull(), f"bad_date:{c}") for c, day in dates.items()] + [
        F.when(F.coalesce(early[0], no) | F.coalesce(early[1], no) | F.coalesce(early[2], no), "end_before_start"),
        F.when(kind.isin("site_enrollment_plans", "site_team_members") & F.col("has_site").isNull(), "no_site"),
        F.when((kind == "site_team_members") & F.col("has_member").isNull(), "no_member"),
        F.when(F.col("has_study").isNull(), "no_study"),
    ]
    return linked.select(*exports.columns, "of_study", F.array_compact(F.array(*checks)).alias("problems"))


def operations_exports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the five exports with its study, its problems and whether it is valid."""
    return checked_exports(spark, data_dir).select("export", "id", F.col("of_study").alias("study"), (F.size("problems") == 0).alias("valid"), "problems")


def write_operations_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the valid records of each export as a typed table into the new folder
    ``out_dir``, and all others with their problems as ``quarantine``. An export without
    records gives no table."""
    checked = checked_exports(spark, data_dir)
    present = {r[0] for r in checked.select("export").distinct().collect()}
    for export in LAYOUTS.keys() & present:
        typed = [parse_mdy(c).alias(c) if c.endswith("_date") else F.col(c) for c in LAYOUTS[export]]
        valid = checked.where((F.col("export") == export) & (F.size("problems") == 0))
        valid.select("id", *typed).write.parquet(os.path.join(out_dir, export))
    checked.where(F.size("problems") > 0).write.parquet(os.path.join(out_dir, "quarantine"))


def milestone_delays(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every study milestone against its planned date: its state on ``as_of``, the delay in
    days, and how much the delay grew since the study's previous milestone."""
    exports = read_table(spark, data_dir, "operations_exports")
    numbers = exports.where("export = 'trial_studies'").select(F.col("id").alias("study"), "study_number")
    milestones = exports.where("export = 'study_milestones'").select(
        "id", "study", "milestone_type", parse_mdy("planned_date").alias("planned_date"), parse_mdy("actual_date").alias("actual_date"))
    planned, actual, today = F.col("planned_date"), F.col("actual_date"), F.lit(as_of).cast("date")
    state = (F.when(planned.isNull(), "unplanned").when(actual <= planned, "on time").when(actual.isNotNull(), "late")
             .when(planned < today, "overdue").otherwise("pending"))
    delay = F.when(F.col("state").isin("on time", "late", "overdue"), F.datediff(F.coalesce(actual, today), planned))
    earlier = Window.partitionBy("study").orderBy("planned_date", "id").rowsBetween(Window.unboundedPreceding, -1)
    slip = F.when(F.col("study").isNotNull(), F.col("delay_days") - F.last("delay_days", ignorenulls=True).over(earlier))
    return milestones.withColumn("state", state).withColumn("delay_days", delay).withColumn("slip_days", slip).join(numbers, "study", "left").select(
        "id", "study", "study_number", "milestone_type", "planned_date", "actual_date", "state", "delay_days", "slip_days")


def site_plan_variance(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each site's enrolment and screen failures up to ``as_of`` against its enrolment plan.
    Plans run at so many subjects per 30 days, up to the planned number."""
    today = F.lit(as_of).cast("date")
    screened = parse_mdy("screen_date") <= today
    subjects = read_table(spark, data_dir, "study_subjects").where(F.col("site").isNotNull()).groupBy("site", "id").agg(
        F.max(parse_mdy("enrollment_date") <= today).alias("enrolled"), F.max(screened).alias("screened"),
        F.max(screened & (F.lower(F.trim("status")) == "screen failed")).alias("failed"))
    counts = subjects.groupBy("site").agg(*[F.count_if(c).alias(c) for c in ("enrolled", "screened", "failed")])
    plans = read_table(spark, data_dir, "operations_exports").where("export = 'site_enrollment_plans'").join(counts, "site", "left")
    days = F.datediff(today, parse_mdy("enrollment_start_date"))
    due = F.col("expected_enrollment_rate") * F.when(days < 0, 0).otherwise(days) / 30
    limit = F.col("planned_subjects").cast("double")
    zero = F.lit(0).cast("long")
    return plans.select(
        "id", "study", "site", F.when(due.isNotNull() & limit.isNotNull(), F.least(due, limit)).alias("planned_to_date"),
        F.coalesce("enrolled", zero).alias("actual_to_date"), F.coalesce("screened", zero).alias("screened"),
        F.coalesce("failed", zero).alias("failed"), "expected_screen_failure_rate",
    ).select(
        "id", "study", "site", "planned_to_date", "actual_to_date", (F.col("actual_to_date") - F.col("planned_to_date")).alias("variance"),
        "screened", "failed",
        F.when(F.col("screened") > 0, 100.0 * F.col("failed") / F.col("screened") - F.col("expected_screen_failure_rate")).alias("failure_rate_gap"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.

_DAY = """CASE WHEN regexp_full_match({0}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({0}, '%m/%d/%Y') AS DATE) END"""
_DATES = ["enrollment_start_date", "enrollment_end_date", "planned_date", "actual_date", "start_date", "assignment_date", "end_date"]

OPERATIONS_EXPORTS_LOAD_SQL = """
WITH x AS (
  SELECT o.*, CASE o.export WHEN 'trial_studies' THEN o.id WHEN 'site_team_members' THEN s.study ELSE o.study END AS of_study,
         """ + ", ".join(f"{_DAY.format('o.' + c)} AS d_{c}" for c in _DATES) + """
  FROM operations_exports o LEFT JOIN study_sites s ON s.id = o.site
  WHERE o.export IN ('trial_studies', 'study_milestones', 'site_enrollment_plans', 'study_team_members', 'site_team_members')),
p AS (
  SELECT export, id, of_study AS study, list_filter([
    """ + ", ".join(f"CASE WHEN {c} <> '' AND d_{c} IS NULL THEN 'bad_date:{c}' END" for c in _DATES) + """,
    CASE WHEN d_enrollment_end_date < d_enrollment_start_date OR d_end_date < d_start_date OR d_end_date < d_assignment_date THEN 'end_before_start' END,
    CASE WHEN export IN ('site_enrollment_plans', 'site_team_members') AND NOT EXISTS (SELECT 1 FROM study_sites s WHERE s.id = x.site) THEN 'no_site' END,
    CASE WHEN export = 'site_team_members' AND NOT EXISTS (
      SELECT 1 FROM operations_exports m WHERE m.export = 'study_team_members' AND m.id = x.study_team_member) THEN 'no_member' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM operations_exports m WHERE m.export = 'trial_studies' AND m.id = x.of_study) THEN 'no_study' END
  ], lambda v: v IS NOT NULL) AS problems FROM x)
SELECT export, id, study, len(problems) = 0 AS valid, problems FROM p
"""

MILESTONE_DELAYS_SQL = f"""
WITH m AS (
  SELECT id, study, milestone_type, {_DAY.format('planned_date')} AS planned, {_DAY.format('actual_date')} AS actual
  FROM operations_exports WHERE export = 'study_milestones'),
s AS (SELECT *, CASE WHEN planned IS NULL THEN 'unplanned' WHEN actual IS NOT NULL THEN CASE WHEN actual > planned THEN 'late' ELSE 'on time' END
                     WHEN planned < DATE '2025-06-30' THEN 'overdue' ELSE 'pending' END AS state FROM m),
d AS (SELECT *, CASE WHEN state IN ('on time', 'late') THEN actual - planned WHEN state = 'overdue' THEN DATE '2025-06-30' - planned END AS delay FROM s),
g AS (SELECT id, delay - lag(delay) OVER (PARTITION BY study ORDER BY planned, id) AS slip FROM d WHERE delay IS NOT NULL AND study IS NOT NULL)
SELECT d.id, d.study, t.study_number, d.milestone_type, d.planned AS planned_date, d.actual AS actual_date, d.state, d.delay AS delay_days, g.slip AS slip_days
FROM d LEFT JOIN g ON g.id = d.id LEFT JOIN operations_exports t ON t.export = 'trial_studies' AND t.id = d.study
"""

SITE_PLAN_VARIANCE_SQL = f"""
WITH c AS (
  SELECT site, count(DISTINCT id) FILTER (WHERE {_DAY.format('enrollment_date')} <= DATE '2025-06-30') AS enrolled,
         count(DISTINCT id) FILTER (WHERE {_DAY.format('screen_date')} <= DATE '2025-06-30') AS screened,
         count(DISTINCT id) FILTER (WHERE {_DAY.format('screen_date')} <= DATE '2025-06-30' AND lower(trim(status)) = 'screen failed') AS failed
  FROM study_subjects GROUP BY site),
p AS (
  SELECT id, study, site, expected_screen_failure_rate AS rate, planned_subjects AS most,
         expected_enrollment_rate * greatest(DATE '2025-06-30' - {_DAY.format('enrollment_start_date')}, CASE WHEN {_DAY.format('enrollment_start_date')} IS NOT NULL THEN 0 END) / 30 AS due
  FROM operations_exports WHERE export = 'site_enrollment_plans'),
v AS (SELECT p.*, CASE WHEN due IS NOT NULL AND most IS NOT NULL THEN least(due, most) END AS planned_to_date,
             coalesce(enrolled, 0) AS actual, coalesce(screened, 0) AS seen, coalesce(failed, 0) AS lost
      FROM p LEFT JOIN c ON c.site = p.site)
SELECT id, study, site, planned_to_date, actual AS actual_to_date, actual - planned_to_date AS variance, seen AS screened, lost AS failed,
       CASE WHEN seen > 0 THEN 100.0 * lost / seen - rate END AS failure_rate_gap FROM v
"""
