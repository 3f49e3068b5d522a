"""Clinical-operations (CTMS) enrolment queries over the site and subject exports.

Subjects are first aggregated to (study, site number) and only then joined to the site
export, so the large subject table is shuffled once, after map-side partial
aggregation, and the join runs between two site-level tables. Monthly history builds a
per-site month spine with ``sequence`` and runs its windows per site (bounded by the
number of months a site is active), never over the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.functions.columns import parse_mdy, strip_leading_zeros
from cohort_spark.sources import read_table

DEFAULT_AS_OF = "2025-06-30"
SUBJECT_DATES = [
    "screen_date", "enrollment_date", "randomization_date", "informed_consent_date",
    "screen_failure_date", "discontinued_date",
]
# State codes of the two coastal regions; every other state (or none) is 'Midwest/South'.
EAST_COAST = ["NY", "MA", "FL", "NC", "VA"]
WEST_COAST = ["CA", "WA", "OR"]


def _as_of(as_of) -> dt.date:
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)


def subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subject records (exact repeats once) with the derived site number."""
    s = read_table(spark, data_dir, "study_subjects").dropDuplicates(["id"])
    return s.withColumn("site_number_key", strip_leading_zeros(F.substring_index("subject_id", "-", 1)))


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_table(spark, data_dir, "study_sites")
    return s.withColumn("site_number_key", F.regexp_replace("site_number", "^0+", ""))


def region_of(state):
    return (
        F.when(state.isin(EAST_COAST), "East Coast")
        .when(state.isin(WEST_COAST), "West Coast")
        .otherwise("Midwest/South")
    )


def ctms_load_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subjects linked to sites, with their data problems and a valid flag."""
    subj = subjects(spark, data_dir)
    known = sites(spark, data_dir).select(
        "study", "site_number_key", F.lit(True).alias("_has_site")
    ).distinct()
    s = subj.join(known, ["study", "site_number_key"], "left")
    parsed = {c: parse_mdy(c) for c in SUBJECT_DATES}
    checks = [
        F.when(F.col(c).isNotNull() & (F.col(c) != "") & parsed[c].isNull(), F.lit(f"bad_date:{c}"))
        for c in SUBJECT_DATES
    ]
    checks.append(F.when(F.coalesce(F.col("screen_date"), F.lit("")) == "", F.lit("missing_screen_date")))
    checks.append(F.when(parsed["randomization_date"] < parsed["screen_date"], F.lit("randomized_before_screen")))
    checks.append(F.when(F.col("_has_site").isNull(), F.lit("no_site")))
    problems = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return s.select(
        "id", "study", "subject_id", F.col("site_number_key").alias("site_number"), "status",
        *[parsed[c].alias(c) for c in SUBJECT_DATES],
        (F.size(problems) == 0).alias("valid"),
        problems.alias("problems"),
    )


def write_ctms_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write typed site and subject tables and the quarantine of invalid subjects."""
    import os

    st = sites(spark, data_dir)
    typed_sites = st.select(
        *[c for c in st.columns if not c.endswith("_date") and c != "site_number_key"],
        *[parse_mdy(c).alias(c) for c in st.columns if c.endswith("_date")],
    )
    typed_sites.write.parquet(os.path.join(out_dir, "sites"))
    checked = ctms_load_validate(spark, data_dir)
    checked.where("valid").write.parquet(os.path.join(out_dir, "subjects"))
    checked.where("not valid").write.parquet(os.path.join(out_dir, "subject_quarantine"))


def _site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject counts per (study, site number), aggregated before any join."""
    s = subjects(spark, data_dir)
    st = F.col("status")
    return s.groupBy("study", "site_number_key").agg(
        F.count_if(st.isin("Randomized", "Active")).alias("current_enrollment"),
        F.count(F.lit(1)).alias("total_screened"),
        F.count_if(st == "Screen Failed").alias("_failed"),
    )


def summary_frame(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Site summary with the extra site columns later queries need."""
    day = _as_of(as_of)
    site = sites(spark, data_dir)
    j = site.join(_site_counts(spark, data_dir), ["study", "site_number_key"], "left")
    cur = F.coalesce("current_enrollment", F.lit(0).cast("long"))
    scr = F.coalesce("total_screened", F.lit(0).cast("long"))
    failed = F.coalesce("_failed", F.lit(0).cast("long"))
    days = F.datediff(F.lit(day), parse_mdy("site_activated_date"))
    monthly = F.when(days.isNotNull(), cur / F.greatest(F.lit(1.0), days / 30.0))
    target = F.col("enrollment_target")
    pct = F.when(target.isNotNull() & (target != 0), 100.0 * cur / target)
    out = j.select(
        F.col("id").alias("site_id"), "study", "site_number", "site_name",
        target.alias("target_enrollment"),
        cur.alias("current_enrollment"), scr.alias("total_screened"),
        F.when(scr > 0, 100.0 * failed / scr).otherwise(0.0).alias("screen_failure_rate"),
        days.alias("days_since_activation"),
        monthly.alias("avg_monthly_enrollment"),
        pct.alias("enrollment_percentage"),
        "expected_enrollment_end_date", "state_province", "monitor_id", "monitor_name",
    )
    p, m = F.col("enrollment_percentage"), F.col("avg_monthly_enrollment")
    risk = (
        F.when(p.isNull() | m.isNull(), F.lit(None))
        .when((p < 50) | (m < 2), "High")
        .when((p < 75) | (m < 4), "Medium")
        .otherwise("Low")
    )
    return out.withColumn("risk_level", risk)


SUMMARY_COLUMNS = [
    "site_id", "study", "site_number", "site_name", "target_enrollment", "current_enrollment",
    "total_screened", "screen_failure_rate", "days_since_activation", "avg_monthly_enrollment",
    "enrollment_percentage", "risk_level",
]


def site_enrollment_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-site enrolled, screened, failure rate, monthly rate, % of target and risk."""
    return summary_frame(spark, data_dir, as_of).select(*SUMMARY_COLUMNS)


def write_site_summary(spark: SparkSession, data_dir: str, out_dir: str, as_of=DEFAULT_AS_OF) -> None:
    site_enrollment_summary(spark, data_dir, as_of).write.parquet(out_dir)


def overall_enrollment(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per study: targets, enrolled, overall %, randomised, failures and failure rate."""
    sm = summary_frame(spark, data_dir, as_of).groupBy("study").agg(
        F.sum("target_enrollment").cast("long").alias("total_target"),
        F.sum("current_enrollment").alias("total_enrolled"),
    )
    st = F.col("status")
    subj = subjects(spark, data_dir).groupBy("study").agg(
        F.count_if(st == "Randomized").alias("randomized_subjects"),
        F.count_if(st == "Screen Failed").alias("screen_failed_subjects"),
        F.count(F.lit(1)).alias("total_screened"),
    )
    j = sm.join(subj, "study", "left")
    tgt = F.coalesce("total_target", F.lit(0).cast("long"))
    zero = F.lit(0).cast("long")
    scr = F.coalesce("total_screened", zero)
    failed = F.coalesce("screen_failed_subjects", zero)
    return j.select(
        "study", tgt.alias("total_target"), "total_enrolled",
        F.when(tgt != 0, F.round(100.0 * F.col("total_enrolled") / tgt, 1)).otherwise(0.0).alias("overall_percentage"),
        F.coalesce("randomized_subjects", zero).alias("randomized_subjects"),
        failed.alias("screen_failed_subjects"), scr.alias("total_screened"),
        F.when(scr > 0, F.round(100.0 * failed / scr, 1)).otherwise(0.0).alias("screen_failure_rate"),
    )


def site_ranking(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sites ranked within each study by percent of target."""
    sm = site_enrollment_summary(spark, data_dir, as_of)
    w = Window.partitionBy("study").orderBy(F.col("enrollment_percentage").desc_nulls_last(), "site_id")
    return sm.select(
        "study", F.row_number().over(w).cast("int").alias("rank"), "site_id", "site_number", "site_name",
        F.round("enrollment_percentage", 1).alias("enrollment_percentage"), "current_enrollment",
        "target_enrollment", "risk_level", F.round("avg_monthly_enrollment", 1).alias("avg_monthly_enrollment"),
    )


def _projected(sm: DataFrame, as_of) -> DataFrame:
    day = _as_of(as_of)
    days_left = F.datediff(parse_mdy("expected_enrollment_end_date"), F.lit(day))
    sm = sm.withColumn("days_remaining", days_left).where(F.col("days_remaining").isNotNull())
    proj = F.col("current_enrollment") + F.col("avg_monthly_enrollment") * F.greatest(
        F.lit(1.0), F.col("days_remaining") / 30.0
    )
    return sm.withColumn("_projected", proj).withColumn(
        "projected_final", F.col("_projected").cast("long")
    )


def underperforming_frame(spark: SparkSession, data_dir: str, threshold: float = 60, as_of=DEFAULT_AS_OF) -> DataFrame:
    sm = summary_frame(spark, data_dir, as_of).where(
        (F.col("enrollment_percentage") < threshold) & F.col("avg_monthly_enrollment").isNotNull()
    )
    p = _projected(sm, as_of)
    return p.select(
        "site_id", "study", "site_number", "site_name",
        F.round("enrollment_percentage", 1).alias("current_percentage"),
        "current_enrollment", "target_enrollment",
        F.col("projected_final").alias("projected_final_enrollment"),
        (F.col("target_enrollment") - F.col("projected_final")).alias("shortfall"),
        "risk_level", "days_remaining", "state_province",
    )


def underperforming_sites(spark: SparkSession, data_dir: str, threshold: float = 60, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sites below the threshold with projected final enrolment and shortfall."""
    u = underperforming_frame(spark, data_dir, threshold, as_of)
    return u.select(
        "site_id", "site_number", "site_name", "current_percentage", "current_enrollment",
        "target_enrollment", "projected_final_enrollment", "shortfall", "risk_level", "days_remaining",
    ).orderBy(F.col("shortfall").desc(), "site_id")


def site_enrollment_projection(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Projected final enrolment by the end date, projected % and target-met flag."""
    sm = summary_frame(spark, data_dir, as_of).where(
        F.col("avg_monthly_enrollment").isNotNull() & (F.col("target_enrollment") > 0)
    )
    p = _projected(sm, as_of)
    tgt = F.col("target_enrollment")
    return p.select(
        "site_id", "site_name", "current_enrollment", "projected_final",
        F.round(100.0 * F.col("_projected") / tgt, 1).alias("projected_percentage"),
        (F.col("_projected") >= tgt).alias("will_meet_target"),
        F.greatest(F.lit(0).cast("long"), tgt - F.col("projected_final")).alias("shortfall"),
    )


def _linked_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects joined to their site record (site id), both keyed at site level."""
    keys = sites(spark, data_dir).select(F.col("id").alias("site_id"), "study", "site_number_key")
    return subjects(spark, data_dir).join(keys, ["study", "site_number_key"])


def site_screening_efficiency(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean days from screening to randomisation per site, with enrolment figures."""
    s = _linked_subjects(spark, data_dir)
    d = F.datediff(parse_mdy("randomization_date"), parse_mdy("screen_date"))
    days = s.groupBy("site_id").agg(F.avg(d).alias("_avg"))
    sm = site_enrollment_summary(spark, data_dir, as_of)
    return sm.join(days, "site_id", "left").select(
        "site_id", "site_number", "site_name",
        F.coalesce(F.round("_avg", 1), F.lit(0.0)).alias("avg_screening_days"),
        "enrollment_percentage", "screen_failure_rate",
    )


def region_enrollment_trends(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per region of sites: mean monthly rate, number of sites, total enrolled."""
    sm = summary_frame(spark, data_dir, as_of).withColumn("region", region_of(F.col("state_province")))
    return sm.groupBy("region").agg(
        F.coalesce(F.round(F.avg("avg_monthly_enrollment"), 1), F.lit(0.0)).alias("avg_monthly_enrollment"),
        F.count(F.lit(1)).alias("sites"),
        F.sum("current_enrollment").alias("total_enrolled"),
    )


def monitor_performance(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per monitor: sites, unweighted mean enrolment % and gap to the study's best."""
    sm = summary_frame(spark, data_dir, as_of).where(F.col("monitor_id").isNotNull())
    g = sm.groupBy("study", "monitor_id").agg(
        F.min("monitor_name").alias("monitor_name"),
        F.count(F.lit(1)).alias("sites"),
        F.round(F.avg("enrollment_percentage"), 1).alias("avg_enrollment_rate"),
    )
    best = F.max("avg_enrollment_rate").over(Window.partitionBy("study"))
    return g.withColumn("gap_to_best", best - F.col("avg_enrollment_rate"))


def site_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and month: screened, enrolled, failed, cumulative, failure %, trend."""
    s = _linked_subjects(spark, data_dir)
    events = s.select(
        "site_id",
        F.inline(F.array(
            F.struct(F.lit("screened").alias("kind"), F.trunc(parse_mdy("screen_date"), "month").alias("month")),
            F.struct(F.lit("enrolled").alias("kind"), F.trunc(parse_mdy("enrollment_date"), "month").alias("month")),
            F.struct(F.lit("failed").alias("kind"), F.trunc(parse_mdy("screen_failure_date"), "month").alias("month")),
        )),
    ).where(F.col("month").isNotNull())
    counts = events.groupBy("site_id", "month").agg(
        F.count_if(F.col("kind") == "screened").alias("screened"),
        F.count_if(F.col("kind") == "enrolled").alias("enrolled"),
        F.count_if(F.col("kind") == "failed").alias("failed"),
    )
    spine = counts.groupBy("site_id").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi")).select(
        "site_id", F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month")
    )
    zero = F.lit(0).cast("long")
    h = spine.join(counts, ["site_id", "month"], "left").select(
        "site_id", "month",
        *[F.coalesce(c, zero).alias(c) for c in ("screened", "enrolled", "failed")],
    )
    w = Window.partitionBy("site_id").orderBy("month")
    prev = F.lag("enrolled").over(w)
    denom = F.col("screened") + F.col("enrolled")
    return h.select(
        "site_id", "month", "screened", "enrolled", "failed",
        F.sum("enrolled").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_enrollment"),
        F.when(denom > 0, F.round(100.0 * F.col("failed") / denom, 1)).otherwise(0.0).alias("screen_failure_rate"),
        F.when(prev.isNull(), "Baseline")
        .when(F.col("enrolled") > 1.1 * prev, "Improving")
        .when(F.col("enrolled") < 0.9 * prev, "Declining")
        .otherwise("Stable").alias("performance_trend"),
    )


def site_trend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: latest trend, mean monthly enrolment, share improving, last six months."""
    h = site_monthly_history(spark, data_dir)
    g = h.groupBy("site_id").agg(
        F.max_by("performance_trend", "month").alias("latest_trend"),
        F.count(F.lit(1)).alias("months"),
        F.round(F.avg("enrolled"), 1).alias("avg_monthly_rate"),
        F.count_if(F.col("performance_trend") == "Improving").alias("_imp"),
        F.sort_array(F.collect_list(F.struct("month", "enrolled"))).alias("_series"),
    )
    last = F.slice("_series", F.greatest(F.lit(1), F.size("_series") - 5), 6)
    return g.select(
        "site_id", "latest_trend", "months", "avg_monthly_rate",
        F.round(100.0 * F.col("_imp") / F.col("months"), 1).alias("improving_share"),
        F.transform(last, lambda x: x["enrolled"]).alias("last_six"),
    )


def site_interventions(spark: SparkSession, data_dir: str, threshold: float = 60, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rule-based intervention messages for every underperforming site."""
    u = underperforming_frame(spark, data_dir, threshold, as_of)
    eff = site_screening_efficiency(spark, data_dir, as_of).select("site_id", "avg_screening_days")
    j = u.join(eff, "site_id", "left")
    empty = F.array().cast("array<string>")
    msgs = F.concat(
        F.when(F.col("current_percentage") < 50, F.array(
            F.lit("URGENT: Site requires immediate intervention - consider additional CRA support"),
            F.lit("Review site activation and patient referral processes"),
        )).otherwise(empty),
        F.when(F.col("shortfall") > 10, F.array(
            F.lit("Consider protocol amendments or eligibility criteria review"))).otherwise(empty),
        F.when(F.col("avg_screening_days") > 7.5, F.array(F.lit(
            "Optimize screening process - currently taking longer than high-performing sites"))).otherwise(empty),
    )
    return j.select("site_id", "site_name", msgs.alias("messages"))


def site_alternatives(spark: SparkSession, data_dir: str, threshold: float = 60, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Up to three high-performing sites of the same study for each underperforming site.

    Candidates pair only within a study and both sides are site-level tables, so the
    pairing is bounded by the number of sites per study.
    """
    weak = underperforming_frame(spark, data_dir, threshold, as_of).select(
        "site_id", "study", region_of(F.col("state_province")).alias("_wregion")
    )
    sm = summary_frame(spark, data_dir, as_of)
    strong = sm.where(F.col("enrollment_percentage") > 85).select(
        F.col("site_id").alias("recommended_site_id"), "study", "current_enrollment", "target_enrollment",
        "avg_monthly_enrollment", region_of(F.col("state_province")).alias("_cregion"),
    )
    hist = site_monthly_history(spark, data_dir).groupBy("site_id").agg(
        F.avg("enrolled").alias("_mean"),
        (F.count_if(F.col("performance_trend").isin("Improving", "Stable")) / F.count(F.lit(1))).alias("_share"),
    ).withColumnRenamed("site_id", "recommended_site_id")
    c = strong.join(hist, "recommended_site_id", "left")
    score = F.round(
        F.when(F.col("_mean").isNotNull(), 0.7 * F.col("_mean") + 30 * F.col("_share"))
        .otherwise(F.col("avg_monthly_enrollment") * 10), 1)
    util = F.col("current_enrollment") / F.col("target_enrollment")
    c = c.select(
        "recommended_site_id", "study", "_cregion", score.alias("historical_performance_score"),
        F.when(util < 0.8, "High Availability").when(util < 0.95, "Moderate Availability")
        .otherwise("Limited Availability").alias("capacity_availability"),
        F.when(util < 0.8, 0.9).when(util < 0.95, 0.7).otherwise(0.4).alias("success_probability"),
    )
    pairs = weak.join(c, "study").where(F.col("site_id") != F.col("recommended_site_id"))
    w = Window.partitionBy("site_id").orderBy(
        F.col("success_probability").desc(), F.col("historical_performance_score").desc(), "recommended_site_id"
    )
    return pairs.select(
        "site_id", F.row_number().over(w).cast("int").alias("rank"), "recommended_site_id",
        "historical_performance_score",
        F.when(F.col("_wregion") == F.col("_cregion"), "Same Region").otherwise("Different Region")
        .alias("geographic_proximity"),
        "capacity_availability", "success_probability",
    ).where(F.col("rank") <= 3)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.


def _d(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END")


_BASE = f"""
subj AS (
  SELECT DISTINCT ON (id) *,
    CASE WHEN regexp_replace(split_part(subject_id, '-', 1), '^0+', '') = '' THEN '1'
         ELSE regexp_replace(split_part(subject_id, '-', 1), '^0+', '') END AS snk
  FROM study_subjects),
sites AS (SELECT *, regexp_replace(site_number, '^0+', '') AS snk FROM study_sites),
cnt AS (
  SELECT study, snk, count(*) FILTER (WHERE status IN ('Randomized', 'Active')) AS cur,
         count(*) AS scr, count(*) FILTER (WHERE status = 'Screen Failed') AS failed
  FROM subj GROUP BY study, snk),
sm0 AS (
  SELECT s.id AS site_id, s.study, s.site_number, s.site_name, s.enrollment_target AS target_enrollment,
    coalesce(c.cur, 0) AS current_enrollment, coalesce(c.scr, 0) AS total_screened,
    CASE WHEN coalesce(c.scr, 0) > 0 THEN 100.0 * c.failed / c.scr ELSE 0.0 END AS screen_failure_rate,
    CAST(date_diff('day', {_d('s.site_activated_date')}, DATE '2025-06-30') AS INTEGER) AS days_since_activation,
    s.expected_enrollment_end_date, s.state_province, s.monitor_id, s.monitor_name
  FROM sites s LEFT JOIN cnt c ON s.study = c.study AND s.snk = c.snk),
sm1 AS (
  SELECT *,
    CASE WHEN days_since_activation IS NOT NULL
         THEN current_enrollment / greatest(1.0, days_since_activation / 30.0) END AS avg_monthly_enrollment,
    CASE WHEN target_enrollment <> 0 THEN 100.0 * current_enrollment / target_enrollment END AS enrollment_percentage
  FROM sm0),
sm AS (
  SELECT *,
    CASE WHEN enrollment_percentage IS NULL OR avg_monthly_enrollment IS NULL THEN NULL
         WHEN enrollment_percentage < 50 OR avg_monthly_enrollment < 2 THEN 'High'
         WHEN enrollment_percentage < 75 OR avg_monthly_enrollment < 4 THEN 'Medium'
         ELSE 'Low' END AS risk_level,
    CASE WHEN state_province IN ('NY', 'MA', 'FL', 'NC', 'VA') THEN 'East Coast'
         WHEN state_province IN ('CA', 'WA', 'OR') THEN 'West Coast' ELSE 'Midwest/South' END AS region
  FROM sm1),
linked AS (SELECT u.*, s.id AS site_id FROM subj u JOIN sites s ON u.study = s.study AND u.snk = s.snk),
proj AS (
  SELECT *, current_enrollment + avg_monthly_enrollment * greatest(1.0, days_remaining / 30.0) AS projected
  FROM (SELECT *, CAST(date_diff('day', DATE '2025-06-30', {_d('expected_enrollment_end_date')}) AS INTEGER) AS days_remaining FROM sm)
  WHERE days_remaining IS NOT NULL),
under AS (
  SELECT site_id, study, site_number, site_name, round(enrollment_percentage, 1) AS current_percentage,
         current_enrollment, target_enrollment, CAST(trunc(projected) AS BIGINT) AS projected_final_enrollment,
         target_enrollment - CAST(trunc(projected) AS BIGINT) AS shortfall, risk_level, days_remaining, region
  FROM proj WHERE enrollment_percentage < 60 AND avg_monthly_enrollment IS NOT NULL),
eff AS (
  SELECT s.site_id, s.site_number, s.site_name,
         coalesce(round(a.d, 1), 0.0) AS avg_screening_days, s.enrollment_percentage, s.screen_failure_rate
  FROM sm s LEFT JOIN (
    SELECT site_id, avg(date_diff('day', {_d('screen_date')}, {_d('randomization_date')})) AS d
    FROM linked GROUP BY site_id) a ON s.site_id = a.site_id),
ev AS (
  SELECT site_id, 's' AS kind, date_trunc('month', {_d('screen_date')}) AS month FROM linked
  UNION ALL SELECT site_id, 'e', date_trunc('month', {_d('enrollment_date')}) FROM linked
  UNION ALL SELECT site_id, 'f', date_trunc('month', {_d('screen_failure_date')}) FROM linked),
mc AS (
  SELECT site_id, CAST(month AS DATE) AS month, count(*) FILTER (WHERE kind = 's') AS screened,
         count(*) FILTER (WHERE kind = 'e') AS enrolled, count(*) FILTER (WHERE kind = 'f') AS failed
  FROM ev WHERE month IS NOT NULL GROUP BY 1, 2),
spine AS (
  SELECT site_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM mc GROUP BY site_id),
hist0 AS (
  SELECT sp.site_id, sp.month, coalesce(mc.screened, 0) AS screened, coalesce(mc.enrolled, 0) AS enrolled,
         coalesce(mc.failed, 0) AS failed
  FROM spine sp LEFT JOIN mc ON sp.site_id = mc.site_id AND sp.month = mc.month),
hist AS (
  SELECT site_id, month, screened, enrolled, failed,
    sum(enrolled) OVER (PARTITION BY site_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_enrollment,
    CASE WHEN screened + enrolled > 0 THEN round(100.0 * failed / (screened + enrolled), 1) ELSE 0.0 END AS screen_failure_rate,
    CASE WHEN lag(enrolled) OVER (PARTITION BY site_id ORDER BY month) IS NULL THEN 'Baseline'
         WHEN enrolled > 1.1 * lag(enrolled) OVER (PARTITION BY site_id ORDER BY month) THEN 'Improving'
         WHEN enrolled < 0.9 * lag(enrolled) OVER (PARTITION BY site_id ORDER BY month) THEN 'Declining'
         ELSE 'Stable' END AS performance_trend
  FROM hist0)
"""

SITE_ENROLLMENT_SUMMARY_SQL = "WITH " + _BASE + """
SELECT site_id, study, site_number, site_name, target_enrollment, current_enrollment, total_screened,
       screen_failure_rate, days_since_activation, avg_monthly_enrollment, enrollment_percentage, risk_level
FROM sm
"""

CTMS_LOAD_VALIDATE_SQL = "WITH " + _BASE + f""",
known AS (SELECT DISTINCT study, snk FROM sites),
chk AS (
  SELECT u.*, k.snk IS NOT NULL AS has_site FROM subj u LEFT JOIN known k ON u.study = k.study AND u.snk = k.snk),
pr AS (
  SELECT id, study, subject_id, snk AS site_number, status,
    {_d('screen_date')} AS screen_date, {_d('enrollment_date')} AS enrollment_date,
    {_d('randomization_date')} AS randomization_date, {_d('informed_consent_date')} AS informed_consent_date,
    {_d('screen_failure_date')} AS screen_failure_date, {_d('discontinued_date')} AS discontinued_date,
    list_filter([
      CASE WHEN coalesce(chk.screen_date, '') <> '' AND {_d('chk.screen_date')} IS NULL THEN 'bad_date:screen_date' END,
      CASE WHEN coalesce(chk.enrollment_date, '') <> '' AND {_d('chk.enrollment_date')} IS NULL THEN 'bad_date:enrollment_date' END,
      CASE WHEN coalesce(chk.randomization_date, '') <> '' AND {_d('chk.randomization_date')} IS NULL THEN 'bad_date:randomization_date' END,
      CASE WHEN coalesce(chk.informed_consent_date, '') <> '' AND {_d('chk.informed_consent_date')} IS NULL THEN 'bad_date:informed_consent_date' END,
      CASE WHEN coalesce(chk.screen_failure_date, '') <> '' AND {_d('chk.screen_failure_date')} IS NULL THEN 'bad_date:screen_failure_date' END,
      CASE WHEN coalesce(chk.discontinued_date, '') <> '' AND {_d('chk.discontinued_date')} IS NULL THEN 'bad_date:discontinued_date' END,
      CASE WHEN coalesce(chk.screen_date, '') = '' THEN 'missing_screen_date' END,
      CASE WHEN {_d('chk.randomization_date')} < {_d('chk.screen_date')} THEN 'randomized_before_screen' END,
      CASE WHEN NOT has_site THEN 'no_site' END], lambda x: x IS NOT NULL) AS problems
  FROM chk)
SELECT id, study, subject_id, site_number, status, screen_date, enrollment_date, randomization_date,
       informed_consent_date, screen_failure_date, discontinued_date, len(problems) = 0 AS valid, problems
FROM pr
"""

OVERALL_ENROLLMENT_SQL = "WITH " + _BASE + """,
a AS (SELECT study, coalesce(sum(target_enrollment), 0) AS total_target, sum(current_enrollment) AS total_enrolled FROM sm GROUP BY study),
b AS (SELECT study, count(*) FILTER (WHERE status = 'Randomized') AS r, count(*) FILTER (WHERE status = 'Screen Failed') AS f,
             count(*) AS n FROM subj GROUP BY study)
SELECT a.study, CAST(a.total_target AS BIGINT) AS total_target, CAST(a.total_enrolled AS BIGINT) AS total_enrolled,
  CASE WHEN a.total_target <> 0 THEN round(100.0 * a.total_enrolled / a.total_target, 1) ELSE 0.0 END AS overall_percentage,
  coalesce(b.r, 0) AS randomized_subjects, coalesce(b.f, 0) AS screen_failed_subjects, coalesce(b.n, 0) AS total_screened,
  CASE WHEN coalesce(b.n, 0) > 0 THEN round(100.0 * b.f / b.n, 1) ELSE 0.0 END AS screen_failure_rate
FROM a LEFT JOIN b ON a.study = b.study
"""

SITE_RANKING_SQL = "WITH " + _BASE + """
SELECT study, CAST(row_number() OVER (PARTITION BY study ORDER BY enrollment_percentage DESC NULLS LAST, site_id) AS INTEGER) AS rank,
       site_id, site_number, site_name, round(enrollment_percentage, 1) AS enrollment_percentage, current_enrollment,
       target_enrollment, risk_level, round(avg_monthly_enrollment, 1) AS avg_monthly_enrollment
FROM sm
"""

UNDERPERFORMING_SITES_SQL = "WITH " + _BASE + """
SELECT site_id, site_number, site_name, current_percentage, current_enrollment, target_enrollment,
       projected_final_enrollment, shortfall, risk_level, days_remaining
FROM under ORDER BY shortfall DESC, site_id
"""

SITE_ENROLLMENT_PROJECTION_SQL = "WITH " + _BASE + """
SELECT site_id, site_name, current_enrollment, CAST(trunc(projected) AS BIGINT) AS projected_final,
       round(100.0 * projected / target_enrollment, 1) AS projected_percentage,
       projected >= target_enrollment AS will_meet_target,
       greatest(0, target_enrollment - CAST(trunc(projected) AS BIGINT)) AS shortfall
FROM proj WHERE avg_monthly_enrollment IS NOT NULL AND target_enrollment > 0
"""

SITE_SCREENING_EFFICIENCY_SQL = "WITH " + _BASE + " SELECT * FROM eff"

REGION_ENROLLMENT_TRENDS_SQL = "WITH " + _BASE + """
SELECT region, coalesce(round(avg(avg_monthly_enrollment), 1), 0.0) AS avg_monthly_enrollment,
       count(*) AS sites, sum(current_enrollment) AS total_enrolled
FROM sm GROUP BY region
"""

MONITOR_PERFORMANCE_SQL = "WITH " + _BASE + """,
g AS (SELECT study, monitor_id, min(monitor_name) AS monitor_name, count(*) AS sites,
             round(avg(enrollment_percentage), 1) AS avg_enrollment_rate
      FROM sm WHERE monitor_id IS NOT NULL GROUP BY study, monitor_id)
SELECT *, max(avg_enrollment_rate) OVER (PARTITION BY study) - avg_enrollment_rate AS gap_to_best FROM g
"""

SITE_MONTHLY_HISTORY_SQL = "WITH " + _BASE + " SELECT * FROM hist"

SITE_TREND_PROFILE_SQL = "WITH " + _BASE + """
SELECT site_id, arg_max(performance_trend, month) AS latest_trend, count(*) AS months,
       round(avg(enrolled), 1) AS avg_monthly_rate,
       round(100.0 * count(*) FILTER (WHERE performance_trend = 'Improving') / count(*), 1) AS improving_share,
       list_reverse(list(enrolled ORDER BY month DESC)[1:6]) AS last_six
FROM hist GROUP BY site_id
"""

SITE_INTERVENTIONS_SQL = "WITH " + _BASE + """
SELECT u.site_id, u.site_name,
  list_concat(
    CASE WHEN u.current_percentage < 50 THEN ['URGENT: Site requires immediate intervention - consider additional CRA support',
                                              'Review site activation and patient referral processes'] ELSE [] END,
    CASE WHEN u.shortfall > 10 THEN ['Consider protocol amendments or eligibility criteria review'] ELSE [] END,
    CASE WHEN e.avg_screening_days > 7.5 THEN ['Optimize screening process - currently taking longer than high-performing sites'] ELSE [] END
  ) AS messages
FROM under u LEFT JOIN eff e ON u.site_id = e.site_id
"""

SITE_ALTERNATIVES_SQL = "WITH " + _BASE + """,
hs AS (SELECT site_id, avg(enrolled) AS m,
              count(*) FILTER (WHERE performance_trend IN ('Improving', 'Stable')) / count(*) AS share
       FROM hist GROUP BY site_id),
cand AS (
  SELECT s.site_id AS recommended_site_id, s.study, s.region,
    round(CASE WHEN hs.m IS NOT NULL THEN 0.7 * hs.m + 30 * hs.share ELSE s.avg_monthly_enrollment * 10 END, 1) AS historical_performance_score,
    CASE WHEN 1.0 * s.current_enrollment / s.target_enrollment < 0.8 THEN 'High Availability'
         WHEN 1.0 * s.current_enrollment / s.target_enrollment < 0.95 THEN 'Moderate Availability'
         ELSE 'Limited Availability' END AS capacity_availability,
    CASE WHEN 1.0 * s.current_enrollment / s.target_enrollment < 0.8 THEN 0.9
         WHEN 1.0 * s.current_enrollment / s.target_enrollment < 0.95 THEN 0.7 ELSE 0.4 END AS success_probability
  FROM sm s LEFT JOIN hs ON s.site_id = hs.site_id WHERE s.enrollment_percentage > 85),
pairs AS (
  SELECT u.site_id, c.recommended_site_id, c.historical_performance_score,
    CASE WHEN u.region = c.region THEN 'Same Region' ELSE 'Different Region' END AS geographic_proximity,
    c.capacity_availability, c.success_probability,
    row_number() OVER (PARTITION BY u.site_id ORDER BY c.success_probability DESC,
                       c.historical_performance_score DESC, c.recommended_site_id) AS rank
  FROM under u JOIN cand c ON u.study = c.study AND u.site_id <> c.recommended_site_id)
SELECT site_id, CAST(rank AS INTEGER) AS rank, recommended_site_id, historical_performance_score,
       geographic_proximity, capacity_availability, success_probability
FROM pairs WHERE rank <= 3
"""
