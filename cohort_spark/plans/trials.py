"""Trial-registry queries over the flat registry export: cleaned per-trial features,
search, status/phase/condition/intervention/country/sponsor counts, enrolment and
duration distributions, monthly starts, location competition and the landscape.

Multi-valued cells are '|'-packed text; they are split into arrays with built-in
higher-order functions and exploded only where a count per element is needed.
Quantiles use Spark's exact ``percentile``, whose aggregation buffer is a histogram of
distinct values (bounded here by the enrolment and rounded-duration domains), merged
from per-partition partial aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.operators.ranking import global_rank
from cohort_spark.sources import read_table

DEFAULT_AS_OF = "2025-06-30"
# Name keywords that class a sponsor (case-sensitive), tested in this order.
INDUSTRY_KEYWORDS = ["Inc", "Ltd", "Corp", "Company", "Pharmaceutical", "Pharma", "Therapeutics"]
ACADEMIC_KEYWORDS = ["University", "Hospital", "Medical Center", "Institute", "Foundation"]


def _date(c: str):
    x = F.col(c)
    return F.coalesce(
        F.when(x.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(x, "yyyy-MM-dd")),
        F.when(x.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_date(x, "yyyy-MM")),
        F.when(x.rlike(r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"), F.try_to_date(x, "MMMM d, yyyy")),
    )


def _split(c: str):
    return F.split(F.col(c), r"\|")


def countries_of(locations):
    """Distinct trimmed texts after the last ',' of each '|'-separated part, sorted."""
    parts = F.split(locations, r"\|")
    return F.coalesce(
        F.array_sort(F.array_distinct(F.transform(parts, lambda p: F.trim(F.element_at(F.split(p, ","), -1))))),
        F.array().cast("array<string>"),
    )


def intervention_types_of(interventions):
    parts = F.filter(F.split(interventions, r"\|"), lambda p: p.contains(":"))
    return F.coalesce(
        F.array_sort(F.array_distinct(F.transform(parts, lambda p: F.trim(F.substring_index(p, ":", 1))))),
        F.array().cast("array<string>"),
    )


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_registry")


def _features(df: DataFrame, as_of) -> DataFrame:
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    start, primary = _date("start_date"), _date("primary_completion_date")
    enr = F.col("enrollment")
    age = F.round(F.datediff(F.lit(day), start) / 365.25, 1)
    f = df.select(
        "*",
        F.upper(F.trim("study_status")).alias("status"),
        start.alias("start_dt"),
        primary.alias("primary_dt"),
        F.when(F.col("locations").isNull(), 0).otherwise(F.size(_split("locations"))).cast("int").alias("location_count"),
        countries_of(F.col("locations")).alias("countries"),
        F.coalesce(_split("phases"), F.array().cast("array<string>")).alias("phase_list"),
        F.round(F.datediff(primary, start) / 30.44, 1).alias("planned_duration_months"),
        intervention_types_of(F.col("interventions")).alias("intervention_types"),
        F.when((enr > 0) & (enr <= 50), "Small (<50)").when((enr > 50) & (enr <= 100), "Medium (50-100)")
        .when((enr > 100) & (enr <= 300), "Large (100-300)").when(enr > 300, "Very Large (>300)")
        .alias("enrollment_category"),
        age.alias("study_age_years"),
    )
    a = F.col("study_age_years")
    return f.select(
        "*",
        (F.size("countries") > 1).alias("is_international"),
        F.array_contains("phase_list", "PHASE1").alias("is_early_phase"),
        F.array_contains("intervention_types", "DRUG").alias("has_drug_intervention"),
        F.when(a <= 0, "Future").when(a <= 1, "New (<1yr)").when(a <= 3, "Recent (1-3yr)")
        .when(a <= 5, "Established (3-5yr)").when(a > 5, "Mature (>5yr)").alias("age_category"),
    )


def trial_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleaned registry rows with derived per-trial features."""
    f = _features(registry(spark, data_dir), as_of)
    return f.select(
        "nct_number", "status", F.col("start_dt").alias("start_date"),
        F.col("primary_dt").alias("primary_completion_date"), "enrollment", "location_count", "countries",
        "is_international", "phase_list", "is_early_phase", "planned_duration_months", "intervention_types",
        "has_drug_intervention", "enrollment_category", "study_age_years", "age_category",
    )


def write_trial_features(spark: SparkSession, data_dir: str, out_dir: str, as_of=DEFAULT_AS_OF) -> None:
    trial_features(spark, data_dir, as_of).write.parquet(out_dir)


def _rx(c, pattern: str):
    return F.coalesce(c.rlike("(?i)" + pattern), F.lit(False))


def trial_search(spark: SparkSession, data_dir: str, condition=None, intervention=None, status=None,
                 phase=None, sponsor=None) -> DataFrame:
    """Trials matching every given criterion (case-insensitive regular expressions)."""
    df = registry(spark, data_dir).withColumn("status", F.upper(F.trim("study_status")))
    for col, pattern in (("conditions", condition), ("interventions", intervention), ("status", status),
                         ("phases", phase), ("sponsor", sponsor)):
        if pattern:
            df = df.where(_rx(F.col(col), pattern))
    return df.select("nct_number", "study_title", "status", "conditions", "interventions", "phases",
                     "sponsor", "enrollment")


def trial_detail(spark: SparkSession, data_dir: str, nct_number: str | None = None) -> DataFrame:
    """One trial by number with its cleaned fields; an unknown number gives one row with
    an error message (default: the lowest trial number)."""
    r = registry(spark, data_dir)
    if nct_number is None:
        nct_number = r.agg(F.min("nct_number")).collect()[0][0]
    hit = _features(r.where(F.col("nct_number") == nct_number), DEFAULT_AS_OF).select(
        "nct_number", "study_title", "status", "conditions", "interventions", "phases", "sponsor", "enrollment",
        F.col("start_dt").alias("start_date"), F.col("primary_dt").alias("primary_completion_date"),
        "locations", F.lit(None).cast("string").alias("error"))
    miss = spark.createDataFrame([(nct_number, f"trial {nct_number} not found")], "nct_number string, error string")
    miss = miss.join(hit.select("nct_number"), "nct_number", "left_anti")
    return hit.unionByName(miss, allowMissingColumns=True)


def trial_registry_filters(spark: SparkSession, data_dir: str, statuses=("RECRUITING", "NOT_YET_RECRUITING"),
                           phases=("PHASE2", "PHASE3"), funder_types=None, country: str | None = "United States",
                           min_age_years: float | None = None, max_age_years: float | None = None,
                           sex: str | None = None, nct_numbers=None) -> DataFrame:
    """Registry rows passing every given list filter: cleaned status in ``statuses``, any
    listed phase in ``phases``, funder type, a location in ``country``, minimum age
    within [min_age_years, max_age_years] (text like '18 Years'), sex (ALL always
    passes), or an explicit list of trial numbers."""
    r = registry(spark, data_dir).withColumn("status", F.upper(F.trim("study_status")))
    if nct_numbers:
        r = r.where(F.col("nct_number").isin(list(nct_numbers)))
    if statuses:
        r = r.where(F.col("status").isin([x.upper() for x in statuses]))
    if phases:
        r = r.where(F.arrays_overlap(F.coalesce(_split("phases"), F.array().cast("array<string>")),
                                     F.array(*[F.lit(p) for p in phases])))
    if funder_types:
        r = r.where(F.col("funder_type").isin(list(funder_types)))
    if country:
        r = r.where(F.array_contains(countries_of(F.col("locations")), country))
    unit = F.lower(F.regexp_extract("min_age", r"^[0-9.]+\s*([A-Za-z]+?)s?\s*$", 1))
    per_year = F.when(unit == "month", 12.0).when(unit == "week", 52.18).when(unit == "day", 365.25).when(unit == "hour", 8766.0).otherwise(1.0)
    age = F.expr("try_cast(regexp_extract(min_age, '^([0-9.]+)', 1) as double)") / per_year
    if min_age_years is not None:
        r = r.where(age >= min_age_years)
    if max_age_years is not None:
        r = r.where(age <= max_age_years)
    if sex:
        r = r.where(F.upper("sex").isin(sex.upper(), "ALL"))
    return r.select("nct_number", "study_title", "status", "phases", "funder_type", "sponsor", "min_age", "sex",
                    "enrollment", "locations")


def search_figures(matches: DataFrame) -> DataFrame:
    """Side figures of a search: matches, enrolment sum, mean over all matches."""
    return matches.agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("enrollment"), F.lit(0)).alias("enrollment_sum"),
        (F.coalesce(F.sum("enrollment"), F.lit(0)) / F.greatest(F.count(F.lit(1)), F.lit(1))).alias("enrollment_mean"),
    )


def trial_portfolio_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-row registry summary."""
    f = _features(registry(spark, data_dir), as_of)
    d = F.col("planned_duration_months")
    return f.agg(
        F.count(F.lit(1)).alias("total_trials"),
        F.count_distinct("conditions").alias("unique_conditions"),
        F.coalesce(F.sum("enrollment"), F.lit(0)).cast("long").alias("total_planned_enrollment"),
        F.round(F.avg("enrollment")).cast("long").alias("avg_enrollment_per_trial"),
        F.percentile("enrollment", 0.5).cast("long").alias("median_enrollment"),
        F.count_if("is_international").alias("international_trials"),
        F.round(F.avg("location_count"), 1).alias("avg_locations_per_trial"),
        F.round(F.avg(d), 1).alias("avg_study_duration_months"),
        F.round(F.percentile(d, 0.5), 1).alias("median_study_duration_months"),
    )


def _with_total(counts: DataFrame, total: DataFrame) -> DataFrame:
    return counts.crossJoin(F.broadcast(total))


def trial_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials per cleaned status with share, plus active/completed/recruiting totals."""
    r = registry(spark, data_dir).select(F.upper(F.trim("study_status")).alias("status"))
    per = r.groupBy("status").agg(F.count(F.lit(1)).alias("trials"))
    s = F.col("status")
    extra = r.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(s.isin("RECRUITING", "ACTIVE, NOT RECRUITING", "ACTIVE_NOT_RECRUITING")).alias("_a"),
        F.count_if(s == "COMPLETED").alias("_c"),
        F.count_if(s == "RECRUITING").alias("_r"),
    )
    extra_rows = extra.select("_total", F.inline(F.array(
        F.struct(F.lit("*ACTIVE").alias("status"), F.col("_a").alias("trials")),
        F.struct(F.lit("*COMPLETED").alias("status"), F.col("_c").alias("trials")),
        F.struct(F.lit("*RECRUITING").alias("status"), F.col("_r").alias("trials")),
    )))
    rows = _with_total(per, extra.select("_total")).unionByName(extra_rows)
    return rows.select("status", "trials", F.round(100.0 * F.col("trials") / F.col("_total"), 1).alias("share"))


def trial_phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each phase over packed phase lists, plus the early-phase share."""
    r = registry(spark, data_dir).select("phases")
    per = r.where(F.col("phases").isNotNull()).select(F.explode(F.transform(_split("phases"), F.trim)).alias("phase"))
    per = per.groupBy("phase").agg(F.count(F.lit(1)).alias("n")).withColumn("share", F.lit(None).cast("double"))
    early = r.agg(
        F.count_if(F.coalesce(F.array_contains(_split("phases"), "PHASE1"), F.lit(False))).alias("n"),
        F.count(F.lit(1)).alias("_total"),
    ).select(F.lit("*EARLY").alias("phase"), "n", F.round(100.0 * F.col("n") / F.col("_total"), 1).alias("share"))
    return per.unionByName(early)


def trial_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each condition across trials, ranked (first ten = top conditions)."""
    r = registry(spark, data_dir).where(F.col("conditions").isNotNull())
    c = r.select(F.explode(F.transform(_split("conditions"), F.trim)).alias("condition"))
    g = c.groupBy("condition").agg(F.count(F.lit(1)).alias("n"))
    return global_rank(g, [F.col("n").desc(), F.col("condition").asc()])


def trial_intervention_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials per intervention type with the share of all trials."""
    r = registry(spark, data_dir)
    total = r.agg(F.count(F.lit(1)).alias("_total"))
    t = r.select(F.explode(intervention_types_of(F.col("interventions"))).alias("intervention_type"))
    g = t.groupBy("intervention_type").agg(F.count(F.lit(1)).alias("trials"))
    return _with_total(g, total).select(
        "intervention_type", "trials", F.round(100.0 * F.col("trials") / F.col("_total"), 1).alias("share")
    )


def trial_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials per country, ranked, plus the international trials row."""
    r = registry(spark, data_dir).select(countries_of(F.col("locations")).alias("countries"))
    total = r.agg(F.count(F.lit(1)).alias("_total"), F.count_if(F.size("countries") > 1).alias("_intl"))
    g = r.select(F.explode("countries").alias("country")).groupBy("country").agg(F.count(F.lit(1)).alias("trials"))
    g = g.withColumn("rank", F.row_number().over(Window.orderBy(F.col("trials").desc(), "country")).cast("int"))
    intl = total.select(F.lit("*INTERNATIONAL").alias("country"), F.col("_intl").alias("trials"),
                        F.lit(None).cast("int").alias("rank"))
    rows = g.unionByName(intl)
    return _with_total(rows, total.select("_total")).select(
        "country", "trials", "rank", F.round(100.0 * F.col("trials") / F.col("_total"), 1).alias("share")
    )


def _enrollment_stats(df: DataFrame) -> DataFrame:
    e = F.col("enrollment")
    x = df.where(e.isNotNull())
    return x.agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg(e), 1).alias("mean"),
        F.percentile(e, 0.5).cast("long").alias("median"),
        F.round(F.stddev_samp(e), 1).alias("std"),
        F.min(e).alias("min"), F.max(e).alias("max"),
        F.percentile(e, 0.25).cast("long").alias("q25"),
        F.percentile(e, 0.75).cast("long").alias("q75"),
        F.count_if((e > 0) & (e <= 50)).alias("small"),
        F.count_if((e > 50) & (e <= 100)).alias("medium"),
        F.count_if((e > 100) & (e <= 300)).alias("large"),
        F.count_if(e > 300).alias("very_large"),
    )


def trial_enrollment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of planned enrolment: mean, median, spread, quartiles, size classes."""
    return _enrollment_stats(registry(spark, data_dir))


def _duration_stats(f: DataFrame) -> DataFrame:
    d = F.col("planned_duration_months")
    a = F.col("age_category")
    return f.agg(
        F.round(F.avg(d), 1).alias("mean_months"),
        F.round(F.percentile(d, 0.5), 1).alias("median_months"),
        F.round(F.stddev_samp(d), 1).alias("std_months"),
        F.round(F.min(d), 1).alias("min_months"),
        F.round(F.max(d), 1).alias("max_months"),
        F.count_if(a == "Future").alias("future"),
        F.count_if(a == "New (<1yr)").alias("new"),
        F.count_if(a == "Recent (1-3yr)").alias("recent"),
        F.count_if(a == "Established (3-5yr)").alias("established"),
        F.count_if(a == "Mature (>5yr)").alias("mature"),
    )


def trial_duration_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distribution of planned duration in months and trial counts by age class."""
    return _duration_stats(_features(registry(spark, data_dir), as_of))


def sponsor_class(name):
    """'Industry' or 'Academic' by name keywords (case-sensitive), else 'Other'."""
    ind = None
    for kw in INDUSTRY_KEYWORDS:
        ind = name.contains(kw) if ind is None else (ind | name.contains(kw))
    aca = None
    for kw in ACADEMIC_KEYWORDS:
        aca = name.contains(kw) if aca is None else (aca | name.contains(kw))
    return F.when(ind, "Industry").when(aca, "Academic").otherwise("Other")


def trial_sponsor_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials per sponsor, ranked, with the sponsor's Industry/Academic/Other class."""
    r = registry(spark, data_dir).where(F.col("sponsor").isNotNull())
    g = r.groupBy("sponsor").agg(F.count(F.lit(1)).alias("trials"))
    g = g.withColumn("sponsor_class", sponsor_class(F.col("sponsor")))
    return global_rank(g, [F.col("trials").desc(), F.col("sponsor").asc()]).select(
        "sponsor", "trials", "rank", "sponsor_class")


def trial_monthly_starts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, months_back: int = 12,
                         condition=None) -> DataFrame:
    """New trial starts per month since as_of minus months_back, with a growth flag."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    r = registry(spark, data_dir).withColumn("_start", _date("start_date"))
    if condition:
        r = r.where(_rx(F.col("conditions"), condition))
    r = r.where(F.col("_start") >= F.add_months(F.lit(day), -months_back))
    g = r.groupBy(F.trunc("_start", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_trials"),
        F.sum(F.coalesce("enrollment", F.lit(0))).cast("long").alias("total_enrollment"),
        F.count_distinct("sponsor").alias("unique_sponsors"),
    )
    g = g.withColumn("avg_enrollment_per_trial", F.round(F.col("total_enrollment") / F.col("new_trials"), 1))
    # The month table has one row per calendar month, so an unpartitioned window is small.
    w_all = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = Window.orderBy(F.col("month").desc())
    g = g.withColumn("_rn", F.row_number().over(ordered))
    n_months = F.count(F.lit(1)).over(w_all)
    last = F.max(F.when(F.col("_rn") == 1, F.col("new_trials"))).over(w_all)
    third = F.max(F.when(F.col("_rn") == 3, F.col("new_trials"))).over(w_all)
    trend = F.when((n_months > 6) & (third < last), "Increasing").otherwise("Stable")
    return g.select("month", "new_trials", "total_enrollment", "unique_sponsors", "avg_enrollment_per_trial",
                    trend.alias("growth_trend"))


def trial_location_competition(spark: SparkSession, data_dir: str, state="CA", city=None,
                               condition=None) -> DataFrame:
    """Recruiting trials with a site in the state and/or city, with competition labels."""
    r = registry(spark, data_dir).where(F.upper(F.trim("study_status")) == "RECRUITING")
    if condition:
        r = r.where(_rx(F.col("conditions"), condition))
    parts = _split("locations")

    def matches(p):
        f = F.split(p, ",")
        cond = F.lit(True)
        if city:
            cond = cond & (F.lower(F.trim(F.try_element_at(f, F.lit(2)))) == city.lower())
        if state:
            cond = cond & (F.lower(F.trim(F.try_element_at(f, F.lit(3)))) == state.lower())
        return F.coalesce(cond, F.lit(False))

    t = r.select(
        "nct_number", "sponsor", F.coalesce("enrollment", F.lit(0)).alias("enrollment"),
        F.filter(parts, matches).alias("matching_locations"),
        F.size(parts).cast("int").alias("total_locations"),
    ).where(F.size("matching_locations") > 0)
    totals = t.agg(F.count(F.lit(1)).alias("_n"), F.sum("enrollment").alias("_cap"))
    return _with_total(t, totals).select(
        "nct_number", "sponsor", "enrollment", "matching_locations", "total_locations",
        F.when(F.col("_n") > 10, "High").when(F.col("_n") > 5, "Medium").otherwise("Low").alias("competition_level"),
        F.when(F.col("_cap") > 5000, "High").when(F.col("_cap") > 2000, "Medium").otherwise("Low").alias("market_saturation"),
    )


def trial_landscape(spark: SparkSession, data_dir: str, condition=None) -> DataFrame:
    """Competitive landscape: concentration, early-phase share, US count, tiers."""
    r = registry(spark, data_dir)
    if condition:
        r = r.where(_rx(F.col("conditions"), condition))
    r = r.withColumn("status", F.upper(F.trim("study_status")))
    rec = F.col("status") == "RECRUITING"
    enr = F.coalesce("enrollment", F.lit(0))
    base = r.agg(
        F.count(F.lit(1)).alias("total_studies"),
        F.count_if(rec).alias("recruiting_studies"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed_studies"),
        F.coalesce(F.sum(enr), F.lit(0)).cast("long").alias("total_planned_enrollment"),
        F.coalesce(F.sum(F.when(rec, enr)), F.lit(0)).cast("long").alias("recruiting_capacity"),
        F.count_distinct("sponsor").alias("unique_sponsors"),
        F.count_if(F.coalesce(F.col("phases").contains("PHASE1"), F.lit(False))).alias("_early"),
        F.count_if(F.array_contains(countries_of(F.col("locations")), "United States")).alias("us_studies"),
    )
    sp = r.where(F.col("sponsor").isNotNull()).groupBy("sponsor").agg(F.count(F.lit(1)).alias("n"))
    # Only the ten largest sponsors matter: a top-10 (per-partition partial top-k), then
    # a rank over those ten rows.
    sp = sp.orderBy(F.col("n").desc(), "sponsor").limit(10)
    sp = sp.withColumn("_rk", F.row_number().over(Window.orderBy(F.col("n").desc(), "sponsor")))
    top = sp.agg(
        F.coalesce(F.sum(F.when(F.col("_rk") <= 5, F.col("n"))), F.lit(0)).alias("_t5"),
        F.coalesce(F.sum(F.when(F.col("_rk") <= 10, F.col("n"))), F.lit(0)).alias("_t10"),
    )
    j = base.crossJoin(top)
    tot = F.col("total_studies")

    def share(c):
        return F.when(tot > 0, F.round(100.0 * F.col(c) / tot, 1)).otherwise(0.0)

    return j.select(
        "total_studies", "recruiting_studies", "completed_studies", "total_planned_enrollment",
        "recruiting_capacity", "unique_sponsors", share("_t5").alias("top5_share"), share("_t10").alias("top10_share"),
        share("_early").alias("early_phase_pct"), "us_studies",
        F.when(F.col("recruiting_studies") > 50, "High").when(F.col("recruiting_studies") > 20, "Medium")
        .otherwise("Low").alias("competition_intensity"),
        F.when(tot > 100, "Mature").when(tot > 50, "Developing").otherwise("Emerging").alias("market_maturity"),
        F.when(F.col("recruiting_capacity") > 10000, "High").when(F.col("recruiting_capacity") > 5000, "Medium")
        .otherwise("Low").alias("entry_barriers"),
    )


def trial_enrollment_benchmark(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every trial's enrolment and duration against registry-wide median, q75 and mean."""
    f = _features(registry(spark, data_dir), as_of)
    stats = _enrollment_stats(f).select(F.col("median").alias("_med"), F.col("q75").alias("_q75")).crossJoin(
        _duration_stats(f).select(F.col("median_months").alias("_dmed"), F.col("mean_months").alias("_dmean"))
    )
    rows = f.where(F.col("enrollment").isNotNull() & F.col("planned_duration_months").isNotNull())
    j = _with_total(rows, stats)
    e, d = F.col("enrollment"), F.col("planned_duration_months")
    return j.select(
        "nct_number", "enrollment", "planned_duration_months",
        F.when(e <= F.col("_med"), "Below median (smaller than typical)")
        .otherwise("Above median (larger than typical)").alias("enrollment_benchmark"),
        F.when(d <= F.col("_dmed"), "Below median (shorter than typical)")
        .otherwise("Above median (longer than typical)").alias("duration_benchmark"),
        F.when(e <= F.col("_q75"), "Reasonable").otherwise("Ambitious").alias("enrollment_feasibility"),
        F.when(d <= F.col("_dmean"), "Reasonable").otherwise("Extended").alias("duration_feasibility"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.


def _d(x: str) -> str:
    return (f"CAST(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m') "
            f"WHEN regexp_full_match({x}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') THEN try_strptime({x}, '%B %d, %Y') END AS DATE)")


_COUNTRIES = "coalesce(list_sort(list_distinct(list_transform(string_split(locations, '|'), lambda p: trim(string_split(p, ',')[-1])))), [])"
_TYPES = ("coalesce(list_sort(list_distinct(list_transform(list_filter(string_split(interventions, '|'), lambda p: contains(p, ':')), "
          "lambda p: trim(split_part(p, ':', 1))))), [])")

_FEAT = f"""
f0 AS (
  SELECT *, upper(trim(study_status)) AS status, {_d('start_date')} AS start_dt, {_d('primary_completion_date')} AS primary_dt,
    CAST(CASE WHEN locations IS NULL THEN 0 ELSE len(string_split(locations, '|')) END AS INTEGER) AS location_count,
    {_COUNTRIES} AS countries,
    coalesce(string_split(phases, '|'), []) AS phase_list,
    {_TYPES} AS intervention_types
  FROM trial_registry),
f1 AS (
  SELECT *, round(date_diff('day', start_dt, primary_dt) / 30.44, 1) AS planned_duration_months,
    round(date_diff('day', start_dt, DATE '2025-06-30') / 365.25, 1) AS study_age_years,
    CASE WHEN enrollment > 0 AND enrollment <= 50 THEN 'Small (<50)' WHEN enrollment > 50 AND enrollment <= 100 THEN 'Medium (50-100)'
         WHEN enrollment > 100 AND enrollment <= 300 THEN 'Large (100-300)' WHEN enrollment > 300 THEN 'Very Large (>300)' END AS enrollment_category
  FROM f0),
feat AS (
  SELECT *, len(countries) > 1 AS is_international, list_contains(phase_list, 'PHASE1') AS is_early_phase,
    list_contains(intervention_types, 'DRUG') AS has_drug_intervention,
    CASE WHEN study_age_years <= 0 THEN 'Future' WHEN study_age_years <= 1 THEN 'New (<1yr)'
         WHEN study_age_years <= 3 THEN 'Recent (1-3yr)' WHEN study_age_years <= 5 THEN 'Established (3-5yr)'
         WHEN study_age_years > 5 THEN 'Mature (>5yr)' END AS age_category
  FROM f1)
"""

TRIAL_FEATURES_SQL = "WITH " + _FEAT + """
SELECT nct_number, status, start_dt AS start_date, primary_dt AS primary_completion_date, enrollment, location_count,
       countries, is_international, phase_list, is_early_phase, planned_duration_months, intervention_types,
       has_drug_intervention, enrollment_category, study_age_years, age_category
FROM feat
"""

TRIAL_SEARCH_SQL = """
SELECT nct_number, study_title, upper(trim(study_status)) AS status, conditions, interventions, phases, sponsor, enrollment
FROM trial_registry
"""

TRIAL_PORTFOLIO_SUMMARY_SQL = "WITH " + _FEAT + """
SELECT count(*) AS total_trials, count(DISTINCT conditions) AS unique_conditions,
       CAST(coalesce(sum(enrollment), 0) AS BIGINT) AS total_planned_enrollment,
       CAST(round(avg(enrollment)) AS BIGINT) AS avg_enrollment_per_trial,
       CAST(trunc(quantile_cont(enrollment, 0.5)) AS BIGINT) AS median_enrollment,
       count(*) FILTER (WHERE is_international) AS international_trials,
       round(avg(location_count), 1) AS avg_locations_per_trial,
       round(avg(planned_duration_months), 1) AS avg_study_duration_months,
       round(quantile_cont(planned_duration_months, 0.5), 1) AS median_study_duration_months
FROM feat
"""

TRIAL_STATUS_COUNTS_SQL = """
WITH r AS (SELECT upper(trim(study_status)) AS status FROM trial_registry),
t AS (SELECT count(*) AS total FROM r),
rows AS (
  SELECT status, count(*) AS trials FROM r GROUP BY status
  UNION ALL SELECT '*ACTIVE', count(*) FILTER (WHERE status IN ('RECRUITING', 'ACTIVE, NOT RECRUITING', 'ACTIVE_NOT_RECRUITING')) FROM r
  UNION ALL SELECT '*COMPLETED', count(*) FILTER (WHERE status = 'COMPLETED') FROM r
  UNION ALL SELECT '*RECRUITING', count(*) FILTER (WHERE status = 'RECRUITING') FROM r)
SELECT status, trials, round(100.0 * trials / total, 1) AS share FROM rows, t
"""

TRIAL_PHASE_COUNTS_SQL = """
SELECT phase, count(*) AS n, CAST(NULL AS DOUBLE) AS share
FROM (SELECT trim(unnest(string_split(phases, '|'))) AS phase FROM trial_registry WHERE phases IS NOT NULL) GROUP BY phase
UNION ALL
SELECT '*EARLY', count(*) FILTER (WHERE coalesce(list_contains(string_split(phases, '|'), 'PHASE1'), false)),
       round(100.0 * count(*) FILTER (WHERE coalesce(list_contains(string_split(phases, '|'), 'PHASE1'), false)) / count(*), 1)
FROM trial_registry
"""

TRIAL_CONDITION_COUNTS_SQL = """
WITH c AS (SELECT trim(unnest(string_split(conditions, '|'))) AS condition FROM trial_registry WHERE conditions IS NOT NULL),
g AS (SELECT condition, count(*) AS n FROM c GROUP BY condition)
SELECT condition, n, CAST(row_number() OVER (ORDER BY n DESC, condition) AS INTEGER) AS rank FROM g
"""

TRIAL_INTERVENTION_TYPES_SQL = f"""
WITH t AS (SELECT unnest({_TYPES}) AS intervention_type FROM trial_registry),
n AS (SELECT count(*) AS total FROM trial_registry)
SELECT intervention_type, count(*) AS trials, round(100.0 * count(*) / any_value(n.total), 1) AS share
FROM t, n GROUP BY intervention_type
"""

TRIAL_COUNTRY_COUNTS_SQL = f"""
WITH r AS (SELECT {_COUNTRIES} AS countries FROM trial_registry),
n AS (SELECT count(*) AS total, count(*) FILTER (WHERE len(countries) > 1) AS intl FROM r),
g AS (SELECT country, count(*) AS trials FROM (SELECT unnest(countries) AS country FROM r) GROUP BY country),
rows AS (
  SELECT country, trials, CAST(row_number() OVER (ORDER BY trials DESC, country) AS INTEGER) AS rank FROM g
  UNION ALL SELECT '*INTERNATIONAL', intl, CAST(NULL AS INTEGER) FROM n)
SELECT country, trials, rank, round(100.0 * trials / total, 1) AS share FROM rows, n
"""

_ENR_STATS = """
SELECT count(*) AS n, round(avg(enrollment), 1) AS mean, CAST(trunc(quantile_cont(enrollment, 0.5)) AS BIGINT) AS median,
       round(stddev_samp(enrollment), 1) AS std, min(enrollment) AS min, max(enrollment) AS max,
       CAST(trunc(quantile_cont(enrollment, 0.25)) AS BIGINT) AS q25, CAST(trunc(quantile_cont(enrollment, 0.75)) AS BIGINT) AS q75,
       count(*) FILTER (WHERE enrollment > 0 AND enrollment <= 50) AS small,
       count(*) FILTER (WHERE enrollment > 50 AND enrollment <= 100) AS medium,
       count(*) FILTER (WHERE enrollment > 100 AND enrollment <= 300) AS large,
       count(*) FILTER (WHERE enrollment > 300) AS very_large
FROM trial_registry WHERE enrollment IS NOT NULL
"""

TRIAL_ENROLLMENT_STATS_SQL = _ENR_STATS

_DUR_STATS = """
SELECT round(avg(planned_duration_months), 1) AS mean_months, round(quantile_cont(planned_duration_months, 0.5), 1) AS median_months,
       round(stddev_samp(planned_duration_months), 1) AS std_months, round(min(planned_duration_months), 1) AS min_months,
       round(max(planned_duration_months), 1) AS max_months,
       count(*) FILTER (WHERE age_category = 'Future') AS future, count(*) FILTER (WHERE age_category = 'New (<1yr)') AS new,
       count(*) FILTER (WHERE age_category = 'Recent (1-3yr)') AS recent,
       count(*) FILTER (WHERE age_category = 'Established (3-5yr)') AS established,
       count(*) FILTER (WHERE age_category = 'Mature (>5yr)') AS mature
FROM feat
"""

TRIAL_DURATION_STATS_SQL = "WITH " + _FEAT + _DUR_STATS

TRIAL_SPONSOR_CLASSES_SQL = """
WITH g AS (SELECT sponsor, count(*) AS trials FROM trial_registry WHERE sponsor IS NOT NULL GROUP BY sponsor)
SELECT sponsor, trials, CAST(row_number() OVER (ORDER BY trials DESC, sponsor) AS INTEGER) AS rank,
  CASE WHEN contains(sponsor, 'Inc') OR contains(sponsor, 'Ltd') OR contains(sponsor, 'Corp') OR contains(sponsor, 'Company')
         OR contains(sponsor, 'Pharmaceutical') OR contains(sponsor, 'Pharma') OR contains(sponsor, 'Therapeutics') THEN 'Industry'
       WHEN contains(sponsor, 'University') OR contains(sponsor, 'Hospital') OR contains(sponsor, 'Medical Center')
         OR contains(sponsor, 'Institute') OR contains(sponsor, 'Foundation') THEN 'Academic'
       ELSE 'Other' END AS sponsor_class
FROM g
"""

TRIAL_MONTHLY_STARTS_SQL = f"""
WITH r AS (SELECT *, {_d('start_date')} AS s FROM trial_registry),
g AS (
  SELECT CAST(date_trunc('month', s) AS DATE) AS month, count(*) AS new_trials,
         CAST(sum(coalesce(enrollment, 0)) AS BIGINT) AS total_enrollment, count(DISTINCT sponsor) AS unique_sponsors
  FROM r WHERE s >= DATE '2025-06-30' - INTERVAL 12 MONTH GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS rn, count(*) OVER () AS nm FROM g),
lt AS (SELECT max(CASE WHEN rn = 1 THEN new_trials END) AS last, max(CASE WHEN rn = 3 THEN new_trials END) AS third,
              max(nm) AS nm FROM k)
SELECT month, new_trials, total_enrollment, unique_sponsors, round(total_enrollment / new_trials, 1) AS avg_enrollment_per_trial,
       CASE WHEN lt.nm > 6 AND lt.third < lt.last THEN 'Increasing' ELSE 'Stable' END AS growth_trend
FROM k, lt
"""

TRIAL_LOCATION_COMPETITION_SQL = """
WITH r AS (
  SELECT nct_number, sponsor, coalesce(enrollment, 0) AS enrollment,
    list_filter(string_split(locations, '|'), lambda p: coalesce(lower(trim(string_split(p, ',')[3])) = 'ca', false)) AS matching_locations,
    CAST(len(string_split(locations, '|')) AS INTEGER) AS total_locations
  FROM trial_registry WHERE upper(trim(study_status)) = 'RECRUITING'),
k AS (SELECT * FROM r WHERE len(matching_locations) > 0),
t AS (SELECT count(*) AS n, sum(enrollment) AS cap FROM k)
SELECT nct_number, sponsor, enrollment, matching_locations, total_locations,
  CASE WHEN t.n > 10 THEN 'High' WHEN t.n > 5 THEN 'Medium' ELSE 'Low' END AS competition_level,
  CASE WHEN t.cap > 5000 THEN 'High' WHEN t.cap > 2000 THEN 'Medium' ELSE 'Low' END AS market_saturation
FROM k, t
"""

TRIAL_LANDSCAPE_SQL = f"""
WITH r AS (SELECT *, upper(trim(study_status)) AS status FROM trial_registry),
b AS (
  SELECT count(*) AS total_studies, count(*) FILTER (WHERE status = 'RECRUITING') AS recruiting_studies,
    count(*) FILTER (WHERE status = 'COMPLETED') AS completed_studies,
    CAST(coalesce(sum(coalesce(enrollment, 0)), 0) AS BIGINT) AS total_planned_enrollment,
    CAST(coalesce(sum(CASE WHEN status = 'RECRUITING' THEN coalesce(enrollment, 0) END), 0) AS BIGINT) AS recruiting_capacity,
    count(DISTINCT sponsor) AS unique_sponsors,
    count(*) FILTER (WHERE coalesce(contains(phases, 'PHASE1'), false)) AS early,
    count(*) FILTER (WHERE list_contains({_COUNTRIES}, 'United States')) AS us_studies
  FROM r),
sp AS (SELECT n, row_number() OVER (ORDER BY n DESC, sponsor) AS rk
       FROM (SELECT sponsor, count(*) AS n FROM r WHERE sponsor IS NOT NULL GROUP BY sponsor)),
tp AS (SELECT coalesce(sum(n) FILTER (WHERE rk <= 5), 0) AS t5, coalesce(sum(n) FILTER (WHERE rk <= 10), 0) AS t10 FROM sp)
SELECT total_studies, recruiting_studies, completed_studies, total_planned_enrollment, recruiting_capacity, unique_sponsors,
  CASE WHEN total_studies > 0 THEN round(100.0 * t5 / total_studies, 1) ELSE 0.0 END AS top5_share,
  CASE WHEN total_studies > 0 THEN round(100.0 * t10 / total_studies, 1) ELSE 0.0 END AS top10_share,
  CASE WHEN total_studies > 0 THEN round(100.0 * early / total_studies, 1) ELSE 0.0 END AS early_phase_pct,
  us_studies,
  CASE WHEN recruiting_studies > 50 THEN 'High' WHEN recruiting_studies > 20 THEN 'Medium' ELSE 'Low' END AS competition_intensity,
  CASE WHEN total_studies > 100 THEN 'Mature' WHEN total_studies > 50 THEN 'Developing' ELSE 'Emerging' END AS market_maturity,
  CASE WHEN recruiting_capacity > 10000 THEN 'High' WHEN recruiting_capacity > 5000 THEN 'Medium' ELSE 'Low' END AS entry_barriers
FROM b, tp
"""

TRIAL_ENROLLMENT_BENCHMARK_SQL = "WITH " + _FEAT + f""",
es AS ({_ENR_STATS}),
ds AS ({_DUR_STATS})
SELECT nct_number, enrollment, planned_duration_months,
  CASE WHEN enrollment <= es.median THEN 'Below median (smaller than typical)' ELSE 'Above median (larger than typical)' END AS enrollment_benchmark,
  CASE WHEN planned_duration_months <= ds.median_months THEN 'Below median (shorter than typical)' ELSE 'Above median (longer than typical)' END AS duration_benchmark,
  CASE WHEN enrollment <= es.q75 THEN 'Reasonable' ELSE 'Ambitious' END AS enrollment_feasibility,
  CASE WHEN planned_duration_months <= ds.mean_months THEN 'Reasonable' ELSE 'Extended' END AS duration_feasibility
FROM feat, es, ds
WHERE enrollment IS NOT NULL AND planned_duration_months IS NOT NULL
"""

TRIAL_REGISTRY_FILTERS_SQL = f"""
SELECT nct_number, study_title, upper(trim(study_status)) AS status, phases, funder_type, sponsor, min_age, sex, enrollment, locations
FROM trial_registry
WHERE upper(trim(study_status)) IN ('RECRUITING', 'NOT_YET_RECRUITING')
  AND len(list_intersect(coalesce(string_split(phases, '|'), []), ['PHASE2', 'PHASE3'])) > 0
  AND list_contains({_COUNTRIES}, 'United States')
"""

TRIAL_DETAIL_SQL = "WITH " + _FEAT + """
SELECT nct_number, study_title, status, conditions, interventions, phases, sponsor, enrollment,
       start_dt AS start_date, primary_dt AS primary_completion_date, locations, CAST(NULL AS VARCHAR) AS error
FROM feat WHERE nct_number = (SELECT min(nct_number) FROM trial_registry)
"""
