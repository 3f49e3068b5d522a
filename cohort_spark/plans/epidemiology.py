"""Recruitment epidemiology over metropolitan areas: eligible pools, penetration,
biomarker risk classes, feasibility scores, segments, rankings and rate scenarios.

Input is the table ``metros`` or a DataFrame like it (e.g. from ``read_metros_csv``). All
figures are column arithmetic and small aggregations; rankings use one window per
measure over an unpivoted table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.operators.phrases import LETTERS, phrases_in_texts
from cohort_spark.plans.registry import DESIGN, LOCATIONS, STATUS, latest_studies
from cohort_spark.session import written_once
from cohort_spark.sources import read_table
from cohort_spark.sources.tables import SCHEMAS

MEASURES = [
    "population_female_40plus", "incidence_rate_per_100k_female", "prevalence_1y_per_100k_female", "est_incidence_count",
    "est_prevalence_1y_count", "patient_density_index", "pd_l1_positive_pct", "brca_mutation_pct", "trial_eligibility_rate_pct",
    "est_biomarker_positive_pool", "est_trial_eligible_count",
]
# Feasibility weights: density index, eligibility rate, biomarker-positive share.
FEASIBILITY_WEIGHTS = (0.3, 0.4, 0.3)


def read_metros_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["metros"]).option("header", True).csv(path)


def metro_scores(metros: DataFrame) -> DataFrame:
    """Eligible pool, penetration %, biomarker risk class and feasibility score."""
    pool = F.col("population_female_40plus") * F.col("prevalence_1y_per_100k_female") / 100000
    pd_l1 = F.col("pd_l1_positive_pct")
    w1, w2, w3 = FEASIBILITY_WEIGHTS
    score = (F.col("patient_density_index") * w1 + F.col("trial_eligibility_rate_pct") / 100 * w2 + pd_l1 / 100 * w3)
    return metros.select(
        "*",
        pool.alias("total_eligible_pool"),
        F.round(F.try_divide(F.col("est_trial_eligible_count"), pool) * 100, 2).alias("market_penetration_potential"),
        F.when((pd_l1 > 0) & (pd_l1 <= 35), "Low").when((pd_l1 > 35) & (pd_l1 <= 40), "Medium")
        .when((pd_l1 > 40) & (pd_l1 <= 100), "High").alias("biomarker_risk"),
        F.round(score, 3).alias("feasibility_score"),
    )


def measure_summary(metros: DataFrame) -> DataFrame:
    """One row per measure: values, total, mean, median, sample deviation and range. Nulls
    are left out; a measure without values has null figures."""
    def figures(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.struct(F.lit(c).alias("measure"), F.count(v).alias("metros"), F.sum(v).alias("total"), F.avg(v).alias("mean"),
                        F.median(v).alias("median"), F.stddev_samp(v).alias("stddev"), F.min(v).alias("minimum"), F.max(v).alias("maximum"))

    return metros.agg(F.array(*[figures(c) for c in MEASURES]).alias("rows")).select(F.inline("rows"))


def biomarker_risk_counts(metros: DataFrame) -> DataFrame:
    """Metros per biomarker risk class."""
    return metro_scores(metros).groupBy("biomarker_risk").agg(F.count(F.lit(1)).alias("metros"))


def segments_of(metros: DataFrame) -> DataFrame:
    """High (>= 0.8), medium (0.6-0.8), low (< 0.6) and unrated feasibility: count, eligible
    total and members (the score is rounded to 3 decimals before the test)."""
    s = metro_scores(metros)
    f = F.col("feasibility_score")
    seg = F.when(f >= 0.8, "high").when(f >= 0.6, "medium").when(f < 0.6, "low").otherwise("unrated")
    g = s.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("est_trial_eligible_count").alias("total_eligible"),
        F.sort_array(F.collect_list(F.struct("metro", "state", "feasibility_score", "est_trial_eligible_count")))
        .alias("markets"),
    )
    segs = metros.sparkSession.createDataFrame([("high",), ("medium",), ("low",), ("unrated",)], "segment string")
    return segs.join(g, "segment", "left").select(
        "segment", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("total_eligible", F.lit(0)).cast("long").alias("total_eligible"), "markets")


def scenarios_of(metros: DataFrame, participants: int = 100, shares: tuple[float, ...] = (0.01, 0.05, 0.2)) -> DataFrame:
    """How many metros a trial must open to find its participants, if a given share of the
    eligible patients takes part: metros are opened from the largest eligible count down.
    ``metros_needed`` is null where all metros together do not suffice."""
    pools = metros.where(F.col("est_trial_eligible_count") > 0).groupBy(F.col("est_trial_eligible_count").alias("eligible")).agg(
        F.count(F.lit(1)).alias("metros"))
    # One row per distinct count, so the window stays small however many metros there are.
    before = Window.orderBy(F.col("eligible").desc()).rowsBetween(Window.unboundedPreceding, -1)
    pools = pools.select("eligible", "metros", F.coalesce(F.sum("metros").over(before), F.lit(0)).alias("opened"),
                         F.coalesce(F.sum(F.col("metros") * F.col("eligible")).over(before), F.lit(0)).alias("reached"))
    out = []
    for share in shares:
        missing = F.lit(participants / share) - F.col("reached")
        more = F.greatest(F.ceil(missing / F.col("eligible")), F.lit(0))
        out += [F.min(F.when(more <= F.col("metros"), F.col("opened") + more)).alias(f"needed_{len(out)}")]
    found = pools.agg(F.coalesce(F.sum(F.col("metros") * F.col("eligible")), F.lit(0)).alias("pool"), *out)
    rows = [F.struct(F.lit(s).alias("share"), F.floor(F.col("pool") * s).cast("long").alias("possible_participants"),
                     F.col(f"needed_{i}").cast("long").alias("metros_needed")) for i, s in enumerate(shares)]
    return found.select(F.inline(F.array(*rows)))


def rankings_of(metros: DataFrame, n: int = 5) -> DataFrame:
    """Top n metros by prevalence count, density, eligible count and feasibility."""
    s = metro_scores(metros)
    measures = [("by_patient_count", "est_prevalence_1y_count"), ("by_density", "patient_density_index"),
                ("by_eligibility", "est_trial_eligible_count"), ("by_feasibility", "feasibility_score")]
    long = s.select("metro", "state", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("value")) for m, c in measures])))
    w = Window.partitionBy("measure").orderBy(F.col("value").desc(), "metro")
    return long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def market_detail(metros: DataFrame, name: str) -> DataFrame:
    """The first metro (by code, then name) whose name matches ``name`` (regex, any case)."""
    s = metro_scores(metros).where(F.col("metro").rlike("(?i)" + name))
    return s.orderBy("cbsa_code", "metro").limit(1)


def market_compare(metros: DataFrame, names: list[str]) -> DataFrame:
    """Per name the first metro (by code) that contains it in any case, with its ranks among
    the metros found: by patients, eligible patients and feasibility."""
    asked = F.array(*[F.struct(F.lit(i).alias("ask"), F.lit(n).alias("name")) for i, n in enumerate(dict.fromkeys(names))])
    metro = F.lower("metro")
    hits = metro_scores(metros).withColumn("hit", F.explode(F.filter(asked, lambda a: F.contains(metro, F.lower(a["name"])))))
    first = hits.groupBy("hit").agg(F.min_by(F.struct(
        "cbsa_code", "metro", "state", F.col("est_prevalence_1y_count").alias("patients"), F.col("est_trial_eligible_count").alias("eligible"),
        "feasibility_score"), "cbsa_code").alias("found")).select("hit.*", "found.*")
    # One row per name asked for, so these windows stay small.
    ranks = [F.row_number().over(Window.orderBy(F.col(c).desc_nulls_last(), "ask")).cast("int").alias(f"rank_{c.split('_')[0]}")
             for c in ("patients", "eligible", "feasibility_score")]
    return first.select("*", *ranks).drop("ask")


def metro_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metro with its eligible pool, penetration, biomarker risk and feasibility."""
    return metro_scores(read_table(spark, data_dir, "metros"))


def metro_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean, median, spread and range of every measure over all metros."""
    return measure_summary(read_table(spark, data_dir, "metros"))


def metro_market_compare(spark: SparkSession, data_dir: str, names=("Harbor Point", "Millbrook", "Cedar Bay", "Lakemont")) -> DataFrame:
    """Named markets side by side."""
    return market_compare(read_table(spark, data_dir, "metros"), list(names))


def recruitment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metros by feasibility segment."""
    return segments_of(read_table(spark, data_dir, "metros"))


def recruitment_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metros that a trial must open at several shares of eligible patients."""
    return scenarios_of(read_table(spark, data_dir, "metros"))


def metro_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top metros by each of four measures."""
    return rankings_of(read_table(spark, data_dir, "metros"))


def _town_pairs(towns: str) -> Column:
    """Every pair (first, further) of a sorted array of towns, as rows."""
    pairs = F.transform(towns, lambda a, i: F.transform(F.slice(towns, i + 2, F.size(towns)), lambda b: F.struct(a.alias("first"), b.alias("further"))))
    return F.explode(F.flatten(pairs)).alias("pair")


def _trials_in_further_towns(areas: DataFrame, offered: DataFrame) -> DataFrame:
    """(towns, again): how often a trial lies in one more town of an area than its first there.

    Trials counted town by town, less these, are the distinct trials of the area. Only trials with
    two towns in one area meet it, so areas aren't compared with all trials of their towns."""
    trials = offered.groupBy("nct_id").agg(F.sort_array(F.collect_list(F.struct("city", "state_part"))).alias("places_of"))
    both = areas.select("towns", _town_pairs("towns")).join(trials.select("nct_id", _town_pairs("places_of")), "pair")
    return both.select("towns", "nct_id", "pair.further").distinct().groupBy("towns").agg(F.count(F.lit(1)).alias("again"))


def metro_trial_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible patients of each metropolitan area against the places that recruiting trials
    offer there. A trial's planned patients are spread evenly over its locations.

    A location lies in every area whose name holds its city and whose states hold its state."""
    metros = read_table(spark, data_dir, "metros")
    studies = latest_studies(
        read_table(spark, data_dir, "trial_registry_nested"), status=F.col(f"{STATUS}.overallStatus"),
        planned=F.coalesce(f"{DESIGN}.enrollmentInfo.count", F.lit(0).cast("long")), locations=F.filter(LOCATIONS, lambda x: x.isNotNull()))
    offered = studies.where("status = 'RECRUITING'").select("nct_id", F.try_divide("planned", F.size("locations")).alias("places"), F.explode("locations").alias("at"))
    offered = offered.select("nct_id", "places", F.lower(F.trim("at.city")).alias("city"), F.lower(F.trim("at.state")).alias("state_part"))
    offered = offered.where("city <> '' AND state_part <> ''").groupBy("nct_id", "city", "state_part").agg(F.sum("places").alias("places"))
    offered = written_once(offered, "offered-places")
    areas = metros.select("metro", "state").distinct().withColumn("state_part", F.explode(F.array_distinct(F.split(F.lower("state"), "/"))))
    towns = offered.groupBy("city", "state_part").agg(F.count(F.lit(1)).alias("trials"), F.sum("places").alias("places"))
    inside = phrases_in_texts(areas, "metro", towns, "city", on=("state_part",), inside=LETTERS)
    found = inside.groupBy("metro", "state").agg(
        F.sum("trials").alias("in_towns"), F.sum("places").alias("planned_patients"), F.sort_array(F.collect_list(F.struct("city", "state_part"))).alias("towns"))
    repeated = _trials_in_further_towns(found.where("size(towns) > 1").select("towns").distinct(), offered)
    found = found.join(repeated, "towns", "left").withColumn("trials", F.col("in_towns") - F.coalesce("again", F.lit(0))).drop("towns")
    eligible, planned = F.col("est_trial_eligible_count"), F.coalesce("planned_patients", F.lit(0.0))
    return metros.join(found, ["metro", "state"], "left").select(
        "cbsa_code", "metro", eligible.alias("eligible_patients"), F.coalesce("trials", F.lit(0).cast("long")).alias("trials"),
        planned.alias("planned_patients"), F.try_divide(eligible, planned).alias("patients_per_place"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.

METRO_FEASIBILITY_SQL = """
SELECT *, population_female_40plus * prevalence_1y_per_100k_female / 100000 AS total_eligible_pool,
       round(est_trial_eligible_count / nullif(population_female_40plus * prevalence_1y_per_100k_female / 100000, 0) * 100, 2) AS market_penetration_potential,
       CASE WHEN pd_l1_positive_pct > 0 AND pd_l1_positive_pct <= 35 THEN 'Low' WHEN pd_l1_positive_pct > 35 AND pd_l1_positive_pct <= 40 THEN 'Medium'
            WHEN pd_l1_positive_pct > 40 AND pd_l1_positive_pct <= 100 THEN 'High' END AS biomarker_risk,
       round(patient_density_index * 0.3 + trial_eligibility_rate_pct / 100 * 0.4 + pd_l1_positive_pct / 100 * 0.3, 3) AS feasibility_score
FROM metros
"""

METRO_MEASURE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS measure, count({c}) AS metros, CAST(sum({c}) AS DOUBLE) AS total, avg({c}) AS mean, CAST(median({c}) AS DOUBLE) AS median, "
    f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS minimum, CAST(max({c}) AS DOUBLE) AS maximum FROM metros" for c in MEASURES)

METRO_MARKET_COMPARE_SQL = "WITH f AS (" + METRO_FEASIBILITY_SQL + """),
n AS (SELECT * FROM (VALUES (0, 'Harbor Point'), (1, 'Millbrook'), (2, 'Cedar Bay'), (3, 'Lakemont')) v(ask, name)),
h AS (SELECT n.ask, n.name, f.cbsa_code, metro, state, est_prevalence_1y_count AS patients, est_trial_eligible_count AS eligible, feasibility_score
      FROM n JOIN f ON contains(lower(f.metro), lower(n.name)) QUALIFY row_number() OVER (PARTITION BY n.ask ORDER BY f.cbsa_code) = 1)
SELECT name, cbsa_code, metro, state, patients, eligible, feasibility_score,
       row_number() OVER (ORDER BY patients DESC NULLS LAST, ask) AS rank_patients,
       row_number() OVER (ORDER BY eligible DESC NULLS LAST, ask) AS rank_eligible,
       row_number() OVER (ORDER BY feasibility_score DESC NULLS LAST, ask) AS rank_feasibility FROM h
"""

METRO_RANKINGS_SQL = "WITH f AS (" + METRO_FEASIBILITY_SQL + """),
l AS (
  SELECT metro, state, 'by_patient_count' AS measure, CAST(est_prevalence_1y_count AS DOUBLE) AS value FROM f
  UNION ALL SELECT metro, state, 'by_density', CAST(patient_density_index AS DOUBLE) FROM f
  UNION ALL SELECT metro, state, 'by_eligibility', CAST(est_trial_eligible_count AS DOUBLE) FROM f
  UNION ALL SELECT metro, state, 'by_feasibility', CAST(feasibility_score AS DOUBLE) FROM f),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC NULLS LAST, metro) AS INTEGER) AS rank FROM l)
SELECT * FROM r WHERE rank <= 5
"""

METRO_TRIAL_COMPETITION_SQL = """
WITH latest AS (
  SELECT nct_id, coalesce(protocol_section.designModule.enrollmentInfo.count, 0) AS planned, protocol_section.statusModule.overallStatus AS status,
         list_filter(protocol_section.contactsLocationsModule.locations, lambda x: x IS NOT NULL) AS locations
  FROM trial_registry_nested QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY fetched_at DESC) = 1),
loc AS (SELECT nct_id, planned / len(locations) AS places, unnest(locations) AS l FROM latest WHERE status = 'RECRUITING'),
m AS (SELECT *, row_number() OVER () AS row FROM metros),
f AS (
  SELECT m.row, count(DISTINCT nct_id) AS trials, sum(places) AS planned_patients
  FROM m JOIN loc ON trim(l.city) <> '' AND list_contains(string_split(lower(m.state), '/'), lower(trim(l.state))) AND trim(l.state) <> ''
    AND regexp_matches(lower(m.metro), '(^|[^\\p{L}])' || regexp_escape(lower(trim(l.city))) || '($|[^\\p{L}])')
  GROUP BY m.row)
SELECT cbsa_code, metro, est_trial_eligible_count AS eligible_patients, coalesce(trials, 0) AS trials, coalesce(planned_patients, 0.0) AS planned_patients,
       est_trial_eligible_count / nullif(planned_patients, 0) AS patients_per_place
FROM m LEFT JOIN f USING (row)
"""
