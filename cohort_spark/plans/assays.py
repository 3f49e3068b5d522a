"""Design-cycle assay statistics: binding (kd) and expression-yield summaries per
project and cycle, 95% confidence intervals and IQR outliers.

Input rows: project_id, cycle, variant_id, kd_nm, yield_mg_per_l. Groups are (project, cycle);
medians are exact and quartiles for outliers are taken by rank (no interpolation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.operators.cumulative import running_totals
from cohort_spark.sources import read_table

SUCCESS_YIELD = 20.0


def cycle_stats(results: DataFrame, starting_kd: float, goal_kd: float) -> DataFrame:
    """How binding develops from cycle to cycle: per project and cycle the measured variants,
    the best kd, the geometric mean with its 95% interval, how many times better than the
    starting molecule and than all earlier cycles the best is, and the share of variants at
    the goal. A kd is a ratio scale, so means are taken over its logarithm; values that are
    null or not positive are no measurements."""
    kd = F.col("kd_nm")
    per = results.where(kd > 0).groupBy("project_id", "cycle").agg(
        F.count(F.lit(1)).alias("variants"), F.min(kd).alias("best_kd"), F.avg(F.log(kd)).alias("log_mean"),
        F.coalesce(F.stddev_samp(F.log(kd)), F.lit(0.0)).alias("log_sd"), F.avg((kd <= goal_kd).cast("double")).alias("share_at_goal"))
    earlier = F.min("best_kd").over(Window.partitionBy("project_id").orderBy("cycle").rowsBetween(Window.unboundedPreceding, -1))
    error = 1.96 * F.col("log_sd") / F.sqrt("variants")
    return per.select(
        "project_id", "cycle", "variants", "best_kd", F.exp("log_mean").alias("typical_kd"), F.exp(F.col("log_mean") - error).alias("typical_kd_low"),
        F.exp(F.col("log_mean") + error).alias("typical_kd_high"), (F.lit(starting_kd) / F.col("best_kd")).alias("gain_on_start"),
        (earlier / F.col("best_kd")).alias("gain_on_earlier"), "share_at_goal")


def iqr_outliers(results: DataFrame) -> DataFrame:
    """kd values outside [q1 - 1.5 IQR, q3 + 1.5 IQR], q1/q3 = sorted values at ranks
    n div 4 and 3n div 4 (0-based)."""
    r = results.where(F.col("kd_nm").isNotNull())
    group = ["project_id", "cycle"]
    # Running counts over distinct values: no group is sorted in one task.
    values = running_totals(r.groupBy(*group, "kd_nm").agg(F.count(F.lit(1)).alias("n")), group, "kd_nm", ["n"], bin_width=0.1)
    sizes = r.groupBy(*group).agg(F.count(F.lit(1)).alias("size"))
    kd, upto = F.col("kd_nm"), F.col("cum_n")
    q = values.join(sizes, group).groupBy(*group).agg(
        F.min(F.when(upto > F.floor(F.col("size") / 4), kd)).alias("q1"), F.min(F.when(upto > F.floor(3 * F.col("size") / 4), kd)).alias("q3"))
    j = r.join(q, group)
    iqr = F.col("q3") - F.col("q1")
    return j.where((F.col("kd_nm") < F.col("q1") - 1.5 * iqr) | (F.col("kd_nm") > F.col("q3") + 1.5 * iqr)).select(
        "project_id", "cycle", "variant_id", "kd_nm", "q1", "q3")


def assay_report(results: DataFrame) -> DataFrame:
    """Per project and cycle: success rate (yield > 20), binding and yield statistics."""
    kd, y = F.col("kd_nm"), F.col("yield_mg_per_l")
    return results.groupBy("project_id", "cycle").agg(
        F.count(F.lit(1)).alias("variants_tested"),
        (F.count_if(y > SUCCESS_YIELD) / F.count(F.lit(1))).alias("success_rate"),
        F.round(F.min(kd), 2).alias("best_kd_nm"), F.round(F.median(kd), 2).alias("median_kd_nm"),
        F.round(F.max(kd), 2).alias("max_kd_nm"), F.round(F.avg(y), 1).alias("mean_yield"),
        F.round(F.min(y), 1).alias("min_yield"), F.round(F.max(y), 1).alias("max_yield"),
    )


def project_progress(projects: DataFrame, cycles: DataFrame, variants: DataFrame) -> DataFrame:
    """Where each project stands: tested cycles, designed variants, the cycle now open and
    its status: ``to_test`` if variants of it exist, else ``to_design``.

    ``cycles`` lists tested cycles and ``variants`` designed ones; both have project_id and
    cycle_number. The open cycle is the first after the last tested one, or a later one for
    which variants exist already."""
    rows = projects.select("project_id", F.lit(None).cast("int").alias("tested"), F.lit(None).cast("int").alias("designed"))
    rows = rows.unionByName(cycles.select("project_id", F.col("cycle_number").alias("tested"), F.lit(None).cast("int").alias("designed")))
    rows = rows.unionByName(variants.select("project_id", F.lit(None).cast("int").alias("tested"), F.col("cycle_number").alias("designed")))
    each = rows.groupBy("project_id").agg(
        F.count("tested").alias("tested_cycles"), F.count("designed").alias("designed_variants"),
        F.coalesce(F.max("tested"), F.lit(0)).alias("last_tested"), F.coalesce(F.max("designed"), F.lit(0)).alias("last_designed"))
    return each.select("project_id", "tested_cycles", "designed_variants",
                       F.greatest(F.col("last_tested") + 1, "last_designed").alias("open_cycle"),
                       F.when(F.col("last_designed") > F.col("last_tested"), "to_test").otherwise("to_design").alias("status"))


def assay_cycle_stats(spark: SparkSession, data_dir: str, starting_kd: float = 3.0, goal_kd: float = 1.0) -> DataFrame:
    """How binding develops from cycle to cycle in every project."""
    return cycle_stats(read_table(spark, data_dir, "assay_results"), starting_kd, goal_kd)


def assay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binding constants far outside the quartiles of their project and cycle."""
    return iqr_outliers(read_table(spark, data_dir, "assay_results"))


def assay_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate, binding and yield per project and cycle."""
    return assay_report(read_table(spark, data_dir, "assay_results"))


def assay_project_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each project stands. Every assayed variant was designed; a cycle counts as tested
    once more than half of its measured yields are a success."""
    a = read_table(spark, data_dir, "assay_results").withColumnRenamed("cycle", "cycle_number")
    success = F.avg((F.col("yield_mg_per_l") > SUCCESS_YIELD).cast("double"))
    tested = a.groupBy("project_id", "cycle_number").agg(success.alias("success")).where("success > 0.5")
    return project_progress(a.select("project_id").distinct(), tested, a)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.

ASSAY_REPORT_SQL = """
SELECT project_id, cycle, count(*) AS variants_tested, count(*) FILTER (WHERE yield_mg_per_l > 20) / count(*) AS success_rate,
       round(min(kd_nm), 2) AS best_kd_nm, round(median(kd_nm), 2) AS median_kd_nm, round(max(kd_nm), 2) AS max_kd_nm,
       round(avg(yield_mg_per_l), 1) AS mean_yield, round(min(yield_mg_per_l), 1) AS min_yield, round(max(yield_mg_per_l), 1) AS max_yield
FROM assay_results GROUP BY project_id, cycle
"""

ASSAY_OUTLIERS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY project_id, cycle ORDER BY kd_nm) - 1 AS i,
                  count(*) OVER (PARTITION BY project_id, cycle) AS n FROM assay_results WHERE kd_nm IS NOT NULL),
q AS (SELECT project_id, cycle, max(CASE WHEN i = floor(n / 4) THEN kd_nm END) AS q1, max(CASE WHEN i = floor(3 * n / 4) THEN kd_nm END) AS q3
      FROM r GROUP BY ALL)
SELECT a.project_id, a.cycle, a.variant_id, a.kd_nm, q.q1, q.q3 FROM assay_results a JOIN q USING (project_id, cycle)
WHERE a.kd_nm < q.q1 - 1.5 * (q.q3 - q.q1) OR a.kd_nm > q.q3 + 1.5 * (q.q3 - q.q1)
"""
