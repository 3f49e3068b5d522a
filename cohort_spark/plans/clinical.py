"""Clinical-genomic cohort: merge clinical rows with the long expression matrix, split
chemotherapy cases by a gene's expression, and run survival statistics on the groups.

The expression matrix is pivoted to one map per case (``map_from_entries`` over a
per-case ``collect_list``, bounded by the number of genes per case) instead of a wide
pivot, so the schema does not grow with the gene list.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cohort_spark.operators.cumulative import running_totals
from cohort_spark.operators.survival import cox_efron, kaplan_meier
from cohort_spark.sources import read_table

COMMENTS = {
    "case_id": "Case identifier",
    "expression": "Gene symbol to expression value (missing values as 0)",
    "age_at_histological_diagnosis": "Age in years at histological diagnosis (missing as 0)",
    "gender": "Gender as recorded",
    "smoking_status": "Smoking status as recorded",
    "pack_years": "Pack-years smoked (missing as 0)",
    "chemotherapy": "Chemotherapy received: Yes, No or Not Collected",
    "survival_status": "1 = dead, 0 = alive or unknown",
    "time_to_death_days": "Days from diagnosis to death (missing as 0)",
    "survival_duration": "Age at diagnosis plus years to death",
}


def _first_gene(spark: SparkSession, data_dir: str) -> str:
    row = read_table(spark, data_dir, "gene_expression").agg(F.min("gene_symbol")).collect()[0]
    return row[0]


def _first_genes(spark: SparkSession, data_dir: str, n: int) -> list[str]:
    g = read_table(spark, data_dir, "gene_expression").select("gene_symbol").distinct()
    return [r[0] for r in g.orderBy("gene_symbol").limit(n).collect()]


def clinical_expression_merge(spark: SparkSession, data_dir: str, genes=None, exclude_cases=None) -> DataFrame:
    """One row per case present in both inputs: cleaned clinical fields, expression map
    and survival duration."""
    c = read_table(spark, data_dir, "case_clinical")
    c = c.where(~F.col("case_id").contains("AMC"))
    if exclude_cases:
        c = c.where(~F.col("case_id").isin(list(exclude_cases)))
    c = c.select(
        "case_id",
        F.coalesce("age_at_histological_diagnosis", F.lit(0.0)).alias("age_at_histological_diagnosis"),
        "gender", "smoking_status",
        F.coalesce("pack_years", F.lit(0.0)).alias("pack_years"),
        "chemotherapy",
        F.when(F.col("survival_status") == "Dead", 1).otherwise(0).cast("int").alias("survival_status"),
        F.coalesce("time_to_death_days", F.lit(0)).cast("int").alias("time_to_death_days"),
    )
    e = read_table(spark, data_dir, "gene_expression")
    if genes:
        e = e.where(F.col("gene_symbol").isin(list(genes)))
    e = e.groupBy("case_id", "gene_symbol").agg(F.max(F.coalesce("value", F.lit(0.0))).alias("value"))
    m = e.groupBy("case_id").agg(
        F.map_from_entries(F.collect_list(F.struct("gene_symbol", "value"))).alias("expression")
    )
    j = c.join(m, "case_id")
    return j.select(
        "case_id", "expression", "age_at_histological_diagnosis", "gender", "smoking_status", "pack_years",
        "chemotherapy", "survival_status", "time_to_death_days",
        (F.col("age_at_histological_diagnosis") + F.col("time_to_death_days") / 365.0).alias("survival_duration"),
    )


def with_comments(df: DataFrame) -> DataFrame:
    """Attach column comments as schema metadata (kept by table writes)."""
    return df.select(*[F.col(c).alias(c, metadata={"comment": COMMENTS[c]}) if c in COMMENTS else F.col(c)
                       for c in df.columns])


def write_clinical_tables(spark: SparkSession, data_dir: str, out_dir: str, gene=None, threshold: float = 25.0) -> None:
    """Write the merged case table (with column comments) and the chemotherapy subset."""
    import os

    with_comments(clinical_expression_merge(spark, data_dir)).write.parquet(os.path.join(out_dir, "merged"))
    expression_survival_groups(spark, data_dir, gene, threshold).write.parquet(
        os.path.join(out_dir, "chemotherapy_groups"))


def expression_survival_groups(spark: SparkSession, data_dir: str, gene=None, threshold: float = 25.0) -> DataFrame:
    """Chemotherapy cases split at a threshold of one gene's expression (default: the
    alphabetically first gene of the matrix)."""
    gene = gene or _first_gene(spark, data_dir)
    m = clinical_expression_merge(spark, data_dir).where(F.col("chemotherapy") == "Yes")
    v = F.coalesce(F.try_element_at("expression", F.lit(gene)), F.lit(0.0))
    return m.select(
        "case_id", v.alias("value"), "survival_status", "survival_duration",
        F.when(v <= threshold, 0).otherwise(1).cast("int").alias("expression_group"),
    )


def chemo_survival_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases by survival status among patients who received chemotherapy."""
    c = read_table(spark, data_dir, "case_clinical").where(F.col("chemotherapy") == "Yes")
    return c.groupBy("survival_status").agg(F.count(F.lit(1)).alias("cases"))


def smokers_over_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients over 50 at diagnosis by smoking status."""
    c = read_table(spark, data_dir, "case_clinical").where(F.col("age_at_histological_diagnosis") > 50)
    return c.groupBy("smoking_status").agg(F.count_distinct("case_id").alias("patients"))


def kaplan_meier_curves(spark: SparkSession, data_dir: str, gene=None, threshold: float = 25.0) -> DataFrame:
    """Kaplan-Meier curve with a 95% log-log band per expression group."""
    g = expression_survival_groups(spark, data_dir, gene, threshold).select(
        "expression_group", F.col("survival_duration").alias("time"), (F.col("survival_status") == 1).alias("event")
    )
    return kaplan_meier(g, "expression_group", "time", "event")


def cox_regression(spark: SparkSession, data_dir: str, genes=None, penalizer: float = 0.01) -> DataFrame:
    """Penalised Cox fit of survival on gene expression and age at diagnosis."""
    genes = list(genes) if genes else _first_genes(spark, data_dir, 5)
    m = clinical_expression_merge(spark, data_dir)
    cols = [F.coalesce(F.try_element_at("expression", F.lit(g)), F.lit(0.0)).alias(g) for g in genes]
    rows = m.select("survival_duration", "survival_status", *cols, "age_at_histological_diagnosis")
    fit = cox_efron(rows, genes + ["age_at_histological_diagnosis"], "survival_duration", "survival_status",
                    penalizer=penalizer)
    schema = "covariate string, coef double, exp_coef double, se double, z double, p double"
    return spark.createDataFrame([tuple(r.values()) for r in fit], schema)


def gene_survival_scan(spark: SparkSession, data_dir: str, threshold: float = 25.0) -> DataFrame:
    """Log-rank test of low against high expression after chemotherapy, for every gene.

    All genes share the same cases, so the number at risk and the deaths at each time are
    counted once. Per gene only the cases of the high group are read: their expected deaths
    are the sum of the cumulative hazard at each case's time, and the variance follows from
    running totals over the group."""
    cases = clinical_expression_merge(spark, data_dir).where(F.col("chemotherapy") == "Yes").select(
        "expression", F.col("survival_duration").alias("time"), F.col("survival_status").alias("died"))
    times = cases.groupBy("time").agg(F.count(F.lit(1)).alias("cases"), F.sum("died").alias("deaths")).withColumn("all_cases", F.lit(True))
    times = running_totals(times, ["all_cases"], "time", ["cases"], 1.0, suffix=True, prefix="risk_")
    n, d = F.col("risk_cases").cast("double"), F.col("deaths")
    weight = F.when(n > 1, d * (n - d) / F.greatest(n - 1, F.lit(1.0))).otherwise(0.0)
    times = times.select("all_cases", "time", "risk_cases", (d / n).alias("hazard"), (weight / n).alias("linear"), (weight / n / n).alias("square"))
    hazards = running_totals(times, ["all_cases"], "time", ["hazard", "linear", "square"], 1.0).select("time", "cum_hazard", "cum_linear", "cum_square")
    # The variance is 0 just if one group has nobody at risk at the first time that counts.
    first = times.agg(F.max("risk_cases").alias("cases"), F.min(F.when(F.col("linear") > 0, F.col("time"))).alias("first_time"),
                      F.max(F.when(F.col("linear") > 0, F.col("risk_cases"))).alias("first_risk"))
    high = cases.select("time", "died", F.explode("expression").alias("gene_symbol", "value")).where(~(F.col("value") <= threshold))
    high = high.groupBy("gene_symbol", "time").agg(F.count(F.lit(1)).alias("high"), F.sum("died").alias("died"))
    high = running_totals(high, ["gene_symbol"], "time", ["high"], 1.0, suffix=True, prefix="risk_").join(hazards, "time").crossJoin(F.broadcast(first))
    risk, here = F.col("risk_high").cast("double"), F.col("high")
    sums = high.groupBy("gene_symbol").agg(
        F.sum("high").alias("high_cases"), F.sum("died").alias("observed"), F.sum(here * F.col("cum_hazard")).alias("expected"),
        F.sum(here * F.col("cum_linear") - F.col("cum_square") * here * (2 * risk - here)).alias("variance"),
        F.sum(F.when(F.col("time") >= F.col("first_time"), here).otherwise(0)).alias("high_at_first"))
    genes = read_table(spark, data_dir, "gene_expression").select("gene_symbol").distinct()
    zero = F.lit(0).cast("long")
    tests = genes.join(sums, "gene_symbol", "left").crossJoin(F.broadcast(first)).select(
        "gene_symbol", (F.coalesce("cases", zero) - F.coalesce("high_cases", zero)).alias("low_cases"), F.coalesce("high_cases", zero).alias("high_cases"),
        F.coalesce("observed", zero).alias("observed"), F.coalesce("expected", F.lit(0.0)).alias("expected"),
        F.when((F.col("high_at_first") > 0) & (F.col("high_at_first") < F.col("first_risk")),
               F.pow(F.col("observed") - F.col("expected"), F.lit(2.0)) / F.col("variance")).alias("chi_square"))
    tests = tests.withColumn("p_value", _chi_square_tail("chi_square"))
    # Benjamini-Hochberg over one row per gene, from the largest p-value down.
    down = Window.orderBy(F.col("p_value").desc_nulls_last(), "gene_symbol")
    tested = F.count("p_value").over(Window.partitionBy())
    scaled = tests.withColumn("scaled", F.col("p_value") * tested / F.greatest(tested - F.row_number().over(down) + 1, F.lit(1)))
    lowest = F.min("scaled").over(down.rowsBetween(Window.unboundedPreceding, 0))
    return scaled.withColumn("q_value", F.when(F.col("p_value").isNotNull(), F.least(lowest, F.lit(1.0)))).drop("scaled")


@F.pandas_udf(DoubleType())
def _chi_square_tail(x: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return x.map(lambda v: math.erfc(math.sqrt(v / 2)), na_action="ignore").astype("float64")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.

_MERGE = """
c AS (
  SELECT case_id, coalesce(age_at_histological_diagnosis, 0.0) AS age_at_histological_diagnosis, gender, smoking_status,
         coalesce(pack_years, 0.0) AS pack_years, chemotherapy,
         CAST(CASE WHEN survival_status = 'Dead' THEN 1 ELSE 0 END AS INTEGER) AS survival_status,
         CAST(coalesce(time_to_death_days, 0) AS INTEGER) AS time_to_death_days
  FROM case_clinical WHERE NOT contains(case_id, 'AMC')),
e AS (SELECT case_id, gene_symbol, max(coalesce(value, 0.0)) AS value FROM gene_expression GROUP BY 1, 2),
mp AS (SELECT case_id, map_from_entries(list({'k': gene_symbol, 'v': value})) AS expression FROM e GROUP BY case_id),
merged AS (
  SELECT c.case_id, mp.expression, c.age_at_histological_diagnosis, c.gender, c.smoking_status, c.pack_years,
         c.chemotherapy, c.survival_status, c.time_to_death_days,
         c.age_at_histological_diagnosis + c.time_to_death_days / 365.0 AS survival_duration
  FROM c JOIN mp USING (case_id))
"""

CLINICAL_EXPRESSION_MERGE_SQL = "WITH " + _MERGE + " SELECT * FROM merged"

_GROUPS = _MERGE + """,
g0 AS (SELECT min(gene_symbol) AS gene FROM gene_expression),
grp AS (
  SELECT case_id, coalesce(expression[g0.gene], 0.0) AS value, survival_status, survival_duration,
         CAST(CASE WHEN coalesce(expression[g0.gene], 0.0) <= 25 THEN 0 ELSE 1 END AS INTEGER) AS expression_group
  FROM merged, g0 WHERE chemotherapy = 'Yes')
"""

EXPRESSION_SURVIVAL_GROUPS_SQL = "WITH " + _GROUPS + " SELECT * FROM grp"

CHEMO_SURVIVAL_STATUS_SQL = """
SELECT survival_status, count(*) AS cases FROM case_clinical WHERE chemotherapy = 'Yes' GROUP BY survival_status
"""

SMOKERS_OVER_50_SQL = """
SELECT smoking_status, count(DISTINCT case_id) AS patients FROM case_clinical
WHERE age_at_histological_diagnosis > 50 GROUP BY smoking_status
"""

KAPLAN_MEIER_CURVES_SQL = "WITH " + _GROUPS + """,
t AS (SELECT expression_group, survival_duration AS time, count(*) FILTER (WHERE survival_status = 1) AS events,
             count(*) FILTER (WHERE survival_status <> 1) AS censored
      FROM grp GROUP BY 1, 2),
r AS (SELECT *, sum(events + censored) OVER (PARTITION BY expression_group ORDER BY time DESC
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM t),
s AS (SELECT *,
        CASE WHEN max(CASE WHEN events >= at_risk THEN 1 ELSE 0 END) OVER w = 1 THEN 0.0
             ELSE product(1.0 - events / at_risk) OVER w END AS survival,
        sum(CASE WHEN events < at_risk THEN events / (at_risk * (at_risk - events)) ELSE 0.0 END) OVER w AS gw
      FROM r WINDOW w AS (PARTITION BY expression_group ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
curve AS (
  SELECT expression_group, CAST(time AS DOUBLE) AS time, at_risk, events, censored, survival,
    CASE WHEN survival = 1.0 THEN 1.0 WHEN survival > 0 THEN pow(survival, exp(1.96 * sqrt(gw / pow(ln(survival), 2)))) END AS ci_lower,
    CASE WHEN survival = 1.0 THEN 1.0 WHEN survival > 0 THEN pow(survival, exp(-1.96 * sqrt(gw / pow(ln(survival), 2)))) END AS ci_upper
  FROM s)
SELECT * FROM curve WHERE time <> 0.0
UNION ALL
SELECT expression_group, 0.0, count(*), 0, 0, 1.0, 1.0, 1.0 FROM grp
GROUP BY expression_group
"""

# The log-rank figures of every gene by the textbook formula; p-values are left to the caller.
GENE_LOG_RANK_SQL = "WITH " + _MERGE + """,
g AS (SELECT DISTINCT gene_symbol FROM gene_expression),
x AS (SELECT g.gene_symbol, survival_duration AS t, survival_status AS died, coalesce(expression[g.gene_symbol], 0.0) > 25 AS high
      FROM merged, g WHERE chemotherapy = 'Yes'),
deaths AS (SELECT DISTINCT t FROM x WHERE died = 1),
r AS (SELECT x.gene_symbol, deaths.t, count(*) AS n, count(*) FILTER (WHERE high) AS n1, count(*) FILTER (WHERE x.t = deaths.t AND died = 1) AS d
      FROM deaths JOIN x ON x.t >= deaths.t GROUP BY ALL),
v AS (SELECT gene_symbol, sum(d * n1 / n) AS expected, sum(CASE WHEN n > 1 THEN d * (n1 / n) * (1 - n1 / n) * (n - d) / (n - 1) ELSE 0 END) AS v
      FROM r GROUP BY gene_symbol)
SELECT x.gene_symbol, count(*) FILTER (WHERE NOT high) AS low_cases, count(*) FILTER (WHERE high) AS high_cases,
       count(*) FILTER (WHERE high AND died = 1) AS observed, any_value(v.expected) AS expected,
       CASE WHEN any_value(v.v) > 0 THEN pow(count(*) FILTER (WHERE high AND died = 1) - any_value(v.expected), 2) / any_value(v.v) END AS chi_square
FROM x JOIN v USING (gene_symbol) GROUP BY x.gene_symbol
"""
