"""Drug-safety report queries: latest-version report table, product look-back windows,
daily trends, centred moving averages and disproportionality (PRR) signals.

Reports are reduced to their latest version with one ``max_by`` aggregation keyed by
report id (partial aggregation before the shuffle). Signals explode reactions and
products into (product, term) pairs and aggregate them; the only driver-side values are
single-row totals that Spark joins as a one-row broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.functions.columns import parse_ymd_compact
from cohort_spark.sources import read_table
from cohort_spark.sources.snapshots import write_snapshot

# Example product used when a caller names none.
DEFAULT_PRODUCT = "BREFIKAPRIL"
DEFAULT_END_DATE = "2025-04-28"
# Background reporting rate of a term: 10 000 of 1 000 000 reports.
BACKGROUND_RATE = 10_000 / 1_000_000


def latest_reports(raw: DataFrame) -> DataFrame:
    """One row per report id: its highest version (exact repeats collapse)."""
    cols = [c for c in raw.columns]
    latest = raw.groupBy("safetyreportid").agg(
        F.max_by(F.struct(*cols), "safetyreportversion").alias("_r")
    )
    return latest.select("_r.*")


def _compact(raw: DataFrame) -> DataFrame:
    """Only the fields the report table needs; reactions and product names are reduced
    to string arrays before the shuffle, so unused nested fields are never read."""
    reactions = F.filter(
        F.transform(F.col("patient.reaction"), lambda r: r["reactionmeddrapt"]),
        lambda x: x.isNotNull() & (x != ""),
    )
    names = F.flatten(
        F.transform(
            F.col("patient.drug"),
            lambda d: F.concat(
                F.array(d["medicinalproduct"]),
                F.coalesce(d["openfda"]["generic_name"], F.array().cast("array<string>")),
                F.coalesce(d["openfda"]["brand_name"], F.array().cast("array<string>")),
            ),
        )
    )
    products = F.array_distinct(
        F.filter(F.transform(names, lambda x: F.upper(F.trim(x))), lambda x: x.isNotNull())
    )
    empty = F.array().cast("array<string>")
    return raw.select(
        "safetyreportid", "safetyreportversion", "receivedate", "serious",
        F.coalesce(reactions, empty).alias("reactions"), F.coalesce(products, empty).alias("products"),
    )


def shape_reports(latest: DataFrame) -> DataFrame:
    """Typed report rows: parsed date, seriousness flag, reaction terms, product names."""
    c = latest if "reactions" in latest.columns else _compact(latest)
    return c.select(
        "safetyreportid",
        "safetyreportversion",
        parse_ymd_compact("receivedate").alias("receive_date"),
        F.coalesce(F.col("serious") == "1", F.lit(False)).alias("is_serious"),
        "reactions",
        "products",
    )


def safety_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every report with parsed date, flag, reactions and products."""
    return shape_reports(latest_reports(_compact(read_table(spark, data_dir, "safety_reports"))))


def safety_report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest report versions whose receive date does not parse."""
    raw = latest_reports(read_table(spark, data_dir, "safety_reports"))
    return raw.where(parse_ymd_compact("receivedate").isNull()).select(
        "safetyreportid", "safetyreportversion", "receivedate", F.lit("bad_receivedate").alias("reason")
    )


def write_report_table(spark: SparkSession, data_dir: str, out_dir: str, quarantine_dir: str) -> None:
    """Write the report table and its quarantine as new snapshots, which replace older ones."""
    write_snapshot(safety_report_load(spark, data_dir), out_dir)
    write_snapshot(safety_report_quarantine(spark, data_dir), quarantine_dir)


def _window_bounds(end_date: str, months: int):
    end = dt.date.fromisoformat(end_date)
    return end - dt.timedelta(days=30 * months), end


def product_reports_window(
    spark: SparkSession, data_dir: str, product: str = DEFAULT_PRODUCT,
    end_date: str = DEFAULT_END_DATE, months: int = 6,
) -> DataFrame:
    """Reports naming the product, received in [end_date - 30 x months days, end_date]."""
    start, end = _window_bounds(end_date, months)
    name = product.strip().upper()
    r = safety_report_load(spark, data_dir)
    return r.where(
        F.col("receive_date").between(F.lit(start), F.lit(end)) & F.array_contains("products", name)
    ).select("safetyreportid", "receive_date", "is_serious", "reactions")


def ae_daily_counts(
    spark: SparkSession, data_dir: str, product: str = DEFAULT_PRODUCT,
    end_date: str = DEFAULT_END_DATE, months: int = 6,
) -> DataFrame:
    """Reports and serious reports per day and per month for one product."""
    w = product_reports_window(spark, data_dir, product, end_date, months)
    periods = w.select(
        F.inline(F.array(
            F.struct(F.lit("day").alias("period_type"), F.date_format("receive_date", "yyyy-MM-dd").alias("period")),
            F.struct(F.lit("month").alias("period_type"), F.date_format("receive_date", "yyyy-MM").alias("period")),
        )),
        "is_serious",
    )
    return periods.groupBy("period_type", "period").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("is_serious").alias("serious")
    )


def ae_centred_average(
    spark: SparkSession, data_dir: str, product: str = DEFAULT_PRODUCT,
    end_date: str = DEFAULT_END_DATE, months: int = 6,
) -> DataFrame:
    """Seven-point centred moving average over the dates that have reports.

    The window runs over the per-day table (at most one row per calendar day), so the
    single ordered window stays small however many reports there are.
    """
    days = ae_daily_counts(spark, data_dir, product, end_date, months).where(F.col("period_type") == "day")
    days = days.select(F.to_date("period").alias("day"), "total", "serious")
    w = Window.orderBy("day").rowsBetween(-3, 3)
    out = days.select(
        "day",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.round(F.sum("total").over(w) / 7, 2).alias("total_avg"),
        F.round(F.sum("serious").over(w) / 7, 2).alias("serious_avg"),
    )
    return out.where(F.col("_n") == 7).drop("_n")


def ae_reaction_signals(
    spark: SparkSession, data_dir: str, product: str = DEFAULT_PRODUCT,
    end_date: str = DEFAULT_END_DATE, months: int = 6, threshold: float = 2.0,
) -> DataFrame:
    """Per reaction term of one product: mentions, serious share, PRR and 95% interval,
    ordered by PRR (the first ten are the headline signals)."""
    w = product_reports_window(spark, data_dir, product, end_date, months)
    n = w.agg(F.count(F.lit(1)).alias("N"))
    terms = w.select(F.explode("reactions").alias("term"), "is_serious").groupBy("term").agg(
        F.count(F.lit(1)).alias("count"), F.count_if("is_serious").alias("serious_count")
    )
    t = terms.crossJoin(F.broadcast(n))
    p = F.col("count") / F.col("N")
    prr = p / F.lit(BACKGROUND_RATE)
    se = F.sqrt(p * (1 - p) / F.col("N"))
    valid = F.col("count") <= F.col("N")
    out = t.where(prr >= threshold).select(
        "term", "count", "serious_count",
        F.round(100.0 * F.col("serious_count") / F.col("count"), 2).alias("serious_percentage"),
        F.round(prr, 2).alias("prr"),
        F.when(valid, F.round(F.greatest(F.lit(0.0), p - 1.96 * se), 3)).alias("ci_lower"),
        F.when(valid, F.round(F.least(F.lit(1.0), p + 1.96 * se), 3)).alias("ci_upper"),
    )
    return out.orderBy(F.col("prr").desc(), "term")


def ae_signal_scan(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """PRR of every (product, reaction term) pair over all reports.

    One grouping-sets aggregation counts both the reports per product and the mentions
    per (product, term) in a single shuffle, with partial aggregation before it."""
    r = safety_report_load(spark, data_dir).select(
        "is_serious", "reactions", F.explode("products").alias("product")
    )
    m = r.select("product", "is_serious", F.posexplode_outer("reactions").alias("_pos", "term"))
    g = m.groupingSets([["product"], ["product", "term"]], "product", "term").agg(
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("_reports"),
        F.count_if(F.col("term").isNotNull()).alias("count"),
        F.count_if(F.col("term").isNotNull() & F.col("is_serious")).alias("serious_count"),
        F.grouping_id().alias("_gid"),
    )
    n = g.where(F.col("_gid") == 1).select("product", F.col("_reports").alias("reports"))
    pairs = g.where((F.col("_gid") == 0) & F.col("term").isNotNull()).select("product", "term", "count", "serious_count")
    j = pairs.join(n, "product")
    prr = F.col("count") / F.col("reports") / F.lit(BACKGROUND_RATE)
    return j.where(prr >= threshold).select(
        "product", "term", "reports", "count", "serious_count", F.round(prr, 2).alias("prr")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.

_LOAD_CTE = """
latest AS (
  SELECT * FROM safety_reports
  QUALIFY row_number() OVER (PARTITION BY safetyreportid ORDER BY safetyreportversion DESC) = 1),
names AS (
  SELECT safetyreportid,
    list_transform(
      flatten(list_transform(coalesce(patient.drug, []), lambda d:
        list_concat([d.medicinalproduct], coalesce(d.openfda.generic_name, []), coalesce(d.openfda.brand_name, [])))),
      lambda x: upper(trim(x))) AS nm
  FROM latest),
loaded AS (
  SELECT l.safetyreportid, l.safetyreportversion,
    CASE WHEN regexp_full_match(l.receivedate, '[0-9]{8}') THEN CAST(try_strptime(l.receivedate, '%Y%m%d') AS DATE) END AS receive_date,
    coalesce(l.serious = '1', false) AS is_serious,
    coalesce(list_filter(list_transform(l.patient.reaction, lambda r: r.reactionmeddrapt), lambda x: x IS NOT NULL AND x <> ''), []) AS reactions,
    list_filter(list_filter(n.nm, lambda x: x IS NOT NULL),
                lambda x, i: list_position(list_filter(n.nm, lambda y: y IS NOT NULL), x) = i) AS products
  FROM latest l JOIN names n USING (safetyreportid))
"""

SAFETY_REPORT_LOAD_SQL = "WITH " + _LOAD_CTE + " SELECT * FROM loaded"

_WINDOW_CTE = _LOAD_CTE + """,
win AS (
  SELECT safetyreportid, receive_date, is_serious, reactions FROM loaded
  WHERE receive_date BETWEEN DATE '2025-04-28' - INTERVAL 180 DAY AND DATE '2025-04-28'
    AND list_contains(products, 'BREFIKAPRIL'))
"""

PRODUCT_REPORTS_WINDOW_SQL = "WITH " + _WINDOW_CTE + " SELECT * FROM win"

_DAILY_CTE = _WINDOW_CTE + """,
daily AS (
  SELECT 'day' AS period_type, strftime(receive_date, '%Y-%m-%d') AS period, count(*) AS total,
         count(*) FILTER (WHERE is_serious) AS serious FROM win GROUP BY 2
  UNION ALL
  SELECT 'month', strftime(receive_date, '%Y-%m'), count(*), count(*) FILTER (WHERE is_serious) FROM win GROUP BY 2)
"""

AE_DAILY_COUNTS_SQL = "WITH " + _DAILY_CTE + " SELECT * FROM daily"

AE_CENTRED_AVERAGE_SQL = "WITH " + _DAILY_CTE + """,
d AS (SELECT CAST(period AS DATE) AS day, total, serious FROM daily WHERE period_type = 'day'),
m AS (SELECT day,
        count(*) OVER w AS n,
        round(sum(total) OVER w / 7, 2) AS total_avg,
        round(sum(serious) OVER w / 7, 2) AS serious_avg
      FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING))
SELECT day, total_avg, serious_avg FROM m WHERE n = 7
"""

AE_REACTION_SIGNALS_SQL = "WITH " + _WINDOW_CTE + """,
n AS (SELECT count(*) AS N FROM win),
t AS (SELECT term, count(*) AS count, count(*) FILTER (WHERE is_serious) AS serious_count
      FROM (SELECT unnest(reactions) AS term, is_serious FROM win) GROUP BY term),
s AS (SELECT t.*, n.N, t.count / n.N AS p FROM t, n)
SELECT term, count, serious_count, round(100.0 * serious_count / count, 2) AS serious_percentage,
       round(p / 0.01, 2) AS prr,
       CASE WHEN count <= N THEN round(greatest(0.0, p - 1.96 * sqrt(p * (1 - p) / N)), 3) END AS ci_lower,
       CASE WHEN count <= N THEN round(least(1.0, p + 1.96 * sqrt(p * (1 - p) / N)), 3) END AS ci_upper
FROM s WHERE p / 0.01 >= 2.0
ORDER BY prr DESC, term
"""

AE_SIGNAL_SCAN_SQL = "WITH " + _LOAD_CTE + """,
rp AS (SELECT safetyreportid, is_serious, reactions, unnest(products) AS product FROM loaded),
n AS (SELECT product, count(*) AS reports FROM rp GROUP BY product),
pt AS (SELECT product, term, count(*) AS count, count(*) FILTER (WHERE is_serious) AS serious_count
       FROM (SELECT product, is_serious, unnest(reactions) AS term FROM rp) GROUP BY product, term)
SELECT pt.product, pt.term, n.reports, pt.count, pt.serious_count,
       round(pt.count / n.reports / 0.01, 2) AS prr
FROM pt JOIN n USING (product)
WHERE pt.count / n.reports / 0.01 >= 2.0
"""
