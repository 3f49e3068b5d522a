"""Company filings: the yearly series of reported figures, and patent filings page by page."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_spark.operators.ranking import global_rank

ANNUAL_FORM = "10-K"
PAGE_SIZE = 25


def _entries(rows: DataFrame, value: Column, key: str) -> DataFrame:
    """One row per entry of the object or array ``value``, with its name as ``key``; other values
    have none."""
    inner = rows.withColumn("inner", value)
    found = inner.lateralJoin(rows.sparkSession.tvf.variant_explode(F.col("inner").outer()))
    return found.select(*rows.columns, F.col("key").alias(key), F.col("value").alias(f"{key}_value"))


def annual_filing_facts(filings: DataFrame) -> DataFrame:
    """Every figure that companies reported for a whole year: (company, taxonomy, fact, label, unit, year,
    period_end, value), from (document) with a company's facts as JSON.

    Names of facts and units are keys of the document, so it is read as VARIANT and new ones need no
    change here. Entries count if they come from an annual report and have a calendar frame; a missing
    value is 0. Of several for one year, the last filed stands. Broken documents give no rows."""
    docs = filings.select(F.try_parse_json("document").alias("doc")).where("doc is not null")
    docs = docs.select(F.try_variant_get("doc", F.lit("$.entityName"), "string").alias("company"), F.try_variant_get("doc", F.lit("$.facts"), "variant").alias("facts"))
    taxonomies = _entries(docs, F.col("facts"), "taxonomy").drop("facts")
    facts = _entries(taxonomies, F.col("taxonomy_value"), "fact").drop("taxonomy_value")
    facts = facts.withColumn("label", F.try_variant_get("fact_value", F.lit("$.label"), "string"))
    units = _entries(facts, F.try_variant_get("fact_value", F.lit("$.units"), "variant"), "unit").drop("fact_value")
    entries = _entries(units, F.col("unit_value"), "entry")

    def field(name: str, kind: str) -> Column:
        return F.try_variant_get("entry_value", F.lit(f"$.{name}"), kind)

    annual = entries.where((field("form", "string") == ANNUAL_FORM) & field("frame", "string").isNotNull()).select(
        "company", "taxonomy", "fact", "label", "unit", field("end", "string").try_cast("date").alias("period_end"),
        F.coalesce(field("val", "double"), F.lit(0.0)).alias("value"), field("filed", "string").alias("filed"))
    year = F.year("period_end").alias("year")
    last = F.max_by(F.struct("label", "period_end", "value"), F.struct("filed", "period_end", "value")).alias("last")
    return annual.where("period_end is not null").groupBy("company", "taxonomy", "fact", "unit", year).agg(last).select(
        "company", "taxonomy", "fact", "last.label", "unit", "year", "last.period_end", "last.value")


def broken_filings(filings: DataFrame) -> DataFrame:
    """The documents that aren't JSON or hold no object of facts."""
    facts = F.try_variant_get(F.try_parse_json("document"), F.lit("$.facts"), "variant")
    return filings.where(~F.coalesce(F.schema_of_variant(facts).startswith("OBJECT"), F.lit(False)))


def patent_result_pages(filings: DataFrame, query: str = "red", days: int | None = None, as_of: str = "2001-08-01",
                        page: int | None = None) -> DataFrame:
    """Patent filings whose title holds all words of ``query``, newest first, in numbered pages.

    ``days`` keeps those filed in so many days before ``as_of``. With ``page``, counts per date tell which
    dates the page lies in, and only their filings are sorted, however deep the page is."""
    title, filed = F.lower("invention_title"), F.col("effective_filing_date")
    for word in query.lower().split():
        filings = filings.where(F.contains(title, F.lit(word)))
    if days is not None:
        last = dt.date.fromisoformat(as_of)
        filings = filings.where(filed.between(F.lit(last - dt.timedelta(days=days)), F.lit(last)))
    before = F.lit(0)
    if page is not None:
        # One row per date; the window only adds up their counts.
        newest = Window.orderBy(F.col("date").desc_nulls_last())
        dates = filings.groupBy(filed.alias("date")).agg(F.count(F.lit(1)).alias("filings"))
        dates = dates.withColumn("upto", F.sum("filings").over(newest)).withColumn("before", F.col("upto") - F.col("filings"))
        dates = dates.where((F.col("before") < page * PAGE_SIZE) & (F.col("upto") > (page - 1) * PAGE_SIZE))
        first = dates.agg(F.min("before")).collect()[0][0] or 0
        filings = filings.join(dates.select("date"), filed.eqNullSafe(F.col("date")), "left_semi")
        before = F.lit(first)
    ranked = global_rank(filings, [filed.desc_nulls_last(), F.col("application_number").asc()], "position")
    ranked = ranked.withColumn("position", (F.col("position") + before).cast("long"))
    ranked = ranked.withColumn("page", F.floor((F.col("position") - 1) / PAGE_SIZE) + 1)
    ranked = ranked.select("position", "page", "application_number", "invention_title", "effective_filing_date", "application_type",
                           "first_inventor_name", "first_applicant_name")
    return ranked if page is None else ranked.where(F.col("page") == page)
