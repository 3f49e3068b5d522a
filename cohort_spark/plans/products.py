"""Labelled drug products: routes of administration, and evidence that a product causes a reaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_spark.plans.literature import name_mentions
from cohort_spark.session import written_once

# Label sections, strongest first, with their weight and the evidence level that they give.
SECTIONS = [("boxed_warning", 3, "Strong"), ("warnings", 2, "Moderate"), ("adverse_reactions", 1, "Possible")]
MANY_ARTICLES, SOME_ARTICLES = 5, 2


def product_event_evidence(reports: DataFrame, articles: DataFrame, labels: DataFrame) -> DataFrame:
    """How strong the evidence is that a product causes a reaction, for every pair reported together.

    ``reports`` has arrays ``products`` and ``reactions``; ``articles`` has (article, text); ``labels`` has the
    upper-case product name and the text of each section. The strongest section with a text counts, and so do
    articles that mention both names: five or more give at least moderate evidence, two to four do so
    where there was none. The score adds both."""
    pairs = reports.select(F.explode(F.array_distinct("products")).alias("product"), F.array_distinct("reactions").alias("reactions"))
    pairs = pairs.select("product", F.explode("reactions").alias("reaction")).withColumn("reaction", F.upper("reaction")).where("trim(product) <> ''")
    pairs = written_once(pairs.groupBy("product", "reaction").agg(F.count(F.lit(1)).alias("reports")), "reported-pairs")
    names = pairs.select(F.col("product").alias("name")).unionByName(pairs.select(F.col("reaction").alias("name"))).distinct()
    mentions = written_once(name_mentions(articles, names), "mentions")
    products = mentions.join(pairs.select(F.col("product").alias("name")), "name", "left_semi").select("article", F.col("name").alias("product"))
    reactions = mentions.join(pairs.select(F.col("reaction").alias("name")), "name", "left_semi").select("article", F.col("name").alias("reaction"))
    together = products.join(reactions, "article").groupBy("product", "reaction").agg(F.count(F.lit(1)).alias("articles"))

    def by_section(values):
        found = F.lit(None)
        for (section, *_), value in reversed(list(zip(SECTIONS, values))):
            found = F.when(F.trim(section) != "", value).otherwise(found)
        return found

    labels = labels.select("product", *[by_section(values).alias(name) for name, values in (
        ("label_section", [s[0] for s in SECTIONS]), ("weight", [s[1] for s in SECTIONS]), ("level", [s[2] for s in SECTIONS]))])
    # A product with several labels has the strongest of them.
    labels = labels.where("weight is not null").groupBy("product").agg(F.max_by(F.struct("label_section", "weight", "level"), "weight").alias("label")).select("product", "label.*")
    judged = pairs.join(together, ["product", "reaction"], "left").join(labels, "product", "left")
    articles_found, level = F.coalesce("articles", F.lit(0)), F.coalesce("level", F.lit("Insufficient"))
    lifted = F.when((articles_found >= MANY_ARTICLES) & (level != "Strong"), "Moderate").when(
        (articles_found >= SOME_ARTICLES) & (level == "Insufficient"), "Moderate").otherwise(level)
    extra = F.when(articles_found >= MANY_ARTICLES, 2).when(articles_found >= SOME_ARTICLES, 1).otherwise(0)
    return judged.select("product", "reaction", "reports", articles_found.alias("articles"), "label_section",
                         (F.coalesce("weight", F.lit(0)) + extra).alias("score"), lifted.alias("evidence_level"))


def drug_route_summary(products: DataFrame) -> DataFrame:
    """Products and distinct brands per route of administration, from (brand_name, route); products
    without a route share the row without one. Blank names and routes count as missing."""
    known = [F.when(F.trim(c) != "", F.trim(c)).alias(c) for c in ("route", "brand_name")]
    return products.select(*known).groupBy("route").agg(F.count(F.lit(1)).alias("products"), F.countDistinct("brand_name").alias("brands"))
