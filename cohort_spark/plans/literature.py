"""Articles landed as XML, and the names that they mention."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_spark.session import written_once
from cohort_spark.sources.articles import ARTICLE, article_columns

# Licences that allow commercial use, with or without a version.
COMMERCIAL_LICENCES = r"(?i)^\s*CC[ -]?(?:0|BY|BY-SA|BY-ND)(?:[ -]\d\.\d)?\s*$"


def parsed_articles(landed: DataFrame) -> DataFrame:
    """Every landed article (``xml``, ``licence``) as typed columns with its ``problem``: broken XML, no
    id, or neither title nor abstract. Broken XML never fails the job."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"}
    rows = landed.select("xml", "licence", F.from_xml("xml", f"{ARTICLE}, broken string", options).alias("article")).select("xml", "licence", "article.*")
    parsed = rows.select("xml", "broken", F.coalesce("MedlineCitation.PMID._Version", F.lit(1)).alias("version"), *article_columns(), "licence",
                         F.coalesce(F.col("licence").rlike(COMMERCIAL_LICENCES), F.lit(False)).alias("commercial_use"))
    problem = F.when(F.col("xml").isNull() | F.col("broken").isNotNull(), "broken_xml").when(F.col("pmid").isNull(), "no_id").when(
        F.col("title").isNull() & F.col("abstract").isNull(), "empty")
    return parsed.withColumn("year", F.col("year").try_cast("int")).withColumn("problem", problem).drop("broken")


def literature_load(landed: DataFrame, commercial_only: bool = False) -> DataFrame:
    """One row per sound article in its latest version; ``commercial_only`` keeps those whose
    licence allows commercial use."""
    sound = parsed_articles(landed).where("problem is null")
    columns = [c for c in sound.columns if c not in ("xml", "version", "problem", "pmid")]
    newest = sound.groupBy("pmid").agg(F.max_by(F.struct(*columns), F.struct("version", F.xxhash64("xml", "licence"))).alias("row")).select("pmid", "row.*")
    return newest.where("commercial_use") if commercial_only else newest


def write_literature(landed: DataFrame, out_dir: str) -> None:
    """Write the table ``articles`` and the ``quarantine`` of unreadable ones, with the problem of
    each, into the new folder ``out_dir``."""
    literature_load(landed).write.parquet(os.path.join(out_dir, "articles"))
    parsed_articles(landed).where("problem is not null").select("xml", "licence", "problem").write.parquet(os.path.join(out_dir, "quarantine"))


def plain_words(text: Column) -> Column:
    """Upper-case words, one space apart."""
    return F.trim(F.regexp_replace(F.upper(text), r"[^\p{L}\p{N}]+", " "))


def name_mentions(articles: DataFrame, names: DataFrame) -> DataFrame:
    """(article, name) for each article (``article``, ``text``) whose text holds the words of a name
    (``name``) in a row, whatever their case and punctuation.

    Names meet articles by one word each, the one that fewest articles hold. So only articles
    with a name's rarest word are searched for the whole name, and no name is tried on all."""
    texts = articles.select("article", plain_words(F.col("text")).alias("text")).where("text <> ''")
    names = names.select("name", plain_words(F.col("name")).alias("words")).where("words <> ''").distinct()
    held = written_once(texts.select("article", F.explode(F.array_distinct(F.split("text", " "))).alias("word")), "article-words")
    parts = names.select("name", "words", F.explode(F.array_distinct(F.split("words", " "))).alias("word"))
    counts = held.join(parts.select("word"), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("articles"))
    counted = parts.join(counts, "word", "left")
    rarest = counted.groupBy("name", "words").agg(F.min(F.struct(F.coalesce("articles", F.lit(0)).alias("articles"), "word")).alias("rarest"))
    keys = rarest.where("rarest.articles > 0").select("name", "words", F.col("rarest.word").alias("word"))
    possible = held.join(keys, "word").groupBy("article").agg(F.collect_list(F.struct("name", "words")).alias("names"))
    found = texts.join(possible, "article").select("article", F.explode(F.filter(
        "names", lambda n: F.contains(F.concat(F.lit(" "), F.col("text"), F.lit(" ")), F.concat(F.lit(" "), n["words"], F.lit(" "))))).alias("found"))
    return found.select("article", "found.name").distinct()
