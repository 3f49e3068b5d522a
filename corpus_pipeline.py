"""Turn a table of documents into packed training sequences.

Documents in no known language go, one document of each group of near-duplicates stays,
sources are mixed to their target weights, and the result is packed into sequences. Each
stage takes the documents that its predecessor kept and is written before the next begins,
so a lost executor repeats only part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_spark.llm.language import fit_languages, identify_languages
from cohort_spark.llm.mixing import mix_sources
from cohort_spark.llm.packing import pack_documents
from cohort_spark.llm.shared import stored
from cohort_spark.llm.shingle_join import near_duplicates
from cohort_spark.llm.token_ids import default_tokenizer
from cohort_spark.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that ``lang`` names. If no
    row has a language, nothing can be told and only documents without letters go."""
    model = fit_languages(docs)
    found = identify_languages(docs.select(F.struct("*").alias("doc"), "text"), model, ["doc"])
    known = ~F.col("rejected") if model.languages else F.coalesce(F.col("doc.text").rlike(r"\p{L}"), F.lit(False))
    return found.where(known).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Rows count by their id and text together, so
    null and repeated ids are no exception; rows that repeat both count once."""
    row = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(row.alias("row"), "text"), id_col="row")
    kept = found.where("row = component_id").select(F.col("row").alias("kept_row")).distinct()
    return docs.join(kept, row == kept["kept_row"], "left_semi").dropDuplicates(["doc_id", "text"])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of all words."""
    mixed = mix_sources(docs).where("repeats > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
