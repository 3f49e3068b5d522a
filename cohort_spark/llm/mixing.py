"""Mix sources of documents to target weights by capped water-filling.

Each source gets its weight's share of all words, but no source is repeated more than a
set number of times: sources that reach this cap stay there, and the excess goes to the
others by weight until none is above its cap. A source whose target is 1.6 times its size is
taken once whole, and documents in the order of a seeded hash fill the remaining 0.6.

The only state is one row per source and a cut in the hash order. The cut is found from
sums per hash range, then from the documents of one range, so no source is sorted whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.llm.shared import stored
from cohort_spark.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
WORD_PATTERN = r"[^\x20\x09-\x0D]++"
_RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, null last, take the weights in turn. The sources at their
    cap are those of the smallest cap per weight, so one ordered pass settles who they are.
    Windows here run over one row per source."""
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    each = each.withColumn("weight", weight).withColumn("cap", cap).withColumn("ratio", F.col("cap") / F.col("weight"))
    whole = Window.partitionBy()
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    each = each.withColumn("full", F.col("ratio") <= left / open_weight)
    left = F.sum("source_size").over(whole) - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(whole)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(whole)
    level = F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * left / open_weight)
    return each.select("source", "source_size", F.least("cap", level).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """All rows and columns of ``docs`` in a struct ``doc``, with size, source_size, target and
    repeats, the number of times that the mix takes the document.

    Null texts and texts without words have size 0; a null source is a source like others.
    Repeated rows share their place in the hash order, so they are taken alike. Sources end
    within half a document of their target. An empty table gives an empty result."""
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).bitwiseAND(F.lit((1 << 62) - 1))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"), order.alias("place"))
    narrow = stored(rows.select("source", "size", "place"), "mixing-sizes")
    targets = source_targets(narrow, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
    targets = stored(targets.withColumnRenamed("source", "plan_source"), "mixing-targets")

    width = 62 - _RANGE_BITS
    narrow = narrow.withColumn("range", F.shiftright("place", width))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    summed = narrow.groupBy("source", "range").agg(F.sum("size").alias("words")).select(
        "source", F.col("range").alias("cut_range"), upto.alias("upto"), (upto - F.col("words")).alias("before"))
    cut = summed.join(targets, F.col("source").eqNullSafe(F.col("plan_source"))).where("before <= rest and rest < upto")
    cut = cut.select(F.col("source").alias("cut_source"), "cut_range", "before", "rest")
    inside = narrow.join(cut, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("range") == F.col("cut_range")))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("cut_source").orderBy("place")) - F.col("size") / 2
    inside = inside.withColumn("taken", reached <= F.col("rest"))
    last = inside.groupBy("cut_source", "cut_range").agg(F.max(F.when(F.col("taken"), F.col("place"))).alias("last"))
    last = last.select("cut_source", F.coalesce("last", F.shiftleft("cut_range", width) - 1).alias("last"))
    plan = targets.join(last, F.col("plan_source").eqNullSafe(F.col("cut_source")), "left").select(
        "plan_source", "source_size", "target", "epochs", F.coalesce("last", F.lit(-1)).alias("last"))
    plan = stored(plan, "mixing-plan")
    mixed = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    repeats = F.least(F.col("epochs") + F.when(F.col("place") <= F.col("last"), 1).otherwise(0), F.lit(max_epochs)).cast("int")
    return mixed.select("doc", "size", "source_size", "target", repeats.alias("repeats"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
