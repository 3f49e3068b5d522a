"""Nested protein entries as one flat row each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROTEIN = """
primaryAccession string, uniProtkbId string,
comments array<struct<commentType: string, texts: array<struct<value: string>>, disease: struct<diseaseId: string>,
                      subcellularLocations: array<struct<location: struct<value: string>>>>>,
features array<struct<type: string, description: string, location: struct<start: struct<value: int>, end: struct<value: int>>>>,
uniProtKBCrossReferences array<struct<database: string, id: string>>
"""
MOST_FEATURES, MOST_PER_TYPE, MOST_STRUCTURES, DESCRIPTION_CHARS = 10, 3, 5, 200


def _of_type(kind: str) -> Column:
    return F.filter("comments", lambda c: c["commentType"] == kind)


def _shortened(text: Column) -> Column:
    return F.when(F.length(text) > DESCRIPTION_CHARS, F.concat(F.substring(text, 1, DESCRIPTION_CHARS), F.lit("..."))).otherwise(text)


def protein_summary(proteins: DataFrame) -> DataFrame:
    """One row per protein in the layout ``PROTEIN``: its function, locations, diseases with shortened
    descriptions, its first features by type, and known structures.

    The first ten features count, at most three of a type are listed, and types and features keep
    their order. Missing parts give null texts and empty lists. Nothing is exploded, so a protein
    with many features stays one row."""
    with_text = F.filter(_of_type("FUNCTION"), lambda c: F.size(c["texts"]) > 0)
    places = F.filter(_of_type("SUBCELLULAR_LOCATION"), lambda c: F.size(c["subcellularLocations"]) > 0)
    places = F.filter(F.transform(F.get(places, F.lit(0))["subcellularLocations"], lambda s: s["location"]["value"]), lambda v: v != "")
    diseases = F.transform(F.filter(_of_type("DISEASE"), lambda c: c["disease"].isNotNull()), lambda c: F.struct(
        c["disease"]["diseaseId"].alias("disease"), _shortened(F.get(c["texts"], F.lit(0))["value"]).alias("description")))
    first = F.slice("features", 1, MOST_FEATURES)

    def kind(feature: Column) -> Column:
        return F.coalesce(feature["type"], F.lit("Unknown"))

    def listed(feature: Column) -> Column:
        start, end = feature["location"]["start"]["value"], feature["location"]["end"]["value"]
        span = F.coalesce(F.concat(start.cast("string"), F.lit("-"), end.cast("string")), F.lit("Unknown"))
        return F.concat(span, F.lit(": "), F.coalesce(feature["description"], F.lit("")))

    by_type = F.transform(F.array_distinct(F.transform(first, kind)), lambda t: F.struct(
        t.alias("type"), F.size(F.filter(first, lambda f: kind(f) == t)).alias("count"),
        F.slice(F.transform(F.filter(first, lambda f: kind(f) == t), listed), 1, MOST_PER_TYPE).alias("features")))
    structures = F.transform(F.filter("uniProtKBCrossReferences", lambda x: x["database"] == "PDB"), lambda x: x["id"])
    return proteins.select(
        F.col("primaryAccession").alias("accession"), F.col("uniProtkbId").alias("name"),
        F.get(F.get(with_text, F.lit(0))["texts"], F.lit(0))["value"].alias("function"),
        F.when(F.size(places) > 0, F.array_join(places, ", ")).alias("locations"),
        F.coalesce(diseases, F.array().cast("array<struct<disease: string, description: string>>")).alias("diseases"),
        F.coalesce(by_type, F.array().cast("array<struct<type: string, count: int, features: array<string>>>")).alias("features"),
        F.coalesce(F.slice(structures, 1, MOST_STRUCTURES), F.array().cast("array<string>")).alias("structures"),
        F.coalesce(F.greatest(F.size("features"), F.lit(0)), F.lit(0)).alias("n_features"))
