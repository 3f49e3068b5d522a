"""Connected components of a graph given as an edge table.

Every round points the neighbours of a node at the smallest node among them, first the
larger and then the smaller neighbours (alternating star contraction), until the edges are
stars around the smallest node of each component. A round is two joins on node ids; hub
nodes are split by adaptive skew-join handling, and no component is gathered in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_spark.llm.shared import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or else the smaller) neighbours of each node, and for the smaller
    ones the node itself, at the smallest node around it."""
    if larger:
        near = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    else:
        near = edges
    near = near.toDF("node", "other")
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = near.join(least, "node")
    if larger:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge in ``edges`` (two columns of type long);
    component is the smallest node of the component. Edges with a null end and edges from a
    node to itself are ignored, repeated edges count once; no edges give an empty result."""
    a, b = edges.columns[:2]
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges = stored(edges, "edges")
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).collect()[0]
        if now == before or not now[0]:
            break
        before = now
        edges = stored(_star(_star(edges, True), False), "edges")
    roots = edges.select("low").distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.select(F.col("low").alias("node"), F.col("low").alias("component")))
