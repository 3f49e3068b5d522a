"""Reachability over typed edges: breadth-first search as iterated joins.

Each round joins the frontier (seed, node) with the edges of the allowed types and keeps
only pairs not visited before (``left_anti`` against the visited set), so cycles end the
search instead of looping. Rounds stop when the frontier is empty (or at ``max_depth``).
Each round's new pairs are checkpointed (and the visited set every few rounds), which
keeps the query plan short however many rounds the search takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_spark.session import ensure_checkpoint_dir


def by_source(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst), those of a source together, so that no round moves the edges again."""
    return edges.select("src", "dst").repartition("src").distinct()


def reach(edges: DataFrame, seeds: DataFrame, edge_types: list[str] | None, max_depth: int | None = None,
          include_seeds: bool = False) -> DataFrame:
    """(seed, node, depth) for nodes reachable from each seed over 1+ edges of the types.

    ``edges`` has (src, dst, type); ``seeds`` has (seed, node) start pairs."""
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges if not edge_types else edges.where(F.col("type").isin(edge_types))
    e = by_source(e).persist()
    frontier = seeds.select("seed", "node").distinct().persist()
    visited = frontier.withColumn("depth", F.lit(0))
    depth = 0
    kept = [e, frontier]
    while True:
        depth += 1
        if max_depth is not None and depth > max_depth:
            break
        nxt = frontier.join(e, frontier["node"] == e["src"]).select("seed", F.col("dst").alias("node")).distinct()
        # A reliable checkpoint per round keeps every round's plan short: frontier and
        # visited set both derive from earlier rounds, so the plan would otherwise grow
        # with each round.
        nxt = nxt.join(visited.select("seed", "node"), ["seed", "node"], "left_anti").checkpoint()
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt.withColumn("depth", F.lit(depth)))
        if depth % 4 == 0:
            # Cut the growing lineage of the visited set with a reliable checkpoint.
            visited = visited.checkpoint()
        frontier = nxt
    out = visited if include_seeds else visited.where(F.col("depth") > 0)
    out = out.checkpoint()
    for df in kept:
        df.unpersist()
    return out
