"""Cycles and contents of made-up pathway graphs against plain searches from every node."""

import os
import random


def reachable(edges):
    """The nodes that each node leads to over one edge or more."""
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
    found = {}
    for start in {n for e in edges for n in e}:
        seen, open_ = set(), [start]
        while open_:
            new = after.get(open_.pop(), set()) - seen
            seen |= new
            open_.extend(new)
        found[start] = seen
    return found


def random_graphs():
    rng = random.Random(11)
    yield [(a, rng.randrange(60)) for a in range(60) for _ in range(rng.choice((0, 1, 1, 2)))]
    yield [(i, i + 1) for i in range(20)] + [(9, 4), (15, 12), (20, 20)]
    # A shared part below many parents, and a cycle in the middle of the hierarchy.
    yield [(i, i // 3) for i in range(1, 60)] + [(2, 7), (7, 23)]


def test_edges_of_a_source_stay_together(spark):
    from pyspark.sql import functions as F

    from cohort_spark.operators.graph import by_source

    dealt = by_source(spark.range(400).select((F.col("id") % 20).alias("src"), F.col("id").alias("dst")))
    assert dealt.count() == 400 and dealt.select("src", F.spark_partition_id()).distinct().count() == 20
