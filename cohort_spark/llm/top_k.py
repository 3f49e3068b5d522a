"""Exact top-k search by inner product with two cover trees.

Query and candidate vectors are cut into blocks; each pair of blocks is one unit of work.
Both blocks get a cover tree: every node has a centre and a radius that covers its points.
The trees are walked together. A pair of nodes is skipped when even the best inner product
that the two radii allow is below the worst k-th score of the query group, so no result is
lost. Scores are 64-bit integers; a product beyond them counts as the largest or smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.llm.shared import partitions, stored
from cohort_spark.llm.vectors import matrix, usable
from cohort_spark.sources.tables import read_table

BLOCK = 8192
LEAF = 48
#: Most balls that one ball is divided into, besides the one around its farthest point.
CHILDREN = 16


@dataclass
class Node:
    points: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray, points: np.ndarray | None = None) -> Node:
    """Cover the points by balls around some of them, and each ball by smaller ones.

    A ball has few children, so that a tree takes little more than one pass a level, also where
    all points are about equally far from each other."""
    def ball(some: np.ndarray, distance: np.ndarray) -> Node:
        return Node(some, x[some[0]], float(distance.max()))

    points = np.arange(len(x)) if points is None else points
    root = ball(points, np.sqrt(((x[points] - x[points[0]]) ** 2).sum(axis=1)))
    todo = [root]
    while todo:
        node = todo.pop()
        if len(node.points) <= LEAF or node.radius == 0:
            continue
        here = x[node.points]
        first = ((here - here[0]) ** 2).sum(axis=1)
        # The first point and the one farthest from it always part.
        spread = np.linspace(0, len(here) - 1, min(CHILDREN, 1 + len(here) // LEAF), dtype=np.int64)[1:]
        centres = np.concatenate(([0, int(first.argmax())], spread))
        distance = np.stack([first, *(((here - here[c]) ** 2).sum(axis=1) for c in centres[1:])])
        nearest = distance.argmin(axis=0)
        for i in np.unique(nearest):
            own = np.flatnonzero(nearest == i)
            own = np.concatenate((centres[i:i + 1], own[own != centres[i]]))
            node.children.append(ball(node.points[own], np.sqrt(distance[i, own])))
        todo.extend(node.children)
    return root


def _products(q: np.ndarray, c: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, held at the ends of the 64-bit range. ``near`` has
    them as floats, which tell whether the integers ran over."""
    most = np.iinfo(np.int64).max
    found = q @ c.T
    over = (np.abs(near) > 2.0 ** 62) & ((np.abs(near) >= 1.5 * 2.0 ** 63) | ((found < 0) != (near < 0)))
    return np.maximum(np.where(over, np.where(near < 0, -most, most), found), -most)


def dual_search(queries: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the k best candidates of each query, place -1 where there are
    fewer. Candidates are ordered by id, so that of equal scores the smaller ids win; a
    candidate with the query's own id is left out."""
    lowest = np.iinfo(np.int64).min
    place, score = np.full((len(queries), k), -1, np.int64), np.full((len(queries), k), lowest, np.int64)
    q, c = queries.astype(np.float64), candidates.astype(np.float64)
    exact = np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * q.shape[1] < 2 ** 52

    def offer(some: np.ndarray, points: np.ndarray) -> None:
        found = q[some] @ c[points].T
        found = found.astype(np.int64) if exact else _products(queries[some], candidates[points], found)
        found[query_ids[some][:, None] == ids[points]] = lowest
        # Only what reaches a query's k-th score so far, and the k-th of this batch, has to be sorted.
        good = found >= score[some, -1:]
        if good.sum() > 4 * k * len(some) and k < len(points):
            good &= found >= np.partition(found, -k, axis=1)[:, -k, None]
        row, column = np.nonzero(good)
        rows = np.concatenate((np.repeat(np.arange(len(some)), k), row))
        all_scores, all_places = np.concatenate((score[some].ravel(), found[row, column])), np.concatenate((place[some].ravel(), points[column]))
        order = np.lexsort((all_places, ~all_scores, rows))
        first = np.searchsorted(rows[order], np.arange(len(some)))
        best = order[first[:, None] + np.arange(k)]
        score[some] = all_scores[best]
        place[some] = np.where(score[some] > lowest, all_places[best], -1)

    tree = cover_tree(c)
    todo = [(cover_tree(q), [tree])]
    while todo:
        group, nodes = todo.pop()
        size = np.sqrt((group.centre ** 2).sum())
        opened: list[Node] = []
        bounds: list[np.ndarray] = []
        while nodes:
            centres = np.stack([n.centre for n in nodes])
            radius = np.array([n.radius for n in nodes])
            # The largest product of a point in the group's ball and one in the node's ball.
            length = np.sqrt((centres ** 2).sum(axis=1))
            bound = centres @ group.centre + size * radius + length * group.radius + radius * group.radius
            bound += 1e-12 * (size + group.radius) * (length + radius)  # rounding of large values that cancel out
            keep = bound * (1 + 1e-12 * np.sign(bound)) + 1e-6 >= score[group.points, -1].min()
            inner = [n for n, good in zip(nodes, keep) if good and n.children]
            leaf = [i for i, n in enumerate(nodes) if keep[i] and not n.children]
            opened += [nodes[i] for i in leaf]
            bounds.append(bound[leaf])
            nodes = [child for n in inner for child in n.children]
        if not opened:
            continue
        if group.children:
            todo.extend((child, opened) for child in group.children)  # what is skipped here stays skipped
            continue
        bound = np.concatenate(bounds)
        order = np.argsort(-bound)
        at = 0
        while at < len(order):
            if bound[order[at]] + 1e-6 + 1e-12 * abs(bound[order[at]]) < score[group.points, -1].min():
                break
            batch = [opened[i].points for i in order[at:at + 24]]
            offer(group.points, np.sort(np.concatenate(batch)))
            at += 24
    return place, score


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (width, ids, values) of up to BLOCK vectors of one length, packed as bytes."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def close(width):
        ids, values = (np.concatenate(x) for x in zip(*held.pop(width)))
        return pa.RecordBatch.from_arrays([pa.array([width]), pa.array([ids.tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())],
                                          names=["width", "ids", "vectors"])

    for batch in batches:
        widths = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
        for width in np.unique(widths).tolist():
            some = batch.filter(pa.array(widths == width))
            held.setdefault(width, []).append((some.column(0).to_numpy(), matrix(some.column(1), width, np.int64)))
            if sum(len(x[0]) for x in held[width]) >= BLOCK:
                yield close(width)
    for width in list(held):
        yield close(width)


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width, q_ids, q, ids, x in zip(*(c.to_pylist() for c in batch.columns)):
            q_ids, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
            order = np.argsort(ids, kind="stable")
            ids, x = ids[order], np.frombuffer(x, np.int64).reshape(-1, width)[order]
            place, score = dual_search(np.frombuffer(q, np.int64).reshape(-1, width), x, q_ids, ids, k)
            row, column = np.nonzero(place >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(q_ids[row]), pa.array(ids[place[row, column]]), pa.array(score[row, column])],
                                             names=["query_id", "vec_id", "score"])


def block_pairs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every block of queries beside every block of candidates of equal length: (width, query_ids,
    queries, ids, vectors). Pairs are formed and spread over tasks by number before they get their
    contents, so the work is divided however large either side is."""
    spark, sides = queries.sparkSession, []
    for side in (queries, candidates):
        side = side.toDF("id", "vector").where("id is not null")
        packed = side.repartition(-(-side.count() // BLOCK) or 1, "id").mapInArrow(_packed, "width long, ids binary, vectors binary")
        sides.append(stored(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks"))
    left, right = sides[0].toDF("width", "query_ids", "queries", "query_block"), sides[1]
    pairs = left.select("width", "query_block").join(right.select("width", "block"), "width")
    pairs = pairs.repartition(partitions(spark), "query_block", "block")
    pairs = pairs.join(left.drop("width"), "query_block").join(right.drop("width"), "block")
    return pairs.select("width", "query_ids", "queries", "ids", "vectors")


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) from two tables of (id, array<long>) rows.

    Only vectors of equal length meet. A query never finds rows with its own id; ties go to
    the smaller id. Ids of queries must be distinct; a repeated candidate comes repeatedly.
    Rows with a null id take no part. An empty table on either side gives an empty result."""
    found = block_pairs(queries, candidates).mapInArrow(lambda b: _searched(b, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on components
    scaled by 256 and rounded down."""
    rows = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k(rows.where("vec_id % 50 = 0").dropDuplicates(["vec_id"]), rows)
