"""Approximate k nearest neighbours by cosine for every vector at once.

The space is divided into cells around centres learned from a bounded sample. Every vector
belongs to the cell of its nearest centre and is compared with the vectors of the cells
nearest to it. How many cells that takes depends on the data, so it is measured: for some
sampled queries the exact neighbours among all rows show how far away their cells lie, and
the search visits as many cells as hold the wanted share of them.

Equal vectors are searched once and share their result, so copies cost no comparisons.
Vectors are dealt into blocks of bounded size, and each pair of blocks is compared cell by cell
in one task. A vector thus travels once per block, not once per cell that its search visits,
and in its own precision. Vectors must have the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from cohort_spark.session import ensure_checkpoint_dir

#: Centres are learned from about so many vectors, and the search is tuned on so many queries.
SAMPLE, TUNING_QUERIES = 20_000, 256
MAX_CELLS = 2048
#: About so many rows stand on either side of a comparison, and there are at least so many blocks.
BLOCK, MIN_BLOCKS = 65_536, 4


def _unit(vec: Column) -> Column:
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda total, x: total + x * x))
    return F.transform(vec, lambda x: F.when(norm > 0, x / norm).otherwise(0.0))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision; zeros stay zeros."""
    x = np.stack(vectors.to_numpy()).astype(float)
    norms = np.sqrt((x * x).sum(axis=1, keepdims=True))
    return np.divide(x, norms, out=np.zeros_like(x), where=norms != 0)


def learn_centres(sample: np.ndarray, cells: int, seed: int, steps: int = 6) -> np.ndarray:
    """Unit centres of ``cells`` clusters of the sample; an empty cluster keeps its centre."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:cells]].copy()
    for _ in range(steps):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1)
        centres[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return centres


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row, in no order."""
    return np.argpartition(-scores, k - 1, axis=1)[:, :k] if k < scores.shape[1] else np.tile(np.arange(scores.shape[1]), (len(scores), 1))


def _cells_to_visit(vectors: DataFrame, queries: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of the nearest cells hold the share ``recall`` of the queries' neighbours."""
    distance_rank = (-(queries @ centres.T)).argsort(axis=1).argsort(axis=1)

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["vec"])
                scores, cell = queries @ x.T, (x @ centres.T).argmax(axis=1)
                top = _best(scores, k + 1)
                q = np.repeat(np.arange(len(queries)), top.shape[1])
                yield pd.DataFrame({"query": q, "score": scores[q, top.ravel()], "visits": distance_rank[q, cell[top.ravel()]] + 1})

    found = vectors.select("vec").mapInPandas(candidates, "query long, score double, visits long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "visits")
    # The first is the query itself.
    near = found.withColumn("place", F.row_number().over(order)).where(F.col("place").between(2, k + 1))
    visits = sorted(r["visits"] for r in near.select("visits").collect())
    return visits[math.ceil(recall * len(visits)) - 1] if visits else 1


def _block_pairs(rows: DataFrame, blocks: int) -> DataFrame:
    """``rows`` (node, vec, cell, near) for every pair of a query block and a member block. Members
    have no ``near``. Each row goes once to every block of the other side, however many cells it visits."""
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    dealt = rows.withColumn("mine", F.pmod(F.xxhash64("node"), F.lit(blocks))).withColumn("theirs", other)
    asking = dealt.withColumnsRenamed({"mine": "query_block", "theirs": "member_block"})
    members = dealt.withColumnsRenamed({"theirs": "query_block", "mine": "member_block"})
    return asking.unionByName(members.withColumn("near", F.lit(None).cast("binary")))


def _search(vectors: DataFrame, count: int, centres: np.ndarray, visits: int, k: int) -> DataFrame:
    """(node, other, similarity): the k best others of each vector within its nearest cells."""
    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = _matrix(batch["vec"]) @ centres.T
                near = np.zeros(scores.shape, dtype=bool)
                np.put_along_axis(near, _best(scores, visits), True, axis=1)
                yield batch.assign(cell=scores.argmax(axis=1), near=[bits.tobytes() for bits in np.packbits(near, axis=1)])

    def compared(block: pd.DataFrame) -> pd.DataFrame:
        asks, members = block[block["near"].notna()], block[block["near"].isna()].sort_values("cell")
        if asks.empty or members.empty:
            return pd.DataFrame({"node": [], "other": [], "similarity": []})
        nodes, others, q, x = asks["node"].to_numpy(), members["node"].to_numpy(), _matrix(asks["vec"]), _matrix(members["vec"])
        near = np.frombuffer(b"".join(asks["near"]), dtype=np.uint8).reshape(len(asks), -1)
        best, who = np.full((len(asks), k), -np.inf), np.zeros((len(asks), k), dtype=np.int64)
        cells, starts = np.unique(members["cell"].to_numpy(), return_index=True)
        for cell, start, end in zip(cells, starts, [*starts[1:], len(others)]):
            visitors = np.flatnonzero(near[:, cell >> 3] & (128 >> (cell & 7)))
            # Few rows at a time, so that a large cell needs no more memory than a small one.
            for low in range(start, end, 4096):
                there = others[low:min(low + 4096, end)]
                for mine in np.split(visitors, range(2048, len(visitors), 2048)):
                    scores = q[mine] @ x[low:low + len(there)].T
                    scores[nodes[mine][:, None] == there] = -np.inf
                    top = _best(scores, k)
                    scores = np.hstack([best[mine], np.take_along_axis(scores, top, axis=1)])
                    kept = _best(scores, k)
                    best[mine] = np.take_along_axis(scores, kept, axis=1)
                    who[mine] = np.take_along_axis(np.hstack([who[mine], there[top]]), kept, axis=1)
        row, place = np.nonzero(best > -np.inf)
        return pd.DataFrame({"node": nodes[row], "other": who[row, place], "similarity": best[row, place]})

    columns = f"node long, vec {vectors.schema['vec'].dataType.simpleString()}, cell long, near binary"
    blocks = max(MIN_BLOCKS, math.ceil(count / BLOCK))
    rows = vectors.select("node", "vec").mapInPandas(placed, columns).checkpoint()
    found = _block_pairs(rows, blocks).groupBy("query_block", "member_block").applyInPandas(compared, "node long, other long, similarity double")
    order = Window.partitionBy("node").orderBy(F.col("similarity").desc(), "other")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def ann_top_k(vectors: DataFrame, k: int = 5, recall: float = 0.95, seed: int = 17, id_col: str = "id", vec_col: str = "vec") -> DataFrame:
    """(query_id, rank, vec_id, similarity) for up to k other vectors per query. Similarities
    are exact; about the share ``recall`` of the true neighbours is found. Null vectors take
    no part, and a vector of zeros has similarity 0 to all."""
    ensure_checkpoint_dir(vectors.sparkSession)
    given = vectors.schema[vec_col].dataType
    number = FloatType() if isinstance(given, ArrayType) and given.elementType == FloatType() else DoubleType()
    v = vectors.select(F.col(id_col).alias("id"), F.col(vec_col).cast(ArrayType(number)).alias("vec")).where("vec IS NOT NULL")
    # A vector with a missing component has no direction and counts as zeros.
    v = v.withColumn("vec", F.when(F.exists("vec", F.isnull), F.transform("vec", lambda x: F.lit(0).cast(number))).otherwise(F.col("vec")))
    # Vectors of one direction are told by 128 bits of hashes, which are shorter to send than the vectors.
    unit = _unit(F.col("vec").cast("array<double>"))
    v = v.withColumn("direction", F.struct(F.xxhash64(unit).alias("a"), F.xxhash64(F.lit(1), unit).alias("b")))
    # Each distinct vector goes by its smallest id and keeps the k + 1 smallest: no result needs more.
    smallest = v.withColumn("place", F.row_number().over(Window.partitionBy("direction").orderBy("id"))).where(F.col("place") <= k + 1)
    nodes = smallest.groupBy("direction").agg(F.min("id").alias("node"), F.min_by("vec", "id").alias("vec"), F.collect_list("id").alias("ids")).checkpoint()
    count = nodes.count()
    if count == 0:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, similarity double")
    drawn = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < F.lit(math.ceil(min(1.0, SAMPLE / count) * (1 << 20))))
    sample = _matrix(pd.Series([r["vec"] for r in drawn.select("vec").collect()]))
    centres = learn_centres(sample, min(MAX_CELLS, math.ceil(math.sqrt(count))), seed)
    visits = _cells_to_visit(nodes, sample[:TUNING_QUERIES], centres, k, recall)
    found = _search(nodes, count, centres, visits, k)
    themselves = F.when(F.exists("vec", lambda x: x != 0), 1.0).otherwise(0.0)
    near = found.join(nodes.select(F.col("node").alias("other"), "ids"), "other").select("node", "similarity", F.explode("ids").alias("vec_id"))
    near = near.unionByName(nodes.select("node", themselves.alias("similarity"), F.explode("ids").alias("vec_id")))
    # At most (k + 1) ids of each of k + 1 vectors; one more than k, as a query leaves itself out.
    best = near.groupBy("node").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("similarity")).alias("distance"), "vec_id"))), 1, k + 1).alias("best"))
    answers = nodes.select("node", "direction").join(best, "node").select("direction", "best")
    out = v.select("id", "direction").join(answers, "direction").select(F.col("id").alias("query_id"), F.posexplode(F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("id")), 1, k)).alias("place", "hit"))
    return out.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.distance")).alias("similarity"))
