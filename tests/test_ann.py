"""Approximate neighbour search: exact similarities and recall against brute force."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohort_spark.operators.ann import _block_pairs, ann_top_k
from cohort_spark.plans import text as X


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_recall_and_exact_similarity(spark, data_root, which):
    path = os.path.join(data_root, which)
    t = pq.read_table(os.path.join(path, "embeddings.parquet")).to_pylist()
    t = [r for r in t if r["embedding"] is not None]
    ids = np.array([r["vec_id"] for r in t])
    m = np.array([r["embedding"] for r in t], dtype=np.float32).astype(float)
    norms = np.linalg.norm(m, axis=1)
    unit = np.divide(m, norms[:, None], out=np.zeros_like(m), where=norms[:, None] > 0)
    sim = unit @ unit.T
    got = X.semantic_top_k_approx(spark, path).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["query_id"], []).append(r)
    index = {v: i for i, v in enumerate(ids)}
    hits = total = 0
    for qi, q in enumerate(ids):
        s = sim[qi].copy()
        s[qi] = -np.inf
        order = sorted(range(len(ids)), key=lambda j: (-s[j], ids[j]))[:5]
        kth = s[order[-1]]
        returned = by_q.get(q, [])
        assert len(returned) <= 5
        for r in returned:
            assert r["similarity"] == pytest.approx(sim[qi, index[r["vec_id"]]], abs=1e-6)
            assert r["vec_id"] != q
        exact = {ids[j] for j in order}
        hits += sum(1 for r in returned if r["vec_id"] in exact or r["similarity"] >= kth - 1e-12)
        total += len(order)
    assert hits / total >= 0.9


def test_copies_and_zero_vectors(spark):
    # Made-up vectors: eight copies, two of them scaled, one vector of zeros and one null.
    rows = [(i, [1.0, 2.0] if i % 4 else [2.0, 4.0]) for i in range(8)] + [(8, [0.0, 0.0]), (9, None), (10, [-1.0, 1.0])]
    got = {}
    for r in ann_top_k(spark.createDataFrame(rows, "id long, vec array<double>"), k=3).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], round(r["similarity"], 9)))
    assert got.keys() == {*range(9), 10}
    assert got[0] == [(1, 1.0), (2, 1.0), (3, 1.0)] and got[7] == [(0, 1.0), (1, 1.0), (2, 1.0)]
    assert [s for _, s in got[8]] == [0.0, 0.0, 0.0]
    assert ann_top_k(spark.createDataFrame([], "id long, vec array<double>")).count() == 0


def test_vectors_travel_once_per_block_however_many_cells_they_visit(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i)], i % 8, bytearray(b"\xff")) for i in range(40)], "node long, vec array<float>, cell long, near binary")
    pairs = _block_pairs(rows, 3)
    assert pairs.count() == 2 * 3 * 40
    # Every query meets every member in just one pair of blocks.
    asks, members = pairs.where("near is not null").alias("a"), pairs.where("near is null").alias("m")
    met = asks.join(members, ["query_block", "member_block"]).select("a.node", "m.node")
    assert met.count() == met.distinct().count() == 40 * 40
