"""Vector search, vector near-duplicates and url verdicts against plain versions."""

import math

import numpy as np
import pytest

from cohort_spark.llm import top_k, url_trust, vector_dedup


def clustered(seed, n=900, width=12):
    """Made-up vectors: clusters of different tightness, exact copies and ties."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(25, width))
    x = centres[rng.integers(0, 25, n)] + rng.normal(size=(n, width)) * rng.choice([0.05, 0.12, 0.3, 1], size=(n, 1))
    x[rng.integers(0, n, 60)] = x[3]
    return x


@pytest.mark.parametrize("seed", [1, 2])
def test_dual_tree_search_equals_brute_force(seed):
    x = np.floor(clustered(seed) * 20).astype(np.int64)
    ids = np.arange(len(x)) * 3
    place, score = top_k.dual_search(x[::9], x, ids[::9], ids, 5)
    for q, places, scores in zip(range(0, len(x), 9), place, score):
        all_scores = x @ x[q]
        want = sorted((i for i in range(len(x)) if i != q), key=lambda i: (-all_scores[i], i))[:5]
        assert places.tolist() == want and scores.tolist() == all_scores[want].tolist()


@pytest.mark.parametrize("places", [[7], [7, 18, 31]])
def test_very_large_components_lose_no_match(places):
    x = np.floor(clustered(6) * 20).astype(np.int64)
    x[places] = 10 ** 14  # among the candidates only, then among the queries too
    ids, most = np.arange(len(x)), 2 ** 63 - 1
    place, score = top_k.dual_search(x[::9], x, ids[::9], ids, 5)
    for q, found, scores in zip(range(0, len(x), 9), place, score):
        all_scores = [max(-most, min(most, sum(a * b for a, b in zip(v, x[q].tolist())))) for v in x.tolist()]
        want = sorted((i for i in range(len(x)) if i != q), key=lambda i: (-all_scores[i], i))[:5]
        assert found.tolist() == want and scores.tolist() == [all_scores[i] for i in want]


def test_top_k_over_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", 100)
    x = np.floor(clustered(4, 350) * 20).astype(np.int64)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, [1, 2]), (1001, [3, -1]), (None, x[0].tolist())]
    df = spark.createDataFrame(rows, "id long, score array<long>")
    got = sorted(map(tuple, top_k.top_k(df.where("id % 50 = 0"), df, 5).collect()))
    want = []
    for q in range(0, 350, 50):
        s = x @ x[q]
        best = sorted((i for i in range(350) if i != q), key=lambda i: (-s[i], i))[:5]
        want += [(q, r + 1, i, int(s[i])) for r, i in enumerate(best)]
    assert got == [*want, (1000, 1, 1001, 1)]
    assert top_k.top_k(df.limit(0), df).collect() == [] and top_k.top_k(df, df.limit(0)).collect() == []


def plain_links(rows, cosine):
    good = {}
    for i, v in rows:
        if v and all(c is not None and math.isfinite(c) for c in v) and any(v):
            good[i] = np.array(v) / np.linalg.norm(v)
    links = {i: [j for j in good if j != i and len(good[j]) == len(good[i]) and good[i] @ good[j] >= cosine] if i in good else [] for i, _ in rows}
    component = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in component:
                component[j] = i
                todo += links[j]
    return {i: (len(links[i]), component[i], component[i] == i) for i in links}


@pytest.mark.parametrize("seed", [1, 2])
def test_vector_links_equal_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(vector_dedup, "INTERVAL", 128)
    rows = [(i * 5 - 70, v.tolist()) for i, v in enumerate(clustered(seed))]
    rows += [(90001, None), (90002, []), (90003, [0.0] * 12), (90004, [math.nan] * 12), (90005, [None] * 12), (90006, [math.inf, 1.0]), (90007, [2.0, 0.0]), (90008, [9.0, 0.1])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, digest int")
    got = {r[0]: tuple(r[1:]) for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert got == plain_links(rows, 0.95)


def test_tiles_are_split_and_skipped():
    x = clustered(7, 1500, 5)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x = x[np.lexsort(np.floor(x[:, :2] / 0.3).T[::-1])]
    ones = np.ones(len(x), np.int64)
    links, _, label = vector_dedup.join_intervals(x, x, x[:, :2], x[:, :2], ones, ones, 0.95, True)
    assert np.array_equal(links, (x @ x.T >= 0.95).sum(axis=1))
    assert len(np.unique(label)) == len({v[1] for v in plain_links([(i, v.tolist()) for i, v in enumerate(x)], 0.95).values()})


def test_vectors_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_dedup.near_duplicate_vectors(empty).collect() == []


def test_url_rules_and_odd_urls(spark):
    urls = {1: "http://A.Example.ORG/es/x?q#z", 2: "https://example.org/en/19", 3: "https://example.org/en/29", 4: "http://x.com/fr/1", 5: "http://com/de/",
            6: "http://xcom/fr/1", 7: None, 8: "no scheme/org/", 9: "http://é.net?x=/://b.org/", 10: "http://a.org", 11: "a://b://c.org/"}
    df = spark.createDataFrame([(i, u, None, "x") for i, u in urls.items()], "page_id long, url string, html string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_trust.judge_urls(df).collect()}
    assert got[1] == ("a.example.org", "/es/x", "example.org/es/", "block") and got[2][2:] == ("example.org/en/1", "block")
    assert got[3][2:] == ("org/", "allow") and got[4][2:] == ("com/fr/", "allow") and got[5][2:] == ("com/de/", "block")
    assert got[6] == ("xcom", "/fr/1", None, "allow") and got[7] == got[8] == ("", "", None, "allow")
    assert got[9] == ("é.net", "", None, "allow") and got[10] == ("a.org", "", None, "allow") and got[11][:2] == ("b:", "//c.org/")


def test_distrust_goes_against_links_and_trust_along_them(spark):
    link = lambda *hosts: " ".join(f'<a HREF="https://{h}/x">' for h in hosts)
    rows = [(1, "http://bad.com/de/", link("victim.net")), (2, "http://farm.net/", link("bad.com", "Bad.com")), (3, "http://hub.net/", link("farm.net")),
            (4, "http://victim.net/", ""), (5, "http://good.org/", link("friend.net")), (6, "http://friend.net/", link("bad.com", *["good.org"] * 9)), (7, "http://far.net/", None)]
    got = {r["host"]: r["verdict"] for r in url_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {"bad.com": "block", "farm.net": "block", "hub.net": "block", "victim.net": "allow", "good.org": "allow", "friend.net": "allow", "far.net": "allow"}


def test_scores_equal_repeated_multiplication(spark):
    edges = [("a", "b", 1), ("a", "c", 3), ("b", "c", 2), ("c", "a", 1), ("d", "a", 1)]
    links = spark.createDataFrame(edges, "source string, target string, links long")
    seeds = spark.createDataFrame([("trust", "a", 2.0), ("distrust", "c", 1.0)], "kind string, host string, weight double")
    got = {(r["kind"], r["host"]): r["score"] for r in url_trust.spread(links, seeds).collect()}
    names = "abcd"
    forward = np.zeros((4, 4))
    for s, t, n in edges:
        forward[names.index(s), names.index(t)] = n
    for kind, m, seed in (("trust", forward, [2, 0, 0, 0]), ("distrust", forward.T, [0, 0, 1, 0])):
        share = m / np.maximum(m.sum(axis=1, keepdims=True), 1)
        want = 0.15 * np.array(seed) @ np.linalg.inv(np.eye(4) - 0.85 * share)
        assert [got.get((kind, h), 0) for h in names] == pytest.approx(want.tolist(), abs=0.01)


def test_top_matches_of_a_table_with_odd_vectors(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = [rng.normal(size=6).tolist() for _ in range(400)]
    vectors[7], vectors[50], vectors[9], vectors[150], vectors[11] = None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, vectors[10]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    frame.write.parquet(str(tmp_path / "embeddings.parquet"))
    scaled = {i: np.floor(np.array(v, dtype=np.float32).astype(float) * 256).astype(np.int64) for i, v in enumerate(vectors)
              if v is not None and None not in v and np.isfinite(v).all()}
    expected = set()
    for q in (i for i in scaled if i % 50 == 0):
        best = sorted((-int(scaled[q] @ x), i) for i, x in scaled.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    # Without broadcasts, as with large tables, the work must not gather by vector length.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = [tuple(r)[:4] for r in top_k.embedding_top_k(spark, str(tmp_path)).collect()]
        rows = frame.where("vec_id > 200 and embedding is not null").selectExpr("vec_id", "transform(embedding, x -> cast(x * 9 as long)) as v")
        plan = top_k.block_pairs(rows, rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(got) == len(expected) and set(got) == expected
    assert "hashpartitioning(query_block" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_balls_of_a_cover_tree_have_few_children():
    import numpy as np

    from cohort_spark.llm import top_k

    # Points that are all equally far from each other, where no ball covers much.
    x = np.eye(600)
    todo, leaves = [top_k.cover_tree(x)], []
    while todo:
        node = todo.pop()
        assert len(node.children) <= top_k.CHILDREN + 1
        assert np.sqrt(((x[node.points] - node.centre) ** 2).sum(axis=1)).max() <= node.radius
        todo.extend(node.children)
        leaves += [] if node.children else node.points.tolist()
    assert sorted(leaves) == list(range(600))
