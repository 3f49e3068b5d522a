"""Near-duplicate components against a plain search over all pairs."""

import random
import re

import numpy as np
import pytest

from cohort_spark.llm import shingle_join
from cohort_spark.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_components(rows):
    sets = {}
    for i, text in rows:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_rows():
    """Made-up texts: copies with a few changed words, a passage many texts share, odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    passage = " ".join(word() for _ in range(60))
    texts = []
    for size in (5, 6, 8, 12, 30, 80, 200, 700):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for changes in (0, 0, 1, 1, 2, 4, 8):
                copy = list(base)
                for _ in range(min(changes, size // 8)):
                    copy[rng.randrange(size)] = word()
                if rng.random() < 0.4:
                    copy = copy[: max(1, int(size * rng.uniform(0.78, 1)))]
                texts.append(" ".join(copy))
    texts += [passage + " " + " ".join(word() for _ in range(rng.randrange(0, 100))) for _ in range(120)]
    texts += [None, "", " \n\t", "one", "One", "one two", "ONE  two", "a b c d e", "A B C D\nE", "É b c d e", "é b c d e"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_equal_a_search_over_all_pairs(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string")
    got = {r[0]: (r[1], r[2]) for r in shingle_join.near_duplicates(df).collect()}
    assert got == plain_components(rows)


def test_groups_over_a_block_are_searched_in_pairs_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 16)
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: (r[1], r[2]) for r in shingle_join.near_duplicates(df).collect()}
    assert got == plain_components(rows)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.near_duplicates(empty).collect() == []
    twice = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (9, "A b c d e f"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, shingle_join.near_duplicates(twice).collect()), key=str) == [(3, 2, 3), (3, 2, 3), (9, 2, 3), (None, 0, None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_of_chains_and_hubs(spark, seed):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(400) * 7 - 900
    edges = [(int(a), int(b)) for a, b in zip(ids[:150], ids[1:150])] + [(int(ids[200]), int(b)) for b in ids[201:300]]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame([*edges, edges[0], (5, 5), (None, 4)], "a long, b long")).collect()}
    want = {int(i): int(min(ids[:150])) for i in ids[:150]} | {int(i): int(min(ids[200:300])) for i in ids[200:300]}
    assert got == want


def test_near_copies_under_a_null_id_are_linked(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(None, text + " more"), (5, text), (None, "else " * 3), (8, None)]
    got = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["n_shingles"]) for r in got) == [(0, 0, 1), (0, 5, 47), (5, 5, 46), (8, 8, 0)]
