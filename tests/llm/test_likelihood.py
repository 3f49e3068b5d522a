"""The recurrent model's gradients and probabilities, and document scores."""

import math
import re
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohort_spark.llm import recurrent_model, text_likelihood


def small_model(seed=0):
    rng = np.random.default_rng(seed)
    keys = rng.integers(1, 1 << 60, 40).astype(np.uint64)
    words = recurrent_model.vocabulary(keys, np.sort(rng.integers(1, 500, 40))[::-1], 30, rng.integers(0, 50, 32), rng.integers(0, 9, 32))
    model = recurrent_model.GatedModel(words)
    for k, v in model.p.items():
        model.p[k] = v.astype(np.float64) + rng.normal(0, 0.3, v.shape)
    return model


def test_gradients_equal_differences():
    model, rng = small_model(), np.random.default_rng(1)
    x = rng.integers(0, model.words.size + 32, (7, 5))
    x[3, 2] = recurrent_model.END
    h = rng.normal(size=(recurrent_model.HIDDEN, 5))
    g, _, _ = model.gradients(x, h)
    for name, value in model.p.items():
        at = np.unravel_index(np.argmax(np.abs(g[name])), value.shape)
        found = []
        for step in (1e-5, -1e-5):
            value[at] += step
            found.append(model.gradients(x, h)[2])
            value[at] -= step
        assert (found[0] - found[1]) / 2e-5 == pytest.approx(g[name][at], rel=1e-3), name


def test_next_token_probabilities_sum_to_one():
    model = small_model(2)
    tokens = np.arange(model.words.size + 32)
    states = np.tile(np.random.default_rng(0).normal(size=(recurrent_model.HIDDEN, 1)), len(tokens))
    assert np.exp(model.log_probability(states, tokens)).sum() == pytest.approx(1)


def test_state_is_carried_over_windows():
    model, rng = small_model(3), np.random.default_rng(5)
    lengths = np.array([1, 100, 33, 64, 1, 7])
    tokens = rng.integers(1, model.words.size, lengths.sum())
    want, at = [], 0
    for n in lengths:
        h, total = np.zeros((recurrent_model.HIDDEN, 1)), 0.0
        for t in tokens[at:at + n]:
            total += model.log_probability(h, np.array([t]))[0]
            h = model._step(h, model._inputs(np.array([t])))[0]
        want.append(total)
        at += n
    assert model.score(tokens, lengths).tolist() == pytest.approx(want, rel=1e-4)


def test_every_token_of_a_stream_trains_once(monkeypatch):
    model, seen = small_model(4), []
    monkeypatch.setattr(model, "_train_window", lambda x, h, rate, squares: seen.append(x) or h)
    for size in (1, 15, 700, 20011):
        seen.clear()
        model.train(np.arange(size), 0.1, {})
        assert sorted(np.concatenate([x.ravel() for x in seen]).tolist()) == list(range(size))


def plain_base(rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t, _ in rows}
    count = Counter(w for i, _, learn in rows if learn for w in words[i])
    n, v = sum(count.values()), len(count)
    return {i: (len(ws), sum(count[w] > 0 for w in ws), n, sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws)) for i, ws in words.items()}


def test_scores_of_odd_rows(spark):
    rows = [(i, " ".join(f"w{j * i % 17}" for j in range(i % 40)), i % 3 > 0) for i in range(300)]
    rows += [(1000, None, True), (1001, "", False), (1002, " New\tnew É é ", False), (1003, "w1 " * 30000, False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    want = plain_base(rows)
    got = text_likelihood.score_texts(df, F.col("learn")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == want[r["id"]][:3]
        assert r["base_score"] == pytest.approx(want[r["id"]][3]) and r["score"] < 0
    twice = spark.createDataFrame([(1, "a b b", True), (1, "a b b", True), (None, "b", None)], "doc_id long, text string, learn boolean")
    got = text_likelihood.score_texts(twice, F.col("learn")).orderBy(F.col("id").desc()).collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in got] == [(4, 4, 8), (4, 4, 8), (2, 2, 8)]
    assert text_likelihood.score_texts(twice.limit(0), F.col("learn")).collect() == []
    untaught = text_likelihood.score_texts(twice, F.lit(False)).collect()
    assert all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in untaught)


def test_every_document_trains_once(spark, monkeypatch, tmp_path):
    folder = str(tmp_path)

    def noted(batches, model, rate):
        texts = [t for b in batches for t in b.column(0).to_pylist()]
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as out:
            out.write(" ".join(texts))
        return iter(())

    monkeypatch.setattr(text_likelihood, "_trained", noted)
    texts = spark.range(8000).select(F.xxhash64("id").alias("row"), F.col("id").cast("string").alias("text"))
    none = np.zeros(recurrent_model.TAIL_CLASSES, np.int64)
    words = recurrent_model.vocabulary(np.zeros(0, np.uint64), np.zeros(0, np.int64), 8000, none, none)
    text_likelihood.train_model(texts, words, 8000)
    assert sorted(int(t) for f in tmp_path.iterdir() for t in f.read_text().split()) == list(range(8000))


def test_model_beats_word_frequencies_on_held_out_documents(spark, sf001):
    scores = text_likelihood.document_likelihoods(spark, sf001).where("held_out")
    base, score = scores.agg(F.sum("base_score") / F.sum("n_tokens"), F.sum("score") / F.sum("n_tokens")).collect()[0]
    assert score > base + 0.05


def test_modelled_words_and_classes_grow_with_the_vocabulary():
    assert [text_likelihood.head_words(n) for n in (0, 10**6, 10**8)] == [2000, 2000, 20000]
    counts = np.arange(20000, 0, -1)
    none = np.zeros(recurrent_model.TAIL_CLASSES, np.int64)
    words = recurrent_model.vocabulary(np.arange(1, 20001).astype(np.uint64), counts, 30, none, none)
    model = recurrent_model.GatedModel(words)
    assert words.classes == 99 and np.diff(model.edges).max() < 1000
    tokens = np.arange(words.size + recurrent_model.TAIL_CLASSES)
    assert np.exp(model.log_probability(np.zeros((recurrent_model.HIDDEN, len(tokens))), tokens)).sum() == pytest.approx(1, rel=1e-4)
