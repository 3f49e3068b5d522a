"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its byte n-grams, which are hashed into a fixed
number of rows; a softmax layer turns it into language probabilities. Both are trained by
stochastic gradient descent in numpy on a bounded sample of labelled texts. A temperature
fitted on texts kept out of training makes the probability an honest one, and a text is
rejected when its best language is more likely wrong than right. To predict, embeddings and
softmax weights are multiplied once, so whole texts cost a few table look-ups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_spark.llm.shared import ranges, text_slices
from cohort_spark.sources.tables import read_table

UNKNOWN = "und"
#: Labelled texts per language that training reads, at most (on average).
SAMPLE_PER_LANGUAGE = 200
ROWS_BITS = 16
WIDTH = 16
#: A prediction must be more likely right than wrong, and this much likelier than a blind guess.
LEAST_CONFIDENCE = 0.5
LEAST_OVER_CHANCE = 1.2
_GRAMS = (2, 3, 4)
_SCALE = 1 << 20
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[:65] = _FOLDED[91:97] = _FOLDED[123:128] = 32


def _subwords(data: np.ndarray) -> np.ndarray:
    """Row numbers of the n-grams that begin at each byte: one line for each n. Letters are
    lower-cased (ASCII and Latin-1 ones), other ASCII signs count as blanks."""
    folded = _FOLDED[data]
    upper = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1
    folded[upper] += 32
    padded = np.concatenate((folded, np.full(max(_GRAMS), 32, np.uint8))).astype(np.uint32)
    out = np.empty((len(_GRAMS), len(data)), dtype=np.int64)
    h = padded[:len(data)].copy()
    for n in range(2, max(_GRAMS) + 1):
        h = h * np.uint32(0x01000193) + padded[n - 1:n - 1 + len(data)] + np.uint32(n)
        if n in _GRAMS:
            out[_GRAMS.index(n)] = (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - ROWS_BITS)
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per n-gram row, one column per language, fixed point
    bias: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Language probabilities of each text. N-grams end within their text."""
        grams = _subwords(data)
        inside = np.maximum(offsets[1:] - offsets[:-1] - max(_GRAMS) + 1, np.minimum(offsets[1:] - offsets[:-1], 1))
        logits = np.empty((len(inside), len(self.languages)))
        sums = np.zeros(len(data) + 1, dtype=np.int64)
        for k in range(len(self.languages)):
            column = self.weights[:, k]
            each = column[grams[0]]
            for line in grams[1:]:
                each = each + column[line]
            np.cumsum(each, out=sums[1:])
            logits[:, k] = sums[offsets[:-1] + inside] - sums[offsets[:-1]]
        logits = logits / (_SCALE * len(_GRAMS) * np.maximum(inside, 1)[:, None]) + self.bias
        return _softmax(logits)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _passages(texts: list[str], rng: np.random.Generator) -> list[tuple[int, bytes]]:
    """(text number, passage) pairs: each whole text cut into passages of mixed lengths, so
    that short texts are learnt too."""
    out = []
    for number, text in enumerate(texts):
        words, at = text.split(), 0
        while at < len(words):
            size = int(rng.choice((2, 6, 20, 80, 300)))
            out.append((number, " ".join(words[at:at + size]).encode()))
            at += size
    return out


def train(texts: list[str], labels: list[str], steps: int = 400, rate: float = 4.0, batch: int = 64, seed: int = 1) -> LanguageModel:
    """Fit the model in at least ``steps`` steps and five passes; every fifth text only sets
    the temperature."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << ROWS_BITS, 0), np.int64), np.zeros(0))
    rng = np.random.default_rng(seed)
    passages = _passages(texts, rng)
    data = np.frombuffer(b"".join(p for _, p in passages) or b" ", dtype=np.uint8)
    sizes = np.array([len(p) for _, p in passages], dtype=np.int64)
    first = np.cumsum(sizes) - sizes
    grams = _subwords(data)
    want = np.array([languages.index(labels[i]) for i, _ in passages], dtype=np.int64)
    kept_out = np.array([i % 5 == 4 for i, _ in passages], dtype=bool) & (len(texts) >= 10)
    counts = np.maximum(np.bincount(want, minlength=len(languages)), 1)
    share = len(want) / (len(languages) * counts)
    embeddings = rng.normal(0, 0.1, (1 << ROWS_BITS, WIDTH))
    out = np.zeros((WIDTH, len(languages)))
    bias = np.zeros(len(languages))
    learnt = np.flatnonzero(~kept_out)
    parts = max(1, len(learnt) // batch)
    epochs = max(5, -(-steps // parts))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for some in np.array_split(rng.permutation(learnt), parts):
            at = ranges(first[some], sizes[some])
            owner = np.tile(np.repeat(np.arange(len(some)), sizes[some]), len(_GRAMS))
            rows = grams[:, at].ravel()
            total = np.maximum(np.bincount(owner, minlength=len(some)), 1)[:, None]
            mean = np.stack([np.bincount(owner, embeddings[rows, j], len(some)) for j in range(WIDTH)], axis=1) / total
            error = _softmax(mean @ out + bias)
            error[np.arange(len(some)), want[some]] -= 1
            error *= share[want[some]][:, None] / len(some)
            back = error @ out.T / total
            out -= step * mean.T @ error
            bias -= 0.1 * step * error.sum(axis=0)
            for j in range(WIDTH):
                # Rows are averages over many n-grams, so their steps are made larger.
                embeddings[:, j] -= 50 * step * np.bincount(rows, back[owner, j], 1 << ROWS_BITS)
    # N-grams that training never met say nothing.
    met = np.bincount(grams[:, ranges(first[learnt], sizes[learnt])].ravel(), minlength=1 << ROWS_BITS) > 0
    weights = np.where(met[:, None], embeddings @ out, 0.0)
    model = LanguageModel(languages, np.rint(weights * _SCALE).astype(np.int64), bias)
    return _calibrated(model, data, first, sizes, want, np.flatnonzero(kept_out) if kept_out.any() else learnt)


def _calibrated(model, data, first, sizes, want, some) -> LanguageModel:
    """Divide the scores by the temperature that makes the kept-out labels most likely."""
    joined = data[ranges(first[some], sizes[some])]
    p = np.log(np.maximum(model.probabilities(joined, np.concatenate(([0], np.cumsum(sizes[some])))), 1e-30))
    right = np.arange(len(some)), want[some]
    heats = np.geomspace(0.05, 20, 60)
    cost = [-np.log(_softmax(p / heat)[right] + 1e-12).mean() for heat in heats]
    heat = heats[int(np.argmin(cost))]
    return LanguageModel(model.languages, np.rint(model.weights / heat).astype(np.int64), model.bias / heat)


def fit_languages(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on a sample of about ``per_language`` rows of each label, chosen by a hash of
    the id, so that reruns agree. Rows with a null text or label teach nothing."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    share = rows.groupBy("label").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    chosen = rows.join(share, "label").where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    sample = sorted((r["id"] is None, r["id"] or 0, r["label"], r["text"]) for r in chosen.collect())
    return train([r[3] for r in sample], [r[2] for r in sample])


def _identified(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    # With a single language there is no chance level to exceed.
    least = max(LEAST_CONFIDENCE, LEAST_OVER_CHANCE / len(model.languages)) if len(model.languages) > 1 else LEAST_CONFIDENCE
    for batch in batches:
        letters = batch.column(1).to_numpy(zero_copy_only=False)
        for first, data, offsets in text_slices(batch.column(0)):
            n = len(offsets) - 1
            best, score = np.full(n, len(model.languages)), np.zeros(n)
            if model.languages and len(data):
                p = model.probabilities(data, offsets)
                spoken = letters[first:first + n]
                best = np.where(spoken, p.argmax(axis=1), best)
                score = np.where(spoken, p.max(axis=1), 0.0).clip(0, 1)
            columns = [c.slice(first, n) for c in batch.columns[2:]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(score < least)],
                                             names=[*batch.schema.names[2:], "lang_pred", "score", "rejected"])


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with lang_pred, score (its probability) and rejected.

    Texts that are null or without a letter are ``und`` with score 0 and rejected; a tie
    goes to the first language by name. A column in ``keep`` may have any name but the three
    results'. An empty table gives an empty result."""
    inner = [F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)]
    rows = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letter"), *inner)
    kept = [f"keep_{i} {rows.schema[f'keep_{i}'].dataType.simpleString()}" for i in range(len(keep))]
    found = rows.mapInArrow(lambda b: _identified(b, model), ", ".join([*kept, "lang_pred string, score double, rejected boolean"]))
    return found.select(*[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)], "lang_pred", "score", "rejected")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, by a checksum of the id, teaches nothing
    and so measures accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    return identify_languages(docs, fit_languages(docs.where(~F.col("held_out"))), ["doc_id", "held_out"])
