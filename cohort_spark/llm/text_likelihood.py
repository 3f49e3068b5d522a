"""Log-likelihood of whole documents under a recurrent language model of the corpus.

Word counts cover all training documents. Words are hashed and sent, packed, to buckets that
count them and return to each document the sum of its words' log counts, so no vocabulary is
ever gathered in one place; only the most frequent words are. Every training document
trains the model once: several tasks train copies, which are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_spark.llm.recurrent_model import TAIL_CLASSES, GatedModel, Vocabulary, vocabulary
from cohort_spark.llm.shared import partitions, span_hashes, stored, text_slices, whole_groups, word_spans
from cohort_spark.sources.tables import read_table

SMOOTHING = 0.1
#: Words predicted from context: at least so many, and twice the root of the distinct words.
HEAD_WORDS = 2000
LEAST_BUCKETS = 64
#: Documents that each copy of the model reads, about, in each round.
LEARNER_DOCUMENTS = 1500
ROUNDS = 2
#: Copies of the model that one task, or the Spark driver, adds up.
ADDED_COPIES = 8
SCORED_BYTES = 16 << 20


def head_words(distinct: int) -> int:
    return max(HEAD_WORDS, 2 * math.isqrt(distinct))


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, words per text). The last five bits of a hash come from the word's last two
    bytes and whether it is long, the rest from the whole word."""
    starts, ends, counts = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    last = data[ends - 1].astype(np.uint64) | np.uint64(32)
    before = data[np.maximum(ends - 2, starts)].astype(np.uint64) | np.uint64(32)
    tail = (last * np.uint64(7) + before * np.uint64(13) + (ends - starts > 7) * np.uint64(5)) % np.uint64(TAIL_CLASSES)
    return span_hashes(data, starts, ends) & ~np.uint64(TAIL_CLASSES - 1) | tail, counts


def _occurrences(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed rows (bucket, word hashes, documents, occurrences, whether they train)."""
    for batch in batches:
        rows, learn = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        for first, data, offsets in text_slices(batch.column(2)):
            keys, counts = word_keys(data, offsets)
            if not len(keys):
                continue
            text = np.repeat(np.arange(len(counts)), counts)
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((keys, text, bucket))
            keys, text, bucket = keys[order], text[order], bucket[order]
            new = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))))
            times = np.diff(np.append(new, len(keys))).astype(np.uint32)
            keys, text, bucket = keys[new], text[new] + first, bucket[new]
            ids, at = np.unique(bucket, return_index=True)
            spans = list(zip(at, [*at[1:], len(bucket)]))
            pack = lambda x: pa.array([x[a:b].tobytes() for a, b in spans], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(ids), pack(keys), pack(rows[text]), pack(times), pack(learn[text])],
                                             names=["bucket", "keys", "rows", "times", "learn"])


def _counted(batches: Iterator[pa.RecordBatch], groups: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Per bucket: its frequent words, its totals by tail class, and packed for each group of
    documents the sums of log counts, of occurrences and of known occurrences."""
    for table in whole_groups(batches, "bucket"):
        for bucket in table.column("bucket").unique().to_pylist():
            rows = table.filter(pc.equal(table.column("bucket"), bucket))
            read = lambda c, kind: np.frombuffer(b"".join(rows.column(c).to_pylist()), dtype=kind)
            keys, docs, times, learn = read("keys", np.uint64), read("rows", np.int64), read("times", np.uint32), read("learn", bool)
            words, which = np.unique(keys, return_inverse=True)
            count = np.bincount(which, times * learn, len(words)).astype(np.int64)
            known = count > 0
            tail = (words & np.uint64(TAIL_CLASSES - 1)).astype(np.int64)
            top = np.argsort(-count, kind="stable")[:2 * head_words(len(words) * buckets)]
            top = top[count[top] > 0]
            owner, at = np.unique(docs, return_inverse=True)
            logs = np.bincount(at, times * np.log10(count + SMOOTHING)[which], len(owner))
            seen = np.bincount(at, times * known[which], len(owner)).astype(np.uint32)
            all_ = np.bincount(at, times, len(owner)).astype(np.uint32)
            # Documents are ordered by id, and a group is a range of ids.
            group = ((owner.view(np.uint64) ^ np.uint64(1 << 63)) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
            ids, first = np.unique(group.astype(np.int64), return_index=True)
            spans = list(zip(first, [*first[1:], len(owner)]))
            pack = lambda x: pa.array([b"", *(x[a:b].tobytes() for a, b in spans)], pa.binary())
            head = [words[top].tobytes(), count[top].tobytes(), np.bincount(tail, count, TAIL_CLASSES).astype(np.int64).tobytes(),
                    np.bincount(tail, known, TAIL_CLASSES).astype(np.int64).tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1, *ids.tolist()]), *(pa.array([x, *[None] * len(ids)], pa.binary()) for x in head), pack(owner), pack(logs), pack(seen), pack(all_)],
                names=["part", "words", "counts", "tail_words", "tail_distinct", "rows", "logs", "known", "times"])


_COUNTED = "part long, words binary, counts binary, tail_words binary, tail_distinct binary, rows binary, logs binary, known binary, times binary"


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per document from all buckets."""
    for table in whole_groups(batches, "part"):
        for part in table.column("part").unique().to_pylist():
            rows = table.filter(pc.equal(table.column("part"), part))
            read = lambda c, kind: np.frombuffer(b"".join(rows.column(c).to_pylist()), dtype=kind)
            owner, at = np.unique(read("rows", np.int64), return_inverse=True)
            sums = [np.bincount(at, read(c, k), len(owner)) for c, k in (("logs", np.float64), ("known", np.uint32), ("times", np.uint32))]
            yield pa.RecordBatch.from_arrays([pa.array(owner), *map(pa.array, sums)], names=["row", "logs", "known", "times"])


def _head(counted: DataFrame, documents: int) -> Vocabulary:
    """The most frequent words and the totals of the others. Each bucket names its own most
    frequent words; Spark keeps the top of them all."""
    listed = counted.where("part = -1").mapInArrow(_unpacked_heads, "key long, count long, tail int, distinct long")
    tails = listed.where("tail is not null").groupBy("tail").agg(F.sum("count"), F.sum("distinct")).collect()
    words, distinct = np.zeros(TAIL_CLASSES, np.int64), np.zeros(TAIL_CLASSES, np.int64)
    for tail, n, v in tails:
        words[tail], distinct[tail] = n, v
    top = listed.where("tail is null").orderBy(F.col("count").desc(), "key").limit(head_words(int(distinct.sum()))).toPandas()
    keys, counts = top["key"].to_numpy(np.int64).view(np.uint64), top["count"].to_numpy(np.int64)
    tail = (keys & np.uint64(TAIL_CLASSES - 1)).astype(np.int64)
    words -= np.bincount(tail, counts, TAIL_CLASSES).astype(np.int64)
    distinct -= np.bincount(tail, minlength=TAIL_CLASSES)
    return vocabulary(keys, counts, documents, words, distinct)


def _unpacked_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "count", "tail", "distinct"]
    for batch in batches:
        for words, counts, tail, distinct in zip(*(batch.column(c).to_pylist() for c in ("words", "counts", "tail_words", "tail_distinct"))):
            key, count = np.frombuffer(words, np.int64), np.frombuffer(counts, np.int64)
            none = pa.nulls(len(key), pa.int32()), pa.nulls(len(key), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(count), *none], names=names)
            yield pa.RecordBatch.from_arrays([pa.nulls(TAIL_CLASSES, pa.int64()), pa.array(np.frombuffer(tail, np.int64)),
                                              pa.array(np.arange(TAIL_CLASSES, dtype=np.int32)), pa.array(np.frombuffer(distinct, np.int64))], names=names)


def text_tokens(words: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(token numbers, tokens per text), each text closed by the end token."""
    keys, counts = word_keys(data, offsets)
    lengths = counts + 1
    out = np.zeros(int(lengths.sum()), np.int64)
    inside = np.ones(len(out), dtype=bool)
    inside[np.cumsum(lengths) - 1] = False
    out[inside] = words.tokens(keys)
    return out, lengths


def _trained(batches: Iterator[pa.RecordBatch], model: GatedModel, rate: float) -> Iterator[pa.RecordBatch]:
    squares: dict[str, np.ndarray] = {}
    seen = 0
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            tokens, _ = text_tokens(model.words, data, offsets)
            model.train(tokens, rate, squares)
            seen += len(tokens)
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([(model.packed() * np.float64(seen)).tobytes()], pa.binary())], names=["seen", "weights"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, total = 0, 0
    for batch in batches:
        for n, weights in zip(*(c.to_pylist() for c in batch.columns)):
            seen, total = seen + n, total + np.frombuffer(weights)
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([total.tobytes()], pa.binary())], names=["seen", "weights"])


def train_model(texts: DataFrame, words: Vocabulary, documents: int, rate: float = 0.15) -> GatedModel:
    """Train on all ``texts`` (row, text), each in one of the rounds. In each round every
    learner starts from the same model and reads its own texts; then all are averaged, a few
    at a time, so that no task and not the Spark driver holds many."""
    model = GatedModel(words)
    learners = max(1, round(documents / ROUNDS / LEARNER_DOCUMENTS))
    for turn in range(ROUNDS):
        mine = texts.where(F.pmod(F.xxhash64("row", F.lit(11)), F.lit(ROUNDS)) == turn)
        # Sorted, so that a repeated task trains the same copy.
        mine = mine.withColumn("learner", F.pmod(F.xxhash64("row", F.lit(5)), F.lit(learners)))
        mine = mine.repartition(learners, "learner").sortWithinPartitions("learner", "row").select("text")
        parts = mine.mapInArrow(lambda b: _trained(b, model, rate), "seen long, weights binary")
        left = learners
        while left > ADDED_COPIES:
            left = math.ceil(left / ADDED_COPIES)
            parts = parts.repartition(left).mapInArrow(_added, "seen long, weights binary")
        parts = parts.collect()
        if parts:
            model.unpack(sum(np.frombuffer(p["weights"]) for p in parts) / sum(p["seen"] for p in parts))
    return model


def _scored(batches: Iterator[pa.RecordBatch], model: GatedModel) -> Iterator[pa.RecordBatch]:
    """(row, id, tokens, log counts of head words, log10 probability without the tail words'
    log counts)."""
    words = model.words
    head_logs = np.concatenate((np.log10(words.counts + SMOOTHING), np.zeros(TAIL_CLASSES)))
    tail_logs = np.concatenate((np.zeros(words.size), -np.log10(words.tail_words + SMOOTHING * (words.tail_distinct + 1))))
    held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []

    def close():
        tokens, lengths = (np.concatenate([x[k] for x in held]) for k in (1, 2))
        owner = np.repeat(np.arange(len(lengths)), lengths)
        score = model.score(tokens, lengths) / math.log(10) + np.bincount(owner, tail_logs[tokens], len(lengths))
        rows = pa.Table.from_batches([x[0] for x in held]).combine_chunks().to_batches()[0]
        held.clear()
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(lengths), pa.array(np.bincount(owner, head_logs[tokens], len(lengths))), pa.array(score)],
                                          names=["row", "id", "learn", "n_tokens", "head_logs", "part_score"])

    size = 0
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(3)):
            held.append((batch.select([0, 1, 2]).slice(first, len(offsets) - 1), *text_tokens(words, data, offsets)))
            size += len(data)
            if size >= SCORED_BYTES:
                yield close()
                size = 0
    if held:
        yield close()


def score_texts(docs: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Unigram and model log10 probabilities of every text.

    ``learn`` is a condition for the rows to learn from. Null texts are empty: one end token.
    Repeated rows count as often as they come and score alike. Without rows to learn from,
    all words are unknown. An empty table gives an empty result. Columns: id, learn,
    n_tokens, n_known, train_tokens, base_score, score."""
    spark = docs.sparkSession
    rows = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    n = partitions(spark)
    buckets = max(LEAST_BUCKETS, n)
    found = rows.select("row", "learn", "text").mapInArrow(
        lambda b: _occurrences(b, buckets), "bucket long, keys binary, rows binary, times binary, learn binary")
    counted = stored(found.repartition(n, "bucket").sortWithinPartitions("bucket").mapInArrow(lambda b: _counted(b, n, buckets), _COUNTED), "word-counts")
    documents = rows.where("learn").count()
    words = _head(counted, documents)
    model = train_model(rows.where("learn").select("row", "text"), words, documents)

    total = int(words.counts.sum() + words.tail_words.sum())
    distinct = int((words.counts > 0).sum() + words.tail_distinct.sum())
    sums = counted.where("part >= 0").select("part", "rows", "logs", "known", "times").repartition(n, "part").sortWithinPartitions("part").mapInArrow(
        _summed, "row long, logs double, known double, times double")
    scored = rows.mapInArrow(lambda b: _scored(b, model), "row long, id long, learn boolean, n_tokens long, head_logs double, part_score double")
    joined = scored.join(sums, "row", "left")
    # Equal rows share one sum; each gets its part of it.
    part = F.when(F.col("times") > 0, (F.col("n_tokens") - 1) / F.col("times")).otherwise(0.0)
    logs = F.coalesce(F.col("logs") * part, F.lit(0.0)) + math.log10(documents + SMOOTHING)
    known = F.coalesce(F.round(F.col("known") * part), F.lit(0.0)).cast("long") + (1 if documents else 0)
    base = logs - F.col("n_tokens") * math.log10(total + SMOOTHING * (distinct + 1))
    return joined.select("id", "learn", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
                         (F.col("part_score") + logs - F.col("head_logs")).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of them, by a checksum of the id, teaches nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return found.select(F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
