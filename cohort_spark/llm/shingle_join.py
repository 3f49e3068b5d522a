"""Near-duplicate documents: Jaccard join of word shingles by PartEnum signatures.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at
least 0.8. Sets are filed in size bands; sets that similar fall in the same or neighbouring
bands, so each set signs for its own band and the next. Within a band, similar sets differ
in at most k shingles. The shingle domain is hashed into k / 2 + 1 partitions of three
parts each: similar sets differ at most once in some partition, so they agree on two of its
three parts. Every subset of two parts is hashed into a signature. A set signs for 32
partitions; for a small set, several independent partitionings supply them. A pair exactly
at the threshold agrees on some signature but for a chance of about 1e-8.

Sets that share a signature form candidate groups. Groups are then searched with the exact
sets (prefix filter and breadth-first search), in blocks if a group is large: neither a
frequent passage nor thousands of copies bring forth all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_spark.llm.components import connected_components
from cohort_spark.llm.shared import mixed, partitions, ranges, span_hashes, stored, text_slices, whole_groups, word_spans
from cohort_spark.sources.tables import read_table

WORDS = 5
PERCENT = 80
SIGNED_PARTITIONS = 32
BLOCK = 4096


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, sizes): the distinct word shingles of each text, one text after another."""
    starts, ends, counts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    first = np.cumsum(counts) - counts
    made = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    at = ranges(first, made)
    text = np.repeat(np.arange(len(counts)), made)
    left = np.minimum(counts, WORDS)[text]
    shingle = left.astype(np.uint64)
    for k in range(WORDS):
        there = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else words
        shingle = np.where(k < left, mixed(shingle * np.uint64(0x100000001B3) + there), shingle)
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], np.bincount(text[new], minlength=len(counts))


def set_digests(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each whole set, as signed integers."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(1)))))
    ends = np.cumsum(sizes)
    return mixed(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _bands(sizes: np.ndarray) -> np.ndarray:
    """Band b holds the sizes from (100 / PERCENT) ** b up to the next power."""
    return np.floor(np.log(np.maximum(sizes, 1)) / math.log(100 / PERCENT) + 1e-9).astype(np.int64)


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(set number, signature) of all sets; sets under four shingles can only equal others."""
    sets_out, signs_out = [], []
    own = _bands(sizes)
    ends = np.cumsum(sizes)
    for band in np.unique(np.concatenate((own, own + 1))):
        chosen = np.flatnonzero(((own == band) | (own + 1 == band)) & (sizes >= 4))
        if not len(chosen):
            continue
        largest = (100 / PERCENT) ** (band + 1)
        differ = int(2 * largest * (100 - PERCENT) / (100 + PERCENT))
        across = differ // 2 + 1
        least = 2 if largest < 30 else 3 if largest < 60 else 4
        values = shingles[ranges(ends[chosen] - sizes[chosen], sizes[chosen])]
        owner = np.repeat(np.arange(len(chosen)), sizes[chosen])
        for turn in range(-(-SIGNED_PARTITIONS // across)):
            kept = min(across, SIGNED_PARTITIONS - turn * across)
            h = mixed(values + np.uint64((int(band) * 64 + turn + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            part = ((h >> np.uint64(32)) * np.uint64(across * 3) >> np.uint64(32)).astype(np.int64)
            inside = part < kept * 3
            cell = owner[inside] * (kept * 3) + part[inside]
            total = np.zeros(len(chosen) * kept * 3, dtype=np.uint64)
            np.add.at(total, cell, mixed(h[inside]))
            count = np.bincount(cell, minlength=len(total)).reshape(-1, kept, 3)
            total = total.reshape(-1, kept, 3)
            rest = total.sum(axis=2, keepdims=True, dtype=np.uint64) - total
            enough = count.sum(axis=2, keepdims=True) - count >= least
            place = np.arange(kept * 3, dtype=np.uint64).reshape(1, kept, 3) + np.uint64((int(band) * 64 + turn) * 1024)
            sets_out.append(np.broadcast_to(chosen[:, None, None], enough.shape)[enough])
            signs_out.append(mixed(rest + place * np.uint64(0xD6E8FEB86659FD93))[enough])
    if not sets_out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(sets_out), np.concatenate(signs_out)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            shingles, sizes = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(first, len(sizes)) for c in (0, 2)), pa.array(sizes.astype(np.int64)), pa.array(set_digests(shingles, sizes))],
                names=["id", "row", "n_shingles", "digest"])


def _signed(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, signatures, digests of their sets), packed as bytes."""
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            shingles, sizes = shingle_sets(data, offsets)
            number, sign = signatures(shingles, sizes)
            digest = set_digests(shingles, sizes)[number]
            bucket = ((sign >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            low = sign.astype(np.uint32)
            order = np.lexsort((digest, low, bucket))
            bucket, low, digest = bucket[order], low[order], digest[order]
            new = np.ones(len(low), dtype=bool)
            new[1:] = (low[1:] != low[:-1]) | (digest[1:] != digest[:-1]) | (bucket[1:] != bucket[:-1])
            bucket, low, digest = bucket[new], low[new], digest[new]
            ids, at = np.unique(bucket, return_index=True)
            ends = [*at[1:], len(bucket)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array([low[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
                 pa.array([digest[a:b].tobytes() for a, b in zip(at, ends)], pa.binary())],
                names=["bucket", "signatures", "digests"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from the smallest digest under each signature to the others under it."""
    for group in whole_groups(batches, "bucket"):
        for bucket in group.column("bucket").unique().to_pylist():
            rows = group.filter(pc.equal(group.column("bucket"), bucket))
            sign = np.frombuffer(b"".join(rows.column("signatures").to_pylist()), dtype=np.uint32)
            digest = np.frombuffer(b"".join(rows.column("digests").to_pylist()), dtype=np.int64)
            order = np.lexsort((digest, sign))
            sign, digest = sign[order], digest[order]
            start = np.ones(len(sign), dtype=bool)
            start[1:] = sign[1:] != sign[:-1]
            head = digest[np.maximum.accumulate(np.where(start, np.arange(len(sign)), 0))]
            pairs = np.unique(np.stack((head, digest), axis=1)[head != digest], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def linked_sets(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set the number of the first set of its component, by exact similarities.

    Similar sets share one of their rarest shingles, so only those postings are searched;
    each set is expanded once, against sets that no component holds yet."""
    n = len(sizes)
    _, code, freq = np.unique(shingles, return_inverse=True, return_counts=True)
    rank = np.empty(len(freq), dtype=np.int64)
    rank[np.argsort(freq, kind="stable")] = np.arange(len(freq))
    owner = np.repeat(np.arange(n), sizes)
    code = rank[code]
    code = code[np.lexsort((code, owner))]
    first = np.cumsum(sizes) - sizes
    prefix = np.where(sizes > 0, sizes - -(-sizes * PERCENT // 100) + 1, 0)
    near = ranges(first, prefix)
    posted = np.argsort(code[near], kind="stable")
    members = np.repeat(np.arange(n), prefix)[posted]
    edges = np.searchsorted(code[near][posted], np.arange(len(freq) + 1))
    flag = np.zeros(len(freq), dtype=bool)
    root = np.full(n, -1, dtype=np.int64)
    for i in range(n):
        if root[i] >= 0:
            continue
        root[i] = i
        todo = [i]
        while todo:
            x = todo.pop()
            mine = code[first[x]:first[x] + sizes[x]]
            rare = mine[:prefix[x]]
            other = members[ranges(edges[rare], edges[rare + 1] - edges[rare])]
            other = np.unique(other[root[other] < 0])
            if not len(other):
                continue
            flag[mine] = True
            hit = flag[code[ranges(first[other], sizes[other])]]
            common = np.add.reduceat(hit, first_of(sizes[other]), dtype=np.int64)
            flag[mine] = False
            found = other[100 * common >= PERCENT * (sizes[x] + sizes[other] - common)]
            root[found] = i
            todo.extend(found.tolist())
    return root


def first_of(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from the first set of each component within a block to its other sets."""
    for table in whole_groups(batches, "block", BLOCK):
        parts = [shingle_sets(data, offsets) for _, data, offsets in text_slices(table.column("text"))]
        shingles, sizes = (np.concatenate(x) for x in zip(*parts))
        digest = set_digests(shingles, sizes)
        root = linked_sets(shingles, sizes)
        moved = digest[root] != digest
        yield pa.RecordBatch.from_arrays([pa.array(digest[root][moved]), pa.array(digest[moved])], names=["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    component_id is the smallest id reachable over links, the row's own included. Null or
    blank texts have no shingles and link with nothing. Repeated rows stay and share their
    component; other columns, whatever their names, are not read. An empty table gives an
    empty result. Rows with a null id take part and get the smallest id they reach."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Texts are found again by their row's id, or by a hash where that is null.
    docs = docs.withColumn("row", F.coalesce("id", F.xxhash64("text")))
    sizes = stored(docs.mapInArrow(_sizes, "id long, row long, n_shingles long, digest long"), "shingle-sizes")
    named = sizes.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first_id"), F.min("row").alias("row"))

    buckets = 4 * partitions(spark)
    packed = docs.select("text").mapInArrow(lambda b: _signed(b, buckets), "bucket long, signatures binary, digests binary")
    shared = packed.repartition(partitions(spark), "bucket").sortWithinPartitions("bucket").mapInArrow(_shared, "a long, b long")
    groups = stored(connected_components(shared), "shingle-groups")

    # A group over BLOCK sets is split into blocks, and each pair of blocks is searched.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    groups = groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("members")), "component")
    groups = groups.select(F.col("node").alias("digest"), "component", blocks.alias("blocks"),
                           F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"))
    groups = groups.join(named, "digest").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = groups.select("row", F.xxhash64(
        "component", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    texts = docs.join(groups, "row").select("block", "text")
    links = texts.repartition(partitions(spark), "block").sortWithinPartitions("block").mapInArrow(_verified, "a long, b long")
    classes = connected_components(links)

    labels = named.join(classes, named["digest"] == classes["node"], "left").select(
        "digest", "first_id", F.coalesce("component", "digest").alias("component"))
    least = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = labels.join(least, "component").select("digest", "component_id")
    alone = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(F.xxhash64("id"))
    found = sizes.withColumn("digest", alone).join(labels, "digest", "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                        .otherwise(F.col("id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
