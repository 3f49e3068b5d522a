"""Token ids stored as wavelet matrices: one compressed file per shard of documents.

A wavelet matrix keeps one bit-plane per bit of the ids. Small counters beside each plane
answer how many ones lie before a place, so any token, the count of an id in a range and
the places of an id are found from the file without unpacking it; the planes take as many
bits as the largest id needs. Each file also lists its documents and their lengths.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.llm.shared import partitions, write_file
from cohort_spark.llm.token_ids import default_tokenizer, encoded, ids_crc32
from cohort_spark.session import scratch_path
from cohort_spark.sources.tables import read_table

MAGIC = b"WVLT0001"
BLOCK_BITS = 512
#: A shard is closed once it holds so many ids.
SHARD_IDS = 1 << 24


class WaveletMatrix:
    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length, self.planes = length, planes
        self.before, self.zeros = [], []
        for plane in planes:
            filled = np.zeros(-(-len(plane) // (BLOCK_BITS // 8)) * (BLOCK_BITS // 8), np.uint8)
            filled[:len(plane)] = plane
            ones = np.bitwise_count(filled.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(axis=1, dtype=np.int64)
            self.before.append(np.concatenate(([0], np.cumsum(ones))))
            self.zeros.append(length - int(self.before[-1][-1]))

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for bit in range(bits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones))
            ids = np.concatenate((ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))))
        return cls(len(ids), planes)

    def _ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        block = at // BLOCK_BITS
        plane = self.planes[level]
        byte = block[:, None] * (BLOCK_BITS // 8) + np.arange(BLOCK_BITS // 8)
        values = np.where(byte < (at // 8)[:, None], plane[np.minimum(byte, len(plane) - 1)], 0).astype(np.uint8)
        last = plane[np.minimum(at // 8, len(plane) - 1)] >> (8 - at % 8).astype(np.uint8)
        return self.before[level][block] + np.bitwise_count(values).sum(axis=1, dtype=np.int64) + np.bitwise_count(
            np.where(at % 8 > 0, last, 0).astype(np.uint8))

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given places."""
        at = np.asarray(at, dtype=np.int64)
        out = np.zeros(len(at), dtype=np.uint32)
        for level, plane in enumerate(self.planes):
            bit = (plane[at // 8] >> (7 - at % 8).astype(np.uint8) & 1).astype(bool)
            ones = self._ones_before(level, at)
            out = out << np.uint32(1) | bit
            at = np.where(bit, self.zeros[level] + ones, at - ones)
        return out

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token < 0 or token >> len(self.planes) or not self.length:
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._ones_before(level, np.array([start, end]))
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = (int(x) + self.zeros[level] for x in ones)
            else:
                start, end = start - int(ones[0]), end - int(ones[1])
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs from start up to, not including, end."""
        first, last = self._range(token, start, self.length if end is None else end)
        return last - first

    def places(self, token: int) -> np.ndarray:
        """All places of an id, in order."""
        first, last = self._range(token, 0, self.length)
        at = np.arange(first, last)
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            at = self._nth(level, at - self.zeros[level] * one, one)
        return np.sort(at)

    def _nth(self, level: int, number: np.ndarray, one: int) -> np.ndarray:
        """The place of the number-th (from 0) bit of a kind in a plane."""
        before = self.before[level]
        if not one:
            before = np.arange(len(before)) * BLOCK_BITS - before
        block = np.searchsorted(before, number, side="right") - 1
        out = np.empty(len(number), dtype=np.int64)
        for k in np.unique(block):
            bits = np.unpackbits(self.planes[level][k * (BLOCK_BITS // 8):(k + 1) * (BLOCK_BITS // 8)])
            mine = block == k
            out[mine] = k * BLOCK_BITS + np.flatnonzero(bits == one)[number[mine] - before[k]]
        return out

    def decode(self) -> np.ndarray:
        """All ids in order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.length, dtype=kind)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.length).view(bool)
            above = np.empty_like(ids)
            zeros = self.zeros[level]
            above[np.flatnonzero(~ones)] = ids[:zeros]
            above[np.flatnonzero(ones)] = ids[zeros:] | kind(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids.astype(np.uint32)


def shard_bytes(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A shard file: magic, numbers of documents, ids and planes, then document ids, null
    marks and lengths, then the planes."""
    matrix = WaveletMatrix.build(ids)
    known = np.array([x is not None for x in doc_ids], dtype=np.uint8)
    named = np.array([x or 0 for x in doc_ids], dtype="<i8")
    return b"".join([MAGIC, struct.pack("<QQI", len(doc_ids), matrix.length, len(matrix.planes)), named.tobytes(), known.tobytes(),
                     lengths.astype("<u8").tobytes(), *(p.tobytes() for p in matrix.planes)])


def read_shard(content: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """(document ids, ids per document, wavelet matrix) of a shard file."""
    source = io.BytesIO(content)
    if source.read(8) != MAGIC:
        raise ValueError("not a token shard")
    docs, total, bits = struct.unpack("<QQI", source.read(20))
    take = lambda kind, n: np.frombuffer(source.read(n * np.dtype(kind).itemsize), dtype=kind)
    named, known, lengths = take("<i8", docs), take(np.uint8, docs), take("<u8", docs).astype(np.int64)
    planes = [take(np.uint8, -(-total // 8)) for _ in range(bits)]
    return [int(i) if k else None for i, k in zip(named, known)], lengths, WaveletMatrix(total, planes)


def _write_shards(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str) -> Iterator[pa.RecordBatch]:
    part, number = TaskContext.get().partitionId(), 0
    names, lengths, ids, held = [], [], [], 0

    def close():
        name = f"{part:08d}-{number:06d}.wm"
        write_file(folder, name, shard_bytes(names, np.concatenate(lengths), np.concatenate(ids)))
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([held])], names=["shard", "n_ids"])

    for batch in batches:
        for first, found, per_text in encoded(batch.column(1), tokenizer):
            names.extend(batch.column(0).slice(first, len(per_text)).to_pylist())
            lengths.append(per_text)
            ids.append(found.astype(np.uint32))
            held += len(found)
            if held >= SHARD_IDS:
                yield close()
                number, names, lengths, ids, held = number + 1, [], [], [], 0
    if names:
        yield close()


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, end it with id 0 and write the shards in ascending id order.

    Returns the list of shards: (shard, n_ids, start), start being the ids in all shards
    before it. Null texts are empty; null document ids come first; rows with one id follow
    each other in no set order; an empty table writes no file."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange(partitions(spark), "doc_id").sortWithinPartitions("doc_id")
    shards = rows.mapInArrow(lambda b: _write_shards(b, folder, tokenizer), "shard string, n_ids long")
    listed = shards.collect()  # one row for each file
    found = spark.createDataFrame(listed, "shard string, n_ids long")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            names, lengths, matrix = read_shard(content.as_buffer())
            ids = matrix.decode()
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path.rpartition("/")[2]] * len(names)), pa.array(names, pa.int64()), pa.array(ends - lengths), pa.array(lengths),
                 pa.array([ids_crc32(ids[e - n:e]) for e, n in zip(ends, lengths)], pa.int64())],
                names=["shard", "doc_id", "place", "n_tokens", "ids_crc32"])


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """(shard, doc_id, place in the shard, n_tokens, ids_crc32) of every stored document."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.wm").load(folder).select("path", "content")
    return files.mapInArrow(_read_documents, "shard string, doc_id long, place long, n_tokens long, ids_crc32 long")


def document_token_shards(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token shards and list them as read back from the files."""
    folder = scratch_path(spark, "token-shards")
    shards = write_token_shards(read_table(spark, data_dir, "documents"), folder, tokenizer or default_tokenizer())
    if shards.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read_token_shards(spark, folder).join(shards, "shard").select(
        "doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
