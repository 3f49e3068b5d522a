"""Pack documents into training sequences of fixed length by best-fit decreasing.

Overlong documents are first cut into full windows. What remains is placed from the longest
piece to the shortest, each into the open window that it fills most tightly. A segment tree
over remaining capacities finds that window in a few steps. Every task packs the documents
of its partition, so nothing is shuffled; a partition leaves about one window part empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_spark.llm.token_ids import default_tokenizer, encoded
from cohort_spark.sources.tables import read_table

WINDOW = 1024
#: Pieces that are packed together at most; more than that gains nothing.
PACKED_TOGETHER = 200_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree that counts them."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, capacity: int, window: int) -> None:
        if capacity:
            self.windows[capacity].append(window)
            self._count(capacity, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the (capacity, window) with the least capacity of at least ``length``."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:  # a right child: go up until there is a right neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.tree[node]:
                node += 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(window number, offset in it) of every piece, and the number of windows."""
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, used = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_windows.tightest(length)
        if found is None:
            found, used = (window, used), used + 1
        capacity, number[i] = found
        offset[i] = window - capacity
        open_windows.put(capacity - length, number[i])
    return number, offset, used


def _packed(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int) -> Iterator[pa.RecordBatch]:
    first_id = TaskContext.get().partitionId() << 40
    held: list[tuple[pa.Array, np.ndarray]] = []

    def close():
        nonlocal first_id
        names = pa.concat_arrays([x[0] for x in held])
        start, length, crc, total = np.concatenate([x[1] for x in held], axis=1)
        number, offset, used = best_fit_decreasing(length, window)
        order = np.lexsort((offset, number))
        columns = [start, length, crc, total, number + first_id, offset]
        first_id += used
        held.clear()
        return pa.RecordBatch.from_arrays([names.take(pa.array(order)), *(pa.array(x[order]) for x in columns)],
                                          names=[x.split()[0] for x in PIECES.split(", ")])

    for batch in batches:
        for first, ids, lengths in encoded(batch.column(1), tokenizer):
            pieces = -(-lengths // window)
            owner = np.repeat(np.arange(len(lengths)), pieces)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(lengths[owner] - start, window)
            at = (np.cumsum(lengths) - lengths)[owner] + start
            raw = memoryview(ids.astype("<u4").view(np.uint8))
            crc = np.fromiter((zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())), np.int64, len(at))
            names = batch.column(0).slice(first, len(lengths)).take(pa.array(owner))
            held.append((names, np.stack((start, length, crc, lengths[owner]))))
            if sum(len(x[0]) for x in held) >= PACKED_TOGETHER:
                yield close()
    if held:
        yield close()


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its sequence and its offset in it.

    Texts are encoded whole and end with id 0; null texts are empty and so one token long.
    Repeated rows are packed as often as they come, a null id stays null, other columns are
    not read, and an empty table gives no piece."""
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return rows.mapInArrow(lambda b: _packed(b, tokenizer, window), PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of all documents, packed into sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer())
