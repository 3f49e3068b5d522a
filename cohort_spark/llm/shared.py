"""Helpers of the training-data operators: cutting lineage, Arrow batches, word arrays.

Text is scanned as bytes with numpy: one pass finds all words of a batch and gives each a
64-bit hash, without creating a Python object per word.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohort_spark.session import scratch_path

SLICE_BYTES = 2 << 20
_POWER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back: later steps
    neither recompute it nor depend on the executors that made it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold:
        codes[65:91] += np.uint64(32)
    return mixed(codes + np.uint64(1))


_VALUES = {True: _byte_values(True), False: _byte_values(False)}
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for k, base in enumerate((_POWER, _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows of a string column, about ``limit``
    bytes at a time; a longer text comes alone and whole. Null texts are empty."""
    column = column.fill_null("").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span; ``fold`` makes A-Z equal a-z."""
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[fold][data] * up[:len(data)], out=total[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mixed((total[ends] - total[starts]) * down[starts] + lengths)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, words per text) of the runs of other bytes than white space."""
    inside = ~_SPACE[data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets) - 1, np.int64)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes start, start + 1, ... of several ranges, one after another."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total, dtype=np.int64) + shift


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, least: int = 1) -> Iterator[pa.Table]:
    """Tables that hold all rows of their keys, from batches sorted by ``key``; each has at
    least ``least`` rows, but for the last."""
    kept: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last == 0 and kept and kept[-1].column(key)[-1].as_py() != keys[-1] and rows >= least:
            yield pa.Table.from_batches(kept)
            kept, rows = [], 0
        if last and rows + last >= least:
            yield pa.Table.from_batches([*kept, batch.slice(0, last)])
            kept, rows, batch = [], 0, batch.slice(last)
        kept.append(batch)
        rows += batch.num_rows
    if kept:
        yield pa.Table.from_batches(kept)


def write_file(folder: str, name: str, content: bytes) -> str:
    """Write one file below a shared folder, given as a path or URI, from inside a task. It
    appears whole under its name, so a repeated task leaves the same single file."""
    from pyarrow import fs

    store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    store.create_dir(root, recursive=True)
    part = f"{root}/_{name}.{os.urandom(6).hex()}"
    with store.open_output_stream(part, compression=None) as out:
        out.write(content)
    store.move(part, f"{root}/{name}")
    return f"{root}/{name}"
