"""Compute columns from whole texts inside tasks, a bounded piece of the table at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_spark.llm.shared import mixed, text_slices

Measure = Callable[[pa.Array, np.ndarray, np.ndarray, pa.Array], list[pa.Array]]


def with_text_columns(docs: DataFrame, text_col: str, added: str, measure: Measure, key: Column | None = None) -> DataFrame:
    """All columns of ``docs`` in a struct ``doc``, so that none can clash with the columns
    ``added`` beside it.

    ``measure(texts, data, offsets, keys)`` returns the added columns of one piece of the
    table: its texts (null as empty), their bytes and offsets, and the values of ``key``. A
    piece holds about 2 MB of text; a longer text comes alone and whole."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"), (F.lit(None) if key is None else key).cast("string").alias("key"))
    fields = T.StructType.fromDDL(added)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                doc, texts, keys = (c.slice(first, len(offsets) - 1) for c in batch.columns)
                yield pa.RecordBatch.from_arrays([doc, *measure(texts, data, offsets, keys)], names=["doc", *fields.names])

    return rows.mapInArrow(measured, T.StructType([rows.schema["doc"], *fields]))


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the marks lie in each text."""
    total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one range [start, end)."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0


def in_repeated_windows(words: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window of ``width`` words that their own text holds twice or more.
    ``words`` are the 64-bit hashes of all words, text after text; ``counts`` those per text."""
    if len(words) < width:
        return np.zeros(len(words), dtype=bool)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    windows = mixed(text + np.uint64(1))[:len(words) - width + 1]
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - width + 1 + k]
    at = np.flatnonzero(text[:len(words) - width + 1] == text[width - 1:])
    windows = windows[at]
    ordered = np.sort(windows)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(words), dtype=bool)
    place = np.minimum(np.searchsorted(again, windows), len(again) - 1)
    starts = at[again[place] == windows]
    return covered(starts, starts + width, len(words))
