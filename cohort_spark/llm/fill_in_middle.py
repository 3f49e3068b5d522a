"""Rearrange documents so that a model learns to fill in a missing middle part.

Each text is cut between lines into prefix, middle and suffix, and the middle goes to the end
behind marks. Two forms exist: prefix, suffix, middle ("psm") and suffix, prefix, middle
("spm"). Cuts and form follow from a hash of seed and id, so reruns agree.

A text is kept as bytes in blocks of a fixed size. A Fenwick tree over the blocks holds how many
lines end in them and how many characters they hold; descending it by halves finds the block
of any cut, and only that block is searched for the place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_spark.llm.text_columns import with_text_columns
from cohort_spark.sources.tables import read_table

BLOCK = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ADDED = "n_lines long, form string, output string, prefix_chars long, middle_chars long"
_NEWLINE = 0x0A


class LineIndex:
    """Find the end of any line of a UTF-8 text, and the characters before it."""

    def __init__(self, data: np.ndarray, block: int = BLOCK):
        self.data, self.block = data, block
        firsts = np.arange(0, len(data), block)
        self.line_ends = data == _NEWLINE
        if len(data):
            # The last line ends with the text, with or without a line feed.
            self.line_ends[-1] = True
        counts = np.stack((self.line_ends, (data & 0xC0) != 0x80))
        sums = np.add.reduceat(counts, firsts, axis=1, dtype=np.int64) if len(data) else np.zeros((2, 0), np.int64)
        before = np.concatenate((np.zeros((2, 1), np.int64), np.cumsum(sums, axis=1)), axis=1)
        self.lines = int(before[0, -1])
        node = np.arange(len(firsts) + 1)
        # Node i sums the blocks from i less its lowest set bit up to i.
        self.tree = (before - before[:, node - (node & -node)]).T.tolist()

    def cut(self, lines: int) -> tuple[int, int]:
        """(byte offset, characters) up to the end of the first ``lines`` lines."""
        if not lines:
            return 0, 0
        blocks = chars = 0
        for bit in reversed(range(len(self.tree).bit_length())):
            node = blocks + (1 << bit)
            if node < len(self.tree) and self.tree[node][0] < lines:
                blocks = node
                lines -= self.tree[node][0]
                chars += self.tree[node][1]
        start = blocks * self.block
        end = start + int(np.flatnonzero(self.line_ends[start:start + self.block])[lines - 1]) + 1
        return end, chars + int(np.count_nonzero((self.data[start:end] & 0xC0) != 0x80))


def rearranged(data: np.ndarray, digest: str, percent: int, spm_percent: int) -> tuple[int, str, bytes, int | None, int | None]:
    """(lines, form, output, characters of prefix and of middle) of one text. The first four
    groups of eight hex digits of ``digest`` choose the two cuts, whether to cut, and the form."""
    index, text = LineIndex(data), data.tobytes()
    first, second, chance, which = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or chance % 100 >= percent or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.lines, "plain", text, None, None
    (a, prefix_chars), (b, until) = map(index.cut, sorted((first % (index.lines + 1), second % (index.lines + 1))))
    prefix, suffix = PREFIX.encode() + text[:a], SUFFIX.encode() + text[b:]
    spm = which % 100 < spm_percent
    output = (suffix + prefix if spm else prefix + suffix) + MIDDLE.encode() + text[a:b]
    return index.lines, "spm" if spm else "psm", output, prefix_chars, until - prefix_chars


def fill_in_middle(docs: DataFrame, percent: int = 100, spm_percent: int = 50, seed: int = 7, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` in a struct ``doc``, with n_lines, form, output,
    prefix_chars and middle_chars.

    ``percent`` of the texts are rearranged, ``spm_percent`` of these suffix first. The others
    are ``plain``: their output is the text, and both character counts are null. So are empty and
    null texts and those that hold one of the marks, as they couldn't be restored. Rows that repeat
    an id and text come out alike; a null id counts as empty. An empty table gives an empty result."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)

    def measure(texts: pa.Array, data: np.ndarray, offsets: np.ndarray, digests: pa.Array) -> list[pa.Array]:
        spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), digests.to_pylist())
        lines, forms, outputs, prefix, middle = zip(*(rearranged(data[a:b], key, percent, spm_percent) for a, b, key in spans))
        long = pa.int64()
        return [pa.array(lines, long), pa.array(forms), pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(prefix, long), pa.array(middle, long)]

    return with_text_columns(docs, text_col, ADDED, measure, digest)


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def documents_with_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and part sizes of every rearranged document, with checksums of the output and of
    the text restored from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select("doc.doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
