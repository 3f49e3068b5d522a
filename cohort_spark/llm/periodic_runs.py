"""Find stretches of words that repeat with a period, and collapse them to one period.

A run is a stretch in which words one period apart are equal, at least two periods long, and
that no neighbouring word extends. Every run holds a Lyndon word of one period's length: a
word smaller than all its own endings, under either the order of words or its reverse. So
the longest Lyndon word at each place, under both orders, names every run.

These lengths come from the grouping phase of Baier's linear suffix sorter. Places start in one
group per word. From the greatest group down, each place hands its group's text to the nearest
unfinished place on its left, which thereby moves to a group just above its old one; a place
is finished with its longest Lyndon word. Each is then extended to both sides by longest
common extensions, found by bisection over fingerprints of word ranges.

Every word of a run of at least ``LEAST_WORDS`` lies in a six-word window that its text holds
twice. Only stretches of such words are searched, which leaves out most prose.
"""

from __future__ import annotations

from collections import Counter
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohort_spark.llm.shared import ranges, span_hashes, word_spans
from cohort_spark.llm.text_columns import covered, in_repeated_windows, with_text_columns

LEAST_WORDS = 12
_PRIME = np.uint64((1 << 31) - 1)
_BASES = (1_103_515_245, 1_664_525_213)
ADDED = "n_words long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string"


def lyndon_lengths(words: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place; words are numbers 0, 1, ...
    without gaps."""
    n, groups = len(words), max(words, default=-1) + 1
    group = list(words)
    members: list[list[int]] = [[] for _ in range(groups)]
    for place, word in enumerate(words):
        members[word].append(place)
    size = [1] * groups
    below, above = list(range(-1, groups - 1)), list(range(1, groups + 1))
    left = list(range(-1, n - 1))
    length = [0] * n
    top = groups - 1
    while top >= 0:
        here = [place for place in members[top] if group[place] == top]
        span = size[top]
        for place in here:
            length[place] = span
        receivers: Counter[int] = Counter()
        for place in here:
            at = left[place]
            while at >= 0 and length[at]:
                # Finished places are skipped for good.
                left[place] = at = left[at]
            if at >= 0:
                receivers[at] += 1
        made: dict[tuple[int, int], int] = {}
        for place, copies in sorted(receivers.items(), key=lambda r: -r[1]) if len(receivers) > 1 else receivers.items():
            old = group[place]
            new = made.get((old, copies))
            if new is None:
                # The group with fewest copies is made last and so lies next to the old one.
                new = made[old, copies] = len(members)
                members.append([])
                size.append(size[old] + copies * span)
                below.append(old)
                above.append(above[old])
                if above[old] < new:
                    below[above[old]] = new
                above[old] = new
            members[new].append(place)
            group[place] = new
        members[top] = []
        top = below[top]
    return length


class _Fingerprints:
    """Tell whether two ranges of words are equal, many pairs at a time."""

    def __init__(self, words: np.ndarray):
        self.tables = []
        for base in _BASES:
            powers = np.ones(1, dtype=np.uint64)
            while len(powers) <= len(words):
                step = np.uint64(pow(base, len(powers), int(_PRIME)))
                powers = np.concatenate((powers, powers * step % _PRIME))
            terms = words % _PRIME * powers[:len(words)] % _PRIME
            self.tables.append((powers, np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms) % _PRIME))))

    def equal(self, first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
        """``first`` may not lie behind ``second``."""
        same = np.ones(len(first), dtype=bool)
        for powers, total in self.tables:
            a = (total[first + length] + _PRIME - total[first]) % _PRIME
            b = (total[second + length] + _PRIME - total[second]) % _PRIME
            same &= a * powers[second - first] % _PRIME == b
        return same

    def extension(self, first: np.ndarray, second: np.ndarray, room: np.ndarray, backwards: bool) -> np.ndarray:
        """How many words are equal from both places on, or before them, up to ``room``."""
        found = np.zeros(len(first), dtype=np.int64)
        for bit in reversed(range(int(room.max(initial=0)).bit_length())):
            longer = found + (1 << bit)
            some = np.flatnonzero(longer <= room)
            shift = longer[some] if backwards else 0
            some = some[self.equal(first[some] - shift, second[some] - shift, longer[some])]
            found[some] = longer[some]
        return found


def runs_of(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """(start, end, period) of all runs of ``least`` words or more within the ranges
    [start, end) of ``words``, which are 64-bit hashes; in order of start, then period."""
    at, size, low, high = [], [], [], []
    for start, end in zip(starts.tolist(), ends.tolist()):
        _, numbers = np.unique(words[start:end], return_inverse=True)
        for order in (numbers, numbers.max() - numbers):
            at.append(np.arange(start, end))
            size.append(np.array(lyndon_lengths(order.tolist()), dtype=np.int64))
            low.append(np.full(end - start, start))
            high.append(np.full(end - start, end))
    if not at:
        return np.zeros((0, 3), dtype=np.int64)
    at, size, low, high = map(np.concatenate, (at, size, low, high))
    # A Lyndon word that neither goes on behind its end nor before its start is no run's.
    follows = (at + size < high) & (words[at] == words[np.minimum(at + size, len(words) - 1)])
    some = np.flatnonzero(follows | ((at > low) & (words[at - 1] == words[at + size - 1])))
    at, size, low, high = at[some], size[some], low[some], high[some]
    prints = _Fingerprints(words)
    right = prints.extension(at, at + size, high - at - size, backwards=False)
    left = prints.extension(at, at + size, at - low, backwards=True)
    found = np.stack((at - left, at + size + right, size), axis=1)
    length = found[:, 1] - found[:, 0]
    return np.unique(found[length >= np.maximum(least, 2 * size)], axis=0)


def _measured(texts: pa.Array, data: np.ndarray, offsets: np.ndarray, _: pa.Array) -> list[pa.Array]:
    starts, ends, counts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, fold=False)
    edges = np.concatenate(([0], np.cumsum(counts)))
    inside = np.concatenate(([False], in_repeated_windows(words, counts, LEAST_WORDS // 2), [False]))
    text = np.concatenate(([-1], np.repeat(np.arange(len(counts)), counts), [-1]))
    # A stretch ends where its text does, even if the next text begins with one.
    begins = np.flatnonzero(inside[1:-1] & (~inside[:-2] | (text[1:-1] != text[:-2])))
    stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | (text[1:-1] != text[2:]))) + 1
    long = stops - begins >= LEAST_WORDS
    begins, stops = begins[long], stops[long]

    # From here on only the words of these stretches count.
    place = ranges(begins, stops - begins)
    new = np.concatenate(([0], np.cumsum(stops - begins)))
    runs = runs_of(words[place], new[:-1], new[1:])
    first, last, period = place[runs[:, 0]], place[runs[:, 1] - 1] + 1, runs[:, 2]
    owner = text[1:-1][first]
    kept = ~covered(first + period, last, len(words))

    ordered = np.lexsort((period, first))
    first, last, period, owner = first[ordered], last[ordered], period[ordered], owner[ordered]
    structs = pa.StructArray.from_arrays([pa.array(first - edges[owner]), pa.array(last - first), pa.array(period)], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)), pa.int32()), structs)
    collapsed, repetitive = [], set(owner.tolist())
    for i in range(len(counts)):
        parts = data[offsets[i]:offsets[i + 1]].tobytes().split()
        collapsed.append(b" ".join(compress(parts, kept[edges[i]:edges[i + 1]].tolist()) if i in repetitive else parts))
    return [pa.array(counts), lists, pa.array(collapsed, pa.binary()).cast(pa.string())]


def collapse_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` in a struct ``doc``, with n_words, runs and collapsed_text.

    Words are what lies between white space, numbered from 0. ``runs`` lists the start, length and
    smallest period of every run of ``LEAST_WORDS`` words or more, by start, then period.
    ``collapsed_text`` joins the remaining words by one space after each run lost all but its first
    period. Null and empty texts have no runs and collapse to an empty text; repeated rows are
    treated alike; an empty table gives an empty result."""
    return with_text_columns(docs, text_col, ADDED, _measured)
