"""Token ids of whole texts with a public tokenizer, at the speed of a table look-up.

A byte-level BPE tokenizer first splits text at fixed places, so most words are encoded on
their own. Texts are cut at those places that are certain, each distinct piece is encoded
once by the ``tokenizers`` library, and every worker keeps the pieces it has seen. Tokens
added to the tokenizer, such as an end-of-text mark, are found before any other cut.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa

from cohort_spark.llm.shared import ranges, span_hashes, text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: Pieces that a worker remembers (about 40 bytes each) before it starts afresh.
REMEMBERED = 3_000_000
_SLOTS = 1 << 23

_ASCII = np.arange(256)
_IS_LETTER, _IS_SIGN, _IS_VISIBLE, _IS_SPACE, _IS_FEED, _IS_HIGH, _IS_LEAD = (1 << k for k in range(7))
_LETTERS = ((_ASCII >= 65) & (_ASCII <= 90)) | ((_ASCII >= 97) & (_ASCII <= 122))
_SIGNS = (_ASCII > 32) & (_ASCII < 127) & ~_LETTERS & ~((_ASCII >= 48) & (_ASCII <= 57)) & (_ASCII != 39)
# 0xC3 leads the accented Latin letters; other multi-byte signs may be white space.
_KINDS = sum(flag * test for flag, test in (
    (_IS_LETTER, _LETTERS), (_IS_SIGN, _SIGNS), (_IS_VISIBLE, (_ASCII > 32) & (_ASCII < 127)), (_IS_SPACE, _ASCII == 32),
    (_IS_FEED, _ASCII == 10), (_IS_HIGH, _ASCII >= 128), (_IS_LEAD, _ASCII == 0xC3))).astype(np.uint8)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin that the tokenizer encodes alike alone and in their text: before
    a white-space sign after a word, after a single line feed, and between ASCII letters and
    punctuation. Doubtful places (rare white space, apostrophes, digits) are no borders."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    kind = np.zeros(n + 3, dtype=np.uint8)
    np.take(_KINDS, data, out=kind[2:n + 2])
    back2, back, now, after = kind[:n], kind[1:n + 1], kind[2:n + 2], kind[3:]
    settled = (back & _IS_VISIBLE) | ((back2 >> 1) & back & _IS_HIGH)
    white = ((now & (_IS_SPACE | _IS_FEED)) != 0) & (settled != 0) & ((after & (_IS_VISIBLE | _IS_LEAD)) != 0)
    change = ((back << 1) & now | (now << 1) & back) & _IS_SIGN
    starts = white | (change != 0)
    starts[1:] |= white[:-1] & ((back[1:] & _IS_FEED) != 0)
    starts[offsets[:-1][offsets[:-1] < n]] = True
    return np.flatnonzero(starts)


class PieceEncoder:
    """Encodes texts by their pieces and remembers the ids of each piece."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = added, re.compile(b"|".join(map(re.escape, added)))
        self._forget()

    def _forget(self) -> None:
        """Start an empty hash table: slot -> key and number of a known piece."""
        self.slot_keys = np.zeros(_SLOTS, np.uint64)
        self.slot_piece = np.zeros(_SLOTS, np.int32)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of each piece, or -1; the slot where its search ended)."""
        slot = (keys & np.uint64(_SLOTS - 1)).astype(np.int64)
        there = self.slot_keys[slot]
        piece = np.where(there == keys, self.slot_piece[slot], -1)
        open_ = np.flatnonzero((there != keys) & (there != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (_SLOTS - 1)
            there = self.slot_keys[slot[open_]]
            hit = there == keys[open_]
            piece[open_[hit]] = self.slot_piece[slot[open_[hit]]]
            open_ = open_[~hit & (there != 0)]
        return piece, slot

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for x in found for i in x), np.uint32, int(count.sum()))
        number = np.arange(len(self.first), len(self.first) + len(keys))
        self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(count) - count))
        self.count = np.concatenate((self.count, count))
        self.ids = np.concatenate((self.ids, ids))
        while len(keys):  # of several keys for one free slot the first one gets it
            _, slot = self._find(keys)
            _, won = np.unique(slot, return_index=True)
            self.slot_keys[slot[won]] = keys[won]
            self.slot_piece[slot[won]] = number[won]
            lost = np.ones(len(keys), dtype=bool)
            lost[won] = False
            keys, number = keys[lost], number[lost]

    def _starts(self, data: np.ndarray, offsets: np.ndarray, raw: bytes) -> np.ndarray:
        """Where pieces begin; an added token is a piece of its own."""
        starts = piece_starts(data, offsets)
        added, pattern = self.added
        if not any(token in raw for token in added):
            return starts
        edges = offsets.tolist()
        spans = np.array([m.span() for a, b in zip(edges, edges[1:]) for m in pattern.finditer(raw, a, b)], np.int64).reshape(-1, 2)
        first, end = spans.T
        starts = np.union1d(np.setdiff1d(starts, ranges(first, end - first)), spans)
        return starts[starts < len(data)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another, each with the end id; ids per text)."""
        raw = data.tobytes()
        starts = self._starts(data, offsets, raw)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys = span_hashes(data, starts, ends, fold=False) | np.uint64(1)
        piece, _ = self._find(keys)
        new = np.flatnonzero(piece < 0)
        if len(new):
            if len(self.first) + len(new) > REMEMBERED:
                self._forget()
                new = np.arange(len(keys))
            _, example = np.unique(keys[new], return_index=True)
            example = new[example]
            self._learn(keys[example], [raw[starts[i]:ends[i]].decode("utf-8", "replace") for i in example])
            piece[new], _ = self._find(keys[new])
        count = self.count[piece]
        ids = self.ids[ranges(self.first[piece], count)]
        before = np.concatenate(([0], np.cumsum(count)))
        stops = before[np.searchsorted(starts, offsets[1:])]
        lengths = np.diff(np.concatenate(([0], stops))) + 1
        out = np.full(int(lengths.sum()), END_ID, dtype=np.uint32)
        keep = np.ones(len(out), dtype=bool)
        keep[np.cumsum(lengths) - 1] = False
        out[keep] = ids
        return out, lengths


_encoders: dict[str, PieceEncoder] = {}


def encoded(column: pa.Array, path: str):
    """(first row, ids, ids per text) for consecutive rows of a string column."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    for first, data, offsets in text_slices(column):
        yield first, *_encoders[path].encode(data, offsets)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
