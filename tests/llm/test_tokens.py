"""Token ids, token shards and packing against the plain tokenizer."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohort_spark.llm import packing, token_ids, wavelet

#: Made-up texts with rare white space, apostrophes, digits and broken-looking signs.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "It's they'll  we'D  x \ny", "é è\n\n  tab\t\tend ", "<|endoftext|> end", "1,234.5 a1b2 c3!", "«ça»  va ?\n",
    "x" * 3000, "naïve café à \n la\u0085 carte 　日本語 テスト", "a\nb\n c\n\nd \n e", "'s 's!'s ''t", "\x1c a\x1c b\x00c \x7f d", "word " * 2500, "  a\n", "à à\n   ",
    "one <|endoftext|>\ntwo<|endoftext|><|endoftext|>'s  <|endoftext|>  ", "cut <|endof", "text|> here", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain():
    t = Tokenizer.from_file(token_ids.default_tokenizer())
    return lambda text: [*t.encode(text or "", add_special_tokens=False).ids, 0]


def random_texts(n):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "the", "The", "'s", "'", "é", "à", " ", " ", "12", "!", ",", "«", "ß", "\r\n", "x", "\x85", "Ã", "<|endoftext|>"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_ids_equal_the_plain_tokenizer(plain):
    texts = ODD_TEXTS + random_texts(3000)
    got = [ids[b - n:b].tolist() for _, ids, lengths in token_ids.encoded(pa.array(texts), token_ids.default_tokenizer())
           for b, n in zip(np.cumsum(lengths), lengths)]
    assert got == [plain(t) for t in texts]


def test_forgetting_pieces_changes_nothing(plain, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED", 500)
    encoder = token_ids.PieceEncoder(token_ids.default_tokenizer())
    for text in ODD_TEXTS + random_texts(400):
        raw = np.frombuffer((text or "").encode(), np.uint8)
        assert encoder.encode(raw, np.array([0, len(raw)]))[0].tolist() == plain(text)


@pytest.mark.parametrize("top", [0, 1, 5, 50_000, 70_000])
def test_wavelet_matrix_answers_from_its_planes(top):
    ids = np.random.default_rng(top).integers(0, top + 1, 3001)
    _, _, matrix = wavelet.read_shard(wavelet.shard_bytes([1], np.array([3001]), ids))
    assert np.array_equal(matrix.decode(), ids) and np.array_equal(matrix.access(np.arange(3001)), ids)
    for token in (0, 1, int(ids[7]), top, top + 9, 1 << 20):
        assert matrix.count(token) == np.sum(ids == token) and matrix.count(token, 100, 900) == np.sum(ids[100:900] == token)
        assert np.array_equal(matrix.places(token), np.flatnonzero(ids == token))


def test_shards_are_read_back_in_id_order(spark, plain, tmp_path):
    rows = [(900 - 7 * i, t, 1) for i, t in enumerate(ODD_TEXTS)]
    folder = str(tmp_path / "shards")
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    shards = wavelet.write_token_shards(docs, folder, token_ids.default_tokenizer())
    got = {r["doc_id"]: (r["start"] + r["place"], r["n_tokens"], r["ids_crc32"])
           for r in wavelet.read_token_shards(spark, folder).join(shards, "shard").collect()}
    start, want = 0, {}
    for i, text, _ in sorted(rows):
        ids = plain(text)
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want


def check_pieces(rows, texts, plain, window):
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        ids = plain(texts[r["doc_id"]])
        assert r["doc_tokens"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes())
    for i, text in texts.items():
        at = 0
        for r in sorted(docs[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["length"] > 0
            at += r["length"]
        assert at == len(plain(text))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= window
    return sum(r["length"] for r in rows) / (window * len(sequences))


def test_every_token_is_packed_once(spark, plain):
    texts = dict(enumerate(ODD_TEXTS + random_texts(600)))
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, offset int").coalesce(1)
    rows = packing.pack_documents(df, token_ids.default_tokenizer(), window=128).collect()
    assert check_pieces(rows, texts, plain, 128) > 0.97


def test_packing_an_empty_table_and_repeated_rows(spark):
    schema, path = "doc_id long, text string", token_ids.default_tokenizer()
    assert packing.pack_documents(spark.createDataFrame([], schema), path).collect() == []
    assert packing.pack_documents(spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], schema), path).count() == 3


def test_tightest_window_is_chosen():
    number, offset, used = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert used == 2 and number.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]
