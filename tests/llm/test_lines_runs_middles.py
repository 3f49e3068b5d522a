"""Line cleaning, periodic runs and fill-in-middle against plain-Python versions on made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohort_spark.llm import fill_in_middle as fim
from cohort_spark.llm.line_cleaning import clean_lines, document_quality, line_fault
from cohort_spark.llm.periodic_runs import collapse_repeats, lyndon_lengths, runs_of

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# Columns named like the results, which must neither clash nor be lost.
CLASHING = "doc_id long, text string, kept string, runs int, output int, doc int, n_words int"
PROSE = "The old mill by the river had not turned for years. People said it waited for rain. "


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "own", i, None, 1, 2) for i, t in enumerate(texts)], CLASHING)


def odd_texts(seed):
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "one", "\n\n", "é 日本 #x\n" * 3, "no end", PROSE * 3, "a b " * 3000 + "c", "x" * 5000, "tail\r\nline\r\n"]
    for _ in range(150):
        words = [rng.choice(["a", "b", "c", "é", "日", "A|", "$$"][:rng.randint(1, 7)]) for _ in range(rng.randint(1, 40))]
        if rng.random() < 0.5:
            words = (words * 9)[:rng.randint(1, 90)]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t ", "\u0085 "]) for w in words))
    return texts + texts[:20]


def figures(text):
    words = WORDS.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_document_figures(spark):
    texts = odd_texts(1)
    rows = clean_lines(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = figures(texts[row["doc"]["doc_id"]] or "")
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        failed = expected[0] < 50 or 2 * expected[4] > expected[0]
        assert row["base_failed"] == failed and not (failed and row["kept"]) and row["doc"]["kept"] == "own"


def test_lines_go_first_and_documents_that_lose_too_much_follow(spark):
    prose = " ".join(f"Sentence number {i} tells of place {i * 7}." for i in range(12))
    menu, notice = "Home | News | Sport | Contact", "We use cookies to improve your visit."
    texts = [f"{menu}\n{prose}\n\n{notice}\nA heading\n", "\n".join([f"Lamp{i} | Chair{i} | Table{i}" for i in range(40)] + [prose]), prose, None]
    good, bad, plain, empty = clean_lines(frame(spark, texts)).orderBy("doc.doc_id").collect()
    assert good["kept"] and good["clean_text"] == f"{prose}\n\n"
    assert (good["bad_navigation"], good["bad_boilerplate"], good["bad_punctuation"]) == (1, 1, 1)
    assert good["lost_chars"] == len(menu + notice + "A heading")
    assert not bad["kept"] and not bad["base_failed"] and bad["clean_text"] == prose
    assert plain["kept"] and plain["clean_text"] == prose and empty["clean_text"] == "" and not empty["kept"]


@pytest.mark.parametrize("line,fault", [
    ("It rained all day.", None), ("«C'est vrai», dit-il.", None), ("今日は雨です。", None), ("¿Quién sabe? Nadie", None), ("> Shop > Shoes > Boots", 1),
    ("BUY!! NOW!! CHEAP!! SHOES!!", 0), ("A bare heading", 0), ("© 1999 The Mill.", 2), ("Cookies are baked at home. " * 9, None)])
def test_line_rules(line, fault):
    assert line_fault(line) == fault


def test_labelled_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = document_quality(spark, sf001).where("not base_failed").join(labels, "doc_id")
    kept = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.05


def plain_runs(words, least):
    """Every period by itself; a stretch keeps its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end, period) for (start, end), period in found.items())


def test_lyndon_words_and_runs():
    rng = random.Random(4)
    for _ in range(400):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 12))] * rng.randint(1, 5)
        numbers = np.unique(words, return_inverse=True)[1].tolist()
        longest = [next((j for j in range(i + 1, len(words)) if numbers[j:] < numbers[i:]), len(words)) - i for i in range(len(words))]
        assert lyndon_lengths(numbers) == longest
        hashes = np.array(words, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for least in (2, 12):
            got = runs_of(hashes, np.array([0]), np.array([len(words)]), least)
            assert list(map(tuple, got.tolist())) == plain_runs(words, least)


def test_repeats_collapse_to_one_period(spark):
    texts = odd_texts(2)
    rows = collapse_repeats(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc"]["doc_id"]] or ""
        words = WORDS.findall(text)
        if len(words) > 5000:
            assert [tuple(r) for r in row["runs"]] == [(0, 6000, 2)] and row["collapsed_text"] == "a b c"
            continue
        runs = plain_runs(words, 12)
        assert [tuple(r) for r in row["runs"]] == [(start, end - start, period) for start, end, period in runs]
        gone = {i for start, end, period in runs for i in range(start + period, end)}
        assert row["collapsed_text"] == " ".join(w for i, w in enumerate(words) if i not in gone) and row["n_words"] == len(words)


def test_line_index_finds_every_cut():
    rng = random.Random(3)
    for size in (0, 1, 7, 300):
        text = "".join(rng.choice("ab\né日") for _ in range(size))
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        index = fim.LineIndex(np.frombuffer(text.encode(), np.uint8), block=8)
        assert index.lines == len(lines)
        for k in range(len(lines) + 1):
            before = "".join(lines[:k])
            assert index.cut(k) == (len(before.encode()), len(before))


def test_middles_move_and_come_back(spark):
    texts = [*odd_texts(5), "holds <S> itself\nand more", "日本\n" * 20000]
    made = fim.fill_in_middle(frame(spark, texts)).withColumn("back", fim.restored_text(F.col("output"), F.col("form"))).collect()
    forms = Counter(row["form"] for row in made)
    assert len(made) == len(texts) and forms["psm"] > 20 and forms["spm"] > 20
    for row in made:
        text = texts[row["doc"]["doc_id"]] or ""
        assert row["back"] == text
        draw = hashlib.sha256(f"7:{row['doc']['doc_id']}".encode()).hexdigest()
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        a, b = sorted((int(draw[:8], 16) % (len(lines) + 1), int(draw[8:16], 16) % (len(lines) + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        assert row["n_lines"] == len(lines)
        if not text or "<S>" in text:
            assert (row["form"], row["output"], row["prefix_chars"], row["middle_chars"]) == ("plain", text, None, None)
            continue
        assert (row["prefix_chars"], row["middle_chars"]) == (len(prefix), len(middle))
        spm = int(draw[24:32], 16) % 100 < 50
        assert row["output"] == (f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_share_of_rearranged_texts(spark):
    docs = frame(spark, [f"text {i}\nand its end" for i in range(400)])
    assert fim.fill_in_middle(docs, percent=0).where("form <> 'plain'").count() == 0
    some = fim.fill_in_middle(docs, percent=30, spm_percent=100)
    assert 80 < some.where("form = 'spm'").count() < 160 and some.where("form = 'psm'").count() == 0


@pytest.mark.parametrize("operator", [clean_lines, collapse_repeats, fim.fill_in_middle])
def test_empty_table(spark, operator):
    assert operator(frame(spark, ["x"]).limit(0)).collect() == []
