"""Quality rules that judge lines first and documents second.

Every line faces three rules. Those that fail one are taken out, and a document that loses
too much of its text that way is rejected whole:

* punctuation: prose lines hold a sentence's end and don't set marks at every other word;
* navigation: menu lines string short entries together with separators;
* boilerplate: short lines about cookies, copyright, licences, logging in and the like.

Document-wide figures (symbols, repeated lines, repeated word sequences) are measured in
the same pass, and very short or very repetitive documents fail on them alone.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohort_spark.llm.shared import span_hashes, word_spans
from cohort_spark.llm.text_columns import in_repeated_windows, per_text, with_text_columns
from cohort_spark.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED = 0.5
MOST_LOST = 0.5
SYMBOLS = "#*$%&|<>"

# Sentence ends of Latin, Greek, Arabic, Urdu, Indic, Chinese and Japanese prose, and what may close after them.
_SENTENCE_END = re.compile(r"""[.!?…;:؟۔।]["'”’»›)\]]*(?:\s|$)|[。！？]""")
_MARK = re.compile(r"[!?#*$%&|<>=_~^@\\{}\[\]+•]")
_MOST_MARKS = 0.3
_SEPARATOR = re.compile(r"(?:^|\s)[|»›>•·/](?=\s|$)")
_MOST_SEPARATORS = 0.2
_BOILERPLATE = re.compile("|".join((
    "cookie", "privacy policy", "terms of (?:use|service)", "all rights reserved", "copyright", "©", "licensed under", "javascript",
    "log ?in", "sign (?:in|up)", "subscribe", "newsletter", "read more", "click here", "share (?:this|on)", "powered by", "lorem ipsum")), re.IGNORECASE)
_BOILERPLATE_WORDS = 25

ADDED = ("clean_text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, bad_punctuation long, "
         "bad_navigation long, bad_boilerplate long, lost_chars long, base_failed boolean, kept boolean")


def line_fault(line: str) -> int | None:
    """The rule that a line with words fails: 0 punctuation, 1 navigation, 2 boilerplate."""
    words = line.count(" ") + 1
    if len(_SEPARATOR.findall(line)) > _MOST_SEPARATORS * words:
        return 1
    if words <= _BOILERPLATE_WORDS and _BOILERPLATE.search(line):
        return 2
    if not _SENTENCE_END.search(line) or len(_MARK.findall(line)) > 1 + _MOST_MARKS * words:
        return 0
    return None


def _cleaned(text: str) -> tuple[str, int, list[int], int]:
    """The text without its failed lines, repeated lines, failures per rule, characters lost."""
    faults, lost, seen, repeats, kept = [0, 0, 0], 0, set(), 0, []
    for line in text.split("\n"):
        if not line.strip(" \t\v\f\r"):
            kept.append(line)
            continue
        repeats += line in seen
        seen.add(line)
        fault = line_fault(line)
        if fault is None:
            kept.append(line)
        else:
            faults[fault] += 1
            lost += len(line)
    return "\n".join(kept), repeats, faults, lost


def _measured(texts: pa.Array, data: np.ndarray, offsets: np.ndarray, _: pa.Array) -> list[pa.Array]:
    starts, ends, words = word_spans(data, offsets)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    in_word = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    word_chars = per_text(in_word & ((data & 0xC0) != 0x80), offsets)
    symbols = per_text(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)), offsets)
    edges = np.concatenate(([0], np.cumsum(words)))
    repeated = per_text(in_repeated_windows(span_hashes(data, starts, ends, fold=False), words, 3), edges)
    texts = texts.to_pylist()
    clean, same_lines, faults, lost = zip(*map(_cleaned, texts))
    faults, lost = np.array(faults, dtype=np.int64), np.array(lost, dtype=np.int64)
    failed = (words < LEAST_WORDS) | (repeated > MOST_REPEATED * words)
    kept = ~failed & (lost <= MOST_LOST * np.array(list(map(len, texts))))
    return [pa.array(clean, pa.string()), *map(pa.array, (words, word_chars, symbols, np.array(same_lines, dtype=np.int64), repeated,
                                                          *faults.T.copy(), lost, failed, kept))]


def clean_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` in a struct ``doc``, with clean_text (the lines that pass
    all rules), the lines lost to each rule, the document's figures, base_failed and kept.

    A null text is an empty one: it has no words and isn't kept. Lines without words stay as
    they are. Repeated rows are judged alike; an empty table gives an empty result."""
    return with_text_columns(docs, text_col, ADDED, _measured)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document, with the lines that each rule took out."""
    judged = clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "bad_punctuation", "bad_navigation", "bad_boilerplate", "lost_chars")
