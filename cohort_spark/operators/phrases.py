"""Find phrases as whole words in texts, without comparing every phrase with every text.

Where a phrase stands between word ends, its first word is a whole word of the text. So texts
and phrases meet by an equi-join on single words, and only those pairs are searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What words consist of, as the inside of a character class.
LETTERS_AND_DIGITS = r"\p{L}\p{N}"
LETTERS = r"\p{L}"


def _words(text: Column, inside: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"([{inside}]+)"))


def phrases_in_texts(texts: DataFrame, text: str, phrases: DataFrame, phrase: str, on: tuple[str, ...] = (),
                     inside: str = LETTERS_AND_DIGITS) -> DataFrame:
    """Pairs of rows whose ``phrase`` occurs in ``text``, ignoring case, with no character of
    ``inside`` directly before or after it.

    Rows must also agree in the columns ``on``, which appear once. Null texts and null or empty
    phrases match nothing; a phrase without any word is searched in every text. Both tables
    should hold distinct values, as every matching pair is returned."""
    words = F.array_distinct(F.concat(F.array(F.lit("")), _words(F.lower(text), inside)))
    first = F.coalesce(F.try_element_at(_words(F.lower(phrase), inside), F.lit(1)), F.lit(""))
    exact = F.regexp_replace(F.lower(phrase), r"([^\p{L}\p{N}])", r"\\$1")
    pattern = F.concat(F.lit(f"(?<![{inside}])"), exact, F.lit(f"(?![{inside}])"))
    pairs = texts.where(F.col(text).isNotNull()).withColumn("_word", F.explode(words)).join(
        phrases.where(F.col(phrase) != "").withColumn("_word", first).withColumn("_pattern", pattern), [*on, "_word"])
    return pairs.where(F.regexp_like(F.lower(text), F.col("_pattern"))).drop("_word", "_pattern")
