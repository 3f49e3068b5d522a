"""Phrases found as whole words."""

from cohort_spark.operators.phrases import LETTERS, phrases_in_texts


def test_phrases_end_where_words_end(spark):
    texts = spark.createDataFrame([("Trebolimab (TB-12) and Saline",), ("trebolimab2",), ("São Paulo–Santos",), ("a.b",), (None,), ("",)], "text string")
    phrases = spark.createDataFrame([(p,) for p in ("trebolimab", "TB-12", "TB-1", "saline", "sal", "SÃO PAULO", "Santos", "a.b", "a", "(", "", None)], "phrase string")
    got = {tuple(r) for r in phrases_in_texts(texts, "text", phrases, "phrase").collect()}
    first, paulo = "Trebolimab (TB-12) and Saline", "São Paulo–Santos"
    assert got == {(first, "trebolimab"), (first, "TB-12"), (first, "saline"), (paulo, "SÃO PAULO"), (paulo, "Santos"), ("a.b", "a.b"), ("a.b", "a")}
    got = phrases_in_texts(texts, "text", phrases, "phrase", inside=LETTERS).where("phrase = 'trebolimab'").count()
    assert got == 2


def test_rows_agree_in_further_columns(spark):
    texts = spark.createDataFrame([("Port Ash", "OH"), ("Port Ash", "FL"), ("Port Ash", None)], "text string, state string")
    phrases = spark.createDataFrame([("port ash", "OH"), ("ash", None)], "phrase string, state string")
    assert [tuple(r) for r in phrases_in_texts(texts, "text", phrases, "phrase", on=("state",)).select("text", "state", "phrase").collect()] == [("Port Ash", "OH", "port ash")]
