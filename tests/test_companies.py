"""Company matching against a comparison of every typed name with every company."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohort_spark.plans.companies import match_companies, plain_name


def test_plain_names(spark):
    names = {"Acme Corp.": "acme", "ACME Holding Co., Ltd": "acme holding", "Inc": "inc", "S.A.": "sa", " O'Neil & Sons ": "oneil sons", "": ""}
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", plain_name(F.col("name"))).collect()
    assert {r[0]: r[1] for r in rows} == names


def test_best_match_equals_brute_force(spark):
    # Made-up companies and typing errors.
    rng = random.Random(5)
    companies = [(i, "".join(rng.choice("abcd") for _ in range(rng.randint(2, 8))) + rng.choice(["", " Inc.", " GmbH"])) for i in range(60)]
    typed = [(None,), ("",), ("nothing like it",)]
    for _, name in companies:
        letters = list(name.split()[0])
        for _ in range(rng.randint(0, 3)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "x", "ab"])
        typed += [("".join(letters),)] * 2
    asked, listed = spark.createDataFrame(typed, "name string"), spark.createDataFrame(companies, "company_id int, company string")
    pairs = asked.distinct().crossJoin(listed).withColumn("typing_errors", F.levenshtein(plain_name(F.col("name")), plain_name(F.col("company"))))
    fits = pairs.where("name <> ''").where(F.col("typing_errors") <= F.when(F.length(plain_name(F.col("name"))) <= 4, 1).otherwise(2))
    best = {r["name"]: tuple(r["b"]) for r in fits.groupBy("name").agg(F.min(F.struct("typing_errors", "company_id")).alias("b")).collect()}
    got = {r["name"]: r for r in match_companies(asked, listed).collect()}
    assert got.keys() == {t[0] for t in typed}
    assert {n: (r["typing_errors"], r["company_id"]) for n, r in got.items() if r["company_id"] is not None} == best
