"""Queries whose output is built by purpose, checked on small rows the tests build."""

from __future__ import annotations

from collections import deque

import pytest
from pyspark.sql import functions as F

from cohort_spark.functions.html import main_text_of
from cohort_spark.operators.graph import reach
from cohort_spark.operators.schedule import daily_usage, schedule_sites, usage_metrics
from cohort_spark.plans import text as X


def test_schedule_keeps_the_cap_and_gives_reasons(spark):
    # Made-up studies: some share days, one is too long and one finds no room.
    studies = [("s", "long", 10, 31, None, 9), ("s", "big", 900, 30, None, 8), ("s", "wish", 60, 2, 7, 7), ("s", "next", 60, 2, 7, 6),
               ("s", "full", 101, 1, 1, 5), ("s", "small", 40, 1, 7, 4), ("t", "only", 5, 3, 12, None)]
    df = spark.createDataFrame(studies, "site string, study_id string, animals_required int, duration_days int, preferred_start_day int, priority int")
    schedule = schedule_sites(df).cache()
    got = {r["study_id"]: (r["assigned_start_day"], r["unscheduled_reason"]) for r in schedule.collect()}
    assert got == {"long": (None, "longer than the period"), "big": (1, None), "wish": (7, None), "next": (5, None),
                   "full": (None, "no days with enough room"), "small": (9, None), "only": (12, None)}
    usage = daily_usage(schedule)
    assert usage.agg(F.max("animal_count")).first()[0] <= 1000 and usage.count() == 60
    m = {r["site"]: r for r in usage_metrics(schedule).collect()}
    assert m["s"]["total_animals"] == 1060 and m["s"]["max_animals_per_day"] == 960 and m["t"]["median_animals_per_active_day"] == 5


def python_reach(edges, seeds, types):
    out = set()
    for s in seeds:
        seen, q = {s}, deque([s])
        while q:
            n = q.popleft()
            for a, b, t in edges:
                if a == n and t in types and b not in seen:
                    seen.add(b)
                    out.add((s, b))
                    q.append(b)
    return out


def test_reach_handles_cycles(spark):
    # Made-up graph with a cycle a -> b -> c -> a and a branch off c.
    edges = [("a", "b", "x"), ("b", "c", "x"), ("c", "a", "x"), ("c", "d", "x"), ("d", "e", "y"), ("e", "f", "x")]
    e = spark.createDataFrame(edges, "src string, dst string, type string")
    seeds = spark.createDataFrame([("a", "a"), ("d", "d")], "seed string, node string")
    got = {(r["seed"], r["node"]) for r in reach(e, seeds, ["x"]).collect()}
    # Seeds themselves are not reported, even when a cycle leads back to them.
    assert got == python_reach(edges, ["a", "d"], {"x"})
    assert ("a", "d") in got and ("a", "e") not in got and ("d", "e") not in got


def test_citation_counts(spark):
    # Made-up article set with self, empty, non-digit, outside and repeated references.
    arts = [("1", ["2", "3", "3", "1", "", "x9"]), ("2", ["3", "99"]), ("3", []), ("4", ["3", "2"])]
    df = spark.createDataFrame(arts, "id string, references array<string>")
    got = [(r["article_id"], r["cited_by"], r["rank"]) for r in X.citation_counts(df).orderBy("rank").collect()]
    assert got == [("3", 3, 1), ("2", 2, 2), ("4", 0, 3), ("1", 0, 4)]


def test_main_text():
    # Made-up page for the test.
    html = ("<html><body><nav><p>menu</p></nav><header><h1>site</h1></header>"
            "<main><h1>Title</h1><script>var x='<p>no</p>';</script><p>First <b>bold</b> text.</p>"
            "<aside><p>ad</p></aside><p>Second</p></main><footer><p>foot</p></footer></body></html>")
    assert main_text_of(html) == "Title\nFirst bold text.\nSecond"
    assert main_text_of("<body><p>only body</p><div>no p</div></body>") == "only body"
    assert main_text_of(None) is None


def test_main_text_with_open_paragraphs():
    # Made-up pages for the test.
    assert main_text_of("<body><p>one<p>two<p>three") == "one\ntwo\nthree"
    assert main_text_of("<body><main></main><article><p>a<div>b</div><h2>c</h2></article></body>") == "a\nc"


def test_sections_end_at_the_next_header(spark, tmp_path):
    # Made-up documents for the test.
    docs = [(1, "Abstract\nWe looked.\n\nMETHODS: We counted.\nTwice.\n results \nNone"), (2, "These results: are no header " + "w " * 900), (3, None), (4, "")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in X.document_sections(spark, str(tmp_path)).orderBy("doc_id", "position").collect()]
    assert got[:3] == [(1, 1, "abstract", "We looked."), (1, 2, "methods", "We counted.\nTwice."), (1, 3, "results", "None")]
    assert len(got) == 4 and got[3][2] is None and 990 < len(got[3][3]) <= 1000


def test_long_sections_without_white_space_are_cut_not_lost(spark, tmp_path):
    # Made-up documents for the test.
    docs = [(1, "文" * 1500), (2, "Results: " + "字" * 1001), (3, "x" * 1001 + " y"), (4, "word " + "z" * 1500)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r["text"] for r in X.document_sections(spark, str(tmp_path)).where("text != ''").collect()}
    assert got == {1: "文" * 1000, 2: "字" * 1000, 3: "x" * 1000, 4: "word"}


def test_intake_slots(spark, tmp_path):
    # Made-up questionnaire conversations for the test.
    turns = [(1, 0, "user", "Hello, my name is Ana Lopez and I was born 03/09/1971."), (1, 1, "assistant", "I am Bot"), (1, 2, "user", "I live at 12 Cambridge Street, Leeds"),
             (1, 3, "user", "Call (020) 7946-0018 x2. Woman."), (1, 4, "user", "I have asthma and gout. I take salbutamol"), (1, 5, "user", "Sorry, I'm Anna Lopez; I have hay fever"),
             (2, 0, "user", "I am tired, the manager takes ages"), (3, 0, "assistant", "no user here")]
    spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").write.parquet(str(tmp_path / "conversations.parquet"))
    got = {r[0]: tuple(r)[1:] for r in X.intake_slot_values(spark, str(tmp_path)).collect()}
    assert got == {1: ("Anna Lopez", "12 Cambridge Street, Leeds", "(020) 7946-0018", "03/09/1971", "Female", ["asthma and gout", "hay fever"], ["salbutamol"]),
                   2: (None, None, None, None, None, [], [])}


def test_global_ranks_have_no_gaps(spark):
    from cohort_spark.operators.ranking import global_rank

    df = spark.range(200_000, numPartitions=7).select((F.col("id") * 7919 % 200_003).alias("k"), F.rand(1).alias("other"))
    r = global_rank(df, [F.col("k").desc()])
    w = r.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank"), F.corr("rank", F.col("k"))).first()
    assert tuple(w)[:3] == (1, 200_000, 200_000) and w[3] < -0.999


def test_schedule_matrix(spark):
    from cohort_spark.operators.schedule import schedule_matrix

    # Made-up schedule rows: one study runs past the period end.
    sched = spark.createDataFrame([("s", "A", 10, 3, 5), ("s", "B", 7, 5, 28)],
                                  "site string, study_id string, animals_required int, duration_days int, assigned_start_day int")
    m = {r["study_id"]: r for r in schedule_matrix(sched).collect()}
    assert [m["A"][f"d{d}"] for d in range(4, 9)] == [0, 10, 10, 10, 0]
    assert [m["B"][f"d{d}"] for d in (27, 28, 29, 30)] == [0, 7, 7, 7]


def test_trial_detail_and_vocabulary_index(spark, sf001):
    from cohort_spark.plans import candidates, trials

    d = trials.trial_detail(spark, sf001, "NCT00000003").collect()
    assert len(d) == 1 and d[0]["error"] is None and d[0]["nct_number"] == "NCT00000003"
    miss = trials.trial_detail(spark, sf001, "NCT99999999").collect()
    assert len(miss) == 1 and miss[0]["error"] == "trial NCT99999999 not found"
    vi = candidates.vocabulary_index(spark, sf001).collect()
    e = candidates.candidate_enrich(spark, sf001).collect()
    assert sum(r["annotations"] for r in vi) == len(e)
    assert len(vi) == len({(r["category"], r["term"]) for r in e})


def test_matrix_of_repeated_studies_has_no_row_per_day(spark):
    from cohort_spark.operators.schedule import schedule_matrix

    # Made-up schedule: a study runs twice, another has no start day.
    sched = spark.createDataFrame([("s", "A", 10, 3, 5), ("s", "A", 4, 2, 7), ("s", "B", 7, 5, None)],
                                  "site string, study_id string, animals_required int, duration_days int, assigned_start_day int")
    matrix = schedule_matrix(sched)
    assert [[r[f"d{d}"] for d in range(4, 10)] for r in matrix.collect()] == [[0, 10, 10, 14, 4, 0]]
    assert "Generate" not in matrix._jdf.queryExecution().optimizedPlan().toString()


def test_nearest_records_are_ranked_within_their_site(spark):
    import random

    from cohort_spark.operators.intervals import k_nearest

    rng = random.Random(5)
    records = sorted({("1", rng.randrange(60), rng.randrange(40)) for _ in range(150)}) + [("2", 5, 1), ("2", 9, 2)]
    sites = [("1", p) for p in range(-3, 65)] + [("2", 7), ("3", 1)]
    got = k_nearest(spark.createDataFrame(sites, "chrom string, start long"), spark.createDataFrame(records, "chrom string, start long, rid long"), 7, width=10)
    expected = set()
    for chrom, start in sites:
        near = sorted((abs(p - start), rid, p) for c, p, rid in records if c == chrom)[:7]
        expected |= {(chrom, start, i + 1, rid, p, d) for i, (d, rid, p) in enumerate(near)}
    assert {tuple(r) for r in got.collect()} == expected
    assert "windowspecdefinition(chrom#" not in got._jdf.queryExecution().optimizedPlan().toString().replace("_b#", "").split("Generate posexplode")[0]


def test_compounds_with_equal_names_share_their_trials(spark, sf001):
    from cohort_spark.plans import candidates

    plan = candidates.candidate_trial_evidence(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    counted = [line for line in plan.splitlines() if "Aggregate [" in line and "trials#" in line]
    assert counted and all("Aggregate [names#" in line for line in counted)
