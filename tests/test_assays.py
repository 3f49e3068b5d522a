"""Assay statistics on made-up cycle results, against Python's statistics module."""

from __future__ import annotations

import statistics

import pytest

from cohort_spark.plans import assays


def test_cycle_stats_and_outliers(spark):
    # Made-up kd and yield values; one extreme kd in cycle 1, a single variant in cycle 2.
    kd = [2.5, 2.2, 1.9, 1.6, 1.3, 1.0, 0.7, 9.0]
    rows = [("p", 1, f"v{i}", k, 10.0 + 3 * i) for i, k in enumerate(kd)] + [("p", 2, "w", 1.4, 25.0)]
    df = spark.createDataFrame(rows, "project_id string, cycle int, variant_id string, kd_nm double, yield_mg_per_l double")
    s = {r["cycle"]: r for r in assays.cycle_stats(df, starting_kd=3.5, goal_kd=1.0).collect()}
    assert s[1]["best_kd"] == 0.7 and s[1]["typical_kd"] == pytest.approx(statistics.geometric_mean(kd))
    assert s[1]["gain_on_start"] == pytest.approx(5) and s[1]["gain_on_earlier"] is None and s[1]["share_at_goal"] == 0.25
    assert s[2]["gain_on_earlier"] == pytest.approx(0.5) and s[2]["typical_kd_low"] == pytest.approx(1.4)
    sv = sorted(kd)
    q1, q3 = sv[len(sv) // 4], sv[3 * len(sv) // 4]
    exp = sorted(v for v in kd if v < q1 - 1.5 * (q3 - q1) or v > q3 + 1.5 * (q3 - q1))
    got = sorted(r["kd_nm"] for r in assays.iqr_outliers(df).where("cycle = 1").collect())
    assert got == exp == [9.0]
    rep = {r["cycle"]: r for r in assays.assay_report(df).collect()}
    assert rep[1]["success_rate"] == pytest.approx(sum(1 for i in range(8) if 10 + 3 * i > 20) / 8)


def test_project_progress_branches(spark):
    # Made-up projects covering the three phase branches.
    projects = spark.createDataFrame([("empty",), ("design",), ("done",), ("next",)], "project_id string")
    cycles = spark.createDataFrame([("done", 1), ("done", 2), ("next", 1)], "project_id string, cycle_number int")
    variants = spark.createDataFrame([("design", 1, "a"), ("design", 2, "b"), ("done", 1, "c"), ("next", 2, "d")],
                                     "project_id string, cycle_number int, variant_id string")
    got = {r["project_id"]: tuple(r)[1:] for r in assays.project_progress(projects, cycles, variants).collect()}
    assert got == {"empty": (0, 0, 1, "to_design"), "design": (0, 2, 2, "to_test"), "done": (2, 1, 3, "to_design"), "next": (1, 1, 2, "to_test")}
