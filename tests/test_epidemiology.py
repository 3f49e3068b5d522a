"""Epidemiology figures on made-up metro rows."""

from __future__ import annotations

import pytest

from cohort_spark.plans import epidemiology as EP
from cohort_spark.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def metros(spark):
    # Made-up metro rows for the test.
    rows = [
        (1, 2024, "metro", "Alpha City, AA", "AA", 1_000_000, 7.0, 20.0, 70, 200, 1.5, 42.0, 12.0, 50.0, 80, 100),
        (2, 2024, "metro", "Beta Town, BB", "BB", 500_000, 6.0, 10.0, 30, 50, 0.8, 38.0, 10.0, 45.0, 20, 20),
        (3, 2024, "metro", "Gamma-Alpha Ville, CC", "CC", 200_000, 5.0, 5.0, 10, 10, 0.5, 30.0, 9.0, 40.0, 3, 4),
    ]
    return spark.createDataFrame(rows, SCHEMAS["metros"])


def test_scores_and_segments(metros):
    s = {r["cbsa_code"]: r for r in EP.metro_scores(metros).collect()}
    assert s[1]["total_eligible_pool"] == pytest.approx(200.0)
    assert s[1]["market_penetration_potential"] == 50.0
    assert s[1]["biomarker_risk"] == "High" and s[2]["biomarker_risk"] == "Medium"
    assert s[1]["feasibility_score"] == round(1.5 * 0.3 + 0.5 * 0.4 + 0.42 * 0.3, 3)
    seg = {r["segment"]: r for r in EP.segments_of(metros).collect()}
    assert (seg["high"]["count"], seg["medium"]["count"], seg["low"]["count"]) == (0, 1, 2)
    assert seg["low"]["total_eligible"] == 24


def test_scenarios_rankings_and_lookups(metros):
    # 100, 20 and 4 eligible patients.
    sc = [tuple(r) for r in EP.scenarios_of(metros, participants=12, shares=(0.05, 0.1, 0.12)).collect()]
    assert sc == [(0.05, 6, None), (0.1, 12, 2), (0.12, 14, 1)]
    top = [r["metro"] for r in EP.rankings_of(metros, n=2).where("measure = 'by_feasibility'").orderBy("rank").collect()]
    assert top == ["Alpha City, AA", "Beta Town, BB"]
    assert EP.market_detail(metros, "alpha").first()["cbsa_code"] == 1
    cmp = {r["name"]: r for r in EP.market_compare(metros, ["GAMMA", "beta", "a.p", "beta"]).collect()}
    assert cmp.keys() == {"GAMMA", "beta"}
    assert cmp["GAMMA"]["metro"] == "Gamma-Alpha Ville, CC" and cmp["beta"]["rank_patients"] == 1


def test_summary_of_measures_and_risk_classes(spark, metros):
    s = {r["measure"]: r for r in EP.measure_summary(metros).collect()}
    assert s["pd_l1_positive_pct"]["median"] == 38.0 and s["est_biomarker_positive_pool"]["total"] == 103
    none = EP.measure_summary(metros.limit(0)).collect()
    assert len(none) == len(EP.MEASURES) and all(r["metros"] == 0 and r["total"] is None for r in none)
    assert {tuple(r) for r in EP.biomarker_risk_counts(metros).collect()} == {("High", 1), ("Medium", 1), ("Low", 1)}


def test_a_trial_in_two_towns_of_an_area_counts_once(spark):
    # Made-up towns: trial t1 lies in all three, t2 in two, t3 in one.
    towns = [("ash", "aa"), ("birch", "aa"), ("cedar", "bb")]
    offered = spark.createDataFrame([(f"t{n + 1}", *town) for n in range(3) for town in towns[n:]], "nct_id string, city string, state_part string")
    areas = spark.createDataFrame([(towns,), (towns[:2],)], "towns array<struct<city: string, state_part: string>>")
    assert {len(r["towns"]): r["again"] for r in EP._trials_in_further_towns(areas, offered).collect()} == {3: 3, 2: 1}
