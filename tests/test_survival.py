"""Cox model against an independent dense NumPy fit; running totals against pandas."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from cohort_spark.operators.cumulative import running_totals
from cohort_spark.operators.survival import cox_efron
from cohort_spark.plans import clinical
from tests.compare import assert_same, duck


def efron_fit(t, e, X, penalizer=0.01, iters=100):
    """Plain dense Newton fit of the ridge-penalised Efron partial likelihood."""
    n, p = X.shape
    beta = np.zeros(p)
    times = np.unique(t[e])
    for _ in range(iters):
        w = np.exp(X @ beta)
        g = np.zeros(p)
        info = np.zeros((p, p))
        for tt in times:
            risk = t >= tt
            dead = (t == tt) & e
            d = dead.sum()
            s0, s1, s2 = w[risk].sum(), (X[risk] * w[risk, None]).sum(0), (X[risk].T * w[risk]) @ X[risk]
            d0, d1, d2 = w[dead].sum(), (X[dead] * w[dead, None]).sum(0), (X[dead].T * w[dead]) @ X[dead]
            g += X[dead].sum(0)
            for l in range(d):
                f = l / d
                a0, a1, a2 = s0 - f * d0, s1 - f * d1, s2 - f * d2
                g -= a1 / a0
                info += a2 / a0 - np.outer(a1, a1) / a0**2
        g -= penalizer * beta
        info += penalizer * np.eye(p)
        step = np.linalg.solve(info, g)
        beta += step
        if np.abs(step).max() < 1e-10:
            break
    return beta, np.sqrt(np.diag(np.linalg.inv(info)))


def test_cox_matches_dense_fit(spark, sf001):
    genes = ["ADDT16", "ADZS5", "AEKW6", "AFVG18", "ARGH19"]
    got = {r["covariate"]: r for r in clinical.cox_regression(spark, sf001, genes=genes).collect()}
    m = clinical.clinical_expression_merge(spark, sf001).toPandas()
    X = np.array([[row.get(g, 0.0) for g in genes] for row in m["expression"]], dtype=float)
    X = np.column_stack([X, m["age_at_histological_diagnosis"].to_numpy(float)])
    mu, sd = X.mean(0), X.std(0, ddof=1)
    beta, se = efron_fit(m["survival_duration"].to_numpy(float), m["survival_status"].to_numpy() == 1, (X - mu) / sd)
    for i, c in enumerate(genes + ["age_at_histological_diagnosis"]):
        assert got[c]["coef"] == pytest.approx(beta[i] / sd[i], rel=1e-6, abs=1e-9)
        assert got[c]["se"] == pytest.approx(se[i] / sd[i], rel=1e-6)
        z = beta[i] / se[i]
        assert got[c]["p"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-5, abs=1e-12)


def test_constant_covariate_is_an_error(spark, sf001):
    # A made-up gene absent from the matrix is 0 for every case, hence constant.
    with pytest.raises(ValueError):
        clinical.cox_regression(spark, sf001, genes=["NO_SUCH_GENE_FOR_TEST"]).collect()


def test_running_totals_match_pandas(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 300), "t": rng.permutation(300) * 0.37, "v": rng.integers(0, 5, 300)})
    df = spark.createDataFrame(pdf)
    got = running_totals(df, ["g"], "t", ["v"], bin_width=7.0).toPandas().sort_values(["g", "t"])
    exp = pdf.sort_values(["g", "t"]).groupby("g")["v"].cumsum()
    assert got["cum_v"].tolist() == exp.tolist()
    suf = running_totals(df, ["g"], "t", ["v"], bin_width=7.0, suffix=True).toPandas().sort_values(["g", "t"])
    rev = pdf.sort_values(["g", "t"], ascending=[True, False])
    rev = rev.assign(exp=rev.groupby("g")["v"].cumsum()).sort_values(["g", "t"])
    assert suf["cum_v"].tolist() == rev["exp"].tolist()


def test_binned_lag_matches_plain_lag(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from cohort_spark.operators.cumulative import binned_lag

    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"k": rng.integers(0, 4, 400), "t": rng.permutation(400), "v": [f"s{i}" for i in rng.integers(0, 9, 400)]})
    df = spark.createDataFrame(pdf)
    got = binned_lag(df, ["k"], ["t"], "v", F.floor(F.col("t") / 37), "prev").select("k", "t", "prev")
    exp = df.select("k", "t", F.lag("v").over(Window.partitionBy("k").orderBy("t")).alias("prev"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, exp.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_scan_matches_the_log_rank_formula(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = clinical.gene_survival_scan(spark, path)
    assert_same(got.drop("p_value", "q_value"), duck(path), clinical.GENE_LOG_RANK_SQL)
    rows = sorted((r for r in got.collect() if r["chi_square"] is not None), key=lambda r: r["p_value"])
    assert rows
    lowest = 1.0
    for rank in range(len(rows), 0, -1):
        r = rows[rank - 1]
        assert r["p_value"] == pytest.approx(math.erfc(math.sqrt(r["chi_square"] / 2)))
        lowest = min(lowest, r["p_value"] * len(rows) / rank)
        assert r["q_value"] == pytest.approx(lowest)


def test_a_fit_that_does_not_converge_is_an_error(spark):
    # Made-up cases.
    rows = [(float(t), t % 3 > 0, float(t * t % 7)) for t in range(1, 30)]
    with pytest.raises(ArithmeticError):
        cox_efron(spark.createDataFrame(rows, "t double, e boolean, x double"), ["x"], "t", "e", max_iter=1)
