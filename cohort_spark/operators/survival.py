"""Survival statistics: Kaplan-Meier curves and a penalised Cox model (Efron ties).

Kaplan-Meier: events are aggregated per (group, time); at-risk counts are suffix sums
and the survival product is a running sum of log factors, both computed with binned
running totals. Survival is forced to 0 once all remaining cases die at a time, where
the log factor is undefined.

Cox: rows are range-partitioned by time (ties stay together) and checkpointed. Each
Newton step makes two vectorised passes with ``mapInPandas``: per-partition totals of
w = exp(x.beta), x w and x x' w, then per-partition Efron sums whose risk sets add the
totals of all later partitions. Only p + p*p numbers per partition reach the driver,
which solves the p x p Newton step.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_spark.operators.cumulative import running_totals
from cohort_spark.session import ensure_checkpoint_dir


def kaplan_meier(df: DataFrame, group: str, time: str, event: str, bin_width: float = 1.0) -> DataFrame:
    """Curve rows (group, time, at_risk, events, censored, survival, ci_lower, ci_upper)."""
    per = df.groupBy(group, time).agg(
        F.count_if(F.col(event)).alias("events"),
        F.count_if(~F.col(event)).alias("censored"),
        F.count(F.lit(1)).alias("_r"),
    )
    per = running_totals(per, [group], time, ["_r"], bin_width, suffix=True, prefix="at_")
    per = per.withColumnRenamed("at__r", "at_risk")
    n, d = F.col("at_risk"), F.col("events")
    per = per.select(
        "*",
        F.when(d < n, F.log1p(-d / n)).otherwise(F.lit(0.0)).alias("_lf"),
        F.when(d >= n, 1).otherwise(0).alias("_dead"),
        F.when(d < n, d / (n * (n - d))).otherwise(F.lit(0.0)).alias("_gw"),
    )
    per = running_totals(per, [group], time, ["_lf", "_dead", "_gw"], bin_width)
    s = F.when(F.col("cum__dead") > 0, F.lit(0.0)).otherwise(F.exp("cum__lf"))
    per = per.withColumn("survival", s)
    s, g = F.col("survival"), F.col("cum__gw")
    sq = F.sqrt(g / F.pow(F.log(s), 2))
    lo = F.when(s == 1.0, 1.0).when(s > 0, F.pow(s, F.exp(1.96 * sq)))
    hi = F.when(s == 1.0, 1.0).when(s > 0, F.pow(s, F.exp(-1.96 * sq)))
    curve = per.select(group, F.col(time).cast("double").alias("time"), "at_risk", "events", "censored", "survival",
                       lo.alias("ci_lower"), hi.alias("ci_upper"))
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("at_risk"))
    zero = sizes.select(group, F.lit(0.0).alias("time"), "at_risk", F.lit(0).cast("long").alias("events"),
                        F.lit(0).cast("long").alias("censored"), F.lit(1.0).alias("survival"),
                        F.lit(1.0).alias("ci_lower"), F.lit(1.0).alias("ci_upper"))
    # Cases that end at time 0 count in the later rows; the first row states the whole group.
    return curve.where(F.col("time") != 0.0).unionByName(zero)


def _partition_totals(z: DataFrame, p: int, beta: np.ndarray) -> dict[int, np.ndarray]:
    """Per partition: sums of w, x w and x x' w (1 + p + p*p numbers)."""
    b = beta.copy()

    def f(it):
        pid = TaskContext.get().partitionId()
        tot = np.zeros(1 + p + p * p)
        for pdf in it:
            x = np.asarray(pdf["x"].tolist(), dtype=float).reshape(len(pdf), p)
            w = np.exp(x @ b)
            tot[0] += w.sum()
            tot[1:1 + p] += x.T @ w
            tot[1 + p:] += ((x.T * w) @ x).ravel()
        yield pd.DataFrame({"pid": [pid], "tot": [tot.tolist()]})

    rows = z.mapInPandas(f, "pid int, tot array<double>").collect()
    return {r["pid"]: np.array(r["tot"]) for r in rows}


def _partition_efron(z: DataFrame, p: int, beta: np.ndarray, later: dict[int, np.ndarray]):
    """Gradient, information matrix and log-likelihood, summed over partitions.

    Rows are range-partitioned by time, so every tie lies in one partition; the risk set
    of a time is the in-partition suffix plus the totals of all later partitions.
    """
    b = beta.copy()

    def f(it):
        pid = TaskContext.get().partitionId()
        frames = [pdf for pdf in it if len(pdf)]
        g = np.zeros(p)
        info = np.zeros((p, p))
        ll = 0.0
        if frames:
            pdf = pd.concat(frames, ignore_index=True)
            t = pdf["t"].to_numpy(float)
            e = pdf["e"].to_numpy(bool)
            x = np.asarray(pdf["x"].tolist(), dtype=float).reshape(len(pdf), p)
            order = np.argsort(t, kind="stable")
            t, e, x = t[order], e[order], x[order]
            w = np.exp(x @ b)
            xw = x * w[:, None]
            xxw = np.einsum("ni,nj->nij", x, xw)
            starts = np.flatnonzero(np.r_[True, t[1:] != t[:-1]])
            a0 = np.add.reduceat(w, starts)
            a1 = np.add.reduceat(xw, starts, axis=0)
            a2 = np.add.reduceat(xxw, starts, axis=0)
            de = e.astype(float)
            d0 = np.add.reduceat(w * de, starts)
            d1 = np.add.reduceat(xw * de[:, None], starts, axis=0)
            d2 = np.add.reduceat(xxw * de[:, None, None], starts, axis=0)
            nd = np.add.reduceat(e.astype(int), starts)
            xd = np.add.reduceat(x * de[:, None], starts, axis=0)
            off = later.get(pid, np.zeros(1 + p + p * p))
            r0 = np.cumsum(a0[::-1])[::-1] + off[0]
            r1 = np.cumsum(a1[::-1], axis=0)[::-1] + off[1:1 + p]
            r2 = np.cumsum(a2[::-1], axis=0)[::-1] + off[1 + p:].reshape(p, p)
            for k in np.flatnonzero(nd > 0):
                n_k = nd[k]
                frac = np.arange(n_k) / n_k
                s0 = r0[k] - frac * d0[k]
                s1 = r1[k][None, :] - frac[:, None] * d1[k][None, :]
                s2 = r2[k][None] - frac[:, None, None] * d2[k][None]
                g += xd[k] - (s1 / s0[:, None]).sum(0)
                info += (s2 / s0[:, None, None]).sum(0) - np.einsum("li,lj->ij", s1, s1 / (s0 ** 2)[:, None])
                ll += float(xd[k] @ b) - float(np.log(s0).sum())
        yield pd.DataFrame({"g": [g.tolist()], "h": [info.ravel().tolist()], "ll": [ll]})

    rows = z.mapInPandas(f, "g array<double>, h array<double>, ll double").collect()
    g = np.sum([np.array(r["g"]) for r in rows], axis=0)
    info = np.sum([np.array(r["h"]) for r in rows], axis=0).reshape(p, p)
    return g, info, float(sum(r["ll"] for r in rows))


def _cox_step(z: DataFrame, p: int, beta: np.ndarray):
    totals = _partition_totals(z, p, beta)
    pids = sorted(totals)
    later, acc = {}, np.zeros(1 + p + p * p)
    for pid in reversed(pids):
        later[pid] = acc.copy()
        acc = acc + totals[pid]
    return _partition_efron(z, p, beta, later)


def cox_efron(rows: DataFrame, covs: list[str], duration: str, event: str, penalizer: float = 0.01,
              max_iter: int = 50, tol: float = 1e-9) -> list[dict]:
    """Fit a ridge-penalised Cox model on standardised covariates; returns one dict per
    covariate with coef, exp_coef, se, z and p on the original scale.

    A fit that does not converge is an error. Rows are range-partitioned by duration and checkpointed once; each Newton step runs
    two passes over them (partition totals, then per-partition Efron sums).
    """
    stats = rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(covs)],
                     *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(covs)]).collect()[0]
    means = np.array([stats[f"m{i}"] for i in range(len(covs))], dtype=float)
    sds = np.array([stats[f"s{i}"] if stats[f"s{i}"] is not None else 0.0 for i in range(len(covs))], dtype=float)
    if np.any(~np.isfinite(sds)) or np.any(sds == 0):
        bad = [c for c, s in zip(covs, sds) if not np.isfinite(s) or s == 0]
        raise ValueError(f"constant covariates cannot be standardised: {bad}")
    p = len(covs)
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    z = rows.select(
        F.col(duration).cast("double").alias("t"),
        F.coalesce(F.col(event).cast("boolean"), F.lit(False)).alias("e"),
        F.array(*[((F.col(c) - F.lit(float(m))) / F.lit(float(s))) for c, m, s in zip(covs, means, sds)]).alias("x"),
    ).repartitionByRange(n_parts, "t").checkpoint()
    beta = np.zeros(p)
    for _ in range(max_iter):
        g, info, _ll = _cox_step(z, p, beta)
        g = g - penalizer * beta
        info = info + penalizer * np.eye(p)
        step = np.linalg.solve(info, g)
        beta = beta + step
        if np.max(np.abs(step)) < tol:
            break
    else:
        raise ArithmeticError(f"the Cox fit did not converge in {max_iter} steps; drop covariates or raise the penalizer")
    g, info, _ll = _cox_step(z, p, beta)
    info = info + penalizer * np.eye(p)
    se_std = np.sqrt(np.diag(np.linalg.inv(info)))
    out = []
    for c, b, se, s in zip(covs, beta, se_std, sds):
        coef, se_o = b / s, se / s
        zval = coef / se_o
        out.append({"covariate": c, "coef": float(coef), "exp_coef": float(math.exp(coef)), "se": float(se_o),
                    "z": float(zval), "p": float(math.erfc(abs(zval) / math.sqrt(2)))})
    return out
