"""Cox proportional hazards models, one per group.

The partial likelihood needs sums over all subjects at risk at each age of failure.  Subjects
are added up per age in Spark; one task per group then works on one row per distinct age,
so its size depends on the range of ages and not on the number of subjects.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 100
TOLERANCE = 1e-9


def _sums_by_age(subjects: DataFrame, group: str, covariates: Sequence[str], weights: dict[str, np.ndarray]) -> DataFrame:
    """Per group and age: sums of risk, risk times covariates and their products, over all subjects and over those that failed."""
    rows = [(name, [float(w) for w in values]) for name, values in weights.items()]
    known = subjects.sparkSession.createDataFrame(rows, f"{group} string, _w array<double>")
    score = sum((F.col("_w")[i] * F.col(c) for i, c in enumerate(covariates)), F.lit(0.0))
    scored = subjects.join(F.broadcast(known), group).withColumn("_score", score).withColumn("_risk", F.exp("_score"))
    terms = [F.col("_risk"), *[F.col("_risk") * F.col(c) for c in covariates]]
    terms += [F.col("_risk") * F.col(a) * F.col(b) for i, a in enumerate(covariates) for b in covariates[i:]]
    sums = [F.sum(t).alias(f"all_{i}") for i, t in enumerate(terms)]
    sums += [F.sum(F.when(F.col("failed"), t).otherwise(0.0)).alias(f"failed_{i}") for i, t in enumerate(terms)]
    seen = [F.sum(F.when(F.col("failed"), F.col(c)).otherwise(0.0)).alias(f"seen_{i}") for i, c in enumerate(["_score", *covariates])]
    return scored.groupBy(group, "age").agg(F.count_if("failed").alias("failures"), *sums, *seen)


def _at_failures(ages: pd.DataFrame, size: int):
    """Sums at each age of failure over those still at risk (R) and those failing then (T), and Efron's sums over ties.

    With d failures at an age, the k-th of them (from 0) faces the risk R - k/d T.  The last
    result holds, per age, the sums over k of log risk, 1/risk, k/d/risk, 1/risk², k/d/risk² and (k/d)²/risk².
    """
    ages = ages.sort_values("age", ascending=False)
    at_risk = ages[[f"all_{i}" for i in range(size)]].cumsum().to_numpy()
    failed = (ages["failures"] > 0).to_numpy()
    at_risk, tied = at_risk[failed], ages.loc[failed, [f"failed_{i}" for i in range(size)]].to_numpy()
    ties = []
    for r, t, d in zip(at_risk[:, 0], tied[:, 0], ages.loc[failed, "failures"]):
        share = np.arange(d) / d
        risk = r - share * t
        ties.append([np.log(risk).sum(), (1 / risk).sum(), (share / risk).sum(), (risk**-2).sum(), (share / risk**2).sum(), (share**2 / risk**2).sum()])
    return ages[failed], at_risk, tied, np.array(ties)


def _matrices(products: np.ndarray, n: int) -> np.ndarray:
    full = np.zeros((len(products), n, n))
    upper = np.triu_indices(n)
    full[:, upper[0], upper[1]] = products
    full[:, upper[1], upper[0]] = products
    return full


def _slopes(ages: pd.DataFrame, n: int) -> np.ndarray:
    """Log partial likelihood, its gradient and its negated second derivatives, in one array."""
    with np.errstate(all="ignore"):
        failing, at_risk, tied, ties = _at_failures(ages, 1 + n + n * (n + 1) // 2)
        r1, t1 = at_risk[:, 1 : n + 1], tied[:, 1 : n + 1]
        r2, t2 = _matrices(at_risk[:, n + 1 :], n), _matrices(tied[:, n + 1 :], n)
        logs, a0, a1, b0, b1, b2 = ties.T
        value = failing["seen_0"].sum() - logs.sum()
        gradient = failing[[f"seen_{i + 1}" for i in range(n)]].to_numpy().sum(0) - (a0[:, None] * r1 - a1[:, None] * t1).sum(0)
        outer = lambda weight, x, y: np.einsum("i,ij,ik->jk", weight, x, y)
        curvature = np.einsum("i,ijk->jk", a0, r2) - np.einsum("i,ijk->jk", a1, t2)
        curvature -= outer(b0, r1, r1) - outer(b1, r1, t1) - outer(b1, t1, r1) + outer(b2, t1, t1)
    return np.concatenate([[value], gradient, curvature.ravel()])


def fit_cox(subjects: DataFrame, group: str, covariates: Sequence[str], penalty: float = 1.0) -> tuple[dict[str, np.ndarray], DataFrame]:
    """Weights per group, and the baseline hazard at each age of failure.

    ``subjects`` has ``group``, ``age``, ``failed`` and the covariates, without nulls.  Subjects
    that didn't fail are at risk up to and including their age.  The weights maximise the log
    partial likelihood, with Efron's treatment of ties, less ``penalty / 2`` times their
    squares; Newton's steps are halved until they improve it.  Groups without a failure have no weights.
    """
    n = len(covariates)
    groups = [row[0] for row in subjects.where("failed").select(group).distinct().collect()]
    best = {name: (-np.inf, np.zeros(n)) for name in groups}
    steps = {name: np.zeros(n) for name in groups}

    def slopes(ages: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({group: [ages[group].iloc[0]], "slopes": [_slopes(ages, n).tolist()]})

    for _ in range(MOST_STEPS):
        if not steps:
            break
        tried = {name: best[name][1] + step for name, step in steps.items()}
        sums = _sums_by_age(subjects, group, covariates, tried)
        for name, found in sums.groupBy(group).applyInPandas(slopes, f"{group} string, slopes array<double>").collect():
            found, weights = np.array(found), tried[name]
            value = found[0] - penalty / 2 * weights @ weights
            if np.isfinite(found).all() and value >= best[name][0] - 1e-12 * abs(value):
                best[name] = (value, weights)
                steps[name] = np.linalg.solve(found[n + 1 :].reshape(n, n) + penalty * np.eye(n), found[1 : n + 1] - penalty * weights)
            else:
                steps[name] = steps[name] / 2
            if np.abs(steps[name]).max() < TOLERANCE:
                del steps[name]
    if steps:
        raise RuntimeError(f"no stable weights after {MOST_STEPS} steps: {sorted(steps)}")

    def hazards(ages: pd.DataFrame) -> pd.DataFrame:
        failing, _, _, ties = _at_failures(ages, 1)
        return pd.DataFrame({group: failing[group], "age": failing["age"], "hazard": ties[:, 1]})

    weights = {name: found for name, (_, found) in best.items()}
    baseline = _sums_by_age(subjects, group, covariates, weights).groupBy(group).applyInPandas(hazards, f"{group} string, age long, hazard double")
    return weights, baseline
