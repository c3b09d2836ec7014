"""Cox weights are the best point of a likelihood written out subject by subject."""

import math
import random

import numpy as np
import pytest

from fleetlife.operators.hazards import fit_cox
from fleetlife.plans.hazards import cox_hazards
from fleetlife.schema import TRENDING_SENSORS


def log_likelihood(subjects, weights, penalty=1.0):
    score = lambda s: sum(w * x for w, x in zip(weights, s[3:]))
    total = -penalty / 2 * sum(w * w for w in weights)
    for age in {s[1] for s in subjects if s[2]}:
        at_risk = sum(math.exp(score(s)) for s in subjects if s[1] >= age)
        failing = [s for s in subjects if s[2] and s[1] == age]
        tied = sum(math.exp(score(s)) for s in failing)
        total += sum(score(s) - math.log(at_risk - k / len(failing) * tied) for k, s in enumerate(failing))
    return total


def test_no_other_weights_are_more_likely(spark):
    draw = random.Random(5)
    subjects = []
    for group in "ab":
        for _ in range(60):
            x, y = draw.gauss(0, 1), draw.gauss(0, 1)
            # Few distinct ages, so that many failures are tied.
            subjects.append((group, 20 + int(8 * draw.expovariate(math.exp(x - 0.5 * y))), draw.random() < 0.7, x, y))
    subjects.append(("still running", 30, False, 1.0, 1.0))
    weights, baseline = fit_cox(spark.createDataFrame(subjects, "g string, age long, failed boolean, x double, y double"), "g", ["x", "y"])
    assert set(weights) == {"a", "b"}
    for group, found in weights.items():
        own = [s for s in subjects if s[0] == group]
        best = log_likelihood(own, found)
        for angle in np.linspace(0, 2 * math.pi, 12):
            for size in (1e-3, 0.1, 2.0):
                assert log_likelihood(own, found + size * np.array([math.cos(angle), math.sin(angle)])) < best
        hazards = {r.age: r.hazard for r in baseline.where(f"g = '{group}'").collect()}
        assert set(hazards) == {s[1] for s in own if s[2]} and min(hazards.values()) > 0
        # Expected failures under the model add up to the observed ones.
        expected = sum(math.exp(found @ s[3:]) * sum(h for age, h in hazards.items() if age <= s[1]) for s in own)
        assert expected == pytest.approx(sum(s[2] for s in own), rel=0.2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_data_set_with_failures_has_all_weights(spark, data_dir, folder):
    rows = cox_hazards(spark, f"{data_dir}/{folder}").collect()
    assert {(r.dataset, r.sensor) for r in rows} == {(d, s) for d in {r.dataset for r in rows} for s in TRENDING_SENSORS}
    assert rows and all(0 < r.n_failures <= r.n_engines and math.isclose(r.hazard_ratio, math.exp(r.weight)) for r in rows)
