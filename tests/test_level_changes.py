"""Cuts of series that spread over several blocks equal those found by trying every cut."""

import random

import numpy as np
import pytest

from fleetlife.operators.level_changes import best_cuts


def brute_force(rows):
    rows = sorted((r for r in rows if r[2] is not None or r[3] is not None), key=lambda r: r[1])
    spread = lambda part: sum(np.var(v) * len(v) for i in (2, 3) if len(set(v := [r[i] for r in part if r[i] is not None])) > 1)
    total = spread(rows)
    if len(rows) < 2 or total == 0:
        return len(rows), None, None
    remaining, cut = min((round((spread(rows[:k]) + spread(rows[k:])) / total, 12), rows[k][1]) for k in range(1, len(rows)))
    return len(rows), cut, 1 - remaining


def test_cuts_across_blocks(spark):
    draw = random.Random(3)
    value = lambda level: None if draw.random() < 0.1 else 1000 + level + draw.gauss(0, 1)
    series = {"long": [("long", i, value(i > 41), value(-2 * (i > 41))) for i in range(1, 70)]}
    series["gap"] = [("gap", i, value(i > 30), None) for i in (*range(1, 9), *range(30, 50))]
    series["tied"] = [("tied", i, float(i == 5), None) for i in range(4, 7)]
    series["same"] = [("same", i, 0.03, 0.06) for i in range(1, 30)]
    series["single"] = [("single", 7, 1.0, 2.0)]
    series["empty"] = [("empty", i, None, None) for i in range(3)]
    rows = spark.createDataFrame([r for part in series.values() for r in part], "s string, t int, x double, y double").repartition(7)
    for row in best_cuts(rows, ["s"], "t", ["x", "y"], block=8).collect():
        n, cut, explained = brute_force(series[row.s])
        assert (row.n_rows, row.cut, row.last) == (n, cut, series[row.s][-1][1]), row
        assert row.explained == (explained if explained is None else pytest.approx(explained, abs=1e-9))
