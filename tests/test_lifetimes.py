"""Weibull lifetimes: the fitted model is the most likely one."""

import math

from fleetlife.operators.lifetimes import weibull_fits


def likelihood(engines, shape, scale):
    return sum((math.log(shape / scale) + (shape - 1) * math.log(age / scale) if failed else 0) - (age / scale) ** shape for age, failed in engines)


def test_no_nearby_model_is_more_likely(spark):
    engines = {
        "mixed": [(120, True), (180, True), (180, True), (260, False), (90, False), (310, True)],
        "close": [(1000, True), (1001, True), (1000, True)],
        "one age": [(50, True), (50, True), (20, False)],
        "one age, older engine": [(50, True), (50, True), (70, False)],
        "none failed": [(50, False), (60, False)],
    }
    rows = [(name, age, failed) for name, ages in engines.items() for age, failed in ages]
    fits = {r.dataset: (r.shape, r.scale) for r in weibull_fits(spark.createDataFrame(rows, "dataset string, age int, failed boolean")).collect()}
    assert set(fits) == {"mixed", "close", "one age, older engine"}
    for name, (shape, scale) in fits.items():
        best = likelihood(engines[name], shape, scale)
        for a, b in [(1.001, 1), (0.999, 1), (1, 1.0001), (1, 0.9999), (1.001, 1.0001), (0.999, 0.9999)]:
            assert likelihood(engines[name], shape * a, scale * b) < best
