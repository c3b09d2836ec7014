"""Constant columns stay constant however many partitions their statistics are merged from."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlife.operators import cleaning as C
from fleetlife.operators import evaluation as E
from fleetlife.operators import gram
from fleetlife.operators import profiling as P


@pytest.fixture(scope="module")
def flat(spark):
    columns = [F.lit("x").alias("g"), F.lit(0.03).alias("sensor_1"), F.lit(0.06).alias("sensor_2"), F.rand(1).alias("sensor_3"), F.rand(2).alias("y")]
    return spark.range(20_631).repartition(7).select(*columns).cache()


def test_constants_correlate_with_nothing(flat):
    found = P.pair_correlations(flat, ["g"], ["sensor_1", "sensor_2", "sensor_3", "y"]).collect()
    assert len(found) == 6 and all(row.n_pairs == 20_631 for row in found)
    assert [(row.col_a, row.col_b) for row in found if row.r is not None] == [("sensor_3", "y")]


@pytest.mark.parametrize("error,expected", [(0.0, 1.0), (0.5, 0.0)])
def test_r_squared_of_a_constant_label(flat, error, expected):
    scored = flat.select("g", F.col("sensor_1").alias("actual"), F.lit(error).alias("error"))
    assert E.metrics(scored, ["g"]).head().r2 == expected


def test_cleaning_names_constants(flat):
    report = {row.column_name: row.reason for row in C.clean_report(flat, ["g"], ["sensor_1", "sensor_2", "sensor_3"]).collect()}
    assert report == {"sensor_1": "constant", "sensor_2": "constant"}


def test_moments_match_numpy_on_rows_that_have_both(spark):
    draw = np.random.default_rng(5)
    values = draw.normal(size=(500, 4)) * [1, 1e-3, 50, 1] + [0, 1e4, -7, 3]
    values[draw.random(values.shape) < 0.2] = np.nan
    values[3, 0] = np.inf
    values[:, 3] = np.where(np.isfinite(values[:, 2]), 0.03, values[:, 3])  # constant wherever column c is present
    rows = [(None if at % 2 else "odd", *map(float, row)) for at, row in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, a double, b double, c double, d double").repartition(5)
    found = gram.pair_moments(df, ["g"], ["a", "b", "c", "d"]).collect()
    assert len(found) == 20
    for row in found:
        part = values[1::2] if row.g is None else values[::2]
        both = part[np.isfinite(part[:, row.a]) & np.isfinite(part[:, row.b])]
        x, y = both[:, row.a], both[:, row.b]
        assert (row.n_rows, row.n) == (250, len(both))
        assert (row.min_a, row.max_a, row.min_b, row.max_b) == (x.min(), x.max(), y.min(), y.max())
        spread = (x.min() < x.max()) and (y.min() < y.max())
        assert np.isclose(row.squares_a, ((x - x.mean()) ** 2).sum() if x.min() < x.max() else 0, rtol=1e-9)
        assert np.isclose(row.products, ((x - x.mean()) * (y - y.mean())).sum() if spread else 0, rtol=1e-6, atol=1e-9)
