"""Rolling features over stored blocks against pandas, for series shorter and longer than a block."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fleetlife.operators import rolling
from fleetlife.operators.rolling import rolling_features
from fleetlife.operators.series import SeriesSpec
from test_series import brute_force


@pytest.mark.parametrize("block_cycles", [4, 64])
def test_rolling_features_match_pandas(spark, block_cycles):
    draw = np.random.default_rng(8)
    frames = []
    for engine, size in enumerate([1, 2, 7, 40, 90]):
        cycles = np.sort(draw.choice(np.arange(1, 2 * size + 1), size, replace=False))  # some cycles are missing
        frame = pd.DataFrame({"dataset": "A", "split": "train", "engine_id": engine, "time_cycles": cycles})
        frame["x"] = np.where(draw.random(size) < 0.2, np.nan, draw.normal(1e4, 1, size))
        frame["y"] = np.where(np.arange(size) > 20, 0.03, draw.normal(0, 1, size))
        frames.append(frame)
    rows = pd.concat(frames)
    df = spark.createDataFrame(rows.astype({"time_cycles": "int32"})).repartition(4)
    windows = (1, 3, 5, 10, 20)
    got = rolling_features(df, ["x", "y"], windows, 10, SeriesSpec(block_cycles=block_cycles)).toPandas()
    got = got.sort_values(["engine_id", "time_cycles"], ignore_index=True)
    assert len(got) == len(rows)
    for sensor in ("x", "y"):
        series = rows.groupby("engine_id")[sensor]
        for window in windows:
            frame = series.rolling(window, min_periods=1)
            std = frame.apply(lambda part: part.dropna().std() if part.notna().sum() > 1 else 0.0)
            for name, want in (("mean", frame.mean()), ("std", std), ("min", frame.min()), ("max", frame.max())):
                assert np.allclose(got[f"{sensor}_rolling_{name}_{window}"], want, rtol=1e-9, atol=1e-9, equal_nan=True), (sensor, name, window)

        def slope(part):
            there = part.notna().to_numpy()
            return np.polyfit(np.flatnonzero(there), part[there] - part.mean(), 1)[0] if there.sum() > 1 else 0.0

        want = series.rolling(10, min_periods=0).apply(slope)
        assert np.allclose(got[f"{sensor}_slope_10"], want, atol=1e-8)
    constant = got[(got.engine_id == 4) & (got.index >= len(got) - 40)]
    assert (constant.y_rolling_std_20 == 0).all() and (constant.y_slope_10 == 0).all()


@pytest.mark.parametrize("wanted", [rolling.Wanted(("x", "y"), (5, 10, 20)), rolling.Wanted(("x", "y"), trend=10)])
def test_many_blocks_are_evaluated_in_bounded_portions(wanted):
    sizes = np.full(1000, 400)
    entries = pa.StructArray.from_arrays([pa.array(np.arange(sizes.sum()))], ["cycle"])
    rows = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), entries)
    parts = list(rolling._portions(pa.RecordBatch.from_arrays([rows], ["rows"]), wanted))
    held = [part.column("rows").flatten().field("cycle").to_numpy() for part in parts]
    assert np.array_equal(np.concatenate(held), np.arange(sizes.sum()))
    assert max(map(len, held)) * 24 <= rolling.CELLS + 400 * 24


@pytest.mark.parametrize("block_cycles", [1, 7, 4096])
def test_lags_changes_and_averages_cross_blocks(spark, block_cycles):
    draw = np.random.default_rng(3)
    frames = []
    for engine, (size, missing) in enumerate([(1, 0), (2, 0.5), (5, 0.3), (60, 0.3), (50, 0.9), (20, 1)]):
        cycles = np.sort(draw.choice(np.arange(1, 3 * size + 1), size, replace=False))
        frames.append(pd.DataFrame({"engine_id": engine, "time_cycles": cycles, "x": np.where(draw.random(size) < missing, np.nan, draw.normal(0, 1, size))}))
    rows = pd.concat(frames)
    df = spark.createDataFrame(rows.astype({"time_cycles": "int32"}))
    got = rolling_features(df, ["x"], (5,), 10, SeriesSpec(("engine_id",), block_cycles=block_cycles), lags=(1, 15), diff=True, spans=(3, 20))
    got = got.toPandas().sort_values(["engine_id", "time_cycles"])
    want = brute_force(rows, (5,), (1, 15), 10, (3, 20))
    for name in want:
        assert np.allclose(got[name].astype(float), want[name].astype(float), atol=1e-7, equal_nan=True), name
