"""Block-split series evaluation equals a plain whole-unit evaluation."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from fleetlife.operators import features as FT
from fleetlife.operators import series as S
from fleetlife.operators.series import SeriesSpec

UNIT = ("engine_id",)


def small_case(spark):
    # made-up series for the test: unit 1 trends, unit 2 is constant and shorter than the lag, unit 3 has one row
    rows = [(1, 1, 10.0), (1, 2, 12.0), (1, 3, 11.0), (1, 4, 15.0), (1, 5, 20.0), (2, 1, 7.0), (2, 2, 7.0), (3, 1, 100.0)]
    return spark.createDataFrame(rows, "engine_id long, time_cycles int, x double")


def features_of(df, spec, windows=(3,), lags=(3,), trend=3, spans=(3,)):
    pf = S.layout(df, spec, carry=["x"])
    pf = FT.with_lag_inputs(pf, ["x"], spec)
    build = FT.combine(
        FT.rolling_columns(["x"], windows), FT.lag_columns(["x"], lags), FT.diff_columns(["x"]), FT.slope_columns(["x"], trend)
    )
    lb = FT.lookback_of(windows, lags, trend, diff=True)
    out = S.trailing(pf, build, lb, keep=[*UNIT, "time_cycles", "x", S.POS], spec=spec)
    ew = S.ewma(S.layout(df, spec), ["x"], spans, keep=["time_cycles"], spec=spec)
    ew = ew.select(*UNIT, "time_cycles", *[f"x_ewma_{s}" for s in spans])
    return out.join(ew, [*UNIT, "time_cycles"]).orderBy(*UNIT, "time_cycles").toPandas()


@pytest.mark.parametrize("block", [4096, 2, 1])
def test_small_case_matches_worked_values(spark, block):
    got = features_of(small_case(spark), SeriesSpec(unit=UNIT, block_cycles=block))
    expect = {
        "x_rolling_mean_3": [10, 11, 11, 12.666667, 15.333333, 7, 7, 100],
        "x_rolling_std_3": [0, 1.414214, 1, 2.081666, 4.509250, 0, 0, 0],
        "x_rolling_min_3": [10, 10, 10, 11, 11, 7, 7, 100],
        "x_rolling_max_3": [10, 12, 12, 15, 20, 7, 7, 100],
        "x_lag_3": [10, 10, 10, 10, 12, None, None, None],
        "x_diff": [0, 2, -1, 4, 5, 0, 0, 0],
        "x_slope_3": [0, 2, 0.5, 1.5, 4.5, 0, 0, 0],
        "x_ewma_3": [10, 11, 11, 13, 16.5, 7, 7, 100],
        "_pos": [1, 2, 3, 4, 5, 1, 2, 1],
    }
    for col, values in expect.items():
        for g, e in zip(got[col].tolist(), values):
            if e is None:
                assert g is None or (isinstance(g, float) and math.isnan(g)), (col, got[col].tolist())
            else:
                assert g == pytest.approx(e, abs=1e-6), (col, got[col].tolist())


def brute_force(pdf, windows, lags, trend, spans):
    out = []
    for unit, g in pdf.sort_values(["engine_id", "time_cycles"]).groupby("engine_id"):
        x = g["x"].to_numpy(dtype=float)
        n = len(x)
        rec = {"engine_id": g["engine_id"].to_numpy(), "time_cycles": g["time_cycles"].to_numpy()}
        for w in windows:
            means, stds, mins, maxs = [], [], [], []
            for i in range(n):
                v = x[max(0, i - w + 1) : i + 1]
                v = v[~np.isnan(v)]
                means.append(v.mean() if len(v) else np.nan)
                stds.append(0.0 if len(v) == 1 else (v.std(ddof=1) if len(v) else np.nan))
                mins.append(v.min() if len(v) else np.nan)
                maxs.append(v.max() if len(v) else np.nan)
            rec[f"x_rolling_mean_{w}"], rec[f"x_rolling_std_{w}"] = means, stds
            rec[f"x_rolling_min_{w}"], rec[f"x_rolling_max_{w}"] = mins, maxs
        for k in lags:
            raw = pd.Series([x[i - k] if i - k >= 0 else np.nan for i in range(n)])
            rec[f"x_lag_{k}"] = raw.ffill().bfill().to_numpy()
        diffs = [(0.0 if not np.isnan(x[0]) else np.nan)] + [x[i] - x[i - 1] for i in range(1, n)]
        rec["x_diff"] = diffs
        slopes = []
        for i in range(n):
            lo = max(0, i - trend + 1)
            pos = np.arange(lo, i + 1, dtype=float) + 1
            v = x[lo : i + 1]
            m = ~np.isnan(v)
            if m.sum() < 2:
                slopes.append(0.0)
            else:
                slopes.append(float(np.polyfit(pos[m], v[m], 1)[0]))
        rec[f"x_slope_{trend}"] = slopes
        for s in spans:
            rec[f"x_ewma_{s}"] = pd.Series(x).ewm(span=s, adjust=False, ignore_na=False).mean().to_numpy()
        out.append(pd.DataFrame(rec))
    return pd.concat(out).sort_values(["engine_id", "time_cycles"]).reset_index(drop=True)


series_rows = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.integers(1, 40),
        st.one_of(st.none(), st.floats(-50, 50, allow_nan=False).map(lambda v: round(v, 2))),
    ),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=10, deadline=None, phases=(Phase.explicit, Phase.reuse, Phase.generate))
@given(rows=series_rows, block=st.sampled_from([1, 3, 7, 4096]))
def test_block_split_matches_brute_force(spark, rows, block):
    pdf = pd.DataFrame(rows, columns=["engine_id", "time_cycles", "x"])
    df = spark.createDataFrame([tuple(r) for r in rows], "engine_id long, time_cycles int, x double")
    got = features_of(df, SeriesSpec(unit=UNIT, block_cycles=block), windows=(2, 5), lags=(1, 3), trend=4, spans=(3,))
    want = brute_force(pdf, (2, 5), (1, 3), 4, (3,))
    for col in want.columns:
        if col in ("engine_id", "time_cycles"):
            assert got[col].tolist() == want[col].tolist()
            continue
        g = pd.to_numeric(got[col], errors="coerce").to_numpy(dtype=float)
        w = want[col].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(g), np.isnan(w)), (col, block, g, w)
        assert np.allclose(g[~np.isnan(g)], w[~np.isnan(w)], atol=1e-7, rtol=1e-7), (col, block, g, w)
