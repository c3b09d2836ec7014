"""Per-unit time-series features: trailing statistics, lags, trends and EWMA.

Frames count readings, not cycles, and never cross units.  NaN and infinity count
as missing, so every feature reads sensors through :func:`finite`.  All features
are evaluated through :mod:`fleetlife.operators.series`, which keeps long units
split into bounded blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fleetlife.functions.columns import finite
from fleetlife.operators import series as S
from fleetlife.operators.series import POS, SeriesSpec

DEFAULT_WINDOWS = (5, 10, 20)
DEFAULT_LAGS = (1, 3, 5)
DEFAULT_SPANS = (5, 10, 20)
TREND_WINDOW = 10


def frame(w: WindowSpec, size: int) -> WindowSpec:
    """The current reading and up to ``size - 1`` readings before it."""
    return w.rowsBetween(-(size - 1), 0)


def rolling_columns(sensors: Sequence[str], windows: Sequence[int]):
    """Builder of trailing mean, sample std (0 for one value), min and max per sensor and window."""

    def build(w: WindowSpec) -> list[Column]:
        out = []
        for size in windows:
            fw = frame(w, size)
            for s in sensors:
                n = F.count(s).over(fw)
                out += [
                    F.avg(s).over(fw).alias(f"{s}_rolling_mean_{size}"),
                    F.when(n == 1, F.lit(0.0)).otherwise(F.stddev_samp(s).over(fw)).alias(f"{s}_rolling_std_{size}"),
                    F.min(s).over(fw).alias(f"{s}_rolling_min_{size}"),
                    F.max(s).over(fw).alias(f"{s}_rolling_max_{size}"),
                ]
        return out

    return build


def diff_columns(sensors: Sequence[str]):
    """Builder of first differences: 0 on a unit's first reading, NULL if either value is NULL."""

    def build(w: WindowSpec) -> list[Column]:
        return [
            F.when(F.col(POS) == 1, F.when(F.col(s).isNotNull(), F.lit(0.0)))
            .otherwise(F.col(s) - F.lag(s, 1).over(w))
            .alias(f"{s}_diff")
            for s in sensors
        ]

    return build


def slope_columns(sensors: Sequence[str], window: int = TREND_WINDOW):
    """Builder of least-squares slopes against reading position over the trailing frame.

    Readings with a NULL value are left out of the fit; fewer than two points or a
    constant frame give 0.
    """

    def build(w: WindowSpec) -> list[Column]:
        fw = frame(w, window)
        return [
            F.coalesce(F.regr_slope(F.col(s), F.col(POS).cast("double")).over(fw), F.lit(0.0)).alias(f"{s}_slope_{window}")
            for s in sensors
        ]

    return build


def lag_columns(sensors: Sequence[str], lags: Sequence[int]):
    """Builder of filled lags: the last valid value at least ``k`` readings back,
    else the unit's first valid value (when some reading is ``k`` or more after it).

    Needs the running-last-valid columns ``_lv_{s}`` and the unit's first valid
    position and value ``_q1_{s}``, ``_v1_{s}`` (see :func:`with_lag_inputs`).
    """

    def build(w: WindowSpec) -> list[Column]:
        out = []
        for k in lags:
            for s in sensors:
                backfill = F.when(F.col(f"_q1_{s}") + F.lit(k) <= F.col(S.N_UNIT), F.col(f"_v1_{s}"))
                out.append(F.coalesce(F.lag(f"_lv_{s}", k).over(w), backfill).alias(f"{s}_lag_{k}"))
        return out

    return build


def combine(*builders):
    def build(w: WindowSpec) -> list[Column]:
        out = []
        for b in builders:
            out += b(w)
        return out

    return build


def finite_readings(readings: DataFrame, sensors: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Keys, ``keep`` columns and sensors with NaN and infinity turned into NULL."""
    base = [c for c in readings.columns if c not in sensors and (c in keep or c in ("dataset", "split", "engine_id", "time_cycles"))]
    return readings.select(*base, *[finite(s).alias(s) for s in sensors])


def with_lag_inputs(pf: DataFrame, sensors: Sequence[str], spec: SeriesSpec) -> DataFrame:
    """Add running last valid values and each unit's first valid value to a layout.

    ``pf`` must come from :func:`series.layout` with ``carry=sensors``.
    """
    firsts = S.first_valid(pf, sensors, spec)
    out = pf.select("*", *[S.last_valid(s, spec).alias(f"_lv_{s}") for s in sensors])
    return out.join(firsts, on=spec.keys(), how="left")


def lookback_of(windows: Sequence[int] = (), lags: Sequence[int] = (), trend: int | None = None, diff: bool = False) -> int:
    sizes = [w - 1 for w in windows] + list(lags) + ([trend - 1] if trend else []) + ([1] if diff else [])
    return max(sizes, default=0)


def long_format(df: DataFrame, keys: Sequence[str], entries: list[tuple[dict, dict]]) -> DataFrame:
    """Unpivot wide feature columns: each entry is (literal labels, {output: column name})."""
    structs = []
    for labels, values in entries:
        fields = [F.lit(v).alias(k) for k, v in labels.items()] + [F.col(c).alias(k) for k, c in values.items()]
        structs.append(F.struct(*fields))
    return df.select(*keys, F.inline(F.array(*structs)))
