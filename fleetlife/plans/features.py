"""Feature jobs: trailing statistics, lags, differences, slopes and EWMA per unit.

Each job reads the readings of both splits, where NaN and infinity count as missing,
packs units into bounded blocks and evaluates its features with
:mod:`fleetlife.operators.rolling`; results are long tables (one row per reading
and sensor, and window, lag or span).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.operators import features as FT
from fleetlife.operators.rolling import rolling_features
from fleetlife.plans.common import READINGS_CTE, SPEC, unit_readings, with_ctes
from fleetlife.schema import CYCLE, TRENDING_SENSORS, UNIT

READING = [*UNIT, CYCLE]
SENSORS = TRENDING_SENSORS


def rolling_sensor_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing mean, sample std, min and max per trending sensor over 5, 10 and 20 readings."""
    windows = FT.DEFAULT_WINDOWS
    wide = rolling_features(unit_readings(spark, tables, SENSORS), SENSORS, windows, spec=SPEC)
    entries = [
        (
            {"sensor": s, "window": w},
            {m: f"{s}_rolling_{m}_{w}" for m in ("mean", "std", "min", "max")},
        )
        for s in SENSORS
        for w in windows
    ]
    return FT.long_format(wide, READING, entries)


def lag_features(spark: SparkSession, tables: str) -> DataFrame:
    """Each sensor 1, 3 and 5 readings earlier, filled forward then backward within the unit."""
    lags = FT.DEFAULT_LAGS
    wide = rolling_features(unit_readings(spark, tables, SENSORS), SENSORS, spec=SPEC, lags=lags)
    entries = [({"sensor": s, "lag": k}, {"lag_value": f"{s}_lag_{k}"}) for s in SENSORS for k in lags]
    return FT.long_format(wide, READING, entries)


def lag_delta(spark: SparkSession, tables: str) -> DataFrame:
    """Change of each sensor over 5 and 15 readings: value minus its filled lag."""
    ks = (5, 15)
    wide = rolling_features(unit_readings(spark, tables, SENSORS), SENSORS, spec=SPEC, lags=ks, keep=SENSORS)
    entries = [({"sensor": s, "k": k}, {"delta": f"_d_{s}_{k}"}) for s in SENSORS for k in ks]
    wide = wide.select(*READING, *[(F.col(s) - F.col(f"{s}_lag_{k}")).alias(f"_d_{s}_{k}") for s in SENSORS for k in ks])
    return FT.long_format(wide, READING, entries)


def first_difference(spark: SparkSession, tables: str) -> DataFrame:
    """Change of each sensor from the previous reading of the unit; 0 on the first reading."""
    wide = rolling_features(unit_readings(spark, tables, SENSORS), SENSORS, spec=SPEC, diff=True)
    return FT.long_format(wide, READING, [({"sensor": s}, {"diff": f"{s}_diff"}) for s in SENSORS])


def rolling_slope(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares slope of each sensor against reading position over the last 10 readings."""
    wide = rolling_features(unit_readings(spark, tables, SENSORS), SENSORS, (), FT.TREND_WINDOW, SPEC)
    return FT.long_format(wide, READING, [({"sensor": s}, {"slope": f"{s}_slope_{FT.TREND_WINDOW}"}) for s in SENSORS])


def ewma_features(spark: SparkSession, tables: str) -> DataFrame:
    """Exponentially weighted moving averages (spans 5, 10, 20; no bias adjustment) per sensor."""
    spans = FT.DEFAULT_SPANS
    wide = rolling_features(unit_readings(spark, tables, SENSORS), SENSORS, spec=SPEC, spans=spans)
    entries = [({"sensor": s, "span": n}, {"ewma": f"{s}_ewma_{n}"}) for s in SENSORS for n in spans]
    return FT.long_format(wide, READING, entries)


# Cross-check SQL of the jobs above, for DuckDB over views named like the tables.

# One row per reading and sensor; null readings stay in the frames.
_GRID_CTE = f"""
grid AS (
  SELECT r.dataset, r.split, r.engine_id, r.time_cycles, s.sensor,
         CASE {" ".join(f"WHEN s.sensor = '{c}' THEN CASE WHEN isfinite(r.{c}) THEN r.{c} END" for c in SENSORS)} END AS x,
         row_number() OVER (PARTITION BY r.dataset, r.split, r.engine_id, s.sensor ORDER BY r.time_cycles) AS pos
  FROM readings r, (VALUES {", ".join(f"('{s}')" for s in SENSORS)}) s(sensor)
)"""

_UNIT_SENSOR = "PARTITION BY dataset, split, engine_id, sensor ORDER BY time_cycles"

ROLLING_STATS_SQL = with_ctes(
    READINGS_CTE,
    _GRID_CTE,
    body=f"""
SELECT dataset, split, engine_id, time_cycles, sensor, w AS "window",
       avg(x) OVER f AS mean,
       CASE WHEN count(x) OVER f = 1 THEN 0.0 ELSE stddev_samp(x) OVER f END AS std,
       min(x) OVER f AS min, max(x) OVER f AS max
FROM grid, (VALUES (5), (10), (20)) ws(w)
WINDOW f AS (PARTITION BY dataset, split, engine_id, sensor, w ORDER BY time_cycles ROWS BETWEEN w - 1 PRECEDING AND CURRENT ROW)""",
)

_FILLED_LAGS = """
filled AS (
  SELECT *, coalesce(last_value(raw IGNORE NULLS) OVER (PARTITION BY dataset, split, engine_id, sensor, k ORDER BY time_cycles
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     first_value(raw IGNORE NULLS) OVER (PARTITION BY dataset, split, engine_id, sensor, k ORDER BY time_cycles
                                                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS lag_value
  FROM (SELECT *, lag(x, k) OVER (PARTITION BY dataset, split, engine_id, sensor, k ORDER BY time_cycles) AS raw
        FROM grid, (VALUES {ks}) ks(k))
)"""

LAG_FEATURES_SQL = with_ctes(
    READINGS_CTE,
    _GRID_CTE,
    _FILLED_LAGS.format(ks="(1), (3), (5)"),
    body="SELECT dataset, split, engine_id, time_cycles, sensor, k AS lag, lag_value FROM filled",
)

LAG_DELTA_SQL = with_ctes(
    READINGS_CTE,
    _GRID_CTE,
    _FILLED_LAGS.format(ks="(5), (15)"),
    body="SELECT dataset, split, engine_id, time_cycles, sensor, k, x - lag_value AS delta FROM filled",
)

FIRST_DIFFERENCE_SQL = with_ctes(
    READINGS_CTE,
    _GRID_CTE,
    body=f"""
SELECT dataset, split, engine_id, time_cycles, sensor,
       CASE WHEN pos = 1 THEN CASE WHEN x IS NOT NULL THEN 0.0 END ELSE x - lag(x) OVER ({_UNIT_SENSOR}) END AS diff
FROM grid""",
)

ROLLING_SLOPE_SQL = with_ctes(
    READINGS_CTE,
    _GRID_CTE,
    body=f"""
SELECT dataset, split, engine_id, time_cycles, sensor,
       CASE WHEN count(x) OVER f < 2 THEN 0.0 ELSE coalesce(regr_slope(x, pos) OVER f, 0.0) END AS slope
FROM grid WINDOW f AS ({_UNIT_SENSOR} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)""",
)

EWMA_SQL = with_ctes(
    READINGS_CTE,
    _GRID_CTE.replace("grid AS", "RECURSIVE_PLACEHOLDER grid AS"),
    """
spans AS (SELECT * FROM (VALUES (5), (10), (20)) s(span)),
ew AS (
  SELECT g.dataset, g.split, g.engine_id, g.sensor, s.span, g.pos, g.time_cycles, g.x AS y, 0 AS gap
  FROM grid g, spans s WHERE g.pos = 1
  UNION ALL
  SELECT e.dataset, e.split, e.engine_id, e.sensor, e.span, g.pos, g.time_cycles,
         CASE WHEN g.x IS NULL THEN e.y WHEN e.y IS NULL THEN g.x
              ELSE (pow(1 - 2.0 / (e.span + 1), e.gap + 1) * e.y + 2.0 / (e.span + 1) * g.x)
                   / (pow(1 - 2.0 / (e.span + 1), e.gap + 1) + 2.0 / (e.span + 1)) END,
         CASE WHEN g.x IS NULL THEN e.gap + 1 ELSE 0 END
  FROM ew e JOIN grid g ON g.dataset = e.dataset AND g.split = e.split AND g.engine_id = e.engine_id
                       AND g.sensor = e.sensor AND g.pos = e.pos + 1
)""",
    body="SELECT dataset, split, engine_id, time_cycles, sensor, span, y AS ewma FROM ew",
).replace("WITH \nreadings", "WITH RECURSIVE \nreadings").replace("RECURSIVE_PLACEHOLDER ", "")
