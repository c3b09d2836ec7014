"""Profiling jobs over train readings: descriptions, quantiles, shapes, scaling bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.columns import finite, seeded_hash
from fleetlife.operators import labels as L
from fleetlife.operators import profiling as P
from fleetlife.operators import quantiles as Q
from fleetlife.operators.splitting import bucketed_rank
from fleetlife.plans.common import READINGS_CTE, TRUTH_CTE, LABELLED_CTE, train_layout, unit_readings, with_ctes
from fleetlife.schema import CYCLE, SENSORS, SETTINGS, TRENDING_SENSORS


def train_values(spark: SparkSession, tables: str, sensors=SENSORS) -> DataFrame:
    """Finite train values, one row per reading and sensor: ``dataset, sensor, value``."""
    r = unit_readings(spark, tables, sensors, split="train")
    return P.long_values(r, ["dataset"], sensors)


def describe_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per data set and sensor."""
    v = train_values(spark, tables)
    keys = ["dataset", "sensor"]
    moments = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = Q.exact_quantiles(v, keys, "value", (0.25, 0.5, 0.75), ("q25", "q50", "q75")).drop("n")
    return moments.join(quart, keys).select(*keys, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_describe_sensors(spark: SparkSession, tables: str, rank_error: float = 0.001) -> DataFrame:
    """Exact count, min and max with sketch quartiles (rank error at most ``rank_error`` * n)."""
    v = train_values(spark, tables)
    accuracy = int(round(1.0 / rank_error))
    return v.groupBy("dataset", "sensor").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("value").alias("max"),
    ).select("dataset", "sensor", "count", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def sensor_skewness(spark: SparkSession, tables: str) -> DataFrame:
    """Bias-corrected sample skewness per data set and sensor."""
    v = train_values(spark, tables)
    return v.groupBy("dataset", "sensor").agg(F.count(F.lit(1)).alias("n"), P.skewness_expr("value").alias("skewness"))


def box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier count per data set and sensor."""
    return Q.box_stats(train_values(spark, tables), ["dataset", "sensor"], "value")


def sensor_histograms(spark: SparkSession, tables: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins per data set and sensor, empty bins included."""
    return P.histogram(train_values(spark, tables), ["dataset", "sensor"], bins)


def lifecycle_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean of each trending sensor at every exact fraction of observed life."""
    pf = train_layout(spark, tables, TRENDING_SENSORS)
    r = pf.select("dataset", L.normalized_cycle(), *TRENDING_SENSORS)
    v = P.long_values(r, ["dataset", "cycle_norm"], TRENDING_SENSORS)
    return v.groupBy("dataset", "cycle_norm", "sensor").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"))


def setting_sensor_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every train reading paired per operating setting and sensor, values as read."""
    r = unit_readings(spark, tables, [*SETTINGS, *SENSORS], split="train")
    # One step per level: sensors stay one array of numbers until each is a row.
    settings = F.array(*[F.struct(F.lit(s).alias("setting"), F.col(s).alias("x")) for s in SETTINGS])
    points = r.select("dataset", "engine_id", CYCLE, F.array(*SENSORS).alias("values"), F.inline(settings))
    points = points.select("dataset", "engine_id", CYCLE, "setting", "x", F.posexplode("values").alias("at", "y"))
    sensor = F.get(F.array(*[F.lit(c) for c in SENSORS]), F.col("at"))
    return points.select("dataset", "engine_id", CYCLE, "setting", "x", sensor.alias("sensor"), "y")


def sample_rows(spark: SparkSession, tables: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """An exact-size seeded sample of train readings per data set: the ``n`` first by hash.

    Counts per hash prefix tell which prefixes can hold a member, and only their rows are sorted.
    """
    pf = train_layout(spark, tables, ["sensor_3", "sensor_4", "sensor_7"])
    order = seeded_hash(seed, "engine_id", CYCLE)
    prefix = F.conv(F.substring("_order", 1, 4), 16, 10).cast("long")
    return (
        bucketed_rank(pf.withColumn("_order", order), ["dataset"], ["_order", "engine_id", CYCLE], prefix, most=n)
        .where(F.col("_rank") <= n)
        .select("dataset", "engine_id", CYCLE, "rul", "sensor_3", "sensor_4", "sensor_7")
    )


def minmax_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Min-max bounds of each sensor's finite train values per data set; scale 1 for a constant."""
    r = unit_readings(spark, tables, SENSORS, split="train")
    wide = r.groupBy("dataset").agg(*[a for s in SENSORS for a in (F.min(finite(s)).alias(f"mn_{s}"), F.max(finite(s)).alias(f"mx_{s}"))])
    entries = [F.struct(F.lit(s).alias("sensor"), F.col(f"mn_{s}").alias("min"), F.col(f"mx_{s}").alias("max")) for s in SENSORS]
    out = wide.select("dataset", F.inline(F.array(*entries)))
    scale = F.when(F.col("max") - F.col("min") == 0, F.lit(1.0)).otherwise(F.col("max") - F.col("min"))
    return out.withColumn("scale", scale)


def minmax_apply(spark: SparkSession, tables: str) -> DataFrame:
    """Test readings scaled with the same data set's train bounds, unclamped."""
    bounds = minmax_fit(spark, tables)
    r = unit_readings(spark, tables, SENSORS, split="test")
    v = P.long_values(r, ["dataset", "split", "engine_id", CYCLE], SENSORS, finite_only=False)
    scaled = (finite("value") - F.col("min")) / F.col("scale")
    return v.join(F.broadcast(bounds), ["dataset", "sensor"], "left").select(
        "dataset", "split", "engine_id", CYCLE, "sensor", scaled.alias("scaled")
    )


def scaling_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Each sensor's train range before and after min-max scaling."""
    b = minmax_fit(spark, tables).where(F.col("min").isNotNull())
    return b.select(
        "dataset",
        "sensor",
        F.col("min").alias("min_before"),
        F.col("max").alias("max_before"),
        F.lit(0.0).alias("min_after"),
        ((F.col("max") - F.col("min")) / F.col("scale")).alias("max_after"),
    )


# Cross-check SQL of the jobs above, for DuckDB over views named like the tables.

TRAIN_VALUES_CTE = f"""
train_values AS (
  SELECT dataset, sensor, value FROM (
    UNPIVOT (SELECT dataset, {", ".join(f"CASE WHEN isfinite({s}) THEN {s} END AS {s}" for s in SENSORS)}
             FROM readings WHERE split = 'train')
    ON {", ".join(SENSORS)} INTO NAME sensor VALUE value)
  WHERE value IS NOT NULL
)"""

DESCRIBE_SQL = with_ctes(
    READINGS_CTE,
    TRAIN_VALUES_CTE,
    body="""
SELECT dataset, sensor, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM train_values GROUP BY ALL""",
)

SKEWNESS_SQL = with_ctes(
    READINGS_CTE,
    TRAIN_VALUES_CTE,
    body="""
SELECT dataset, sensor, count(*) AS n,
       CASE WHEN count(*) < 3 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS skewness
FROM train_values GROUP BY ALL""",
)

BOX_STATS_SQL = with_ctes(
    READINGS_CTE,
    TRAIN_VALUES_CTE,
    """
q AS (SELECT dataset, sensor, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM train_values GROUP BY ALL)""",
    body="""
SELECT dataset, sensor, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM train_values JOIN q USING (dataset, sensor) GROUP BY dataset, sensor, q1, median, q3""",
)

HISTOGRAM_SQL = with_ctes(
    READINGS_CTE,
    TRAIN_VALUES_CTE,
    """
b AS (SELECT dataset, sensor, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM train_values GROUP BY ALL),
c AS (SELECT dataset, sensor, CAST(least(floor((value - lo) / ((hi - lo) / 30.0)) + 1, 30) AS INTEGER) AS bin, count(*) AS n
      FROM train_values JOIN b USING (dataset, sensor) GROUP BY ALL)""",
    body="""
SELECT b.dataset, b.sensor, g.bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 30.0) AS lower, b.lo + g.bin * ((b.hi - b.lo) / 30.0) AS upper,
       coalesce(c.n, 0) AS n
FROM b, (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) g
LEFT JOIN c ON c.dataset = b.dataset AND c.sensor = b.sensor AND c.bin = g.bin""",
)

_TREND_LIST = ", ".join(TRENDING_SENSORS)

LIFECYCLE_SQL = with_ctes(
    READINGS_CTE,
    TRUTH_CTE,
    LABELLED_CTE,
    body=f"""
SELECT dataset, cycle_norm, sensor, count(*) AS n, avg(value) AS mean_value FROM (
  UNPIVOT (SELECT dataset, CAST(time_cycles AS DOUBLE) / last_cycle AS cycle_norm,
                  {", ".join(f"CASE WHEN isfinite({s}) THEN {s} END AS {s}" for s in TRENDING_SENSORS)}
           FROM labelled WHERE split = 'train')
  ON {_TREND_LIST} INTO NAME sensor VALUE value)
WHERE value IS NOT NULL GROUP BY ALL""",
)

SAMPLE_SQL = with_ctes(
    READINGS_CTE,
    TRUTH_CTE,
    LABELLED_CTE,
    body="""
SELECT dataset, engine_id, time_cycles, rul, sensor_3, sensor_4, sensor_7 FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY md5('42:' || engine_id || ':' || time_cycles), engine_id, time_cycles) AS k
  FROM labelled WHERE split = 'train') WHERE k <= 2000""",
)

MINMAX_FIT_SQL = with_ctes(
    READINGS_CTE,
    TRAIN_VALUES_CTE,
    body=f"""
SELECT d.dataset, s.sensor, min(v.value) AS min, max(v.value) AS max,
       CASE WHEN max(v.value) - min(v.value) = 0 THEN 1.0 ELSE max(v.value) - min(v.value) END AS scale
FROM (SELECT DISTINCT dataset FROM readings WHERE split = 'train') d
CROSS JOIN (VALUES {", ".join(f"('{s}')" for s in SENSORS)}) s(sensor)
LEFT JOIN train_values v ON v.dataset = d.dataset AND v.sensor = s.sensor
GROUP BY ALL""",
)

MINMAX_APPLY_SQL = with_ctes(
    READINGS_CTE,
    TRAIN_VALUES_CTE,
    f"""
b AS (SELECT dataset, sensor, min(value) AS mn,
             CASE WHEN max(value) - min(value) = 0 THEN 1.0 ELSE max(value) - min(value) END AS scale
      FROM train_values GROUP BY ALL),
t AS (SELECT r.dataset, r.split, r.engine_id, r.time_cycles, s.sensor,
             CASE {" ".join(f"WHEN s.sensor = '{c}' THEN r.{c}" for c in SENSORS)} END AS value
      FROM readings r, (VALUES {", ".join(f"('{s}')" for s in SENSORS)}) s(sensor) WHERE r.split = 'test')""",
    body="""
SELECT t.dataset, t.split, t.engine_id, t.time_cycles, t.sensor,
       CASE WHEN isfinite(t.value) THEN (t.value - b.mn) / b.scale END AS scaled
FROM t LEFT JOIN b ON b.dataset = t.dataset AND b.sensor = t.sensor""",
)

SCALING_RANGES_SQL = with_ctes(
    READINGS_CTE,
    TRAIN_VALUES_CTE,
    """
b AS (SELECT dataset, sensor, min(value) AS mn, max(value) AS mx,
             CASE WHEN max(value) - min(value) = 0 THEN 1.0 ELSE max(value) - min(value) END AS scale
      FROM train_values GROUP BY ALL)""",
    body="""
SELECT dataset, sensor, any_value(mn) AS min_before, any_value(mx) AS max_before,
       min((value - mn) / scale) AS min_after, max((value - mn) / scale) AS max_after
FROM train_values JOIN b USING (dataset, sensor) GROUP BY dataset, sensor""",
)
