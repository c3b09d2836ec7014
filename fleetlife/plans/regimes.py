"""Sensors without the effect of operating conditions.

Altitude, speed and throttle shift most sensors far more than wear does.  Readings taken
under the same rounded settings form a regime; each sensor is standardised within its
regime, with means and deviations of run-to-failure engines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.functions.columns import finite
from fleetlife.plans.common import READINGS_CTE, unit_readings, with_ctes
from fleetlife.schema import READING_KEY, SENSORS, SETTINGS
from fleetlife.session import reuse
from fleetlife.sources import tables as T
from fleetlife.sources.snapshots import current_snapshot, default_layer, new_snapshot, publish

CONDITION = ("altitude", "speed", "throttle")
STEPS = (1, 100, 1)
"""Settings are rounded to whole numbers after multiplication with these."""


def _condition() -> list[Column]:
    return [F.floor(step * finite(c) + 0.5).alias(name) for name, step, c in zip(CONDITION, STEPS, SETTINGS)]


def fit_regimes(readings: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Regimes of each data set, numbered by condition, with ``mean_`` and ``std_`` of every sensor.

    A sensor with one value only has that mean and a deviation of 1; one without values
    has neither.
    """
    facts = []
    for s in sensors:
        constant = F.min(s) == F.max(s)
        facts += [F.when(constant, F.min(s)).otherwise(F.avg(s)).alias(f"mean_{s}"), F.when(constant, 1.0).otherwise(F.stddev_pop(s)).alias(f"std_{s}")]
    known = readings.select("dataset", *_condition(), *[finite(s).alias(s) for s in sensors]).dropna(subset=list(CONDITION))
    number = F.row_number().over(Window.partitionBy("dataset").orderBy(*CONDITION))
    return known.groupBy("dataset", *CONDITION).agg(*facts).withColumn("regime", number.cast("int"))


def apply_regimes(readings: DataFrame, regimes: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Readings with their ``regime`` and sensors in deviations from its mean; NULL where the regime is unknown."""
    scaled = [((finite(s) - F.col(f"mean_{s}")) / F.col(f"std_{s}")).alias(s) for s in sensors]
    placed = readings.select(*READING_KEY, *_condition(), *sensors)
    return placed.join(regimes, ["dataset", *CONDITION], "left").select(*READING_KEY, "regime", *scaled)


def standardised_readings(spark: SparkSession, tables: str, sensors: Sequence[str], split: str | None = None) -> DataFrame:
    """Readings with ``regime`` and only these sensors, standardised within it; optionally of one split."""
    readings = reuse(unit_readings(spark, tables, [*SETTINGS, *sensors], split))
    return apply_regimes(readings, fit_regimes(readings.where("split = 'train'"), sensors), sensors)


def normalize_by_regime(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Every reading with its regime and sensors standardised within it.

    Saves the fitted ``regimes`` and, as ``unexpected``, the data sets whose number of regimes
    differs from the catalog's; the layer at ``path``, by default below the checkpoint
    folder, is replaced as a whole.
    """
    path = path or default_layer(spark, "regimes", tables)
    readings = reuse(unit_readings(spark, tables, [*SETTINGS, *SENSORS]))
    snapshot = new_snapshot(path)
    fit_regimes(readings.where("split = 'train'")).write.parquet(f"{snapshot}/regimes")
    found = spark.read.parquet(f"{snapshot}/regimes").groupBy("dataset").agg(F.count(F.lit(1)).alias("found"))
    expected = T.dataset_catalog(spark, tables).select("dataset", F.col("operating_regimes").alias("expected"))
    differ = found.join(expected, "dataset", "full").where("NOT found <=> expected")
    differ.write.parquet(f"{snapshot}/unexpected")
    publish(spark, path, snapshot)
    return apply_regimes(readings, spark.read.parquet(f"{current_snapshot(spark, path)}/regimes"))


# Cross-check SQL of the job above, for DuckDB over views named like the tables.

_CASES = {s: f"CASE WHEN isfinite({s}) THEN {s} END" for s in (*SETTINGS, *SENSORS)}

NORMALIZED_SQL = with_ctes(
    READINGS_CTE,
    f"""
placed AS (
  SELECT dataset, split, engine_id, time_cycles, {", ".join(f"{_CASES[s]} AS {s}" for s in SENSORS)},
         {", ".join(f"floor({step} * {_CASES[c]} + 0.5) AS {name}" for name, step, c in zip(CONDITION, STEPS, SETTINGS))}
  FROM readings
), regimes AS (
  SELECT dataset, {", ".join(CONDITION)}, row_number() OVER (PARTITION BY dataset ORDER BY {", ".join(CONDITION)}) AS regime,
         {", ".join(f"CASE WHEN min({s}) = max({s}) THEN min({s}) ELSE avg({s}) END AS mean_{s}, CASE WHEN min({s}) = max({s}) THEN 1 ELSE stddev_pop({s}) END AS std_{s}" for s in SENSORS)}
  FROM placed WHERE split = 'train' AND altitude + speed + throttle IS NOT NULL GROUP BY dataset, {", ".join(CONDITION)}
)""",
    body=f"""
SELECT dataset, split, engine_id, time_cycles, CAST(regime AS INTEGER) AS regime, {", ".join(f"({s} - mean_{s}) / std_{s} AS {s}" for s in SENSORS)}
FROM placed LEFT JOIN regimes USING (dataset, {", ".join(CONDITION)})""",
)
