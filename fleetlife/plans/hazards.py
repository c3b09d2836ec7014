"""How sensor levels early in an engine's life raise or lower its failure rate."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.operators.hazards import fit_cox
from fleetlife.plans.regimes import standardised_readings
from fleetlife.schema import CYCLE, TRENDING_SENSORS, UNIT
from fleetlife.session import reuse
from fleetlife.sources.snapshots import default_layer, new_snapshot, publish

EARLY_CYCLES = 20


def early_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Engines that outlived their first cycles, with ``age``, ``failed`` and standardised early sensor means.

    Train engines failed at their last cycle, test engines still run at theirs.
    """
    readings = standardised_readings(spark, tables, TRENDING_SENSORS).where(F.col("split").isin("train", "test"))
    early = [F.avg(F.when(F.col(CYCLE) <= EARLY_CYCLES, F.col(s))).alias(s) for s in TRENDING_SENSORS]
    engines = readings.groupBy(*UNIT).agg(F.max(CYCLE).cast("long").alias("age"), *early)
    engines = reuse(engines.where(F.col("age") > EARLY_CYCLES).dropna(subset=list(TRENDING_SENSORS)))
    facts = []
    for s in TRENDING_SENSORS:
        facts += [F.avg(s).alias(f"mean_{s}"), F.when(F.min(s) == F.max(s), 0.0).otherwise(F.stddev_pop(s)).alias(f"std_{s}")]
    scale = [F.when(F.col(f"std_{s}") > 0, (F.col(s) - F.col(f"mean_{s}")) / F.col(f"std_{s}")).otherwise(0.0).alias(s) for s in TRENDING_SENSORS]
    levels = engines.join(F.broadcast(engines.groupBy("dataset").agg(*facts)), "dataset")
    return levels.select("dataset", "engine_id", "age", (F.col("split") == "train").alias("failed"), *scale)


def cox_hazards(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Weight and hazard ratio of each trending sensor's early level, per data set with a failed engine.

    Saves these ``weights`` and the ``baseline`` hazard per age; the layer at ``path``, by
    default below the checkpoint folder, is replaced as a whole.
    """
    layer = path or default_layer(spark, "hazards", tables)
    path = new_snapshot(layer)
    engines = reuse(early_levels(spark, tables))
    weights, baseline = fit_cox(engines, "dataset", TRENDING_SENSORS)
    counts = engines.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_engines"), F.count_if("failed").alias("n_failures"))
    rows = [(name, s, float(w), math.exp(w)) for name, found in weights.items() for s, w in zip(TRENDING_SENSORS, found)]
    ratios = spark.createDataFrame(rows, "dataset string, sensor string, weight double, hazard_ratio double")
    ratios.join(counts, "dataset").select("dataset", "sensor", "n_engines", "n_failures", "weight", "hazard_ratio").write.parquet(f"{path}/weights")
    baseline.write.parquet(f"{path}/baseline")
    publish(spark, layer, path)
    return spark.read.parquet(f"{path}/weights")
