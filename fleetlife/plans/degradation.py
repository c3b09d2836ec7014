"""When engines leave their healthy level, to check how long before failure wear shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.operators.level_changes import best_cuts
from fleetlife.plans.regimes import NORMALIZED_SQL, standardised_readings
from fleetlife.schema import CYCLE, TRENDING_SENSORS


def degradation_onset(spark: SparkSession, tables: str) -> DataFrame:
    """The cycle at which each run-to-failure engine's trending sensors change their level, and the life left then.

    Sensors are standardised within operating regimes, so that a change of altitude is no onset.
    """
    rows = standardised_readings(spark, tables, TRENDING_SENSORS, split="train")
    cuts = best_cuts(rows, ["dataset", "engine_id"], CYCLE, TRENDING_SENSORS)
    left = (F.col("last") - F.col("cut")).cast("int").alias("rul_at_onset")
    return cuts.select("dataset", "engine_id", F.col("n_rows").alias("n_readings"), F.col("cut").cast("int").alias("onset_cycle"), left, "explained")


# Cross-check SQL of the job above, for DuckDB over views named like the tables: all parts' deviations, cut by cut.

_EARLIER = "(PARTITION BY dataset, engine_id ORDER BY time_cycles ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_LATER = "(PARTITION BY dataset, engine_id ORDER BY time_cycles ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
_LEFT = " + ".join(f"coalesce(var_pop({s}) OVER {w} * count({s}) OVER {w}, 0)" for s in TRENDING_SENSORS for w in (_EARLIER, _LATER))

ONSET_SQL = f"""
WITH standard AS (SELECT * FROM ({NORMALIZED_SQL}) WHERE split = 'train'),
valued AS (SELECT * FROM standard WHERE coalesce({", ".join(TRENDING_SENSORS)}) IS NOT NULL),
cuts AS (SELECT dataset, engine_id, time_cycles, row_number() OVER (PARTITION BY dataset, engine_id ORDER BY time_cycles) AS k, {_LEFT} AS remaining FROM valued),
engines AS (
  SELECT dataset, engine_id, count(*) AS n_readings, {" + ".join(f"coalesce(var_pop({s}) * count({s}), 0)" for s in TRENDING_SENSORS)} AS total,
         {" OR ".join(f"coalesce(min({s}) < max({s}), false)" for s in TRENDING_SENSORS)} AS varies
  FROM valued GROUP BY ALL
), best AS (
  SELECT dataset, engine_id, time_cycles, 1 - remaining / total AS explained
  FROM cuts JOIN engines USING (dataset, engine_id) WHERE k > 1 AND varies
  QUALIFY row_number() OVER (PARTITION BY dataset, engine_id ORDER BY round(remaining / total, 12), time_cycles) = 1
)
SELECT dataset, engine_id, coalesce(n_readings, 0) AS n_readings, b.time_cycles AS onset_cycle, CAST(last - b.time_cycles AS INTEGER) AS rul_at_onset, explained
FROM (SELECT dataset, engine_id, max(time_cycles) AS last FROM standard GROUP BY ALL)
LEFT JOIN engines USING (dataset, engine_id) LEFT JOIN best b USING (dataset, engine_id)"""
