"""One prediction per reading from all models, with an interval that holds nine true values in ten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.columns import clip_upper, finite
from fleetlife.operators import evaluation as E
from fleetlife.operators.quantiles import kth_smallest
from fleetlife.plans.common import LABELLED_CTE, READINGS_CTE, TRUTH_CTE, with_ctes
from fleetlife.plans.labelling import load_dataset
from fleetlife.schema import RUL_CAP
from fleetlife.session import reuse
from fleetlife.sources import tables as T
from fleetlife.sources.snapshots import default_layer, new_snapshot, publish

READING = ["dataset", "engine_id", "time_cycles"]


def ensemble_intervals(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Mean of the models' current predictions per reading, with a 90 % prediction interval.

    Its half width is a data set's conformal quantile of absolute errors on validation
    engines; null if they are too few.  Saves the intervals and, as ``coverage``, the share
    of test labels inside theirs; the layer at ``path``, by default below the checkpoint
    folder, is replaced as a whole.
    """
    layer = path or default_layer(spark, "intervals", tables)
    path = new_snapshot(layer)
    current = E.current_predictions(T.model_predictions(spark, tables)).where(finite("predicted_rul").isNotNull())
    combined = current.groupBy(*READING).agg(
        F.count(F.lit(1)).alias("n_models"),
        F.avg("predicted_rul").alias("predicted_rul"),
        F.when(F.min("eval_split") == F.max("eval_split"), F.min("eval_split")).alias("eval_split"),
    )
    # An engine number can occur in both splits; such a reading has no single label.
    labels = load_dataset(spark, tables).groupBy(*READING).agg(F.count(F.lit(1)).alias("n_labels"), clip_upper(F.max("rul"), RUL_CAP).alias("actual"))
    error = F.abs(F.col("predicted_rul") - F.col("actual")).alias("error")
    rows = reuse(combined.join(labels.where("n_labels = 1"), READING, "left").select(*combined.columns, error))
    rank = F.floor((9 * (F.col("n") + 1) + 9) / 10)
    widths = kth_smallest(rows.where("eval_split = 'val'"), ["dataset"], "error", rank, "half_width")
    held = rows.join(F.broadcast(widths), "dataset", "left")
    lower, upper = F.col("predicted_rul") - F.col("half_width"), F.col("predicted_rul") + F.col("half_width")
    held.select(*READING, "n_models", "predicted_rul", "half_width", lower.alias("lower"), upper.alias("upper")).write.parquet(f"{path}/intervals")
    tested = held.where("eval_split = 'test' AND error IS NOT NULL")
    inside = F.avg((F.col("error") <= F.col("half_width")).cast("double")).alias("share_inside")
    tested.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_labels"), inside).write.parquet(f"{path}/coverage")
    publish(spark, layer, path)
    return spark.read.parquet(f"{path}/intervals")


# Cross-check SQL of the job above, for DuckDB over views named like the tables.

INTERVALS_SQL = with_ctes(
    READINGS_CTE,
    TRUTH_CTE,
    LABELLED_CTE,
    """
latest AS (
  SELECT * FROM model_predictions
  QUALIFY row_number() OVER (PARTITION BY model_name, dataset, engine_id, time_cycles ORDER BY scored_at DESC, prediction_id DESC) = 1
), combined AS (
  SELECT dataset, engine_id, time_cycles, count(*) AS n_models, avg(predicted_rul) AS predicted_rul, bool_and(eval_split = 'val') AS validation
  FROM latest WHERE isfinite(predicted_rul) GROUP BY ALL
), single AS (
  SELECT dataset, engine_id, time_cycles, least(max(rul), 125) AS actual FROM labelled GROUP BY ALL HAVING count(*) = 1
), errors AS (
  SELECT dataset, abs(predicted_rul - actual) AS error,
         row_number() OVER (PARTITION BY dataset ORDER BY abs(predicted_rul - actual)) AS k, count(*) OVER (PARTITION BY dataset) AS n
  FROM combined JOIN single USING (dataset, engine_id, time_cycles) WHERE validation
), widths AS (
  SELECT dataset, min(error) AS half_width FROM errors WHERE 10 * k >= 9 * (n + 1) GROUP BY dataset
)""",
    body="""
SELECT dataset, engine_id, time_cycles, n_models, predicted_rul, half_width, predicted_rul - half_width AS lower, predicted_rul + half_width AS upper
FROM combined LEFT JOIN widths USING (dataset)""",
)
