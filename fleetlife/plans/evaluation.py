"""Evaluation jobs over written predictions: residuals, metrics, comparisons, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.columns import asymmetric_penalty
from fleetlife.operators import evaluation as E
from fleetlife.operators import quantiles as Q
from fleetlife.operators.profiling import histogram
from fleetlife.plans.common import LABELLED_CTE, READINGS_CTE, TRUTH_CTE, labelled_layout, unit_readings, with_ctes
from fleetlife.schema import MODEL_ORDER
from fleetlife.session import reuse
from fleetlife.sources import tables as T


def upsert_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """The current prediction per model, engine and cycle, with how many scores it had."""
    return E.current_predictions(T.model_predictions(spark, tables))


def merge_scores(store: str, batch: DataFrame) -> DataFrame:
    """Add a batch of scores to the score table at path ``store`` and return the table.

    Scores that the table already holds (by ``prediction_id``) change nothing, so a batch
    can be merged again after a failure.  Only new rows are written.
    """
    spark = batch.sparkSession
    E.new_scores(spark.read.parquet(store), batch).write.mode("append").parquet(store)
    return spark.read.parquet(store)


def _actuals(spark: SparkSession, tables: str) -> DataFrame:
    pf = labelled_layout(spark, tables).where(F.col("rul").isNotNull())
    return E.actual_labels(pf)


def _residuals(spark: SparkSession, tables: str) -> DataFrame:
    return E.residuals(upsert_predictions(spark, tables), _actuals(spark, tables))


def residuals(spark: SparkSession, tables: str) -> DataFrame:
    """Actual, predicted, signed and absolute error of every current prediction."""
    return _residuals(spark, tables).select(
        *E.PREDICTION_KEY, "eval_split", "actual", "predicted_rul", "error", "abs_error"
    )


def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """MAE, RMSE and R-squared of each model on each of its evaluation splits."""
    return E.metrics(_residuals(spark, tables), ["model_name", "eval_split"]).select(
        "model_name", "eval_split", "n", "mae", "rmse", "r2"
    )


def asymmetric_score(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of the asymmetric exponential penalty per model and evaluation split."""
    return E.metrics(_residuals(spark, tables), ["model_name", "eval_split"]).select("model_name", "eval_split", "n", "score")


def compare_models(spark: SparkSession, tables: str) -> DataFrame:
    """Validation metrics of each model side by side."""
    val = _residuals(spark, tables).where(F.col("eval_split") == "val")
    return E.metrics(val, ["model_name"])


def best_model(spark: SparkSession, tables: str) -> DataFrame:
    """The model with the lowest validation RMSE; ties follow the usual model order, then name."""
    m = compare_models(spark, tables)
    order = F.coalesce(F.nullif(F.array_position(F.array(*[F.lit(x) for x in MODEL_ORDER]), F.col("model_name")), F.lit(0)), F.lit(len(MODEL_ORDER) + 1))
    return m.orderBy("rmse", order, "model_name").limit(1).select("model_name", "rmse")


def error_by_rul_range(spark: SparkSession, tables: str) -> DataFrame:
    """Absolute error per remaining-life range, for each model and split; empty ranges listed."""
    return E.error_by_range(_residuals(spark, tables), ["model_name", "eval_split"])


def overfit_report(spark: SparkSession, tables: str, gap_limit: float = 0.1) -> DataFrame:
    """Train against validation R-squared per model, flagged when the gap exceeds the limit."""
    m = E.metrics(_residuals(spark, tables), ["model_name", "eval_split"])
    wide = m.groupBy("model_name").pivot("eval_split", ["train", "val"]).agg(F.first("r2"))
    gap = F.col("train") - F.col("val")
    return wide.select(
        "model_name", F.col("train").alias("r2_train"), F.col("val").alias("r2_val"), gap.alias("gap"), (gap > F.lit(gap_limit)).alias("overfit")
    )


def last_cycle_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Each model on cut-off series at their last observed cycle against the truth files."""
    res = _residuals(spark, tables).where((F.col("split") == "test") & F.col("is_last"))
    e = F.col("predicted_rul") - F.col("truth_rul")
    return res.groupBy("model_name", "dataset").agg(
        F.countDistinct("engine_id").alias("n_engines"), F.sqrt(F.avg(e * e)).alias("rmse"), F.sum(asymmetric_penalty(e)).alias("score")
    )


def maintenance_due_list(spark: SparkSession, tables: str, horizon: float = 30.0) -> DataFrame:
    """Engines whose current prediction at their last observed cycle leaves ``horizon`` cycles or fewer."""
    units = unit_readings(spark, tables).groupBy("dataset", "split", "engine_id").agg(F.max("time_cycles").alias("last_cycle"))
    current = upsert_predictions(spark, tables).where(F.col("predicted_rul").isNotNull() & (F.col("predicted_rul") <= horizon))
    joined = current.join(
        units, (current.dataset == units.dataset) & (current.engine_id == units.engine_id) & (current.time_cycles == units.last_cycle)
    )
    return joined.select(current.model_name, current.dataset, current.engine_id, units.last_cycle.cast("int").alias("last_cycle"), current.predicted_rul)


def error_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Fifty equal-width bins of each model's signed error on validation engines."""
    errors = _residuals(spark, tables).where(F.col("eval_split") == "val").select("model_name", "error")
    return histogram(reuse(errors), ["model_name"], 50, "error")


def error_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Box-plot statistics of signed validation error per remaining-life range and model."""
    val = _residuals(spark, tables).where(F.col("eval_split") == "val").withColumn("rul_range", E.rul_range_of())
    # Quantiles read the errors several times.
    val = reuse(val.where(F.col("rul_range").isNotNull()).select("model_name", "rul_range", "error"))
    return Q.box_stats(val, ["model_name", "rul_range"], "error")


# Cross-check SQL of the jobs above, for DuckDB over views named like the tables.

CURRENT_CTE = """
current_scores AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER k AS rn_, count(*) OVER (PARTITION BY model_name, dataset, engine_id, time_cycles) AS n_scores
    FROM model_predictions
    WINDOW k AS (PARTITION BY model_name, dataset, engine_id, time_cycles ORDER BY scored_at DESC, prediction_id DESC)
  ) WHERE rn_ = 1
), actuals AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT dataset, engine_id, time_cycles, split, rul, truth_rul, time_cycles = last_cycle AS is_last,
           CAST(least(rul, 125) AS INTEGER) AS actual,
           row_number() OVER (PARTITION BY dataset, engine_id, time_cycles ORDER BY received_at) AS rn_
    FROM labelled
  ) WHERE rn_ = 1
), res AS (
  SELECT c.model_name, c.dataset, c.engine_id, c.time_cycles, c.eval_split, a.actual, c.predicted_rul,
         c.predicted_rul - a.actual AS error, abs(c.predicted_rul - a.actual) AS abs_error, a.split, a.truth_rul, a.is_last
  FROM current_scores c JOIN actuals a USING (dataset, engine_id, time_cycles) WHERE c.predicted_rul IS NOT NULL
)"""

_BASE = (READINGS_CTE, TRUTH_CTE, LABELLED_CTE, CURRENT_CTE)
_PENALTY = "CASE WHEN error < 0 THEN exp(-error / 13.0) - 1 ELSE exp(error / 10.0) - 1 END"
_R2 = """CASE WHEN min(actual) = max(actual) THEN CASE WHEN sum(error * error) = 0 THEN 1.0 ELSE 0.0 END
             ELSE 1 - sum(error * error) / (var_pop(actual) * count(*)) END"""

UPSERT_SQL = with_ctes(
    *_BASE,
    body="SELECT model_name, dataset, engine_id, time_cycles, eval_split, predicted_rul, scored_at, prediction_id, n_scores FROM current_scores",
)
RESIDUALS_SQL = with_ctes(
    *_BASE,
    body="SELECT model_name, dataset, engine_id, time_cycles, eval_split, actual, predicted_rul, error, abs_error FROM res",
)
METRICS_SQL = with_ctes(
    *_BASE,
    body=f"""
SELECT model_name, eval_split, count(*) AS n, avg(abs_error) AS mae, sqrt(avg(error * error)) AS rmse, {_R2} AS r2
FROM res GROUP BY ALL""",
)
SCORE_SQL = with_ctes(
    *_BASE, body=f"SELECT model_name, eval_split, count(*) AS n, sum({_PENALTY}) AS score FROM res GROUP BY ALL"
)
COMPARE_SQL = with_ctes(
    *_BASE,
    body=f"""
SELECT model_name, count(*) AS n, avg(abs_error) AS mae, sqrt(avg(error * error)) AS rmse, {_R2} AS r2, sum({_PENALTY}) AS score
FROM res WHERE eval_split = 'val' GROUP BY ALL""",
)
ERROR_HISTOGRAMS_SQL = with_ctes(
    *_BASE,
    """
errors AS (SELECT model_name, error AS v FROM res WHERE eval_split = 'val'),
bounds AS (
  SELECT model_name, min(v) - CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS lo, max(v) + CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS hi
  FROM errors GROUP BY ALL
), placed AS (
  SELECT model_name, least(floor((v - lo) / ((hi - lo) / 50)) + 1, 50) AS bin, count(*) AS n FROM errors JOIN bounds USING (model_name) GROUP BY ALL
)""",
    body="""
SELECT model_name, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 50 AS lower, lo + g.bin * (hi - lo) / 50 AS upper, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(1, 51)) AS bin FROM bounds) g LEFT JOIN placed USING (model_name, bin)""",
)
BEST_MODEL_SQL = with_ctes(
    *_BASE,
    body=f"""
SELECT model_name, rmse FROM (SELECT model_name, sqrt(avg(error * error)) AS rmse FROM res WHERE eval_split = 'val' GROUP BY ALL)
ORDER BY rmse, coalesce(list_position({list(MODEL_ORDER)}, model_name), {len(MODEL_ORDER) + 1}), model_name LIMIT 1""",
)
ERROR_BY_RANGE_SQL = with_ctes(
    *_BASE,
    """
ranged AS (
  SELECT *, CASE WHEN actual > 0 AND actual <= 50 THEN '0-50' WHEN actual > 50 AND actual <= 100 THEN '50-100'
                 WHEN actual > 100 AND actual <= 150 THEN '100-150' END AS rul_range FROM res
)""",
    body="""
SELECT g.model_name, g.eval_split, r.rul_range, count(x.abs_error) AS n, avg(x.abs_error) AS mean_abs_error,
       stddev_samp(x.abs_error) AS std_abs_error
FROM (SELECT DISTINCT model_name, eval_split FROM res) g
CROSS JOIN (VALUES ('0-50'), ('50-100'), ('100-150')) r(rul_range)
LEFT JOIN ranged x ON x.model_name = g.model_name AND x.eval_split = g.eval_split AND x.rul_range = r.rul_range
GROUP BY ALL""",
)
OVERFIT_SQL = with_ctes(
    *_BASE,
    f"""
r2s AS (SELECT model_name, eval_split, {_R2} AS r2 FROM res GROUP BY ALL)""",
    body="""
SELECT m.model_name, t.r2 AS r2_train, v.r2 AS r2_val, t.r2 - v.r2 AS gap, t.r2 - v.r2 > 0.1 AS overfit
FROM (SELECT DISTINCT model_name FROM r2s) m
LEFT JOIN r2s t ON t.model_name = m.model_name AND t.eval_split = 'train'
LEFT JOIN r2s v ON v.model_name = m.model_name AND v.eval_split = 'val'""",
)
LAST_CYCLE_SQL = with_ctes(
    *_BASE,
    body="""
SELECT model_name, dataset, count(DISTINCT engine_id) AS n_engines,
       sqrt(avg((predicted_rul - truth_rul) * (predicted_rul - truth_rul))) AS rmse,
       sum(CASE WHEN predicted_rul - truth_rul < 0 THEN exp(-(predicted_rul - truth_rul) / 13.0) - 1
                ELSE exp((predicted_rul - truth_rul) / 10.0) - 1 END) AS score
FROM res WHERE split = 'test' AND is_last GROUP BY ALL""",
)
MAINTENANCE_SQL = with_ctes(
    *_BASE,
    body="""
SELECT c.model_name, c.dataset, c.engine_id, CAST(u.last_cycle AS INTEGER) AS last_cycle, c.predicted_rul
FROM current_scores c
JOIN (SELECT dataset, split, engine_id, max(time_cycles) AS last_cycle FROM readings GROUP BY ALL) u
  ON u.dataset = c.dataset AND u.engine_id = c.engine_id AND u.last_cycle = c.time_cycles
WHERE c.predicted_rul IS NOT NULL AND c.predicted_rul <= 30""",
)
ERROR_BOX_SQL = with_ctes(
    *_BASE,
    """
ranged AS (
  SELECT *, CASE WHEN actual > 0 AND actual <= 50 THEN '0-50' WHEN actual > 50 AND actual <= 100 THEN '50-100'
                 WHEN actual > 100 AND actual <= 150 THEN '100-150' END AS rul_range FROM res WHERE eval_split = 'val'
), q AS (
  SELECT model_name, rul_range, quantile_cont(error, 0.25) AS q1, quantile_cont(error, 0.5) AS median,
         quantile_cont(error, 0.75) AS q3 FROM ranged WHERE rul_range IS NOT NULL GROUP BY ALL
)""",
    body="""
SELECT model_name, rul_range, q1, median, q3,
       min(error) FILTER (WHERE error >= q1 - 1.5 * (q3 - q1) AND error <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(error) FILTER (WHERE error >= q1 - 1.5 * (q3 - q1) AND error <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE error < q1 - 1.5 * (q3 - q1) OR error > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM ranged JOIN q USING (model_name, rul_range) GROUP BY model_name, rul_range, q1, median, q3""",
)
