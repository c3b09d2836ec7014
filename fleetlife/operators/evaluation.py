"""Scoring predictions of remaining life against labels.

Predictions arrive as score rows and can be rescored; the *current* prediction of
a (model, data set, engine, cycle) is the latest score, ties to the highest
prediction id.  Errors are ``predicted - actual`` with the actual label capped at
125 cycles; late predictions of failure (positive errors) cost more in the
asymmetric score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.columns import asymmetric_penalty, clip_upper
from fleetlife.schema import RUL_CAP, RUL_RANGES

PREDICTION_KEY = ("model_name", "dataset", "engine_id", "time_cycles")


def new_scores(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose ``prediction_id`` the store doesn't hold yet, each id once.

    Appending them to the store merges the batch: in any order, in pieces or repeated,
    batches leave the same store.
    """
    known = store.select(F.col("prediction_id").alias("_known"))
    return batch.dropDuplicates(["prediction_id"]).join(known, F.col("prediction_id").eqNullSafe(F.col("_known")), "left_anti")


def current_predictions(scores: DataFrame) -> DataFrame:
    """One row per key: the latest score (ties to the highest id) and ``n_scores``.

    A NULL prediction on the winning row stays NULL.  The aggregate is partial
    (map-side), so rescoring storms on one key cost one row per task.
    """
    winner = F.max(F.struct("scored_at", "prediction_id", "predicted_rul", "eval_split")).alias("_w")
    agg = scores.groupBy(*PREDICTION_KEY).agg(winner, F.count(F.lit(1)).alias("n_scores"))
    return agg.select(
        *PREDICTION_KEY,
        F.col("_w.eval_split").alias("eval_split"),
        F.col("_w.predicted_rul").alias("predicted_rul"),
        F.col("_w.scored_at").alias("scored_at"),
        F.col("_w.prediction_id").alias("prediction_id"),
        "n_scores",
    )


def actual_labels(labelled: DataFrame, cap: int = RUL_CAP) -> DataFrame:
    """Per (dataset, engine_id, time_cycles): the label of the earliest received reading.

    ``labelled`` has ``received_at``, ``split``, ``rul``, ``truth_rul`` and ``_last_cycle``.
    Returns ``actual`` (capped), the unclipped ``rul`` and ``truth_rul``, the split and
    whether the reading is its unit's last.
    """
    first = F.min(
        F.struct("received_at", "split", "rul", "truth_rul", (F.col("time_cycles") == F.col("_last_cycle")).alias("is_last"))
    ).alias("_f")
    agg = labelled.groupBy("dataset", "engine_id", "time_cycles").agg(first)
    return agg.select(
        "dataset",
        "engine_id",
        "time_cycles",
        F.col("_f.split").alias("split"),
        F.col("_f.rul").alias("rul"),
        F.col("_f.truth_rul").alias("truth_rul"),
        F.col("_f.is_last").alias("is_last"),
        clip_upper(F.col("_f.rul"), cap).cast("int").alias("actual"),
    )


def residuals(current: DataFrame, actuals: DataFrame) -> DataFrame:
    """Current non-null predictions with their actual label, signed and absolute error."""
    joined = current.where(F.col("predicted_rul").isNotNull()).join(actuals, ["dataset", "engine_id", "time_cycles"])
    e = F.col("predicted_rul") - F.col("actual")
    return joined.select("*", e.alias("error"), F.abs(e).alias("abs_error"))


def r2(sse: Column, sst: Column) -> Column:
    """1 - SSE/SST; for a constant actual, 1 when the fit is perfect, else 0."""
    return F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.lit(1.0) - sse / sst)


def metric_aggs(error: str = "error", actual: str = "actual") -> list[Column]:
    e = F.col(error)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        # Merged variances of a constant are rarely zero.
        F.when(F.min(actual) == F.max(actual), F.lit(0.0)).otherwise(F.var_pop(F.col(actual)) * F.count(F.lit(1))).alias("_sst"),
        F.sum(asymmetric_penalty(e)).alias("score"),
    ]


def metrics(res: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, MAE, RMSE, R-squared and asymmetric score per group of ``keys``."""
    agg = res.groupBy(*keys).agg(*metric_aggs())
    return agg.select(*keys, "n", "mae", "rmse", r2(F.col("_sse"), F.col("_sst")).alias("r2"), "score")


def error_by_range(res: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean, sample std and count of absolute error per right-closed range of the actual label.

    Every range is listed for every group present, empty ones too.
    """
    keys = list(keys)
    rng = None
    for label, lo, hi in RUL_RANGES:
        cond = (F.col("actual") > lo) & (F.col("actual") <= hi)
        rng = F.when(cond, label) if rng is None else rng.when(cond, label)
    agg = (
        res.withColumn("rul_range", rng)
        .where(F.col("rul_range").isNotNull())
        .groupBy(*keys, "rul_range")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mean_abs_error"), F.stddev_samp("abs_error").alias("std_abs_error"))
    )
    ranges = F.explode(F.array(*[F.lit(label) for label, _, _ in RUL_RANGES])).alias("rul_range")
    grid = res.select(*keys).distinct().select(*keys, ranges)
    return grid.join(agg, [*keys, "rul_range"], "left").select(
        *keys, "rul_range", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_abs_error", "std_abs_error"
    )


def rul_range_of(actual: str = "actual") -> Column:
    rng = None
    for label, lo, hi in RUL_RANGES:
        cond = (F.col(actual) > lo) & (F.col(actual) <= hi)
        rng = F.when(cond, label) if rng is None else rng.when(cond, label)
    return rng
