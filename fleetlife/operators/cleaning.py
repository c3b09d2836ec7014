"""Sensor cleaning: invalid, constant, low-variance and redundant columns.

The rules run in order, each on the columns the previous ones kept:

1. *invalid*: any NULL, NaN or infinite cell;
2. *constant*: minimum equals maximum (exact float equality);
3. *low_variance*: unscaled sample variance below the threshold;
4. *correlated*: some lower-numbered column that survived rule 3 has an absolute
   Pearson correlation above the threshold with it, even when that column is
   itself dropped as correlated (a~b and b~c drop both b and c).

All rules read one small table of column and pair moments (:mod:`fleetlife.operators.gram`),
which takes one pass over the rows; decisions are joins and filters on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.columns import is_nonfinite
from fleetlife.operators.gram import pair_moments
from fleetlife.operators.profiling import correlation
from fleetlife.schema import sensor_number
from fleetlife.session import reuse

VARIANCE_THRESHOLD = 1e-3
CORRELATION_THRESHOLD = 0.95


def column_stats(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group and column: rows, NULL, NaN and infinite cells, min, max, sample variance."""
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"nl_{c}"),
            F.count(F.when(F.isnan(c), 1)).alias(f"nn_{c}"),
            F.count(F.when(is_nonfinite(c) & ~F.isnan(c), 1)).alias(f"ni_{c}"),
            F.min(F.when(~is_nonfinite(c), F.col(c))).alias(f"mn_{c}"),
            F.max(F.when(~is_nonfinite(c), F.col(c))).alias(f"mx_{c}"),
            F.var_samp(F.when(~is_nonfinite(c), F.col(c))).alias(f"vr_{c}"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i).alias("position"),
            F.col(f"nl_{c}").alias("n_null"),
            F.col(f"nn_{c}").alias("n_nan"),
            F.col(f"ni_{c}").alias("n_inf"),
            F.col(f"mn_{c}").alias("min"),
            F.col(f"mx_{c}").alias("max"),
            F.col(f"vr_{c}").alias("variance"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(*keys, F.col("_rows").alias("n_rows"), F.inline(F.array(*entries)))


def reasons(stats: DataFrame, keys: Sequence[str], variance_threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    """Add ``stage``: the first rule (in order) that drops the column, before correlation."""
    invalid = (F.col("n_null") + F.col("n_nan") + F.col("n_inf")) > 0
    constant = F.col("min") == F.col("max")
    low = F.coalesce(F.col("variance") < F.lit(variance_threshold), F.lit(False))
    return stats.withColumn(
        "stage", F.when(invalid, "invalid").when(constant, "constant").when(low, "low_variance")
    )


def clean_report(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    variance_threshold: float = VARIANCE_THRESHOLD,
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Dropped columns with their reason: ``keys..., column_name, reason, partner, abs_r``.

    ``partner`` is the lowest-numbered column that makes a correlated one redundant.
    """
    keys = list(keys)
    moments = reuse(pair_moments(df, keys, sorted(columns, key=sensor_number)))
    stage = (
        F.when(F.col("n") < F.col("n_rows"), "invalid")
        .when(F.col("min_a") == F.col("max_a"), "constant")
        .when(F.col("squares_a") / (F.col("n") - 1) < variance_threshold, "low_variance")
    )
    staged = moments.where("a = b").select(*keys, "a", F.col("col_a").alias("column_name"), stage.alias("reason"))
    left = staged.where("reason IS NULL").select(*keys, "a")
    hits = (
        moments.where("a < b").withColumn("abs_r", F.abs(correlation())).where(F.col("abs_r") > threshold)
        .join(left, [*keys, "a"]).join(left.withColumnRenamed("a", "b"), [*keys, "b"])
    )
    first = hits.groupBy(*keys, F.col("col_b").alias("column_name")).agg(F.min(F.struct("a", F.col("col_a").alias("partner"), "abs_r")).alias("first"))
    late = first.select(*keys, "column_name", F.lit("correlated").alias("reason"), "first.partner", "first.abs_r")
    return staged.where("reason IS NOT NULL").drop("a").unionByName(late, allowMissingColumns=True)
