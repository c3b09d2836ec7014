"""Column profiles: long (tidy) views of sensor values and their summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.columns import finite
from fleetlife.operators.gram import pair_moments


def long_values(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str = "sensor", finite_only: bool = True) -> DataFrame:
    """One row per row of ``df`` and column: ``keys..., {name}, value``.

    With ``finite_only`` NaN and infinity become NULL and NULL values are dropped.
    """
    entries = [F.struct(F.lit(c).alias(name), (finite(c) if finite_only else F.col(c)).alias("value")) for c in columns]
    out = df.select(*keys, F.inline(F.array(*entries)))
    return out.where(F.col("value").isNotNull()) if finite_only else out


def skewness_expr(c: str = "value"):
    """Bias-corrected sample skewness: 0 for a constant, NULL under three values."""
    n = F.count(c)
    g1 = F.skewness(c)
    corrected = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n < 3, F.lit(None)).when(F.min(c) == F.max(c), F.lit(0.0)).otherwise(corrected)


def histogram(values: DataFrame, keys: Sequence[str], bins: int, value: str = "value") -> DataFrame:
    """Equal-width bins from min to max per group, the last bin closed, empty bins listed.

    A group whose values are all equal gets the range value +/- 0.5.
    """
    keys = list(keys)
    bounds = values.groupBy(*keys).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx")).select(
        *keys,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    bounds = bounds.withColumn("_w", width)
    b = F.least(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))
    counts = values.join(F.broadcast(bounds), keys).groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def correlation() -> Column:
    """Pearson correlation of a row of :func:`pair_moments`; NULL under two rows or if either column is constant."""
    return F.when((F.col("n") >= 2) & (F.col("squares_a") > 0) & (F.col("squares_b") > 0), F.col("products") / F.sqrt("squares_a") / F.sqrt("squares_b"))


def pair_correlations(df: DataFrame, keys: Sequence[str], columns: Sequence[str], pairs=None) -> DataFrame:
    """Signed Pearson correlation of column pairs on rows where both are present and finite.

    ``pairs``, in the order of ``columns``, limits the pairs returned (default: all).
    Returns ``keys..., col_a, col_b, n_pairs, r``.
    """
    found = pair_moments(df, keys, columns).where("a < b")
    if pairs is not None:
        found = found.where(F.concat_ws(" ", "col_a", "col_b").isin([f"{a} {b}" for a, b in pairs]))
    return found.select(*keys, "col_a", "col_b", F.col("n").alias("n_pairs"), correlation().alias("r"))
