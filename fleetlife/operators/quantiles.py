"""Exact interpolated quantiles per group without gathering a group into one task.

``percentile`` keeps every distinct value of a group in memory, and a window
ordered by value sends a whole group to one task.  Here a quantile sketch
(``percentile_approx``, rank error at most n / accuracy) first brackets each
wanted rank.  Equal values are counted first, so a value that fills most of a group is
one row.  Only the values inside a bracket, about 4n / accuracy per group and
probability, are ranked exactly; the count of values below the bracket gives their
global rank.  Tables of brackets and fences have a few rows per group, so they are
broadcast; groups are data sets with sensors or models, not units.  A bracket that misses its rank (never, within the sketch's
guarantee) widens to the whole group, so the result is exact either way.

Quantiles interpolate linearly: the p-quantile of n sorted values v[0..n-1] is at
position p * (n - 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Per group of ``keys``: ``n`` and the exact quantile ``names[i]`` at ``probs[i]``.

    ``values`` holds one row per value; NULLs are ignored.
    """
    keys = list(keys)
    v = values.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    distinct = v.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    margin = 2.0 / accuracy
    edges = []
    for p in probs:
        edges += [max(0.0, p - margin), min(1.0, p + margin)]
    stats = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", edges, accuracy).alias("_edges"),
    )
    brackets = []
    for i, p in enumerate(probs):
        lo = F.when(F.lit(p - margin <= 0.0), F.col("_min")).otherwise(F.col("_edges")[2 * i])
        hi = F.when(F.lit(p + margin >= 1.0), F.col("_max")).otherwise(F.col("_edges")[2 * i + 1])
        brackets.append(
            F.struct(
                F.lit(i).alias("i"),
                lo.alias("lo"),
                hi.alias("hi"),
                F.floor(F.lit(p) * (F.col("_n") - 1)).cast("long").alias("r"),
                (F.lit(p) * (F.col("_n") - 1) - F.floor(F.lit(p) * (F.col("_n") - 1))).alias("frac"),
            )
        )
    stats = stats.select(*keys, "_n", "_min", "_max", F.explode(F.array(*brackets)).alias("_b")).select(
        *keys, "_n", "_min", "_max", "_b.*"
    )
    # how many values fall below each bracket, and whether the bracket holds ranks r and r+1
    counted = (
        distinct.join(F.broadcast(stats), keys)
        .groupBy(*keys, "i")
        .agg(
            F.sum(F.when(F.col("_v") < F.col("lo"), F.col("_c")).otherwise(0)).alias("below"),
            F.sum(F.when(F.col("_v") <= F.col("hi"), F.col("_c")).otherwise(0)).alias("upto"),
        )
    )
    holds = (F.col("below") <= F.col("r")) & (F.col("upto") >= F.least(F.col("r") + 2, F.col("_n")))
    checked = stats.join(counted, [*keys, "i"]).select(
        *keys,
        "i",
        "_n",
        "r",
        "frac",
        F.when(holds, F.col("lo")).otherwise(F.col("_min")).alias("lo"),
        F.when(holds, F.col("hi")).otherwise(F.col("_max")).alias("hi"),
        F.when(holds, F.col("below")).otherwise(F.lit(0)).alias("below"),
    )
    inside = distinct.join(F.broadcast(checked), keys).where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
    w = Window.partitionBy(*keys, "i").orderBy("_v")
    ranked = inside.withColumn("_after", F.sum("_c").over(w) + F.col("below"))
    at = lambda rank: (F.col("_after") > rank) & (F.col("_after") - F.col("_c") <= rank)
    per_prob = ranked.groupBy(*keys, "i").agg(
        F.max("_n").alias("_n"),
        F.max("frac").alias("frac"),
        F.max(F.when(at(F.col("r")), F.col("_v"))).alias("a"),
        F.max(F.when(at(F.col("r") + 1), F.col("_v"))).alias("b"),
    )
    q = F.when(F.col("b").isNull() | (F.col("frac") == 0), F.col("a")).otherwise(
        F.col("a") + (F.col("b") - F.col("a")) * F.col("frac")
    )
    per_prob = per_prob.select(*keys, "i", "_n", q.alias("q"))
    wide = per_prob.groupBy(*keys).agg(
        F.max("_n").alias("n"), *[F.max(F.when(F.col("i") == i, F.col("q"))).alias(name) for i, name in enumerate(names)]
    )
    return wide


def kth_smallest(values: DataFrame, keys: Sequence[str], value: str, k: Column, name: str) -> DataFrame:
    """Per group of ``keys``, the ``k``-th smallest value as ``name``; no row if the group has fewer.

    ``k`` is an expression of the group's row count ``n``.  Approximate quantiles cut the values
    into a thousand ranges, and only the range that holds the rank is ordered.  NULLs are ignored.
    """
    keys = list(keys)
    v = values.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    edges = F.percentile_approx("_v", [i / 1000 for i in range(1, 1000)], ACCURACY)
    groups = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), edges.alias("_edges")).withColumn("_k", k)
    counted = v.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    placed = counted.join(F.broadcast(groups), keys).withColumn("_range", F.size(F.filter("_edges", lambda edge: edge < F.col("_v"))))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*keys, "_k", "_range").agg(F.sum("_c").alias("_in")).withColumn("_below", F.coalesce(F.sum("_in").over(earlier), F.lit(0)))
    holding = ranges.where("_below < _k AND _k <= _below + _in").select(*keys, "_range", "_below")
    upto = F.col("_below") + F.sum("_c").over(Window.partitionBy(*keys).orderBy("_v"))
    inside = placed.join(F.broadcast(holding), [*keys, "_range"]).withColumn("_upto", upto)
    return inside.where("_upto >= _k").groupBy(*keys).agg(F.min("_v").alias(name))


def box_stats(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles, whiskers (most extreme values within 1.5 IQR of the quartiles) and outlier count."""
    keys = list(keys)
    quart = exact_quantiles(values, keys, value, (0.25, 0.5, 0.75), ("q1", "median", "q3"))
    v = values.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    fences = quart.select(
        *keys,
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    return (
        v.join(F.broadcast(fences), keys)
        .groupBy(*keys, "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
            F.count(F.when(~inside, 1)).alias("n_outliers"),
        )
    )
