"""The cut that splits each series into two parts with different levels.

Of all cuts, the best one leaves the least squared deviation from the parts' means, summed
over several columns.  Series are summarised in blocks of rows first, so that one very long
series spreads over many tasks: a row needs the sums before its block and those inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
"""Consecutive order values whose rows share a task."""


def best_cuts(rows: DataFrame, series: Sequence[str], order: str, columns: Sequence[str], block: int = BLOCK) -> DataFrame:
    """Per series: ``n_rows`` with a value, the ``last`` order value, and the best cut.

    ``cut`` is the first order value of the later part, the earliest one if several cuts
    are equally good; ``explained`` is the share of all squared deviation that the cut
    removes.  Both are null in series of one row or without any change.  Rows without any
    value count only for ``last``; single nulls are skipped in their column.
    """
    series = list(series)
    key = [*series, "_block"]
    valued = F.coalesce(*columns).isNotNull()
    placed = rows.select(*series, order, *columns, F.floor(F.col(order) / block).alias("_block"), valued.cast("long").alias("_row"))
    facts = [F.sum("_row").alias("_rows"), F.max(order).alias("_last")]
    for c in columns:
        facts += [F.count(c).alias(f"_n_{c}"), F.sum(c).alias(f"_sum_{c}"), F.var_pop(c).alias(f"_var_{c}"), F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    whole = Window.partitionBy(*series)
    earlier = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0))
    totals = [F.sum("_rows").over(whole).alias("_all_rows"), F.max("_last").over(whole).alias("_end"), before("_rows").alias("_rows_before")]
    for c in columns:
        totals += [
            F.sum(f"_n_{c}").over(whole).alias(f"_all_n_{c}"),
            F.sum(f"_sum_{c}").over(whole).alias(f"_all_sum_{c}"),
            (F.min(f"_min_{c}").over(whole) < F.max(f"_max_{c}").over(whole)).alias(f"_varies_{c}"),
            before(f"_n_{c}").alias(f"_n_before_{c}"),
            before(f"_sum_{c}").alias(f"_sum_before_{c}"),
        ]
    blocks = placed.groupBy(*key).agg(*facts).select("*", *totals)
    deviation = F.lit(0.0)
    for c in columns:
        shift = F.col(f"_sum_{c}") / F.nullif(f"_n_{c}", F.lit(0)) - F.col(f"_all_sum_{c}") / F.nullif(f"_all_n_{c}", F.lit(0))
        spread = F.when(F.col(f"_varies_{c}"), F.col(f"_n_{c}") * (F.col(f"_var_{c}") + shift * shift))
        deviation += F.coalesce(spread, F.lit(0.0))
    blocks = blocks.withColumn("_deviation", F.sum(deviation).over(whole))
    earlier = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = lambda value: F.coalesce(F.sum(value).over(earlier), F.lit(0))
    removed = F.lit(0.0)
    columns_before = [(F.col("_rows_before") + inside("_row")).alias("_earlier_rows")]
    for c in columns:
        columns_before += [
            (F.col(f"_n_before_{c}") + inside(F.col(c).isNotNull().cast("long"))).alias(f"_n1_{c}"),
            (F.col(f"_sum_before_{c}") + inside(c)).alias(f"_sum1_{c}"),
        ]
        n1, n = F.col(f"_n1_{c}"), F.col(f"_all_n_{c}")
        gap = F.col(f"_sum1_{c}") / n1 - (F.col(f"_all_sum_{c}") - F.col(f"_sum1_{c}")) / (n - n1)
        removed += F.when(F.col(f"_varies_{c}") & (n1 > 0) & (n1 < n), n1 * (n - n1) / n * gap * gap).otherwise(0.0)
    cuts = placed.join(blocks, key).select("*", *columns_before)
    share = F.when((F.col("_row") == 1) & (F.col("_earlier_rows") > 0) & (F.col("_deviation") > 0), F.least(removed / F.col("_deviation"), F.lit(1.0)))
    # Rounding must not decide between equally good cuts.
    best = F.max(F.when(share.isNotNull(), F.struct(F.round(share, 12).alias("rounded"), (-F.col(order)).alias("cut"), share.alias("share"))))
    found = cuts.groupBy(*series).agg(F.max("_all_rows").alias("n_rows"), F.max("_end").alias("last"), best.alias("_best"))
    return found.select(*series, "n_rows", "last", (-F.col("_best.cut")).alias("cut"), F.col("_best.share").alias("explained"))
