"""Unit-level splits for modelling, and exact ranks over very many units.

A rank over all units of a group is a window over the whole group, which puts
every unit of the group in one task.  ``bucketed_rank`` cuts the ordering into
buckets given by a monotone key (a prefix of a hash, a block of ids), counts the
buckets in a small table, and ranks inside each bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.functions.columns import seeded_hash

SPLIT_SEED = 42
TRAIN_SHARE = 0.7
VALIDATION_END = 0.85


def bucketed_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], bucket: Column, most: int | None = None) -> DataFrame:
    """Add ``_rank`` (1-based, by ``order`` within ``group``) and ``_group_n``.

    ``bucket`` must not decrease along ``order``; each bucket should hold a bounded
    number of rows.  With ``most``, only buckets that can hold a rank up to it are
    ranked and returned.
    """
    group = list(group)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    wg = Window.partitionBy(*group)
    earlier = wg.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *group, "_bucket", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_offset"), F.sum("_bn").over(wg).alias("_group_n")
    )
    if most is not None:
        counts = counts.where(F.col("_offset") < most)
    inner = Window.partitionBy(*group, "_bucket").orderBy(*order)
    return (
        b.join(counts, [*group, "_bucket"])
        .withColumn("_rank", F.col("_offset") + F.row_number().over(inner))
        .drop("_bucket", "_offset")
    )


def model_splits(units: DataFrame, group: Sequence[str] = ("dataset",), unit_id: str = "engine_id", seed: int = SPLIT_SEED) -> DataFrame:
    """Assign each unit to ``train``, ``val`` or ``test`` by a seeded hash order.

    Units are ranked by the lowercase hex MD5 of ``'{seed}:{id}'`` (ties by id); of
    n units, ranks up to floor(0.7 n) train, up to floor(0.85 n) validate, the rest
    test.  Sizes depend only on n, and no unit spans two splits.  ``units`` holds
    one row per unit.  Returns ``group..., unit_id, rank, model_split``.
    """
    h = seeded_hash(seed, unit_id)
    ranked = bucketed_rank(
        units.withColumn("_h", h), group, ["_h", unit_id], F.conv(F.substring("_h", 1, 4), 16, 10).cast("long")
    )
    n = F.col("_group_n").cast("double")
    split = (
        F.when(F.col("_rank") <= F.floor(n * F.lit(TRAIN_SHARE)), "train")
        .when(F.col("_rank") <= F.floor(n * F.lit(VALIDATION_END)), "val")
        .otherwise("test")
    )
    return ranked.select(*group, unit_id, F.col("_rank").cast("int").alias("rank"), split.alias("model_split"))
