"""Delivered reading lines -> readings: one row per unit and cycle.

Lines arrive in delivered files and can be unusable (missing keys, a cycle below 1),
delivered twice, or re-sent later.  A *reading* is the earliest received usable
line of its (dataset, split, engine_id, time_cycles); ``n_copies`` counts the usable
lines that share its key.

Deduplication is one aggregate on the full reading key, which keeps the earliest line as a
whole: each value is held and shuffled once, and lines that exceed memory are sorted on
disk.  Its partial (map-side) step collapses repeated deliveries before the shuffle, so even
a key delivered millions of times costs one row per map task, and the key spreads a
long-running unit over every reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.schema import CYCLE, READING_KEY, SPLITS

KEY_COLUMNS = ("engine_id", CYCLE, "dataset", "split")


def usable(strict_split: bool = False) -> Column:
    """Lines that can become readings: keys present and a cycle of at least 1.

    ``strict_split`` also requires the split to be exactly ``train`` or ``test``.
    """
    cond = F.lit(True)
    for c in KEY_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    cond = cond & (F.col(CYCLE) >= 1)
    if strict_split:
        cond = cond & F.col("split").isin(*SPLITS)
    return cond


def unusable_reason(strict_split: bool = True) -> Column:
    """Why a line is unusable, or NULL when it is usable."""
    expr = None
    checks = [(F.col(c).isNull(), f"null_{c}") for c in KEY_COLUMNS]
    if strict_split:
        checks.append((~F.col("split").isin(*SPLITS), "unknown_split"))
    checks.append((F.col(CYCLE) < 1, "cycle_below_1"))
    for cond, label in checks:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def readings(
    lines: DataFrame,
    columns: Sequence[str] = (),
    *,
    strict_split: bool = False,
    with_copies: bool = False,
) -> DataFrame:
    """Deduplicate usable lines into readings keyed by (dataset, split, engine_id, time_cycles).

    ``columns`` lists the value columns to carry (settings, sensors, ``batch_id``...);
    only these are shuffled.  ``received_at`` is always kept.  Lines tied on the
    earliest ``received_at`` are copies of each other, so any of them may give the values.
    """
    carried = [c for c in columns if c not in READING_KEY and c != "received_at"]
    line = F.struct("received_at", *carried)
    aggs = [F.min(F.when(F.col("received_at").isNotNull(), line)).alias("_first")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("n_copies"))
    # Numbers first: they tell most lines apart when lines are sorted by key.
    out = lines.where(usable(strict_split)).groupBy(*sorted(READING_KEY, key=KEY_COLUMNS.index)).agg(*aggs)
    cols = [*READING_KEY, *[F.col("_first")[c].alias(c) for c in ("received_at", *carried)]]
    if with_copies:
        cols.append("n_copies")
    return out.select(*cols)


def quarantine(lines: DataFrame, strict_split: bool = True) -> DataFrame:
    """Unusable lines with the reason they were set aside, all columns kept."""
    return lines.withColumn("reason", unusable_reason(strict_split)).where(F.col("reason").isNotNull())


def bronze(lines: DataFrame) -> DataFrame:
    """The bronze table: every raw column of the kept line plus ``n_copies``."""
    raw = [c for c in lines.columns if c not in READING_KEY and c != "received_at"]
    return readings(lines, raw, strict_split=True, with_copies=True)


def bronze_summary_columns() -> list[str]:
    return [*READING_KEY, "batch_id", "received_at", "n_copies"]
