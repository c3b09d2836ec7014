"""Column expressions: validity of floating cells, label caps, ranges, seeded order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlife.schema import RUL_RANGES

INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_nonfinite(c: str | Column) -> Column:
    """True for NaN and +/-Infinity, false for finite values and NULL."""
    c = _col(c)
    return F.coalesce(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(False))


def finite(c: str | Column) -> Column:
    """The value when it is finite, else NULL (NaN and +/-Infinity count as missing)."""
    c = _col(c)
    return F.when(~is_nonfinite(c), c)


def is_missing(c: str | Column) -> Column:
    """NULL or NaN; infinity is a value here."""
    c = _col(c)
    return c.isNull() | F.coalesce(F.isnan(c), F.lit(False))


def clip_upper(c: str | Column, cap: int) -> Column:
    """Upper cap only; NULL stays NULL (``least`` would turn NULL into the cap)."""
    c = _col(c)
    return F.when(c > F.lit(cap), F.lit(cap)).otherwise(c)


def rul_range(c: str | Column, include_lowest: bool = False, ranges=RUL_RANGES) -> Column:
    """Label of the right-closed range holding ``c``; NULL outside every range.

    With ``include_lowest`` the first range also holds its lower edge.
    """
    c = _col(c)
    expr = None
    for i, (label, lo, hi) in enumerate(ranges):
        lower_ok = (c >= lo) if (include_lowest and i == 0) else (c > lo)
        cond = lower_ok & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def seeded_hash(seed: int, *parts: str | Column) -> Column:
    """Lowercase hex MD5 of ``'seed:part1:part2...'``: a reproducible random order."""
    pieces = [F.lit(str(seed))] + [_col(p).cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *pieces))


def asymmetric_penalty(error: str | Column) -> Column:
    """Per-row penalty of ``error = predicted - actual``: late predictions cost more."""
    e = _col(error)
    return F.when(e < 0, F.expm1(-e / F.lit(13.0))).otherwise(F.expm1(e / F.lit(10.0)))
