"""Ordered per-unit series of any length, evaluated without putting a whole unit in one task.

Most features look back along a unit's readings in cycle order: trailing windows,
lags, differences, exponentially weighted averages.  The obvious plan partitions
by unit, which sends a very long series (a bench engine running for years) to a
single task.  Here a unit is cut into *blocks* of ``block_cycles`` consecutive
cycle numbers.  A block holds at most ``block_cycles`` readings (one per cycle), so
every task stays bounded however long the unit runs.

* ``layout`` numbers the readings: ``_pos`` is the 1-based rank of a reading in its
  unit, computed from a small table of block counts, and unit-wide facts (count,
  first and last cycle) come from the same table.  No step groups a whole unit.
* ``trailing`` evaluates window expressions whose frames reach at most ``lookback``
  rows back.  Each block is evaluated on its own; the first ``lookback`` rows of a
  later block are evaluated again together with the last rows of the blocks
  before it (the halo), and those results replace the block-local ones.
* ``last_valid`` and ``ewma`` carry a running state across blocks through a scan of
  the block table, so prefix features stay exact across block edges.

Units shorter than a block (the usual case) are a single block: one shuffle and one
sort evaluate them, exactly like a plain per-unit window.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlife.schema import CYCLE, UNIT

BLOCK = "_block"
POS = "_pos"
N_UNIT = "_n_unit"
FIRST_CYCLE = "_first_cycle"
LAST_CYCLE = "_last_cycle"
BSEQ = "_bseq"
N_BLOCKS = "_n_blocks"
BFIRST = "_bfirst"
NB = "_nb"
TARGET = "_target"
HOME = "_home"

LAYOUT_COLUMNS = (BLOCK, POS, N_UNIT, FIRST_CYCLE, LAST_CYCLE, BSEQ, N_BLOCKS, BFIRST, NB)

# The per-block Python functions below run in executors' Python workers, which
# need not have this package installed: ship their code with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class SeriesSpec:
    """How a table is read as series: unit key columns, the ordering cycle, block size."""

    unit: tuple[str, ...] = UNIT
    cycle: str = CYCLE
    block_cycles: int = 4096

    def block(self) -> Column:
        return F.floor((F.col(self.cycle) - F.lit(1)) / F.lit(self.block_cycles)).cast("long")

    def block_window(self) -> WindowSpec:
        # The block count is constant within a block; keeping it in the partition
        # key lets filters on it (multi-block units only) run below the sort.
        return Window.partitionBy(*self.unit, BLOCK, N_BLOCKS).orderBy(self.cycle)

    def keys(self) -> list[str]:
        return [*self.unit, BLOCK]


def carry_name(c: str) -> str:
    return f"_carry_{c}"


def layout(
    df: DataFrame,
    spec: SeriesSpec = SeriesSpec(),
    carry: Sequence[str] = (),
    unit_info: DataFrame | None = None,
    positions: bool = True,
) -> DataFrame:
    """Add block and position columns to readings with a unique cycle per unit.

    Adds ``_pos`` (1-based rank by cycle within the unit), ``_n_unit`` (readings in
    the unit), ``_first_cycle`` and ``_last_cycle`` of the unit, plus block
    bookkeeping.  For each column in ``carry``, ``_carry_{c}`` holds the last
    non-null value of ``c`` in earlier blocks of the unit (NULL in the first block).
    ``unit_info`` (keyed by the unit columns) is attached through the small block
    table, so unit-wide values reach the rows without a join on the unit key alone,
    which would send a long unit to one task.  ``positions=False`` skips the
    per-block sort when only unit-wide values are needed.
    """
    b = df.withColumn(BLOCK, spec.block())
    aggs = [
        F.count(F.lit(1)).alias(NB),
        F.min(spec.cycle).alias("_bmin"),
        F.max(spec.cycle).alias("_bmax"),
    ]
    for c in carry:
        aggs.append(F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(spec.cycle), F.col(c))))[c].alias(f"_blast_{c}"))
    wu = Window.partitionBy(*spec.unit)
    wo = wu.orderBy(BLOCK)
    earlier = wo.rowsBetween(Window.unboundedPreceding, -1)
    cols = [
        *spec.unit,
        BLOCK,
        NB,
        F.row_number().over(wo).alias(BSEQ),
        (F.coalesce(F.sum(NB).over(earlier), F.lit(0)) + F.lit(1)).alias(BFIRST),
        F.sum(NB).over(wu).alias(N_UNIT),
        F.min("_bmin").over(wu).alias(FIRST_CYCLE),
        F.max("_bmax").over(wu).alias(LAST_CYCLE),
        F.count(F.lit(1)).over(wu).alias(N_BLOCKS),
    ]
    cols += [F.last(f"_blast_{c}", ignorenulls=True).over(earlier).alias(carry_name(c)) for c in carry]
    blocks = b.groupBy(*spec.unit, BLOCK).agg(*aggs).select(*cols)
    if unit_info is not None:
        blocks = blocks.join(unit_info, on=list(spec.unit), how="left")
    joined = b.join(blocks, on=spec.keys(), how="inner")
    if not positions:
        return joined
    return joined.withColumn(POS, F.col(BFIRST) + F.row_number().over(spec.block_window()) - F.lit(1))


def _next_blocks(pf: DataFrame, spec: SeriesSpec, lookback: int) -> DataFrame:
    """Per block, the later blocks (``_bseq``, ``_bfirst``) whose halo reaches into it."""
    blocks = pf.select(*spec.unit, BSEQ, BFIRST, N_BLOCKS).where(F.col(N_BLOCKS) > 1).distinct()
    wo = Window.partitionBy(*spec.unit).orderBy(BSEQ).rowsBetween(1, lookback)
    nxt = F.collect_list(F.struct(F.col(BSEQ).alias("seq"), F.col(BFIRST).alias("first"))).over(wo)
    return blocks.select(*spec.unit, BSEQ, nxt.alias("_next"))


def trailing(
    pf: DataFrame,
    build: Callable[[WindowSpec], list[Column]],
    lookback: int,
    keep: Sequence[str],
    spec: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Evaluate trailing-window columns exactly over whole units.

    ``build(w)`` returns named columns using windows derived from ``w`` (partitioned
    and ordered like a unit's series); its frames may reach at most ``lookback``
    rows back and never forward.  ``keep`` names the columns of ``pf`` to return
    alongside.  ``pf`` comes from :func:`layout`.
    """
    keep = list(dict.fromkeys([*keep]))
    main = pf.select(*keep, *build(spec.block_window()))
    if lookback <= 0:
        return main
    local_index = F.col(POS) - F.col(BFIRST)
    crosses = (F.col(BSEQ) > 1) & (local_index < lookback)
    tail = (F.col(BSEQ) < F.col(N_BLOCKS)) & (local_index >= F.col(NB) - F.lit(lookback))
    carried = list(dict.fromkeys([*pf.columns]))
    # one pass over the rows of long units: a row near a block's start is evaluated
    # at home; a row near a block's end also serves as halo of the later blocks
    candidates = pf.where((F.col(N_BLOCKS) > 1) & (crosses | tail)).join(
        _next_blocks(pf, spec, lookback), on=[*spec.unit, BSEQ], how="left"
    )
    home = F.when(crosses, F.array(F.struct(F.col(BSEQ).alias("seq"), F.lit(True).alias("home"))))
    reach = F.filter(F.coalesce(F.col("_next"), F.array()), lambda t: F.col(POS) >= t["first"] - F.lit(lookback))
    away = F.when(tail, F.transform(reach, lambda t: F.struct(t["seq"].alias("seq"), F.lit(False).alias("home"))))
    targets = F.concat(F.coalesce(home, F.array()), F.coalesce(away, F.array()))
    edge = candidates.select(*carried, F.explode(targets).alias("_t")).select(
        *carried, F.col("_t.seq").alias(TARGET), F.col("_t.home").alias(HOME)
    )
    we = Window.partitionBy(*spec.unit, TARGET).orderBy(spec.cycle)
    fixed = edge.select(*keep, HOME, *build(we)).where(F.col(HOME)).drop(HOME)
    return main.where(~crosses).unionByName(fixed)


def last_valid(c: str, spec: SeriesSpec = SeriesSpec()) -> Column:
    """The last non-null value of ``c`` at or before each reading of the unit (needs ``carry=[c]``)."""
    upto = spec.block_window().rowsBetween(Window.unboundedPreceding, 0)
    return F.coalesce(F.last(c, ignorenulls=True).over(upto), F.col(carry_name(c)))


def first_valid(pf: DataFrame, cols: Sequence[str], spec: SeriesSpec = SeriesSpec()) -> DataFrame:
    """Per unit and column: position and value of its first non-null reading.

    Aggregates per block (``pf`` is already partitioned by block), then per unit on
    the small block table; returns ``unit..., _block, _q1_{c}, _v1_{c}``.
    """
    per_block = pf.groupBy(*spec.unit, BLOCK).agg(
        *[F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(POS).alias("p"), F.col(c).alias("v")))).alias(f"_f_{c}") for c in cols]
    )
    wu = Window.partitionBy(*spec.unit)
    out = [*spec.unit, BLOCK]
    for c in cols:
        first = F.min(f"_f_{c}").over(wu)
        out += [first["p"].alias(f"_q1_{c}"), first["v"].alias(f"_v1_{c}")]
    return per_block.select(*out)


# ---------------------------------------------------------------------------
# Exponentially weighted moving average (no bias adjustment), exact at any length.
#
# Along a unit, y starts at the first non-null x; a null keeps y; a non-null x at a
# distance of g readings from the previous one gives
#     y = (b^g * y + a * x) / (b^g + a),   a = 2 / (span + 1),  b = 1 - a.
# That update is affine in the incoming y, so within a block
#     y_true(p) = y_local(p) + A(p) * (y_true(p1) - x(p1)),
# where y_local restarts at the block's first observation p1 and A(p) is the product
# of the update slopes b^g / (b^g + a) since p1.  A scan over the block table
# carries y_true from block to block.
# ---------------------------------------------------------------------------


def _ewm_local(values: np.ndarray, pos: np.ndarray, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Block-local EWMA restarted at the first observation, and the slope product A."""
    y = pd.Series(values).ewm(alpha=alpha, adjust=False, ignore_na=False).mean().to_numpy()
    obs = ~np.isnan(values)
    a_prod = np.full(len(values), np.nan)
    if obs.any():
        idx = np.flatnonzero(obs)
        beta_g = (1.0 - alpha) ** np.diff(pos[idx]).astype(float)
        slopes = np.concatenate([[1.0], beta_g / (beta_g + alpha)])
        a_obs = np.cumprod(slopes)
        filled = np.full(len(values), np.nan)
        filled[idx] = a_obs
        a_prod = pd.Series(filled).ffill().to_numpy()
    return y, a_prod


def _series_names(cols: Sequence[str], spans: Sequence[int]) -> list[tuple[str, int, str]]:
    return [(c, s, f"{c}_ewma_{s}") for s in spans for c in cols]


def ewma(
    pf: DataFrame,
    cols: Sequence[str],
    spans: Sequence[int],
    keep: Sequence[str],
    spec: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Columns ``{c}_ewma_{span}`` for every reading, exact across block edges.

    Python runs per block (bounded size) through ``applyInPandas``.  Blocks of
    multi-block units are first summarised (first and last observation, local end
    value and slope product), the summaries are scanned in block order per unit, and
    the resulting carry-in joins back to the block before the row pass.
    """
    names = _series_names(cols, spans)
    keys = spec.keys()
    keep = [k for k in dict.fromkeys(keep) if k not in (*keys, POS)]
    src = pf.select(*keys, POS, N_BLOCKS, *cols, *keep)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in src.schema.fields if f.name in keys)

    summary_fields = []
    for c in cols:
        summary_fields += [f"_p1_{c} long", f"_x1_{c} double", f"_pl_{c} long"]
    for _, _, n in names:
        summary_fields += [f"_ye_{n} double", f"_ae_{n} double"]
    summary_schema = ", ".join([key_schema, *summary_fields])

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(POS)
        pos = pdf[POS].to_numpy()
        out = {k: [pdf[k].iloc[0]] for k in keys}
        for c in cols:
            v = pdf[c].to_numpy(dtype=float)
            obs = np.flatnonzero(~np.isnan(v))
            out[f"_p1_{c}"] = [int(pos[obs[0]]) if len(obs) else None]
            out[f"_x1_{c}"] = [float(v[obs[0]]) if len(obs) else None]
            out[f"_pl_{c}"] = [int(pos[obs[-1]]) if len(obs) else None]
        for c, s, n in names:
            v = pdf[c].to_numpy(dtype=float)
            y, a = _ewm_local(v, pos, 2.0 / (s + 1.0))
            out[f"_ye_{n}"] = [float(y[-1]) if not np.isnan(y[-1]) else None]
            out[f"_ae_{n}"] = [float(a[-1]) if not np.isnan(a[-1]) else None]
        return pd.DataFrame(out)

    carry_fields = []
    for _, _, n in names:
        carry_fields += [f"_yin_{n} double", f"_delta_{n} double"]
    carry_schema = ", ".join([key_schema, *carry_fields])

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BLOCK).reset_index(drop=True)
        out = {k: pdf[k].to_numpy() for k in keys}
        records = pdf.to_dict("records")
        for c, s, n in names:
            alpha = 2.0 / (s + 1.0)
            y, q = np.nan, None
            yin, delta = [], []
            for rd in records:
                p1, x1 = rd[f"_p1_{c}"], rd[f"_x1_{c}"]
                yin.append(y)
                if p1 is None or pd.isna(p1):
                    delta.append(0.0)
                    continue
                if np.isnan(y):
                    y1 = x1
                else:
                    bg = (1.0 - alpha) ** float(p1 - q)
                    y1 = (bg * y + alpha * x1) / (bg + alpha)
                d = y1 - x1
                delta.append(d)
                y = rd[f"_ye_{n}"] + rd[f"_ae_{n}"] * d
                q = rd[f"_pl_{c}"]
            out[f"_yin_{n}"] = yin
            out[f"_delta_{n}"] = delta
        return pd.DataFrame(out)

    multi = src.where(F.col(N_BLOCKS) > 1).select(*keys, POS, *cols)
    summaries = multi.groupBy(*keys).applyInPandas(summarise, summary_schema)
    carries = summaries.groupBy(*spec.unit).applyInPandas(scan, carry_schema)

    row_fields = [f for f in src.schema.fields if f.name in (*keys, POS, *keep)]
    row_schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in row_fields] + [f"{n} double" for _, _, n in names]
    )
    out_cols = [f.name for f in row_fields]

    def rows(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(POS)
        pos = pdf[POS].to_numpy()
        out = pdf[out_cols].copy()
        values = pdf[list(cols)].astype(float)
        for s in spans:
            alpha = 2.0 / (s + 1.0)
            # one vectorised pass per span over every sensor of the block
            local = values.ewm(alpha=alpha, adjust=False, ignore_na=False).mean()
            for c in cols:
                n = f"{c}_ewma_{s}"
                yin = pdf[f"_yin_{n}"].to_numpy(dtype=float)
                delta = pdf[f"_delta_{n}"].to_numpy(dtype=float)
                if np.isnan(yin).all() and np.nan_to_num(delta, nan=0.0).max(initial=0.0) == 0.0 and np.nan_to_num(delta, nan=0.0).min(initial=0.0) == 0.0:
                    out[n] = local[c].to_numpy()
                    continue
                y, a = _ewm_local(values[c].to_numpy(), pos, alpha)
                delta = np.nan_to_num(delta, nan=0.0)
                out[n] = np.where(np.isnan(a), yin, y + np.nan_to_num(a, nan=0.0) * delta)
        return out

    with_carry = src.join(carries, on=keys, how="left")
    return with_carry.groupBy(*keys).applyInPandas(rows, row_schema)
