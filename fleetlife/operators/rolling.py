"""Features of many sensors along each unit, in one pass over stored blocks.

Readings are packed into blocks once: a row per unit and block of consecutive cycles,
with its readings in order.  A task lays some of its blocks end to end, apart by a few rows,
and evaluates all their units, sensors and features together; how many depends on the
number of features, so its memory is bounded.

Blocks of a long unit also get a state: the last readings before them, and what lags and
weighted averages carry along the unit.  It comes from short summaries of the earlier
blocks, so no task reads a long unit as a whole.

Windows are put together by doubling: spans of 2, 4, 8 and 16 readings each come from two
of half their length.  An extreme over 20 readings is that of two overlapping spans of
16; means and spreads merge spans of 16 and 4.  A wider window costs a step more when its
length doubles, and no value is summed over more than its own window.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.columns import finite
from fleetlife.operators.series import BLOCK, SeriesSpec
from fleetlife.session import reuse

CELLS = 1 << 21
"""Numbers that a task holds at once while it evaluates features, about."""

# Executors need not have this package installed: ship the code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Span(NamedTuple):
    """Per reading and sensor, what holds for the readings that end there: count, mean, squares, extremes."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _earlier(values: np.ndarray, by: int, empty: float) -> np.ndarray:
    out = np.full_like(values, empty)
    out[by:] = values[: len(values) - by]
    return out


def _before(span: Span, by: int) -> Span:
    return Span(*(_earlier(values, by, empty) for values, empty in zip(span, (0, 0, 0, np.inf, -np.inf))))


def _joined(late: Span, early: Span) -> Span:
    n = late.n + early.n
    share = early.n / np.maximum(n, 1)
    step = early.mean - late.mean
    return Span(n, late.mean + step * share, late.squares + early.squares + step * step * late.n * share, np.minimum(late.low, early.low), np.maximum(late.high, early.high))


def window_spans(values: np.ndarray, windows: Sequence[int]) -> dict[int, Span]:
    """The :class:`Span` of each window length, for every row of ``values`` (NaN is missing)."""
    known = np.isfinite(values)
    filled = np.where(known, values, 0.0)
    spans = {1: Span(known.astype(float), filled, np.zeros_like(filled), np.where(known, values, np.inf), np.where(known, values, -np.inf))}
    size = 1
    while 2 * size <= max(windows):
        spans[2 * size] = _joined(spans[size], _before(spans[size], size))
        size *= 2
    found = {}
    for window in windows:
        size = 1 << (window.bit_length() - 1)
        total, reached, rest = spans[size], size, window - size
        while rest:
            part = 1 << (rest.bit_length() - 1)
            total = _joined(total, _before(spans[part], reached))
            reached, rest = reached + part, rest - part
        # Overlap does no harm to extremes.
        other = _before(spans[size], window - size)
        found[window] = total._replace(low=np.minimum(spans[size].low, other.low), high=np.maximum(spans[size].high, other.high))
    return found


def trailing_slopes(values: np.ndarray, window: int) -> np.ndarray:
    """Least-squares slope per reading over each trailing window; 0 with fewer than two values."""
    span = window_spans(values, [window])[window]
    ages = range(window)
    held = np.isfinite(values).astype(float)
    n = np.maximum(span.n, 1)
    age = sum(k * _earlier(held, k, 0) for k in ages) / n
    spread = np.zeros_like(values)
    product = np.zeros_like(values)
    for k in ages:
        there = _earlier(held, k, 0)
        spread += there * (k - age) ** 2
        product -= there * (k - age) * np.where(there > 0, _earlier(values, k, 0) - span.mean, 0)
    return np.where((span.n > 1) & (span.low < span.high), product / np.where(spread > 0, spread, 1), 0)


class Wanted(NamedTuple):
    """The features to evaluate for each of ``sensors``."""

    sensors: tuple[str, ...]
    windows: tuple[int, ...] = ()
    trend: int | None = None
    lags: tuple[int, ...] = ()
    diff: bool = False
    spans: tuple[int, ...] = ()

    @property
    def lookback(self) -> int:
        """How many earlier readings a feature reads, apart from what it carries along the unit."""
        return max(1, *[w - 1 for w in (*self.windows, self.trend or 1)], *self.lags)

    def names(self) -> list[str]:
        out = [f"{s}_rolling_{what}_{w}" for w in self.windows for what in ("mean", "std", "min", "max") for s in self.sensors]
        out += [f"{s}_slope_{self.trend}" for s in self.sensors] if self.trend else []
        out += [f"{s}_lag_{k}" for k in self.lags for s in self.sensors]
        out += [f"{s}_diff" for s in self.sensors] if self.diff else []
        return out + [f"{s}_ewma_{n}" for n in self.spans for s in self.sensors]

    def summary(self) -> dict[str, tuple[int, ...]]:
        """Facts of one block, with their shapes; places count from 1, in the block."""
        one, rows, averages = (len(self.sensors),), (self.lookback, len(self.sensors)), (len(self.spans), len(self.sensors))
        return {"n": (), "first": one, "first_value": one, "last": one, "raw": rows, "filled": rows, "average": averages, "slope": averages}

    def state(self) -> dict[str, tuple[int, ...]]:
        """What a block needs to know of its unit: the readings before it, and the unit's first values."""
        one, rows, averages = (len(self.sensors),), (self.lookback, len(self.sensors)), (len(self.spans), len(self.sensors))
        return {"before": (), "n": (), "first": one, "first_value": one, "unseen": one, "raw": rows, "filled": rows, "average": averages}


def _unpacked(numbers: np.ndarray, shapes: dict[str, tuple[int, ...]]) -> dict[str, np.ndarray]:
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])
    parts = np.split(numbers, ends[:-1], axis=1)
    return {name: part.reshape(len(numbers), *shape) for part, (name, shape) in zip(parts, shapes.items())}


def _packed(facts: dict[str, np.ndarray], shapes: dict[str, tuple[int, ...]]) -> np.ndarray:
    return np.concatenate([facts[name].reshape(len(facts["n"]), -1) for name in shapes], axis=1)


def _lists(numbers: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(numbers) + 1, dtype=np.int32) * numbers.shape[1]), pa.array(numbers.ravel()))


class Series(NamedTuple):
    """Blocks laid end to end, each behind ``gap`` rows for the readings before it."""

    values: np.ndarray
    first: np.ndarray
    sizes: np.ndarray
    gap: int

    def own(self) -> np.ndarray:
        """The rows of the blocks' own readings."""
        return np.repeat(self.first - np.cumsum(self.sizes) + self.sizes, self.sizes) + np.arange(self.sizes.sum())

    def before(self) -> np.ndarray:
        return self.first[:, None] + np.arange(-self.gap, 0)

    def ends(self) -> np.ndarray:
        return (self.first + self.sizes)[:, None] + np.arange(-self.gap, 0)

    def filled(self, before: np.ndarray) -> np.ndarray:
        """Each sensor's last known value up to every row; ``before`` holds those of the rows before the blocks."""
        values = self.values.copy()
        values[self.before()] = before
        latest = np.maximum.accumulate(np.where(np.isnan(values), -1, np.arange(len(values))[:, None]), axis=0)
        begin = np.repeat(self.first - self.gap, self.sizes + self.gap)[:, None]
        return np.where(latest >= begin, np.take_along_axis(values, np.maximum(latest, 0), 0), np.nan)


def _laid_out(rows: pa.ListArray, sensors: Sequence[str], gap: int) -> Series:
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    series = Series(np.full((int((sizes + gap).sum()), len(sensors)), np.nan), np.cumsum(sizes + gap) - sizes, sizes, gap)
    entries, own = rows.flatten(), series.own()
    for column, sensor in enumerate(sensors):
        series.values[own, column] = entries.field(sensor).to_numpy(zero_copy_only=False)
    return series


def moving_averages(series: Series, spans: Sequence[int], average: np.ndarray, unseen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exponentially weighted averages of every row, and per block the last ones and their slopes.

    All blocks advance together, a reading at a time.  A block starts from ``average``,
    (block, span, sensor), last changed ``unseen`` readings before it.  A missing value keeps the
    average and lessens its weight against the next value.  The slope tells by how much the last
    average changes with the one at the block's first value.
    """
    alpha = 2 / (np.array(spans, float)[:, None] + 1)
    order = np.argsort(-series.sizes, kind="stable")
    first, sizes = series.first[order], series.sizes[order]
    average, slope = average[order], np.ones_like(average)
    weight = (1 - alpha) ** np.nan_to_num(unseen[order])[:, None, :]
    out = np.full((len(series.values), *average.shape[1:]), np.nan)
    for step, active in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]), side="left").tolist()):
        rows = first[:active] + step
        value = series.values[rows][:, None, :]
        now, held, known = average[:active], weight[:active], ~np.isnan(value)
        held *= 1 - alpha
        total = held + alpha
        started = ~np.isnan(now)
        new = np.where(started, (held * now + alpha * value) / total, value)
        slope[:active] *= np.where(started & known, held / total, 1)
        np.copyto(now, new, where=known & (now != value))
        np.copyto(held, 1, where=known)
        out[rows] = now
    back = np.argsort(order)
    return out, average[back], slope[back]


def _summaries(series: Series, wanted: Wanted) -> np.ndarray:
    """What later blocks need to know of each block (:meth:`Wanted.summary`)."""
    own = series.values[series.own()]
    starts = np.cumsum(series.sizes) - series.sizes
    place = (np.arange(len(own)) - np.repeat(starts, series.sizes) + 1.0)[:, None]
    first = np.minimum.reduceat(np.where(np.isnan(own), np.inf, place), starts, axis=0)
    last = np.maximum.reduceat(np.where(np.isnan(own), -np.inf, place), starts, axis=0)
    seen = np.isfinite(first)
    value = np.take_along_axis(own, (starts[:, None] + np.where(seen, first, 1) - 1).astype(np.int64), 0)
    none = np.full((len(starts), len(wanted.spans), own.shape[1]), np.nan)
    _, average, slope = moving_averages(series, wanted.spans, none, np.zeros_like(first))
    facts = {"n": series.sizes.astype(float), "first": np.where(seen, first, np.nan), "first_value": np.where(seen, value, np.nan), "last": np.where(seen, last, np.nan)}
    facts |= {"raw": series.values[series.ends()], "filled": series.filled(np.nan)[series.ends()], "average": average, "slope": slope}
    return _packed(facts, wanted.summary())


def _states(summaries: np.ndarray, wanted: Wanted) -> np.ndarray:
    """The :meth:`Wanted.state` of each block of one unit, from the summaries of all in order."""
    blocks = _unpacked(summaries, wanted.summary())
    alpha = 2 / (np.array(wanted.spans, float)[:, None] + 1)
    states = {name: np.full((len(summaries), *shape), np.nan) for name, shape in wanted.state().items()}
    now = {name: np.full(shape, np.nan) for name, shape in wanted.state().items()}
    before, last = 0, np.full(len(wanted.sensors), np.nan)
    for at in range(len(summaries)):
        block = {name: values[at] for name, values in blocks.items()}
        for name in ("raw", "filled", "average"):
            states[name][at] = now[name]
        states["before"][at], states["unseen"][at] = before, before - last
        n = int(min(block["n"], wanted.lookback))
        filled = np.where(np.isnan(block["filled"]), now["filled"][-1], block["filled"])
        now["raw"] = np.concatenate([now["raw"], block["raw"][-n:]])[-wanted.lookback :]
        now["filled"] = np.concatenate([now["filled"], filled[-n:]])[-wanted.lookback :]
        seen, value, average = ~np.isnan(block["first"]), block["first_value"], now["average"]
        weight = (1 - alpha) ** (before + block["first"] - last)
        begun = np.where(np.isnan(average) | (average == value), value, (weight * average + alpha * value) / (weight + alpha))
        now["average"] = np.where(seen, block["average"] + block["slope"] * (begun - value), average)
        last = np.where(seen, before + block["last"], last)
        new = seen & np.isnan(now["first"])
        now["first"] = np.where(new, before + block["first"], now["first"])
        now["first_value"] = np.where(new, value, now["first_value"])
        before += int(block["n"])
    states["n"][:], states["first"][:], states["first_value"][:] = before, now["first"], now["first_value"]
    return _packed(states, wanted.state())


def _portions(batch: pa.RecordBatch, wanted: Wanted) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of blocks that hold few enough readings to evaluate their features at once."""
    # Windows take about 32 numbers for each value while they are put together.
    columns = max(1, len(wanted.names()), 32 * len(wanted.sensors))
    sizes = batch.column("rows").value_lengths().to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // max(1, CELLS // columns)
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def packed_blocks(readings: DataFrame, wanted: Wanted, keep: Sequence[str] = (), spec: SeriesSpec = SeriesSpec()) -> DataFrame:
    """One row per unit and block: its readings in order (``rows``) and, in units of several blocks, its ``state``.

    The blocks are written once.  ``keep`` names further columns of the readings to pack.
    """
    others = [c for c in keep if c not in wanted.sensors]
    reading = F.struct(F.col(spec.cycle).alias("cycle"), *[finite(s).cast("double").alias(s) for s in wanted.sensors], *others)
    keys = [*spec.unit, BLOCK]
    blocks = reuse(readings.withColumn(BLOCK, spec.block()).groupBy(*keys).agg(F.array_sort(F.collect_list(reading)).alias("rows")))
    long_units = blocks.where(F.col(BLOCK) > 0).select(*spec.unit).distinct()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _portions(batch, wanted):
                facts = _summaries(_laid_out(part.column("rows"), wanted.sensors, wanted.lookback), wanted)
                yield pa.RecordBatch.from_arrays([*[part.column(k) for k in keys], _lists(facts)], [*keys, "facts"])

    def pass_on(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by(BLOCK)
        states = _states(np.stack(unit["facts"].to_numpy()), wanted)
        return pa.table([*[unit[k] for k in keys], _lists(states)], [*keys, "state"])

    types = {f.name: f.dataType.simpleString() for f in blocks.schema}
    head = ", ".join(f"`{k}` {types[k]}" for k in keys)
    summaries = blocks.join(long_units, list(spec.unit), "left_semi").select(*keys, "rows").mapInArrow(summarise, f"{head}, facts array<double>")
    states = summaries.groupBy(*spec.unit).applyInArrow(pass_on, f"{head}, state array<double>")
    return blocks.join(states, keys, "left")


class Evaluation(NamedTuple):
    """How features come from packed blocks: ``evaluate`` turns batches of ``blocks`` into batches of readings with ``schema``."""

    blocks: DataFrame
    evaluate: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: str


def evaluation(
    blocks: DataFrame,
    wanted: Wanted,
    keep: Sequence[str] = (),
    spec: SeriesSpec = SeriesSpec(),
    sensors: Sequence[str] | None = None,
    only: Collection[str] | None = None,
) -> Evaluation:
    """The :class:`Evaluation` of the ``wanted`` features, a row per reading with its ``keep`` columns.

    ``sensors`` limits the features to those of some packed sensors, ``only`` to those named.
    """
    part = wanted._replace(sensors=tuple(wanted.sensors if sensors is None else sensors))
    chosen = [wanted.sensors.index(s) for s in part.sensors]
    every, shapes = part.names(), wanted.state()
    names = [n for n in every if only is None or n in only]
    width = sum(int(np.prod(shape)) for shape in shapes.values())

    def features(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        """Per feature its values and, where NaN isn't what tells missing ones, which are missing."""
        series = _laid_out(batch.column("rows"), part.sensors, wanted.lookback)
        numbers = np.full((batch.num_rows, width), np.nan)
        given = batch.column("state").is_valid().to_numpy(zero_copy_only=False)
        numbers[given] = batch.column("state").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        state = {name: values[..., chosen] if values.ndim > 1 else values for name, values in _unpacked(numbers, shapes).items()}
        series.values[series.before()] = state["raw"]
        own = series.own()
        for span in window_spans(series.values, part.windows).values() if part.windows else ():
            none = span.n[own] == 0
            deviation = np.sqrt(span.squares[own] / np.maximum(span.n[own] - 1, 1))
            for facts in (span.mean[own], deviation, span.low[own], span.high[own]):
                yield from ((facts[:, k], none[:, k]) for k in range(len(chosen)))
        columns = [trailing_slopes(series.values, part.trend)[own]] if part.trend else []
        place = np.arange(len(own)) - np.repeat(np.cumsum(series.sizes) - series.sizes, series.sizes) + 1
        if part.lags:
            filled = series.filled(state["filled"])
            # A unit of one block knows its first values itself.
            known = np.where(np.isnan(series.values[own]), np.inf, place[:, None])
            starts = np.cumsum(series.sizes) - series.sizes
            first = np.minimum.reduceat(known, starts, axis=0)
            value = series.values[own][(starts[:, None] + np.where(np.isfinite(first), first, 1) - 1).astype(np.int64), np.arange(len(chosen))]
            first = np.where(given[:, None], state["first"], first)
            value = np.where(given[:, None], state["first_value"], value)
            n = np.where(given, state["n"], series.sizes)[:, None]
            for k in part.lags:
                fallback = np.repeat(np.where(first + k <= n, value, np.nan), series.sizes, axis=0)
                lagged = filled[own - k]
                columns.append(np.where(np.isnan(lagged), fallback, lagged))
        if part.diff:
            begins = (place == 1) & np.repeat(~(state["before"] > 0), series.sizes)
            here = series.values[own]
            columns.append(here - np.where(begins[:, None], here, series.values[own - 1]))
        if part.spans:
            averages, _, _ = moving_averages(series, part.spans, state["average"], state["unseen"])
            columns += list(averages[own].transpose(1, 0, 2))
        for facts in columns:
            yield from ((facts[:, k], None) for k in range(len(chosen)))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in _portions(batch, part):
                rows = portion.column("rows")
                owner = pa.array(np.repeat(np.arange(portion.num_rows), rows.value_lengths().to_numpy(zero_copy_only=False)))
                entries = rows.flatten()
                head = [*[portion.column(k).take(owner) for k in spec.unit], *[entries.field(c) for c in ("cycle", *keep)]]
                found = [pa.array(values, mask=none, from_pandas=none is None) for n, (values, none) in zip(every, features(portion)) if n in names] if names else []
                yield pa.RecordBatch.from_arrays([*head, *found], [*spec.unit, spec.cycle, *keep, *names])

    types = {f.name: f.dataType.simpleString() for f in blocks.schema}
    packed = {f.name: f.dataType.simpleString() for f in blocks.schema["rows"].dataType.elementType}
    head = [*[f"`{k}` {types[k]}" for k in spec.unit], f"`{spec.cycle}` {packed['cycle']}", *[f"`{c}` {packed[c]}" for c in keep]]
    return Evaluation(blocks.select(*spec.unit, "rows", "state"), evaluate, ", ".join([*head, *[f"`{n}` double" for n in names]]))


def block_features(
    blocks: DataFrame,
    wanted: Wanted,
    keep: Sequence[str] = (),
    spec: SeriesSpec = SeriesSpec(),
    sensors: Sequence[str] | None = None,
    only: Collection[str] | None = None,
) -> DataFrame:
    """The readings of packed blocks with the features that :func:`evaluation` describes."""
    how = evaluation(blocks, wanted, keep, spec, sensors, only)
    return how.blocks.mapInArrow(how.evaluate, how.schema)


def rolling_features(
    readings: DataFrame,
    sensors: Sequence[str],
    windows: Sequence[int] = (),
    trend: int | None = None,
    spec: SeriesSpec = SeriesSpec(),
    *,
    lags: Sequence[int] = (),
    diff: bool = False,
    spans: Sequence[int] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per reading ``{sensor}_rolling_{mean, std, min, max}_{window}`` and, with ``trend``, ``{sensor}_slope_{trend}``.

    A window holds the reading and those before it in its unit.  Missing and non-finite
    values don't count; statistics of a window without values are NULL, the sample
    deviation of one value is 0.

    ``{sensor}_lag_{k}`` is the last known value at least ``k`` readings back, else the unit's
    first one if some reading is ``k`` after it.  ``{sensor}_diff`` is the change from the
    reading before, 0 at the unit's first.  ``{sensor}_ewma_{span}`` has no bias adjustment.
    """
    wanted = Wanted(tuple(sensors), tuple(windows), trend, tuple(lags), diff, tuple(spans))
    return block_features(packed_blocks(readings, wanted, keep, spec), wanted, keep, spec)
