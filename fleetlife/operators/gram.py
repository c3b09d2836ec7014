"""Moments of every pair of columns, one small matrix per task.

Each task turns its rows into one set of matrices per group: for columns a and b, over
the rows that have both, the count, means, sums of squares, sum of products and extremes.
The work per row is so a matrix product, and a task sends as much for many rows as for few.
Matrices travel in portions of some pairs each.  The same portion of all tasks is
merged in a tree, so however many columns and tasks there are, no merge holds whole matrices.

Extremes tell constant columns exactly: merged sums of squares are rarely zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGED_AT_ONCE = 256
"""Tasks whose portions are merged in one step."""
PORTION = 1024
"""Pairs of columns in a portion."""


class Moments(NamedTuple):
    """Matrices over column pairs; ``mean[a, b]`` is the mean of a over rows that also have b."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


def measure(values: np.ndarray) -> Moments:
    """Moments of the columns of ``values``; NaN and infinity count as missing."""
    present = np.isfinite(values)
    if len(values) and present.all():
        return _measure_whole(values)
    held = present.astype(float)
    known = np.where(present, values, 0.0)
    centre = known.sum(0) / np.maximum(held.sum(0), 1)
    off = np.where(present, known - centre, 0.0)
    n = held.T @ held
    shift = (off.T @ held) / np.maximum(n, 1)
    squares = np.maximum((off * off).T @ held - n * shift * shift, 0)
    products = off.T @ off - n * shift * shift.T
    low, high = np.full(n.shape, np.inf), np.full(n.shape, -np.inf)
    # Most columns are present in the same rows and share their extremes.
    patterns: dict[bytes, list[int]] = {}
    for column in range(values.shape[1]):
        patterns.setdefault(present[:, column].tobytes(), []).append(column)
    for columns in patterns.values():
        rows = present[:, columns[0]]
        if rows.any():
            low[:, columns] = np.where(present[rows], values[rows], np.inf).min(0)[:, None]
            high[:, columns] = np.where(present[rows], values[rows], -np.inf).max(0)[:, None]
    return Moments(n, centre[:, None] + shift, squares, products, low, high)


def _measure_whole(values: np.ndarray) -> Moments:
    """The same without missing values, where every pair of columns shares its rows: one product of matrices."""
    n, width = values.shape
    centre = values.mean(0)
    off = values - centre
    shift = off.mean(0)
    products = off.T @ off - n * np.outer(shift, shift)
    facts = (centre + shift, np.maximum(products.diagonal(), 0), values.min(0), values.max(0))
    mean, squares, low, high = (np.repeat(fact[:, None], width, axis=1) for fact in facts)
    return Moments(np.full((width, width), float(n)), mean, squares, products, low, high)


def merge(one: Moments, other: Moments) -> Moments:
    n = one.n + other.n
    step = np.where((one.n > 0) & (other.n > 0), other.mean - one.mean, 0.0)
    share = other.n / np.maximum(n, 1)
    mean = np.where(one.n > 0, one.mean + step * share, other.mean)
    weight = one.n * share
    return Moments(
        n,
        mean,
        one.squares + other.squares + step * step * weight,
        one.products + other.products + step * step.T * weight,
        np.minimum(one.low, other.low),
        np.maximum(one.high, other.high),
    )


class Pairs(NamedTuple):
    """Moments of pairs of columns a and b as lists, and the number of all rows, ``n_rows``."""

    n_rows: np.ndarray
    n: np.ndarray
    mean_a: np.ndarray
    mean_b: np.ndarray
    squares_a: np.ndarray
    squares_b: np.ndarray
    products: np.ndarray
    min_a: np.ndarray
    max_a: np.ndarray
    min_b: np.ndarray
    max_b: np.ndarray


def listed(m: Moments, a: np.ndarray, b: np.ndarray) -> Pairs:
    """Moments of the pairs at ``a`` and ``b``; the last column is there in every row, and so counts them."""
    n_rows = np.full(len(a), m.n[-1, -1])
    return Pairs(n_rows, m.n[a, b], m.mean[a, b], m.mean[b, a], m.squares[a, b], m.squares[b, a], m.products[a, b], m.low[a, b], m.high[a, b], m.low[b, a], m.high[b, a])


def merge_pairs(one: Pairs, other: Pairs) -> Pairs:
    n = one.n + other.n
    both = (one.n > 0) & (other.n > 0)
    share = other.n / np.maximum(n, 1)
    weight = one.n * share
    step_a, step_b = (np.where(both, late - early, 0.0) for early, late in ((one.mean_a, other.mean_a), (one.mean_b, other.mean_b)))
    return Pairs(
        one.n_rows + other.n_rows,
        n,
        np.where(one.n > 0, one.mean_a + step_a * share, other.mean_a),
        np.where(one.n > 0, one.mean_b + step_b * share, other.mean_b),
        one.squares_a + other.squares_a + step_a * step_a * weight,
        one.squares_b + other.squares_b + step_b * step_b * weight,
        one.products + other.products + step_a * step_b * weight,
        np.minimum(one.min_a, other.min_a),
        np.maximum(one.max_a, other.max_a),
        np.minimum(one.min_b, other.min_b),
        np.maximum(one.max_b, other.max_b),
    )


def _packed(pairs: Pairs) -> bytes:
    return np.stack(pairs).tobytes()


def _unpacked(data: bytes) -> Pairs:
    return Pairs(*np.frombuffer(data).reshape(len(Pairs._fields), -1))


def pair_moments(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    evaluate: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None,
) -> DataFrame:
    """One row per group of ``keys`` and pair of ``columns``, the first not after the second.

    Returns ``keys..., a, b`` (positions from 0), ``col_a, col_b``, the group's ``n_rows``, and over the rows where both
    are present and finite ``n``, ``mean_a``, ``mean_b``, ``squares_a``, ``squares_b``,
    ``products`` (sums of centred squares and products; exactly 0 for a constant column),
    ``min_a``, ``max_a``, ``min_b`` and ``max_b``; means and extremes are NULL without such rows.

    With ``evaluate``, the rows are those that it makes from batches of ``df``, which has the
    ``keys``; they are measured where they are made, and never stored or sent.
    """
    keys, columns = list(keys), list(columns)
    left, right = np.triu_indices(len(columns))
    rows = df if evaluate else df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    head = ", ".join(f"`{k}` {types[k]}" for k in keys)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, Moments] = {}
        for batch in evaluate(batches) if evaluate else batches:
            groups = [batch.column(k) for k in keys]
            codes = np.stack([c.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False) for c in groups], axis=1)
            _, firsts, group = np.unique(codes, axis=0, return_index=True, return_inverse=True)
            # The last column is there in every row, and so counts them.
            values = np.zeros((batch.num_rows, len(columns) + 1))
            for at, c in enumerate(columns):
                values[:, at] = batch.column(c).cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            for number, first in enumerate(firsts.tolist()):
                key = tuple(c[first].as_py() for c in groups)
                here = measure(values if len(firsts) == 1 else values[group.ravel() == number])
                found[key] = merge(found[key], here) if key in found else here
        for key, moments in found.items():
            part = TaskContext.get().partitionId()
            for start in range(0, len(left), PORTION):
                pairs = listed(moments, left[start : start + PORTION], right[start : start + PORTION])
                yield pa.RecordBatch.from_pylist([dict(zip(keys, key)) | {"_start": start, "_part": part, "_data": _packed(pairs)}], schema)

    arrow = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "double": pa.float64()}
    schema = pa.schema([*[(k, arrow[types[k]]) for k in keys], ("_start", pa.int32()), ("_part", pa.int32()), ("_data", pa.binary())])

    def combined(table: pa.Table) -> Pairs:
        parts = iter(table.sort_by("_part")["_data"])
        total = _unpacked(next(parts).as_py())
        for part in parts:
            total = merge_pairs(total, _unpacked(part.as_py()))
        return total

    def wrap(table: pa.Table) -> pa.Table:
        one = table.slice(0, 1).to_pylist()[0]
        return pa.Table.from_pylist([one | {"_data": _packed(combined(table))}], schema)

    def pairs(table: pa.Table) -> pa.Table:
        m = combined(table)
        start = table["_start"][0].as_py()
        a, b = left[start : start + PORTION], right[start : start + PORTION]
        vary_a, vary_b = m.min_a < m.max_a, m.min_b < m.max_b
        head = table.select(keys).take(pa.array(np.zeros(len(a), np.int64)))
        facts = {"a": a.astype(np.int32), "b": b.astype(np.int32), "col_a": [columns[at] for at in a], "col_b": [columns[at] for at in b]}
        facts |= m._asdict() | {"n_rows": m.n_rows.astype(np.int64), "n": m.n.astype(np.int64)}
        facts |= {"squares_a": m.squares_a * vary_a, "squares_b": m.squares_b * vary_b, "products": m.products * (vary_a & vary_b)}
        unknown = ("mean_a", "mean_b", "min_a", "max_a", "min_b", "max_b")
        return pa.table([*head.columns, *[pa.array(v, mask=m.n == 0 if name in unknown else None) for name, v in facts.items()]], [*keys, *facts])

    measures = "n_rows long, n long, mean_a double, mean_b double, squares_a double, squares_b double, products double, min_a double, max_a double, min_b double, max_b double"
    sent = f"{head}, _start int, _part int, _data binary"
    parts = rows.mapInArrow(partial, sent)
    merged = parts.groupBy(*keys, "_start", F.floor(F.col("_part") / MERGED_AT_ONCE)).applyInArrow(wrap, sent)
    return merged.groupBy(*keys, "_start").applyInArrow(pairs, f"{head}, a int, b int, col_a string, col_b string, {measures}")
