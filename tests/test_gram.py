"""Moments of column pairs: without missing values, and of rows measured where they are made."""

import numpy as np
import pyarrow as pa

from fleetlife.operators import gram


def test_whole_rows_have_the_moments_of_rows_with_gaps():
    values = np.random.default_rng(3).normal([5, 1e6, 0.3], [1, 2, 0], (50, 3))
    whole = gram.measure(values)
    # A row without any value changes nothing, but takes the way for missing ones.
    gaps = gram.measure(np.vstack([values, np.full(3, np.nan)]))
    for name, one, other in zip(gram.Moments._fields, whole, gaps):
        assert np.allclose(one, other, atol=1e-6), name


def test_rows_are_measured_where_they_are_made(spark):
    given = spark.createDataFrame([("A", [1.0, 2.0, 4.0]), ("B", [3.0]), ("A", [7.0])], "g string, xs array<double>").repartition(2)

    def evaluate(batches):
        for batch in batches:
            x = batch.column("xs").flatten()
            owner = np.repeat(np.arange(batch.num_rows), batch.column("xs").value_lengths())
            yield pa.RecordBatch.from_arrays([batch.column("g").take(pa.array(owner)), x, pa.array(3 * x.to_numpy())], ["g", "x", "y"])

    found = {(r.g, r.col_a, r.col_b): r for r in gram.pair_moments(given, ["g"], ["x", "y"], evaluate).collect()}
    assert found["A", "x", "y"].n_rows == 4 and found["B", "x", "y"].n_rows == 1
    assert np.isclose(found["A", "x", "y"].products, 3 * np.var([1, 2, 4, 7]) * 4) and found["A", "y", "y"].max_a == 21


def test_portions_of_many_tasks_make_the_moments_of_all_rows(spark, monkeypatch):
    # Few pairs and tasks at once, so that every way of merging is taken.
    monkeypatch.setattr(gram, "PORTION", 4)
    monkeypatch.setattr(gram, "MERGED_AT_ONCE", 2)
    values = np.random.default_rng(5).normal([5, 1e3, 0.3, 0, 1], [1, 2, 0, 3, 1], (60, 5))
    values[::7, 1] = np.nan
    names = ["p", "q", "r", "s", "t"]
    df = spark.createDataFrame([("A", *row) for row in values.tolist()], ["g", *names]).repartition(7)
    found = {(r.a, r.b): r for r in gram.pair_moments(df, ["g"], names).collect()}
    assert sorted(found) == [(a, b) for a in range(5) for b in range(a, 5)]
    for (a, b), r in found.items():
        x, y = values[np.isfinite(values[:, a]) & np.isfinite(values[:, b])][:, [a, b]].T
        expected = [60, len(x), x.mean(), y.mean(), len(x) * x.var(), len(y) * y.var(), ((x - x.mean()) * (y - y.mean())).sum(), x.min(), x.max(), y.min(), y.max()]
        assert np.allclose(r[5:], expected, atol=1e-6), (a, b)
        assert (r.col_a, r.col_b) == (names[a], names[b])
