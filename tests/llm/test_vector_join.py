"""Near-duplicate vectors against all pairs, on small vectors made up for the tests."""

import numpy as np
import pytest

from fleetlife.llm import vector_join

COLUMNS = "vec_id long, embedding array<{}>, label int, id string, n long"


def plain_groups(vectors, min_cosine):
    """Links and smallest reachable id of every vector, by comparing all pairs."""
    found = {number: (0, number, True) for number, *_ in vectors}
    usable = [(n, np.array(v, float), label) for n, v, label in vectors if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    for key in {(label, len(v)) for _, v, label in usable}:
        ids = np.array([n for n, v, label in usable if (label, len(v)) == key])
        rows = np.stack([v / np.linalg.norm(v) for _, v, label in usable if (label, len(v)) == key])
        linked = rows @ rows.T >= min_cosine
        np.fill_diagonal(linked, True)
        reach = ids
        while True:
            further = np.array([reach[row].min() for row in linked])
            if (further == reach).all():
                break
            reach = further
        found |= {n: (int(links), int(first), bool(n == first)) for n, links, first in zip(ids, linked.sum(1) - 1, reach)}
    return found


@pytest.mark.parametrize("kind,block_values", [("float", 1 << 18), ("double", 64)])
def test_links_match_all_pairs(spark, monkeypatch, kind, block_values):
    # Small blocks, so that intervals are joined on both scales.
    monkeypatch.setattr(vector_join, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(vector_join, "LEAF", 8)
    draw = np.random.default_rng(6)
    chain = [[np.cos(at / 4), np.sin(at / 4), 0, 0, 0, 0, 0, 0] for at in range(12)]
    around = draw.normal(size=8)
    rows = [*draw.normal(size=(150, 8)), *(around + 0.05 * draw.normal(size=(80, 8))), *[around] * 60, *chain]
    rows = [(at, [float(np.float32(x)) for x in row], at % 3 % 2) for at, row in enumerate(rows)]
    odd = [None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + at, row, 1) for at, row in enumerate(odd)] + [(2000, rows[0][1], None), (2001, [1e-30] * 8, 5), (2002, [1e30] * 8, 5)]
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], COLUMNS.format(kind)).repartition(3)
    found = vector_join.near_duplicate_vectors(df)
    assert {row.vec_id: tuple(row)[1:] for row in found.collect()} == plain_groups(rows, 0.93)


def test_empty_and_unusable_tables(spark):
    df = spark.createDataFrame([(1, None, 1, "x", 1), (2, [0.0], 1, "x", 1)], COLUMNS.format("float"))
    assert sorted(map(tuple, vector_join.near_duplicate_vectors(df).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert vector_join.near_duplicate_vectors(df.limit(0)).collect() == []


def test_only_axes_reach_the_driver(spark, monkeypatch):
    rows = np.random.default_rng(2).normal(size=(50, 4)).tolist()
    df = spark.createDataFrame([(at, row, 1, "x", 1) for at, row in enumerate(rows)], COLUMNS.format("double"))

    def collected(*_):
        raise AssertionError("vectors were collected")

    for way in ("toPandas", "toArrow", "toLocalIterator"):
        monkeypatch.setattr(type(df), way, collected)
    assert vector_join.near_duplicate_vectors(df).count() == 50
