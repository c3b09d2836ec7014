"""Near-duplicate embeddings: all pairs above a cosine, found by an epsilon grid order join.

Unit vectors are projected on the axes along which vectors of a label vary most, cut into grid
cells and sorted by them, so that neighbours in the order tend to be close.  Intervals of
the order are then joined recursively.  A pair of intervals is skipped if their boxes on
those axes are too far apart, and counted without a look at its vectors if both lie
in one ball small enough; only what is left is split, and compared exactly at the end.

The recursion runs on two scales: between blocks of the order as joins of small tables,
one level of a tree of intervals at a time, and inside a pair of blocks in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.components import connected_components
from fleetlife.session import reuse

MIN_COSINE = 0.93
AXES = 8
"""Leading principal axes that make up the grid."""
CELLS = 4
"""Grid cells per largest distance of two linked vectors."""
FIT_VALUES = 1 << 21
"""Size of the sample, in numbers, that the axes are fitted on.  They steer the order, not the result."""
BLOCK_VALUES = 1 << 18
"""Size of a block of the order, in numbers."""
BRANCH_BITS = 5
"""So many bits of a block's number are one level of the tree: 32 intervals make one of the next, so that few levels need queries."""
LEAF = 256
"""Intervals of up to so many vectors are compared vector by vector."""
SLACK = 1e-6
"""Margin for rounding: closer calls than this are left to the exact comparison."""


class Interval(NamedTuple):
    """What is known of a stretch of the order: a box on the leading axes and a ball."""

    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    radius: float


def enclose(vectors: np.ndarray, places: np.ndarray) -> Interval:
    centre = vectors.mean(0)
    return Interval(places.min(0), places.max(0), centre, float(np.sqrt(((vectors - centre) ** 2).sum(1).max())))


def far(a: Interval, b: Interval, reach: float) -> bool:
    """No vector of one is within ``reach`` of any of the other."""
    gap = np.maximum(0, np.maximum(a.low - b.high, b.low - a.high))
    return float(np.sqrt(gap @ gap)) > reach + SLACK


def near(a: Interval, b: Interval, reach: float) -> bool:
    """Every vector of one is within ``reach`` of every one of the other."""
    return float(np.linalg.norm(a.centre - b.centre)) + a.radius + b.radius < reach - SLACK


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def leading_axes(sample: np.ndarray, labels: np.ndarray, axes: int) -> np.ndarray:
    """Directions, as columns, in which vectors vary most around the mean of their label."""
    _, group = np.unique(labels, return_inverse=True)
    means = np.zeros((group.max(initial=-1) + 1, sample.shape[1]))
    np.add.at(means, group, sample)
    centred = sample - (means / np.bincount(group)[:, None])[group]
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :axes]


class Links:
    """Links between the vectors of two blocks, or inside one (``right`` is then ``left``).

    ``counts`` says how many vectors each one is linked to, itself included; ``pairs``
    holds enough of the links to connect all that they connect.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, axes: np.ndarray, min_cosine: float) -> None:
        self.sides, self.same, self.min_cosine = (left, right), left is right, min_cosine
        self.places = (left @ axes, right @ axes)
        self.reach = math.sqrt(2 - 2 * min_cosine)
        self.counts = (np.zeros(len(left), np.int64), np.zeros(len(right), np.int64))
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []
        self.seen: dict[tuple[int, int, int], Interval] = {}

    def interval(self, side: int, part: slice) -> Interval:
        key = (side, part.start, part.stop)
        if key not in self.seen:
            self.seen[key] = enclose(self.sides[side][part], self.places[side][part])
        return self.seen[key]

    def join(self, a: slice, b: slice) -> None:
        """Join two intervals; inside one block ``a`` is ``b`` or comes before it."""
        one, other = self.interval(0, a), self.interval(1, b)
        if far(one, other, self.reach):
            return
        within = self.same and a == b
        if near(one, other, self.reach):
            self.counts[0][a] += b.stop - b.start
            self.counts[1][b] += 0 if within else a.stop - a.start
            self.pairs.append((np.full(b.stop - b.start, a.start), np.arange(b.start, b.stop)))
            self.pairs.append((np.arange(a.start, a.stop), np.full(a.stop - a.start, b.start)))
        elif max(a.stop - a.start, b.stop - b.start) > LEAF:
            for left in _halves(a):
                for right in _halves(b):
                    if not within or left.start <= right.start:
                        self.join(left, right)
        else:
            linked = self.sides[0][a] @ self.sides[1][b].T >= self.min_cosine
            if within:
                np.fill_diagonal(linked, True)
            self.counts[0][a] += linked.sum(1)
            self.counts[1][b] += 0 if within else linked.sum(0)
            self.pairs += [(rows + a.start, columns + b.start) for rows, columns in spanning_links(linked)]


def _halves(part: slice) -> list[slice]:
    if part.stop - part.start <= LEAF:
        return [part]
    middle = (part.start + part.stop) // 2
    return [slice(part.start, middle), slice(middle, part.stop)]


def spanning_links(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of the links in a matrix, enough to connect all that they connect: one per row and column at most."""
    open_rows, open_columns = linked.any(1), linked.any(0)
    for row in np.flatnonzero(open_rows):
        front = [row] if open_rows[row] else []
        open_rows[row] = False
        while front:
            here = front.pop()
            columns = np.flatnonzero(linked[here] & open_columns)
            open_columns[columns] = False
            yield np.full(len(columns), here), columns
            for column in columns:
                rows = np.flatnonzero(linked[:, column] & open_rows)
                open_rows[rows] = False
                yield rows, np.full(len(rows), column)
                front += rows.tolist()


def _fitted_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Axes per vector size, fitted in a task on a bounded sample drawn by a hash of the id; only they are collected."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if parts:
            sample = np.concatenate([_matrix(part, part.column("size")[0].as_py()) for part in parts])
            trees = np.concatenate([part.column("tree").to_numpy(zero_copy_only=False).astype(str) for part in parts])
            yield pa.RecordBatch.from_arrays([pa.array([leading_axes(unit(sample), trees, AXES).ravel()])], ["axes"])

    axes = {}
    for size, count in vectors.groupBy("size").count().collect():
        rows = vectors.where(F.col("size") == size).select("tree", "size", "vector", F.xxhash64("id").alias("turn"))
        sample = rows.orderBy("turn").limit(max(2, FIT_VALUES // size)).coalesce(1)
        axes[size] = np.array(sample.mapInArrow(fit, "axes array<double>").head()["axes"]).reshape(size, -1)
    return axes


def _matrix(rows: pa.RecordBatch, size: int) -> np.ndarray:
    return rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


NODE = "tree string, size int, code long, n long, first long, low array<double>, high array<double>, centre array<double>, radius double"


def _blocks(vectors: DataFrame, axes: dict[int, np.ndarray], min_cosine: float) -> DataFrame:
    """Vectors sorted by grid cell and packed into blocks, with the facts of :class:`Interval`.

    Equal vectors stand together.  ``code`` numbers the blocks in their order.
    """
    side = max(math.sqrt(2 - 2 * min_cosine) / CELLS, 1e-4)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                places = np.floor(unit(_matrix(rows, size)) @ axes[size] / side) + (1 << 15)
                keys = [key.tobytes() for key in places.astype(">u2")]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(keys, pa.binary())], [*rows.schema.names, "cell"])

    kind = vectors.schema["vector"].dataType.simpleString()
    order = ["tree", "cell", F.xxhash64("vector"), "id"]
    placed = vectors.mapInArrow(cells, f"tree string, size int, id long, vector {kind}, cell binary")
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("cell")

    def block(parts: list[pa.RecordBatch], size: int, number: int) -> pa.RecordBatch:
        ids = np.concatenate([part.column("id").to_numpy() for part in parts])
        own = np.concatenate([_matrix(part, size) for part in parts])
        whole = unit(own)
        ball = enclose(whole, whole @ axes[size])
        code = (TaskContext.get().partitionId() << 32) + number
        tree = parts[0].column("tree")[0].as_py()
        row = {"tree": tree, "size": size, "code": code, "n": len(ids), "first": int(ids[0]), "low": ball.low, "high": ball.high, "centre": ball.centre, "radius": ball.radius, "ids": ids.tobytes(), "vectors": own.tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema([(name, BLOCK_TYPES.get(name, pa.list_(pa.float64()))) for name in row]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, tree, size, number = [], 0, None, 0, 0
        for batch in batches:
            trees, sizes, start = batch.column("tree").to_pylist(), batch.column("size").to_pylist(), 0
            for at, name in enumerate(trees):
                if rows and (name != tree or rows * size >= max(LEAF * size, BLOCK_VALUES)):
                    yield block([*held, batch.slice(start, at - start)] if at > start else held, size, number)
                    held, rows, start, number = [], 0, at, number + 1
                tree, size, rows = name, sizes[at], rows + 1
            held.append(batch.slice(start))
        if rows:
            yield block(held, size, number)

    return placed.mapInArrow(pack, f"{NODE}, ids binary, vectors binary")


BLOCK_TYPES = {"tree": pa.string(), "size": pa.int32(), "code": pa.int64(), "n": pa.int64(), "first": pa.int64(), "radius": pa.float64(), "ids": pa.binary(), "vectors": pa.binary()}


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of the tree of intervals: neighbours in one box and one ball."""

    def wrap(rows: pa.Table) -> pa.Table:
        parts = rows.sort_by("code").to_pylist()
        centres = np.array([part["centre"] for part in parts])
        centre = centres.mean(0)
        row = parts[0] | {
            "code": parts[0]["code"] >> BRANCH_BITS,
            "n": sum(part["n"] for part in parts),
            "low": np.min([part["low"] for part in parts], axis=0),
            "high": np.max([part["high"] for part in parts], axis=0),
            "centre": centre,
            "radius": float(np.max(np.linalg.norm(centres - centre, axis=1) + [part["radius"] for part in parts])),
        }
        return pa.Table.from_pylist([row], rows.schema)

    return nodes.groupBy("tree", F.shiftright("code", BRANCH_BITS)).applyInArrow(wrap, NODE)


def _compared(pairs: DataFrame, nodes: DataFrame, reach: float) -> DataFrame:
    """Pairs of intervals a level further down that aren't provably far apart, with ``linked`` where all vectors are."""
    facts = F.struct("code", "n", "first", "low", "high", "centre", "radius")
    children = nodes.select("tree", F.shiftright("code", BRANCH_BITS).alias("parent"), facts.alias("node"))
    left = children.select("tree", F.col("parent").alias("a"), F.col("node").alias("left"))
    right = children.select("tree", F.col("parent").alias("b"), F.col("node").alias("right"))
    joined = pairs.join(left, ["tree", "a"]).join(right, ["tree", "b"]).where("left.code <= right.code").select("tree", "left", "right")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for tree, *ends in zip(*(column.to_pylist() for column in batch.columns)):
                one, other = (Interval(np.array(end["low"]), np.array(end["high"]), np.array(end["centre"]), end["radius"]) for end in ends)
                if not far(one, other, reach):
                    a, b = ends
                    out.append((tree, a["code"], b["code"], a["n"], b["n"], a["first"], b["first"], near(one, other, reach)))
            columns = list(zip(*out)) or [()] * 8
            types = [pa.string(), *[pa.int64()] * 6, pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], ["tree", "a", "b", "n_a", "n_b", "first_a", "first_b", "linked"])

    return joined.mapInArrow(judge, "tree string, a long, b long, n_a long, n_b long, first_a long, first_b long, linked boolean")


def _joined_blocks(pairs: DataFrame, blocks: DataFrame, axes: dict[int, np.ndarray], min_cosine: float, kind: str) -> DataFrame:
    """Links between the vectors of block pairs: rows ``id, n`` with counts and rows ``id, other`` with links."""
    payload = F.struct("ids", "vectors")
    left = blocks.select("tree", "size", F.col("code").alias("a"), payload.alias("left"))
    right = blocks.select("tree", F.col("code").alias("b"), payload.alias("right"))
    # A block and itself travel once.
    other = F.when(F.col("a") != F.col("b"), F.col("right")).alias("right")
    joined = pairs.select("tree", "a", "b").join(left, ["tree", "a"]).join(right, ["tree", "b"]).select("size", "left", other)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                size, *ends = (column[at].as_py() for column in batch.columns)
                read = lambda end: (np.frombuffer(end["ids"], np.int64), unit(np.frombuffer(end["vectors"], kind).reshape(-1, size)))
                ids, vectors = read(ends[0])
                more_ids, more = read(ends[1]) if ends[1] else (ids, vectors)
                found = Links(vectors, more, axes[size], min_cosine)
                found.join(slice(0, len(ids)), slice(0, len(more_ids)))
                counts = found.counts[0] + found.counts[1] if found.same else np.concatenate(found.counts)
                counted = ids if found.same else np.concatenate([ids, more_ids])
                some = counts > 0
                yield _rows(counted[some], None, counts[some])
                if found.pairs:
                    a, b = (np.concatenate(side) for side in zip(*found.pairs))
                    yield _rows(ids[a], more_ids[b], None)

    return joined.mapInArrow(link, "id long, other long, n long")


def _rows(ids: np.ndarray, others: np.ndarray | None, counts: np.ndarray | None) -> pa.RecordBatch:
    nothing = pa.nulls(len(ids), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(ids), nothing if others is None else pa.array(others), nothing if counts is None else pa.array(counts)], ["id", "other", "n"])


def near_duplicate_vectors(
    embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label link at a cosine of ``min_cosine`` or more, in double precision.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    id that can be reached over links, and the vector with that id is ``kept``.

    A vector links with nothing if its label is null, or if it is null, empty, zero or holds
    a null or non-finite number; neither do vectors of different length.  Ids are whole
    numbers, taken to be unique and not null.  Other columns are not read; an empty table
    gives an empty result.
    """
    if not 0.5 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0.5 and 1")
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    size = F.size("vector")
    vectors = usable.select(F.concat_ws(":", size, F.col("label").cast("string")).alias("tree"), size.alias("size"), "id", "vector")
    axes = _fitted_axes(vectors)
    kind = np.float32 if "float" in vectors.schema["vector"].dataType.simpleString() else np.float64
    blocks = reuse(_blocks(vectors, axes, min_cosine))

    # Number the blocks as densely as their partitions allow, so that the tree is low.
    most = blocks.agg(F.max(F.col("code").bitwiseAND(F.lit((1 << 32) - 1))), F.max(F.shiftright("code", 32))).head()
    bits = (most[0] or 0).bit_length()
    number = F.shiftleft(F.shiftright("code", 32), bits) + F.col("code").bitwiseAND(F.lit((1 << 32) - 1))
    blocks = blocks.withColumn("code", number)
    height = -(-(bits + (most[1] or 0).bit_length()) // BRANCH_BITS)
    levels = [blocks.select(*[part.split()[0] for part in NODE.split(", ")])]
    for _ in range(height):
        levels.append(reuse(_parents(levels[-1])))

    reach = math.sqrt(2 - 2 * min_cosine)
    pairs = levels[-1].select("tree", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).distinct()
    credits = []
    for level in range(height, -1, -1):
        compared = reuse(_compared(pairs, levels[level], reach))
        near_pairs = compared.where("linked")
        ends = F.array(
            F.struct(F.col("a").alias("node"), F.col("n_b").alias("n"), F.col("first_b").alias("peer"), F.col("first_a").alias("first")),
            F.when(F.col("a") != F.col("b"), F.struct(F.col("b").alias("node"), F.col("n_a").alias("n"), F.col("first_a").alias("peer"), F.col("first_b").alias("first"))),
        )
        credits.append(near_pairs.select("tree", F.lit(level).alias("level"), F.inline(F.array_compact(ends))))
        pairs = compared.where("NOT linked").select("tree", "a", "b")

    links = reuse(_joined_blocks(pairs, blocks, axes, min_cosine, kind))
    credit = credits[0]
    for more in credits[1:]:
        credit = credit.unionByName(more)
    credit = reuse(credit)
    # What holds for an interval holds for every vector in it.
    above = F.explode(F.transform(F.sequence(F.lit(0), F.lit(height)), lambda k: F.struct(k.alias("level"), F.call_function("shiftright", F.col("code"), k * BRANCH_BITS).alias("node"))))
    gained = credit.groupBy("tree", "level", "node").agg(F.sum("n").alias("n"), F.min("peer").alias("peer"))
    by_block = (
        blocks.select("tree", "code", above.alias("up")).select("tree", "code", "up.*").join(gained, ["tree", "level", "node"])
        .groupBy("tree", "code").agg(F.sum("n").alias("n"), F.collect_set("peer").alias("peers"))
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, n, peers in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.frombuffer(data, np.int64)
                yield _rows(ids, None, np.full(len(ids), n))
                for peer in peers:
                    yield _rows(ids, np.full(len(ids), peer), None)

    whole = blocks.select("tree", "code", "ids").join(by_block, ["tree", "code"]).select("ids", "n", "peers").mapInArrow(unpack, "id long, other long, n long")
    links = reuse(links.unionByName(whole))
    counts = links.where("n IS NOT NULL").groupBy("id").agg((F.sum("n") - 1).alias("n_links"))
    joints = links.where("other IS NOT NULL").select("id", "other").unionByName(credit.select(F.col("first").alias("id"), F.col("peer").alias("other")))
    labels = connected_components(joints, "id", "other")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component_id"))
    components = labels.join(smallest, "label").select(F.col("node").alias("id"), "component_id")
    component = F.coalesce("component_id", "id")
    return rows.select("id").join(counts, "id", "left").join(components, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
