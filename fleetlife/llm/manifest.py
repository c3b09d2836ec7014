"""Merkle manifest of a dataset: proof that single rows belong to it, from stored hash states.

Rows are hashed into leaves.  The leaves of a group (a language, say) stand in id order;
every ``FANOUT`` neighbours are hashed into a parent until one node, the group's
subroot, is left, and the subroots form the top tree in the same way.  A parent keeps a
copy of its SHA-256 state before each child.  To see which root a changed row would
give, folding resumes that state, adds the new digest and the siblings to its right, and
goes on at the parent: what stands to the left is never hashed again.

Trees are built in subtrees of ``SUBTREE`` nodes, one group of rows each, so that no
task holds more, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm import sha_states as sha
from fleetlife.session import reuse

FANOUT = 8
SUBTREE = FANOUT**4


class Level(NamedTuple):
    """The children of one tree level and, per slot and parent, the parent's state before that child."""

    children: np.ndarray
    before: np.ndarray


def parents(children: np.ndarray) -> tuple[Level, np.ndarray]:
    """Hash neighbours together; returns the level with its kept states, and the parents' digests."""
    n = children.shape[1]
    total = -(-n // FANOUT)
    texts = sha.hex_blocks(children)
    states = np.repeat(sha.START, total, axis=1)
    before = np.empty((FANOUT, 8, total), np.uint32)
    for slot in range(FANOUT):
        before[slot] = states
        here = texts[:, slot::FANOUT]
        states[:, : here.shape[1]] = sha.absorb(states[:, : here.shape[1]], here)
    return Level(children, before), sha.finish(states, _family_sizes(n))


def _family_sizes(n: int) -> np.ndarray:
    return np.minimum(FANOUT, n - FANOUT * np.arange(-(-n // FANOUT)))


def subtree(nodes: np.ndarray, total: int) -> tuple[list[Level], np.ndarray]:
    """Levels and top digest of one subtree of a tree with ``total`` nodes.

    A tree that fits into one subtree ends when one node is left; in a larger one every
    subtree has full height, so that all tops stand on the same level.
    """
    levels = []
    while nodes.shape[1] > 1 or (total > SUBTREE and FANOUT ** len(levels) < SUBTREE):
        level, nodes = parents(nodes)
        levels.append(level)
    return levels, nodes


class Folding:
    """Digests on their way to the root, each from its own place, with the siblings they pass."""

    def __init__(self, places: np.ndarray, digests: np.ndarray) -> None:
        self.places, self.digests = places, digests
        self.proofs = np.repeat(sha.START, len(places), axis=1)
        self.passed = np.zeros(len(places), np.int64)

    def climb(self, levels: Sequence[Level]) -> None:
        for level in levels:
            slots, families = self.places % FANOUT, self.places // FANOUT
            sizes = _family_sizes(level.children.shape[1])[families]
            states = level.before[slots, :, families].T.copy()
            texts, own = sha.hex_blocks(level.children), sha.hex_blocks(self.digests)
            for slot in range(FANOUT):
                sibling = np.flatnonzero((slots != slot) & (slot < sizes))
                blocks = texts[:, families[sibling] * FANOUT + slot]
                self.proofs[:, sibling] = sha.absorb(self.proofs[:, sibling], blocks)
                self.passed[sibling] += 1
                right = slots[sibling] < slot
                here = np.flatnonzero(slots == slot)
                moved = np.concatenate([here, sibling[right]])
                states[:, moved] = sha.absorb(states[:, moved], np.concatenate([own[:, here], blocks[:, right]], axis=1))
            self.digests, self.places = sha.finish(states, sizes), families


# The way from one node to the root, as bytes: per level the number of siblings and the
# node's slot, the parent's state before that slot, and the digests of all children.


def _pack(levels: Sequence[Level], place: int) -> bytes:
    out = []
    for level in levels:
        slot, place = place % FANOUT, place // FANOUT
        family = level.children[:, place * FANOUT : (place + 1) * FANOUT]
        out += [bytes([family.shape[1], slot]), *sha.to_bytes(level.before[slot][:, [place]]), *sha.to_bytes(family)]
    return b"".join(out)


def _unpack(way: bytes) -> list[tuple[int, Level]]:
    out, at = [], 0
    while at < len(way):
        size, slot = way[at], way[at + 1]
        words = sha.from_bytes([way[at + 2 : at + 34 + 32 * size]])
        out.append((slot, Level(words[:, 1:], np.repeat(words[None, :, :1], FANOUT, axis=0))))
        at += 34 + 32 * size
    return out


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, from 0 in ``order`` within ``tree``, and ``total``, the rows of the tree.

    Rows are sorted over the cluster; only counts per partition are summed up.
    """
    mark = F.monotonically_increasing_id()
    placed = reuse(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("_mark", mark))
    part = F.shiftright("_mark", 33).alias("_part")
    runs = placed.groupBy("tree", part).agg(F.min("_mark").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        "tree", "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(tree).alias("total")
    )
    return placed.withColumn("_part", part).join(starts, ["tree", "_part"]).select(
        *rows.columns, (F.col("_mark") - F.col("_first") + F.col("_before")).alias("place"), "total"
    )


def _in_subtrees(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("subtree", F.floor(F.col("place") / SUBTREE))


def _tops(nodes: DataFrame) -> DataFrame:
    """The top digest of every subtree: ``tree, place, total, digest`` of the next tree upwards."""

    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        total = rows["total"][0].as_py()
        digest = subtree(sha.from_bytes(rows["digest"].to_pylist()), total)[1]
        first = rows.slice(0, 1)
        return pa.table([first["tree"], first["subtree"], pa.array([-(-total // SUBTREE)]), sha.to_bytes(digest)], ["tree", "place", "total", "digest"])

    rows = _in_subtrees(nodes).select("tree", "subtree", "place", "total", "digest")
    return rows.groupBy("tree", "subtree").applyInArrow(top, "tree string, place long, total long, digest binary")


def _ways(nodes: DataFrame) -> DataFrame:
    """Per node ``tree, place``, the ``way`` to the top of its tree and the ``top`` digest."""
    schema = "tree string, place long, way binary, top binary"
    if nodes.where(F.col("total") > 1).isEmpty():
        return nodes.select("tree", "place", F.lit(b"").alias("way"), F.col("digest").alias("top"))
    above = _ways(reuse(_tops(nodes)))

    def lead(rows: pa.Table, higher: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels, _ = subtree(sha.from_bytes(rows["digest"].to_pylist()), rows["total"][0].as_py())
        rest, top = higher["way"][0].as_py(), higher["top"][0].as_py()
        ways = [_pack(levels, place) + rest for place in range(rows.num_rows)]
        return pa.table([rows["tree"], rows["place"], pa.array(ways, pa.binary()), pa.array([top] * rows.num_rows, pa.binary())], ["tree", "place", "way", "top"])

    left = _in_subtrees(nodes).groupBy("tree", "subtree")
    return left.cogroup(above.withColumnRenamed("place", "subtree").groupBy("tree", "subtree")).applyInArrow(lead, schema)


def row_hash(columns: Sequence[str | Column]) -> Column:
    """SHA-256 (32 bytes) of a row: per column ``-`` for null, else its UTF-8 length, ``:`` and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def verify_rows(rows: DataFrame, id_column: str = "doc_id", group_column: str = "lang", leaf: str = "leaf", current: str = "current") -> DataFrame:
    """Check every row's ``current`` hash against the manifest of all ``leaf`` hashes.

    ``rows`` holds one row per dataset row with both hashes (see :func:`row_hash`).
    Returns the id with ``leaf``, ``subroot`` and ``root`` of the manifest,
    ``proof_sha256`` (hash of all siblings on the way up), ``folded_root`` (the root that
    the current hash gives with the original siblings) and ``verified``, whether it is
    the manifest's root.  All hashes are lowercase hex.

    Groups are ordered by name, the null group first; rows with equal ids by their leaf,
    null ids first.  A null ``current`` stands for a row that is gone and is never verified:
    its folded root is null.  Other columns are not read; an empty table gives an empty result.
    """
    # A prefix keeps the null group apart from the empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    hashed = rows.select(tree.alias("tree"), F.col(id_column).alias("id"), F.col(leaf).alias("digest"), F.col(current).alias("current"))
    leaves = reuse(_numbered(hashed, ["id", "digest"]))
    groups = reuse(_ways(reuse(_tops(leaves))))
    subroots = groups.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    subroots = reuse(_numbered(subroots, ["name"]))
    roots = _ways(subroots).join(subroots.select("place", "name"), "place").select(
        F.col("name").alias("tree"), F.col("way").alias("last_way"), F.col("top").alias("root")
    )
    ways = groups.join(roots, "tree").select(
        "tree", F.col("place").alias("subtree"), F.concat("way", "last_way").alias("way"), F.col("top").alias("subroot"), "root"
    )

    def fold(part: pa.Table, above: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        levels, _ = subtree(sha.from_bytes(part["digest"].to_pylist()), part["total"][0].as_py())
        known = part["current"].is_valid()
        digests = sha.from_bytes(part["current"].fill_null(bytes(32)).to_pylist())
        folding = Folding(np.arange(part.num_rows), digests)
        folding.climb(levels)
        for slot, level in _unpack(above["way"][0].as_py()):
            folding.places = np.full(part.num_rows, slot)
            folding.climb([level])
        hexed = lambda words: pa.array([digest.hex() for digest in sha.to_bytes(words)], pa.string())
        same = lambda name: pa.array([above[name][0].as_py().hex()] * part.num_rows, pa.string())
        folded = pa.compute.if_else(known, hexed(folding.digests), pa.scalar(None, pa.string()))
        leaves = pa.array([digest.hex() for digest in part["digest"].to_pylist()], pa.string())
        proofs = hexed(sha.finish(folding.proofs, folding.passed))
        return pa.table([part["id"], leaves, same("subroot"), same("root"), proofs, folded], ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    schema = f"id {hashed.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    folded = _in_subtrees(leaves).groupBy("tree", "subtree").cogroup(ways.groupBy("tree", "subtree")).applyInArrow(fold, schema)
    return folded.select(
        F.col("id").alias(id_column), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
