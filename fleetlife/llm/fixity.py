"""Fixity audit of web archives: where do two replicas differ, told by comparing few hashes.

Records are hashed, and hashes of ordered byte ranges are hashed again into a tree per
archive.  Replicas whose roots agree are done; below roots that differ only mismatching
branches are followed, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.session import reuse

RANGE_BYTES = 1 << 20
BRANCHES = 16


def record_hashes(records: DataFrame, archive: str = "archive", start: str = "start", record: str = "record") -> DataFrame:
    """``archive``, ``start``, ``size`` and SHA-256 ``digest`` of every record; a null record counts as empty."""
    content = F.coalesce(F.col(record).cast("binary"), F.lit(b""))
    return records.select(
        F.col(archive).alias("archive"),
        F.col(start).cast("long").alias("start"),
        F.octet_length(content).cast("long").alias("size"),
        F.sha2(content, 256).alias("digest"),
    )


def _hash_of(position: str) -> Column:
    """One hash over the digests of a group in order of position."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(position).alias("at"), F.col("digest").alias("digest"))))
    written = F.transform(ordered, lambda entry: F.concat_ws(":", entry["at"].cast("string"), entry["digest"]))
    return F.sha2(F.array_join(written, ","), 256).alias("digest")


def hash_tree(hashes: DataFrame, height: int) -> list[DataFrame]:
    """Levels of the trees, ranges of ``RANGE_BYTES`` first and one root per archive last.

    A node is the hash of the ``node`` numbers and digests below it; ``height`` levels of
    ``BRANCHES`` children each stand above the ranges.
    """
    ranges = F.floor(F.col("start") / RANGE_BYTES).cast("long")
    level = reuse(hashes.groupBy("archive", ranges.alias("node")).agg(_hash_of("start")))
    levels = [level]
    for _ in range(height):
        parent = F.floor(F.col("node") / BRANCHES).cast("long")
        level = level.groupBy("archive", parent.alias("parent")).agg(_hash_of("node")).withColumnRenamed("parent", "node")
        levels.append(level)
    return levels


def _differing(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or exist on one side only, with the digests of both sides."""
    second = second.withColumnRenamed("digest", "other")
    return first.join(second, keys, "full").where(~F.col("digest").eqNullSafe(F.col("other")))


def damaged_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas, given their ``record_hashes``.

    Returns ``archive``, ``start``, ``status`` (``changed``, ``missing`` in the second
    replica or ``extra`` there) and both digests.  A record that moved is missing at its
    old start and extra at the new one.  Records without archive or start can't be
    compared and are left out; rows repeated within a replica count once.  Empty tables
    count as replicas without records.
    """
    first, second = (reuse(side.dropna(subset=["archive", "start"]).distinct()) for side in (first, second))
    last = first.unionByName(second).agg(F.max("start")).first()[0] or 0
    height = 0
    while last // RANGE_BYTES >= BRANCHES**height:
        height += 1
    trees = list(zip(hash_tree(first, height), hash_tree(second, height)))
    open_nodes = _differing(*trees[-1], ["archive", "node"]).select("archive", F.col("node").alias("above"))
    for level in reversed(trees[:-1]):
        parent = F.floor(F.col("node") / BRANCHES).cast("long")
        below = [side.withColumn("above", parent).join(open_nodes, ["archive", "above"], "left_semi").drop("above") for side in level]
        open_nodes = _differing(*below, ["archive", "node"]).select("archive", F.col("node").alias("above"))
    open_nodes = reuse(open_nodes)
    inside = F.floor(F.col("start") / RANGE_BYTES).cast("long")
    records = [
        side.withColumn("above", inside).join(open_nodes, ["archive", "above"], "left_semi").select("archive", "start", "digest")
        for side in (first, second)
    ]
    status = F.when(F.col("other").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed")
    return _differing(*records, ["archive", "start"]).select("archive", "start", status.alias("status"), "digest", "other")
