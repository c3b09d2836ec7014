"""Connected components of a link table, by repeated contraction on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.session import reuse


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Give every linked node the label of its component: columns ``node`` and ``label``.

    In each round every node moves to the neighbour, or itself, that comes first in a
    random order drawn for the round; links are rewritten to the new places and those
    inside one place fall away.  A constant share of the places disappears per round,
    so long chains take a logarithmic number of rounds, and minima combine before the
    shuffle, so a hub with very many links does not meet in one task.  The label is
    one node of the component, not necessarily the smallest.

    Null nodes and links of a node to itself add nothing; an empty table gives an
    empty result.
    """
    links = reuse(
        links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct()
    )
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not links.isEmpty():
        order = lambda column: F.struct(F.xxhash64(column, F.lit(turn)).alias("place"), F.col(column).alias("node"))
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = reuse(
            ends.groupBy(F.col("a").alias("old"))
            .agg(F.min(order("b")).alias("first"))
            .select("old", F.least("first", order("old"))["node"].alias("new"))
        )
        labels = reuse(
            labels.join(moves, F.col("label") == F.col("old"), "left").select(
                "node", F.coalesce("new", "label").alias("label")
            )
        )
        links = reuse(
            links.join(moves, F.col("a") == F.col("old"))
            .select(F.col("new").alias("a"), "b")
            .join(moves, F.col("b") == F.col("old"))
            .select("a", F.col("new").alias("b"))
            .where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        turn += 1
    return labels
