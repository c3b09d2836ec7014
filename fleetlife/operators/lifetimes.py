"""Weibull models of engine lifetimes, with engines that still run counted as censored."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.session import reuse

SHAPES = (1e-4, 1e10)
"""Range in which the shape is searched; whole-number ages below a billion stay inside."""
STEPS = 64
TOLERANCE = 1e-13


def weibull_fits(engines: DataFrame) -> DataFrame:
    """Maximum-likelihood ``shape`` and ``scale`` per data set, from ``dataset, age, failed``.

    The likelihood's slope in the shape changes its sign once.  Each pass over the counts
    per age evaluates it at ``STEPS`` shapes between the current bounds of every data set
    and keeps the interval with the change, until the bounds agree to ``TOLERANCE``.  Data
    sets whose likelihood has no finite maximum get no row.
    """
    spark = engines.sparkSession
    counts = engines.groupBy("dataset", "age").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("failures"))
    oldest = counts.groupBy("dataset").agg(
        F.max("age").alias("oldest"), F.sum("failures").alias("n_failed"), F.min(F.when(F.col("failures") > 0, F.col("age"))).alias("first")
    )
    facts = {row["dataset"]: row for row in oldest.where("first < oldest").collect()}
    # Ages relative to the oldest engine keep high powers within range.
    log_age = F.log(F.col("age") / F.col("oldest"))
    ages = reuse(counts.join(oldest.where("first < oldest"), "dataset").select("dataset", "n", "failures", log_age.alias("log_age")))
    bounds = {name: (math.log(SHAPES[0]), math.log(SHAPES[1])) for name in facts}
    weight = F.col("n") * F.exp(F.col("shape") * F.col("log_age"))

    def sums(shapes: dict[str, list[float]]) -> DataFrame:
        tried = spark.createDataFrame([(name, values) for name, values in shapes.items()], "dataset string, shapes array<double>")
        rows = ages.join(F.broadcast(tried), "dataset").select("*", F.posexplode("shapes").alias("step", "shape"))
        return rows.groupBy("dataset", "step", "shape").agg(
            F.sum(weight).alias("total"),
            (F.sum(weight * F.col("log_age")) / F.sum(weight) - 1 / F.first("shape") - F.sum(F.col("failures") * F.col("log_age")) / F.sum("failures")).alias("slope"),
        )

    while any(high - low > TOLERANCE * max(1, abs(low)) for low, high in bounds.values()):
        grid = {name: [low + (high - low) * i / STEPS for i in range(STEPS + 1)] for name, (low, high) in bounds.items()}
        rising = sums({name: [math.exp(x) for x in steps] for name, steps in grid.items()}).where("slope < 0")
        last = {row["dataset"]: row["last"] for row in rising.groupBy("dataset").agg(F.max("step").alias("last")).collect()}
        for name, steps in grid.items():
            at = min(last.get(name, 0), STEPS - 1)
            bounds[name] = (steps[at], steps[at + 1])
    fitted = sums({name: [math.exp((low + high) / 2)] for name, (low, high) in bounds.items()}).collect() if facts else []
    models = [
        (row["dataset"], row["shape"], facts[row["dataset"]]["oldest"] * (row["total"] / facts[row["dataset"]]["n_failed"]) ** (1 / row["shape"]))
        for row in fitted
    ]
    return spark.createDataFrame(models, "dataset string, shape double, scale double")
