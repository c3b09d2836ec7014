"""Remaining-useful-life labels.

Train series run to failure: ``rul = last cycle of the unit - cycle``.  Test series
stop before failure; their truth file gives the remaining cycles after the last
reading, matched to engines by the rank of the engine id within the delivered
file: ``rul = truth + last cycle - cycle``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.functions.columns import clip_upper
from fleetlife.operators import series as S
from fleetlife.operators.series import SeriesSpec
from fleetlife.schema import RUL_CAP
from fleetlife.sources.truth import NUMBER, batch_truth_counts, classified, parse_truth_lines


def test_units(readings: DataFrame) -> DataFrame:
    """Engines of each delivered test file, ranked by engine id, with the file's engine count.

    ``n_files`` counts the test files an engine appears in.  The table has one row
    per engine and file, so its windows stay small.
    """
    units = readings.where(F.col("split") == "test").select("dataset", "split", "engine_id", "batch_id").distinct()
    per_file = Window.partitionBy("batch_id")
    ranked = units.withColumn("rank", F.dense_rank().over(per_file.orderBy("engine_id")))
    return ranked.select(
        "*",
        F.max("rank").over(per_file).alias("n_engines"),
        F.count(F.lit(1)).over(Window.partitionBy("engine_id")).alias("n_files"),
    )


def test_truth(readings: DataFrame, truth_lines: DataFrame) -> DataFrame:
    """Truth per accepted test engine: ``dataset, split, engine_id, truth_rul``.

    A file is rejected when its non-blank line count differs from its engine count
    or a non-blank line is not a number; an engine found in several test files is
    rejected.
    """
    parsed, _ = parse_truth_lines(truth_lines)
    counts = batch_truth_counts(truth_lines)
    units = test_units(readings).join(counts, "batch_id", "left")
    accepted = units.where(
        (F.col("n_files") == 1) & (F.col("n_truth") == F.col("n_engines")) & (F.col("n_bad") == 0)
    )
    matched = accepted.join(
        parsed.withColumnRenamed("line_no", "rank"), on=["batch_id", "rank"], how="inner"
    )
    return matched.select("dataset", "split", "engine_id", "truth_rul")


def delivered_ends(lines: DataFrame, truth_lines: DataFrame) -> DataFrame:
    """Last cycle of life per engine of one delivery: ``dataset, engine_id, end_cycle``.

    ``lines`` are the delivery's test readings.  The i-th non-blank truth line of a file
    belongs to its i-th smallest engine id.  Files whose lines and engines differ in
    number, or with a line that is no number, give nothing; neither does an engine found
    in several files.
    """
    engines = lines.groupBy("batch_id", "dataset", "engine_id").agg(F.max("time_cycles").alias("last_cycle"))
    in_file = Window.partitionBy("batch_id")
    ranked = engines.select(
        "*",
        F.dense_rank().over(in_file.orderBy("engine_id")).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("engine_id")).alias("n_files"),
    ).withColumn("n_engines", F.max("rank").over(in_file))
    labels = classified(truth_lines.select("batch_id", "line_no", "raw_line").distinct()).where(~F.col("blank"))
    numbered = labels.select(
        "batch_id",
        "value",
        F.row_number().over(in_file.orderBy("line_no")).alias("rank"),
        F.count(F.lit(1)).over(in_file).alias("n_engines"),
        F.count_if(~F.col("text").rlike(NUMBER)).over(in_file).alias("n_bad"),
    )
    matched = ranked.join(numbered, ["batch_id", "rank", "n_engines"]).where("n_files = 1 AND n_bad = 0 AND value IS NOT NULL")
    return matched.select("dataset", "engine_id", (F.col("last_cycle").cast("long") + F.col("value")).alias("end_cycle"))


def rul_expr() -> Column:
    life_left = F.col(S.LAST_CYCLE) - F.col("time_cycles")
    return (
        F.when(F.col("split") == "train", life_left)
        .when(F.col("split") == "test", F.col("truth_rul") + life_left)
        .cast("int")
    )


def labelled_layout(
    readings: DataFrame,
    truth_lines: DataFrame | None,
    spec: SeriesSpec = SeriesSpec(),
    *,
    carry=(),
    positions: bool = False,
    unit_info: DataFrame | None = None,
) -> DataFrame:
    """Readings laid out as series with ``rul`` (NULL for test units without accepted truth).

    Without ``truth_lines`` only train readings get a label.  ``unit_info`` adds
    further per-unit columns (such as a model split) through the block table.
    """
    info = None
    if truth_lines is not None:
        info = test_truth(readings, truth_lines)
    if unit_info is not None:
        info = unit_info if info is None else info.join(unit_info, list(spec.unit), "full_outer")
    pf = S.layout(readings, spec, carry=carry, unit_info=info, positions=positions)
    if "truth_rul" not in pf.columns:
        pf = pf.withColumn("truth_rul", F.lit(None).cast("int"))
    return pf.withColumn("rul", rul_expr())


def labelled(readings: DataFrame, truth_lines: DataFrame | None, spec: SeriesSpec = SeriesSpec()) -> DataFrame:
    """Labelled readings of both splits: the reading columns plus ``truth_rul`` and ``rul``."""
    pf = labelled_layout(readings, truth_lines, spec)
    return pf.where(F.col("rul").isNotNull()).select(*readings.columns, "truth_rul", "rul")


def clip_rul(df: DataFrame, rul_col: str = "rul", cap: int = RUL_CAP) -> DataFrame:
    """Add ``{rul_col}_clipped``: an upper cap only, NULL kept."""
    return df.withColumn(f"{rul_col}_clipped", clip_upper(rul_col, cap).cast("int"))


def normalized_cycle() -> Column:
    """Cycle as a fraction of the unit's observed life, in (0, 1]."""
    return (F.col("time_cycles").cast("double") / F.col(S.LAST_CYCLE).cast("double")).alias("cycle_norm")
