"""Hand-checkable cases for labels, cleaning, profiles, splits and metrics."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlife.functions.columns import clip_upper, rul_range
from fleetlife.operators import cleaning as C
from fleetlife.operators import evaluation as E
from fleetlife.operators import labels as L
from fleetlife.operators import profiling as P
from fleetlife.operators import quantiles as Q
from fleetlife.operators.splitting import model_splits
from fleetlife.sources.readings import readings
from fleetlife.sources.truth import parse_truth_lines


def test_truth_lines_strip_space_and_quarantine_bad_lines(spark):
    # made-up truth-file lines, including a corrupted one and a conflicting repeat
    lines = spark.createDataFrame(
        [(1, 7, 1, "112 "), (2, 7, 2, "\t+9\r"), (3, 7, 3, ""), (4, 7, 4, "1x"), (5, 8, 1, "5"), (6, 8, 1, "6"), (7, 8, 2, "3"), (8, 8, 2, "3 ")],
        "truth_id long, batch_id long, line_no int, raw_line string",
    )
    parsed, quarantined = parse_truth_lines(lines)
    assert sorted(map(tuple, parsed.collect())) == [(7, 1, 112), (7, 2, 9), (8, 2, 3)]
    reasons = {(r.batch_id, r.line_no): r.reason for r in quarantined.collect()}
    assert reasons == {(7, 4): "not_a_number", (8, 1): "conflicting_repeat"}


def _readings(spark, rows):
    """Readings from made-up lines built by each test."""
    df = spark.createDataFrame(
        rows, "engine_id long, time_cycles int, dataset string, split string, batch_id long, received_at timestamp, x double"
    )
    return readings(df, ["batch_id", "x"])


def test_test_labels_follow_rank_of_engine_id(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    rows = []
    for engine, n in ((30, 5), (10, 2), (20, 1)):
        rows += [(engine, c, "DS01", "test", 9, t, 1.0) for c in range(1, n + 1)]
    r = _readings(spark, rows)
    # made-up truth file: line i belongs to the i-th smallest engine id (10, 20, 30)
    truth = spark.createDataFrame([(1, 9, 1, "10 "), (2, 9, 2, "20 "), (3, 9, 3, "30 "), (4, 9, 4, "")], "truth_id long, batch_id long, line_no int, raw_line string")
    got = {(x.engine_id, x.time_cycles): x.rul for x in L.labelled(r, truth).collect()}
    assert [got[(30, c)] for c in range(1, 6)] == [34, 33, 32, 31, 30]
    assert [got[(10, c)] for c in (1, 2)] == [11, 10]
    assert got[(20, 1)] == 20


def test_test_file_with_wrong_line_count_gives_no_labels(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    r = _readings(spark, [(1, 1, "DS01", "test", 9, t, 1.0), (2, 1, "DS01", "test", 9, t, 1.0)])
    truth = spark.createDataFrame([(1, 9, 1, "10 ")], "truth_id long, batch_id long, line_no int, raw_line string")
    assert L.labelled(r, truth).count() == 0


def test_earliest_copy_wins_and_copies_are_counted(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    df = spark.createDataFrame(
        [(1, 1, "DS01", "train", 5, t1, 2.0), (1, 1, "DS01", "train", 4, t0, 1.0), (1, 1, "DS01", "train", 4, t0, 1.0), (None, 1, "DS01", "train", 4, t0, 1.0)],
        "engine_id long, time_cycles int, dataset string, split string, batch_id long, received_at timestamp, x double",
    )
    rows = readings(df, ["batch_id", "x"], with_copies=True).collect()
    assert len(rows) == 1 and rows[0].batch_id == 4 and rows[0].x == 1.0 and rows[0].n_copies == 3


def test_clip_and_ranges(spark):
    df = spark.createDataFrame([(124,), (125,), (126,), (None,), (0,), (1,), (50,), (51,)], "rul int")
    got = df.select(clip_upper("rul", 125).alias("c"), rul_range(clip_upper("rul", 125)).alias("r")).collect()
    assert [g.c for g in got] == [124, 125, 125, None, 0, 1, 50, 51]
    assert [g.r for g in got] == ["100-150", "100-150", "100-150", None, None, "0-50", "0-50", "50-100"]


def test_non_greedy_correlation_pruning_and_invalid_columns(spark):
    rows = [(4.0, 1.0, 4.0, 1.0, None), (-4.0, -1.0, -4.0, float("nan"), 1.0), (1.0, 0.0, -1.0, float("inf"), 2.0), (-1.0, 0.0, 1.0, 3.0, 3.0)]
    df = spark.createDataFrame(rows, "sensor_1 double, sensor_2 double, sensor_3 double, sensor_4 double, sensor_5 double").withColumn("g", F.lit("x"))
    report = {r.column_name: (r.reason, r.partner) for r in C.clean_report(df, ["g"], ["sensor_1", "sensor_2", "sensor_3", "sensor_4", "sensor_5"]).collect()}
    assert report["sensor_2"] == ("correlated", "sensor_1")
    assert report["sensor_3"] == ("correlated", "sensor_2")
    assert report["sensor_4"][0] == "invalid" and report["sensor_5"][0] == "invalid"
    assert "sensor_1" not in report


def test_constant_small_float_is_constant(spark):
    df = spark.range(20631).repartition(7).select(F.lit("x").alias("g"), F.lit(0.03).alias("sensor_1"), F.rand(1).alias("sensor_2"))
    report = {r.column_name: r.reason for r in C.clean_report(df, ["g"], ["sensor_1", "sensor_2"]).collect()}
    assert report == {"sensor_1": "constant"}


def test_quartiles_skewness_box_and_histogram(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 10.0)], "g string, value double")
    q = Q.exact_quantiles(df, ["g"], "value", (0.25, 0.5, 0.75), ("q1", "q2", "q3")).head()
    assert (q.q1, q.q2, q.q3) == (1.75, 3.0, 5.5)
    sk = df.groupBy("g").agg(P.skewness_expr("value").alias("s")).head().s
    assert sk == pytest.approx(1.469335, abs=1e-6)
    box = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 100)], "g string, value double")
    b = Q.box_stats(box, ["g"], "value").head()
    assert (b.q1, b.median, b.q3, b.lower_whisker, b.upper_whisker, b.n_outliers) == (2, 3, 4, 1, 4, 1)
    h = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("a", 10.0)], "g string, value double")
    assert [r.n for r in P.histogram(h, ["g"], 5).orderBy("bin").collect()] == [2, 0, 0, 0, 1]


def test_exact_quantiles_hold_when_the_sketch_bracket_misses(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=3000).round(3)
    df = spark.createDataFrame([("a", float(v)) for v in values], "g string, value double")
    for accuracy in (3, 10_000):
        q = Q.exact_quantiles(df, ["g"], "value", (0.1, 0.5, 0.9), ("a", "b", "c"), accuracy=accuracy).head()
        assert (q.a, q.b, q.c) == pytest.approx(tuple(np.quantile(values, [0.1, 0.5, 0.9])), abs=1e-12)


def test_split_sizes_depend_only_on_unit_count(spark):
    units = spark.range(1, 91).select(F.lit("DS01").alias("dataset"), F.col("id").alias("engine_id"))
    counts = {r.model_split: r["count"] for r in model_splits(units).groupBy("model_split").count().collect()}
    assert counts == {"train": 62, "val": 14, "test": 14}


def test_metrics_worked_example(spark):
    res = spark.createDataFrame([(50, 37.0), (30, 30.0), (0, 10.0), (100, 105.0)], "actual int, predicted_rul double")
    res = res.withColumn("error", F.col("predicted_rul") - F.col("actual")).withColumn("g", F.lit(1))
    m = E.metrics(res, ["g"]).head()
    assert m.mae == pytest.approx(7.0)
    assert m.rmse == pytest.approx(8.573214, abs=1e-6)
    assert m.r2 == pytest.approx(0.944528, abs=1e-6)
    assert m.score == pytest.approx(4.085285, abs=1e-6)


def test_r2_of_constant_actual(spark):
    res = spark.createDataFrame([(5, 5.0), (5, 5.0)], "actual int, predicted_rul double").withColumn("error", F.col("predicted_rul") - F.col("actual"))
    assert E.metrics(res.withColumn("g", F.lit(1)), ["g"]).head().r2 == 1.0
    res2 = res.withColumn("error", F.lit(1.0))
    assert E.metrics(res2.withColumn("g", F.lit(1)), ["g"]).head().r2 == 0.0


def test_latest_score_wins_even_when_null(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    scores = spark.createDataFrame(
        [(1, "ridge", "DS01", 7, 3, "val", 50.0, t0), (2, "ridge", "DS01", 7, 3, "val", None, t1), (3, "ridge", "DS01", 7, 4, "val", 1.0, t0), (4, "ridge", "DS01", 7, 4, "val", 2.0, t0)],
        "prediction_id long, model_name string, dataset string, engine_id long, time_cycles int, eval_split string, predicted_rul double, scored_at timestamp",
    )
    cur = {r.time_cycles: (r.predicted_rul, r.n_scores) for r in E.current_predictions(scores).collect()}
    assert cur == {3: (None, 2), 4: (2.0, 2)}
    twice = scores.unionByName(E.new_scores(scores, scores.limit(2)))
    assert twice.count() == scores.count()
    assert {r.time_cycles: (r.predicted_rul, r.n_scores) for r in E.current_predictions(twice).collect()} == cur


def test_nan_is_not_counted_as_a_correlation(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("a", 2.0, 5.0), ("a", 3.0, 5.0)], "g string, x double, y double")
    r = P.pair_correlations(df, ["g"], ["x", "y"]).head()
    assert r.n_pairs == 3 and (r.r is None or math.isnan(r.r)) is True
