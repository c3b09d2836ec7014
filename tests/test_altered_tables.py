"""Jobs over copies of the small tables with single cells or rows changed for the test."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlife.operators.quantiles import exact_quantiles
from fleetlife.plans import evaluation, ingest, labelling


@pytest.fixture
def altered(spark, data_dir, tmp_path):
    """Copy tables of the smallest folder, changing those given by a function of the original."""

    def build(*unchanged, **changes):
        for name in (*unchanged, *changes):
            table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
            changes.get(name, lambda rows: rows)(table).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return build


def test_equal_models_rank_in_the_usual_order_before_others(spark, altered):
    def tie(rows):
        ridge = rows.where("model_name = 'ridge'").withColumn("eval_split", F.lit("val"))
        return ridge.unionByName(ridge.withColumns({"model_name": F.lit("my_model"), "prediction_id": -F.col("prediction_id")}))

    tables = altered("engine_readings", "rul_file_lines", model_predictions=tie)
    assert evaluation.best_model(spark, tables).first().model_name == "ridge"


def test_number_too_large_for_a_label_is_no_bad_line(spark, data_dir, altered):
    before = {row.batch_id: row for row in labelling.test_truth_coverage(spark, os.path.join(data_dir, "sf0.001")).collect()}
    batch = min(key for key, row in before.items() if row.status == "ok")
    first = (F.col("batch_id") == batch) & (F.col("line_no") == 1)
    tables = altered(
        "engine_readings", rul_file_lines=lambda rows: rows.withColumn("raw_line", F.when(first, "99999999999 ").otherwise(F.col("raw_line")))
    )
    after = {row.batch_id: row for row in labelling.test_truth_coverage(spark, tables).collect()}
    assert after == before


def test_series_of_a_unit_in_two_data_sets_is_ordered_by_cycle(spark, altered):
    def twice(rows):
        unit = rows.where("engine_id = 4200000000 AND time_cycles <= 20")
        return unit.unionByName(unit.withColumn("dataset", F.lit("DS02")))

    cycles = [row.time_cycles for row in ingest.unit_series(spark, altered(engine_readings=twice)).collect()]
    assert len(set(cycles)) < len(cycles) and cycles == sorted(cycles)


def test_quantiles_of_mostly_equal_values(spark):
    rows = [("a", 5.0)] * 900 + [("a", float(value)) for value in range(100)] + [("b", 1.0)] * 50
    found = exact_quantiles(spark.createDataFrame(rows, "k string, x double"), ["k"], "x", (0.0, 0.002, 0.5, 0.95, 1.0), list("pqrst"))
    got = {row.k: (row.n, row.p, row.q, row.r, row.s, row.t) for row in found.collect()}
    assert got["a"] == (1000, 0.0, pytest.approx(1.998), 5.0, pytest.approx(49.05), 99.0)
    assert got["b"] == (50, 1.0, 1.0, 1.0, 1.0, 1.0)
