"""Deduplication of delivered lines."""

from datetime import datetime

from fleetlife.schema import ALL_SENSORS
from fleetlife.sources.readings import readings

KEYS = "dataset string, split string, engine_id long, time_cycles int, received_at timestamp"


def test_the_earliest_line_is_kept_as_a_whole(spark):
    early, late = datetime(2024, 1, 1), datetime(2024, 1, 2)
    lines = [("A", "train", 1, 1, late, 1.0, 2.0), ("A", "train", 1, 1, early, None, 3.0), ("A", "train", 1, 2, late, 4.0, None)]
    rows = readings(spark.createDataFrame(lines, f"{KEYS}, sensor_1 double, sensor_2 double"), ["sensor_1", "sensor_2"], with_copies=True)
    assert sorted(rows.select("time_cycles", "received_at", "sensor_1", "sensor_2", "n_copies").collect()) == [(1, early, None, 3.0, 2), (2, late, 4.0, None, 1)]


def test_a_line_is_carried_once_however_many_columns_it_has(spark):
    lines = spark.createDataFrame([], ", ".join([KEYS, *[f"{s} double" for s in ALL_SENSORS]]))
    plan = readings(lines, ALL_SENSORS)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("partial_min") == 1
