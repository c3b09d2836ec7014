"""Points of operating settings against sensors, on a reading made up for the test."""

import datetime as dt
import math

from fleetlife.plans.profiling import setting_sensor_pairs
from fleetlife.schema import SENSORS, SETTINGS


def test_each_setting_meets_each_sensor_as_read(spark, tmp_path):
    values = [None, math.inf, 0.5, None, -math.inf, *map(float, range(len(SENSORS) - 2))]
    row = (7, 3, "DS01", "train", dt.datetime(2026, 1, 1), *values)
    types = "engine_id long, time_cycles int, dataset string, split string, received_at timestamp"
    columns = ", ".join([types, *[f"{c} double" for c in (*SETTINGS, *SENSORS)]])
    spark.createDataFrame([row], columns).write.parquet(str(tmp_path / "engine_readings.parquet"))
    given = dict(zip((*SETTINGS, *SENSORS), values))
    found = [tuple(r) for r in setting_sensor_pairs(spark, str(tmp_path)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {("DS01", 7, 3, s, given[s], c, given[c]) for s in SETTINGS for c in SENSORS}
