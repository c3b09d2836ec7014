"""Column names of the reading layout and of derived tables."""

from __future__ import annotations

UNIT = ("dataset", "split", "engine_id")
"""A monitored unit: one engine within one data set and split."""

CYCLE = "time_cycles"
READING_KEY = (*UNIT, CYCLE)

SETTINGS = tuple(f"operational_setting_{i}" for i in range(1, 4))
SENSORS = tuple(f"sensor_{i}" for i in range(1, 22))
"""The 21 recorded sensor channels."""
ALL_SENSORS = tuple(f"sensor_{i}" for i in range(1, 27))
"""Recorded channels plus the five declared spare channels."""
MEASURES = SETTINGS + ALL_SENSORS

TRENDING_SENSORS = ("sensor_2", "sensor_3", "sensor_4", "sensor_7", "sensor_11", "sensor_12")
"""Sensors that move with wear; the default inputs of features and linear models."""

POSITIONAL_LAYOUT = ("engine_id", CYCLE, *SETTINGS, *ALL_SENSORS)
"""The 31 positions of a raw, space-separated reading line."""

SPLITS = ("train", "test")
MODEL_ORDER = ("linear_regression", "ridge", "lasso", "random_forest", "gradient_boosting")
"""Model names in the order used to break ties between equally good models."""

RUL_CAP = 125
RUL_RANGES = (("0-50", 0, 50), ("50-100", 50, 100), ("100-150", 100, 150))
"""Right-closed remaining-life ranges (label, lower, upper)."""


def sensor_number(name: str) -> int:
    """Number of a ``sensor_N`` column, for ordering by channel number."""
    return int(name.rsplit("_", 1)[1])
