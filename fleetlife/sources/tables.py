"""Named Parquet tables in one folder: ``{folder}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def engine_readings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "engine_readings")


def rul_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "rul_file_lines")


def model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "model_predictions")


def channel_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "channel_catalog")


def dataset_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "dataset_catalog")
