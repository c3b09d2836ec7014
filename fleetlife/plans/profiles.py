"""Sensor profiles that grow with every delivered file, without a look back at earlier ones.

Each file leaves one small row of facts per sensor: counts, extremes and a quantile
sketch.  Sketches merge, so the profile of all files up to any one comes from these rows
alone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.functions.columns import finite
from fleetlife.schema import CYCLE, SENSORS
from fleetlife.session import reuse, run_folder
from fleetlife.sources import tables as T

SKETCH_SIZE = 800
"""Keeps quantiles within half a percent of their rank, merged ones too."""
FILE = ("dataset", "batch_id")
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def file_facts(lines: DataFrame) -> DataFrame:
    """Per file and sensor: ``n`` finite values, ``low``, ``high`` and their ``sketch``."""
    first = [F.min_by(finite(s), "received_at").alias(s) for s in SENSORS]
    readings = lines.groupBy(*FILE, "engine_id", CYCLE).agg(*first)
    facts = [F.struct(F.count(s).alias("n"), F.min(s).alias("low"), F.max(s).alias("high"), F.kll_sketch_agg_double(s, SKETCH_SIZE).alias("sketch")).alias(s) for s in SENSORS]
    wide = readings.groupBy(*FILE).agg(*facts)
    return wide.select(*FILE, F.inline(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s)["n"].alias("n"), F.col(s)["low"].alias("low"), F.col(s)["high"].alias("high"), F.col(s)["sketch"].alias("sketch")) for s in SENSORS])))


def add_files(lines: DataFrame, store: str) -> DataFrame:
    """Add the files among ``lines`` that the store doesn't hold yet; returns all stored facts.

    Only lines of new files are read.  Files are added together or not at all, so an
    update that breaks off can simply run again.
    """
    spark = lines.sparkSession
    files = reuse(lines.select(*FILE).distinct())
    try:
        files = files.join(spark.read.parquet(store).select(*FILE).distinct(), list(FILE), "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    bounds = files.agg(F.min("batch_id"), F.max("batch_id")).head()
    if bounds[0] is not None:
        # The range reaches the scan and skips the files of most earlier deliveries.
        new = lines.where(F.col("batch_id").between(*bounds)).join(files, list(FILE), "left_semi")
        file_facts(new).write.mode("append").parquet(store)
    return spark.read.parquet(store)


def running_profiles(facts: DataFrame) -> DataFrame:
    """Per file and sensor, the profile of this and all earlier files of the data set."""
    upto = Window.partitionBy("dataset", "sensor").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    merged = facts.select(
        *FILE, "sensor", F.sum("n").over(upto).alias("count"), F.min("low").over(upto).alias("min"), F.max("high").over(upto).alias("max"), F.kll_merge_agg_double("sketch").over(upto).alias("sketch")
    ).where(F.col("count") > 0)
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in QUARTILES.items()]
    return merged.select(*FILE, "sensor", "count", "min", *quartiles, "max")


def update_sensor_profiles(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Profiles of each sensor after every delivered file of run-to-failure readings.

    ``store`` keeps the facts between deliveries, by default in a new folder below the
    checkpoint folder.  A file that is delivered again changes nothing.
    """
    lines = T.engine_readings(spark, tables).where((F.col("split") == "train") & (F.col(CYCLE) >= 1))
    return running_profiles(add_files(lines, store or run_folder(spark, "sensor_profiles")))
