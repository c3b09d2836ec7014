"""Delivered text files and stored layers.

Reading files arrive headerless and space-separated, one reading per line in the
positional layout of :data:`fleetlife.schema.POSITIONAL_LAYOUT`; short lines are
padded with NULLs and a trailing separator is tolerated.  Truth files hold one
integer per line, and the line number is the only key, so they are read whole and
split into numbered lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from fleetlife.schema import CYCLE, POSITIONAL_LAYOUT


def positional_schema() -> StructType:
    fields = []
    for name in POSITIONAL_LAYOUT:
        kind = LongType() if name == "engine_id" else IntegerType() if name == CYCLE else DoubleType()
        fields.append(StructField(name, kind, True))
    return StructType(fields)


def read_reading_lines(spark: SparkSession, path: str, dataset: str, split: str, batch_id: int) -> DataFrame:
    """Reading lines of one delivered file (or folder of files) as ``engine_readings`` rows.

    ``received_at`` is the file's modification time; lines that do not parse keep
    NULL keys and are set aside later as unusable.
    """
    lines = (
        spark.read.schema(positional_schema())
        .option("sep", " ")
        .option("mode", "PERMISSIVE")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(path)
    )
    return lines.select(
        *POSITIONAL_LAYOUT[:2],
        F.lit(dataset).alias("dataset"),
        F.lit(split).alias("split"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        *POSITIONAL_LAYOUT[2:],
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def read_truth_file(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """One truth file as ``rul_file_lines`` rows (``truth_id`` is NULL: files carry no ids).

    The file is read whole so that line numbers are exact; a final empty line is kept
    as a blank line.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "raw_line"))
    return lines.select(
        F.lit(None).cast("long").alias("truth_id"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("raw_line", "\r$", "").alias("raw_line"),
    )


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored silver or gold layer: Parquet, or CSV with a header and inferred types."""
    if fmt == "csv":
        return spark.read.option("header", "true").option("inferSchema", "true").csv(path)
    return spark.read.parquet(path)


def write_layer(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a layer, replacing what is there (re-runs give the same files)."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.parquet(path)


def read_deliveries(spark: SparkSession, path: str, layout: Sequence[str] = POSITIONAL_LAYOUT) -> DataFrame:
    """Lines of all reading files below ``path/dataset=.../split=.../batch_id=.../``, with what they parse to.

    ``layout`` names the fields by position.  Fields that are empty, missing at a short
    line's end or no number are NULL; NaN and infinities stay what they are.  ``reason``
    says why a line can't become a reading, else it is NULL; ``line`` and ``file`` tell
    where it stands.  A missing path is an error.
    """
    # Named types keep codes like 007 as they are.
    lines = spark.read.schema("value string, dataset string, split string, batch_id long").text(path)
    fields = F.split("value", " ", -1)
    kinds = {"engine_id": "bigint", CYCLE: "int"}
    text = {name: F.get(fields, F.lit(at)) for at, name in enumerate(layout)}
    # Only digits make a whole number: casts would also take 7.5.
    value = {
        name: F.when(field.rlike(r"^[+-]?[0-9]+$"), field.try_cast(kinds[name])) if name in kinds else F.when(F.trim(field) != "", field.try_cast("double"))
        for name, field in text.items()
    }
    parsed = lines.select("batch_id", "dataset", "split", *[value[name].alias(name) for name in layout], F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    reason = F.when(F.col("engine_id").isNull(), "no_engine_id").when(F.col(CYCLE).isNull(), "no_cycle").when(F.col(CYCLE) < 1, "cycle_below_1")
    return parsed.withColumn("reason", reason)
