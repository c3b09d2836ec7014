"""Cleaning jobs: which sensor columns the silver layer drops, per data set, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.operators import cleaning as C
from fleetlife.operators import labels as L
from fleetlife.operators.profiling import pair_correlations
from fleetlife.plans.common import READINGS_CTE, unit_readings, with_ctes
from fleetlife.schema import ALL_SENSORS, SENSORS, SETTINGS
from fleetlife.session import run_folder
from fleetlife.sources import tables as T
from fleetlife.sources.snapshots import default_layer, new_snapshot, publish
from fleetlife.sources.readings import usable

CHECKED = (*SETTINGS, *ALL_SENSORS)


def _train(spark: SparkSession, tables: str, columns=ALL_SENSORS) -> DataFrame:
    return unit_readings(spark, tables, columns, split="train")


def invalid_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Columns with any NULL, NaN or infinite train cell, with the counts of each."""
    stats = C.column_stats(_train(spark, tables, CHECKED), ["dataset"], CHECKED)
    return stats.where(F.col("n_null") + F.col("n_nan") + F.col("n_inf") > 0).select(
        "dataset", "column_name", "n_null", "n_nan", "n_inf"
    )


def constant_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Valid sensors whose train value never changes, with that value."""
    staged = C.reasons(C.column_stats(_train(spark, tables), ["dataset"], ALL_SENSORS), ["dataset"])
    return staged.where(F.col("stage") == "constant").select("dataset", "column_name", F.col("min").alias("value"))


def low_variance_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Valid, non-constant sensors whose sample variance is below 0.001."""
    staged = C.reasons(C.column_stats(_train(spark, tables), ["dataset"], ALL_SENSORS), ["dataset"])
    return staged.where(F.col("stage") == "low_variance").select("dataset", "column_name", "variance")


def correlated_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Sensors dropped as redundant, with the lowest-numbered partner and its absolute correlation."""
    report = C.clean_report(_train(spark, tables), ["dataset"], ALL_SENSORS)
    return report.where(F.col("reason") == "correlated").select("dataset", "column_name", "partner", "abs_r")


def clean_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """The silver layer's drop report: every dropped sensor column with its reason."""
    report = C.clean_report(_train(spark, tables), ["dataset"], ALL_SENSORS)
    return report.select("dataset", "column_name", "reason")


def write_silver(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write the silver layer: labelled train readings minus the sensors that cleaning drops.

    Each data set gets its own numbered table without its dropped sensors; the table
    ``dropped`` lists them with the reason.  The layer at ``path``, by default below the
    checkpoint folder, is replaced as a whole (:mod:`fleetlife.sources.snapshots`).
    Returns all tables in one layout, in which a sensor is null for the data sets that
    drop it.
    """
    layer_path = path or default_layer(spark, "silver", tables)
    path = new_snapshot(layer_path)
    clean_sensors(spark, tables).write.parquet(f"{path}/dropped")
    dropped = {(row["dataset"], row["column_name"]) for row in spark.read.parquet(f"{path}/dropped").collect()}
    columns = ["dataset", "engine_id", "time_cycles", *SETTINGS, *ALL_SENSORS, "rul"]
    labelled = L.labelled_layout(_train(spark, tables, CHECKED), None).select(*columns)
    names = sorted(row["dataset"] for row in T.engine_readings(spark, tables).where(usable() & (F.col("split") == "train")).select("dataset").distinct().collect())
    # All readings are written once, by data set, so that each table reads only its own part.
    staged = run_folder(spark, "silver_rows")
    number = F.array_position(F.array(*[F.lit(name) for name in names]), F.col("dataset")).cast("int")
    labelled.withColumn("part", number).write.partitionBy("part").parquet(staged)
    layer = labelled.limit(0)
    for part, name in enumerate(names, start=1):
        kept = [c for c in columns if (name, c) not in dropped]
        spark.read.parquet(staged).where(F.col("part") == part).select(*kept).write.parquet(f"{path}/{part}")
        layer = layer.unionByName(spark.read.parquet(f"{path}/{part}"), allowMissingColumns=True)
    publish(spark, layer_path, path)
    return layer.select(*columns)


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Signed Pearson correlation of every pair of recorded sensors per data set."""
    return pair_correlations(_train(spark, tables, SENSORS), ["dataset"], SENSORS)


# Cross-check SQL of the jobs above, for DuckDB over views named like the tables.

_CHECKED_STATS = ",\n".join(
    f"""struct_pack(column_name := '{c}', position := {i}, n_null := count(*) FILTER (WHERE {c} IS NULL),
        n_nan := count(*) FILTER (WHERE isnan({c})), n_inf := count(*) FILTER (WHERE isinf({c})),
        mn := min({c}) FILTER (WHERE isfinite({c})), mx := max({c}) FILTER (WHERE isfinite({c})),
        vr := var_samp({c}) FILTER (WHERE isfinite({c}))) AS s{i}"""
    for i, c in enumerate(CHECKED)
)

STATS_CTE = f"""
stats AS (
  SELECT dataset, unnest(s, recursive := true) FROM (
    SELECT dataset, unnest([{", ".join(f"s{i}" for i in range(len(CHECKED)))}]) AS s FROM (
      SELECT dataset, {_CHECKED_STATS} FROM readings WHERE split = 'train' GROUP BY dataset))
), staged AS (
  SELECT *, CASE WHEN n_null + n_nan + n_inf > 0 THEN 'invalid' WHEN mn = mx THEN 'constant'
                 WHEN vr < 0.001 THEN 'low_variance' END AS stage
  FROM stats WHERE column_name LIKE 'sensor%'
)"""

_PAIRS = [(a, b) for i, a in enumerate(ALL_SENSORS) for b in ALL_SENSORS[i + 1 :]]
PAIRS_CTE = f"""
pairs AS (
  SELECT dataset, p.col_a, p.col_b, p.n_pairs,
         CASE WHEN p.n_pairs >= 2 AND p.sa > 0 AND p.sb > 0 THEN p.c / (p.sa * p.sb) END AS r
  FROM (
    SELECT dataset, unnest([{", ".join(
        f"struct_pack(col_a := '{a}', col_b := '{b}', "
        f"n_pairs := count(*) FILTER (WHERE isfinite({a}) AND isfinite({b})), "
        f"c := covar_samp({a}, {b}) FILTER (WHERE isfinite({a}) AND isfinite({b})), "
        f"sa := stddev_samp({a}) FILTER (WHERE isfinite({a}) AND isfinite({b})), "
        f"sb := stddev_samp({b}) FILTER (WHERE isfinite({a}) AND isfinite({b})))"
        for a, b in _PAIRS)}]) AS p
    FROM readings WHERE split = 'train' GROUP BY dataset)
)"""

INVALID_COLUMNS_SQL = with_ctes(
    READINGS_CTE,
    STATS_CTE,
    body="SELECT dataset, column_name, n_null, n_nan, n_inf FROM stats WHERE n_null + n_nan + n_inf > 0",
)

CONSTANT_SENSORS_SQL = with_ctes(
    READINGS_CTE, STATS_CTE, body="SELECT dataset, column_name, mn AS value FROM staged WHERE stage = 'constant'"
)

LOW_VARIANCE_SQL = with_ctes(
    READINGS_CTE, STATS_CTE, body="SELECT dataset, column_name, vr AS variance FROM staged WHERE stage = 'low_variance'"
)

_CORRELATED_BODY = """
hits AS (
  SELECT p.dataset, p.col_b AS column_name, p.col_a AS partner, abs(p.r) AS abs_r, a.position AS pa
  FROM pairs p JOIN staged a ON a.dataset = p.dataset AND a.column_name = p.col_a AND a.stage IS NULL
               JOIN staged b ON b.dataset = p.dataset AND b.column_name = p.col_b AND b.stage IS NULL
  WHERE abs(p.r) > 0.95
), correlated AS (
  SELECT dataset, column_name, arg_min(partner, pa) AS partner, arg_min(abs_r, pa) AS abs_r FROM hits GROUP BY ALL
)"""

CORRELATED_SENSORS_SQL = with_ctes(
    READINGS_CTE, STATS_CTE, PAIRS_CTE, _CORRELATED_BODY, body="SELECT dataset, column_name, partner, abs_r FROM correlated"
)

CLEAN_REPORT_SQL = with_ctes(
    READINGS_CTE,
    STATS_CTE,
    PAIRS_CTE,
    _CORRELATED_BODY,
    body="""
SELECT dataset, column_name, stage AS reason FROM staged WHERE stage IS NOT NULL
UNION ALL SELECT dataset, column_name, 'correlated' FROM correlated""",
)

CORRELATION_MATRIX_SQL = with_ctes(
    READINGS_CTE,
    PAIRS_CTE,
    body=f"SELECT dataset, col_a, col_b, n_pairs, r FROM pairs WHERE col_a IN ({', '.join(repr(s) for s in SENSORS)}) AND col_b IN ({', '.join(repr(s) for s in SENSORS)})",
)

SILVER_SQL = with_ctes(
    READINGS_CTE,
    STATS_CTE,
    PAIRS_CTE,
    _CORRELATED_BODY,
    """
dropped AS (SELECT dataset, column_name FROM staged WHERE stage IS NOT NULL UNION SELECT dataset, column_name FROM correlated),
lists AS (SELECT dataset, list(column_name) AS names FROM dropped GROUP BY dataset)""",
    body=f"""
SELECT r.dataset, engine_id, time_cycles, {", ".join(SETTINGS)},
       {", ".join(f"CASE WHEN NOT coalesce(list_contains(names, '{c}'), false) THEN {c} END AS {c}" for c in ALL_SENSORS)},
       CAST(max(time_cycles) OVER (PARTITION BY r.dataset, engine_id) - time_cycles AS INTEGER) AS rul
FROM readings r LEFT JOIN lists l ON l.dataset = r.dataset WHERE split = 'train'""",
)
