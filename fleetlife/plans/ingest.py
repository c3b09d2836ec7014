"""Delivery jobs: bronze ingest, delivery quality, summaries and unit listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.functions.columns import is_missing, is_nonfinite
from fleetlife.operators import series as S
from fleetlife.operators.series import SeriesSpec
from fleetlife.plans.common import READINGS_CTE, SPEC, USABLE_LINES_SQL, unit_readings, with_ctes
from fleetlife.schema import ALL_SENSORS, CYCLE, POSITIONAL_LAYOUT, SENSORS, SETTINGS, UNIT
from fleetlife.session import reuse
from fleetlife.sources import readings as R
from fleetlife.sources import tables as T
from fleetlife.sources.snapshots import default_layer, new_snapshot, publish
from fleetlife.sources.text import read_deliveries

MEASURED = (*SETTINGS, *SENSORS)
"""Settings and recorded sensors: the cells checked for quality."""
CHECKED = (*SETTINGS, *ALL_SENSORS)
"""Settings and every declared sensor channel, spares included."""


def ingest_readings(spark: SparkSession, tables: str) -> DataFrame:
    """The bronze table's keys: one row per unit and cycle, earliest line kept, copies counted."""
    bronze = R.bronze(T.engine_readings(spark, tables))
    return bronze.select(*R.bronze_summary_columns())


def write_bronze(lines: DataFrame, bronze_path: str, quarantine_path: str) -> None:
    """Write the deduplicated bronze table (all raw columns) and the quarantined lines.

    Both writes replace their target, so re-running on the same lines gives the same
    tables.
    """
    R.bronze(lines).write.mode("overwrite").parquet(bronze_path)
    R.quarantine(lines).write.mode("overwrite").parquet(quarantine_path)


def load_text_files(spark: SparkSession, files: str, path: str | None = None, layout: Sequence[str] = POSITIONAL_LAYOUT) -> DataFrame:
    """Load delivered text files into one typed table; lines that hold no reading go to quarantine.

    ``files`` is laid out as :func:`fleetlife.sources.text.read_deliveries` says.  Writes a
    numbered table per data set, without the columns that are empty there, and
    ``quarantine`` with each line, its file and the reason.  The layer at ``path``, by
    default below the checkpoint folder, is replaced as a whole.  Repeated lines stay.
    """
    path = path or default_layer(spark, "loaded_files", files)
    snapshot = new_snapshot(path)
    lines = reuse(read_deliveries(spark, files, layout))
    lines.where("reason IS NOT NULL").select("file", "line", "reason").write.parquet(f"{snapshot}/quarantine")
    rows = lines.where("reason IS NULL").drop("file", "line", "reason")
    filled = rows.groupBy("dataset").agg(*[F.count(c).alias(c) for c in rows.columns if c != "dataset"]).orderBy("dataset").collect()
    for number, counts in enumerate(filled, start=1):
        columns = [c for c in rows.columns if c == "dataset" or counts[c]]
        rows.where(F.col("dataset") == counts["dataset"]).select(*columns).write.parquet(f"{snapshot}/{number}")
    publish(spark, path, snapshot)
    return rows


def ingest_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered file: unusable, repeated and late lines, and missing or non-finite cells."""
    lines = T.engine_readings(spark, tables)
    ok = R.usable(strict_split=True)
    cells = lines.select(
        "batch_id",
        ok.alias("ok"),
        sum(F.col(c).isNull().cast("int") for c in MEASURED).alias("nulls"),
        sum(is_nonfinite(c).cast("int") for c in MEASURED).alias("nonfinite"),
    )
    per_file = cells.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("ok"), 1)).alias("n_unusable"),
        F.sum("nulls").cast("long").alias("n_null_cells"),
        F.sum("nonfinite").cast("long").alias("n_nonfinite_cells"),
    )
    usable = lines.where(ok).select(*UNIT, CYCLE, "batch_id", "received_at")
    repeats = (
        usable.groupBy("batch_id", *UNIT, CYCLE)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("batch_id")
        .agg((F.sum("n") - F.count(F.lit(1))).alias("n_repeats"))
    )
    late = _late_lines(usable, SPEC).groupBy("batch_id").agg(F.count(F.when(F.col("late"), 1)).alias("n_late"))
    out = per_file.join(repeats, "batch_id", "left").join(late, "batch_id", "left")
    return out.select(
        "batch_id",
        "n_lines",
        "n_unusable",
        F.coalesce("n_repeats", F.lit(0)).cast("long").alias("n_repeats"),
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
        "n_null_cells",
        "n_nonfinite_cells",
    )


def _late_lines(usable: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Flag lines received after some line of a higher cycle of the same unit.

    The earliest receipt among higher cycles is a suffix minimum: within a block by
    a range frame, across blocks from a small per-block table, so no unit is
    gathered in one task.
    """
    b = usable.withColumn(S.BLOCK, spec.block())
    blocks = b.groupBy(*spec.unit, S.BLOCK).agg(F.min("received_at").alias("_bmin_rx"))
    later_blocks = Window.partitionBy(*spec.unit).orderBy(F.col(S.BLOCK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*spec.unit, S.BLOCK, F.min("_bmin_rx").over(later_blocks).alias("_later_blocks_rx"))
    higher = (
        Window.partitionBy(*spec.unit, S.BLOCK).orderBy(F.col(spec.cycle).desc()).rangeBetween(Window.unboundedPreceding, -1)
    )
    joined = b.join(blocks, on=spec.keys(), how="inner")
    earliest_later = F.least(F.min("received_at").over(higher), F.col("_later_blocks_rx"))
    return joined.select("batch_id", (F.coalesce(earliest_later < F.col("received_at"), F.lit(False))).alias("late"))


def dataset_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per data set and split: lines, readings, engines and arrival span."""
    lines = T.engine_readings(spark, tables)
    n_columns = len(lines.columns)
    per_lines = (
        lines.where(F.col("dataset").isNotNull() & F.col("split").isNotNull())
        .groupBy("dataset", "split")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    per_readings = R.readings(lines).groupBy("dataset", "split").agg(
        F.count(F.lit(1)).alias("n_readings"), F.countDistinct("engine_id").alias("n_engines")
    )
    out = per_lines.join(per_readings, ["dataset", "split"], "left")
    return out.select(
        "dataset",
        "split",
        "n_lines",
        F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
        F.coalesce("n_engines", F.lit(0)).cast("long").alias("n_engines"),
        "first_received",
        "last_received",
        F.lit(n_columns).alias("n_columns"),
    )


def approx_unit_count(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct engines per data set and split (HyperLogLog++), exact line counts."""
    lines = T.engine_readings(spark, tables).where(
        F.col("engine_id").isNotNull() & F.col("dataset").isNotNull() & F.col("split").isNotNull()
    )
    return lines.groupBy("dataset", "split").agg(
        F.count(F.lit(1)).alias("n_lines"), F.approx_count_distinct("engine_id", 0.01).alias("approx_engines")
    )


def inferred_role(name_col) -> F.Column:
    low = F.lower(name_col)
    return (
        F.when(low.isin("engine_id", "time_cycles"), "key")
        .when(low.contains("setting"), "setting")
        .when(low.contains("sensor"), "sensor")
        .otherwise("other")
    )


def column_roles(spark: SparkSession, tables: str) -> DataFrame:
    """Role of each reading column inferred from its name, against the channel catalog."""
    names = T.engine_readings(spark, tables).columns
    cols = spark.createDataFrame([(n,) for n in names], "column_name string")
    catalog = T.channel_catalog(spark, tables).select(
        "column_name", F.col("role").alias("catalog_role"), F.col("position").cast("int").alias("position")
    )
    out = cols.join(F.broadcast(catalog), "column_name", "left").withColumn("inferred_role", inferred_role(F.col("column_name")))
    return out.select(
        "column_name", "inferred_role", "catalog_role", "position", (F.col("inferred_role") == F.col("catalog_role")).alias("agrees")
    )


def _per_column_counts(r: DataFrame, keys: list[str], columns, measures: dict) -> DataFrame:
    """Aggregate ``measures`` (name -> fn(column)) for every column, then one row per column."""
    aggs = [F.count(F.lit(1)).alias("_n_rows")]
    for c in columns:
        for m, fn in measures.items():
            aggs.append(fn(c).alias(f"{m}__{c}"))
    wide = r.groupBy(*keys).agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{m}__{c}").alias(m) for m in measures]) for c in columns
    ]
    return wide.select(*keys, F.col("_n_rows").alias("n_rows"), F.inline(F.array(*entries)))


def empty_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Columns null in every reading of a data set and split (NaN and infinity are values)."""
    r = unit_readings(spark, tables, CHECKED)
    counts = _per_column_counts(r, ["dataset", "split"], CHECKED, {"n_values": lambda c: F.count(c)})
    return counts.where(F.col("n_values") == 0).select("dataset", "split", "column_name")


def missing_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Null or NaN cells per column, data set and split, zeros included."""
    r = unit_readings(spark, tables, CHECKED)
    counts = _per_column_counts(r, ["dataset", "split"], CHECKED, {"n_missing": lambda c: F.count(F.when(is_missing(c), 1))})
    return counts.select("dataset", "split", "column_name", "n_rows", "n_missing")


def preview(spark: SparkSession, tables: str) -> DataFrame:
    """First five readings of each data set and split by engine and cycle (a per-group top-k)."""
    r = unit_readings(spark, tables, ["sensor_2", "sensor_3"])
    w = Window.partitionBy("dataset", "split").orderBy("engine_id", CYCLE)
    return (
        r.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 5)
        .select("dataset", "split", "rank", "engine_id", CYCLE, "sensor_2", "sensor_3")
    )


ORDINAL_SPEC = SeriesSpec(unit=("dataset", "split"), cycle="engine_id", block_cycles=4096)
"""Ranking engines within a data set and split, in blocks of 4,096 consecutive ids."""


def distinct_units(spark: SparkSession, tables: str) -> DataFrame:
    """Units of each data set and split with their 1-based ordinal by engine id.

    The ordinal is a rank over possibly millions of engines; computing it as a
    position in blocks of consecutive ids keeps every task bounded.
    """
    units = unit_readings(spark, tables).groupBy(*UNIT).agg(F.count(F.lit(1)).alias("n_readings"))
    ranked = S.layout(units, ORDINAL_SPEC)
    return ranked.select(*UNIT, F.col(S.POS).cast("int").alias("ordinal"), "n_readings")


def unit_series(spark: SparkSession, tables: str, engine_id: int = 4200000000) -> DataFrame:
    """One engine's whole history by cycle, values as delivered; the engine filter reaches the scan."""
    lines = T.engine_readings(spark, tables).where(F.col("engine_id") == F.lit(engine_id))
    r = R.readings(lines, [*SETTINGS, *SENSORS])
    return r.select(*UNIT, CYCLE, *SETTINGS, *SENSORS).orderBy(CYCLE, "dataset", "split")


def last_cycles(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """The last ``n`` readings of every train unit, the stretch before failure; all of a shorter unit.

    The rank from the end follows from a reading's position and its unit's size, so a
    long-running unit is never sorted as a whole.
    """
    rows = S.layout(unit_readings(spark, tables, ["sensor_3"], split="train"), SPEC)
    from_end = (F.col(S.N_UNIT) - F.col(S.POS) + 1).cast("int")
    return rows.select("dataset", "engine_id", CYCLE, from_end.alias("from_end"), "sensor_3").where(F.col("from_end") <= n)


def unit_lifetimes(spark: SparkSession, tables: str) -> DataFrame:
    """Each unit's first and last cycle and reading count (partial aggregation, no unit gathered)."""
    r = unit_readings(spark, tables)
    return r.groupBy(*UNIT).agg(
        F.min(CYCLE).alias("first_cycle"), F.max(CYCLE).alias("lifetime"), F.count(F.lit(1)).alias("n_readings")
    )


def cycle_gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Units whose cycle counter skips values, with the count and the largest gap."""
    pf = S.layout(unit_readings(spark, tables), SPEC)

    def build(w):
        return [(F.col(CYCLE) - F.lag(CYCLE, 1).over(w) - F.lit(1)).alias("gap")]

    gaps = S.trailing(pf, build, 1, keep=[*UNIT, CYCLE], spec=SPEC)
    per_unit = gaps.groupBy(*UNIT).agg(
        F.min(CYCLE).alias("first_cycle"),
        F.max(CYCLE).alias("last_cycle"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max("gap").cast("int").alias("largest_gap"),
    )
    missing = (F.col("last_cycle") - F.col("first_cycle") + F.lit(1) - F.col("n_readings")).cast("long")
    return per_unit.withColumn("n_missing", missing).where(F.col("n_missing") > 0).select(
        *UNIT, "first_cycle", "last_cycle", "n_readings", "n_missing", "largest_gap"
    )


# Cross-check SQL of the jobs above, for DuckDB over views named like the tables.

LAST_CYCLES_SQL = with_ctes(
    READINGS_CTE,
    body="""
SELECT dataset, engine_id, time_cycles, CAST(from_end AS INTEGER) AS from_end, sensor_3 FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, engine_id ORDER BY time_cycles DESC) AS from_end
  FROM readings WHERE split = 'train') WHERE from_end <= 100""",
)

BRONZE_KEYS_SQL = f"""
SELECT dataset, split, engine_id, time_cycles, arg_min(batch_id, received_at) AS batch_id,
       min(received_at) AS received_at, count(*) AS n_copies
FROM engine_readings WHERE {USABLE_LINES_SQL} AND split IN ('train', 'test')
GROUP BY dataset, split, engine_id, time_cycles"""

_CELL_NULLS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in MEASURED)
_CELL_NONFINITE = " + ".join(f"CAST(coalesce(NOT isfinite({c}), false) AS INTEGER)" for c in MEASURED)

DELIVERY_QUALITY_SQL = f"""
WITH lines AS (
  SELECT *, ({USABLE_LINES_SQL} AND split IN ('train', 'test')) AS ok FROM engine_readings
), usable AS (SELECT * FROM lines WHERE ok),
late AS (
  SELECT batch_id, count(*) AS n_late FROM usable u
  WHERE EXISTS (SELECT 1 FROM usable v WHERE v.dataset = u.dataset AND v.split = u.split AND v.engine_id = u.engine_id
                AND v.time_cycles > u.time_cycles AND v.received_at < u.received_at)
  GROUP BY batch_id
), reps AS (
  SELECT batch_id, count(*) - count(DISTINCT (dataset, split, engine_id, time_cycles)) AS n_repeats FROM usable GROUP BY batch_id
)
SELECT batch_id, count(*) AS n_lines, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS n_unusable,
       coalesce(any_value(r.n_repeats), 0) AS n_repeats, coalesce(any_value(l.n_late), 0) AS n_late,
       sum({_CELL_NULLS}) AS n_null_cells, sum({_CELL_NONFINITE}) AS n_nonfinite_cells
FROM lines LEFT JOIN reps r USING (batch_id) LEFT JOIN late l USING (batch_id)
GROUP BY batch_id"""

DATASET_SUMMARY_SQL = with_ctes(
    READINGS_CTE,
    body="""
SELECT l.dataset, l.split, l.n_lines, coalesce(r.n_readings, 0) AS n_readings, coalesce(r.n_engines, 0) AS n_engines,
       l.first_received, l.last_received, (SELECT count(*) FROM (DESCRIBE engine_readings)) AS n_columns
FROM (SELECT dataset, split, count(*) AS n_lines, min(received_at) AS first_received, max(received_at) AS last_received
      FROM engine_readings WHERE dataset IS NOT NULL AND split IS NOT NULL GROUP BY ALL) l
LEFT JOIN (SELECT dataset, split, count(*) AS n_readings, count(DISTINCT engine_id) AS n_engines FROM readings GROUP BY ALL) r
USING (dataset, split)""",
)

COLUMN_ROLES_SQL = """
SELECT d.column_name,
       CASE WHEN lower(d.column_name) IN ('engine_id', 'time_cycles') THEN 'key'
            WHEN lower(d.column_name) LIKE '%setting%' THEN 'setting'
            WHEN lower(d.column_name) LIKE '%sensor%' THEN 'sensor' ELSE 'other' END AS inferred_role,
       c.role AS catalog_role, CAST(c.position AS INTEGER) AS position,
       (CASE WHEN lower(d.column_name) IN ('engine_id', 'time_cycles') THEN 'key'
             WHEN lower(d.column_name) LIKE '%setting%' THEN 'setting'
             WHEN lower(d.column_name) LIKE '%sensor%' THEN 'sensor' ELSE 'other' END) = c.role AS agrees
FROM (DESCRIBE engine_readings) d LEFT JOIN channel_catalog c ON c.column_name = d.column_name"""

_CHECKED_LIST = ", ".join(CHECKED)

EMPTY_COLUMNS_SQL = with_ctes(
    READINGS_CTE,
    body=f"""
SELECT dataset, split, column_name FROM (
  UNPIVOT (SELECT dataset, split, {", ".join(f"count({c}) AS {c}" for c in CHECKED)} FROM readings GROUP BY ALL)
  ON {_CHECKED_LIST} INTO NAME column_name VALUE n_values
) WHERE n_values = 0""",
)

MISSING_COUNTS_SQL = with_ctes(
    READINGS_CTE,
    body=f"""
SELECT dataset, split, column_name, n_rows, n_missing FROM (
  UNPIVOT (SELECT dataset, split, count(*) AS n_rows,
                  {", ".join(f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS {c}" for c in CHECKED)}
           FROM readings GROUP BY ALL)
  ON {_CHECKED_LIST} INTO NAME column_name VALUE n_missing
)""",
)

PREVIEW_SQL = with_ctes(
    READINGS_CTE,
    body="""
SELECT dataset, split, rank, engine_id, time_cycles, sensor_2, sensor_3 FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dataset, split ORDER BY engine_id, time_cycles) AS INTEGER) AS rank FROM readings
) WHERE rank <= 5""",
)

DISTINCT_UNITS_SQL = with_ctes(
    READINGS_CTE,
    body="""
SELECT dataset, split, engine_id, CAST(row_number() OVER (PARTITION BY dataset, split ORDER BY engine_id) AS INTEGER) AS ordinal,
       n_readings
FROM (SELECT dataset, split, engine_id, count(*) AS n_readings FROM readings GROUP BY ALL)""",
)

UNIT_SERIES_SQL = with_ctes(
    READINGS_CTE,
    body=f"""
SELECT dataset, split, engine_id, time_cycles, {", ".join([*SETTINGS, *SENSORS])}
FROM readings WHERE engine_id = 4200000000""",
)

UNIT_LIFETIMES_SQL = with_ctes(
    READINGS_CTE,
    body="""
SELECT dataset, split, engine_id, min(time_cycles) AS first_cycle, max(time_cycles) AS lifetime, count(*) AS n_readings
FROM readings GROUP BY ALL""",
)

CYCLE_GAPS_SQL = with_ctes(
    READINGS_CTE,
    body="""
SELECT dataset, split, engine_id, min(time_cycles) AS first_cycle, max(time_cycles) AS last_cycle, count(*) AS n_readings,
       max(time_cycles) - min(time_cycles) + 1 - count(*) AS n_missing, CAST(max(gap) AS INTEGER) AS largest_gap
FROM (SELECT *, time_cycles - lag(time_cycles) OVER (PARTITION BY dataset, split, engine_id ORDER BY time_cycles) - 1 AS gap FROM readings)
GROUP BY ALL HAVING max(time_cycles) - min(time_cycles) + 1 - count(*) > 0""",
)
