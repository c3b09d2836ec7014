"""Inputs shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.operators import labels as L
from fleetlife.operators.series import SeriesSpec
from fleetlife.sources import tables as T
from fleetlife.sources.readings import readings

SPEC = SeriesSpec()
"""Series layout used by the jobs: units split into blocks of 4,096 cycles."""


def unit_readings(spark: SparkSession, tables: str, columns: Sequence[str] = (), split: str | None = None) -> DataFrame:
    """Deduplicated readings carrying ``columns``, optionally of one split."""
    lines = T.engine_readings(spark, tables)
    if split is not None:
        lines = lines.where(F.col("split") == split)
    return readings(lines, columns)


def train_layout(spark: SparkSession, tables: str, columns: Sequence[str] = (), *, positions: bool = False, carry=()) -> DataFrame:
    """Train readings as series with ``rul`` (cycles left until the unit's last reading)."""
    r = unit_readings(spark, tables, columns, split="train")
    return L.labelled_layout(r, None, SPEC, positions=positions, carry=carry)


def labelled_layout(spark: SparkSession, tables: str, columns: Sequence[str] = (), *, positions: bool = False) -> DataFrame:
    """Readings of both splits as series with ``rul`` from run-to-failure or truth files."""
    r = unit_readings(spark, tables, ["batch_id", *columns])
    return L.labelled_layout(r, T.rul_file_lines(spark, tables), SPEC, positions=positions)


# SQL text of the same inputs, for cross-checking jobs in another engine (DuckDB)
# over views named like the tables.  Each job module composes these CTEs.

USABLE_LINES_SQL = (
    "engine_id IS NOT NULL AND time_cycles IS NOT NULL AND dataset IS NOT NULL "
    "AND split IS NOT NULL AND time_cycles >= 1"
)

READINGS_CTE = f"""
readings AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, split, engine_id, time_cycles ORDER BY received_at) AS rn_
    FROM engine_readings WHERE {USABLE_LINES_SQL}
  ) WHERE rn_ = 1
)"""

TRUTH_CTE = r"""
truth_lines AS (
  SELECT batch_id, line_no, regexp_replace(raw_line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS text FROM rul_file_lines
), truth_files AS (
  SELECT batch_id,
         count(*) FILTER (WHERE text <> '') AS n_truth,
         count(*) FILTER (WHERE text <> '' AND NOT regexp_full_match(text, '\+?[0-9]+')) AS n_bad
  FROM truth_lines GROUP BY batch_id
), truth_values AS (
  SELECT batch_id, line_no, min(TRY_CAST(ltrim(text, '+') AS INTEGER)) AS truth_rul
  FROM truth_lines GROUP BY batch_id, line_no
  HAVING count(DISTINCT text) = 1 AND min(text) <> '' AND regexp_full_match(min(text), '\+?[0-9]+')
     AND min(TRY_CAST(ltrim(text, '+') AS INTEGER)) IS NOT NULL
), test_units AS (
  SELECT dataset, engine_id, batch_id, dense_rank() OVER (PARTITION BY batch_id ORDER BY engine_id) AS rnk,
         count(*) OVER (PARTITION BY engine_id) AS n_files
  FROM (SELECT DISTINCT dataset, engine_id, batch_id FROM readings WHERE split = 'test')
), file_engines AS (
  SELECT batch_id, count(DISTINCT engine_id) AS n_engines FROM readings WHERE split = 'test' GROUP BY batch_id
), truth AS (
  SELECT u.dataset, u.engine_id, v.truth_rul
  FROM test_units u JOIN file_engines e USING (batch_id) JOIN truth_files f USING (batch_id)
  JOIN truth_values v ON v.batch_id = u.batch_id AND v.line_no = u.rnk
  WHERE f.n_truth = e.n_engines AND f.n_bad = 0 AND u.n_files = 1
)"""

LABELLED_CTE = """
lived AS (
  SELECT *, max(time_cycles) OVER (PARTITION BY dataset, split, engine_id) AS last_cycle FROM readings
), labelled AS (
  SELECT l.*, t.truth_rul,
         CAST(CASE WHEN l.split = 'train' THEN l.last_cycle - l.time_cycles
                   WHEN l.split = 'test' THEN t.truth_rul + l.last_cycle - l.time_cycles END AS INTEGER) AS rul
  FROM lived l LEFT JOIN truth t ON l.split = 'test' AND t.dataset = l.dataset AND t.engine_id = l.engine_id
  WHERE l.split = 'train' OR (l.split = 'test' AND t.truth_rul IS NOT NULL)
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body
