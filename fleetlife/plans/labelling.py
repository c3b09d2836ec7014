"""Labelling jobs: truth files, remaining useful life, caps, ranges and slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.columns import clip_upper, finite, rul_range
from fleetlife.operators import features as FT
from fleetlife.operators import labels as L
from fleetlife.operators import series as S
from fleetlife.plans.common import (
    LABELLED_CTE,
    READINGS_CTE,
    SPEC,
    TRUTH_CTE,
    labelled_layout,
    train_layout,
    unit_readings,
    with_ctes,
)
from fleetlife.schema import CYCLE, RUL_CAP
from fleetlife.sources import tables as T
from fleetlife.sources import truth
from fleetlife.sources.snapshots import default_layer, new_snapshot, publish
from fleetlife.sources.truth import batch_truth_counts, parse_truth_lines


def parse_truth(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """One integer remaining-life value per truth-file line position.

    Saves these as ``truth`` and unusable lines with a reason as ``quarantine``; the layer at
    ``path``, by default below the checkpoint folder, is replaced as a whole.
    """
    layer = path or default_layer(spark, "truth", tables)
    path = new_snapshot(layer)
    parsed, quarantined = parse_truth_lines(T.rul_file_lines(spark, tables))
    parsed.write.parquet(f"{path}/truth")
    quarantined.write.parquet(f"{path}/quarantine")
    publish(spark, layer, path)
    return spark.read.parquet(f"{path}/truth")


def truth_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Truth lines that are not a number or conflict with a repeat of their position."""
    _, quarantined = parse_truth_lines(T.rul_file_lines(spark, tables))
    return quarantined


def test_truth_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered file: test engines against non-blank truth lines, with a status."""
    r = unit_readings(spark, tables, ["batch_id"], split="test")
    engines = r.groupBy("batch_id").agg(F.countDistinct("engine_id").alias("n_engines"))
    truth = batch_truth_counts(T.rul_file_lines(spark, tables))
    both = engines.join(truth, "batch_id", "full_outer").select(
        "batch_id",
        F.coalesce("n_engines", F.lit(0)).cast("long").alias("n_engines"),
        F.coalesce("n_truth", F.lit(0)).cast("long").alias("n_truth"),
        F.coalesce("n_bad", F.lit(0)).cast("long").alias("n_bad"),
    )
    status = (
        F.when(F.col("n_engines") == 0, "no_engines")
        .when(F.col("n_truth") == 0, "missing_truth")
        .when((F.col("n_truth") == F.col("n_engines")) & (F.col("n_bad") == 0), "ok")
        .otherwise("mismatch")
    )
    return both.withColumn("status", status)


def label_train_rul(spark: SparkSession, tables: str) -> DataFrame:
    """Cycles left until the unit's last observed cycle, for every train reading."""
    pf = train_layout(spark, tables)
    return pf.select("dataset", "engine_id", "time_cycles", "rul")


def label_test_rul(spark: SparkSession, tables: str) -> DataFrame:
    """Remaining life of cut-off series from their truth files."""
    pf = labelled_layout(spark, tables)
    return pf.where((F.col("split") == "test") & F.col("rul").isNotNull()).select(
        "dataset", "engine_id", "time_cycles", "truth_rul", "rul"
    )


def load_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable reading of both splits with its remaining useful life."""
    pf = labelled_layout(spark, tables)
    return pf.where(F.col("rul").isNotNull()).select("dataset", "split", "engine_id", "time_cycles", "rul")


def rejected_test_files(spark: SparkSession, tables: str) -> DataFrame:
    """Files of the second delivery whose truth lines don't match their engines, with the first reason.

    Engines found in several files are listed too, once per file, with reason
    ``several_files``.  ``n_engines`` and ``n_labels`` are counts of the file.
    """
    lines = T.table(spark, tables, "retest_readings").where(F.col(CYCLE) >= 1)
    engines = lines.select("batch_id", "engine_id").distinct()
    text = truth.stripped()
    labels = T.table(spark, tables, "retest_truth_lines").where(text != "")
    files = (
        engines.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n_engines"))
        .join(labels.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_labels"), F.count_if(~text.rlike(truth.NUMBER)).alias("n_bad")), "batch_id", "full")
        .na.fill(0, ["n_engines", "n_labels", "n_bad"])
    )
    reason = (
        F.when(F.col("n_engines") == 0, "no_engines")
        .when(F.col("n_labels") == 0, "missing_truth")
        .when(F.col("n_bad") > 0, "bad_label")
        .when(F.col("n_labels") != F.col("n_engines"), "count_mismatch")
    )
    columns = ["batch_id", "engine_id", "reason", "n_engines", "n_labels"]
    rejected = files.select("*", F.lit(None).cast("long").alias("engine_id"), reason.alias("reason")).where("reason IS NOT NULL")
    several = engines.groupBy("engine_id").agg(F.count(F.lit(1)).alias("n_files")).where("n_files > 1")
    repeated = engines.join(several, "engine_id").join(files, "batch_id").withColumn("reason", F.lit("several_files"))
    return rejected.select(columns).unionByName(repeated.select(columns))


def relabel_test_engines(spark: SparkSession, tables: str) -> DataFrame:
    """Remaining life of all test readings after a second delivery of readings and truth files.

    An engine's end of life comes from the second delivery where that gives one, else from
    the first (``source``).  The result follows from the two deliveries alone, so labelling
    again changes nothing.  Files that give no labels are in ``rejected_test_files``.
    """
    first = T.engine_readings(spark, tables).where((F.col("split") == "test") & (F.col(CYCLE) >= 1))
    second = T.table(spark, tables, "retest_readings").where(F.col(CYCLE) >= 1)
    ends = L.delivered_ends(first, T.rul_file_lines(spark, tables)).withColumnRenamed("end_cycle", "first_end")
    ends = ends.join(L.delivered_ends(second, T.table(spark, tables, "retest_truth_lines")), ["dataset", "engine_id"], "full")
    source = F.when(F.col("end_cycle").isNotNull(), "second").otherwise("first")
    ends = ends.select("dataset", F.lit("test").alias("split"), "engine_id", F.coalesce("end_cycle", "first_end").alias("end_cycle"), source.alias("source"))
    keys = ["dataset", "engine_id", CYCLE]
    cycles = first.select(*keys).unionByName(second.select(*keys)).distinct().withColumn("split", F.lit("test"))
    rows = S.layout(cycles, SPEC, unit_info=ends, positions=False).where(F.col("end_cycle").isNotNull())
    return rows.select(*keys, F.expr(f"try_cast(end_cycle - {CYCLE} AS INT)").alias("rul"), "source")


def labelled_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled readings and distinct engines per data set and split; zeros where none is labelled."""
    engines = load_dataset(spark, tables).groupBy("dataset", "split", "engine_id").agg(F.count(F.lit(1)).alias("n"))
    counts = engines.groupBy("dataset", "split").agg(F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_engines"))
    seen = unit_readings(spark, tables).where(F.col("split").isin("train", "test")).select("dataset", "split").distinct()
    return seen.join(counts, ["dataset", "split"], "left").na.fill(0, ["n_readings", "n_engines"])


def write_labelled(spark: SparkSession, tables: str, path: str) -> None:
    """Write labelled readings per data set and split, without columns empty there.

    Each (data set, split) goes to ``{path}/dataset={d}/split={s}`` with every raw
    column that holds a value in it, plus ``rul``.
    """
    from fleetlife.plans.ingest import CHECKED, empty_columns

    empty = {}
    for row in empty_columns(spark, tables).collect():
        empty.setdefault((row["dataset"], row["split"]), set()).add(row["column_name"])
    r = unit_readings(spark, tables, ["batch_id", *CHECKED])
    labelled = L.labelled(r, T.rul_file_lines(spark, tables))
    groups = [(g["dataset"], g["split"]) for g in labelled.select("dataset", "split").distinct().collect()]
    for ds, sp in groups:
        keep = [c for c in labelled.columns if c not in empty.get((ds, sp), set()) and c != "truth_rul"]
        part = labelled.where((F.col("dataset") == ds) & (F.col("split") == sp)).select(*keep)
        part.write.mode("overwrite").parquet(f"{path}/dataset={ds}/split={sp}")


def clip_rul(spark: SparkSession, tables: str) -> DataFrame:
    """Remaining life capped at 125 cycles, both splits."""
    pf = labelled_layout(spark, tables)
    out = pf.where(F.col("rul").isNotNull()).select("dataset", "split", "engine_id", "time_cycles", "rul")
    return L.clip_rul(out, "rul", RUL_CAP)


def bin_rul(spark: SparkSession, tables: str) -> DataFrame:
    """Clipped train labels in the right-closed ranges 0-50, 50-100, 100-150."""
    pf = train_layout(spark, tables)
    clipped = clip_upper("rul", RUL_CAP).cast("int")
    return pf.select(
        "dataset", "engine_id", "time_cycles", clipped.alias("rul_clipped"), rul_range(clipped).alias("rul_range")
    )


def normalized_cycle(spark: SparkSession, tables: str) -> DataFrame:
    """Each train reading's cycle as a fraction of its unit's observed life."""
    pf = train_layout(spark, tables)
    return pf.select("dataset", "engine_id", "time_cycles", L.normalized_cycle())


def clip_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Per data set: train readings, those changed by the 125-cycle cap, and the largest label."""
    pf = train_layout(spark, tables)
    return pf.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("rul") > RUL_CAP, 1)).alias("n_changed"),
        F.max("rul").cast("int").alias("max_rul"),
    )


def degradation_slice(spark: SparkSession, tables: str) -> DataFrame:
    """Mean 5-reading rolling ``sensor_3`` per remaining-life range as units approach failure."""
    r = unit_readings(spark, tables, ["sensor_3"], split="train").withColumn("sensor_3", finite("sensor_3"))
    pf = L.labelled_layout(r, None, SPEC, positions=True)

    def build(w):
        return [F.avg("sensor_3").over(FT.frame(w, 5)).alias("rm5")]

    rows = S.trailing(pf, build, 4, keep=["dataset", "engine_id", "rul"], spec=SPEC)
    rng = rul_range(clip_upper("rul", RUL_CAP), include_lowest=True)
    return (
        rows.withColumn("rul_range", rng)
        .where(F.col("rul_range").isNotNull())
        .groupBy("dataset", "rul_range")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("engine_id").alias("n_engines"),
            F.avg("rm5").alias("mean_rm5"),
        )
    )


def filter_units(spark: SparkSession, tables: str) -> DataFrame:
    """Readings of the engines a modeller put in the validation split."""
    r = unit_readings(spark, tables, ["batch_id"])
    chosen = (
        T.model_predictions(spark, tables)
        .where(F.col("eval_split") == "val")
        .select("dataset", "engine_id")
        .distinct()
    )
    return r.join(chosen, on=["dataset", "engine_id"], how="left_semi").select(
        "dataset", "split", "engine_id", "time_cycles", "batch_id"
    )


# Cross-check SQL of the jobs above, for DuckDB over views named like the tables.

REJECTED_FILES_SQL = r"""
WITH engines AS (SELECT DISTINCT batch_id, engine_id FROM retest_readings WHERE time_cycles >= 1),
labels AS (
  SELECT batch_id, regexp_replace(raw_line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS text FROM retest_truth_lines
), files AS (
  SELECT batch_id, coalesce(n_engines, 0) AS n_engines, coalesce(n_labels, 0) AS n_labels, coalesce(n_bad, 0) AS n_bad
  FROM (SELECT batch_id, count(*) AS n_engines FROM engines GROUP BY ALL)
  FULL JOIN (SELECT batch_id, count(*) AS n_labels, count(*) FILTER (WHERE NOT regexp_full_match(text, '\+?[0-9]+')) AS n_bad
             FROM labels WHERE text <> '' GROUP BY ALL) USING (batch_id)
)
SELECT batch_id, NULL AS engine_id, CASE WHEN n_engines = 0 THEN 'no_engines' WHEN n_labels = 0 THEN 'missing_truth'
       WHEN n_bad > 0 THEN 'bad_label' ELSE 'count_mismatch' END AS reason, n_engines, n_labels
FROM files WHERE n_engines = 0 OR n_labels = 0 OR n_bad > 0 OR n_labels <> n_engines
UNION ALL
SELECT batch_id, engine_id, 'several_files', n_engines, n_labels FROM engines JOIN files USING (batch_id)
WHERE engine_id IN (SELECT engine_id FROM engines GROUP BY engine_id HAVING count(*) > 1)"""

RELABELLED_SQL = r"""
WITH lines AS (
  SELECT 1 AS delivery, dataset, engine_id, time_cycles, batch_id FROM engine_readings WHERE split = 'test' AND time_cycles >= 1
  UNION ALL SELECT 2, dataset, engine_id, time_cycles, batch_id FROM retest_readings WHERE time_cycles >= 1
), engines AS (
  SELECT delivery, dataset, engine_id, min(batch_id) AS batch_id, count(DISTINCT batch_id) AS n_files, max(time_cycles) AS last_cycle
  FROM lines GROUP BY ALL
), members AS (SELECT DISTINCT delivery, batch_id, engine_id FROM lines),
places AS (SELECT *, row_number() OVER (PARTITION BY delivery, batch_id ORDER BY engine_id) AS i, count(*) OVER (PARTITION BY delivery, batch_id) AS n FROM members),
texts AS (
  SELECT delivery, batch_id, line_no, regexp_replace(raw_line, '^\s+|\s+$', '', 'g') AS t
  FROM (SELECT 1 AS delivery, * FROM rul_file_lines UNION ALL SELECT 2, * FROM retest_truth_lines)
), labels AS (
  SELECT *, row_number() OVER (PARTITION BY delivery, batch_id ORDER BY line_no) AS i, count(*) OVER (PARTITION BY delivery, batch_id) AS n,
         bool_and(regexp_full_match(t, '\+?[0-9]+')) OVER (PARTITION BY delivery, batch_id) AS good
  FROM texts WHERE t <> ''
), ends AS (
  SELECT delivery, dataset, engine_id, last_cycle + TRY_CAST(ltrim(t, '+') AS INTEGER) AS end_cycle
  FROM engines JOIN places USING (delivery, batch_id, engine_id) JOIN labels USING (delivery, batch_id, i, n) WHERE good AND n_files = 1
), chosen AS (SELECT dataset, engine_id, arg_max(end_cycle, delivery) AS end_cycle, max(delivery) AS delivery FROM ends GROUP BY ALL)
SELECT DISTINCT dataset, engine_id, l.time_cycles, CAST(end_cycle - l.time_cycles AS INTEGER) AS rul,
       CASE c.delivery WHEN 1 THEN 'first' ELSE 'second' END AS source
FROM lines l JOIN chosen c USING (dataset, engine_id)"""

LABELLED_COUNTS_SQL = with_ctes(
    READINGS_CTE, TRUTH_CTE, LABELLED_CTE,
    body="""
SELECT dataset, split, count(l.rul) AS n_readings, count(DISTINCT l.engine_id) AS n_engines
FROM (SELECT DISTINCT dataset, split FROM readings WHERE split IN ('train', 'test')) LEFT JOIN labelled l USING (dataset, split) GROUP BY ALL""",
)

TRUTH_VALUES_SQL = with_ctes(
    READINGS_CTE, TRUTH_CTE, body="SELECT batch_id, line_no, truth_rul FROM truth_values"
)

TRUTH_COVERAGE_SQL = with_ctes(
    READINGS_CTE,
    TRUTH_CTE,
    body="""
SELECT batch_id, coalesce(e.n_engines, 0) AS n_engines, coalesce(f.n_truth, 0) AS n_truth, coalesce(f.n_bad, 0) AS n_bad,
       CASE WHEN coalesce(e.n_engines, 0) = 0 THEN 'no_engines'
            WHEN coalesce(f.n_truth, 0) = 0 THEN 'missing_truth'
            WHEN f.n_truth = e.n_engines AND f.n_bad = 0 THEN 'ok' ELSE 'mismatch' END AS status
FROM file_engines e FULL OUTER JOIN truth_files f USING (batch_id)""",
)

TRAIN_RUL_SQL = with_ctes(
    READINGS_CTE, TRUTH_CTE, LABELLED_CTE,
    body="SELECT dataset, engine_id, time_cycles, rul FROM labelled WHERE split = 'train'",
)

TEST_RUL_SQL = with_ctes(
    READINGS_CTE, TRUTH_CTE, LABELLED_CTE,
    body="SELECT dataset, engine_id, time_cycles, truth_rul, rul FROM labelled WHERE split = 'test'",
)

ALL_RUL_SQL = with_ctes(
    READINGS_CTE, TRUTH_CTE, LABELLED_CTE,
    body="SELECT dataset, split, engine_id, time_cycles, rul FROM labelled",
)

CLIPPED_RUL_SQL = with_ctes(
    READINGS_CTE, TRUTH_CTE, LABELLED_CTE,
    body="SELECT dataset, split, engine_id, time_cycles, rul, CAST(CASE WHEN rul > 125 THEN 125 ELSE rul END AS INTEGER) AS rul_clipped FROM labelled",
)

RUL_RANGE_SQL = with_ctes(
    READINGS_CTE, TRUTH_CTE, LABELLED_CTE,
    body="""
SELECT dataset, engine_id, time_cycles, c AS rul_clipped,
       CASE WHEN c > 0 AND c <= 50 THEN '0-50' WHEN c > 50 AND c <= 100 THEN '50-100'
            WHEN c > 100 AND c <= 150 THEN '100-150' END AS rul_range
FROM (SELECT *, CAST(least(rul, 125) AS INTEGER) AS c FROM labelled WHERE split = 'train')""",
)

CYCLE_FRACTION_SQL = with_ctes(
    READINGS_CTE, TRUTH_CTE, LABELLED_CTE,
    body="SELECT dataset, engine_id, time_cycles, CAST(time_cycles AS DOUBLE) / last_cycle AS cycle_norm FROM labelled WHERE split = 'train'",
)

CLIP_IMPACT_SQL = with_ctes(
    READINGS_CTE, TRUTH_CTE, LABELLED_CTE,
    body="""
SELECT dataset, count(*) AS n_rows, count(*) FILTER (WHERE rul > 125) AS n_changed, CAST(max(rul) AS INTEGER) AS max_rul
FROM labelled WHERE split = 'train' GROUP BY dataset""",
)

DEGRADATION_SLICE_SQL = with_ctes(
    READINGS_CTE, TRUTH_CTE, LABELLED_CTE,
    body="""
SELECT dataset, rul_range, count(*) AS n_rows, count(DISTINCT engine_id) AS n_engines, avg(rm5) AS mean_rm5
FROM (
  SELECT dataset, engine_id,
         avg(CASE WHEN isfinite(sensor_3) THEN sensor_3 END) OVER (
             PARTITION BY dataset, split, engine_id ORDER BY time_cycles ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rm5,
         CASE WHEN least(rul, 125) BETWEEN 0 AND 50 THEN '0-50' WHEN least(rul, 125) > 50 AND least(rul, 125) <= 100 THEN '50-100'
              WHEN least(rul, 125) > 100 AND least(rul, 125) <= 150 THEN '100-150' END AS rul_range
  FROM labelled WHERE split = 'train'
) WHERE rul_range IS NOT NULL GROUP BY dataset, rul_range""",
)

VALIDATION_UNITS_SQL = with_ctes(
    READINGS_CTE,
    body="""
SELECT dataset, split, engine_id, time_cycles, batch_id FROM readings r
WHERE EXISTS (SELECT 1 FROM model_predictions p WHERE p.eval_split = 'val' AND p.dataset = r.dataset AND p.engine_id = r.engine_id)""",
)
