"""Truth files of cut-off (test) deliveries.

Each delivered test file comes with a truth file: line *i* holds the remaining
cycles after the last reading of the *i*-th smallest engine id of that file.  Lines
arrive as rows ``(truth_id, batch_id, line_no, raw_line)``.  Only white space
around the number is ignored; blank lines carry no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER = r"^\+?[0-9]+$"
"""A truth value: an optional plus sign and decimal digits."""
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def stripped(col: str = "raw_line"):
    return F.regexp_replace(F.col(col), _EDGE_SPACE, "")


def classified(lines: DataFrame) -> DataFrame:
    """Each line with its stripped text, ``blank`` and ``valid`` flags and integer value."""
    text = stripped()
    digits = F.regexp_replace(text, r"^\+", "")
    value = F.expr("try_cast(_digits AS INT)")
    return (
        lines.withColumn("text", text)
        .withColumn("_digits", digits)
        .withColumn("blank", F.col("text") == "")
        .withColumn("value", F.when(F.col("text").rlike(NUMBER), value))
        .withColumn("valid", F.col("value").isNotNull())
        .drop("_digits")
    )


def parse_truth_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse truth lines into ``(batch_id, line_no, truth_rul)`` and a quarantine.

    A (batch_id, line_no) delivered more than once with different stripped text is
    a conflict: all of its lines go to quarantine.  Identical repeats give one row.
    Non-blank lines that are not a number go to quarantine too.
    """
    c = classified(lines)
    per_line = c.groupBy("batch_id", "line_no").agg(
        F.countDistinct("text").alias("n_texts"),
        F.min("text").alias("text"),
        F.min("value").alias("truth_rul"),
        F.max(F.col("blank").cast("int")).alias("blank"),
    )
    parsed = per_line.where(
        (F.col("n_texts") == 1) & (F.col("blank") == 0) & F.col("truth_rul").isNotNull()
    ).select("batch_id", "line_no", F.col("truth_rul").cast("int").alias("truth_rul"))
    conflicts = per_line.where(F.col("n_texts") > 1).select("batch_id", "line_no", F.lit(True).alias("conflict"))
    quarantined = (
        c.join(conflicts, ["batch_id", "line_no"], "left")
        .withColumn(
            "reason",
            F.when(F.col("conflict"), F.lit("conflicting_repeat"))
            .when(~F.col("blank") & ~F.col("valid"), F.lit("not_a_number")),
        )
        .where(F.col("reason").isNotNull())
        .select("truth_id", "batch_id", "line_no", "raw_line", "reason")
    )
    return parsed, quarantined


def batch_truth_counts(lines: DataFrame) -> DataFrame:
    """Per truth file: non-blank lines ``n_truth`` and those that are not a number ``n_bad``.

    A number too large for a label still is a number; it only leaves its engine unlabelled.
    """
    c = classified(lines)
    return c.groupBy("batch_id").agg(
        F.count(F.when(~F.col("blank"), 1)).alias("n_truth"),
        F.count(F.when(~F.col("blank") & ~F.col("text").rlike(NUMBER), 1)).alias("n_bad"),
    )
