"""Quality rules learned from labelled documents as an ordered list of conditions.

Text statistics are plain Spark expressions.  From the statistics of labelled
documents, sequential covering learns rules one after another: a rule grows condition
by condition until it covers bad documents only, is pruned on documents held back, and
takes what it covers out of the data.  The list becomes one conditional expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.session import reuse

WHITE = " \t\n\x0b\x0c\r"
WINDOW = 5
LABELLED_DOCUMENTS = 20_000
STATISTICS = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Condition(NamedTuple):
    """``ratio`` at or above (``above``) or below ``threshold``."""

    ratio: str
    above: bool
    threshold: float


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts per document: words, their code points, symbols, repeated lines and repeated words.

    ``n_repeat_words`` counts the words that stand in any window of five words found
    twice or more in the text.  A null text counts as empty and has zeros throughout;
    repeated rows give repeated results; other columns are not read.
    """
    text = F.col("text")
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    trimmed = F.btrim(text, F.lit(WHITE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    counted = rows.select(
        "id",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+")).alias("words"),
        lines.alias("lines"),
        F.length(F.translate(text, WHITE, "")).alias("word_chars"),
        _without(text, "#*$%&|<>").alias("n_symbols"),
        _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        _without(text, "!?").alias("n_shouts"),
    )
    size = F.size("words")
    starts = F.when(size >= WINDOW, F.sequence(F.lit(1), size - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    hashed = counted.select(
        "*", F.transform(starts, lambda at: F.xxhash64(F.slice("words", at, WINDOW))).alias("windows")
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.select(
        "*",
        F.when(repeats, F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))).alias("ordered"),
    )
    last = F.size("ordered") - 1
    same = lambda a, b: F.get("ordered", a)["window"] == F.get("ordered", b)["window"]
    again = F.transform(
        "ordered",
        lambda entry, at: F.when(((at > 0) & same(at - 1, at)) | ((at < last) & same(at, at + 1)), entry["at"]),
    )
    found = ordered.withColumn("again", F.sort_array(F.array_compact(again)))
    cover = F.aggregate(
        "again",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, at: F.struct(
            (at + WINDOW).alias("end"), (done["words"] + at + WINDOW - F.greatest(at, done["end"])).alias("words")
        ),
        lambda done: done["words"],
    )
    return found.select(
        F.col("id").alias(id_column),
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(cover, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.col("n_capitals").cast("long").alias("n_capitals"),
        F.col("n_shouts").cast("long").alias("n_shouts"),
    )


def ratios() -> dict[str, Column]:
    """What rules may look at, from the columns of ``text_statistics``."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
        "capitals": F.col("n_capitals") / chars,
        "shouts_per_word": F.col("n_shouts") / words,
    }


def _covered(rule: list[Condition], values: dict[str, np.ndarray]) -> np.ndarray:
    covered = np.ones(len(next(iter(values.values()))), bool)
    for name, above, threshold in rule:
        covered &= (values[name] >= threshold) == above
    return covered


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the condition with the largest information gain until only bad documents are covered."""
    rule: list[Condition] = []
    covered = np.ones(len(bad), bool)
    while (covered & ~bad).any() and len(rule) < 4:
        hits, all_rows = (covered & bad).sum(), covered.sum()
        best, best_gain = None, 1e-9
        for name, column in values.items():
            for threshold in np.unique(np.quantile(column[covered], np.linspace(0.02, 0.98, 49))).tolist():
                over = column >= threshold
                for above in (True, False):
                    inside = covered & (over == above)
                    good_hits = (inside & bad).sum()
                    if good_hits:
                        gain = good_hits * (math.log(good_hits / inside.sum()) - math.log(hits / all_rows))
                        if gain > best_gain:
                            best, best_gain = Condition(name, above, threshold), gain
        if best is None:
            break
        rule.append(best)
        covered &= (values[best.ratio] >= best.threshold) == best.above
    return rule


def _worth(rule: list[Condition], values: dict[str, np.ndarray], bad: np.ndarray) -> float:
    covered = _covered(rule, values)
    return ((covered & bad).sum() - (covered & ~bad).sum()) / max(1, covered.sum())


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, least: int = 3) -> list[list[Condition]]:
    """Rules for bad documents, in order; none if no rule is right in ``precision`` of the cases it covers.

    Every third document is held back to prune and judge rules.
    """
    rules: list[list[Condition]] = []
    while bad.sum() >= least:
        held = np.arange(len(bad)) % 3 == 2
        grow = {name: column[~held] for name, column in values.items()}
        prune = {name: column[held] for name, column in values.items()}
        rule = _grow(grow, bad[~held])
        while len(rule) > 1 and _worth(rule[:-1], prune, bad[held]) >= _worth(rule, prune, bad[held]):
            rule = rule[:-1]
        covered = _covered(rule, values)
        if not rule or (covered & bad).sum() < least or (covered & bad).sum() < precision * covered.sum():
            break
        rules.append(rule)
        values = {name: column[~covered] for name, column in values.items()}
        bad = bad[~covered]
    return rules


def keep_expression(rules: list[list[Condition]]) -> Column:
    """False for documents that the first matching rule rejects, else true; over the columns of ``text_statistics``."""
    columns, verdict = ratios(), F.lit(True)
    for rule in reversed(rules):
        matches = F.lit(True)
        for name, above, threshold in rule:
            matches = matches & (columns[name] >= threshold if above else columns[name] < threshold)
        verdict = F.when(matches, False).otherwise(verdict)
    return verdict


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    labelled_documents: int = LABELLED_DOCUMENTS,
) -> DataFrame:
    """The statistics of each document with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words or with more than a fifth of
    repeated words.  Others are kept unless a learned rule rejects them.  Rules are
    learned from about ``labelled_documents`` labelled documents, drawn by a hash of
    their id; null labels are left out, and without labels everything that passes the
    base rules is kept.  An empty table gives an empty result.
    """
    found = reuse(text_statistics(documents, id_column, text_column))
    marks = labels.select(F.col(id_column), (F.col(label_column) == 0).alias("bad")).dropna().distinct()
    share = min(1.0, labelled_documents / max(1, marks.count()))
    drawn = marks.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = found.join(drawn, id_column).select("bad", *[column.alias(name) for name, column in ratios().items()])
    seen = sorted(rows.withColumn("order", F.xxhash64(*ratios())).collect(), key=lambda row: row.order)
    values = {name: np.array([row[name] for row in seen], float) for name in ratios()}
    rules = learn_rules(values, np.array([row.bad for row in seen], bool)) if seen else []
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select(
        id_column, "n_words", *STATISTICS, failed.alias("base_failed"), (~failed & keep_expression(rules)).alias("kept")
    )
