"""Personal data in texts: fixed patterns, and credentials found by weak supervision.

Emails, network addresses, payment cards and phone numbers are found by pattern and
checked by rule.  Credentials have no fixed form: candidates are all long runs with
letters and digits, and three labelers vote on each, one on its form, one on words
before it that a gazetteer lists, one on the marks around it.  Expectation maximisation
estimates how reliable each labeler is; the resulting likelihoods train the classifier
that decides on a candidate's features.  Everything that touches texts is a Spark
expression; only the counts of vote and feature combinations, at most a few hundred
rows, reach the driver program.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetlife.session import reuse

KINDS = ("email", "ip", "card", "phone")
# Each pattern takes whole runs and never gives characters back, so time stays in
# proportion to the length of a text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+(?!@)",
}
# A text without a match of these has none of the pattern either.
HINTS = {"email": "@", "phone": "+"}
# Words that announce a credential.
CREDENTIAL_WORDS = "token secret password passwd pwd key apikey api_key credential credentials auth bearer".split()
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _spans(text: Column, found: Column, pattern: str) -> Column:
    """Where the matches ``found`` of a pattern lie: structs of start, end, the match and what surrounds it."""
    gaps = F.split(text, pattern, -1)
    parts = F.zip_with(found, gaps, lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
    empty = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["end"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"), F.right(part["gap"], F.lit(24)).alias("before"))
        return F.struct(end.alias("end"), F.when(part["match"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    all_parts = F.aggregate(parts, F.struct(F.lit(0).alias("end"), empty.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, all_parts).otherwise(empty)


def _passes_luhn(digits: Column) -> Column:
    doubled = F.array(*[F.lit(value) for value in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 0, F.get(doubled, digit)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, match: Column) -> Column:
    """The rule a match has to pass; one that fails is dropped without another try."""
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "card":
        return _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _checked(kind: str) -> Column:
    return F.filter(kind, lambda span: _holds(kind, span["match"])).alias(kind)


def _features(span: Column) -> dict[str, Column]:
    """What the classifier looks at, each with a few values only."""
    match, before = span["match"], span["before"]
    return {
        "size": F.least(F.length(match) / 8, F.lit(6)).cast("int"),
        "form": F.when(match.rlike("^[0-9a-f]+$|^[0-9A-F]+$"), 2).when(match.rlike("(?=.*[a-z])(?=.*[A-Z])"), 1).otherwise(0),
        "mark": F.when(before.rlike("[=:]\\s*[\"']?$"), 2).when(before.rlike("[\"'(]$"), 1).otherwise(0),
    }


def _votes(span: Column) -> list[Column]:
    """Votes of the labelers: 1 for a credential, 0 against it, -1 for no opinion."""
    match, before = span["match"], span["before"]
    form = F.when(match.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"), 1).when(match.rlike("^[A-Za-z]+[0-9]{1,4}$|[-_].*[-_]"), 0).otherwise(-1)
    words = F.when(F.lower(before).rlike(rf"(?:^|[^a-z])(?:{'|'.join(CREDENTIAL_WORDS)})[^a-z0-9]*$"), 1).otherwise(-1)
    context = F.when(before.rlike("[=:]\\s*[\"']?$"), 1).when(before.rlike("[a-z,.]\\s$"), 0).otherwise(-1)
    return [form, words, context]


def labeler_reliability(counts: dict[tuple[int, ...], float], steps: int = 50) -> tuple[list[float], dict[tuple[int, ...], float]]:
    """Expectation maximisation over how often each combination of votes occurs.

    Returns the share of right votes of each labeler, and each combination's
    likelihood to mean a credential.
    """
    labelers = len(next(iter(counts)))
    right, share = [0.8] * labelers, 0.5
    likely: dict[tuple[int, ...], float] = {}
    for _ in range(steps):
        for votes in counts:
            odds = math.log(share / (1 - share))
            for vote, reliability in zip(votes, right):
                if vote >= 0:
                    odds += (1 if vote else -1) * math.log(reliability / (1 - reliability))
            likely[votes] = 1 / (1 + math.exp(-odds))
        total = sum(counts.values())
        share = (sum(likely[votes] * n for votes, n in counts.items()) + 1) / (total + 2)
        for labeler in range(labelers):
            spoken = [(votes, n) for votes, n in counts.items() if votes[labeler] >= 0]
            agreed = sum(n * (likely[votes] if votes[labeler] else 1 - likely[votes]) for votes, n in spoken)
            right[labeler] = min(0.99, max(0.55, (agreed + 8) / (sum(n for _, n in spoken) + 10)))
    return right, likely


def _train(rows: list[Row], names: list[str]) -> tuple[float, dict[tuple[str, int], float]]:
    """Weights of the classifier: log odds of each feature value under the labelers' likelihoods."""
    counts: dict[tuple[int, ...], float] = defaultdict(float)
    for row in rows:
        counts[tuple(row["votes"])] += row["n"]
    _, likely = labeler_reliability(counts)
    sums: dict[tuple[str, int], list[float]] = defaultdict(lambda: [0.5, 0.5])
    whole = [1.0, 1.0]
    for row in rows:
        yes = likely[tuple(row["votes"])]
        for side, weight in enumerate(((1 - yes) * row["n"], yes * row["n"])):
            whole[side] += weight
            for name in names:
                sums[name, row[name]][side] += weight
    base = math.log(whole[1] / whole[0])
    return base, {key: math.log(yes / whole[1]) - math.log(no / whole[0]) for key, (no, yes) in sums.items()}


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and an array of spans for each of ``KINDS`` and for ``secret``.

    A span has ``start`` and ``end`` in code points, the end exclusive, and the
    ``match``.  Matches of one kind are the leftmost that don't overlap; kinds may
    overlap each other.  Null and empty texts have no spans; repeated rows give
    repeated results; other columns are not read; an empty table gives an empty result.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    matches = {}
    for kind, pattern in PATTERNS.items():
        matches[kind] = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        if kind in HINTS:
            matches[kind] = F.when(F.contains("text", F.lit(HINTS[kind])), matches[kind]).otherwise(F.array().cast("array<string>"))
    found = rows.withColumns(matches).select(
        "id", *[_spans(F.col("text"), F.col(kind), pattern).alias(kind) for kind, pattern in PATTERNS.items()]
    )
    found = reuse(found.select("id", "secret", *map(_checked, KINDS)))

    span = F.col("span")
    names = list(_features(span))
    seen = (
        found.select(F.explode("secret").alias("span"))
        .select(F.array(*_votes(span)).alias("votes"), *[column.alias(name) for name, column in _features(span).items()])
        .groupBy("votes", *names)
        .agg(F.count("*").alias("n"))
        .collect()
    )
    if seen:
        base, weights = _train(seen, names)

        def is_secret(span: Column) -> Column:
            score = F.lit(base)
            for name, value in _features(span).items():
                chosen = F.lit(0.0)
                for (own, key), weight in sorted(weights.items()):
                    if own == name:
                        chosen = F.when(value == key, weight).otherwise(chosen)
                score = score + chosen
            return score > 0

        found = found.withColumn("secret", F.filter("secret", is_secret))
    return found.select(F.col("id").alias(id_column), *KINDS, "secret")


def span_list(kinds: tuple[str, ...]) -> Column:
    """The spans of the given kinds as text: kind:start:end, by kind, then start, joined by commas."""

    def written(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"].cast("string"), span["end"].cast("string")))

    return F.array_join(F.concat(*map(written, kinds)), ",")
