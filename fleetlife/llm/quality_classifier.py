"""A text quality classifier that needs no labels.

Simple heuristics each look at one flaw and vote on every document.  Expectation
maximisation estimates from their agreement how often each is right, and so how likely
every combination of votes means a bad document.  These likelihoods are the labels a
linear scorer over hashed words and votes is trained on; its score decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlife.llm.words import IndexedWords, bare, index_words, pieces, texts_of
from fleetlife.session import reuse

TRAINING_DOCUMENTS = 10_000
BUCKETS = 1 << 18
# How often a voter is expected to find its flaw in a good document, and how many times all documents that belief weighs.
FALSE_ALARMS = 0.001
BELIEF = 20
# Words in a stretch of text; long texts use fewer new words the longer they get, so variety is measured a stretch at a time.
STRETCH = 2000
# Insults with innocent uses.  They mark a text as abusive only from some share of its words on.
INSULT_SHARE = 0.008
INSULTS = b"clown disgusting idiot loser moron pathetic scum stupid trash worthless".split()

_SYMBOLS = re.compile(rb"[#*$%&|<>{}\\^~]")
VOTERS = ("symbols", "capitals", "shouts", "repeats", "few_kinds", "long_words", "insults")


def _word_hash(word: bytes) -> int:
    """Hash of a word in lower case without punctuation at its ends."""
    return xxhash.xxh3_64_intdigest(bare(word))


def _word_facts(distinct: list[bytes], abusive: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """Per distinct word: flags (symbol, capitals, shout, very long, insult, term in ``abusive``) and hash bucket."""
    flags, buckets = np.zeros((len(distinct), 6), bool), np.zeros(len(distinct), np.int32)
    insults = {_word_hash(word) for word in INSULTS}
    for i, word in enumerate(distinct):
        hashed = _word_hash(word)
        buckets[i] = hashed % BUCKETS
        flags[i] = (
            not word.isalnum() and _SYMBOLS.search(word) is not None,
            len(word) > 1 and word.isupper(),
            word.endswith((b"!!", b"??")),
            len(word) > 60,
            hashed in insults,
            hashed in abusive and hashed not in insults,
        )
    return flags, buckets


def votes_of(words: IndexedWords, flags: np.ndarray) -> np.ndarray:
    """One row per text, one column per voter: whether it finds its flaw."""
    sizes = np.diff(words.starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    count = lambda marks: np.bincount(owner, marks, len(sizes))
    share = lambda marks: count(marks) / np.maximum(sizes, 1)
    numbers = words.numbers
    again = np.zeros(len(numbers), bool)
    again[1:] = (numbers[1:] == numbers[:-1]) & (owner[1:] == owner[:-1])
    kinds = np.array(
        [sum(len(np.unique(numbers[at : min(at + STRETCH, b)])) for at in range(a, b, STRETCH)) for a, b in zip(words.starts, words.starts[1:])]
    )
    return np.column_stack(
        [
            share(flags[numbers, 0]) > 0.2,
            (share(flags[numbers, 1]) > 0.5) & (sizes >= 5),
            share(flags[numbers, 2]) > 0.2,
            (share(again) > 0.2) & (sizes >= 5),
            (kinds < 0.15 * sizes) & (sizes >= 50),
            share(flags[numbers, 3]) > 0.1,
            (share(flags[numbers, 4]) > INSULT_SHARE) | (count(flags[numbers, 5]) > 0),
        ]
    ).reshape(-1, len(VOTERS))


def flaw_likelihoods(patterns: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over the distinct vote patterns and how often each occurs.

    Returns the likelihood of each pattern to mean a bad document, and the estimated
    share of good and of bad documents in which each voter finds its flaw.  Votes alone
    can't tell which of two groups is the good one, so the estimate starts from, and is
    held near, the belief that voters rarely find flaws in good documents.  What is bad
    is learned only from documents in which some voter found a flaw.
    """
    flawed = patterns.any(1)
    belief = BELIEF * counts.sum()
    bad = np.where(flawed, 0.9, 0.01)
    rates = np.zeros((2, patterns.shape[1]))
    for _ in range(steps):
        weights = np.stack([(1 - bad) * counts, bad * counts * flawed])
        found = (weights[1].sum() + 1) / (counts.sum() + 2)
        share = np.array([1 - found, found])
        rates = (weights @ patterns + [[FALSE_ALARMS * belief], [1]]) / (weights.sum(1, keepdims=True) + [[belief], [2]])
        logs = np.log(share) + patterns @ np.log(rates).T + (1 - patterns) @ np.log(1 - rates).T
        bad = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
    return bad, rates


def _features(words: IndexedWords, buckets: np.ndarray, row: int) -> np.ndarray:
    return np.unique(buckets[words.numbers[words.starts[row] : words.starts[row + 1]]])


def fit_scorer(votes: np.ndarray, texts: list[np.ndarray], bad: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression of the likelihoods ``bad`` on votes and hashed words: weights of both.

    The last vote weight belongs to a constant.  Words of a text share one unit of
    length, so long texts don't add up noise.
    """
    sizes = np.array([len(text) for text in texts])
    indices = np.concatenate([np.empty(0, np.int32), *texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    values = np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)
    votes = np.column_stack([votes, np.ones(len(votes))])
    vote_weights, word_weights = np.zeros(votes.shape[1]), np.zeros(BUCKETS)
    vote_squares, word_squares = np.full(votes.shape[1], 1e-8), np.full(BUCKETS, 1e-8)
    for _ in range(steps):
        total = votes @ vote_weights + np.bincount(owner, word_weights[indices] * values, len(texts))
        error = 1 / (1 + np.exp(-np.clip(total, -50, 50))) - bad
        vote_slope = votes.T @ error / len(texts) + 1e-6 * vote_weights
        word_slope = np.bincount(indices, error[owner] * values, BUCKETS) / len(texts) + 1e-5 * word_weights
        vote_squares += vote_slope**2
        word_squares += word_slope**2
        vote_weights -= vote_slope / np.sqrt(vote_squares)
        word_weights -= 0.1 * word_slope / np.sqrt(word_squares)
    return vote_weights, word_weights.astype(np.float32)


def learn_abusive_terms(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    labelled_documents: int = TRAINING_DOCUMENTS,
) -> list[int]:
    """Hashes of words that give labelled abusive documents away, in any language.

    Looks at about ``labelled_documents`` labelled documents, drawn by a hash of their
    id.  A word qualifies if nearly all documents that hold it are labelled abusive; of
    these, the most frequent are taken as long as each explains documents that none
    before it explained, so words that merely repeat in copies of one document stay out.
    Null labels, ids and texts are left out; without labels the result is empty.
    """
    marks = labels.select(F.col(id_column).alias("_labelled"), (F.col(label_column) > 0).alias("abusive")).dropna().distinct()
    share = min(1.0, labelled_documents / max(1, marks.count()))
    drawn = marks.where(F.pmod(F.xxhash64("_labelled"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = documents.select(F.col(id_column).alias("_labelled"), F.col(text_column).alias("text"))
    rows = texts.join(F.broadcast(drawn), "_labelled").select("text", "abusive")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = index_words(texts_of(piece.column("text")))
            hashes = np.array([_word_hash(word) for word in words.distinct], np.uint64)
            own = [np.unique(hashes[words.numbers[a:b]]).tobytes() for a, b in zip(words.starts, words.starts[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("abusive"), pa.array(own, pa.binary())], ["abusive", "words"])

    found = rows.mapInArrow(hashed, "abusive boolean, words binary").toArrow()
    held_words = [np.frombuffer(words.as_buffer(), np.uint64) for words in found["words"]]
    marked = found["abusive"].to_pylist()
    abusive = [words for words, mark in zip(held_words, marked) if mark]
    others = [words for words, mark in zip(held_words, marked) if not mark]
    if not abusive:
        return []
    terms, counts = np.unique(np.concatenate(abusive), return_counts=True)
    least = max(3, len(abusive) // 200)
    terms, counts = terms[counts >= least], counts[counts >= least]
    clean = np.zeros(len(terms), np.int64)
    for words in others:
        clean += np.isin(terms, words, assume_unique=True)
    order = [i for i in np.argsort(-counts, kind="stable").tolist() if clean[i] <= 0.02 * counts[i]]
    held = np.array([np.isin(terms[order], words, assume_unique=True) for words in abusive])
    chosen, open_rows = [], np.ones(len(abusive), bool)
    for at, term in enumerate(terms[order].tolist()):
        if (held[:, at] & open_rows).sum() >= 2:
            chosen.append(term)
            open_rows &= ~held[:, at]
    return chosen


def score_quality(
    documents: DataFrame,
    text_column: str = "text",
    score_column: str = "quality_score",
    abusive_terms: Iterable[int] = (),
    training_documents: int = TRAINING_DOCUMENTS,
) -> DataFrame:
    """``documents`` with the likelihood of being good in ``score_column``.

    The accuracies of the heuristics are estimated from the votes on all documents; the
    scorer is trained on about ``training_documents`` of them, drawn by a hash of the
    text.  One word of ``abusive_terms`` marks a text as abusive; the built-in English
    insults, which have innocent uses, do so only where they are frequent.

    Null and empty texts show no flaw and score as good; repeated rows score
    alike.  All columns are kept; one named like ``score_column`` is replaced.  An empty
    table gives an empty result.
    """
    spark = documents.sparkSession
    abusive = set(abusive_terms)
    limit = int(min(1.0, training_documents / max(1, documents.count())) * (1 << 32))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts = texts_of(piece.column("text"))
            words = index_words(texts)
            flags, buckets = _word_facts(words.distinct, abusive)
            patterns = votes_of(words, flags) @ (1 << np.arange(len(VOTERS)))
            found, counts = np.unique(patterns, return_counts=True)
            drawn = [row for row, text in enumerate(texts) if xxhash.xxh32_intdigest(text) < limit]
            features = [_features(words, buckets, row).tobytes() for row in drawn]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*found, *patterns[drawn]], pa.int32()),
                    pa.array([*counts, *[0] * len(drawn)], pa.int64()),
                    pa.array([*[None] * len(found), *features], pa.binary()),
                ],
                ["pattern", "n", "words"],
            )

    rows = documents.select(F.col(text_column).alias("text"))
    votes = reuse(rows.mapInArrow(vote, "pattern int, n long, words binary"))
    seen = votes.groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    if not seen:
        return documents.withColumn(score_column, F.lit(None).cast("double"))
    unpack = lambda values: (np.array(values)[:, None] >> np.arange(len(VOTERS)) & 1).astype(float)
    bad, _ = flaw_likelihoods(unpack([row.pattern for row in seen]), np.array([row.n for row in seen], float))
    likelihood = {row.pattern: value for row, value in zip(seen, bad)}
    drawn = votes.where("words is not null").select("pattern", "words").toArrow()
    # Sums of floats depend on their order, which differs from run to run.
    order = sorted(range(drawn.num_rows), key=lambda row: xxhash.xxh3_64_intdigest(drawn["words"][row].as_buffer()))
    patterns = [drawn["pattern"][row].as_py() for row in order] or [0]
    texts = [np.frombuffer(drawn["words"][row].as_buffer(), np.int32) for row in order] or [np.empty(0, np.int32)]
    model = spark.sparkContext.broadcast(fit_scorer(unpack(patterns), texts, np.array([likelihood[p] for p in patterns])))
    kept = [name for name in documents.columns if name != score_column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vote_weights, word_weights = model.value
        for piece in pieces(batches, text_column):
            words = index_words(texts_of(piece.column(text_column)))
            flags, buckets = _word_facts(words.distinct, abusive)
            total = votes_of(words, flags) @ vote_weights[:-1] + vote_weights[-1]
            for row in range(len(total)):
                own = word_weights[_features(words, buckets, row)]
                total[row] += own.sum() / np.sqrt(max(1, len(own)))
            good = pa.array(1 / (1 + np.exp(np.clip(total, -50, 50))))
            yield pa.RecordBatch.from_pydict({name: piece.column(name) for name in kept} | {score_column: good})

    return documents.mapInArrow(score, T.StructType([documents.schema[name] for name in kept]).add(score_column, "double"))
