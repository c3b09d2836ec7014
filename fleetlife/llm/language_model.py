"""A hidden Markov language model that scores whole texts exactly.

Word counts of the whole training part give each word a smoothed probability.  Common
words fall into a fixed number of classes, rare and unknown ones share one class.
Latent states emit classes; a word's share of its class doesn't depend on the state.
Baum-Welch counts are gathered over all partitions, so parameters have a fixed size
while everything they are learned from grows with the corpus.  The scaled forward
recursion then gives the exact likelihood of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.words import common_from, index_words, pieces, texts_of
from fleetlife.session import reuse

STATES = 6
BUCKETS = 4096
RARE, END = BUCKETS, BUCKETS + 1
CLASSES = BUCKETS + 2
COMMON_WORDS = 1 << 19
FIRST_DOCUMENTS = 1000
FIRST_STEPS = 12
FULL_STEPS = 2
TOKENS_AT_ONCE = 2_000_000


class Parameters(NamedTuple):
    """Probabilities of the first state, of the next state, and of each class in a state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class WordCounts:
    """Counts of the common words, and totals over all words, with the smoothed probabilities they give."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, total: int, kinds: int, ends: int):
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], counts[order]
        self.ends = ends
        self.total = total
        self.whole = total + 0.5 * (kinds + 1)
        chances = (self.counts + 0.5) / self.whole
        self.mass = np.bincount(self.keys % BUCKETS, chances, CLASSES)
        self.mass[END] = (ends + 0.5) / self.whole if ends else 1e-12
        self.mass[RARE] = max(1 - self.mass.sum(), 0.5 / self.whole)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each word; rare and unknown words have count 0 here."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        counts = np.where(known, self.counts[at], 0) if len(self.keys) else np.zeros(len(keys), np.int64)
        return np.where(known, keys % BUCKETS, RARE), counts


def _word_keys(distinct: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word) for word in distinct], np.uint64).view(np.int64)


def _groups(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Positions of the sequences, longest first, in groups of bounded total length."""
    order = np.argsort([-len(text) for text in texts], kind="stable")
    ends = np.cumsum([len(texts[i]) for i in order])
    begin = 0
    while begin < len(order):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + TOKENS_AT_ONCE, "right")))
        yield order[begin:end]
        begin = end


def _forward(texts: list[np.ndarray], model: Parameters, keep: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward recursion over sequences sorted from long to short, all in step.

    Returns natural log likelihoods and, with ``keep``, what the backward pass needs.
    """
    sizes = np.array([len(text) for text in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    tokens = np.concatenate(texts).astype(np.int64)
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")
    emit = np.ascontiguousarray(model.emit.T)
    states = np.empty((len(tokens), len(model.start)), np.float32) if keep else np.empty((0, 0), np.float32)
    scales = np.empty(len(tokens)) if keep else np.empty(0)
    logs = np.zeros(len(texts))
    now = np.broadcast_to(model.start, (len(texts), len(model.start)))
    for step, count in enumerate(active.tolist()):
        at = starts[:count] + step
        now = (now[:count] @ model.move if step else now[:count]) * emit[tokens[at]]
        scale = now.sum(1)
        now = now / scale[:, None]
        logs[:count] += np.log(scale)
        if keep:
            states[at], scales[at] = now, scale
    return logs, starts, tokens, states, scales


def log_likelihoods(texts: list[np.ndarray], model: Parameters) -> np.ndarray:
    """Natural log of the probability of each class sequence; none may be empty."""
    found = np.zeros(len(texts))
    for group in _groups(texts):
        found[group] = _forward([texts[i] for i in group], model, False)[0]
    return found


def expected_counts(texts: list[np.ndarray], model: Parameters) -> np.ndarray:
    """Baum-Welch counts of the sequences: first states, moves, and classes by state, side by side."""
    size = len(model.start)
    first, moves, emitted = np.zeros(size), np.zeros((size, size)), np.zeros((size, CLASSES))
    emit = np.ascontiguousarray(model.emit.T)
    for group in _groups(texts):
        own = [texts[i] for i in group]
        _, starts, tokens, states, scales = _forward(own, model, True)
        sizes = np.array([len(text) for text in own])
        ahead = np.ones((len(own), size))
        for step in range(int(sizes[0]) - 1, 0, -1):
            count = int(np.searchsorted(-sizes, -step, "left"))
            at = starts[:count] + step
            after = emit[tokens[at]] * ahead[:count] / scales[at, None]
            before = states[at - 1]
            moves += (before.T @ after) * model.move
            ahead[:count] = after @ model.move.T
            states[at - 1] = before * ahead[:count]
        first += states[starts].sum(0)
        for state in range(size):
            emitted[state] += np.bincount(tokens, states[:, state], CLASSES)
    return np.concatenate([first, moves.ravel(), emitted.ravel()])


def next_parameters(counts: np.ndarray, mass: np.ndarray, size: int) -> Parameters:
    """Parameters from Baum-Welch counts; classes lean on their overall share ``mass``.

    Words that training didn't see keep at least the share that word counts leave them.
    """
    first, moves, emitted = np.split(counts, [size, size + size * size])
    first, moves, emitted = first + 1, moves.reshape(size, size) + 0.1, emitted.reshape(size, CLASSES)
    emitted = emitted + 50 * mass / mass.sum()
    emitted = emitted / emitted.sum(1, keepdims=True)
    emitted[:, RARE] = np.maximum(emitted[:, RARE], mass[RARE])
    return Parameters(*(part / part.sum(-1, keepdims=True) for part in (first, moves, emitted)))


def first_parameters(texts: list[np.ndarray], mass: np.ndarray, size: int) -> Parameters:
    """A starting point: Baum-Welch on a few texts cut into stretches, from states drawn at random."""
    draw = np.random.default_rng(7)
    emit = mass * draw.gamma(2.0, 0.5, (size, CLASSES))
    move = np.full((size, size), 0.1 / size) + 0.9 * np.eye(size)
    model = Parameters(np.full(size, 1 / size), move, emit / emit.sum(1, keepdims=True))
    stretches = [text[at : at + 200] for text in texts for at in range(0, len(text), 200)]
    for _ in range(FIRST_STEPS if stretches else 0):
        model = next_parameters(expected_counts(stretches, model), mass, size)
    return model


def count_words(rows: DataFrame) -> DataFrame:
    """How often each word occurs in the column ``text``: ``key``, a 64-bit hash, and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = index_words([text.lower() for text in texts_of(piece.column("text"))])
            counts = np.bincount(words.numbers, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays([pa.array(_word_keys(words.distinct)), pa.array(counts, pa.int64())], ["key", "n"])

    return rows.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def score_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", states: int = STATES) -> DataFrame:
    """Log10 probabilities of every text under word counts alone and under the model.

    The model learns from documents whose CRC-32 of the id, as text, doesn't leave 1
    when divided by 5; the others are ``held_out``.  Words are split at white space, A-Z
    in lower case; one end token closes each text.  Returns the id, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` from smoothed word counts and ``score`` from the model.

    Null and empty texts consist of the end token.  Rows without an id are learned
    from.  Repeated rows count and score each on their own.  Other columns are not read.
    An empty table gives an empty result.
    """
    spark = documents.sparkSession
    held_out = F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 1, F.lit(False))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), held_out.alias("held_out"))
    training = rows.where(~F.col("held_out"))
    counts = reuse(count_words(training))
    ends = training.count()
    kinds, words = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    lowest = common_from(counts, "n", COMMON_WORDS)
    common = counts.where(F.col("n") >= lowest).toArrow()
    known = WordCounts(common["key"].to_numpy(), common["n"].to_numpy(), words + ends, kinds + (ends > 0), ends)
    shared = spark.sparkContext.broadcast(known)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for piece in pieces(batches, "text"):
            words = index_words([text.lower() for text in texts_of(piece.column("text"))])
            keys = _word_keys(words.distinct)
            classes, counts = known.look_up(keys)
            chance = np.log10((counts + 0.5) / known.whole)
            within = chance - np.log10(known.mass[classes])
            owner = np.repeat(np.arange(piece.num_rows), np.diff(words.starts))
            is_common = counts[words.numbers] > 0
            total = lambda values: np.bincount(owner, np.where(is_common, values, 0), piece.num_rows)
            own = classes[words.numbers].astype(np.uint16)
            texts = [np.append(own[a:b], np.uint16(END)).tobytes() for a, b in zip(words.starts, words.starts[1:])]
            rare = np.concatenate([[0], np.cumsum(np.bincount(owner[~is_common], minlength=piece.num_rows))])
            yield pa.RecordBatch.from_pydict(
                {
                    "row": piece.column("row"),
                    "id": piece.column("id"),
                    "held_out": piece.column("held_out"),
                    "n_tokens": pa.array(np.diff(words.starts) + 1),
                    "n_common": pa.array(total(1.0).astype(np.int64)),
                    "base": pa.array(total(chance[words.numbers])),
                    "within": pa.array(total(within[words.numbers])),
                    "classes": pa.array(texts, pa.binary()),
                    "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(keys[words.numbers[~is_common]])),
                }
            )

    kind = rows.schema["id"].dataType.simpleString()
    encoded = reuse(
        rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            encode,
            f"row long, id {kind}, held_out boolean, n_tokens long, n_common long, base double, within double, classes binary, rare array<long>",
        )
    )
    model = spark.sparkContext.broadcast(_train(encoded, known.mass, states))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = [np.frombuffer(text, np.uint16) for text in batch.column("classes").to_pylist()]
                found = pa.array(log_likelihoods(texts, model.value) / np.log(10))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "latent"])

    plain = ["row", "id", "held_out", "n_tokens", "n_common", "base", "within"]
    scored = encoded.select(*plain, "classes").mapInArrow(
        score, f"row long, id {kind}, held_out boolean, n_tokens long, n_common long, base double, within double, latent double"
    )
    chance = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / known.whole)
    rare = (
        encoded.select(F.col("row").alias("of"), F.explode("rare").alias("key"))
        .join(counts.where(F.col("n") < lowest), "key", "left")
        .groupBy("of")
        .agg(F.count("n").alias("n_rare"), F.sum(chance).alias("rare_base"), F.count("*").alias("n_outside"))
    )
    end = float(np.log10((ends + 0.5) / known.whole))
    rare_base = F.coalesce("rare_base", F.lit(0.0))
    outside = F.coalesce("n_outside", F.lit(0)) * float(np.log10(known.mass[RARE]))
    return scored.join(rare, F.col("row") == F.col("of"), "left").select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(words + ends).cast("long").alias("train_tokens"),
        (F.col("base") + rare_base + end).alias("base_score"),
        (F.col("latent") + F.col("within") + rare_base - outside).alias("score"),
    )


def _train(encoded: DataFrame, mass: np.ndarray, states: int) -> Parameters:
    """Baum-Welch over all training texts, from a start found on about ``FIRST_DOCUMENTS`` of them."""
    spark = encoded.sparkSession
    training = encoded.where(~F.col("held_out")).select("classes")
    drawn = training.where(F.pmod(F.xxhash64("classes"), F.lit(max(1, training.count() // FIRST_DOCUMENTS))) == 0)
    texts = [np.frombuffer(row.classes, np.uint16) for row in drawn.orderBy("classes").collect()]
    model = first_parameters(texts, mass, states)
    for _ in range(FULL_STEPS):
        shared = spark.sparkContext.broadcast(model)

        def gather(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states + states * states + states * CLASSES)
            for batch in batches:
                texts = [np.frombuffer(text, np.uint16) for text in batch.column("classes").to_pylist()]
                if texts:
                    total += expected_counts(texts, shared.value)
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

        sums = training.mapInArrow(gather, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(states + states * states + states * CLASSES)
        counts[sums["cell"].to_numpy()] = sums["n"].to_numpy()
        model = next_parameters(counts, mass, states)
    return model
