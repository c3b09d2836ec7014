"""Passages that repeat with a period: the same few words again and again.

A run is a stretch of words equal to itself a period further on.  Its first word and the
one a period later start suffixes that agree up to the run's end, and no suffix between
them agrees that long.  So the suffixes of a text are sorted, their common prefixes
measured, and classes of suffixes united from the longest common prefix down, each an
ordered set of positions: two positions that become neighbours in such a set seed a run
if they lie close enough together.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.words import index_words, pieces, texts_of

LEAST_WORDS = 6
LEAST_TURNS = 4


def sorted_suffixes(symbols: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and the slots whose suffix begins like the one before by ``shared`` symbols.

    ``shared`` is a power of two.  Sorting doubles the number of symbols looked at and
    touches only suffixes that still have an equal.  Every text in ``symbols`` ends with
    a symbol of its own and shares none with other texts.
    """
    n = len(symbols)
    slots = np.arange(n)
    order = np.argsort(symbols, kind="stable")
    keys, positions = symbols[order], order
    rank = np.empty(n, np.int64)
    width, alike = 1, np.empty(0, np.int64)
    while len(slots):
        first = np.ones(len(slots), bool)
        first[1:] = keys[1:] != keys[:-1]
        rank[positions] = np.maximum.accumulate(np.where(first, slots, 0))
        if width == shared:
            alike = slots[~first]
        tied = ~first
        tied[:-1] |= ~first[1:]
        slots = slots[tied]
        positions = order[slots]
        keys = rank[positions] * n + rank[positions + width] if len(slots) else keys[:0]
        turn = np.argsort(keys, kind="stable")
        keys, positions = keys[turn], positions[turn]
        order[slots] = positions
        width *= 2
    return order, alike


def common_prefixes(words: list[int], neighbours: list[tuple[int, int]], shared: int) -> list[tuple[int, int, int]]:
    """The exact common length of each suffix and the one sorted before it, at least ``shared``.

    ``neighbours`` is sorted by the first position; one position further on, the common
    length is at most one shorter.
    """
    found, length, last = [], shared, -2
    for here, other in neighbours:
        length = max(length - 1, shared) if here == last + 1 else shared
        while words[here + length] == words[other + length]:
            length += 1
        found.append((length, here, other))
        last = here
    return found


def find_runs(words: list[int], prefixes: list[tuple[int, int, int]], least_words: int, least_turns: int) -> list[tuple[int, int, int]]:
    """Runs ``(start, length, period)`` in order, from the common prefixes of sorted suffixes."""
    runs = []
    classes: dict[int, list[int]] = {}

    def meet(left: int, right: int, length: int) -> None:
        period = right - left
        if length + period >= max(least_words, least_turns * period) and (not left or words[left - 1] != words[right - 1]):
            runs.append((left, length + period, period))

    for length, here, other in sorted(prefixes, reverse=True):
        large = classes.setdefault(here, [here])
        small = classes.setdefault(other, [other])
        if len(large) < len(small):
            large, small = small, large
        places = [bisect(large, position) for position in small]
        for at, (position, place) in enumerate(zip(small, places)):
            if place and (not at or places[at - 1] < place):
                meet(large[place - 1], position, length)
            if place < len(large) and (at + 1 == len(small) or places[at + 1] > place):
                meet(position, large[place], length)
            classes[position] = large
        if len(small) == 1:
            large.insert(places[0], small[0])
        else:
            large += small
            large.sort()
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, each run cut down to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[at] for at in np.flatnonzero(kept)]
    return b" ".join(words)


def runs_of_texts(texts: list[bytes], least_words: int, least_turns: int) -> dict[int, list[tuple[int, int, int]]]:
    """Runs of each text that has any, by the text's number."""
    indexed = index_words(texts)
    sizes = np.diff(indexed.starts)
    if not sizes.sum():
        return {}
    shortest = min(max(least_words, least_turns * period) - period for period in range(1, least_words + 1))
    shared = 1 << (shortest.bit_length() - 1)
    # Word numbers of all texts in a row, apart by text, each text closed by a number of its own.
    text_of = np.repeat(np.arange(len(texts)), sizes + 1)
    symbols = np.full(len(text_of), len(indexed.distinct), np.int64)
    bounds = indexed.starts + np.arange(len(texts) + 1)
    inner = np.ones(len(text_of), bool)
    inner[bounds[1:] - 1] = False
    symbols[inner] = indexed.numbers
    order, alike = sorted_suffixes(symbols + text_of * (len(indexed.distinct) + 1), shared)
    here, other = order[alike], order[alike - 1]
    turn = np.argsort(here)
    here, other = here[turn], other[turn]
    found = {}
    for text, group in groupby(zip(text_of[here].tolist(), here.tolist(), other.tolist()), key=lambda row: row[0]):
        start = int(bounds[text])
        words = symbols[start : bounds[text + 1]].tolist()
        neighbours = [(a - start, b - start) for _, a, b in group]
        prefixes = [row for row in common_prefixes(words, neighbours, shared) if row[0] >= shortest]
        if runs := find_runs(words, prefixes, least_words, least_turns):
            found[text] = runs
    return found


def collapse_runs(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS, least_turns: int = LEAST_TURNS
) -> DataFrame:
    """One row per document: id, its ``runs`` and its ``text`` with each run cut to its first period.

    A run is an array entry ``(start, length, period)`` in words from 0: a stretch with that
    smallest period, at least ``least_words`` words and ``least_turns`` periods long, that no
    neighbouring word extends.  Words are separated by white space and joined by one space.

    A null or empty text has no runs and gives the empty text.  A very long text is handled
    whole, in a task of its own if need be.  Repeated rows give repeated results; other
    columns are not read; an empty table gives an empty result.
    """
    if least_turns < 2 or least_words < 2:
        raise ValueError("a run has two words and two periods at least")
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    entry = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts = texts_of(piece.column("text"))
            found = runs_of_texts(texts, least_words, least_turns)
            runs = [[dict(zip(("start", "length", "period"), r)) for r in found.get(at, ())] for at in range(len(texts))]
            left = pa.array([without_repeats(text.split(), found.get(at, [])) for at, text in enumerate(texts)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(runs, pa.list_(entry)), left], ["id", "runs", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, text string").withColumnsRenamed({"id": id_column, "text": text_column})
