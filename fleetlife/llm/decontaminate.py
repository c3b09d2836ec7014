"""Finding benchmark questions in documents, also with other numbers, names and units.

Words are brought to a template: numbers, units of measure and names become typed
slots, everything else stays as it is.  Windows of five template words of the
benchmark are hashed and looked up for every window of every document.  Where windows
match, the values in the slots are compared: a question asked again with other values
replaces each value by the same new one throughout, unrelated text doesn't.  Windows
of the plain words, in lower case, are looked up as well: whether a capital makes a name
depends on what stands before it, and copies may be all in capitals.  A question too
short or too full of values for such windows is looked up as a whole, values included.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.words import PUNCTUATION, bare, index_words, pieces, texts_of

WINDOW = 5
SIMILARITY = 0.8
BLOCK_BYTES = 16 << 20

# Spelled-out numbers.
NUMBERS = b"zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million".split()
# Units of measure, money and time.
UNITS = (
    b"mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ounce ounces pound pounds "
    b"ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    b"year years dollar dollars cent cents euro euros percent degree degrees"
).split()
# Given names common in word problems.
NAMES = (
    b"alice anna anne ben bob carl carol charlie dan david emily emma eric frank george grace henry jack james jane janet "
    b"jim joe john julia karen kate kim lisa lucy maria mark mary michael mike natalia nick paul peter robert sam sarah "
    b"susan tim tina tom weng william"
).split()

_NUMBER = re.compile(rb"^[0-9][0-9.,:/]*(?:st|nd|rd|th)?$")
_FACTOR = 0x9E3779B97F4A7C15


def _kinds(distinct: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Of each distinct word: its bare form, hash, slot type (0: none, 1: number, 2: unit, 3: name) and whether it may be a name by its capital."""
    numbers, units, names = set(NUMBERS), set(UNITS), set(NAMES)
    plain, slots, capital = [], np.zeros(len(distinct), np.int8), np.zeros(len(distinct), bool)
    for i, word in enumerate(distinct):
        low = bare(word)
        plain.append(low)
        if low[:1].isdigit() and _NUMBER.match(low) or low in numbers:
            slots[i] = 1
        elif low in units:
            slots[i] = 2
        elif low in names:
            slots[i] = 3
        elif not word.islower():
            inner = word.strip(PUNCTUATION)
            capital[i] = inner[:1].isupper() and inner[1:].islower()
    return plain, np.array(list(map(xxhash.xxh3_64_intdigest, plain)), np.uint64), slots, capital


class Templates:
    """Texts as template words, without words made of punctuation only."""

    def __init__(self, texts: list[bytes]):
        words = index_words(texts)
        self.bare, hashes, slots, capital = _kinds(words.distinct)
        ends = np.array([word[-1:] in b".!?:" for word in words.distinct], bool)
        numbers = words.numbers
        first = np.zeros(len(numbers) + 1, bool)
        first[words.starts[:-1]] = True
        begins = first[:-1].copy()
        begins[1:] |= ends[numbers[:-1]]
        kind = slots[numbers]
        kind[(kind == 0) & capital[numbers] & ~begins] = 3
        real = np.array([bool(word) for word in self.bare], bool)[numbers]
        owner = np.repeat(np.arange(len(texts)), np.diff(words.starts))
        self.words, self.kind, self.owner = numbers[real], kind[real], owner[real]
        self._all, self._places, self._distinct = numbers, np.flatnonzero(real), words.distinct
        self.plain = hashes[self.words]
        self.hashes = np.where(self.kind == 0, self.plain, self.kind.astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each window that lies in one text and has more words than slots."""
        starts, hashes = self._windows(self.hashes, size)
        slots = np.concatenate([[0], np.cumsum(self.kind > 0)])
        wordy = 2 * (slots[starts + size] - slots[starts]) < size
        return starts[wordy], hashes[wordy]

    def plain_windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each window that lies in one text, with all words as they are."""
        return self._windows(self.plain, size)

    def wording(self, start: int, size: int) -> list[bytes]:
        """The words of a window in lower case, with the signs between them and before numbers; empty if it leaves its text."""
        end = start + size - 1
        if end >= len(self.words) or self.owner[start] != self.owner[end]:
            return []
        numbers = self._all[self._places[start] : self._places[end] + 1].tolist()
        minus = lambda i: b"-" if self._distinct[i][:1] == b"-" and self.bare[i][:1].isdigit() else b""
        return [minus(i) + self.bare[i] or self._distinct[i] for i in numbers]

    def _windows(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        last = len(words) - size + 1
        if last <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        hashes = np.zeros(last, np.uint64)
        for i in range(size):
            hashes *= np.uint64(_FACTOR)
            hashes += words[i : i + last]
        starts = np.flatnonzero(self.owner[:last] == self.owner[size - 1 :])
        return starts, hashes[starts]


class Lookup:
    """Windows in an array sorted by hash."""

    def __init__(self, starts: np.ndarray, hashes: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.starts, self.hashes = starts[order], hashes[order]
        self._seen = np.zeros(1 << 20, bool)
        self._seen[self._low(hashes)] = True

    @staticmethod
    def _low(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(44)).astype(np.int64)

    def matches(self, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of every pair of a given window and an own one with the same hash."""
        maybe = self._seen[self._low(hashes)]
        starts, hashes = starts[maybe], hashes[maybe]
        low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        counts = high - low
        own = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return np.repeat(starts, counts), self.starts[own]


class Questions:
    """Benchmark texts with their windows, as templates and as plain words."""

    def __init__(self, items: list[tuple[int, bytes]], window: int):
        self.window = window
        self.ids = [item for item, _ in items]
        self.templates = Templates([text for _, text in items])
        starts, hashes = self.templates.windows(window)
        self.as_templates = Lookup(starts, hashes)
        self.sizes = np.bincount(self.templates.owner[starts], minlength=len(items))
        plain, hashes = self.templates.plain_windows(window)
        counted = np.isin(plain, starts, assume_unique=True)
        self.as_plain = Lookup(plain[counted], hashes[counted])
        # Questions without a template window, by the size of the window that starts them.
        self.lengths = np.bincount(self.templates.owner, minlength=len(items))
        firsts = np.cumsum(self.lengths) - self.lengths
        self.whole: dict[int, Lookup] = {}
        for size in range(1, window + 1):
            own = firsts[(self.sizes == 0) & (np.minimum(self.lengths, window) == size)]
            if len(own):
                starts, hashes = self.templates.plain_windows(size)
                begins = np.isin(starts, own, assume_unique=True)
                self.whole[size] = Lookup(starts[begins], hashes[begins])

    def found_in(self, texts: list[bytes], similarity: float) -> list[tuple[int, int, float]]:
        """(text, question, share of its windows found) of every question found in a text."""
        templates = Templates(texts)
        shifts: dict[tuple[int, int], dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        there, own = self.as_templates.matches(*templates.windows(self.window))
        for text, question, shift, start in self._pairs(templates, there, own):
            shifts[text, question][shift].append(start)
        held: dict[tuple[int, int], set[int]] = defaultdict(set)
        there, own = self.as_plain.matches(*templates.plain_windows(self.window))
        for text, question, _, start in self._pairs(templates, there, own):
            held[text, question].add(start)
        found = []
        for text, question in shifts.keys() | held.keys():
            windows = held[text, question]
            if len(windows) < self.sizes[question]:
                for shift, owns in shifts[text, question].items():
                    windows.update(self._consistent(templates, shift, owns))
            share = len(windows) / int(self.sizes[question])
            if share >= similarity:
                found.append((text, question, share))
        return found + [(text, question, 1.0) for text, question in self._whole_in(templates)]

    def _whole_in(self, templates: Templates) -> set[tuple[int, int]]:
        """Text and question of every question without a template window that stands in a text word for word."""
        found: set[tuple[int, int]] = set()
        for size, lookup in self.whole.items():
            there, own = lookup.matches(*templates.plain_windows(size))
            for text, question, shift, start in self._pairs(templates, there, own):
                length = int(self.lengths[question])
                if (text, question) not in found and templates.wording(start + shift, length) == self.templates.wording(start, length):
                    found.add((text, question))
        return found

    def _pairs(self, templates: Templates, there: np.ndarray, own: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, question, shift and start in the question of each pair of matching windows."""
        return zip(templates.owner[there].tolist(), self.templates.owner[own].tolist(), (there - own).tolist(), own.tolist())

    def _consistent(self, templates: Templates, shift: int, owns: list[int]) -> Iterator[int]:
        """The matching windows at one shift whose slot values are replaced one to one."""
        there: dict[bytes, bytes] = {}
        back: dict[bytes, bytes] = {}
        for own in sorted(owns):
            slots = [i for i in range(own, own + self.window) if self.templates.kind[i]]
            pairs = [(self.templates.bare[self.templates.words[i]], templates.bare[templates.words[i + shift]]) for i in slots]
            if all(there.get(a, b) == b and back.get(b, a) == a for a, b in pairs):
                there.update(pairs)
                back.update((b, a) for a, b in pairs)
                yield own


def _question_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text; one block for any usual benchmark."""
    rows = benchmark.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct()
        yield [(row.id, row.text.encode()) for row in part.orderBy("id", "text").toLocalIterator()]


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: both ids and ``share``.

    An item counts as held if at least ``similarity`` of its template windows stand in
    the document, word for word or with consistent slot values.  The benchmark is given to every task in
    blocks of bounded size; documents are never shuffled.

    An item without such a window, because it has fewer than ``window`` words or hardly
    any besides numbers, units and names, counts only if all of it stands in the document
    with its own values.

    Null and empty texts hold nothing and are never held.  Repeated rows give repeated results.  Other columns
    are not read.  If either table is empty, so is the result.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item long, share double"
    result = None
    for items in _question_blocks(benchmark, item_column, item_text_column):
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            questions = Questions(shared.value, window)
            for piece in pieces(batches, "text"):
                found = questions.found_in(texts_of(piece.column("text")), similarity)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("id").take(pa.array([text for text, _, _ in found], pa.int64())),
                        pa.array([questions.ids[item] for _, item, _ in found], pa.int64()),
                        pa.array([share for _, _, share in found], pa.float64()),
                    ],
                    ["id", "item", "share"],
                )

        part = rows.mapInArrow(run, schema)
        result = part if result is None else result.unionByName(part)
    return result.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "share")


def drop_leaking(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = WINDOW, similarity: float = SIMILARITY
) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, with all their columns; see ``benchmark_leaks``."""
    spark = documents.sparkSession
    for items in _question_blocks(benchmark, "item_id", "text"):
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            questions = Questions(shared.value, window)
            for piece in pieces(batches, text_column):
                keep = np.ones(piece.num_rows, bool)
                keep[[text for text, _, _ in questions.found_in(texts_of(piece.column(text_column)), similarity)]] = False
                yield piece.filter(pa.array(keep))

        documents = documents.mapInArrow(run, documents.schema)
    return documents
