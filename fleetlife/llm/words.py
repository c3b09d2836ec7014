"""Words of whole texts as arrays, one bounded piece of an Arrow batch at a time.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  UTF-8 bytes split and lower-case at exactly these
characters and at A-Z, whatever the language, so texts are handled as bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 8 << 20
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class IndexedWords(NamedTuple):
    """Words of several texts: ``numbers[starts[i]:starts[i + 1]]`` index ``distinct`` for text i."""

    numbers: np.ndarray
    starts: np.ndarray
    distinct: list[bytes]


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as the empty text."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def bare(word: bytes) -> bytes:
    """A word in lower case, without ASCII punctuation at its ends."""
    inner = word.strip(PUNCTUATION)
    return inner.lower() if inner.isascii() else inner.decode("utf-8", "replace").lower().encode()


def pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about ``PIECE_BYTES`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(batch.column(column).cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False), object)
        ends = np.cumsum(np.fromiter(map(len, sizes), np.int64, len(sizes)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


def index_words(texts: list[bytes]) -> IndexedWords:
    """Number the distinct words of ``texts`` in order of first appearance."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    parts = []
    for text in texts:
        words = text.split()
        parts.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(part) for part in parts], out=starts[1:])
    return IndexedWords(np.concatenate([np.empty(0, np.int32), *parts]), starts, list(number))


def common_from(counts: DataFrame, column: str, most: int) -> int:
    """The smallest power of two such that at most ``most`` rows have ``column`` at or above it.

    Splits a table of counts of any size into a part with the common keys, small enough
    to give to every task, and the rest, in which no key is frequent.
    """
    level = F.floor(F.log2(F.col(column).cast("double"))).cast("int").alias("level")
    sizes = dict(counts.where(F.col(column) > 0).groupBy(level).count().collect())
    total, lowest = 0, 0
    for level in sorted(sizes, reverse=True):
        total += sizes[level]
        if total > most:
            lowest = level + 1
            break
    return 1 << lowest
