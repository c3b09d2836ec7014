"""Byte-level byte-pair encoding by dynamic programming over prefixes, and decoding.

Of all ways to cut a byte string into tokens, byte-pair encoding picks one; the last
token of that cut is the same whatever follows from a clean cut, so it can be stored
for every prefix.  Knowing the last tokens of all shorter prefixes, the one of the
next prefix is the only token that ends there and may follow the last token before
it.  The table grows at its end without changing what it holds, so appended bytes and
everything before an edit never have to be encoded again, and time stays in
proportion to the length however long a text without spaces is.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.words import pieces, texts_of

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000
SHORT = 64


class Vocabulary:
    """Tokens with their ranks, and which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = dict(zip(ranks.values(), ranks))
        self.longest = max(map(len, ranks))
        self._none = max(self.tokens) + 1
        self._grown: dict[int, tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]] | None] = {}
        self._follows: dict[tuple[int | None, int], bool] = {}
        self._last: dict[bytes, int] = {}
        self._reach: dict[bytes, int] = {}
        for token in ranks:
            self._reach[token[-2:]] = max(len(token), self._reach.get(token[-2:], 1))

    @classmethod
    def from_lines(cls, content: bytes) -> Vocabulary:
        """Parse a rank file: a base64 token and its rank on each line."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token})

    def _grow(self, token: int) -> tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]] | None:
        """How the first and the last part of a token grow while its bytes merge: (rank of the merge, part).

        None if merging its bytes, the pair of lowest rank first, doesn't lead to the token.
        """
        if token not in self._grown:
            data = self.tokens[token]
            parts = [data[i : i + 1] for i in range(len(data))]
            first, last = [(-1, parts[0])], [(-1, parts[-1])]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, self._none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == self._none:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                if at == 0:
                    first.append((rank, parts[0]))
                if at == len(parts) - 1:
                    last.append((rank, parts[-1]))
            self._grown[token] = (first, last) if len(parts) == 1 else None
        return self._grown[token]

    def follows(self, left: int | None, right: int) -> bool:
        """Whether ``right`` can come directly after ``left`` (or at the start, for None) in an encoding.

        It can unless, at some moment while both are being merged, the two parts at
        their border form a token that merges before either grows any further.
        """
        known = self._follows.get((left, right))
        if known is None:
            if len(self._follows) >= REMEMBERED:
                self._follows.clear()
            known = self._follows[left, right] = self._may_follow(left, right)
        return known

    def _may_follow(self, left: int | None, right: int) -> bool:
        after = self._grow(right)
        before = self._grow(left) if left is not None else after
        if after is None or before is None or left is None:
            return after is not None and before is not None
        ends, starts = before[1], after[0]
        i = j = 0
        while True:
            across = self.ranks.get(ends[i][1] + starts[j][1], self._none)
            next_end = ends[i + 1][0] if i + 1 < len(ends) else self._none
            next_start = starts[j + 1][0] if j + 1 < len(starts) else self._none
            if across < next_end and across <= next_start and across != self._none:
                return False
            if next_end == next_start == self._none:
                return True
            if next_end <= next_start:
                i += 1
            else:
                j += 1

    def last_token(self, prefix: bytes) -> int:
        """The last token of a short prefix, remembered for all words that begin with it."""
        known = self._last.get(prefix)
        if known is None:
            size, ranks = len(prefix), self.ranks
            for begin in range(max(0, size - self._reach.get(prefix[-2:], 1)), size):
                known = ranks.get(prefix[begin:])
                if known is not None and self.follows(self.last_token(prefix[:begin]) if begin else None, known):
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")
            if len(self._last) >= REMEMBERED:
                self._last.clear()
            self._last[prefix] = known
        return known

    def encode(self, data: bytes) -> list[int]:
        """Encode one part of a text; a part that is a token as a whole stays whole."""
        if data in self.ranks:
            return [self.ranks[data]]
        if len(data) > SHORT:
            return PrefixTable(self, data).tokens()
        found = []
        while data:
            found.append(self.last_token(data))
            data = data[: -len(self.tokens[found[-1]])]
        return found[::-1]


class PrefixTable:
    """The last token of every prefix of a byte string that may grow or change.

    ``tokens`` reads the encoding off the table from its end.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the string; entries for what was there before stay as they are."""
        ranks, follows, last = self.vocabulary.ranks, self.vocabulary.follows, self.last
        start = len(self.data)
        data = self.data = self.data + more
        for end in range(start + 1, len(data) + 1):
            for begin in range(max(0, end - self.vocabulary.longest), end):
                token = ranks.get(data[begin:end])
                if token is not None and follows(last[begin - 1] if begin else None, token):
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``; entries before ``start`` are kept."""
        rest = new + self.data[end:]
        del self.last[start:]
        self.data = self.data[:start]
        self.append(rest)

    def tokens(self) -> list[int]:
        end, found = len(self.data), []
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class _AfterSpace(dict):
    """Ids of words with the space before them, as little-endian 32-bit integers; computed once each."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(" " + word)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= SHORT:
            self[word] = ids
        return ids


class Encoder:
    """Encodes whole texts: each match of the split pattern on its own, without special tokens.

    The pattern never matches across the border between other white space or text and
    a single space that a word follows, so such words are encoded once and remembered.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._beside_space = re.compile(r"\s \S?| \s|^ | $").search
        self._words = _AfterSpace(self._encode_parts)

    def _encode_parts(self, text: str) -> bytes:
        ids = [token for part in self._split(text) for token in self.vocabulary.encode(part.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self._beside_space(text):
            return self._encode_parts(text)
        first, *words = text.split(" ")
        return self._encode_parts(first) + b"".join(map(self._words.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(documents: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode the ids again.

    Returns per row the id, ``ids`` (binary, little-endian unsigned 32-bit integers) and
    ``decoded`` (binary, the bytes the ids stand for).  ``ranks`` is the content of a
    rank file, which is of fixed size and given to every task.  Null and empty texts
    have no ids; repeated rows give repeated results; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary.from_lines(shared.value))
        for piece in pieces(batches, "text"):
            ids = [encoder.encode(text.decode("utf-8", "replace")) for text in texts_of(piece.column("text"))]
            decoded = list(map(encoder.decode, ids))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["id", "ids", "decoded"]
            )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    encoded = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary, decoded binary")
    return encoded.withColumnRenamed("id", id_column)
