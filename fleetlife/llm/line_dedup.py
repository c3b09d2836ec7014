"""Removing lines that many documents share, with an index that documents probe.

Lines are counted once per document.  Those found in enough documents enter an index:
the keys are cut into shards by their hash, each shard gets a minimal perfect hash,
and at a key's number stand a short fingerprint, the count of documents and the id of
the document that keeps the line.  Tasks hold the arrays and look lines up in them,
so texts are read twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlife.llm.perfect_hash import PerfectHash
from fleetlife.llm.words import common_from, pieces, texts_of
from fleetlife.session import reuse

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SHARD_KEYS = 1 << 16
INDEXED_KEYS = 1 << 21
NOBODY = -(1 << 63)
WHITE = b" \t\n\x0b\x0c\r"


def _long_keys(lines: list[bytes], min_chars: int) -> dict[int, bytes]:
    """Keys, by line position, of the lines that are long enough: stripped, A-Z in lower case."""
    keys = ((at, line.strip(WHITE).lower()) for at, line in enumerate(lines) if len(line) >= min_chars)
    return {at: key for at, key in keys if len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars}


def _hashes(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each key and an independent 32-bit fingerprint."""
    wide = np.array([divmod(xxhash.xxh3_128_intdigest(key), 1 << 64) for key in keys], np.uint64).reshape(-1, 2)
    return wide[:, 0].copy(), (wide[:, 1] & np.uint64(0x7FFFFFFF)).astype(np.int64)


def repeated_lines(documents: DataFrame, id_column: str, text_column: str, min_chars: int, min_documents: int) -> DataFrame:
    """Lines found in at least ``min_documents`` documents: ``key``, ``mark``, ``found``, ``keeper``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows, keys = [], []
            for row, text in enumerate(texts_of(piece.column("text"))):
                own = set(_long_keys(text.split(b"\n"), min_chars).values())
                keys += own
                rows += [row] * len(own)
            key, mark = _hashes(keys)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(rows, pa.int64())), pa.array(key.view(np.int64)), pa.array(mark)],
                ["id", "key", "mark"],
            )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lines = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, key long, mark long")
    return (
        lines.groupBy("key", "mark")
        .agg(F.count("*").alias("found"), F.max("id").alias("keeper"))
        .where(F.col("found") >= min_documents)
    )


def _build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    keys = lines["key"].to_numpy(np.int64).view(np.uint64)
    keys, first = np.unique(keys, return_index=True)
    order = np.empty(len(keys), np.int64)
    hashing = PerfectHash.build(keys)
    order[hashing.numbers(keys)] = first
    columns = {name: lines[name].to_numpy(np.int64)[order].tobytes() for name in ("mark", "found", "keeper")}
    return pd.DataFrame({"shard": [int(lines["shard"].iloc[0])], "levels": [hashing.packed()], **{name: [data] for name, data in columns.items()}})


class LineIndex:
    """The shards of an index of repeated lines: perfect hashes over arrays of marks, counts and keepers."""

    def __init__(self, shards: list[tuple[int, list[bytes], bytes, bytes, bytes]], count: int):
        self.count = count
        self.shards = {}
        for shard, levels, marks, found, keepers in shards:
            self.shards[shard] = (
                PerfectHash.unpacked(levels),
                np.frombuffer(marks, np.int64).astype(np.uint32),
                np.frombuffer(found, np.int64).astype(np.uint32),
                np.frombuffer(keepers, np.int64),
            )

    def probe(self, keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of documents (0: not indexed) and keeper of each line."""
        found, keepers = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        where = keys.view(np.int64) % self.count
        for shard in np.unique(where).tolist():
            if shard not in self.shards:
                continue
            hashing, own_marks, counts, own_keepers = self.shards[shard]
            rows = np.flatnonzero(where == shard)
            numbers = hashing.numbers(keys[rows])
            same = (numbers >= 0) & (own_marks[numbers] == marks[rows])
            found[rows[same]] = counts[numbers[same]]
            keepers[rows[same]] = own_keepers[numbers[same]]
        return found, keepers


def drop_repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    indexed_keys: int = INDEXED_KEYS,
) -> DataFrame:
    """``documents`` without the lines that many of them share, and ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends and with A-Z in lower
    case.  Keys of at least ``min_chars`` characters found in at least
    ``min_documents`` documents lose all their lines except in the document with the
    largest id among them.  ``n_lines`` counts the lines before.  Ids are integers.

    The index holds the most frequent keys, at most ``indexed_keys`` (about 24 bytes
    each).  If there are more, the rarer ones are joined to the documents that hold
    them; the result is the same.

    A null text stays null and counts as one empty line; rows without an id lose
    shared lines but never keep one.  Repeated rows count as documents of their own.
    All columns are kept; own columns named ``n_lines`` or ``n_dropped`` are replaced.
    An empty table gives an empty result.
    """
    spark = documents.sparkSession
    repeated = reuse(repeated_lines(documents, id_column, text_column, min_chars, min_documents))
    lowest = common_from(repeated, "found", indexed_keys)
    # Lines that only rows without an id hold have no keeper; no id equals the stand-in's row.
    repeated = repeated.withColumn("keeper", F.coalesce(F.col("keeper").cast("long"), F.lit(NOBODY)))
    common = repeated.where(F.col("found") >= lowest)
    count = max(1, -(-common.count() // SHARD_KEYS))
    sharded = common.withColumn("shard", F.pmod("key", F.lit(count)).cast("int"))
    arrays = sharded.groupBy("shard").applyInPandas(
        _build_shard, "shard int, levels array<binary>, mark binary, found binary, keeper binary"
    )
    index = spark.sparkContext.broadcast([tuple(row) for row in arrays.collect()])

    rare = repeated.where(F.col("found") < lowest)
    also = "_also_dropped"
    if lowest > 1 and not rare.isEmpty():
        documents = _with_rare_lines(documents, rare, id_column, text_column, min_chars, also)
    else:
        documents = documents.withColumn(also, F.lit(None).cast("array<bigint>"))
    kept = [name for name in documents.columns if name not in ("n_lines", "n_dropped", also)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines_index = LineIndex(index.value, count)
        for piece in pieces(batches, text_column):
            column = piece.column(id_column)
            # Not through floats, which blur large ids next to a null.
            ids, known = column.cast(pa.int64()).fill_null(0).to_numpy(), column.is_valid().to_numpy(zero_copy_only=False)
            split = [text.split(b"\n") for text in texts_of(piece.column(text_column))]
            own = [_long_keys(lines, min_chars) for lines in split]
            keys, marks = _hashes([key for found in own for key in found.values()])
            owners = np.repeat(np.arange(len(own)), [len(found) for found in own])
            found, keepers = lines_index.probe(keys, marks)
            drop = (found > 0) & ~(known[owners] & (keepers == ids[owners]))
            for row, more in enumerate(piece.column(also).to_pylist()):
                if more:
                    drop[owners == row] |= np.isin(keys[owners == row].view(np.int64), more)
            at = np.array([line for found in own for line in found], np.int64)
            dropped = np.zeros(len(own), np.int64)
            lengths = np.array([len(lines) for lines in split], np.int64)
            texts = [None if text is None else text for text in piece.column(text_column).cast(pa.large_binary()).to_pylist()]
            for row in np.unique(owners[drop]).tolist():
                gone = set(at[drop & (owners == row)].tolist())
                dropped[row] = len(gone)
                texts[row] = b"\n".join([line for i, line in enumerate(split[row]) if i not in gone])
            columns = {name: piece.column(name) for name in kept}
            columns[text_column] = pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(pa.string())
            yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(lengths), "n_dropped": pa.array(dropped)})

    schema = T.StructType([documents.schema[name] for name in kept]).add("n_lines", "long").add("n_dropped", "long")
    return documents.mapInArrow(run, schema)


def _with_rare_lines(
    documents: DataFrame, rare: DataFrame, id_column: str, text_column: str, min_chars: int, also: str
) -> DataFrame:
    """Add to each document the keys of rarer repeated lines that it has to drop."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            own = [list(set(_long_keys(text.split(b"\n"), min_chars).values())) for text in texts_of(piece.column("text"))]
            key, mark = _hashes([key for keys in own for key in keys])
            rows = pa.array(np.repeat(np.arange(len(own)), [len(keys) for keys in own]))
            yield pa.RecordBatch.from_arrays(
                [piece.column("row").take(rows), piece.column("id").take(rows), pa.array(key.view(np.int64)), pa.array(mark)],
                ["row", "id", "key", "mark"],
            )

    # Rows are known by id and text, as ids can be null or repeated.
    marked = documents.withColumn("_row", F.sha2(F.concat_ws(":", F.coalesce(F.col(id_column).cast("string"), F.lit("-")), text_column), 256))
    rows = marked.select(F.col("_row").alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    held = rows.mapInArrow(run, "row string, id long, key long, mark long")
    gone = held.join(rare, ["key", "mark"]).where("id IS NULL OR id <> keeper")
    drops = gone.groupBy(F.col("row").alias("_row")).agg(F.collect_set("key").alias(also))
    return marked.join(drops, "_row", "left").drop("_row")
