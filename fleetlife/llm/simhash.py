"""Near-duplicate documents by the bit distance of 64-bit SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.components import connected_components
from fleetlife.llm.words import pieces, texts_of
from fleetlife.session import reuse

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote, bit by bit, of the XXH64 hashes of all word shingles.

    A-Z count as lower case and repeated shingles vote each time.  A text with fewer
    words than a shingle votes with its whole word sequence; one without words gets 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *after[:-shingle_words].tolist()]
        ends = (after[shingle_words - 1 :] - 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[start:end], HASH_SEED) for start, end in zip(starts, ends)]
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[start : start + (1 << 16)], "<u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The id and the ``fingerprint`` (bigint holding the 64 bits) of every row; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            values = np.array([fingerprint(text, shingle_words) for text in texts_of(piece.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _segment_counts(bits: Column) -> Column:
    """The number of set bits in each two-bit segment, packed in place of the segment."""
    even = F.lit(0x5555555555555555)
    next_bits = F.shiftrightunsigned(bits, 1)
    one = bits.bitwiseXOR(next_bits).bitwiseAND(even)
    both = bits.bitwiseAND(next_bits).bitwiseAND(even)
    return one.bitwiseOR(F.shiftleft(both, 1))


def _neighbours(cell: Column, segments: int) -> Column:
    """Cells that differ from ``cell`` by one in one segment count (0, 1 or 2)."""

    def around(position: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1).cast("long"), position)
        count = F.call_function("shiftright", cell, position).bitwiseAND(F.lit(3))
        return F.array(F.when(count < 2, cell + step), F.when(count > 0, cell - step))

    positions = F.sequence(F.lit(0), F.lit(2 * segments - 2), F.lit(2))
    return F.array_compact(F.flatten(F.transform(positions, around)))


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``a < b`` of the column ``fingerprint`` that differ in ``max_bits`` bits or fewer.

    A fingerprint is embedded as its counts of set bits in 32 two-bit segments: the
    Manhattan distance of two such vectors never exceeds the bit distance.  The vector
    is cut into ``max_bits // 2 + 1`` parts (two at least), so two near fingerprints are at most 1
    apart in some part.  Each part is a cell of a grid; cells at distance 1 differ in
    the parity of their sum, so only odd cells look at their neighbours.  Pairs that
    meet in a cell are verified on their bits inside the join.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be between 0 and 7")
    parts = max(2, max_bits // 2 + 1)
    edges = [round(32 * part / parts) for part in range(parts + 1)]
    counts = _segment_counts(F.col("fingerprint"))

    def cell(part: int) -> Column:
        width = 2 * (edges[part + 1] - edges[part])
        return F.shiftrightunsigned(counts, 2 * edges[part]).bitwiseAND(F.lit((1 << width) - 1))

    homes = distinct.select(
        "fingerprint", F.posexplode(F.array(*[cell(part) for part in range(parts)])).alias("part", "cell")
    )
    around = F.lit(None)
    for part in range(parts):
        around = F.when(F.col("part") == part, _neighbours(F.col("cell"), edges[part + 1] - edges[part])).otherwise(around)
    odd = F.bit_count(F.col("cell").bitwiseAND(F.lit(0x5555555555555555))) % 2 == 1
    looks = homes.select(
        F.col("fingerprint").alias("seen"),
        "part",
        F.explode(F.when(odd, F.concat(F.array("cell"), around)).otherwise(F.array("cell"))).alias("cell"),
    )
    near = F.bit_count(F.col("seen").bitwiseXOR(F.col("fingerprint"))) <= max_bits
    return (
        looks.join(homes, ["part", "cell"])
        .where((F.col("seen") != F.col("fingerprint")) & near)
        .select(F.least("seen", "fingerprint").alias("a"), F.greatest("seen", "fingerprint").alias("b"))
        .distinct()
    )


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints link at ``max_bits`` differing bits or fewer; ``component_id`` is the
    smallest id that can be reached over links, the document's own included.  Copies
    share a fingerprint and are linked once, whatever their number.  Documents without
    words share the fingerprint 0 and are linked like any others.  Repeated rows give
    repeated results; null ids are never a component's smallest; other columns are not
    read.  An empty table gives an empty result.
    """
    marked = reuse(fingerprints(documents, id_column, text_column, shingle_words))
    distinct = reuse(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    labels = connected_components(near_fingerprints(distinct, max_bits), "a", "b")
    labelled = distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = labelled.join(smallest, "label").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: int) -> DataFrame:
    """The rows of ``documents`` without near duplicates: of each group the smallest id stays.

    Ids are taken to be unique: rows that repeat the kept id all stay, as do rows
    without an id.
    """
    groups = near_duplicate_groups(documents, id_column, text_column, **options)
    dropped = groups.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("_dropped")).distinct()
    return documents.join(dropped, documents[id_column] == F.col("_dropped"), "left_anti")
