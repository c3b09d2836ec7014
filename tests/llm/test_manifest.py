"""Merkle manifest against plain hashing, on small rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fleetlife.llm import manifest

COLUMNS = "doc_id long, lang string, text string, tree string, place long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = []
    while len(nodes) > 1:
        levels.append(nodes)
        nodes = [sha("".join(nodes[at : at + 8])) for at in range(0, len(nodes), 8)]
    return levels, nodes[0]


def fold(levels, place, digest):
    siblings = []
    for level in levels:
        first = place // 8 * 8
        family, place = level[first : first + 8], place - first
        siblings += family[:place] + family[place + 1 :]
        digest = sha("".join([*family[:place], digest, *family[place + 1 :]]))
        place = first // 8
    return siblings, digest


def leaf(*cells):
    return sha("".join("-" if cell is None else f"{len(str(cell).encode())}:{cell}" for cell in cells))


@pytest.mark.parametrize("subtree", [8, 64, 4096])
def test_proofs_match_plain_hashing_at_every_subtree_size(spark, monkeypatch, subtree):
    monkeypatch.setattr(manifest, "SUBTREE", subtree)
    sizes = {None: 1, "": 2, "de": 8, "en": 150, "é": 65}
    rows = [(7 * at + number, lang, None if at % 11 == 3 else f"Text {at} ü\n") for number, (lang, size) in enumerate(sizes.items()) for at in range(size)]
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], COLUMNS).repartition(5)
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    current = F.when(F.col("doc_id") != 14, manifest.row_hash(["doc_id", "lang", changed]))
    hashed = df.withColumns({"leaf": manifest.row_hash(["doc_id", "lang", "text"]), "current": current})
    found = {(row.doc_id, row.leaf): row for row in manifest.verify_rows(hashed).collect()}
    assert len(found) == len(rows)
    groups = {lang: sorted(row for row in rows if row[1] == lang) if lang is not None else [row for row in rows if row[1] is None] for lang in sizes}
    trees = {lang: levels_of([leaf(*row) for row in groups[lang]]) for lang in sizes}
    top, root = levels_of([trees[lang][1] for lang in sizes])
    for number, lang in enumerate(sizes):
        for place, (doc_id, _, text) in enumerate(groups[lang]):
            got = found[doc_id, leaf(doc_id, lang, text)]
            now = leaf(doc_id, lang, text.lower() if text and doc_id % 3 == 0 else text)
            siblings, digest = fold(trees[lang][0], place, now)
            more, digest = fold(top, number, digest)
            assert (got.subroot, got.root, got.proof_sha256) == (trees[lang][1], root, sha("".join(siblings + more)))
            assert (got.folded_root, got.verified) == ((None, False) if doc_id == 14 else (digest, digest == root))


def test_lone_row_and_empty_table(spark):
    df = spark.createDataFrame([(1, "en", "z" * 100_000, "x", 1)], COLUMNS)
    hashed = df.withColumn("leaf", manifest.row_hash(["text"])).withColumn("current", F.col("leaf"))
    (row,) = manifest.verify_rows(hashed).collect()
    assert row.verified and row.leaf == row.subroot == row.root == row.folded_root == leaf("z" * 100_000)
    assert row.proof_sha256 == sha("")
    assert manifest.verify_rows(hashed.limit(0)).collect() == []
