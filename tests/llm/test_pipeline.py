"""The corpus pipeline from end to end, on small documents made up for the test."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, abusive string, quality_score double, n_lines int, n_dropped int"
LINE = "This line of the licence stands in very many of the files here"


def prose(seed, size=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(["sun", "sea", "tree", "bird", "stone", "wind", "rain", "hill", "lake", "road"]) + draw.choice("abcdefgh") for _ in range(size))


def write(spark, folder, rows):
    documents = [(number, text, "en", None, len(text or ""), "x", 0.1, 7, 8) for number, text in rows]
    spark.createDataFrame(documents, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect_and_own_columns_survive(spark, tmp_path):
    rows = [(at, f"{prose(at)}\n{LINE}") for at in range(1, 41)]
    rows += [(50, prose(500)), (51, prose(500)), (60, f"{prose(600)} {prose(900, 30)} {prose(601)}"), (70, "### $$$ %%% &&& *** " * 30), (80, None), (81, "")]
    write(spark, str(tmp_path), rows)
    tables = str(tmp_path)
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result = stage(spark, docs, tables)
        assert result.columns == docs.columns, name
        result.write.parquet(f"{tables}/stage-{number}")
        docs = spark.read.parquet(f"{tables}/stage-{number}")
        kept[name] = {row.doc_id: row for row in docs.collect()}
    everything = {number for number, _ in rows}
    assert kept["quality classifier"].keys() == everything - {70}
    lines = kept["line dedup"]
    assert lines.keys() == everything - {70}
    assert [number for number in range(1, 41) if LINE in lines[number].text] == [40]
    assert lines[1].n_chars == len(lines[1].text) == len(prose(1))
    assert kept["near duplicates"].keys() == everything - {70, 51, 81}
    left = kept["benchmark decontamination"]
    assert left.keys() == everything - {70, 51, 81, 60}
    assert {(row.abusive, row.quality_score, row.n_lines, row.n_dropped) for row in left.values()} == {("x", 0.1, 7, 8)}
    assert {row.doc_id for row in corpus_pipeline.run(spark, tables).collect()} == left.keys()


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    write(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
