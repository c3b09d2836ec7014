"""Prepares a text corpus for training: from raw documents to token ids, in stages.

Each stage takes the session, the documents that the stage before it kept and the
folder of tables, and works on all of those documents.  Its result is written and read
again before the next stage, so a lost executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm import bpe, decontaminate, jobs, line_dedup, quality_classifier, simhash
from fleetlife.session import run_folder
from fleetlife.sources.tables import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    terms = quality_classifier.learn_abusive_terms(docs, table(spark, sf_dir, "labels"))
    scored = quality_classifier.score_quality(docs, score_column="_score", abusive_terms=terms)
    return scored.where("_score >= 0.5").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many of them share; ``n_chars`` follows the text."""
    # The operator's counts aren't kept; own columns with their names are.
    aside = {name: f"_own_{name}" for name in ("n_lines", "n_dropped") if name in docs.columns}
    kept = line_dedup.drop_repeated_lines(docs.withColumnsRenamed(aside)).drop("n_lines", "n_dropped")
    kept = kept.withColumnsRenamed({own: name for name, own in aside.items()})
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaking(docs, table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with hashes of the ids and of the text decoded from them."""
    return jobs.digest_tokens(bpe.encode_texts(docs, jobs.rank_file()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
