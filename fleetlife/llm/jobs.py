"""The corpus operators applied to a folder of tables, one job per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm import bpe, decontaminate, language_model, line_dedup, main_text, personal_data, quality_classifier, quality_rules, simhash, vector_join
from fleetlife.sources.tables import table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: counts of emails, addresses, cards and phones, a hash over their spans, and all spans."""
    found = personal_data.find_personal_data(table(spark, tables, "documents"))
    kinds = personal_data.KINDS
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(personal_data.span_list(kinds), 256).alias("base_sha256"),
        personal_data.span_list((*kinds, "secret")).alias("spans"),
        F.size("secret").cast("long").alias("n_secret"),
    )


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: lines before, lines dropped because many documents share them, and a hash of the text left."""
    kept = line_dedup.drop_repeated_lines(table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document under a hidden Markov model learned from four fifths of them."""
    return language_model.score_texts(table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, tables, "pages"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontaminate.benchmark_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicate_groups(table(spark, tables, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links, group and verdict of every embedding among those of its label."""
    return vector_join.near_duplicate_vectors(table(spark, tables, "embeddings"))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and the verdict of quality rules learned from labels."""
    return quality_rules.judge_quality(table(spark, tables, "documents"), table(spark, tables, "labels"))


def classifier_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, and whether it is kept."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    terms = quality_classifier.learn_abusive_terms(documents, table(spark, tables, "labels"))
    scored = quality_classifier.score_quality(documents, abusive_terms=terms)
    return scored.select("doc_id", (F.col("quality_score") >= 0.5).alias("kept"), "quality_score")


def rank_file(folder: str | None = None) -> bytes:
    """Content of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: number of tokens, and hashes of the token ids and of the text decoded from them."""
    return digest_tokens(bpe.encode_texts(table(spark, tables, "documents"), rank_file()))


def digest_tokens(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
