"""Jobs over the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` of a folder.

Each takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import (
    contamination, language, licenses, near_copies, pieces, quality_rules, repeats, token_files, toxicity, urls, vectors,
)
from tallyhouse.sources.tables import ensure_checkpoint_dir, new_version_id, read_source


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return licenses.license_summary(read_source(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that an earlier document already holds."""
    return repeats.repeated_passages(read_source(spark, source_dir, "documents"))


def language_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language and language spans of every document."""
    docs = read_source(spark, source_dir, "documents")
    return language.label_spans(docs, language.learn_languages(docs))


def piece_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded to pieces and decoded again."""
    return pieces.encoding_digests(read_source(spark, source_dir, "documents"), pieces.model_bytes())


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    docs, benchmark = (read_source(spark, source_dir, t) for t in ("documents", "benchmark"))
    return contamination.benchmark_matches(docs, benchmark)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return urls.judge_urls(read_source(spark, source_dir, "pages"))


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the corpus as token files under the checkpoint folder and reads back each document's place."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token_files/{new_version_id()}"
    docs = read_source(spark, source_dir, "documents")
    token_files.write_token_files(docs, token_files.tokenizer_definition(), path)
    return token_files.read_token_files(spark.read.parquet(path))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best other vectors of every twentieth vector."""
    return vectors.top_by_inner_product(read_source(spark, source_dir, "embeddings"))


def near_copies_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near-copies of every document."""
    return near_copies.near_copy_classes(read_source(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, with the nearest labelled examples."""
    docs, labels = (read_source(spark, source_dir, t) for t in ("documents", "labels"))
    return toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of every document, and whether learned rules keep it."""
    docs, labels = (read_source(spark, source_dir, t) for t in ("documents", "labels"))
    return quality_rules.judge_quality(docs, quality_rules.rules_from_labels(docs, labels))
