"""Each operator applied to whole tables: functions of (session, data folder).

Vocabulary files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mensura.llm import (
    clusters, curriculum, decontaminate, divergence, html_text, line_templates, packing, quality, repeats, simhash,
    token_counts, warc,
)
from mensura.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_text(spark: SparkSession, data: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, data, "pages"))


def page_archives(spark: SparkSession, data: str) -> DataFrame:
    """Write every page to web archives and read them back, payloads checked."""
    return warc.archive_pages(read_table(spark, data, "pages"))


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Measures, score and verdict of every document."""
    return quality.score_documents(read_table(spark, data, "documents"), read_table(spark, data, "labels"))


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """Passages of 50 words or more that occur again."""
    return repeats.repeated_passages(read_table(spark, data, "documents"))


def document_tokens(spark: SparkSession, data: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.count_tokens(read_table(spark, data, "documents"), vocabulary("piece_bpe_32k.model"))


def benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_items(read_table(spark, data, "documents"), read_table(spark, data, "benchmark"))


def packed_documents(spark: SparkSession, data: str) -> DataFrame:
    """Documents cut and packed into sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints."""
    return simhash.near_duplicates(read_table(spark, data, "documents"))


def documents_without_boilerplate(spark: SparkSession, data: str) -> DataFrame:
    """Documents without the lines that recur across the corpus."""
    docs = read_table(spark, data, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs, counts=True)


def training_mix(spark: SparkSession, data: str) -> DataFrame:
    """How often and when training takes each document, by a mix of sources that changes over time."""
    return curriculum.mix(read_table(spark, data, "documents"))


def vector_clusters(spark: SparkSession, data: str) -> DataFrame:
    """The cluster of every usable embedding."""
    return clusters.cluster(read_table(spark, data, "embeddings"))


def source_audit(spark: SparkSession, data: str) -> DataFrame:
    """How the sources of each language differ in their use of words."""
    return divergence.audit_sources(read_table(spark, data, "documents"))
