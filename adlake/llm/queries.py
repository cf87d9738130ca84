"""The text operators applied to whole tables of a folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adlake.llm.dart_minhash import near_duplicates
from adlake.llm.embedding_dedup import near_duplicate_vectors
from adlake.llm.lexical_search import search_documents
from adlake.llm.line_dedup import dedup_lines
from adlake.llm.mixing import mix_sources
from adlake.llm.packing import pack_documents
from adlake.llm.private_data import find_private_data, span_digests
from adlake.llm.quality_classifier import classify_quality
from adlake.llm.quality_rules import score_quality
from adlake.llm.token_counts import count_tokens
from adlake.llm.toxicity import score_toxicity
from adlake.llm.workers import read_documents


def tokenizer_file() -> str:
    """The tokenizer for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and class of every vector of ``embeddings``."""
    return near_duplicate_vectors(read_documents(spark, folder, "embeddings"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and draw of every document."""
    return mix_sources(read_documents(spark, folder)).select("_row.*", "*").drop("_row")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return span_digests(find_private_data(read_documents(spark, folder)))


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    return score_quality(read_documents(spark, folder)).select("_row.*", "*").drop("_row")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates(read_documents(spark, folder))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document."""
    return classify_quality(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line of the corpus stands for."""
    return dedup_lines(read_documents(spark, folder)).select("doc_id", "text", "n_removed")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in the training sequences."""
    return pack_documents(read_documents(spark, folder), tokenizer_file())


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search_documents(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_documents(spark, folder), tokenizer_file())
