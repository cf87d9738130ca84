"""A text corpus from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet and read back for the next one, so a failed run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.llm.dart_minhash import drop_near_duplicates
from adlake.llm.line_dedup import dedup_lines
from adlake.llm.mixing import sample_mixture
from adlake.llm.packing import pack_documents
from adlake.llm.quality_rules import drop_low_quality
from adlake.llm.queries import tokenizer_file
from adlake.llm.workers import prepare, read_documents, store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    prepare(spark)
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out; a document of which nothing is left goes."""
    out = dedup_lines(docs)
    return out.filter((F.col("n_removed") == 0) | F.col("text").rlike("\\S")).select(
        *(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares."""
    return sample_mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near-duplicates", near_dedup),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
