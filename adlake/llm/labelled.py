"""Labelled texts for fitting classifiers, and folds that stay out of the fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def held_out(folds: int, fold: int) -> Column:
    """True for documents of the test fold, by a checksum of the id; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, test: Column) -> DataFrame:
    """(text, label) of at most ``size`` labelled documents of each class, none of them in the test fold.

    They are the ones with the smallest hashes of their ids, so the sample is
    bounded, small enough to broadcast, and the same in every run.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).filter("doc_id is not null and label in (0, 1)").filter(~test)
    order = F.xxhash64("doc_id")
    chosen = known.filter("label = 1").orderBy(order).limit(size).union(known.filter("label = 0").orderBy(order).limit(size))
    return docs.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id").select("doc_id", "text", "label")
