"""Near-duplicate documents by DartMinHash signatures over weighted word shingles.

A document is the multiset of its five-word shingles, weighted by how often
each occurs.  Every unit of weight is a region into which hashed darts fall at
a constant rate; the earliest dart of each signature coordinate is kept.  Two
documents keep the same dart with a probability equal to their weighted
Jaccard similarity, and the number of darts thrown doesn't grow with the text.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from adlake.llm.hashing import Layout, mix, numbered, slices, unit, word_shingles
from adlake.llm.similar import similar_components, similarity
from adlake.llm.workers import discard, prepare, store

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 26, 5

_U = np.uint64


def elements(texts: list, size: int = SHINGLE_WORDS):
    """(hash, text index) of the weighted shingles of each text, one element per unit of weight."""
    return numbered(*word_shingles(*Layout(texts).words(), size))


def dart_signatures(hashes: np.ndarray, owner: np.ndarray, texts: int, coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` dart marks per text; 0 throughout for a text without elements."""
    none = np.iinfo(_U).max
    best = np.full((texts, coordinates), none, _U)
    weight = np.bincount(owner, minlength=texts)
    darts = coordinates * (np.log(coordinates) + 2.0)
    pending = weight > 0
    while pending.any():
        live = pending[owner]
        seed, at = hashes[live], owner[live]
        limit = (darts / np.maximum(weight, 1))[at]
        rank, throw = np.zeros(len(seed)), 0
        while len(seed):
            throw += 1
            seed = mix(seed + _U(0xD1B54A32D192ED03))
            rank = rank - np.log(unit(seed))
            hit = rank < limit
            seed, at, rank, limit = seed[hit], at[hit], rank[hit], limit[hit]
            mark = mix(seed + _U(throw))
            order = rank.astype(np.float32).view(np.uint32).astype(_U) << _U(32)
            np.minimum.at(best.reshape(-1), at * coordinates + (mark % _U(coordinates)).astype(np.int64),
                          order | (mark >> _U(32)))
        pending &= (best == none).any(axis=1)
        darts *= 2  # a coordinate that no dart has reached yet
    best[weight == 0] = 0
    return best


def band_hashes(marks: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each group of consecutive signature coordinates."""
    parts = marks.reshape(len(marks), bands, -1)
    out = np.zeros(parts.shape[:2], _U)
    for i in range(parts.shape[2]):
        out = mix(out + parts[:, :, i] + _U(i + 1))
    return out


def list_column(values: np.ndarray, filled: np.ndarray) -> pa.Array:
    """Rows of an integer matrix as lists; an empty list where ``filled`` is false."""
    offsets = np.concatenate([[0], np.cumsum(filled * values.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[filled].view(np.int64).reshape(-1)))


def _signed(size: int, bands: int, rows: int):
    def run(batches):
        at = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch["text"].to_pylist()
            for s, e in slices(texts):
                part = texts[s:e]
                found = elements(part, size)
                marks = dart_signatures(*found, len(part), bands * rows)
                filled = np.bincount(found[1], minlength=len(part)) > 0
                digest = [md5(t.encode("utf-8", "surrogatepass")).digest() if t else None for t in part]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(at, at + len(part))), batch["doc_id"].slice(s, e - s), pa.array(digest, pa.binary()),
                     list_column(band_hashes(marks, bands), filled)],
                    ["row", "doc_id", "digest", "bands"])
                at += len(part)
    return run


def weighted_similarity(left: list, right: list) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingles of each pair of texts."""
    return similarity(elements, left, right)


def _digest():
    """The digest that ``_signed`` gives a text, as a column; null for a null or empty text."""
    return F.when(F.col("text") != "", F.unhex(F.md5("text")))


def _classes(docs: DataFrame, threshold: float) -> DataFrame:
    """(doc_id, digest, component_id, copies, kept) of every row; ``digest`` is null for a null or empty text."""
    prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = store(docs.mapInArrow(_signed(SHINGLE_WORDS, BANDS, ROWS),
                                 "row long, doc_id long, digest binary, bands array<long>"), "signatures")
    # a text is known by the number of one of its rows, as different texts may share their smallest doc_id
    texts = store(rows.filter("doc_id is not null and digest is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("copies")).select(
        "digest", F.col("first.row").alias("id"), F.col("first.doc_id").alias("doc_id"), "copies"), "texts")
    nodes = store(rows.withColumnRenamed("row", "id").join(texts.select("id"), "id", "left_semi").select("id", "bands"), "nodes")

    def content(ids: DataFrame) -> DataFrame:
        wanted = texts.join(ids, "id", "left_semi").select("doc_id", "digest", "id")
        return docs.withColumn("digest", _digest()).join(wanted, ["doc_id", "digest"]).select("id", "text").dropDuplicates(["id"])

    roots = similar_components(nodes, content, elements, threshold)
    discard(nodes)
    linked = texts.join(roots, "id").select("id", "root", "doc_id")
    heads = linked.groupBy("root").agg(F.min(F.struct("doc_id", "id")).alias("head"))
    heads = linked.join(heads, "root").select("id", "head")
    classes = texts.join(heads, "id", "left").select(
        "digest", "copies", F.coalesce("head.doc_id", "doc_id").alias("component_id"), F.coalesce(F.col("head.id") == F.col("id"), F.lit(True)).alias("stands"))
    out = rows.select("doc_id", "digest").join(classes, "digest", "left")
    alone = F.col("doc_id").isNull() | F.col("component_id").isNull()
    return out.select("doc_id", "digest", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                      F.coalesce("copies", F.lit(1)).alias("copies"),
                      (alone | (F.col("stands") & (F.col("doc_id") == F.col("component_id")))).alias("kept"))


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Class of near-duplicates of every document: (doc_id, component_id, copies, kept).

    ``component_id`` is the smallest doc_id of the class, ``copies`` the number
    of rows with exactly this text; ``kept`` marks the document that stands for
    the class.  Words are lower-cased runs of letters and digits.  Equal texts
    are one node, however many there are.  Null and empty texts are never
    duplicates, texts without a word only of exact copies, and a row without
    doc_id is always kept.  Rows that repeat a doc_id are each classed by their
    own text.  Other columns are ignored.
    """
    return _classes(docs, threshold).drop("digest")


def drop_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One document of each class of near-duplicates, with all its columns.

    A row that occurs several times, doc_id and text alike, stays once.
    """
    key = ["_id", "_digest"]
    classes = store(_classes(docs, threshold).filter("doc_id is not null").select(
        F.col("doc_id").alias("_id"), F.coalesce("digest", F.lit(b"")).alias("_digest"), "kept"), "classes")
    gone = classes.filter("not kept").select(key)
    twice = classes.filter("kept").groupBy(key).count().filter("count > 1").select(key)
    keyed = docs.select("*", F.col("doc_id").cast("long").alias("_id"), F.coalesce(_digest(), F.lit(b"")).alias("_digest"))
    single = keyed.join(gone.union(twice).distinct(), key, "left_anti").select(*docs.columns)
    repeated = keyed.join(twice, key, "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return single.union(repeated)
