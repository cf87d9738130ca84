"""Mixing of sources to target shares by iterative proportional fitting.

The corpus is summed up in cells of source, language and topic.  The cells'
token weights are raked: scaled to the target share of each source, then of
each language, then of each topic, again and again until all three hold.  No cell
gives more tokens than it has.  A document is sampled with the ratio of its
cell's raked to its present weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adlake.llm.hashing import Layout, slices
from adlake.llm.workers import discard, prepare, store

MARGINALS = ("source", "lang", "topic")
FLATTEN = 0.7
KEEP_TOKENS = 0.5
TOPICS = 8
LANGUAGE_DIRECTIONS = 8
FEATURES = 256
STEPS = 4096  # a unit vector is stored in whole steps, so that sums don't depend on the order of the tasks

_U = np.uint64


def word_profile(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Unit vector of hashed word frequencies, and the number of words, of each text."""
    words, owner = Layout(texts).words()
    at = owner * FEATURES + (words % _U(FEATURES)).astype(np.int64)
    counts = np.bincount(at, minlength=len(texts) * FEATURES).reshape(-1, FEATURES).astype(np.float32)
    profile = np.sqrt(counts)
    return profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1), counts.sum(axis=1).astype(np.int64)


def _profiles(docs: DataFrame) -> DataFrame:
    """The word profile of every document in whole steps."""
    def run(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            for s, e in slices(texts):
                steps = np.rint(word_profile(texts[s:e])[0] * STEPS).astype(np.int16)
                yield pa.RecordBatch.from_arrays([pa.array(list(steps), pa.list_(pa.int16()))], ["p"])

    return store(docs.select("text").mapInArrow(run, "p array<smallint>"), "profiles")


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch["p"].flatten().to_numpy().reshape(-1, FEATURES).astype(np.float64)


def _rests(points: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Unit vectors of what remains of the points without the directions ``lead``; zero where nothing does."""
    rest = points - points @ lead.T @ lead
    norm = np.linalg.norm(rest, axis=1, keepdims=True)
    return np.where(norm > 1, rest / np.maximum(norm, 1), 0.0)


def _summed(profiles: DataFrame, measure, shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``measure(points)``, an array of whole numbers, over all documents."""
    def run(batches):
        total = np.zeros(shape, np.int64)
        for batch in batches:
            total += measure(_points(batch)).astype(np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total.ravel()[at])], ["at", "n"])

    sums = profiles.mapInArrow(run, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return total


def _farthest(profiles: DataFrame, lead: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The document that is least like any of the centers."""
    def run(batches):
        best = []
        for batch in batches:
            points = _points(batch)
            rests = _rests(points, lead)
            near = np.where(rests.any(axis=1), np.round((rests @ centers.T).max(axis=1), 9), 2.0)
            if len(near):
                ties = np.unique(points[near == near.min()], axis=0)
                best = [min([*best, (near.min(), ties[0].tolist())])]
        for near, point in best:
            yield pa.RecordBatch.from_arrays([pa.array([near]), pa.array([np.array(point, np.int16)], pa.list_(pa.int16()))], ["near", "p"])

    return _rests(np.array([profiles.mapInArrow(run, "near double, p array<smallint>").orderBy("near", "p").first()["p"]], np.float64), lead)


def fit_topics(docs: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Topic centroids by k-means on all documents.

    The leading directions of word frequencies tell languages apart, so topics
    are sought in what remains without them.  Every round is one pass over the
    stored profiles, from which only sums reach the driver.
    """
    profiles = _profiles(docs)
    scatter = _summed(profiles, lambda points: points.T @ points, (FEATURES, FEATURES))
    lead = np.linalg.eigh(scatter)[1][:, -LANGUAGE_DIRECTIONS:].T

    def means(centers: np.ndarray) -> np.ndarray:
        def sums(points):
            rests = _rests(points, lead)
            mine = np.argmax(rests @ centers.T, axis=1)[:, None] == np.arange(len(centers))
            return mine.T.astype(np.float64) @ np.rint(rests * STEPS ** 2)

        total = _summed(profiles, sums, centers.shape)
        norm = np.linalg.norm(total, axis=1, keepdims=True)
        return np.where(norm > 0, total / np.maximum(norm, 1), centers)

    centers = means(np.zeros((1, FEATURES)))
    if centers.any():
        for _ in range(topics - 1):  # each next start is the document farthest from the present ones
            centers = np.vstack([centers, _farthest(profiles, lead, centers)])
        for _ in range(20):
            last, centers = centers, means(centers)
            if np.array_equal(last, centers):
                break
    discard(profiles)
    return np.vstack([centers, np.zeros((topics - len(centers), FEATURES))]).astype(np.float32)


def with_topics(docs: DataFrame, centers: np.ndarray, carry: tuple) -> DataFrame:
    """The columns ``carry`` as ``_row``, and source, lang, topic and tokens (words, 1 at least) of each document."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry)).alias("_row"), "text",
                       F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
                       F.xxhash64("doc_id", "text").alias("draw"))

    def run(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            for s, e in slices(texts):
                profile, words = word_profile(texts[s:e])
                part = batch.slice(s, e - s)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in ("_row", "source", "lang", "draw")),
                     pa.array(np.argmax(profile @ centers.T, axis=1).astype(np.int32)), pa.array(np.maximum(words, 1))],
                    ["_row", "source", "lang", "draw", "topic", "tokens"])

    return rows.mapInArrow(run, f"_row {rows.schema['_row'].dataType.simpleString()}, source string, lang string, "
                                "draw long, topic int, tokens long")


def flattened_targets(cells: DataFrame, dimension: str, power: float = FLATTEN) -> DataFrame:
    """Target shares of a marginal: its present shares raised to ``power``, so that small groups gain."""
    return cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float = KEEP_TOKENS, tolerance: float = 0.005,
         progress: float = 0.02) -> DataFrame:
    """``cells`` with a ``weight`` in tokens that sums to ``keep`` of all and meets the target shares to within ``tolerance``.

    ``targets`` has, for each dimension, a table of (value, target); targets are
    rescaled to a sum of 1 and a value without a target gets no weight.  The
    cells stay distributed: each dimension is one grouped sum and one join, stored
    before the next one, so plans stay small.  Targets that contradict each other,
    or ask a cell for more than it has, end with the sweep that brings the
    largest gap down by less than the share ``progress``.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    wanted = {}
    for name, table in targets.items():
        present = table.join(cells.select(name).distinct(), name)
        shares = present.agg(F.sum("target")).first()[0] or 1.0
        wanted[name] = store(present.select(name, (F.col("target") * (keep * total / shares)).alias("target")), "targets")
    cells = store(cells.withColumns({"weight": F.col("tokens") * F.lit(keep), "off": F.lit(0.0)}), "cells")
    before = float("inf")
    while True:
        cells = cells.withColumn("off", F.lit(0.0))
        for name, table in wanted.items():
            sums = cells.groupBy(name).agg(F.sum("weight").alias("sum")).join(table, name, "left")
            scales = sums.select(name, F.coalesce(F.try_divide("target", "sum"), F.lit(0.0)).alias("scale"))
            gap = F.when(F.col("scale") > 0, F.abs(F.col("scale") - 1)).otherwise(0.0)
            scaled = cells.join(scales, name).withColumns({
                "weight": F.least(F.col("weight") * F.col("scale"), F.col("tokens").cast("double")), "off": F.greatest("off", gap)})
            last, cells = cells, store(scaled.drop("scale"), "cells")
            discard(last)
        gap = cells.agg(F.max("off")).first()[0] or 0.0
        if gap < tolerance or gap > before * (1 - progress):
            return cells.drop("off")
        before = gap


def mix_sources(docs: DataFrame, targets: dict[str, DataFrame] | None = None, carry: tuple = ("doc_id",),
                keep: float = KEEP_TOKENS) -> DataFrame:
    """The columns ``carry`` of every document with source, lang, topic, tokens, probability and sampled.

    The sample is expected to hold ``keep`` of all tokens, in shares that meet
    the targets.  Without ``targets`` the present shares are flattened.  The draw depends on doc_id and text
    alone: equal rows are drawn alike.  Null sources and languages form groups
    of their own; null and empty texts count as one token.
    """
    prepare(docs.sparkSession)
    rows = store(with_topics(docs, fit_topics(docs), carry), "mixture")
    cells = store(rows.groupBy(*MARGINALS).agg(F.sum("tokens").alias("tokens")), "cells")
    weights = rake(cells, targets or {name: flattened_targets(cells, name) for name in MARGINALS}, keep)
    chance = weights.select(*MARGINALS, (F.col("weight") / F.col("tokens")).alias("probability"))
    draw = (F.shiftrightunsigned("draw", 11)).cast("double") * 2.0 ** -53
    return rows.join(chance, list(MARGINALS)).withColumn("sampled", draw < F.col("probability")).select(
        "_row", *MARGINALS, "tokens", "probability", "sampled")


def sample_mixture(docs: DataFrame, targets: dict[str, DataFrame] | None = None, keep: float = KEEP_TOKENS) -> DataFrame:
    """The sampled documents, with their own columns alone."""
    return mix_sources(docs, targets, tuple(docs.columns), keep).filter("sampled").select("_row.*")
