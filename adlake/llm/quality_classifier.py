"""Quality scores by positive-unlabelled learning.

Trusted good documents are the positives; the rest of the corpus is an unknown
mixture of good and bad.  A linear model over character pairs, repetition and
length minimizes the non-negative unbiased risk: what the positives say about
the good part of the mixture is subtracted from the loss of the whole mixture,
and the difference is never allowed below zero.  Every document of the corpus
counts in the mixture; sums over it are taken in Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adlake.llm.hashing import Layout, mix, slices, word_shingles
from adlake.llm.labelled import held_out, training_sample
from adlake.llm.workers import prepare, store

PAIRS = 256
TRAINING_DOCUMENTS = 4000
DECAY = 0.4  # strong, as the trusted texts are few beside the features
ADDING_TASKS = 16
FOLDS, TEST_FOLD = 5, 0
GOOD_FROM = 0.3

_U = np.uint64


def text_features(texts: list) -> np.ndarray:
    """Square roots of hashed character-pair shares, then the shares of repeated and of distinct word triples, and the length."""
    layout = Layout(texts)
    n = len(texts)
    # lower case hides shouting, so pairs are taken from the text as it is
    codes = np.frombuffer(("\n".join(t or "" for t in texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.fromiter((len(t or "") + 1 for t in texts), np.int64, n)
    owner = np.repeat(np.arange(n), lengths)
    pairs = (codes[:-1].astype(_U) * _U(0x9E3779B97F4A7C15) + codes[1:].astype(_U) * _U(0xC2B2AE3D27D4EB4F)) >> _U(56)
    inside = owner[1:] == owner[:-1]  # no pair reaches into the next text
    counts = np.bincount((owner[:-1] * PAIRS + pairs.astype(np.int64))[inside], minlength=n * PAIRS).reshape(n, PAIRS)
    triples, at = word_shingles(*layout.words(), 3)
    total = np.bincount(at, minlength=n)
    key = np.sort(mix(triples ^ mix(at.astype(_U) + _U(1))) >> _U(24) | at.astype(_U) << _U(40))
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    distinct = np.bincount((key[first] >> _U(40)).astype(np.int64), minlength=n)
    share = distinct / np.maximum(total, 1)
    return np.column_stack([np.sqrt(counts / np.maximum(lengths, 1)[:, None]), 1 - share, (share < 0.7) * 1.0,
                            np.log1p(total) / 10, np.ones(n)]).astype(np.float32)


def mixture_sums(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Number of rows, their loss when called bad, and its gradient and curvature at ``w``, in one vector that can be added up."""
    u = np.clip(x @ w, -50, 50)
    p = 1 / (1 + np.exp(-u))
    return np.concatenate([[len(x), np.logaddexp(0, u).sum()], p @ x, ((x * (p * (1 - p))[:, None]).T @ x).ravel()])


def score_edges(good: np.ndarray) -> np.ndarray:
    """Inner edges of 201 score ranges, from far below the trusted good scores to their highest."""
    return np.linspace(good.mean() - 8 * good.std() - 1e-9, good.max(), 200)


def score_counts(scores: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.bincount(np.searchsorted(edges, scores, side="right"), minlength=len(edges) + 1).astype(np.float64)


def estimate_prior(good: np.ndarray, mixture: np.ndarray) -> float:
    """Share of good texts in the mixture, from the counts of trusted and of all texts in each range of scores.

    No range of scores can hold a smaller share of the mixture than its good
    part puts there.  So the prior is the least ratio of both shares over all
    upper ranges, picked with allowance for the noise of small ones.
    """
    share, every = (np.cumsum(x[::-1])[::-1] / x.sum() for x in (good, mixture))
    share, every = share[share > 0], every[share > 0]
    noise = np.sqrt(np.log(40) / 2 / mixture.sum()) + np.sqrt(np.log(40) / 2 / good.sum())
    return float(np.clip((every / share)[np.argmin((every + noise) / share)], 0.01, 0.99))


def calibrate(edges: np.ndarray, good: np.ndarray, mixture: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope and offset that turn scores into the probability of a good text: its density among good ones over that of all."""
    share = mixture / mixture.sum()
    target = np.clip(prior * good / good.sum() / np.maximum(share, 1e-12), 0, 1)
    x = np.column_stack([np.concatenate([edges[:1], (edges[1:] + edges[:-1]) / 2, edges[-1:]]), np.ones(len(share))])
    start = w = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-4,
                               x.T @ (share * (p - target)) + 1e-4 * (w - start))
        w = w - step / max(1.0, np.abs(step).max())
    return float(w[0]), float(w[1])


def fit_positive_unlabelled(good: np.ndarray, sums, prior: float, decay: float = DECAY, steps: int = 5) -> np.ndarray:
    """Weights of a logistic model that minimizes the non-negative risk for a share ``prior`` of positives in a mixture.

    ``sums(w)`` returns ``mixture_sums`` of the whole mixture.  Newton steps are
    halved while they raise the risk or take the bad part of the mixture below
    zero, where the model would fit noise.
    """
    width = good.shape[1]
    ridge = np.full(width, decay)
    ridge[-1] = 0.0  # the constant

    def risk(w):
        n, loss, rest = (total := sums(w))[0], total[1], total[2:]
        p = good @ w
        bad_part = loss / n - prior * np.logaddexp(0, p).mean()
        value = prior * np.logaddexp(0, -p).mean() + bad_part + ridge @ w ** 2 / 2
        return (value if bad_part >= 0 else np.inf, rest[:width] / n - prior * good.mean(axis=0) + ridge * w,
                rest[width:].reshape(width, width) / n + np.diag(ridge + 1e-9))

    w = np.zeros(width)
    value, slope, curve = risk(w)
    for _ in range(steps):
        step = np.linalg.solve(curve, slope)
        for _ in range(4):
            after = risk(w - step)
            if after[0] < value:
                break
            step /= 2
        else:
            return w
        gain, w = value - after[0], w - step
        value, slope, curve = after
        if gain < 1e-4:
            return w
    return w


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(-1, PAIRS + 4).astype(np.float64)


def measured(docs: DataFrame) -> DataFrame:
    """The other columns of ``docs``, and the features of its texts as half-precision numbers."""
    names = [c for c in docs.columns if c != "text"]

    def run(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            for s, e in slices(texts):
                rows = text_features(texts[s:e]).astype(np.float16)
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(s, e - s) for c in names), pa.array([r.tobytes() for r in rows])],
                                                 [*names, "features"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name in names]
    return docs.select(*names, "text").mapInArrow(run, ", ".join([*fields, "features binary"]))


def total_over(features: DataFrame, measure) -> np.ndarray | None:
    """The sum of ``measure(matrix)`` over all rows: within each task, then in a few tasks, so that little reaches the driver."""
    def add(batches, read):
        total = None
        for batch in batches:
            for part in read(batch):
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    inside = lambda batches: add(batches, lambda b: [measure(_matrix(b["features"]))] if b.num_rows else [])
    across = lambda batches: add(batches, lambda b: (np.frombuffer(x) for x in b["sums"].to_pylist()))
    parts = features.select("features").mapInArrow(inside, "sums binary").repartition(ADDING_TASKS).mapInArrow(across, "sums binary")
    return sum((np.frombuffer(r.sums) for r in parts.collect()), start=np.zeros(1)) if not features.isEmpty() else None


def fit_quality(features: DataFrame, docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Fit on at most ``size`` trusted good documents outside the test fold, and on the features of all documents.

    Nothing is learned from documents labelled as bad: the share of good ones
    in the corpus is estimated from the trusted ones and the corpus itself.
    """
    trusted = training_sample(docs, labels.filter("quality = 1"), "quality", size, held_out(FOLDS, TEST_FOLD))
    rows = sorted(bytes(r.features) for r in measured(trusted.select("text")).collect())
    none = np.zeros(PAIRS + 4)
    moments = total_over(features, lambda x: mixture_sums(x, none)) if len(rows) > 1 else None
    if moments is None:
        return none
    square = moments[2 + len(none):].reshape(len(none), -1) * 4 / moments[0]
    scale = np.sqrt(np.maximum(np.diag(square) - square[-1] ** 2, 1e-4))
    scale[-1] = 1.0
    good = np.frombuffer(b"".join(rows), np.float16).reshape(-1, len(none)).astype(np.float64) / scale
    fitted, kept = good[::2], good[1::2]  # the second half measures what the first one teaches

    def measure(w):
        edges = score_edges(kept @ w)
        counts = score_counts(kept @ w, edges), total_over(features, lambda x: score_counts(x @ (w / scale), edges))
        return edges, *counts, estimate_prior(*counts)

    # how much likelier a text is among the trusted ones than in the corpus, by least squares
    likelier = np.linalg.solve(square / np.outer(scale, scale) + np.eye(len(none)) * DECAY, fitted.mean(axis=0))
    w = fit_positive_unlabelled(fitted, lambda w: total_over(features, lambda x: mixture_sums(x / scale, w)), measure(likelier)[-1])
    slope, offset = calibrate(*measure(w))
    w = w * slope
    w[-1] += offset
    return w / scale


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (probability of a good text) and predicted of every document.

    Whole texts are scored; a null or empty text gets the score of a text
    without characters.  Repeated rows are scored each, further columns are
    ignored, and an empty table gives no rows.  Labels, language, source and
    doc_id are no inputs of the score.  Without trusted documents every score
    is 0.5.
    """
    prepare(docs.sparkSession)
    features = store(measured(docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(FOLDS, TEST_FOLD).alias("held_out"),
                                          "text")), "quality-features")
    weights = fit_quality(features, docs, labels)

    def run(batches):
        for batch in batches:
            score = 1 / (1 + np.exp(-np.clip(_matrix(batch["features"]) @ weights, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(score)], ["doc_id", "held_out", "score"])

    return features.mapInArrow(run, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))
