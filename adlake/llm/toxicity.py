"""Toxicity scores from a bidirectional gated recurrent network, in numpy.

A word enters as the mean of learned vectors for the word itself and for its
first and last characters, so unseen forms of a known stem are recognized.  Two
recurrent passes read a window of words, attention pools their states, and a
document's score comes from its most toxic window.  The windows overlap and
cover the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adlake.llm.hashing import Layout, mix, slices
from adlake.llm.labelled import held_out, training_sample
from adlake.llm.workers import prepare

WINDOW, STRIDE = 64, 52
ROWS, INPUT, STATE = 1 << 15, 12, 8
TRAINING_DOCUMENTS = 2500
EPOCHS = 30
FOLDS, TEST_FOLD = 4, 2
TOXIC_FROM = 0.3
AFFIXES = (3, 4, 5)

_U = np.uint64


def word_inputs(texts: list):
    """(rows of the embedding table for each word, text index): the word, its prefixes and its suffixes."""
    layout = Layout(texts)
    words, owner, start, end = layout.words(places=True)
    parts = [words]
    for n in AFFIXES:
        parts.append(mix(layout.spans(start, np.minimum(start + n, end)) + _U(n)))
        parts.append(mix(layout.spans(np.maximum(end - n, start), end) + _U(100 + n)))
    return (np.column_stack(parts) % _U(ROWS)).astype(np.int32), owner


def windows(owner: np.ndarray):
    """(first word, number of words, text index) of overlapping windows that cover every text."""
    ids, first, count = np.unique(owner, return_index=True, return_counts=True)
    each = np.maximum(-(-(count - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(ids)), each)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    start = first[text] + turn * STRIDE
    return start, np.minimum(first[text] + count[text] - start, WINDOW), ids[text]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedNetwork:
    """Parameters of both directions, the attention and the output, with a hand-written gradient."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        new = lambda *shape, s=0.3: (draw.standard_normal(shape) * s).astype(np.float32)
        self.p = {"table": new(ROWS, INPUT, s=0.02), "attention": new(2 * STATE), "out": new(2 * STATE), "bias": np.full(1, -1.0, np.float32)}
        for d in "fb":
            self.p |= {f"w{d}": new(INPUT, 3 * STATE, s=0.5), f"u{d}": new(STATE, 3 * STATE), f"c{d}": np.zeros(3 * STATE, np.float32)}

    def _pass(self, x, mask, d: str, keep: bool):
        """States of one direction; gates are update, reset and candidate."""
        h = np.zeros((x.shape[1], STATE), np.float32)
        gates = x @ self.p[f"w{d}"] + self.p[f"c{d}"]
        states, trace, u = np.empty((*x.shape[:2], STATE), np.float32), [], self.p[f"u{d}"]
        steps = range(len(x)) if d == "f" else range(len(x) - 1, -1, -1)
        for t in steps:
            a = h @ u
            zr = _sigmoid(gates[t, :, :2 * STATE] + a[:, :2 * STATE])
            z, r = zr[:, :STATE], zr[:, STATE:]
            n = np.tanh(gates[t, :, 2 * STATE:] + r * a[:, 2 * STATE:])
            z = np.where(mask[t, :, None], z, np.float32(1))
            if keep:
                trace.append((t, h, z, r, n, a[:, 2 * STATE:]))
            h = n + z * (h - n)
            states[t] = h
        return states, trace

    def forward(self, rows, mask, keep: bool = False):
        """Logits of windows; ``rows`` is (step, window, feature), ``mask`` (step, window)."""
        x = self.p["table"][rows].mean(axis=2)
        (f, tf), (b, tb) = self._pass(x, mask, "f", keep), self._pass(x, mask, "b", keep)
        h = np.concatenate([f, b], axis=2)
        e = np.where(mask, h @ self.p["attention"] * 4, np.float32(-1e9))
        a = np.exp(e - e.max(axis=0))
        a /= a.sum(axis=0)
        pooled = (a[:, :, None] * h).sum(axis=0)
        logit = pooled @ self.p["out"] * 4 + self.p["bias"]
        return (logit, (x, h, a, pooled, tf, tb)) if keep else logit

    def gradient(self, rows, mask, target):
        logit, (x, h, a, pooled, tf, tb) = self.forward(rows, mask, keep=True)
        off = ((_sigmoid(logit) - target) / len(target)).astype(np.float32)
        g = {"out": 4 * off @ pooled, "bias": off.sum(keepdims=True)}
        dpool = 4 * off[:, None] * self.p["out"]
        da = (h * dpool).sum(axis=2)
        de = a * (da - (a * da).sum(axis=0)) * 4
        g["attention"] = np.einsum("tn,tnk->k", de, h)
        dh = a[:, :, None] * dpool + de[:, :, None] * self.p["attention"]
        dx = np.zeros_like(x)
        for d, trace, part in (("f", tf, slice(0, STATE)), ("b", tb, slice(STATE, 2 * STATE))):
            u, w = self.p[f"u{d}"], self.p[f"w{d}"]
            gu, gates = np.zeros_like(u), np.zeros((*x.shape[:2], 3 * STATE), np.float32)
            back = np.zeros((x.shape[1], STATE), np.float32)
            for t, before, z, r, n, an in reversed(trace):
                back = back + dh[t, :, part]
                dz = back * (before - n) * z * (1 - z)
                dn = back * (1 - z) * (1 - n * n)
                dr = dn * an * r * (1 - r)
                gates[t] = np.concatenate([dz, dr, dn], axis=1)
                into = np.concatenate([dz, dr, dn * r], axis=1)
                gu += before.T @ into
                back = back * z + into @ u.T
            flat = gates.reshape(-1, 3 * STATE)
            g |= {f"u{d}": gu, f"w{d}": x.reshape(-1, INPUT).T @ flat, f"c{d}": flat.sum(axis=0)}
            dx += gates @ w.T
        return g, dx / rows.shape[2]

    def fit(self, inputs: list, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01, batch: int = 256):
        """Train on one window of each document an epoch: at first any, later mostly the one that scores highest."""
        draw = np.random.default_rng(5)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        step = 0
        for epoch in range(epochs):
            best = self.best_windows(inputs) if epoch >= epochs // 3 and epoch % 3 == 0 else (best if epoch >= epochs // 3 else None)
            starts = np.array([draw.integers(0, max(len(x) - WINDOW, 0) + 1) if best is None or draw.random() < 0.2 else b
                               for x, b in zip(inputs, best if best is not None else inputs)])
            order = draw.permutation(len(inputs))
            for s in range(0, len(order), batch):
                chosen = order[s:s + batch]
                rows, mask = pad([inputs[i][starts[i]:starts[i] + WINDOW] for i in chosen])
                g, dx = self.gradient(rows, mask, labels[chosen])
                table = np.zeros_like(self.p["table"])
                for k in range(rows.shape[2]):
                    np.add.at(table, rows[:, :, k].reshape(-1), dx.reshape(-1, INPUT))
                g["table"] = table
                step += 1
                for k, grad in g.items():
                    m, v = moments[k]
                    m += 0.1 * (grad - m)
                    v += 0.01 * (grad * grad - v)
                    self.p[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
        return self

    def scores(self, rows: np.ndarray, owner: np.ndarray, texts: int):
        """(highest window logit, its first word) of each text; the bias alone for a text without words."""
        top, at = np.full(texts, self.p["bias"][0] - 4, np.float32), np.zeros(texts, np.int64)
        if not len(owner):
            return top, at
        start, count, text = windows(owner)
        logit = np.empty(len(start), np.float32)
        order = np.argsort(count, kind="stable")
        for s in range(0, len(order), 1024):
            part = order[s:s + 1024]
            length = int(count[part].max())
            step = np.arange(length)[:, None]
            mask = step < count[part]
            logit[part] = self.forward(rows[np.where(mask, start[part] + step, start[part])], mask)
        best = np.lexsort((logit, text))
        last = np.append(text[best][1:] != text[best][:-1], True)
        top[text[best][last]], at[text[best][last]] = logit[best][last], start[best][last]
        return top, at

    def best_windows(self, inputs: list) -> np.ndarray:
        owner = np.repeat(np.arange(len(inputs)), [len(x) for x in inputs])
        first = np.cumsum([0, *(len(x) for x in inputs[:-1])])
        return np.maximum(self.scores(np.concatenate(inputs), owner, len(inputs))[1] - first, 0)


def pad(parts: list):
    """Windows as (step, window, feature) with a mask of the filled steps."""
    longest = max(map(len, parts))
    rows = np.zeros((longest, len(parts), parts[0].shape[1]), np.int32)
    mask = np.zeros((longest, len(parts)), bool)
    for i, x in enumerate(parts):
        rows[:len(x), i], mask[:len(x), i] = x, True
    return rows, mask


def calibrate(logit: np.ndarray, label: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset that turn highest logits into probabilities for a share ``share`` of toxic documents."""
    weight = np.where(label == 1, share / max(label.mean(), 1e-6), (1 - share) / max(1 - label.mean(), 1e-6))
    w = np.array([1.0, 0.0])
    x = np.column_stack([logit, np.ones(len(logit))])
    for _ in range(200):  # short Newton steps, held near the network's own odds by one document's worth
        p = _sigmoid(x @ w)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2)
        step = np.linalg.solve(curve, x.T @ (weight * (p - label)) + (w - [1.0, 0.0]))
        w -= step / max(1.0, 5 * np.abs(step).max())
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS):
    """A network and its calibration, from at most ``size`` documents of each class outside the test fold."""
    test = held_out(FOLDS, TEST_FOLD)
    rows = sorted(training_sample(docs, labels, "toxic", size, test).collect(), key=lambda r: (r.doc_id, r.text or ""))
    share = labels.filter(~test).agg(F.avg("toxic")).first()[0]
    rows = [r for r in rows if r.text and any(c.isalnum() for c in r.text)]
    network = GatedNetwork()
    if len({r.label for r in rows}) < 2:
        return network, (0.0, 0.0)
    inputs = []
    for s, e in slices([r.text for r in rows]):
        found, owner = word_inputs([r.text for r in rows[s:e]])
        inputs += np.split(found, np.searchsorted(owner, np.arange(1, e - s)))
    label = np.array([r.label for r in rows], np.float32)
    tuned = np.arange(len(rows)) % 5 == 0  # kept from the network for the calibration
    network.fit([x for x, t in zip(inputs, tuned) if not t], label[~tuned])
    owner = np.repeat(np.arange(len(inputs)), [len(x) for x in inputs])
    top, _ = network.scores(np.concatenate(inputs), owner, len(inputs))
    return network, calibrate(top[tuned].astype(float), label[tuned], share)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (probability of a toxic text) and predicted of every document.

    Every word of a text lies in a scored window.  A text without words gets the
    score of an empty window.  Labels, language, source and doc_id are no inputs
    of the score.  Without usable labels every score is 0.5.
    """
    prepare(docs.sparkSession)
    network, (slope, offset) = fit_toxicity(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(network)  # a fixed size, about 2 MB

    def run(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            for s, e in slices(texts, 1 << 19):
                top, _ = shared.value.scores(*word_inputs(texts[s:e]), e - s)
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(s, e - s) for c in ("doc_id", "held_out")),
                                                  pa.array(_sigmoid(slope * top.astype(float) + offset))], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(FOLDS, TEST_FOLD).alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
