"""Ranked word search with upper bounds from hashed max-sketches.

A word's impact in a document grows with its frequency there and shrinks with
the document's length; a document's score for a query adds up the impacts of the
query's words, each times the word's weight.

Each document keeps a sketch: its words are hashed to ``SKETCH_CELLS`` cells,
and a cell holds the greatest impact among its words.  Looked up for a query's
words, the sketches give scores that no document can exceed.  Documents are
then scored exactly from the greatest bound downwards, until the bounds fall
below the worst of the best ``top`` found so far.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from adlake.llm.hashing import slices
from adlake.llm.workers import prepare

TOP = 10
SKETCH_CELLS = 2048
TOGETHER = 1024  # documents whose sketches are looked up at once
QUERY_CHARS = 4_000_000  # query texts that one pass over the documents answers
LENGTH_PART = 75  # percent of the length correction
SATURATION = 8

PART_BYTES = 1 << 20

_TERM, _GAP = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]")


def terms(text: str | None) -> Counter:
    """How often each run of letters, digits and signs beyond ASCII occurs, as UTF-8; only A to Z are lower-cased.

    Long texts are read part by part, cut between words.
    """
    data, found, start = (text or "").encode("utf-8", "surrogatepass").lower(), Counter(), 0
    while start < len(data):
        gap = _GAP.search(data, start + PART_BYTES)
        end = gap.start() if gap else len(data)
        found.update(_TERM.findall(data, start, end))
        start = end
    return found


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(frequency: np.ndarray, length, documents: int, total_terms: int) -> np.ndarray:
    """Impact of words that occur ``frequency`` times in documents of ``length`` terms."""
    correction = 100 - LENGTH_PART + LENGTH_PART * length * documents // total_terms
    return 1_000_000_000 * frequency // (1000 * frequency + SATURATION * correction)


def _statistics(docs: DataFrame, words: frozenset) -> tuple[int, int, dict]:
    """Documents with a term, all their terms, and the documents that hold each query word."""
    def count(batches):
        documents = total = 0
        holding = Counter()
        for batch in batches:
            for text in batch["text"]:
                found = terms(text.as_py())
                documents, total = documents + bool(found), total + found.total()
                holding.update(words.intersection(found))
        rows = [(None, documents), (b"", total), *holding.items()]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.binary()), pa.array([n for _, n in rows], pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {r["word"] and bytes(r["word"]): r["n"] for r in counts.collect()}  # no more rows than query words
    return found.pop(None, 0), found.pop(b"", 0), found


def _search_block(docs: DataFrame, queries: list, top: int) -> DataFrame:
    """(query, doc_id, score) of the best documents of every task for a bounded list of queries."""
    documents, total, holding = _statistics(docs, frozenset(w for words in queries for w in words))
    weighted = [{w: n * term_weight(documents, holding[w]) for w, n in words.items() if w in holding} for words in queries]
    weighted = [{w: x for w, x in words.items() if x > 0} for words in weighted]

    def search(batches):
        cells = [np.array([crc32(w) % SKETCH_CELLS for w in words], np.int64) for words in weighted]
        weights = [np.array(list(words.values()), np.float64) for words in weighted]  # all sums stay below 2**53
        best = [[] for _ in weighted]  # (-score, id is null, id), best first
        for batch in batches:
            texts, ids = batch["text"].to_pylist(), batch["doc_id"].to_pylist()
            for lo, hi in ((a, min(a + TOGETHER, b)) for s, b in slices(texts) for a in range(s, b, TOGETHER)):
                counts = [terms(t) for t in texts[lo:hi]]
                sizes = np.fromiter(map(len, counts), np.int64, hi - lo)
                frequency = np.fromiter((n for c in counts for n in c.values()), np.int64, sizes.sum())
                cell = np.fromiter((crc32(w) for c in counts for w in c), np.int64, sizes.sum()) % SKETCH_CELLS
                owner = np.repeat(np.arange(hi - lo), sizes)
                length = np.bincount(owner, frequency, hi - lo).astype(np.int64)
                impact = impacts(frequency, length[owner], documents, total) if len(owner) else frequency
                sketch = np.zeros((SKETCH_CELLS, hi - lo))
                np.maximum.at(sketch, (cell, owner), impact)
                for q, words in enumerate(weighted):
                    bound, found = weights[q] @ sketch[cells[q]], best[q]
                    least = -found[-1][0] if len(found) == top else 1
                    at = np.flatnonzero(bound >= least)
                    for i in at[np.argsort(-bound[at], kind="stable")]:
                        row = (-int(bound[i]), ids[lo + i] is None, ids[lo + i] or 0)
                        if len(found) == top and row[0] > found[-1][0]:
                            break
                        if len(found) == top and row > found[-1]:
                            continue  # even at its bound it would lose the tie
                        held, n = counts[i], int(length[i])
                        score = sum(x * int(impacts(held[w], n, documents, total)) for w, x in words.items() if w in held)
                        if score > 0:
                            found.append((-score, *row[1:]))
                            found.sort()
                            del found[top:]
        rows = [(q, None if null else doc, -score) for q, found in enumerate(best) for score, null, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["query", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of every item by score, then by ascending doc_id, null ids last.

    Returns item_id, rank, doc_id and score.  All documents are ranked, with
    statistics over all of them; only scores above 0 count, so an item without
    words (or with a null text) has no rows, and neither has an empty table.
    Repeated rows are ranked one by one, on both sides.  Other columns are
    ignored.  Items are answered in blocks of about ``QUERY_CHARS`` characters,
    whose words travel to every task; each block reads the documents twice.
    """
    spark = prepare(docs.sparkSession)
    items = items.select(F.col("item_id").cast("long"), "text")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    out = []
    for b in range(blocks):
        asked = items.filter(block == F.lit(b)).collect() if blocks > 1 else items.collect()
        if not asked:
            continue
        found = _search_block(docs, [terms(r["text"]) for r in asked], top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)], "query long, item_id long")
        out.append(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    if not out:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    result = out[0]
    for more in out[1:]:
        result = result.unionByName(more)
    return result
