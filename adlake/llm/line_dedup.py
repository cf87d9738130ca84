"""Fuzzy deduplication of lines across a corpus.

Lines are compared as sets of character shingles.  One hash per shingle fills
all coordinates of a line's signature (one-permutation MinHash), so the cost is
linear in the text.  Lines that share a band are verified by their exact
Jaccard similarity, linked into components, and one line of each component
stays.
"""

from __future__ import annotations

from functools import cache
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from adlake.llm.dart_minhash import band_hashes, list_column
from adlake.llm.hashing import Layout, distinct, mix, slices
from adlake.llm.similar import similar_components, similarity
from adlake.llm.workers import discard, prepare, store

SHINGLE_CHARS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 7
SIGNED_CHARS = 1 << 17  # of the texts whose lines are signed at a time

_U = np.uint64


def single_blanks(line: str) -> str:
    """The line with each run of white space as one blank, and none at its ends."""
    if line.isprintable() and "  " not in line:  # the blank is the only printable white space
        return line.strip(" ")
    return " ".join(line.split())


def shingles(lines: list, size: int = SHINGLE_CHARS):
    """(hash, line index) of the character shingles of each line; a shorter line is one shingle."""
    return Layout(lines).windows(size)


@cache
def _sources(coordinates: int) -> np.ndarray:
    """For each coordinate, the order in which an empty one looks at the others."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(coordinates), (coordinates, 1)), axis=1)


def signatures(hashes: np.ndarray, owner: np.ndarray, lines: int, coordinates: int) -> np.ndarray:
    """One-permutation MinHash; an empty coordinate copies another one, in an order common to all lines."""
    none = np.iinfo(_U).max
    marks = np.full(lines * coordinates, none, _U)
    np.minimum.at(marks, owner * coordinates + (hashes % _U(coordinates)).astype(np.int64), mix(hashes))
    empty = np.flatnonzero(marks == none)
    place = empty % coordinates
    first = empty - place
    some = np.zeros(lines, bool)
    some[owner] = True
    open_cells = some[first // coordinates]
    empty, place, first = empty[open_cells], place[open_cells], first[open_cells]
    out, order = marks.copy(), _sources(coordinates)
    for step in range(coordinates):
        if not len(empty):
            break
        found = marks.take(first + order[:, step].take(place))
        out[empty] = found
        left = np.flatnonzero(found == none)
        empty, place, first = empty[left], place[left], first[left]
    return out.reshape(lines, coordinates)


def distinct_shingles(lines: list):
    """The same without repeats."""
    return distinct(*shingles(lines), len(lines))


def line_similarity(left: list, right: list) -> np.ndarray:
    """Exact Jaccard similarity of the character shingles of each pair of lines, whatever their white space."""
    return similarity(distinct_shingles, *([single_blanks(x or "") for x in side] for side in (left, right)))


def _plain(text: str):
    """(place, line) of the lines that are not blank, without differences in case and white space."""
    for place, line in enumerate(text.split("\n")):
        line = single_blanks(line)
        if line:
            yield place, line.lower()


def _digest(line: str) -> bytes:
    return md5(line.encode("utf-8", "surrogatepass")).digest()


def _lines(batches):
    """Every line with its place and its digest, of which the first half is the node that stands for equal lines."""
    at = TaskContext.get().partitionId() << 33
    for batch in batches:
        row, place, digests = [], [], []
        for i, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
            for n, line in _plain(text):
                row.append(i)
                place.append(n)
                digests.append(_digest(line))
        node, rest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(at, at + len(row))), pa.array(row, pa.int64()), pa.array(place, pa.int32()), pa.array(node), pa.array(rest)],
            ["id", "row", "place", "node", "rest"])
        at += len(row)


def _signed(batches):
    """Band hashes of every different line of a task."""
    signed = set()
    for batch in batches:
        texts = batch["text"].to_pylist()
        for s, e in slices(texts, SIGNED_CHARS):
            new = {}
            for text in texts[s:e]:
                for _, line in _plain(text):
                    node = _digest(line)[:8]
                    if node not in signed:
                        signed.add(node)
                        new[node] = line
            if new:
                bands = band_hashes(signatures(*shingles(list(new.values())), len(new), BANDS * ROWS), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(new), np.int64)), list_column(bands, np.ones(len(new), bool))],
                                                 ["id", "bands"])


def _chosen(batches):
    """The listed lines of each document, each run of white space as one blank; ``lines`` holds (place, id) structs."""
    for batch in batches:
        ids, out = [], []
        for text, lines in zip(batch["text"].to_pylist(), batch["lines"].to_pylist()):
            parts = text.split("\n")
            for line in lines:
                if line["place"] < len(parts):
                    ids.append(line["id"])
                    out.append(single_blanks(parts[line["place"]]))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.string())], ["id", "text"])


def duplicate_lines(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(row, place) of every line that an earlier line of the corpus, equal or similar, stands for.

    ``docs`` is a stored table of (row, text), where ``row`` is different in
    every row.  ``place`` counts a text's lines from 0.  Case and runs of white
    space don't count; blank lines are never duplicates.
    """
    prepare(docs.sparkSession)
    docs = docs.select("row", "text").filter("text is not null")
    lines = store(docs.mapInArrow(_lines, "id long, row long, place int, node long, rest long"), "lines")
    nodes = docs.select("text").mapInArrow(_signed, "id long, bands array<long>")

    def content(ids: DataFrame) -> DataFrame:
        first = lines.join(ids.withColumnRenamed("id", "node"), "node", "left_semi").groupBy("node").agg(
            F.min(F.struct("id", "row", "place")).alias("first"))
        wanted = first.groupBy("first.row").agg(F.collect_list(F.struct("first.place", F.col("node").alias("id"))).alias("lines"))
        return docs.join(wanted, "row").select("text", "lines").mapInArrow(_chosen, "id long, text string")

    roots = similar_components(nodes, content, distinct_shingles, threshold)
    # equal lines have node and rest in common, similar ones their root
    classed = lines.join(roots.withColumnRenamed("id", "node"), "node", "left").select(
        "id", "row", "place", F.coalesce("root", "node").alias("node"), F.when(F.col("root").isNull(), F.col("rest")).otherwise(0).alias("rest"))
    heads = classed.groupBy("node", "rest").agg(F.min("id").alias("head"), F.count("*").alias("n")).filter("n > 1").drop("n")
    gone = store(classed.join(heads, ["node", "rest"]).filter("id != head").select("row", "place"), "gone")
    discard(lines, roots)
    return gone


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number that a row has each time it is read.

    Rows read straight from files are known by file and place.  Other rows are
    stored first, as they may come in another order next time.
    """
    place = F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 2) + F.col("_metadata.row_index")
    try:
        rows = docs.select(place.alias("_row"), "*")
        rows.schema
    except AnalysisException:
        rows = store(docs.select(F.monotonically_increasing_id().alias("_row"), "*"), "documents")
    return rows


def dedup_lines(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The documents, whole rows, with duplicate lines taken out of ``text``; adds n_removed (long).

    A document whose lines are all duplicates keeps its row with an empty text.
    Rows that repeat a doc_id are documents of their own, so one copy of a
    repeated row keeps its lines.  Documents without doc_id or text stay as
    they are, and so does every other column.
    """
    prepare(docs.sparkSession)
    rows = _numbered(docs)
    gone = duplicate_lines(rows.filter("doc_id is not null").select(F.col("_row").alias("row"), "text"), threshold)
    gone = gone.groupBy(F.col("row").alias("_row")).agg(F.collect_set("place").alias("_gone"))
    # the lines are bound once and the places left are found by hashing, so long texts take linear time
    left = F.expr("transform(array(split(text, '\\n', -1)), p -> array_join(transform("
                  "array_except(sequence(0, size(p) - 1), _gone), i -> p[i]), '\\n'))[0]")
    return rows.join(gone, "_row", "left").withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left)) \
        .withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)).cast("long")).select(*docs.columns, "n_removed")
