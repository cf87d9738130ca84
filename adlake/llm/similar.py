"""Distributed linking of similar sets from banded signatures, with exact verification.

Shared by the document and the line deduplication.  Input rows carry an id and
one hash per signature band.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from adlake.llm.components import connected_components
from adlake.llm.hashing import BASE, SLICE_CHARS, mix, overlap, slices
from adlake.llm.workers import complete_groups, discard, store

BLOCK_ROWS = 1000
BLOCK_CHARS = 4_000_000
PACKED_KEYS = 1 << 21  # hashes that a task sorts at a time
LINKED_ROWS = 1 << 16
TABLE_ROWS, TABLE_CELLS = 256, 1 << 22  # up to which a block is compared as one table
PARTS = 16  # of the hash range, for each task that receives them

_U = np.uint64


def _dealt(parts: int):
    """Pack the band hashes of many rows into one record for each part of the hash range.

    Rows of one record batch run that share a bucket are linked to the smallest
    of them right away; only that one is sent to meet those of other tasks.
    """
    def packed(ids, keys, task):
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        least = np.minimum.reduceat(ids, start)
        leader = np.repeat(least, np.diff(start, append=len(keys)))
        part = ((keys >> _U(32)) * _U(parts) >> _U(32)).astype(np.int32)
        low = keys.astype(np.uint32)
        more = ids != leader
        linked = np.stack([part[more].astype(np.int64) << 32 | low[more], leader[more], ids[more]])
        for i, at in enumerate(range(0, linked.shape[1], LINKED_ROWS)):
            yield (task + i) % parts, None, None, linked[:, at:at + LINKED_ROWS].tobytes()
        part, low = part[start], low[start]
        cuts = np.searchsorted(part, np.arange(parts + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            yield int(k), low[cuts[k]:cuts[k + 1]].tobytes(), least[cuts[k]:cuts[k + 1]].tobytes(), None

    def run(batches):
        task, ids, keys, size = TaskContext.get().partitionId(), [], [], 0

        def flush():
            rows = list(packed(np.concatenate(ids), np.concatenate(keys), task))
            columns = (pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3)))
            return pa.RecordBatch.from_arrays(list(columns), ["part", "keys", "ids", "linked"])

        for batch in batches:
            count = pa.compute.list_value_length(batch["bands"]).fill_null(0).to_numpy(zero_copy_only=False)
            key = batch["bands"].flatten().to_numpy(zero_copy_only=False).view(_U)
            band = np.arange(len(key)) - np.repeat(np.cumsum(count) - count, count)
            keys.append(mix(key + band.astype(_U) * _U(BASE)))
            ids.append(np.repeat(batch["id"].to_numpy(), count))
            size += len(key)
            if size >= PACKED_KEYS:
                yield flush()
                ids, keys, size = [], [], 0
        if size:
            yield flush()
    return run


def _met(batches):
    """(bucket, leader, id) from the records of ``_dealt``, one part of the hash range at a time."""
    def rows(bucket, leader, ids):
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (bucket, leader, ids)], ["bucket", "leader", "id"])

    for table in complete_groups(batches, "part"):
        part = table["part"].to_numpy()
        for s, e in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]):
            packed = table.slice(s, e - s)
            for linked in packed["linked"].drop_null():
                yield rows(*np.frombuffer(linked.as_buffer(), np.int64).reshape(3, -1))
            keys, ids = (np.frombuffer(b"".join(packed[c].drop_null().to_pylist()), kind) for c, kind in (("keys", np.uint32), ("ids", np.int64)))
            order = np.argsort(keys)
            keys = keys[order]
            same = keys[1:] == keys[:-1]
            shared = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(keys) else np.zeros(0, bool)
            keys, ids = keys[shared], ids[order][shared]
            order = np.lexsort((ids, keys))
            keys, ids = keys[order], ids[order]
            start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
            leader = np.repeat(ids[start], np.diff(start, append=len(keys)))
            new = ids != leader
            new[1:] &= (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])
            if new.any():
                yield rows((np.int64(part[s]) << 32) | keys[new].astype(np.int64), leader[new], ids[new])


def bucket_members(nodes: DataFrame) -> DataFrame:
    """(bucket, leader, id) for every row that shares a band with another one.

    ``nodes`` has id and bands; an id may occur in several tasks.  A bucket that
    holds a large share of all rows is merged where its rows are read, so each
    task sends one row of it at most for every few million hashes.
    """
    n = max(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    packed = nodes.select("id", "bands").mapInArrow(_dealt(n * PARTS), "part int, keys binary, ids binary, linked binary")
    return packed.repartitionById(n, F.col("part") % n).sortWithinPartitions("part").mapInArrow(_met, "bucket long, leader long, id long").distinct()


def similarity(elements, left: list, right: list) -> np.ndarray:
    """Exact Jaccard similarity of each pair of texts; ``elements(texts)`` gives the (hash, text index) of their sets."""
    out = [np.zeros(0)]
    for s, e in slices([(a or "") + (b or "") for a, b in zip(left, right)]):
        out.append(overlap(elements(left[s:e]), elements(right[s:e]), e - s))
    return np.concatenate(out)


def verified(pairs: DataFrame, texts: DataFrame, elements, threshold: float) -> DataFrame:
    """The pairs (a, b) whose exact similarity reaches ``threshold``."""
    right = texts.toDF("b", "right")
    left = texts.toDF("a", "left")

    def check(batches):
        for batch in batches:
            near = similarity(elements, batch["left"].to_pylist(), batch["right"].to_pylist()) >= threshold
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def different_buckets(members: DataFrame) -> DataFrame:
    """One bucket of those with the same rows, as (bucket, leader, id, links, times).

    ``links`` counts a bucket's rows besides its smallest one, ``times`` the buckets that it stands for.
    """
    sets = members.groupBy("bucket").agg(F.count("*").alias("links"), F.bit_xor(F.xxhash64("leader", "id")).alias("set"))
    one = sets.groupBy("links", "set").agg(F.min("bucket").alias("bucket"), F.count("*").alias("times"))
    return members.join(one, "bucket").select("bucket", "leader", "id", "links", "times")


def sets_of(texts: list, elements):
    """The sets of many texts as (hash, start and end of each text in it)."""
    hashes, owner = elements(texts)
    if (owner[1:] < owner[:-1]).any():
        hashes = hashes[np.argsort(owner, kind="stable")]
    return hashes, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])


def links_inside(ids: np.ndarray, roots: np.ndarray, side: np.ndarray, hashes: np.ndarray, cuts: np.ndarray, threshold: float) -> list:
    """Links (a, b) that join the components of one block as far as exact similarities allow.

    The set of row x is ``hashes[cuts[x]:cuts[x + 1]]``.  A small block is
    compared at once, by a product of its table of rows and common elements.  In a
    larger one each row is compared with all rows of other components, by
    marking its set and counting the marks in theirs; rows that were joined are
    not compared any more.  There are fewer links than rows.  Where ``side``
    differs at all, only rows of different sides are compared.
    """
    order = np.argsort(hashes)
    code = np.empty(len(hashes), np.int64)
    code[order] = np.cumsum(np.diff(hashes[order], prepend=hashes[order[:1]]) != 0)
    size = np.diff(cuts)
    group = np.unique(roots, return_inverse=True)[1]
    links, across = [], (side != side[0]).any()
    common = np.bincount(code) > 1
    columns, width = np.cumsum(common) - 1, np.count_nonzero(common)
    if len(ids) <= TABLE_ROWS and len(ids) * width <= TABLE_CELLS:
        table, inside = np.zeros((len(ids), width), np.float32), common[code]
        table[np.repeat(np.arange(len(ids)), size)[inside], columns[code[inside]]] = 1
        both = (table @ table.T).astype(np.int64)
        near = (both > 0) & (both >= threshold * (size[:, None] + size - both)) & (group[:, None] != group)
        if across:
            near &= side[:, None] != side
        for x, y in zip(*np.nonzero(np.triu(near))):
            if group[x] != group[y]:
                links.append((ids[x], ids[y]))
                group[group == group[y]] = group[x]
        return links
    marked, sums = np.zeros(len(code) + 1, bool), np.zeros(len(code) + 1, np.int64)
    for x in range(len(ids)):
        other = group != group[x]
        if across:
            other &= side != side[x]
        else:
            other[:x] = False
        # sets whose sizes alone keep them below the threshold are left out
        other &= (np.minimum(size, size[x]) >= threshold * np.maximum(size, size[x])) & (size > 0)
        if not other.any():
            continue
        own = code[cuts[x]:cuts[x + 1]]
        marked[own] = True
        np.cumsum(marked[code], out=sums[1:])
        both = np.diff(sums[cuts])
        marked[own] = False
        near = np.flatnonzero(other & (both >= threshold * (size[x] + size - both)))
        if not len(near):
            continue
        for group_near, first in zip(*np.unique(group[near], return_index=True)):
            links.append((ids[x], ids[near[first]]))
            group[group == group_near] = group[x]
    return links


def cut_buckets(members: DataFrame, texts: DataFrame) -> DataFrame:
    """(bucket, id, blocks) of every row of a bucket; ``blocks`` of bounded rows and characters hold the bucket."""
    rows = members.select("bucket", "id").union(members.select("bucket", "leader")).distinct()
    sizes = rows.join(texts.select("id", "chars"), "id").groupBy("bucket").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.ceil(F.col("chars") / BLOCK_CHARS), F.lit(1)).cast("int")
    return rows.join(sizes.select("bucket", blocks.alias("blocks")), "bucket")


def block_links(rows: DataFrame, roots: DataFrame, texts: DataFrame, elements, threshold: float, across: bool) -> DataFrame:
    """Links between rows of one bucket that lie in different components so far.

    ``rows`` comes from ``cut_buckets``.  Each block is compared in one task;
    ``across`` compares the blocks of a bucket with each other instead.  Rows
    leave a task only as links, fewer than the rows that came in.
    """
    rows = rows.join(roots, "id", "left").select("bucket", "id", "blocks", F.coalesce("root", "id").alias("root"))
    mixed = rows.groupBy("bucket").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo != hi")
    rows = rows.join(mixed.select("bucket"), "bucket", "left_semi")
    rows = rows.withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    if across:
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("side != other")
        cell = F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other"))
    else:
        cell = F.xxhash64("bucket", "side")
    rows = rows.select(cell.alias("cell"), "id", "root", "side").join(texts.select("id", "text"), "id")
    tasks = int(roots.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches):
        for table in complete_groups(batches, "cell"):
            cells, ids, root, side = (table[k].to_numpy() for k in ("cell", "id", "root", "side"))
            ends = np.append(np.flatnonzero(np.diff(cells)) + 1, len(cells))
            sizes = np.add.reduceat(pa.compute.utf8_length(table["text"]).to_numpy(), np.append(0, ends[:-1]))
            links, first = [], 0
            # small blocks are hashed together
            for last in np.append(np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_CHARS)), len(ends) - 1):
                start = ends[first - 1] if first else 0
                hashes, cuts = sets_of(table["text"].slice(start, ends[last] - start).to_pylist(), elements)
                for e in ends[first:last + 1]:
                    s = ends[first - 1] if first else 0
                    own = cuts[s - start:e - start + 1]
                    links += links_inside(ids[s:e], root[s:e], side[s:e], hashes[own[0]:own[-1]], own - own[0], threshold)
                    first += 1
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.array(x, np.int64)) for x in zip(*links)], ["a", "b"])

    return rows.repartition(tasks, "cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def similar_components(nodes: DataFrame, content, elements, threshold: float) -> DataFrame:
    """(id, root) for every id linked to another one by an exact similarity of ``threshold`` or more.

    ``nodes`` has id and bands; ``content(ids)`` returns (id, text) of a table of
    ids and is asked once, for the members of shared buckets.  First the pairs
    that fill a bucket are verified, and each row against the bucket leader it
    shares most bands with.  Larger buckets that still span several components
    are then compared whole: inside their blocks, and between the blocks of
    very large ones.
    """
    found = store(bucket_members(nodes), "members")
    members = store(different_buckets(found), "members")
    discard(found)
    texts = store(content(members.select("id").union(members.select("leader")).distinct()).select(
        "id", "text", F.length("text").alias("chars")), "content")
    shared = members.groupBy("leader", "id").agg(F.sum("times").alias("n"))
    pairs = shared.groupBy(F.col("id").alias("b")).agg(F.max_by("leader", F.struct("n", -F.col("leader"))).alias("a")).select("a", "b")
    pairs = pairs.union(members.filter("links = 1").select("leader", "id")).distinct()
    links = store(verified(pairs, texts.select("id", "text"), elements, threshold), "links")
    roots = store(connected_components(links), "roots")
    rows = store(cut_buckets(members.filter("links > 1"), texts), "rows")
    for across in (False, True):
        open_rows = rows.filter("blocks > 1") if across else rows
        if open_rows.isEmpty():
            break
        more = store(block_links(open_rows, roots, texts, elements, threshold, across), "links")
        if not more.isEmpty():
            merged = store(connected_components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).union(more)), "roots")
            discard(roots)
            roots = merged
        discard(more)
    discard(members, texts, links, rows)
    return roots
