"""Near-duplicate vectors by p-stable hashing and exact cosine checks.

Normalized vectors are projected on random directions; the projections, cut
into cells of fixed width, are the key of a bucket, in several tables.  Vectors
that share a bucket are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from adlake.llm.components import connected_components
from adlake.llm.hashing import mix
from adlake.llm.workers import complete_groups, prepare, store

SIMILARITY = 0.98
TABLES, PROJECTIONS, WIDTH = 16, 10, 2.0
BLOCK = 1000

_U = np.uint64


def bucket_keys(unit: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH) -> np.ndarray:
    """One key per table for each normalized vector.

    At a cosine of 0.98 the distance is 0.2, one projection agrees with a
    probability of 0.92 and at least one of the 16 tables with 0.9999.
    """
    draw = np.random.default_rng(11)
    planes = draw.standard_normal((unit.shape[1], tables * projections))
    cells = np.floor((unit @ planes + draw.uniform(0, width, tables * projections)) / width).astype(np.int64)
    parts = cells.view(_U).reshape(len(unit), tables, projections)
    out = np.zeros(parts.shape[:2], _U)
    for i in range(projections):
        out = mix(out + parts[:, :, i] + _U(i + 1))
    return out


def _keyed(batches):
    at = TaskContext.get().partitionId() << 33
    for batch in batches:
        vectors, labels = batch["embedding"].to_pylist(), batch["label"].to_pylist()
        groups: dict = {}
        digest, keys = [None] * len(vectors), [None] * len(vectors)
        for i, (v, label) in enumerate(zip(vectors, labels)):
            if label is not None and v and None not in v:
                groups.setdefault(len(v), []).append(i)
        for rows in groups.values():
            x = np.array([vectors[i] for i in rows], np.float64)
            size = np.linalg.norm(x, axis=1)
            fine = np.isfinite(size) & (size > 0)
            rows, x, size = np.array(rows)[fine], x[fine], size[fine]
            for i, v, k in zip(rows, x + 0.0, bucket_keys(x / size[:, None]).view(np.int64) if len(x) else []):
                digest[i], keys[i] = md5(v.tobytes()).digest(), k
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(at, at + len(vectors))), batch["vec_id"], batch["label"], batch["embedding"],
             pa.array(digest, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["row", "vec_id", "label", "embedding", "digest", "keys"])
        at += len(vectors)


def _linked(threshold: float):
    """Links inside each sorted cell: how many vectors each one is linked to, and its group within the cell.

    A pair that already met in an earlier table is left to that table, so
    counts add up; no pair leaves the task.
    """
    def run(batches):
        for table in complete_groups(batches, "cell"):
            cell = table["cell"].to_numpy()
            ends = np.append(np.flatnonzero(np.diff(cell)) + 1, len(cell))
            row, copies, turn, block = (table[k].to_numpy() for k in ("row", "copies", "turn", "block"))
            inner = table["inner"].to_numpy()
            out = [[], [], []]
            start = 0
            for end in ends:
                s, start = start, end
                if end - s < 2:
                    continue
                part = table.slice(s, end - s)
                x = np.array(part["embedding"].to_pylist(), np.float64)
                keys = np.array(part["keys"].to_pylist(), np.int64)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                near = np.triu(x @ x.T >= threshold, 1)
                if not inner[s]:
                    near &= block[s:end, None] != block[None, s:end]
                a, b = np.nonzero(near)
                t = turn[s]
                group = np.arange(end - s)
                while len(a):  # smallest reachable row of the cell
                    new = group.copy()
                    np.minimum.at(new, a, group[b])
                    np.minimum.at(new, b, group[a])
                    new = new[new]
                    if (new == group).all():
                        break
                    group = new
                fresh = (keys[a, :t] != keys[b, :t]).all(axis=1) if t else np.ones(len(a), bool)
                count = np.bincount(a[fresh], copies[s:end][b[fresh]], end - s) + np.bincount(b[fresh], copies[s:end][a[fresh]], end - s)
                some = np.flatnonzero((count > 0) | (group != np.arange(end - s)))
                out[0].append(row[s:end][some])
                out[1].append(row[s:end][group[some]])
                out[2].append(count[some].astype(np.int64))
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["row", "head", "links"])
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Links between vectors of equal label: vec_id, n_links, component_id and kept.

    Two vectors are linked at a cosine of ``threshold`` or more, in double
    precision.  Equal vectors are compared once, with their number.  Vectors
    that are null, zero, or hold null or non-finite components, and rows without
    a label, are linked with nothing and kept.  Vectors of different length are
    never linked.  ``component_id`` is the smallest vec_id that links reach.
    """
    prepare(vectors.sparkSession)
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = store(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(
        _keyed, "row long, vec_id long, label long, embedding array<double>, digest binary, keys array<long>"), "vectors")
    same = store(rows.filter("digest is not null").groupBy("label", "digest").agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), F.min("vec_id").alias("first")), "distinct")
    nodes = rows.join(same.select("row", "copies"), "row").select("row", "copies", "label", "embedding", "keys", F.size("embedding").alias("size"))
    keyed = nodes.select("row", "label", "size", F.posexplode("keys").alias("turn", "key")).select(
        "row", "turn", F.xxhash64("label", "size", "turn", "key").alias("bucket"))
    buckets = store(keyed.groupBy("bucket").count().filter("count > 1").select(
        "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "buckets")
    # a bucket of several blocks becomes one cell for each pair of blocks
    cells = keyed.join(buckets, "bucket").withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("row", "turn", "block", (F.col("block") == F.col("other")).alias("inner"),
                         F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    found = cells.join(nodes.select("row", "copies", "embedding", "keys"), "row").repartition(n, "cell").sortWithinPartitions(
        "cell").mapInArrow(_linked(threshold), "row long, head long, links long")
    found = store(found, "links")
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("row").alias("a"), F.col("head").alias("b"))).withColumnRenamed("id", "row")
    classes = same.join(links, "row", "left").join(roots, "row", "left").select(
        "label", "digest", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "row").alias("root"))
    classes = store(classes, "classes")
    heads = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    out = rows.select("vec_id", "label", "digest").join(classes.join(heads, "root").drop("first", "root"), ["label", "digest"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.col("vec_id").eqNullSafe(component).alias("kept"))
