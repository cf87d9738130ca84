"""The prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns.  Conversations become rows of turn
ids, range-sharded by those rows, so that a node's members lie next to each
other.  In each shard the rows are sorted as matrices padded to equal length;
where a column or one before it changes, a node starts, and grouped reductions
over the starts aggregate every depth.

A node whose members lie in several shards is aggregated in each of them.  To
count every node and leaf once, a shard also sees the last row of the shard
before it and the first row of the one after.  Such boundary nodes, at most two
for each shard and depth, are then added up.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from adlake.llm.workers import prepare, store

TURNS_PER_SHARD = 500_000
SORTED_COLUMNS = 16
WORDS = r"[^\x20\x09-\x0D]+"
_NO_ONE = np.iinfo(np.int64).max
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTS = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, node string, parent string, shard int"


def conversation_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, path): each conversation's turns in order, as two hashes and a word count each.

    Only these travel, never the texts.  Null roles and texts count as empty,
    turns without a number come first, equal numbers go by hash.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    first, second = (F.shiftrightunsigned(F.xxhash64(F.lit(i), role, text), 1) for i in (1, 2))  # never negative, for the padding
    turn = F.struct("turn", first.alias("a"), second.alias("b"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    path = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["words"].alias("words")))
    return rows.groupBy("conv_id").agg(path.alias("path"))


def sorted_rows(offsets: np.ndarray, length: np.ndarray, ids: tuple, order: np.ndarray) -> np.ndarray:
    """Sort rows of turn ids, shorter ones first; equal rows keep their order.

    A padded matrix holds ``SORTED_COLUMNS`` columns at a time, and only the
    rows that are still equal go on to the next ones, so one very long
    conversation does not widen the others.
    """
    order, places, group, depth = order.copy(), np.arange(len(order)), np.zeros(len(order), np.int64), 0
    while len(places):
        rows = order[places]
        at = depth + np.arange(SORTED_COLUMNS)[:, None]
        inside = at < length[rows]
        at = np.where(inside, offsets[rows] + at, 0)
        columns = [np.where(inside, x[at], -1) if len(x) else np.full(at.shape, -1) for x in ids]
        keys = [c[k] for k in reversed(range(SORTED_COLUMNS)) for c in reversed(columns)]  # the last one counts most
        new = np.lexsort((*keys, group))
        order[places] = rows[new]
        changed = np.ones(len(places), bool)
        changed[1:] = (group[new][1:] != group[new][:-1]) | np.any([k[new][1:] != k[new][:-1] for k in keys], axis=0)
        depth += SORTED_COLUMNS
        group = np.cumsum(changed)
        open_rows = (np.bincount(group)[group] > 1) & (length[rows[new]] > depth)
        places, group = places[open_rows], group[open_rows]
    return order


def _boundary_names(row: int, offsets, length, ids) -> list:
    """Names of all nodes on the path of one row, from the root down."""
    name, out = blake2b(digest_size=16), []
    for d in range(length[row] + 1):
        if d:
            name.update(b"".join(int(x[offsets[row] + d - 1]).to_bytes(8, "little") for x in ids))
        out.append(name.hexdigest())
    return out


def shard_nodes(table: pa.Table) -> pa.Table:
    """Nodes of one shard (conv_id, path, side, shard); ``side`` is -1 and 1 for the neighbours' rows, which are not members."""
    path = table["path"].combine_chunks()
    flat = path.flatten()
    ids = tuple(flat.field(c).to_numpy(zero_copy_only=False) for c in ("a", "b"))
    words = flat.field("words").to_numpy(zero_copy_only=False)
    length = path.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(length)[:-1]]).astype(np.int64)
    side, conv = table["side"].to_numpy(), table["conv_id"].to_numpy()
    order = sorted_rows(offsets, length, ids, np.lexsort((conv, side)))
    offsets, length, side, conv = offsets[order], length[order], side[order], conv[order]
    real = side == 0
    names = {end: _boundary_names(end, offsets, length, ids) for end in {0, len(side) - 1} if not real[end]}

    rows = np.arange(len(side))
    node, starts = np.zeros(len(side), np.int64), np.array([0])
    levels, depth = [], 0
    while len(rows):
        stops = np.append(starts[1:], len(rows)) - 1
        first, last = rows[starts], rows[stops]
        ended = (length[rows] == depth) & real[rows]
        own = words[offsets[first] + depth - 1] if depth else np.zeros(len(first), np.int64)
        count = np.add.reduceat(real[rows].astype(np.int64), starts)
        level = {"conv_id": np.minimum.reduceat(np.where(real[rows], conv[rows], _NO_ONE), starts), "n_convs": count, "new": real[first],
                 "n_children": np.zeros(len(first), np.int64), "n_leaves": ((length[last] == depth) & real[last]).astype(np.int64),
                 "saved_tokens": (count - real[first]) * own, "up": node[first]}
        ends = np.add.reduceat(ended.astype(np.int64), starts)
        begin = starts + np.add.reduceat((~real[rows] & (side[rows] < 0)).astype(np.int64), starts)  # members that end here come first
        level["ends"] = [",".join(map(str, conv[rows[b:b + n]].tolist())) if n else "" for b, n in zip(begin, ends)]
        level["names"] = {int(k): names[end][depth] for end in names if length[end] >= depth for k in [np.searchsorted(starts, np.searchsorted(rows, end), "right") - 1]}
        levels.append(level)
        node[rows] = np.repeat(np.arange(len(starts)), stops - starts + 1)
        rows = rows[length[rows] > depth]
        if len(rows):
            changed = np.ones(len(rows), bool)
            changed[1:] = node[rows][1:] != node[rows][:-1]
            for x in ids:
                column = x[offsets[rows] + depth]
                changed[1:] |= column[1:] != column[:-1]
            starts = np.flatnonzero(changed)
        depth += 1

    for child, parent in zip(levels[:0:-1], levels[-2::-1]):
        np.add.at(parent["n_children"], child["up"], child["new"])
        for c in ("n_leaves", "saved_tokens"):
            np.add.at(parent[c], child["up"], child[c])
    shard, tables = table["shard"][0].as_py(), []
    for depth, level in enumerate(levels):
        above = levels[depth - 1] if depth else None
        boundary = [level["names"].get(k) for k in range(len(level["conv_id"]))]
        up = level["up"].tolist()
        parent_name = [above["names"].get(u) for u in up] if depth else [None] * len(up)
        parent_conv = [None if p else c for p, c in zip(parent_name, above["conv_id"][level["up"]].tolist())] if depth else [None]
        ends = [text if name else sha256(text.encode()).hexdigest() for text, name in zip(level["ends"], boundary)]
        tables.append(pa.table({"depth": np.full(len(up), depth), "conv_id": level["conv_id"], "parent_conv_id": pa.array(parent_conv, pa.int64()),
                                **{c: level[c] for c in _SUMS}, "ends": ends, "node": pa.array(boundary, pa.string()),
                                "parent": pa.array(parent_name, pa.string()), "shard": pa.array([shard] * len(up), pa.int32())}).filter(pa.array(level["n_convs"] > 0)))
    return pa.concat_tables(tables)


def _add_up(parts: DataFrame) -> DataFrame:
    """One row per boundary node from its shards' rows; the ending conversations are hashed as they stream by, in order."""
    def run(batches):
        at, done = None, []

        def close():
            done.append({**at, "ends": at["ends"].hexdigest()})

        for batch in batches:
            for row in batch.to_pylist():
                if at is None or row["node"] != at["node"]:
                    if at is not None:
                        close()
                    at = {**row, "ends": sha256(row["ends"].encode()), "any": bool(row["ends"])}
                    continue
                at["conv_id"] = min(at["conv_id"], row["conv_id"])
                for c in _SUMS:
                    at[c] += row[c]
                if row["ends"]:
                    at["ends"].update(("," if at["any"] else "").encode() + row["ends"].encode())
                    at["any"] = True
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done.clear()
        if at is not None:
            close()
            yield pa.RecordBatch.from_pylist(done, schema)

    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in _PARTS.split(", ")])
    tasks = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(tasks, "node").sortWithinPartitions("node", "shard").mapInArrow(run, _PARTS)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie over ``conversations`` (conv_id, path as ``conversation_turns`` gives it).

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens and ends_sha256.  Saved tokens are the
    words that members after the first need not repeat, over the whole subtree.
    Conversations without turns belong to the root; an empty table has no root.
    """
    spark = prepare(conversations.sparkSession)
    rows = store(conversations.select("conv_id", "path"), "conversations")
    turns, least = rows.agg(F.sum(F.size("path")), F.min("conv_id")).first()
    shards = max((turns or 0) // TURNS_PER_SHARD + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # equal conversations may be many: their ids split them over shards
    rows = store(rows.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "path-shards")
    ends = rows.groupBy("shard").agg(F.min(F.struct("path", "conv_id")).alias("low"), F.max(F.struct("path", "conv_id")).alias("high"))
    shard_order = Window.orderBy("shard")  # one row per shard

    def neighbour(end: Column, side: int) -> DataFrame:
        return ends.select(end.alias("_row"), "shard").filter("_row is not null").select("_row.conv_id", "_row.path", "shard", F.lit(side).alias("side"))

    members = rows.select("conv_id", "path", "shard", F.lit(0).alias("side"))
    members = members.union(neighbour(F.lag("high").over(shard_order), -1)).union(neighbour(F.lead("low").over(shard_order), 1))
    parts = store(members.groupBy("shard").applyInArrow(shard_nodes, _PARTS), "nodes")
    nodes = parts.filter("node is null").unionByName(store(_add_up(parts.filter("node is not null")), "boundary-nodes"))
    boundary = nodes.filter("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent"))
    top = nodes.filter("parent is null or depth = 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(least)).otherwise(F.col("parent_conv_id")))
    deep = nodes.filter("parent is not null and depth > 1").join(boundary, "parent").withColumn("parent_conv_id", F.col("_parent")).select(*nodes.columns)
    return top.unionByName(deep).select("conv_id", "depth", "parent_conv_id", *_SUMS, F.col("ends").alias("ends_sha256"))
