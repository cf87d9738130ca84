"""First-arrival deduplication with a time-to-live, keeping every duplicate.

For one key, messages are taken in arrival order with a clock column
(ingestion time).  A message is a duplicate when the latest message accepted
so far with its key has ``clock_of_message < accepted_clock + ttl``;
duplicates never extend the time-to-live, and once it has passed the next
message is accepted again.

Because accepted clocks only grow, and each is at least ``ttl`` after the
previous one, the accepted messages of a key form a chain:

* the first is the key's first arrival;
* the next is the first arrival among messages whose clock is at least the
  previous accepted clock plus ``ttl`` (such messages always arrive after it).

A key that occurs once is accepted without more ado.  Such keys are told apart
by a hash, so only hashes of all keys are shuffled, and whole rows only for the
few keys that repeat.  Most of those need one grouped aggregate: their first
arrival wins and all other copies are duplicates.  Keys with a message at least ``ttl`` past the
first accepted clock take further rounds, each an aggregate over the shrinking
set of remaining candidates.  Every step is a partial and final aggregate or a
key join (split by adaptive skew handling), so a key holding a large share of
all rows is never collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from adlake.session import checkpoint_dir, materialize


def drop_copies(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """``df`` with one row for each id, where rows of one id are copies; only ids are shuffled unless there are some."""
    copied = df.groupBy(*id_cols).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    copied = materialize(copied.select(F.struct(*id_cols).alias("_id")), "copied-ids")
    if copied.isEmpty():
        return df
    keyed = df.withColumn("_id", F.struct(*id_cols))
    once = keyed.join(copied, "_id", "left_semi").dropDuplicates(["_id"])
    return keyed.join(copied, "_id", "left_anti").unionByName(once).drop("_id")


def without_known(rows: DataFrame, known: DataFrame, key_col: str) -> DataFrame:
    """``rows`` whose key ``known`` lacks; keys alone are compared first, so ``rows`` should be cheap to read twice."""
    held = rows.select(key_col).join(known.select(key_col), key_col, "left_semi").distinct()
    held = materialize(held, "known-keys")
    return rows if held.isEmpty() else rows.join(held, key_col, "left_anti").select(*rows.columns)


def repeated_tags(df: DataFrame, key_col: str, known: DataFrame | None = None) -> DataFrame:
    """Hashes (``_tag``) of the keys that several rows of ``df``, or one and a row of ``known``, may share.

    ``known`` has its keys in the first column.  A hash of 32 bits keeps the
    table small; different keys that share one only take the longer way.
    """
    tags = df.select(F.hash(key_col).alias("_tag"), F.lit(1).alias("_own"))
    if known is not None:
        tags = tags.unionByName(known.select(F.hash(known.columns[0]).alias("_tag"), F.lit(0).alias("_own")))
    counts = tags.groupBy("_tag").agg(F.count(F.lit(1)).alias("_n"), F.sum("_own").alias("_rows"))
    return materialize(counts.filter("_n > 1 and _rows > 0").select("_tag"), "repeated-tags")


def later_copies(df: DataFrame, key_col: str, order_cols: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """Ids of the rows whose key an earlier row has, stored."""
    again = df.withColumn("_tag", F.hash(key_col)).join(repeated_tags(df, key_col), "_tag", "left_semi")
    again = again.select(F.col(key_col).alias("_k"), F.struct(*dict.fromkeys([*order_cols, *id_cols])).alias("_at"))
    first = again.groupBy("_k").agg(F.min("_at").alias("_first"))
    later = again.join(first, "_k").filter(F.col("_at") != F.col("_first"))
    return materialize(later.select(*[F.col(f"_at.{c}").alias(c) for c in id_cols]), "later-copies")


def first_within_ttl(df: DataFrame, key_col: str, order_cols: Sequence[str], clock_col: str,
                     ttl_seconds: int, id_cols: Sequence[str], seeds: DataFrame | None = None,
                     out_col: str = "accepted") -> DataFrame:
    """Add boolean ``out_col``: whether each message is accepted for its key.

    ``seeds`` holds ``(key, clock)`` rows already accepted before the first
    message (state of an earlier run); seeds produce no output rows.  ``df``
    should be materialized (it is read several times).
    """
    tags = repeated_tags(df, key_col, seeds)
    tagged = df.withColumn("_tag", F.hash(key_col))
    alone = tagged.join(tags, "_tag", "left_anti").drop("_tag").withColumn(out_col, F.col(key_col).isNotNull())
    again = materialize(tagged.join(tags, "_tag", "left_semi").drop("_tag"), "repeated-keys")
    if seeds is not None:
        seeds = seeds.withColumn("_tag", F.hash(seeds.columns[0])).join(tags, "_tag", "left_semi").drop("_tag")
    return alone.unionByName(_first_of_repeated(again, key_col, order_cols, clock_col, ttl_seconds, id_cols, seeds, out_col))


def _first_of_repeated(df: DataFrame, key_col: str, order_cols: Sequence[str], clock_col: str, ttl_seconds: int,
                       id_cols: Sequence[str], seeds: DataFrame | None, out_col: str) -> DataFrame:
    """``first_within_ttl`` for rows whose keys repeat."""
    ttl_us = F.lit(ttl_seconds * 1_000_000)

    def us(c: str):
        return F.unix_micros(F.col(c))

    ids = [F.col(c) for c in id_cols]
    msgs = df.select(F.col(key_col).alias("_k"),
                     F.struct(F.lit(1).alias("_seedless"), *[F.col(c) for c in order_cols]).alias("_ord"),
                     us(clock_col).alias("_clock"),
                     F.struct(*ids).alias("_id"))
    if seeds is not None:
        seed_rows = (seeds.groupBy(F.col(seeds.columns[0]).alias("_k"))
                     .agg(F.max(F.unix_micros(F.col(seeds.columns[1]))).alias("_clock")))
        null_ord = F.struct(F.lit(0).alias("_seedless"),
                            *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in order_cols])
        null_id = F.struct(*[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in id_cols])
        msgs = msgs.unionByName(seed_rows.select("_k", null_ord.alias("_ord"), "_clock", null_id.alias("_id")))

    first = (msgs.groupBy("_k")
             .agg(F.min(F.struct("_ord", "_clock", "_id")).alias("_f"), F.max("_clock").alias("_max_clock")))
    first = first.select("_k", F.col("_f._id").alias("_first_id"), F.col("_f._clock").alias("_t"),
                         "_max_clock")
    complex_keys = first.filter(F.col("_max_clock") >= F.col("_t") + ttl_us).select("_k", "_t")

    extra: list[DataFrame] = []
    checkpoint_dir(df.sparkSession)
    cands = (msgs.join(complex_keys, "_k")
             .filter(F.col("_clock") >= F.col("_t") + ttl_us))
    # accepted clocks lie at least one time-to-live apart, so the time span bounds the rounds
    cands = materialize(cands.drop("_t"), "ttl-candidates")
    while not cands.isEmpty():
        nxt = materialize(cands.groupBy("_k").agg(F.min(F.struct("_ord", "_clock", "_id")).alias("_f"))
                          .select("_k", F.col("_f._id").alias("_id"), F.col("_f._clock").alias("_t")),
                          "ttl-accepted")
        extra.append(nxt.select("_id"))
        cands = materialize(cands.join(nxt.select("_k", "_t"), "_k")
                            .filter(F.col("_clock") >= F.col("_t") + ttl_us).drop("_t"), "ttl-candidates")

    keyed = df.join(first.select(F.col("_k").alias(key_col), "_first_id"), key_col, "left")
    accepted = F.coalesce(F.struct(*ids) == F.col("_first_id"), F.lit(False))
    keyed = keyed.withColumn(out_col, accepted).drop("_first_id")
    if extra:
        more = extra[0]
        for e in extra[1:]:
            more = more.unionByName(e)
        more = more.select(*[F.col(f"_id.{c}").alias(c) for c in id_cols]).withColumn("_more", F.lit(True))
        keyed = (keyed.join(more, list(id_cols), "left")
                 .withColumn(out_col, F.col(out_col) | F.coalesce(F.col("_more"), F.lit(False)))
                 .drop("_more"))
    return keyed
