"""Packing of tokenized documents into fixed-length training sequences.

Shortest-pack-first over the histogram of lengths: the lengths are placed
longest first, each into the emptiest packs, by moving counts between packing
patterns.  The histogram has at most ``SEQUENCE_TOKENS`` entries whatever the
corpus size, so the driver plans patterns and never sees a document.  Documents
then find their place by their rank among the pieces of equal length.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from adlake.llm.hashing import slices
from adlake.llm.workers import prepare, store

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
RANKED_TOGETHER = 100_000
CACHED_WORDS = 1_000_000

_encoders: dict = {}
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Token ids of texts whose tokenizer never joins across white space.

    Every distinct word is tokenized once and its ids are kept as bytes.  The
    cache is emptied when it is full, which changes the speed only.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_file(path), {}

    def _ids(self, texts: list) -> list:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list) -> list:
        """Little-endian 32-bit ids of each text; an empty or null text has none."""
        words = [text.split() if text else [] for text in texts]
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        new = list({w for ws in words for w in ws if w not in known})
        known.update(zip(new, self._ids(new)))
        out = [b"".join(map(known.__getitem__, ws)) for ws in words]
        for i, text in enumerate(texts):
            # characters that str.split() takes for white space and the tokenizer doesn't
            if text and _SEPARATORS.search(text):
                out[i] = self._ids([text])[0]
        return out


def encoder(path: str) -> WordEncoder:
    """The process-wide encoder of a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, tokenizer: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize each document, end it with the end token, and cut it into pieces of at most ``longest`` tokens.

    Returns doc_id, start, length, ids_crc32 and doc_tokens for every piece.  A
    null or empty text has the end token alone.
    """
    def run(batches):
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            texts = batch["text"].to_pylist()
            for s, e in slices(texts):
                row, start, length, crc, total = [], [], [], [], []
                for i, ids in enumerate(encoder(tokenizer).encode(texts[s:e]), s):
                    ids += end
                    n = len(ids) // 4
                    for at in range(0, n, longest):
                        part = ids[4 * at:4 * (at + longest)]
                        row.append(i)
                        start.append(at)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
                        total.append(n)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row, pa.int64())), *(
                    pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def packing_patterns(histogram: dict[int, int], room: int = SEQUENCE_TOKENS) -> list[tuple[int, tuple]]:
    """(number of packs, lengths in a pack) for a histogram of lengths from 1 to ``room``."""
    packs: dict[int, list] = defaultdict(list)
    total = sum(n * length for length, n in histogram.items())
    used_lengths = []

    def add(used: int, count: int, lengths: tuple) -> None:
        if not packs[used]:
            heapq.heappush(used_lengths, used)
        packs[used].append((count, lengths))

    if total:
        add(0, -(-total // room), ())
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not used_lengths or used_lengths[0] + length > room:
                add(0, -(-left // (room // length)), ())
            used = used_lengths[0]
            count, lengths = packs[used].pop()
            if not packs[used]:
                heapq.heappop(used_lengths)
            taken = min(left, count)
            if count > taken:
                add(used, count - taken, lengths)
            add(used + length, taken, (*lengths, length))
            left -= taken
    return [(count, lengths) for group in packs.values() for count, lengths in group if lengths]


def slot_table(patterns: list[tuple[int, tuple]]) -> dict[str, np.ndarray]:
    """For each length and pattern, which ranks of that length it takes and where they go.

    Sorted by (length, first rank).  ``each`` pieces of the length follow one
    another in a sequence from ``offset`` on.
    """
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            rows.append((length, taken[length], sequence, each, offset))
            taken[length] += count * each
            offset += each * length
        sequence += count
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "each", "offset"), columns))


def ranked(pieces: DataFrame, most: int) -> DataFrame:
    """Adds ``rank``: 0, 1, 2, ... among the pieces of equal length; ``most`` is the largest number of them.

    Each length is dealt over chunks of about ``RANKED_TOGETHER`` pieces, ranked
    apart, and the chunks' sizes are added up, so a common length needs no task
    of its own.
    """
    chunks = -(-most // RANKED_TOGETHER) if most else 1
    dealt = pieces.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(chunks)))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "chunk").count().select(
        "length", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "chunk").orderBy("doc_id", "start", "ids_crc32"))
    return dealt.withColumn("within", within).join(sizes, ["length", "chunk"]).withColumn(
        "rank", F.col("before") + F.col("within") - 1).drop("chunk", "before", "within")


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to stored pieces, so that every sequence holds at most ``room`` tokens."""
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = slot_table(packing_patterns(histogram, room))
    columns = [*pieces.columns, "sequence_id", "offset"]

    def place(batches):
        key = slots["length"] << 40 | slots["rank"]
        for batch in batches:
            length, rank = (batch[k].to_numpy() for k in ("length", "rank"))
            at = np.searchsorted(key, length << 40 | rank, side="right") - 1
            turn = rank - slots["rank"][at]
            sequence = slots["sequence"][at] + turn // np.maximum(slots["each"][at], 1)
            offset = slots["offset"][at] + turn % np.maximum(slots["each"][at], 1) * length
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns[:-2]), pa.array(sequence), pa.array(offset)], columns)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked(pieces, max(histogram.values(), default=0)).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place of every token of every document in the training sequences.

    Returns one row per piece: doc_id, start (tokens of its document before
    it), length, ids_crc32, doc_tokens, sequence_id and offset.  Documents
    longer than ``room`` are cut into full sequences and a rest; repeated rows
    are packed once each.
    """
    prepare(docs.sparkSession)
    return pack(store(token_pieces(docs, tokenizer, room), "pieces"), room)


def sequence_tokens(packed: DataFrame, docs: DataFrame, tokenizer: str) -> DataFrame:
    """(sequence_id, ids): the token ids of every sequence, for documents with unique ids.

    Each document is tokenized again where it lies; only its tokens travel, and
    a group is one sequence of bounded length.
    """
    places = packed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("places"))

    def cut(batches):
        for batch in batches:
            texts, places = batch["text"].to_pylist(), batch["places"].to_pylist()
            for s, e in slices(texts):
                sequence, offset, ids = [], [], []
                for code, parts in zip(encoder(tokenizer).encode(texts[s:e]), places[s:e]):
                    tokens = np.append(np.frombuffer(code, "<u4"), END_OF_DOCUMENT).astype(np.int32)
                    for p in parts:
                        sequence.append(p["sequence_id"])
                        offset.append(p["offset"])
                        ids.append(tokens[p["start"]:p["start"] + p["length"]])
                yield pa.RecordBatch.from_arrays([pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
                                                  pa.array(ids, pa.list_(pa.int32()))], ["sequence_id", "offset", "ids"])

    parts = docs.select("doc_id", "text").join(places, "doc_id").mapInArrow(cut, "sequence_id long, offset long, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda x: x["ids"])).alias("ids"))
