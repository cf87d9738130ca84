"""Lexical search, conversation trie and token counts against plain versions, on rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adlake.llm import conversation_trie, lexical_search
from adlake.llm.conversation_trie import conversation_turns, prefix_trie
from adlake.llm.lexical_search import search_documents
from adlake.llm.token_counts import count_tokens
from adlake.llm.workers import prepare

DOCS = "doc_id long, text string, score string, rank string"


def plain_search(docs, items, top=10):
    def words(text):
        kept = "".join(c.lower() if "A" <= c <= "Z" else c if c.isascii() is False or c.isalnum() else " " for c in text or "")
        return kept.split(" ")
    found = [(i, Counter(w for w in words(t) if w)) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    out = []
    for item, text in items:
        scored = []
        for doc, c in found:
            score = 0
            for w in filter(None, words(text)):
                if c[w]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(bool(d[w]) for _, d in found) + 1)))
                    score += weight * (1000000000 * c[w] // (1000 * c[w] + 8 * (25 + 75 * c.total() * n_docs // total)))
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, r + 1, doc, -s) for r, (s, _, doc) in enumerate(sorted(scored, key=lambda x: x[:2] + (x[2] or 0,))[:top])]
    return sorted(out, key=str)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(4)
    vocabulary = ["W%d" % i for i in range(60)] + ["été", "ÉTÉ", "x1", "中文", "a"]

    def text(n):
        return "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    docs = [(i, text(draw.randrange(1, 40))) for i in range(300)] + [(i, "w1 w2 w3") for i in range(300, 360)]
    docs += [(400, None), (401, ""), (402, "?! ..."), (None, "w1 w2 w3"), (5, "w1 again"), (5, "w1 again"), (403, text(200_000))]
    items = [(i, text(8)) for i in range(12)] + [(20, "w1 W1 w2"), (21, None), (22, "..."), (23, "nowhere"), (None, "w3"), (20, "a")]
    prepare(spark)
    frame = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for chars in (lexical_search.QUERY_CHARS, 60):  # in one block, and in several
        monkeypatch.setattr(lexical_search, "QUERY_CHARS", chars)
        got = sorted((tuple(r) for r in search_documents(frame, asked).collect()), key=str)
        assert got == plain_search(docs, items)
    assert search_documents(frame.limit(0), asked).count() == search_documents(frame, asked.limit(0)).count() == 0


def plain_trie(conversations):
    """Nodes of {conv_id: [(role, text), ...]}, by definition."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def total(node):
        leaves, saved = 0 if children[node] else 1, 0
        if node:
            saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
        for child in children[node]:
            more = total(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *total(n),
                    sha256(",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(n)))).encode()).hexdigest())
                   for n, m in members.items()), key=str)


def test_trie_equals_its_definition(spark, monkeypatch):
    """Openings that many share, copies that fill several shards, one long conversation, null and repeated turns."""
    draw = random.Random(7)
    made = {c: [(draw.choice(["user", "bot"]), draw.choice(["a b", "c", ""])) for _ in range(draw.randrange(1, 7))] for c in range(300)}
    made |= {c: [("user", "hello there"), ("bot", "yes")] for c in range(300, 700)}
    made |= {c: made[300] + [("user", "so")] for c in range(700, 720)} | {800: [("user", f"turn {i}") for i in range(90)], 801: [("user", f"turn {i}") for i in range(70)]}
    rows = [(c, i, role, text or None, "x") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    rows += [(900, None, None, "first", "x"), (900, 3, "bot", None, "x"), (None, 0, "user", "nobody's", "x")]
    made[900] = [("", "first"), ("bot", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(7)
    prepare(spark)
    paths = conversation_turns(turns).union(spark.createDataFrame([(901,)], "conv_id long").select("conv_id", F.array().cast("array<struct<a:long,b:long,words:long>>")))
    made[901] = []
    for per_shard in (conversation_trie.TURNS_PER_SHARD, 60):  # many shards cut through nodes and groups of copies
        monkeypatch.setattr(conversation_trie, "TURNS_PER_SHARD", per_shard)
        assert sorted((tuple(r) for r in prefix_trie(paths).collect()), key=str) == plain_trie(made)
    assert prefix_trie(paths.limit(0)).count() == 0


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(2)
    parts = ["it's", "DON'T", "the", "ΣΑΣ", "İs", "ß", "é", "́", "<|endoftext|>", "<|ENDOFTEXT|>", "\x1c", "\x85", "\xa0", "​", "　", "﻿",
             "12", "²", "中文", "\xad", "</w>", "!?", "😀", "\x00", "Ǆ", "ﬁ"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", "", " "]) for _ in range(9)) for _ in range(2000)]
    texts += ["", " \n", "word " * 300_000, "x" * 5_000, "the " * 2048, "the " * 2049]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(-1, None, 1), (None, "the", 1), (3, texts[3], 1)], "doc_id long, text string, n_tokens int")
    got = count_tokens(frame, path).collect()
    whole = Tokenizer.from_file(path)
    counts = {i: (len(t.encode()), len(whole.encode(t, add_special_tokens=False).ids)) for i, t in enumerate(texts)} | {-1: (0, 0), None: (3, 1)}
    assert len(got) == len(texts) + 3
    assert all((r["n_bytes"], r["n_tokens"]) == counts[r["doc_id"]] and r["over_limit"] == (r["n_tokens"] > 2048) for r in got)
    assert count_tokens(frame.limit(0), path).count() == 0
