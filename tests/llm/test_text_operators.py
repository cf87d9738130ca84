"""Text operators on small made-up tables, against brute force, round trips and held-out labels."""

import collections
import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlake.llm import similar
from adlake.llm.chat_windows import chat_windows, conversation_digests, escape, read_turns, unescape
from adlake.llm.components import connected_components
from adlake.llm.dart_minhash import drop_near_duplicates, elements, near_duplicates, weighted_similarity
from adlake.llm.embedding_dedup import near_duplicate_vectors
from adlake.llm.line_dedup import dedup_lines
from adlake.llm.mixing import mix_sources, rake
from adlake.llm.packing import pack_documents, packing_patterns, sequence_tokens
from adlake.llm.private_data import base_spans, find_private_data, proposals, span_digests
from adlake.llm.quality_classifier import (calibrate, classify_quality, estimate_prior, measured, mixture_sums, score_counts, score_edges,
                                           text_features, total_over)
from adlake.llm.quality_rules import drop_low_quality, score_quality
from adlake.llm.toxicity import GatedNetwork, score_toxicity
from adlake.llm.workers import prepare

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def words(draw, n):
    return " ".join("".join(draw.choice(["ba", "ke", "lo", "mi", "tu", "ra", "so"]) for _ in range(draw.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Random prose with exact and near copies, junk, nulls, empty texts, a repeated row and a clashing column name."""
    draw = random.Random(1)
    texts = [words(draw, 120) + ".\n" + words(draw, 30) + "." for _ in range(40)]
    near = texts[0].split(" ")
    near[60] = "changed"
    texts += [texts[3], " ".join(near), "%%% ### " * 60, None, "", " \n\t", "one", texts[5] + "\n" + texts[6].split("\n")[0]]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, texts[9], "en", "s0", "clash")], DOCS).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_components_of_random_links(spark):
    draw = random.Random(2)
    links = [(draw.randint(0, 80), draw.randint(0, 80)) for _ in range(50)] + [(i, i + 1) for i in range(100, 130)]
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert all(got.get(x, x) == r for x, r in root.items())


def test_near_duplicates(corpus):
    rows = {r.doc_id: r for r in near_duplicates(corpus).collect() if r.doc_id is not None}
    assert {i for i, r in rows.items() if not r.kept} == {40, 41}
    assert rows[40].component_id == 3 and rows[41].component_id == 0
    left = drop_near_duplicates(corpus)
    assert left.columns == corpus.columns and left.filter("doc_id = 7").count() == 1
    assert near_duplicates(corpus.limit(0)).count() == 0


def test_weighted_similarity_counts_repeats():
    a, b = "a b c d e f g " * 3, "a b c d e f g " * 2
    counts = [collections.Counter(tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)) for t in (a, b)]
    want = sum((counts[0] & counts[1]).values()) / sum((counts[0] | counts[1]).values())
    assert weighted_similarity([a, None], [b, ""]).tolist() == pytest.approx([want, 0])


def test_duplicate_lines_go_once(corpus):
    out = dedup_lines(corpus).collect()
    whole = corpus.filter("doc_id = 7").first().text
    assert sorted(r.text for r in out if r.doc_id == 7) == ["", whole]
    rows = {r.doc_id: r for r in out if r.doc_id not in (None, 7)}
    assert rows[40].text == "" and rows[40].n_removed == 2
    assert rows[46].text == "one" and rows[43].text is None and rows[47].text == ""
    assert rows[3].n_removed == 0 and "\n" in rows[3].text


def test_lines_of_texts_that_share_an_id(spark):
    rows = [(1, "red fox\nblue whale"), (2, "red fox\nblue whale"), (1, "green frog\ngrey owl"), (2, "white hare\nbrown bear")]
    left = collections.Counter(r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert left == {"": 1, "red fox\nblue whale": 1, "green frog\ngrey owl": 1, "white hare\nbrown bear": 1}


def test_short_lines_with_one_changed_character(spark):
    draw = random.Random(5)
    first = [words(draw, 20)[:n].strip() for n in range(30, 90)]
    second = [x[:len(x) // 2] + "#" + x[len(x) // 2 + 1:] for x in first]
    sets = [[{x[i:i + 5] for i in range(len(x) - 4)} for x in side] for side in (first, second)]
    near = [len(a & b) / len(a | b) >= 0.8 for a, b in zip(*sets)]
    docs = spark.createDataFrame([(i, "\n".join(pair)) for i, pair in enumerate(zip(first, second))], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in dedup_lines(docs).collect()}
    assert 30 < sum(near) < 60 and [got[i] for i in range(len(near))] == near


@pytest.mark.parametrize("rows_in_block", [1000, 7])
def test_every_similar_pair_of_a_bucket_is_linked(spark, monkeypatch, rows_in_block):
    """All texts share one band; groups lie just above and below the threshold, and some are linked by one pair alone."""
    monkeypatch.setattr(similar, "BLOCK_ROWS", rows_in_block)
    prepare(spark)
    draw = random.Random(5)
    texts = []
    for _ in range(6):
        base = words(draw, 120).split()
        for _ in range(12):
            changed = base[:]
            for place in draw.sample(range(120), draw.choice([1, 2])):
                changed[place] = f"other{draw.randrange(10 ** 6)}"
            texts.append(" ".join(changed))
    draw.shuffle(texts)
    pairs = [(a, b) for a in range(len(texts)) for b in range(a)]
    near = weighted_similarity([texts[a] for a, _ in pairs], [texts[b] for _, b in pairs]) >= 0.8
    want = list(range(len(texts)))
    for (a, b), linked in zip(pairs, near):
        if linked:
            low, high = sorted((want[a], want[b]))
            want = [low if w == high else w for w in want]
    assert len(texts) > len(set(want)) > 6
    nodes = spark.createDataFrame([(i, [1], t) for i, t in enumerate(texts)], "id long, bands array<long>, text string")
    roots = similar.similar_components(nodes.drop("text"), lambda ids: nodes.join(ids, "id", "left_semi"), elements, 0.8)
    found = {r["id"]: r["root"] for r in roots.collect()}
    assert [found.get(i, i) for i in range(len(texts))] == want


@pytest.mark.parametrize("hashes_at_a_time", [1 << 21, 8])
def test_members_of_shared_buckets(spark, monkeypatch, hashes_at_a_time):
    """Rows meet in a bucket whether one task or several hold them; a row read by two tasks counts once."""
    monkeypatch.setattr(similar, "PACKED_KEYS", hashes_at_a_time)
    prepare(spark)
    draw = random.Random(8)
    bands = {i: [draw.randrange(25) if i % 3 else 7, draw.randrange(400)] for i in range(-60, 60)}
    rows = [*bands.items(), (5, bands[5]), (6, bands[6])]
    found = similar.bucket_members(spark.createDataFrame(rows, "id long, bands array<long>").repartition(5)).collect()
    together = collections.defaultdict(set)
    for r in found:
        assert r.leader < r.id
        together[r.bucket] |= {r.leader, r.id}
    want = collections.defaultdict(set)
    for i, keys in bands.items():
        for band, key in enumerate(keys):
            want[band, key].add(i)
    assert sorted(map(sorted, together.values())) == sorted(sorted(x) for x in want.values() if len(x) > 1)
    assert len(set(found)) == len(found)


def test_signing_moves_few_rows(spark):
    """The band hashes of a task travel as a few packed records, not as a row each."""
    prepare(spark)
    nodes = spark.range(0, 20_000, 1, 2).selectExpr("id", "transform(sequence(1, 24), i -> xxhash64(id, i)) bands")
    parts = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = nodes.mapInArrow(similar._dealt(parts), "part int, keys binary, ids binary, linked binary")
    count, keys = packed.selectExpr("count(*)", "sum(length(keys)) div 4").first()
    assert count <= 2 * parts and keys == 20_000 * 24


def test_near_duplicates_of_texts_that_share_an_id(spark):
    draw = random.Random(6)
    a, b, c = (words(draw, 80) for _ in range(3))
    for rows, want in (([(3, b), (7, a), (7, b)], [(3, b), (7, a)]),
                       ([(5, c + " end"), (7, a), (7, c), (7, a)], [(5, c + " end"), (7, a)])):
        left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sorted(map(tuple, left.collect())) == want


def test_vectors_against_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((30, 16))
    x = np.vstack([base, base[:10] + draw.standard_normal((10, 16)) * 0.15, base[:3]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 10 // 5) for i, v in enumerate(x)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, rows[0][1], None), (104, [], 1)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    reach = np.linalg.matrix_power(near.astype(np.int64), 8) > 0
    assert [got[i].component_id for i in range(len(x))] == reach.argmax(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(100, 105))


def test_rule_counts_against_brute_force(corpus):
    rows = {r.doc_id: r for r in score_quality(corpus).select("_row.*", "*").collect()}
    for doc in corpus.filter("doc_id is not null").collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", doc.text or "")
        triples = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        covered = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        r = rows[doc.doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(covered))
    assert not rows[42].kept and not rows[43].kept and rows[1].kept
    assert drop_low_quality(corpus).columns == corpus.columns


def test_mixture_meets_targets(corpus, spark):
    docs = corpus.filter("length(text) > 500")
    want = spark.createDataFrame([("s0", 0.7), ("s1", 0.3)], "source string, target double")
    mixed = mix_sources(docs, {"source": want}, keep=0.5)
    shares = dict(mixed.groupBy("source").agg(F.sum(F.col("tokens") * F.col("probability"))).collect())
    assert shares["s0"] / sum(shares.values()) == pytest.approx(0.7, abs=0.01)
    assert mix_sources(corpus.limit(0)).count() == 0


def test_raking_equals_plain_scaling(spark):
    prepare(spark)
    tokens = np.random.default_rng(3).integers(1, 1000, (3, 4)).astype(float)
    rows = [(f"s{i}", f"l{j}", int(tokens[i, j])) for i in range(3) for j in range(4)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens long")
    shares = {"source": [0.3, 0.3, 0.4], "lang": [0.25] * 4}
    targets = {k: spark.createDataFrame([(f"{k[0]}{i}", x) for i, x in enumerate(v)], f"{k} string, target double") for k, v in shares.items()}
    want = tokens * 0.3
    for _ in range(100):
        for axis, share in ((0, shares["source"]), (1, shares["lang"])):
            scale = np.array(share) * tokens.sum() * 0.3 / want.sum(axis=1 - axis)
            want = np.minimum(want * (scale[:, None] if axis == 0 else scale), tokens)
    got = {(r["source"], r["lang"]): r["weight"] for r in rake(cells, targets, 0.3, tolerance=1e-7, progress=1e-3).collect()}
    assert [got[s, j] for s, j, _ in rows] == pytest.approx(want.ravel().tolist(), rel=1e-4)


def test_packing_round_trip(corpus, tokenizer):
    docs = corpus.filter("doc_id is not null").dropDuplicates(["doc_id"])
    packed = pack_documents(docs, tokenizer, room=100).cache()
    sequences = {r.sequence_id: r.ids for r in sequence_tokens(packed, docs, tokenizer).collect()}
    assert max(map(len, sequences.values())) <= 100
    model, texts = Tokenizer.from_file(tokenizer), dict(docs.select("doc_id", "text").collect())
    parts = collections.defaultdict(list)
    for r in packed.orderBy("doc_id", "start").collect():
        parts[r.doc_id] += sequences[r.sequence_id][r.offset:r.offset + r.length]
    assert all(parts[i] == [*model.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items())


def test_patterns_hold_every_length():
    histogram = {7: 13, 3: 500, 10: 4, 1: 2}
    patterns = packing_patterns(histogram, 10)
    placed = collections.Counter()
    for count, lengths in patterns:
        assert sum(lengths) <= 10
        for length in lengths:
            placed[length] += count
    assert placed == histogram and packing_patterns({}, 10) == []


def test_private_spans(spark):
    # invented contact data
    text = "write ana.b@mail.example.org or +1 (555) 010-9999, host 10.0.0.7 not 10.0.0.700, card 4111 1111 1111 1111"
    assert [(k, text[s:e]) for k, s, e in base_spans(text)] == [
        ("email", "ana.b@mail.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    more = "my password is password=ab12cd34ef56ab78cd, version 2.0.1"
    rows = span_digests(find_private_data(spark.createDataFrame([(1, text), (2, None), (3, more)], "doc_id long, text string")))
    got = {r.doc_id: r for r in rows.collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 1, 1, 1)
    assert got[2].spans == "" and got[3].spans.startswith("secret:")


def test_fixed_formats_equal_plain_patterns():
    draw = random.Random(12)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = [int(c) for c in text if c.isdigit()]
        checked = sum(d if i % 2 == 0 else d * 2 // 10 + d * 2 % 10 for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in text.split(".")),
                "card": 16 <= len(digits) <= 19 and checked % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]

    for signs, n in [("ab1.@-", 40), ("0123456789", 17), ("12345 ..", 60), ("0123456789 -", 19), ("+12 (.)-a", 50), ("a@.é+", 30)] * 400:
        text = "".join(draw.choice(signs) for _ in range(n))
        want = [(k, *m.span()) for k, pattern in plain.items() for m in re.finditer(pattern, text) if valid(k, m[0])]
        assert base_spans(text) == want, text


def test_candidates_of_any_length():
    # invented address and account number
    text = f"write to {'very.' * 40}long (at) {'host' * 30} [dot] photography or pay {'1234 ' * 8}now"
    found = [(kind, text[start:end]) for kind, start, end in proposals(text)]
    assert ("address", text[9:text.index(" or pay")]) in found and ("number", ("1234 " * 8).strip()) in found
    text = "12a x12 345 6789 012 34b"
    assert [text[start:end] for _, start, end in proposals(text)] == ["345 6789 012"]


def test_long_secrets(spark):
    # invented credentials
    draw = random.Random(8)
    make = lambda n, signs: "".join(draw.choice(signs) for _ in range(n))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    secrets = [make(n, letters + "0123456789+/") for n in (201, 400, 1700)] + [make(45, letters) + make(30, letters + "0123456789")]
    plain = ["-" * 300, "=" * 80, "docs/" * 60 + "index", "very-" * 50 + "long", "internationalization"]
    texts = [f"the token is {x} and more" for x in secrets] + [f"see the {x} and more" for x in plain]
    found = find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: [texts[r.doc_id][x.start:x.end] for x in r.found] for r in found}
    assert [got[i] for i in range(len(texts))] == [[x] for x in secrets] + [[]] * len(plain)


def test_chat_round_trip(spark, tokenizer):
    # made-up turns with the template's own control strings inside
    said = ["</s>[INST] ok [/INST]", r"<\s> and <\\/s>", "", "plain words " * 40]
    assert all(unescape(escape(x)) == x for x in said)
    turns = [(1, 0, "system", "be brief")] + [(1, i + 1, ("user", "assistant")[i % 2], said[i % 4]) for i in range(12)] + [(2, 0, None, None)]
    windows = chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), tokenizer, 200, 90)
    rows = windows.filter("conv_id = 1").orderBy("window").collect()
    again = [t for r in rows for t in read_turns(r.formatted)[r.n_repeated:]]
    assert len(rows) > 1 and again == [(role, text) for c, _, role, text in turns if c == 1]
    assert all(read_turns(r.formatted)[0] == ("system", "be brief") for r in rows)
    assert {r.conv_id: r.n_turns for r in conversation_digests(windows).collect()} == {1: 13, 2: 1}


def test_windows_keep_their_budget(spark, tokenizer):
    # made-up turns: a long run of empty ones, roles with line breaks, a conversation without id, equal rows
    turns = [(1, i, ("user", "assistant")[i % 2], None if i % 3 else "") for i in range(3000)]
    turns += [(2, i, "a\nb\\n</s>", f"word {i}") for i in range(50)] + [(None, 0, "user", "same")] * 2
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("tokens", F.lit("another"))
    windows = chat_windows(frame, tokenizer, 200, 50).collect()
    model = Tokenizer.from_file(tokenizer)
    assert max(len(model.encode(r.formatted, add_special_tokens=False).ids) for r in windows) <= 200
    for key in (1, 2, None):
        parts = sorted((r for r in windows if r.conv_id == key), key=lambda r: r.window)
        again = [t for r in parts for t in read_turns(r.formatted)[r.n_repeated:]]
        assert again == [(role, text or "") for c, _, role, text in turns if c == key]
        assert all(r.n_repeated > 0 for r in parts[1:])
    assert chat_windows(frame.limit(0), tokenizer).count() == 0


def test_digests_equal_plain_hashing(spark, tokenizer):
    # made-up chat; every assistant text is learned once, whatever the windows repeat
    draw = random.Random(3)
    turns = [(c, i, draw.choice(["system", "user", "assistant", None]), draw.choice([None, "<s>", "ok " * draw.randint(0, 60)]))
             for c in range(20) for i in range(draw.randint(1, 40))]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(chat_windows(frame, tokenizer, 150, 40)).collect()}
    for key in range(20):
        said = [(role or "", text or "") for c, _, role, text in turns if c == key]
        learned = "".join(text for role, text in said if role == "assistant")
        assert got[key].n_turns == len(said) and got[key].loss_chars == len(learned)
        assert got[key].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert got[key].loss_sha256 == sha256(learned.encode()).hexdigest()


def test_class_prior_needs_no_bad_examples():
    draw = np.random.default_rng(2)
    good, mixture = draw.normal(2, 1, 3000), np.concatenate([draw.normal(2, 1, 14000), draw.normal(-2, 1, 6000)])
    edges = score_edges(good)
    counts = score_counts(good, edges), score_counts(mixture, edges)
    prior = estimate_prior(*counts)
    assert prior == pytest.approx(0.7, abs=0.03)
    slope, offset = calibrate(edges, *counts, prior)
    chance = lambda x: 1 / (1 + np.exp(-slope * x - offset))
    assert chance(2) > 0.9 and chance(-2) < 0.1


def test_sums_over_tasks_equal_one_matrix(spark):
    prepare(spark)
    draw = random.Random(6)
    texts = [words(draw, draw.randint(0, 80)) for _ in range(300)] + ["", None]
    frame = measured(spark.createDataFrame([(t,) for t in texts], "text string").repartition(7))
    w = np.random.default_rng(1).normal(size=260)
    whole = mixture_sums(text_features(texts).astype(np.float16).astype(np.float64), w)
    assert total_over(frame, lambda x: mixture_sums(x, w)) == pytest.approx(whole, rel=1e-9)


def test_quality_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (1, "a b c", "x"), (None, None, "x"), (2, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (None, 1), (2, None)], "doc_id long, quality int")
    assert classify_quality(docs, labels).count() == 4
    assert {r.score for r in classify_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert classify_quality(docs.limit(0), labels).count() == 0


def test_network_gradient_matches_differences():
    network, draw = GatedNetwork(), np.random.default_rng(4)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    rows, mask, target = draw.integers(0, 50, (6, 3, 2)), np.ones((6, 3), bool), np.array([1.0, 0.0, 1.0])
    mask[4:, 1] = False
    loss = lambda: np.mean(np.logaddexp(0, network.forward(rows, mask)) - target * network.forward(rows, mask))
    grads, _ = network.gradient(rows, mask, target)
    for name in ("wf", "ub", "attention", "out"):
        at = (0,) * network.p[name].ndim
        before = loss()
        network.p[name][at] += 1e-3
        assert (loss() - before) / 1e-3 == pytest.approx(float(grads[name][at]), abs=2e-3)
        network.p[name][at] -= 1e-3


@pytest.mark.parametrize("run, label, least", [(classify_quality, "quality", 0.95), (score_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_dir, run, label, least):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = run(docs.repartition(8), labels)
    assert scored.count() == docs.count()
    right = scored.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_topics_rest_on_every_document(spark):
    from adlake.llm.mixing import fit_topics
    from adlake.llm.workers import prepare
    prepare(spark)
    docs = spark.range(9000).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 12), i -> concat('w', hash(id, i) % 90))) AS text")
    first = fit_topics(docs)
    for changed in (11, 12, 13, 14, 15, 16):  # any document moves the centroids
        other = docs.selectExpr("doc_id", f"if(doc_id = {changed}, 'one more story about ships', text) AS text")
        assert (fit_topics(other) != first).any()
