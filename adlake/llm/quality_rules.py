"""Quality of documents by weak supervision over simple text rules.

Every rule votes good, bad, or abstains.  Expectation-maximization estimates
how accurate each rule is from how the votes agree, without labels, and a
document is kept when its posterior probability of being good is high enough.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, functions as F

from adlake.llm.workers import prepare, store

SPACE = "[\\x20\\x09-\\x0D]+"
KEEP_ABOVE = 0.5
CAPITALS = string.ascii_uppercase + "".join(c for c in map(chr, range(0xC0, 0xDF)) if c.isupper())

# Each rule: name, the measure it reads, and the bounds of its votes.  At or
# below the first bound it votes good, at or above the second it votes bad,
# between them it abstains.
RULES = (
    ("symbols", "n_symbols / n_words", 0.05, 0.3),
    ("punctuation", "n_punctuation / n_words", 0.25, 0.4),
    ("repeated_words", "n_repeat_words / n_words", 0.2, 0.5),
    ("repeated_lines", "n_dup_lines / n_lines", 0.1, 0.3),
    ("capitals", "n_capitals / word_chars", 0.1, 0.4),
    ("exclamation", "n_exclamations / n_words", 0.02, 0.2),
    ("word_length", "abs(word_chars / n_words - 6.5)", 3.0, 5.5),
)


def measures(text: Column) -> dict[str, Column]:
    """Counts over the whole text; a null text has no words.

    A word of a repeated three-word window is found by sorting the hashes of
    all windows of the text and looking at neighbours, in one pass per text.
    """
    text = F.coalesce(text, F.lit(""))

    def count(characters: str) -> Column:
        listed = "".join("\\" + c if c in "\\[]^-&" else c for c in characters)
        return (F.length(text) - F.length(F.regexp_replace(text, f"[{listed}]+", ""))).cast("long")

    return {
        "_words": F.array_remove(F.split(text, SPACE), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": count("#*$%&|<>"),
        "n_punctuation": count(string.punctuation),
        "n_capitals": count(CAPITALS),
        "n_exclamations": count("!"),
    }


def _repeated(words: str) -> str:
    """SQL for the number of words inside three-word windows that occur more than once."""
    windows = (f"transform(slice({words}, 1, greatest(size({words}) - 2, 0)), "
               f"(w, i) -> struct(xxhash64(w, {words}[i + 1], {words}[i + 2]) as h, i as i))")
    places = ("transform(filter(s, (x, i) -> (i > 0 and s[i - 1].h = x.h) or (i + 1 < size(s) and s[i + 1].h = x.h)), x -> x.i)")
    covered = ("size(array_distinct(concat(p, transform(p, x -> x + 1), transform(p, x -> x + 2))))")
    sort = f"sort_array({windows})"
    # a one-element array binds an intermediate value to a name
    return f"transform(transform(array({sort}), s -> {places}), p -> {covered})[0]"


def measured(docs: DataFrame) -> DataFrame:
    """The documents with the counts that the rules read; clashing columns are replaced."""
    out = docs.withColumns(measures(F.col("text")))
    return out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr(_repeated("_words")).cast("long"),
    }).drop("_words", "_lines")


def vote(measure: str, good: float, bad: float) -> Column:
    """1 for good, -1 for bad, 0 to abstain; a text without words gets bad votes."""
    value = F.expr(f"try_divide({measure.split(' / ')[0]}, {measure.split(' / ')[1]})" if measure.count(" / ") == 1 and "abs" not in measure
                   else measure.replace("word_chars / n_words", "try_divide(word_chars, n_words)"))
    return F.when(value.isNull() | (value >= bad), -1).when(value <= good, 1).otherwise(0)


def fit_rules(patterns: list[tuple[tuple, int]], rounds: int = 200) -> tuple[float, list[dict]]:
    """Share of good documents and, for each rule, the log-odds that each of its votes adds.

    ``patterns`` counts the documents of each combination of votes.  Their
    number is bounded by the rules, not by the corpus.  Each rule looks for a
    fault of its own, so most rules vote good on a text with one fault: the
    start takes a text with any bad vote for bad with a probability of 0.8.
    Every estimate is smoothed by one document.
    """
    rules = len(patterns[0][0]) if patterns else len(RULES)
    total = sum(n for _, n in patterns)
    good = [0.2 if -1 in v else 0.8 for v, _ in patterns]
    prior, table = 0.5, []
    for _ in range(rounds if total else 0):
        weight = sum(g * n for g, (_, n) in zip(good, patterns))
        prior = (weight + 1) / (total + 2)
        table = []
        for r in range(rules):
            seen = {v: [1.0, 1.0] for v in (-1, 0, 1)}
            for g, (votes, n) in zip(good, patterns):
                seen[votes[r]][0] += g * n
                seen[votes[r]][1] += (1 - g) * n
            table.append({v: math.log(a / (weight + 3)) - math.log(b / (total - weight + 3)) for v, (a, b) in seen.items()})
            table[-1][0] = 0.0  # an abstention says nothing
            # a vote never counts against its own meaning
            table[-1][1], table[-1][-1] = max(table[-1][1], 0.0), min(table[-1][-1], 0.0)
        odds = [math.log(prior / (1 - prior)) + sum(t[x] for t, x in zip(table, v)) for v, _ in patterns]
        new = [1 / (1 + math.exp(-max(min(o, 500), -500))) for o in odds]
        done = max(abs(a - b) for a, b in zip(new, good)) < 1e-9
        good = new
        if done:
            break
    return prior, table or [{-1: 0.0, 0: 0.0, 1: 0.0}] * rules


def score_quality(docs: DataFrame, carry: tuple = ("doc_id",), keep_above: float = KEEP_ABOVE) -> DataFrame:
    """The columns ``carry`` of every document with its counts, base_failed, quality and kept.

    ``quality`` is the posterior probability of a good text.  ``base_failed``
    marks texts under 50 words or with more than half of their words in repeated
    three-word windows; they are never kept, nor are null and empty texts.
    Repeated rows get equal results.  The texts are measured once: the rows wait
    in the shared folder while the rules' accuracies are estimated.
    """
    prepare(docs.sparkSession)
    counted = measured(docs.select("text", F.struct(*(F.col(f"`{c}`") for c in carry)).alias("_row")))
    votes = F.struct(*(vote(measure, good, bad).alias(name) for name, measure, good, bad in RULES))
    rows = store(counted.drop("text").withColumn("votes", votes), "measures")
    patterns = [(tuple(r["votes"]), r["count"]) for r in rows.groupBy("votes").count().collect()]
    prior, table = fit_rules(patterns)
    odds = F.lit(math.log(prior / (1 - prior)))
    for (name, *_), weights in zip(RULES, table):
        said = F.col(f"votes.{name}")
        odds = odds + F.when(said == 1, weights[1]).when(said == -1, weights[-1]).otherwise(0.0)
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    quality = 1 / (1 + F.exp(-odds))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select("_row", *counts, failed.alias("base_failed"), quality.alias("quality"),
                       (~failed & (quality >= keep_above)).alias("kept"))


def drop_low_quality(docs: DataFrame, keep_above: float = KEEP_ABOVE) -> DataFrame:
    """The documents that the rules keep, with their own columns alone."""
    return score_quality(docs, tuple(docs.columns), keep_above).filter("kept").select("_row.*")
