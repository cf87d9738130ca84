"""Personal data and credentials in texts: fixed formats, and looser candidates judged by boosted trees.

Emails, IP addresses, payment cards and phone numbers in their usual formats
are always reported.  Broad patterns then propose further spans, which may
overlap; trees over their format and the words before them decide which of them
are private too.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adlake.llm.boosting import BoostedTrees
from adlake.llm.workers import prepare

BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("number", "secret", "address")
PRECISION = 0.95

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match can only start where a run of digits starts, which keeps the search linear
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# possessive repeats, so that a long text is read once, whatever it holds
_NUMBER = re.compile(r"\(?[0-9](?:[\x20()./-]{0,2}[0-9])*+")
_FIRST_GROUP = re.compile(r"\(?[0-9]++[\x20)./-]*+")
_LONG_GROUP = re.compile(r"[0-9]{7,}+")
_DIGITS = frozenset("0123456789")
_SECRET = re.compile(r"[A-Za-z0-9_/+=-]{16,}+")
_ADDRESS = re.compile(r"(?<![\w.-])[\w.-]++\x20?(?:@|[(\[]at[)\]])\x20?[\w-]++\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z]{2,}+(?!\w)")
_PRIVATE_WORDS = re.compile(r"call|phone|tel|fax|mobile|ssn|social|card|account|iban|passport|mail|contact|password|token|secret|key|login|reach", re.I)
_PUBLIC_WORDS = re.compile(r"version|page|isbn|issn|order|year|price|item|model|chapter|section|build|total|commit|doi|figure|table|invoice", re.I)


def _luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return sum(values[0::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed formats, by kind, leftmost first and without overlaps within a kind."""
    out = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            out.append(("email", start, found.end()))
            free = found.end()
        else:
            free = max(free, at)
        at = text.find("@", max(at + 1, free))
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def _numbers(text: str):
    """Spans of 7 digits and more with few signs between; a group of digits that is part of a word is left out."""
    for m in _NUMBER.finditer(text):
        start, end = m.span()
        if end - start < 7:
            continue
        if start and (text[start - 1].isalnum() or text[start - 1] in "_+.-"):
            start = _FIRST_GROUP.match(text, start, end).end()
        if end < len(text) and (text[end].isalnum() or text[end] in "_-"):
            tail = end
            while tail > start and text[tail - 1] in _DIGITS:
                tail -= 1
            while tail > start and text[tail - 1] not in _DIGITS:
                tail -= 1
            end = tail
        digits = sum(map(_DIGITS.__contains__, text[start:end]))
        if digits >= 7:
            yield "number", start, end
        if digits > 18:  # perhaps several numbers in a row
            yield from (("number", *g.span()) for g in _LONG_GROUP.finditer(text, start, end) if g.end() - g.start() < end - start)


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Spans of any length that might be private, from patterns that let through much more than that."""
    return [*_numbers(text), *(("secret", *m.span()) for m in _SECRET.finditer(text)),
            *(("address", *m.span()) for m in _ADDRESS.finditer(text))]


def span_features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span, and what the words before it are about."""
    span, before = text[start:end], text[max(0, start - 30):start]
    digits = [c for c in span if c in "0123456789"]
    letters = sum(map(str.isalpha, span))
    groups = re.findall(r"[0-9]+", span)
    first_digit = re.search(r"[0-9]", span)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    return [MORE_KINDS.index(kind), len(span), len(digits), letters, sum(map(str.isupper, span)), len(groups),
            max(map(len, groups), default=0), min(map(len, groups), default=0), changes, len(set(span)) / max(len(span), 1),
            first_digit.start() if first_digit else len(span), len(set(span)), len(re.findall(r"[/_-]", span)) / max(len(span), 1),
            sum(a.islower() and b.isupper() for a, b in zip(span, span[1:])) / max(len(span), 1),
            "(" in span, "/" in span, "=" in span, 13 <= len(digits) <= 19 and _luhn("".join(digits)),
            bool(re.fullmatch(r"(19|20)?[0-9]{2}[-/. ][0-9]{1,2}[-/. ](19|20)?[0-9]{2}.*", span)),
            bool(_PRIVATE_WORDS.search(before)), bool(_PUBLIC_WORDS.search(before)), bool(_PRIVATE_WORDS.search(span))]


def _long_secret(draw: random.Random) -> str:
    """A random key or token of 32 to 4,000 characters; the first digit may come late."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    signs = draw.choice([letters + "0123456789", letters + "0123456789+/", letters + "0123456789_-", "0123456789abcdef"])
    start = draw.choices(letters, k=draw.choice([0, 0, 20, 50])) if len(signs) > 16 else []
    return "".join(start + draw.choices(signs, k=int(2 ** draw.uniform(5, 12)))) + draw.choice(["", "", "=", "=="])


def _long_plain_run(draw: random.Random) -> str:
    """A rule, a path, a hyphenated name or a long word, of 16 to some hundred characters."""
    if draw.random() < 0.25:
        return draw.choice(["-", "=", "_", "/", "-=", "+-"]) * draw.randint(16, 400)
    if draw.random() < 0.4:
        return "".join(draw.choices("etaoinshrdlcumwfgypbvkjxqz", range(26, 0, -1), k=draw.randint(16, 32)))
    word = lambda: "".join(draw.choice("bcdfglmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))
    parts = [draw.choice([str.lower, str.lower, str.title])(word()) for _ in range(int(2 ** draw.uniform(2, 7)))]
    if draw.random() < 0.4:
        parts[draw.randrange(len(parts))] = str(draw.randint(0, 2030))
    return draw.choice(["-", "_", "/", "/", ""]).join(parts).ljust(16, "a")


def _long_number(draw: random.Random, private: bool) -> str:
    """An account number of 19 to 34 digits, or a row of figures, a fraction or a plain count of any length."""
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    if private:
        whole = digits(draw.randint(19, 34))
        return draw.choice([whole, " ".join(whole[i:i + 4] for i in range(0, len(whole), 4))])
    rows = [digits(draw.randint(1, 4)) for _ in range(int(2 ** draw.uniform(3.5, 9)))]
    return draw.choice([" ".join(rows), "/".join(rows), "0." + digits(draw.randint(19, 400)), digits(draw.randint(50, 400))])


def made_up_examples(count: int = 4000, seed: int = 17):
    """(text, kind, start, end, private, kept) examples written from random digits and letters; none is real data.

    Kept ones are for the threshold: they have forms that no other example has.
    """
    draw = random.Random(seed)
    fill = lambda form: "".join(str(draw.randint(0, 9)) if c == "9" else draw.choice("abcdef0123456789") if c == "x"
                                else draw.choice("ABCDEFGHJKLMNPQRSTUVWXYZ234567") if c == "X" else c for c in form)
    private = [("number", "call me at|phone:|tel|my mobile is|fax|reach us on", "(999) 999-9999|999-999-9999|999 999 9999|0999 9999999|099-99999999"),
               ("number", "ssn|social security no|account|passport", "999-99-9999|99999999999|9999 9999 9999|999999999"),
               ("secret", "password|key|use|with|login", "password=xxxxxxxxxxxxxxxxxx|XXXXXXXXXXXXXXXXXXXX|token=xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx|xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx"),
               ("address", "mail|write to|contact|and then", "jo.xxx (at) mail9.org|xxx@ example9 .com|sam99 [at] host [dot] net")]
    public = [("number", "on|since|year|from", "2019-99-99|19/09/2017|2003-2009|1999/2000"),
              ("number", "isbn|order|item|page|invoice|total", "978-9-99-999999-9|9999999|999 999 999|99.999.999"),
              ("secret", "see|the|commit|version|file", "long-hyphenated-word-9|section-9-of-the-manual|some_variable_name_9|build-2019-99-99-release|a/path/to/file-9/index"),
              ("address", "version|the", "fig (at) level . two|all@ once .then")]
    for i in range(count):
        kind, words, forms = draw.choice(private if i % 2 == 0 else public)
        lead = draw.choice(words.split("|")) if draw.random() < 0.7 else draw.choice(["and", "the", "in", "with"])
        forms = forms.split("|")
        form = draw.randrange(len(forms))
        span = fill(forms[form])
        yield f"some text {lead} {span} more text", kind, len(lead) + 11, len(lead) + 11 + len(span), i % 2 == 0, form % 3 == 2
    for i in range(count // 2):
        lead = draw.choice(["and", "the", "in", "with", "token", "key"])
        span = _long_secret(draw) if i % 2 == 0 else _long_plain_run(draw)
        yield f"some text {lead} {span} more text", "secret", len(lead) + 11, len(lead) + 11 + len(span), i % 2 == 0, i % 4 >= 2
    for i in range(count // 4):
        lead = draw.choice(["account", "iban", "card", "to"] if i % 2 == 0 else ["and", "the", "table", "total"])
        span = _long_number(draw, i % 2 == 0)
        yield f"some text {lead} {span} more text", "number", len(lead) + 11, len(lead) + 11 + len(span), i % 2 == 0, i % 4 >= 2


def fit_span_judge(precision: float = PRECISION) -> tuple[BoostedTrees, float]:
    """Trees, and the lowest threshold that reaches ``precision`` on examples of other forms than the fitted ones."""
    rows = list(made_up_examples())
    x = np.array([span_features(*r[:4]) for r in rows], np.float64)
    y = np.array([r[4] for r in rows], np.float64)
    tuned = np.array([r[5] for r in rows])
    model = BoostedTrees().fit(x[~tuned], y[~tuned])
    score = model.predict(x[tuned])
    order = np.argsort(-score)
    right = np.cumsum(y[tuned][order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    return model, float(score[order][good[-1]]) if len(good) else 1.0


def find_private_data(docs: DataFrame) -> DataFrame:
    """Private spans of every document: doc_id and ``found``, an array of (kind, start, end) in code points, end exclusive.

    The fixed formats come first, by kind and start, then the spans that the
    trees chose and that overlap none of them.  A null or empty text has none.
    Repeated rows are searched each, further columns are ignored, and an empty
    table gives no rows.
    """
    prepare(docs.sparkSession)
    model, threshold = fit_span_judge()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            fixed, loose = [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                fixed.append(base_spans(text) if text else [])
                taken = sorted(s[1:] for s in fixed[-1])
                near = proposals(text) if text else []
                if taken and near:
                    ends = np.maximum.accumulate([e for _, e in taken])
                    at = np.searchsorted([s for s, _ in taken], [e for *_, e in near]) - 1
                    near = [x for x, k in zip(near, at) if k < 0 or ends[k] <= x[1]]
                loose += [(i, x, span_features(text, *x)) for x in near]
            chosen = model.predict(np.array([f for *_, f in loose], np.float64)) >= threshold if loose else []
            more: dict = {}
            for (i, x, _), good in zip(loose, chosen):
                if good:
                    more.setdefault(i, []).append(x)
            found = [[dict(zip(("kind", "start", "end"), x)) for x in own + more.get(i, [])] for i, own in enumerate(fixed)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, spans)], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, found array<struct<kind: string, start: long, end: long>>")


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of the fixed formats, a digest of their spans, and all spans as one string, for each document."""
    line = "array_join(transform({}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')"
    base = "filter(found, x -> x.kind in ({}))".format(", ".join(f"'{k}'" for k in BASE_KINDS))
    return found.select("doc_id", *(F.expr(f"size(filter(found, x -> x.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(F.expr(line.format(base)), 256).alias("base_sha256"), F.expr(line.format("found")).alias("spans"),
                        F.size("found").cast("long").alias("n_spans"))
