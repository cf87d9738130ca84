"""Exact token counts without tokenizing every word.

Most words of a text are single tokens.  The vocabulary shows beforehand which
strings encode alone as one token; a piece of text that is such a string counts
1, and only the other pieces go through the tokenizer's merges.
"""

from __future__ import annotations

import os

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from adlake.llm.workers import prepare

TOKEN_LIMIT = 2048
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64
PART_CHARS = 1 << 20

# White space as the tokenizer sees it; str.split() also splits at these separators.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE, _WORDS, _SEPARATORS = regex.compile(f"[{_SPACES}]"), regex.compile(f"[^{_SPACES}]+"), regex.compile("[\x1c-\x1f]")
# Words of these characters are only lower-cased before they are cut: there is nothing to compose or to fold otherwise.
_PLAIN = regex.compile(r"[!-~\xa1-\xac\xae-\xff]+")
# The pieces that the tokenizer cuts a word into: clitics, letters, single digits, other signs.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

_counters: dict = {}


class TokenCounter:
    """Token counts of texts for a tokenizer that lower-cases, drops white space and marks word ends."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        if self._merged(["a b", "A", "b"]) != [2, 1, 1]:
            raise ValueError("the tokenizer must lower-case its words and drop the white space between them")
        self.special = regex.compile("|".join(regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        self.whole, self.known = self.single_tokens(), {}

    def _merged(self, texts: list) -> list:
        return [len(x.ids) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def single_tokens(self) -> frozenset:
        """Every plain piece that encodes alone as one token, each tried once."""
        ids = list(self.tokenizer.get_vocab().values())
        strings = {s.strip() for s in self.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)}
        strings |= {s.removesuffix("</w>") for s in strings}
        pieces = [s for s in strings if _PLAIN.fullmatch(s) and _PIECES.fullmatch(s) and s == s.lower() and not self.special.search(s)]
        return frozenset(s for s, n in zip(pieces, self._merged(pieces)) if n == 1)

    def _learn(self, words: set) -> None:
        """Count new words: pieces that are single tokens directly, the others by merging, each once."""
        cut = {w: _PIECES.findall(w.lower()) if _PLAIN.fullmatch(w) and not self.special.search(w) else [w] for w in words}
        rest = list({p for pieces in cut.values() for p in pieces if p not in self.whole})
        merged = dict(zip(rest, self._merged(rest)))
        self.known.update((w, sum(merged.get(p, 1) for p in pieces)) for w, pieces in cut.items())

    def count(self, text: str | None) -> int:
        """Tokens of a text, read part by part; null has none."""
        total, start, end = 0, 0, len(text or "")
        while start < end:
            cut = _SPACE.search(text, start + PART_CHARS) if end - start > PART_CHARS else None
            part, start = text[start:cut.start() if cut else end], cut.start() if cut else end
            words = _WORDS.findall(part) if _SEPARATORS.search(part) else part.split()
            new = {w for w in words if w not in self.known}
            if new:
                self._learn(new)
            total += sum(map(self.known.__getitem__, words))
            for w in new:
                if len(w) > CACHED_LENGTH:
                    del self.known[w]
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
        return total


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every whole text, and whether the tokens exceed ``limit``.

    ``tokenizer`` names a file that every worker can read.  One row per input
    row, repeated rows and null ids included; a null text counts as empty; an
    empty table gives no rows; other columns are ignored.  Strings of special
    tokens inside a text are single tokens, as the tokenizer has it.
    """
    prepare(docs.sparkSession)

    def run(batches):
        if tokenizer not in _counters:
            _counters[tokenizer] = TokenCounter(tokenizer)
        counter = _counters[tokenizer]
        for batch in batches:
            counts = pa.array([counter.count(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], counts], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > F.lit(limit))
