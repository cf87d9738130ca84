"""Chat transcripts as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens choose where a window ends, always between two
turns.  Each window starts with the conversation's system turn and a limited
stretch of the turns before it; only assistant texts that no earlier window
holds are training targets.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adlake.llm.packing import encoder
from adlake.llm.workers import prepare

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256

OPEN, CLOSE = "<s>", "</s>"
_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s|INST)[>\]])")
_ESCAPED = re.compile(r"([<\[])(\\*)\\(/?(?:s|INST)[>\]])")
_SPELLED = re.compile(r"\\([\\n])")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more into those that have some."""
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def escape_role(role: str) -> str:
    """A role on one line: as in texts, and with line breaks and backslashes spelled out."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return unescape(_SPELLED.sub(lambda m: "\n" if m[1] == "n" else m[1], role))


class _Conversation:
    """The turns since the start of the open window, running sums of their tokens, and what the next window repeats."""

    def __init__(self, key, budget: int, history: int):
        self.key, self.budget, self.history = key, budget, history
        self.system, self.turns, self.repeated, self.windows, self.any = None, [], 0, 0, False
        self.sums = [0]  # tokens of the conversation before each turn in ``turns``, and after the last

    def add(self, role: str, text: str, tokens: int):
        """Take a turn; returns the window that it closes, if any."""
        done = None
        system = self.system[2] if self.system else 0
        used = self.sums[-1] - self.sums[0] + (system if self.windows else 0)
        if len(self.turns) > self.repeated and used + tokens > self.budget:
            first_window = self.windows == 0
            done = self.window()
            left = max(min(self.history, self.budget - tokens - system), 0)
            # the earliest turn from which on the repeated history fits; a system turn is repeated anyway
            start = max(bisect_left(self.sums, self.sums[-1] - left), int(first_window and self.system is not None))
            self.turns, self.sums = self.turns[start:], self.sums[start:]
            self.repeated = len(self.turns)
        turn = (role, text, tokens)
        if role == "system" and not self.any and tokens <= self.budget - self.history:
            self.system = turn
        self.any = True
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + tokens)
        return done

    def window(self):
        again = [self.system] if self.system and self.windows else []
        parts, at, masks = [], 0, []
        for i, (role, said, _) in enumerate(again + self.turns):
            head, body = f"{OPEN}{escape_role(role)}\n", escape(said)
            if role == "assistant" and i >= len(again) + self.repeated:
                masks.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += [head, body, CLOSE]
            at += len(head) + len(body) + len(CLOSE)
        self.windows += 1
        return self.key, self.windows - 1, "".join(parts), len(again) + self.repeated, masks


_MASKS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def chat_windows(turns: DataFrame, tokenizer: str, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as windows of at most ``budget`` tokens, template marks included.

    Returns conv_id, window, formatted, n_repeated (turns at its start that an
    earlier window holds) and loss_spans (code points of ``formatted`` to learn).
    Turns are taken by turn, then role and text; repeated rows count as turns.
    Null roles and texts are empty.  A turn longer than the budget has a window
    of its own.  A system turn that would leave no room beside the history is
    not repeated.  Rows without conv_id form one conversation; further columns
    are ignored, and an empty table gives no windows.  Turns are tokenized where
    they are read; after the shuffle, tasks read them as a sorted stream and hold
    one window at a time, however long a conversation is.
    """
    spark = prepare(turns.sparkSession)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = ["conv_id", "window", "formatted", "n_repeated", "loss_spans"]

    def measure(batches):
        encode = encoder(tokenizer).encode
        marks: dict = {}
        for batch in batches:
            roles, texts = batch["role"].to_pylist(), batch["text"].to_pylist()
            new = list(set(roles) - marks.keys())
            if len(marks) > 10_000:  # a cache, so emptying it changes the speed only
                marks, new = {}, list(set(roles))
            marks.update(zip(new, (len(x) // 4 for x in encode([f"{OPEN}{escape_role(r)} {CLOSE}" for r in new]))))
            sizes = [len(x) // 4 + marks[r] for x, r in zip(encode([escape(t) for t in texts]), roles)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], [*batch.schema.names, "tokens"])

    def emit(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.int64(), pa.int64(), pa.string(), pa.int64(), _MASKS))], columns)

    def run(batches):
        now = None
        for batch in batches:
            out = []
            for key, role, text, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "tokens"))):
                if now is None or now.key != key:
                    out += [now.window()] if now else []
                    now = _Conversation(key, budget, history)
                done = now.add(role, text, size)
                out += [done] if done else []
            if out:
                yield emit(out)
        if now:
            yield emit([now.window()])

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return rows.mapInArrow(measure, "conv_id long, turn long, role string, text string, tokens long").repartition(
        n, "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id long, window long, formatted string, n_repeated long, loss_spans array<struct<start: long, end: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted window."""
    return [(unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold, read back from their text, for each conversation.

    n_turns and turns_sha256 cover each turn once; loss_chars and loss_sha256
    cover the unescaped text under the loss spans; formatted_chars sums the
    windows.  Digests are updated window by window.
    """
    n = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches):
        now = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if now is None or now[0] != row["conv_id"]:
                    out += [now] if now else []
                    now = [row["conv_id"], 0, sha256(), 0, sha256(), 0]
                for role, text in read_turns(row["formatted"])[row["n_repeated"]:]:
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                for span in row["loss_spans"]:
                    text = unescape(row["formatted"][span["start"]:span["end"]])
                    now[3] += len(text)
                    now[4].update(text.encode("utf-8", "surrogatepass"))
                now[5] += len(row["formatted"])
            if out:
                yield finish(out)
        if now:
            yield finish([now])

    def finish(rows):
        rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in r] for r in rows]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return windows.repartition(n, "conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
