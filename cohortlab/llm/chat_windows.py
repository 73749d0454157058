"""Format conversations as training windows of a token budget.

Running sums of the written turns' tokens choose where a window ends, always between
turns. Each window repeats the system turn and as much of the latest history
as a second budget allows, and the loss mask covers only the assistant's turns
that are new in it, so every target is learned once.

A turn is written as ``<turn>role``, a line break, its text and ``</turn>``.
Backslashes and the two control strings inside texts get a backslash in front,
which reading back removes.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.textscan import segments
from cohortlab.llm.tokenizing import word_tokenizer
from cohortlab.session import ship_package

BUDGET = 1024
HISTORY = 256
_CONTROL = re.compile(r"\\|</?turn>")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"<turn>((?:[^\\\n]|\\.)*+)\n((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)

WINDOWS = ("conv_id long, window long, text string, repeated int, n_tokens long, "
           "loss array<struct<start:int,stop:int>>")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def write_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text, the text and what follows it."""
    return "<turn>" + escape(role).replace("\n", "\\\n") + "\n", escape(text), "</turn>\n"


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted window."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(text)]


class _Conversation:
    """Turns of one conversation, as far as later windows can need them."""

    def __init__(self, conv_id, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.window, self.system = 0, None
        self.turns, self.ends, self.new = [], [0], 0  # kept turns, running token sums, first new turn

    def add(self, role: str, text: str, size: int) -> dict | None:
        """Take the next turn, of ``size`` tokens; the window that it closes, if any."""
        fixed = self.system[2] if self.system else 0
        closed = None
        if self.new < len(self.turns) and self.ends[-1] - self.ends[self._first()] + fixed + size > self.budget:
            closed = self.close()
        if role == "system" and self.system is None and not self.turns and not self.window:
            self.system = (role, text, size)
        self.turns.append((role, text, size))
        self.ends.append(self.ends[-1] + size)
        return closed

    def _first(self) -> int:
        """The earliest turn that the history budget lets the window repeat."""
        return min(self.new, bisect_left(self.ends, self.ends[self.new] - self.history))

    def close(self) -> dict:
        fixed = self.system[2] if self.system else 0
        first = min(self.new, max(self._first(), bisect_left(self.ends, self.ends[-1] + fixed - self.budget)))
        shown = self.turns[first:]
        repeated = self.new - first
        if self.system and self.window and not (first == 0 and self.turns[0] is self.system):
            shown, repeated = [self.system, *shown], repeated + 1
        parts, at, loss = [], 0, []
        for k, (role, text, _) in enumerate(shown):
            head, body, end = write_turn(role, text)
            if role == "assistant" and k >= repeated:
                loss.append({"start": at + len(head), "stop": at + len(head) + len(body)})
            parts += [head, body, end]
            at += len(head) + len(body) + len(end)
        row = {"conv_id": self.conv_id, "window": self.window, "text": "".join(parts),
               "repeated": repeated, "n_tokens": sum(t[2] for t in shown), "loss": loss}
        self.window += 1
        keep = bisect_left(self.ends, self.ends[-1] - self.history)
        self.turns, self.ends = self.turns[keep:], self.ends[keep:]
        self.new = len(self.turns)
        return row


def chat_windows(turns: DataFrame, tokenizer: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of every conversation, in order within each partition.

    ``turns`` has conv_id, turn, role and text; rows are taken by turn, then
    role and text (nulls first), and null roles and texts count as empty.
    ``tokenizer`` is the path of the vocabulary file on every worker, and
    ``n_tokens`` the number of its ids for the window's whole text. A turn larger than the budget makes a window of its own. ``repeated`` counts
    the leading turns that an earlier window has shown, and ``loss`` marks the
    text to learn, in code points. A conversation is read as a stream, so its
    length does not matter to memory. Repeated rows are turns like any other.
    """
    ship_package(turns.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                        ("repeated", pa.int32()), ("n_tokens", pa.int64()),
                        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, encoder = None, word_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            conv_ids, roles, texts = (c.to_pylist() for c in batch.columns)
            # Turns end with a line break, which no token spans, so their sizes add up.
            written = pa.array(["".join(write_turn(r or "", t or "")) for r, t in zip(roles, texts)], pa.string())
            sizes = [n for _, data, offsets in segments(written)
                     for n in np.diff(encoder.encode(data, offsets)[1]).tolist()]
            for conv_id, role, text, size in zip(conv_ids, roles, texts, sizes):
                if current is None or current.conv_id != conv_id:
                    rows += [current.close()] if current else []
                    current = _Conversation(conv_id, budget, history)
                closed = current.add(role or "", text or "", size)
                rows += [closed] if closed else []
            yield pa.RecordBatch.from_pylist(rows, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.close()], schema)

    order = ["conv_id", "turn", "role", "text"]
    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), *order[1:])
            .repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "role", "text").mapInArrow(run, WINDOWS))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back and sum up each conversation: conv_id, n_turns,
    turns_sha256 (role, line break, text and line break of every turn),
    loss_chars, loss_sha256 (all text to learn) and formatted_chars.

    ``windows`` must come straight from :func:`chat_windows`, whose order it uses.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> dict:
            return dict(zip(columns, [conv_id, n, seen.hexdigest(), learned, loss.hexdigest(), size]))

        conv_id, started = None, False
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if not started or row["conv_id"] != conv_id:
                    rows += [done()] if started else []
                    conv_id, started, n, learned, size = row["conv_id"], True, 0, 0, 0
                    seen, loss = hashlib.sha256(), hashlib.sha256()
                text = row["text"]
                size += len(text)
                for role, said in read_turns(text)[row["repeated"]:]:
                    seen.update(f"{role}\n{said}\n".encode())
                    n += 1
                for span in row["loss"]:
                    target = unescape(text[span["start"]:span["stop"]])
                    loss.update(target.encode())
                    learned += len(target)
            yield pa.RecordBatch.from_pylist(rows, schema)
        if started:
            yield pa.RecordBatch.from_pylist([done()], schema)

    schema = pa.schema([(c, pa.string() if c.endswith("sha256") else pa.int64()) for c in columns])
    return windows.mapInArrow(run, ", ".join(
        f"{c} {'string' if c.endswith('sha256') else 'long'}" for c in columns))
