"""Repair the turn structure of conversations with the fewest, cheapest edits.

A well-formed conversation is an optional system turn followed by one or more
pairs of a user and an assistant turn. Every turn is kept (K), gets another
role (R) or is deleted (D), and empty turns can be inserted (I). A dynamic
programme finds the cheapest list of edits, the *audit*; of equally cheap
audits the smallest in ASCII order wins.

Audits share their beginnings: each is a node that points to the audit without
its last edit. A node also knows its ancestors 1, 2, 4, ... edits back and a
rolling hash of all its edits, so two tied audits are compared by a search for
their longest common beginning, in as many steps as its length has binary
digits. Equal beginnings are the same node, which exposes hash collisions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import ship_package

DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
WHITE_SPACE = " \t\n\x0b\f\r"

_MODULUS = (1 << 61) - 1
_BASE = 911382323
#: role initial that may follow in each state; a conversation may end in "" and "a"
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}

AUDITS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string")
REPAIRED = "conv_id long, place long, edit string, role string, text string"


class Audit:
    """A list of edits, held as its last edit and the list before it."""

    __slots__ = ("edit", "length", "hash", "before")

    def __init__(self, edit: str = "", rest: Audit | None = None):
        self.edit, self.length, self.hash, self.before = edit, 0, 0, ()
        if rest is not None:
            self.length = rest.length + 1
            self.hash = (rest.hash * _BASE + ord(edit)) % _MODULUS
            steps = [rest]
            while len(steps[-1].before) >= len(steps):
                steps.append(steps[-1].before[len(steps) - 1])
            self.before = tuple(steps)

    def first(self, length: int) -> Audit:
        """The audit of the first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.before[(node.length - length).bit_length() - 1]
        return node

    def edits(self) -> str:
        node, found = self, []
        while node.before:
            found.append(node.edit)
            node = node.before[0]
        return "".join(reversed(found))

    def __lt__(self, other: Audit) -> bool:
        shared = min(self.length, other.length)
        a, b = self.first(shared), other.first(shared)
        if a is b:
            return self.length < other.length
        for k in reversed(range(len(a.before))):
            if k < len(a.before) and a.before[k].hash != b.before[k].hash:
                a, b = a.before[k], b.before[k]
        if a.before[0] is b.before[0] and a.edit != b.edit:
            return a.edit < b.edit
        return self.edits() < other.edits()  # unequal edits with equal hashes


def cheapest_audit(turns: Iterable[tuple[str, int]]) -> tuple[int, str]:
    """(cost, edits) for turns given as (initial of the role, fault)."""
    def offer(states: dict, state: str, cost: int, edit: str, rest: Audit) -> None:
        held = states.get(state)
        if held is None or cost <= held[0]:
            new = (cost, Audit(edit, rest))
            if held is None or new < held:
                states[state] = new

    def with_insertions(states: dict) -> dict:
        for state, (cost, audit) in list(states.items()):
            if state != "u":
                offer(states, "u", cost + INSERT, "I", audit)
        if "u" in states:
            offer(states, "a", states["u"][0] + INSERT, "I", states["u"][1])
        return states

    states = with_insertions({"": (0, Audit())})
    for initial, fault in turns:
        found: dict[str, tuple[int, Audit]] = {}
        for state, (cost, audit) in states.items():
            offer(found, state, cost + DELETE, "D", audit)
            if fault in (BLANK, DUPLICATE):
                continue
            cost += CUT_OFF * (fault == TRUNCATED)
            if initial and initial in _FOLLOWS[state]:
                offer(found, initial, cost, "K", audit)
            role = _FOLLOWS[state][-1]
            if initial != role:
                offer(found, role, cost + REROLE, "R", audit)
        states = with_insertions(found)
    cost, audit = min(states[s] for s in ("", "a") if s in states)
    return cost, audit.edits()


class _Conversation:
    """Counts of one conversation, and its turns as short codes."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.seen = conv_id, [], set()
        self.first = self.last = None
        self.numbers = self.illegal = 0

    def add(self, turn: int | None, initial: str, fault: int, content: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if fault != BLANK and content in self.seen:
            fault = DUPLICATE
        self.seen.add(content)
        if self.turns and self.turns[-1][0] + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.turns.append((initial, fault))

    def row(self) -> dict:
        cost, audit = cheapest_audit(self.turns)
        faults = [fault for _, fault in self.turns]
        return {"conv_id": self.conv_id, "illegal": self.illegal, "cost": cost, "audit": audit,
                "gaps": 0 if self.last is None else self.last - self.first + 1 - self.numbers,
                "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE),
                "truncated": faults.count(TRUNCATED)}


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64())
                        for c in AUDITS.split(", ")])
    current = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Conversation(conv_id)
            current.add(*turn)
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], schema)


def _with_content(turns: DataFrame) -> DataFrame:
    """Plain columns and a digest of each turn's role and text, which also
    puts turns of the same number in order."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("content", F.unhex(F.md5(F.concat_ws(
        ":", F.length("role"), "role", "text").cast("binary"))))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): the
    faults found, the cheapest repair's ``cost`` and its ``audit``.

    Turns are taken by number, nulls first; turns that share a number come in
    a fixed order. ``gaps`` counts missing numbers between the first and last.
    A turn has one fault at most: ``blank`` (white space only), ``duplicate``
    (role and text of an earlier turn) or ``truncated`` (does not end in one
    of ``.!?``). Blank and duplicate turns must be deleted, truncated ones
    cost extra unless they are. ``illegal`` counts neighbouring turns whose
    roles may not follow each other. Null roles and texts count as empty, and
    turns without a conversation's id form a conversation of their own. Other
    columns are ignored. Texts stay out of the search, which holds about a
    hundred bytes a turn and binary digit of the conversation's length.
    """
    ship_package(turns.sparkSession)
    end = F.right(F.btrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(*".!?"), SOUND).otherwise(TRUNCATED)
    return (_with_content(turns)
            .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"), "content")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content")
            .mapInArrow(_audit, AUDITS))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes before its turns."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])
    conv_id, audit, at, place, last = None, "", 0, 0, ""
    for batch in batches:
        done = []

        def say(edit: str, role: str | None, text: str) -> None:
            nonlocal place, last
            role = role if edit == "K" else _ROLES[_FOLLOWS[last][-1]]
            place, last = place + 1, role[0]
            done.append({"conv_id": conv_id, "place": place, "edit": edit, "role": role, "text": text})

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                say("I", None, "")
                at += 1

        for key, edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is not None:
                conv_id, audit, at, place, last = key, edits, 0, 0, ""
            else:
                if audit[at] != "D":
                    say(audit[at], role, text)
                at += 1
            insert()
        yield pa.RecordBatch.from_pylist(done, schema)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that are left or new after the edits of ``audits``, numbered
    by ``place`` from 1, with the ``edit`` (K, R or I) that each comes from.

    ``audits`` must be :func:`audit_conversations` of the same turns. The rows
    of a conversation are neighbours and in order, and are read as a stream.
    """
    rows = _with_content(turns).withColumn("audit", F.lit(None).cast("string"))
    return (rows.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "content")
            .select("conv_id", "audit", "role", "text").mapInArrow(_repair, REPAIRED))


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): digest of each conversation's ``role:text``
    lines, straight from :func:`repair_conversations`, whose order it uses."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, digest = None, None
        for batch in batches:
            done = []
            for key, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 1:
                    done += [(conv_id, digest.hexdigest())] if digest else []
                    conv_id, digest = key, hashlib.sha256()
                digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}], schema)

    return repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")
