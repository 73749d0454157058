"""Repairs against all possible edits. The conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from cohortlab.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string, audit string, content string"


def every_audit(turns):
    """The cheapest audit by trying all edits of all turns and all insertions."""
    keep = [[("D", 2, "")] + ([] if fault in (repair.BLANK, repair.DUPLICATE) else [
        (edit, cost + 5 * (fault == repair.TRUNCATED), role)
        for edit, cost, role in (("K", 0, initial), ("R", 1, "u"), ("R", 1, "a"))]) for initial, fault in turns]
    new = [("I" * len(roles), 5 * len(roles), roles) for roles in ("", "u", "a", "ua", "au")]
    steps = [new]
    for choices in keep:
        steps += [choices, new]
    found = []
    for path in itertools.product(*steps):
        edits, costs, roles = zip(*path)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            found.append((sum(costs), "".join(edits)))
    return min(found)


def test_the_cheapest_audit_is_found():
    rng = random.Random(1)
    cases = [[(rng.choice("suaatux"), rng.choices(range(4), (6, 2, 1, 1))[0]) for _ in range(rng.randrange(4))]
             for _ in range(150)]
    for turns in cases:
        assert repair.cheapest_audit(turns) == every_audit(turns), turns


def plain_search(turns):
    """The same by working backwards over whole strings."""
    best = {"": (0, ""), "a": (0, "")}

    def insertions(best):
        for _ in range(2):
            for state, role in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a")):
                if role in best:
                    best[state] = min(best.get(state, (10 ** 9, "")), (best[role][0] + 5, "I" + best[role][1]))
        return best

    best = insertions(best)
    for initial, fault in reversed(turns):
        before = {}
        for state, follows in (("", "su"), ("s", "u"), ("u", "a"), ("a", "u")):
            ways = [(2, "D", state)]
            if fault not in (repair.BLANK, repair.DUPLICATE):
                extra = 5 * (fault == repair.TRUNCATED)
                ways += [(extra, "K", initial)] if initial in follows else []
                ways += [(extra + 1, "R", follows[-1])]
            found = [(cost + best[to][0], edit + best[to][1]) for cost, edit, to in ways if to in best]
            if found:
                before[state] = min(found)
        best = insertions(before)
    return best[""]


@pytest.mark.parametrize("modulus", [repair._MODULUS, 7])
def test_long_ties_and_colliding_hashes(monkeypatch, modulus):
    monkeypatch.setattr(repair, "_MODULUS", modulus)
    rng = random.Random(2)
    for roles in ("u", "a", "uua", "suat"):
        turns = [(rng.choice(roles), rng.choices((0, 1, 2), (20, 2, 1))[0]) for _ in range(300)]
        assert repair.cheapest_audit(turns) == plain_search(turns)


def test_repaired_turns_and_counts(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "user", "Hi!"), (1, 4, "assistant", "Hello."),
        (2, 0, "assistant", "Yes."), (2, None, "user", "Really?"),
        (3, 5, "user", " \t"), (3, 5, None, None),
        (4, 0, "user", "One."), (4, 1, "user", "Two."), (4, 2, "user", "and so"),
        (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
    ]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    audits = repair.audit_conversations(turns)
    assert {r[0]: tuple(r)[1:] for r in audits.collect()} == {
        1: (1, 0, 1, 0, 1, 2, "KKDK"), 2: (0, 0, 0, 0, 0, 0, "KK"), 3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 1, 2, 3, "KRD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = repair.repair_conversations(turns, audits)
    found = {}
    for r in repaired.collect():
        found.setdefault(r["conv_id"], []).append((r["place"], r["edit"], r["role"], r["text"]))
    assert found[1] == [(1, "K", "system", "Be kind."), (2, "K", "user", "Hi!"), (3, "K", "assistant", "Hello.")]
    assert found[4] == [(1, "K", "user", "One."), (2, "R", "assistant", "Two.")]
    assert set(found) == {1, 2, 4, None}
    hashes = dict(repair.conversation_hashes(repaired).collect())
    assert hashes[4] == hashlib.sha256(b"user:One.\nassistant:Two.").hexdigest() and len(hashes) == 4


def test_insertions_are_applied(spark):
    turns = spark.createDataFrame([(9, 0, "system", "a."), (9, 1, "user", "b."), (9, 2, "tool", "c" * 100000)],
                                  TURNS.rsplit(",", 2)[0])
    audits = spark.createDataFrame([(9, "KKIDII")], "conv_id long, audit string")
    found = [(r["place"], r["edit"], r["role"]) for r in repair.repair_conversations(turns, audits).collect()]
    assert found == [(1, "K", "system"), (2, "K", "user"), (3, "I", "assistant"), (4, "I", "user"), (5, "I", "assistant")]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], TURNS)
    audits = repair.audit_conversations(turns)
    assert audits.count() == 0
    assert repair.conversation_hashes(repair.repair_conversations(turns, audits)).count() == 0
