"""Near words against all pairs. The words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cohortlab.llm import spelling_variants as spelling

DOCS = "doc_id long, text string, word string, n long, form string"


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def all_pairs(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found = {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        form = others[0] if others and -others[0][0] >= 5 * n else (None, None)
        found[word] = [form[1], word, n, len(others), -form[0] if form[0] else None]
    for row in found.values():
        while found[row[1]][0]:
            row[1] = found[row[1]][0]
    return {w: tuple(r) for w, r in found.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("aabcéÉÿzß", k=rng.randrange(6, 9))) for _ in range(60)]
    for _ in range(400):
        word, i = rng.choice(words), rng.randrange(6)
        words.append(rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice("abzÿ") + word[i + 1:],
                                 word[:i] + rng.choice("azÀ") + word[i:]]))
    said = [w if k % 3 else w.upper() if w.isascii() else w for w in words
            for k in range(rng.choice([4, 5, 7, 30, 200, 1000]))]
    rng.shuffle(said)
    found = [" ".join(said[i:i + 500]) for i in range(0, len(said), 500)]
    return found + [None, "", "1 中 ,", ("x" * 5000 + "-") * 5, ("x" * 4999 + "y,") * 30, "naïveābcdef " * 6]


@pytest.mark.parametrize("slice_words, broadcast_words", [(1 << 20, 1 << 24), (20, 50)])
def test_forms_match_all_pairs(spark, texts, monkeypatch, slice_words, broadcast_words):
    monkeypatch.setattr(spelling, "SLICE_WORDS", slice_words)
    monkeypatch.setattr(spelling, "BROADCAST_WORDS", broadcast_words)
    docs = spark.createDataFrame([(k, t, "w", 1, None) for k, t in enumerate(texts)], DOCS)
    found = {r[0]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    expected = all_pairs(texts)
    assert found == expected
    assert any(r[0] and r[0] != r[1] for r in expected.values())  # some chain has two steps


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(1, None, "", 1, "")], DOCS)).count() == 0
