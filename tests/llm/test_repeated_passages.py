"""Repeated passages against a plain count of all windows. The texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import repeated_passages as repeats

DOCS = "doc_id long, text string, start int, gram string"


def plain(rows, length, keep_first):
    """{(id, text): (removed runs, kept bytes)} by looking at every window."""
    order = sorted({(i is not None, i or 0, t or "") for i, t in rows}) if keep_first else \
        [(i is not None, i or 0, t or "") for i, t in rows]
    seen = {}
    for key in order:
        data = key[2].encode()
        for at in range(len(data) - length + 1):
            seen.setdefault(data[at:at + length], []).append((key, at))
    found = {}
    for key in order:
        data, gone = key[2].encode(), set()
        for at in range(len(data) - length + 1):
            places = seen[data[at:at + length]]
            if len(places) > 1 and not (keep_first and places[0] == (key, at)):
                gone.update(range(at, at + length))
        edges = [b for b in range(len(data) + 1) if (b in gone) != (b - 1 in gone)]
        found[key[1] if key[0] else None, key[2]] = (list(zip(edges[::2], edges[1::2])),
                                                     bytes(c for b, c in enumerate(data) if b not in gone))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)

    def prose(n):
        return "".join(rng.choices("abcdefgh é", k=n))

    shared = [prose(n) for n in (15, 19, 20, 21, 40, 90)]
    texts = ["".join(prose(rng.randrange(40)) + rng.choice(shared) for _ in range(rng.randrange(5))) for _ in range(150)]
    texts += [prose(300)] * 3 + ["x" * 200, "ab" * 90, "yx" + "x" * 30, prose(3000) + shared[5], "", None, shared[4]]
    rows = list(enumerate(texts)) + [(7, texts[7]), (8, shared[5]), (None, shared[5]), (None, "no id")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("keep_first, together, piece", [(True, 4096, 1 << 20), (False, 4096, 500), (True, 3, 1 << 20),
                                                         (False, 3, 1 << 20)])
def test_removed_passages_match_a_plain_count(spark, rows, monkeypatch, keep_first, together, piece):
    monkeypatch.setattr(repeats, "GRAM", 8)
    monkeypatch.setattr(repeats, "TOGETHER", together)
    monkeypatch.setattr(repeats, "FREQUENT", 5)
    monkeypatch.setattr(repeats, "PIECE", piece)
    docs = spark.createDataFrame([(*r, 1, "g") for r in rows], DOCS).repartition(3)
    found = repeats.remove_repeats(docs, 20, keep_first).collect()
    assert len(found) == len(rows)
    expected = plain(rows, 20, keep_first)
    texts = {}
    for (i, t), (runs, kept) in expected.items():
        texts.setdefault(i, []).append((len(t.encode()), runs, kept))
    for r in found:
        assert (r["n_bytes"], [tuple(s) for s in r["removed"]], r["kept"]) in texts[r["doc_id"]], r["doc_id"]


def test_texts_are_read_three_times(spark, rows):
    """To count grams, to find the fragments of repeated ones, and to cut texts."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    docs = spark.createDataFrame([(*r, 1, "g") for r in rows], DOCS).withColumn("text", counted("text"))
    assert len(repeats.remove_repeats(docs, 20, False).collect()) == len(rows)
    assert reads.value <= 3 * len(rows)


def test_earlier_matches():
    rng = random.Random(7)
    data = np.frombuffer("".join(rng.choices("ab", (9, 1), k=2000)).encode(), np.uint8)
    text = data.tobytes()
    for length in (8, 10, 33):
        ranks = repeats.suffix_ranks(data, length)[:-length]
        first = {}
        for at, match in enumerate(repeats.earlier_matches(ranks).tolist()):
            window = text[at:at + length]
            assert (match >= 0) == (window in first)
            assert match < at and (match < 0 or text[match:match + length] == window)
            first.setdefault(window, at)
        windows = [text[at:at + length] for at in range(len(ranks))]
        assert [windows[k] for k in np.argsort(ranks, kind="stable")] == sorted(windows)


def test_no_texts(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
    (row,) = repeats.remove_repeats(spark.createDataFrame([(1, None, 0, "")], DOCS)).collect()
    assert tuple(row) == (1, 0, [], b"")
