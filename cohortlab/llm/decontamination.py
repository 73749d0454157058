"""Find passages of a benchmark in documents by q-gram counting and alignment.

Every stretch of a fixed length of a benchmark item is a window. An edit changes at
most q neighbouring q-grams, so text that matches a window within a budget of e
edits shares all but ``q * e`` of its q-grams, within a band of e neighbouring
diagonals (the q-gram lemma). The same holds for every fourth q-gram of the
text, of which an edit changes q / 4. Shared q-grams are counted per item in
overlapping diagonal bands, and only where a window's length of text reaches the
count are the windows there aligned, all at once and in the band alone.

White space counts as single blanks and A-Z as lower case on both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.textscan import LOWER, WHITE_SPACE, segments
from cohortlab.session import ship_package

Q = 8
STEP = 4
WINDOW = 96
MIN_ITEM = Q + STEP - 1
EXACT_BELOW = 24
EDIT_SHARE = 0.06
BLOCK_BYTES = 4 << 20

_FOLD = LOWER.copy()
_FOLD[WHITE_SPACE] = 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fold(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case A-Z and leave one blank of each run of white space."""
    data = _FOLD[data]
    blank = data == 32
    again = np.flatnonzero(blank[1:] & blank[:-1]) + 1
    again = again[~np.isin(again, offsets)] if len(again) else again
    return np.delete(data, again), offsets - np.searchsorted(again, offsets)


def qgrams(data: np.ndarray, step: int = 1) -> np.ndarray:
    """The Q bytes at every ``step``-th position as one number; step divides Q."""
    grams = np.empty(max(0, (len(data) - Q) // step + 1), np.uint64)
    each = Q // step
    for k in range(min(each, len(grams))):
        part = grams[k::each]
        part[:] = np.frombuffer(data, np.uint64, len(part), k * step)
    return grams


def budget(length: int) -> int:
    """Edits allowed in a window of ``length`` bytes; none in a short item."""
    return int(EDIT_SHARE * length) if length >= EXACT_BELOW else 0


def window_edits(item: np.ndarray, text: np.ndarray, size: int, most: int) -> np.ndarray:
    """Edits between each window of ``size`` bytes of ``item`` and the
    best-fitting part of ``text``, if that begins 0 to ``2 * most + 1`` places
    further on than the window; above ``most``: more than ``most``."""
    width = 2 * most + 2
    n = len(item) - size + 1
    differ = np.lib.stride_tricks.sliding_window_view(text, width)[:len(item)] != item[:, None]
    place = np.arange(width, dtype=np.int16)
    row = np.zeros((n, width), np.int16)
    above = np.full((n, width), most + 1, np.int16)
    for i in range(size):
        above[:, :-1] = row[:, 1:] + 1
        row = np.minimum(row + differ[i:i + n], above)
        row = np.minimum.accumulate(row - place, axis=1) + place
        if row.min() > most:
            break
    return row.min(axis=1)


def stands_alone(item: np.ndarray, text: np.ndarray) -> bool:
    """Whether ``text`` holds ``item`` other than as a part of longer Latin words."""
    first, last = (b"(?<![0-9a-z])" if chr(item[0]).isalnum() and item[0] < 128 else b"",
                   b"(?![0-9a-z])" if chr(item[-1]).isalnum() and item[-1] < 128 else b"")
    return re.search(first + re.escape(item.tobytes()) + last, text.tobytes()) is not None


class BenchmarkIndex:
    """The q-grams of some benchmark items. A window starts at each of their bytes."""

    def __init__(self, items: list[tuple[int, str]]):
        self.texts, self.items = [], []
        for item, text in items:
            raw = np.frombuffer((text or "").strip().encode(), np.uint8)
            data, _ = fold(raw, np.array([0, len(raw)]))
            if len(data) >= MIN_ITEM:
                self.texts.append(data)
                self.items.append(item)
        grams = [qgrams(t) for t in self.texts]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, int)
        grams = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.place = grams[order], owner[order], place[order]
        # Eight places or more for each q-gram, so that few others pass.
        self.shift = np.uint64(64 - max(20, (8 * len(grams)).bit_length()))
        self.filter = np.zeros(1 << (64 - int(self.shift)), bool)
        self.filter[self._slot(self.grams)] = True
        self.size = np.array([min(len(t), WINDOW) for t in self.texts], int)
        self.edits = np.array([budget(n) for n in self.size], int)
        self.need = np.maximum(1, (self.size - self.edits - Q + 1) // STEP - Q // STEP * self.edits)
        self.longest = max(map(len, self.texts), default=0)

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * _MULTIPLIER) >> self.shift

    def _regions(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, diagonal, first window, last window) wherever some
        window shares enough q-grams with a text in a band of diagonals."""
        grams = qgrams(data, STEP)
        if not self.texts or not len(grams):
            return
        shared = self.filter[self._slot(grams)]
        # Only stretches with enough shared q-grams for any window need a closer look.
        reach = (WINDOW + int(self.edits.max())) // STEP + 1
        before = np.zeros(len(shared) + 2 * reach + 1, np.int32)
        np.cumsum(shared, out=before[reach + 1:-reach])
        before[-reach:] = before[-reach - 1]
        at = np.flatnonzero(shared)
        at = at[before[at + 2 * reach] - before[at] >= int(self.need.min())]
        low = np.searchsorted(self.grams, grams[at], "left")
        n = np.searchsorted(self.grams, grams[at], "right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        hit = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        at = np.repeat(at, n) * STEP
        item, place = self.owner[hit], self.place[hit]
        # Bands of two budgets' width start every budget, so one holds the match.
        step = self.edits[item] + 1
        number = (at - place + self.longest) // step
        span = len(data) + self.longest + 2
        band = np.concatenate([item * span + number, item * span + number + 1])
        at, place = np.tile(at, 2), np.tile(place, 2)
        order = np.lexsort((at, band))
        band, at, place = band[order], at[order], place[order]
        item, text = band // span, np.searchsorted(offsets, at, "right") - 1
        last = np.arange(len(at)) + self.need[item] - 1
        inside = last < len(at)
        last = np.where(inside, last, 0)
        first = np.flatnonzero(inside & (band[last] == band) & (text[last] == text)
                               & (at[last] - at <= self.size[item] + self.edits[item] - Q))
        if not len(first):
            return
        new = (np.diff(band[first]) != 0) | (np.diff(text[first]) != 0) | (np.diff(at[first]) > WINDOW)
        for run in np.split(first, np.flatnonzero(new) + 1):
            k, size = int(item[run[0]]), int(self.size[item[run[0]]])
            yield (int(text[run[0]]), k, (int(band[run[0]] % span) - 1) * int(self.edits[k] + 1) - self.longest,
                   max(0, int(place[run].min()) + Q - size), min(int(place[run].max()), len(self.texts[k]) - size))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, matching windows, least edits) of all quotes, from folded bytes."""
        found: dict[tuple[int, int], np.ndarray] = {}
        for text, k, diagonal, low, high in self._regions(data, offsets):
            size, most = int(self.size[k]), int(self.edits[k])
            item = self.texts[k][low:high + size]
            a, b = low + diagonal, high + size + diagonal + 2 * most + 2
            start, stop = int(offsets[text]), int(offsets[text + 1])
            part = np.full(b - a, 255, np.uint8)  # no byte of UTF-8
            part[max(start - a, 0):max(min(stop, b) - a, 0)] = data[max(start, a):max(min(stop, b), max(start, a))]
            edits = window_edits(item, part, size, most)
            if edits.min() <= most and (size >= EXACT_BELOW or stands_alone(item, data[start:stop])):
                best = found.setdefault((text, k), np.full(len(self.texts[k]) - size + 1, most + 1))
                best[low:high + 1] = np.minimum(best[low:high + 1], edits)
        for (text, k), best in found.items():
            yield text, self.items[k], int((best <= self.edits[k]).sum()), int(best.min())


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, so that each can be sent to all tasks."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where(
            "item_id is not null and text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, windows, edits): which documents quote which items.

    ``windows`` counts the item's windows that match (one starts at each byte)
    and ``edits`` is the smallest number of edits among them. A quotation counts from one window
    (``WINDOW`` bytes, or the whole of a shorter item) on. Items under
    ``EXACT_BELOW`` bytes must stand in the text as they are, between words; those
    under ``MIN_ITEM`` bytes, a word or two, are too short to tell and are left out. Null and empty
    texts match nothing. A benchmark of any size is searched in blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for items in _item_blocks(benchmark):
        held = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(held.value)
            for batch in batches:
                rows = [(first + text, item, windows, edits)
                        for first, data, offsets in segments(batch.column(1))
                        for text, item, windows, edits in (index.find(*fold(data, offsets)) if len(data) else ())]
                which, item, windows, edits = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(which, pa.int64())), pa.array(item, pa.int64()),
                     pa.array(windows, pa.int64()), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "windows", "edits"])

        part = texts.mapInArrow(run, "doc_id long, item_id long, windows long, edits int")
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(
        F.sum("windows").alias("windows"), F.min("edits").alias("edits"))
