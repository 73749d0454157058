"""Group the spellings of words that differ by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Instead of comparing words, every word's possible edits are looked
up in Bloom filters of the vocabulary: one filter per word length, cut into
slices of bounded size, where a word sets a few bits of one 64-bit block.
As many slices as fit a fixed number of words are broadcast at a time. Only edits that
a filter lets through are shuffled, to an exact join with the vocabulary that
removes the false ones.

Each pair is found from one side alone: the longer word deletes a letter, and
the word with the later letter replaces it by the earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.textscan import mix
from cohortlab.session import ensure_checkpoint_dir, ship_package

WORD = r"[A-Za-zÀ-ÿ]+"
ALPHABET = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]

SLICE_WORDS = 1 << 20       # words of one filter, 2 MB at most
BROADCAST_WORDS = 1 << 24   # words of all filters that are broadcast together, 32 MB
WORDS_PER_BLOCK = 4
LONGEST = 64                # longer words share a filter
_PROBES = 1 << 21           # edits held at once

_LETTERS = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, list[str]]]:
    """(length, places, words) for each word length, in bounded pieces."""
    found = np.array(words.to_pylist(), object)
    lengths = np.array([len(w) for w in found], int)
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        step = max(1, _PROBES // (length * len(ALPHABET)))
        for at in range(0, len(places), step):
            part = places[at:at + step]
            yield length, part, found[part].tolist()


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The four bits of its block that a word sets."""
    one, low = np.uint64(1), np.uint64(63)
    return np.bitwise_or.reduce([one << ((hashes >> np.uint64(6 * k)) & low) for k in range(4)])


def build_filter(hashes: np.ndarray, slices: int) -> np.ndarray:
    """Blocked Bloom filter of one slice's word hashes."""
    blocks = np.zeros(len(hashes) // WORDS_PER_BLOCK + 1, np.uint64)
    np.bitwise_or.at(blocks, (hashes >> np.uint64(24)) // np.uint64(slices) % np.uint64(len(blocks)), _bits(hashes))
    return blocks


def _slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    return (hashes >> np.uint64(24)) % np.uint64(slices)


class Filters:
    """Filters by (length, slice), and the number of slices of each length."""

    def __init__(self, slices: dict[int, int], blocks: dict[tuple[int, int], bytes]):
        self.slices = slices
        self.blocks = {key: np.frombuffer(b, np.uint64) for key, b in blocks.items()}

    def __contains__(self, length: int) -> bool:
        return min(length, LONGEST) in self.slices

    def maybe(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashed words of one length may be in the vocabulary."""
        length = min(length, LONGEST)
        slices = self.slices[length]
        home, found = _slice_of(hashes, slices), np.zeros(len(hashes), bool)
        for s in range(slices):
            if (length, s) in self.blocks:
                at, blocks = np.flatnonzero(home == s), self.blocks[length, s]
                h = hashes[at]
                bits = _bits(h)
                held = blocks[(h >> np.uint64(24)) // np.uint64(slices) % np.uint64(len(blocks))]
                found[at] = held & bits == bits
        return found


def probable_edits(words: list[str], filters: Filters) -> Iterator[tuple[int, str]]:
    """(place of the word, edited word) for all edits that pass the filters.
    The words have the same length."""
    letters = _letters(words)
    length = letters.shape[1]
    powers = _powers(length)
    terms = _LETTERS[letters] * powers
    ends = np.cumsum(terms, axis=1, dtype=np.uint64)
    total = ends[:, -1:]
    if length - 1 in filters:
        # Of equal neighbours only the last is deleted, as the others give the same word.
        last = np.ones(letters.shape, bool)
        last[:, :-1] = letters[:, :-1] != letters[:, 1:]
        rows, places = np.nonzero(last)
        shorter = mix((ends - terms + (total - ends) * _INVERSE)[rows, places])
        for k in np.flatnonzero(filters.maybe(length - 1, shorter)):
            word, i = words[rows[k]], places[k]
            yield rows[k], word[:i] + word[i + 1:]
    if length in filters:
        rest = total - terms
        for letter in ALPHABET:
            rows, places = np.nonzero(letters > letter)
            if len(rows):
                changed = mix(rest[rows, places] + _LETTERS[letter] * powers[places])
                for k in np.flatnonzero(filters.maybe(length, changed)):
                    word, i = words[rows[k]], places[k]
                    yield rows[k], word[:i] + chr(letter) + word[i + 1:]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(length, hash) of every word."""
    for batch in batches:
        for length, _, words in _by_length(batch.column(0)):
            hashes = mix((_LETTERS[_letters(words)] * _powers(length)).sum(axis=1, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(words), min(length, LONGEST))), pa.array(hashes.view(np.int64))],
                ["length", "hash"])


def _filter_of(slices: dict[int, int]):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        length, home = (k.as_py() for k in key)
        blocks = build_filter(rows["hash"].to_numpy().view(np.uint64), slices[length])
        return pa.table({"length": [length], "slice": [home], "blocks": [blocks.tobytes()]})
    return run


def _near_pairs(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every pair of near words, once."""
    spark = vocabulary.sparkSession
    schema = "word string, n long, other string"
    hashes = vocabulary.select("word").mapInArrow(_hashed, "length long, hash long").checkpoint()
    sizes = dict(hashes.groupBy("length").count().collect())  # LONGEST rows at most
    slices = {length: -(-n // SLICE_WORDS) for length, n in sizes.items()}
    rounds, room = [], 0
    for length in sorted(sizes):
        for home in range(slices[length]):
            words = min(sizes[length], SLICE_WORDS)
            if not rounds or words > room:
                rounds.append([])
                room = BROADCAST_WORDS
            rounds[-1].append((length, home))
            room -= words
    home = F.col("hash").cast("long")
    home = F.shiftrightunsigned(home, 24) % F.element_at(
        F.create_map(*[F.lit(k) for pair in slices.items() for k in pair]), F.col("length")) if slices else home
    pairs = spark.createDataFrame([], schema + ", other_n long")
    exact = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    for chosen in rounds:
        filters = (hashes.withColumn("slice", home)
                   .where(F.struct("length", "slice").isin([F.struct(F.lit(a).cast("long"), F.lit(b).cast("long"))
                                                            for a, b in chosen]))
                   .groupBy("length", "slice")
                   .applyInArrow(_filter_of(slices), "length long, slice long, blocks binary").collect())
        shared = spark.sparkContext.broadcast(
            (slices, {(r["length"], r["slice"]): bytes(r["blocks"]) for r in filters}))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            held = Filters(*shared.value)
            for batch in batches:
                for _, places, words in _by_length(batch.column(0)):
                    found = list(probable_edits(words, held))
                    rows = batch.take(pa.array(places[[k for k, _ in found]] if found else [], pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array([w for _, w in found], pa.string())], ["word", "n", "other"])

        pairs = pairs.union(vocabulary.mapInArrow(probe, schema).join(exact, "other")
                            .select("word", "n", "other", "other_n").checkpoint())
        shared.destroy()
    return pairs


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that starts at a word ends.

    Each form is several times as frequent as the word before, so chains are
    short, and every round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left").checkpoint()
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            return roots


def vocabulary(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): runs of Latin letters in ``text`` with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    return (words.where(F.length("word") >= min_length)
            .select(F.translate("word", upper, upper.lower()).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word of :func:`vocabulary` with the spelling it varies.

    ``n_near`` counts its near words. ``form`` is the most frequent of them
    (ties: the first in code-point order) with its count ``form_n``, if it is
    at least ``ratio`` times as frequent as the word, else null. ``root`` is
    where following the forms ends, the word itself if it has none. Null and
    empty texts have no words, repeated rows count each time, and columns
    other than ``text`` are ignored. An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that following forms comes to an end")
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    words = vocabulary(docs, min_length, min_count).checkpoint()
    both = _near_pairs(words).select(F.inline(F.array(
        F.struct("word", "n", F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")).alias("near")),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                 F.struct((-F.col("n")).alias("rank"), F.col("word").alias("form")).alias("near")))))
    near = both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    is_form = -F.col("near.rank") >= ratio * F.col("n")
    near = near.select("word", "n_near", F.when(is_form, F.col("near.form")).alias("form"),
                       F.when(is_form, -F.col("near.rank")).alias("form_n")).checkpoint()
    return (words.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
