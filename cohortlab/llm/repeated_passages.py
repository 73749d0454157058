"""Remove passages that occur more than once, with arrays of longest earlier matches.

Texts are byte strings, and a passage counts as repeated when ``length`` bytes
in a row start at another place too. In suffix order, the nearest suffixes that
start earlier (later) in the corpus share the longest beginning with a suffix
among all that start earlier (later), so two neighbours tell whether any place
holds the same passage.

One suffix array over all documents would fit no machine, so suffixes are
dealt out such that equal passages meet. Every window of ``length`` bytes picks
the ``GRAM`` bytes in it with the smallest hash; neighbouring windows that pick
the same ones form a *fragment*. Equal windows pick equal grams, so

1. grams that occur once are done: nothing around them is repeated;
2. a gram with one kind of fragment is done too: all its windows are repeated;
3. of the other grams, one fragment of each kind is cut from its document, and
   the suffixes of those that share a gram are sorted together.

Grams with more than ``TOGETHER`` kinds of fragments, such as the ends of a passage that
a third of all documents hold, would fill a task. Their windows are counted by
digest instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.textscan import segments, span_hashes
from cohortlab.session import ensure_checkpoint_dir, ship_package

LENGTH = 200
GRAM = 40
TOGETHER = 4096
FREQUENT = 1000
PIECE = 1 << 20

FRAGMENTS = "doc_id long, text_hash long, start int, width int, gram long, fragment long"


def _least_in_window(values: np.ndarray, window: int) -> np.ndarray:
    """The minimum of every ``window`` neighbouring values."""
    padded = np.full(-(-len(values) // window) * window, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - window + 1
    return np.minimum(behind[:n], ahead[window - 1:window - 1 + n])


def fragments(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(text, start, width, gram, fragment) of all fragments of some texts.

    ``width`` windows start in a fragment, the first at byte ``start`` of the
    text; ``gram`` and ``fragment`` are hashes."""
    ends = offsets[1:] - length
    valid = np.zeros(len(data) + 1, np.int32)
    some = ends >= offsets[:-1]
    np.add.at(valid, offsets[:-1][some], 1)
    np.add.at(valid, ends[some] + 1, -1)
    windows = np.flatnonzero(np.cumsum(valid))
    if not len(windows):
        return (np.zeros(0, np.int64),) * 5
    places = np.arange(len(data) - gram + 1)
    grams = span_hashes(data, places, places + gram)
    # The place in the low bits lets the leftmost of equal grams win.
    low = np.uint64((1 << 24) - 1)
    picked = (_least_in_window((grams & ~low) | places.astype(np.uint64), length - gram + 1)[windows] & low).astype(np.int64)
    new = np.ones(len(windows), bool)
    new[1:] = (picked[1:] != picked[:-1]) | (np.diff(windows) > 1)
    first = np.flatnonzero(new)
    width = np.diff(np.append(first, len(windows)))
    start = windows[first]
    text = np.searchsorted(offsets, start, "right") - 1
    return (text, start - offsets[text], width, grams[picked[first]].view(np.int64),
            span_hashes(data, start, start + width + length - 1).view(np.int64))


def _pieces(texts: pa.Array, length: int, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, first byte, bytes, offsets) of whole texts, or of overlapping
    parts of a long one, which have each window once."""
    for row, data, offsets in segments(texts, size):
        if len(offsets) > 2:
            yield row, 0, data, offsets
        else:
            for at in range(0, len(data), size):
                part = data[at:at + size + length - 1]
                yield row, at, part, np.array([0, len(part)])


def _fragment_rows(length: int, gram_size: int, piece: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in FRAGMENTS.split(", ")]
        for batch in batches:
            for row, at, data, offsets in _pieces(batch.column(2), length, piece):
                text, start, width, gram, fragment = fragments(data, offsets, length, gram_size)
                if len(text):
                    of = pa.array(text + row)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(of), batch.column(1).take(of), pa.array((start + at).astype(np.int32)),
                         pa.array(width.astype(np.int32)), pa.array(gram), pa.array(fragment)], names)
    return run


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix of ``data`` by its first ``length`` bytes, 8 or more.

    Suffixes that share these bytes have equal ranks. Ranks by 8 bytes treble
    their reach in every round, or double it where three do not fit one number."""
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    words = np.zeros(len(data) + length, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k:k + len(words)]
    rank, reach = np.unique(words, return_inverse=True)[1], 8
    while reach < length:
        kinds, joined, own = int(rank.max(initial=0)) + 1, rank, reach
        for _ in range(2 if kinds < 1 << 21 else 1):
            step = min(reach, length - own)
            after = np.zeros_like(rank)
            after[:len(rank) - (own - reach + step)] = rank[own - reach + step:]
            joined, own = joined * kinds + after, own + step
        rank, reach = np.unique(joined, return_inverse=True)[1], own
    return rank[:len(data)]


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each one, or -1."""
    found = np.arange(-1, len(values) - 1)
    open_ = np.arange(len(values))
    while len(open_):
        open_ = open_[found[open_] >= 0]
        open_ = open_[values[found[open_]] > values[open_]]
        found[open_] = found[found[open_]]
    return found


def earlier_matches(ranks: np.ndarray) -> np.ndarray:
    """For suffixes in the order of the corpus: an earlier one of equal rank, or -1.

    The longest earlier match of a suffix is the nearest one before or after it
    in suffix order that starts earlier, so no others need a look."""
    order = np.argsort(ranks, kind="stable")
    before = _nearest_smaller(order)
    after = len(order) - 1 - _nearest_smaller(order[::-1])[::-1]
    found = np.full(len(order), -1)
    for near in (np.where(after == len(order), -1, after), before):
        known = np.flatnonzero(near >= 0)
        known = known[ranks[order[known]] == ranks[order[near[known]]]]
        found[order[known]] = order[near[known]]
    return found


def repeated_windows(texts: list[bytes], length: int, earlier_only: bool) -> list[np.ndarray]:
    """For each fragment the windows that also start elsewhere, or only those
    that start earlier too. Fragments are given in the order of the corpus."""
    sizes = np.array([len(t) for t in texts])
    widths = sizes - length + 1
    begin = np.cumsum(widths) - widths
    places = np.arange(widths.sum()) + np.repeat(np.cumsum(sizes) - sizes - begin, widths)
    match = earlier_matches(suffix_ranks(np.frombuffer(b"".join(texts), np.uint8), length)[places])
    repeated = match >= 0
    if not earlier_only:
        repeated[match[repeated]] = True
    return [np.flatnonzero(part) for part in np.split(repeated, begin[1:])]


RUNS = pa.struct([("first", pa.int32()), ("last", pa.int32())])


def runs_of(windows: list[np.ndarray]) -> pa.Array:
    """For each sorted array the runs of neighbouring numbers in it."""
    found = np.concatenate([np.zeros(0, np.int64), *windows]).astype(np.int32)
    begin = np.cumsum([0, *map(len, windows)])
    new = np.ones(len(found) + 1, bool)
    new[1:-1] = np.diff(found) != 1
    new[begin] = True
    first = np.flatnonzero(new)
    runs = pa.StructArray.from_arrays([pa.array(found[first[:-1]]), pa.array(found[first[1:] - 1])], fields=list(RUNS))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, begin).astype(np.int32)), runs)


def _sorted_together(length: int, earlier_only: bool, piece: int):
    """Compare the fragments of each gram; all rows of a gram are neighbours."""
    def resolve(rows: list[tuple]) -> pa.RecordBatch:
        # Rows of equal id and text bring each fragment again.
        rows = sorted({r[:2]: r for r in rows}.values(), key=lambda r: r[2:5])
        found = repeated_windows([r[5] for r in rows], length, earlier_only)
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             runs_of(found)], ["gram", "fragment", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > piece and row[0] != held[-1][0]:
                    yield resolve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[5])
        if held:
            yield resolve(held)
    return run


def _join_counted(rows: DataFrame, facts: DataFrame, keys: list[str], count: str) -> DataFrame:
    """``rows`` with the ``facts`` about their keys, without rows that have none.

    Facts about the ``FREQUENT`` keys with the largest ``count`` are broadcast. The
    rows they serve get a random first key, a long, for the join with the other facts.
    """
    first, *others = keys
    fact = F.struct(first, *[c for c in facts.columns if c not in keys])
    top = facts.orderBy(F.desc(count), *keys).limit(FREQUENT).select(*keys, fact.alias("top"))
    marked = rows.join(F.broadcast(top), keys, "left").withColumn(
        first, F.when(F.col("top").isNull(), F.col(first)).otherwise(F.xxhash64("doc_id", "start")))
    return (marked.join(facts.select(*keys, fact.alias("fact")), keys, "left")
            .withColumn("fact", F.coalesce("top", "fact")).where("fact is not null")
            .select(*[c for c in rows.columns if c != first], "fact.*"))


def _same_text(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])


def _compared(kinds: DataFrame, texts: DataFrame, length: int, earlier_only: bool) -> DataFrame:
    """(gram, fragment, windows): runs of repeated windows in the first fragment
    of each kind, for grams with several kinds."""
    several = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = (kinds.join(several, "gram").select("first.*", "gram", "fragment", (F.col("kinds") > TOGETHER).alias("crowded"))
              .groupBy("doc_id", "text_hash")
              .agg(F.collect_list(F.struct("gram", "fragment", "start", "width", "crowded")).alias("wanted")))
    cut = texts.join(wanted, _same_text(texts, wanted)).select(
        F.coalesce(texts["doc_id"], F.lit(-(1 << 63))).alias("doc_id"), texts["text_hash"], F.transform(
            "wanted", lambda w: F.struct(w["gram"].alias("gram"), w["fragment"].alias("fragment"), w["crowded"].alias("crowded"),
                                         w["start"].alias("start"), F.substring(
                F.col("data"), w["start"] + 1, w["width"] + length - 1).alias("bytes"))).alias("cut"))
    cut = cut.select("doc_id", "text_hash", F.inline("cut"))
    few = (cut.where("not crowded").repartition("gram").sortWithinPartitions("gram")
           .select("gram", "fragment", "doc_id", "text_hash", "start", "bytes")
           .mapInArrow(_sorted_together(length, earlier_only, PIECE), "gram long, fragment long, windows array<struct<first:int,last:int>>"))
    windows = F.transform(F.sequence(F.lit(0), F.length("bytes") - length),
                          lambda i: F.substring(F.col("bytes"), i + 1, F.lit(length)))
    many = (cut.where("crowded")
            .select("doc_id", "text_hash", "start", "gram", "fragment", F.posexplode(windows).alias("window", "bytes"))
            .withColumn("digest", F.xxhash64("bytes")).withColumn("check", F.hash("bytes")).drop("bytes")
            .withColumn("place", F.struct("doc_id", "text_hash", F.col("start") + F.col("window"))))
    counted = many.groupBy("digest", "check").agg(F.count(F.lit(1)).alias("copies"), F.min("place").alias("earliest"),
                                           F.max("place").alias("latest")).where("earliest != latest")
    again = _join_counted(many, counted, ["digest", "check"], "copies")
    if earlier_only:
        again = again.where("place != earliest")
    return few.union(again.groupBy("gram", "fragment").agg(F.collect_list(F.struct(F.col("window").alias("first"), F.col("window").alias("last")))))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans of every text and take them out."""
    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    for batch in batches:
        merged, kept = [], []
        for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            runs: list[dict] = []
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                if runs and start <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(stop, runs[-1]["stop"])
                else:
                    runs.append({"start": start, "stop": stop})
            merged.append(runs)
            if runs:
                borders = [0, *[b for r in runs for b in (r["start"], r["stop"])], len(data)]
                data = b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2]))
            kept.append(data)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()), pa.array(merged, pa.list_(span)),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Documents without their repeated passages: doc_id, n_bytes, removed, kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A byte is
    removed if it lies in ``length`` bytes that also start at another place, in
    the same document or another; ``length`` is 8 or more. With ``keep_first`` the first of all copies
    stays, in the order of doc_id (nulls first), then place. ``removed`` lists
    the runs of removed bytes (stop exclusive) and ``kept`` holds the others,
    which may cut a letter of several bytes. Passages are judged on the texts
    as they come, not on what is left. Null texts are empty. Rows with equal id
    and text are copies of each other, and with ``keep_first`` all of them
    keep what the first keeps.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
                         .otherwise(F.hash("text")).alias("text_hash"), "text")
    pieces = texts.mapInArrow(_fragment_rows(length, min(GRAM, length), PIECE), FRAGMENTS)
    # Written once, since the join below reads these counts twice and would cut and hash all texts for each.
    grams = pieces.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    found = _join_counted(pieces, grams, ["gram"], "n").drop("n").checkpoint()
    place = F.struct("doc_id", "text_hash", "start", "width")
    kinds = found.groupBy("gram", "fragment").agg(
        F.count(F.lit(1)).alias("copies"), F.min(place).alias("first")).checkpoint()
    texts = texts.select("doc_id", "text_hash", F.col("text").cast("binary").alias("data"))
    compared = _compared(kinds, texts, length, keep_first)
    facts = kinds.join(compared, ["gram", "fragment"], "left").select("gram", "fragment", "copies", "first", "windows")
    whole = ~place.eqNullSafe(F.col("first")) if keep_first else F.col("copies") > 1
    spans = F.when(whole, F.array(F.struct(F.col("start"), (F.col("start") + F.col("width") + length - 1).alias("stop")))) \
        .otherwise(F.transform("windows", lambda w: F.struct(
            (F.col("start") + w["first"]).alias("start"), (F.col("start") + w["last"] + length).alias("stop"))))
    spans = (_join_counted(found, facts, ["gram", "fragment"], "copies").select("doc_id", "text_hash", spans.alias("spans"))
             .groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    return (texts.join(spans, _same_text(texts, spans), "left").select(texts["doc_id"], "data", "spans")
            .mapInArrow(_cut_out, "doc_id long, n_bytes long, removed array<struct<start:int,stop:int>>, kept binary"))
