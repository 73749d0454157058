"""Near-duplicate texts by an inverted join over MinHash signatures.

Every text becomes the set of its word shingles and a signature of
``COORDINATES`` minimum hashes. Texts with equal sets are one class. Each
class is posted under its (coordinate, value) pairs, rarest pairs first. Two
signatures that agree in ``MIN_MATCHES`` coordinates must share a pair among
the first ``COORDINATES - MIN_MATCHES + 1`` of both, so only that prefix is
joined, and a text whose pairs are mostly its own is skipped at once. Lines that
many texts have in common can still chain these together, so groups of more than
``BLOCK`` classes are divided by a join over their rarest shingles. Within the
candidate groups that are left, coinciding coordinates are counted and the pairs
that reach ``MIN_MATCHES`` are confirmed on the full shingle sets.

Only links to the smallest connected member leave a group, never all pairs.
Groups of more than ``BLOCK`` classes are dealt out in blocks that all hold
one common block; classes that this leaves outside the group's main component
are then compared with every block, so that no link is lost.

At a similarity of 0.8, two signatures of 32 coordinates agree in fewer than
16 of them about once in 20,000 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.connected import components
from cohortlab.llm.textscan import LOWER, WHITE_SPACE, mix, segments, span_hashes, word_bounds
from cohortlab.session import ensure_checkpoint_dir, ship_package

COORDINATES = 32
MIN_MATCHES = 16
BLOCK = 256

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _rng.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
_PART = 4096
_ORDER = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted, distinct 64-bit hashes of its shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer than ``words`` words has one shingle, the whole of it;
    one without words has none.
    """
    for _, data, offsets in segments(texts):
        data = LOWER[data]
        starts, ends, first = word_bounds(data, offsets, WHITE_SPACE)
        hashes = span_hashes(data, starts, ends)
        joined = hashes[:max(0, len(hashes) - words + 1)].copy()
        for k in range(1, words):
            joined = joined * _ORDER[0] + hashes[k:k + len(joined)]
        joined = mix(joined)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= words:
                yield np.unique(joined[a:b - words + 1])
            else:
                places = np.arange(1, b - a + 1, dtype=np.uint64) * _ORDER[1]
                yield np.unique(mix(mix(hashes[a:b] + places).sum(keepdims=True)))[:b - a]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every coordinate's hash over a set that is not empty.

    Hashes have 64 bits, so that texts with nothing in common share a value by
    chance hardly ever, however many there are."""
    parts = range(0, len(shingles), _PART)
    return np.min([((shingles[k:k + _PART, None] ^ _MASKS) * _FACTORS).min(axis=0) for k in parts], axis=0)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for found in shingle_sets(batch.column(1), words):
                sizes.append(len(found))
                keys.append(found.sum(dtype=np.uint64).tobytes()
                            + np.bitwise_xor.reduce(mix(found), initial=np.uint64(0)).tobytes())
                signatures.append(signature(found).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "signature"])
    return run


def _sets(words: int):
    """The shingles of each text, with its id and component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column(2), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "component", "shingles"])
    return run


def _sharing_rare_keys(postings: DataFrame) -> DataFrame:
    """Connect ids that share a key within the rarest keys of both.

    ``postings`` has an id, its set (``owner``), a key of the set, the set's
    ``size`` and how many of its keys, rarest first, count (``prefix``)."""
    shared = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = Window.partitionBy("owner")
    rare = (postings.join(shared, "key")
            .withColumn("place", F.row_number().over(own.orderBy("n", "key"))
                        + F.col("size") - F.count(F.lit(1)).over(own))
            .where("place <= prefix").select("id", "owner", "key"))
    first = rare.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (rare.join(first.drop("n"), "key").withColumn("low", F.min("first").over(own))
            .select(F.explode(F.array("id", "first")).alias("id"), "low").where("id != low"))


def _candidates(classes: DataFrame) -> DataFrame:
    """Connect classes whose signatures may agree in ``MIN_MATCHES`` coordinates."""
    return _sharing_rare_keys(classes.select("rep", F.posexplode("signature")).select(
        F.col("rep").alias("id"), F.col("rep").alias("owner"), F.xxhash64("pos", "col").alias("key"),
        F.lit(COORDINATES).alias("size"), F.lit(COORDINATES - MIN_MATCHES + 1).alias("prefix")))


def _candidates_by_shingles(crowded: DataFrame, words: int, similarity: int) -> DataFrame:
    """Connect texts of the same component whose shingles may be similar enough.

    Two such sets must share one of their rarest shingles: as many as each may
    have apart from the other, and one more."""
    sets = crowded.select("doc_id", "component", "text").mapInArrow(
        _sets(words), "doc_id long, component long, shingles array<long>").withColumn(
            "owner", F.monotonically_increasing_id())
    size = F.size("shingles")
    return _sharing_rare_keys(
        sets.select(F.col("doc_id").alias("id"), "owner", "component",
                    size.alias("size"), F.floor(size * (100 - similarity) / 100 + 1).alias("prefix"),
                    F.explode("shingles").alias("key"))
        .withColumn("key", F.xxhash64("component", "key")))


def _links(words: int, similarity: int):
    """Links among the texts of one block: each to the smallest connected id."""
    def run(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
        ids = rows["doc_id"].to_numpy()[order]
        texts = rows["text"].combine_chunks()
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        found = list(shingle_sets(texts, words))
        found = [found[i] for i in order]
        signatures = np.array([signature(s) for s in found])
        matches = np.zeros((len(ids), len(ids)), np.uint8)
        for k in range(COORDINATES):
            matches += signatures[:, k, None] == signatures[None, :, k]
        linked = matches >= MIN_MATCHES
        if linked.sum() > len(ids):
            sizes = np.array([len(s) for s in found])
            common = _common(found)
            linked &= 100 * common >= similarity * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(linked, True)
        label, before = np.arange(len(ids)), None
        while before is None or (label != before).any():
            before = label
            label = np.where(linked, label[None, :], len(ids)).min(axis=1)
            label = label[label]
        apart = ids != ids[label]
        return pa.table({"a": ids[apart], "b": ids[label][apart]})
    return run


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    values, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = np.cumsum(counts > 1) - 1
    shared = counts[at] > 1
    owner, column = owner[shared], column[at[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += (held @ held.T).astype(np.int64)
    return common


def _with_facts(rows: DataFrame, node: str, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``facts`` about components of more than ``BLOCK`` members to ``rows``.

    The rows of a component are spread over ``BLOCK`` keys, with a copy of its
    facts for each, which adds no more rows than the component has itself.
    """
    places = F.explode(F.sequence(F.lit(0), F.lit(BLOCK - 1)))
    return (rows.withColumn("spread", F.pmod(F.xxhash64(node, F.lit(2)), F.lit(BLOCK)).cast("int"))
            .join(facts.withColumn("spread", places), ["component", "spread"], how).drop("spread"))


def _crowded(groups: DataFrame) -> DataFrame:
    """The components of more than ``BLOCK`` members, with their number."""
    return groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)


def _without_chains(crowded: DataFrame, words: int, similarity: int) -> DataFrame:
    """The texts of crowded components, divided by their shingles and dealt out in blocks.

    Common lines chain short texts together by a few coordinates, more of them
    the larger the corpus is. Few of these texts share a rare shingle too."""
    groups = components(_candidates_by_shingles(crowded, words, similarity))
    sizes = _crowded(groups).select("component", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    groups = (_with_facts(groups, "node", sizes, "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    return crowded.drop("component").join(groups, crowded["doc_id"] == groups["node"]).select(
        "doc_id", "text", "component", "blocks", "block").checkpoint()


def near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``similarity`` per cent. ``component_id``
    is the smallest id that links lead to, and ``kept`` marks the document
    that has it. Null, empty and blank texts have no shingles and no links.
    Rows that repeat an id count as one document with the shingles of all of
    them linked together; rows with a null id are kept and linked with nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = texts.mapInArrow(
        _sketches(words),
        "doc_id long, n_shingles long, set_key binary, signature array<long>").checkpoint()
    members = sketches.where("n_shingles > 0 and doc_id is not null")
    reps = members.groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    classes = members.withColumnRenamed("doc_id", "rep").join(
        reps, ["set_key", "rep"], "left_semi").select("rep", "signature")
    groups = components(_candidates(classes))
    # Only texts with a candidate are kept from here on: the whole corpus is shuffled once.
    held = texts.join(groups, texts["doc_id"] == groups["node"]).select("doc_id", "text", "component").checkpoint()
    compared = held.withColumn("blocks", F.lit(1)).withColumn("block", F.lit(0))
    crowded = _crowded(groups).select("component").checkpoint()
    if not crowded.isEmpty():
        # One row for more than BLOCK texts, small enough to send to every task.
        crowded = F.broadcast(crowded)
        compared = compared.join(crowded, "component", "left_anti").unionByName(
            _without_chains(held.join(crowded, "component", "left_semi"), words, similarity))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    confirm = _links(words, similarity)
    links = (compared.withColumn("block", F.explode(
                 F.when(F.col("block") == 0, everywhere).otherwise(F.array("block"))))
             .select("doc_id", "text", "component", "block")
             .groupBy("component", "block").applyInArrow(confirm, "a long, b long").checkpoint())
    divided = compared.where("blocks > 1")
    if not divided.isEmpty():
        links = links.union(_late_links(divided, components(links), confirm))
    joined = components(links)
    named = (reps.join(joined, reps["rep"] == joined["node"], "left")
             .select("set_key", F.coalesce("component", "rep").alias("component_id")))
    return (sketches.join(named, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _late_links(divided: DataFrame, joined: DataFrame, confirm) -> DataFrame:
    """Links of the classes outside their group's main component with any
    class of the group, for groups that were compared in several blocks."""
    placed = divided.join(joined, divided["doc_id"] == joined["node"], "left").select(
        "doc_id", "text", divided["component"], "blocks", "block",
        F.coalesce(joined["component"], "doc_id").alias("part"))
    parts = placed.groupBy("component", "part").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("component").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    outside = _with_facts(placed, "doc_id", main).where("part != main")
    slices = outside.groupBy("component").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("slices"))
    outside = _with_facts(outside, "doc_id", slices).select(
        "doc_id", "text", "component",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("slices")).cast("int").alias("slice"))
    inside = _with_facts(placed, "doc_id", slices).select(
        "doc_id", "text", "component", "block",
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    return (inside.union(outside).groupBy("component", "block", "slice")
            .applyInArrow(confirm, "a long, b long"))
