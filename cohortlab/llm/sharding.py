"""Deal documents out to shards through a fixed number of virtual slots.

Texts are hashed into slots, so copies stay together; the bytes per slot are
summed; and a small table says which shard holds each slot. Only that table is
edited when shards are added or have drifted apart, so few documents move. The
table is written in versions.

A text with so many copies that it would weigh a shard down gets slots of its
own. They stand in the same table, so every other text keeps its slot for good.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.sequence import sequence_numbers
from cohortlab.session import ensure_checkpoint_dir
from cohortlab.sources.current import newest_version

SLOTS = 4096
HEAVY_SHARE = 16
PARTS = 64
NUMBERING_BUCKETS = 8192


def sized_texts(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32, text_key and virtual_slot of every document.

    ``size`` is the UTF-8 length plus 1; null texts count as empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        F.pmod(F.xxhash64(text), F.lit(slots)).cast("int").alias("virtual_slot")).checkpoint()


def heavy_texts(sized: DataFrame, shards: int, slots: int = SLOTS,
                held: dict[int, tuple[int, int]] | None = None) -> dict[int, tuple[int, int]]:
    """The slots of texts that get their own: text key to (first slot, slots).

    A text whose copies weigh more than a shard's fair share is divided over many
    slots, one with more than a sixteenth of it gets a single slot. Those in
    ``held`` keep theirs, unless one slot has become too few.
    """
    weights = slot_weights(sized)
    fair = sum(weights.values()) / shards
    crowded = [slot for slot, size in weights.items() if size > fair / HEAVY_SHARE]
    found = dict(held or {})
    if crowded:
        texts = (sized.where(F.col("virtual_slot").isin(crowded)).groupBy("text_key").agg(F.sum("size").alias("size"))
                 .where(F.col("size") > fair / HEAVY_SHARE).collect())  # at most 16 for each shard
        free = max([slots, *(first + n for first, n in found.values())])
        for key, size in sorted((r["text_key"], r["size"]) for r in texts):
            parts = PARTS * -(-size // max(1, int(fair))) if size > fair else 1
            if key not in found or found[key][1] < parts and found[key][1] == 1:
                found[key] = free, parts
                free += parts
    return found


def divide(sized: DataFrame, heavy: dict[int, tuple[int, int]]) -> DataFrame:
    """Move the ``heavy`` texts to their own slots, by document id."""
    if not heavy:
        return sized
    own = sized.sparkSession.createDataFrame([(key, *v) for key, v in heavy.items()], "text_key long, first int, parts int")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    return (sized.join(F.broadcast(own), "text_key", "left")
            .withColumn("virtual_slot", F.coalesce(F.col("first") + part, "virtual_slot")).drop("first", "parts"))


def with_slots(docs: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """:func:`sized_texts` with heavy texts in slots of their own."""
    sized = sized_texts(docs, slots)
    return divide(sized, heavy_texts(sized, shards, slots))


def slot_weights(placed: DataFrame) -> dict[int, int]:
    """Bytes per slot; at most ``SLOTS`` rows for each shard reach the driver."""
    return {r[0]: r[1] for r in placed.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def balance(weights: dict[int, int], shards: int, held: dict[int, int] | None = None,
            slack: float = 0.002) -> dict[int, int]:
    """Slot to shard. Slots in ``held`` stay where they are, as long as their
    shard has no more than ``1 + slack`` times its share; the others go, largest
    first, to the lightest shard."""
    loads = [0] * shards
    result, free = {}, []
    share = sum(weights.values()) / shards
    for slot in sorted(weights):
        shard = (held or {}).get(slot)
        if shard is not None and shard < shards and loads[shard] + weights[slot] <= share * (1 + slack):
            result[slot] = shard
            loads[shard] += weights[slot]
        else:
            free.append(slot)
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in sorted(free, key=lambda s: (-weights[s], s)):
        load, shard = heapq.heappop(heap)
        result[slot] = shard
        heapq.heappush(heap, (load + weights[slot], shard))
    return result


def write_map(spark: SparkSession, slots: dict[int, int], folder: str, version: int,
              heavy: dict[int, tuple[int, int]] | None = None) -> DataFrame:
    """Write the slot-to-shard map as ``folder/version=N`` and read it back.
    An existing version is not overwritten. Slots that belong to a heavy text
    carry its key."""
    path = f"{folder.rstrip('/')}/version={version}"
    owner = {first + k: key for key, (first, n) in (heavy or {}).items() for k in range(n)}
    rows = [(slot, shard, owner.get(slot)) for slot, shard in sorted(slots.items())]
    spark.createDataFrame(rows, "virtual_slot int, shard int, text_key long").coalesce(1).write.parquet(path)
    return spark.read.parquet(path).select("virtual_slot", "shard")


def read_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    return {r[0]: r[1] for r in spark.read.parquet(
        f"{folder.rstrip('/')}/version={version}").select("virtual_slot", "shard").collect()}


def read_heavy_texts(spark: SparkSession, folder: str, version: int) -> dict[int, tuple[int, int]]:
    """The heavy texts of a map, as :func:`heavy_texts` gives them."""
    held = spark.read.parquet(f"{folder.rstrip('/')}/version={version}").where("text_key is not null")
    return {r["text_key"]: (r["first"], r["n"]) for r in held.groupBy("text_key").agg(
        F.min("virtual_slot").alias("first"), F.count(F.lit(1)).alias("n")).collect()}


def place(placed: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each document's shard and its place there, gapless from 0.

    Documents with equal ids get places of their own, in any order. Rows are
    numbered in buckets by id, which are even whatever a slot holds.
    """
    bucket = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(NUMBERING_BUCKETS))
    return sequence_numbers(
        placed.join(F.broadcast(slot_map), "virtual_slot"), ["doc_id", "text_crc32"],
        bucket, ["shard"], "slot").withColumn("slot", F.col("slot").cast("long") - 1)


def shard_documents(docs: DataFrame, folder: str, shards: int) -> DataFrame:
    """Place all documents by the newest map in ``folder``, after editing it where
    shards were added or have drifted apart. The edited map is the next version;
    without one, the first is drawn up. Documents whose slot stays do not move.
    """
    spark = docs.sparkSession
    version = newest_version(spark, folder)
    held = read_map(spark, folder, version) if version else dict.fromkeys(range(SLOTS))
    sized = sized_texts(docs)
    heavy = heavy_texts(sized, shards, held=read_heavy_texts(spark, folder, version) if version else None)
    placed = divide(sized, heavy)
    own = [first + k for first, n in heavy.values() for k in range(n)]
    weights = dict.fromkeys([*held, *own], 0) | slot_weights(placed)
    slots = balance(weights, shards, held)
    return place(placed, write_map(spark, slots, folder, version + 1, heavy))
