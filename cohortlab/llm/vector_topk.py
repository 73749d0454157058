"""Exact top-k search by inner product with a bit-sliced index.

The index keeps the leading bits of every vector component as bitmaps, one bit
per row. For a query, the slices of all components are added up, weighted by
the query's own bits, with carry-save additions on whole bitmaps. The sums are
again bit slices; walking them from the most significant one down selects the
best rows. What the left-out bits can add is bounded, so every row within that
bound of the k-th sum is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import ensure_checkpoint_dir, ship_package

BLOCK_ROWS = 16384
QUERY_BLOCK = 4096
SLICES = 6


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Booleans (last axis) as 64-bit words."""
    short = -flags.shape[-1] % 64
    flags = np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, short)])
    return np.ascontiguousarray(np.packbits(flags, axis=-1, bitorder="little")).view(np.uint64)


def add_bitmaps(planes: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Sum bitmaps of weight 2**plane per row; the result's slices, lowest first."""
    result, plane = [], 0
    while any(planes.values()):
        stack = planes.pop(plane, [])
        held = np.concatenate(stack) if stack else None
        while held is not None and len(held) > 1:
            third = len(held) // 3
            if third:
                a, b, c = held[:third], held[third:2 * third], held[2 * third:3 * third]
                half = a ^ b
                carry, held = (a & b) | (half & c), np.concatenate([half ^ c, held[3 * third:]])
            else:
                carry, held = held[:1] & held[1:], held[:1] ^ held[1:]
            planes.setdefault(plane + 1, []).append(carry)
        result.append(held)
        plane += 1
    return result


class BitSlicedIndex:
    """Integer vectors with the leading bits of each component as bitmaps."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0)
        spread = int((vectors.max(axis=0) - self.low).max())
        self.dropped = max(0, spread.bit_length() - SLICES)
        coarse = (vectors - self.low).T >> self.dropped
        self.width = max(1, min(SLICES, spread.bit_length()))
        self.slices = np.stack([pack_bits((coarse >> b) & 1 == 1) for b in range(self.width)])
        self.rows = pack_bits(np.ones(len(ids), bool))

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the k with the largest inner products."""
        if len(self.ids) <= k:
            return np.arange(len(self.ids))
        size = np.abs(query)
        slices = np.where((query < 0)[None, :, None], ~self.slices, self.slices)
        planes: dict[int, list[np.ndarray]] = {}
        for bit in range(int(size.max()).bit_length()):
            chosen = np.flatnonzero((size >> bit) & 1)
            for b in range(self.width):
                planes.setdefault(bit + b, []).append(slices[b, chosen])
        sums = [s[0] if s is not None else np.zeros_like(self.rows) for s in add_bitmaps(planes)]
        best, tied, threshold = np.zeros_like(self.rows), self.rows, 0
        for plane in range(len(sums) - 1, -1, -1):
            more = best | (tied & sums[plane])
            if int(np.bitwise_count(more).sum()) >= k:
                tied, threshold = tied & sums[plane], threshold | 1 << plane
            else:
                best, tied = more, tied & ~sums[plane]
        # The left-out low bits of a component are worth at most this in all.
        gap = int(size.sum()) if self.dropped else 0
        return self._at_least(sums, threshold - gap)

    def _at_least(self, sums: list[np.ndarray], bound: int) -> np.ndarray:
        above, equal = np.zeros_like(self.rows), self.rows
        for plane in range(len(sums) - 1, -1, -1) if bound > 0 else ():
            if bound >> plane & 1:
                equal = equal & sums[plane]
            else:
                above, equal = above | (equal & sums[plane]), equal & ~sums[plane]
        found = (above | equal) if bound > 0 else self.rows
        return np.flatnonzero(np.unpackbits(found.view(np.uint8), bitorder="little")[:len(self.ids)])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best rows but the query's own, ties to smaller ids."""
        rows = self.candidates(query, k + int((self.ids == query_id).sum()))
        rows = rows[self.ids[rows] != query_id]
        scores = self.vectors[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][order], scores[order]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather a task's rows in blocks, as large arrays make for few steps."""
    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([np.concatenate(ids).tobytes()], pa.binary()),
             pa.array([np.concatenate(vectors).tobytes()], pa.binary())], ["ids", "vectors"])

    ids, vectors, n = [], [], 0
    for batch in batches:
        ids.append(batch.column(0).to_numpy())
        vectors.append(batch.column(1).flatten().to_numpy())
        n += len(batch)
        if n >= BLOCK_ROWS:
            yield block()
            ids, vectors, n = [], [], 0
    if n:
        yield block()


def integer_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id and floor(scale * component) per component. Vectors that are
    null, empty or hold a null or non-finite component are left out."""
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(sound & (F.size(values) > 0) & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(values, lambda x: F.floor(x * scale)).alias("vector")))


def top_products(embeddings: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest integer inner
    products of every row that meets ``is_query`` with all other rows.

    Equal scores go to the smaller id, and fewer rows come back where there
    are fewer. Vectors are compared with those of equal length. Repeated ids
    count once. Queries are searched in blocks of ``QUERY_BLOCK`` against the
    index, which is built once and kept in the checkpoint folder.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    vectors = integer_vectors(embeddings, scale).dropDuplicates(["vec_id"]).checkpoint()
    dimensions = [r[0] for r in vectors.select(F.size("vector")).distinct().collect()]
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for size in dimensions:
        own = vectors.where(F.size("vector") == size)
        index = own.mapInArrow(_blocks, "ids binary, vectors binary").checkpoint()
        queries = own.where(is_query)
        for block in _query_blocks(queries):
            found = found.union(_search(index, spark.sparkContext.broadcast(block), size, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    block = []
    for row in queries.toLocalIterator(prefetchPartitions=True):
        block.append((row["vec_id"], np.array(row["vector"], np.int64)))
        if len(block) == QUERY_BLOCK:
            yield block
            block = []
    if block:
        yield block


def _search(index: DataFrame, queries, size: int, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors in zip(*(c.to_pylist() for c in batch.columns)):
                held = BitSlicedIndex(np.frombuffer(ids, np.int64),
                                      np.frombuffer(vectors, np.int64).reshape(-1, size))
                results = [(i, *held.search(i, query, k)) for i, query in queries.value]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([r[0] for r in results], [len(r[1]) for r in results])),
                     pa.array(np.concatenate([r[1] for r in results])),
                     pa.array(np.concatenate([r[2] for r in results]))],
                    ["query_id", "vec_id", "score"])

    return index.mapInArrow(run, "query_id long, vec_id long, score long")
