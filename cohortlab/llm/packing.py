"""Pack documents into training sequences together with related documents.

The token ids of all documents are written once. Document frequencies over all
of them give each document its heaviest terms, and documents are sorted by the
ones that most others share, so related documents lie side by side wherever
they were read. Shards of bounded size are cut from this order.

Each shard gets an inverted index with BM25 weights over its token ids. A
sequence starts with an unused document; its rarest terms fetch the unused
neighbours, best first, which fill the window. The document that reaches the
window's end is cut there, and its rest starts the next sequence, so all
windows but a shard's last are full. The last one is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.textscan import segments
from cohortlab.llm.tokenizing import word_tokenizer
from cohortlab.session import scratch_path, ship_package

SHARD_DOCS = 2000
SHARD_TOKENS = 2_000_000
QUERY_TERMS = 12
COMMON = 0.2
K1, B = 1.2, 0.75

TERM_BITS = 21
PATH_TERMS = 3
BLOCK = 500


class Corpus(NamedTuple):
    """What BM25 needs to know about all documents."""

    n: int
    mean_size: float
    df: np.ndarray  # documents that hold each term

    def useful(self, term: np.ndarray) -> np.ndarray:
        """Whether a term is in more than one document, but not in too many."""
        df = self.df[term]
        return (df > 1) & (df <= max(2, COMMON * self.n))

    def weight(self, term: np.ndarray, tf: np.ndarray, size: np.ndarray) -> np.ndarray:
        df = self.df[term]
        idf = np.log(1 + (self.n - df + 0.5) / (df + 0.5))
        return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size / self.mean_size))


def _terms(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, occurrences), by document."""
    owner = np.repeat(np.arange(len(docs), dtype=np.int64), [len(d) for d in docs])
    pairs, tf = np.unique((owner << TERM_BITS) | np.concatenate(docs), return_counts=True)
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1), tf


def survey(docs: list[np.ndarray]) -> Corpus:
    return Corpus(len(docs), sum(map(len, docs)) / len(docs), np.bincount(_terms(docs)[1]))


def heaviest_terms(docs: list[np.ndarray], corpus: Corpus) -> np.ndarray:
    """The QUERY_TERMS terms of most weight of each document, one row each; -1
    where there are fewer."""
    doc, term, tf = _terms(docs)
    useful = corpus.useful(term)
    doc, term, tf = doc[useful], term[useful], tf[useful]
    weight = corpus.weight(term, tf, np.array([len(d) for d in docs])[doc])
    # One number for document, falling weight and term sorts much faster than three keys.
    light = (1 << 20) - 1 - (weight * (1 << 14)).astype(np.int64)
    ranked = np.sort((((doc << 20) | light) << TERM_BITS) | term)
    doc = ranked >> (20 + TERM_BITS)
    rank = np.arange(len(doc)) - np.searchsorted(doc, np.arange(len(docs)))[doc]
    best = np.full((len(docs), QUERY_TERMS), -1, np.int64)
    kept = rank < QUERY_TERMS
    best[doc[kept], rank[kept]] = ranked[kept] & ((1 << TERM_BITS) - 1)
    return best


def paths(best: np.ndarray, posted: np.ndarray) -> np.ndarray:
    """A number for each document that sorts those with common terms together.

    It names the terms of ``best`` that most documents have among theirs
    (``posted``), the largest group that fits into a shard first.
    """
    size = np.where(best < 0, -(1 << 40), posted[best])
    size = np.where(size > SHARD_DOCS, -size, size)
    first = np.argsort((-size << TERM_BITS) + best, axis=1)[:, :PATH_TERMS]
    path = np.zeros(len(best), np.int64)
    for term in np.take_along_axis(best, first, axis=1).T:
        path = (path << TERM_BITS) | (term + 1)
    return path


class Bm25Index:
    """BM25 weights of the terms of some documents, listed by term.

    Terms of one document lead nowhere, and those in more than the share
    ``COMMON`` of all documents tell nothing; neither is listed.
    """

    def __init__(self, docs: list[np.ndarray], corpus: Corpus):
        sizes = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs), dtype=np.int64), sizes)
        ids = np.concatenate(docs)
        listed = corpus.useful(ids)
        pairs, tf = np.unique((ids[listed].astype(np.int64) << 24) | owner[listed], return_counts=True)
        terms, self.doc = pairs >> 24, pairs & ((1 << 24) - 1)
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        df = np.diff(starts, append=len(terms))
        self.weight = corpus.weight(terms, tf, sizes[self.doc])
        self.low, self.high = np.repeat(starts, df), np.repeat(starts + df, df)
        shared = np.flatnonzero(self.high - self.low > 1)
        order = shared[np.lexsort((-self.weight[shared], self.doc[shared]))]
        self.entries = np.split(order, np.searchsorted(self.doc[order], np.arange(1, len(docs))))
        self.n = len(docs)

    def neighbours(self, doc: int) -> np.ndarray:
        """All documents, those most like ``doc`` first."""
        score = np.zeros(self.n)
        for entry in self.entries[doc][:QUERY_TERMS]:
            low, high = self.low[entry], self.high[entry]
            score[self.doc[low:high]] += self.weight[low:high]
        return np.argsort(-score, kind="stable")


def pack(docs: list[np.ndarray], window: int,
         corpus: Corpus | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece. Without
    ``corpus``, the documents are all there are."""
    index, unused = Bm25Index(docs, corpus or survey(docs)), np.ones(len(docs), bool)
    sizes = np.array([len(d) for d in docs])
    sequence, filled, rest, pieces = 0, 0, None, []
    for seed in range(len(docs)):
        while rest or unused[seed]:
            doc, start = rest or (seed, 0)
            queue = [(doc, start)]
            unused[doc] = False
            if len(docs[doc]) - start < window:
                near = index.neighbours(doc)
                near = near[unused[near]]
                reach = np.searchsorted(np.cumsum(sizes[near[:window]]), window - len(docs[doc]) + start)
                queue += [(int(n), 0) for n in near[:reach + 1]]
            rest, filled, pieces = None, 0, []
            for doc, start in queue:
                if filled == window:
                    break
                length = min(len(docs[doc]) - start, window - filled)
                pieces.append((doc, start, length, sequence, filled))
                unused[doc] = False
                filled += length
                rest = (doc, start + length) if start + length < len(docs[doc]) else None
            if filled == window:
                yield from pieces
                sequence += 1
    if filled < window:
        yield from _powers_of_two(pieces, filled, sequence)


def _powers_of_two(pieces: list[tuple], filled: int, sequence: int) -> Iterator[tuple]:
    """The pieces of a part-filled window, cut anew into sequences whose
    lengths are powers of two."""
    room = size = 1 << (filled.bit_length() - 1)
    for doc, start, length, _, _ in pieces:
        while length:
            taken = min(length, room)
            yield doc, start, taken, sequence, size - room
            start, length, room, filled = start + taken, length - taken, room - taken, filled - taken
            if not room and filled:
                sequence += 1
                room = size = 1 << (filled.bit_length() - 1)


def _write_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids) of all documents, from a table written for this run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            for first, data, offsets in segments(batch.column(1)):
                ids, cuts = encoder.encode(data, offsets)
                ids = np.insert(ids, cuts[1:], np.uint32(end_id))
                cuts = cuts + np.arange(len(cuts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(cuts) - 1), pa.Array.from_buffers(
                        pa.binary(), len(cuts) - 1, [None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(ids)])],
                    ["doc_id", "ids"])

    schema = "doc_id long, ids binary"
    path = scratch_path(docs.sparkSession, "token-ids")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _blocks(ids: pa.Array) -> Iterator[list[np.ndarray]]:
    for at in range(0, len(ids), BLOCK):
        yield [np.frombuffer(d, np.uint32) for d in ids.slice(at, BLOCK).to_pylist()]


def _term_sums(tokens: DataFrame, count) -> np.ndarray:
    """``count`` (by term, of some documents) summed over all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for docs in _blocks(batch.column(0)):
                part = count(docs)
                total = np.pad(total, (0, max(0, len(part) - len(total))))
                total[:len(part)] += part
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], ["term", "n"])

    rows = tokens.select("ids").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).toArrow()
    sums = np.zeros(1 + max(rows[0].to_pylist(), default=0), np.int64)
    sums[rows[0].to_numpy()] = rows[1].to_numpy()
    return sums


def _related_side_by_side(tokens: DataFrame, corpus: Corpus) -> DataFrame:
    """``tokens`` in an order that puts documents with common rare terms together."""
    context = tokens.sparkSession.sparkContext
    held = context.broadcast(corpus)

    def count_heaviest(docs: list[np.ndarray]) -> np.ndarray:
        best = heaviest_terms(docs, held.value)
        return np.bincount(best[best >= 0], minlength=1)

    posted = context.broadcast(np.pad(sums := _term_sums(tokens, count_heaviest), (0, len(corpus.df) - len(sums))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for batch in batches:
            for at, docs in enumerate(_blocks(batch.column(1))):
                part = batch.slice(at * BLOCK, BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(paths(heaviest_terms(docs, held.value), posted.value)),
                     pa.array(np.arange(place, place + len(part)))], ["doc_id", "ids", "path", "place"])
                place += len(part)

    # The place divides large groups of equal documents among tasks.
    return (tokens.mapInArrow(run, "doc_id long, ids binary, path long, place long")
            .repartitionByRange("path", "place").sortWithinPartitions("path", "place").select("doc_id", "ids"))


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of the vocabulary file on every worker. Each
    document is its token ids followed by ``end_id``; null and empty texts
    consist of ``end_id`` alone. Every id lies in exactly one piece. Returns
    doc_id, start (ids of the document before the piece), length, ids (binary,
    little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (place
    in the sequence). Repeated rows are packed once each; null ids stay null;
    other columns are ignored.
    """
    ship_package(docs.sparkSession)
    tokens = _write_ids(docs, tokenizer, end_id)
    df = _term_sums(tokens, lambda docs: np.bincount(_terms(docs)[1]))
    n, size = tokens.select(F.count(F.lit(1)), F.avg(F.length("ids") / 4)).first()
    corpus = Corpus(n, size or 1.0, df)
    held = docs.sparkSession.sparkContext.broadcast(corpus)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        names, texts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            rows = np.array(list(pack(texts, window, held.value)), np.int64)
            doc, start, length, place, offset = rows.T
            ids = [texts[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)]
            which = place + sequence
            sequence += int(place.max()) + 1
            return pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()).take(pa.array(doc)), pa.array(start), pa.array(length),
                 pa.array(ids, pa.binary()), pa.array(np.array([len(t) for t in texts])[doc]),
                 pa.array(which), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for name, ids in zip(*(c.to_pylist() for c in batch.columns)):
                names.append(name)
                texts.append(np.frombuffer(ids, np.uint32))
                size += len(texts[-1])
                if len(texts) == SHARD_DOCS or size >= SHARD_TOKENS:
                    yield packed()
                    names, texts, size = [], [], 0
        if texts:
            yield packed()

    return _related_side_by_side(tokens, corpus).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, "
             "sequence_id long, offset long")
