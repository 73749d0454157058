"""Count the word pieces of texts without building them.

Greedy longest-match tokenization of a word takes the longest piece that fits,
again and again. The automaton here does so in one pass over the characters: a
trie of all pieces, where each node knows how many pieces are complete once
its path cannot be continued, and the node for what is left of it. A sign that
no piece begins with counts as its UTF-8 bytes, each of which is a piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.textscan import WHITE_SPACE, segments, span_hashes, word_bounds
from cohortlab.session import ship_package

WORD_START = "▁"


class PieceCounter:
    """Counts pieces of a vocabulary whose word-initial pieces begin with ``▁``."""

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for sign in piece:
                if sign not in self.next[node]:
                    self.next[node][sign] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][sign]
            whole[node] = node > 0
        #: Where to go on when a node has no fitting child, and how many pieces
        #: are complete by then.
        self.rest, self.popped = [0] * len(whole), [0] * len(whole)
        level = [0]
        while level:
            below = []
            for node in level:
                for sign, child in self.next[node].items():
                    below.append(child)
                    if whole[child]:
                        self.popped[child] = 1
                    elif node == 0:
                        self.popped[child] = len(sign.encode())
                    else:
                        self.rest[child], more = self._step(self.rest[node], sign)
                        self.popped[child] = self.popped[node] + more
            level = below

    def _step(self, node: int, sign: str) -> tuple[int, int]:
        """The node after one more sign, and the pieces completed by it."""
        count = 0
        while sign not in self.next[node]:
            if node == 0:
                return 0, count + len(sign.encode())
            count += self.popped[node]
            node = self.rest[node]
        return self.next[node][sign], count

    def count(self, word: str) -> int:
        """Pieces of one word."""
        node, count = 0, 0
        for sign in WORD_START + word:
            if sign in self.next[node]:
                node = self.next[node][sign]
            else:
                node, more = self._step(node, sign)
                count += more
        while node:
            count += self.popped[node]
            node = self.rest[node]
        return count


def count_tokens(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row's whole text.

    Words are parted by ASCII white space. Null and empty texts have none.
    ``pieces`` is the vocabulary without its byte pieces; word-initial pieces
    begin with ``▁``. Signs it lacks count as one piece for each UTF-8 byte.
    """
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(held.value)
        for batch in batches:
            words, tokens = [], []
            for _, data, offsets in segments(batch.column(1)):
                starts, ends, first = word_bounds(data, offsets, WHITE_SPACE)
                _, example, which = np.unique(span_hashes(data, starts, ends),
                                              return_index=True, return_inverse=True)
                raw = data.tobytes()
                counts = np.array([counter.count(raw[a:b].decode()) for a, b in zip(
                    starts[example].tolist(), ends[example].tolist())], np.int64)
                done = np.concatenate([[0], np.cumsum(counts[which])]) if len(which) else np.zeros(1, np.int64)
                words.append(np.diff(first))
                tokens.append(np.diff(done[first]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([*words, []]).astype(np.int64)),
                 pa.array(np.concatenate([*tokens, []]).astype(np.int64))], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_tokens long")
