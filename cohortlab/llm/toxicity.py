"""Toxicity scores of texts from a factorization machine over hashed terms.

Besides a weight per term, the model has a short vector per term; the inner
product of two vectors is the weight of both terms standing in one text. An
insult next to a mention of a group can so count more than the sum of the two.
Terms are the distinct words of the whole text and their first bytes, hashed
to a fixed number of weights, so the model's size depends on no vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.textscan import LOWER, NOT_ALPHANUMERIC, segments, span_hashes, word_bounds
from cohortlab.session import ship_package

BITS = 18
STEM_BYTES = 5
FACTORS = 4
TRAINING_ROWS = 4000
PAIRED_TERMS = 2000
_PART = 128


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) index pairs without repeats, in the order of the texts."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, NOT_ALPHANUMERIC)
    words = span_hashes(data, starts, ends)
    stems = ~span_hashes(data, starts, np.minimum(ends, starts + STEM_BYTES))
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64), np.diff(first))
    pairs = np.concatenate([(owner << BITS) | (h >> np.uint64(64 - BITS)).astype(np.int64)
                            for h in (words, stems)])
    pairs.sort()
    if len(pairs):
        pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])]
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


@dataclass
class FactorizationMachine:
    """``bias + sum(weights) + sum over pairs of <vector, vector>``, as log odds."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def log_odds(self, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        total = self.bias + np.bincount(text, self.weights[term], n)
        squares = (self.vectors ** 2).sum(axis=0)
        for vector in self.vectors:
            total += np.bincount(text, vector[term], n) ** 2 / 2
        return total - np.bincount(text, squares[term], n) / 2

    def score(self, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(text, term, n), -30, 30)))


def _text_counts(texts: list[np.ndarray]) -> np.ndarray:
    """In how many texts each term stands."""
    counts = np.zeros(1 << BITS)
    for found in texts:
        counts[found] += 1
    return counts


def telling_terms(texts: list[np.ndarray], labels: np.ndarray, least: float = 3.0) -> np.ndarray:
    """Which terms stand in texts of one label clearly more often than in the
    others: a log ratio of at least ``least`` standard errors."""
    toxic, clean = (_text_counts([t for t, y in zip(texts, labels) if y == kind]) + 0.5 for kind in (1, 0))
    ratio = np.log(toxic / (labels == 1).sum()) - np.log(clean / (labels == 0).sum())
    return np.abs(ratio) >= least * np.sqrt(1 / toxic + 1 / clean)


def _joint_counts(texts: list[np.ndarray], place: np.ndarray, n: int) -> np.ndarray:
    """In how many texts each two of ``n`` terms stand together. ``place`` has
    the number of every term, -1 for those that don't count."""
    joint = np.zeros((n, n), np.float32)
    for low in range(0, len(texts), _PART):
        held = np.zeros((_PART, n), np.float32)
        for row, found in zip(held, texts[low:low + _PART]):
            at = place[found]
            row[at[at >= 0]] = 1
        joint += held.T @ held
    return joint


def telling_pairs(texts: list[np.ndarray], labels: np.ndarray, least: float = 8.0) -> np.ndarray:
    """Which terms tell only together with another: those whose joint effect on
    the log odds differs from the sum of both by ``least`` standard errors.

    Pairs are sought among the ``PAIRED_TERMS`` terms that stand in most texts,
    whatever these are labelled. They are weighed ``_PART`` terms at a time:
    tables of all pairs would take hundreds of megabytes of the driver's memory."""
    size = 1 << BITS
    common = np.argsort(-_text_counts(texts), kind="stable")[:PAIRED_TERMS]
    place = np.full(size, -1)
    place[common] = np.arange(len(common))
    chosen = [[t for t, y in zip(texts, labels) if y == kind] for kind in (1, 0)]
    joint = [_joint_counts(c, place, len(common)) for c in chosen]
    found = np.zeros(size, bool)
    for low in range(0, len(common), _PART):
        effect = error = 0.0
        for together, n, sign in zip(joint, map(len, chosen), (1, -1)):
            both, single = together[low:low + _PART].astype(float), together.diagonal().astype(float)
            first, second = single[low:low + _PART, None] - both, single[None, :] - both
            for counts, way in ((both, 1), (first, -1), (second, -1), (n - both - first - second, 1)):
                effect = effect + sign * way * np.log(counts + 0.5)
                error = error + 1 / (counts + 0.5)
        np.fill_diagonal(effect[:, low:], 0)
        found[common[low:low + _PART][(np.abs(effect) >= least * np.sqrt(error)).any(axis=1)]] = True
    return found


def fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 20, batch: int = 64,
        rate: float = 0.2, decay: float = 1e-3, seed: int = 1) -> FactorizationMachine:
    """Fit by AdaGrad on the log loss. ``texts`` holds each text's terms.

    Only terms that tell by themselves or with another get weights, so that the
    many others of a long text add nothing. With labels of one kind only, every score is near that label.
    """
    rng = np.random.default_rng(seed)
    size = 1 << BITS
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.01
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(size),
                                 np.zeros((FACTORS, size)))
    if len(set(labels.tolist())) < 2:
        return model
    telling = telling_terms(texts, labels) | telling_pairs(texts, labels)
    texts = [t[telling[t]] for t in texts]
    model.vectors[:, telling] = rng.normal(0, 0.05, (FACTORS, telling.sum()))
    seen_w, seen_v, seen_b = np.full(size, 1e-2), np.full((FACTORS, size), 1e-2), 1e-2
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for chosen in np.array_split(order, -(-len(order) // batch)):
            term = np.concatenate([texts[i] for i in chosen])
            text = np.repeat(np.arange(len(chosen)), [len(texts[i]) for i in chosen])
            error = model.score(text, term, len(chosen)) - labels[chosen]
            used, at = np.unique(term, return_inverse=True)
            slope = np.bincount(at, error[text], len(used)) + decay * model.weights[used]
            for k, v in enumerate(model.vectors):
                sums = np.bincount(text, v[term], len(chosen))
                step = np.bincount(at, error[text] * (sums[text] - v[term]), len(used)) + decay * v[used]
                seen_v[k, used] += step ** 2
                v[used] -= rate * step / np.sqrt(seen_v[k, used])
            seen_w[used] += slope ** 2
            model.weights[used] -= rate * slope / np.sqrt(seen_w[used])
            seen_b += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
    return model


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, data, offsets in segments(batch.column(1)):
            text, term = terms(data, offsets)
            cuts = np.searchsorted(text, np.arange(1, len(offsets) - 1))
            found += [t.astype(np.int32).tobytes() for t in np.split(term, cuts)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())],
                                         ["toxic", "terms"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Learn from at most ``rows`` labelled documents of each kind.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored,
    and a document labelled twice counts as toxic if either label says so).
    The documents are those with the smallest hashes of their ids.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    order = F.xxhash64("doc_id")
    sample = (known.where("toxic = 1").orderBy(order, "doc_id").limit(rows)
              .union(known.where("toxic = 0").orderBy(order, "doc_id").limit(rows)))
    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("toxic", "text").mapInArrow(_term_lists, "toxic int, terms binary").collect())
    found.sort(key=lambda r: (r["toxic"], r["terms"]))
    return fit([np.frombuffer(r["terms"], np.int32) for r in found],
               np.array([r["toxic"] for r in found], float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score): one row per row of ``docs``, with a score from 0 to 1.

    The whole text counts. Null and empty texts get the score of a text
    without terms, which is low. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(
        (model.bias, model.weights.astype(np.float32), model.vectors.astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = FactorizationMachine(*held.value)
        for batch in batches:
            scores = [scorer.score(*terms(data, offsets), len(offsets) - 1)
                      for _, data, offsets in segments(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double")
