"""Batch scoring of text with a caller-supplied pretrained classifier.

:func:`score_text` wraps the model in ``pyspark.ml.functions.predict_batch_udf``:
each Python worker loads the model once (``make_predictor`` is called on the
worker, not the driver) and scores Arrow batches of ``batch_size`` texts, so
per-row Python overhead and repeated model loading are avoided.

A predictor is a callable ``texts (numpy array of str) -> (labels, scores)``
giving the top label and its probability per text. Two are provided:

* :class:`LexiconClassifier` -- a linear bag-of-words model from a term weight
  table (useful as a light stand-in and for tests);
* :func:`onnx_sequence_classifier` -- a sequence-classification network
  exported to ONNX plus its ``tokenizers`` JSON file; texts longer than the
  model's limit are scored window by window over their whole length.
"""

from __future__ import annotations

import re
import zlib
import sys
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortlab.functions.numbers import round_half_even_exact

SCORE_TYPE = StructType([StructField("label", StringType()), StructField("score", DoubleType())])
Predictor = Callable[[np.ndarray], tuple[Sequence[str], Sequence[float]]]


class LexiconClassifier:
    """Two-class linear model: logit = bias + sum of weights of known tokens.

    Tokens are lower-cased runs of two or more word characters. The top label
    is ``labels[1]`` when the logit is positive (ties to ``labels[0]``), with
    the sigmoid probability of that label as its score.

    With ``buckets``, the weights belong to hashed terms: their keys are
    ``crc32(term) % buckets``, so the model's size depends on no vocabulary.
    """

    _token = re.compile(r"[^\W]{2,}", re.UNICODE)

    def __init__(self, weights: Mapping[str | int, float], bias: float = 0.0,
                 labels: tuple[str, str] = ("NEGATIVE", "POSITIVE"), buckets: int | None = None):
        self.weights = dict(weights)
        self.bias = float(bias)
        self.labels = labels
        self.buckets = buckets

    def _weight(self, term: str) -> float:
        key = zlib.crc32(term.encode()) % self.buckets if self.buckets else term
        return self.weights.get(key, 0.0)

    def __call__(self, texts: np.ndarray) -> tuple[list[str], list[float]]:
        labels, scores = [], []
        for t in texts:
            toks = self._token.findall(t.lower()) if isinstance(t, str) else []
            z = self.bias + sum(map(self._weight, toks))
            p = 1.0 / (1.0 + np.exp(-z))
            if z > 0:
                labels.append(self.labels[1])
                scores.append(float(p))
            else:
                labels.append(self.labels[0])
                scores.append(float(1.0 - p))
        return labels, scores


def windowed_classifier(tokenizer, logits_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
                        id2label: Sequence[str], max_length: int = 512,
                        stride: int = 64) -> Predictor:
    """Top label and probability per text from a token-window classifier.

    ``tokenizer`` is a ``tokenizers.Tokenizer``; ``logits_fn(ids, mask)``
    returns one row of class logits per window. A text longer than
    ``max_length`` tokens is cut into overlapping windows (``stride`` tokens
    of overlap) that together cover the whole text; each window is scored and
    the class probabilities are averaged, weighted by window length, so no
    part of a text is ignored.
    """
    tokenizer.enable_truncation(max_length, stride=stride)
    tokenizer.no_padding()

    def predict(texts: np.ndarray):
        encodings = tokenizer.encode_batch([t if isinstance(t, str) else "" for t in texts])
        windows, owner = [], []
        for i, enc in enumerate(encodings):
            for w in [enc, *enc.overflowing]:
                windows.append(w)
                owner.append(i)
        width = max(1, max(len(w.ids) for w in windows))
        ids = np.zeros((len(windows), width), dtype=np.int64)
        mask = np.zeros((len(windows), width), dtype=np.int64)
        for r, w in enumerate(windows):
            ids[r, :len(w.ids)] = w.ids
            mask[r, :len(w.ids)] = 1
        logits = np.asarray(logits_fn(ids, mask), dtype=float)
        z = logits - logits.max(axis=1, keepdims=True)
        prob = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
        weight = np.maximum(mask.sum(axis=1), 1).astype(float)
        total = np.zeros((len(encodings), prob.shape[1]))
        np.add.at(total, np.array(owner), prob * weight[:, None])
        total /= total.sum(axis=1, keepdims=True)
        top = total.argmax(axis=1)
        return [id2label[i] for i in top], total[np.arange(len(top)), top].tolist()

    return predict


def onnx_sequence_classifier(model_path: str, tokenizer_path: str, id2label: Sequence[str],
                             max_length: int = 512, stride: int = 64) -> Predictor:
    """Load an ONNX sequence classifier and its tokenizer on the worker.

    Inputs are ``input_ids`` and ``attention_mask``; the first output holds
    the logits. Long texts are scored window by window over their whole
    length (see :func:`windowed_classifier`).
    """
    import onnxruntime as ort
    from tokenizers import Tokenizer

    session = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])
    wanted = {i.name for i in session.get_inputs()}

    def logits(ids, mask):
        feed = {"input_ids": ids, "attention_mask": mask}
        return session.run(None, {k: v for k, v in feed.items() if k in wanted})[0]

    return windowed_classifier(Tokenizer.from_file(tokenizer_path), logits, id2label,
                               max_length, stride)


def _ship_by_value() -> None:
    """Send this module's code to the Python workers inside the pickled UDF,
    so executors need numpy but not this package installed."""
    from pyspark import cloudpickle
    try:
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except ValueError:
        pass  # already registered


def _batch_udf(make_predictor: Callable[[], Predictor], batch_size: int):
    from pyspark.ml.functions import predict_batch_udf

    _ship_by_value()

    def make_predict_fn():
        predictor = make_predictor()

        def predict(texts: np.ndarray):
            labels, scores = predictor(texts)
            return {"label": np.asarray(labels, dtype=object),
                    "score": np.asarray(scores, dtype=np.float64)}
        return predict

    return predict_batch_udf(make_predict_fn, return_type=SCORE_TYPE, batch_size=batch_size)


def score_text(docs: DataFrame, make_predictor: Callable[[], Predictor], text_col: str = "text",
               keep: Sequence[str] = (), batch_size: int = 256) -> DataFrame:
    """Adds ``label`` and ``score`` (the model's top class and probability).

    Null text is scored as the empty string.
    """
    udf = _batch_udf(make_predictor, batch_size)
    scored = docs.select(*keep, udf(F.coalesce(F.col(text_col), F.lit(""))).alias("s"))
    return scored.select(*keep, "s.label", "s.score")


def relabel_predictions(scored: DataFrame, mapping: Mapping[str, str] | None = None,
                        default: str = "Not Spam", label_col: str = "label",
                        score_col: str = "score") -> DataFrame:
    """Map model labels to task labels (``POSITIVE`` -> ``Spam`` by default,
    anything else to ``default``); the score is rounded to two places."""
    mapping = mapping or {"POSITIVE": "Spam"}
    out: Column = F.lit(default)
    for src, dst in mapping.items():
        out = F.when(F.col(label_col) == src, F.lit(dst)).otherwise(out)
    return scored.withColumn("prediction", out).withColumn(
        "confidence", round_half_even_exact(F.col(score_col), 2))


def pretrained_spam_scoring(docs: DataFrame, make_predictor: Callable[[], Predictor],
                            id_col: str = "msg_id", text_col: str = "text",
                            batch_size: int = 256, mapping: Mapping[str, str] | None = None,
                            default: str = "Not Spam") -> DataFrame:
    """Score every document in batches and relabel: (id, label, score,
    prediction, confidence) with the confidence to two places."""
    scored = score_text(docs, make_predictor, text_col, keep=(id_col,), batch_size=batch_size)
    return relabel_predictions(scored, mapping, default).select(
        id_col, "label", "score", "prediction", "confidence")
