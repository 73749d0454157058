"""Batch scoring with a pluggable model, and relabelling."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlab.operators import inference as H

# Made-up lexicon for the test, not a trained model.
WEIGHTS = {"win": 2.0, "free": 1.5, "meeting": -2.0, "today": -1.0}


def model_factory():
    # A closure is shipped to the Python workers by value.
    weights = dict(WEIGHTS)

    def make():
        return H.LexiconClassifier(weights)
    return make


def test_scores_in_batches(spark):
    texts = ["Win money now", "Claim your free prize", "How are you doing", "Meeting today",
             None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "msg_id long, text string")
    got = H.score_text(df, model_factory(), keep=("msg_id",), batch_size=2).orderBy("msg_id").collect()
    labels = [r["label"] for r in got]
    assert labels == ["POSITIVE", "POSITIVE", "NEGATIVE", "NEGATIVE", "NEGATIVE", "NEGATIVE"]
    assert all(0.5 <= r["score"] <= 1 for r in got)


def test_relabel_mapping_and_rounding(spark):
    # Invented scores, only the mapping is under test.
    scored = spark.createDataFrame([("POSITIVE", 0.987), ("NEGATIVE", 0.612), ("NEUTRAL", 0.125)],
                                   "label string, score double")
    out = [(r["prediction"], r["confidence"])
           for r in H.relabel_predictions(scored).collect()]
    assert out == [("Spam", 0.99), ("Not Spam", 0.61), ("Not Spam", 0.12)]


def test_end_to_end_spam_scoring(spark):
    df = spark.createDataFrame([(1, "win win"), (2, "meeting")], "msg_id long, text string")
    rows = H.pretrained_spam_scoring(df, model_factory()).orderBy("msg_id").collect()
    assert [r["prediction"] for r in rows] == ["Spam", "Not Spam"]
    assert rows[0]["confidence"] == round(rows[0]["score"], 2)
    assert df.select(F.lit(1)).count() == 2


def test_windowed_classifier_reads_whole_texts():
    import numpy as np
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocab = {"[UNK]": 0, "good": 1, "bad": 2, "meh": 3}
    tok = Tokenizer(models.WordLevel(vocab, unk_token="[UNK]"))
    tok.pre_tokenizer = pre_tokenizers.Whitespace()

    def logits(ids, mask):
        # A made-up model: class 1 scores the "good" tokens, class 0 the "bad" ones.
        return np.stack([(ids == 2).sum(axis=1), (ids == 1).sum(axis=1)], axis=1).astype(float)

    predict = H.windowed_classifier(tok, logits, ["NEGATIVE", "POSITIVE"], max_length=4,
                                    stride=1)
    # The only "good" tokens sit at the end, far past the first window.
    text = " ".join(["meh"] * 12 + ["good"] * 3)
    labels, scores = predict(np.array([text, "bad bad", None], dtype=object))
    assert labels[:2] == ["POSITIVE", "NEGATIVE"]
    assert all(0.5 <= s <= 1.0 for s in scores[:2])
    assert labels[2] == "NEGATIVE"
