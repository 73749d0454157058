"""Text jobs over ``messages``: spam and sentiment Naive Bayes with evaluation."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import bayes as N
from cohortlab.operators import features as FE
from cohortlab.operators import metrics as E
from cohortlab.operators.daily_filter import daily_predictions
from cohortlab.sources.tables import load_table


def messages(spark, data_dir) -> DataFrame:
    return load_table(spark, data_dir, "messages")


def _spam_train(spark, data_dir):
    return messages(spark, data_dir).where(F.col("spam_label").isNotNull())


def tokenize(spark, data_dir):
    return FE.tokenize(messages(spark, data_dir))


def spam_vocabulary(spark, data_dir):
    return FE.fit_vocabulary(FE.tokenize(_spam_train(spark, data_dir)))


def fit_vocabulary(spark, data_dir):
    return spam_vocabulary(spark, data_dir)


def count_vectorize(spark, data_dir):
    train = _spam_train(spark, data_dir)
    return FE.count_vectorize(FE.tokenize(messages(spark, data_dir)),
                              FE.vocabulary_terms(FE.tokenize(train)))


def binarize_label(spark, data_dir):
    labelled = messages(spark, data_dir).where(F.col("sentiment").isNotNull())
    y = FE.binarize_label(labelled, "sentiment", "Positive")
    return y.select("msg_id", "y", FE.decode_label(F.col("y"), ("Negative", "Positive"))
                    .alias("label_name"))


def train_test_split(spark, data_dir):
    labelled = messages(spark, data_dir).where(F.col("sentiment").isNotNull()).select("msg_id")
    return FE.train_test_split(labelled, "msg_id", 0.2, 42).select("msg_id", "is_test")


def spam_model(spark, data_dir) -> N.NaiveBayesModel:
    train = _spam_train(spark, data_dir)
    return N.nb_fit(train, FE.vocabulary_terms(FE.tokenize(train)), label_col="spam_label")


def nb_fit(spark, data_dir):
    return N.nb_parameters(spam_model(spark, data_dir))


def nb_predict(spark, data_dir):
    pred = N.nb_predict(messages(spark, data_dir), spam_model(spark, data_dir))
    return pred.select("msg_id", "prediction")


def nb_predict_proba(spark, data_dir):
    return N.nb_predict_proba(messages(spark, data_dir), spam_model(spark, data_dir))


def spam_detection(spark, data_dir):
    """Label unlabelled messages with the top posterior to two places."""
    from cohortlab.functions.numbers import round_half_even_exact
    unlabelled = messages(spark, data_dir).where(F.col("spam_label").isNull())
    pred = N.nb_predict(unlabelled, spam_model(spark, data_dir), keep=("text",))
    return pred.select("msg_id", "text", "prediction",
                       round_half_even_exact(F.col("probability"), 2).alias("probability"))


def spam_cross_validation(spark, data_dir):
    return N.cross_validate(messages(spark, data_dir), label_col="spam_label")


def daily_spam_filter(spark, data_dir):
    """Every message labelled by what was known before its day (UTC)."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86400).cast("int"))
    found = daily_predictions(messages(spark, data_dir).withColumn("day", day), "day", "spam_label", keep=("msg_id",))
    return found.select("msg_id", "day", F.col("label").alias("spam_label"), F.col("training").alias("training_messages"), "prediction")


@dataclass
class SentimentRun:
    model: N.NaiveBayesModel
    test_predictions: DataFrame  # msg_id, y, predicted (0/1)
    new_predictions: DataFrame   # msg_id, prediction, probability


def sentiment_run(spark: SparkSession, data_dir: str) -> SentimentRun:
    """Vocabulary over all labelled text, md5 holdout, fit on the training part."""
    msgs = messages(spark, data_dir)
    labelled = FE.binarize_label(msgs.where(F.col("sentiment").isNotNull()),
                                 "sentiment", "Positive")
    vocab = FE.vocabulary_terms(FE.tokenize(labelled))
    split = FE.train_test_split(labelled.select("msg_id", "y", "text"), "msg_id", 0.2, 42)
    model = N.nb_fit(split.where(~F.col("is_test")), vocab, label_col="y", labels=["0", "1"])
    test = N.nb_predict(split.where(F.col("is_test")), model, keep=("y",))
    test = test.select("msg_id", "y", F.col("prediction").cast("long").alias("predicted"))
    new = N.nb_predict(msgs.where(F.col("sentiment").isNull()), model)
    new = new.select("msg_id", FE.decode_label(F.col("prediction").cast("long"),
                                               ("Negative", "Positive")).alias("prediction"),
                     "probability")
    return SentimentRun(model, test, new)


def sentiment_analysis(spark, data_dir):
    return sentiment_run(spark, data_dir).new_predictions


def accuracy(spark, data_dir):
    return E.accuracy(sentiment_run(spark, data_dir).test_predictions, "y", "predicted")


def classification_report(spark, data_dir):
    return E.classification_report(sentiment_run(spark, data_dir).test_predictions,
                                   "y", "predicted")


def run_sentiment_analysis(spark: SparkSession, data_dir: str, out_dir: str) -> SentimentRun:
    """Write accuracy, the classification report and the new labels."""
    run = sentiment_run(spark, data_dir)
    E.accuracy(run.test_predictions, "y", "predicted").write.mode("overwrite").parquet(
        os.path.join(out_dir, "accuracy"))
    E.classification_report(run.test_predictions, "y", "predicted").write.mode(
        "overwrite").parquet(os.path.join(out_dir, "classification_report"))
    run.new_predictions.write.mode("overwrite").parquet(os.path.join(out_dir, "predictions"))
    return run


# The same results stated in DuckDB SQL, for the parts SQL states directly.
BINARIZE_LABEL_SQL = """
SELECT msg_id, CASE WHEN sentiment = 'Positive' THEN 1 ELSE 0 END::BIGINT AS y,
       CASE WHEN sentiment = 'Positive' THEN 'Positive' ELSE 'Negative' END AS label_name
FROM messages WHERE sentiment IS NOT NULL"""

TRAIN_TEST_SPLIT_SQL = """
WITH l AS (SELECT msg_id, md5('42:' || msg_id::VARCHAR) AS d FROM messages
           WHERE sentiment IS NOT NULL),
r AS (SELECT msg_id, row_number() OVER (ORDER BY d, msg_id) AS rn, count(*) OVER () AS n FROM l)
SELECT msg_id, rn <= ceil(0.2 * n) AS is_test FROM r"""
