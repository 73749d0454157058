"""Tokens, vocabulary, holdout split, Naive Bayes and metrics."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from table_checks import assert_same_rows, duck_rows
from pyspark.sql import functions as F

from cohortlab.operators import bayes as N
from cohortlab.operators import features as FE
from cohortlab.operators import metrics as E
from cohortlab.plans import text_models as Q

SPAM = ["win prize now", "claim free reward", "win money free", "prize money win",
        "free prize claim"]
HAM = ["meeting scheduled today", "project meeting tomorrow", "submit assignment today",
       "discussion on project", "meeting about assignment"]


def docs(spark, texts, labels=None):
    rows = [(i + 1, t, None if labels is None else labels[i]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "msg_id long, text string, label string")


def fit(spark, texts, labels, **kw):
    train = docs(spark, texts, labels)
    vocab = FE.fit_vocabulary(FE.tokenize(train))
    return N.nb_fit(train, vocab, **kw)


def test_tokenizer_unicode_rules(spark):
    texts = ["İstanbul ΣΟΦΙΑΣ x² a_b I am", "日程 and 🙂emoji9 -- ab", None, "   "]
    toks = FE.tokenize(docs(spark, texts)).orderBy("msg_id", "pos").collect()
    by_doc = {}
    for r in toks:
        by_doc.setdefault(r["msg_id"], []).append(r["token"])
    # lower("İ") is "i" plus a combining dot, which is not a word character
    assert by_doc[1] == ["stanbul", "σοφιας", "x²", "a_b", "am"]
    assert by_doc[2] == ["日程", "and", "emoji9", "ab"]
    assert 3 not in by_doc and 4 not in by_doc


def test_reference_spam_example(spark):
    model = fit(spark, SPAM + HAM, ["Spam"] * 5 + ["Not Spam"] * 5)
    assert model.vocabulary_size == 17 and model.tokens == [15, 15]
    new = docs(spark, ["Win money now", "Claim your free prize", "How are you doing",
                       "Lunch at office"])
    got = [(r["prediction"], round(r["probability"], 9))
           for r in N.nb_predict(new, model).orderBy("msg_id").collect()]
    assert got == [("Spam", round(24 / 25, 9)), ("Spam", round(48 / 49, 9)),
                   ("Not Spam", 0.5), ("Not Spam", 0.5)]


def test_unbalanced_prior_is_not_smoothed(spark):
    model = fit(spark, ["alpha beta", "gamma delta", "gamma eps", "gamma zeta"],
                ["A", "B", "B", "B"])
    probs = {r["label"]: r["probability"]
             for r in N.nb_predict_proba(docs(spark, ["nothing known"]), model).collect()}
    assert math.isclose(probs["A"], 0.25) and math.isclose(probs["B"], 0.75)


SENT = [("I love this product", "Positive"), ("Very bad experience", "Negative"),
        ("Amazing quality", "Positive"), ("Not worth the money", "Negative"),
        ("Excellent performance", "Positive"), ("Terrible support", "Negative"),
        ("Happy with purchase", "Positive"), ("Waste of time", "Negative"),
        ("Good value", "Positive"), ("Disappointed", "Negative")]


def test_reference_sentiment_example(spark):
    rows = [(i + 1, t, 1 if lab == "Positive" else 0, i + 1 in (2, 9))
            for i, (t, lab) in enumerate(SENT)]
    df = spark.createDataFrame(rows, "msg_id long, text string, y long, is_test boolean")
    vocab = FE.fit_vocabulary(FE.tokenize(df))
    assert vocab.count() == 25
    model = N.nb_fit(df.where(~F.col("is_test")), vocab, label_col="y", labels=["0", "1"])
    test = N.nb_predict(df.where("is_test"), model, keep=("y",)).select(
        "msg_id", "y", F.col("prediction").cast("long").alias("predicted"))
    assert [r["predicted"] for r in test.collect()] == [0, 0]
    acc = E.accuracy(test, "y", "predicted").collect()[0]
    assert (acc["test_rows"], acc["correct"], acc["accuracy"]) == (2, 1, 0.5)
    report = {r["row"]: (r["precision"], r["recall"], r["f1"], r["support"])
              for r in E.classification_report(test, "y", "predicted").collect()}
    assert report["0"] == (0.5, 1.0, pytest.approx(2 / 3), 1)
    assert report["1"] == (0.0, 0.0, 0.0, 1)
    assert report["accuracy"] == (None, None, 0.5, 2)
    assert report["macro avg"] == (0.25, 0.5, pytest.approx(1 / 3), 2)
    assert report["weighted avg"] == (0.25, 0.5, pytest.approx(1 / 3), 2)
    new = N.nb_predict(docs(spark, ["Excellent product"]), model).collect()[0]
    assert new["prediction"] == "1" and math.isclose(new["probability"], 0.8)


def _tokens(text):
    return re.findall(r"[^\W]{2,}", text.lower()) if text else []


def test_spam_model_matches_brute_force(spark, sf_dir):
    _, rows = duck_rows(sf_dir, "SELECT msg_id, text, spam_label FROM messages")
    train = [(t, lab) for _, t, lab in rows if lab is not None]
    vocab = sorted({w for t, _ in train for w in _tokens(t)})
    labels = sorted({lab for _, lab in train})
    docs_n = Counter(lab for _, lab in train)
    counts = {lab: Counter() for lab in labels}
    for t, lab in train:
        counts[lab].update(w for w in _tokens(t) if w in set(vocab))
    tot = {lab: sum(counts[lab].values()) for lab in labels}
    v = len(vocab)

    def joint(text):
        c = Counter(w for w in _tokens(text) if w in counts[labels[0]] or w in set(vocab))
        return [math.log(docs_n[lab] / len(train))
                + sum(n * math.log((counts[lab][w] + 1) / (tot[lab] + v)) for w, n in c.items())
                for lab in labels]
    expected = {}
    for mid, t, _ in rows:
        s = [round(x, 9) for x in joint(t)]
        expected[mid] = labels[max(range(len(labels)), key=lambda i: (s[i], -i))]
    got = {r["msg_id"]: r["prediction"] for r in Q.nb_predict(spark, sf_dir).collect()}
    assert got == expected
    assert [r["term"] for r in Q.fit_vocabulary(spark, sf_dir).orderBy("term_index").collect()] \
        == vocab


def test_posteriors_sum_to_one(spark, sf_dir):
    sums = Q.nb_predict_proba(spark, sf_dir).groupBy("msg_id").agg(F.sum("probability").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    assert sums.count() == duck_rows(sf_dir, "SELECT count(*) FROM messages")[1][0][0]


def test_likelihoods_sum_to_one(spark, sf_dir):
    fit_rows = Q.nb_fit(spark, sf_dir).groupBy("label").agg(
        F.sum(F.exp("log_likelihood")).alias("s")).collect()
    assert all(math.isclose(r["s"], 1.0) for r in fit_rows)


def test_split_is_exact_and_partition_independent(spark, sf_dir):
    labelled = Q.messages(spark, sf_dir).where(F.col("sentiment").isNotNull()).select("msg_id")
    a = {r["msg_id"]: r["is_test"] for r in FE.train_test_split(labelled, "msg_id").collect()}
    b = {r["msg_id"]: r["is_test"]
         for r in FE.train_test_split(labelled.repartition(13), "msg_id", prefix_chars=1)
         .collect()}
    assert a == b
    assert sum(a.values()) == math.ceil(0.2 * len(a))


def test_count_vectorize_same_text_same_counts(spark, sf_dir):
    counts = Q.count_vectorize(spark, sf_dir)
    msgs = Q.messages(spark, sf_dir).select("msg_id", "text")
    per_text = (counts.join(msgs, "msg_id").groupBy("text", "term")
                .agg(F.countDistinct("n").alias("k")))
    assert per_text.where("k > 1").count() == 0


def test_spam_detection_rounds_top_probability(spark, sf_dir):
    rows = Q.spam_detection(spark, sf_dir).collect()
    assert rows and all(r["probability"] == round(r["probability"], 2) for r in rows)
    assert all(0.5 <= r["probability"] <= 1.0 for r in rows)


def test_sentiment_metrics_consistent(spark, sf_dir):
    acc = Q.accuracy(spark, sf_dir).collect()[0]
    report = {r["row"]: r for r in Q.classification_report(spark, sf_dir).collect()}
    assert report["accuracy"]["f1"] == acc["accuracy"]
    assert report["accuracy"]["support"] == acc["test_rows"]


@pytest.mark.parametrize("name", ["binarize_label", "train_test_split"])
def test_matches_reference_sql(spark, sf_dir, name):
    assert_same_rows(getattr(Q, name)(spark, sf_dir), sf_dir, getattr(Q, name.upper() + "_SQL"))


def test_matches_mllib_naive_bayes_on_balanced_data(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizer
    from cohortlab.functions.text import tokens as token_array
    train = docs(spark, SPAM + HAM, ["Spam"] * 5 + ["Not Spam"] * 5)
    new = docs(spark, ["Win money now", "Claim your free prize", "How are you doing",
                       "Lunch at office"])
    with_tokens = train.select("msg_id", token_array(F.col("text")).alias("toks"),
                               F.when(F.col("label") == "Spam", 1.0).otherwise(0.0).alias("y"))
    cv = CountVectorizer(inputCol="toks", outputCol="features").fit(with_tokens)
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial", labelCol="y").fit(
        cv.transform(with_tokens))
    scored = nb.transform(cv.transform(new.select("msg_id", token_array(F.col("text"))
                                                  .alias("toks"))))
    theirs = {r["msg_id"]: float(r["probability"][1]) for r in scored.collect()}
    model = fit(spark, SPAM + HAM, ["Spam"] * 5 + ["Not Spam"] * 5)
    ours = {r["msg_id"]: r["probability"] for r in N.nb_predict_proba(new, model).collect()
            if r["label"] == "Spam"}
    assert ours.keys() == theirs.keys()
    for k in ours:
        assert math.isclose(ours[k], theirs[k], rel_tol=1e-9)


def _regex_tokens(text):
    import regex
    return regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower()) if text else []


def test_tokens_and_counts_round_trip(spark, sf_dir):
    _, rows = duck_rows(sf_dir, "SELECT msg_id, text, spam_label FROM messages")
    expected = {(m, i + 1, t) for m, text, _ in rows for i, t in enumerate(_regex_tokens(text))}
    got = {tuple(r) for r in Q.tokenize(spark, sf_dir).collect()}
    assert got == expected
    vocab = {t for _, text, lab in rows if lab is not None for t in _regex_tokens(text)}
    counts = Counter((m, t) for m, text, _ in rows for t in _regex_tokens(text) if t in vocab)
    assert {(r["msg_id"], r["term"]): r["n"] for r in Q.count_vectorize(spark, sf_dir).collect()} \
        == dict(counts)


def test_sentiment_accuracy_matches_brute_force(spark, sf_dir):
    _, rows = duck_rows(sf_dir, "SELECT msg_id, text, sentiment FROM messages "
                                "WHERE sentiment IS NOT NULL")
    _, split = duck_rows(sf_dir, Q.TRAIN_TEST_SPLIT_SQL)
    is_test = dict(split)
    vocab = {t for _, text, _ in rows for t in _regex_tokens(text)}
    train = [(text, 1 if s == "Positive" else 0) for m, text, s in rows if not is_test[m]]
    docs_n = Counter(y for _, y in train)
    counts = {y: Counter() for y in (0, 1)}
    for text, y in train:
        counts[y].update(t for t in _regex_tokens(text) if t in vocab)
    tot = {y: sum(counts[y].values()) for y in (0, 1)}

    def predict(text):
        c = Counter(t for t in _regex_tokens(text) if t in vocab)
        s = [round(math.log(docs_n[y] / len(train)) + sum(
            n * math.log((counts[y][t] + 1) / (tot[y] + len(vocab))) for t, n in c.items()), 9)
            for y in (0, 1)]
        return 1 if s[1] > s[0] else 0
    test = [(text, 1 if s == "Positive" else 0) for m, text, s in rows if is_test[m]]
    correct = sum(predict(t) == y for t, y in test)
    acc = Q.accuracy(spark, sf_dir).collect()[0]
    assert (acc["test_rows"], acc["correct"]) == (len(test), correct)


def test_metrics_on_an_empty_split(spark):
    empty = spark.createDataFrame([], "y long, predicted long")
    acc = E.accuracy(empty, "y", "predicted").collect()[0]
    assert (acc["test_rows"], acc["correct"], acc["accuracy"]) == (0, 0, None)
    report = {r["row"]: r for r in E.classification_report(empty, "y", "predicted").collect()}
    assert report["accuracy"]["f1"] is None and report["accuracy"]["support"] == 0
