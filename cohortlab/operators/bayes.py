"""Multinomial Naive Bayes on long-form term counts.

The model stays a table: one row per vocabulary term holding the log
likelihood of that term under every class (an array in label order), plus
the class priors, which are few enough to travel as literals. Prediction
joins each token with that table (a broadcast join while the vocabulary is
small, a shuffle join with skew splitting when not), sums per document and
adds the priors, so documents with no known term still get a row.

Semantics: prior = docs(c) / docs, not smoothed; likelihood =
(n(c, t) + alpha) / (tokens(c) + alpha * V); labels are ordered by code
point and a tie in the joint score rounded to 9 places goes to the first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.bounded import collect_bounded
from cohortlab.functions.text import tokens as token_array
from cohortlab.session import ensure_checkpoint_dir

MAX_CLASSES = 1000


@dataclass
class NaiveBayesModel:
    labels: list[str]
    docs: list[int]
    tokens: list[int]
    vocabulary_size: int
    alpha: float
    terms: DataFrame  # term, n (array<long>), ll (array<double>), in label order

    @property
    def log_priors(self) -> list[float]:
        total = sum(self.docs)
        return [math.log(d / total) if d else float("-inf") for d in self.docs]


def nb_fit(train: DataFrame, vocab: DataFrame, label_col: str = "label",
           id_col: str = "msg_id", text_col: str = "text", alpha: float = 1.0,
           labels: list[str] | None = None) -> NaiveBayesModel:
    """Fit on documents ``(id, text, label)`` over a given vocabulary ``(term)``.

    Taking the vocabulary as an argument lets a caller fit it on training
    text only or on all labelled text before a split.
    """
    docs = train.where(F.col(label_col).isNotNull()).select(
        id_col, F.col(label_col).cast("string").alias("label"), text_col)
    per_class = {r["label"]: r["count"] for r in collect_bounded(
        docs.groupBy("label").count(), MAX_CLASSES, "class labels")}
    labels = sorted(labels if labels is not None else per_class)
    counts = (docs.select("label", F.explode(token_array(F.col(text_col))).alias("term"))
              .groupBy("term", "label").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("by")))
    names = F.lit(labels) if labels else F.array().cast("array<string>")
    # Written out, so that the model stays as it was fitted when its source changes.
    ensure_checkpoint_dir(train.sparkSession)
    terms = (vocab.select("term").distinct().join(counts, "term", "left")
             .select("term", F.transform(names, lambda label: F.coalesce(
                 F.col("by")[label], F.lit(0)).cast("long")).alias("n")).checkpoint())
    size = terms.count()
    totals = {r["pos"]: r["total"] for r in terms.select(F.posexplode("n")).groupBy("pos").agg(
        F.sum("col").alias("total")).collect()}  # a row per label
    tokens = [int(totals.get(i, 0)) for i in range(len(labels))]
    floor = F.lit([float(t + alpha * size) for t in tokens]) if labels else F.array().cast("array<double>")
    table = terms.withColumn("ll", F.transform("n", lambda n, i: F.log((n + F.lit(alpha)) / F.get(floor, i))))
    return NaiveBayesModel(labels, [int(per_class.get(lab, 0)) for lab in labels], tokens,
                           size, alpha, table)


def nb_parameters(model: NaiveBayesModel) -> DataFrame:
    """(label, term, docs, n, log_prior, log_likelihood) for every label and term."""
    rows = model.terms.sparkSession.createDataFrame(
        [(i, lab, d, p) for i, (lab, d, p) in enumerate(zip(model.labels, model.docs, model.log_priors))],
        "pos int, label string, docs long, log_prior double")
    return (model.terms.select("term", F.posexplode(F.arrays_zip("n", "ll")).alias("pos", "p"))
            .join(F.broadcast(rows), "pos")  # a row per label
            .select("label", "term", "docs", "p.n", "log_prior", F.col("p.ll").alias("log_likelihood")))


def joint_scores(docs: DataFrame, model: NaiveBayesModel, id_col: str = "msg_id",
                 text_col: str = "text", keep: tuple = ()) -> DataFrame:
    """Adds ``scores``: the joint log-likelihood per label (label order).

    ``explode_outer`` keeps a row for documents without tokens, and the left
    join keeps unknown terms as nulls, so every document comes out of a single
    scan and one aggregation, scored by its priors when nothing is known.
    """
    terms = docs.select(id_col, F.explode_outer(token_array(F.col(text_col))).alias("term"))
    counts = terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("times"))
    sums = (counts.join(model.terms.select("term", "ll"), "term", "left").groupBy(id_col)
            .agg(F.count(F.lit(1)), *[F.sum(F.col("times") * F.get("ll", F.lit(i))).alias(f"s{i}")
                                      for i in range(len(model.labels))]))
    scores = F.array(*[F.lit(prior) + F.coalesce(F.col(f"s{i}"), F.lit(0.0))
                       for i, prior in enumerate(model.log_priors)]).cast("array<double>")
    if keep:
        sums = docs.select(id_col, *keep).join(sums, id_col, "left")
    return sums.select(id_col, *keep, scores.alias("scores"))


def best_label(scores: Column, labels: list[str], places: int = 9) -> tuple[Column, Column]:
    """Label of the highest score rounded to ``places``, and its place from 0;
    ties go to the first. Both are null for a model without labels."""
    rounded = F.transform(scores, lambda s: F.round(s, places))
    place = (F.array_position(rounded, F.array_max(rounded)) - 1).cast("int")
    names = F.lit(labels) if labels else F.array().cast("array<string>")
    return F.get(names, place), place


def posteriors(scores: Column) -> Column:
    """Softmax of the joint scores (log-sum-exp for stability)."""
    exps = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    total = F.aggregate(exps, F.lit(0.0), lambda a, e: a + e)
    return F.transform(exps, lambda e: e / total)


def nb_predict(docs: DataFrame, model: NaiveBayesModel, id_col: str = "msg_id",
               text_col: str = "text", keep: tuple = ()) -> DataFrame:
    """(id, *keep, prediction, probability) for every document."""
    scored = joint_scores(docs, model, id_col, text_col, keep)
    label, idx = best_label(F.col("scores"), model.labels)
    post = posteriors(F.col("scores"))
    return scored.select(id_col, *keep, label.alias("prediction"),
                         F.get(post, idx).alias("probability"))


def nb_predict_proba(docs: DataFrame, model: NaiveBayesModel, id_col: str = "msg_id",
                     text_col: str = "text") -> DataFrame:
    """(id, label, probability) for every document and label."""
    scored = joint_scores(docs, model, id_col, text_col)
    names = F.lit(model.labels) if model.labels else F.array().cast("array<string>")
    rows = F.arrays_zip(names.alias("label"), posteriors(F.col("scores")).alias("probability"))
    return (scored.select(id_col, F.explode(rows).alias("r"))
            .select(id_col, "r.label", "r.probability"))


def cross_validate(docs: DataFrame, label_col: str = "label", text_col: str = "text",
                   folds: int = 5, alpha: float = 1.0) -> DataFrame:
    """Precision and recall per fold and label of models that never saw the fold.

    Returns (fold, label, support, predicted, correct, precision, recall). A
    text's fold comes from its md5 digest, so equal texts share one, and each
    distinct text is judged once. All terms are counted once, by fold; the
    model of a fold is the total without the fold's own counts, which gives
    the same parameters as :func:`nb_fit` on the other folds. Rows without a
    label are left out, null texts count as empty, and a fold predicts nothing
    if the others have no rows. An undefined ratio is 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    digest = F.md5(F.col("text").cast("binary"))
    texts = (docs.where(F.col(label_col).isNotNull())
             .groupBy(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("string").alias("label"))
             .agg(F.count(F.lit(1)).alias("n")).groupBy("text")
             .agg(F.collect_list(F.struct("label", "n")).alias("said"))
             .select(digest.alias("id"), (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long") % folds).cast("int").alias("fold"),
                     "said", token_array(F.col("text")).alias("tokens")).checkpoint())
    sizes = {(r["fold"], r["label"]): r["n"] for r in collect_bounded(
        texts.select("fold", F.inline("said")).groupBy("fold", "label").agg(F.sum("n").alias("n")),
        folds * MAX_CLASSES, "labels of all folds")}
    labels = sorted({label for _, label in sizes})
    if not labels:
        return docs.sparkSession.createDataFrame([], "fold long, label string, support long, predicted long, "
                                                     "correct long, precision double, recall double")
    rest = [[sum(n for (f, lab), n in sizes.items() if f != fold and lab == label) for label in labels]
            for fold in range(folds)]

    times = texts.select("id", "fold", "said", F.explode("tokens").alias("term")).groupBy("id", "fold", "term").agg(
        F.count(F.lit(1)).alias("times"), F.first("said").alias("said"))
    counts = (times.select("term", "fold", "times", F.inline("said"))
              .groupBy("term", "fold", "label").agg(F.sum(F.col("times") * F.col("n")).alias("n"))
              .groupBy("term").agg(F.collect_list(F.struct("fold", "label", "n")).alias("seen")))
    # others[fold][label]: uses of the term outside the fold
    others = F.transform(F.sequence(F.lit(0), F.lit(folds - 1)), lambda fold: F.transform(
        F.lit(labels), lambda label: F.aggregate("seen", F.lit(0).cast("long"), lambda total, s: total + F.when(
            (s["fold"] != fold) & (s["label"] == label), s["n"]).otherwise(F.lit(0)))))
    terms = counts.select("term", others.alias("n")).checkpoint()
    used = F.aggregate("n", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = {r["fold"]: r for r in terms.select(F.posexplode("n").alias("fold", "n")).groupBy("fold").agg(
        F.count_if(used > 0).alias("terms"), *[F.sum(F.get("n", F.lit(i))).alias(f"t{i}") for i in range(len(labels))]).collect()}
    floor = [[float(totals[f][f"t{i}"] + alpha * totals[f]["terms"]) if totals else 1.0 for i in range(len(labels))]
             for f in range(folds)]
    likely = F.transform("n", lambda n, f: F.when(F.exists(n, lambda c: c > 0), F.transform(
        n, lambda c, i: F.log((c + F.lit(alpha)) / F.get(F.get(F.lit(floor), f), i)))))
    model = terms.select("term", F.posexplode(likely).alias("fold", "ll")).where("ll is not null")

    sums = times.join(model, ["term", "fold"]).groupBy("id").agg(
        *[F.sum(F.col("times") * F.get("ll", F.lit(i))).alias(f"s{i}") for i in range(len(labels))])
    priors = F.lit([[math.log(n / sum(fold)) if n else float("-inf") for n in fold] for fold in rest])
    scores = F.array(*[F.get(F.get(priors, "fold"), F.lit(i)) + F.coalesce(F.col(f"s{i}"), F.lit(0.0))
                       for i in range(len(labels))])
    known = F.get(F.lit([sum(fold) > 0 for fold in rest]), "fold")
    judged = texts.select("id", "fold", "said").join(sums, "id", "left").select(
        "fold", "said", F.when(known, best_label(scores, labels)[0]).alias("guess"))
    pairs = judged.select("fold", "guess", F.inline("said")).groupBy("fold", "label", "guess").agg(F.sum("n").alias("n"))
    same = F.when(F.col("label") == F.col("guess"), F.col("n")).otherwise(0)
    sides = F.array(F.struct(F.col("label"), F.col("n").alias("support"), F.lit(0).cast("long").alias("predicted"), same.alias("correct")),
                    F.struct(F.col("guess").alias("label"), F.lit(0).cast("long").alias("support"), F.col("n").alias("predicted"),
                             F.lit(0).cast("long").alias("correct")))
    found = (pairs.select("fold", F.inline(sides)).where("label is not null").groupBy("fold", "label")
             .agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "correct")]))
    return found.select((F.col("fold") + 1).cast("long").alias("fold"), "label", "support", "predicted", "correct", *[
        F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col(base)), F.lit(0.0)).alias(name)
        for name, base in (("precision", "predicted"), ("recall", "support"))])
