"""A Naive Bayes text filter in daily use: each day's texts are labelled by a
model of all labelled texts of earlier days.

No model is fitted day by day. Terms are counted once per day, and a running
total over each term's days gives what every day's model would hold of it. Days
matter only where a term is used, so the totals have one row per term and day of
use. Counts of documents, tokens and terms per day are few and pass through the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.bounded import collect_bounded
from cohortlab.functions.text import tokens as token_array
from cohortlab.operators.bayes import MAX_CLASSES, best_label
from cohortlab.session import ensure_checkpoint_dir

MAX_DAYS = 40_000


def _models(days: list, labels: list[str], alpha: float) -> list[tuple]:
    """(day, documents, log priors, log of each likelihood's divisor) as they
    stand before each day, from the days' own counts."""
    rows, docs, used, terms = [], [0] * len(labels), [0] * len(labels), 0
    for day in sorted(days, key=lambda d: d["day"]):
        total = sum(docs)
        rows.append((day["day"], total, [math.log(n / total) if n else float("-inf") for n in docs],
                     [math.log(n + alpha * terms) if terms else 0.0 for n in used]))
        docs = [a + b for a, b in zip(docs, day["docs"])]
        used = [a + b for a, b in zip(used, day["used"] or [0] * len(labels))]
        terms += day["new_terms"] or 0
    return rows


def daily_predictions(docs: DataFrame, day_col: str, label_col: str, text_col: str = "text",
                      keep: tuple[str, ...] = (), alpha: float = 1.0) -> DataFrame:
    """(*keep, day, label, training, prediction) for every row of ``docs``.

    ``training`` is the number of labelled rows of earlier days. The prediction is
    that of :func:`cohortlab.operators.bayes.nb_fit` on them, with their own
    vocabulary; it is null where there are none. Null texts count as empty and get
    the most frequent label so far. Rows without a day teach nothing and get no
    prediction.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(*keep, F.col(day_col).alias("day"), F.col(label_col).cast("string").alias("label"),
                       F.coalesce(text_col, F.lit("")).alias("__text")).withColumn("__key", F.sha2(F.col("__text").cast("binary"), 256))
    labels = sorted(r["label"] for r in collect_bounded(
        rows.select("label").where("label is not null and day is not null").distinct(), MAX_CLASSES, "class labels"))
    if not labels:
        return rows.select(*keep, "day", "label", F.lit(0).cast("long").alias("training"), F.lit(None).cast("string").alias("prediction"))
    said = F.array(*[F.count_if(F.col("label") == name) for name in labels]).cast("array<long>")
    texts = (rows.where("day is not null").groupBy("day", "__key").agg(F.first("__text").alias("text"), said.alias("said"))
             .select("day", "__key", "said", token_array(F.col("text")).alias("tokens")).checkpoint())

    times = texts.select("day", "__key", "said", F.explode("tokens").alias("term")).groupBy("day", "__key", "term").agg(
        F.count(F.lit(1)).alias("times"), F.first("said").alias("said"))
    places = range(len(labels))
    before = Window.partitionBy("term").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    used = times.groupBy("term", "day").agg(*[F.sum(F.col("times") * F.get("said", F.lit(i))).alias(f"u{i}") for i in places])
    held = used.select("term", "day", F.array(*[F.col(f"u{i}") for i in places]).cast("array<long>").alias("used"), F.array(
        *[F.coalesce(F.sum(f"u{i}").over(before), F.lit(0)) for i in places]).cast("array<long>").alias("n")).checkpoint()

    def total(counts):
        return F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n)

    def sums(column):
        return F.array(*[F.sum(F.get(column, F.lit(i))) for i in places]).cast("array<long>")

    taught = held.groupBy("day").agg(sums("used").alias("used"), F.count_if((total("n") == 0) & (total("used") > 0)).alias("new_terms"))
    days = collect_bounded(texts.groupBy("day").agg(sums("said").alias("docs")).join(taught, "day", "left"), MAX_DAYS, "days")
    models = spark.createDataFrame(_models(days, labels, alpha),
                                   f"day {docs.schema[day_col].dataType.simpleString()}, training long, priors array<double>, floors array<double>")

    known = held.where(total("n") > 0).select("term", "day", "n")
    found = times.select("day", "__key", "term", "times").join(known, ["term", "day"]).groupBy("day", "__key").agg(
        F.sum("times").alias("k"), *[F.sum(F.col("times") * F.log(F.get("n", F.lit(i)) + F.lit(alpha))).alias(f"s{i}") for i in places])
    scores = F.array(*[F.get("priors", F.lit(i)) + F.coalesce(F.col(f"s{i}") - F.col("k") * F.get("floors", F.lit(i)), F.lit(0.0))
                       for i in places]).cast("array<double>")
    judged = (texts.select("day", "__key").join(found, ["day", "__key"], "left").join(F.broadcast(models), "day")  # a row per day
              .select("day", "__key", "training", F.when(F.col("training") > 0, best_label(scores, labels)[0]).alias("prediction")))
    return rows.drop("__text").join(judged, ["day", "__key"], "left").select(
        *keep, "day", "label", F.coalesce("training", F.lit(0)).cast("long").alias("training"), "prediction")
