"""Classification metrics from a table of (truth, prediction) pairs.

Everything is computed from the confusion counts, one row per
(truth, prediction) pair, so the data-sized work is a single partial
aggregation; the rest runs on at most classes**2 rows. Undefined ratios
are 0, as scikit-learn reports them by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def accuracy(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """One row: test_rows, correct, accuracy (null with no rows)."""
    return df.agg(F.count(F.lit(1)).alias("test_rows"),
                  F.count_if(F.col(truth) == F.col(pred)).alias("correct")).select(
        "test_rows", "correct",
        F.try_divide(F.col("correct").cast("double"), F.col("test_rows")).alias("accuracy"))


def classification_report(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Per class precision, recall, f1 and support, then accuracy, macro and
    weighted rows. Classes are the union of true and predicted labels."""
    conf = (df.select(F.col(truth).cast("string").alias("t"), F.col(pred).cast("string").alias("p"))
            .groupBy("t", "p").agg(F.count(F.lit(1)).alias("n")))
    true_side = conf.groupBy(F.col("t").alias("row")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("t") == F.col("p"), F.col("n"))).alias("tp"))
    pred_side = conf.groupBy(F.col("p").alias("row")).agg(F.sum("n").alias("predicted"))
    per = (true_side.join(pred_side, "row", "full")
           .select("row", F.coalesce("support", F.lit(0)).alias("support"),
                   F.coalesce("tp", F.lit(0)).alias("tp"),
                   F.coalesce("predicted", F.lit(0)).alias("predicted")))
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    per = per.select("row", p.alias("precision"), r.alias("recall"), "support", "tp")
    per = per.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")))
    totals = per.agg(F.sum("support").alias("total"), F.sum("tp").alias("correct"),
                     F.count(F.lit(1)).alias("classes"),
                     F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                     F.avg("f1").alias("mf"),
                     F.sum(F.col("precision") * F.col("support")).alias("wp"),
                     F.sum(F.col("recall") * F.col("support")).alias("wr"),
                     F.sum(F.col("f1") * F.col("support")).alias("wf"))
    tot = F.col("total")
    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"),
                 F.try_divide(F.col("correct").cast("double"), tot).alias("f1"),
                 tot.alias("support")),
        F.struct(F.lit("macro avg").alias("row"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"), tot.alias("support")),
        F.struct(F.lit("weighted avg").alias("row"), _ratio(F.col("wp"), tot).alias("precision"),
                 _ratio(F.col("wr"), tot).alias("recall"), _ratio(F.col("wf"), tot).alias("f1"),
                 tot.alias("support")))).alias("s")).select("s.*")
    per_rows = per.select("row", "precision", "recall", "f1", F.col("support").cast("long"))
    return per_rows.unionByName(summary.select(
        "row", "precision", "recall", "f1", F.coalesce(F.col("support"), F.lit(0)).cast("long")
        .alias("support")))
