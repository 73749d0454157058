"""Decision-tree jobs over ``survey_responses``: encode, fit, predict."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.bounded import collect_bounded
from cohortlab.operators import features as FE
from cohortlab.operators import tree as T
from cohortlab.session import ensure_checkpoint_dir
from cohortlab.sources.tables import load_table

CATEGORY_COLUMNS = ["age_band", "income_band", "enrolled", "credit", "bought"]
TREE_FEATURES = ["age_band", "enrolled", "credit", "income_band"]
LABEL = "bought"


def survey(spark, data_dir) -> DataFrame:
    return load_table(spark, data_dir, "survey_responses")


def category_dictionary(spark, data_dir):
    return FE.category_dictionary(survey(spark, data_dir), CATEGORY_COLUMNS)


def _dictionary(df: DataFrame) -> DataFrame:
    """The category dictionary, computed once for all columns that use it."""
    ensure_checkpoint_dir(df.sparkSession)
    return FE.category_dictionary(df, CATEGORY_COLUMNS).checkpoint()


def label_encode(spark, data_dir):
    df = survey(spark, data_dir)
    return FE.label_encode(df, _dictionary(df), CATEGORY_COLUMNS, keep=["response_id"])


def _coded(spark, data_dir):
    """Each combination of answers with its count ``n``, features as codes, and
    the dictionary. One scan of the survey serves both."""
    ensure_checkpoint_dir(spark)
    answers = survey(spark, data_dir).groupBy(*CATEGORY_COLUMNS).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    dictionary = _dictionary(answers)
    return FE.label_encode(answers, dictionary, TREE_FEATURES, keep=[LABEL, "n"]), dictionary


def _training(coded: DataFrame) -> DataFrame:
    cond = F.col(LABEL).isNotNull()
    for f in TREE_FEATURES:
        cond = cond & F.col(f).isNotNull()
    return coded.where(cond)


def tree_split_gains(spark, data_dir):
    coded, _ = _coded(spark, data_dir)
    train = _training(coded)
    classes = sorted(r[0] for r in collect_bounded(train.select(LABEL).distinct(),
                                                   T.MAX_CLASSES, "class labels"))
    hist = T.histogram(train, TREE_FEATURES, LABEL, "n")
    return T.split_gains(hist, TREE_FEATURES, classes).select(
        "feature", "threshold", "left_rows", "right_rows", "gain")


def fit(spark, data_dir) -> tuple[T.TreeModel, DataFrame, DataFrame]:
    coded, dictionary = _coded(spark, data_dir)
    model = T.tree_fit(_training(coded), TREE_FEATURES, LABEL, max_depth=3, weight="n")
    return model, coded, dictionary


def _node_table(spark, model: T.TreeModel) -> DataFrame:
    nodes = T.tree_nodes(spark, model)

    def count_of(label):
        if label in model.classes:
            return F.col("counts")[model.classes.index(label)]
        return F.lit(0).cast("long")
    return nodes.select("path", "depth", count_of("no").alias("n_no"),
                        count_of("yes").alias("n_yes"), "entropy", "feature", "threshold",
                        "gain", "prediction")


def tree_fit(spark, data_dir):
    return _node_table(spark, fit(spark, data_dir)[0])


def _complete_features():
    cond = F.lit(True)
    for f in TREE_FEATURES:
        cond = cond & F.col(f).isNotNull()
    return cond


def _predict(spark, data_dir, rows_filter, fitted=None):
    """Predict the survey rows that pass ``rows_filter``. The dictionary holds
    all their categories, so they are compared as they are."""
    model, _, dictionary = fitted or fit(spark, data_dir)
    rows = survey(spark, data_dir).where(rows_filter)
    return T.tree_predict(rows, T.category_rules(model, dictionary), ["response_id"])


def tree_predict(spark, data_dir):
    return _predict(spark, data_dir, _complete_features())


def purchase_tree_job(spark, data_dir, fitted=None):
    return _predict(spark, data_dir, _complete_features() & F.col(LABEL).isNull(), fitted)


def run_purchase_tree_job(spark: SparkSession, data_dir: str, out_dir: str) -> T.TreeModel:
    """Write the category dictionaries, the node table and the predictions."""
    fitted = fit(spark, data_dir)
    model, _, dictionary = fitted
    dictionary.write.mode("overwrite").parquet(os.path.join(out_dir, "category_dictionary"))
    _node_table(spark, model).write.mode("overwrite").parquet(os.path.join(out_dir, "tree_nodes"))
    purchase_tree_job(spark, data_dir, fitted).write.mode("overwrite").parquet(
        os.path.join(out_dir, "predictions"))
    return model


# The same results stated in DuckDB SQL; the tests compare the Spark jobs with them.
CATEGORY_DICTIONARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", v AS value, (dense_rank() OVER (ORDER BY v) - 1)::BIGINT AS code "
    f"FROM (SELECT DISTINCT {c} AS v FROM survey_responses WHERE {c} IS NOT NULL)"
    for c in CATEGORY_COLUMNS)

LABEL_ENCODE_SQL = "SELECT s.response_id, " + ", ".join(
    f"(SELECT d.code FROM ({CATEGORY_DICTIONARY_SQL}) d WHERE d.\"column\" = '{c}' "
    f"AND d.value = s.{c}) AS {c}" for c in CATEGORY_COLUMNS) + " FROM survey_responses s"
