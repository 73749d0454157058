"""PCA jobs over ``assessment_scores``: four named scores or twelve item scores."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from cohortlab.operators import pca as C
from cohortlab.operators.imputation import estimate_missing
from cohortlab.sources.tables import load_table

SCORE_FEATURES = ["quiz", "lab", "midterm", "final_exam"]
ITEM_WIDTH = 12


def _complete_scores(spark, data_dir):
    feats = C.Features.columns(SCORE_FEATURES)
    return C.complete_rows(load_table(spark, data_dir, "assessment_scores"), feats, ["score_id"])


def _scores(spark, data_dir):
    rows = _complete_scores(spark, data_dir)
    return rows, C.pca_fit(rows, SCORE_FEATURES)


def _items(spark, data_dir):
    df = load_table(spark, data_dir, "assessment_scores").where("item_scores IS NOT NULL")
    feats = C.Features.array("item_scores", ITEM_WIDTH, prefix="item_")
    rows = C.complete_rows(df, feats, ["score_id"])
    return rows, C.pca_fit(rows, feats.names, wide=True)


def column_means(spark, data_dir):
    return C.column_means(spark, C.means_fit(_complete_scores(spark, data_dir), SCORE_FEATURES))


def mean_center(spark, data_dir):
    rows = _complete_scores(spark, data_dir)
    return C.mean_center(rows, C.means_fit(rows, SCORE_FEATURES), ["score_id"])


def covariance_matrix(spark, data_dir):
    return C.covariance_matrix(spark, _scores(spark, data_dir)[1])


def pca_components(spark, data_dir):
    return C.pca_components(spark, _scores(spark, data_dir)[1])


def pca_first_component(spark, data_dir):
    return C.pca_first_component(spark, _scores(spark, data_dir)[1])


def pca_scree(spark, data_dir):
    return C.pca_scree(spark, _scores(spark, data_dir)[1])


def pca_scores(spark, data_dir):
    rows, model = _scores(spark, data_dir)
    return C.pca_scores(rows, model, ["score_id"])


def pca_analysis(spark, data_dir):
    return pca_scores(spark, data_dir)


def missing_score_estimates(spark, data_dir):
    return estimate_missing(load_table(spark, data_dir, "assessment_scores"), SCORE_FEATURES, ["score_id", "student_id"])


def run_pca_analysis(spark: SparkSession, data_dir: str, out_dir: str):
    """Fit once and write means, covariance, components, scree and scores."""
    rows, model = _scores(spark, data_dir)
    tables = {
        "means": C.column_means(spark, model),
        "covariance": C.covariance_matrix(spark, model),
        "components": C.pca_components(spark, model),
        "scree": C.pca_scree(spark, model),
        "scores": C.pca_scores(rows, model, ["score_id"]),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return model


def item_covariance_matrix(spark, data_dir):
    model = _items(spark, data_dir)[1]
    return C.covariance_matrix(spark, model, names=("i", "j"), label=lambda i: i + 1)


def item_pca_spectrum(spark, data_dir):
    return C.pca_scree(spark, _items(spark, data_dir)[1])


def item_pca_scores(spark, data_dir):
    rows, model = _items(spark, data_dir)
    return C.pca_scores(rows, model, ["score_id"])


# The same results stated in DuckDB SQL, for the parts that are plain aggregates.
_COMPLETE = ("SELECT * FROM assessment_scores WHERE quiz IS NOT NULL AND lab IS NOT NULL "
             "AND midterm IS NOT NULL AND final_exam IS NOT NULL")

COLUMN_MEANS_SQL = f"""
SELECT * FROM (
  SELECT 'quiz' AS feature, 1::BIGINT AS position, avg(quiz) AS mean FROM ({_COMPLETE}) UNION ALL
  SELECT 'lab', 2, avg(lab) FROM ({_COMPLETE}) UNION ALL
  SELECT 'midterm', 3, avg(midterm) FROM ({_COMPLETE}) UNION ALL
  SELECT 'final_exam', 4, avg(final_exam) FROM ({_COMPLETE}))"""

MEAN_CENTER_SQL = f"""
SELECT score_id, quiz - avg(quiz) OVER () AS quiz, lab - avg(lab) OVER () AS lab,
       midterm - avg(midterm) OVER () AS midterm,
       final_exam - avg(final_exam) OVER () AS final_exam
FROM ({_COMPLETE})"""

COVARIANCE_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_i, '{b}' AS feature_j, covar_samp({a}, {b}) AS covariance "
    f"FROM ({_COMPLETE})" for a in SCORE_FEATURES for b in SCORE_FEATURES)

ITEM_COVARIANCE_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1}::BIGINT AS i, {j + 1}::BIGINT AS j, "
    f"covar_samp(item_scores[{i + 1}], item_scores[{j + 1}]) AS covariance "
    f"FROM assessment_scores WHERE item_scores IS NOT NULL"
    for i in range(ITEM_WIDTH) for j in range(ITEM_WIDTH))
