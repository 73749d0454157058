"""PCA: reference example, invariants and a NumPy cross-check."""

from __future__ import annotations

import numpy as np
import pytest
from table_checks import assert_same_rows, duck_rows

from cohortlab.operators import pca as C
from cohortlab.plans import components as Q

ROWS = [(1, 78.0, 85.0, 80.0, 82.0), (2, 65.0, 70.0, 68.0, 72.0), (3, 90.0, 92.0, 88.0, 91.0),
        (4, 72.0, 75.0, 70.0, 74.0), (5, 85.0, 88.0, 84.0, 86.0)]
COLS = ["x1", "x2", "x3", "x4"]


def fit_example(spark):
    df = spark.createDataFrame(ROWS, "seq long, x1 double, x2 double, x3 double, x4 double")
    feats = C.Features.columns(COLS)
    rows = C.complete_rows(df, feats, ["seq"])
    return rows, C.pca_fit(rows, feats.names)


def test_reference_example(spark):
    rows, model = fit_example(spark)
    assert model.means == [78.0, 82.0, 78.0, 81.0]
    assert np.allclose(model.covariance, [[99.5, 90, 85, 78.5], [90, 84.5, 79.5, 72.5],
                                          [85, 79.5, 76, 69.5], [78.5, 72.5, 69.5, 64]])
    assert np.allclose(model.eigenvalues, [320.458599, 2.352863, 1.115730, 0.072808], atol=1e-6)
    assert np.allclose(model.components[0], [0.552816, 0.511001, 0.484940, 0.445089], atol=1e-6)
    scores = [r["pc1"] for r in C.pca_scores(rows, model, ["seq"]).orderBy("seq").collect()]
    assert np.allclose(scores, [2.947974, -22.173837, 21.044107, -13.889055, 12.070811],
                       atol=1e-6)


def test_invariants_on_assessments(spark, sf_dir):
    rows, model = Q._scores(spark, sf_dir)
    cov = np.array(model.covariance)
    assert np.isclose(sum(model.eigenvalues), np.trace(cov))
    vecs = np.array(model.components)
    assert np.allclose(vecs @ vecs.T, np.eye(4), atol=1e-9)
    assert all(a >= b for a, b in zip(model.eigenvalues, model.eigenvalues[1:]))
    for v in vecs:
        assert v[int(np.argmax(np.abs(v)))] > 0
    scores = np.array([r["pc1"] for r in C.pca_scores(rows, model, ["score_id"]).collect()])
    assert abs(scores.sum()) < 1e-6 * len(scores)
    assert np.isclose(scores.var(ddof=1), model.eigenvalues[0])


def test_matches_numpy(spark, sf_dir):
    _, data = duck_rows(sf_dir, "SELECT quiz, lab, midterm, final_exam FROM assessment_scores "
                                "WHERE quiz IS NOT NULL AND lab IS NOT NULL AND midterm IS NOT "
                                "NULL AND final_exam IS NOT NULL ORDER BY score_id")
    x = np.array(data, dtype=float)
    values, _ = np.linalg.eigh(np.cov(x, rowvar=False))
    model = Q._scores(spark, sf_dir)[1]
    assert np.allclose(model.eigenvalues, sorted(values, reverse=True))
    scree = Q.pca_scree(spark, sf_dir).orderBy("component").collect()
    assert np.isclose(sum(r["explained"] for r in scree), 1.0)


def test_item_spectrum_matches_numpy(spark, sf_dir):
    _, data = duck_rows(sf_dir, "SELECT item_scores FROM assessment_scores "
                                "WHERE item_scores IS NOT NULL")
    x = np.array([r[0] for r in data], dtype=float)
    values = sorted(np.linalg.eigvalsh(np.cov(x, rowvar=False)), reverse=True)
    got = [r["eigenvalue"] for r in Q.item_pca_spectrum(spark, sf_dir).orderBy("component")
           .collect()]
    assert np.allclose(got, values)
    scores = np.array([r["pc1"] for r in Q.item_pca_scores(spark, sf_dir).collect()])
    assert np.isclose(scores.var(ddof=1), values[0])


def test_single_row_has_no_covariance(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0)], "id long, a double, b double")
    feats = C.Features.columns(["a", "b"])
    model = C.pca_fit(C.complete_rows(df, feats, ["id"]), feats.names)
    assert model.covariance == [[None, None], [None, None]] and model.eigenvalues == []


@pytest.mark.parametrize("name", ["column_means", "mean_center", "covariance_matrix",
                                  "item_covariance_matrix"])
def test_matches_reference_sql(spark, sf_dir, name):
    assert_same_rows(getattr(Q, name)(spark, sf_dir), sf_dir, getattr(Q, name.upper() + "_SQL"))


def test_merged_moments_agree_with_aggregates(spark, sf_dir):
    rows, _ = Q._items(spark, sf_dir)
    model = C.pca_fit(rows, [f"item_{k}" for k in range(1, 13)], wide=False)
    gram = C.pca_fit(rows.repartition(5), model.features, wide=True)
    assert gram.n == model.n
    assert np.allclose(gram.means, model.means)
    assert np.allclose(gram.covariance, model.covariance)
    assert np.allclose(gram.eigenvalues, model.eigenvalues)


def test_values_far_from_zero_keep_their_digits(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(500, 3)), 3)
    frame = spark.createDataFrame((x + 1e9).tolist(), "a double, b double, c double").repartition(7)
    for wide in (True, False):
        model = C.pca_fit(frame, ["a", "b", "c"], wide)
        assert np.allclose(model.covariance, np.cov(x + 1e9, rowvar=False), rtol=1e-6, atol=1e-6)
        assert np.allclose(model.means, x.mean(axis=0) + 1e9)
    empty = C.pca_fit(frame.where("a is null"), ["a", "b", "c"], wide=True)
    assert empty.n == 0 and empty.eigenvalues == []


def test_matches_mllib_pca(spark, sf_dir):
    from pyspark.ml.feature import PCA, VectorAssembler
    rows, model = Q._scores(spark, sf_dir)
    vec = VectorAssembler(inputCols=Q.SCORE_FEATURES, outputCol="v").transform(rows)
    fitted = PCA(k=4, inputCol="v", outputCol="p").fit(vec)
    trace = sum(model.eigenvalues)
    assert np.allclose(np.array(fitted.explainedVariance.toArray()) * trace, model.eigenvalues)
    pc = fitted.pc.toArray()
    for k in range(4):
        assert np.isclose(abs(float(np.dot(pc[:, k], model.components[k]))), 1.0)
