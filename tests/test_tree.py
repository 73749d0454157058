"""Entropy tree: reference example and a brute-force grower."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, duck_rows

from cohortlab.operators import features as FE
from cohortlab.operators import tree as T
from cohortlab.plans import purchase_tree as Q

DATA = [
    ("Youth", "No", "Fair", "High", "No"), ("Youth", "No", "Excellent", "High", "No"),
    ("Middle", "No", "Fair", "High", "Yes"), ("Senior", "No", "Fair", "Medium", "Yes"),
    ("Senior", "Yes", "Fair", "Low", "Yes"), ("Senior", "Yes", "Excellent", "Low", "No"),
    ("Middle", "Yes", "Excellent", "Low", "Yes"), ("Youth", "No", "Fair", "Medium", "No"),
    ("Youth", "Yes", "Fair", "Low", "Yes"), ("Senior", "Yes", "Fair", "Medium", "Yes"),
]
FEATS = ["Age", "Student", "Credit_Rating", "Income"]


def test_reference_tree(spark):
    df = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(DATA)],
                               "id long, Age string, Student string, Credit_Rating string, "
                               "Income string, Buys string")
    dictionary = FE.category_dictionary(df, FEATS)
    codes = {(r["column"], r["value"]): r["code"] for r in dictionary.collect()}
    assert codes[("Age", "Middle")] == 0 and codes[("Age", "Youth")] == 2
    coded = FE.label_encode(df, dictionary, FEATS, keep=["id", "Buys"])
    model = T.tree_fit(coded, FEATS, "Buys", max_depth=3)
    got = {p: (n.counts, round(n.entropy, 6), n.feature, n.threshold,
               None if n.gain is None else round(n.gain, 6), n.prediction)
           for p, n in model.nodes.items()}
    assert got == {
        "root": ([4, 6], 0.970951, "Age", 1.5, 0.256426, "Yes"),
        "L": ([1, 5], 0.650022, "Credit_Rating", 0.5, 0.316689, "Yes"),
        "LL": ([1, 1], 1.0, "Age", 0.5, 1.0, "No"),
        "LLL": ([0, 1], 0.0, None, None, None, "Yes"),
        "LLR": ([1, 0], 0.0, None, None, None, "No"),
        "LR": ([0, 4], 0.0, None, None, None, "Yes"),
        "R": ([3, 1], 0.811278, "Student", 0.5, 0.811278, "No"),
        "RL": ([3, 0], 0.0, None, None, None, "No"),
        "RR": ([0, 1], 0.0, None, None, None, "Yes"),
    }
    sample = spark.createDataFrame([(0, 2, 1, 1, 2)], "id long, Age long, Student long, "
                                   "Credit_Rating long, Income long")
    assert T.tree_predict(sample, model, ["id"]).collect()[0]["prediction"] == "Yes"


def _entropy(counts):
    n = sum(counts)
    return -sum(c / n * math.log2(c / n) for c in counts if c) if n else 0.0


def brute_tree(rows, feats, classes, depth=0, path="root", out=None, max_depth=3):
    """Plain-Python grower with the same rules, used as an oracle."""
    out = {} if out is None else out
    counts = [sum(1 for r in rows if r[-1] == c) for c in classes]
    pred = classes[max(range(len(classes)), key=lambda i: (counts[i], -i))]
    node = {"counts": counts, "prediction": pred, "feature": None}
    out[path] = node
    if depth == max_depth or sum(1 for c in counts if c) <= 1:
        return out
    best = None
    for fi, f in enumerate(feats):
        codes = sorted({r[fi] for r in rows})
        for a, b in zip(codes, codes[1:]):
            t = (a + b) / 2
            left = [r for r in rows if r[fi] <= t]
            right = [r for r in rows if r[fi] > t]
            lc = [sum(1 for r in left if r[-1] == c) for c in classes]
            rc = [sum(1 for r in right if r[-1] == c) for c in classes]
            n = len(rows)
            gain = _entropy(counts) - len(left) / n * _entropy(lc) - len(right) / n * _entropy(rc)
            key = (-round(gain, 12), fi, t)
            if best is None or key < best[0]:
                best = (key, f, fi, t, left, right)
    if best is None:
        return out
    _, f, fi, t, left, right = best
    node.update(feature=f, threshold=t)
    kid = (lambda s: s) if path == "root" else (lambda s: path + s)
    brute_tree(left, feats, classes, depth + 1, kid("L"), out, max_depth)
    brute_tree(right, feats, classes, depth + 1, kid("R"), out, max_depth)
    return out


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_survey_tree_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    model, coded, _ = Q.fit(spark, data_dir)
    rows = [tuple(r[f] for f in Q.TREE_FEATURES) + (r["bought"],)
            for r in Q._training(coded).collect() for _ in range(r["n"])]
    expected = brute_tree(rows, Q.TREE_FEATURES, model.classes)
    assert set(expected) == set(model.nodes)
    for path, node in expected.items():
        got = model.nodes[path]
        assert (got.counts, got.feature, got.prediction) == (
            node["counts"], node["feature"], node["prediction"])
        if node["feature"]:
            assert got.threshold == node["threshold"]


def test_split_gains_sum_to_rows(spark, sf_dir):
    gains = Q.tree_split_gains(spark, sf_dir).collect()
    n = sum(r["n"] for r in Q._training(Q._coded(spark, sf_dir)[0]).collect())
    assert gains and all(r["left_rows"] + r["right_rows"] == n for r in gains)
    assert all(r["gain"] >= -1e-12 for r in gains)


def test_predictions_cover_complete_rows(spark, sf_dir):
    _, expected = duck_rows(sf_dir, "SELECT count(*) FROM survey_responses WHERE age_band IS NOT "
                                    "NULL AND enrolled IS NOT NULL AND credit IS NOT NULL AND "
                                    "income_band IS NOT NULL")
    preds = Q.tree_predict(spark, sf_dir)
    assert preds.count() == expected[0][0]
    assert preds.where("prediction IS NULL").count() == 0
    pending = Q.purchase_tree_job(spark, sf_dir)
    assert pending.count() <= preds.count()


@pytest.mark.parametrize("name", ["category_dictionary", "label_encode"])
def test_matches_reference_sql(spark, sf_dir, name):
    assert_same_rows(getattr(Q, name)(spark, sf_dir), sf_dir, getattr(Q, name.upper() + "_SQL"))


def test_select_features_as_vector(spark):
    df = spark.createDataFrame([(1, 2, 0, "yes")], "a long, b long, c long, y string")
    row = FE.select_features(df, ["b", "a"], "y", as_vector=True).collect()[0]
    assert list(row["features"]) == [2.0, 1.0] and row["y"] == "yes"
    assert FE.select_features(df, ["c", "a"], "y").columns == ["c", "a", "y"]


def test_purchase_job_writes_dictionary_nodes_and_predictions(spark, sf_dir, scratch_dir):
    import os
    model = Q.run_purchase_tree_job(spark, sf_dir, scratch_dir)
    nodes = spark.read.parquet(os.path.join(scratch_dir, "tree_nodes"))
    assert nodes.count() == len(model.nodes)
    assert spark.read.parquet(os.path.join(scratch_dir, "category_dictionary")).count() == \
        Q.category_dictionary(spark, sf_dir).count()
    assert spark.read.parquet(os.path.join(scratch_dir, "predictions")).count() == \
        Q.purchase_tree_job(spark, sf_dir).count()


def test_matches_mllib_tree_predictions(spark):
    from pyspark.ml.classification import DecisionTreeClassifier
    df = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(DATA)],
                               "id long, Age string, Student string, Credit_Rating string, "
                               "Income string, Buys string")
    dictionary = FE.category_dictionary(df, FEATS)
    coded = FE.label_encode(df, dictionary, FEATS, keep=["id", "Buys"])
    model = T.tree_fit(coded, FEATS, "Buys", max_depth=3)
    vec = FE.select_features(coded.withColumn("y", (F.col("Buys") == "Yes").cast("double")),
                             FEATS, "y", keep=["id"], as_vector=True)
    mllib = DecisionTreeClassifier(impurity="entropy", maxDepth=3, labelCol="y").fit(vec)
    theirs = {r["id"]: "Yes" if r["prediction"] == 1.0 else "No"
              for r in mllib.transform(vec).collect()}
    ours = {r["id"]: r["prediction"] for r in T.tree_predict(coded, model, ["id"]).collect()}
    assert ours == theirs


def test_root_split_gains_match_brute_force(spark, sf_dir):
    model, coded, _ = Q.fit(spark, sf_dir)
    rows = [tuple(r[f] for f in Q.TREE_FEATURES) + (r["bought"],)
            for r in Q._training(coded).collect() for _ in range(r["n"])]
    classes = model.classes
    n = len(rows)
    expected = {}
    for fi, f in enumerate(Q.TREE_FEATURES):
        codes = sorted({r[fi] for r in rows})
        for a, b in zip(codes, codes[1:]):
            t = (a + b) / 2
            left = [r[-1] for r in rows if r[fi] <= t]
            right = [r[-1] for r in rows if r[fi] > t]
            gain = (_entropy([sum(1 for r in rows if r[-1] == c) for c in classes])
                    - len(left) / n * _entropy([left.count(c) for c in classes])
                    - len(right) / n * _entropy([right.count(c) for c in classes]))
            expected[(f, t)] = (len(left), len(right), gain)
    got = {(r["feature"], r["threshold"]): (r["left_rows"], r["right_rows"], r["gain"])
           for r in Q.tree_split_gains(spark, sf_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (lr, rr, g) in expected.items():
        assert got[k][:2] == (lr, rr) and math.isclose(got[k][2], g, abs_tol=1e-12)


def test_unseen_category_gives_null_prediction(spark):
    df = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(DATA)],
                               "id long, Age string, Student string, Credit_Rating string, "
                               "Income string, Buys string")
    dictionary = FE.category_dictionary(df, FEATS)
    model = T.tree_fit(FE.label_encode(df, dictionary, FEATS, keep=["id", "Buys"]), FEATS, "Buys")
    new = spark.createDataFrame([(1, "Youth", "Yes", "Fair", "Medium"),
                                 (2, "Teen", "Yes", "Fair", "Medium")],
                                "id long, Age string, Student string, Credit_Rating string, "
                                "Income string")
    coded = FE.label_encode(new, dictionary, FEATS, keep=["id"])
    got = {r["id"]: r["prediction"] for r in T.tree_predict(coded, model, ["id"]).collect()}
    assert got == {1: "Yes", 2: None}


def test_predictions_by_category_equal_those_by_code(spark, sf_dir):
    model, _, dictionary = Q.fit(spark, sf_dir)
    rows = Q.survey(spark, sf_dir).where(Q._complete_features())
    coded = FE.label_encode(rows, dictionary, Q.TREE_FEATURES, keep=["response_id"])
    assert dict(Q.tree_predict(spark, sf_dir).collect()) == dict(T.tree_predict(coded, model, ["response_id"]).collect())
