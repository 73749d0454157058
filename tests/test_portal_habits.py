"""Peak load, inactivity, record checks, estimates of missing scores, the daily
filter and the risk tree against SQL, brute force and separate fits. All rows
are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest
from table_checks import assert_same_rows
from pyspark.sql import functions as F

from cohortlab.operators import activity as A
from cohortlab.operators import bayes as N
from cohortlab.operators import features as FE
from cohortlab.operators import scorecard as P
from cohortlab.operators import tree as T
from cohortlab.operators.daily_filter import daily_predictions
from cohortlab.operators.imputation import estimate_missing
from cohortlab.plans import activity, components, risk_tree, scorecards


@pytest.mark.parametrize("plans, name", [
    (activity, "student_session_lengths"), (activity, "portal_peak_load"), (activity, "student_inactivity"),
    (scorecards, "student_record_check")])
def test_results_match_sql(spark, sf_dir, odd_dir, plans, name):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(getattr(plans, name)(spark, folder), folder, getattr(plans, f"{name.upper()}_SQL"))


def test_sessions_that_touch_count_once(spark):
    sessions = spark.createDataFrame(
        [("S1", "d", "09:00", "09:10"), ("S1", "d", "09:10", "09:10"), ("S1", "d", "09:10", "09:20"), ("S2", "d", "09:10", "09:10"),
         ("S3", "d", "23:59", "23:59"), ("S1", "e", "00:00", "23:59")],
        "student_id string, date string, login_time string, logout_time string")
    assert {tuple(r) for r in A.peak_load(sessions).collect()} == {("d", 5, 3, 2, "09:10"), ("e", 1, 1, 1, "00:00")}
    assert A.peak_load(sessions.limit(0)).count() == 0


def test_silent_students(spark):
    events = spark.createDataFrame(
        [("S1", "2025-03-01"), ("S1", "2025-03-01"), ("S1", "2025-03-08"), ("S1", "2025-03-09"), ("S1", "2025-04-01"),
         ("S2", "2025-02-30"), ("S3", "2025-03-10"), ("S4", "2025-03-10")], "student_id string, date string")
    rosters = spark.createDataFrame([("S1",), ("S1",), ("S2",), ("S3",), (" S4",)], "student_id string")
    day = dt.date(2025, 3, 10)
    assert {tuple(r) for r in A.inactivity(events, rosters, day).collect()} == {
        ("S1", 3, dt.date(2025, 3, 9), 1, 7), ("S2", 0, None, None, None), ("S3", 1, day, 0, None), (" S4", 0, None, None, None)}


def test_records_are_sorted_into_two_tables(spark, scratch_dir, tiny_dir):
    held = scorecards.records(spark, tiny_dir)
    folder = os.path.join(scratch_dir, "checked")
    P.write_checked_records(held, folder)
    accepted, quarantine = (spark.read.parquet(f"{folder}/status={s}") for s in ("accepted", "quarantine"))
    assert accepted.union(quarantine).exceptAll(held.distinct()).isEmpty()
    assert accepted.count() + quarantine.count() == held.distinct().count()
    assert P.record_faults(accepted).isEmpty()
    assert P.record_faults(quarantine).select("record_id").distinct().count() == quarantine.count()


def test_records_without_faults(spark, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    schema = "record_id long, student_id string, name string, assignment long, test long, attendance long, hours long"
    spark.createDataFrame([(1, "S1", "A", 0, 100, 50, 7)], schema).write.parquet(os.path.join(data, "student_records.parquet"))
    assert scorecards.run_record_check(spark, data, os.path.join(scratch_dir, "out")).count() == 0


def least_squares(rows, target, given, row):
    complete = [r for r in rows if all(v is not None and not math.isnan(v) for v in r)]
    x = np.array([[1.0, *(r[i] for i in given)] for r in complete]).reshape(len(complete), len(given) + 1)
    if not len(x) or np.linalg.matrix_rank(x) <= len(given):
        return None
    return float(np.linalg.lstsq(x, np.array([r[target] for r in complete]), rcond=None)[0] @ [1.0, *(row[i] for i in given)])


@pytest.mark.parametrize("kind", ["scores", "few", "constant", "copied", "none"])
def test_estimates_equal_least_squares(spark, kind):
    rng = random.Random(5)
    rows = []
    for _ in range({"few": 2, "none": 0}.get(kind, 40)):
        a, b, c = (rng.gauss(60, 15) for _ in range(3))
        rows.append((a, 7.0 if kind == "constant" else 2 * a - 3 if kind == "copied" else a / 2 + b, b + c, a - c + rng.random()))
    for gone in itertools.product([None, 1.0], repeat=4):
        rows.append(tuple(v and rng.uniform(0, 100) for v in gone) if None in gone else (50.0, 7.0, 50.0, math.nan))
    names = ["w", "x", "y", "z"]
    frame = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "id long, w double, x double, y double, z double")
    found = {(r["id"], r["feature"]): r["estimate"] for r in estimate_missing(frame, names, ["id"]).collect()}
    expected = {}
    for k, row in enumerate(rows):
        given = [i for i, v in enumerate(row) if v is not None and not math.isnan(v)]
        expected |= {(k, names[i]): least_squares(rows, i, given, row) for i in range(4) if i not in given}
    assert found.keys() == expected.keys()
    for key, value in expected.items():
        assert found[key] == (value if value is None else pytest.approx(value, rel=1e-6, abs=1e-6)), key


def test_every_missing_score_is_estimated(spark, tiny_dir):
    found = components.missing_score_estimates(spark, tiny_dir)
    scores = spark.read.parquet(os.path.join(tiny_dir, "assessment_scores.parquet"))
    missing = sum(scores.where(F.col(c).isNull()).count() for c in components.SCORE_FEATURES)
    assert found.count() == missing == found.where("estimate between -50 and 150").count()


def test_daily_filter_equals_a_model_per_day(spark):
    rng = random.Random(8)
    words = "red green blue cyan gold grey".split()
    rows = [(k, dt.date(2025, 1, 1 + rng.randrange(9)), rng.choice(["a", "b", None] if k % 11 else ["c"]),
             " ".join(rng.choices(words[:2 + k % 5], k=rng.randrange(5))) if k % 13 else None) for k in range(150)]
    rows += [(900, None, "a", "red"), (901, dt.date(2025, 2, 1), None, "unseen words"), (901, dt.date(2025, 2, 1), None, "unseen words")]
    docs = spark.createDataFrame(rows, "msg_id long, day date, label string, text string")
    found = {(r["msg_id"], r["training"], r["prediction"]) for r in daily_predictions(docs, "day", "label", keep=("msg_id",)).collect()}
    expected = {(900, 0, None)}
    for day in {r[1] for r in rows if r[1]}:
        train = docs.where((F.col("day") < F.lit(day)) & F.col("label").isNotNull())
        n = train.count()
        model = N.nb_fit(train, FE.vocabulary_terms(FE.tokenize(train)))
        expected |= {(r["msg_id"], n, r["prediction"] if n else None)
                     for r in N.nb_predict(docs.where(F.col("day") == F.lit(day)), model).collect()}
    assert found == expected
    assert daily_predictions(docs, "day", "label").count() == len(rows)
    assert daily_predictions(docs.limit(0), "day", "label").count() == 0


def entropy(rows):
    shares = [sum(r[0] == c for r in rows) / len(rows) for c in risk_tree.CLASSES]
    return -sum(p * math.log2(p) for p in shares if p)


def test_risk_tree_splits_where_most_is_gained(spark, tiny_dir):
    rows = [tuple(r)[1:] for r in risk_tree.students(spark, tiny_dir).collect()]
    nodes = {r["path"]: r for r in risk_tree.activity_risk_tree(spark, tiny_dir).collect()}

    def check(path, depth, here):
        node = nodes.pop(path)
        high = sum(r[0] == "High Risk" for r in here)
        assert (node["depth"], node["n_high"], node["n_other"]) == (depth, high, len(here) - high)
        assert node["entropy"] == pytest.approx(entropy(here))
        assert node["prediction"] == ("High Risk" if 2 * high > len(here) else "Other")
        options = []
        for i in range(3) if depth < 3 and 0 < high < len(here) else ():
            values = sorted({r[i + 1] for r in here})
            for a, b in zip(values, values[1:]):
                sides = [[r for r in here if (r[i + 1] <= a) == left] for left in (True, False)]
                gain = entropy(here) - sum(len(s) / len(here) * entropy(s) for s in sides)
                options.append((-round(gain, 12), i, (a + b) / 2, sides))
        if not options:
            assert node["feature"] is None
            return
        gain, i, threshold, sides = min(options, key=lambda o: o[:3])
        assert (node["feature"], node["threshold"]) == (risk_tree.ACTIVITY_FEATURES[i], threshold)
        for side, part in zip("LR", sides):
            check(T.child(path, side), depth + 1, part)

    check("root", 0, rows)
    assert not nodes
