"""Risk changes, weekly class activity, screening and cross-validation against
SQL, brute force and separate fits. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import random
from collections import Counter

import pytest
from table_checks import assert_same_rows
from pyspark.sql import functions as F

from cohortlab.operators import activity as A
from cohortlab.operators import bayes as N
from cohortlab.operators import features as FE
from cohortlab.operators import scorecard as P
from cohortlab.operators import version_space as V
from cohortlab.plans import hiring, scorecards, text_models


@pytest.mark.parametrize("name", ["risk_changes", "class_weekly_activity"])
def test_results_match_sql(spark, sf_dir, odd_dir, name):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(getattr(scorecards, name)(spark, folder), folder, getattr(scorecards, f"{name.upper()}_SQL"))


def test_moves_between_risk_bands(spark):
    t = [dt.datetime(2025, 1, k) for k in range(1, 8)]
    rows = [(1, "S1", "A", 90, 90, 90, 9, t[0]), (2, "S1", "A", 50, 50, 90, 9, t[1]), (2, "S1", "A", 50, 50, 90, 9, t[1]),
            (4, "S1", "A", None, 50, 90, 9, t[2]), (3, "S1", "A", None, 1, 90, 9, t[2]), (5, "S1", "A", 90, 90, 90, 9, t[3]),
            (6, "S2", "B", None, 1, 1, 1, t[0]), (7, "S2 ", "B", 1, 1, 1, 1, t[1])]
    records = spark.createDataFrame(rows, "record_id long, student_id string, name string, assignment long, test long, "
                                          "attendance long, hours long, recorded_at timestamp")
    assert {(r["record_id"], r["previous_risk"], r["risk"], r["previous_average"], r["average"])
            for r in P.risk_changes(records).collect()} == {
        (2, "Low Risk", "High Risk", 90.0, 50.0), (3, "High Risk", None, 50.0, None), (5, None, "Low Risk", None, 90.0)}


def test_weeks_of_a_class(spark):
    events = spark.createDataFrame(
        [("S1", "LOGIN", "2025-03-09"), ("S1", "LOGIN", "2025-03-10"), ("S1", "LOGIN", "2025-03-16"),
         ("S2", "SUBMIT_ASSIGNMENT", "2025-03-12"), ("S2", "LOGOUT", "2025-13-45"), ("S3", "LOGIN", "2025-03-12")],
        "student_id string, activity string, date string")
    rosters = spark.createDataFrame([("K1", "S1"), ("K1", "S1"), ("K1", "S2"), ("K2", "S1"), ("K3", " S3")],
                                    "class_id string, student_id string")
    found = {tuple(r) for r in A.weekly_class_activity(events, rosters).collect()}
    first, second = dt.date(2025, 3, 3), dt.date(2025, 3, 10)
    assert found == {("K1", first, 2, 1, 1, 0), ("K1", second, 2, 2, 2, 1), ("K2", first, 1, 1, 1, 0), ("K2", second, 1, 1, 2, 0)}


def test_screening_matches_all_fillings(spark):
    attrs, values = ["a", "b", "c"], ["x", "y"]
    rows = [(k, *v, None) for k, v in enumerate(itertools.product(["x", "y", None], repeat=3))]
    candidates = spark.createDataFrame(rows, "id long, a string, b string, c string, label string")

    def covers(h, row):
        return all(f == "?" or f == v for f, v in zip(h, row))

    for s, g in ((("x", "x", "?"), [("x", "?", "?"), ("?", "x", "?")]), (("Φ",) * 3, [("?",) * 3]), (("x", "y", "x"), []),
                 (("x", "?", "y"), [("x", "?", "y")])):
        boundaries = spark.createDataFrame([("S", *s), *[("G", *h) for h in g]], "boundary string, a string, b string, c string")
        found = {r["id"]: r["decision"] for r in V.screen_candidates(candidates, boundaries, attrs, "id", "label").collect()}
        for k, *row, _ in rows:
            # A missing value may also be one that no hypothesis names.
            fillings = list(itertools.product(*[[v] if v else [*values, "z"] for v in row]))
            accepted = all(covers(s, f) for f in fillings)
            refused = not any(covers(h, f) for h in g for f in fillings)
            assert found[k] == ("Undecided" if not g else "Yes" if accepted else "No" if refused else "Undecided"), (s, g, row)


def test_examples_are_decided_as_learned(spark, tiny_dir):
    found = hiring.candidate_screening(spark, tiny_dir)
    learned = V.complete_examples(hiring.examples(spark, tiny_dir), hiring.ATTRIBUTES, "label", "example_id")
    assert found.count() == hiring.examples(spark, tiny_dir).count()
    if hiring.general_boundary(spark, tiny_dir).count():
        wrong = found.join(learned, "example_id").where("decision != if(is_pos, 'Yes', 'No')")
        assert wrong.isEmpty()


def separate_fits(spark, docs):
    """Five models, each fitted on the messages of the other folds."""
    fold = 1 + F.conv(F.left(F.md5(F.coalesce("text", F.lit("")).cast("binary")), F.lit(8)), 16, 10).cast("long") % 5
    docs = docs.where("label is not null").withColumn("fold", fold).persist()
    found = {}
    for k in range(1, 6):
        train, test = docs.where(F.col("fold") != k), docs.where(F.col("fold") == k)
        model = N.nb_fit(train, FE.vocabulary_terms(FE.tokenize(train)))
        rows = N.nb_predict(test, model, keep=("label",)).collect()
        said, guessed = Counter(r["label"] for r in rows), Counter(r["prediction"] for r in rows if r["prediction"])
        right = Counter(r["label"] for r in rows if r["label"] == r["prediction"])
        for label in said | guessed:
            found[k, label] = (said[label], guessed[label], right[label],
                               right[label] / guessed[label] if guessed[label] else 0.0, right[label] / said[label] if said[label] else 0.0)
    return found


def test_cross_validation_equals_separate_fits(spark, tiny_dir):
    docs = text_models.messages(spark, tiny_dir).select("msg_id", "text", F.col("spam_label").alias("label"))
    rng = random.Random(3)
    words = "red green blue cyan gold grey".split()
    made = [(k, " ".join(rng.choices(words, k=rng.randrange(4))) if k % 9 else None, rng.choice("abb" if k != 7 else "c"))
            for k in range(120)]
    for frame in (docs, spark.createDataFrame([*made, (999, "red", None)], "msg_id long, text string, label string")):
        found = {(r["fold"], r["label"]): tuple(r)[2:] for r in N.cross_validate(frame).collect()}
        assert found == separate_fits(spark, frame)


def test_cross_validation_of_few_messages(spark):
    schema = "text string, label string"
    assert N.cross_validate(spark.createDataFrame([], schema)).count() == 0
    fold = 1 + int(hashlib.md5(b"one text").hexdigest()[:8], 16) % 5
    found = N.cross_validate(spark.createDataFrame([("one text", "a"), ("one text", "b")], schema)).collect()
    assert {tuple(r) for r in found} == {(fold, "a", 1, 0, 0, 0.0, 0.0), (fold, "b", 1, 0, 0, 0.0, 0.0)}
