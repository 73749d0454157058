"""Small made-up inputs with results worked out by hand."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortlab.operators import activity as A
from cohortlab.operators import scorecard as P
from cohortlab.plans import streams


def rows(frame) -> set[tuple]:
    found = [tuple(r) for r in frame.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_entries_are_counted_by_grade_and_risk(spark):
    card = spark.createDataFrame(
        [("K1", "A", "Low Risk"), ("K1", "A", "Low Risk"), ("K1", "A", "High Risk"), ("K1", None, None),
         ("K2", "A", "Low Risk")], "class_id string, grade string, risk string")
    assert rows(P.grade_risk_counts(card)) == {
        ("K1", "A", "Low Risk", 2), ("K1", "A", "High Risk", 1), ("K1", None, None, 1), ("K2", "A", "Low Risk", 1)}


def test_risk_stands_beside_activity(spark):
    card = spark.createDataFrame(
        [(1, "K1", "S1", "Low Risk"), (2, "K2", "S1", "Low Risk"), (3, "K1", "S2", None)],
        "roster_seq long, class_id string, student_id string, risk string")
    activity = spark.createDataFrame([("S1", 5, 3, 2), ("S9", 1, 1, 1)],
                                     "student_id string, logins long, logouts long, submissions long")
    assert rows(P.engagement_vs_risk(card, activity)) == {
        (1, "K1", "S1", "Low Risk", 5, 2, 2), (2, "K2", "S1", "Low Risk", 5, 2, 2), (3, "K1", "S2", None, 0, 0, 0)}


def test_repeated_lines_point_to_their_first_copy(spark):
    line = ("S1", "Ann", "LOGIN", "2025-03-10", "09:00")
    events = spark.createDataFrame(
        [(4, *line), (7, *line), (9, *line), (5, "S1", "Anna", *line[2:]), (6, *line[:4], "09:01")],
        "seq long, student_id string, name string, activity string, date string, time string")
    assert rows(A.resent_log_lines(events)) == {
        (7, 4, "S1", "LOGIN", "2025-03-10", "09:00"), (9, 4, "S1", "LOGIN", "2025-03-10", "09:00")}


def test_classes_are_over_capacity_by_distinct_students(spark):
    sections = spark.createDataFrame([("K1", "Art", "T", 1), ("K2", "Bio", "T", 1), ("K3", "Civics", "T", 0)],
                                     "class_id string, title string, term string, capacity long")
    rosters = spark.createDataFrame([("K1", "S1"), ("K1", "S1"), ("K2", "S1"), ("K2", " S1")],
                                    "class_id string, student_id string")
    assert rows(P.enrolment_vs_capacity(sections, rosters)) == {
        ("K1", "Art", "T", 1, 2, 1, False), ("K2", "Bio", "T", 1, 2, 2, True), ("K3", "Civics", "T", 0, 0, 0, False)}


def test_daily_counts_of_a_stream(spark, scratch_dir):
    lines = ["S1 | Ann | LOGIN | 2025-03-10 | 09:00", "S2 | Bo | LOGIN | 2025-03-10 | 08:00", "not a log line",
             "S1 | Ann | LOGOUT | 2025-03-10 | 10:00", "S1 | Ann | LOGIN | 2025-03-11 | 09:00"]
    log = spark.createDataFrame([(k, "a.log", k, line) for k, line in enumerate(lines, 1)],
                                "line_id long, log_file string, line_no long, line string")
    log.withColumn("received_at", F.timestamp_seconds("line_id")).write.parquet(
        os.path.join(scratch_dir, "activity_log.parquet"))
    assert rows(streams.streaming_daily_activity_stats(spark, scratch_dir)) == {
        ("2025-03-10", "LOGIN", 2, 1), ("2025-03-10", "LOGOUT", 1, 4), ("2025-03-11", "LOGIN", 1, 5)}
