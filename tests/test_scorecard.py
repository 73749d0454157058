"""Scorecards: current records, roster lookup, grades, risk and reports."""

from __future__ import annotations

import datetime as dt

import pytest
from table_checks import assert_same_rows
from pyspark.sql import functions as F

from cohortlab.operators import scorecard as P
from cohortlab.operators.reports import performance_report
from cohortlab.plans import scorecards as Q

T0 = dt.datetime(2025, 1, 10)

RECORDS = [
    (1, "S101", "Asha", 78, 80, 92, 8, T0),
    (2, "S102", "Ravi", 65, 68, 85, 5, T0),
    (3, "S103", "Meena", 88, 90, 96, 10, T0),
    (4, "S104", "Kiran", 55, 58, 78, 4, T0),
]
SCHEMA = ("record_id long, student_id string, name string, assignment long, test long, "
          "attendance long, hours long, recorded_at timestamp")


def roster(spark, ids, class_id="C1", start=1):
    return spark.createDataFrame([(start + i, class_id, s, T0) for i, s in enumerate(ids)],
                                 "roster_id long, class_id string, student_id string, "
                                 "enrolled_at timestamp")


def card_of(spark, records, ids):
    recs = spark.createDataFrame(records, SCHEMA)
    return P.scorecard(P.roster_lookup(roster(spark, ids), P.latest_student_records(recs)))


def test_reference_scorecard(spark):
    card = card_of(spark, RECORDS, ["S101", "S102", "S103", "S104"])
    got = [(r["student_id"], r["average"], r["grade"], r["risk"])
           for r in card.orderBy("roster_seq").collect()]
    assert got == [("S101", 79.0, "B", "Low Risk"), ("S102", 66.5, "C", "Moderate Risk"),
                   ("S103", 89.0, "A", "Low Risk"), ("S104", 56.5, "D", "High Risk")]
    avg = {r["class_id"]: r["class_average"] for r in P.class_average(card).collect()}
    assert avg == {"C1": 72.75, None: 72.75}
    top = {r["class_id"]: r["top_name"] for r in P.top_performer(card).collect()}
    assert top == {"C1": "Meena", None: "Meena"}
    assert [r["name"] for r in P.support_list(card).collect()] == ["Kiran"]


def test_reference_report_layout(spark):
    card = card_of(spark, RECORDS, ["S101", "S102", "S103", "S104"])
    lines = performance_report(spark, card, P.class_average(card), P.top_performer(card),
                               P.support_list(card))
    text = [r["text"] for r in lines.orderBy("report_line").collect()]
    assert [r["report_line"] for r in lines.orderBy("report_line").collect()] == list(
        range(1, len(text) + 1))
    assert text[:12] == [
        "STUDENT PERFORMANCE REPORT", "=" * 45, "",
        "Student ID      : S101", "Name            : Asha", "Average Score   : 79.00",
        "Grade           : B", "Attendance      : 92%", "Study Hours     : 8 hrs/week",
        "Risk Level      : Low Risk", "-" * 45, ""]
    assert text[-7:] == ["", "CLASS SUMMARY", "=" * 45, "Class Average Score   : 72.75",
                         "Top Performing Student: Meena", "Students Needing Immediate Support:",
                         "- Kiran"]


def test_boundaries_ties_nulls_and_missing(spark):
    records = [
        (1, "A", "Sixty", 60, 60, 80, 5, T0),       # average 60, attendance 80, hours 5
        (2, "B", "Seventy", 70, 70, 90, 9, T0),
        (3, "C", "EightyFive", 85, 85, 79, 9, T0),  # grade A, High Risk (attendance)
        (4, "D", "Tie", 85, 85, 90, 4, T0),         # ties C on average, later on roster
        (5, "E", "Zero", 0, 0, 0, 0, T0),
        (6, "F", "Nully", None, 70, 90, 9, T0),
        (7, "G", "Old", 10, 10, 90, 9, T0),
        (8, "G", "New", 90, 90, 90, 9, T0 + dt.timedelta(days=1)),  # later record wins
        (8, "G", "New", 90, 90, 90, 9, T0 + dt.timedelta(days=1)),  # loaded twice
    ]
    card = card_of(spark, records, ["A", "B", "C", "D", "E", "F", "G", "MISSING"])
    rows = {r["student_id"]: r for r in card.collect()}
    assert (rows["A"]["grade"], rows["A"]["risk"]) == ("C", "Moderate Risk")
    assert (rows["B"]["grade"], rows["B"]["risk"]) == ("B", "Low Risk")
    assert (rows["C"]["grade"], rows["C"]["risk"]) == ("A", "High Risk")
    assert (rows["F"]["average"], rows["F"]["grade"], rows["F"]["risk"]) == (None, None, None)
    assert rows["G"]["name"] == "New" and rows["G"]["average"] == 90.0
    assert "MISSING" not in rows
    top = {r["class_id"]: (r["top_name"], r["top_roster_seq"])
           for r in P.top_performer(card).collect()}
    assert top["C1"] == ("New", 7)
    recs = spark.createDataFrame(records, SCHEMA)
    missing = P.missing_roster_ids(roster(spark, ["A", "MISSING", " A"]), recs).collect()
    assert sorted(r["student_id"] for r in missing) == [" A", "MISSING"]


def test_nobody_above_zero(spark):
    card = card_of(spark, [(1, "Z", "Zed", 0, 0, 90, 9, T0)], ["Z"])
    row = [r for r in P.top_performer(card).collect() if r["class_id"] == "C1"][0]
    assert (row["top_name"], row["top_average"], row["top_roster_seq"]) == ("", None, None)


def test_repeated_enrolment_counts_twice(spark):
    card = card_of(spark, RECORDS, ["S101", "S101", "S104"])
    assert card.count() == 3
    avg = {r["class_id"]: (r["class_average"], r["entries"]) for r in P.class_average(card).collect()}
    assert avg["C1"] == ((79 + 79 + 56.5) / 3, 3)


@pytest.mark.parametrize("name", [
    "latest_student_records", "roster_lookup", "missing_roster_ids", "average_score",
    "risk_level", "letter_grade", "scorecard", "class_average", "top_performer", "support_list",
    "grade_risk_counts", "class_enrolment_vs_capacity", "engagement_vs_risk"])
def test_matches_reference_sql(spark, sf_dir, name):
    assert_same_rows(getattr(Q, name)(spark, sf_dir), sf_dir, getattr(Q, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["scorecard", "top_performer", "class_average"])
def test_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(Q, name)(spark, odd_dir), odd_dir, getattr(Q, name.upper() + "_SQL"))


def test_engagement_defaults_to_zero(spark, sf_dir):
    rows = Q.engagement_vs_risk(spark, sf_dir)
    assert rows.count() == Q.scorecard(spark, sf_dir).count()
    assert rows.where("logins IS NULL OR submissions IS NULL OR balance IS NULL").count() == 0


def test_quartiles_close_to_exact_ranks(spark, sf_dir):
    import math
    card = Q.scorecard(spark, sf_dir).where("average IS NOT NULL").collect()
    by_class = {}
    for r in card:
        by_class.setdefault(r["class_id"], []).append(r["average"])
    for r in Q.approx_class_average_quantiles(spark, sf_dir).collect():
        vals = sorted(by_class[r["class_id"]])
        n = len(vals)
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_performance_report_job_writes_one_file_per_class(spark, sf_dir, scratch_dir):
    import glob
    import os
    out, missing = os.path.join(scratch_dir, "reports"), os.path.join(scratch_dir, "missing")
    Q.run_performance_report(spark, sf_dir, out, missing)
    classes = {r["class_id"] for r in Q.scorecard(spark, sf_dir).select("class_id").distinct()
               .collect()}
    folders = glob.glob(os.path.join(out, "class_id=*"))
    assert len(folders) == len(classes)
    for f in folders:
        assert len(glob.glob(os.path.join(f, "part-*"))) == 1
    assert spark.read.parquet(missing).count() == Q.missing_roster_ids(spark, sf_dir).count()


def test_performance_report_line_count_per_class(spark, sf_dir):
    card = Q.scorecard(spark, sf_dir)
    sizes = {r["class_id"]: r["count"] for r in card.groupBy("class_id").count().collect()}
    support = {r["class_id"]: r["count"]
               for r in card.where("risk = 'High Risk'").groupBy("class_id").count().collect()}
    lines = Q.performance_report(spark, sf_dir)
    got = {r["class_id"]: (r["n"], r["top"]) for r in lines.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("report_line").alias("top")).collect()}
    for cid, n in sizes.items():
        k = support.get(cid, 0)
        expected = 2 + 9 * n + 6 + k
        assert got[cid] == (expected, expected)
