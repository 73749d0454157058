"""Activity-log parsing, aggregates and the three-section report."""

from __future__ import annotations

import glob
import os

import pytest
from table_checks import assert_same_rows
from pyspark.sql import functions as F

from cohortlab.operators import activity as A
from cohortlab.plans import activity as P
from cohortlab.plans.activity import activity_report_from_lines
from cohortlab.operators.reports import write_text_report
from cohortlab.sources.logs import log_lines_in_order, read_log_lines

SAMPLE = [
    "S101 | Asha | LOGIN | 2025-03-10 | 09:15",
    "S101 | Asha | LOGOUT | 2025-03-10 | 11:30",
    "S102 | Ravi | LOGIN | 2025-03-10 | 10:00",
    "S102 | Ravi | SUBMIT_ASSIGNMENT | 2025-03-10 | 22:40",
    "S101 | Asha | LOGIN | 2025-03-11 | 08:50",
    "S101 | Asha | SUBMIT_ASSIGNMENT | 2025-03-11 | 09:45",
    "S103 | Priya | LOGIN | 2025-03-11 | 09:00",
    "S103 | Priya | LOGIN | 2025-03-11 | 10:00",
    "S103 | Priya | LOGOUT | 2025-03-11 | 11:30",
]

EXPECTED_REPORT = """STUDENT ACTIVITY REPORT

S101 | Asha | Logins: 2 | Submissions: 1
S102 | Ravi | Logins: 1 | Submissions: 1
S103 | Priya | Logins: 2 | Submissions: 0

Abnormal Behavior:
S101 has 1 extra LOGIN(s)
S102 has 1 extra LOGIN(s)
S103 has 1 extra LOGIN(s)

Daily Activity Statistics:
2025-03-10 - LOGIN: 2
2025-03-10 - LOGOUT: 1
2025-03-10 - SUBMIT_ASSIGNMENT: 1
2025-03-11 - LOGIN: 3
2025-03-11 - SUBMIT_ASSIGNMENT: 1
2025-03-11 - LOGOUT: 1
"""


def lines_df(spark, lines, start=1):
    rows = [(start + i, "f.log", start + i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq long, log_file string, line_no long, line string")


def test_sample_report_matches_recorded_output(spark):
    report = activity_report_from_lines(spark, lines_df(spark, SAMPLE))
    got = [r["text"] for r in report.orderBy("report_line").collect()]
    assert "\n".join(got) + "\n" == EXPECTED_REPORT
    assert [r["report_line"] for r in report.orderBy("report_line").collect()] == list(
        range(1, 19))


def test_report_written_as_one_file_with_final_newline(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    report = activity_report_from_lines(spark, lines_df(spark, SAMPLE))
    write_text_report(report, out)
    write_text_report(report, out)  # overwriting an earlier report
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0], "rb") as fh:
        assert fh.read().decode("utf-8") == EXPECTED_REPORT


GOOD = [
    "S7 | José | LOGIN | 2025-01-01 | 09:15",
    "S8 | Ana | LOGOUT | 2025-13-45 | 99:99",
    "S9|Bo|SUBMIT_ASSIGNMENT|2025-01-02|10:00",
    "\tS10 | Cy | LOGIN | 2025-01-02 | 10:00\t\r",
    "S11\t|\tDee\t|\tLOGIN\t|\t2025-01-02\t|\t10:00",
    "S12 | Ed_2 | LOGIN | 2025-01-02 | 10:00",
]
BAD = [
    "",
    "   ",
    "s101 | Asha | LOGIN | 2025-03-10 | 09:15",
    "S101 | Mary Ann | LOGIN | 2025-03-10 | 09:15",
    "S101 | Asha | login | 2025-03-10 | 09:15",
    "S101 | Asha | LOGIN | 2025-03-10 | 9:15",
    "S101 | Asha | LOGIN | 2025-03-10 | 09:15:00",
    "S101 | Asha | LOGIN | 2025-03-10 | 09:15 | extra",
    "S101 | Asha | LOGIN | 2025/03/10 | 09:15",
    "S101 | Asha | LOGIN | 2025-03-10",
    "S101 | Mary-Ann | LOGIN | 2025-03-10 | 09:15",
    '{"student": "S1"}',
]


def test_grammar_accepts_and_rejects(spark):
    df = lines_df(spark, GOOD + BAD)
    parsed = A.parse_activity_log(df).orderBy("seq").collect()
    assert [r["seq"] for r in parsed] == list(range(1, len(GOOD) + 1))
    assert parsed[0]["name"] == "José"
    assert (parsed[1]["date"], parsed[1]["time"]) == ("2025-13-45", "99:99")
    assert parsed[3]["student_id"] == "S10" and parsed[3]["time"] == "10:00"
    rejected = A.rejected_log_lines(df).orderBy("seq").collect()
    assert [r["seq"] for r in rejected] == list(range(len(GOOD) + 1, len(GOOD) + len(BAD) + 1))
    assert rejected[0]["message"] == "Incorrect format: "
    assert rejected[1]["message"] == "Incorrect format: "
    assert rejected[3]["message"] == "Incorrect format: S101 | Mary Ann | LOGIN | 2025-03-10 | 09:15"


def test_aggregate_edge_cases(spark):
    lines = [
        "S1 | Ann | LOGIN | 2025-01-01 | 09:00",
        "S1 | Anna | LOGIN | 2025-01-01 | 10:00",   # same id, new name: first name kept
        "S2 | Bob | SUBMIT_ASSIGNMENT | 2025-01-01 | 09:00",  # only submissions
        "S3 | Cat | LOGOUT | 2025-01-01 | 09:00",
        "S3 | Cat | LOGOUT | 2025-01-01 | 10:00",
        "S3 | Cat | LOGIN | 2025-01-02 | 10:00",    # more logouts than logins
        "S1 | Ann | LOGIN | 2025-01-01 | 09:00",    # repeated line counts again
    ]
    ev = A.parse_activity_log(lines_df(spark, lines))
    summary = {r["student_id"]: r for r in A.activity_summary(ev).collect()}
    assert summary["S1"]["name"] == "Ann" and summary["S1"]["logins"] == 3
    assert summary["S2"]["logins"] == 0 and summary["S2"]["submissions"] == 1
    balance = {r["student_id"]: (r["balance"], r["first_seq"])
               for r in A.login_balance(ev).collect()}
    assert balance == {"S1": (3, 1), "S3": (-1, 4)}
    alerts = A.abnormal_logins(A.login_balance(ev)).collect()
    assert [(r["student_id"], r["message"]) for r in alerts] == [("S1", "S1 has 3 extra LOGIN(s)")]
    variants = {(r["name"], r["lines"], r["is_directory_name"])
                for r in A.student_name_variants(ev).collect()}
    assert variants == {("Ann", 2, True), ("Anna", 1, False)}


def test_history_numbering_splits_hot_students(spark):
    lines = [f"S{1 if i % 3 else 2} | N | LOGIN | 2025-01-01 | 09:00" for i in range(200)]
    ev = A.parse_activity_log(lines_df(spark, lines)).repartition(7)
    hist = A.activity_history(ev, block=16).collect()
    by_student = {}
    for r in hist:
        by_student.setdefault(r["student_id"], []).append((r["seq"], r["pos"]))
    for rows in by_student.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(1, len(rows) + 1))


def test_text_logs_in_file_order(spark, scratch_dir):
    # Two made-up log files; seq must follow file name, then line position.
    for name, lines in (("b.log", SAMPLE[4:]), ("a.log", SAMPLE[:4])):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    lines = read_log_lines(spark, [os.path.join(scratch_dir, "a.log"),
                                   os.path.join(scratch_dir, "b.log")])
    got = [r["text"] for r in log_lines_in_order(lines).orderBy("seq").collect()]
    assert got == SAMPLE
    report = activity_report_from_lines(spark, lines)
    assert "\n".join(r["text"] for r in report.orderBy("report_line").collect()) + "\n" \
        == EXPECTED_REPORT


def test_valid_plus_rejected_is_every_line(spark, sf_dir):
    lines = P.log_lines(spark, sf_dir)
    n = lines.count()
    valid = A.parse_activity_log(lines).count()
    rejected = A.rejected_log_lines(lines).count()
    assert valid + rejected == n
    summary = P.log_validation_summary(spark, sf_dir).agg(
        F.sum("lines"), F.sum("valid"), F.sum("rejected")).collect()[0]
    assert tuple(summary) == (n, valid, rejected)


@pytest.mark.parametrize("name", [
    "log_lines_in_order", "parse_activity_log", "rejected_log_lines", "log_validation_summary",
    "student_directory", "activity_history", "activity_summary", "daily_activity_stats",
    "login_balance", "abnormal_logins", "student_name_variants", "activity_report",
    "late_log_lines", "resent_log_lines"])
def test_matches_reference_sql(spark, sf_dir, name):
    assert_same_rows(getattr(P, name)(spark, sf_dir), sf_dir, getattr(P, name.upper() + "_SQL"))


def test_odd_tables(spark, odd_dir):
    for name in ("activity_summary", "abnormal_logins", "daily_activity_stats",
                 "activity_history", "student_name_variants"):
        assert_same_rows(getattr(P, name)(spark, odd_dir), odd_dir,
                         getattr(P, name.upper() + "_SQL"))


def test_approx_active_students_within_five_percent(spark, sf_dir):
    ev = P.events(spark, sf_dir)
    exact = {r["date"]: r["n"] for r in ev.groupBy("date").agg(
        F.countDistinct("student_id").alias("n")).collect()}
    approx = {r["date"]: r["active_students"]
              for r in P.approx_daily_active_students(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_late_lines_skip_impossible_times(spark):
    import datetime as dt
    rows = [(1, "S1 | A | LOGIN | 2025-01-01 | 09:00", dt.datetime(2025, 1, 1, 12, 0)),
            (2, "S1 | A | LOGIN | 2025-13-45 | 99:99", dt.datetime(2025, 1, 1, 12, 0)),
            (3, "S1 | A | LOGIN | 2025-01-01 | 23:00", dt.datetime(2025, 1, 1, 23, 30))]
    lines = spark.createDataFrame([(s, "f.log", s, t, r) for s, t, r in rows],
                                  "seq long, log_file string, line_no long, line string, "
                                  "received_at timestamp")
    late = A.late_log_lines(lines).collect()
    assert [(r["seq"], r["delay_minutes"]) for r in late] == [(1, 180.0)]


def test_text_log_split_into_many_partitions(spark, scratch_dir):
    # A made-up log large enough to be read as several splits.
    lines = [f"S{i % 7} | N{i % 3} | {('LOGIN', 'LOGOUT', 'SUBMIT_ASSIGNMENT')[i % 3]} | "
             f"2025-01-{1 + i % 28:02d} | 10:{i % 60:02d}" for i in range(6000)]
    path = os.path.join(scratch_dir, "big.log")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        got = read_log_lines(spark, path).orderBy("seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r["line"] for r in got] == lines
    assert [r["line_no"] for r in got] == list(range(1, 6001))
