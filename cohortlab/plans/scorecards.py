"""Scorecard jobs bound to ``student_records`` and ``class_rosters``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import activity as A
from cohortlab.operators import scorecard as P
from cohortlab.operators.reports import performance_report as _report
from cohortlab.operators.reports import write_reports_by_key
from cohortlab.plans.activity import PARSED_EVENTS_SQL, events
from cohortlab.sources.current import merge_current_records
from cohortlab.session import ensure_checkpoint_dir, scratch_path
from cohortlab.sources.tables import load_table


def records(spark, data_dir) -> DataFrame:
    return load_table(spark, data_dir, "student_records")


def rosters(spark, data_dir) -> DataFrame:
    return load_table(spark, data_dir, "class_rosters")


def latest_student_records(spark, data_dir):
    return P.latest_student_records(records(spark, data_dir))


def run_update_current_records(spark: SparkSession, data_dir: str, table: str) -> int:
    """Merge the score records into the current-records table at ``table``."""
    return merge_current_records(records(spark, data_dir), table)


def roster_lookup(spark, data_dir):
    return P.roster_lookup(rosters(spark, data_dir), latest_student_records(spark, data_dir))


def missing_roster_ids(spark, data_dir):
    return P.missing_roster_ids(rosters(spark, data_dir), records(spark, data_dir))


def risk_changes(spark, data_dir):
    return P.risk_changes(records(spark, data_dir))


def class_weekly_activity(spark, data_dir):
    return A.weekly_class_activity(events(spark, data_dir), rosters(spark, data_dir))


def run_record_check(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write accepted and faulty records to two tables under ``out_dir`` and
    return the faults."""
    checked = P.write_checked_records(records(spark, data_dir), out_dir)
    return P.record_faults(checked.where("status = 'quarantine'"))


def student_record_check(spark, data_dir):
    return run_record_check(spark, data_dir, scratch_path(spark, "record-check"))


def average_score(spark, data_dir):
    return P.average_score(latest_student_records(spark, data_dir))


def risk_level(spark, data_dir):
    return P.risk_level(latest_student_records(spark, data_dir))


def letter_grade(spark, data_dir):
    return P.letter_grade(latest_student_records(spark, data_dir))


def scorecard(spark, data_dir):
    return P.scorecard(roster_lookup(spark, data_dir))


def class_average(spark, data_dir):
    return P.class_average(scorecard(spark, data_dir))


def top_performer(spark, data_dir):
    return P.top_performer(scorecard(spark, data_dir))


def support_list(spark, data_dir):
    return P.support_list(scorecard(spark, data_dir))


def grade_risk_counts(spark, data_dir):
    return P.grade_risk_counts(scorecard(spark, data_dir))


def approx_class_average_quantiles(spark, data_dir):
    return P.approx_class_average_quantiles(scorecard(spark, data_dir))


def engagement_vs_risk(spark, data_dir):
    return P.engagement_vs_risk(scorecard(spark, data_dir), A.student_activity(events(spark, data_dir)))


def class_enrolment_vs_capacity(spark, data_dir):
    return P.enrolment_vs_capacity(load_table(spark, data_dir, "class_sections"),
                                   rosters(spark, data_dir))


def performance_report(spark, data_dir):
    # The scorecard feeds five parts of the report; materialise it once.
    ensure_checkpoint_dir(spark)
    card = scorecard(spark, data_dir).checkpoint()
    return _report(spark, card, P.class_average(card), P.top_performer(card),
                   P.support_list(card))


def run_performance_report(spark: SparkSession, data_dir: str, out_path: str,
                           missing_path: str) -> None:
    """Write one text report per class under ``out_path`` and the roster
    entries without a record to ``missing_path`` (both replaced)."""
    write_reports_by_key(performance_report(spark, data_dir), out_path, "class_id")
    missing_roster_ids(spark, data_dir).write.mode("overwrite").parquet(missing_path)


# The same results stated in DuckDB SQL; the tests compare the Spark jobs with them.
LATEST_STUDENT_RECORDS_SQL = """
SELECT record_id, student_id, name, assignment, test, attendance, hours, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id
                               ORDER BY recorded_at DESC, record_id DESC) AS rn
  FROM student_records) WHERE rn = 1"""

ROSTER_LOOKUP_SQL = f"""
SELECT r.roster_id AS roster_seq, r.class_id, r.student_id, c.name, c.assignment, c.test,
       c.attendance, c.hours
FROM class_rosters r JOIN ({LATEST_STUDENT_RECORDS_SQL}) c ON r.student_id = c.student_id"""

MISSING_ROSTER_IDS_SQL = """
SELECT roster_id AS roster_seq, class_id, student_id FROM class_rosters r
WHERE NOT EXISTS (SELECT 1 FROM student_records s WHERE s.student_id = r.student_id)"""

_AVG = "(assignment::DOUBLE + test::DOUBLE) / 2"
_RISK = f"""CASE WHEN {_AVG} IS NULL OR attendance IS NULL OR hours IS NULL THEN NULL
  WHEN {_AVG} < 60 OR attendance < 80 OR hours < 5 THEN 'High Risk'
  WHEN {_AVG} < 70 THEN 'Moderate Risk' ELSE 'Low Risk' END"""
_GRADE = f"""CASE WHEN {_AVG} IS NULL THEN NULL WHEN {_AVG} >= 85 THEN 'A'
  WHEN {_AVG} >= 70 THEN 'B' WHEN {_AVG} >= 60 THEN 'C' ELSE 'D' END"""

AVERAGE_SCORE_SQL = f"SELECT student_id, {_AVG} AS average FROM ({LATEST_STUDENT_RECORDS_SQL})"
RISK_LEVEL_SQL = (f"SELECT student_id, {_AVG} AS average, {_RISK} AS risk "
                  f"FROM ({LATEST_STUDENT_RECORDS_SQL})")
LETTER_GRADE_SQL = (f"SELECT student_id, {_AVG} AS average, {_GRADE} AS grade "
                    f"FROM ({LATEST_STUDENT_RECORDS_SQL})")

SCORECARD_SQL = f"""
SELECT roster_seq, class_id, student_id, name, {_AVG} AS average, {_GRADE} AS grade,
       attendance, hours, {_RISK} AS risk
FROM ({ROSTER_LOOKUP_SQL})"""

CLASS_AVERAGE_SQL = f"""
SELECT class_id, avg(average) AS class_average, count(*)::BIGINT AS entries
FROM ({SCORECARD_SQL}) GROUP BY ROLLUP (class_id)"""

TOP_PERFORMER_SQL = f"""
WITH c AS ({SCORECARD_SQL}),
g AS (SELECT class_id FROM c GROUP BY ROLLUP (class_id)),
r AS (SELECT class_id, name, average, roster_seq,
             row_number() OVER (PARTITION BY class_id ORDER BY average DESC, roster_seq) AS rn
      FROM c WHERE average > 0
      UNION ALL
      SELECT NULL, name, average, roster_seq,
             row_number() OVER (ORDER BY average DESC, roster_seq) AS rn
      FROM c WHERE average > 0)
SELECT g.class_id, coalesce(r.name, '') AS top_name, r.average AS top_average,
       r.roster_seq AS top_roster_seq
FROM g LEFT JOIN r ON g.class_id IS NOT DISTINCT FROM r.class_id AND r.rn = 1"""

SUPPORT_LIST_SQL = f"""
SELECT roster_seq, class_id, student_id, name FROM ({SCORECARD_SQL})
WHERE risk = 'High Risk' ORDER BY roster_seq"""

GRADE_RISK_COUNTS_SQL = f"""
SELECT class_id, grade, risk, count(*)::BIGINT AS entries FROM ({SCORECARD_SQL})
GROUP BY class_id, grade, risk"""

CLASS_ENROLMENT_VS_CAPACITY_SQL = """
SELECT s.class_id, s.title, s.term, s.capacity,
       coalesce(c.roster_entries, 0)::BIGINT AS roster_entries,
       coalesce(c.students, 0)::BIGINT AS students,
       coalesce(c.students, 0) > s.capacity AS over_capacity
FROM class_sections s LEFT JOIN (
  SELECT class_id, count(*) AS roster_entries, count(DISTINCT student_id) AS students
  FROM class_rosters GROUP BY class_id) c USING (class_id)"""

ENGAGEMENT_VS_RISK_SQL = f"""
WITH c AS ({SCORECARD_SQL}), e AS ({PARSED_EVENTS_SQL}),
a AS (SELECT student_id, count_if(activity = 'LOGIN') AS logins,
             count_if(activity = 'SUBMIT_ASSIGNMENT') AS submissions,
             count_if(activity = 'LOGIN') - count_if(activity = 'LOGOUT') AS balance
      FROM e GROUP BY student_id)
SELECT c.roster_seq, c.class_id, c.student_id, c.risk,
       coalesce(a.logins, 0)::BIGINT AS logins, coalesce(a.submissions, 0)::BIGINT AS submissions,
       coalesce(a.balance, 0)::BIGINT AS balance
FROM c LEFT JOIN a USING (student_id)"""

RISK_CHANGES_SQL = f"""
WITH judged AS (
  SELECT DISTINCT record_id, student_id, recorded_at, {_AVG} AS average, {_RISK} AS risk FROM student_records),
held AS (
  SELECT *, lag(risk) OVER w AS previous_risk, lag(average) OVER w AS previous_average, row_number() OVER w AS nth
  FROM judged WINDOW w AS (PARTITION BY student_id ORDER BY recorded_at, record_id))
SELECT record_id, student_id, recorded_at, previous_risk, risk, previous_average, average
FROM held WHERE nth > 1 AND previous_risk IS DISTINCT FROM risk"""

CLASS_WEEKLY_ACTIVITY_SQL = f"""
WITH lines AS (
  SELECT student_id, activity, date_trunc('week', try_cast(date AS DATE))::DATE AS week_start
  FROM ({PARSED_EVENTS_SQL}) WHERE regexp_full_match(date, '[0-9-]+') AND try_cast(date AS DATE) IS NOT NULL),
enrolled AS (SELECT DISTINCT class_id, student_id FROM class_rosters)
SELECT class_id, week_start, any_value(n) AS enrolled, count(DISTINCT student_id)::BIGINT AS active_students,
       count_if(activity = 'LOGIN')::BIGINT AS logins, count_if(activity = 'SUBMIT_ASSIGNMENT')::BIGINT AS submissions
FROM enrolled JOIN lines USING (student_id)
JOIN (SELECT class_id, count(*)::BIGINT AS n FROM enrolled GROUP BY class_id) USING (class_id)
GROUP BY class_id, week_start"""

STUDENT_RECORD_CHECK_SQL = "\nUNION ALL\n".join(f"""
SELECT record_id, student_id, '{m}' AS measure, {m} AS value,
       CASE WHEN {m} IS NULL THEN 'missing' ELSE 'out of range' END AS fault
FROM (SELECT DISTINCT * FROM student_records) WHERE {m} IS NULL OR {m} NOT BETWEEN 0 AND 100""" for m in P.MEASURES)
