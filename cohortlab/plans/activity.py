"""Activity-log jobs bound to the ``activity_log`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame;
:func:`run_activity_report` also writes the report file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import activity as A
from cohortlab.operators.reports import activity_report as _report_lines
from cohortlab.operators.reports import write_text_report
from cohortlab.sources.logs import log_lines_from_table, read_log_lines
from cohortlab.sources.logs import log_lines_in_order as _in_order
from cohortlab.sources.tables import load_table


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_lines_from_table(load_table(spark, data_dir, "activity_log"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.parse_activity_log(log_lines(spark, data_dir))


def log_lines_in_order(spark, data_dir):
    return _in_order(log_lines(spark, data_dir))


def parse_activity_log(spark, data_dir):
    return events(spark, data_dir)


def rejected_log_lines(spark, data_dir):
    return A.rejected_log_lines(log_lines(spark, data_dir))


def log_validation_summary(spark, data_dir):
    return A.log_validation_summary(log_lines(spark, data_dir))


def student_directory(spark, data_dir):
    return A.student_directory(events(spark, data_dir))


def activity_history(spark, data_dir):
    return A.activity_history(events(spark, data_dir))


def activity_summary(spark, data_dir):
    return A.activity_summary(events(spark, data_dir))


def daily_activity_stats(spark, data_dir):
    return A.daily_activity_stats(events(spark, data_dir))


def login_balance(spark, data_dir):
    return A.login_balance(events(spark, data_dir))


def abnormal_logins(spark, data_dir):
    return A.abnormal_logins(A.login_balance(events(spark, data_dir)))


def student_name_variants(spark, data_dir):
    return A.student_name_variants(events(spark, data_dir))


def late_log_lines(spark, data_dir):
    raw = load_table(spark, data_dir, "activity_log")
    return A.late_log_lines(log_lines_from_table(raw, keep=("received_at",)))


def resent_log_lines(spark, data_dir):
    return A.resent_log_lines(events(spark, data_dir))


def approx_daily_active_students(spark, data_dir):
    return A.approx_daily_active_students(events(spark, data_dir))


def activity_report_from_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Report lines for any line table. The log is parsed and aggregated in a
    single pass; the small report body is checkpointed before numbering."""
    stats, daily = A.activity_rollups(A.parse_activity_log(lines))
    return _report_lines(spark, A.activity_summary(None, stats),
                         A.abnormal_logins(A.login_balance(None, stats)), daily)


def activity_report(spark, data_dir):
    return activity_report_from_lines(spark, log_lines(spark, data_dir))


def run_activity_report(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Build the report, write it as one text file at ``out_path`` (replacing
    any earlier report) and return the rejected lines for inspection."""
    lines = log_lines(spark, data_dir)
    write_text_report(activity_report_from_lines(spark, lines), out_path)
    return A.rejected_log_lines(lines)


def run_text_log_report(spark: SparkSession, logs: str | list[str], out_path: str) -> DataFrame:
    """The activity report from plain text log files, written like
    :func:`run_activity_report`; returns the rejected lines."""
    lines = read_log_lines(spark, logs)
    write_text_report(activity_report_from_lines(spark, lines), out_path)
    return A.rejected_log_lines(lines)


def student_session_lengths(spark, data_dir):
    """Minutes between each login and the logout that follows it the same day."""
    return A.session_lengths(events(spark, data_dir))


def portal_peak_load(spark, data_dir):
    return A.peak_load(student_session_lengths(spark, data_dir))


def student_inactivity(spark, data_dir):
    """Silence is measured up to the day (UTC) on which the latest line arrived."""
    arrived = load_table(spark, data_dir, "activity_log").agg(F.max("received_at").alias("last"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("last") / 86400).cast("int"))
    return A.inactivity(events(spark, data_dir), load_table(spark, data_dir, "class_rosters"), arrived.select(day).first()[0])


# The same results stated in DuckDB SQL over the raw tables; the tests compare
# the Spark jobs with them. RE2's \s is ASCII-only, so Unicode white space is listed.
_WS = r"[\t\n\x{0b}\f\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_LINE = (r"^(S\p{Nd}+)" + _WS + r"*\|" + _WS + r"*([\p{L}\p{N}_]+)" + _WS + r"*\|" + _WS
         + r"*(LOGIN|LOGOUT|SUBMIT_ASSIGNMENT)" + _WS + r"*\|" + _WS
         + r"*(\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2})" + _WS + r"*\|" + _WS + r"*(\p{Nd}{2}:\p{Nd}{2})$")

LOG_LINE_SQL_PATTERN = _LINE

STRIPPED_LINES_SQL = f"""
SELECT line_id AS seq, log_file, line_no,
       regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS text
FROM activity_log"""

CLASSIFIED_LINES_SQL = f"""
SELECT *, regexp_matches(text, '{_LINE}') AS valid FROM ({STRIPPED_LINES_SQL})"""

PARSED_EVENTS_SQL = f"""
SELECT seq, regexp_extract(text, '{_LINE}', 1) AS student_id,
       regexp_extract(text, '{_LINE}', 2) AS name,
       regexp_extract(text, '{_LINE}', 3) AS activity,
       regexp_extract(text, '{_LINE}', 4) AS date,
       regexp_extract(text, '{_LINE}', 5) AS time
FROM ({CLASSIFIED_LINES_SQL}) WHERE valid"""

LOG_LINES_IN_ORDER_SQL = STRIPPED_LINES_SQL
PARSE_ACTIVITY_LOG_SQL = PARSED_EVENTS_SQL

REJECTED_LOG_LINES_SQL = f"""
SELECT seq, log_file, line_no, 'Incorrect format: ' || text AS message
FROM ({CLASSIFIED_LINES_SQL}) WHERE NOT valid"""

LOG_VALIDATION_SUMMARY_SQL = f"""
SELECT log_file, count(*)::BIGINT AS lines, count_if(valid)::BIGINT AS valid,
       count_if(NOT valid)::BIGINT AS rejected
FROM ({CLASSIFIED_LINES_SQL}) GROUP BY log_file"""

STUDENT_DIRECTORY_SQL = f"""
SELECT student_id, arg_min(name, seq) AS name, min(seq) AS first_seq
FROM ({PARSED_EVENTS_SQL}) GROUP BY student_id"""

ACTIVITY_HISTORY_SQL = f"""
SELECT student_id, row_number() OVER (PARTITION BY student_id ORDER BY seq)::BIGINT AS pos,
       seq, activity, date, time
FROM ({PARSED_EVENTS_SQL})"""

ACTIVITY_SUMMARY_SQL = f"""
SELECT student_id, arg_min(name, seq) AS name,
       count_if(activity = 'LOGIN')::BIGINT AS logins,
       count_if(activity = 'SUBMIT_ASSIGNMENT')::BIGINT AS submissions,
       min(seq) AS first_seq
FROM ({PARSED_EVENTS_SQL}) GROUP BY student_id"""

DAILY_ACTIVITY_STATS_SQL = f"""
SELECT date, activity, count(*)::BIGINT AS count, min(seq) AS first_seq
FROM ({PARSED_EVENTS_SQL}) GROUP BY date, activity"""

LOGIN_BALANCE_SQL = f"""
SELECT student_id,
       (count_if(activity = 'LOGIN') - count_if(activity = 'LOGOUT'))::BIGINT AS balance,
       min(seq) AS first_seq
FROM ({PARSED_EVENTS_SQL}) WHERE activity IN ('LOGIN', 'LOGOUT') GROUP BY student_id"""

ABNORMAL_LOGINS_SQL = f"""
SELECT student_id, balance AS extra_logins, first_seq,
       student_id || ' has ' || balance || ' extra LOGIN(s)' AS message
FROM ({LOGIN_BALANCE_SQL}) WHERE balance > 0"""

STUDENT_NAME_VARIANTS_SQL = f"""
WITH e AS ({PARSED_EVENTS_SQL}),
p AS (SELECT student_id, name, count(*)::BIGINT AS lines, min(seq) AS first_seq
      FROM e GROUP BY student_id, name),
d AS (SELECT student_id, arg_min(name, seq) AS dname FROM e GROUP BY student_id)
SELECT p.student_id, p.name, p.lines, p.first_seq, p.name = d.dname AS is_directory_name
FROM p JOIN d USING (student_id)
WHERE p.student_id IN (SELECT student_id FROM p GROUP BY student_id HAVING count(*) > 1)"""

ACTIVITY_REPORT_SQL = f"""
WITH s AS ({ACTIVITY_SUMMARY_SQL}), a AS ({ABNORMAL_LOGINS_SQL}), d AS ({DAILY_ACTIVITY_STATS_SQL}),
body AS (
  SELECT 0 AS section, 0 AS k, 'STUDENT ACTIVITY REPORT' AS text UNION ALL
  SELECT 0, 1, '' UNION ALL
  SELECT 1, first_seq, student_id || ' | ' || name || ' | Logins: ' || logins
         || ' | Submissions: ' || submissions FROM s UNION ALL
  SELECT 2, 0, '' UNION ALL SELECT 2, 1, 'Abnormal Behavior:' UNION ALL
  SELECT 3, first_seq, message FROM a UNION ALL
  SELECT 4, 0, '' UNION ALL SELECT 4, 1, 'Daily Activity Statistics:' UNION ALL
  SELECT 5, first_seq, date || ' - ' || activity || ': ' || count FROM d)
SELECT row_number() OVER (ORDER BY section, k)::BIGINT AS report_line, text FROM body"""

LATE_LOG_LINES_SQL = f"""
WITH e AS ({PARSED_EVENTS_SQL}),
t AS (SELECT seq, student_id, activity,
             try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M') AS carried_at FROM e)
SELECT t.seq, t.student_id, t.activity, t.carried_at, a.received_at,
       (epoch_us(a.received_at) - epoch_us(t.carried_at)) / 6e7 AS delay_minutes
FROM t JOIN activity_log a ON a.line_id = t.seq
WHERE (epoch_us(a.received_at) - epoch_us(t.carried_at)) / 6e7 > 60"""

RESENT_LOG_LINES_SQL = f"""
WITH e AS ({PARSED_EVENTS_SQL}),
k AS (SELECT student_id, name, activity, date, time, min(seq) AS first_seq
      FROM e GROUP BY ALL HAVING count(*) > 1)
SELECT e.seq, k.first_seq, e.student_id, e.activity, e.date, e.time
FROM e JOIN k USING (student_id, name, activity, date, time)
WHERE e.seq <> k.first_seq"""

_MINUTE = "(substr({0}, 1, 2)::INT * 60 + substr({0}, 4, 2)::INT)"

STUDENT_SESSION_LENGTHS_SQL = f"""
WITH once AS (
  SELECT student_id, date, time, activity, min(seq) AS seq FROM ({PARSED_EVENTS_SQL})
  WHERE activity IN ('LOGIN', 'LOGOUT') AND try_cast(date AS DATE) IS NOT NULL
    AND regexp_full_match(date, '[0-9-]+') AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]')
  GROUP BY ALL),
paired AS (
  SELECT *, lead(activity) OVER w AS next_activity, lead(time) OVER w AS logout_time FROM once
  WINDOW w AS (PARTITION BY student_id, date ORDER BY time, seq))
SELECT student_id, date, time AS login_time, logout_time,
       ({_MINUTE.format("logout_time")} - {_MINUTE.format("time")})::BIGINT AS minutes
FROM paired WHERE activity = 'LOGIN' AND next_activity = 'LOGOUT'"""

PORTAL_PEAK_LOAD_SQL = f"""
WITH s AS ({STUDENT_SESSION_LENGTHS_SQL}),
m AS (SELECT date, minute, count(DISTINCT student_id) AS there FROM (
        SELECT date, student_id, unnest(range({_MINUTE.format("login_time")}, {_MINUTE.format("logout_time")} + 1)) AS minute FROM s)
      GROUP BY date, minute),
p AS (SELECT date, max(there) AS peak_students, arg_min(minute, (-there, minute)) AS minute FROM m GROUP BY date)
SELECT date, count(*)::BIGINT AS sessions, count(DISTINCT student_id)::BIGINT AS students,
       any_value(peak_students)::BIGINT AS peak_students,
       any_value(printf('%02d:%02d', minute // 60, minute % 60)) AS peak_time
FROM s JOIN p USING (date) GROUP BY date"""

STUDENT_INACTIVITY_SQL = f"""
WITH today AS (SELECT max(received_at AT TIME ZONE 'UTC')::DATE AS today FROM activity_log),
days AS (SELECT DISTINCT student_id, try_cast(date AS DATE) AS day FROM ({PARSED_EVENTS_SQL}), today
         WHERE regexp_full_match(date, '[0-9-]+') AND try_cast(date AS DATE) <= today),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY student_id ORDER BY day) AS gap FROM days),
seen AS (SELECT student_id, count(*) AS n, max(day) AS last_active, max(gap) AS longest_gap FROM gaps GROUP BY student_id)
SELECT r.student_id, coalesce(n, 0)::BIGINT AS active_days, last_active, (today - last_active)::BIGINT AS days_silent,
       longest_gap::BIGINT AS longest_gap
FROM (SELECT DISTINCT student_id FROM class_rosters) r LEFT JOIN seen USING (student_id), today"""
