"""Streaming jobs over the ``activity_log`` table of a data folder.

Each function streams the table's file(s) with an available-now trigger,
waits for the stream to drain and returns the final published state.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortlab.plans.activity import (
    ABNORMAL_LOGINS_SQL, ACTIVITY_REPORT_SQL, ACTIVITY_SUMMARY_SQL, CLASSIFIED_LINES_SQL, DAILY_ACTIVITY_STATS_SQL,
    LOG_LINE_SQL_PATTERN)
from cohortlab.streaming import log_stream as S
from cohortlab.streaming import monitor as M


def _source(spark, data_dir):
    # As a pattern the path may be one file or a folder of part files.
    return S.read_log_stream(spark, os.path.join(data_dir, "{activity_log.parquet}"))


def log_ingest_incremental(spark, data_dir):
    out = S.run_to_completion(spark, S.start_log_ingest, _source(spark, data_dir), "log-ingest")
    return S.ingested_lines(spark, out)


def streaming_activity_summary(spark, data_dir):
    out = S.run_to_completion(spark, S.start_activity_summary, _source(spark, data_dir),
                              "activity-summary")
    return S.latest_updates(spark, os.path.join(out, "updates"), ["student_id"]).select(
        "student_id", "name", "logins", "submissions", "first_seq")


def streaming_daily_activity_stats(spark, data_dir):
    out = S.run_to_completion(spark, S.start_daily_activity_stats, _source(spark, data_dir),
                              "daily-stats")
    return S.latest_updates(spark, os.path.join(out, "updates"), ["date", "activity"]).select(
        "date", "activity", "count", "first_seq")


def streaming_abnormal_logins(spark, data_dir):
    out = S.run_to_completion(spark, S.start_abnormal_logins, _source(spark, data_dir),
                              "abnormal-logins")
    latest = S.latest_updates(spark, os.path.join(out, "alerts"), ["student_id"])
    return latest.where(F.col("active")).select("student_id", "extra_logins", "first_seq",
                                                "message")


def activity_monitor(spark, data_dir):
    """The written report once the monitor has seen every log line."""
    out = S.run_to_completion(spark, M.start_activity_monitor, _source(spark, data_dir), "activity-monitor")
    return M.current_report(spark, out)


# The same results stated in DuckDB SQL: once every line has arrived, each
# streaming job equals its batch counterpart.
LOG_INGEST_INCREMENTAL_SQL = f"""
SELECT seq, log_file, line_no, CASE WHEN valid THEN 'valid' ELSE 'rejected' END AS status,
       CASE WHEN valid THEN regexp_extract(text, '{LOG_LINE_SQL_PATTERN}', 1) END AS student_id,
       CASE WHEN valid THEN regexp_extract(text, '{LOG_LINE_SQL_PATTERN}', 2) END AS name,
       CASE WHEN valid THEN regexp_extract(text, '{LOG_LINE_SQL_PATTERN}', 3) END AS activity,
       CASE WHEN valid THEN regexp_extract(text, '{LOG_LINE_SQL_PATTERN}', 4) END AS date,
       CASE WHEN valid THEN regexp_extract(text, '{LOG_LINE_SQL_PATTERN}', 5) END AS time
FROM ({CLASSIFIED_LINES_SQL})"""
STREAMING_ACTIVITY_SUMMARY_SQL = ACTIVITY_SUMMARY_SQL
STREAMING_DAILY_ACTIVITY_STATS_SQL = DAILY_ACTIVITY_STATS_SQL
STREAMING_ABNORMAL_LOGINS_SQL = ABNORMAL_LOGINS_SQL
ACTIVITY_MONITOR_SQL = ACTIVITY_REPORT_SQL
