"""One lasting job that keeps every view of the activity log current.

Arriving log lines feed a single aggregation whose state holds a row per
student and a row per (date, activity). After each micro-batch the job publishes,
in this order,

* ``students``: the new counts of the students who had lines,
* ``daily``: the new counts of the dates and activities that had lines,
* ``alerts``: extra-login alerts raised, changed and withdrawn,
* ``report``: the three-section activity report of all lines so far.

All of them come from the same batch of the same state, so they never disagree
for longer than one batch takes. Updates are written under their batch number
and the report replaces the last one. A job that stops between two writes
repeats the batch from saved state when it starts again and writes the same
files, so no line is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlab.operators import activity as A
from cohortlab.operators.reports import activity_report, write_text_report
from cohortlab.sources.logs import log_lines_from_table, read_log_lines
from cohortlab.streaming import log_stream as S

STUDENT_KEY = ["student_id"]
DAILY_KEY = ["date", "activity"]


def running_activity(events: DataFrame) -> DataFrame:
    """Counts per student (``date`` null) and per date and activity
    (``student_id`` null) from one stateful aggregation."""
    act = F.col("activity")
    keys = F.array(F.struct("student_id", F.lit(None).cast("string").alias("date"), F.lit(None).cast("string").alias("activity")),
                   F.struct(F.lit(None).cast("string").alias("student_id"), "date", "activity"))
    rows = events.select("seq", F.struct("seq", "name").alias("named"), act.alias("did"), F.explode(keys).alias("k"))
    did = F.col("did")
    return rows.groupBy("k.student_id", "k.date", "k.activity").agg(
        F.min("named").alias("first"), F.count(F.lit(1)).alias("count"),
        F.count_if(did == "LOGIN").alias("logins"), F.count_if(did == "LOGOUT").alias("logouts"),
        F.count_if(did == "SUBMIT_ASSIGNMENT").alias("submissions"),
        F.min(F.when(did.isin("LOGIN", "LOGOUT"), F.col("seq"))).alias("first_session_seq"))


def _views(changed: DataFrame) -> dict[str, DataFrame]:
    """The published tables, from changed rows of :func:`running_activity`."""
    students = changed.where("student_id is not null").select(
        "student_id", F.col("first.name").alias("name"), "logins", "logouts", "submissions",
        F.col("first.seq").alias("first_seq"), "first_session_seq")
    daily = changed.where("student_id is null").select("date", "activity", "count", F.col("first.seq").alias("first_seq"))
    balance = A.login_balance(None, students)
    alerts = balance.select("student_id", F.col("balance").alias("extra_logins"), "first_seq",
                            A.alert_message(F.col("student_id"), F.col("balance")).alias("message"),
                            (F.col("balance") > 0).alias("active"))
    return {"students": students, "daily": daily, "alerts": alerts}


KEYS = {"students": STUDENT_KEY, "daily": DAILY_KEY, "alerts": STUDENT_KEY}


def current_view(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current rows of ``students``, ``daily`` or ``alerts``."""
    return S.latest_updates(spark, os.path.join(out_dir, name), KEYS[name])


def current_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """(report_line, text) of the written report."""
    return read_log_lines(spark, os.path.join(out_dir, "report")).select(
        F.col("line_no").alias("report_line"), F.col("line").alias("text"))


def _publish(out_dir: str):
    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed.persist()
        try:
            for name, rows in _views(changed).items():
                path = os.path.join(out_dir, name)
                rows.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
                if (batch_id + 1) % S.SNAPSHOT_EVERY == 0:
                    S.write_snapshot(spark, path, KEYS[name], batch_id + 1)
        finally:
            changed.unpersist()
        students = current_view(spark, out_dir, "students")
        report = activity_report(spark, A.activity_summary(None, students),
                                 A.abnormal_logins(A.login_balance(None, students)), current_view(spark, out_dir, "daily"))
        write_text_report(report, os.path.join(out_dir, "report"))
    return write


def start_activity_monitor(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Follow the log rows of ``source`` and publish all views under ``out_dir``.

    Lines that carry an old date count under it, whenever they arrive.
    """
    changes = running_activity(A.parse_activity_log(log_lines_from_table(source)))
    writer = (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_publish(out_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
