"""The activity monitor stops anywhere and ends with the report of all lines."""

from __future__ import annotations

import os

import pytest
from table_checks import assert_same_rows
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cohortlab.plans import activity, streams
from cohortlab.streaming import log_stream as S
from cohortlab.streaming import monitor as M
from cohortlab.streaming.monitor import start_activity_monitor

LOG = "line_id long, log_file string, line_no long, received_at timestamp, line string"


def arrive(spark, folder, rows, name):
    """Add one file of (line_id, line) to the folder that the job follows."""
    frame = spark.createDataFrame([(k, "a.log", k, None, line) for k, line in rows], LOG)
    frame.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def run(spark, incoming, out, files=1):
    source = S.read_log_stream(spark, f"{incoming}/*", max_files_per_trigger=files)
    start_activity_monitor(spark, source, f"{out}/views", f"{out}/progress").awaitTermination()
    return f"{out}/views"


def test_monitor_matches_the_batch_report(spark, tiny_dir):
    assert_same_rows(streams.activity_monitor(spark, tiny_dir), tiny_dir, streams.ACTIVITY_MONITOR_SQL)


def test_views_follow_the_lines(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", 2)
    incoming = os.path.join(scratch_dir, "incoming")
    arrive(spark, incoming, [(3, "S1 | Ann | LOGIN | 2025-03-10 | 09:00"), (4, "S2 | Bo | LOGIN | 2025-03-10 | 09:01")], "a")
    out = run(spark, incoming, scratch_dir)
    assert {r["student_id"]: r["active"] for r in M.current_view(spark, out, "alerts").collect()} == {"S1": True, "S2": True}
    arrive(spark, incoming, [(5, "S1 | Ann | LOGOUT | 2025-03-10 | 10:00"), (6, "broken"),
                             (2, "S2 | Bob | SUBMIT_ASSIGNMENT | 2024-12-01 | 10:00")], "b")
    out = run(spark, incoming, scratch_dir)
    arrive(spark, incoming, [(7, "broken again")], "c")
    out = run(spark, incoming, scratch_dir)
    assert {r["student_id"]: r["active"] for r in M.current_view(spark, out, "alerts").collect()} == {"S1": False, "S2": True}
    assert [r["text"] for r in M.current_report(spark, out).orderBy("report_line").collect()] == [
        "STUDENT ACTIVITY REPORT", "", "S2 | Bob | Logins: 1 | Submissions: 1", "S1 | Ann | Logins: 1 | Submissions: 0",
        "", "Abnormal Behavior:", "S2 has 1 extra LOGIN(s)", "", "Daily Activity Statistics:",
        "2024-12-01 - SUBMIT_ASSIGNMENT: 1", "2025-03-10 - LOGIN: 2", "2025-03-10 - LOGOUT: 1"]


@pytest.mark.parametrize("stop_at", ["students/batch_id=1", "daily/batch_id=1", "alerts/batch_id=1", "report"])
def test_a_stop_between_two_writes_changes_nothing(spark, tiny_dir, scratch_dir, monkeypatch, stop_at):
    log = spark.read.parquet(f"{tiny_dir}/activity_log.parquet").where("line_id % 3 = 0")
    incoming = os.path.join(scratch_dir, "incoming")
    log.repartition(2, "line_no").write.parquet(os.path.join(incoming, "a"))
    stopped = []

    def failing(write, kind):
        def save(self, path, *args, **kwargs):
            if path.endswith(stop_at) and (stop_at != "report" or os.path.exists(path)) and not stopped:
                stopped.append(path)
                raise RuntimeError("stopped on purpose")
            return write(self, path, *args, **kwargs)
        monkeypatch.setattr(DataFrameWriter, kind, save)

    failing(DataFrameWriter.parquet, "parquet")
    failing(DataFrameWriter.text, "text")
    with pytest.raises(Exception, match="stopped on purpose"):
        run(spark, incoming, scratch_dir)
    out = run(spark, incoming, scratch_dir)
    assert stopped
    lines = log.select(F.col("line_id").alias("seq"), "log_file", "line_no", "line")
    expected = activity.activity_report_from_lines(spark, lines)
    assert M.current_report(spark, out).collect() and sorted(map(tuple, M.current_report(spark, out).collect())) == sorted(
        map(tuple, expected.collect()))
