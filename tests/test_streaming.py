"""Streaming ingest and running counts survive stops and restarts."""

from __future__ import annotations

import os

import pytest
from table_checks import duck_rows
from pyspark.sql import functions as F

from cohortlab.plans import activity as P
from cohortlab.streaming import log_stream as S
from cohortlab.sources.current import newest_version
from cohortlab.sources.tables import table_path


def _drop_files(spark, sf_dir, folder, parts):
    """Split the log table into ``parts`` arrival files by line_id range."""
    log = spark.read.parquet(table_path(sf_dir, "activity_log"))
    bounds = log.agg(F.min("line_id"), F.max("line_id")).collect()[0]
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for k in range(parts):
        part = log.where((F.col("line_id") >= lo + k * step) & (F.col("line_id") < lo + (k + 1) * step))
        path = os.path.join(folder, f"staging-{k}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _arrive(staging, incoming, k):
    src = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.replace(os.path.join(staging, src), os.path.join(incoming, f"part-{k:03d}.parquet"))


def test_ingest_exactly_once_across_restart(spark, tiny_dir, scratch_dir):
    staging = _drop_files(spark, tiny_dir, scratch_dir, 4)
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for k in range(2):
        _arrive(staging[k], incoming, k)
    # One file per micro-batch, so the first run already spans two batches.
    q = S.start_log_ingest(spark, S.read_log_stream(spark, incoming, max_files_per_trigger=1),
                           out, ck)
    q.awaitTermination()
    first = S.ingested_lines(spark, out).count()
    for k in range(2, 4):
        _arrive(staging[k], incoming, k)
    # Restart from the saved progress: only the new files are read.
    q = S.start_log_ingest(spark, S.read_log_stream(spark, incoming), out, ck)
    q.awaitTermination()
    # Running it again with nothing new changes nothing.
    q = S.start_log_ingest(spark, S.read_log_stream(spark, incoming), out, ck)
    q.awaitTermination()
    final = S.ingested_lines(spark, out)
    _, total = duck_rows(tiny_dir, "SELECT count(*), count(DISTINCT line_id) FROM activity_log")
    assert 0 < first < total[0][0]
    assert final.count() == total[0][0]
    assert final.select("seq").distinct().count() == total[0][1]
    valid = final.where("status = 'valid'").count()
    assert valid == P.parse_activity_log(spark, tiny_dir).count()


@pytest.mark.parametrize("snapshot_every", [100, 1])
def test_running_summary_across_restart(spark, tiny_dir, scratch_dir, monkeypatch, snapshot_every):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", snapshot_every)
    staging = _drop_files(spark, tiny_dir, scratch_dir, 3)
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _arrive(staging[0], incoming, 0)
    S.start_activity_summary(spark, S.read_log_stream(spark, incoming), out, ck).awaitTermination()
    for k in (1, 2):
        _arrive(staging[k], incoming, k)
    S.start_activity_summary(spark, S.read_log_stream(spark, incoming), out, ck).awaitTermination()
    got = {tuple(r) for r in S.latest_updates(spark, os.path.join(out, "updates"), ["student_id"])
           .select("student_id", "name", "logins", "submissions", "first_seq").collect()}
    want = {tuple(r) for r in P.activity_summary(spark, tiny_dir).collect()}
    assert got == want
    snapshots = newest_version(spark, os.path.join(out, "updates-snapshots"))
    assert snapshots == (0 if snapshot_every == 100 else spark.read.parquet(
        os.path.join(out, "updates")).agg(F.max("batch_id")).first()[0] + 1)


def test_alerts_raised_then_withdrawn(spark, scratch_dir):
    import datetime as dt
    incoming = os.path.join(scratch_dir, "incoming")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    os.makedirs(incoming)
    t = dt.datetime(2025, 1, 6, 9, 0)
    schema = "line_id long, log_file string, line_no long, received_at timestamp, line string"
    batches = [
        [(1, "a.log", 1, t, "S1 | Ann | LOGIN | 2025-01-06 | 09:00"),
         (2, "a.log", 2, t, "S2 | Bo | LOGIN | 2025-01-06 | 09:00")],
        [(3, "b.log", 1, t, "S1 | Ann | LOGOUT | 2025-01-06 | 10:00")],
    ]
    states = []
    for k, rows in enumerate(batches):
        staging = os.path.join(scratch_dir, f"staging-{k}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
        _arrive(staging, incoming, k)
        S.start_abnormal_logins(spark, S.read_log_stream(spark, incoming), out, ck) \
            .awaitTermination()
        latest = S.latest_updates(spark, os.path.join(out, "alerts"), ["student_id"])
        states.append({r["student_id"]: r["active"] for r in latest.collect()})
    assert states[0] == {"S1": True, "S2": True}
    assert states[1] == {"S1": False, "S2": True}
    changes = spark.read.parquet(os.path.join(out, "alerts")).where("student_id = 'S1'")
    assert sorted((r["batch_id"], r["active"]) for r in changes.collect()) == [(0, True), (1, False)]
