"""Structured Streaming jobs over arriving activity-log files.

Arriving Parquet files with the ``activity_log`` schema are read with the
file source (``maxFilesPerTrigger`` bounds each micro-batch). Progress lives
in a checkpoint folder under the session's shared ``spark.checkpoint.dir``,
so a stopped or failed job resumes where it left off.

Exactly-once output uses ``foreachBatch`` with writes keyed by the batch id:
batch N always writes ``<table>/batch_id=N`` in overwrite mode, so a batch
that is replayed after a failure replaces its own earlier output instead of
adding to it.

The running aggregates keep their state per student or per (date, activity)
in the state store. No watermark is set: the keys are not time windows, a
line carrying an old date still belongs to its group, and the number of keys
is bounded by the number of students and dates rather than by time.

They publish updates. Every ``SNAPSHOT_EVERY`` batches the current value of each
key is also written to ``<table>-snapshots``, so that readers of a job that has
run for months need only the newest snapshot and the updates after it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlab.operators import activity as A
from cohortlab.session import scratch_path
from cohortlab.sources.current import newest_version
from cohortlab.sources.logs import log_lines_from_table

SNAPSHOT_EVERY = 100
LOG_SCHEMA = "line_id bigint, log_file string, line_no bigint, received_at timestamp, line string"


def read_log_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream of raw log rows from Parquet files arriving in ``source_dir``.

    ``max_files_per_trigger`` caps one micro-batch; keep it large enough that
    a batch spreads over the whole cluster rather than one task per file.
    """
    return (spark.readStream.schema(LOG_SCHEMA)
            .option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def _batch_writer(out_dir: str, tables: Callable[[DataFrame], dict[str, DataFrame]],
                  keys: list[str] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, df in tables(batch).items():
                path = os.path.join(out_dir, name)
                df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
                if keys and (batch_id + 1) % SNAPSHOT_EVERY == 0:
                    write_snapshot(batch.sparkSession, path, keys, batch_id + 1)
        finally:
            batch.unpersist()
    return write


def _start(df: DataFrame, out_dir: str, checkpoint: str, tables, output_mode: str,
           available_now: bool, processing_time: str | None,
           keys: list[str] | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(out_dir, tables, keys)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_log_ingest(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint: str,
                     available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Append valid lines to ``out_dir/events`` and rejected ones to
    ``out_dir/quarantine``, exactly once across restarts."""
    classified = A.classify_log_lines(log_lines_from_table(source))

    def tables(batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "events": batch.where("valid").select("seq", "log_file", "line_no",
                                                  *A.EVENT_COLUMNS),
            "quarantine": batch.where("NOT valid").select(
                "seq", "log_file", "line_no",
                F.concat(F.lit("Incorrect format: "), F.col("text")).alias("message")),
        }
    return _start(classified, out_dir, checkpoint, tables, "append", available_now,
                  processing_time)


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final table of the ingest: every line once, with its status and fields."""
    events = spark.read.parquet(os.path.join(out_dir, "events")).select(
        "seq", "log_file", "line_no", F.lit("valid").alias("status"), *A.EVENT_COLUMNS)
    rejected = spark.read.parquet(os.path.join(out_dir, "quarantine")).select(
        "seq", "log_file", "line_no", F.lit("rejected").alias("status"),
        *[F.lit(None).cast("string").alias(c) for c in A.EVENT_COLUMNS])
    return events.unionByName(rejected)


def _events(source: DataFrame) -> DataFrame:
    return A.parse_activity_log(log_lines_from_table(source))


def start_activity_summary(spark, source, out_dir, checkpoint, available_now=True,
                           processing_time=None) -> StreamingQuery:
    """Publish each student's updated counts after every micro-batch."""
    stats = A.student_activity_running(_events(source))
    return _start(stats, out_dir, checkpoint,
                  lambda b: {"updates": b.select("student_id", "name", "logins", "submissions",
                                                 "first_seq")},
                  "update", available_now, processing_time, ["student_id"])


def start_daily_activity_stats(spark, source, out_dir, checkpoint, available_now=True,
                               processing_time=None) -> StreamingQuery:
    """Publish the updated counts per (date, activity) after every micro-batch."""
    stats = A.daily_activity_stats(_events(source))
    return _start(stats, out_dir, checkpoint, lambda b: {"updates": b}, "update",
                  available_now, processing_time, ["date", "activity"])


def start_abnormal_logins(spark, source, out_dir, checkpoint, available_now=True,
                          processing_time=None) -> StreamingQuery:
    """Publish alert changes: a row per student whose balance changed, with
    ``active`` true while the running balance is above zero."""
    ev = _events(source).where(F.col("activity").isin("LOGIN", "LOGOUT"))
    bal = ev.groupBy("student_id").agg(
        F.sum(F.when(F.col("activity") == "LOGIN", 1).otherwise(-1)).alias("balance"),
        F.min("seq").alias("first_seq"))

    def tables(b: DataFrame) -> dict[str, DataFrame]:
        return {"alerts": b.select(
            "student_id", F.col("balance").alias("extra_logins"), "first_seq",
            A.alert_message(F.col("student_id"), F.col("balance")).alias("message"),
            (F.col("balance") > 0).alias("active"))}
    return _start(bal, out_dir, checkpoint, tables, "update", available_now, processing_time,
                  ["student_id"])


def latest_updates(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value per key: the row from the latest batch that updated it,
    taken from the newest snapshot and the batches after it."""
    covered = newest_version(spark, f"{path}-snapshots")
    df = spark.read.parquet(path).where(F.col("batch_id") >= covered)
    if covered:
        df = df.unionByName(spark.read.parquet(f"{path}-snapshots/version={covered}")
                            .withColumn("batch_id", F.lit(-1)))
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in cols])


def write_snapshot(spark: SparkSession, path: str, keys: list[str], batches: int) -> None:
    """Write the current value per key after the first ``batches`` batches.

    A batch that is replayed after a failure finds its snapshot written."""
    if newest_version(spark, f"{path}-snapshots") < batches:
        latest_updates(spark, path, keys).write.mode("overwrite").parquet(
            f"{path}-snapshots/version={batches}")


def run_to_completion(spark: SparkSession, start, source: DataFrame, name: str) -> str:
    """Run a job over everything available now; returns its output folder."""
    root = scratch_path(spark, name)
    query = start(spark, source, os.path.join(root, "out"), os.path.join(root, "checkpoint"),
                  available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"{name} failed: {query.exception()}")
    return os.path.join(root, "out")
