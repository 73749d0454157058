"""Job functions write their outputs and replace earlier ones."""

from __future__ import annotations

import glob
import os

from cohortlab.plans import activity, components, hiring, text_models
from cohortlab.streaming import log_stream


def test_activity_report_job(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    rejected = activity.run_activity_report(spark, tiny_dir, out)
    activity.run_activity_report(spark, tiny_dir, out)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        text = fh.read()
    expected = [r["text"] for r in activity.activity_report(spark, tiny_dir)
                .orderBy("report_line").collect()]
    assert text == "\n".join(expected) + "\n"
    assert rejected.count() == activity.rejected_log_lines(spark, tiny_dir).count()


def test_pca_job_writes_every_table(spark, tiny_dir, scratch_dir):
    model = components.run_pca_analysis(spark, tiny_dir, scratch_dir)
    read = {n: spark.read.parquet(os.path.join(scratch_dir, n)) for n in
            ("means", "covariance", "components", "scree", "scores")}
    assert read["means"].count() == 4 and read["covariance"].count() == 16
    assert read["components"].count() == 16 and read["scree"].count() == 4
    assert read["scores"].count() == model.n


def test_sentiment_job_writes_metrics(spark, tiny_dir, scratch_dir):
    run = text_models.run_sentiment_analysis(spark, tiny_dir, scratch_dir)
    acc = spark.read.parquet(os.path.join(scratch_dir, "accuracy")).collect()[0]
    assert acc["test_rows"] == run.test_predictions.count()
    report = spark.read.parquet(os.path.join(scratch_dir, "classification_report"))
    assert {"accuracy", "macro avg", "weighted avg"} <= {r["row"] for r in report.collect()}


def test_domain_quarantine_job(spark, tiny_dir, scratch_dir):
    path = os.path.join(scratch_dir, "quarantine")
    hiring.run_example_domain_check(spark, tiny_dir, path)
    assert spark.read.parquet(path).count() == hiring.example_domain_check(spark, tiny_dir).count()


def test_command_line_jobs(spark, tiny_dir, scratch_dir):
    from cohortlab.__main__ import main
    main(["domain-check", tiny_dir, os.path.join(scratch_dir, "dc")])
    assert spark.read.parquet(os.path.join(scratch_dir, "dc", "quarantine")).count() == \
        hiring.example_domain_check(spark, tiny_dir).count()
    incoming = os.path.join(scratch_dir, "incoming")
    spark.read.parquet(os.path.join(tiny_dir, "activity_log.parquet")).write.parquet(incoming)
    main(["ingest", incoming, os.path.join(scratch_dir, "ingest")])
    events = spark.read.parquet(os.path.join(scratch_dir, "ingest", "events")).count()
    assert events == activity.parse_activity_log(spark, tiny_dir).count()
    main(["running-days", incoming, os.path.join(scratch_dir, "days")])
    days = log_stream.latest_updates(spark, os.path.join(scratch_dir, "days", "updates"), ["date", "activity"])
    expected = activity.daily_activity_stats(spark, tiny_dir)
    assert days.count() == expected.count() and days.exceptAll(expected.select(days.columns)).isEmpty()
