"""Command-line entry point for the jobs that write their results.

    python -m cohortlab activity-report  DATA_DIR OUT
    python -m cohortlab text-report      LOG_FILES OUT
    python -m cohortlab current-records  DATA_DIR OUT
    python -m cohortlab performance-report DATA_DIR OUT
    python -m cohortlab purchase-tree    DATA_DIR OUT
    python -m cohortlab sentiment        DATA_DIR OUT
    python -m cohortlab pca              DATA_DIR OUT
    python -m cohortlab domain-check     DATA_DIR OUT
    python -m cohortlab ingest           SOURCE_DIR OUT [--files '*.parquet'] [--every '1 minute']
    python -m cohortlab running-summary  SOURCE_DIR OUT [the same options]
    python -m cohortlab running-days     SOURCE_DIR OUT [the same options]
    python -m cohortlab running-alerts   SOURCE_DIR OUT [the same options]

Outputs under OUT are replaced; the last four jobs add to theirs as log files
arrive, for as long as they run if --every is given. Use spark-submit (or set
SPARK_MASTER for a local run) to choose where Spark runs; the progress of those
four is kept under the session's spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import os

from cohortlab.session import checkpoint_root, get_session


#: The functions of ``streaming.log_stream`` that start the lasting jobs.
STREAMS = {
    "ingest": "start_log_ingest",
    "running-summary": "start_activity_summary",
    "running-days": "start_daily_activity_stats",
    "running-alerts": "start_abnormal_logins",
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlab")
    parser.add_argument("job", choices=["activity-report", "text-report", "current-records",
                                        "performance-report", "purchase-tree", "sentiment", "pca",
                                        "domain-check", "monitor", *STREAMS])
    parser.add_argument("data_dir")
    parser.add_argument("out")
    parser.add_argument("--files", default="*.parquet",
                        help="lasting jobs: name pattern of the arriving log files")
    parser.add_argument("--every", default=None,
                        help="lasting jobs: trigger interval such as '1 minute'; default runs "
                             "over the files available now and stops")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    started_here = SparkSession.getActiveSession() is None
    spark = get_session(os.environ.get("SPARK_MASTER"))
    if args.job == "activity-report":
        from cohortlab.plans.activity import run_activity_report
        rejected = run_activity_report(spark, args.data_dir, os.path.join(args.out, "report"))
        rejected.write.mode("overwrite").parquet(os.path.join(args.out, "rejected_lines"))
    elif args.job == "text-report":
        from cohortlab.plans.activity import run_text_log_report
        rejected = run_text_log_report(spark, args.data_dir, os.path.join(args.out, "report"))
        rejected.write.mode("overwrite").parquet(os.path.join(args.out, "rejected_lines"))
    elif args.job == "current-records":
        from cohortlab.plans.scorecards import run_update_current_records
        run_update_current_records(spark, args.data_dir, args.out)
    elif args.job == "performance-report":
        from cohortlab.plans.scorecards import run_performance_report
        run_performance_report(spark, args.data_dir, os.path.join(args.out, "reports"),
                               os.path.join(args.out, "missing_roster_ids"))
    elif args.job == "purchase-tree":
        from cohortlab.plans.purchase_tree import run_purchase_tree_job
        run_purchase_tree_job(spark, args.data_dir, args.out)
    elif args.job == "sentiment":
        from cohortlab.plans.text_models import run_sentiment_analysis
        run_sentiment_analysis(spark, args.data_dir, args.out)
    elif args.job == "pca":
        from cohortlab.plans.components import run_pca_analysis
        run_pca_analysis(spark, args.data_dir, args.out)
    elif args.job == "domain-check":
        from cohortlab.plans.hiring import run_example_domain_check
        run_example_domain_check(spark, args.data_dir, os.path.join(args.out, "quarantine"))
    else:
        from cohortlab.streaming import log_stream as S
        from cohortlab.streaming.monitor import start_activity_monitor
        progress = os.path.join(checkpoint_root(spark), f"{args.job}-progress",
                                os.path.basename(os.path.normpath(args.out)))
        start = start_activity_monitor if args.job == "monitor" else getattr(S, STREAMS[args.job])
        query = start(spark, S.read_log_stream(spark, args.data_dir, args.files), args.out, progress,
                      available_now=args.every is None, processing_time=args.every)
        query.awaitTermination()
    if started_here:
        spark.stop()


if __name__ == "__main__":
    main()
