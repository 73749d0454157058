"""Text reports as DataFrames of numbered lines.

A report is a table ``(report_line, text)`` (plus a key column for reports
per class). Lines are produced by the executors and numbered with
:func:`cohortlab.functions.sequence.sequence_numbers`, so no step gathers the
report in one task; only the final single-file write does, because a single
file is what the reader asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.numbers import format_fixed
from cohortlab.functions.sequence import range_bucket, sequence_numbers
from cohortlab.session import ensure_checkpoint_dir

_SECTION_SHIFT = 1 << 40


def _report_body(section: int, key, text) -> list:
    return [F.lit(section).cast("long").alias("section"), key.cast("long").alias("key"),
            text.alias("text")]


def activity_report(spark: SparkSession, summary: DataFrame, alerts: DataFrame,
                    daily: DataFrame, block: int = 1 << 16) -> DataFrame:
    """The three-section student activity report as (report_line, text).

    Students, alerts and daily rows each appear in order of their first log
    line (``first_seq``). Headings are written even for empty sections.
    """
    fixed = spark.createDataFrame(
        [(0, 0, "STUDENT ACTIVITY REPORT"), (0, 1, ""),
         (2, 0, ""), (2, 1, "Abnormal Behavior:"),
         (4, 0, ""), (4, 1, "Daily Activity Statistics:")],
        "section long, key long, text string")
    students = summary.select(*_report_body(1, F.col("first_seq"), F.concat_ws(
        " | ", "student_id", "name",
        F.concat(F.lit("Logins: "), F.col("logins").cast("string")),
        F.concat(F.lit("Submissions: "), F.col("submissions").cast("string")))))
    alert_rows = alerts.select(*_report_body(3, F.col("first_seq"), F.col("message")))
    daily_rows = daily.select(*_report_body(5, F.col("first_seq"), F.concat(
        F.col("date"), F.lit(" - "), F.col("activity"), F.lit(": "),
        F.col("count").cast("string"))))
    body = fixed.unionByName(students).unionByName(alert_rows).unionByName(daily_rows)
    # One row per student and per (date, activity): small, and read twice by
    # the numbering, so it is materialised once instead of re-aggregated.
    ensure_checkpoint_dir(spark)
    body = body.checkpoint()
    bucket = F.col("section") * F.lit(_SECTION_SHIFT) + range_bucket("key", block)
    numbered = sequence_numbers(body, ["section", "key"], bucket, name="report_line")
    return numbered.select(F.col("report_line").cast("long"), "text")


RULE = "=" * 45
DASH = "-" * 45


def _label(label: str, width: int, value) -> F.Column:
    return F.concat(F.lit(label.ljust(width) + ": "), F.coalesce(value, F.lit("")))


def performance_report(spark: SparkSession, scorecard: DataFrame, class_average: DataFrame,
                       top: DataFrame, support: DataFrame, block: int = 1 << 16) -> DataFrame:
    """One performance report per class as (class_id, report_line, text).

    Per class: a heading, a nine-line block per scorecard row in roster
    order, then the class summary and the students needing support.
    """
    ranked = sequence_numbers(scorecard, ["roster_seq"], range_bucket("roster_seq", block),
                              partition_by=["class_id"], name="k")
    s = F.col
    block_lines = F.array(
        F.lit(""),
        _label("Student ID", 16, s("student_id")),
        _label("Name", 16, s("name")),
        _label("Average Score", 16, F.when(s("average").isNotNull(), format_fixed(s("average"), 2))),
        _label("Grade", 16, s("grade")),
        _label("Attendance", 16, F.concat(s("attendance").cast("string"), F.lit("%"))),
        _label("Study Hours", 16, F.concat(s("hours").cast("string"), F.lit(" hrs/week"))),
        _label("Risk Level", 16, s("risk")),
        F.lit(DASH))
    student_lines = (ranked.select("class_id", "k", F.posexplode(block_lines).alias("i", "text"))
                     .select("class_id", (F.lit(2) + (s("k") - 1) * 9 + s("i") + 1)
                             .cast("long").alias("report_line"), "text"))

    sizes = scorecard.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"))
    summary = (sizes.join(class_average.where(s("class_id").isNotNull()), "class_id", "left")
               .join(top.where(s("class_id").isNotNull()), "class_id", "left")
               .join(support.groupBy("class_id").agg(F.count(F.lit(1)).alias("n_support")),
                     "class_id", "left"))
    summary_lines = F.array(
        F.lit(""), F.lit("CLASS SUMMARY"), F.lit(RULE),
        _label("Class Average Score", 22, F.when(s("class_average").isNotNull(),
                                                 format_fixed(s("class_average"), 2))),
        _label("Top Performing Student", 22, F.coalesce(s("top_name"), F.lit(""))),
        F.when(F.coalesce(s("n_support"), F.lit(0)) > 0,
               F.lit("Students Needing Immediate Support:"))
        .otherwise(F.lit("No students require immediate support.")))
    base = F.lit(2) + s("n") * 9
    summary_rows = summary.select(
        "class_id", base.alias("base"), F.posexplode(summary_lines).alias("i", "text"))
    summary_rows = summary_rows.select(
        "class_id", (s("base") + s("i") + 1).cast("long").alias("report_line"), "text")

    support_ranked = sequence_numbers(support, ["roster_seq"], range_bucket("roster_seq", block),
                                      partition_by=["class_id"], name="j")
    support_lines = (support_ranked.join(sizes, "class_id")
                     .select("class_id",
                             (F.lit(2) + s("n") * 9 + 6 + s("j")).cast("long").alias("report_line"),
                             F.concat(F.lit("- "), F.coalesce(s("name"), F.lit(""))).alias("text")))
    heading = sizes.select("class_id", F.posexplode(F.array(
        F.lit("STUDENT PERFORMANCE REPORT"), F.lit(RULE))).alias("i", "text"))
    heading = heading.select("class_id", (s("i") + 1).cast("long").alias("report_line"), "text")
    return (heading.unionByName(student_lines).unionByName(summary_rows)
            .unionByName(support_lines))


def write_text_report(lines: DataFrame, path: str, order: str = "report_line") -> None:
    """Write a numbered report as one UTF-8 text file, replacing ``path``.

    Spark's text writer ends every line, the last included, with LF.
    """
    (lines.repartition(1).sortWithinPartitions(order).select("text")
     .write.mode("overwrite").option("lineSep", "\n").text(path))


def write_reports_by_key(lines: DataFrame, path: str, key: str) -> None:
    """Write one text file per ``key`` value under ``path/<key>=<value>/``."""
    (lines.repartition(key).sortWithinPartitions(key, "report_line")
     .select(key, "text").write.mode("overwrite").partitionBy(key)
     .option("lineSep", "\n").text(path))
