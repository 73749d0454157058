"""Scorecards: current records, roster lookup, grade, risk and class summaries.

Score records are merged into one current record per student (latest entry
wins), looked up for each roster entry with an equi-join on the exact student
id, then graded with plain ``when`` chains. Class summaries use ``rollup`` so
the per-class rows and the overall row come from one aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_COLUMNS = ("record_id", "student_id", "name", "assignment", "test",
                  "attendance", "hours", "recorded_at")


def latest_student_records(records: DataFrame) -> DataFrame:
    """One current record per student id: greatest recorded_at, then record_id.

    Exact copies of a row collapse because the whole row rides along in the
    ``max`` of a struct whose leading fields are the ordering keys.
    """
    rest = [c for c in RECORD_COLUMNS if c not in ("student_id", "recorded_at", "record_id")]
    latest = (records.groupBy("student_id")
              .agg(F.max(F.struct("recorded_at", "record_id", *rest)).alias("r")))
    return latest.select(*[F.col(f"r.{c}").alias(c) if c != "student_id" else F.col(c)
                           for c in RECORD_COLUMNS])


def roster_entries(rosters: DataFrame) -> DataFrame:
    return rosters.select(F.col("roster_id").alias("roster_seq"), "class_id", "student_id")


def roster_lookup(rosters: DataFrame, current: DataFrame) -> DataFrame:
    """Each roster entry with its student's current record (exact id match)."""
    return (roster_entries(rosters)
            .join(current.select("student_id", "name", "assignment", "test", "attendance",
                                 "hours"), "student_id", "inner")
            .select("roster_seq", "class_id", "student_id", "name", "assignment", "test",
                    "attendance", "hours"))


def missing_roster_ids(rosters: DataFrame, records: DataFrame) -> DataFrame:
    """Roster entries whose student id has no score record at all."""
    return (roster_entries(rosters)
            .join(records.select("student_id"), "student_id", "left_anti")
            .select("roster_seq", "class_id", "student_id"))


def average_expr(assignment: Column | str = "assignment", test: Column | str = "test") -> Column:
    a = F.col(assignment) if isinstance(assignment, str) else assignment
    t = F.col(test) if isinstance(test, str) else test
    return (a.cast("double") + t.cast("double")) / F.lit(2.0)


def risk_expr(average: Column, attendance: Column, hours: Column,
              high_avg: float = 60, min_attendance: float = 80, min_hours: float = 5,
              moderate_avg: float = 70) -> Column:
    """'High Risk', 'Moderate Risk' or 'Low Risk'; null when an input is null."""
    any_null = average.isNull() | attendance.isNull() | hours.isNull()
    return (F.when(any_null, F.lit(None).cast("string"))
            .when((average < high_avg) | (attendance < min_attendance) | (hours < min_hours),
                  "High Risk")
            .when(average < moderate_avg, "Moderate Risk")
            .otherwise("Low Risk"))


def grade_expr(average: Column, bands: tuple = ((85, "A"), (70, "B"), (60, "C")),
               lowest: str = "D") -> Column:
    """Letter grade with inclusive lower bounds; null average gives null."""
    out = F.when(average.isNull(), F.lit(None).cast("string"))
    for bound, letter in bands:
        out = out.when(average >= bound, letter)
    return out.otherwise(lowest)


def average_score(current: DataFrame) -> DataFrame:
    return current.select("student_id", average_expr().alias("average"))


def risk_level(current: DataFrame) -> DataFrame:
    avg = average_expr()
    return current.select("student_id", avg.alias("average"),
                          risk_expr(avg, F.col("attendance"), F.col("hours")).alias("risk"))


def letter_grade(current: DataFrame) -> DataFrame:
    avg = average_expr()
    return current.select("student_id", avg.alias("average"), grade_expr(avg).alias("grade"))


def scorecard(lookup: DataFrame) -> DataFrame:
    """Per roster entry: id, name, average, grade, attendance, hours, risk."""
    avg = average_expr()
    return lookup.select(
        "roster_seq", "class_id", "student_id", "name", avg.alias("average"),
        grade_expr(avg).alias("grade"), "attendance", "hours",
        risk_expr(avg, F.col("attendance"), F.col("hours")).alias("risk"))


def class_average(card: DataFrame) -> DataFrame:
    """Mean average per class plus an overall row with class_id null, which
    an empty scorecard has as well."""
    parts = card.groupBy("class_id").agg(
        F.sum("average").alias("total"), F.count("average").alias("n"), F.count(F.lit(1)).alias("entries"))
    overall = parts.agg(F.sum("total"), F.sum("n"), F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"))
    return parts.union(overall.select(F.lit(None).cast("string"), *overall.columns)).select(
        "class_id", F.try_divide("total", "n").alias("class_average"), "entries")


def top_performer(card: DataFrame) -> DataFrame:
    """Highest average per class and overall; earliest roster entry wins a tie.

    ``max`` over (average, -roster_seq) picks the top row without sorting;
    when no row is above zero the name is '' and the rest null.
    """
    best = F.max(F.when(F.col("average") > 0, F.struct(
        F.col("average"), (-F.col("roster_seq")).alias("neg_seq"), F.col("name"),
        F.col("roster_seq"))))
    parts = card.groupBy("class_id").agg(best.alias("b"))
    overall = parts.agg(F.max("b").alias("b")).select(F.lit(None).cast("string"), "b")
    return parts.union(overall).select(
        "class_id", F.coalesce(F.col("b.name"), F.lit("")).alias("top_name"),
        F.col("b.average").alias("top_average"), F.col("b.roster_seq").alias("top_roster_seq"))


def support_list(card: DataFrame) -> DataFrame:
    """High-risk entries in roster order."""
    return (card.where(F.col("risk") == "High Risk")
            .select("roster_seq", "class_id", "student_id", "name")
            .orderBy("roster_seq"))


def grade_risk_counts(card: DataFrame) -> DataFrame:
    return card.groupBy("class_id", "grade", "risk").agg(F.count(F.lit(1)).alias("entries"))


def approx_class_average_quantiles(card: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of per-entry averages per class.

    ``percentile_approx`` keeps a bounded sketch per class (relative rank
    error about 1/accuracy), so a very large class costs no more memory.
    """
    q = F.percentile_approx("average", [0.25, 0.5, 0.75], accuracy)
    return (card.where(F.col("average").isNotNull()).groupBy("class_id").agg(q.alias("q"))
            .select("class_id", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def engagement_vs_risk(card: DataFrame, activity: DataFrame) -> DataFrame:
    """Scorecard risk beside log activity counts (0 when a student never logged).

    ``activity`` is the per-student activity aggregate (logins, logouts,
    submissions); it has one row per student, so the join cannot fan out.
    """
    act = activity.select("student_id", "logins", "submissions",
                          (F.col("logins") - F.col("logouts")).alias("balance"))
    return (card.join(act, "student_id", "left")
            .select("roster_seq", "class_id", "student_id", "risk",
                    F.coalesce("logins", F.lit(0)).cast("long").alias("logins"),
                    F.coalesce("submissions", F.lit(0)).cast("long").alias("submissions"),
                    F.coalesce("balance", F.lit(0)).cast("long").alias("balance")))


def enrolment_vs_capacity(sections: DataFrame, rosters: DataFrame) -> DataFrame:
    """Per class: roster entries, distinct students (ids compared exactly)
    and whether the distinct students exceed the section's capacity.
    Classes without any roster entry report zero."""
    counts = rosters.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("roster_entries"),
        F.count_distinct("student_id").alias("students"))
    return (sections.select("class_id", "title", "term", "capacity")
            .join(counts, "class_id", "left")
            .select("class_id", "title", "term", "capacity",
                    F.coalesce("roster_entries", F.lit(0)).cast("long").alias("roster_entries"),
                    F.coalesce("students", F.lit(0)).cast("long").alias("students"),
                    (F.coalesce("students", F.lit(0)) > F.col("capacity")).alias("over_capacity")))


def risk_changes(records: DataFrame) -> DataFrame:
    """Records that moved a student to another risk band, with the band and
    average before and after.

    Each record is judged by its own values and set against the same student's
    record before it, by recorded_at, then record_id. A null band counts as a
    band. Rows loaded twice count once, and a first record changes nothing.
    """
    average = average_expr()
    judged = records.dropDuplicates(["record_id"]).select(
        "record_id", "student_id", "recorded_at", average.alias("average"),
        risk_expr(average, F.col("attendance"), F.col("hours")).alias("risk"))
    before = F.lag(F.struct("risk", "average")).over(Window.partitionBy("student_id").orderBy("recorded_at", "record_id"))
    return (judged.withColumn("before", before)
            .where(F.col("before").isNotNull() & ~F.col("before.risk").eqNullSafe(F.col("risk")))
            .select("record_id", "student_id", "recorded_at", F.col("before.risk").alias("previous_risk"), "risk",
                    F.col("before.average").alias("previous_average"), "average"))


MEASURES = ("assignment", "test", "attendance", "hours")


def record_faults(records: DataFrame, least: int = 0, most: int = 100) -> DataFrame:
    """One row per measure that is missing or outside ``least`` to ``most``:
    (record_id, student_id, measure, value, fault)."""
    faults = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"),
                       F.when(F.col(m).isNull(), "missing").when(~F.col(m).between(least, most), "out of range").alias("fault"))
              for m in MEASURES]
    return records.select("record_id", "student_id", F.inline(F.array(*faults))).where(F.col("fault").isNotNull())


def write_checked_records(records: DataFrame, folder: str, least: int = 0, most: int = 100) -> DataFrame:
    """Sort whole records into two tables, ``folder/status=accepted`` and
    ``folder/status=quarantine``, in one pass, and read both with their ``status``.

    A record is accepted if every measure lies from ``least`` to ``most``. Rows
    loaded twice are written once. Both tables are replaced together.
    """
    sound = F.lit(True)
    for m in MEASURES:
        sound = sound & F.coalesce(F.col(m).between(least, most), F.lit(False))
    status = F.when(sound, "accepted").otherwise("quarantine")
    checked = records.distinct().withColumn("status", status)
    checked.write.mode("overwrite").partitionBy("status").parquet(folder)
    return records.sparkSession.read.schema(checked.schema).parquet(folder)
