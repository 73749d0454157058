"""Activity-log analytics: validate, parse and summarise portal log lines.

Input is a line table ``(seq, log_file, line_no, line)`` (see
:mod:`cohortlab.sources.logs`). Parsing is a narrow projection; every
per-student figure comes from one fused aggregate (:func:`student_activity`),
so the directory, the summary and the login balance share a single shuffle.
Aggregates use partial (map-side) aggregation, which keeps a student who
writes a large share of all lines from overloading one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.sequence import range_bucket, sequence_numbers
from cohortlab.functions.text import (
    is_log_line, log_rewrite, rewrite_fields, rewrite_is_valid, strip_ws)
from cohortlab.session import ensure_checkpoint_dir

EVENT_COLUMNS = ("student_id", "name", "activity", "date", "time")


def _rewritten(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One regex pass per line: ``__r`` is the rewrite, ``__ok`` its validity.

    The rewrite is computed in its own projection and referenced twice
    afterwards; Spark keeps such a non-cheap column instead of inlining it,
    so the regex runs once per line.
    """
    step = lines.select(*keep, "line", log_rewrite(F.col("line")).alias("__r"))
    return step.select(*keep, "line", "__r",
                       rewrite_is_valid(F.col("__r"), F.col("line")).alias("__ok"))


def _keep_rows(df: DataFrame, cond: Column, fields: list[Column]) -> DataFrame:
    """Rows where ``cond`` holds, as a generator over a 0- or 1-element array.

    A plain filter would be pushed below the projection and re-evaluate the
    regex; a generator keeps the computed columns as they are, and the
    ``fields`` are only built for the rows kept.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*fields)))))


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``valid``, the five fields when valid and, when not,
    ``text``: the stripped line the quarantine message quotes."""
    base = _rewritten(lines, ["seq", "log_file", "line_no"])
    parts = rewrite_fields(F.col("__r"))
    cols = [F.when(F.col("__ok"), parts.getItem(i + 1)).alias(c)
            for i, c in enumerate(EVENT_COLUMNS)]
    text = F.when(~F.col("__ok"), strip_ws(F.col("line")))
    return base.select("seq", "log_file", "line_no", text.alias("text"),
                       F.col("__ok").alias("valid"), *cols)


def parse_activity_log(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as events: (seq, student_id, name, activity, date, time).

    Date and time stay strings: only their shape is checked, so 2025-13-45
    and 99:99 are kept as written. ``keep`` carries extra line columns along.
    """
    base = _rewritten(lines, ["seq", *keep]).select(
        "seq", *keep, "__ok", rewrite_fields(F.col("__r")).alias("__p"))
    fields = [F.col("seq")] + [F.col("__p").getItem(i + 1).alias(c)
                               for i, c in enumerate(EVENT_COLUMNS)]
    return _keep_rows(base, F.col("__ok"), fields + [F.col(c) for c in keep])


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows: (seq, log_file, line_no, message) for every bad line."""
    base = _rewritten(lines, ["seq", "log_file", "line_no"])
    message = F.concat(F.lit("Incorrect format: "), strip_ws(F.col("line")))
    return _keep_rows(base, ~F.col("__ok"), [F.col("seq"), F.col("log_file"),
                                             F.col("line_no"), message.alias("message")])


def log_validation_summary(lines: DataFrame) -> DataFrame:
    """Per log file: lines read, accepted and rejected."""
    counts = lines.groupBy("log_file").agg(F.count(F.lit(1)).alias("lines"),
                                           F.count_if(is_log_line(F.col("line"))).alias("valid"))
    return counts.select("log_file", "lines", "valid",
                         (F.col("lines") - F.col("valid")).alias("rejected"))


def _first(name: Column | str, seq: Column | str = "seq") -> Column:
    """Value on the row with the smallest seq (seq values are unique)."""
    return F.min_by(name, seq)


def _name_pairs(events: DataFrame) -> DataFrame:
    """Counts per (student, name): hash aggregation with fixed-width buffers.

    Keeping the name as a grouping key instead of an aggregation buffer lets
    Spark use hash aggregation (string buffers force a sort-based one that
    sorts every map task's share of the log); the result has one row per
    name a student used, so choosing the first name afterwards is cheap.
    """
    act = F.col("activity")
    session = act.isin("LOGIN", "LOGOUT")
    return events.groupBy("student_id", "name").agg(
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(act == "LOGIN").alias("logins"),
        F.count_if(act == "LOGOUT").alias("logouts"),
        F.count_if(act == "SUBMIT_ASSIGNMENT").alias("submissions"),
        F.min(F.when(session, F.col("seq"))).alias("first_session_seq"))


def _per_student(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("student_id").agg(
        _first("name", "first_seq").alias("name"),
        F.min("first_seq").alias("first_seq"),
        F.sum("logins").alias("logins"),
        F.sum("logouts").alias("logouts"),
        F.sum("submissions").alias("submissions"),
        F.min("first_session_seq").alias("first_session_seq"))


def student_activity(events: DataFrame) -> DataFrame:
    """One fused per-student aggregate behind the directory, summary and balance.

    Columns: student_id, name (from the first line), first_seq, logins,
    logouts, submissions, first_session_seq (first LOGIN or LOGOUT line).
    """
    return _per_student(_name_pairs(events))


def student_activity_running(events: DataFrame) -> DataFrame:
    """The same columns as :func:`student_activity` from a single aggregation,
    for streaming, where one stateful operator per query keeps the state
    store exact across micro-batches."""
    act = F.col("activity")
    session = act.isin("LOGIN", "LOGOUT")
    return events.groupBy("student_id").agg(
        _first("name").alias("name"),
        F.min("seq").alias("first_seq"),
        F.count_if(act == "LOGIN").alias("logins"),
        F.count_if(act == "LOGOUT").alias("logouts"),
        F.count_if(act == "SUBMIT_ASSIGNMENT").alias("submissions"),
        F.min(F.when(session, F.col("seq"))).alias("first_session_seq"))


def activity_rollups(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The per-student aggregate and the per-(date, activity) counts from one
    scan: a grouping-sets aggregation, split by grouping id afterwards."""
    act = F.col("activity")
    session = act.isin("LOGIN", "LOGOUT")
    both = events.groupingSets([["student_id", "name"], ["date", "activity"]],
                               "student_id", "name", "date", "activity").agg(
        F.grouping_id().alias("__g"),
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("count"),
        F.count_if(act == "LOGIN").alias("logins"),
        F.count_if(act == "LOGOUT").alias("logouts"),
        F.count_if(act == "SUBMIT_ASSIGNMENT").alias("submissions"),
        F.min(F.when(session, F.col("seq"))).alias("first_session_seq"))
    # grouping_id has a bit set for every grouping column left out of the set:
    # (student_id, name, date, activity) -> 0b0011 and 0b1100.
    students = _per_student(both.where(F.col("__g") == 3))
    daily = both.where(F.col("__g") == 12).select("date", "activity", "count", "first_seq")
    return students, daily


def student_directory(events: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """One row per student id with the name of its first valid line."""
    stats = stats if stats is not None else student_activity(events)
    return stats.select("student_id", "name", "first_seq")


def activity_summary(events: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Logins and submissions per student, zeros included."""
    stats = stats if stats is not None else student_activity(events)
    return stats.select("student_id", "name", "logins", "submissions", "first_seq")


def login_balance(events: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Net LOGIN minus LOGOUT lines per student; no session pairing."""
    stats = stats if stats is not None else student_activity(events)
    return (stats.where(F.col("first_session_seq").isNotNull())
            .select("student_id",
                    (F.col("logins") - F.col("logouts")).alias("balance"),
                    F.col("first_session_seq").alias("first_seq")))


def alert_message(student_id: Column, extra: Column) -> Column:
    return F.concat(student_id, F.lit(" has "), extra.cast("string"), F.lit(" extra LOGIN(s)"))


def abnormal_logins(balance: DataFrame) -> DataFrame:
    """Students whose balance is above zero, with the alert text."""
    return (balance.where(F.col("balance") > 0)
            .select("student_id", F.col("balance").alias("extra_logins"), "first_seq",
                    alert_message(F.col("student_id"), F.col("balance")).alias("message")))


def daily_activity_stats(events: DataFrame) -> DataFrame:
    """Count per (date, activity) as written, with the first line of each pair."""
    return (events.groupBy("date", "activity")
            .agg(F.count(F.lit(1)).alias("count"), F.min("seq").alias("first_seq")))


def activity_history(events: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Each student's events in input order, numbered from one.

    Numbering is split into ranges of ``block`` sequence numbers, so the most
    active student is spread over many tasks instead of one. The events are
    written out first, as they are read twice and costly to parse.
    """
    ensure_checkpoint_dir(events.sparkSession)
    events = events.select("student_id", "seq", "activity", "date", "time").checkpoint()
    numbered = sequence_numbers(events, ["seq"], range_bucket("seq", block),
                                partition_by=["student_id"], name="pos")
    return numbered.select("student_id", F.col("pos").cast("long"), "seq",
                           "activity", "date", "time")


def student_name_variants(events: DataFrame) -> DataFrame:
    """(student, name) pairs for students whose lines carry several names.

    One hash aggregate per (student, name); the name count and the first name
    per student come from a window over those pairs, which holds only one
    student's distinct names at a time.
    """
    pairs = _name_pairs(events)
    per_student = Window.partitionBy("student_id")
    return (pairs.select("student_id", "name", "lines", "first_seq",
                         F.count(F.lit(1)).over(per_student).alias("__names"),
                         F.min_by("name", "first_seq").over(per_student).alias("__first"))
            .where(F.col("__names") > 1)
            .select("student_id", "name", "lines", "first_seq",
                    (F.col("name") == F.col("__first")).alias("is_directory_name")))


def late_log_lines(lines: DataFrame, min_delay_minutes: float = 60.0) -> DataFrame:
    """Valid lines that arrived more than ``min_delay_minutes`` after the
    date and time they carry (taken as UTC). Lines whose date or time is not
    a real one (2025-13-45, 99:99) have no carried time and are not listed.

    ``lines`` must carry ``received_at``; it rides along through the parse,
    so no join back to the raw log is needed.
    """
    ev = parse_activity_log(lines, keep=("received_at",))
    # The zone is part of the parsed text, so the session time zone plays no part.
    carried = F.try_to_timestamp(F.concat(F.col("date"), F.lit("T"), F.col("time"), F.lit("Z")),
                                 F.lit("yyyy-MM-dd'T'HH:mmX"))
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("carried_at"))) / 6e7
    return (ev.select("seq", "student_id", "activity", carried.alias("carried_at"),
                      "received_at")
            .select("*", delay.alias("delay_minutes"))
            .where(F.col("delay_minutes") > min_delay_minutes))


def resent_log_lines(events: DataFrame) -> DataFrame:
    """Valid lines that repeat an earlier valid line's five fields under a
    new sequence number: (seq, first_seq, student_id, activity, date, time).

    The first copy of each event comes from a hash aggregate on the five
    fields (partial aggregation absorbs any hot key), and only keys seen
    more than once are joined back, so the join side stays small.
    """
    key = list(EVENT_COLUMNS)
    repeated = (events.groupBy(*key)
                .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1).drop("copies"))
    return (events.join(repeated, key, "inner")
            .where(F.col("seq") != F.col("first_seq"))
            .select("seq", "first_seq", "student_id", "activity", "date", "time"))


def approx_daily_active_students(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per date string.

    ``rsd`` is the relative standard deviation of the sketch; at 0.01 an
    estimate stays within a few per cent of the exact count while each date
    keeps a fixed-size sketch instead of a set of ids.
    """
    return (events.groupBy("date")
            .agg(F.approx_count_distinct("student_id", rsd).cast("long").alias("active_students")))


def session_lengths(events: DataFrame) -> DataFrame:
    """(student_id, date, login_time, logout_time, minutes) of sessions that pair up.

    Within a student's day, by time and then sequence, a login pairs when the
    very next event is a logout. Events sent again count once. Dates and times
    that are not real are left out, and sessions never cross midnight.
    """
    real = (F.col("date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
            & F.try_to_date("date", "yyyy-MM-dd").isNotNull()
            & F.col("time").rlike("^([01][0-9]|2[0-3]):[0-5][0-9]$"))
    once = (events.where(F.col("activity").isin("LOGIN", "LOGOUT") & real)
            .groupBy("student_id", "date", "time", "activity").agg(F.min("seq").alias("seq")))
    day = Window.partitionBy("student_id", "date").orderBy("time", "seq")
    following = F.lead(F.struct("activity", "time")).over(day)

    def minute(time):
        return F.substring(time, 1, 2).cast("long") * 60 + F.substring(time, 4, 2).cast("long")

    return (once.withColumn("next", following)
            .where("activity = 'LOGIN' and next.activity = 'LOGOUT'")
            .select("student_id", "date", F.col("time").alias("login_time"),
                    F.col("next.time").alias("logout_time"),
                    (minute(F.col("next.time")) - minute(F.col("time"))).alias("minutes")))


def weekly_class_activity(events: DataFrame, rosters: DataFrame) -> DataFrame:
    """Activity of each class per week: (class_id, week_start, enrolled,
    active_students, logins, submissions), for weeks in which a student of the
    class has a line.

    Weeks start on Monday and follow the date that a line carries; dates that
    are not real are left out. A student counts once in every class, however
    often enrolled. Lines are summed per student and week first, so a busy
    student in many classes adds a row per class and week, not per line.
    """
    day = F.when(F.col("date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("date", "yyyy-MM-dd"))
    weekly = (events.select("student_id", "activity", F.trunc(day, "week").alias("week_start"))
              .where(F.col("week_start").isNotNull()).groupBy("student_id", "week_start")
              .agg(F.count_if(F.col("activity") == "LOGIN").alias("logins"),
                   F.count_if(F.col("activity") == "SUBMIT_ASSIGNMENT").alias("submissions")))
    enrolled = rosters.select("class_id", "student_id").distinct()
    sizes = enrolled.groupBy("class_id").agg(F.count(F.lit(1)).alias("enrolled"))
    return (enrolled.join(weekly, "student_id").groupBy("class_id", "week_start")
            .agg(F.count(F.lit(1)).alias("active_students"), F.sum("logins").alias("logins"),
                 F.sum("submissions").alias("submissions"))
            .join(sizes, "class_id")
            .select("class_id", "week_start", "enrolled", "active_students", "logins", "submissions"))


def _real_date(date: Column | str = "date") -> Column:
    """The date that a line carries; null unless it is a day of the calendar in ASCII digits."""
    return F.when(F.col(date).rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date, "yyyy-MM-dd"))


def peak_load(sessions: DataFrame) -> DataFrame:
    """Per date the most students logged in during one minute, and the first such
    minute: (date, sessions, students, peak_students, peak_time).

    ``sessions`` is the result of :func:`session_lengths`. A session fills its
    minutes from login to logout, both included. Where one ends in the minute in
    which the student's next begins, the student counts once. Sessions become
    steps up and down that are summed per minute, so a date has 1,441 rows at most
    before its running total is taken.
    """
    def minute(time):
        return F.substring(time, 1, 2).cast("int") * 60 + F.substring(time, 4, 2).cast("int")

    earlier = Window.partitionBy("student_id", "date").orderBy("login_time", "logout_time").rowsBetween(
        Window.unboundedPreceding, -1)
    filled = sessions.select("student_id", "date", "login_time", "logout_time",
                             F.max("logout_time").over(earlier).alias("before")).select(
        "date", F.col("before").isNull().cast("int").alias("first"), minute(F.col("logout_time")).alias("stop"),
        F.greatest(minute(F.col("login_time")), minute(F.col("before")) + 1).alias("start"))
    present = (F.col("start") <= F.col("stop")).cast("int")
    steps = F.array(
        F.struct(F.col("start").alias("minute"), present.alias("step"), F.lit(1).alias("session"), F.col("first")),
        F.struct((F.col("stop") + 1).alias("minute"), (-present).alias("step"), F.lit(0).alias("session"), F.lit(0).alias("first")))
    minutes = filled.select("date", F.inline(steps)).groupBy("date", "minute").agg(
        *[F.sum(c).alias(c) for c in ("step", "session", "first")])
    so_far = Window.partitionBy("date").orderBy("minute")
    peak = F.max(F.struct("there", (-F.col("minute")).alias("minute")))
    return (minutes.withColumn("there", F.sum("step").over(so_far)).groupBy("date")
            .agg(F.sum("session").alias("sessions"), F.sum("first").alias("students"), peak.alias("peak"))
            .select("date", "sessions", "students", F.col("peak.there").alias("peak_students"),
                    F.format_string("%02d:%02d", F.floor(-F.col("peak.minute") / 60), -F.col("peak.minute") % 60).alias("peak_time")))


def inactivity(events: DataFrame, rosters: DataFrame, today) -> DataFrame:
    """How long each enrolled student has been silent up to the date ``today``:
    (student_id, active_days, last_active, days_silent, longest_gap).

    Days follow the date that a line carries; dates that are not real or lie after
    ``today`` are left out. ``longest_gap`` is the largest number of days from one
    active day to the next, null with fewer than two. Students without lines have
    no active days and null in the rest. Lines are reduced to one row per student
    and day first, so that a busy student costs no more than a quiet one.
    """
    days = (events.select("student_id", _real_date().alias("day")).where(F.col("day") <= F.lit(today))
            .distinct())
    before = F.lag("day").over(Window.partitionBy("student_id").orderBy("day"))
    seen = (days.withColumn("gap", F.date_diff("day", before)).groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("active_days"), F.max("day").alias("last_active"), F.max("gap").alias("longest_gap")))
    return (rosters.select("student_id").distinct().join(seen, "student_id", "left")
            .select("student_id", F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"), "last_active",
                    F.date_diff(F.lit(today), F.col("last_active")).cast("long").alias("days_silent"),
                    F.col("longest_gap").cast("long").alias("longest_gap")))
