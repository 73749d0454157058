"""Inputs that are split, replaced, repeated or empty. All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import activity as A
from cohortlab.operators import bayes as N
from cohortlab.operators import features as FE
from cohortlab.operators import scorecard as P
from cohortlab.operators import tree as T
from cohortlab.plans import activity, streams
from cohortlab.sources.current import merge_current_records, read_current_records

LOG = """S101 | Asha | LOGIN | 2025-03-10 | 09:15
S101 | Asha | LOGOUT | 2025-03-10 | 11:30
bad line
S102 | Ravi | LOGIN | 2025-03-10 | 10:00
"""


def test_streams_read_a_table_of_part_files(spark, tiny_dir, scratch_dir):
    spark.read.parquet(os.path.join(tiny_dir, "activity_log.parquet")).repartition(5).write.parquet(
        os.path.join(scratch_dir, "activity_log.parquet"))
    found = streams.streaming_daily_activity_stats(spark, scratch_dir)
    expected = activity.daily_activity_stats(spark, tiny_dir)
    key = ["date", "activity", "count"]
    assert found.select(key).exceptAll(expected.select(key)).isEmpty() and found.count() == expected.count()


def test_text_logs_give_the_report_in_order(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.log"), "w") as file:
        file.write(LOG)
    out = os.path.join(scratch_dir, "out")
    rejected = activity.run_text_log_report(spark, os.path.join(scratch_dir, "a.log"), out)
    assert rejected.count() == 1
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    written = open(os.path.join(out, parts[0])).read().splitlines()
    lines = activity.activity_report_from_lines(
        spark, activity.read_log_lines(spark, os.path.join(scratch_dir, "a.log"))).orderBy("report_line")
    assert written == [r["text"] for r in lines.collect()] and len(written) > 5


def test_sessions_pair_a_login_with_the_next_logout(spark):
    rows = [(1, "S1", "LOGIN", "08:00"), (2, "S1", "LOGIN", "09:00"), (3, "S1", "LOGOUT", "10:15"),
            (4, "S1", "LOGOUT", "10:15"), (5, "S1", "LOGIN", "99:99"), (6, "S1", "LOGIN", "23:00"),
            (7, "S2", "LOGOUT", "01:00")]
    events = spark.createDataFrame([(*r, "2025-03-10") for r in rows] + [(9, "S3", "LOGIN", "08:00", "2025-13-45")],
                                   "seq long, student_id string, activity string, time string, date string")
    assert [tuple(r) for r in A.session_lengths(events).collect()] == [("S1", "2025-03-10", "09:00", "10:15", 75)]


def test_current_records_are_merged_once(spark, scratch_dir):
    schema = ("record_id long, student_id string, name string, assignment long, test long, attendance long, "
              "hours long, recorded_at timestamp")
    first = spark.createDataFrame([(1, "S1", "A", 50, 60, 70, 5, None), (2, "S2", "B", 1, 2, 3, 4, None)],
                                  schema).withColumn("recorded_at", F.timestamp_seconds("record_id"))
    table = os.path.join(scratch_dir, "current")
    assert merge_current_records(first, table) == 1
    assert merge_current_records(first, table) == 1
    later = first.where("record_id = 1").withColumn("record_id", F.lit(9).cast("long")).withColumn(
        "test", F.lit(None).cast("long")).withColumn("recorded_at", F.timestamp_seconds(F.lit(9)))
    assert merge_current_records(later, table) == 2
    found = {r["student_id"]: (r["record_id"], r["test"]) for r in read_current_records(spark, table).collect()}
    assert found == {"S1": (9, None), "S2": (2, 2)}


def fit_words(spark, path):
    messages = spark.read.parquet(path)
    model = N.nb_fit(messages, FE.vocabulary_terms(FE.tokenize(messages)))
    return model.docs, model.tokens, messages, model


def test_naive_bayes_follows_a_replaced_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "messages")
    schema = "msg_id long, text string, label string"
    for copies in (2, 5):
        rows = [(k, "win money now" if k % 2 else "see you", "ab"[k % 2]) for k in range(2 * copies)]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)
        docs, tokens, _, _ = fit_words(spark, path)
        assert (docs, tokens) == ([copies, copies], [2 * copies, 3 * copies])


def test_a_hundred_classes_are_scored(spark):
    rows = [(k, f"word{k} common", f"c{k:03}") for k in range(100)]
    messages = spark.createDataFrame(rows, "msg_id long, text string, label string")
    model = N.nb_fit(messages, FE.vocabulary_terms(FE.tokenize(messages)))
    found = {r["msg_id"]: r["prediction"] for r in N.nb_predict(messages, model).collect()}
    assert found == {k: f"c{k:03}" for k in range(100)}


def test_many_categories_with_one_prefix_are_encoded(spark):
    frame = spark.range(50_000).select(F.format_string("user-%06d", "id").alias("name"), "id")
    coded = FE.label_encode(frame, FE.category_dictionary(frame, ["name"]), ["name"], keep=["id"])
    assert coded.where("id = name").count() == 50_000


@pytest.mark.parametrize("schema", ["msg_id long, text string, label string"])
def test_nothing_to_learn_from_gives_no_rows(spark, schema):
    messages = spark.createDataFrame([], schema)
    model = N.nb_fit(messages, FE.vocabulary_terms(FE.tokenize(messages)))
    assert N.nb_predict(messages, model).count() == N.nb_predict_proba(messages, model).count() == 0
    assert N.nb_parameters(model).count() == 0
    coded = spark.createDataFrame([], "id long, a long, y string")
    fitted = T.tree_fit(coded, ["a"], "y")
    assert T.tree_predict(coded, fitted, ["id"]).count() == 0 and T.tree_nodes(spark, fitted).count() == 0
    assert T.split_gains(T.histogram(coded, ["a"], "y"), ["a"], []).count() == 0
    card = spark.createDataFrame([], "roster_seq long, class_id string, name string, average double")
    assert [tuple(r) for r in P.class_average(card).collect()] == [(None, None, 0)]
    assert [tuple(r) for r in P.top_performer(card).collect()] == [(None, "", None, None)]
