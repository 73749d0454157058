"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from cohortlab.operators import activity as A
from cohortlab.operators import features as FE
from cohortlab.operators import scorecard as P
from cohortlab.plans import activity as PA
from cohortlab.plans import scorecards as PS
from cohortlab.plans import text_models as PT


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_activity_operators(spark, sf_dir):
    lines = PA.log_lines(spark, sf_dir)
    shuffled = lines.repartition(11)
    for op in (A.activity_summary, A.daily_activity_stats, A.activity_history,
               A.student_name_variants):
        assert rows(op(A.parse_activity_log(lines))) == rows(op(A.parse_activity_log(shuffled)))
    assert rows(A.rejected_log_lines(lines)) == rows(A.rejected_log_lines(shuffled))


def test_scorecard_operators(spark, sf_dir):
    recs, rost = PS.records(spark, sf_dir), PS.rosters(spark, sf_dir)
    a = P.scorecard(P.roster_lookup(rost, P.latest_student_records(recs)))
    b = P.scorecard(P.roster_lookup(rost.repartition(7), P.latest_student_records(recs.repartition(5))))
    assert rows(a) == rows(b)
    assert rows(P.top_performer(a)) == rows(P.top_performer(b))


def test_vocabulary_and_dictionary(spark, sf_dir):
    msgs = PT.messages(spark, sf_dir)
    assert rows(FE.fit_vocabulary(FE.tokenize(msgs))) == \
        rows(FE.fit_vocabulary(FE.tokenize(msgs.repartition(9))))
    survey = spark.read.parquet(f"{sf_dir}/survey_responses.parquet")
    cols = ["age_band", "income_band", "enrolled", "credit", "bought"]
    assert rows(FE.category_dictionary(survey, cols)) == \
        rows(FE.category_dictionary(survey.repartition(6), cols))
