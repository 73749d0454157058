"""Which portal activity goes with a high academic risk?"""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlab.operators import activity as A
from cohortlab.operators import scorecard as P
from cohortlab.operators import tree as T
from cohortlab.plans.activity import events
from cohortlab.plans.scorecards import records

ACTIVITY_FEATURES = ["logins", "submissions", "balance"]
CLASSES = ["Other", "High Risk"]  # ties go to the first


def students(spark, data_dir):
    """(student_id, class, logins, submissions, balance) of students with a risk band."""
    judged = P.risk_level(P.latest_student_records(records(spark, data_dir))).where("risk is not null")
    seen = A.student_activity(events(spark, data_dir)).withColumn("balance", F.col("logins") - F.col("logouts"))
    return judged.join(seen, "student_id", "left").select(
        "student_id", F.when(F.col("risk") == "High Risk", "High Risk").otherwise("Other").alias("class"),
        *[F.coalesce(f, F.lit(0)).cast("long").alias(f) for f in ACTIVITY_FEATURES])


def activity_risk_tree(spark, data_dir):
    """The nodes of a tree that tells students at high risk by what they do on the portal."""
    model = T.tree_fit(students(spark, data_dir), ACTIVITY_FEATURES, "class", max_depth=3, classes=CLASSES)
    return T.tree_nodes(spark, model).select(
        "path", "depth", F.get("counts", F.lit(1)).alias("n_high"), F.get("counts", F.lit(0)).alias("n_other"),
        "entropy", "feature", "threshold", "gain", "prediction")
