"""Table sources: Parquet tables in a data folder, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "activity_log", "student_records", "class_rosters", "class_sections",
    "assessment_scores", "survey_responses", "messages", "candidate_examples",
    "attribute_domains",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir.rstrip("/"), f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Reading is lazy: later projections and filters are pushed into the
    Parquet scan, so callers select only the columns they use.
    """
    return spark.read.parquet(table_path(data_dir, name))
