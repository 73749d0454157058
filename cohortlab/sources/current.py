"""The current-records table: one row per student, kept in versions.

Each merge that changes something writes ``version=N`` beside the earlier
versions. Readers take the newest complete one, so a merge that fails half-way
changes nothing, and readers are never disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.scorecard import latest_student_records


def newest_version(spark: SparkSession, table: str) -> int:
    """The number of the newest complete version; 0 if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(path, "version=*/_SUCCESS")) or []
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in done), default=0)


def read_current_records(spark: SparkSession, table: str) -> DataFrame:
    """The current record of every student."""
    return spark.read.parquet(f"{table}/version={newest_version(spark, table)}")


def merge_current_records(records: DataFrame, table: str) -> int:
    """Upsert ``records`` by student: the latest record replaces earlier ones.

    Returns the version that holds the result. Records that change nothing
    write no new version.
    """
    spark = records.sparkSession
    version = newest_version(spark, table)
    merged = latest_student_records(records)
    if version:
        held = read_current_records(spark, table)
        merged = latest_student_records(held.unionByName(merged))
        if merged.exceptAll(held).isEmpty():
            return version
    merged.write.mode("overwrite").parquet(f"{table}/version={version + 1}")
    return version + 1
