"""Skew-safe consecutive numbering of rows.

``row_number()`` over ``Window.partitionBy(key).orderBy(seq)`` sends every
row of a key to one task, and with no key at all the whole table goes to a
single task. When one key holds a large share of the rows (one student writes
a tenth of the log), that task becomes the job.

:func:`sequence_numbers` splits each group into *buckets* that are monotone in
the sort order (a range of sequence numbers, a hash prefix, a string prefix):

1. count rows per (group, bucket)  -- a partial aggregate, one small row per bucket;
2. prefix-sum those counts per group -- a window over the small count table;
3. number rows inside each (group, bucket) and add the bucket's offset.

Step 3 partitions by (group, bucket), so a hot group is spread over as many
tasks as it has buckets, and no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import ensure_checkpoint_dir

DEFAULT_BLOCK = 1 << 16


def range_bucket(col: str | Column, block: int = DEFAULT_BLOCK) -> Column:
    """Bucket of a non-negative long order key: ranges of ``block`` values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(block)).cast("long")


def sorted_ranges(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """``df`` with ``name``: the number of the sorted range that a row lies in.

    Spark samples the bounds, so ranges are even whatever the values have in
    common. The result is checkpointed, as a second sample could differ.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return (df.repartitionByRange(*order_by).withColumn(name, F.spark_partition_id())
            .checkpoint())


def sequence_numbers(df: DataFrame, order_by: Sequence[str], bucket: Column,
                     partition_by: Sequence[str] = (), name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``partition_by``
    when sorted by ``order_by``.

    ``bucket`` must be monotone in the sort order: a row in a smaller bucket
    always sorts first. Ties in ``order_by`` are broken arbitrarily, so pass a
    unique order when the numbering must be repeatable.
    """
    parts = list(partition_by)
    with_bucket = df.withColumn("__bucket", bucket)
    counts = with_bucket.groupBy(*parts, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*parts).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        *parts, "__bucket",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    inner = Window.partitionBy(*parts, "__bucket").orderBy(*order_by)
    return (with_bucket.join(offsets, [*parts, "__bucket"], "inner")
            .withColumn(name, F.row_number().over(inner) + F.col("__offset"))
            .drop("__bucket", "__offset"))
