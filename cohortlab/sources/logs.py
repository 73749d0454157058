"""Raw activity-log sources.

A log line table has ``seq`` (reading order), ``log_file``, ``line_no`` and
the raw ``line``. It comes either from the ``activity_log`` table, which
already carries ``line_id`` as its order, or from plain text files read with
``spark.read.text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.sequence import sequence_numbers
from cohortlab.functions.text import strip_ws


def log_lines_from_table(activity_log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Adapt the ``activity_log`` table: ``seq = line_id``; ``keep`` adds
    further columns such as ``received_at``."""
    return activity_log.select(
        F.col("line_id").alias("seq"), "log_file", "line_no", "line", *keep)


def read_log_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text log files as (seq, log_file, line_no, line) in file order.

    LF, CR LF and a lone CR each end a line. Folders are read with all files
    below them.

    ``seq`` orders lines by file path, in code-point order, and then by position in the file, so
    it is repeatable and independent of how files are split into tasks.
    Positions within a file come from the byte offset of each split plus the
    row's position inside that split, numbered without a global sort.
    """
    # Spark reports paths with blanks and some signs as %XX, which sort differently.
    file_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    raw = (spark.read.option("recursiveFileLookup", True).text(path)
           .select(F.col("value").alias("line"),
                   file_path.alias("log_file"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("mono")))
    # Within one split rows keep file order and monotonically_increasing_id
    # rises with it; splits of a file are ordered by their start offset. The
    # split start is therefore a bucket that is monotone in file order, and a
    # large file is numbered split by split instead of in one task.
    lines = sequence_numbers(raw, ["mono"], F.col("block_start"),
                             partition_by=["log_file"], name="line_no")
    # One row per file: a small table even for thousands of files.
    file_rank = (raw.select("log_file").distinct()
                 .withColumn("file_no", F.row_number().over(Window.orderBy("log_file"))))
    return (lines.join(file_rank, "log_file")
            .withColumn("seq", F.col("file_no").cast("long") * F.lit(1 << 40)
                        + F.col("line_no"))
            .select("seq", "log_file", F.col("line_no").cast("long"), "line"))


def log_lines_in_order(lines: DataFrame) -> DataFrame:
    """Every line with outer white space stripped; none dropped."""
    return lines.select("seq", "log_file", "line_no", strip_ws(F.col("line")).alias("text"))
