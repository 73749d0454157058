"""Turn the table ``documents`` into training sequences.

The stages drop toxic documents, leave one document of each group of near
duplicates, drop documents that quote the benchmark, blank out credentials and
pack what is left. Every stage reads the table that the one before it wrote.

Stages judge rows, not ids: rows that repeat an id or have none are judged by
their own text. Null and empty texts are neither toxic, nor copies, nor quotes,
and stay. An empty table gives an empty one, and other columns, whatever their
names, stay as they are until packing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from cohortlab.llm.queries import tokenizer_file
from cohortlab.session import scratch_path
from cohortlab.sources.tables import load_table


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``rejected`` lists. It is given every row's
    text under a ``doc_id`` of its own: the row's place in the table."""
    row = "_row"
    while row in docs.columns:
        row = "_" + row
    rows = docs.withColumn(row, F.monotonically_increasing_id())
    dropped = rejected(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row)).distinct()
    return rows.join(dropped, row, "left_anti").drop(row).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents with a toxicity score under one half."""
    model = toxicity.train(docs, load_table(spark, sf_dir, "labels"))
    return _without(docs, lambda texts: toxicity.score_toxicity(texts, model).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group."""
    return _without(docs, lambda texts: near_duplicates.near_duplicates(texts).where("not kept"))


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that quote no benchmark item."""
    benchmark = load_table(spark, sf_dir, "benchmark")
    return _without(docs, lambda texts: decontamination.benchmark_matches(texts, benchmark))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with their credentials blanked out."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written and read again."""
    docs = load_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
