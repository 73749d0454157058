"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir). Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (decontamination, near_duplicates, packing, repeated_passages, secret_scan, sharding, token_counts,
                           toxicity, url_filter, vector_topk)
from cohortlab.session import scratch_path
from cohortlab.sources.tables import load_table

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
SHARDS = 8


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in the training sequences."""
    pieces = packing.pack_documents(load_table(spark, data_dir, "documents"),
                                    tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with shards of nearly equal bytes."""
    placed = sharding.shard_documents(load_table(spark, data_dir, "documents"), scratch_path(spark, "slot-map"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most like every fiftieth one."""
    return vector_topk.top_products(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to block. The model learns from the pages that a rule decides."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    known = url_filter.matching_rule(url_filter.host(F.col("url")), url_filter.path(F.col("url")), URL_RULES)
    labelled = pages.select("url", (known["verdict"] == "block").alias("blocked"))
    return url_filter.judge_urls(pages, URL_RULES, url_filter.fit(labelled)).select(
        "page_id", "host", "path", "rule", "verdict", "blocked_odds")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece lengths of all documents."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    return token_counts.count_tokens(load_table(spark, data_dir, "documents"), pieces)


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels outside the fifth of documents that is held out."""
    return load_table(spark, data_dir, "labels").where(_fold() != 0)


def _fold():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    docs = load_table(spark, data_dir, "documents")
    model = toxicity.train(docs, _training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that quote benchmark items."""
    return decontamination.benchmark_matches(load_table(spark, data_dir, "documents"),
                                             load_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(load_table(spark, data_dir, "documents"), words=4)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents, counted by kind and listed by place."""
    found = secret_scan.find_secrets(load_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))

    def of_kind(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "entropy")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur twice."""
    left = repeated_passages.remove_repeats(load_table(spark, data_dir, "documents"), keep_first=False)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
