"""Feature preparation: category codes, labels, tokens, vocabulary and splits.

Orderings that would otherwise need a global sort (alphabetical codes and
term indexes, the hash order of a holdout split) are computed from buckets
that are monotone in the order -- sorted ranges of the values or a prefix of
their digests -- so no step moves a whole column into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.bounded import collect_bounded
from cohortlab.functions.sequence import sequence_numbers, sorted_ranges
from cohortlab.functions.text import tokens as token_array

def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, code): codes 0..k-1 per column in code-point order.

    Values are compared exactly as stored; nulls get no code.
    """
    long = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("kv"))
        .select("kv.column", "kv.value").where(F.col("value").isNotNull()).distinct())
    ranked = sequence_numbers(sorted_ranges(long, ["column", "value"], "__range"), ["value"],
                              F.col("__range"), partition_by=["column"], name="rank")
    return ranked.select("column", "value", (F.col("rank") - 1).cast("long").alias("code"))


def label_encode(df: DataFrame, dictionary: DataFrame, cols: Sequence[str],
                 keep: Sequence[str] = ()) -> DataFrame:
    """Replace each category by its code; nulls and unknown values give null.

    The dictionary is joined once per column, which suits one of any size:
    Spark broadcasts a small one by itself.
    """
    out = df
    for c in cols:
        d = dictionary.where(F.col("column") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__code_{c}"))
        out = out.join(d, F.col(c).cast("string") == F.col(f"__v_{c}"), "left").drop(f"__v_{c}")
    return out.select(*keep, *[F.col(f"__code_{c}").alias(c) for c in cols])


def select_features(df: DataFrame, features: Sequence[str], target: str | None = None,
                    keep: Sequence[str] = (), as_vector: bool = False) -> DataFrame:
    """Ordered feature projection (and the target), the shape a model expects.

    With ``as_vector`` the features become one dense ``features`` vector for
    MLlib estimators, built with ``array_to_vector`` (no Python UDF).
    """
    from pyspark.ml.functions import array_to_vector

    cols = [F.col(c) for c in features]
    tail = [F.col(target)] if target else []
    if as_vector:
        vec = array_to_vector(F.array(*[c.cast("double") for c in cols])).alias("features")
        return df.select(*keep, vec, *tail)
    return df.select(*keep, *cols, *tail)


def binarize_label(df: DataFrame, col: str, positive: str, out: str = "y") -> DataFrame:
    """``out`` = 1 when ``col`` equals ``positive`` exactly, else 0."""
    return df.withColumn(out, F.when(F.col(col) == positive, 1).otherwise(0).cast("long"))


def decode_label(y: Column, names: tuple[str, str]) -> Column:
    """Map 0/1 back to (negative name, positive name)."""
    return F.when(y == 1, F.lit(names[1])).otherwise(F.lit(names[0]))


def tokenize(docs: DataFrame, id_col: str = "msg_id", text_col: str = "text",
             keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: (id, pos from 1, token)."""
    return (docs.select(id_col, *keep, F.posexplode(token_array(F.col(text_col))).alias("p", "token"))
            .select(id_col, (F.col("p") + 1).cast("long").alias("pos"), "token", *keep))


def fit_vocabulary(tokens: DataFrame, id_col: str = "msg_id", term_col: str = "token") -> DataFrame:
    """(term, term_index, docs): every distinct term, indexed alphabetically."""
    per_doc = tokens.select(id_col, F.col(term_col).alias("term")).distinct()
    terms = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    ranked = sequence_numbers(sorted_ranges(terms, ["term"], "__range"), ["term"],
                              F.col("__range"), name="rank")
    return ranked.select("term", (F.col("rank") - 1).cast("long").alias("term_index"), "docs")


def vocabulary_terms(tokens: DataFrame, term_col: str = "token") -> DataFrame:
    """The distinct terms alone, for fitting where no index is needed."""
    return tokens.select(F.col(term_col).alias("term")).distinct()


def count_vectorize(tokens: DataFrame, vocab: DataFrame, id_col: str = "msg_id",
                    term_col: str = "token") -> DataFrame:
    """(id, term, n) for vocabulary terms present in each document."""
    counts = tokens.groupBy(id_col, F.col(term_col).alias("term")).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(vocab.select("term"), "term", "left_semi").select(id_col, "term", "n")


def _digest(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def train_test_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42,
                     prefix_chars: int = 4) -> DataFrame:
    """Adds ``is_test``: the ceil(test_size * n) rows with the smallest
    md5('<seed>:<key>') digest (ties by key) form the test set.

    A histogram of digest prefixes (at most 16**prefix_chars rows) locates
    the bucket that holds the cut-off; only that bucket is sorted. The
    result depends on the data alone, not on partitioning or row order.
    """
    digest = _digest(key, seed)
    with_d = df.withColumn("__digest", digest).withColumn(
        "__prefix", F.substring("__digest", 1, prefix_chars))
    hist = collect_bounded(with_d.groupBy("__prefix").count(), 16 ** prefix_chars,
                           "digest histogram")
    n = sum(r["count"] for r in hist)
    k = math.ceil(test_size * n - 1e-9) if n else 0
    if k <= 0:
        return with_d.withColumn("is_test", F.lit(False)).drop("__digest", "__prefix")
    if k >= n:
        return with_d.withColumn("is_test", F.lit(True)).drop("__digest", "__prefix")
    before, boundary, remaining = 0, None, 0
    for row in sorted(hist, key=lambda r: r["__prefix"]):
        if before + row["count"] >= k:
            boundary, remaining = row["__prefix"], k - before
            break
        before += row["count"]
    cut = (with_d.where(F.col("__prefix") == boundary)
           .orderBy("__digest", key).limit(remaining)
           .agg(F.max(F.struct("__digest", key)).alias("c")).collect()[0]["c"])
    d, kcol = F.col("__digest"), F.col(key)
    is_test = (d < F.lit(cut[0])) | ((d == F.lit(cut[0])) & (kcol <= F.lit(cut[1])))
    return with_d.withColumn("is_test", is_test).drop("__digest", "__prefix")
