"""Judge URLs by a rule list and, where no rule fits, by a logistic regression
on hashed character n-grams of host and path.

Scoring uses column expressions alone. The model is a short array of weights,
fitted on the driver to a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
SIZES = (3, 4)
TRAINING_ROWS = 3000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, in lower case; '' if none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; '' if none."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule of ``(rule, verdict)`` pairs as a struct, or null.

    A rule is a host and the beginning of a path, like ``example.org/en/``.
    It fits the host and all its subdomains.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[0]), r[0]))
    fits = []
    for rule, verdict in ordered:
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def ngram_buckets(host: Column, path: Column) -> Column:
    """Distinct hashed n-grams of the host and of the path, each with its ends marked."""
    def grams(text: Column, size: int, salt: int) -> Column:
        marked = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.pmod(
            F.hash(F.substring(marked, i, F.lit(size)), F.lit(salt)), F.lit(BUCKETS)))

    return F.array_distinct(F.concat(*[grams(text, size, salt) for salt, text in enumerate((host, path))
                                       for size in SIZES]))


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS, rounds: int = 300) -> tuple[float, list[float]]:
    """(bias, weights) from a table with ``url`` and ``blocked`` (true or false).

    At most ``rows`` URLs of each label are used, those with the smallest
    hashes. Without any, or with one label alone, the bias decides.
    """
    known = labelled.where("blocked is not null").select("url", "blocked").distinct()
    sample = known.where("blocked").orderBy(F.xxhash64("url"), "url").limit(rows).union(
        known.where("not blocked").orderBy(F.xxhash64("url"), "url").limit(rows))
    found = sample.select("blocked", ngram_buckets(host(F.col("url")), path(F.col("url"))).alias("at")).collect()
    labels = np.array([r["blocked"] for r in found], float)
    if len(set(labels.tolist())) < 2:
        return (5.0 if len(labels) and labels[0] else -5.0), [0.0] * BUCKETS
    owner = np.repeat(np.arange(len(found)), [len(r["at"]) for r in found])
    at = np.concatenate([np.array(r["at"]) for r in found])
    scale = 1 / np.sqrt(np.bincount(owner))
    balance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    bias, weights = 0.0, np.zeros(BUCKETS)
    for _ in range(rounds):
        odds = bias + scale * np.bincount(owner, weights[at], len(found))
        error = (1 / (1 + np.exp(-odds)) - labels) * balance
        weights -= 8.0 * (np.bincount(at, (error * scale)[owner], BUCKETS) + 1e-4 * weights)
        bias -= 2.0 * error.sum()
    return float(bias), weights.tolist()


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]],
               model: tuple[float, list[float]]) -> DataFrame:
    """``pages`` with host, path, rule (null if none fits), blocked_odds (log
    odds of the model) and verdict (allow or block), which replace columns of
    those names. Null URLs and those without ``://`` have an empty host and path.
    """
    bias, weights = model
    grams = ngram_buckets(F.col("host"), F.col("path"))
    odds = F.aggregate(grams, F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n")),
                       lambda acc, at: F.struct((acc["sum"] + F.get(F.lit(weights), at)).alias("sum"),
                                                (acc["n"] + 1).alias("n")),
                       lambda acc: bias + acc["sum"] / F.sqrt(acc["n"]))
    return (pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("blocked_odds", odds)
            .withColumn("verdict", F.coalesce(F.col("rule.verdict"), F.when(
                F.col("blocked_odds") >= 0, "block").otherwise("allow")))
            .withColumn("rule", F.col("rule.rule")))
