"""Find credentials in texts, with column expressions alone.

Three patterns name well-known forms. Besides them, long strings of letters
and digits are candidates: a window slides over each, the counts of the
characters in it are updated by the one that enters and the one that leaves,
and the candidate is reported when the entropy of some window reaches the
limit of its character class. Known harmless forms are let through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
#: kind: (pattern, group whose length counts, least length)
KINDS = {
    "assign": (ASSIGNED, 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}

WINDOW = 20
_SIGN = r"[A-Za-z0-9+/_=-]"
CANDIDATE = rf"(?<!{_SIGN}){_SIGN}{{{WINDOW},}}+"
#: character class: (pattern of the whole candidate, least bits per character of some window)
CLASSES = {
    "hex": (r"^[0-9a-fA-F]+$", 3.0),
    "lower": (r"^(?=.*[0-9])[0-9a-z]+$", 3.6),
    "mixed": (r"(?s)^(?=.*[0-9]).*[A-Za-z]", 3.8),
    "letters": (r"^(?=.*[a-z])(?=.*[A-Z])[A-Za-z]+$", 4.0),
}
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^[0-9_=+/-]+$",                                         # numbers, dates, rulers
    r"(?i)^(?=.{0,100}$).*(example|sample|placeholder|xxxx)",  # which a long random string may hold by chance
)

_SPAN = "struct<start:int,place:int,stop:int,kind:string,found:string>"


def _spans(text: Column, pattern: str, kind: str, place: int, group: int, least: int) -> Column:
    """All matches in order as spans in code points, without those whose
    ``group`` is shorter than ``least``."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    none = F.array().cast(f"array<{_SPAN}>")

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["0"])
        stop = start + F.coalesce(F.length(match["1"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), stop.alias("stop"),
                        F.lit(kind).alias("kind"), match["2"].alias("found"))
        kept = F.coalesce(F.length(match["2"]) >= least, F.lit(False))
        return F.struct(stop.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    matches = F.arrays_zip(between.alias("0"), found.alias("1"), value.alias("2"))
    all_spans = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add,
                            lambda state: state["spans"])
    return F.when(text.rlike(pattern), all_spans).otherwise(none)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy (bits per character) of any ``window``
    neighbouring characters; 0 for shorter strings."""
    weight = F.lit([n * math.log2(n) if n else 0.0 for n in range(window + 1)])

    def change(rest: Column, sign: Column) -> Column:
        n = F.length(rest) - F.length(F.replace(rest, sign, F.lit("")))
        return F.get(weight, n + 1) - F.get(weight, n)

    # The state holds the last characters, so a step costs the same in a string of any length.
    def slide(state: Column, sign: Column) -> Column:
        full = F.length(state["last"]) == window
        rest = F.when(full, F.substring(state["last"], 2, window - 1)).otherwise(state["last"])
        left = F.when(full, change(rest, F.left(state["last"], F.lit(1)))).otherwise(0.0)
        total = state["sum"] - left + change(rest, sign)
        return F.struct(F.concat(rest, sign).alias("last"), total.alias("sum"),
                        F.when(F.length(rest) == window - 1, F.least(state["least"], total))
                        .otherwise(state["least"]).alias("least"))

    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("sum"), F.lit(window * math.log2(window)).alias("least"))
    return F.aggregate(F.split(value, ""), start, slide, lambda state: math.log2(window) - state["least"] / window)


def _is_random(value: Column) -> Column:
    entropy = window_entropy(value)
    dense = F.lit(False)
    for pattern, least in reversed(CLASSES.values()):
        dense = F.when(value.rlike(pattern), entropy >= least).otherwise(dense)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return ~allowed & dense


def find_secrets(docs: DataFrame, into: str = "secrets") -> DataFrame:
    """``docs`` with a column ``into``: the spans found in ``text``.

    A span has start and stop (code points, stop exclusive), kind, place (the
    kind's rank among equal starts) and found (the secret itself), in order of
    start, then place. High-entropy strings have the kind ``entropy`` and are
    left out where another span covers them. Null and empty texts have none.
    An existing column of that name is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    named = F.concat(*[_spans(text, pattern, kind, place, group, least)
                       for place, (kind, (pattern, group, least)) in enumerate(KINDS.items())])
    random = F.filter(_spans(text, CANDIDATE, "entropy", len(KINDS), 0, WINDOW),
                      lambda s: _is_random(s["found"]))
    return (docs.withColumn(into, F.struct(named.alias("named"), random.alias("random")))
            .withColumn(into, F.array_sort(F.concat(f"{into}.named", F.filter(
                f"{into}.random", lambda r: ~F.exists(
                    f"{into}.named", lambda s: (s["start"] < r["stop"]) & (r["start"] < s["stop"])))))))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; texts
    without secrets and all other columns, whatever their names, stay as they are."""
    spans = "_spans"
    while spans in docs.columns:
        spans = "_" + spans

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        piece = F.concat(F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], piece)).otherwise(state["out"]).alias("out"))

    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda s: F.concat(s["out"], F.substring(
                            F.col("text"), s["at"] + 1, F.length("text"))))
    return find_secrets(docs, spans).withColumn(
        "text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text"))).drop(spans)
