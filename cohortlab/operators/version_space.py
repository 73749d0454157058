"""Version-space (candidate elimination) learning as aggregations.

Folding examples one at a time is replaced by a closed form:

* The first positive example is the *anchor*. Every hypothesis that can ever
  be in the version space fixes a set H of attributes to the anchor's values
  and leaves the rest '?'; it is stored as a bit mask over the attributes.
* Each example gets the mask D of attributes where it differs from the
  anchor. H covers the example exactly when H and D are disjoint.
* One scan aggregates the examples to (D, label, first id), whatever their number.
* S fixes the attributes that no positive changes. G holds the smallest sets
  of those that meet every negative's D (minimal hitting sets).

G grows from counterexamples: starting with the hypothesis that fixes nothing,
Spark looks for a negative mask that each current hypothesis misses, and only
these extend it, until none is left. So neither all masks nor all hypotheses
are ever listed, and the work depends on the size of G, not on 2**attributes.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.bounded import collect_bounded
from cohortlab.session import ensure_checkpoint_dir

ANY = "?"
NONE = "Φ"
MAX_ATTRIBUTES = 62  # bits of a mask
MAX_LISTED = 20      # attributes whose every subset members() lists
MAX_MASKS = 1 << 21  # kinds of examples that a trace follows


def complete_examples(examples: DataFrame, attrs: list[str], label: str, id_col: str,
                      positive: str = "Yes") -> DataFrame:
    """Rows with every attribute and the label present; ``is_pos`` added."""
    cond = F.col(label).isNotNull()
    for a in attrs:
        cond = cond & F.col(a).isNotNull()
    return examples.where(cond).select(id_col, *attrs,
                                       (F.col(label) == positive).alias("is_pos"))


@dataclass
class VersionSpace:
    """Fitted version space. Examples are in the order of their ids."""

    spark: SparkSession
    attrs: list[str]
    id_col: str
    n: int
    n_pos: int
    anchor: list[str] | None
    anchor_id: int | None
    first_id: int | None        # the first complete example
    shared: list[bool]          # per attribute: all positives agree with the anchor
    allowed: int                # bits whose anchor value the domains list
    complete: DataFrame         # the complete examples
    masks: DataFrame | None     # mask, is_pos, first (id); None without positives
    first_negative: bool = False  # the first example in order is negative

    @property
    def d(self) -> int:
        return len(self.attrs)

    def hyp_columns(self, h: Column) -> list[Column]:
        return [F.when(F.shiftright(h, b).bitwiseAND(F.lit(1)) == 1, F.lit(self.anchor[b]))
                .otherwise(F.lit(ANY)).alias(a) for b, a in enumerate(self.attrs)]

    def hyp_values(self, h: int) -> list[str]:
        return [self.anchor[b] if h >> b & 1 else ANY for b in range(self.d)]

    def s_values(self) -> list[str]:
        if not self.n_pos:
            return [NONE] * self.d
        return [self.anchor[b] if self.shared[b] else ANY for b in range(self.d)]

    def fixable(self) -> int:
        """Bits of the attributes that a consistent hypothesis may fix."""
        return self.allowed & sum(1 << b for b, same in enumerate(self.shared) if same)

    def last_before(self, ids: set[int]) -> dict[int, int]:
        """For each id the largest id of an example before it, if any.

        An example finds its place among the ids by halving, in one expression."""
        ordered = sorted(ids)

        def place(low: int, high: int) -> Column:
            if low == high:
                return F.lit(low)
            middle = (low + high) // 2
            return F.when(F.col(self.id_col) < ordered[middle], place(low, middle)).otherwise(place(middle + 1, high))

        last = dict(self.complete.groupBy(place(0, len(ordered))).agg(F.max(self.id_col)).collect()) if ids else {}
        found, latest = {}, None
        for k, before in enumerate(ordered):
            latest = last.get(k, latest)
            found[before] = latest
        return found


def fit_version_space(spark: SparkSession, examples: DataFrame, attrs: list[str], label: str,
                      id_col: str, positive: str = "Yes",
                      domains: DataFrame | None = None) -> VersionSpace:
    d = len(attrs)
    if d > MAX_ATTRIBUTES:
        raise ValueError(f"at most {MAX_ATTRIBUTES} attributes are supported")
    complete = complete_examples(examples, attrs, label, id_col, positive)
    summary = complete.agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_pos").alias("n_pos"),
        F.min(id_col).alias("first_id"), F.min_by("is_pos", F.col(id_col)).alias("first_is_pos"),
        F.min_by(F.struct(*attrs), F.when(F.col("is_pos"), F.col(id_col))).alias("anchor"),
        F.min(F.when(F.col("is_pos"), F.col(id_col))).alias("anchor_id"),
        *[F.min(F.when(F.col("is_pos"), F.col(a))).alias(f"lo{b}") for b, a in enumerate(attrs)],
        *[F.max(F.when(F.col("is_pos"), F.col(a))).alias(f"hi{b}") for b, a in enumerate(attrs)],
    ).collect()[0]
    n, n_pos = summary["n"], summary["n_pos"]
    first_negative = n > 0 and not summary["first_is_pos"]
    anchor = [summary["anchor"][a] for a in attrs] if n_pos else None
    shared = [bool(n_pos) and summary[f"lo{b}"] == summary[f"hi{b}"] for b in range(d)]
    allowed = (1 << d) - 1
    if domains is not None and anchor is not None:
        mine = F.lit(False)
        for b, a in enumerate(attrs):
            mine = mine | ((F.col("attribute") == a) & (F.col("value") == anchor[b]))
        listed = {r[0] for r in domains.where(mine).select("attribute").distinct().collect()}
        allowed = sum(1 << b for b, a in enumerate(attrs) if a in listed)
    if not n_pos:
        return VersionSpace(spark, attrs, id_col, n, 0, None, None, summary["first_id"], shared,
                            allowed, complete, None, first_negative)

    diff = F.lit(0).cast("long")
    for b, a in enumerate(attrs):
        diff = diff + F.when(F.col(a) != F.lit(anchor[b]), F.lit(1 << b)).otherwise(F.lit(0))
    ensure_checkpoint_dir(spark)
    masks = complete.groupBy(diff.alias("mask"), "is_pos").agg(F.min(id_col).alias("first")).checkpoint()
    return VersionSpace(spark, attrs, id_col, n, n_pos, anchor, summary["anchor_id"], summary["first_id"], shared,
                        allowed, complete, masks, first_negative)


def _specialise(general: list[int], mask: int) -> list[int]:
    """The smallest sets that contain one of ``general`` and meet ``mask``."""
    kept = [h for h in general if h & mask]
    grown = {h | 1 << b for h in general if not h & mask for b in range(mask.bit_length()) if mask >> b & 1}
    return kept + [g for g in grown if not any(k & g == k for k in kept)]


def _general_masks(vs: VersionSpace) -> list[int]:
    """G as bit masks, grown from negatives that a hypothesis still covers."""
    fixable, general = vs.fixable(), [0]
    negatives = vs.masks.where("not is_pos").select(F.col("mask").bitwiseAND(F.lit(fixable)).alias("mask"))
    while general:
        covering = F.filter(F.lit(general).cast("array<bigint>"), lambda h: h.bitwiseAND(F.col("mask")) == 0)
        missed = (negatives.select("mask", F.explode(covering).alias("h")).groupBy("h")
                  .agg(F.min(F.struct(F.bit_count("mask").alias("size"), "mask")).alias("least")).collect())  # a row per h
        if not missed:
            break
        for mask in sorted({r["least"]["mask"] for r in missed}):
            general = _specialise(general, mask)
    return general


def specific_boundary(vs: VersionSpace) -> DataFrame:
    values = vs.s_values()
    return vs.spark.createDataFrame([(*values, vs.n_pos)],
                                    ", ".join(f"`{a}` string" for a in vs.attrs) + ", positives bigint")


def members(vs: VersionSpace) -> DataFrame:
    """Every hypothesis between S and G (empty without positives)."""
    if not vs.n_pos:
        return vs.spark.createDataFrame([], ", ".join(f"`{a}` string" for a in vs.attrs))
    free = [b for b in range(vs.d) if vs.fixable() >> b & 1]
    if len(free) > MAX_LISTED:
        raise ValueError(f"more than 2**{MAX_LISTED} hypotheses may lie between the boundaries")
    h = F.lit(0).cast("long")
    for k, b in enumerate(free):
        h = h + F.shiftleft(F.shiftright(F.col("id"), k).bitwiseAND(F.lit(1)), b)
    general = F.lit(_general_masks(vs)).cast("array<bigint>")
    return (vs.spark.range(1 << len(free)).select(h.alias("h"))
            .where(F.exists(general, lambda g: g.bitwiseAND(F.col("h")) == g))
            .select(*vs.hyp_columns(F.col("h"))))


def general_boundary(vs: VersionSpace, strict_order: bool = False) -> DataFrame:
    """Minimal consistent hypotheses. Order-independent by default; with
    ``strict_order`` a negative first example empties G for good, as a
    learner that folds examples in order and only specialises G towards S
    ends up when S is still empty at that point."""
    schema = ", ".join(f"`{a}` string" for a in vs.attrs)
    if strict_order and vs.first_negative:
        return vs.spark.createDataFrame([], schema)
    if not vs.n_pos:
        rows = [tuple([ANY] * vs.d)] if vs.n == 0 else []
        return vs.spark.createDataFrame(rows, schema)
    rows = [tuple(vs.hyp_values(h)) for h in _general_masks(vs)]
    return vs.spark.createDataFrame(rows, schema)


def candidate_elimination(vs: VersionSpace, strict_order: bool = False) -> DataFrame:
    s = specific_boundary(vs).select(F.lit("S").alias("boundary"), *vs.attrs)
    g = general_boundary(vs, strict_order).select(F.lit("G").alias("boundary"), *vs.attrs)
    return s.unionByName(g)


def version_space_trace(vs: VersionSpace) -> DataFrame:
    """S and G after every example as (boundary, values, valid_from, valid_to).

    Only the first example of each kind can move a boundary, so the trace
    follows the kinds in the order of their first examples.
    """
    schema = ("boundary string, " + ", ".join(f"`{a}` string" for a in vs.attrs)
              + ", valid_from bigint, valid_to bigint")
    if vs.n == 0:
        return vs.spark.createDataFrame([], schema)
    if not vs.n_pos:
        return vs.spark.createDataFrame([("S", *[NONE] * vs.d, vs.first_id, None)], schema)
    kinds = sorted((r["first"], r["mask"], r["is_pos"]) for r in collect_bounded(vs.masks, MAX_MASKS, "kinds of examples"))
    early = [k for k in kinds if k[0] < vs.anchor_id]  # negatives, which count from the anchor on

    spans: list[tuple] = []  # boundary, values, from, id at which it is over
    if early:
        spans += [("S", [NONE] * vs.d, vs.first_id, vs.anchor_id), ("G", [ANY] * vs.d, vs.first_id, early[0][0])]
    specific, fixable, general = (1 << vs.d) - 1, vs.allowed, [0]
    for _, mask, _ in early:
        general = _specialise(general, mask & fixable)
    s_from, g_from = vs.anchor_id, dict.fromkeys(general, vs.anchor_id)
    for first, mask, is_pos in kinds[len(early):]:
        if is_pos:
            fixable &= ~mask
            left = [h for h in g_from if not h & mask]
            if specific & mask:
                spans.append(("S", vs.hyp_values(specific), s_from, first))
                specific, s_from = specific & ~mask, first
        else:
            left = _specialise(list(g_from), mask & fixable)
        spans += [("G", vs.hyp_values(h), since, first) for h, since in g_from.items() if h not in left]
        g_from = {h: g_from.get(h, first) for h in left}
    spans += [("S", vs.hyp_values(specific), s_from, None), *[("G", vs.hyp_values(h), since, None) for h, since in g_from.items()]]
    # A hypothesis learned from an example is never over at the same one.
    last = vs.last_before({over for *_, over in spans if over is not None})
    return vs.spark.createDataFrame([(b, *values, since, last.get(over)) for b, values, since, over in spans
                                     if over is None or since < over], schema)


def hypothesis_text(cols: list[str]) -> Column:
    return F.concat_ws(",", *[F.col(c) for c in cols])


def hypothesis_coverage(examples: DataFrame, boundaries: DataFrame, attrs: list[str],
                        id_col: str) -> DataFrame:
    """Every example against every final boundary hypothesis (labels ignored).

    The boundary set is part of the model (one S and the minimal G rows). It is
    attached to each example as one array value and unfolded in place, with no
    join. '?' covers every value, nulls included; 'Φ' covers nothing.
    """
    found = examples.select(id_col, *attrs, F.explode(_held(boundaries, attrs)).alias("_h"))
    return found.select(id_col, F.col("_h.boundary").alias("boundary"),
                        F.concat_ws(",", *[F.col("_h")[a] for a in attrs]).alias("hypothesis"),
                        F.coalesce(_covers(F.col("_h"), attrs), F.lit(False)).alias("covered"))


def _held(boundaries: DataFrame, attrs: list[str]) -> Column:
    """The boundary hypotheses as one array value."""
    held = [r.asDict() for r in boundaries.select("boundary", *attrs).collect()]
    kind = "array<struct<boundary:string," + ",".join(f"`{a}`:string" for a in attrs) + ">>"
    return F.from_json(F.lit(json.dumps(held)), kind)


def _covers(hypothesis: Column, attrs: list[str]) -> Column:
    """Whether a hypothesis covers a row: null when that depends on what the
    row's missing values are."""
    covered = F.lit(True)
    for a in attrs:
        fixed = hypothesis[a]
        covered = covered & ((fixed == ANY) | ((fixed != NONE) & (fixed == F.col(a))))
    return covered


def screen_candidates(candidates: DataFrame, boundaries: DataFrame, attrs: list[str],
                      id_col: str, label: str, negative: str = "No", positive: str = "Yes") -> DataFrame:
    """(id, label, decision) for every row, by the learned ``boundaries``.

    A row is accepted if S covers it, refused if no hypothesis in G does, and
    ``Undecided`` otherwise. A missing value may stand for anything, so it must
    not be able to change a decision. Without G nothing is decided. The row's
    own label plays no part.
    """
    rows = candidates.select(id_col, label, *attrs, _held(boundaries, attrs).alias("_held"))

    def some(boundary: str, unknown: bool) -> Column:
        return F.exists("_held", lambda h: (h["boundary"] == boundary) & F.coalesce(_covers(h, attrs), F.lit(unknown)))

    decision = (F.when(~F.exists("_held", lambda h: h["boundary"] == "G"), "Undecided")
                .when(some("S", False), positive).when(~some("G", True), negative).otherwise("Undecided"))
    return rows.select(id_col, label, decision.alias("decision"))


def generalizations(df: DataFrame, attrs: list[str]) -> DataFrame:
    """Every hypothesis obtained by replacing any set of positions by '?'.
    Adds ``g_<attr>`` columns; rows are distinct."""
    d = len(attrs)
    m = F.explode(F.sequence(F.lit(0), F.lit((1 << d) - 1))).alias("__m")
    expanded = df.select("*", m)
    gen = [F.when(F.shiftright(F.col("__m"), b).bitwiseAND(F.lit(1)) == 1, F.lit(ANY))
           .otherwise(F.col(a)).alias(f"g_{a}") for b, a in enumerate(attrs)]
    return expanded.select(*df.columns, *gen).distinct()


def hypothesis_order(hyps: DataFrame, attrs: list[str]) -> DataFrame:
    """(general, specific, strict) for every ordered pair of distinct
    hypotheses where general is '?' or equal at every position."""
    base = hyps.select(*attrs).distinct()
    gens = generalizations(base, attrs)
    pairs = gens.join(base.select(*[F.col(a).alias(f"g_{a}") for a in attrs]),
                      [f"g_{a}" for a in attrs], "left_semi")
    general = hypothesis_text([f"g_{a}" for a in attrs])
    specific = hypothesis_text(attrs)
    return pairs.select(general.alias("general"), specific.alias("specific"),
                        (general != specific).alias("strict"))


def with_declared(examples: DataFrame, domains: DataFrame, attrs: list[str]) -> DataFrame:
    """``examples`` with a column ``in_<attr>`` per attribute: true where the
    value belongs to the attribute's declared domain, else null."""
    for a in attrs:
        values = domains.where((F.col("attribute") == a) & F.col("value").isNotNull()).select(
            F.col("value").alias(a), F.lit(True).alias(f"in_{a}")).distinct()
        examples = examples.join(values, a, "left")
    return examples


def prune_hypotheses(spark: SparkSession, examples: DataFrame, domains: DataFrame,
                     attrs: list[str], label: str, id_col: str, positive: str = "Yes") -> DataFrame:
    """Most general hypotheses over the declared domains covering no negative.

    A most general one covers no negative, but does so as soon as any of its
    fixed positions is opened. So only hypotheses one step below those that
    cover a negative are built, and kept when all their openings are among them.
    """
    negatives = (complete_examples(examples, attrs, label, id_col, positive)
                 .where(~F.col("is_pos")).select(*attrs).distinct())
    known = with_declared(negatives, domains, attrs).select(
        *[F.when(F.col(f"in_{a}"), F.col(a)).alias(a) for a in attrs])
    covering = generalizations(known, attrs).select(
        *[F.col(f"g_{a}").alias(a) for a in attrs]).dropna().distinct()
    values = domains.where(F.col("attribute").isin(attrs) & F.col("value").isNotNull()).select(
        F.col("attribute").alias("_open"), F.col("value").alias("_value")).distinct()
    grown = (covering.select(*attrs, F.explode(F.array(*[
                 F.when(F.col(a) == ANY, F.lit(a)) for a in attrs])).alias("_open"))
             .join(values, "_open")
             .select(*[F.when(F.col("_open") == a, F.col("_value")).otherwise(F.col(a)).alias(a)
                       for a in attrs]))
    fixed = F.lit(0)
    for a in attrs:
        fixed = fixed + (F.col(a) != ANY).cast("int")
    lowest = (grown.groupBy(*attrs).agg(F.count(F.lit(1)).alias("_openings"))
              .where(F.col("_openings") == fixed).select(*attrs))
    top = spark.createDataFrame([tuple([ANY] * len(attrs))], ", ".join(f"`{a}` string" for a in attrs))
    return lowest.union(top).join(covering, attrs, "left_anti")


def observed_domains(examples: DataFrame, domains: DataFrame, attrs: list[str]) -> DataFrame:
    """(attribute, value, examples, declared) over seen and declared values."""
    seen = (examples.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attrs])).alias("kv"))
        .select("kv.*").where(F.col("value").isNotNull())
        .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("examples")))
    declared = (domains.where(F.col("attribute").isin(attrs)).select("attribute", "value")
                .distinct().withColumn("declared", F.lit(True)))
    return (seen.join(declared, ["attribute", "value"], "full")
            .select("attribute", "value", F.coalesce("examples", F.lit(0)).cast("long")
                    .alias("examples"), F.coalesce("declared", F.lit(False)).alias("declared")))


def example_domain_check(examples: DataFrame, domains: DataFrame, attrs: list[str],
                         label: str, id_col: str) -> DataFrame:
    """Quarantine rows: first failing reason of null attribute, value outside
    its declared domain, or null label."""
    null_attr = F.lit(False)
    outside = F.lit(False)
    for a in attrs:
        null_attr = null_attr | F.col(a).isNull()
        outside = outside | (F.col(a).isNotNull() & F.col(f"in_{a}").isNull())
    reason = (F.when(null_attr, "null attribute").when(outside, "value outside domain")
              .when(F.col(label).isNull(), "null label"))
    checked = with_declared(examples.select(id_col, label, *attrs), domains, attrs)
    return (checked.select(id_col, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
