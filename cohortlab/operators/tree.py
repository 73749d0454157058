"""Greedy binary entropy decision tree over ordinal category codes.

Training rows are first compressed into a histogram: one row per distinct
(feature codes, label) with its row count. Its size is bounded by the product
of the features' category counts, not by the number of rows, so each level of
growth is one Spark aggregation over that histogram:

* rows are routed to their current node by an expression built from the
  splits chosen so far (no join);
* per (node, feature, code) class counts are accumulated with a running sum
  over ``Window.partitionBy(node, feature).orderBy(code)``, which yields the
  left side of every ``code <= threshold`` split; each window holds only the
  distinct codes of one feature at one node;
* the best split per node is a ``min_by`` aggregate. Only the chosen splits,
  at most 2**depth rows, reach the driver.

Splits: thresholds are midpoints between adjacent codes present at the node,
rows with ``code <= threshold`` go left. The best split has the highest gain
rounded to 12 places, then the earlier feature, then the lower threshold. A
node stops when pure, at ``max_depth``, or when no feature has two codes
there. A leaf predicts the majority class, ties to the first class in order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.bounded import collect_bounded

MAX_CLASSES = 100


@dataclass
class Node:
    path: str
    depth: int
    counts: list[int]
    entropy: float
    feature: str | None = None
    threshold: float | str | None = None
    gain: float | None = None
    prediction: str | None = None


@dataclass
class TreeModel:
    features: list[str]
    classes: list[str]
    nodes: dict[str, Node] = field(default_factory=dict)


def child(path: str, side: str) -> str:
    return side if path == "root" else path + side


def _entropy(counts: list[Column], total: Column) -> Column:
    h = F.lit(0.0)
    for c in counts:
        p = c.cast("double") / total
        h = h + F.when(c > 0, -p * F.log2(p)).otherwise(F.lit(0.0))
    return h


def _entropy_py(counts: list[int]) -> float:
    n = sum(counts)
    h = -sum((c / n) * math.log2(c / n) for c in counts if c > 0) if n else 0.0
    return h + 0.0  # no negative zero for pure nodes


def histogram(rows: DataFrame, features: list[str], label: str, weight: str | None = None) -> DataFrame:
    """(feature codes..., label, cnt): the compressed training set. ``weight``
    names a column that says how many examples a row stands for."""
    return rows.groupBy(*features, F.col(label).cast("string").alias("__label")).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("__cnt"))


def node_path(model: TreeModel, path: str = "root") -> Column:
    node = model.nodes.get(path)
    if node is None or node.feature is None:
        return F.lit(path)
    return F.when(F.col(node.feature) <= F.lit(node.threshold),
                  node_path(model, child(path, "L"))).otherwise(node_path(model, child(path, "R")))


def _code_counts(hist: DataFrame, features: list[str], classes: list[str],
                 path: Column | None) -> DataFrame:
    """Class counts per (node, feature, code) with running and total sums."""
    k = len(classes)
    h = hist.withColumn("__node", path if path is not None else F.lit("root"))
    long = h.select("__node", "__label", "__cnt", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("fidx"),
                 F.col(f).cast("long").alias("code")) for i, f in enumerate(features)])).alias("f"))
    # One hash partitioning by (node, feature) serves both the per-code
    # aggregate and the running-sum window below, so they share one shuffle;
    # the input is the small histogram, so no map-side combining is lost.
    long = long.select("__node", "__label", "__cnt", "f.feature", "f.fidx", "f.code")
    per_code = (long.repartition("__node", "feature")
                .groupBy("__node", "feature", "fidx", "code").agg(*[
                    F.sum(F.when(F.col("__label") == c, F.col("__cnt")).otherwise(0))
                    .alias(f"k{i}") for i, c in enumerate(classes)]))
    w = Window.partitionBy("__node", "feature").orderBy("code")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("__node", "feature")
    return per_code.select(
        F.col("__node").alias("node"), "feature", "fidx", "code",
        F.lead("code").over(w).alias("next_code"),
        *[F.sum(f"k{i}").over(upto).alias(f"l{i}") for i in range(k)],
        *[F.sum(f"k{i}").over(whole).alias(f"t{i}") for i in range(k)])


def _gain_columns(k: int) -> dict[str, Column]:
    left = [F.col(f"l{i}") for i in range(k)]
    right = [F.col(f"t{i}") - F.col(f"l{i}") for i in range(k)]
    total = [F.col(f"t{i}") for i in range(k)]
    n_left = sum(left[1:], left[0])
    n_right = sum(right[1:], right[0])
    n = n_left + n_right
    gain = (_entropy(total, n) - n_left / n * _entropy(left, n_left)
            - n_right / n * _entropy(right, n_right))
    return {"threshold": (F.col("code") + F.col("next_code")) / 2.0,
            "left_rows": n_left.cast("long"), "right_rows": n_right.cast("long"), "gain": gain}


def split_gains(hist: DataFrame, features: list[str], classes: list[str],
                path: Column | None = None) -> DataFrame:
    """Every threshold split of every feature at every node of ``path``:
    (node, feature, fidx, threshold, left_rows, right_rows, gain)."""
    if not classes:
        return hist.sparkSession.createDataFrame(
            [], "node string, feature string, fidx int, threshold double, left_rows bigint, "
                "right_rows bigint, gain double")
    g = _gain_columns(len(classes))
    return (_code_counts(hist, features, classes, path)
            .where(F.col("next_code").isNotNull())
            .select("node", "feature", "fidx", *[v.alias(n) for n, v in g.items()]))


def _level(hist: DataFrame, model: TreeModel, frontier: list[str]) -> list:
    """One Spark job per level: class totals and best split of each open node.

    Totals come from any row of the node (every feature sees all its rows);
    the best split is the ``min_by`` over rows that have a next code.
    """
    k = len(model.classes)
    path = node_path(model)
    counts = _code_counts(hist.where(path.isin(frontier)), model.features, model.classes, path)
    g = _gain_columns(k)
    order = F.struct(-F.round(g["gain"], 12), F.col("fidx"), g["threshold"])
    split = F.when(F.col("next_code").isNotNull(),
                   F.struct(F.col("feature"), g["threshold"].alias("threshold"),
                            g["gain"].alias("gain")))
    per_node = counts.groupBy("node").agg(
        *[F.max(f"t{i}").alias(f"t{i}") for i in range(k)],
        F.min_by(split, F.when(F.col("next_code").isNotNull(), order)).alias("best"))
    return collect_bounded(per_node, max(1, len(frontier)), "tree nodes")


def tree_fit(rows: DataFrame, features: list[str], label: str, max_depth: int = 3,
             classes: list[str] | None = None, weight: str | None = None) -> TreeModel:
    """Grow the tree on coded rows (features as numbers, any label).

    Without labelled rows the tree has no nodes and predicts null.
    """
    hist = histogram(rows.where(F.col(label).isNotNull()), features, label, weight).persist()
    try:
        if classes is None:
            classes = sorted(r["__label"] for r in collect_bounded(
                hist.select("__label").distinct(), MAX_CLASSES, "class labels"))
        model = TreeModel(list(features), list(classes))
        if not classes:
            return model
        frontier = ["root"]
        for depth in range(max_depth + 1):
            found = _level(hist, model, frontier)
            frontier = []
            for r in found:
                counts = [int(r[f"t{i}"]) for i in range(len(classes))]
                pred = classes[max(range(len(classes)), key=lambda i: (counts[i], -i))]
                node = Node(r["node"], depth, counts, _entropy_py(counts), prediction=pred)
                model.nodes[node.path] = node
                pure = sum(1 for c in counts if c > 0) <= 1
                if depth < max_depth and not pure and r["best"] is not None:
                    node.feature = r["best"]["feature"]
                    node.threshold = r["best"]["threshold"]
                    node.gain = r["best"]["gain"]
                    frontier += [child(node.path, "L"), child(node.path, "R")]
            if not frontier:
                break
        return model
    finally:
        hist.unpersist()


def tree_nodes(spark: SparkSession, model: TreeModel) -> DataFrame:
    """One row per node: path, depth, class counts, entropy, split or class."""
    rows = []
    for node in sorted(model.nodes.values(), key=lambda n: (n.depth, n.path)):
        leaf = node.feature is None
        rows.append((node.path, node.depth, [int(c) for c in node.counts], float(node.entropy),
                     None if leaf else node.feature,
                     None if leaf else float(node.threshold),
                     None if leaf else float(node.gain), node.prediction))
    return spark.createDataFrame(rows, "path string, depth bigint, counts array<bigint>, "
                                       "entropy double, feature string, threshold double, "
                                       "gain double, prediction string")


def predict_expr(model: TreeModel, path: str = "root") -> Column:
    node = model.nodes.get(path)
    if node is None or node.feature is None:
        return F.lit(node.prediction if node else None).cast("string")
    return F.when(F.col(node.feature) <= F.lit(node.threshold),
                  predict_expr(model, child(path, "L"))).otherwise(
        predict_expr(model, child(path, "R")))


def category_rules(model: TreeModel, dictionary: DataFrame) -> TreeModel:
    """The tree with its thresholds as categories instead of codes.

    Codes follow the order of the categories, so ``code <= threshold`` holds
    exactly for the categories up to the one with the last code below it. For
    rows whose categories are all in ``dictionary``, :func:`tree_predict` then
    needs no codes."""
    splits = {(n.feature, math.floor(n.threshold)) for n in model.nodes.values() if n.feature}
    wanted = F.lit(False)
    for feature, code in splits:
        wanted = wanted | ((F.col("column") == feature) & (F.col("code") == code))
    names = {(r["column"], r["code"]): r["value"] for r in collect_bounded(
        dictionary.where(wanted), max(1, len(splits)), "split categories")}
    nodes = {path: replace(n, threshold=names[n.feature, math.floor(n.threshold)]) if n.feature else n
             for path, n in model.nodes.items()}
    return TreeModel(model.features, model.classes, nodes)


def tree_predict(coded: DataFrame, model: TreeModel, keep: list[str]) -> DataFrame:
    """Prediction per row as one nested expression: no join, no shuffle.
    A null code (a value without a code) gives a null prediction."""
    known = F.lit(True)
    for f in model.features:
        known = known & F.col(f).isNotNull()
    return coded.select(*keep, F.when(known, predict_expr(model)).alias("prediction"))
