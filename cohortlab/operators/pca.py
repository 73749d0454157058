"""Principal component analysis of numeric columns or a fixed-width array.

The data-sized work is one scan. Named columns use Spark's ``avg`` and
``covar_samp``. For arrays, where d(d+1)/2 aggregate expressions would be
unwieldy, each task reduces its rows to count, means and co-moments with NumPy
over Arrow batches, and the tasks' results are merged (:func:`merged_moments`).
Both centre on means as they go, so values far from zero lose no digits.
Only the d x d covariance matrix reaches the driver, where ``numpy.linalg.eigh``
decomposes it; its cost does not depend on the number of rows. Scores are a
projection with the loadings as literals: no join, no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_TASKS = 32


@dataclass
class Features:
    """Named feature expressions, in order (position = index + 1)."""

    names: list[str]
    exprs: list[Column]

    @classmethod
    def columns(cls, cols: list[str]) -> "Features":
        return cls(list(cols), [F.col(c).cast("double") for c in cols])

    @classmethod
    def array(cls, col: str, width: int, prefix: str = "") -> "Features":
        names = [f"{prefix}{k + 1}" for k in range(width)]
        return cls(names, [F.col(col).getItem(k).cast("double") for k in range(width)])


@dataclass
class PcaModel:
    features: list[str]
    n: int
    means: list[float | None]
    covariance: list[list[float | None]]
    eigenvalues: list[float] = field(default_factory=list)
    components: list[list[float]] = field(default_factory=list)  # row k = component k + 1


def complete_rows(df: DataFrame, feats: Features, keep: list[str]) -> DataFrame:
    """Rows whose every feature is non-null, projected to ``keep`` + features."""
    cond = F.lit(True)
    for e in feats.exprs:
        cond = cond & e.isNotNull()
    return df.where(cond).select(*keep, *[e.alias(n) for n, e in zip(feats.names, feats.exprs)])


def moments(df: DataFrame, names: list[str]) -> tuple[int, list, list[list]]:
    """Row count, means and sample covariance in one aggregation pass."""
    d = len(names)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(names)]
    aggs += [F.covar_samp(names[i], names[j]).alias(f"c{i}_{j}")
             for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).collect()[0]
    means = [row[f"m{i}"] for i in range(d)]
    cov = [[None] * d for _ in range(d)]
    for i in range(d):
        for j in range(i, d):
            v = row[f"c{i}_{j}"]
            if v is not None and row["n"] < 2:
                v = None
            cov[i][j] = cov[j][i] = v
    return row["n"], means, cov


def _merge(a: tuple, b: tuple) -> tuple:
    """Join (count, means, co-moments) of two sets of rows."""
    n = a[0] + b[0]
    if not a[0] or not b[0]:
        return a if a[0] else b
    apart = b[1] - a[1]
    return n, a[1] + apart * (b[0] / n), a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / n)


def merged_moments(df: DataFrame, names: list[str]) -> tuple[int, list, list[list]]:
    """Row count, means and sample covariance for any width, in one scan.

    A task emits one row of 1 + d + d*d numbers whatever its size. These rows
    are merged by a few tasks, then by one.
    """
    import pyarrow as pa

    d = len(names)
    kind = "n double, means array<double>, products array<double>"

    def emit(found: tuple) -> pa.RecordBatch:
        n, means, products = found
        return pa.RecordBatch.from_pydict({"n": [float(n)], "means": [means.tolist()], "products": [products.ravel().tolist()]})

    nothing = 0, np.zeros(d), np.zeros((d, d))

    def reduce_rows(batches):
        total = nothing
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            if len(x):
                means = x.mean(axis=0)
                x -= means
                total = _merge(total, (len(x), means, x.T @ x))
        yield emit(total)

    def merge_rows(batches):
        total = nothing
        for batch in batches:
            for n, means, products in zip(*(c.to_pylist() for c in batch.columns)):
                total = _merge(total, (n, np.array(means), np.array(products).reshape(d, d)))
        yield emit(total)

    parts = df.select(*names).mapInArrow(reduce_rows, kind)
    for tasks in (MERGE_TASKS, 1):
        parts = parts.repartition(tasks).mapInArrow(merge_rows, kind)
    (found,) = parts.collect()
    n = int(found["n"])
    if not n:
        return 0, [None] * d, [[None] * d for _ in range(d)]
    if n < 2:
        return n, found["means"], [[None] * d for _ in range(d)]
    return n, found["means"], (np.array(found["products"]).reshape(d, d) / (n - 1)).tolist()


def orient(vec: np.ndarray) -> np.ndarray:
    """Unit vector with its largest absolute loading positive (ties: first)."""
    idx = int(np.argmax(np.round(np.abs(vec), 12)))
    return -vec if vec[idx] < 0 else vec


def decompose(cov: list[list]) -> tuple[list[float], list[list[float]]]:
    if not cov or any(v is None for row in cov for v in row):
        return [], []
    values, vectors = np.linalg.eigh(np.asarray(cov, dtype=float))
    order = np.argsort(-values, kind="stable")
    comps = [orient(vectors[:, k] / np.linalg.norm(vectors[:, k])).tolist() for k in order]
    return [float(values[k]) for k in order], comps


def pca_fit(rows: DataFrame, names: list[str], wide: bool = False) -> PcaModel:
    """Fit on rows already restricted to complete features (see complete_rows).

    ``wide`` features, such as the items of an array, are merged with NumPy;
    others use one built-in aggregate per pair.
    """
    n, means, cov = (merged_moments if wide else moments)(rows, names)
    values, comps = decompose(cov)
    return PcaModel(list(names), n, means, cov, values, comps)


def means_fit(rows: DataFrame, names: list[str]) -> PcaModel:
    """Count and means alone, for centring."""
    found = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in names]).collect()[0]
    return PcaModel(list(names), found[0], list(found[1:]), [])


def column_means(spark: SparkSession, model: PcaModel) -> DataFrame:
    return spark.createDataFrame(
        [(f, i + 1, m) for i, (f, m) in enumerate(zip(model.features, model.means))],
        "feature string, position bigint, mean double")


def mean_center(rows: DataFrame, model: PcaModel, keep: list[str]) -> DataFrame:
    return rows.select(*keep, *[(F.col(f) - F.lit(m)).alias(f)
                                for f, m in zip(model.features, model.means)])


def covariance_matrix(spark: SparkSession, model: PcaModel,
                      names=("feature_i", "feature_j"), label=None) -> DataFrame:
    label = label or (lambda i: model.features[i])
    d = len(model.features)
    key_type = "bigint" if label(0) == 1 else "string"
    return spark.createDataFrame(
        [(label(i), label(j), model.covariance[i][j]) for i in range(d) for j in range(d)],
        f"{names[0]} {key_type}, {names[1]} {key_type}, covariance double")


def pca_components(spark: SparkSession, model: PcaModel) -> DataFrame:
    rows = [(k + 1, model.eigenvalues[k], f, model.components[k][i])
            for k in range(len(model.eigenvalues)) for i, f in enumerate(model.features)]
    return spark.createDataFrame(rows, "component bigint, eigenvalue double, feature string, "
                                       "loading double")


def pca_first_component(spark: SparkSession, model: PcaModel) -> DataFrame:
    rows = ([(f, i + 1, model.components[0][i]) for i, f in enumerate(model.features)]
            if model.components else [])
    return spark.createDataFrame(rows, "feature string, position bigint, loading double")


def pca_scree(spark: SparkSession, model: PcaModel) -> DataFrame:
    total = float(sum(model.eigenvalues)) if model.eigenvalues else 0.0
    rows = [(k + 1, v, (v / total) if total else None) for k, v in enumerate(model.eigenvalues)]
    return spark.createDataFrame(rows, "component bigint, eigenvalue double, explained double")


def pca_scores(rows: DataFrame, model: PcaModel, keep: list[str], k: int = 1) -> DataFrame:
    """Scores of centred rows on the first ``k`` components (``pc1``..``pck``)."""
    out = []
    for c in range(k):
        if c < len(model.components):
            expr = F.lit(0.0)
            for f, m, w in zip(model.features, model.means, model.components[c]):
                expr = expr + (F.col(f) - F.lit(m)) * F.lit(w)
        else:
            expr = F.lit(None).cast("double")
        out.append(expr.alias(f"pc{c + 1}"))
    return rows.select(*keep, *out)
