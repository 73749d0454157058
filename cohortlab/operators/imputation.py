"""Estimates of missing numbers from the numbers that the same row does have.

For every set of missing columns there is a linear least-squares fit. All of
them follow from the same means and covariances of the complete rows, so one
aggregation serves every fit, and applying them is a projection.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.pca import Features, complete_rows, moments

MAX_COLUMNS = 6


def linear_fit(n: int, means: list, covariance: list[list], target: int, given: tuple[int, ...]) -> tuple[float, list[float]] | None:
    """Intercept and slopes of column ``target`` on the columns ``given``; None
    where the rows leave them undetermined."""
    if n <= len(given):
        return None
    if not given:
        return means[target], []
    cov = np.array(covariance, float)
    spread = np.sqrt(np.diag(cov)[list(given)])
    if not (spread > 1e-9 * np.maximum(1, np.abs(np.array(means)[list(given)]))).all():
        return None
    # Correlations have the same scale whatever the columns' units.
    correlation = cov[np.ix_(given, given)] / np.outer(spread, spread)
    if np.linalg.eigvalsh(correlation)[0] < 1e-10:
        return None
    slopes = np.linalg.solve(correlation, cov[list(given), target] / spread) / spread
    return float(means[target] - slopes @ np.array(means)[list(given)]), slopes.tolist()


def estimate_missing(rows: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """(*keep, feature, estimate): one row for each missing value of ``columns``.

    The estimate comes from the least-squares fit, over all complete rows, of the
    missing column on those that the row has; a row that has none gets the means.
    NaN counts as missing. Estimates are null where the complete rows leave the fit
    undetermined. There are fits for all sets of missing columns, so at most
    ``MAX_COLUMNS`` columns are accepted.
    """
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"{len(columns)} columns; at most {MAX_COLUMNS} can be estimated from one another")
    sound = rows.select(*keep, *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in columns])
    found = moments(complete_rows(sound, Features.columns(columns), []), columns)
    places = range(len(columns))
    held = sum((F.col(c).isNotNull().cast("int") * (1 << i) for i, c in enumerate(columns)), F.lit(0))
    estimates = []
    for target in places:
        others = [i for i in places if i != target]
        value = F.lit(None).cast("double")
        for size in range(len(columns)):
            for given in combinations(others, size):
                fit = linear_fit(*found, target, given)
                if fit is not None:
                    line = sum((F.col(columns[i]) * slope for i, slope in zip(given, fit[1])), F.lit(fit[0]))
                    value = F.when(F.col("__held") == sum(1 << i for i in given), line).otherwise(value)
        estimates.append(F.when(F.col(columns[target]).isNull(),
                                F.struct(F.lit(columns[target]).alias("feature"), value.alias("estimate"))))
    incomplete = sound.withColumn("__held", held).where(F.col("__held") < (1 << len(columns)) - 1)
    return incomplete.select(*keep, F.explode(F.array_compact(F.array(*estimates))).alias("e")).select(*keep, "e.feature", "e.estimate")
