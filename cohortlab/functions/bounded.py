"""Collect small, size-checked results to the driver.

Model-sized results (class labels, category dictionaries, split choices) are
collected only after their row count is checked against an explicit bound, so
a surprise in the data fails loudly instead of exhausting the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


class TooLargeError(ValueError):
    """A result expected to be model-sized is larger than its bound."""


def collect_bounded(df: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect at most ``limit`` rows; raise when there are more."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"{what}: more than {limit} rows, refusing to collect")
    return rows
