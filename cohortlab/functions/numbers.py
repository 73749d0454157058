"""Exact decimal rounding of doubles as JVM expressions.

Python's ``f"{x:.2f}"`` and ``round(x, 2)`` round the exact binary value of a
double, half to even: 72.125 (exactly representable) gives 72.12, while 2.675
(stored as 2.67499999...) gives 2.67. Spark's ``round`` and ``format_string``
round a shortened decimal form half up, and ``bround`` rounds that shortened
form half to even, so both disagree on some inputs. The expressions below
split ``x * 10**d`` into a double and its exact rounding error (Dekker's
two-product), which decides ties and near-ties exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def round_half_even_exact(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, half to even on its exact value."""
    if not 0 <= digits <= 15:
        raise ValueError("digits must be between 0 and 15")
    scale = float(10 ** digits)
    x = x.cast("double")
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)  # x * scale == p + err exactly
    r = F.rint(p)
    f = p - r  # exact, within [-0.5, 0.5]; err decides only when f is +-0.5
    odd = F.pmod(r, F.lit(2.0)) == 1.0
    up = (f > 0.5) | ((f == 0.5) & ((err > 0) | ((err == 0) & odd)))
    down = (f < -0.5) | ((f == -0.5) & ((err < 0) | ((err == 0) & odd)))
    n = F.when(up, r + 1.0).when(down, r - 1.0).otherwise(r)
    # Huge or non-finite values have no fractional digits to round.
    exact = F.when(F.abs(x) >= F.lit(2.0 ** 52 / scale), x).otherwise(n / F.lit(scale))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(exact)


def format_fixed(x: Column, digits: int = 2) -> Column:
    """Format a double with ``digits`` decimals as Python's ``:.{d}f`` does.

    Null gives ''. The value is first rounded exactly, after which Java's
    formatter only has to print the nearest double of a short decimal.
    """
    rounded = round_half_even_exact(x, digits)
    # format_string renders a null as (a prefix of) 'null', so test first.
    return F.when(rounded.isNull(), F.lit("")).otherwise(
        F.format_string(f"%.{digits}f", rounded))
