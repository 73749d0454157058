"""Column expressions and small helpers shared by the operators."""

from cohortlab.functions.bounded import TooLargeError, collect_bounded
from cohortlab.functions.numbers import format_fixed, round_half_even_exact
from cohortlab.functions.sequence import range_bucket, sequence_numbers
from cohortlab.functions.text import (
    is_log_line, log_rewrite, rewrite_fields, rewrite_is_valid, strip_ws, tokens)

__all__ = [
    "TooLargeError", "collect_bounded", "format_fixed", "round_half_even_exact",
    "range_bucket", "sequence_numbers", "is_log_line", "log_rewrite", "rewrite_fields",
    "rewrite_is_valid", "strip_ws", "tokens",
]
