"""String expressions shared by the log parser and the tokenizer.

All patterns are Java regular expressions evaluated inside Spark's JVM, so the
work stays in whole-stage code generation. Character classes are spelled out
(``\\p{L}``, ``\\p{N}``, ``\\p{Nd}``) instead of relying on ``\\w`` and ``\\d``,
whose Java meaning is ASCII-only by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# information separators U+001C..U+001F, spelled out so that no
# Unicode-class flag (slower in Java's engine) is needed.
WS_CLASS = (r"[\t\n\x{0b}\f\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_STRIP_PATTERN = r"^" + WS_CLASS + r"+|" + WS_CLASS + r"+$"

# Grammar of a valid activity line: student id, one-word name, activity,
# yyyy-mm-dd, hh:mm, separated by pipes with optional white space, with any
# outer white space allowed (it is what stripping removes).
LOG_ACTIVITIES = ("LOGIN", "LOGOUT", "SUBMIT_ASSIGNMENT")
_SEP = WS_CLASS + r"*\|" + WS_CLASS + r"*"
LOG_LINE_PATTERN = (
    r"^" + WS_CLASS + r"*(S\p{Nd}+)" + _SEP + r"([\p{L}\p{N}_]+)" + _SEP
    + r"(" + "|".join(LOG_ACTIVITIES) + r")" + _SEP
    + r"(\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2})" + _SEP + r"(\p{Nd}{2}:\p{Nd}{2})" + WS_CLASS + r"*$")

# A valid line is rewritten to its five fields, each preceded by a NUL mark,
# so one regex pass both validates and extracts.
_MARK = "\u0000"
_REWRITE = "".join(_MARK + f"${k}" for k in range(1, 6))

# A token is a maximal run of two or more letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, CR, NBSP, ...)."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def log_rewrite(line: Column) -> Column:
    """The line rewritten as NUL-marked fields when valid, else unchanged."""
    return F.regexp_replace(line, LOG_LINE_PATTERN, _REWRITE)


def rewrite_is_valid(rewritten: Column, line: Column) -> Column:
    """True when ``log_rewrite`` matched. A line that already starts with a
    NUL cannot match the grammar, so the mark alone tells the cases apart."""
    return F.coalesce(rewritten.startswith(_MARK) & ~line.startswith(_MARK), F.lit(False))


def rewrite_fields(rewritten: Column) -> Column:
    """Array of the five fields of a matched rewrite (index 1 to 5)."""
    return F.split(rewritten, _MARK, -1)


def is_log_line(line: Column) -> Column:
    """True when a raw line (outer white space allowed) matches the grammar."""
    return F.coalesce(line.rlike(LOG_LINE_PATTERN), F.lit(False))


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text, left to right; null text gives []."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"))
