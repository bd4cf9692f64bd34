"""Strict parsing of raw string columns into dates and numbers.

Spark's built-in casts are too lenient for clinical data: they accept ``2020`` as a date and ``1d``
as a number. These expressions return null for such values, and never raise or apply a time zone.
They run on every raw row, so common values take a fast path that avoids regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARSE_DATE_SQL = """
    CASE WHEN {text} >= '0001' AND substr({text}, 5, 1) = '-' AND substr({text}, 8, 1) = '-'
        AND substr({text}, 10, 1) >= '0' AND substr({text}, 10, 1) <= '9'
    THEN try_cast(substr({text}, 1, 10) AS date) END"""

# Fast path: a string that starts with 1-9 and ends with a digit is a plain decimal or fails to cast.
_PARSE_NUMBER_SQL = r"""
    CASE WHEN {text} >= '1' AND {text} < ':'
        AND substr({text}, -1) >= '0' AND substr({text}, -1) <= '9'
        OR {text} RLIKE r'(?i)\A *+[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf|infinity) *+\z'
    THEN try_cast({text} AS double)
    WHEN {text} RLIKE r'(?i)\A *+[+-]?nan *+\z' THEN double('NaN') END"""


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any backticks it contains."""
    return "`" + name.replace("`", "``") + "`"


def day(column: str) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.expr(_PARSE_DATE_SQL.format(text=quoted(column)))


def is_malformed_date(column: str) -> Column:
    """Return true for non-null, non-empty strings that cannot be parsed as a date."""
    return F.isnotnull(column) & (F.col(column) != "") & F.isnull(day(column))


def parse_number(column: str) -> Column:
    """Parse a signed decimal with optional exponent, NaN or infinity, ignoring outer spaces."""
    return F.expr(_PARSE_NUMBER_SQL.format(text=quoted(column)))


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(value) < float("inf")
