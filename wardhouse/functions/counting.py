"""Null-safe sums and percentages that default to 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.parsing import as_column


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching ``where``, returning 0 if there are none."""
    values = column if where is None else F.when(where, as_column(column))
    return F.coalesce(F.sum(values), F.lit(0))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(
        F.try_divide(as_column(numerator) * 100.0, denominator), F.lit(0.0)
    )
