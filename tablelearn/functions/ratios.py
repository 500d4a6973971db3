"""Ratios that are NULL (or 0) instead of failing on a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x) -> Column:
    """A column from a Column, a column name or a literal number."""
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def ratio(num, den) -> Column:
    """num / den as double; NULL when den is 0 or either side is NULL.

    Strings name columns; other values are literals.
    """
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """num / den as double; 0 when den is 0."""
    return F.coalesce(ratio(num, den), F.lit(0.0))
