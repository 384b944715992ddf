"""Numeric helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_average(value: str, weight: str, digits: int = 3) -> Column:
    """``round(sum(value * weight) / sum(weight), digits)``, half up; null when the weights sum to zero.

    A value that was missing and filled with zero still carries its weight, so it lowers the average.
    """
    num = F.sum(F.col(value) * F.col(weight))
    den = F.sum(F.col(weight))
    return F.round(F.try_divide(num, den), digits)


def sorted_distinct_join(name: str, sep: str = ", ") -> Column:
    """Distinct non-null values sorted by code point and joined with ``sep``; '' when there are none."""
    return F.array_join(F.array_sort(F.collect_set(F.col(name))), sep)
