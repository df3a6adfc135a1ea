"""Aggregates and ratios shared by the reports.

Monetary amounts are summed as decimals and cast to double only at the end, so that totals do not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def exact_total(amount: Column | str) -> Column:
    """Return the decimal sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Return the sum of the non-null amounts as a double, or 0 if there are none."""
    return exact_total(amount).cast("double")


def mean(amount: Column | str) -> Column:
    """Return the unrounded mean of the non-null amounts; ``avg`` keeps only six decimal places."""
    return safe_divide(F.sum(amount), F.count(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0 or null."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0 or null."""
    return F.try_divide(_as_double(numerator) * 100, _as_double(denominator))


def share_of_total(amount: str, *partition_cols: str) -> Column:
    """Return ``amount`` as a percentage of the total, per ``partition_cols`` if given."""
    return percent(amount, F.sum(amount).over(Window.partitionBy(*partition_cols)))


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
