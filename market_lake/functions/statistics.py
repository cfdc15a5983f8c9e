"""Aggregates that return null on constant input instead of an error or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_variance(value: Column | str) -> Column:
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation. The built-in ``corr`` can divide by zero in ANSI mode."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variance(x) & has_variance(y), coefficient)
