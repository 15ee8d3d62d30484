"""Aggregates that return null on constant columns, instead of an error or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_variation(column: str) -> Column:
    """Check whether a column has at least two distinct values. Unlike variance, this is exact."""
    return F.min(column) < F.max(column)


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    coefficient = F.try_divide(
        F.covar_pop(x_col, y_col), F.stddev_pop(x_col) * F.stddev_pop(y_col)
    )
    return F.when(has_variation(x_col) & has_variation(y_col), coefficient)
