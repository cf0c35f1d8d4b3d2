"""Aggregates that return null when undefined. Spark's built-ins raise on zero variance in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(F.sum(numerator), F.sum(denominator))


def is_non_constant(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values, avoiding the rounding error of a variance > 0 check."""
    return F.min(value) != F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant across those pairs."""
    x, y = _complete_pairs(x, y)
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def slope(y: Column, x: Column) -> Column:
    """Return the least-squares slope of y on x (fitted with an intercept), or null if x is constant."""
    x, y = _complete_pairs(x, y)
    return F.when(is_non_constant(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def _complete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    return F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
