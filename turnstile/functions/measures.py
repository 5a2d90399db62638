"""Aggregate and unit conversion expressions shared by reports, statistics and model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def mean_where(
    condition: Column, column: str = "attendance", counts: str | None = None
) -> Column:
    """Aggregate: the mean of a column over the rows that meet the condition.

    If the column holds pre-aggregated sums, `counts` names the column with the number of values in each sum.
    """
    if counts:
        return try_divide(
            F.sum(when(condition, col(column))), F.sum(when(condition, col(counts)))
        )
    return avg(when(condition, col(column)))


def percent_above(value: Column, base: Column) -> Column:
    """Return the percentage by which `value` exceeds `base`; null if `base` is zero or null."""
    return try_divide((value - base) * 100, base)


def has_multiple_values(column: Column | str) -> Column:
    """Aggregate: whether a column has at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(column) < F.max(column)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: the Pearson correlation of two non-null columns; null if either is constant."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Aggregate: the mean absolute difference between actual and predicted values."""
    return avg(F.abs(actual - predicted))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Aggregate: the proportion of variance explained by the predictions; null if `actual` is constant."""
    residual = actual - predicted
    return when(
        has_multiple_values(actual),
        1 - try_divide(avg(residual * residual), var_pop(actual)),
    )


def celsius_to_fahrenheit(degrees_celsius: Column) -> Column:
    """Convert a temperature from Celsius to Fahrenheit."""
    return degrees_celsius * 9 / 5 + 32


def fahrenheit_to_celsius(degrees_fahrenheit: Column) -> Column:
    """Convert a temperature from Fahrenheit to Celsius."""
    return (degrees_fahrenheit - 32) * 5 / 9


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)
