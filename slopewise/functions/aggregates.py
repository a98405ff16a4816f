"""Aggregate expressions for dispersion and prediction error that also handle degenerate groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)


def is_constant(col_name: str) -> Column:
    """Check whether all values are equal. Variance merged across tasks can be nonzero due to rounding error."""
    return F.min(col_name) == F.max(col_name)


def sample_std(col_name: str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    return (
        when(count(col_name) < 2, None)
        .when(is_constant(col_name), 0.0)
        .otherwise(stddev_samp(col_name))
    )


def population_std(col_name: str) -> Column:
    """Return the population standard deviation: exactly 0 if all values are equal."""
    return when(is_constant(col_name), 0.0).otherwise(stddev_pop(col_name))


def bias(actual: str, predicted: str) -> Column:
    """Return the mean error, which is positive when the model underpredicts."""
    return avg(col(actual) - col(predicted))


def mae(actual: str, predicted: str) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(col(actual) - col(predicted)))


def mse(actual: str, predicted: str) -> Column:
    """Return the mean squared error."""
    error = col(actual) - col(predicted)
    return avg(error * error)


def rmse(actual: str, predicted: str) -> Column:
    """Return the root mean squared error, bounded below by the MAE to guard against rounding error."""
    return greatest(sqrt(mse(actual, predicted)), mae(actual, predicted))


def r2_score(actual: str, predicted: str) -> Column:
    """Return R-squared (1 - SSE/SST), with SST computed around the group mean.

    The result is null for fewer than two rows. A constant target scores 1 if predicted perfectly and 0 otherwise.
    """
    mean_squared_error = mse(actual, predicted)
    return (
        when(count(actual) < 2, None)
        .when(is_constant(actual), (mean_squared_error == 0).cast("double"))
        .otherwise(1 - try_divide(mean_squared_error, var_pop(actual)))
    )
