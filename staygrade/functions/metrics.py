"""Regression metrics as aggregate expressions over ``y_true`` and ``y_pred``.

All support partial aggregation, so they work with any grouping, in batch and streaming queries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def residual(actual: str = "y_true", predicted: str = "y_pred") -> Column:
    """Actual minus predicted, per row."""
    return col(actual) - col(predicted)


def mse(actual: str = "y_true", predicted: str = "y_pred") -> Column:
    """Mean squared error."""
    error = residual(actual, predicted)
    return avg(error * error)


def rmse(actual: str = "y_true", predicted: str = "y_pred") -> Column:
    """Root mean squared error."""
    return sqrt(mse(actual, predicted))


def mae(actual: str = "y_true", predicted: str = "y_pred") -> Column:
    """Mean absolute error."""
    return avg(F.abs(residual(actual, predicted)))


def r2(actual: str = "y_true", predicted: str = "y_pred") -> Column:
    """Coefficient of determination (R-squared), using the label variance of the evaluated rows.

    Constant labels have zero variance: they score 1 for a perfect fit and 0 otherwise.
    """
    mean_squared_error = mse(actual, predicted)
    is_constant = F.min(actual) == F.max(actual)
    return when(is_constant, (mae(actual, predicted) == 0).cast("double")).otherwise(
        1 - try_divide(mean_squared_error, var_pop(actual))
    )


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the 0-based bin index. ``high`` is in the last bin; a zero-width range has one bin."""
    bin_index = least(floor((value - low) / (high - low) * num_bins), lit(num_bins - 1))
    return when(high == low, 0).otherwise(bin_index).cast("int")
