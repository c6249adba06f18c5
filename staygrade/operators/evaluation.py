"""Regression metrics and diagnostics. Inputs must contain ``y_true`` and ``y_pred``; ``by`` lists
the columns that identify each model and may be empty for a single model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    row_number,
    stddev_pop,
    struct,
    when,
)

from staygrade.functions import metrics
from staygrade.operators.joins import lookup_join

BINS = 20
PREVIEW_ROWS = 10
SPLITS = ("train", "test")
SUMMARY_METRICS = {"rmse": metrics.rmse, "mae": metrics.mae, "r2": metrics.r2}


def regression_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``mse``, ``rmse``, ``mae`` and ``r2`` for each group."""
    return scored_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        metrics.mse().alias("mse"),
        *(metric_func().alias(name) for name, metric_func in SUMMARY_METRICS.items()),
    )


def metrics_by_split(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute metrics per group, pivoted by split into columns ``train_rmse`` through ``test_r2``.

    Metrics are null for an empty split.
    """
    return (
        regression_metrics(scored_df, [*by, "split"])
        .groupBy(*by)
        .agg(
            *(
                F.max(when(col("split") == split, col(name))).alias(f"{split}_{name}")
                for split in SPLITS
                for name in SUMMARY_METRICS
            )
        )
    )


def metrics_summary(split_metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``metrics_by_split`` to one row per ``metric``, with ``train`` and ``test``."""
    metric_structs = (
        struct(
            lit(name).alias("metric"),
            *(col(f"{split}_{name}").alias(split) for split in SPLITS),
        )
        for name in SUMMARY_METRICS
    )
    return split_metrics_df.select(*by, inline(array(*metric_structs)))


def value_range(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the min and max of the actual values, the predicted values and both combined."""
    return scored_df.groupBy(*by).agg(
        F.min("y_true").alias("actual_min"),
        F.max("y_true").alias("actual_max"),
        F.min("y_pred").alias("predicted_min"),
        F.max("y_pred").alias("predicted_max"),
        least(F.min("y_true"), F.min("y_pred")).alias("joint_min"),
        greatest(F.max("y_true"), F.max("y_pred")).alias("joint_max"),
    )


def comparison_columns() -> list[Column]:
    """Return the ``actual``, ``predicted`` and ``difference`` (residual) columns."""
    return [
        col("y_true").alias("actual"),
        col("y_pred").alias("predicted"),
        metrics.residual().alias("difference"),
    ]


def preview_predictions(
    scored_df: DataFrame, by: Sequence[str], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` predictions per group, ordered by ``id``. Spark applies the
    per-group limit within each partition before the shuffle."""
    position = row_number().over(Window.partitionBy(*by).orderBy("id"))
    preview_df = scored_df.withColumn("position", position).filter(
        col("position") <= limit
    )
    return preview_df.select(*by, "position", "id", *comparison_columns())


def _with_bounds(scored_df: DataFrame, by: Sequence[str], prefix: str) -> DataFrame:
    bounds = value_range(scored_df, by).selectExpr(
        *by, f"{prefix}_min AS lo", f"{prefix}_max AS hi"
    )
    return lookup_join(scored_df, bounds, by)


def _bin(col_name: str, bins: int) -> Column:
    return metrics.equal_width_bin(col(col_name), col("lo"), col("hi"), bins)


def residual_profile(
    scored_df: DataFrame, by: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute the residual mean and standard deviation per equal-width bin of ``y_pred``."""
    return (
        _with_bounds(scored_df, by, "predicted")
        .groupBy(*by, _bin("y_pred", bins).alias("bin"))
        .agg(
            count("*").alias("n_rows"),
            avg("y_pred").alias("mean_predicted"),
            avg(metrics.residual()).alias("mean_residual"),
            stddev_pop(metrics.residual()).alias("sd_residual"),
        )
    )


def actual_vs_predicted(
    scored_df: DataFrame, by: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute a 2D histogram of actual vs. predicted values, with the same range on both axes.

    This is a bounded-size alternative to a scatter plot.
    """
    axes = [
        _bin("y_true", bins).alias("actual_bin"),
        _bin("y_pred", bins).alias("predicted_bin"),
    ]
    return (
        _with_bounds(scored_df, by, "joint")
        .groupBy(*by, *axes)
        .agg(
            count("*").alias("n_rows"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
        )
    )
