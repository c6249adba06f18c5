"""Data profiling: missing values, summary statistics and correlations."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from staygrade.functions.columns import quoted
from staygrade.models.moments import compute_moments
from staygrade.operators.joins import lookup_join
from staygrade.operators.projections import drop_missing, long_form, nan_to_null
from staygrade.operators.quantiles import centred_ranks, exact_quantiles
from staygrade.session import run_in_parallel, create_local_df
from staygrade.sources.scratch import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def count_missing(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count null and NaN values per column and group."""
    aggs = (
        expr(f"count_if({quoted(name)} IS NULL) AS {quoted(name)}") for name in columns
    )
    counts_df = nan_to_null(df).groupBy(*by).agg(count("*").alias("n_rows"), *aggs)
    long_df = counts_df.unpivot([*by, "n_rows"], None, "column_name", "n_missing")
    missing_share = try_divide("n_missing", "n_rows").alias("missing_share")
    return long_df.select(*by, "column_name", "n_rows", "n_missing", missing_share)


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per column."""
    values_df = nan_to_null(long_form(df, columns))
    summary_df = values_df.groupBy("column_name").agg(
        count("value").alias("n_values"),
        count_if(col("value").isNull()).alias("n_missing"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("sd"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    names_df = create_local_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    quartiles_df = exact_quantiles(values_df, ["column_name"], "value", QUARTILES)
    return (
        names_df.join(summary_df, "column_name", "left")
        .join(quartiles_df, "column_name", "left")
        .fillna(0, ["n_values", "n_missing"])
        .select(
            "column_name",
            "n_values",
            "n_missing",
            "mean",
            "sd",
            "minimum",
            *QUARTILES,
            "maximum",
        )
    )


def label_correlations(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each feature's Pearson and Spearman correlation with the label.

    Only rows with both values are used. Ranking runs on distinct values rather than rows, so
    duplicates add no cost.
    """
    spark, by = df.sparkSession, ["feature"]
    cast_df = df.withColumn("_label", col(quoted(label_col)).cast("double"))
    xy_df = drop_missing(
        long_form(cast_df, features, ["_label"]).toDF("y", *by, "x"), ["x", "y"]
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = _correlation(covar_pop("x", "y"), var_pop("x"), var_pop("y"))
    pearson_df = xy_df.groupBy(*by).agg(
        count("*").alias("n_rows"), when(has_variance, pearson).alias("pearson")
    )

    counts_df = materialize(xy_df.groupBy(*by, "x", "y").count())
    x_ranks_df, y_ranks_df = run_in_parallel(
        spark,
        lambda: centred_ranks(counts_df, by, "x", "count", "a"),
        lambda: centred_ranks(counts_df, by, "y", "count", "b"),
    )
    ranked_df = lookup_join(
        lookup_join(counts_df, x_ranks_df, [*by, "x"]), y_ranks_df, [*by, "y"]
    )
    sums = (expr(f"sum(count * {product})") for product in ("a * b", "a * a", "b * b"))
    spearman_df = ranked_df.groupBy(*by).agg(_correlation(*sums).alias("spearman"))

    names_df = create_local_df(spark, [(name,) for name in features], "feature string")
    return (
        names_df.join(pearson_df, by, "left")
        .join(spearman_df, by, "left")
        .fillna(0, "n_rows")
    )


def _correlation(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    return try_divide(covariance, sqrt(variance_a) * sqrt(variance_b))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations for columns with no missing values.

    The correlation is null if either column is constant.
    """
    names = sorted(columns)
    moments = compute_moments(df, names)
    covariance = moments.covariance if moments else np.zeros((len(names), len(names)))
    stddev = np.sqrt(np.diag(covariance))
    rows = []
    for i, j in combinations(range(len(names)), 2):
        scale = stddev[i] * stddev[j]
        correlation = min(max(covariance[i, j] / scale, -1), 1) if scale else None
        rows.append((names[i], names[j], correlation))
    schema = "feature_a string, feature_b string, correlation double"
    return create_local_df(df.sparkSession, rows, schema)
