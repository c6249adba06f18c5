"""Least-squares regression with an intercept on standardized features.

Indicator features are often constant or duplicated, so the solution may not be unique. These
functions return the minimum-norm solution, which MLlib's solvers do not guarantee.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, count, expr, pandas_udf

from staygrade.functions.columns import column, quoted
from staygrade.models.moments import Moments, compute_moments
from staygrade.models.scaler import Scaler
from staygrade.operators.projections import require_columns
from staygrade.session import create_local_df

INTERCEPT = "(intercept)"
# Eigenvalues below this fraction of the largest are treated as floating-point noise.
_RANK_TOLERANCE = 1e-12


def _solve_standardized_weights(covariance: np.ndarray) -> np.ndarray:
    """Solve for standardized weights from one or a batch of covariance matrices (label last)."""
    stddevs = np.sqrt(np.diagonal(covariance, axis1=-2, axis2=-1)[..., :-1])
    inv_stddevs = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    correlation = (
        covariance[..., :-1, :-1] * inv_stddevs[..., None] * inv_stddevs[..., None, :]
    )
    pseudoinverse = np.linalg.pinv(correlation, _RANK_TOLERANCE, hermitian=True)
    weights = np.einsum(
        "...ij,...j->...i", pseudoinverse, covariance[..., :-1, -1] * inv_stddevs
    )
    return np.where(stddevs > 0, weights, 0.0)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with its scaler and one coefficient per standardized feature."""

    scaler: Scaler
    coefficients: list[float]
    intercept: float

    @classmethod
    def from_moments(
        cls, moments: Moments, features: Sequence[str], label: str
    ) -> Self:
        weights = _solve_standardized_weights(
            moments.select([*features, label]).covariance
        )
        (intercept,) = Scaler.from_moments(moments.select([label])).means
        return cls(
            Scaler.from_moments(moments.select(features)), weights.tolist(), intercept
        )

    @property
    def features(self) -> list[str]:
        return self.scaler.features

    @property
    def slopes(self) -> list[float]:
        """The change in prediction per unit of each unscaled feature."""
        return [
            weight / scale
            for weight, scale in zip(self.coefficients, self.scaler.scales)
        ]

    def prediction(self) -> Column:
        """Build the prediction as a Spark SQL expression over the unscaled feature columns."""
        terms = zip(self.features, self.scaler.means, self.slopes)
        products = [
            f"({quoted(name)} - {mean!r}D) * {slope!r}D" for name, mean, slope in terms
        ]
        return expr(_balanced_sum([f"{self.intercept!r}D", *products]))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``y_pred`` column. Features are matched by name."""
        require_columns(df.columns, self.features, "the table to score")
        return df.withColumn("y_pred", self.prediction())

    def rmse(self, moments: Moments | None, label: str) -> float | None:
        """Compute the RMSE on a dataset from its moments alone, or return None if it is empty."""
        if moments is None:
            return None
        stats = moments.select([*self.features, label])
        residual_coefs = np.append(np.negative(self.slopes), 1)
        bias = residual_coefs @ (stats.mean - [*self.scaler.means, self.intercept])
        return float(
            np.sqrt(
                max(residual_coefs @ stats.covariance @ residual_coefs, 0) + bias**2
            )
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        rows = [*zip(self.features, self.coefficients), (INTERCEPT, self.intercept)]
        return create_local_df(spark, rows, "feature string, coefficient double")

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """Return all parameters needed for inference, with one row per feature."""
        params = zip(
            self.features, self.scaler.means, self.scaler.scales, self.coefficients
        )
        rows = [(*row, self.intercept, self.scaler.n_rows) for row in params]
        param_schema = "mean double, scale double, coefficient double, intercept double"
        return create_local_df(
            spark, rows, f"feature string, {param_schema}, n_rows long"
        )

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> Self:
        return cls(Scaler(**data["scaler"]), data["coefficients"], data["intercept"])


def _balanced_sum(terms: Sequence[str]) -> str:
    # Balance the expression tree: a thousand chained additions would overflow the analyzer's stack.
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"


def fit_linear(train: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit the scaler and the coefficients in a single pass."""
    moments = compute_moments(train, [*features, label])
    if moments is None:
        raise ValueError("there is no training row to fit")
    return LinearModel.from_moments(moments, features, label)


def descend(
    moments: Moments,
    features: Sequence[str],
    label: str,
    epochs: int,
    learning_rate: float,
) -> Iterator[LinearModel]:
    """Run full-batch gradient descent, yielding the initial model and the model after each epoch.

    The gradient is computed from the moments, so epochs do not rescan the data.
    """
    scaler = Scaler.from_moments(moments.select(features))
    (intercept,) = Scaler.from_moments(moments.select([label])).means
    scales = np.append(scaler.scales, 1)
    cov = moments.select([*features, label]).covariance / np.outer(scales, scales)
    weights = np.zeros(len(features))
    for _ in range(epochs + 1):
        yield LinearModel(scaler, weights.tolist(), intercept)
        weights = weights + 2 * learning_rate * (cov[:-1, -1] - cov[:-1, :-1] @ weights)


def predict_by_group(
    df: DataFrame, group_col: str, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Add a ``y_pred`` column using the model for each row's group.

    The models must share the same features and be few enough to broadcast.
    """
    rows = [
        (key, model.intercept, model.scaler.means, model.slopes)
        for key, model in models.items()
    ]
    schema = (
        "_group string, _intercept double, _means array<double>, _slopes array<double>"
    )
    models_df = create_local_df(df.sparkSession, rows, schema)
    features = next(iter(models.values())).features if models else []
    products = [
        f"({quoted(name)} - _means[{i}]) * _slopes[{i}]"
        for i, name in enumerate(features)
    ]
    joined_df = df.join(
        broadcast(models_df), column(group_col).cast("string") == col("_group")
    )
    prediction = expr(_balanced_sum(["_intercept", *products]))
    return joined_df.withColumn("y_pred", prediction).drop(*models_df.columns)


def fit_per_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    label: str,
    min_rows: int = 1,
) -> DataFrame:
    """Fit one small linear model per group, for any number of groups.

    Returns each group's ``n_rows``, ``intercept``, standardized ``coefficients`` and training
    ``rmse``. Spark aggregates the covariances; only those are sent to Python and solved in batches.
    """
    names = [*features, label]
    upper = np.triu_indices(len(names))

    @pandas_udf("coefficients array<double>, rmse double")
    def solve(covariances: pd.Series) -> pd.DataFrame:
        matrices = np.empty((len(covariances), len(names), len(names)))
        matrices[:, upper[0], upper[1]] = matrices[:, upper[1], upper[0]] = np.stack(
            covariances
        )
        weights = _solve_standardized_weights(matrices)
        stddevs = np.sqrt(np.diagonal(matrices, axis1=1, axis2=2)[:, :-1])
        explained_variance = (
            weights * matrices[:, :-1, -1] / np.where(stddevs > 0, stddevs, 1)
        )
        residual_variance = np.maximum(
            matrices[:, -1, -1] - explained_variance.sum(axis=1), 0
        )
        return pd.DataFrame(
            {"coefficients": list(weights), "rmse": np.sqrt(residual_variance)}
        )

    def covariance_expr(a: str, b: str) -> Column:
        a, b = quoted(a), quoted(b)
        return expr(
            f"if(min({a}) = max({a}) OR min({b}) = max({b}), 0D, covar_pop({a}, {b}))"
        )

    pairs = combinations_with_replacement(names, 2)
    stats_df = df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg(column(label)).alias("intercept"),
        array(*(covariance_expr(a, b) for a, b in pairs)).alias("covariances"),
    )
    fits_df = stats_df.where(col("n_rows") >= min_rows).withColumn(
        "fit", solve("covariances")
    )
    return fits_df.select(*by, "n_rows", "intercept", "fit.*")
