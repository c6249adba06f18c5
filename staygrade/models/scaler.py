"""Standardize features using the training set's mean and population standard deviation.

Spark's ``StandardScaler`` divides by n - 1 and always maps a feature that was constant in training
to 0. This scaler divides by n, uses a scale of 1 for constant features, and keeps named columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, stddev_pop

from staygrade.functions.columns import quoted
from staygrade.models.moments import Moments
from staygrade.operators.projections import require_columns
from staygrade.session import create_local_df

STATS_SCHEMA = (
    "feature string, n_rows long, mean double, scale double, constant boolean"
)


@dataclass(frozen=True)
class Scaler:
    features: list[str]
    n_rows: int
    means: list[float]
    scales: list[float]
    constant: list[bool]

    @classmethod
    def from_figures(
        cls,
        features: Sequence[str],
        n_rows: int,
        means: np.ndarray,
        stddevs: np.ndarray,
        min_values: np.ndarray,
        max_values: np.ndarray,
    ) -> Self:
        """Build a scaler from summary statistics.

        Constant features are detected by ``min == max``, which is unaffected by rounding error.
        """
        is_constant = min_values == max_values
        scales = np.where(~is_constant & (stddevs > 0), stddevs, 1.0)
        stats = np.where(is_constant, min_values, means), scales, is_constant
        return cls(list(features), n_rows, *(values.tolist() for values in stats))

    @classmethod
    def from_moments(cls, moments: Moments) -> Self:
        stddevs = np.sqrt(np.diag(moments.covariance))
        stats = moments.mean, stddevs, moments.minimum, moments.maximum
        return cls.from_figures(moments.names, moments.count, *stats)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with ``(value - mean) / scale``."""
        require_columns(df.columns, self.features, "the table to scale")
        scaled_cols = {
            name: expr(f"({quoted(name)} - {mean!r}D) / {scale!r}D")
            for name, mean, scale in zip(self.features, self.means, self.scales)
        }
        return df.withColumns(scaled_cols)

    def stats_table(self, spark: SparkSession) -> DataFrame:
        stats = zip(self.features, self.means, self.scales, self.constant)
        rows = [(name, self.n_rows, *rest) for name, *rest in stats]
        return create_local_df(spark, rows, STATS_SCHEMA)


def fit_scaler(train: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler with a single aggregation in the JVM.

    Grouping by feature keeps the generated code small for any number of features.
    """
    casts_sql = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in features)
    agg_funcs = (avg, stddev_pop, F.min, F.max)
    rows = (
        train.selectExpr(f"posexplode(array({casts_sql})) AS (feature, value)")
        .groupBy("feature")
        .agg(count("*"), count("value"), *(agg_func("value") for agg_func in agg_funcs))
        .collect()
    )
    if not rows:
        raise ValueError("there is no training row to learn a scale from")
    _, n_rows, n_non_null, *stats = np.array(sorted(map(tuple, rows)), dtype=float).T
    is_valid = (n_non_null == n_rows) & np.isfinite(stats).all(axis=0)
    if not is_valid.all():
        raise ValueError(
            f"{features[is_valid.argmin()]} holds a missing or infinite value"
        )
    return Scaler.from_figures(features, int(n_rows[0]), *stats)
