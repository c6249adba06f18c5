"""Linear model studies that require multiple fits. A study's fits share one pass over the data."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct, when

from staygrade.listings import NIGHT_COLUMNS, RATING
from staygrade.models.linear import (
    LinearModel,
    descend,
    fit_per_group,
    predict_by_group,
)
from staygrade.models.moments import Moments, compute_moments_by_group
from staygrade.operators.evaluation import regression_metrics
from staygrade.operators.ordering import number_rows
from staygrade.operators.projections import drop_missing, fill_constant
from staygrade.plans import cleaning
from staygrade.plans.model_store import RatingModel
from staygrade.session import create_local_df
from staygrade.sources.datasets import SplitData
from staygrade.sources.scratch import materialize

EPOCHS = 100
LEARNING_RATE = 0.001
FOLDS = 5
MIN_SEGMENT_ROWS = 30
LOCATION_FEATURES = ("latitude", "longitude", "city_new_york")
SIZE_AND_PRICE_FEATURES = ("accommodates", "bathrooms", "bedrooms", "beds", "price")


def _split_moments(data: SplitData) -> tuple[Moments, Moments | None]:
    moments = compute_moments_by_group(
        data.all_pairs(), [*data.features, RATING], "split"
    )
    if "train" not in moments:
        raise ValueError("there is no training row to fit")
    return moments["train"], moments.get("test")


def train_gradient_descent(
    data: SplitData,
    model_path: str,
    epochs: int = EPOCHS,
    learning_rate: float = LEARNING_RATE,
) -> DataFrame:
    """Train by gradient descent, save the final model and return per-epoch metrics."""
    spark = data.x["train"].sparkSession
    train, test = _split_moments(data)
    history = []
    for epoch, model in enumerate(
        descend(train, data.features, RATING, epochs, learning_rate)
    ):
        weight_norm = float(np.linalg.norm(model.coefficients))
        history.append(
            (epoch, model.rmse(train, RATING), model.rmse(test, RATING), weight_norm)
        )
    RatingModel.trained_on(data, model).save(spark, model_path)
    schema = "epoch int, train_rmse double, test_rmse double, weight_norm double"
    return create_local_df(spark, history, schema)


def feature_groups(features: Sequence[str]) -> dict[str, Collection[str]]:
    """Return groups of related listing features, plus an empty baseline group."""

    def filter_by_prefix(*prefixes: str) -> list[str]:
        return [name for name in features if name.startswith(prefixes)]

    return {
        "none": (),
        "amenities": filter_by_prefix("amenities_"),
        "host": filter_by_prefix("host_"),
        "kind": filter_by_prefix("property_type_", "room_type_"),
        "nights": NIGHT_COLUMNS,
        "location": LOCATION_FEATURES,
        "size_and_price": SIZE_AND_PRICE_FEATURES,
    }


def run_feature_ablation(
    data: SplitData, groups: Mapping[str, Collection[str]]
) -> DataFrame:
    """Refit the model without each feature group and return the train and test RMSE."""
    train, test = _split_moments(data)
    results = []
    for group, dropped in groups.items():
        remaining = [name for name in data.features if name not in dropped]
        model = LinearModel.from_moments(train, remaining, RATING)
        results.append(
            (group, len(remaining), model.rmse(train, RATING), model.rmse(test, RATING))
        )
    schema = "dropped_group string, n_features int, train_rmse double, test_rmse double"
    return create_local_df(data.x["train"].sparkSession, results, schema)


def _with_training_counts(
    df: DataFrame, models: Mapping[str, LinearModel], join_key: str
) -> DataFrame:
    counts = [(name, model.scaler.n_rows) for name, model in models.items()]
    counts_df = create_local_df(
        df.sparkSession, counts, f"{join_key} string, n_train long"
    )
    return df.join(broadcast(counts_df), join_key)


def cross_validate(
    df: DataFrame, features: Sequence[str], n_folds: int = FOLDS
) -> DataFrame:
    """Run k-fold cross-validation, assigning rows to folds round-robin by ascending id."""
    fold = (col("_place") % n_folds).cast("string")
    folds_df = materialize(number_rows(df, ["id"], "_place").withColumn("fold", fold))
    moments_by_fold = compute_moments_by_group(folds_df, [*features, RATING], "fold")
    models = {}
    for held_out in moments_by_fold:
        if train_moments := [
            moments for name, moments in moments_by_fold.items() if name != held_out
        ]:
            models[held_out] = LinearModel.from_moments(
                reduce(add, train_moments), features, RATING
            )
    scored = predict_by_group(folds_df, "fold", models).withColumnRenamed(
        RATING, "y_true"
    )
    metrics = _with_training_counts(
        regression_metrics(scored, ["fold"]), models, "fold"
    )
    return metrics.selectExpr(
        "CAST(fold AS INT) AS fold",
        "n_train",
        "n_rows AS n_held_out",
        "rmse",
        "mae",
        "r2",
    )


def evaluate_cross_city_transfer(data: SplitData) -> DataFrame:
    """Fit one model per city, without location features, and evaluate each on both cities."""
    city = when(col("city_new_york") == 1, "New York").otherwise("Los Angeles")
    features = [name for name in data.features if name not in LOCATION_FEATURES]
    moments_by_city = compute_moments_by_group(
        data.pairs("train").withColumn("city", city), [*features, RATING], "city"
    )
    models = {
        name: LinearModel.from_moments(moments, features, RATING)
        for name, moments in moments_by_city.items()
    }
    predictions = array(
        *(struct(lit(name), model.prediction()) for name, model in models.items())
    )
    scored = data.pairs("test").select(
        city.alias("test_city"),
        col(RATING).alias("y_true"),
        inline(predictions.cast("array<struct<train_city: string, y_pred: double>>")),
    )
    metrics = regression_metrics(scored, ["train_city", "test_city"])
    return _with_training_counts(metrics, models, "train_city").selectExpr(
        "train_city", "test_city", "n_train", "n_rows AS n_test", "rmse", "mae", "r2"
    )


def fit_capacity_and_host_models(
    raw: DataFrame, min_rows: int = MIN_SEGMENT_ROWS
) -> DataFrame:
    """Regress the rating on capacity and host status within each city and property type."""
    segment_columns = ["city", "property_type"]
    reviewed = drop_missing(cleaning.drop_unreviewed(raw), segment_columns)
    features = {
        "accommodates": col("accommodates"),
        "superhost": cleaning.to_numeric("host_is_superhost"),
        "response_time": cleaning.to_numeric("host_response_time"),
    }
    required_columns = [
        *segment_columns,
        "accommodates",
        "host_is_superhost",
        "host_response_time",
        RATING,
    ]
    features_df = cleaning.drop_repeats(reviewed, required_columns).withColumns(
        features
    )
    fits = fit_per_group(
        fill_constant(features_df), segment_columns, list(features), RATING, min_rows
    )
    coefficients = (
        col("coefficients")[i].alias(f"coef_{name}") for i, name in enumerate(features)
    )
    return fits.select(*segment_columns, "n_rows", "intercept", *coefficients, "rmse")
