"""Retrain on newly delivered listings and promote the candidate only if it has lower test RMSE."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from staygrade.listings import RATING
from staygrade.operators.evaluation import regression_metrics
from staygrade.operators.ordering import row_positions
from staygrade.operators.splits import held_out
from staygrade.plans import cleaning
from staygrade.plans.featurizer import PreparationOptions
from staygrade.plans.incremental import LISTING_KEY, RECORD_COLUMNS, CurrentListings
from staygrade.plans.model_store import RatingModel
from staygrade.plans.preparation import (
    featurize,
    materialize_with_ids,
    with_inferred_date_formats,
)
from staygrade.plans.scoring import to_scoring_options, fit_prepared
from staygrade.sources import editions, filesystem
from staygrade.sources.datasets import version_path
from staygrade.sources.tables import load_table


def retrain(
    listings: CurrentListings,
    feed_path: str,
    current_model_path: str,
    output_dir: str,
    version: str = "v2",
    options: PreparationOptions = PreparationOptions(),
) -> editions.Edition:
    """Merge a feed into the stored listings, train a candidate and compare it to the current model.

    The test set is sampled from the reviewed listings inserted by the feed, so neither model has
    seen it. The returned edition contains ``predictions`` for all reviewed listings and test
    ``metrics`` for both models. Its manifest records whether the candidate was ``promoted``; the
    result of ``get_active_model_path`` changes only on promotion. A restart skips stages that
    already completed with the same inputs.
    """
    spark = listings.spark
    version_dir = version_path(output_dir, version)
    if editions.find_latest(spark, f"{output_dir}/in_use") is None:
        editions.publish_details(
            spark, f"{output_dir}/in_use", model=current_model_path
        )

    settings = {"feed": filesystem.signature(spark, feed_path), **asdict(options)}
    if not (
        split_edition := editions.find_latest_with_settings(
            spark, f"{version_dir}/listings", settings
        )
    ):
        listings.merge(load_table(spark, feed_path))
        with editions.publish(
            spark, f"{version_dir}/listings", settings=settings
        ) as split_edition:
            split_edition.write(
                "rows",
                _hold_out_new_listings(
                    cleaning.drop_unreviewed(listings.read()), options
                ),
            )
    listings_df = split_edition.read("rows")
    candidate_path = f"{version_dir}/model"

    settings = {"data": split_edition.folder}
    if not editions.find_latest_with_settings(spark, candidate_path, settings):
        _fit(listings_df.filter("split = 'train'"), options).save(
            spark, candidate_path, settings=settings
        )

    model_paths = {"current": current_model_path, "candidate": candidate_path}
    settings = {
        role: editions.require_latest(spark, path).folder
        for role, path in model_paths.items()
    }
    if not (
        results := editions.find_latest_with_settings(
            spark, f"{version_dir}/results", settings
        )
    ):
        with editions.publish(
            spark, f"{version_dir}/results", settings=settings
        ) as results:
            _compare_models(listings_df, model_paths, results)
    if (
        results.details["promoted"]
        and get_active_model_path(spark, output_dir) == current_model_path
    ):
        editions.publish_details(
            spark, f"{output_dir}/in_use", model=candidate_path, version=version
        )
    return results


def get_active_model_path(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the model to load for scoring."""
    return editions.require_latest(spark, f"{output_dir}/in_use").details["model"]


def _hold_out_new_listings(
    reviewed: DataFrame, options: PreparationOptions
) -> DataFrame:
    is_new = col("status") == "inserted"
    is_held_out = held_out(
        reviewed.filter(is_new), LISTING_KEY, options.test_share, options.seed, "test"
    )
    split = when(is_new & is_held_out, "test").otherwise("train").alias("split")
    # Store list columns parsed to avoid reparsing them for training and for each model's scoring.
    parsed = cleaning.parse_lists(reviewed)
    return parsed.select(*RECORD_COLUMNS, "status", split).drop("description")


def _fit(train: DataFrame, options: PreparationOptions) -> RatingModel:
    options = with_inferred_date_formats(train, options)
    materialized = materialize_with_ids(
        train, row_positions(train, LISTING_KEY), LISTING_KEY, options
    )
    return fit_prepared(
        featurize(materialized, LISTING_KEY, to_scoring_options(options))
    )


def _compare_models(
    listings_df: DataFrame, model_paths: dict[str, str], results: editions.Edition
) -> None:
    scored = listings_df.withColumn("y_true", col(RATING))
    for role, path in model_paths.items():
        predictions = RatingModel.load(results.spark, path).score_raw(
            scored, scored.columns
        )
        scored = predictions.withColumnRenamed("y_pred", role)
    results.write(
        "predictions",
        scored.select(*LISTING_KEY, "status", "split", "y_true", *model_paths),
    )

    test = results.read("predictions").filter("split = 'test'")
    metrics = regression_metrics(
        test.unpivot("y_true", list(model_paths), "model", "y_pred"), ["model"]
    )
    results.write("metrics", metrics.drop("mse"), "csv")
    rmse_by_model = dict(results.read("metrics").select("model", "rmse").collect())
    results.details["promoted"] = (
        bool(rmse_by_model) and rmse_by_model["candidate"] < rmse_by_model["current"]
    )
