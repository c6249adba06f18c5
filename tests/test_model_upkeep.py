"""Tests for scoring new listings, detecting feature drift and retraining."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from staygrade.functions import parsing
from staygrade.listings import LIST_COLUMNS, RATING
from staygrade.plans import drift, retraining, scoring
from staygrade.plans.featurizer import PreparationOptions
from staygrade.plans.incremental import CurrentListings
from staygrade.plans.model_store import RatingModel
from staygrade.plans.preparation import build_city_features
from staygrade.queries import feed
from tests import brute_force
from tests.odd_tables import city_table, make_delivery, feed_table, make_listing
from tests.support import assert_rows_equal, collect_dicts
from tests.test_linear import fit_reference_featurizer


def fit_reference_model(raw_rows):
    """Return a batch featurizer and a least-squares model, both fitted on ``raw_rows``."""
    featurize = fit_reference_featurizer(raw_rows)
    features = [
        name
        for name in featurize(raw_rows[0])
        if name not in (RATING, "number_of_reviews")
    ]
    model = brute_force.LeastSquares(list(map(featurize, raw_rows)), features)
    return lambda rows: list(map(featurize, rows)), model


def test_feature_drift_matches_reference(spark, odd_dir):
    train_rows = brute_force.distinct_reviewed_rows(odd_dir)
    deliveries = brute_force.deliveries(odd_dir)
    featurize, model = fit_reference_model(train_rows)
    feature_matrices = (
        brute_force.to_feature_matrix(featurize(rows), model.features).T
        for rows in (train_rows, deliveries)
    )
    expected = []
    for feature, scale, coefficient, baseline, current in zip(
        model.features, model.scales, model.coefficients, *feature_matrices
    ):
        ks_distance = max(
            abs(np.mean(baseline <= v) - np.mean(current <= v))
            for v in np.union1d(baseline, current)
        )
        shift = (current.mean() - baseline.mean()) / scale
        expected.append(
            {
                "feature": feature,
                "n_train": len(baseline),
                "n_feed": len(current),
                "train_mean": baseline.mean(),
            }
            | {"feed_mean": current.mean(), "distance": ks_distance}
            | {"shift": shift, "effect": shift * coefficient}
        )
    assert_rows_equal(feed.feature_drift(spark, odd_dir), expected)


def test_retrained_model_is_fitted_on_training_rows_only(spark, odd_dir):
    actual = {
        (row["city"], row["listing_id"]): row
        for row in collect_dicts(feed.retrain_on_feed(spark, odd_dir))
    }
    deliveries = sorted(
        brute_force.deliveries(odd_dir),
        key=lambda r: (r["captured_at"], r["delivery_id"]),
    )
    existing = {
        (row["city"], row["listing_id"]): row for row in brute_force.city_rows(odd_dir)
    }
    latest = existing | {(row["city"], row["listing_id"]): row for row in deliveries}
    keys = sorted(
        key
        for key, row in latest.items()
        if key[1] is not None and brute_force.filter_reviewed([row])
    )
    test_keys = [key for key in keys if actual[key]["split"] == "test"]
    assert sorted(actual) == keys and not existing.keys() & test_keys
    assert len(test_keys) == math.ceil(len(keys - existing.keys()) / 5)

    rmse = {}
    train_rows = [latest[key] for key in keys if key not in test_keys]
    for name, raw_rows in {
        "pred_v1": brute_force.distinct_reviewed_rows(odd_dir),
        "pred_v2": train_rows,
    }.items():
        featurize, model = fit_reference_model(raw_rows)
        predictions = model.predict(featurize(map(latest.get, keys)))
        np.testing.assert_allclose(
            [actual[key][name] for key in keys], predictions, atol=1e-6
        )
        rmse[name] = model.metrics(featurize(map(latest.get, test_keys)))["rmse"]
    assert {row["promoted"] for row in actual.values()} == {
        rmse["pred_v2"] < rmse["pred_v1"]
    }


@pytest.mark.parametrize("n_new", [0, 20])
def test_promotes_model_only_if_better_and_fully_saved(
    spark, folder, monkeypatch, n_new
):
    cities = {
        "New York": spark.createDataFrame(
            city_table([make_listing(listing_id=n) for n in (1, 2)])
        )
    }
    deliveries = [
        make_delivery(n, listing_id=9 + n, beds=n % 4.0, **{RATING: n % 4.0})
        for n in range(n_new)
    ]
    feed_path = f"{folder}/feed.parquet"
    v1_path = f"{folder}/v1"
    spark.createDataFrame(
        feed_table([*deliveries, make_delivery(99, listing_id=None)])
    ).write.parquet(feed_path)
    scoring.fit_listing_model(cities).save(spark, v1_path)
    table = CurrentListings(spark, f"{folder}/stored")
    table.start(cities)

    def simulate_failure(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(RatingModel, "add_to", simulate_failure)
        retraining.retrain(table, feed_path, v1_path, folder)
    assert retraining.get_active_model_path(spark, folder) == v1_path
    monkeypatch.setattr(table, "merge", simulate_failure)
    results = retraining.retrain(table, feed_path, v1_path, folder)
    assert (
        results.details["promoted"] == bool(n_new) and table.quarantined().count() == 1
    )
    assert retraining.get_active_model_path(spark, folder) == (
        f"{folder}/v2/model" if n_new else v1_path
    )


def test_retraining_parses_each_list_column_once(spark, folder, monkeypatch):
    cities = {
        "New York": spark.createDataFrame(city_table([make_listing(listing_id=1)]))
    }
    feed_path = f"{folder}/feed.parquet"
    v1_path = f"{folder}/v1"
    spark.createDataFrame(feed_table([make_delivery(1, listing_id=2)])).write.parquet(
        feed_path
    )
    scoring.fit_listing_model(cities).save(spark, v1_path)
    table = CurrentListings(spark, f"{folder}/stored")
    table.start(cities)
    parse_calls, parse = [], parsing.parse_string_list
    monkeypatch.setattr(
        parsing,
        "parse_string_list",
        lambda column: parse_calls.append(column) or parse(column),
    )
    retraining.retrain(table, feed_path, v1_path, folder)
    assert len(parse_calls) == len(LIST_COLUMNS)


def test_feature_is_optional_only_if_missing_from_a_training_city(spark, folder):
    rows = [
        make_listing(host_since=f"0{n}/02/2024", **{RATING: float(n)})
        for n in range(1, 5)
    ]
    city_df = spark.createDataFrame(city_table(rows)).withColumn("floor", lit(1))
    options = PreparationOptions(date_layouts={"host_since": "dd/MM/yyyy"})
    prepared = build_city_features(
        {"A": city_df, "B": city_df.withColumn("lifts", lit(0))}, options
    )
    scoring.fit_prepared(prepared).save(spark, f"{folder}/model")

    new_df = city_df.withColumn("city", lit("A"))
    scored = scoring.score_listings(
        new_df, f"{folder}/model", f"{folder}/scores", [RATING]
    )
    assert scored.details["absent"] == ["lifts"] and scored.read("unreadable").isEmpty()
    # The rating depends on the date, so this also checks that the saved model applies its date format.
    assert all(
        row.y_pred == pytest.approx(row[RATING])
        for row in scored.read("predictions").collect()
    )
    model = RatingModel.load(spark, f"{folder}/model")
    with pytest.raises(ValueError, match="lacks the columns floor"):
        model.score_raw(new_df.drop("floor"), ["row_no"])
    empty_feed_drift = drift.feature_drift(
        model, prepared.table, new_df.limit(0)
    ).collect()
    assert {row[1:3] + row[4:] for row in empty_feed_drift} == {
        (8, 0, None, None, None, None)
    }
