import math
from itertools import combinations

import numpy as np
import pytest

from staygrade.listings import HOST_COLUMNS, RATING
from staygrade.models.linear import fit_linear
from staygrade.models.scaler import fit_scaler
from staygrade.plans import linear_studies, stage_study
from staygrade.plans.featurizer import PreparationOptions
from staygrade.queries import inputs
from staygrade.queries.exploration import feature_correlation_matrix
from staygrade.queries.feed import score_new_listings
from staygrade.session import create_local_df
from staygrade.sources.datasets import SplitData
from staygrade.sources.tables import read_table
from tests import brute_force
from tests.brute_force import LeastSquares, load_labelled_split
from tests.support import assert_rows_equal, collect_dicts, read_table_rows


def test_scaler_uses_population_stddev_of_training_rows(spark):
    scaler = fit_scaler(
        create_local_df(spark, [(1, 0.1), (3, 0.1)], "a int, b double"), ["a", "b"]
    )
    scaled_df = scaler.transform(
        create_local_df(spark, [(1, 0.1), (5, 2.1)], "a int, b double")
    )
    assert list(map(tuple, scaled_df.collect())) == [(-1, 0), (3, 2)]


def test_fit_is_accurate_with_large_offset_and_many_partitions(spark):
    df = spark.range(0, 7000, numPartitions=70).selectExpr(
        "1e9 + id % 7 AS a", "id % 5 AS `b.c`"
    )
    df = df.selectExpr("*", "2 * (a - 1e9) - `b.c` + 1 AS y")
    model = fit_linear(df, ["a", "b.c"], "y")
    assert model.slopes == pytest.approx([2, -1], abs=1e-7)
    assert model.predict(df).filter("abs(y - y_pred) > 1e-5").isEmpty()


def test_rejects_invalid_training_data(spark):
    df = create_local_df(
        spark, [(1, 1, 1), (2, None, 2)], "id long, a double, y double"
    )
    with pytest.raises(Exception, match="a holds a missing"):
        fit_linear(df, ["a"], "y")
    with pytest.raises(ValueError, match="no training row"):
        fit_linear(df.limit(0), ["a"], "y")
    with pytest.raises(ValueError, match="lacks the columns a"):
        fit_linear(df.dropna(), ["a"], "y").predict(df.drop("a"))
    with pytest.raises(ValueError, match="features differ in a"):
        SplitData({"train": df, "test": df.drop("a")}, {})


def test_feature_group_sizes_for_sample_tables(sample_dir):
    groups = linear_studies.feature_groups(load_labelled_split(sample_dir, "test")[1])
    assert [len(group) for group in groups.values()] == [0, 50, 11, 9, 8, 3, 5]


def test_correlation_matrix(spark, data_dir):
    rows = read_table_rows(data_dir, "x_train")
    features = sorted(list(rows[0])[1:])
    columns = dict(zip(features, brute_force.to_feature_matrix(rows, features).T))
    expected = [
        {"feature_a": a, "feature_b": b, "correlation": None}
        for a, b in combinations(features, 2)
    ]
    for pair in expected:
        a, b = columns[pair["feature_a"]], columns[pair["feature_b"]]
        if np.ptp(a) and np.ptp(b):
            pair["correlation"] = np.corrcoef(a, b)[0, 1]
    assert_rows_equal(feature_correlation_matrix(spark, data_dir), expected)


def fit_reference_featurizer(rows):
    vocabulary, get_labels = brute_force.fit_indicator_encoder(rows)
    zero_indicators = dict.fromkeys(vocabulary, 0)
    return (
        lambda row: brute_force.numbers(row)
        | zero_indicators
        | dict.fromkeys(get_labels(row), 1)
    )


def test_new_listing_scores_match_reference_model(spark, data_dir):
    rows = brute_force.distinct_reviewed_rows(data_dir)
    featurize = fit_reference_featurizer(rows)
    feed = brute_force.deliveries(data_dir)
    features = [
        name for name in featurize(rows[0]) if name not in (RATING, "number_of_reviews")
    ]
    model = LeastSquares(list(map(featurize, rows)), features)
    predictions = model.predict(list(map(featurize, feed)))
    expected = [
        {
            "delivery_id": row["delivery_id"],
            "listing_id": row["listing_id"],
            "y_pred": y_pred,
        }
        for row, y_pred in zip(feed, predictions)
    ]
    assert_rows_equal(score_new_listings(spark, data_dir), expected)


def test_stage_ablation_evaluates_all_variants_on_same_holdout(spark, odd_dir):
    rows_by_key = {
        (row["city"], row["row_no"]): row for row in brute_force.city_rows(odd_dir)
    }
    train, test = (
        [
            rows_by_key[key]
            for key in sorted(split_df.select(*inputs.CITY_ROW_KEY).collect())
        ]
        for split_df in stage_study.hold_out_listings(
            inputs.load_city_rows(spark, odd_dir), 0.2, 42
        )
    )
    distinct_rows = brute_force.distinct(train)
    assert len(test) == math.ceil(len(brute_force.distinct_reviewed_rows(odd_dir)) / 5)
    assert len(brute_force.distinct(train + test)) == len(distinct_rows) + len(test)

    ablation_df = stage_study.run_stage_ablation(
        inputs.load_city_tables(spark, odd_dir),
        PreparationOptions(draw_host_values=False),
    )
    actual = {row.pop("stage_off"): row for row in collect_dicts(ablation_df)}
    reviewed_rows = brute_force.filter_reviewed(distinct_rows)
    featurize = fit_reference_featurizer(reviewed_rows)
    features = [name for name in featurize(reviewed_rows[0]) if name != RATING]
    metrics = LeastSquares(list(map(featurize, reviewed_rows)), features).metrics(
        list(map(featurize, test))
    )
    sizes = {
        "n_train": len(reviewed_rows),
        "n_features": len(features),
        "n_test": len(test),
    }
    assert actual["none"] == pytest.approx(sizes | metrics)
    assert actual["drop_repeats"]["n_train"] == len(brute_force.filter_reviewed(train))
    assert actual["handle_missing"]["n_train"] == len(distinct_rows)
    assert actual["convert_types"]["n_features"] == 18
    assert {row["n_test"] for row in actual.values()} == {len(test)}


def test_stage_ablation_hashes_and_parses_each_listing_once(
    spark, odd_dir, monkeypatch
):
    split_dfs = stage_study.hold_out_listings(
        inputs.load_city_rows(spark, odd_dir), 0.2, 42
    )
    assert dict(split_dfs[1].dtypes)["amenities"] == "array<string>"

    def raise_with_columns(df, *_):
        raise RuntimeError(" ".join(df.columns))

    monkeypatch.setattr(stage_study, "hold_out_listings", lambda *_: split_dfs)
    monkeypatch.setattr(stage_study, "row_ids", raise_with_columns)
    with pytest.raises(RuntimeError, match="^source_no row_no digest$"):
        stage_study.run_stage_ablation(inputs.load_city_tables(spark, odd_dir))


def test_fit_passes_values_to_map_in_arrow_as_single_array(spark, monkeypatch):
    train_df = spark.range(50).selectExpr(
        "int(id) AS a", "id % 2 = 0 AS b", "3 * id + 1.5 AS y"
    )
    captured_dtypes = []
    map_in_arrow = type(train_df).mapInArrow
    monkeypatch.setattr(
        type(train_df),
        "mapInArrow",
        lambda df, *args: captured_dtypes.extend(df.dtypes) or map_in_arrow(df, *args),
    )
    assert fit_linear(train_df, ["a", "b"], "y").slopes == pytest.approx(
        [3, 0], abs=1e-9
    )
    assert [dtype for _, dtype in captured_dtypes] == ["string", "array<double>"]
