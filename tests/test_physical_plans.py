"""Check physical plan properties that affect performance on large inputs."""

import re

import pytest

from staygrade.queries import cleaning, encoding, exploration, preparation, runs


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query):
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        cleaning.date_offsets,
        cleaning.impute_host_columns,
        encoding.collapse_rare_property_types,
        encoding.encode_from_training_rows,
        preparation.split_train_test,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert not re.search(r"\bExchange|Python|description", plan)


def test_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters.*IsNotNull\(first_review\)",
        plan_of(cleaning.drop_unreviewed_listings),
    )
    assert re.search(
        r"PushedFilters.*EqualTo\(split,test\)", plan_of(runs.residual_profile)
    )


def test_preview_applies_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(runs.prediction_preview))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.combine_cities,
        encoding.list_vocabulary,
        exploration.host_portfolios,
        runs.rank_trials,
    ],
)
def test_ordering_avoids_single_partition(plan_of, query):
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan_of(query))


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (preparation.prepare_features, 1),
        (preparation.stage_shapes, 0),
        (preparation.write_split_files, 2),
    ],
)
def test_wide_rows_are_shuffled_once_per_table(steps_of, odd_dir, query, shuffles):
    exchanges = [
        details for name, details in steps_of(query, odd_dir) if name == "Exchange"
    ]
    assert (
        exchanges and sum("latitude#" in details for details in exchanges) == shuffles
    )


def test_scaler_avoids_python_udfs(steps_of, odd_dir):
    node_names = {name for name, _ in steps_of(preparation.scaler_stats, odd_dir)}
    assert "HashAggregate" in node_names and not re.search(
        "Arrow|Python|Pandas", " ".join(node_names)
    )
