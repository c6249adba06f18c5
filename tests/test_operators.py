import logging
import math
import random
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr

from staygrade.operators import dedup, evaluation, joins, ordering, projections, splits
from staygrade.operators.quantiles import exact_quantiles
from staygrade.session import create_local_df
from tests.support import assert_rows_equal, collect_dicts

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_union_matches_columns_by_name(spark):
    first_df = create_local_df(spark, [(1, "x")], "a int, b string")
    second_df = create_local_df(spark, [(2.0, "y")], "c double, b string")
    assert collect_dicts(
        projections.union_tagged({"one": first_df, "two": second_df}, "tag")
    ) == [
        {"a": 1, "b": "x", "tag": "one", "c": None},
        {"a": None, "b": "y", "tag": "two", "c": 2.0},
    ]


def test_projections_treat_nan_as_missing_and_accept_special_characters_in_names(spark):
    rows = [(365.0, "a"), (366.0, "b"), (-1.0, "c"), (math.nan, "d"), (None, None)]
    df = create_local_df(spark, rows, "`a.b c` double, text string")
    nulled_df = projections.null_above(df, ["a.b c"], 365)
    filled_df = projections.fill_constant(projections.select_numeric(nulled_df))
    assert [value for (value,) in filled_df.collect()] == [365, 0, -1, 0, 0]
    assert projections.drop_missing(df, ["a.b c"]).count() == 3


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_rows_are_numbered_without_gaps(spark, size):
    rng = random.Random(size)
    keys = sorted(
        {(rng.choice("aab"), rng.randrange(-(2**63), 2**63)) for _ in range(size)}
    )
    df = create_local_df(spark, rng.sample(keys, size), "source string, line long")
    numbered_rows = ordering.number_rows(df, ["source", "line"]).collect()
    assert sorted(map(tuple, numbered_rows)) == [
        (*key, index) for index, key in enumerate(keys)
    ]


def test_running_total_spans_partitions_of_skewed_group(spark):
    rows = [
        (group, index, index % 7)
        for group, n in (("hot", 2000), (None, 5))
        for index in range(n)
    ]
    df = create_local_df(spark, rows[::-1], "key string, place int, weight int")
    totals = ordering.running_total(
        df, col("weight"), by=["key"], order_by=["place"]
    ).collect()
    for group in ("hot", None):
        prefix_sums = list(
            accumulate(weight for key, _, weight in rows if key == group)
        )
        actual = sorted(
            (row.place, row.running, row.overall) for row in totals if row.key == group
        )
        assert actual == [
            (index, total, prefix_sums[-1]) for index, total in enumerate(prefix_sums)
        ]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.normal(size=3001),
        "tied": rng.integers(0, 3, 500),
        "one": [4.0],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_local_df(spark, [*rows, ("none", None)], "key string, value double")
    probabilities = {"low": 0, "third": 1 / 3, "middle": 0.5, "high": 1}
    expected = [
        {"key": name}
        | {label: np.quantile(values, p) for label, p in probabilities.items()}
        for name, values in groups.items()
    ]
    assert_rows_equal(exact_quantiles(df, ["key"], "value", probabilities), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_rows", [5, 10_000])
def test_lookup_join_matches_plain_join(spark, how, broadcast_rows):
    join_key = expr("CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END").alias("key")
    fact_df = spark.range(6000).select("id", join_key)
    lookup_df = spark.range(5000).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = joins.lookup_join(fact_df, lookup_df, ["key"], how, broadcast_rows)
    assert_rows_equal(joined_df, collect_dicts(fact_df.join(lookup_df, "key", how)))


def test_lookup_table_over_byte_limit_is_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    lookup_df = spark.range(3).selectExpr("id", "repeat('x', 500) AS text")
    joins.lookup_join(spark.range(9), lookup_df, ["id"]).explain()
    assert "_salt" in capsys.readouterr().out


@pytest.mark.parametrize("keep", [None, [], ["city"]])
def test_deduplication_keeps_first_occurrence(spark, keep):
    rows = [(2, 1, "a", None), (1, 9, "a", None), (1, 5, "b", None), (3, 0, "a", 0.0)]
    df = create_local_df(spark, rows, "file int, line int, city string, beds double")
    deduplicated_df = dedup.keep_first(df, ["file", "line"], keep, "n").select(
        "file", "line", "n"
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (1, 5, 1),
        (1, 9, 2),
        (3, 0, 1),
    ]


def test_row_digest_matches_distinct_semantics(spark):
    texts = [None, "", "null", "a", "a ", "é", "e\u0301"]
    numbers = [None, 0.0, -0.0, 0.1 + 0.2, 0.3]
    rows = product(texts, texts, numbers, numbers)
    df = create_local_df(spark, rows, "a string, b string, c double, d double")
    digests_df = df.select(dedup.row_digest(df, df.columns))
    assert digests_df.distinct().count() == df.distinct().count() == 7 * 7 * 4 * 4


def collect_sampled_ids(df, fraction=0.2, seed=42, **kwargs):
    condition = splits.held_out(df, ["id"], fraction, seed, "test", **kwargs)
    return {row.id for row in df.filter(condition).collect()}


@pytest.mark.parametrize(
    ("size", "share", "expected"),
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (9, 0, 0), (9, 1, 9)],
)
def test_split_has_exact_size(spark, size, share, expected):
    assert len(collect_sampled_ids(spark.range(size), share)) == expected


def test_split_depends_only_on_seed(spark):
    df = spark.range(50_001)
    sampled_ids = collect_sampled_ids(df)
    assert len(sampled_ids) == 10_001
    assert sampled_ids == collect_sampled_ids(
        df.repartition(13).orderBy(desc("id")), sort_rows=1
    )
    assert len(sampled_ids & collect_sampled_ids(df, seed=43)) < 2400
    assert all(
        abs(count - 1000) < 142
        for count in Counter(i // 5001 for i in sampled_ids).values()
    )


def test_validation_rows_are_sampled_from_training_split(spark):
    df = splits.split_train_test(spark.range(101), ["id"], 0.2, 42)
    sizes = (
        splits.split_validation(df, ["id"], 0.2, 42).groupBy("split").count().collect()
    )
    assert dict(sizes) == {"train": 64, "validation": 16, "test": 21}


def test_regression_metrics_for_known_and_constant_labels(spark):
    rows = [
        ("known", 1, 1),
        ("known", 2, 2),
        ("known", 3, 5),
        ("perfect", 4, 4),
        ("off", 4, 3),
    ]
    df = create_local_df(spark, rows, "name string, y_true double, y_pred double")
    columns = ("name", "n_rows", "mse", "rmse", "mae", "r2")
    expected = [
        ("known", 3, 4 / 3, math.sqrt(4 / 3), 2 / 3, -1),
        ("perfect", 1, 0, 0, 0, 1),
        ("off", 1, 1, 1, 1, 0),
    ]
    metrics_df = evaluation.regression_metrics(df, ["name"])
    assert_rows_equal(metrics_df, [dict(zip(columns, row)) for row in expected])
