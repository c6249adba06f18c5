"""The listings that these tests build, unreadable values included, are made up."""

import math
import os
from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from staygrade.listings import HOST_COLUMNS, LISTING_COLUMNS, RATING
from staygrade.plans.featurizer import Featurizer, PreparationOptions
from staygrade.plans.preparation import build_city_features, prepare_cities
from staygrade.plans.scoring import fit_prepared
from staygrade.plans.validation import validate
from staygrade.queries import cleaning, preparation
from staygrade.session import MAX_FEATURES
from staygrade.sources import editions
from staygrade.sources.datasets import load_split
from tests import brute_force
from tests.odd_tables import as_csv, city_table, make_listing
from tests.support import assert_rows_equal, collect_dicts, read_table_rows


def assert_prepared(df, raw_rows, clean=True, passthrough_columns=()):
    """Assert that df matches the reference features, reusing its split and imputed values."""
    actual_by_id = {row["id"]: row for row in collect_dicts(df)}
    donors = brute_force.distinct(brute_force.with_row_ids(raw_rows))
    rows = (
        brute_force.filter_reviewed(donors)
        if clean
        else brute_force.with_row_ids(raw_rows)
    )
    assert sum(row["split"] == "test" for row in actual_by_id.values()) == math.ceil(
        len(rows) / 5
    )
    _, encode = brute_force.fit_indicator_encoder(rows)
    observed = {
        name: {
            brute_force.numbers(row)[name] for row in donors if row[name] is not None
        }
        for name in HOST_COLUMNS
    }
    expected = []
    for row in rows:
        actual = actual_by_id[row["id"]]
        imputed = {
            name: actual[name] for name in HOST_COLUMNS if clean and row[name] is None
        }
        assert all(value in observed[name] for name, value in imputed.items())
        metadata = {name: row[name] for name in ("id", *passthrough_columns)} | {
            "split": actual["split"]
        }
        expected.append(
            brute_force.numbers(row, clean)
            | imputed
            | metadata
            | {"indicators": encode(row)}
        )
    assert_rows_equal(df, expected)


def test_prepare_features_with_all_stages(spark, data_dir):
    assert_prepared(
        preparation.prepare_features(spark, data_dir), brute_force.city_rows(data_dir)
    )


def test_prepare_features_without_cleaning(spark, data_dir):
    prepared_df = preparation.prepare_features_uncleaned(spark, data_dir)
    assert_prepared(prepared_df, brute_force.city_rows(data_dir), clean=False)


def test_prepare_features_without_conversion(spark, odd_dir):
    rows = [
        brute_force.numbers(row) | {"id": row["id"]}
        for row in brute_force.distinct_reviewed_rows(odd_dir)
    ]
    expected = [
        {name: row[name] for name in ("id", *brute_force.RAW_NUMERIC_COLUMNS)}
        for row in rows
    ]
    assert_rows_equal(
        preparation.prepare_features_unconverted(spark, odd_dir).drop("split"), expected
    )


def test_stage_shapes(spark, data_dir):
    raw_rows = brute_force.city_rows(data_dir)
    distinct = brute_force.distinct(raw_rows)
    reviewed = brute_force.filter_reviewed(distinct)
    n_columns = 31 + len(brute_force.fit_indicator_encoder(reviewed)[0])
    n_test = math.ceil(len(reviewed) / 5)
    assert list(map(tuple, preparation.stage_shapes(spark, data_dir).collect())) == [
        ("loaded", len(raw_rows), 41),
        ("deduplicated", len(distinct), 41),
        ("missing_handled", len(reviewed), 40),
        ("processed", len(reviewed), n_columns),
        ("train", len(reviewed) - n_test, n_columns - 2),
        ("test", n_test, n_columns - 2),
    ]


def test_csv_and_dataframe_inputs_publish_identical_datasets(spark, tmp_path):
    rows = [
        make_listing(
            listing_id=n,
            price=f"${n}" if n else "ask",
            host_response_rate=[None, f"{n}%"][n % 2],
        )
        for n in range(20)
    ]
    csv_path = tmp_path / "city.csv"
    csv_path.write_text(
        as_csv([row | {"floor": 3} for row in rows], [*LISTING_COLUMNS, "floor"])
    )
    df = (
        spark.createDataFrame(city_table(rows))
        .selectExpr("*", "3L AS floor")
        .repartition(3)
    )
    output_dir = str(tmp_path / "data")
    prepared = prepare_cities(spark, {"Town": str(csv_path)}, output_dir, "from-file")
    prepare_cities(spark, {"Town": df}, output_dir, "from-table", file_format="parquet")

    from_file, from_table = (
        load_split(spark, output_dir, version)
        for version in ("from-file", "from-table")
    )
    assert_rows_equal(from_file.all_pairs(), collect_dicts(from_table.all_pairs()))
    assert "floor" in from_file.features and "listing_id" not in from_file.features
    edition = editions.require_latest(spark, f"{output_dir}/from-file")
    assert edition.read("from-file_processed").columns == [
        "id",
        *from_file.features,
        RATING,
    ]
    assert [row.raw_value for row in edition.read("unreadable").collect()] == ["ask"]
    assert Featurizer.from_json(edition.details["featurizer"]) == prepared.featurizer


def test_preparation_and_training_enforce_same_feature_limit(spark, setting):
    cities = {
        "Town": spark.createDataFrame(
            city_table([make_listing(), make_listing(beds=3.0)])
        )
    }
    prepared = build_city_features(cities)
    jobs = partial(build_city_features, cities), partial(fit_prepared, prepared)
    for job in jobs:
        setting(MAX_FEATURES.setting, len(prepared.features))
        job()
        setting(MAX_FEATURES.setting, len(prepared.features) - 1)
        with pytest.raises(ValueError, match="maxFeatures"):
            job()


def test_invalid_input_fails_without_writing_output(spark, folder):
    df = spark.createDataFrame(city_table([make_listing(host_since="soon")]))
    failure_cases = [
        (f"{folder}/absent.csv", PreparationOptions(), "not found"),
        (
            df.drop("price", "beds"),
            PreparationOptions(),
            "lacks the columns beds, price",
        ),
        (df.withColumn("id", df.row_no), PreparationOptions(), "named id"),
        (df.withColumn("beds", df.price), PreparationOptions(), "beds is string"),
        (df, PreparationOptions(strict=True), "soon"),
    ]
    for source, options, message in failure_cases:
        with pytest.raises(Exception, match=message):
            prepare_cities(spark, {"Town": source}, folder, options=options)
    assert not os.listdir(folder)


@pytest.mark.parametrize(
    "query", [cleaning.date_offsets, cleaning.parse_rates_and_price]
)
def test_strict_conversion_fails_on_unparseable_values(spark, odd_dir, query):
    with pytest.raises(Exception, match="unreadable values"):
        query(spark, odd_dir, strict=True).collect()


def test_validation_quarantines_only_rows_with_fatal_errors(spark, folder):
    rows = [
        make_listing(),
        make_listing(instant_bookable="T"),
        make_listing(price="ask", amenities="["),
    ]
    sources = {
        "town": spark.createDataFrame(city_table(rows)).withColumnRenamed(
            "row_no", "row_key"
        )
    }
    validated = (
        validate(spark, sources, folder).read("rows").orderBy("row_key").collect()
    )
    assert [
        (row.status, [reason.problem for reason in row.reasons]) for row in validated
    ] == [
        ("accepted", []),
        ("accepted", ["bad_flag"]),
        ("quarantined", ["bad_amount", "bad_list"]),
    ]
    with pytest.raises(Exception, match="bad_amount"):
        validate(spark, sources, folder, strict=True)
    assert len(list(editions.iter_editions(spark, folder))) == 1


def test_imputed_host_values_follow_observed_distribution(spark, data_dir):
    actual_by_key = {
        (row["city"], row["row_no"]): row
        for row in collect_dicts(cleaning.impute_host_columns(spark, data_dir))
    }
    pairs = [
        (row, actual_by_key[row["city"], row["row_no"]])
        for row in brute_force.city_rows(data_dir)
    ]
    for name, flag in zip(
        HOST_COLUMNS, ("time_filled", "response_filled", "acceptance_filled")
    ):
        assert all(
            new[flag] if old[name] is None else new[name] == old[name]
            for old, new in pairs
        )
        observed_counts = Counter(new[name] for _, new in pairs if not new[flag])
        imputed_counts = Counter(new[name] for _, new in pairs if new[flag])
        assert set(imputed_counts) <= set(observed_counts)
        for value, count in observed_counts.items():
            expected = imputed_counts.total() * count / observed_counts.total()
            assert abs(imputed_counts[value] - expected) <= 4 * math.sqrt(expected) + 3


def test_all_null_column_is_not_imputed(spark, folder):
    for table_name, rate in (("listings_la", "5%"), ("listings_ny", None)):
        rows = [make_listing(host_response_time=None, host_response_rate=rate)]
        pq.write_table(city_table(rows), f"{folder}/{table_name}.parquet")
    row = (
        cleaning.impute_host_columns(spark, folder).filter("city = 'New York'").first()
    )
    assert row[2:] == (None, "5%", "90%", False, True, False)


def test_train_test_split_holds_out_20_percent(spark, data_dir):
    sizes = Counter(
        row.split for row in preparation.split_train_test(spark, data_dir).collect()
    )
    n_rows = len(read_table_rows(data_dir, "listings_prepared"))
    assert sizes == {
        "test": math.ceil(n_rows / 5),
        "train": n_rows - math.ceil(n_rows / 5),
    }


def test_all_splits_are_scaled_with_training_statistics(spark, data_dir):
    actual_by_key = {
        (row.source, row.id): row
        for row in preparation.split_validation(spark, data_dir).collect()
    }
    rows = [
        row | actual_by_key[source, row["id"]].asDict() | {RATING: 0}
        for source in ("x_train", "x_test")
        for row in read_table_rows(data_dir, source)
    ]
    sizes = Counter((row["source"], row["split"]) for row in rows)
    n_validation = sizes["x_train", "validation"]
    assert len(sizes) == 3 and n_validation == math.ceil(
        (n_validation + sizes["x_train", "train"]) / 5
    )
    features = list(read_table_rows(data_dir, "x_test")[0])[1:]
    reference = brute_force.LeastSquares(
        [row for row in rows if row["split"] == "train"], features
    )
    np.testing.assert_allclose(
        [row["features"] for row in rows], reference.scaled(rows), atol=1e-9
    )
