import csv
import math
from pathlib import Path

import pytest

from staygrade.listings import HOST_COLUMNS, RATING
from staygrade.plans.featurizer import PreparationOptions
from staygrade.plans.preparation import (
    prepare_cities,
    read_published_shapes,
    compute_stage_shapes,
)
from staygrade.queries.inputs import load_city_tables
from staygrade.queries.preparation import publish_plain_files
from staygrade.sources import editions
from staygrade.sources.datasets import load_split
from tests import brute_force
from tests.odd_tables import city_table

FILES = {
    "X_train": "size,St. Mary's\n3,0\n1,1\n1,1\n2,0\n5,1\n",
    "y_train": "rating\r\n7\r\n3\r\n3\r\n5\r\n11",
    "X_test": "St. Mary's,size\n0,9\n1,4\n",
    "y_test": "rating\n20\n9\n",
}


def write(folder, **overrides):
    for name, content in (FILES | overrides).items():
        if content is not None:
            Path(folder, f"v7_{name}.csv").write_text(content, newline="")


@pytest.mark.parametrize(
    "changes, message",
    [
        ({"X_train": None}, "not found"),
        ({"y_test": "rating\n20\n"}, "has 2 records"),
        ({"X_test": "size\n9\n4\n"}, "features differ"),
    ],
)
def test_load_split_rejects_missing_or_mismatched_files(
    spark, folder, changes, message
):
    write(folder, **changes)
    with pytest.raises((FileNotFoundError, ValueError), match=message):
        load_split(spark, folder, "v7")


def test_published_files_contain_each_cleaned_row_once_and_align_by_position(
    spark, data_dir
):
    files = {}
    for row in sorted(publish_plain_files(spark, data_dir).collect()):
        assert row.position == len(files.setdefault(row.file_name, []))
        files[row.file_name].append(row.numbers if row.position else row.names)
    columns, *records = files.pop("v1_processed.csv")
    cleaned_rows = brute_force.distinct_reviewed_rows(data_dir)
    indicators, encode = brute_force.fit_indicator_encoder(cleaned_rows)
    prefixes = ("host_verifications", "amenities", "property_type", "room_type", "city")
    assert columns[31:] == [
        name for prefix in prefixes for name in indicators if name.startswith(prefix)
    ]
    assert columns[columns.index(RATING) + 1] == "instant_bookable"
    for record, row in zip(records, cleaned_rows, strict=True):
        actual = dict(zip(columns, record, strict=True))
        imputed = {name: actual[name] for name in HOST_COLUMNS if row[name] is None}
        flags = dict.fromkeys(indicators, 0) | dict.fromkeys(encode(row), 1)
        assert actual == {"id": row["id"]} | brute_force.numbers(row) | imputed | flags

    def split_features_and_label(record):
        label_idx = columns.index(RATING)
        return record[1:label_idx] + record[label_idx + 1 :], [record[label_idx]]

    (train_header, *train), (test_header, *test) = (
        zip(files.pop(f"v1_X_{split}.csv"), files.pop(f"v1_y_{split}.csv"), strict=True)
        for split in ("train", "test")
    )
    assert (
        train_header == test_header == split_features_and_label(columns) and not files
    )
    assert sorted(train + test) == sorted(map(split_features_and_label, records))
    assert len(test) == math.ceil(len(records) / 5)


@pytest.mark.parametrize(
    "options",
    [PreparationOptions(), PreparationOptions(False, False, False, test_share=0.5)],
)
def test_reported_shapes_match_independently_computed_shapes(
    spark, odd_dir, folder, options
):
    tables = load_city_tables(spark, odd_dir)
    prepared = prepare_cities(
        spark, tables, folder, options=options, file_format="parquet"
    )
    expected = compute_stage_shapes(tables, options).collect()
    assert prepared.shapes == read_published_shapes(spark, folder).collect() == expected


def test_empty_input_publishes_header_only_files(spark, folder):
    empty_tables = {"Town": spark.createDataFrame(city_table([]))}
    prepared = prepare_cities(spark, empty_tables, folder, file_format="plain")
    assert [shape.n_rows for shape in prepared.shapes] == [0] * 6
    labels_path = Path(
        editions.require_latest(spark, f"{folder}/v1").path("v1_y_train.csv")
    )
    assert labels_path.read_text() == f"{RATING}\n"
