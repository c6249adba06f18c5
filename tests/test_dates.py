"""Tests for date format inference. All dates, including unparseable ones, are synthetic."""

import pytest
from pyspark.sql.functions import lit

from staygrade.listings import DATE_COLUMNS
from staygrade.plans.cleaning import DAY_COLUMNS
from staygrade.plans.featurizer import Featurizer, PreparationOptions
from staygrade.plans.preparation import prepare_cities
from staygrade.sources import editions
from tests.odd_tables import city_table, make_listing

DATES = [
    # Columns: fully ambiguous, day-first (disambiguated by one value), month names, unparseable.
    ("01/02/2024", "01/02/2024", "05 Jan 2024 23:59:59", "unknown"),
    ("01/03/2024 10:00:00", "13/01/2024", "05 JAN 2024", "2024-02-30"),
    (None, "2024-01-09", "06 Jan 2024 24:00:00", None),
]


def make_city_df(spark, dates):
    rows = [make_listing(**dict(zip(DATE_COLUMNS, row))) for row in dates]
    return spark.createDataFrame(city_table(rows))


def values_by_date_column(edition, field):
    rows = edition.read("days").orderBy("row_no").collect()
    return [
        [row[field] for row in rows if row.column_name == column]
        for column in DATE_COLUMNS
    ]


def test_preparation_infers_and_saves_unspecified_date_formats(spark, folder):
    explicit_formats = {"last_scraped": "dd/MM/yyyy"}
    options = PreparationOptions(infer_date_layouts=True, date_layouts=explicit_formats)
    prepared = prepare_cities(
        spark, {"Town": make_city_df(spark, DATES)}, folder, options=options
    )
    days = prepared.table.orderBy("id").select(*DAY_COLUMNS).collect()
    assert days == [(31, 31, 4, 0), (0, 12, 0, 0)]

    featurizer = Featurizer.from_json(
        editions.require_latest(spark, f"{folder}/v1").details["featurizer"]
    )
    new_df = make_city_df(spark, DATES[:1]).withColumn("city", lit("Town"))
    assert featurizer.transform(new_df, []).select(*DAY_COLUMNS).collect() == days[:1]
