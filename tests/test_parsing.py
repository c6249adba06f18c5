"""All input strings, including the malformed ones, are synthetic test data."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from staygrade.functions import parsing
from staygrade.functions.columns import filter_elements
from staygrade.session import create_local_df
from tests import brute_force, odd_tables


def parse(spark, parser, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in df.select(parser(col("text"))).collect()]


def day_offset(text):
    return parsing.days_since(parsing.parse_date(text), "2024-01-01")


@pytest.mark.parametrize(
    ("parser", "cases"),
    [
        (
            parsing.first_number,
            {"1.5 shared baths": 1.5, ".5 bath": 5, "1,5": 1, "Half-bath": None},
        ),
        (
            parsing.parse_amount,
            {"$1,250.00": 1250, "-$40": -40, "$": None, "€5": None, "1f": None},
        ),
        (parsing.parse_percent, {"95%": 0.95, "%": None, "abc": None}),
        (
            parsing.parse_integer,
            {" +7 ": 7, "7.0": None, "1e3": None, str(2**63): None},
        ),
        (parsing.parse_flag, {"t": 1, "f": 0, "T": None, " t": None, "true": None}),
        (
            day_offset,
            {
                "2024-01-01": 0,
                "2023-12-31 23:00:00": -1,
                "2024-03-01": 60,
                "2024": None,
            },
        ),
    ],
)
def test_parses_known_values(spark, parser, cases):
    assert parse(spark, parser, [*cases, None]) == [*cases.values(), None]


@pytest.mark.parametrize(
    ("parser", "slow_parser", "texts"),
    [
        (parsing.parse_amount, brute_force.amount, odd_tables.AMOUNTS),
        (day_offset, brute_force.days, odd_tables.DATES),
        (parsing.parse_string_list, brute_force.string_list, odd_tables.LISTS),
    ],
)
def test_edge_cases_match_reference_parser(spark, parser, slow_parser, texts):
    assert parse(spark, parser, texts) == [slow_parser(text) for text in texts]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-.eE$,% d", max_size=6), min_size=50, max_size=200))
def test_parse_amount_matches_reference_on_random_input(spark, texts):
    assert parse(spark, parsing.parse_amount, texts) == [
        brute_force.amount(text) for text in texts
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.lists(st.text(max_size=5), max_size=4), min_size=20, max_size=60))
def test_string_list_json_round_trip(spark, lists):
    assert parse(spark, parsing.parse_string_list, map(json.dumps, lists)) == lists


def test_parse_date_with_custom_format(spark):
    actual = parse(
        spark, lambda text: parsing.parse_date(text, "dd/MM/yyyy"), ["31/12/2022", "x"]
    )
    assert actual == [date(2022, 12, 31), None]


def test_date_format_is_strict_and_time_zone_independent(spark):
    # This time zone skipped 30 December 2011.
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    invalid = [
        "30 DEC 2011",
        "3 Dec 2011",
        "30 Dec 2011 ",
        "30 Feb 2024",
        "01 Jan 0000",
        "",
        None,
    ]
    try:
        actual = parse(
            spark,
            lambda text: parsing.parse_date(text, "dd MMM yyyy"),
            ["30 Dec 2011", *invalid],
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert actual == [date(2011, 12, 30), *[None] * len(invalid)]
    actual = parse(
        spark, lambda text: parsing.parse_date(text, "MMMM d, yyyy"), ["March 5, 2024"]
    )
    assert actual == [date(2024, 3, 5)]


def test_parses_long_list_without_truncation(spark):
    elements = ['a "long" one\\' * 20_000, *map(str, range(100_000))]
    text = json.dumps(elements)
    assert parse(spark, parsing.parse_string_list, [text, text[:-1]]) == [elements, []]


def test_filter_elements_preserves_order_and_duplicates(spark):
    def make_filter(allowed):
        return lambda text: filter_elements(parsing.parse_string_list(text), allowed)

    assert parse(spark, make_filter(["a", "b"]), ["['b', 'c', 'a', 'b']"]) == [
        ["b", "a", "b"]
    ]
    assert parse(spark, make_filter([]), ["['b']"]) == [[]]
