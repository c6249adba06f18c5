"""Cleaning and type conversion steps for raw listings.

Apart from row numbering and deduplication, every step is a row-level transformation, so the same
code serves training, batch scoring and streaming.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    lit,
    raise_error,
    size,
    to_json,
    when,
)

from staygrade import listings
from staygrade.functions import parsing
from staygrade.operators.dedup import keep_first
from staygrade.operators.projections import (
    drop_missing,
    fill_nulls_from,
    nan_to_null,
    union_all,
)

# Sort key for unioned listings: city input order, then row number within the city's file.
ROW_ORDER = ("source_no", "row_no")

# Error code reported for each column when a value fails to parse.
ERROR_CODES = {
    **dict.fromkeys(listings.DATE_COLUMNS, "bad_date"),
    **dict.fromkeys(listings.AMOUNT_COLUMNS, "bad_amount"),
    **dict.fromkeys(listings.FLAG_COLUMNS, "bad_flag"),
    "host_response_time": "bad_level",
    **dict.fromkeys(listings.LIST_COLUMNS, "bad_list"),
}
# In strict mode, a parse error in these columns rejects the row; elsewhere only the value is lost.
FATAL_COLUMNS = (*listings.DATE_COLUMNS, *listings.AMOUNT_COLUMNS)
DAY_COLUMNS = tuple(f"{name}_days_since" for name in listings.DATE_COLUMNS)

# Format of each date column that does not use yyyy-MM-dd; see ``parsing.parse_date``.
DateFormats = Mapping[str, str] | None


def union_cities(city_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the cities by column name, add ``city`` and ``source_no`` and replace NaN with null."""
    tagged_dfs = (
        df.withColumns({"city": lit(city), "source_no": lit(source_no)})
        for source_no, (city, df) in enumerate(city_dfs.items())
    )
    return nan_to_null(union_all(tagged_dfs))


def drop_repeats(
    listings_df: DataFrame,
    keep: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate each city's rows on all columns except ``row_no``, keeping the first.

    Pass the required columns in ``keep`` to avoid shuffling the others.
    """
    return keep_first(listings_df, ["row_no"], keep, count_as)


def drop_unreviewed(df: DataFrame) -> DataFrame:
    """Keep the listings that have both review dates and a rating."""
    return drop_missing(df, listings.REVIEW_COLUMNS)


def fill_bathrooms(df: DataFrame) -> DataFrame:
    """Fill missing bathroom counts from ``bathrooms_text``, then drop that column."""
    parsed_count = parsing.first_number(col("bathrooms_text"))
    return fill_nulls_from(df, "bathrooms", parsed_count).drop("bathrooms_text")


def to_numeric(name: str, layouts: DateFormats = None) -> Column:
    """Parse a date, amount, flag or response time column into a numeric value."""
    text = col(name)
    if name in listings.DATE_COLUMNS:
        parsed_date = parsing.parse_date(text, (layouts or {}).get(name))
        return parsing.days_since(parsed_date, listings.DATE_ORIGIN)
    if name in listings.RATE_COLUMNS:
        return parsing.parse_percent(text)
    if name in listings.FLAG_COLUMNS:
        return parsing.parse_flag(text)
    if name == "host_response_time":
        return parsing.parse_ordinal(text, listings.RESPONSE_TIMES)
    return parsing.parse_amount(text)


def convert_scalars(df: DataFrame, layouts: DateFormats = None) -> DataFrame:
    """Convert amounts, flags and response times to numbers, and dates to ``*_days_since``."""
    in_place = (*listings.AMOUNT_COLUMNS, *listings.FLAG_COLUMNS, "host_response_time")
    targets = {
        **{name: name for name in in_place},
        **dict(zip(DAY_COLUMNS, listings.DATE_COLUMNS)),
    }
    numeric_exprs = {
        target: to_numeric(name, layouts) for target, name in targets.items()
    }
    return df.withColumns(numeric_exprs).drop(*listings.DATE_COLUMNS)


def parse_lists(df: DataFrame) -> DataFrame:
    """Parse the list columns that are still strings into arrays."""
    string_cols = [
        c for c, dtype in df.dtypes if c in listings.LIST_COLUMNS and dtype == "string"
    ]
    return df.withColumns({c: parsing.parse_string_list(col(c)) for c in string_cols})


def is_unparseable(name: str, layouts: DateFormats = None) -> Column:
    """Return whether a raw value fails to parse. Nulls and blank amounts are considered valid."""
    text = col(name)
    if name in listings.LIST_COLUMNS:
        return text.isNotNull() & ~parsing.is_list_text(text)
    failed = text.isNotNull() & to_numeric(name, layouts).isNull()
    return (
        failed & ~parsing.is_blank_amount(text)
        if name in listings.AMOUNT_COLUMNS
        else failed
    )


def find_parse_errors(
    columns: Sequence[str] = tuple(ERROR_CODES), layouts: DateFormats = None
) -> Column:
    """A row's unreadable values: ``column_name``, ``raw_value``, ``problem`` and ``fatal``."""

    def build_error(name: str) -> Column:
        return expr(
            f"named_struct('column_name', '{name}', 'raw_value', {name},"
            f" 'problem', '{ERROR_CODES[name]}', 'fatal', {name in FATAL_COLUMNS})"
        )

    errors = (
        when(is_unparseable(name, layouts), build_error(name)) for name in columns
    )
    return array_compact(array(*errors))


def fail_on_unparseable(
    df: DataFrame, columns: Sequence[str] = FATAL_COLUMNS, layouts: DateFormats = None
) -> DataFrame:
    """Add a lazy strict-mode check that fails the job at the first unparseable value."""
    errors = find_parse_errors(columns, layouts)
    message = concat(lit("unreadable values: "), to_json(errors))
    return df.filter(when(size(errors) > 0, raise_error(message)).otherwise(True))
