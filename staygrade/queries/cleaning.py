"""Queries that run individual cleaning steps on the raw listings of both cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from staygrade import listings
from staygrade.functions.columns import count_true
from staygrade.functions.parsing import first_number
from staygrade.operators.imputation import impute_by_sampling
from staygrade.operators.ordering import number_rows, row_positions, join_positions
from staygrade.operators.profiling import count_missing
from staygrade.operators.projections import null_above
from staygrade.plans import cleaning
from staygrade.plans.validation import validate
from staygrade.queries import inputs
from staygrade.queries.inputs import (
    CITY_ROW_KEY,
    CITY_ROWS_SQL,
    load_city_rows,
    render_sql_for_columns,
)
from staygrade.sources.scratch import new_scratch_path
from staygrade.sources.tables import CITY_TABLES, read_table


def combine_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both city tables and assign zero-based row IDs in file order."""
    indexed_df = number_rows(load_city_rows(spark, data_dir), cleaning.ROW_ORDER)
    return indexed_df.select("id", *CITY_ROW_KEY, *listings.DATA_COLUMNS)


COMBINE_CITIES_SQL = f"SELECT id, city, row_no, {render_sql_for_columns('{}', listings.DATA_COLUMNS)} FROM {CITY_ROWS_SQL}"


def drop_repeated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings, returning the first occurrence of each row and its occurrence count."""
    listings_df = load_city_rows(spark, data_dir)
    row_ids = row_positions(listings_df, cleaning.ROW_ORDER)
    deduplicated_df = cleaning.drop_repeats(
        listings_df, ["source_no", "city", "listing_id"], count_as="copies"
    )
    return join_positions(deduplicated_df, row_ids).select(
        "id", *CITY_ROW_KEY, "listing_id", "copies"
    )


DROP_REPEATED_LISTINGS_SQL = (
    f"SELECT id, city, row_no, listing_id, copies FROM {inputs.DISTINCT_ROWS_SQL}"
)


def count_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per raw column and city, to help decide what to impute or drop."""
    return count_missing(
        load_city_rows(spark, data_dir), listings.DATA_COLUMNS, ["city"]
    )


COUNT_MISSING_VALUES_SQL = f"""
    SELECT city, column_name, n_rows, n_missing, n_missing / n_rows AS missing_share
    FROM (SELECT city, count(*) AS n_rows,
                 {render_sql_for_columns("count(*) - count({}) AS {}", listings.DATA_COLUMNS)}
          FROM {CITY_ROWS_SQL} GROUP BY city)
    UNPIVOT (n_missing FOR column_name IN ({render_sql_for_columns("{}", listings.DATA_COLUMNS)}))"""


def impute_host_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing host values by random sampling and flag the imputed values."""
    flag_names = ("time_filled", "response_filled", "acceptance_filled")
    null_flags = {
        name: isnull(source) for name, source in zip(flag_names, listings.HOST_COLUMNS)
    }
    flagged_df = (
        load_city_rows(spark, data_dir)
        .select(*CITY_ROW_KEY, *listings.HOST_COLUMNS)
        .withColumns(null_flags)
    )
    imputed_df = impute_by_sampling(
        flagged_df, listings.HOST_COLUMNS, CITY_ROW_KEY, listings.SEED
    )
    # A value stays null if its column has no non-null values to sample from.
    return imputed_df.withColumns(
        {name: col(name) & ~is_null for name, is_null in null_flags.items()}
    )


def drop_unreviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings that are missing either review date or the rating label."""
    reviewed_df = cleaning.drop_unreviewed(load_city_rows(spark, data_dir))
    return reviewed_df.select(*CITY_ROW_KEY, *listings.REVIEW_COLUMNS)


DROP_UNREVIEWED_LISTINGS_SQL = f"""
    SELECT city, row_no, {render_sql_for_columns("{}", listings.REVIEW_COLUMNS)} FROM {CITY_ROWS_SQL}
    WHERE {render_sql_for_columns("{} IS NOT NULL", listings.REVIEW_COLUMNS, " AND ")}"""


def fill_bathrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing bathroom counts with the number parsed from ``bathrooms_text``."""
    parsed_count = first_number(col("bathrooms_text"))
    listings_df = load_city_rows(spark, data_dir).withColumn(
        "text_number", parsed_count
    )
    return cleaning.fill_bathrooms(listings_df).select(
        *CITY_ROW_KEY, "text_number", "bathrooms"
    )


FILL_BATHROOMS_SQL = f"""
    SELECT city, row_no, {render_sql_for_columns(inputs.FIRST_NUMBER_SQL, ["bathrooms_text"])} AS text_number,
           coalesce(bathrooms, text_number) AS bathrooms
    FROM {CITY_ROWS_SQL}"""


def _load_converted_listings(
    spark: SparkSession, data_dir: str, checked: tuple[str, ...], strict: bool
) -> DataFrame:
    listings_df = load_city_rows(spark, data_dir)
    listings_df = (
        cleaning.fail_on_unparseable(listings_df, checked) if strict else listings_df
    )
    parse_error_count = count_true([cleaning.is_unparseable(name) for name in checked])
    return cleaning.convert_scalars(
        listings_df.withColumn("n_unreadable", parse_error_count)
    )


def date_offsets(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Convert the four dates to days since the reference date. Fail on parse errors if ``strict``."""
    converted_df = _load_converted_listings(
        spark, data_dir, listings.DATE_COLUMNS, strict
    )
    return converted_df.select(*CITY_ROW_KEY, *cleaning.DAY_COLUMNS, "n_unreadable")


DATE_OFFSETS_SQL = f"""
    SELECT city, row_no, {render_sql_for_columns(inputs.DAYS_SQL + " AS {}_days_since", listings.DATE_COLUMNS)},
           {render_sql_for_columns(inputs.BAD_DATE_SQL + "::INTEGER", listings.DATE_COLUMNS, " + ")} AS n_unreadable
    FROM {CITY_ROWS_SQL}"""


def parse_rates_and_price(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse both rates as fractions and the price as a number. Fail on parse errors if ``strict``."""
    converted_df = _load_converted_listings(
        spark, data_dir, listings.AMOUNT_COLUMNS, strict
    )
    return converted_df.select(*CITY_ROW_KEY, *listings.AMOUNT_COLUMNS, "n_unreadable")


PARSE_RATES_AND_PRICE_SQL = f"""
    SELECT city, row_no, {render_sql_for_columns(inputs.AMOUNT_SQL + " / 100 AS {}", listings.RATE_COLUMNS)},
           {render_sql_for_columns(inputs.AMOUNT_SQL, ["price"])} AS price,
           {render_sql_for_columns(inputs.BAD_AMOUNT_SQL + "::INT", listings.AMOUNT_COLUMNS, " + ")} AS n_unreadable
    FROM {CITY_ROWS_SQL}"""


def encode_flags_and_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode boolean flags as 1/0 and response time as an ordinal from 0 (fastest) to 3."""
    columns = (*listings.FLAG_COLUMNS, "host_response_time")
    encoded_columns = (cleaning.to_numeric(name).alias(name) for name in columns)
    return load_city_rows(spark, data_dir).select(*CITY_ROW_KEY, *encoded_columns)


ENCODE_FLAGS_AND_RESPONSE_TIME_SQL = f"""
    SELECT city, row_no, {render_sql_for_columns(inputs.FLAG_SQL + " AS {}", listings.FLAG_COLUMNS)},
           {render_sql_for_columns(inputs.RESPONSE_TIME_SQL + " AS {}", ["host_response_time"])}
    FROM {CITY_ROWS_SQL}"""


def null_night_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set stay limits longer than a year to null and count these outliers per listing."""
    night_columns = listings.NIGHT_COLUMNS
    limit = listings.NIGHT_LIMIT
    outlier_count = count_true([col(name) > limit for name in night_columns]).alias(
        "n_outliers"
    )
    listings_df = load_city_rows(spark, data_dir).select(
        *CITY_ROW_KEY, *night_columns, outlier_count
    )
    return null_above(listings_df, night_columns, limit)


NULL_NIGHT_OUTLIERS_SQL = f"""
    SELECT city, row_no, {render_sql_for_columns("if({} <= 365, {}, NULL) AS {}", listings.NIGHT_COLUMNS)},
           {render_sql_for_columns("if({} > 365, 1, 0)", listings.NIGHT_COLUMNS, " + ")} AS n_outliers
    FROM {CITY_ROWS_SQL}"""


def validate_listings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Split the city tables and the feed into accepted and quarantined rows, and return every
    unparseable value."""
    sources = {
        name: read_table(spark, data_dir, name).withColumnRenamed("row_no", "row_key")
        for name in CITY_TABLES.values()
    }
    feed_df = read_table(spark, data_dir, "listing_feed").distinct()
    sources["listing_feed"] = feed_df.withColumnRenamed("delivery_id", "row_key")
    return validate(spark, sources, new_scratch_path(spark, "validation"), strict).read(
        "problems"
    )


def _parse_errors_sql(
    problem: str, fatal: bool, condition: str, columns: tuple[str, ...]
) -> str:
    template = f"""SELECT source, row_key, '{{}}' AS column_name, {{}} AS raw_value,
        '{problem}' AS problem, {fatal} AS fatal FROM checked WHERE {condition}"""
    return render_sql_for_columns(template, columns, " UNION ALL ")


_UNKNOWN_LEVEL = f"{{}} NOT IN {listings.RESPONSE_TIMES}"
VALIDATE_LISTINGS_SQL = f"""
    WITH checked AS (
        SELECT 'listings_la' AS source, row_no AS row_key, * FROM listings_la
        UNION ALL BY NAME SELECT 'listings_ny' AS source, row_no AS row_key, * FROM listings_ny
        UNION ALL BY NAME
        SELECT 'listing_feed' AS source, delivery_id AS row_key, * FROM {inputs.DELIVERIES_SQL})
    {_parse_errors_sql("bad_date", True, inputs.BAD_DATE_SQL, listings.DATE_COLUMNS)}
    UNION ALL {_parse_errors_sql("bad_amount", True, inputs.BAD_AMOUNT_SQL, listings.AMOUNT_COLUMNS)}
    UNION ALL {_parse_errors_sql("bad_flag", False, "{} NOT IN ('t', 'f')", listings.FLAG_COLUMNS)}
    UNION ALL {_parse_errors_sql("bad_level", False, _UNKNOWN_LEVEL, ("host_response_time",))}
    UNION ALL {_parse_errors_sql("bad_list", False, "NOT " + inputs.IS_LIST_SQL, listings.LIST_COLUMNS)}"""
