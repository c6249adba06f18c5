"""Spark input loaders and DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from staygrade import listings
from staygrade.operators.joins import join_labels
from staygrade.plans.cleaning import union_cities
from staygrade.sources.tables import city_paths, read_cities, read_table

CITY_ROW_KEY = ("city", "row_no")


def load_city_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_cities(spark, city_paths(data_dir))


def load_city_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union all city tables, keeping duplicates."""
    return union_cities(load_city_tables(spark, data_dir))


def load_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the training rows joined with their labels, and the feature column names."""
    features_df = read_table(spark, data_dir, "x_train")
    return (
        join_labels(features_df, read_table(spark, data_dir, "y_train")),
        features_df.drop("id").columns,
    )


def render_sql_for_columns(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Substitute each column for ``{}`` in the SQL template and join the results."""
    return separator.join(template.replace("{}", name) for name in columns)


_NUMERIC_COLUMNS = [
    name
    for name, dtype in listings.LISTING_TYPES.items()
    if dtype.typeName() == "double"
]
# DuckDB evaluates isnan using Parquet statistics, which exclude NaN, so check the string value instead.
PRESENT_SQL = "{}::VARCHAR NOT LIKE '%nan'"
WITHOUT_NAN_SQL = f"if({PRESENT_SQL}, {{}}, NULL) AS {{}}"

CITY_ROWS_SQL = f"""(
    SELECT row_number() OVER (ORDER BY city, row_no) - 1 AS id,
           * REPLACE ({render_sql_for_columns(WITHOUT_NAN_SQL, [*_NUMERIC_COLUMNS, "number_of_reviews"])})
    FROM (SELECT 'Los Angeles' AS city, * FROM listings_la
          UNION ALL BY NAME SELECT 'New York' AS city, * FROM listings_ny))"""

DISTINCT_ROWS_SQL = f"""(
    SELECT min(id) AS id, min(row_no) AS row_no, count(*) AS copies, city,
           {render_sql_for_columns("{}", listings.DATA_COLUMNS)}
    FROM {CITY_ROWS_SQL} GROUP BY ALL)"""

DELIVERIES_SQL = f"""(
    SELECT DISTINCT * REPLACE ({render_sql_for_columns(WITHOUT_NAN_SQL, _NUMERIC_COLUMNS)}) FROM listing_feed)"""

# Templates for ``render_sql_for_columns`` that parse a string column.
DAYS_SQL = r"""CASE WHEN regexp_full_match({}, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND {} >= '0001' THEN (try_cast({}[:10] AS DATE) - DATE '2024-01-01')::INTEGER END"""
AMOUNT_SQL = r"""try_cast(regexp_extract(regexp_replace({}, '[$,%]', '', 'g'),
    '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)"""
FLAG_SQL = "CASE {} WHEN 't' THEN 1 WHEN 'f' THEN 0 END::DOUBLE"
RESPONSE_TIME_SQL = (
    f"(list_position({list(listings.RESPONSE_TIMES)}, {{}}) - 1)::DOUBLE"
)
FIRST_NUMBER_SQL = r"try_cast(regexp_extract({}, '\d+(\.\d+)?') AS DOUBLE)"
BAD_DATE_SQL = f"({{}} IS NOT NULL AND {DAYS_SQL} IS NULL)"
BAD_AMOUNT_SQL = (
    f"(coalesce(regexp_matches({{}}, '[^$,% ]'), false) AND {AMOUNT_SQL} IS NULL)"
)

_ESCAPE = r"""\\["''\\/bfnrt]|\\u[0-9a-fA-F]{4}"""
_STRING = rf"""("([^"\\]|{_ESCAPE})*"|''([^''\\]|{_ESCAPE})*'')"""
IS_LIST_SQL = (
    rf"regexp_full_match({{}}, '\s*\[\s*({_STRING}\s*(,\s*{_STRING}\s*)*)?\]\s*')"
)
LIST_SQL = rf"""CASE WHEN {IS_LIST_SQL} THEN [
    ('"' || array_to_string([
        CASE WHEN part = '\''' THEN '''' WHEN part[1] = '\' THEN part
             ELSE (to_json(part)::VARCHAR)[2:-2] END
        FOR part IN regexp_extract_all(item[2:-2], '\\.|[^\\]+')], '') || '"') ->> '$'
    FOR item IN regexp_extract_all({{}}, '{_STRING}')] ELSE [] END"""
