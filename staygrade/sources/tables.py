"""Read input tables and validate them against the listing schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, NumericType, StringType

from staygrade.listings import DATA_TYPES, REQUIRED_COLUMNS
from staygrade.operators.ordering import number_rows
from staygrade.operators.projections import require_columns
from staygrade.session import ensure_huge_method_limit
from staygrade.sources import csv_files, filesystem
from staygrade.sources.scratch import materialize

# Each city's raw listings table in a data directory, in the order that ids are assigned.
CITY_TABLES = {"Los Angeles": "listings_la", "New York": "listings_ny"}

# A DataFrame, or a path to a Parquet table or CSV with a header. Tables need a unique ``row_no``.
CitySource = DataFrame | str
_CSV_ORDER = ("file", "record_no")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def city_paths(data_dir: str) -> dict[str, str]:
    return {city: table_path(data_dir, name) for city, name in CITY_TABLES.items()}


def validate_listing_schema(df: DataFrame, source_name: str) -> DataFrame:
    """Validate required columns and types, and cast numeric columns to their declared types."""
    require_columns(df.columns, REQUIRED_COLUMNS, source_name)
    casts = {}
    for field in df.schema:
        expected = DATA_TYPES.get(field.name, field.dataType)
        if field.dataType == expected:
            continue
        if expected == StringType() or not isinstance(field.dataType, NumericType):
            actual = field.dataType.simpleString()
            raise ValueError(
                f"{source_name}: {field.name} is {actual}, not {expected.simpleString()}"
            )
        casts[field.name] = col(field.name).cast(expected)
    return df.withColumns(casts) if casts else df


def load_table(
    spark: SparkSession, path: str, declared: Mapping[str, DataType] = DATA_TYPES
) -> DataFrame:
    """Load a Parquet table or CSV with a header, inferring CSV types that are not ``declared``.

    CSV is parsed once and materialized, because jobs scan their input several times.
    """
    if _is_parquet(path):
        filesystem.require_path(spark, path)
        return spark.read.parquet(path)
    return materialize(csv_files.read_csv(spark, path, declared).drop(*_CSV_ORDER))


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_csv_with_row_numbers(spark: SparkSession, path: str) -> DataFrame:
    df = materialize(csv_files.read_csv(spark, path, DATA_TYPES))
    if filesystem.is_file(spark, path):
        return df.withColumn("row_no", col("record_no")).drop(*_CSV_ORDER)
    return number_rows(df, _CSV_ORDER, "row_no").drop(*_CSV_ORDER)


def read_city(spark: SparkSession, city: str, source: CitySource) -> DataFrame:
    """Read and validate one city's raw listings, with their source order in ``row_no``."""
    if isinstance(source, DataFrame):
        df = source
    else:
        df = (
            load_table(spark, source)
            if _is_parquet(source)
            else _read_csv_with_row_numbers(spark, source)
        )
    require_columns(df.columns, ["row_no"], city)
    if "id" in df.columns:
        raise ValueError(f"{city} has a column named id, which preparation adds itself")
    return validate_listing_schema(df, city)


def read_cities(
    spark: SparkSession, sources: Mapping[str, CitySource]
) -> dict[str, DataFrame]:
    ensure_huge_method_limit(spark)
    return {city: read_city(spark, city, source) for city, source in sources.items()}
