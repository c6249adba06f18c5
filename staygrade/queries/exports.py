"""Schema checks for CSV exports whose full contents are stored in a table."""

from pyspark.sql import DataFrame, SparkSession

from staygrade.operators.joins import repartition_small_scan
from staygrade.sources.csv_files import infer_types, parse_text_entries
from staygrade.sources.exports import check_headers
from staygrade.sources.tables import read_table


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export for the required columns before preparation."""
    return check_headers(read_table(spark, data_dir, "listing_files"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types in each city's exports to show which columns would become features."""
    files_df = read_table(spark, data_dir, "listing_files").select("city", "content")
    types_df = infer_types(
        parse_text_entries(repartition_small_scan(files_df), "content"), ["city"]
    )
    count_columns = ("n_values", "n_missing", "n_numbers", "n_integers")
    return types_df.select("city", "column_name", "inferred_type", *count_columns)
