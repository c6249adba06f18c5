"""Read listing exports laid out as ``<folder>/city=<URL-encoded city>/<file_id>.csv``.

An export may also be compressed, as ``<file_id>.csv.gz``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    count,
    count_if,
    explode,
    format_string,
    inline,
    lit,
    raise_error,
    regexp_extract,
    replace,
    sequence,
    size,
    sort_array,
    url_decode,
    when,
)

from staygrade.listings import DATA_COLUMNS, DATA_TYPES, REQUIRED_COLUMNS
from staygrade.sources import csv_files, editions, filesystem
from staygrade.sources.scratch import materialize, scratch_scope, new_scratch_path

EXPORT_NAMES = "*.{csv,csv.gz}"
EXPORT_GLOB = f"city=*/{EXPORT_NAMES}"
RECORD_KEY = ("file_id", "record_no")
_CITY_FOLDER = r"/city=([^/]*)/[^/]*\z"
_FILE_ID = r"/(-?[0-9]+)\.csv(?:\.gz)?\z"


class ParsedExports(NamedTuple):
    """Parsed records and diagnostics for a set of export files."""

    records: DataFrame
    # Raw text of records with more fields than their header, and of lines with malformed quoting.
    quarantine: DataFrame
    # Values in numeric columns that could not be parsed as numbers.
    unreadable: DataFrame
    # One row per non-empty file, with its total, loaded, rejected and short record counts.
    log: DataFrame
    # One row per line: its ``status``, and its record's ``first_line`` and ``n_fields``.
    lines: DataFrame


def is_export_path(path: Column) -> Column:
    """Return whether a path encodes a city partition and a file id."""
    return path.rlike(_CITY_FOLDER) & _parse_export_path(path)["file_id"].isNotNull()


def with_export_keys(df: DataFrame) -> DataFrame:
    """Replace the ``file`` URI with its parsed ``file_id`` and ``city``, failing on invalid paths."""
    path_error = raise_error(format_string(f"%s does not lie at {EXPORT_GLOB}", "file"))
    path = when(is_export_path(col("file")), col("file")).otherwise(path_error)
    return df.withColumns(_parse_export_path(path)).drop("file")


def _parse_export_path(path: Column) -> dict[str, Column]:
    """Extract ``file_id`` and ``city`` from a URI; each is null if missing."""
    city = when(path.rlike(_CITY_FOLDER), regexp_extract(path, _CITY_FOLDER, 1))
    # The city is URL-encoded twice: in the directory name and again in the URI. Escape "+" so it
    # is not decoded as a space.
    for _ in range(2):
        city = url_decode(replace(city, lit("+"), lit("%2B")))
    return {"file_id": regexp_extract(path, _FILE_ID, 1).try_cast("long"), "city": city}


def read_export_files(spark: SparkSession, paths: Sequence[str]) -> ParsedExports:
    """Parse exports once, with the declared listing schema."""
    return _build_export_tables(
        with_export_keys(csv_files.CsvFiles(spark, paths).typed(DATA_TYPES)),
        ["file_id"],
    )


def _build_export_tables(
    entries_df: DataFrame, file_keys: Sequence[str]
) -> ParsedExports:
    """Materialize typed entries and split them into tables; ``file_keys`` identify the source file."""
    parsed_df = materialize(entries_df)
    is_loaded = col("status") == "loaded"
    loaded_df = parsed_df.filter(is_loaded)
    first_line = col("line_no")
    return ParsedExports(
        loaded_df.select(*file_keys, "record_no", "city", *DATA_COLUMNS),
        parsed_df.filter("problem IS NOT NULL").select(
            *file_keys, "record_no", "line_no", "city", "problem", "surplus", "record"
        ),
        loaded_df.select(*file_keys, "record_no", inline("unreadable")),
        parsed_df.groupBy(*file_keys, "city").agg(
            (count_if(is_loaded) + count("problem")).alias("n_records"),
            count_if(is_loaded).alias("n_loaded"),
            count("problem").alias("n_rejected"),
            count_if(is_loaded & (col("surplus") < 0)).alias("n_short"),
        ),
        parsed_df.withColumn(
            "first_line", when(col("n_fields").isNotNull(), first_line)
        ).select(
            *file_keys,
            explode(sequence(first_line, first_line + col("n_lines") - 1)).alias(
                "line_no"
            ),
            *("status", "first_line", "n_fields"),
        ),
    )


def read_exports(spark: SparkSession, folder: str) -> ParsedExports:
    """Parse every export in a directory, which must exist."""
    filesystem.require_path(spark, folder)
    return read_export_files(spark, [folder])


def load_exports(spark: SparkSession, folder: str, diagnostics_dir: str) -> DataFrame:
    """Return the export records in a directory and publish ``quarantine`` and ``unreadable``."""
    exports = read_exports(spark, folder)
    with editions.publish(spark, diagnostics_dir) as edition:
        edition.write_all(
            {"quarantine": exports.quarantine, "unreadable": exports.unreadable}
        )
    return exports.records


@scratch_scope()
def salvage_exports(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> editions.Edition:
    """Recover records from possibly corrupt files, plain or compressed, under a directory.

    The edition contains every ``ParsedExports`` table, so every input line is accounted for. Files
    may have any name: ``file`` holds the source URI, and ``file_id`` and ``city`` are null when
    they cannot be parsed from it. ``output_dir`` defaults to a new shared scratch directory.
    """
    filesystem.require_path(spark, folder)
    entries_df = csv_files.CsvFiles(spark, [folder]).typed(DATA_TYPES)
    exports = _build_export_tables(
        entries_df.withColumns(_parse_export_path(col("file"))), ["file", "file_id"]
    )
    with editions.publish(
        spark, output_dir or new_scratch_path(spark, "salvage")
    ) as edition:
        edition.write_all(exports._asdict())
    return edition


def check_headers(files_df: DataFrame, content_column: str = "content") -> DataFrame:
    """Validate each file's header, replacing its content with the validation results.

    Reports the column count, missing and extra columns, and whether the file is ``usable``.
    A column named ``id`` makes a file unusable, because preparation adds its own.
    """
    header = col("header")
    required = lit(list(REQUIRED_COLUMNS))
    missing = array_except(required, header)
    checks = {
        "n_columns": size(header),
        "missing_columns": sort_array(missing),
        "extra_columns": sort_array(array_except(header, required)),
        "usable": (size(missing) == 0) & ~array_contains(header, "id"),
    }
    headers_df = files_df.withColumn(
        "header", csv_files.parse_header_names(col(content_column))
    )
    return headers_df.withColumns(checks).drop(content_column, "header")
