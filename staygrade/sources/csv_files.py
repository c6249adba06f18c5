"""Read CSV files with per-file headers, accounting for every input line.

Spark's CSV source matches columns by position, supports only one null marker, cannot distinguish a
short record from an empty field, loses the rest of a file after an unclosed quote and reads a
multiline file in a single task. This module therefore reads files as text and parses them with SQL
functions. File size and compression affect only the plan; ``csv_grammar`` defines the result.

An *entries* DataFrame has the ``csv_grammar.ENTRY_COLUMNS`` plus ``header`` (the file's column
names), ``width`` (their count) and ``places`` (the header positions of the requested columns).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    posexplode,
    raise_error,
    size,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from staygrade.functions.columns import disambiguate_names, quoted
from staygrade.functions.parsing import (
    INTEGER_TEXT,
    NUMBER_TEXT,
    parse_integer,
    parse_number,
)
from staygrade.operators.joins import lookup_join
from staygrade.sources import csv_grammar as grammar
from staygrade.sources import filesystem
from staygrade.sources.csv_grammar import evaluate_once, split_fields
from staygrade.sources.csv_lines import LINES_PER_CHUNK, parse_line_entries
from staygrade.sources.scratch import materialize

# Values read as null when they match the entire field.
NULL_MARKERS = (
    *(
        "",
        "N/A",
        "n/a",
        "NA",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)
# Larger files are read by line in many tasks; smaller ones are parsed whole, with no shuffle.
SPLIT_THRESHOLD_BYTES = 4 << 20

# Extensions that Spark decompresses. For these, file size does not indicate uncompressed size.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
_PARSERS = {
    DoubleType(): parse_number,
    LongType(): parse_integer,
    StringType(): lambda text: text,
}
_PARSE_ERROR_TYPE = "struct<column_name: string, raw_value: string>"
_RESERVED_COLUMNS = {"file", "record_no"}


def parse_header_names(text: Column) -> Column:
    """Return the column names from a file's text, or an empty array if it has no header."""
    return _split_header(grammar.extract_header_record(text))


def _split_header(header: Column) -> Column:
    return coalesce(split_fields(header), array())


def _with_header_positions(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Resolve the positions of ``columns`` (-1 if absent) once per file rather than per record."""
    names = lit(list(columns)).cast("array<string>")
    positions = transform(
        names, lambda name: array_position("header", name).cast("int") - 1
    )
    with_header_df = evaluate_once(
        files, "header", _split_header(col("header_record"))
    ).drop("header_record")
    return with_header_df.withColumns({"width": size("header"), "places": positions})


def parse_text_entries(
    files: DataFrame, content_col: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Parse entries from files whose full text is in ``content_col``."""
    return grammar.explode_entries(
        _with_header_positions(grammar.parse_file_contents(files, content_col), columns)
    )


class CsvFiles:
    """Reader for CSV files and directory trees. The ``file`` column holds each row's source URI."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        split_threshold_bytes: int = SPLIT_THRESHOLD_BYTES,
        lines_per_chunk: int = LINES_PER_CHUNK,
    ) -> None:
        def read_text(**options: str) -> DataFrame:
            reader = spark.read.options(recursiveFileLookup="true", **options)
            return reader.format("text").load(
                [filesystem.escape_glob(path) for path in paths]
            )

        file_size = col("_metadata.file_size")
        file_name = col("_metadata.file_name")
        needs_line_scan = (file_size > split_threshold_bytes) | file_name.rlike(
            _COMPRESSED_SUFFIX_PATTERN
        )
        whole_text_df = read_text(wholetext="true")
        self._texts = whole_text_df.filter(~needs_line_scan).selectExpr(
            "_metadata.file_path AS file", "value"
        )
        self._streamed = self._streamed_headers = None
        # Files are pruned at planning time, so count partitions. Fetching a row reads a whole file.
        if whole_text_df.filter(needs_line_scan).rdd.getNumPartitions():
            self._streamed = parse_line_entries(
                read_text(lineSep="\n").filter(needs_line_scan), lines_per_chunk
            )
            header = F.max(expr("if(kind = 'header', record, NULL)")).alias(
                "header_record"
            )
            header_candidates = self._streamed.filter("line_no = 1 OR kind = 'header'")
            self._streamed_headers = materialize(
                header_candidates.groupBy("file").agg(header)
            )

    def column_names(self) -> list[str]:
        """Return the distinct column names across all headers, ordered by earliest position."""
        headers = self._texts.select(
            "file", grammar.extract_header_record(col("value")).alias("header")
        )
        if self._streamed is not None:
            headers = headers.union(self._streamed_headers)
        names = headers.select(posexplode(_split_header(col("header"))))
        positions = (
            names.groupBy("col").agg(F.min("pos").alias("pos")).select("pos", "col")
        )
        return [name for _, name in sorted(positions.collect())]

    def entries(self, columns: Sequence[str] = ()) -> DataFrame:
        entries = parse_text_entries(self._texts, "value", columns)
        if self._streamed is None:
            return entries
        headers = _with_header_positions(self._streamed_headers, columns)
        return entries.unionByName(lookup_join(self._streamed, headers, ["file"]))

    def typed(
        self, types: Mapping[str, DataType], aliases: Sequence[str] | None = None
    ) -> DataFrame:
        """Parse each entry into string, long and double columns, matched by exact header name.

        Columns keep their header names unless ``aliases`` is given. Missing columns are null, as
        are all typed columns of an entry that is not a record.

        ``status`` is ``loaded`` or ``rejected`` for records, and the entry's kind otherwise.
        ``surplus`` is ``n_fields`` minus the header width, so it is negative for a short record.
        Malformed entries have ``problem`` set to ``too_many_fields`` or ``broken_quoting`` and keep
        their raw text in ``record``. ``unreadable`` lists the numeric fields that failed to parse;
        these are read as null.
        """
        aliases = dict(zip(types, aliases or types))
        raw_cols = {name: f"_text{index}" for index, name in enumerate(types)}
        raw_df = _with_fields(self.entries(list(types))).selectExpr(
            *(
                "file",
                "record_no",
                "line_no",
                "n_lines",
                "n_fields",
                "surplus",
                "problem",
            ),
            "if(kind = 'record', if(problem IS NULL, 'loaded', 'rejected'), kind) AS status",
            "if(problem IS NULL, NULL, record) AS record",
            *(
                f"get(fields, places[{index}]) AS {raw_col}"
                for index, raw_col in enumerate(raw_cols.values())
            ),
        )
        typed_cols = {
            aliases[name]: _PARSERS[data_type](col(raw_cols[name]))
            for name, data_type in types.items()
        }
        error_exprs = (
            when(
                expr(
                    f"{raw_cols[name]} IS NOT NULL AND {quoted(aliases[name])} IS NULL"
                ),
                struct(lit(name), raw_cols[name]).cast(_PARSE_ERROR_TYPE),
            )
            for name, data_type in types.items()
            if data_type != StringType()
        )
        parse_errors = array_compact(
            array(*error_exprs).cast(f"array<{_PARSE_ERROR_TYPE}>")
        )
        parsed_df = raw_df.withColumns(typed_cols).withColumn(
            "unreadable", parse_errors
        )
        return parsed_df.drop(*raw_cols.values())


def _with_fields(entries: DataFrame) -> DataFrame:
    """Add each record's ``fields`` (null markers become null), field count and any ``problem``."""
    kind = col("kind")
    fields = transform(
        split_fields(col("record")),
        lambda field: when(~field.isin(*NULL_MARKERS), field),
    )
    n_extra_fields = array_size("fields") - col("width")
    validation_cols = {
        "n_fields": when(kind == "header", col("width")).otherwise(
            array_size("fields")
        ),
        "surplus": n_extra_fields,
        "problem": when(kind == "broken", "broken_quoting").when(
            n_extra_fields > 0, "too_many_fields"
        ),
    }
    return evaluate_once(entries, "fields", when(kind == "record", fields)).withColumns(
        validation_cols
    )


def infer_types(entries: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each column's ``inferred_type``, based on all its values, with supporting counts.

    Any non-numeric value makes a column ``string``. A fractional or missing value widens an integer
    column to ``double``. Malformed records are skipped.
    """
    cells = _with_fields(entries).select(
        *group_cols,
        expr("record_no IS NOT NULL AND problem IS NULL").alias("counts"),
        posexplode(arrays_zip("header", coalesce("fields", array()).alias("field"))),
    )
    field = when(col("counts"), col("col.field"))
    column_stats = (
        cells.filter("col.header IS NOT NULL")
        .groupBy(*group_cols, col("col.header").alias("column_name"))
        .agg(
            F.min("pos").alias("position"),
            count(field).alias("n_values"),
            (count_if("counts") - count(field)).alias("n_missing"),
            count_if(field.rlike(NUMBER_TEXT)).alias("n_numbers"),
            count_if(field.rlike(INTEGER_TEXT)).alias("n_integers"),
        )
    )
    inferred_type = (
        when(expr("n_numbers < n_values"), "string")
        .when(
            expr("n_integers = n_values AND n_values > 0 AND n_missing = 0"), "bigint"
        )
        .otherwise("double")
    )
    return column_stats.withColumn("inferred_type", inferred_type)


def read_csv(
    spark: SparkSession,
    path: str,
    declared_types: Mapping[str, DataType] | None = None,
    default: DataType | None = None,
) -> DataFrame:
    """Read a CSV file or directory with headers as ``file``, ``record_no`` and the data columns.

    Columns not in ``declared_types`` use the ``default`` type, or an inferred one if there is no
    default. Names that differ only in case are made unique by ``disambiguate_names``. The result
    has no way to quarantine records, so a malformed record raises an error.
    """
    filesystem.require_path(spark, path)
    files = CsvFiles(spark, [path])
    types = {
        name: (declared_types or {}).get(name, default) for name in files.column_names()
    }
    if conflicts := _RESERVED_COLUMNS.intersection(name.lower() for name in types):
        raise ValueError(
            f"{path} uses the reserved column names {', '.join(sorted(conflicts))}"
        )
    if None in types.values():
        spark_types = {
            "string": StringType(),
            "bigint": LongType(),
            "double": DoubleType(),
        }
        profile = infer_types(files.entries())
        inferred_types = dict(profile.select("column_name", "inferred_type").collect())
        types = {
            name: data_type or spark_types[inferred_types[name]]
            for name, data_type in types.items()
        }
    error_reason = translate("problem", "_", " ")
    message = format_string("line %d of %s has %s", "line_no", "file", error_reason)
    is_valid_record = when(
        error_reason.isNull(), col("record_no").isNotNull()
    ).otherwise(raise_error(message))
    aliases = [f"_{index}" for index in range(len(types))]
    records = (
        files.typed(types, aliases)
        .filter(is_valid_record)
        .select("file", "record_no", *aliases)
    )
    return records.toDF("file", "record_no", *disambiguate_names(list(types)))
