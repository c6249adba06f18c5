"""CSV grammar used for files of all sizes, defined as regular expressions over lines.

- Lines end in LF or CRLF. Empty lines between records are not data.
- A quote opens only at the start of a field. Elsewhere it is a literal, as in ``55" TV``.
- A record is malformed (``broken``) if a quoted field never closes, or if its closing quote is
  followed by anything but a comma or a line ending. Only its first line is rejected, and parsing
  resumes on the next line. All other records are read in full, regardless of length.
- The first well-formed record is the header.

A file is parsed into a sequence of *entries*, and each line belongs to exactly one. An entry has a
``kind`` (empty, broken, header or record), a 1-based starting ``line_no``, ``n_lines``, and its
text without the final line ending in ``record``. Records and malformed lines after the header have
a 0-based ``record_no``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    col,
    concat,
    explode,
    flatten,
    get,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

ENTRY_COLUMNS = ("kind", "line_no", "n_lines", "record_no", "record")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Possessive quantifiers keep matching linear and avoid stack overflows.
_LINE_END_PATTERN = r"(?![^\n])"
_QUOTED_CONTENT_PATTERN = r'[^"\n]*+(?:""[^"\n]*+)*+'
_CLOSING_QUOTE_PATTERN = rf'"(?=,|\r?{_LINE_END_PATTERN})'
_FIELDS_PATTERN = rf'(?:[^"\n]++|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}{_CLOSING_QUOTE_PATTERN}|(?<=[^,\n])")*+'
_UNCLOSED_QUOTE_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}{_LINE_END_PATTERN}'
# Both start inside quotes: a continuation line also ends in quotes; a closing line ends the record.
_CONTINUATION_LINE_PATTERN = rf"{_QUOTED_CONTENT_PATTERN}(?:{_LINE_END_PATTERN}|{_CLOSING_QUOTE_PATTERN}{_FIELDS_PATTERN}{_UNCLOSED_QUOTE_PATTERN})"
_CLOSING_LINE_PATTERN = rf"{_QUOTED_CONTENT_PATTERN}{_CLOSING_QUOTE_PATTERN}{_FIELDS_PATTERN}{_LINE_END_PATTERN}"
_UNCLOSED_LINES_PATTERN = (
    rf"{_UNCLOSED_QUOTE_PATTERN}(?:\n(?!\z){_CONTINUATION_LINE_PATTERN})*+"
)
# Matches a record, or a malformed line plus the lines up to where parsing fails. Any quote opened
# in those lines fails at the same position, so each is a separate entry and none is rescanned.
_ENTRY_PATTERN = rf"(?!\z)({_FIELDS_PATTERN}(?:{_UNCLOSED_LINES_PATTERN}(?:\n{_CLOSING_LINE_PATTERN})?|[^\n]*+))\n?"
_FIELD_AND_COMMA_PATTERN = r'((?:"[^"]*+(?:""[^"]*+)*+")?+[^,]*+),'


def is_complete_record(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed record."""
    is_unquoted_line = ~_has_quote(text) & ~text.contains("\n")
    return is_unquoted_line | text.rlike(
        rf"\A{_FIELDS_PATTERN}(?:{_UNCLOSED_LINES_PATTERN}\n{_CLOSING_LINE_PATTERN})?\z"
    )


def is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def opens_quote(line: Column) -> Column:
    """Check whether a line ends inside quotes, assuming it starts a record."""
    return _has_quote(line) & line.rlike(
        rf"\A{_FIELDS_PATTERN}{_UNCLOSED_QUOTE_PATTERN}"
    )


def closes_record(line: Column) -> Column:
    """For a line that starts inside quotes, return true if it ends the record, false if it makes
    the record malformed, and null if the record continues."""
    return when(
        _has_quote(line) & ~line.rlike(rf"\A{_CONTINUATION_LINE_PATTERN}"),
        line.rlike(rf"\A{_CLOSING_LINE_PATTERN}"),
    )


def strip_trailing_cr(text: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def split_fields(record: Column) -> Column:
    """Split a well-formed record into unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN))
    return when(_has_quote(record), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


def extract_header_record(text: Column) -> Column:
    """Return a file's header, or null. The rest is parsed only if the first record is malformed."""
    first_entry = regexp_extract(
        _strip_bom(text), rf"\A(?:\r?(?:\n|\z))*+{_ENTRY_PATTERN}", 1
    )
    fallback = when(first_entry != "", _first_valid_record(_parse_entries(text)))
    return strip_trailing_cr(
        when(
            (first_entry != "") & is_complete_record(first_entry), first_entry
        ).otherwise(fallback)
    )


def parse_file_contents(files: DataFrame, content_col: str) -> DataFrame:
    """Replace each file's full text with its ``header_record`` and an ``entries`` array, which
    ``explode_entries`` turns into rows."""
    parsed_df = evaluate_once(files, "entries", _parse_entries(col(content_col))).drop(
        content_col
    )
    return parsed_df.withColumn(
        "header_record", strip_trailing_cr(_first_valid_record(col("entries")))
    )


def explode_entries(files: DataFrame) -> DataFrame:
    """Explode ``entries`` into one row per entry with the ``ENTRY_COLUMNS``."""
    non_empty_entries = F.filter("entries", lambda entry: ~is_empty(entry["text"]))
    empty_entries = F.filter("entries", lambda entry: is_empty(entry["text"]))
    # array_position is 1-based and posexplode 0-based, so this indexes the entry after the header.
    with_offset_df = evaluate_once(
        files, "body", array_position(non_empty_entries["broken"], False)
    )
    exploded_df = with_offset_df.select(
        "*",
        posexplode(concat(non_empty_entries, empty_entries)).alias("place", "entry"),
    )
    text = col("entry.text")
    record_no = when((col("body") > 0) & ~is_empty(text), col("place") - col("body"))
    columns = {
        "kind": classify_entry(is_empty(text), col("entry.broken"), record_no),
        "line_no": col("entry.line_no").cast("long"),
        "n_lines": col("entry.n_lines").cast("long"),
        "record_no": when(record_no >= 0, record_no),
        "record": strip_trailing_cr(text),
    }
    return exploded_df.withColumns(columns).drop("entries", "body", "place", "entry")


def classify_entry(
    is_empty_line: Column, is_malformed: Column, record_no: Column
) -> Column:
    """Return an entry's ``kind``. A ``record_no`` of -1 identifies the header."""
    kind = (
        when(is_empty_line, "empty")
        .when(is_malformed, "broken")
        .when(record_no == -1, "header")
    )
    return kind.otherwise("record")


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, preventing Spark from inlining it into each filter and lambda."""
    return df.withColumn(name, explode(array(expr)))


def _has_quote(text: Column) -> Column:
    return text.contains('"')


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def _parse_entries(text: Column) -> Column:
    """Parse a file into entry structs with ``text``, ``n_lines``, ``broken`` and ``line_no``."""

    def make_entry(text: Column, n_lines: Column, is_malformed: Column) -> Column:
        return struct(
            text.alias("text"), n_lines.alias("n_lines"), is_malformed.alias("broken")
        )

    def expand_match(matched_text: Column) -> Column:
        """Return one element per matched line: the entry that starts there, or null."""
        n_newlines = octet_length(matched_text) - octet_length(
            replace(matched_text, lit("\n"))
        )
        record = array(make_entry(matched_text, n_newlines + 1, lit(False)))
        single_line_entries = transform(
            split(matched_text, "\n"),
            lambda line: make_entry(line, lit(1), ~is_complete_record(line)),
        )
        padded_record = concat(record, array_repeat(lit(None), n_newlines))
        return when(is_complete_record(matched_text), padded_record).otherwise(
            single_line_entries
        )

    entries_by_line = flatten(
        transform(
            regexp_extract_all(_strip_bom(text), lit(_ENTRY_PATTERN)), expand_match
        )
    )
    return array_compact(
        transform(
            entries_by_line, lambda entry, index: entry.withField("line_no", index + 1)
        )
    )


def _first_valid_record(entries: Column) -> Column:
    return get(
        F.filter(entries, lambda entry: ~entry["broken"] & ~is_empty(entry["text"])), 0
    )["text"]
