"""Parse numbers, amounts, dates, flags and lists from string columns.

Each parser validates the format first, because Spark's built-in casts are more lenient
(``1d``, ``NaN``, ``2024-1``). Malformed input yields null instead of raising an error.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat_ws,
    from_json,
    lit,
    regexp_extract,
    substring,
    translate,
    unix_date,
    when,
)

NUMBER_TEXT = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
INTEGER_TEXT = r"\A *[+-]?[0-9]++ *\z"
_ANY_TIME = r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
DATE_TEXT = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_ANY_TIME}\z"
# A date format with this suffix also accepts a date followed by a valid time.
OPTIONAL_TIME = "[ HH:mm:ss]"
FIRST_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
# Formatting characters stripped from amounts.
AMOUNT_MARKS = "$,%"

# English month names.
MONTHS = (
    *("January", "February", "March", "April", "May", "June", "July"),
    *("August", "September", "October", "November", "December"),
)
# Regex for each date format symbol.
_LAYOUT_SYMBOLS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": "|".join(MONTHS),
    "MMM": "|".join(month[:3] for month in MONTHS),
    **dict.fromkeys(["MM", "dd"], "[0-9]{2}"),
    **dict.fromkeys(["M", "d"], "[0-9]{1,2}"),
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long lists.
_ESCAPE = r"""\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4})"""
_STRING = (
    rf"""(?:"[^"\\]*+(?:{_ESCAPE}[^"\\]*+)*+"|'[^'\\]*+(?:{_ESCAPE}[^'\\]*+)*+')"""
)
_SPACE = r"[ \t\r\n]*+"
_ELEMENT = f"{_SPACE}{_STRING}{_SPACE}"
LIST_TEXT = rf"\A{_SPACE}\[(?:{_ELEMENT}(?:,{_ELEMENT})*+|{_SPACE})\]{_SPACE}\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent, ignoring surrounding spaces."""
    return when(text.rlike(NUMBER_TEXT), text).cast("double")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return when(text.rlike(INTEGER_TEXT), text).try_cast("long")


def first_number(text: Column) -> Column:
    """The first unsigned number in a text: 1.5 for ``1.5 shared baths``."""
    return regexp_extract(text, FIRST_NUMBER, 0).try_cast("double")


def parse_amount(text: Column) -> Column:
    """Parse a formatted amount, e.g. 1250 from ``$1,250.00``."""
    return parse_number(translate(text, AMOUNT_MARKS, ""))


def parse_percent(text: Column) -> Column:
    """Parse a percentage as a fraction, e.g. 0.95 from ``95%``."""
    return parse_amount(text) / 100


def is_blank_amount(text: Column) -> Column:
    """Check for a formatting-only amount like ``$``, which is missing rather than malformed."""
    return translate(text, AMOUNT_MARKS + " ", "") == ""


def parse_date(text: Column, fmt: str | None = None) -> Column:
    """Strictly parse a date in ``fmt``, defaulting to ``yyyy-MM-dd`` with an optional valid time.

    The format must have ``yyyy``, one of ``M``, ``MM``, ``MMM`` or ``MMMM``, and ``d`` or ``dd``,
    and may end in ``OPTIONAL_TIME``. Unlike ``to_date``, parsing is case-sensitive and independent
    of the session time zone, which may skip a calendar day.
    """
    if fmt is None:
        return when(text.rlike(DATE_TEXT), substring(text, 1, 10)).try_cast("date")
    tokens = [
        token for token, _ in re.findall(r"((.)\2*)", fmt.removesuffix(OPTIONAL_TIME))
    ]
    symbols = [token for token in tokens if token.isascii() and token.isalpha()]
    field_order = [symbol[0] for symbol in symbols]
    if sorted(field_order) != ["M", "d", "y"] or not _LAYOUT_SYMBOLS.keys() >= set(
        symbols
    ):
        raise ValueError(f"{fmt!r} is not a date layout")
    pattern = "".join(
        f"({_LAYOUT_SYMBOLS[t]})" if t in symbols else re.escape(t) for t in tokens
    )
    if fmt.endswith(OPTIONAL_TIME):
        pattern += _ANY_TIME
    year, month, day = (
        regexp_extract(text, rf"\A{pattern}\z", field_order.index(s) + 1) for s in "yMd"
    )
    if "MMM" in fmt:
        month = array_position(
            lit([name[:3] for name in MONTHS]), substring(month, 1, 3)
        )
    return when(year != "", concat_ws("-", year, month, day)).try_cast("date")


def days_since(day: Column, origin: str) -> Column:
    """Return the number of days from ``origin`` to ``day``, negative for earlier dates."""
    return unix_date(day) - (date.fromisoformat(origin) - date(1970, 1, 1)).days


def parse_ordinal(text: Column, levels: Sequence[str]) -> Column:
    """Ordinal-encode a string as its 0-based index in ``levels``."""
    return coalesce(
        *(when(text == level, float(index)) for index, level in enumerate(levels))
    )


def parse_flag(text: Column) -> Column:
    """Parse ``t`` as 1 and ``f`` as 0."""
    return parse_ordinal(text, ("f", "t"))


def is_list_text(text: Column) -> Column:
    """Check whether the text is a bracketed list of single- or double-quoted strings."""
    return text.rlike(LIST_TEXT)


def parse_string_list(text: Column) -> Column:
    """Parse a list literal into a string array. Null or malformed input yields an empty array."""
    options = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"}
    parsed = from_json(when(is_list_text(text), text), "array<string>", options)
    return coalesce(parsed, array().cast("array<string>"))
