"""Brute-force reference implementations of the jobs, operating on lists of dictionaries."""

import csv
import io
import json
import re
from collections import Counter
from datetime import datetime

import numpy as np

from staygrade import listings
from staygrade.listings import RATING
from staygrade.sources.csv_files import NULL_MARKERS
from tests.support import read_table_rows

RAW_NUMERIC_COLUMNS = [
    name for name, dtype in listings.DATA_TYPES.items() if dtype.typeName() == "double"
]


def number(text):
    text = (text or "").strip(" ")
    try:
        return float(text) if set(text) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def integer(text):
    is_integer = number(text) is not None and not set(text) & set(".eE")
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def amount(text):
    return number(re.sub("[$,%]", "", text or ""))


def days(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text or "", re.ASCII):
        return None
    try:
        return (datetime.fromisoformat(text) - datetime(2024, 1, 1)).days
    except ValueError:
        return None


def string_list(text):
    tokens = re.findall(
        r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[^ \t\r\n]""", text or "", re.DOTALL
    )
    token_types = "".join(
        "s" if len(token) > 1 else token.replace("s", "?") for token in tokens
    )
    if not re.fullmatch(r"\[(s(,s)*)?\]", token_types):
        return []
    json_escapes = {"\\'": "'", '"': '\\"'}
    escaped_values = (
        re.sub(
            r'\\.|"', lambda match: json_escapes.get(match[0], match[0]), token[1:-1]
        )
        for token in tokens
        if len(token) > 1
    )
    try:
        return [json.loads(f'"{value}"', strict=False) for value in escaped_values]
    except ValueError:
        return []


def csv_records(content):
    """Parse CSV content into its header and records."""
    reader = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    header, *records = [record for record in reader if record] or [[]]
    return header, records


def csv_entries(content):
    """Yield (kind, first line, line count, record number, text, field count) for each CSV entry."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", content.removeprefix("\ufeff"))
    line_idx, record_no = 0, None
    while line_idx < len(lines):
        n_lines, n_fields = _record_extent(lines, line_idx) or (1, None)
        text = (
            "".join(lines[line_idx : line_idx + n_lines])
            .removesuffix("\n")
            .removesuffix("\r")
        )
        if not text:
            yield "empty", line_idx + 1, 1, None, text, None
        elif record_no is None:
            yield (
                "header" if n_fields else "broken"
            ), line_idx + 1, n_lines, None, text, n_fields
            record_no = 0 if n_fields else None
        else:
            yield (
                "record" if n_fields else "broken"
            ), line_idx + 1, n_lines, record_no, text, n_fields
            record_no += 1
        line_idx += n_lines


def _record_extent(lines, start_idx):
    """Return the line and field counts of the record at ``start_idx``, or None if malformed."""
    state, n_fields = "start", 1
    for end_idx in range(start_idx, len(lines)):
        for char in lines[end_idx].removesuffix("\n").removesuffix("\r"):
            if state == "quoted":
                state = "closed" if char == '"' else state
            elif char == ",":
                state, n_fields = "start", n_fields + 1
            elif char == '"' and state != "plain":
                state = "quoted"
            elif state == "closed":
                return None
            else:
                state = "plain"
        if state != "quoted":
            return end_idx - start_idx + 1, n_fields
    return None


def csv_lines(content):
    """Yield (line number, status, record's first line, record's field count) for each line."""
    for kind, first_line, n_lines, _, _, n_fields in csv_entries(content):
        if kind == "header":
            n_columns = n_fields
        status = (
            kind
            if kind != "record"
            else "rejected" if n_fields > n_columns else "loaded"
        )
        for line_no in range(first_line, first_line + n_lines):
            yield line_no, status, n_fields and first_line, n_fields


def export_rows(data_dir):
    parsers = {"long": integer, "double": number, "string": str}
    rows = []
    for file in sorted(
        read_table_rows(data_dir, "listing_files"), key=lambda file: file["file_id"]
    ):
        header, records = csv_records(file["content"])
        for record_no, record in enumerate(records):
            if len(record) <= len(header):
                row = {
                    "file_id": file["file_id"],
                    "record_no": record_no,
                    "city": file["city"],
                }
                for name, dtype in listings.DATA_TYPES.items():
                    field = dict(zip(header, record)).get(name, "")
                    row[name] = (
                        None
                        if field in NULL_MARKERS
                        else parsers[dtype.typeName()](field)
                    )
                rows.append(row)
    return rows


def city_rows(data_dir):
    rows = []
    for city, table in (("Los Angeles", "listings_la"), ("New York", "listings_ny")):
        for row in sorted(
            read_table_rows(data_dir, table), key=lambda row: row["row_no"]
        ):
            rows.append({**dict.fromkeys(listings.DATA_COLUMNS), **row, "city": city})
    return rows


def deliveries(data_dir):
    return list(
        {
            row["delivery_id"]: row for row in read_table_rows(data_dir, "listing_feed")
        }.values()
    )


def with_row_ids(rows):
    return [{**row, "id": row_id} for row_id, row in enumerate(rows)]


def distinct(rows):
    first_row_by_key = {}
    for row in rows:
        first_row_by_key.setdefault(
            tuple(row[name] for name in ("city", *listings.DATA_COLUMNS)), row
        )
    return list(first_row_by_key.values())


def filter_reviewed(rows):
    return [
        row
        for row in rows
        if all(row[name] is not None for name in listings.REVIEW_COLUMNS)
    ]


def distinct_reviewed_rows(data_dir):
    return filter_reviewed(distinct(with_row_ids(city_rows(data_dir))))


def numbers(row, clean=True):
    """Return a listing's scalar features and rating, filling missing values with 0."""
    values = {name: row[name] for name in RAW_NUMERIC_COLUMNS if name in row}
    if clean:
        bathrooms_match = re.search(r"[0-9]+(\.[0-9]+)?", row["bathrooms_text"] or "")
        if row["bathrooms"] is None and bathrooms_match:
            values["bathrooms"] = float(bathrooms_match[0])
        values |= {name: 0 for name in listings.NIGHT_COLUMNS if (row[name] or 0) > 365}
    response_time_codes = {
        text: code for code, text in enumerate(listings.RESPONSE_TIMES)
    }
    values |= {f"{name}_days_since": days(row[name]) for name in listings.DATE_COLUMNS}
    values |= {name: float(row[name] == "t") for name in listings.FLAG_COLUMNS}
    values |= {name: (amount(row[name]) or 0) / 100 for name in listings.RATE_COLUMNS}
    values["price"] = amount(row["price"])
    values["host_response_time"] = response_time_codes.get(row["host_response_time"])
    return {name: value or 0 for name, value in values.items()}


def fit_indicator_encoder(rows, min_property_rows=1000):
    """Return the fitted label vocabulary and a function mapping a listing to its sorted labels."""
    type_counts = Counter(row["property_type"] for row in rows)

    def get_categories(row):
        property_type = row["property_type"]
        property_type = (
            "Other"
            if property_type is not None
            and type_counts[property_type] < min_property_rows
            else property_type
        )
        return {
            "property_type": property_type,
            "room_type": row["room_type"],
            "city": row["city"],
        }

    def get_labels(row):
        list_labels = {
            f"{name}_{value}"
            for name in listings.LIST_COLUMNS
            for value in string_list(row[name])
        }
        return list_labels | {
            f"{name}_{value}"
            for name, value in get_categories(row).items()
            if value is not None
        }

    amenity_counts = Counter(
        amenity for row in rows for amenity in string_list(row["amenities"])
    )
    vocabulary = set().union(*map(get_labels, rows))
    vocabulary -= {
        f"amenities_{amenity}" for amenity, _ in amenity_counts.most_common()[50:]
    }
    for name in ("property_type", "room_type", "city"):
        vocabulary -= set(
            sorted(label for label in vocabulary if label.startswith(name))[:1]
        )
    return sorted(vocabulary), lambda row: sorted(get_labels(row) & vocabulary)


def to_feature_matrix(rows, columns):
    return np.array([[row[name] or 0 for name in columns] for row in rows], dtype=float)


def load_labelled_split(data_dir, split):
    """Return a split's labelled rows, sorted by id, and its feature names."""
    labels = {row["id"]: row[RATING] for row in read_table_rows(data_dir, f"y_{split}")}
    rows = sorted(read_table_rows(data_dir, f"x_{split}"), key=lambda row: row["id"])
    labelled_rows = [
        {**row, RATING: labels[row["id"]]} for row in rows if row["id"] in labels
    ]
    return labelled_rows, list(rows[0])[1:]


class LeastSquares:
    """Minimum-norm least-squares fit, solved directly on the standardized feature matrix."""

    def __init__(self, rows, features):
        x = to_feature_matrix(rows, features)
        y = to_feature_matrix(rows, [RATING])[:, 0]
        is_constant = np.ptp(x, axis=0) == 0
        self.features, self.intercept = features, y.mean()
        self.means = np.where(is_constant, x[0], x.mean(axis=0))
        self.scales = np.where(is_constant, 1, x.std(axis=0))
        self.coefficients = np.linalg.lstsq(
            self.scaled(rows), y - y.mean(), rcond=1e-9
        )[0]

    def scaled(self, rows):
        return (to_feature_matrix(rows, self.features) - self.means) / self.scales

    def predict(self, rows):
        return self.intercept + self.scaled(rows) @ self.coefficients

    def metrics(self, rows):
        y = to_feature_matrix(rows, [RATING])[:, 0]
        residuals = y - self.predict(rows)
        mse = np.mean(residuals**2)
        return {
            "rmse": np.sqrt(mse),
            "mae": np.abs(residuals).mean(),
            "r2": 1 - mse / y.var(),
        }
