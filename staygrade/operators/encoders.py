"""Multi-hot and one-hot encoding of array and categorical columns into named indicator columns.

Fitting collects a small vocabulary. Transforming is a plain projection, so batch and streaming
inputs always produce the same columns in the same order.
"""

import re
import unicodedata
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from itertools import chain, count
from typing import NamedTuple, Self

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from staygrade.functions.columns import column, quoted
from staygrade.operators.vocabulary import (
    OTHER,
    explode_elements,
    top_elements,
    value_counts,
)
from staygrade.session import MAX_FEATURES, create_local_df


@dataclass(frozen=True)
class MultiHot:
    """Multi-hot encoding of an array column, with one indicator per vocabulary value."""

    source: str
    values: list[str]

    def add_columns(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        if not self.values:
            return df
        # One hash lookup per element, whereas array_contains would scan the array once per value.
        vectorizer = CountVectorizerModel.from_vocabulary(
            self.values, "_list", "_counts"
        )
        input_df = df.withColumn("_list", coalesce(column(self.source), array()))
        counts_df = vectorizer.transform(input_df).withColumn(
            "_counts", vector_to_array(col("_counts"))
        )
        indicators = (
            f"if(get(_counts, {i}) > 0, 1, 0) AS {quoted(name)}"
            for i, name in enumerate(names)
        )
        return counts_df.selectExpr("* EXCEPT (_list, _counts)", *indicators)


@dataclass(frozen=True)
class OneHot:
    """One-hot encoding with one indicator per fitted level, except the reference level ``base``.

    If ``other`` is set, out-of-vocabulary levels are mapped to it.
    """

    source: str
    values: list[str]
    base: list[str]
    other: str | None

    def add_columns(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        indicators = (when(self._has(value), 1).otherwise(0) for value in self.values)
        return df.withColumns(dict(zip(names, indicators)))

    def _has(self, value: str) -> Column:
        level = column(self.source)
        if value != self.other:
            return level == value
        known_levels = [
            known for known in (*self.base, *self.values) if known != self.other
        ]
        return level.isNotNull() & ~level.isin(known_levels)


def fit_multi_hot(df: DataFrame, name: str) -> MultiHot:
    """Fit a multi-hot encoding on all distinct elements of an array column."""
    return MultiHot(
        name,
        _collect_sorted_values(
            explode_elements(df, column(name)).select("element"), name
        ),
    )


def fit_top_multi_hot(
    df: DataFrame, name: str, order_by: Sequence[str], k: int
) -> MultiHot:
    """Fit a multi-hot encoding on the ``k`` most frequent elements of an array column."""
    return MultiHot(name, sorted(top_elements(df, name, order_by, k)))


def fit_one_hot(
    df: DataFrame, name: str, min_rows: int | None = None, drop_first: bool = True
) -> OneHot:
    """Fit a one-hot encoding on a column's sorted levels.

    Levels with fewer than ``min_rows`` rows are grouped into ``OTHER``.
    """
    level = col("level")
    if min_rows is not None:
        level = when(col("n_rows") >= min_rows, level).otherwise(OTHER)
    levels = _collect_sorted_values(value_counts(df, name).select(level), name)
    n_dropped = 1 if drop_first else 0
    return OneHot(
        name,
        levels[n_dropped:],
        levels[:n_dropped],
        None if min_rows is None else OTHER,
    )


def _collect_sorted_values(values_df: DataFrame, name: str) -> list[str]:
    limit = MAX_FEATURES.of(values_df.sparkSession)
    rows = values_df.distinct().take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"{name} has more than {limit} values to encode; keep only the most frequent ones,"
            f" merge the rare ones, or raise {MAX_FEATURES.setting}"
        )
    return sorted(value for (value,) in rows)


class Indicator(NamedTuple):
    """A binary feature and its output column name."""

    part: MultiHot | OneHot
    value: str
    name: str

    @property
    def label(self) -> str:
        """The source column and the unchanged value, like ``city_New York``."""
        return f"{self.part.source}_{self.value}"


@dataclass(frozen=True)
class Encoder:
    """Fitted encodings for multiple columns, with a sanitized column name for each indicator."""

    parts: list[MultiHot | OneHot]
    names: list[str]

    @classmethod
    def of(
        cls, parts: Sequence[MultiHot | OneHot], reserved: Collection[str] = ()
    ) -> Self:
        """Build an encoder with unique column names that avoid ``reserved`` (case-insensitive)."""
        used_names = {name.lower() for name in reserved}
        names = []
        for part in parts:
            for value in part.values:
                base_name = f"{part.source.lower()}_{_slugify(value)}"
                candidates = chain(
                    [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
                )
                names.append(
                    next(name for name in candidates if name not in used_names)
                )
                used_names.add(names[-1])
        return cls(list(parts), names)

    @property
    def indicators(self) -> list[Indicator]:
        pairs = ((part, value) for part in self.parts for value in part.values)
        return [
            Indicator(*pair, name) for pair, name in zip(pairs, self.names, strict=True)
        ]

    def transform(self, df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
        """Add the indicator columns and drop the source columns not listed in ``keep``.

        Nulls encode as all zeros, as do unknown values unless the encoding has an ``other`` level.
        """
        for part in self.parts:
            df = part.add_columns(
                df, [ind.name for ind in self.indicators if ind.part is part]
            )
        return df.drop(*(part.source for part in self.parts if part.source not in keep))

    def as_array(self) -> Column:
        """Return a transformed row's indicators as an array, in column order."""
        return expr(f"CAST(array({', '.join(map(quoted, self.names))}) AS ARRAY<INT>)")

    def long_form(self, encoded_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Unpivot the indicator columns into rows of ``feature`` label and ``value``."""
        labels = lit([ind.label for ind in self.indicators]).cast("array<string>")
        long_df = encoded_df.select(
            *keep, posexplode(self.as_array()).alias("_place", "value")
        )
        return long_df.select(*keep, get(labels, "_place").alias("feature"), "value")

    def active_labels(self) -> Column:
        """Return the sorted labels of the indicators set to 1 in a transformed row."""
        ordered = sorted(self.indicators, key=lambda ind: ind.label)
        labels = (when(expr(f"{quoted(ind.name)} = 1"), ind.label) for ind in ordered)
        return array_compact(array(*labels).cast("array<string>"))

    def name_table(self, spark: SparkSession) -> DataFrame:
        """Return the mapping from source values to indicator column names, in column order."""
        rows = [(part.source, value, name) for part, value, name in self.indicators]
        return create_local_df(
            spark, rows, "source string, value string, column_name string"
        )

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> Self:
        parts = [
            (OneHot if "base" in part else MultiHot)(**part) for part in data["parts"]
        ]
        return cls(parts, data["names"])


def _slugify(value: str) -> str:
    """Convert a value to ASCII snake case, e.g. ``Café nearby`` to ``cafe_nearby``."""
    ascii_text = unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode()
    return "_".join(re.findall("[a-z0-9]+", ascii_text.lower())) or "value"
