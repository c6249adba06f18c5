"""Serializable feature pipeline that converts raw listings to numeric features."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from staygrade import listings
from staygrade.operators.encoders import (
    Encoder,
    fit_multi_hot,
    fit_one_hot,
    fit_top_multi_hot,
)
from staygrade.operators.projections import (
    fill_constant,
    nan_to_null,
    null_above,
    select_numeric,
)
from staygrade.plans import cleaning
from staygrade.session import run_in_parallel


@dataclass(frozen=True)
class PreparationOptions:
    """Options for preprocessing listings."""

    # Flags that enable the four optional stages.
    drop_repeats: bool = True
    handle_missing: bool = True
    convert_types: bool = True
    handle_outliers: bool = True
    # Impute the host columns by random sampling when handling missing values.
    draw_host_values: bool = True
    # Multi-hot encode the list columns during type conversion instead of leaving them as lists.
    encode_lists: bool = True
    # Infer the best-matching format for date columns with no entry in ``date_layouts``.
    infer_date_layouts: bool = False
    # Fail on an unparseable date or amount instead of reporting it and treating it as missing.
    strict: bool = False
    test_share: float = listings.TEST_SHARE
    seed: int = listings.SEED
    top_amenities: int = listings.TOP_AMENITIES
    min_property_rows: int = listings.MIN_PROPERTY_ROWS
    night_limit: float = listings.NIGHT_LIMIT
    # Format of each date column that does not use yyyy-MM-dd, e.g. "dd MMM yyyy".
    date_layouts: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_cols := sorted(self.date_layouts.keys() - listings.DATE_COLUMNS):
            raise ValueError(f"not a date column: {', '.join(unknown_cols)}")


def fit_encoder(
    df: DataFrame,
    order_by: Sequence[str],
    options: PreparationOptions = PreparationOptions(),
) -> Encoder:
    """Fit the one-hot and multi-hot encoders, each of which reads a single column.

    The list columns of ``df`` must already be parsed into arrays.
    """
    multi_hot_tasks = (
        partial(fit_multi_hot, df, "host_verifications"),
        partial(fit_top_multi_hot, df, "amenities", order_by, options.top_amenities),
    )
    encodings = run_in_parallel(
        df.sparkSession,
        *(multi_hot_tasks if options.encode_lists else ()),
        partial(fit_one_hot, df, "property_type", options.min_property_rows),
        partial(fit_one_hot, df, "room_type"),
        partial(fit_one_hot, df, "city"),
    )
    return Encoder.of(encodings, reserved=df.columns)


@dataclass(frozen=True)
class Featurizer:
    """Deterministic, row-level preprocessing that never drops rows.

    Remaining missing values are filled with 0. As a result, an outlier becomes 0 nights, a missing
    date becomes the origin date and an unknown response time becomes the fastest level.
    """

    options: PreparationOptions = PreparationOptions()
    encoder: Encoder | None = None
    # Numeric columns that were absent for some city during training and zero-filled in its rows.
    optional: list[str] = field(default_factory=list)

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return numeric features with no missing values, plus the ``keep`` columns (e.g. keys)."""
        features_df = nan_to_null(
            df.drop(*set(listings.IDENTITY_COLUMNS).difference(keep))
        )
        if self.options.handle_missing:
            features_df = cleaning.fill_bathrooms(features_df)
        if self.options.convert_types:
            features_df = cleaning.convert_scalars(
                features_df, self.options.date_layouts
            )
        if self.options.handle_outliers:
            features_df = null_above(
                features_df, listings.NIGHT_COLUMNS, self.options.night_limit
            )
        features_df = fill_constant(features_df, exclude=keep)
        if self.encoder:
            features_df = self.encoder.transform(
                cleaning.parse_lists(features_df), keep
            )
        return select_numeric(features_df, keep)

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> Self:
        encoder = Encoder.from_json(data["encoder"]) if data["encoder"] else None
        return cls(PreparationOptions(**data["options"]), encoder, data["optional"])
