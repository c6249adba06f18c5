"""Transform raw listings into a published, versioned dataset of features and labels.

Deduplication and id assignment use only each row's digest and origin columns. The full rows,
excluding free text, are shuffled once to join with their ids and then materialized.
All fitting runs as column-pruned scans of that copy. Imputation, encoding and splitting are then
a single projection with no further shuffle. Per-stage row counts are observed while those two
tables are written, so each row is counted once even if tasks are retried.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, inline, lit

from staygrade import listings
from staygrade.functions.columns import quoted
from staygrade.operators.dedup import keep_first
from staygrade.operators.evaluation import SPLITS
from staygrade.operators.imputation import impute_by_sampling
from staygrade.operators.ordering import row_positions
from staygrade.operators.projections import numeric_columns
from staygrade.operators.splits import rows_for_share, train_test_label
from staygrade.plans import cleaning
from staygrade.plans.dates import infer_layouts
from staygrade.plans.featurizer import Featurizer, PreparationOptions, fit_encoder
from staygrade.session import MAX_FEATURES, run_in_parallel, create_local_df
from staygrade.sources import editions
from staygrade.sources.datasets import (
    version_path,
    write_datasets,
    write_plain_datasets,
)
from staygrade.sources.exports import RECORD_KEY, read_exports
from staygrade.sources.scratch import materialize
from staygrade.sources.tables import CitySource, read_cities

SHAPE_SCHEMA = "stage string, n_rows long, n_columns int"


class StageShape(NamedTuple):
    """Row and column counts after a preparation stage."""

    stage: str
    n_rows: int
    n_columns: int


@dataclass(frozen=True)
class PreparationResult:
    """A feature table with its fitted featurizer, parse errors and stage shapes."""

    # Columns: id, the origin columns, split, the features, the rating and any unencoded
    # list columns.
    table: DataFrame
    features: list[str]
    featurizer: Featurizer
    unreadable: DataFrame
    # Shapes of the completed stages. The last three are added when the table is published.
    shapes: list[StageShape] = field(default_factory=list)

    @property
    def headings(self) -> dict[str, str]:
        """Display name of each feature. Indicator labels keep the original category value."""
        indicators = (
            self.featurizer.encoder.indicators if self.featurizer.encoder else ()
        )
        labels = {indicator.name: indicator.label for indicator in indicators}
        return {name: labels.get(name, name) for name in self.features}


def with_inferred_date_formats(
    raw: DataFrame, options: PreparationOptions
) -> PreparationOptions:
    """Return the options with all date formats filled in, if inference is enabled."""
    if not options.infer_date_layouts:
        return options
    return replace(options, date_layouts=infer_layouts(raw, options.date_layouts)[0])


def row_ids(
    raw: DataFrame,
    origin: Sequence[str],
    position_columns: Sequence[str],
    count_column: str | None = None,
) -> DataFrame:
    """Return each row's ``origin``, an ``id`` in that order and the duplicate flag ``repeats``.

    A duplicate differs from an earlier row only in ``position_columns``, which are a suffix or
    all of ``origin``. ``count_column`` names a column that holds, for each first occurrence, the
    size of its duplicate group.
    """
    first_occurrences = keep_first(
        raw, position_columns, origin, count_column
    ).withColumn("repeats", lit(False))
    return (
        row_positions(raw, origin)
        .join(first_occurrences, list(origin), "left")
        .fillna({"repeats": True})
    )


def materialize_with_ids(
    raw: DataFrame, ids: DataFrame, origin: Sequence[str], options: PreparationOptions
) -> DataFrame:
    """Prune unused columns, inner join with ``ids`` and materialize the result."""
    return materialize(_with_ids(raw, ids, origin, options))


def _with_ids(
    raw: DataFrame, ids: DataFrame, origin: Sequence[str], options: PreparationOptions
) -> DataFrame:
    df = (
        cleaning.fail_on_unparseable(raw, layouts=options.date_layouts)
        if options.strict
        else raw
    )
    selected_columns = {"city", *origin, *listings.REQUIRED_COLUMNS}
    selected_columns.update(numeric_columns(raw, listings.IDENTITY_COLUMNS))
    if not options.convert_types:
        selected_columns -= set(listings.LIST_COLUMNS)
    df = df.selectExpr(
        *(quoted(name) for name in raw.columns if name in selected_columns)
    )
    # Force a sort-merge join: both sides grow with the data, but their compressed sizes would
    # make either look small enough to broadcast.
    return cleaning.parse_lists(df.join(ids.hint("merge"), list(origin)))


def build_features(
    raw: DataFrame,
    origin: Sequence[str],
    position_columns: Sequence[str],
    options: PreparationOptions,
    optional_columns: Collection[str] = (),
) -> PreparationResult:
    """Prepare listings that have a ``city`` and no NaN. See ``row_ids`` and ``featurize``."""
    options = with_inferred_date_formats(raw, options)
    if options.drop_repeats:
        ids = (
            row_ids(raw, origin, position_columns, "_copies")
            .filter("NOT repeats")
            .drop("repeats")
        )
    else:
        ids = row_positions(raw, origin).withColumn("_copies", lit(1))
    reviewed_predicate = " AND ".join(
        f"{name} IS NOT NULL" for name in listings.REVIEW_COLUMNS
    )
    observed = _with_ids(raw, ids, origin, options).observe(
        counts := Observation(),
        coalesce(F.sum("_copies"), lit(0)).alias("n_raw"),
        count("*").alias("n_distinct"),
        count_if(expr(reviewed_predicate if options.handle_missing else "true")).alias(
            "n_kept"
        ),
    )
    prepared = featurize(
        materialize(observed.drop("_copies")), origin, options, optional_columns
    )
    return replace(
        prepared, shapes=_cleaning_shapes(raw, origin, options, **counts.get)
    )


def _cleaning_shapes(
    raw: DataFrame,
    origin: Sequence[str],
    options: PreparationOptions,
    n_raw: int,
    n_distinct: int,
    n_kept: int,
) -> list[StageShape]:
    # The id replaces the ordering columns; bathrooms_text is dropped after use.
    n_columns = len(raw.columns) - len(origin) + 1
    return [
        StageShape("loaded", n_raw, n_columns),
        StageShape("deduplicated", n_distinct, n_columns),
        StageShape(
            "missing_handled",
            n_kept,
            n_columns - 1 if options.handle_missing else n_columns,
        ),
    ]


def _dataset_shapes(n_features: int, train: int, test: int) -> list[StageShape]:
    processed = StageShape("processed", train + test, n_features + 2)
    return [
        processed,
        StageShape("train", train, n_features),
        StageShape("test", test, n_features),
    ]


def featurize(
    listings_df: DataFrame,
    origin: Sequence[str],
    options: PreparationOptions,
    optional_columns: Collection[str] = (),
) -> PreparationResult:
    """Impute, encode and split the output of ``materialize_with_ids``.

    ``optional_columns`` are the columns present in only some of the sources.
    """

    def filter_reviewed(df: DataFrame) -> DataFrame:
        return cleaning.drop_unreviewed(df) if options.handle_missing else df

    def impute_host_columns() -> DataFrame:
        # Values are sampled from unreviewed rows too. Without type conversion, the host columns
        # are not features.
        if (
            options.handle_missing
            and options.draw_host_values
            and options.convert_types
        ):
            return impute_by_sampling(
                listings_df, listings.HOST_COLUMNS, ["id"], options.seed
            )
        return listings_df

    filtered = filter_reviewed(listings_df)
    imputed, encoder, split = run_in_parallel(
        listings_df.sparkSession,
        impute_host_columns,
        lambda: (
            fit_encoder(filtered, ["id"], options) if options.convert_types else None
        ),
        partial(train_test_label, filtered, ["id"], options.test_share, options.seed),
    )
    featurizer = Featurizer(options, encoder, sorted(optional_columns))
    passthrough = ["id", *origin, "split"]
    if not options.encode_lists:
        passthrough += listings.LIST_COLUMNS
    features_df = featurizer.transform(
        filter_reviewed(imputed).withColumn("split", split), passthrough
    )
    features = numeric_columns(features_df, [*passthrough, listings.RATING])
    if len(features) > MAX_FEATURES.of(features_df.sparkSession):
        raise MAX_FEATURES.exceeded(
            features_df.sparkSession, f"a table of {len(features)} features"
        )
    parse_errors = inline(
        cleaning.find_parse_errors(cleaning.FATAL_COLUMNS, options.date_layouts)
    )
    errors_df = listings_df.select(*origin, parse_errors).select(
        *origin, "column_name", "raw_value"
    )
    return PreparationResult(features_df, features, featurizer, errors_df)


def build_city_features(
    cities: Mapping[str, DataFrame], options: PreparationOptions = PreparationOptions()
) -> PreparationResult:
    """Build features from the city tables without publishing them."""
    column_sets = [set(df.columns) for df in cities.values()]
    optional_columns = set.union(*column_sets) - set.intersection(*column_sets)
    raw = cleaning.union_cities(cities)
    return build_features(
        raw, cleaning.ROW_ORDER, ["row_no"], options, optional_columns
    )


def _publish(
    prepared: PreparationResult,
    side_outputs: Mapping[str, DataFrame],
    path: str,
    version: str,
    file_format: str,
    **details: Any,
) -> PreparationResult:
    spark = prepared.table.sparkSession
    split_counts = Observation()
    count_exprs = (count_if(col("split") == split).alias(split) for split in SPLITS)
    observed = prepared.table.observe(split_counts, *count_exprs)
    with editions.publish(
        spark, path, featurizer=prepared.featurizer.to_json(), **details
    ) as edition:
        # Materialize first so each row is converted and encoded once, not once per dataset.
        features_df, _ = run_in_parallel(
            spark,
            partial(materialize, observed),
            partial(edition.write_all, side_outputs),
        )
        if file_format == "plain":
            write_plain_datasets(edition, version, features_df, prepared.headings)
        else:
            write_datasets(
                edition, version, features_df, prepared.features, file_format
            )
        shapes = prepared.shapes + _dataset_shapes(
            len(prepared.features), **split_counts.get
        )
        edition.details["shapes"] = shapes
    return replace(prepared, table=features_df, shapes=shapes)


def read_published_shapes(
    spark: SparkSession, data_dir: str, version: str = listings.VERSION
) -> DataFrame:
    """Return the per-stage row and column counts recorded when a version was published."""
    edition = editions.require_latest(spark, version_path(data_dir, version))
    return create_local_df(spark, edition.details["shapes"], SHAPE_SCHEMA)


def prepare_cities(
    spark: SparkSession,
    cities: Mapping[str, CitySource],
    output_dir: str,
    version: str = listings.VERSION,
    options: PreparationOptions = PreparationOptions(),
    file_format: str = "csv",
    **details: Any,
) -> PreparationResult:
    """Prepare the cities' raw listings and publish them as a version.

    The edition contains the five datasets and an ``unreadable`` table of unparseable dates and
    amounts. Its manifest records the learned vocabularies and date formats, the stage ``shapes``,
    the cities in ``source_no`` order and any extra ``details``. Set ``file_format`` to ``csv`` or
    ``parquet`` for directories of part files that join on id, or to ``plain`` for single CSV files
    aligned by row position.
    """
    path = version_path(output_dir, version)
    prepared = build_city_features(read_cities(spark, cities), options)
    side_outputs = {"unreadable": prepared.unreadable}
    return _publish(
        prepared,
        side_outputs,
        path,
        version,
        file_format,
        cities=list(cities),
        **details,
    )


def prepare_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    version: str = listings.VERSION,
    options: PreparationOptions = PreparationOptions(),
    file_format: str = "csv",
) -> PreparationResult:
    """Like ``prepare_cities``, for a directory of CSV exports. Invalid records go to the edition's
    ``quarantine`` table, and unparseable numbers are also reported in ``unreadable``.
    """
    path = version_path(output_dir, version)
    exports = read_exports(spark, input_dir)
    optional_columns = set(listings.DATA_COLUMNS) - set(listings.LISTING_COLUMNS)
    prepared = build_features(
        exports.records, RECORD_KEY, RECORD_KEY, options, optional_columns
    )
    side_outputs = {
        "unreadable": exports.unreadable.unionByName(prepared.unreadable),
        "quarantine": exports.quarantine,
    }
    return _publish(prepared, side_outputs, path, version, file_format)


def compute_stage_shapes(
    cities: Mapping[str, DataFrame], options: PreparationOptions = PreparationOptions()
) -> DataFrame:
    """Compute the shapes a preparation run would report, without assigning ids or encoding rows."""
    raw = cleaning.union_cities(cities)
    categorical_columns = (*listings.LIST_COLUMNS, "property_type", "room_type", "city")
    required_columns = (
        *cleaning.ROW_ORDER,
        *listings.REVIEW_COLUMNS,
        *categorical_columns,
    )
    distinct = (
        cleaning.drop_repeats(raw, required_columns)
        if options.drop_repeats
        else raw.select(*required_columns)
    )
    distinct = materialize(cleaning.parse_lists(distinct))
    filtered = (
        cleaning.drop_unreviewed(distinct) if options.handle_missing else distinct
    )
    n_raw, n_distinct, n_kept, encoder = run_in_parallel(
        raw.sparkSession,
        raw.count,
        distinct.count,
        filtered.count,
        lambda: (
            fit_encoder(filtered, cleaning.ROW_ORDER, options)
            if options.convert_types
            else None
        ),
    )
    features_df = Featurizer(options, encoder).transform(
        raw.drop(*cleaning.ROW_ORDER), []
    )
    n_test = rows_for_share(n_kept, options.test_share)
    shapes = _cleaning_shapes(
        raw, cleaning.ROW_ORDER, options, n_raw, n_distinct, n_kept
    )
    shapes += _dataset_shapes(len(features_df.columns) - 1, n_kept - n_test, n_test)
    return create_local_df(raw.sparkSession, shapes, SHAPE_SCHEMA)
