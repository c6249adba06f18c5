"""Apply models and encoders fitted on the city files to new listings."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from staygrade.listings import LISTING_COLUMNS, RATING
from staygrade.models.linear import fit_linear
from staygrade.operators.encoders import Encoder
from staygrade.plans import cleaning
from staygrade.plans.featurizer import Featurizer, PreparationOptions
from staygrade.plans.linear_training import labelled_numbers
from staygrade.plans.model_store import RatingModel
from staygrade.plans.preparation import PreparationResult, build_city_features
from staygrade.sources import editions


def to_scoring_options(options: PreparationOptions) -> PreparationOptions:
    """Return options that train on all rows and, to match scoring, skip imputation by sampling."""
    return replace(options, draw_host_values=False, test_share=0)


def prepare_training_listings(
    cities: Mapping[str, DataFrame], options: PreparationOptions = PreparationOptions()
) -> PreparationResult:
    """Prepare all reviewed listings for training, excluding city-specific features."""
    prepared = build_city_features(cities, to_scoring_options(options))
    extra_columns = {name for df in cities.values() for name in df.columns} - set(
        LISTING_COLUMNS
    )
    return replace(
        prepared,
        features=[name for name in prepared.features if name not in extra_columns],
    )


def fit_prepared(prepared: PreparationResult) -> RatingModel:
    """Fit a linear model on all prepared rows. The result can score raw listings."""
    return RatingModel(
        fit_linear(prepared.table, prepared.features, RATING), prepared.featurizer
    )


def fit_listing_model(
    cities: Mapping[str, DataFrame], options: PreparationOptions = PreparationOptions()
) -> RatingModel:
    """Fit a linear model for raw listings on the output of ``prepare_training_listings``."""
    return fit_prepared(prepare_training_listings(cities, options))


def fit_table_model(df: DataFrame) -> RatingModel:
    """Fit a linear model for raw listings on a table whose column types are already converted."""
    train, features = labelled_numbers(df)
    return RatingModel(fit_linear(train, features, RATING), Featurizer())


def score_listings(
    raw: DataFrame, model_path: str, output_dir: str, keep: Sequence[str]
) -> editions.Edition:
    """Score raw listings with a saved model and publish the ``predictions`` with the ``keep``
    columns. Unparseable dates and amounts default to 0 and are reported in ``unreadable``. Missing
    optional features also default to 0 and are listed under ``absent`` in the manifest.
    """
    spark = raw.sparkSession
    model = RatingModel.load(spark, model_path)
    predictions = model.score_raw(raw, keep)
    missing_features = model.absent_features(raw)
    parse_errors = cleaning.find_parse_errors(
        cleaning.FATAL_COLUMNS, model.featurizer.options.date_layouts
    )
    errors_df = raw.select(*keep, inline(parse_errors))
    with editions.publish(
        spark, output_dir, model=model_path, absent=missing_features
    ) as edition:
        edition.write_all({"predictions": predictions, "unreadable": errors_df})
    return edition


def save_encoder(spark: SparkSession, encoder: Encoder, path: str) -> None:
    editions.publish_details(spark, path, encoder=encoder.to_json())


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    return Encoder.from_json(editions.require_latest(spark, path).details["encoder"])


def publish_indicators(
    raw: DataFrame, encoder: Encoder, output_dir: str, keep: Sequence[str]
) -> DataFrame:
    """Publish the ``keep`` columns with one named 0/1 column per indicator, and return the
    published table. The edition's ``columns`` table maps each value to its column."""
    spark = raw.sparkSession
    encoded = encoder.transform(cleaning.parse_lists(raw), keep).selectExpr(
        *keep, *encoder.names
    )
    with editions.publish(spark, output_dir, encoder=encoder.to_json()) as edition:
        edition.write_all({"indicators": encoded, "columns": encoder.name_table(spark)})
    return edition.read("indicators")
