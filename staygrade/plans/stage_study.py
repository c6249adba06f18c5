"""Ablation study of how each preparation stage affects the linear model.

Metrics from differently prepared versions are not comparable because their test sets differ.
This study holds out one test set up front and evaluates every variant on it.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from staygrade.listings import RATING
from staygrade.models.linear import fit_linear
from staygrade.operators.dedup import row_digest
from staygrade.operators.evaluation import regression_metrics
from staygrade.operators.splits import held_out
from staygrade.plans import cleaning
from staygrade.plans.featurizer import PreparationOptions
from staygrade.plans.model_store import RatingModel
from staygrade.plans.preparation import (
    featurize,
    row_ids,
    materialize_with_ids,
    with_inferred_date_formats,
)
from staygrade.session import run_in_parallel, create_local_df
from staygrade.sources.scratch import materialize

STAGES = ("drop_repeats", "handle_missing", "convert_types", "handle_outliers")
_SCHEMA = """
    stage_off string, n_train long, n_features int, n_test long,
    rmse double, mae double, r2 double"""


def hold_out_listings(
    raw: DataFrame, share: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return raw training rows and a test set with ``share`` of the distinct reviewed listings.

    Rows are split by content hash, so duplicates of a test listing cannot leak into training.
    The test set is scored repeatedly, so its list columns are parsed once here.
    """
    content_columns = [name for name in raw.columns if name != "row_no"]
    hashed = raw.withColumn("digest", row_digest(raw, content_columns))
    materialized = materialize(hashed.drop("description"))
    reviewed = cleaning.drop_unreviewed(materialized)
    is_held_out = held_out(
        reviewed.select("digest").distinct(), ["digest"], share, seed, "test"
    )
    test = cleaning.parse_lists(cleaning.drop_repeats(reviewed.filter(is_held_out)))
    return materialized.filter(~is_held_out), materialize(test)


def run_stage_ablation(
    cities: Mapping[str, DataFrame], options: PreparationOptions = PreparationOptions()
) -> DataFrame:
    """Return test metrics for the baseline (``stage_off`` is ``none``) and each disabled stage."""
    train, test = hold_out_listings(
        cleaning.union_cities(cities), options.test_share, options.seed
    )
    options = with_inferred_date_formats(train, options)
    # Assign ids, flag duplicates and materialize the rows once for all variants.
    # The digest already covers every column compared during deduplication.
    ids = row_ids(
        train.select(*cleaning.ROW_ORDER, "digest"), cleaning.ROW_ORDER, ["row_no"]
    )
    materialized = materialize_with_ids(train, ids, cleaning.ROW_ORDER, options)

    def evaluate(disabled_stage: str, variant: PreparationOptions) -> tuple:
        df = (
            materialized.filter("NOT repeats") if variant.drop_repeats else materialized
        )
        prepared = featurize(df, cleaning.ROW_ORDER, variant)
        regressor = fit_linear(prepared.table, prepared.features, RATING)
        scored = RatingModel(regressor, prepared.featurizer).score_raw(test, [RATING])
        metrics = (
            regression_metrics(scored.withColumnRenamed(RATING, "y_true"))
            .drop("mse")
            .first()
        )
        return disabled_stage, regressor.scaler.n_rows, len(prepared.features), *metrics

    baseline = replace(options, test_share=0)
    variants = {"none": baseline} | {
        stage: replace(baseline, **{stage: False}) for stage in STAGES
    }
    results = run_in_parallel(
        train.sparkSession, *(partial(evaluate, *item) for item in variants.items())
    )
    return create_local_df(train.sparkSession, results, _SCHEMA)
