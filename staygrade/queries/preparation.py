"""Queries for end-to-end feature preparation, data splits and versioned datasets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from staygrade.functions.columns import quoted
from staygrade.listings import (
    LIST_COLUMNS,
    RATING,
    REVIEW_COLUMNS,
    SEED,
    TEST_SHARE,
    VALIDATION_SHARE,
    VERSION,
)
from staygrade.models.scaler import fit_scaler
from staygrade.operators import splits
from staygrade.operators.projections import (
    fill_constant,
    numeric_columns,
    select_numeric,
    union_tagged,
)
from staygrade.plans import preparation
from staygrade.plans.cleaning import DAY_COLUMNS
from staygrade.plans.featurizer import PreparationOptions
from staygrade.queries.inputs import (
    DISTINCT_ROWS_SQL,
    LIST_SQL,
    PRESENT_SQL,
    load_city_tables,
    render_sql_for_columns,
)
from staygrade.session import run_in_parallel, create_local_df
from staygrade.sources import editions
from staygrade.sources.datasets import load_split, version_path, write_datasets
from staygrade.sources.plain_files import read_numbers
from staygrade.sources.scratch import materialize, new_scratch_path
from staygrade.sources.tables import city_paths, read_table


def with_indicator_labels(
    prepared: preparation.PreparationResult, origin: Sequence[str] = ()
) -> DataFrame:
    """Project features to a fixed schema, listing active indicator labels in ``indicators``."""
    encoder = prepared.featurizer.encoder
    passthrough_columns = [
        name for name in prepared.features if name not in (*DAY_COLUMNS, *encoder.names)
    ]
    indicators = encoder.active_labels().alias("indicators")
    return prepared.table.select(
        "id", *origin, "split", *passthrough_columns, RATING, *DAY_COLUMNS, indicators
    )


def _prepare(
    spark: SparkSession, data_dir: str, version: str, options: PreparationOptions
) -> preparation.PreparationResult:
    output_dir = new_scratch_path(spark, "features")
    return preparation.prepare_cities(
        spark, city_paths(data_dir), output_dir, version, options
    )


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, encode, split and publish both cities' listings."""
    return with_indicator_labels(
        _prepare(spark, data_dir, VERSION, PreparationOptions())
    )


def prepare_features_uncleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a baseline that keeps duplicates, nulls and outliers, to measure the effect of cleaning."""
    options = PreparationOptions(
        drop_repeats=False, handle_missing=False, handle_outliers=False
    )
    return with_indicator_labels(_prepare(spark, data_dir, "uncleaned", options))


def prepare_features_unconverted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a version with only the columns that are already numeric in the raw files."""
    prepared_df = _prepare(
        spark, data_dir, "unconverted", PreparationOptions(convert_types=False)
    ).table
    return prepared_df.select(
        "id", "split", *numeric_columns(prepared_df, ["id", "source_no", "row_no"])
    )


def publish_plain_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both cities' prepared data as five standalone CSV files and read the records back."""
    output_dir = new_scratch_path(spark, "features")
    preparation.prepare_cities(
        spark, city_paths(data_dir), output_dir, file_format="plain"
    )
    edition = editions.require_latest(spark, version_path(output_dir, VERSION))
    return read_numbers(
        spark, [edition.path(name) for name in edition.details["plain_files"]]
    )


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts after each preparation stage."""
    return preparation.compute_stage_shapes(load_city_tables(spark, data_dir))


STAGE_SHAPES_SQL = f"""
    WITH firsts AS {DISTINCT_ROWS_SQL},
    kept AS (FROM firsts WHERE {render_sql_for_columns("{} IS NOT NULL", REVIEW_COLUMNS, " AND ")}),
    elements AS (SELECT {render_sql_for_columns(f"unnest({LIST_SQL}) AS {{}}", LIST_COLUMNS)} FROM kept),
    kinds AS (SELECT if(count(*) >= 1000, property_type, 'Other') AS kind FROM kept
              WHERE property_type IS NOT NULL GROUP BY property_type),
    sizes AS (
        SELECT count(*) AS n, (count(*) + 4) // 5 AS n_test, (31
            + (SELECT count(DISTINCT host_verifications) + least(count(DISTINCT amenities), 50)
               FROM elements)
            + (SELECT greatest(count(DISTINCT kind) - 1, 0) FROM kinds)
            + greatest(count(DISTINCT room_type) - 1, 0)
            + greatest(count(DISTINCT city) - 1, 0))::INTEGER AS width
        FROM kept)
    SELECT 'loaded' AS stage, coalesce(sum(copies), 0)::BIGINT AS n_rows, 41 AS n_columns
    FROM firsts
    UNION ALL SELECT 'deduplicated', count(*), 41 FROM firsts
    UNION ALL SELECT 'missing_handled', n, 40 FROM sizes
    UNION ALL SELECT 'processed', n, width FROM sizes
    UNION ALL SELECT 'train', n - n_test, width - 2 FROM sizes
    UNION ALL SELECT 'test', n_test, width - 2 FROM sizes"""


def observed_stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a version and return the per-stage row and column counts recorded during the run."""
    output_dir = new_scratch_path(spark, "features")
    preparation.prepare_cities(
        spark, city_paths(data_dir), output_dir, file_format="parquet"
    )
    return preparation.read_published_shapes(spark, output_dir)


OBSERVED_STAGE_SHAPES_SQL = STAGE_SHAPES_SQL


def write_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature tables as five CSV datasets and return their row counts and column sums."""
    split_data = load_split(spark, data_dir)
    with editions.publish(
        spark, version_path(new_scratch_path(spark, "datasets"), VERSION)
    ) as edition:
        datasets = write_datasets(
            edition, VERSION, materialize(split_data.all_pairs()), split_data.features
        )

    def summarize_dataset(dataset: str) -> list[tuple]:
        published_df = edition.read(dataset).drop("id")
        sum_exprs = (
            f"coalesce(sum(CAST({quoted(name)} AS DOUBLE)), 0)"
            for name in published_df.columns
        )
        n_rows, *totals = published_df.selectExpr("count(*)", *sum_exprs).first()
        column_totals = enumerate(zip(published_df.columns, totals), 1)
        return [
            (dataset, name, position, n_rows, total)
            for position, (name, total) in column_totals
        ]

    summaries = run_in_parallel(
        spark, *(partial(summarize_dataset, dataset) for dataset in datasets)
    )
    schema = (
        "dataset string, column_name string, position int, n_rows long, total double"
    )
    return create_local_df(spark, sum(summaries, []), schema)


WRITE_SPLIT_FILES_SQL = """
    WITH train AS (FROM x_train JOIN y_train USING (id)),
    test AS (FROM x_test JOIN y_test USING (id)),
    totals AS (
        UNPIVOT (SELECT 'train' AS split, count(*) AS n,
                        coalesce(sum(COLUMNS(* EXCLUDE id)), 0)::DOUBLE FROM train
                 UNION ALL
                 SELECT 'test', count(*), coalesce(sum(COLUMNS(* EXCLUDE id)), 0)::DOUBLE FROM test)
        ON COLUMNS(* EXCLUDE (split, n)) INTO NAME column_name VALUE total),
    places AS (SELECT column_name, (row_number() OVER () - 1)::INTEGER AS place,
                      column_name = 'review_scores_rating' AS is_label
               FROM (DESCRIBE FROM x_train JOIN y_train USING (id)))
    SELECT if(is_label, 'v1_y_', 'v1_X_') || split AS dataset, column_name,
           if(is_label, 1, place) AS position, n AS n_rows, total
    FROM totals JOIN places USING (column_name)
    UNION ALL
    SELECT 'v1_processed', column_name, place, sum(n)::BIGINT, sum(total)
    FROM totals JOIN places USING (column_name) GROUP BY ALL"""


def numeric_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns, fill missing values with 0 and publish the feature names."""
    numeric_df = fill_constant(
        select_numeric(read_table(spark, data_dir, "listings_prepared"))
    )
    feature_columns = numeric_columns(numeric_df, ["id", RATING])
    editions.publish_details(
        spark, new_scratch_path(spark, "feature-names"), features=feature_columns
    )
    return numeric_df


NUMERIC_FEATURE_TABLE_SQL = f"""
    SELECT if({render_sql_for_columns(PRESENT_SQL, ["COLUMNS(*)"])}, COLUMNS(*), 0)
    FROM (SELECT * EXCLUDE (city, neighbourhood, room_type, instant_bookable, last_review)
          FROM listings_prepared)"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign exactly 20% of the rows to the test split, using a fixed seed."""
    ids_df = read_table(spark, data_dir, "listings_prepared").select("id")
    return splits.split_train_test(ids_df, ["id"], TEST_SHARE, SEED)


def split_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a validation set from the training data and standardize all three splits.

    The scaler is fitted on the remaining training rows. Means, scales and split sizes are published.
    """
    tables = {
        f"x_{split}": read_table(spark, data_dir, f"x_{split}").withColumn(
            "split", lit(split)
        )
        for split in ("train", "test")
    }
    feature_columns = numeric_columns(tables["x_train"], ["id"])
    split_df = splits.split_validation(
        union_tagged(tables, "source"), ["id"], VALIDATION_SHARE, SEED
    )
    scaler, split_sizes = run_in_parallel(
        spark,
        partial(fit_scaler, split_df.filter("split = 'train'"), feature_columns),
        split_df.groupBy("split").count().collect,
    )
    report = {"sizes": dict(split_sizes), "scaler": vars(scaler)}
    editions.publish_details(
        spark, new_scratch_path(spark, "validation-split"), **report
    )
    scaled_df = scaler.transform(split_df)
    return scaled_df.select(
        "source", "id", "split", array(*feature_columns).alias("features")
    )


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted mean and scale of each training feature."""
    features_df = read_table(spark, data_dir, "x_train").drop("id")
    return fit_scaler(features_df, features_df.columns).stats_table(spark)


SCALER_STATS_SQL = """
    SELECT feature, count(*) AS n_rows, avg(value) AS mean,
           if(min(value) = max(value), 1, stddev_pop(value)) AS scale,
           min(value) = max(value) AS constant
    FROM (UNPIVOT x_train ON COLUMNS(* EXCLUDE id)::DOUBLE INTO NAME feature VALUE value)
    GROUP BY feature"""
