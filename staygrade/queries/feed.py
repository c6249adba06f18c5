"""Batch jobs that combine the delivery feed with the city tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staygrade.listings import LISTING_COLUMNS, RATING, VERSION
from staygrade.plans import drift, retraining
from staygrade.plans.incremental import (
    LISTING_KEY,
    CurrentListings,
    DistinctListings,
    batch_by_arrival,
)
from staygrade.plans.linear_training import linear_run_name
from staygrade.plans.scoring import (
    fit_listing_model,
    fit_prepared,
    score_listings,
    prepare_training_listings,
)
from staygrade.queries.inputs import (
    CITY_ROWS_SQL,
    DELIVERIES_SQL,
    load_city_tables,
    render_sql_for_columns,
)
from staygrade.sources.scratch import new_scratch_path
from staygrade.sources.tables import read_table, table_path


def upsert_listings(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Upsert the feed into the current listings table in batches and return the result."""
    table = CurrentListings(spark, new_scratch_path(spark, "current-listings"))
    table.start(load_city_tables(spark, data_dir))
    for batch in batch_by_arrival(read_table(spark, data_dir, "listing_feed"), batches):
        table.merge(batch)
    value_columns = ("delivery_id", "host_id", "last_scraped", "price", RATING)
    return table.read().select(*LISTING_KEY, "status", *value_columns)


UPSERT_LISTINGS_SQL = f"""
    SELECT city, listing_id,
           CASE WHEN delivery_id IS NULL THEN 'kept'
                WHEN count(row_no) OVER (PARTITION BY city, listing_id) > 0 THEN 'updated'
                ELSE 'inserted' END AS status,
           delivery_id, host_id, last_scraped, price, review_scores_rating
    FROM (FROM {CITY_ROWS_SQL} UNION ALL BY NAME FROM {DELIVERIES_SQL})
    WHERE listing_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY city, listing_id
        ORDER BY captured_at DESC NULLS LAST, delivery_id DESC, row_no DESC)"""


def append_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new feed records to the deduplicated listings and return them with their new IDs."""
    table = DistinctListings(spark, new_scratch_path(spark, "distinct-listings"))
    table.start(load_city_tables(spark, data_dir))
    table.append(read_table(spark, data_dir, "listing_feed"))
    appended_df = table.read().filter("delivery_id IS NOT NULL")
    return appended_df.select(
        "delivery_id", "id", *LISTING_KEY, "last_scraped", "price"
    )


APPEND_NEW_LISTINGS_SQL = f"""
    WITH stored AS {CITY_ROWS_SQL},
    delivered AS (SELECT (SELECT count(*) FROM stored)
                         + row_number() OVER (ORDER BY delivery_id) - 1 AS id, *
                  FROM {DELIVERIES_SQL})
    SELECT delivery_id, id, city, listing_id, last_scraped, price
    FROM (FROM stored UNION ALL BY NAME FROM delivered)
    QUALIFY id = min(id) OVER (PARTITION BY city, {render_sql_for_columns("{}", LISTING_COLUMNS)})
            AND delivery_id IS NOT NULL"""


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_feed").drop("description").distinct()


def score_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each feed delivery with a saved model trained on the city tables."""
    output_dir = new_scratch_path(spark, "scored-feed")
    model_path = f"{output_dir}/{linear_run_name(VERSION)}"
    fit_listing_model(load_city_tables(spark, data_dir)).save(spark, model_path)
    feed_df = _read_deliveries(spark, data_dir)
    results = score_listings(
        feed_df, model_path, f"{output_dir}/results", ["delivery_id", "listing_id"]
    )
    return results.read("predictions")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift from the city tables to the feed and its effect on predicted ratings."""
    training_data = prepare_training_listings(load_city_tables(spark, data_dir))
    return drift.feature_drift(
        fit_prepared(training_data),
        training_data.table,
        _read_deliveries(spark, data_dir),
    )


def retrain_on_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score current listings with a model trained on the city tables and one retrained with the feed."""
    output_dir = new_scratch_path(spark, "retraining")
    city_tables = load_city_tables(spark, data_dir)
    model_path = f"{output_dir}/{VERSION}/model"
    current_listings = CurrentListings(spark, f"{output_dir}/stored")
    fit_listing_model(city_tables).save(spark, model_path)
    current_listings.start(city_tables)
    results = retraining.retrain(
        current_listings, table_path(data_dir, "listing_feed"), model_path, output_dir
    )
    predictions_df = results.read("predictions").withColumn(
        "promoted", lit(results.details["promoted"])
    )
    return predictions_df.withColumnsRenamed(
        {"current": "pred_v1", "candidate": "pred_v2"}
    )
