"""Exploratory queries: distributions, correlations, segments and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from staygrade.listings import LISTING_COLUMNS, RATING, TOP_AMENITIES
from staygrade.operators import profiling, sketches
from staygrade.operators.joins import repartition_small_scan
from staygrade.operators.projections import nan_to_null, numeric_columns
from staygrade.operators.vocabulary import explode_elements
from staygrade.plans import exploration
from staygrade.plans.cleaning import parse_lists
from staygrade.queries import inputs
from staygrade.queries.inputs import (
    load_city_tables,
    load_city_rows,
    render_sql_for_columns,
)
from staygrade.sources.tables import read_table

FEATURE_BINS = 256

_NUMBERS = f"""(
    SELECT if({render_sql_for_columns(inputs.PRESENT_SQL, ["COLUMNS(*)"])}, COLUMNS(*)::DOUBLE, NULL)
    FROM (SELECT * EXCLUDE (city, neighbourhood, room_type, instant_bookable, last_review)
          FROM listings_prepared))"""


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per numeric column, to guide outlier thresholds and imputation."""
    prepared_df = read_table(spark, data_dir, "listings_prepared")
    return profiling.numeric_profile(prepared_df, numeric_columns(prepared_df, ["id"]))


NUMERIC_PROFILE_SQL = f"""
    SELECT column_name, count(value) AS n_values, count(*) - count(value) AS n_missing,
           avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS minimum,
           quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q75, max(value) AS maximum
    FROM {_NUMBERS} UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
    GROUP BY column_name"""


def feature_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's Pearson and Spearman correlations with the rating."""
    prepared_df = read_table(spark, data_dir, "listings_prepared")
    return profiling.label_correlations(
        prepared_df, numeric_columns(prepared_df, ["id", RATING]), RATING
    )


_AVERAGE_RANK = """rank() OVER (PARTITION BY feature, complete ORDER BY {})
    + (count(*) OVER (PARTITION BY feature, complete, {}) - 1) / 2 AS {}_rank"""
FEATURE_RATING_CORRELATION_SQL = f"""
    WITH pairs AS (
        SELECT feature, x, review_scores_rating AS y, x + y IS NOT NULL AS complete
        FROM {_NUMBERS}
        UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (id, review_scores_rating)))))
    SELECT feature, count(*) FILTER (complete) AS n_rows, nullif(corr(x, y), 'NaN') AS pearson,
           nullif(corr(x_rank, y_rank) FILTER (complete), 'NaN') AS spearman
    FROM (SELECT *, {render_sql_for_columns(_AVERAGE_RANK, "xy")} FROM pairs) GROUP BY feature"""


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between training features to identify redundant ones."""
    features_df = read_table(spark, data_dir, "x_train").drop("id")
    return profiling.correlation_matrix(features_df, features_df.columns)


def amenity_rating_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean ratings of listings with and without each amenity, per city."""
    return exploration.amenity_rating_lift(load_city_rows(spark, data_dir))


AMENITY_RATING_LIFT_SQL = f"""
    WITH rated AS (
        SELECT city, review_scores_rating AS rating, {render_sql_for_columns(inputs.LIST_SQL, ["amenities"])} AS held,
               count(*) OVER (PARTITION BY city) AS n_all,
               sum(review_scores_rating) OVER (PARTITION BY city) AS sum_all
        FROM {inputs.DISTINCT_ROWS_SQL} WHERE review_scores_rating IS NOT NULL)
    SELECT city, amenity, count(*) AS n_with, avg(rating) AS mean_with,
           (max(sum_all) - sum(rating)) / nullif(max(n_all) - count(*), 0) AS mean_without,
           mean_with - mean_without AS lift
    FROM (SELECT *, unnest(list_distinct(held)) AS amenity FROM rated) GROUP BY city, amenity"""


def rating_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ratings and prices by city, neighbourhood and room type, including an overall row."""
    return exploration.rating_by_segment(
        read_table(spark, data_dir, "listings_prepared")
    )


RATING_BY_SEGMENT_SQL = f"""
    SELECT (3 - bit_count(grouping(city, neighbourhood, room_type)))::INTEGER AS depth,
           {render_sql_for_columns("coalesce({}, '(all)') AS {}", exploration.SEGMENT_LEVELS)},
           count(*) AS n_rows, count(rating) AS n_rated, avg(rating) AS mean_rating,
           median(rating) AS median_rating, median(price) AS median_price
    FROM (SELECT {render_sql_for_columns("coalesce({}, '(missing)') AS {}", exploration.SEGMENT_LEVELS)},
                 {render_sql_for_columns(inputs.WITHOUT_NAN_SQL, ["rating", "price"])}
          FROM (SELECT *, review_scores_rating AS rating FROM listings_prepared))
    GROUP BY ROLLUP (city, neighbourhood, room_type) HAVING count(*) > 0"""


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listings by host to show how concentrated they are among a few hosts."""
    return exploration.host_portfolios(load_city_rows(spark, data_dir))


HOST_PORTFOLIOS_SQL = f"""
    SELECT host_id, count(*) AS n_listings, count(DISTINCT city)::INTEGER AS n_cities,
           count(*) / sum(count(*)) OVER () AS share, avg(review_scores_rating) AS mean_rating,
           median({render_sql_for_columns(inputs.AMOUNT_SQL, ["price"])}) AS median_price
    FROM (FROM {inputs.CITY_ROWS_SQL} WHERE listing_id IS NOT NULL
          QUALIFY row_no = max(row_no) OVER (PARTITION BY city, listing_id))
    WHERE host_id IS NOT NULL GROUP BY host_id"""


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each training feature."""
    features_df = read_table(spark, data_dir, "x_train").drop("id")
    probabilities = [k / FEATURE_BINS for k in range(1, FEATURE_BINS)]
    edges_df = sketches.approx_quantiles_by_column(
        repartition_small_scan(features_df), features_df.columns, probabilities
    )
    edges_df = edges_df.select("column_name", posexplode("quantiles"), "n_rows")
    return edges_df.selectExpr(
        "column_name AS feature", "pos + 1 AS k", "col AS edge", "n_rows"
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality, which determines the width of its encoding."""
    parsed_tables = {
        city: parse_lists(nan_to_null(df))
        for city, df in load_city_tables(spark, data_dir).items()
    }
    return sketches.approx_distinct(parsed_tables, LISTING_COLUMNS, "all")


def approx_top_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top amenities with a sketch, for when cardinality is too high for exact counts."""
    exploded_df = explode_elements(
        parse_lists(load_city_rows(spark, data_dir)), col("amenities")
    )
    amenities_df = exploded_df.withColumnRenamed("element", "amenity")
    return sketches.approx_top_values(amenities_df, "amenity", TOP_AMENITIES)
