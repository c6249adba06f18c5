"""Exploratory analysis of ratings by amenity, location and host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    count,
    countDistinct,
    explode,
    lit,
    try_divide,
    when,
)

from staygrade.functions.parsing import parse_amount, parse_string_list
from staygrade.listings import RATING
from staygrade.operators.dedup import keep_latest
from staygrade.operators.joins import lookup_join
from staygrade.operators.projections import drop_missing, long_form, nan_to_null
from staygrade.operators.quantiles import exact_quantiles
from staygrade.plans import cleaning
from staygrade.plans.run_reports import MISSING
from staygrade.sources.scratch import materialize

ALL = "(all)"
SEGMENT_LEVELS = ("city", "neighbourhood", "room_type")


def amenity_rating_lift(df: DataFrame) -> DataFrame:
    """Compare the mean rating of deduplicated listings with and without each amenity, per city."""
    rated_df = cleaning.drop_repeats(
        drop_missing(df, [RATING]), ["city", RATING, "amenities"]
    )
    # Append a null amenity to every listing so the same aggregation yields the city totals.
    amenities = array_distinct(parse_string_list(col("amenities")))
    amenity = explode(array_append(amenities, lit(None).cast("string"))).alias(
        "amenity"
    )
    sums_df = materialize(
        rated_df.select("city", RATING, amenity)
        .groupBy("city", "amenity")
        .agg(count("*").alias("n_with"), F.sum(RATING).alias("sum_with"))
    )
    totals_df = (
        sums_df.filter("amenity IS NULL")
        .drop("amenity")
        .toDF("city", "n_all", "sum_all")
    )
    means_df = lookup_join(
        sums_df.filter("amenity IS NOT NULL"), totals_df, ["city"]
    ).selectExpr(
        "city",
        "amenity",
        "n_with",
        "sum_with / n_with AS mean_with",
        "try_divide(sum_all - sum_with, n_all - n_with) AS mean_without",
    )
    return means_df.withColumn("lift", col("mean_with") - col("mean_without"))


def rating_by_segment(df: DataFrame) -> DataFrame:
    """Roll up counts, mean rating and exact medians over ``SEGMENT_LEVELS``, with a grand total."""
    levels = list(SEGMENT_LEVELS)
    values_df = nan_to_null(
        long_form(df.fillna(MISSING, levels), [RATING, "price"], levels)
    )
    # Pre-aggregate at the finest grain so only the counts are replicated to each rollup level.
    counts_df = values_df.groupBy(*levels, "column_name", "value").count()
    rollup_df = counts_df.withColumn(
        "depth", explode(lit(list(range(len(levels) + 1))))
    ).withColumns(
        {
            name: when(col("depth") > i, col(name)).otherwise(ALL)
            for i, name in enumerate(levels)
        }
    )
    keys = ["depth", *levels]
    n_rated = F.sum(when(col("value").isNotNull(), col("count")).otherwise(0))
    ratings_df = (
        rollup_df.filter(col("column_name") == RATING)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_rows"),
            n_rated.alias("n_rated"),
            try_divide(F.sum(col("value") * col("count")), n_rated).alias(
                "mean_rating"
            ),
        )
    )
    long_df = exact_quantiles(
        rollup_df, [*keys, "column_name"], "value", {"median": 0.5}, "count"
    )
    medians_df = long_df.groupBy(*keys).agg(
        *(
            F.max(when(col("column_name") == source, col("median"))).alias(name)
            for name, source in (("median_rating", RATING), ("median_price", "price"))
        )
    )
    return ratings_df.join(medians_df, keys, "left")


def host_portfolios(listings_df: DataFrame) -> DataFrame:
    """Compute each host's listing count and share, city count, mean rating and median price.

    Only the latest record of each listing is used.
    """
    price = parse_amount(col("price")).alias("price")
    df = listings_df.select("city", "listing_id", "row_no", "host_id", RATING, price)
    latest_df = keep_latest(
        df.filter("listing_id IS NOT NULL"), ["city", "listing_id"], ["row_no"]
    )
    with_host_df = materialize(
        latest_df.filter("host_id IS NOT NULL").drop("listing_id", "row_no")
    )
    portfolios_df = with_host_df.groupBy("host_id").agg(
        count("*").alias("n_listings"),
        countDistinct("city").cast("int").alias("n_cities"),
        (count("*") / with_host_df.count()).alias("share"),
        avg(RATING).alias("mean_rating"),
    )
    medians_df = exact_quantiles(
        with_host_df, ["host_id"], "price", {"median_price": 0.5}
    )
    return portfolios_df.join(medians_df, "host_id", "left")
