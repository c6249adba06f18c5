"""Streaming jobs over the delivery feed, which contains duplicate and late-arriving deliveries.

Retries can arrive arbitrarily late, so there is no watermark: the state store keeps one key per
delivery. Each job selects only the columns it needs before the deduplication shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_if,
    greatest,
    isnull,
    max_by,
    min_by,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from staygrade import listings
from staygrade.listings import RATING
from staygrade.operators.dedup import deduplicate_stream, row_digest
from staygrade.operators.projections import nan_to_null
from staygrade.operators.vocabulary import element_counts
from staygrade.plans import cleaning
from staygrade.plans.featurizer import Featurizer
from staygrade.plans.incremental import CAPTURE_ORDER, LISTING_KEY, RECORD_COLUMNS
from staygrade.plans.model_store import RatingModel
from staygrade.sources.keyed_tables import read_keyed
from staygrade.streaming.sinks import append_to, upsert_into

FILES_PER_BATCH = 1000


def read_feed(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the deliveries that land in a directory as Parquet files."""
    reader = spark.readStream.schema(listings.FEED_SCHEMA)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def _deduplicate_deliveries(df: DataFrame) -> DataFrame:
    return deduplicate_stream(nan_to_null(df), ["delivery_id"])


def clean_listings(
    feed_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Featurize reviewed deliveries and append them to ``clean``. Those with an unparseable date
    or amount go to ``quarantine`` in raw form, with their rejection ``reasons``."""
    reviewed_df = cleaning.drop_unreviewed(feed_df)
    parse_errors = cleaning.find_parse_errors(cleaning.FATAL_COLUMNS)
    clean_df = Featurizer().transform(
        reviewed_df.filter(size(parse_errors) == 0), ["delivery_id", "city"]
    )
    rejected_df = reviewed_df.withColumn("reasons", parse_errors).filter(
        "size(reasons) > 0"
    )
    return [
        append_to(
            _deduplicate_deliveries(clean_df), f"{output_dir}/clean", trigger_interval
        ),
        append_to(
            _deduplicate_deliveries(rejected_df),
            f"{output_dir}/quarantine",
            trigger_interval,
        ),
    ]


def score_listings(
    feed_df: DataFrame, model_path: str, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a saved model's prediction for every delivery."""
    model = RatingModel.load(feed_df.sparkSession, model_path)
    return append_to(
        _deduplicate_deliveries(
            model.score_raw(feed_df, ["delivery_id", "listing_id"])
        ),
        path,
        trigger_interval,
    )


def deduplicate_records(
    feed_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate records by content, tracking the lowest ``delivery_id`` and ``n_deliveries``.

    Each record is written once, to ``records``. The state store and the ``counts`` table, which
    are updated on every new delivery, reference it only by its digest.
    """
    df = nan_to_null(feed_df)
    df = df.withColumn("digest", row_digest(df, RECORD_COLUMNS))
    records_df = deduplicate_stream(df.select("digest", *RECORD_COLUMNS), ["digest"])
    counts_df = (
        _deduplicate_deliveries(df.select("delivery_id", "digest"))
        .groupBy("digest")
        .agg(
            F.min("delivery_id").alias("delivery_id"), count("*").alias("n_deliveries")
        )
    )
    return [
        append_to(records_df, f"{output_dir}/records", trigger_interval),
        upsert_into(counts_df, f"{output_dir}/counts", ["digest"], trigger_interval),
    ]


def read_distinct_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records written so far by ``deduplicate_records``, joined with their counts."""
    records_df = spark.read.parquet(f"{output_dir}/records")
    return records_df.join(read_keyed(spark, f"{output_dir}/counts"), "digest").drop(
        "digest"
    )


def upsert_latest_listings(
    feed_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert each listing's latest capture into ``listings``, with its rating change since the
    first capture. Deliveries with a null ``listing_id`` go to ``quarantine``."""
    capture = struct(*(name for name in feed_df.columns if name not in LISTING_KEY))
    sort_key = struct(*CAPTURE_ORDER)
    latest_df = (
        _deduplicate_deliveries(feed_df.filter("listing_id IS NOT NULL"))
        .groupBy(*LISTING_KEY)
        .agg(
            max_by(capture, sort_key).alias("capture"),
            min_by(RATING, sort_key).alias("first_rating"),
            count("*").alias("n_deliveries"),
        )
        .select(*LISTING_KEY, "capture.*", "n_deliveries", "first_rating")
        .withColumn("rating_change", col(RATING) - col("first_rating"))
    )
    return [
        upsert_into(latest_df, f"{output_dir}/listings", LISTING_KEY, trigger_interval),
        append_to(
            _deduplicate_deliveries(feed_df.filter("listing_id IS NULL")),
            f"{output_dir}/quarantine",
            trigger_interval,
        ),
    ]


def update_amenity_counts(
    feed_df: DataFrame,
    encoded_amenities: Sequence[str],
    path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain running counts per amenity, flagging those the model encodes as ``encoded``."""
    parsed_df = cleaning.parse_lists(
        _deduplicate_deliveries(feed_df.select("delivery_id", "amenities"))
    )
    counts_df = element_counts(parsed_df, "amenities").toDF(
        "amenity", "occurrences", "n_deliveries"
    )
    flagged_df = counts_df.withColumn(
        "encoded", col("amenity").isin(list(encoded_amenities))
    )
    return upsert_into(flagged_df, path, ["amenity"], trigger_interval)


def update_daily_quality(
    feed_df: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain data quality metrics per capture date and city.

    Counts the deliveries that preparation would drop, impute, null out or fail to parse. A late
    delivery updates the metrics for its own capture date.
    """

    def any_of(conditions: Sequence[Column]) -> Column:
        return array_contains(array(*conditions), True)

    quality_checks = {
        "n_unreviewed": any_of([isnull(name) for name in listings.REVIEW_COLUMNS]),
        "n_host_gaps": any_of([isnull(name) for name in listings.HOST_COLUMNS]),
        "n_night_outliers": greatest(*listings.NIGHT_COLUMNS) > listings.NIGHT_LIMIT,
        "n_unreadable": any_of(
            [cleaning.is_unparseable(name) for name in cleaning.FATAL_COLUMNS]
        ),
    }
    flagged_df = nan_to_null(feed_df).withColumns(
        {"day": col("captured_at").cast("date"), **quality_checks}
    )
    daily_metrics_df = (
        _deduplicate_deliveries(
            flagged_df.select("delivery_id", "day", "city", RATING, *quality_checks)
        )
        .groupBy("day", "city")
        .agg(
            count("*").alias("n_deliveries"),
            *(count_if(name).alias(name) for name in quality_checks),
            avg(RATING).alias("mean_rating"),
        )
    )
    return upsert_into(daily_metrics_df, path, ["day", "city"], trigger_interval)
