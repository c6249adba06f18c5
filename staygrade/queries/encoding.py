"""Vocabulary and encoding queries for list and categorical columns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, lit, size

from staygrade import listings
from staygrade.functions.columns import filter_elements
from staygrade.listings import LIST_COLUMNS, MIN_PROPERTY_ROWS, TOP_AMENITIES
from staygrade.operators import vocabulary
from staygrade.operators.encoders import (
    Encoder,
    fit_multi_hot,
    fit_one_hot,
    fit_top_multi_hot,
)
from staygrade.operators.sparse_encoder import SparseMultiHot, set_indices
from staygrade.operators.splits import split_train_test
from staygrade.plans.cleaning import ROW_ORDER, parse_lists
from staygrade.plans.featurizer import fit_encoder
from staygrade.plans.scoring import load_encoder, publish_indicators, save_encoder
from staygrade.queries.inputs import (
    CITY_ROW_KEY,
    CITY_ROWS_SQL,
    DELIVERIES_SQL,
    LIST_SQL,
    load_city_rows,
    render_sql_for_columns,
)
from staygrade.session import run_in_parallel, create_local_df
from staygrade.sources import editions
from staygrade.sources.scratch import new_scratch_path
from staygrade.sources.tables import read_table

CATEGORY_COLUMNS = ("property_type", "room_type", "city", "host_response_time")


def _load_parsed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lists(load_city_rows(spark, data_dir))


_PARSE = (
    f"SELECT * REPLACE ({render_sql_for_columns(LIST_SQL + ' AS {}', LIST_COLUMNS)})"
)
_PARSED = f"({_PARSE} FROM {CITY_ROWS_SQL})"


def parse_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse host verifications and amenities into arrays."""
    return _load_parsed_listings(spark, data_dir).select(*CITY_ROW_KEY, *LIST_COLUMNS)


PARSE_LIST_COLUMNS_SQL = (
    f"SELECT city, row_no, host_verifications, amenities FROM {_PARSED}"
)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per categorical level, to help choose a threshold for rare levels."""
    return vocabulary.level_shares(load_city_rows(spark, data_dir), CATEGORY_COLUMNS)


CATEGORY_COUNTS_SQL = f"""
    SELECT column_name, level, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM {CITY_ROWS_SQL} UNPIVOT (level FOR column_name IN ({render_sql_for_columns("{}", CATEGORY_COLUMNS)}))
    GROUP BY column_name, level"""


def list_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted verification and amenity vocabularies with occurrence counts."""
    return vocabulary.build_vocabulary(
        _load_parsed_listings(spark, data_dir), LIST_COLUMNS
    )


LIST_VOCABULARY_SQL = f"""
    SELECT column_name, element,
           row_number() OVER (PARTITION BY column_name ORDER BY element) - 1 AS position,
           count(*) AS occurrences, count(DISTINCT id) AS n_rows
    FROM (SELECT id, column_name, unnest(elements) AS element
          FROM {_PARSED} UNPIVOT (elements FOR column_name IN (host_verifications, amenities)))
    GROUP BY column_name, element"""


def top_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most frequent amenities, which are used as features."""
    top_counts = vocabulary.top_elements(
        _load_parsed_listings(spark, data_dir), "amenities", ROW_ORDER, TOP_AMENITIES
    )
    rows = [
        (amenity, rank, count)
        for rank, (amenity, count) in enumerate(top_counts.items(), 1)
    ]
    return create_local_df(spark, rows, "amenity string, rank int, occurrences long")


TOP_AMENITIES_SQL = f"""
    SELECT amenity, row_number() OVER (ORDER BY count(*) DESC, min([id, place]))::INTEGER AS rank,
           count(*) AS occurrences
    FROM (SELECT id, unnest(amenities) AS amenity, generate_subscripts(amenities, 1) AS place
          FROM {_PARSED})
    GROUP BY amenity ORDER BY rank LIMIT 50"""


def keep_top_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each listing's amenities to the most frequent ones and count those removed."""
    parsed_df = _load_parsed_listings(spark, data_dir)
    top_counts = vocabulary.top_elements(
        parsed_df, "amenities", ROW_ORDER, TOP_AMENITIES
    )
    filtered_amenities = filter_elements(col("amenities"), list(top_counts)).alias(
        "amenities"
    )
    filtered_df = parsed_df.select(
        *CITY_ROW_KEY, filtered_amenities, size("amenities").alias("n_before")
    )
    return filtered_df.selectExpr(
        *CITY_ROW_KEY, "amenities", "n_before - size(amenities) AS n_removed"
    )


_TOP_LIST = (
    f"(SELECT coalesce(list(amenity ORDER BY amenity), []) FROM ({TOP_AMENITIES_SQL}))"
)
KEEP_TOP_AMENITIES_SQL = f"""
    SELECT city, row_no, kept AS amenities, (n_before - len(kept))::INTEGER AS n_removed
    FROM (SELECT city, row_no, len(amenities) AS n_before,
                 [one FOR one IN amenities IF list_contains(top, one)] AS kept
          FROM (SELECT *, {_TOP_LIST} AS top FROM {_PARSED}))"""


def multi_hot_verifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode host verifications, writing wide format and returning long format."""
    parsed_df = _load_parsed_listings(spark, data_dir)
    encoder = Encoder.of([fit_multi_hot(parsed_df, "host_verifications")])
    encoded_df = publish_indicators(
        parsed_df, encoder, new_scratch_path(spark, "verifications"), CITY_ROW_KEY
    )
    return encoder.long_form(encoded_df, CITY_ROW_KEY)


MULTI_HOT_VERIFICATIONS_SQL = f"""
    WITH parsed AS {_PARSED},
    kinds AS (SELECT list(DISTINCT kind)
              FROM (SELECT unnest(host_verifications) AS kind FROM parsed))
    SELECT city, row_no, 'host_verifications_' || kind AS feature,
           list_contains(host_verifications, kind)::INTEGER AS value
    FROM (SELECT city, row_no, host_verifications, unnest((FROM kinds)) AS kind FROM parsed)"""


def multi_hot_top_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode the top amenities, writing them as columns and returning them as an array."""
    parsed_df = _load_parsed_listings(spark, data_dir)
    encoder = Encoder.of(
        [fit_top_multi_hot(parsed_df, "amenities", ROW_ORDER, TOP_AMENITIES)]
    )
    encoded_df = publish_indicators(
        parsed_df, encoder, new_scratch_path(spark, "amenities"), CITY_ROW_KEY
    )
    indicators_df = encoded_df.select(
        *CITY_ROW_KEY, encoder.as_array().alias("indicators")
    )
    return indicators_df.withColumn("n_set", size(array_remove("indicators", 0)))


MULTI_HOT_TOP_AMENITIES_SQL = f"""
    SELECT city, row_no, [list_contains(amenities, one)::INTEGER FOR one IN top] AS indicators,
           len(list_intersect(top, amenities))::INTEGER AS n_set
    FROM (SELECT *, {_TOP_LIST} AS top FROM {_PARSED})"""


def multi_hot_all_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all amenities as one sparse vector per listing and publish them with the vocabulary.

    Return each vector's size and nonzero ``indices``, read back from the published output.
    """
    parsed_df = _load_parsed_listings(spark, data_dir).select(
        *CITY_ROW_KEY, "amenities"
    )
    encoder = SparseMultiHot.fit(parsed_df, "amenities")
    with editions.publish(spark, new_scratch_path(spark, "amenities")) as edition:
        encoder.add_to(edition)
        edition.write("vectors", encoder.transform(parsed_df))
    indices = set_indices(col("amenities")).alias("indices")
    return edition.read("vectors").select(
        *CITY_ROW_KEY, lit(encoder.size).alias("size"), indices
    )


MULTI_HOT_ALL_AMENITIES_SQL = f"""
    WITH parsed AS {_PARSED},
    held AS (SELECT DISTINCT id, unnest(amenities) AS amenity FROM parsed),
    numbered AS (SELECT id, (dense_rank() OVER (ORDER BY amenity) - 1)::INTEGER AS place FROM held),
    vectors AS (SELECT id, list(place ORDER BY place) AS indices FROM numbered GROUP BY id)
    SELECT city, row_no, (SELECT count(DISTINCT amenity) FROM held)::INTEGER AS size,
           coalesce(indices, []) AS indices
    FROM parsed LEFT JOIN vectors USING (id)"""


def collapse_rare_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse rare property types into one level, returning the raw and collapsed values."""
    raw_type = col("property_type").alias("raw_property_type")
    listings_df = load_city_rows(spark, data_dir).select(
        *CITY_ROW_KEY, raw_type, "property_type"
    )
    return vocabulary.collapse_rare_levels(
        listings_df, "property_type", MIN_PROPERTY_ROWS
    ).select(listings_df.columns)


COLLAPSE_RARE_PROPERTY_TYPES_SQL = f"""
    SELECT city, row_no, property_type AS raw_property_type,
           if(count(property_type) OVER (PARTITION BY property_type) BETWEEN 1 AND 999,
              'Other', property_type) AS property_type
    FROM {CITY_ROWS_SQL}"""


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode property type, room type and city, dropping the first level of each."""
    listings_df = load_city_rows(spark, data_dir)
    thresholds = {"property_type": MIN_PROPERTY_ROWS, "room_type": None, "city": None}
    encodings = run_in_parallel(
        spark,
        *(partial(fit_one_hot, listings_df, *item) for item in thresholds.items()),
    )
    encoder = Encoder.of(encodings)
    encoded_df = publish_indicators(
        listings_df, encoder, new_scratch_path(spark, "categories"), CITY_ROW_KEY
    )
    return encoder.long_form(encoded_df, CITY_ROW_KEY)


_LEVELS = f"""
    merged AS (SELECT city, row_no, room_type, raw_property_type, collapsed.property_type
               FROM {CITY_ROWS_SQL} JOIN ({COLLAPSE_RARE_PROPERTY_TYPES_SQL}) AS collapsed
               USING (city, row_no)),
    levels AS (SELECT name || '_' || level AS feature
               FROM merged UNPIVOT (level FOR name IN (property_type, room_type, city))
               GROUP BY name, level QUALIFY level > min(level) OVER (PARTITION BY name))"""
_OWN_LEVELS = (
    "['property_type_' || property_type, 'room_type_' || room_type, 'city_' || city]"
)
ONE_HOT_CATEGORIES_SQL = f"""
    WITH {_LEVELS}
    SELECT city, row_no, feature, list_contains({_OWN_LEVELS}, feature)::INTEGER AS value
    FROM (SELECT *, unnest((SELECT list(feature) FROM levels)) AS feature FROM merged)"""


def encode_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feed delivery with a saved encoder fitted on the city tables."""
    output_dir = new_scratch_path(spark, "encoded-feed")
    save_encoder(
        spark,
        fit_encoder(_load_parsed_listings(spark, data_dir), ROW_ORDER),
        f"{output_dir}/encoder",
    )
    encoder = load_encoder(spark, f"{output_dir}/encoder")
    feed_df = read_table(spark, data_dir, "listing_feed")
    feed_df = feed_df.select(
        "delivery_id", *(part.source for part in encoder.parts)
    ).distinct()
    encoded_df = publish_indicators(
        feed_df, encoder, f"{output_dir}/feed", ["delivery_id"]
    )
    return encoded_df.select("delivery_id", encoder.active_labels().alias("indicators"))


ENCODE_NEW_LISTINGS_SQL = f"""
    WITH {_LEVELS},
    learned AS (FROM levels
                UNION SELECT 'amenities_' || amenity FROM ({TOP_AMENITIES_SQL})
                UNION SELECT 'host_verifications_' || unnest(host_verifications) FROM {_PARSED}),
    feed AS (SELECT * REPLACE (if(property_type IS NULL
                                  OR property_type IN (SELECT property_type FROM merged),
                                  property_type, 'Other') AS property_type)
             FROM ({_PARSE} FROM {DELIVERIES_SQL}))
    SELECT delivery_id, list_sort(list_intersect(
        (SELECT coalesce(list(feature), []) FROM learned),
        {_OWN_LEVELS} || ['amenities_' || one FOR one IN amenities]
                      || ['host_verifications_' || one FOR one IN host_verifications]))
           AS indicators
    FROM feed"""


def encode_from_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all rows with an encoder fitted only on the training split, to avoid data leakage."""
    split_df = split_train_test(
        _load_parsed_listings(spark, data_dir),
        CITY_ROW_KEY,
        listings.TEST_SHARE,
        listings.SEED,
    )
    encoder = fit_encoder(split_df.filter("split = 'train'"), ROW_ORDER)
    encoded_df = encoder.transform(split_df, keep=CITY_ROW_KEY)
    return encoded_df.select(
        *CITY_ROW_KEY, "split", encoder.active_labels().alias("indicators")
    )
