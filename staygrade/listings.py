"""Rental listing schema, column groups and preprocessing defaults."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_NUMBER = DoubleType()
_TEXT = StringType()

# Raw listing schema, in export column order.
LISTING_TYPES = {
    "listing_id": _ID,
    "host_id": _ID,
    "last_scraped": _TEXT,
    "description": _TEXT,
    "host_since": _TEXT,
    "host_response_time": _TEXT,
    "host_response_rate": _TEXT,
    "host_acceptance_rate": _TEXT,
    "host_is_superhost": _TEXT,
    "host_listings_count": _NUMBER,
    "host_total_listings_count": _NUMBER,
    "host_verifications": _TEXT,
    "host_has_profile_pic": _TEXT,
    "latitude": _NUMBER,
    "longitude": _NUMBER,
    "property_type": _TEXT,
    "room_type": _TEXT,
    "accommodates": _NUMBER,
    "bathrooms": _NUMBER,
    "bathrooms_text": _TEXT,
    "bedrooms": _NUMBER,
    "beds": _NUMBER,
    "amenities": _TEXT,
    "price": _TEXT,
    "minimum_nights": _NUMBER,
    "maximum_nights": _NUMBER,
    "minimum_minimum_nights": _NUMBER,
    "maximum_minimum_nights": _NUMBER,
    "minimum_maximum_nights": _NUMBER,
    "maximum_maximum_nights": _NUMBER,
    "minimum_nights_avg_ntm": _NUMBER,
    "maximum_nights_avg_ntm": _NUMBER,
    "estimated_occupancy_l365d": _NUMBER,
    "first_review": _TEXT,
    "last_review": _TEXT,
    "review_scores_rating": _NUMBER,
    "instant_bookable": _TEXT,
}
# Some cities export an extra column.
DATA_TYPES = {**LISTING_TYPES, "license": _TEXT, "number_of_reviews": _NUMBER}

LISTING_COLUMNS = tuple(LISTING_TYPES)
DATA_COLUMNS = tuple(DATA_TYPES)
# Identifier and description columns: included in row comparisons, but never used as features.
IDENTITY_COLUMNS = ("listing_id", "host_id", "description")
REQUIRED_COLUMNS = tuple(
    name for name in LISTING_COLUMNS if name not in IDENTITY_COLUMNS
)

FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", _ID),
        StructField("captured_at", TimestampNTZType()),
        StructField("city", _TEXT),
        *(StructField(name, dtype) for name, dtype in LISTING_TYPES.items()),
    ]
)

RATING = "review_scores_rating"
REVIEW_COLUMNS = ("first_review", "last_review", RATING)
DATE_COLUMNS = ("last_scraped", "host_since", "first_review", "last_review")
FLAG_COLUMNS = ("host_is_superhost", "host_has_profile_pic", "instant_bookable")
RATE_COLUMNS = ("host_response_rate", "host_acceptance_rate")
AMOUNT_COLUMNS = (*RATE_COLUMNS, "price")
HOST_COLUMNS = ("host_response_time", *RATE_COLUMNS)
LIST_COLUMNS = ("host_verifications", "amenities")
NIGHT_COLUMNS = (
    "minimum_nights",
    "maximum_nights",
    "minimum_minimum_nights",
    "maximum_minimum_nights",
    "minimum_maximum_nights",
    "maximum_maximum_nights",
    "minimum_nights_avg_ntm",
    "maximum_nights_avg_ntm",
)

# Host response time categories, fastest first.
RESPONSE_TIMES = (
    "within an hour",
    "within a few hours",
    "within a day",
    "a few days or more",
)

# Defaults for the preparation and training jobs.
DATE_ORIGIN = "2024-01-01"
NIGHT_LIMIT = 365
TOP_AMENITIES = 50
MIN_PROPERTY_ROWS = 1000
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.2
SEED = 42
VERSION = "v1"
